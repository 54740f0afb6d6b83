"""Test complex reports against hand-calculated results on small inputs."""

import math
from datetime import date, datetime
from statistics import NormalDist

from pyspark.sql.functions import lit

from rotorwear.functions.physics import wind_speed_tenths
from rotorwear.operators import contractors, gaps, power, profiling, repairs, snapshots
from rotorwear.session import create_local_relation
from tests.support import assert_same_rows, create_table_df

PRODUCING_READING = {"site": "A", "wind_speed": 9.0, "fault_code": 0}


def dimension_tables(spark):
    """Create dimension tables for one turbine, with its rotor sized so that rain impact equals rotor speed."""
    turbines_df = create_table_df(
        spark,
        "turbines",
        [{"wtg_id": 1, "wtg_model_id": 1, "cod_date": date(2018, 1, 1)}],
    )
    return turbines_df, create_table_df(
        spark, "turbine_models", [{"wtg_model_id": 1, "rotor_diameter_m": 2 / math.pi}]
    )


def create_telemetry_df(spark, *rows):
    return create_table_df(
        spark,
        "telemetry",
        [{"wtg_id": 1, "reading_ts": ts, **values} for ts, values in rows],
    )


def defects(spark, *rows):
    location = {"wtg_id": 1, "blade": "A", "defect_distance": 30.0}
    defect_rows = [
        {"defect_id": defect_id, "inspect_date": day, "severity": severity}
        for defect_id, (day, severity) in enumerate(rows)
    ]
    return create_table_df(
        spark, "inspections", [location | row for row in defect_rows]
    )


def test_trimming_drops_one_outlier_in_each_pass(spark):
    rows = [
        (datetime(2020, 1, 1), PRODUCING_READING | {"power_kw": kw})
        for kw in [99.0, 101.0] * 10 + [130.0, 1000.0]
    ]
    curve_df = power.trimmed_power_curve(
        create_telemetry_df(spark, *rows), dimension_tables(spark)[0]
    )
    assert_same_rows(curve_df, [(1, 18, 22, 20, 2, 100.0, 1.0)])


def test_missing_slots_are_imputed_with_monthly_mean(spark):
    # January's missing 23:50 slot is imputed with its mean of 15; February's 00:00 and 00:10 with its mean of 4.
    speeds = {
        (1, 31, 23, 30): 10.0,
        (1, 31, 23, 40): 10.0,
        (1, 31, 23, 45): 30.0,
        (2, 1, 0, 20): 4.0,
    }
    rows = [
        (datetime(2020, *ts_parts), {"rotor_spd": speed})
        for ts_parts, speed in speeds.items()
    ]
    totals_df = gaps.gap_corrected_totals(
        create_telemetry_df(spark, *rows), *dimension_tables(spark)
    )
    assert_same_rows(totals_df, [(1, 3, 3, 34.0, 23.0, 57.0)])


def test_histogram_follows_freedman_diaconis_rule(spark):
    # The quartiles are 1.75 and 5.25, so the target bin width is 3.5 and the range of 12 needs four bins.
    values_df = create_local_relation(
        spark, [(float(value),) for value in (0, 1, 2, 3, 4, 5, 6, 12)], "x double"
    )
    expected = [
        ("x", n + 1, 3.0 * n, 3.0 * n + 3, count, count / 24)
        for n, count in enumerate([3, 3, 1, 1])
    ]
    assert_same_rows(profiling.histogram(values_df, ["x"]), expected)


def test_density_curve_averages_gaussian_kernels(spark):
    bandwidth = math.sqrt(2) * 2 ** (-1 / 5)
    points = [-1 - 3 * bandwidth, 0.0, 1 + 3 * bandwidth]
    densities = [
        (NormalDist(-1, bandwidth).pdf(x) + NormalDist(1, bandwidth).pdf(x)) / 2
        for x in points
    ]
    curve_df = profiling.density_curve(
        create_local_relation(spark, [(-1.0,), (1.0,)], "x double"), ["x"], points=3
    )
    assert_same_rows(
        curve_df, [("x", n + 1, *pair) for n, pair in enumerate(zip(points, densities))]
    )


def test_sensor_health_quantifies_sentinel_values(spark):
    readings = [
        {"rotor_spd": 999.0, "rainfall": 0.0, "wind_speed": 0.0},
        {"rotor_spd": 0.5, "rainfall": 1.0, "wind_speed": 0.0},
        {"rotor_spd": math.nan, "wind_speed": 5.0},
    ]
    health_df = gaps.sensor_health(
        create_telemetry_df(
            spark, *[(datetime(2020, 1, 1), reading) for reading in readings]
        )
    )
    assert_same_rows(health_df, [(1, 3, 1, 1, 1, 1, 0.999)])


def test_contractor_agreement_excludes_unmatched_defects(spark):
    ratings = [
        (0, "a", 2),
        (0, "a", 3),
        (1, "a", 1),
        (1, "a", 4),
        (9, "a", 5),
        (0, "a", None),
    ]
    ratings_df = create_local_relation(
        spark, ratings, "defect_id long, contractor string, severity int"
    )
    agreement_df = contractors.contractor_agreement(
        defects(spark, (None, 2), (None, 4)), ratings_df
    )
    assert_same_rows(agreement_df, [("a", 4, 0.5, 0.75, -0.5)])


def test_wear_between_inspections_uses_midnight_boundaries(spark):
    first_date = date(2020, 1, 2)
    second_date = date(2020, 1, 4)
    wind_fields = {"wind_speed": 10.0, "wind_speed_std": 1.0}
    rows = [
        (datetime(2020, 1, day), wind_fields | {"rotor_spd": 10.0**day})
        for day in range(1, 5)
    ]
    defects_df = defects(spark, (first_date, 2), (second_date, 5))
    wear_df = snapshots.wear_between_inspections(
        defects_df, create_telemetry_df(spark, *rows), *dimension_tables(spark)
    )
    assert_same_rows(wear_df, [(1, first_date, second_date, 5.0, 3.0, 2, 0.2, 1100.0)])


def test_erosion_repair_closes_blade_service_period_at_end_of_day(spark):
    repair_date = date(2020, 1, 2)
    repair_rows = [
        {"blade": " a", "repair_kind": "Erosion"},
        {"blade": "B", "repair_kind": "crack"},
    ]
    repairs_df = create_table_df(
        spark,
        "blade_repairs",
        [{"wtg_id": 1, "repair_date": repair_date} | row for row in repair_rows],
    )
    rows = [(datetime(2020, 1, day, 23), {"rotor_spd": 10.0**day}) for day in (1, 2, 3)]
    periods_df = repairs.service_periods(
        *dimension_tables(spark),
        repairs_df,
        create_telemetry_df(spark, *rows),
        defects(spark, (repair_date, 4)),
    )
    assert_same_rows(
        periods_df,
        [
            (1, "A", 1, None, repair_date, 2, None, 110.0, 4),
            (1, "A", 2, repair_date, None, 1, None, 1000.0, None),
            *[(1, blade, 1, None, None, 3, None, 1110.0, None) for blade in "BC"],
        ],
    )


def test_repair_recovering_ten_percent_of_output_has_half_year_payback(spark):
    repair_date = date(2020, 6, 1)
    repair_row = {
        "wtg_id": 1,
        "repair_date": repair_date,
        "repair_kind": "erosion",
        "cost": 10_000.0,
    }
    power_by_date = {
        (2018, 6, 1): 1000.0,
        (2020, 5, 31): 850.0,
        (2020, 6, 1): 0.0,
        (2021, 6, 1): 950.0,
        (2021, 6, 2): 0.0,
    }
    telemetry_df = create_telemetry_df(
        spark,
        *[
            (datetime(*date_parts), PRODUCING_READING | {"power_kw": kw})
            for date_parts, kw in power_by_date.items()
        ],
    )
    price_revisions = [
        {
            "price_id": n,
            "site": "A",
            "valid_from": repair_date,
            "price_per_mwh": 25.0 * n,
        }
        for n in (1, 2)
    ]
    outcomes_df = repairs.repair_outcomes(
        create_table_df(spark, "blade_repairs", [repair_row] * 2),
        telemetry_df,
        dimension_tables(spark)[0],
        create_table_df(spark, "power_prices", price_revisions),
        defects(
            spark,
            (date(2019, 1, 1), 3),
            (repair_date, 4),
            (date(2022, 1, 1), 2),
            (date(2023, 1, 1), 3),
        ),
    )
    assert_same_rows(
        outcomes_df,
        [(1, repair_date, 20_000.0, 1, 1, 0.85, 0.95, 40_000.0, 0.5, 4.0, 2.0)],
    )


def test_wind_speed_tenths_returns_null_for_nan(spark):
    assert spark.range(1).select(wind_speed_tenths(lit(math.nan))).first()[0] is None
