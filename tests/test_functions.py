"""Tests for column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, corr, lit

from rotorwear.functions import clock, physics, statistics, values, weather
from rotorwear.session import create_local_relation

NAN = float("nan")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on rows of doubles."""

    def run(expression, *rows):
        columns = [f"c{i}" for i in range(len(rows[0]))]
        df = create_local_relation(
            spark, rows, ", ".join(f"{name} double" for name in columns)
        )
        return [
            result for (result,) in df.select(expression(*map(col, columns))).collect()
        ]

    return run


def test_air_density_decreases_with_elevation_only_with_si_pressure(evaluate):
    def make_density_fn(pressure_fn):
        return lambda elevation: physics.air_density(
            pressure_fn(elevation), physics.kelvin(lit(15.0))
        )

    elevations = [(0,), (1000,), (2000,)]
    assert evaluate(
        make_density_fn(physics.air_pressure), *elevations
    ) == pytest.approx([1.225012] * 3)
    assert evaluate(
        make_density_fn(physics.air_pressure_si), *elevations
    ) == pytest.approx([1.225012, 1.086577, 0.961091])


def test_physics_functions_return_null_when_undefined(evaluate):
    assert evaluate(physics.air_pressure, (-5,)) == [None]
    assert evaluate(physics.air_pressure_si, (50_000,)) == [None]
    assert evaluate(physics.air_density, (101325, 0)) == [None]
    assert evaluate(physics.adjusted_wind_speed, (10, -1)) == [None]
    assert evaluate(physics.turbulence, (1, 0), (1, 4)) == [None, 0.25]
    assert evaluate(physics.gen_rotor_ratio, (1500, 0), (1500, 15)) == [None, 100]


def test_tip_speed_and_rain_impact(evaluate):
    assert evaluate(physics.tip_speed, (15, 100)) == pytest.approx([750 * math.pi])
    assert evaluate(physics.tip_speed_si, (15, 100)) == pytest.approx([25 * math.pi])
    assert evaluate(physics.rain_wind, (0, 80), (2, 80)) == [80, 240]


def test_wind_speed_bins_match_decimal_rounding_including_ties(spark):
    speeds = spark.range(-5000, 5000).select((col("id") / 100).alias("speed"))
    assert speeds.filter(
        physics.wind_speed_bin("speed") != F.round("speed", 1)
    ).isEmpty()


def test_icing_flag_requires_low_temperature_and_anemometer_mismatch(evaluate):
    rows = [(2.9, 7, 5), (2.9, 5, 7), (3, 7, 5), (0, 6, 5), (None, 7, 5), (0, NAN, 5)]
    assert evaluate(weather.icing_flag, *rows) == [1, 1, 0, 0, 0, 0]


def test_wind_shear(evaluate):
    rows = [(10, 5), (5, 10), (0, 5), (-4, -2), (NAN, 5)]
    assert evaluate(
        lambda upper, lower: weather.wind_shear(upper, lower, 80, 40), *rows
    ) == [1, -1, None, None, None]


def test_direction_components_are_equal_at_0_and_360_degrees(evaluate):
    assert evaluate(
        lambda angle: array(*weather.direction_components(angle)), (0,), (360,)
    ) == [[0, 1], [0, 1]]


def test_missing_values(evaluate):
    rows = [(None,), (NAN,), (999,), (-1,)]
    assert evaluate(values.or_zero, *rows) == [0, 0, 999, -1]
    assert evaluate(values.sensor_value, *rows) == [None, None, None, -1]


def test_log1p_total_round_trip(evaluate):
    restored = evaluate(
        lambda total: statistics.inverse_log1p(statistics.log1p_total(total)),
        (0,),
        (5e8,),
        (-1,),
        (NAN,),
    )
    assert restored == [0, pytest.approx(5e8), None, None]


def test_constant_array_preserves_precision(spark):
    numbers = [0.1 + 0.2, -1e-320, 1e308, 3]
    assert spark.range(1).select(values.constant_array(numbers)).first()[0] == numbers


def test_slots_ignore_daylight_saving_and_work_before_epoch(spark):
    timestamps = [
        datetime(2021, 3, 14, 2, 39, 59),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    df = create_local_relation(spark, [[ts] for ts in timestamps], "time timestamp_ntz")
    for ts, slot_start, slot_number in df.select(
        "time", clock.slot_start("time"), clock.slot_number("time")
    ).collect():
        assert slot_start == ts.replace(
            minute=ts.minute // 10 * 10, second=0, microsecond=0
        )
        assert slot_number * 600 == (slot_start - datetime(1970, 1, 1)).total_seconds()


def test_operating_years_are_365_days_long(spark):
    days = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2020, 12, 30),
        date(2020, 12, 31),
    ]
    df = create_local_relation(
        spark, [(day, date(2020, 1, 1)) for day in days], "day date, cod_date date"
    )
    assert [year for (year,) in df.select(clock.life_year("day")).collect()] == [
        0,
        1,
        1,
        2,
    ]


def test_deterministic_samples_are_uniform_and_uncorrelated_across_purposes(spark):
    sample_a, sample_b = (
        statistics.deterministic_uniform("id", purpose=purpose)
        for purpose in ("a", "b")
    )
    summary = spark.range(100_000).agg(
        F.min(sample_a), F.max(sample_a), avg(sample_a), corr(sample_a, sample_b)
    )
    min_value, max_value, mean, correlation = summary.first()
    assert 0 <= min_value and max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)


def test_aggregates_of_constant_column(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", col("id") * 0 + 2.7)
    agg_exprs = [
        statistics.population_std("x"),
        statistics.slope("id", "x"),
        statistics.correlation("id", "x"),
    ]
    assert tuple(df.agg(*agg_exprs).first()) == (0.0, None, None)
