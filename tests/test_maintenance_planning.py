"""Tests for remaining life and repair payback on fleets small enough to verify by hand."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from rotorwear.operators.economics import (
    RepairEconomics,
    erosion_losses,
    repair_payback,
)
from tests.support import create_table_df

AS_OF = date(2023, 1, 1)


class ProportionalModel:
    """Stub model that predicts a severity of ``2 + rain_wind / 400``."""

    def predict(self, df):
        return df.withColumn("prediction", 2 + col("rain_wind") / 400)


def make_erosion_defect(wtg_id, inspect_date, severity, blade="A"):
    location = {"blade": blade, "blade_edge": "leading", "defect_distance": 30.0}
    return {
        "wtg_id": wtg_id,
        "inspect_date": inspect_date,
        "severity": severity,
        **location,
    }


def compute_payback(spark, later_kw_by_turbine, defects, n_readings=1):
    """Return payback rows by turbine ID, given 1000 kW in the first year and ``later_kw_by_turbine`` afterwards."""
    readings = [
        {
            "wtg_id": wtg_id,
            "reading_ts": datetime(year, 6, 1),
            "wind_speed": 9.0,
            "fault_code": 0,
            "power_kw": kw,
        }
        for wtg_id, later_kw in later_kw_by_turbine.items()
        for year, kw in [(2018, 1000.0), (2021, later_kw)] * n_readings
    ]
    turbines = create_table_df(
        spark,
        "turbines",
        [{"wtg_id": wtg_id, "cod_date": date(2018, 1, 1)} for wtg_id in range(1, 7)],
    )
    economics = RepairEconomics(price_per_mwh=40, down_days_per_blade=0)
    losses = erosion_losses(
        create_table_df(spark, "telemetry", readings),
        turbines,
        create_table_df(spark, "inspections", defects),
        economics,
    )
    return {row.wtg_id: row for row in repair_payback(losses, economics).collect()}


def test_large_loss_is_not_capped(spark):
    assert compute_payback(
        spark, {1: 800.0}, [make_erosion_defect(1, AS_OF, 4)], n_readings=500
    )[1].loss_share == pytest.approx(0.2)


def test_loss_shared_by_healthy_turbines_does_not_trigger_repair(spark):
    payback = compute_payback(
        spark,
        {1: 950.0, 2: 950.0},
        [make_erosion_defect(1, AS_OF, 3), make_erosion_defect(2, AS_OF, 2)],
    )
    assert (payback[1].measured_loss, payback[1].loss_share) == pytest.approx((0.05, 0))
    assert payback[1].advice == "monitor"


def test_repair_payback_uses_first_year_as_baseline(spark):
    day = date(2022, 1, 1)
    defects = [
        make_erosion_defect(1, day, 3),
        make_erosion_defect(1, day, 3, "B"),
        make_erosion_defect(2, day, 2),
        make_erosion_defect(3, day, 4),
        make_erosion_defect(5, day, 5),
    ]
    defects.append(make_erosion_defect(2, date(2020, 1, 1), 5))
    payback = compute_payback(
        spark, {1: 950.0, 2: 1000.0, 3: 999.9, 4: 950.0, 5: 1000.0}, defects
    )
    advice = [payback[wtg_id].advice for wtg_id in range(1, 7)]
    assert advice == [
        "repair",
        "monitor",
        "monitor",
        "inspect",
        "repair_now",
        "no_data",
    ]
    expected_lost_revenue = 0.975 * 24 * 365.25 * 40 * 0.05 / 0.95
    assert (payback[1].lost_revenue_per_year, payback[1].repair_cost) == pytest.approx(
        (expected_lost_revenue, 5000)
    )
    assert payback[2].lost_revenue_per_year == 0
