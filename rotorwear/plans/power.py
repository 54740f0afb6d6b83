"""Reports on turbine power output and erosion losses."""

from pyspark.sql import DataFrame, SparkSession

from rotorwear.models.power_baseline import (
    PowerBaseline,
    operating_conditions,
    compute_underperformance,
)
from rotorwear.operators import economics, power
from rotorwear.sources.fleet import FleetData


def rated_tip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine model's rated tip speed, the plateau it reaches at high wind speeds."""
    data = FleetData(spark, data_dir)
    return power.rated_tip_speed(data.telemetry, data.turbines, data.turbine_models)


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each turbine model's measured power curve over density-adjusted wind speed."""
    data = FleetData(spark, data_dir)
    return power.power_curve(data.telemetry, data.turbines, data.farms)


def power_curve_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove curtailment and other outliers from each model's power curve by iterative sigma clipping."""
    data = FleetData(spark, data_dir)
    return power.trimmed_power_curve(data.telemetry, data.turbines)


def power_loss_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's output in later operating years with its own first-year power curve."""
    data = FleetData(spark, data_dir)
    return power.power_loss_first_year(data.telemetry, data.turbines)


def power_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new-blade power baseline across operating conditions and measure each turbine's later underperformance."""
    data = FleetData(spark, data_dir)
    conditions = operating_conditions(data.telemetry, data.turbines, data.farms)
    return compute_underperformance(conditions, PowerBaseline.fit(conditions))


def repair_payback(
    spark: SparkSession,
    data_dir: str,
    price_per_mwh: float = economics.RepairEconomics.price_per_mwh,
    repair_lasts_years: float = economics.RepairEconomics.repair_lasts_years,
) -> DataFrame:
    """Estimate the revenue that each turbine loses to erosion, and whether a repair would pay for itself."""
    data = FleetData(spark, data_dir)
    assumptions = economics.RepairEconomics(
        price_per_mwh=price_per_mwh, repair_lasts_years=repair_lasts_years
    )
    losses = economics.erosion_losses(
        data.telemetry, data.turbines, data.inspections, assumptions
    )
    return economics.repair_payback(losses, assumptions)
