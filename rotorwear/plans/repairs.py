"""Reports on blade repairs."""

from pyspark.sql import DataFrame, SparkSession

from rotorwear.operators import repairs
from rotorwear.sources.fleet import FleetData


def blade_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each blade's service history at renewals, and compute total wear and maximum severity per period."""
    data = FleetData(spark, data_dir)
    dimension_tables = data.turbines, data.turbine_models
    return repairs.service_periods(
        *dimension_tables, data.blade_repairs, data.telemetry, data.inspections
    )


def repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare power output and severity before and after each blade repair, and estimate revenue gain and payback."""
    data = FleetData(spark, data_dir)
    source_tables = data.telemetry, data.turbines, data.power_prices, data.inspections
    return repairs.repair_outcomes(data.blade_repairs, *source_tables)
