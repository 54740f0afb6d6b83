"""Reports on turbine weather exposure."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rotorwear.operators import storms, weather
from rotorwear.operators.defects import inspection_visits
from rotorwear.operators.readings import drop_undated_readings
from rotorwear.sources.fleet import FleetData


def met_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive icing, turbulence and wind shear from every met mast reading."""
    features = weather.met_features(FleetData(spark, data_dir).met_readings)
    return features.select(
        "met_id",
        "tower_id",
        "wpp_id",
        "reading_ts",
        "icing",
        "turbulence_met",
        "wind_shear",
    )


def attach_weather(
    spark: SparkSession, data_dir: str, tolerance_minutes: int = 30
) -> DataFrame:
    """As-of join each timestamped turbine reading to the latest weather reading at its farm."""
    data = FleetData(spark, data_dir)
    readings = drop_undated_readings(data.telemetry).select(
        "reading_id", "wpp_id", "wtg_id", "reading_ts"
    )
    weather_cols = ["air_tc_3m_avg", "ws_80m_avg", "precip"]
    return weather.attach_weather(
        readings, data.met_readings, weather_cols, timedelta(minutes=tolerance_minutes)
    )


def rainfall_backfill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each turbine's rain impact, backfilling missing rainfall with met mast precipitation."""
    data = FleetData(spark, data_dir)
    return weather.rainfall_backfill_totals(
        data.telemetry, data.met_readings, data.turbines, data.turbine_models
    )


def weather_exposure_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather at each turbine's farm between commissioning and each inspection."""
    data = FleetData(spark, data_dir)
    return weather.weather_exposure(
        inspection_visits(data.inspections), data.turbines, data.met_readings
    )


def storm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each turbine's operating time and blade speed during reported hail and dust storms."""
    data = FleetData(spark, data_dir)
    return storms.storm_exposure(
        data.telemetry, data.storm_reports, data.turbines, data.turbine_models
    )
