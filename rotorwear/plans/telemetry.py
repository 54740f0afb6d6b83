"""Reports on turbine telemetry and cumulative wear."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rotorwear.functions.statistics import DEFAULT_SEED
from rotorwear.operators import gaps, operating_history, readings, wear
from rotorwear.operators.defects import inspection_visits
from rotorwear.sources.fleet import FleetData


def telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every timestamped reading with rotor size and elevation, and derive its physical wear features."""
    data = FleetData(spark, data_dir)
    return readings.telemetry_features(
        data.telemetry, data.turbines, data.turbine_models, data.farms
    )


def telemetry_features_si(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every timestamped reading's wear features using standard physics formulas and SI units."""
    data = FleetData(spark, data_dir)
    features = readings.telemetry_features_si(
        data.telemetry, data.turbines, data.turbine_models, data.farms
    )
    return features.select(
        "reading_id",
        "wtg_id",
        "reading_ts",
        "air_pressure",
        "air_density",
        "wind_speed_adj",
        "tip_speed",
        "rain_wind",
    )


def condition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's pitch errors, gear-oil temperature difference and encoded wind direction."""
    return readings.condition_features(FleetData(spark, data_dir).telemetry)


def sample_telemetry(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a deterministic sample of the readings for trial runs."""
    sample = FleetData(spark, data_dir).telemetry.filter(
        readings.in_sample(fraction, seed)
    )
    return sample.select(*readings.READING_KEYS, *readings.CHANNELS)


def tip_speed_series(
    spark: SparkSession,
    data_dir: str,
    wtg_id: int | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Return the blade tip speed time series for one or all turbines, optionally up to an exclusive cutoff."""
    data = FleetData(spark, data_dir)
    history = readings.filter_history(data.telemetry, before, wtg_id)
    return readings.tip_speed_series(history, data.turbines, data.turbine_models)


def fatigue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each turbine's turbulence, rain impact and generator-to-rotor speed ratio over all its readings."""
    data = FleetData(spark, data_dir)
    return wear.fatigue_totals(data.telemetry, data.turbines, data.turbine_models)


def cumulative_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's daily wear and running totals."""
    data = FleetData(spark, data_dir)
    return wear.cumulative_fatigue(data.telemetry, data.turbines, data.turbine_models)


def sampled_fatigue_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each site's total rain impact from a sample of its readings, with a standard error."""
    data = FleetData(spark, data_dir)
    return wear.estimate_rain_wind(
        data.telemetry, data.turbines, data.turbine_models, fraction, seed
    )


def telemetry_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of ten-minute intervals that have a reading, per turbine and month."""
    return gaps.telemetry_completeness(FleetData(spark, data_dir).telemetry)


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values, dead sensors and error values that affect each turbine's wear totals."""
    return gaps.sensor_health(FleetData(spark, data_dir).telemetry)


def gap_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's total rain impact, imputing missing readings with seasonal means."""
    data = FleetData(spark, data_dir)
    return gaps.gap_corrected_totals(data.telemetry, data.turbines, data.turbine_models)


def stress_exposure_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each turbine's time in high wind and turbulence, and its high-wind rainfall, before each inspection."""
    data = FleetData(spark, data_dir)
    return operating_history.stress_exposure(
        inspection_visits(data.inspections), data.telemetry
    )


def fault_count_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's cumulative fault count and downtime before each inspection."""
    data = FleetData(spark, data_dir)
    return operating_history.fault_counts(
        inspection_visits(data.inspections), data.telemetry
    )
