"""Reports that profile the raw inputs and the warehouse snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit

from rotorwear.functions.clock import to_day
from rotorwear.functions.statistics import inverse_log1p
from rotorwear.operators import profiling
from rotorwear.operators.defects import LABEL_KEYS, filter_defects, shows_wear
from rotorwear.operators.frames import (
    replace_nan_with_null,
    replace_sentinel,
    union_by_name,
)
from rotorwear.operators.readings import CHANNELS
from rotorwear.operators.training_rows import (
    LOG_FEATURES,
    clean_snapshot,
    fill_median,
    is_complete,
    is_below_outlier_limit,
    add_log_features,
)
from rotorwear.sources.fleet import FleetData


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the snapshot and modelling jobs."""
    data = FleetData(spark, data_dir)
    first_days = data.telemetry.groupBy("site", "wtg_id").agg(
        to_day(F.min("reading_ts")).alias("first_day")
    )
    label_keys = filter_defects(data.inspections).select(*LABEL_KEYS).distinct()
    labels = label_keys.join(first_days, ["site", "wtg_id"], "left")
    archive = add_log_features(replace_nan_with_null(data.wear_archive))

    all_rows = lit(True)
    complete = is_complete(archive.columns)
    stages = [
        (data.inspections, {"defects": all_rows, "filtered_defects": shows_wear()}),
        (
            labels,
            {
                "labels": all_rows,
                "labels_with_history": col("first_day") < col("inspect_date"),
            },
        ),
        (
            archive,
            {
                "archive_rows": all_rows,
                "complete_rows": complete,
                "training_rows": complete & is_below_outlier_limit(),
            },
        ),
    ]
    return union_by_name(
        profiling.stage_counts(df, conditions) for df, conditions in stages
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the warehouse snapshot, the telemetry and the inspections."""
    data = FleetData(spark, data_dir)
    tables = {
        "wear_archive": data.wear_archive,
        "telemetry": data.telemetry,
        "inspections": data.inspections,
    }
    return union_by_name(
        profiling.null_counts(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column of the warehouse snapshot, after imputing missing ages."""
    return profiling.describe_numeric(
        fill_median(FleetData(spark, data_dir).wear_archive)
    )


def snapshot_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` rows of the warehouse snapshot by rain impact."""
    archive = replace_nan_with_null(FleetData(spark, data_dir).wear_archive).select(
        "archive_id",
        "site",
        "wtg_id",
        "inspect_date",
        "turbulence_turbine",
        "rain_wind",
        "severity",
    )
    return profiling.preview(
        archive, [desc_nulls_last("rain_wind"), asc("archive_id")], n
    )


def log_center_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of both log wear features, also converted back to their original units."""
    stats = profiling.center_stats(
        clean_snapshot(FleetData(spark, data_dir).wear_archive), LOG_FEATURES
    )
    restored = stats.withColumns(
        {
            "mean_restored": inverse_log1p("mean"),
            "median_restored": inverse_log1p("median"),
        }
    )
    return restored.withColumnsRenamed({"mean": "mean_log", "median": "median_log"})


def log_histogram(
    spark: SparkSession, data_dir: str, bins: int | None = None
) -> DataFrame:
    """Compute the histograms of both log wear features; by default the bin count is derived from the data."""
    return profiling.histogram(
        clean_snapshot(FleetData(spark, data_dir).wear_archive), LOG_FEATURES, bins
    )


def log_density_curve(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Compute kernel density estimates of both log wear features."""
    return profiling.density_curve(
        clean_snapshot(FleetData(spark, data_dir).wear_archive), LOG_FEATURES, points
    )


def telemetry_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every site's sensor channels with approximate quantiles, in a single pass."""
    readings = replace_sentinel(FleetData(spark, data_dir).telemetry, CHANNELS)
    return profiling.approximate_profile(readings, "site", CHANNELS)


def telemetry_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of turbines and readings, per site and year and overall."""
    return profiling.approximate_coverage(FleetData(spark, data_dir).telemetry)
