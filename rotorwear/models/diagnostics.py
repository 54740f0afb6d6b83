"""Accuracy and bias diagnostics for any DataFrame with ``severity`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from rotorwear.functions.statistics import correlation, slope, has_multiple_values
from rotorwear.operators.frames import join_null_safe
from rotorwear.operators.profiling import histogram, quartile_columns
from rotorwear.operators.quantiles import exact_quantiles

# Actual severities below the first edge are "low"; those above the second are "high".
SEVERITY_BAND_EDGES = (2.8, 3.3)


def residual() -> Column:
    """Return predicted minus actual severity, so a positive residual is an overestimate."""
    return col("prediction") - col("severity")


def mean_squared_error() -> Column:
    """Return an aggregate expression for the mean squared error."""
    return avg(residual() * residual())


def r_squared() -> Column:
    """Return an aggregate expression for R-squared, which is null if severity has no variance."""
    return when(
        has_multiple_values("severity"),
        1 - try_divide(mean_squared_error(), var_pop("severity")),
    )


def _bias_aggregates() -> list[Column]:
    return [count("*").alias("n_rows"), avg(residual()).alias("mean_residual")]


def _residual_std() -> Column:
    return stddev_samp(residual()).alias("std_residual")


def add_residuals(scored_df: DataFrame) -> DataFrame:
    """Add ``residual`` and its absolute value, ``abs_error``."""
    return scored_df.withColumns(
        {"residual": residual(), "abs_error": F.abs(residual())}
    )


def regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute SSE, MSE, RMSE and R-squared for the 'train' and 'test' splits (by ``is_test``) and for 'all' rows."""
    split_df = scored_df.withColumn(
        "row_set", when(col("is_test"), "test").otherwise("train")
    )
    metrics = split_df.rollup("row_set").agg(
        count("*").alias("n_rows"),
        F.sum(residual() * residual()).alias("sse"),
        mean_squared_error().alias("mse"),
        sqrt(mean_squared_error()).alias("rmse"),
        r_squared().alias("r_squared"),
    )
    return metrics.fillna({"row_set": "all"})


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Compute the mean actual and predicted severity per site and turbine."""
    return scored_df.groupBy("site", "wtg_id").agg(
        count("*").alias("n_rows"),
        avg("severity").alias("mean_severity"),
        avg("prediction").alias("mean_prediction"),
        F.max("inspect_date").alias("last_date"),
    )


def site_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute the mean actual and predicted severity, bias and RMSE per site, plus the fleet-wide R-squared."""
    site_metrics = scored_df.groupBy("site").agg(
        count("*").alias("n_rows"),
        avg("severity").alias("mean_severity"),
        avg("prediction").alias("mean_prediction"),
        avg(residual()).alias("mean_residual"),
        sqrt(mean_squared_error()).alias("rmse"),
    )
    return site_metrics.withColumn(
        "fleet_r_squared", scored_df.select(r_squared()).scalar()
    )


def residual_distribution(scored_df: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of the residuals, with their overall mean, standard deviation and skewness on every row."""
    moments = struct(
        avg(residual()).alias("mean_residual"),
        _residual_std(),
        skewness(residual()).alias("skew_residual"),
    )
    counts = histogram(add_residuals(scored_df), ["residual"], bins).withColumn(
        "shape", scored_df.select(moments).scalar()
    )
    return counts.select("bin_no", "bin_low", "bin_high", "n_rows", "shape.*")


def residual_by_feature(
    scored_df: DataFrame, feature: str = "rain_wind_log", bin_width: float = 0.5
) -> DataFrame:
    """Compute the residual mean and standard deviation per feature bin, and the overall residual-feature correlation."""
    bins = scored_df.groupBy(
        floor(col(feature) / bin_width).cast("int").alias("bin_no")
    ).agg(*_bias_aggregates(), _residual_std())
    return bins.withColumn(
        "overall_corr", scored_df.select(correlation(residual(), feature)).scalar()
    )


def residual_by_severity(
    scored_df: DataFrame, edges: Sequence[float] = SEVERITY_BAND_EDGES
) -> DataFrame:
    """Compute the bias, fraction of underestimates and residual slope per band of actual severity."""
    low, high = edges
    band = (
        when(col("severity") < low, "low")
        .when(col("severity") > high, "high")
        .otherwise("middle")
    )
    return scored_df.groupBy(band.alias("band")).agg(
        *_bias_aggregates(),
        (count_if(residual() < 0) / count("*")).alias("under_share"),
        slope(residual(), "severity").alias("residual_slope"),
    )


def residual_by_site(scored_df: DataFrame) -> DataFrame:
    """Compute the bias and residual box plot statistics per site."""
    site_stats = scored_df.groupBy("site").agg(
        *_bias_aggregates(),
        _residual_std(),
        F.min(residual()).alias("min_residual"),
        F.max(residual()).alias("max_residual"),
    )
    quartiles = exact_quantiles(
        add_residuals(scored_df), ["site"], "residual", [0.25, 0.5, 0.75]
    )
    return join_null_safe(site_stats, quartiles, ["site"]).select(
        "site",
        "n_rows",
        "mean_residual",
        "std_residual",
        "min_residual",
        *quartile_columns(),
        "max_residual",
    )
