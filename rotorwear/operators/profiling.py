"""Data profiling: missing value counts, summary statistics and chart data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
    when,
    width_bucket,
    xxhash64,
    year,
)
from pyspark.sql.types import NumericType

from rotorwear.functions.values import all_not_null
from rotorwear.operators.frames import (
    unpivot_numeric,
    replace_nan_with_null,
    select_by_type,
)
from rotorwear.operators.quantiles import exact_summary
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.session import materialize, create_local_relation

MAX_HISTOGRAM_BINS = 50

# A Gaussian kernel underflows to 0 in double precision at this many bandwidths from its centre.
_KERNEL_CUTOFF_BANDWIDTHS = 39

_KLL_SIZE = 8192
_HLL_LOG_SIZE = 14
_MERGE_TASKS = 256


def summarize_columns(
    df: DataFrame,
    metrics: Mapping[str, Sequence[Column]],
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each column's aggregates in one pass, and return them as one row per column."""
    rows = array(
        *[
            struct(lit(column).alias(label_col), *aggregates)
            for column, aggregates in metrics.items()
        ]
    )
    return df.groupBy(*by).agg(rows.alias("_rows")).select(*by, inline("_rows"))


def _column_summaries(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute :func:`exact_summary` per column. Columns without values get a count of 0 and null statistics."""
    summaries = exact_summary(
        unpivot_numeric(df, columns, label_col), [label_col], "value", probabilities
    )
    labels = create_local_relation(df.sparkSession, zip(columns), f"{label_col} string")
    return labels.join(summaries, label_col, "left").fillna({"n": 0})


def null_counts(df: DataFrame) -> DataFrame:
    """Return the row count and the null or NaN count for every column."""
    n_rows = count("*")
    metrics = {
        name: [n_rows.alias("n_rows"), (n_rows - count(name)).alias("n_missing")]
        for name in df.columns
    }
    return summarize_columns(replace_nan_with_null(df), metrics, "column_name")


def stage_counts(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each stage's condition in a single pass."""
    return summarize_columns(
        df,
        {stage: [count_if(cond).alias("n_rows")] for stage, cond in stages.items()},
        "stage",
    )


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    columns = select_by_type(df, NumericType).columns
    return _column_summaries(df, columns, "column_name", [0.25, 0.5, 0.75]).select(
        "column_name",
        col("n").alias("n_values"),
        col("mean").alias("mean_value"),
        col("std").alias("std_value"),
        col("low").alias("min_value"),
        *quartile_columns(),
        col("high").alias("max_value"),
    )


def quartile_columns() -> list[Column]:
    """Unpack the three quartiles in the ``quantiles`` array into ``q25``, ``q50`` and ``q75``."""
    return [
        col("quantiles")[position].alias(name)
        for position, name in enumerate(["q25", "q50", "q75"])
    ]


def center_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value count, mean and exact median of each ``feature``."""
    summaries = _column_summaries(df, columns, "feature", [0.5])
    return summaries.select(
        "feature", col("n").alias("n_rows"), "mean", col("quantiles")[0].alias("median")
    )


def _feature_bounds(values: DataFrame) -> DataFrame:
    """Return statistics for each non-constant feature. At most one row per column, so safe to broadcast."""
    stats = values.groupBy("feature").agg(
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        stddev_samp("value").alias("std"),
    )
    return stats.filter(col("low") < col("high"))


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Count each feature's values in equal-width bins from its min to its max, including empty bins.

    If ``bins`` is None, the bin count follows the Freedman-Diaconis rule, capped at 50. Bins include
    their lower edge, and the last bin also includes its upper edge. Constant features are omitted.
    """
    values = unpivot_numeric(df, columns, "feature").filter(all_not_null("value"))
    low = col("low")
    high = col("high")
    n = col("n")
    n_bins = col("n_bins")
    if bins is None:
        ideal_width = 2 * (col("quantiles")[1] - col("quantiles")[0]) / cbrt(n)
        ideal_n_bins = when(
            ideal_width > 0, ceil((high - low) / ideal_width)
        ).otherwise(floor(sqrt(n)))
        bin_specs = exact_summary(values, ["feature"], "value", [0.25, 0.75]).filter(
            low < high
        )
        bin_specs = bin_specs.withColumn(
            "n_bins", least(ideal_n_bins, lit(MAX_HISTOGRAM_BINS)).cast("int")
        )
    else:
        bin_specs = _feature_bounds(values).withColumn("n_bins", lit(bins))
    bin_specs = materialize(bin_specs.select("feature", "n", "low", "high", "n_bins"))

    bin_no = least(width_bucket("value", low, high, n_bins), n_bins).cast("int")
    counts = (
        values.join(broadcast(bin_specs), "feature")
        .groupBy("feature", bin_no.alias("bin_no"))
        .count()
    )
    all_bins = bin_specs.withColumn("bin_no", explode(sequence(lit(1), n_bins)))
    width = (high - low) / n_bins
    n_rows = coalesce("count", lit(0))
    return all_bins.join(counts, ["feature", "bin_no"], "left").select(
        "feature",
        "bin_no",
        (low + (col("bin_no") - 1) * width).alias("bin_low"),
        when(col("bin_no") == n_bins, high)
        .otherwise(low + col("bin_no") * width)
        .alias("bin_high"),
        n_rows.alias("n_rows"),
        (n_rows / (n * width)).alias("density"),
    )


def density_curve(
    df: DataFrame, columns: Sequence[str], points: int = 100, margin: float = 3.0
) -> DataFrame:
    """Evaluate each feature's Gaussian kernel density estimate on a uniform grid, using Scott's bandwidth.

    The grid extends ``margin`` bandwidths beyond the data range. Each value contributes only to grid
    points within the kernel cutoff, so the fan-out decreases as the data grows and the bandwidth shrinks.
    """
    values = unpivot_numeric(df, columns, "feature").filter(all_not_null("value"))
    bandwidth = col("bandwidth")
    origin = col("origin")
    step = col("step")
    grid_specs = materialize(
        _feature_bounds(values)
        .withColumn("bandwidth", col("std") * F.pow("n", -1 / 5))
        .withColumn("origin", col("low") - margin * bandwidth)
        .withColumn("step", (col("high") + margin * bandwidth - origin) / (points - 1))
    )

    position = (col("value") - origin) / step
    radius = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth / step
    first = greatest(floor(position - radius), lit(0))
    last = least(ceil(position + radius), lit(points - 1))
    x = origin + col("point") * step
    distance = (x - col("value")) / bandwidth
    kernel_sums = (
        values.join(broadcast(grid_specs), "feature")
        .withColumn("point", explode(sequence(first, last)))
        .groupBy("feature", "point")
        .agg(F.sum(exp(-distance * distance / 2)).alias("kernel_sum"))
    )
    grid = grid_specs.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
    density = col("kernel_sum") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return grid.join(kernel_sums, ["feature", "point"], "left").select(
        "feature",
        (col("point") + 1).alias("point_no"),
        x.alias("x"),
        when(density >= 1e-12, density).otherwise(0.0).alias("density"),
    )


def approximate_profile(df: DataFrame, by: str, channels: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, and approximate KLL quantiles, per group and channel.

    Each quantile is an observed value, with a rank error of about 0.04%. Sketches are merged in a
    salted two-stage aggregation, so that no single task merges all the sketches of a large group.
    """
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    metrics = {
        name: [
            count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            kll_sketch_agg_double(name, _KLL_SIZE).alias("sketch"),
        ]
        for name in channels
    }
    salted = df.withColumn("_salt", spark_partition_id() % _MERGE_TASKS)
    merged = (
        summarize_columns(salted, metrics, "channel", [by, "_salt"])
        .groupBy(by, "channel")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        when(
            col("n_values") > 0,
            kll_sketch_get_quantile_double("sketch", lit(probability)),
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return merged.select(
        by, "channel", "n_values", "min_value", *quantiles, "max_value"
    )


def approximate_coverage(telemetry: DataFrame) -> DataFrame:
    """Estimate distinct turbine and reading counts per site and year, per site, and overall, with about 1% error.

    HyperLogLog sketches are built once per site and year, then merged for the rollup totals.
    """
    distinct_keys = {
        "approx_turbines": col("wtg_id"),
        "approx_readings": xxhash64("wtg_id", "reading_ts"),
    }
    sketches = [
        hll_sketch_agg(value, _HLL_LOG_SIZE).alias(name)
        for name, value in distinct_keys.items()
    ]
    merged = (
        filter_attributable_readings(telemetry)
        .groupBy("site", year("reading_ts").alias("reading_year"))
        .agg(count("*").alias("n_rows"), *sketches)
        .rollup("site", "reading_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[hll_union_agg(name).alias(name) for name in distinct_keys],
        )
    )
    # An unmerged sketch's estimate depends on insertion order. A self-union makes it order-independent.
    return merged.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in distinct_keys}
    )
