"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. Here, a first
pass counts values in narrow buckets to locate the few buckets containing the target ranks, and a
second pass examines only the values in those buckets. Both passes shuffle counts, not rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    element_at,
    exists,
    floor,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from rotorwear.functions.values import constant_array, nan_to_null
from rotorwear.operators.frames import join_null_safe, unpivot_numeric
from rotorwear.session import TASK_ROW_LIMIT, broadcast_if_small, materialize

# First-pass buckets have a relative width of 0.05%, giving fewer than 5,000 per order of magnitude.
_BUCKETS_PER_LOG_UNIT = 2048
_LOG_OF_SMALLEST_DOUBLE = -746
_OVERSIZED_BUCKET_SPLITS = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    frequency: str | None = None,
    task_limit: int = TASK_ROW_LIMIT,
) -> DataFrame:
    """Return ``keys`` and ``quantiles``, an array with one entry per probability.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` of the sorted values. Null and
    NaN are ignored, and groups without values are omitted. ``frequency`` names an optional column of
    frequency weights. ``df`` must be deterministic: it is scanned twice, plus once for each round of
    splitting buckets that hold more than ``task_limit`` values.
    """
    values = _bucketize_values(df, keys, value, frequency)
    return _select_ranks(
        values,
        _aggregate_buckets(values, [*keys, "_range"]),
        keys,
        probabilities,
        task_limit,
    )


def exact_summary(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return :func:`exact_quantiles` plus each group's ``n``, ``mean``, ``std``, ``low`` and ``high``.

    No extra scan of ``df`` is needed: the first pass also computes each bucket's sum and variance, and the
    within-bucket and between-bucket sums of squares add up to the group total. ``std`` is the sample standard
    deviation, and is null for a single value.
    """
    values = _bucketize_values(df, keys, value)
    moment_aggs = F.sum("_value").alias("_sum"), var_pop("_value").alias("_variance")
    buckets = materialize(_aggregate_buckets(values, [*keys, "_range"], *moment_aggs))

    group_window = Window.partitionBy(*keys)
    size = col("_size")
    n = F.sum("_size")
    offset = col("_sum") / size - F.sum("_sum").over(group_window) / n.over(
        group_window
    )
    moments = (
        buckets.withColumn("_squares", size * (col("_variance") + offset * offset))
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            (F.sum("_sum") / n).alias("mean"),
            sqrt(try_divide(F.sum("_squares"), n - 1)).alias("std"),
            F.min("_low").alias("low"),
            F.max("_high").alias("high"),
        )
    )
    return join_null_safe(
        moments,
        _select_ranks(values, buckets, keys, probabilities, TASK_ROW_LIMIT),
        keys,
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of several columns using shared scans. Columns without values are omitted."""
    quantiles_df = exact_quantiles(
        unpivot_numeric(df, columns), ["column_name"], "value", probabilities
    )
    return {row.column_name: row.quantiles for row in quantiles_df.collect()}


def _bucketize_values(
    df: DataFrame, keys: Sequence[str], value: str, frequency: str | None = None
) -> DataFrame:
    values = df.select(
        *keys,
        nan_to_null(col(value).cast("double")).alias("_value"),
        (col(frequency) if frequency else lit(1)).alias("_frequency"),
    )
    return values.filter(col("_value").isNotNull()).withColumn(
        "_range", _log_bucket(col("_value"))
    )


def _select_ranks(
    values: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    task_limit: int,
) -> DataFrame:
    """Refine ``buckets`` down to the values on either side of each quantile, then interpolate."""
    positions = transform(
        constant_array(probabilities), lambda p: p * (col("_total") - 1)
    )

    running_window = Window.partitionBy(*keys).orderBy("_range")
    candidates = buckets.withColumns(
        {
            "_below": F.sum("_size").over(running_window) - col("_size"),
            "_total": F.sum("_size").over(Window.partitionBy(*keys)),
        }
    )
    resolved = False
    while not resolved:
        candidates = materialize(candidates.filter(_contains_any_rank(positions)))
        resolved = candidates.filter(
            (col("_size") > task_limit) & (col("_low") < col("_high"))
        ).isEmpty()
        candidates = _split_buckets(values, candidates, keys, task_limit)

    # Each bucket now holds one distinct value, and at most two buckets remain per probability.
    neighbours = candidates.filter(_contains_any_rank(positions)).groupBy(
        *keys, "_total"
    )
    rank_lookup = neighbours.agg(
        sort_array(collect_list(struct("_below", "_low"))).alias("_steps")
    )
    return rank_lookup.select(
        *keys, transform(positions, _interpolate).alias("quantiles")
    )


def _log_bucket(value: Column) -> Column:
    """Return an order-preserving bucket index, using a log scale for robustness to outliers."""
    magnitude = floor(
        (log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _BUCKETS_PER_LOG_UNIT
    )
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _aggregate_buckets(
    values: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Compute each bucket's count (``_size``), min (``_low``), max (``_high``) and any ``extra_aggs``."""
    return values.groupBy(*keys).agg(
        F.sum("_frequency").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        *extra_aggs,
    )


def _contains_any_rank(positions: Column) -> Column:
    """Return whether a bucket starting at rank ``_below`` contains the floor or ceiling of any position."""
    return exists(
        positions,
        lambda pos: (pos > col("_below") - 1) & (pos < col("_below") + col("_size")),
    )


def _split_buckets(
    values: DataFrame, buckets: DataFrame, keys: Sequence[str], task_limit: int
) -> DataFrame:
    """Split each bucket by distinct value, or into equal-width sub-buckets if its size exceeds ``task_limit``."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    matched = join_null_safe(
        values, broadcast_if_small(buckets), [*keys, "_range"]
    ).filter(value.between(low, high))
    is_oversized = (col("_size") > task_limit) & (low < high)
    split_key = when(
        is_oversized, floor((value - low) / (high - low) * _OVERSIZED_BUCKET_SPLITS)
    ).otherwise(value)
    splits = _aggregate_buckets(
        matched, [*keys, "_range", "_total", "_below", split_key.alias("_part")]
    )
    window = Window.partitionBy(*keys, "_below").orderBy("_part")
    return splits.withColumn(
        "_below", col("_below") + F.sum("_size").over(window) - col("_size")
    ).drop("_part")


def _interpolate(position: Column) -> Column:
    def get_value_at(rank: Column) -> Column:
        return element_at(
            F.filter("_steps", lambda bucket: bucket["_below"] <= rank), -1
        )["_low"]

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - floor(position))
    )
