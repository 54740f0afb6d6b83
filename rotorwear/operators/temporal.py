"""Temporal joins and aggregations that have no built-in Spark operator.

Each one buckets time into fixed intervals and adds the bucket to the key. This spreads a skewed
farm over as many partitions as it has days, and keeps every join an equi-join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from rotorwear.functions.clock import to_day, slot_number, start_of_day
from rotorwear.functions.values import all_not_null

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def as_of_join(
    df: DataFrame,
    observations: DataFrame,
    key: str,
    ts_col: str,
    observation_ts_col: str,
    tolerance: timedelta,
    how: str = "left",
) -> DataFrame:
    """Join each row to its key's latest observation at or before the row's timestamp, within ``tolerance``.

    ``observations`` must be unique by key and timestamp. Each gets a non-overlapping validity interval,
    so a row matches at most one and no ranking is needed after the join.
    """
    observed_ts = col(observation_ts_col)
    expiry = observed_ts + lit(tolerance)
    by_day = observations.filter(all_not_null(key, observed_ts)).withColumn(
        "_day", explode(sequence(to_day(observed_ts), to_day(expiry)))
    )
    next_ts = lead(observed_ts).over(
        Window.partitionBy(key, "_day").orderBy(observed_ts)
    )
    intervals = by_day.withColumns(
        {
            "_from": greatest(observed_ts, start_of_day("_day")),
            "_to": least(
                expiry,
                least(next_ts, start_of_day(date_add("_day", 1)))
                - lit(TIMESTAMP_RESOLUTION),
            ),
        }
    )
    by_slot = (
        intervals.filter(col("_from") <= col("_to"))
        .withColumn(
            "_slot", explode(sequence(slot_number("_from"), slot_number("_to")))
        )
        .withColumnRenamed(key, "_key")
    )
    equi_conditions = [col(key) == col("_key"), slot_number(ts_col) == col("_slot")]
    range_condition = col(ts_col).between(col("_from"), col("_to"))
    return df.join(by_slot, [*equi_conditions, range_condition], how).drop(
        "_key", "_day", "_slot", "_from", "_to"
    )


def split_intervals_by_day(intervals: DataFrame) -> DataFrame:
    """Split half-open ``[start_ts, end_ts)`` intervals into one row per ``reading_day``."""
    start, end = col("start_ts"), col("end_ts")
    days = sequence(to_day(start), to_day(end - lit(TIMESTAMP_RESOLUTION)))
    exploded = intervals.filter(start < end).withColumn("reading_day", explode(days))
    return exploded.withColumns(
        {
            "start_ts": greatest(start, start_of_day("reading_day")),
            "end_ts": least(end, start_of_day(date_add("reading_day", 1))),
        }
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta = timedelta(0),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's intervals (``start_ts``, ``end_ts``) that overlap or are at most ``gap`` apart.

    All intervals for a key are processed by one task, so callers should pre-aggregate or include the day
    in the keys. ``aggregates`` are computed over the input rows of each merged interval.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", prev_max_end.isNull() | (col("start_ts") > prev_max_end + lit(gap))
    )
    numbered = flagged.withColumn("_run", count_if("_opens").over(window))
    merged = numbered.groupBy(*keys, "_run").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *aggregates,
    )
    return merged.drop("_run")


def add_missing_months(monthly: DataFrame, key: str) -> DataFrame:
    """Insert null-valued rows for the months missing between each key's first and last ``month_start``."""
    month = col("month_start")
    gap_end = add_months(lead(month).over(Window.partitionBy(key).orderBy(month)), -1)
    with_gap_size = monthly.withColumn(
        "_months", coalesce(months_between(gap_end, month).cast("int"), lit(0))
    )
    exploded = with_gap_size.withColumn("_offset", explode(sequence(lit(0), "_months")))
    value_cols = [name for name in monthly.columns if name not in (key, "month_start")]
    return exploded.select(
        key,
        add_months(month, "_offset").alias("month_start"),
        *[when(col("_offset") == 0, col(name)).alias(name) for name in value_cols],
    )
