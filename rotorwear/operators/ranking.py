"""Distributed row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rotorwear.functions.clock import month_start
from rotorwear.operators.frames import join_null_safe
from rotorwear.session import TASK_ROW_LIMIT, broadcast_if_small, materialize


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, without shuffling a group to one task.

    Rows are range-partitioned, sorted and counted per partition. A row's number is its position in its
    partition plus the group's row count in preceding partitions. Ties get consecutive numbers.
    """
    # Including the source partition ID lets large runs of identical rows be split across partitions.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_origin"
    )
    indexed = materialize(
        partitioned.drop("_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )

    # This window processes one row per Spark partition, regardless of group size.
    counts = indexed.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_size")
    offsets = materialize(
        counts.select(
            *keys, "_slice", (n_preceding - col("_first") + 1).alias("_shift")
        )
    )

    numbered = join_null_safe(indexed, broadcast_if_small(offsets), [*keys, "_slice"])
    return numbered.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def add_row_number_by_time(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    task_limit: int = TASK_ROW_LIMIT,
) -> DataFrame:
    """Add row numbers per non-null ``key``, where ``order_by`` starts with a non-null timestamp.

    Partitioning by calendar month avoids materializing the sorted rows. Falls back to
    :func:`add_row_number` if any key has more than ``task_limit`` rows in one month.
    """
    with_month = df.withColumn("_month", month_start(order_by[0]))
    monthly_counts = materialize(
        with_month.groupBy(key, "_month").agg(count("*").alias("_size"))
    )
    if not monthly_counts.filter(col("_size") > task_limit).isEmpty():
        return add_row_number(df, [key], order_by, output_col)

    n_preceding = F.sum("_size").over(Window.partitionBy(key).orderBy("_month")) - col(
        "_size"
    )
    indexed = with_month.withColumn(
        "_place",
        row_number().over(Window.partitionBy(key, "_month").orderBy(*order_by)),
    )
    numbered = indexed.join(
        monthly_counts.select(key, "_month", n_preceding.alias("_shift")),
        [key, "_month"],
    )
    return numbered.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
