"""Point-in-time cumulative totals.

Joining readings to every later inspection would duplicate each reading many times. These operators
instead union daily totals with the cutoff dates and compute a running sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from rotorwear.functions.values import all_not_null

# Use decimals for running sums that are subtracted from each other, so that a large value before
# a period cannot cause precision loss in that period's total.
_EXACT_SUM_TYPE = "decimal(38, 15)"


def point_in_time_totals(
    cutoffs: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    cutoff: str = "inspect_date",
    split_by: str | None = None,
) -> DataFrame:
    """Add to each row of ``cutoffs`` the sums of ``measures`` over the days strictly before its cutoff.

    ``daily`` must contain ``keys``, ``reading_day`` and the measures. Null keys and dates never match,
    and a row without history gets null sums. If ``split_by`` names a column of ``daily``, each row is
    instead repeated for every value of that column in its history (including null), and dropped if it
    has no history. In that case ``daily`` is scanned twice, so materialize it first.
    """
    history = daily.filter(all_not_null(*keys, "reading_day"))
    partition_keys = list(keys)
    if split_by is not None:
        partition_keys.append(split_by)
        first_days = history.groupBy(*partition_keys).agg(
            F.min("reading_day").alias("_first_day")
        )
        cutoffs = (
            cutoffs.join(first_days, list(keys))
            .filter(col("_first_day") < col(cutoff))
            .drop("_first_day")
        )

    days = history.select(
        *partition_keys,
        *measures,
        col("reading_day").alias("_day"),
        lit(False).alias("_is_cutoff")
    )
    timeline = cutoffs.withColumns(
        {"_day": col(cutoff), "_is_cutoff": lit(True)}
    ).unionByName(days, allowMissingColumns=True)
    # Sort cutoff rows before same-day readings so that the cutoff is exclusive.
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_day", desc("_is_cutoff"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = timeline.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    return cumulative.filter("_is_cutoff").drop("_day", "_is_cutoff")


def period_totals(
    periods: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start: str,
    end: str,
) -> DataFrame:
    """Add the sums of ``measures`` over ``[start, end)`` to each row of ``periods``, which must be distinct.

    A null start means no lower bound. Sums are doubles and default to 0 when there is no data.
    Any number of periods can share one series (for example, turbines sharing a farm's weather):
    boundary dates are deduplicated before the window is applied.
    """
    lower_bound = when(col(start) < col(end), col(start)).when(
        col(start).isNotNull(), col(end)
    )
    bounds_array = array(
        struct(lower_bound.alias("_edge"), lit(False).alias("_closes")),
        struct(col(end).alias("_edge"), lit(True).alias("_closes")),
    )
    bounds = periods.select("*", inline(bounds_array))
    daily_decimal = daily.withColumns(
        {name: col(name).cast(_EXACT_SUM_TYPE) for name in measures}
    )
    cumulative = point_in_time_totals(
        bounds.select(*keys, "_edge").distinct(),
        daily_decimal,
        keys,
        measures,
        cutoff="_edge",
    )
    boundary_totals = bounds.join(cumulative, [*keys, "_edge"], "left")
    deltas = [
        coalesce(
            F.sum(when(col("_closes"), col(name)).otherwise(-col(name))).cast("double"),
            lit(0.0),
        )
        for name in measures
    ]
    return boundary_totals.groupBy(*periods.columns).agg(
        *[total.alias(name) for total, name in zip(deltas, measures)]
    )
