"""Blade repairs: the service periods between them and the outcome of each repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    last,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from rotorwear.functions.clock import SLOTS_PER_HOUR
from rotorwear.functions.values import (
    all_not_null,
    nan_to_null,
    normalize_text,
    zero_if_negligible,
)
from rotorwear.operators.defect_summaries import severity_history
from rotorwear.operators.defects import has_valid_severity
from rotorwear.operators.economics import BLADES
from rotorwear.operators.frames import union_by_name
from rotorwear.operators.point_in_time import period_totals
from rotorwear.operators.power import NEGLIGIBLE_THRESHOLD, performance_after_first_year
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.wear import WEAR_SUMS, add_rain_wind, daily_wear
from rotorwear.session import broadcast_if_small, materialize

# Repair kinds that fully restore a leading edge.
RENEWAL_REPAIR_KINDS = ("erosion", "replacement")

COMPARISON_WINDOW_DAYS = 365
RUNNING_HOURS_PER_YEAR = 8000


def filter_renewals(repairs: DataFrame) -> DataFrame:
    """Keep the leading-edge renewals that have a non-null turbine id and repair date."""
    return repairs.filter(
        normalize_text("repair_kind").isin(*RENEWAL_REPAIR_KINDS)
        & all_not_null("wtg_id", "repair_date")
    )


def service_periods(
    turbines: DataFrame,
    models: DataFrame,
    repairs: DataFrame,
    telemetry: DataFrame,
    defects: DataFrame,
) -> DataFrame:
    """Split each registered blade's history at its renewals, and compute wear and maximum severity per period.

    ``start_date`` is exclusive and ``end_date`` is inclusive; unbounded ends are null. Readings and defects are
    pre-aggregated by day, and each day is assigned to a period using its blade's array of renewal dates.
    """
    blade_keys = ["wtg_id", "blade"]
    normalized_blade = upper(trim("blade")).alias("blade")
    exploded_blade = explode(lit(list(BLADES))).alias("blade")
    renewals = (
        filter_renewals(repairs)
        .groupBy("wtg_id", normalized_blade)
        .agg(collect_set("repair_date").alias("cuts"))
    )
    blades = turbines.select("wtg_id", exploded_blade).join(
        renewals, blade_keys, "left"
    )
    blades = blades.withColumn("cuts", sort_array(coalesce("cuts", array())))

    blade_wear = daily_wear(filter_attributable_readings(telemetry), ["wtg_id"]).select(
        "*", exploded_blade
    )
    blade_severity = (
        defects.filter(has_valid_severity() & all_not_null("inspect_date"))
        .groupBy("wtg_id", normalized_blade, col("inspect_date").alias("reading_day"))
        .agg(F.max("severity").alias("max_severity"))
    )
    n_prior_renewals = size(
        F.filter("cuts", lambda renewal_date: renewal_date < col("reading_day"))
    )
    totals = (
        union_by_name([blade_wear, blade_severity])
        .join(blades, blade_keys)
        .groupBy(*blade_keys, (n_prior_renewals + 1).alias("period_no"))
        .agg(
            *[F.sum(name).alias(name) for name in WEAR_SUMS],
            F.max("max_severity").alias("max_severity"),
        )
    )

    periods = blades.withColumn(
        "period_no", explode(sequence(lit(1), size("cuts") + 1))
    )
    return add_rain_wind(
        periods.join(totals, [*blade_keys, "period_no"], "left"), turbines, models
    ).select(
        *blade_keys,
        "period_no",
        get("cuts", col("period_no") - 2).alias("start_date"),
        get("cuts", col("period_no") - 1).alias("end_date"),
        coalesce("n_readings", lit(0)).alias("n_readings"),
        "turbulence_turbine",
        "rain_wind",
        "max_severity",
    )


def attach_price(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``price_per_mwh`` effective at each row's ``site`` on its ``reading_day``. ``daily`` is read twice.

    Prices are forward-filled per site. Null or NaN prices are ignored, and the last one published for a day is
    used. The window sorts only a site's distinct days, not all of its rows.
    """
    join_keys = ["site", "reading_day"]
    latest_prices = (
        prices.filter(all_not_null("site", "valid_from", nan_to_null("price_per_mwh")))
        .groupBy("site", col("valid_from").alias("reading_day"))
        .agg(max_by("price_per_mwh", "price_id").alias("price_per_mwh"))
    )
    calendar = (
        daily.select(*join_keys).distinct().join(latest_prices, join_keys, "full")
    )
    filled_price = last("price_per_mwh", ignorenulls=True).over(
        Window.partitionBy("site").orderBy("reading_day")
    )
    return daily.join(
        broadcast_if_small(
            materialize(calendar.withColumn("price_per_mwh", filled_price))
        ),
        join_keys,
        "left",
    )


def repair_outcomes(
    repairs: DataFrame,
    telemetry: DataFrame,
    turbines: DataFrame,
    prices: DataFrame,
    defects: DataFrame,
) -> DataFrame:
    """Compute cost, before/after output and severity, and payback period per turbine and renewal date.

    Output is measured against the turbine's own first-year power curve, in the 365 days on either side of the
    repair date. ``annual_gain`` values the change in that ratio at post-repair prices.
    """
    keys = ["wtg_id", "repair_date"]
    repair_date = col("repair_date")
    renewals = (
        filter_renewals(repairs)
        .groupBy(*keys)
        .agg(F.sum(nan_to_null("cost")).alias("cost"))
    )

    sum_cols = ["n_readings", "actual_kwh", "expected_kwh"]
    grouped = performance_after_first_year(telemetry, turbines, ["site"]).groupBy(
        "wtg_id", "site", "reading_day"
    )
    daily = attach_price(
        materialize(grouped.agg(*[F.sum(name).alias(name) for name in sum_cols])),
        prices,
    ).withColumns(
        {
            "n_priced": when(all_not_null("price_per_mwh"), col("n_readings")),
            "expected_revenue": col("expected_kwh") * col("price_per_mwh") / 1000,
        }
    )
    periods = renewals.select(*keys, explode(lit(["before", "after"])).alias("side"))
    period_start = when(
        col("side") == "before", repair_date - COMPARISON_WINDOW_DAYS
    ).otherwise(repair_date + 1)
    periods = periods.withColumns(
        {"opens": period_start, "closes": period_start + COMPARISON_WINDOW_DAYS}
    )
    totals = period_totals(
        periods,
        daily,
        ["wtg_id"],
        [*sum_cols, "n_priced", "expected_revenue"],
        "opens",
        "closes",
    )

    is_comparable = col("expected_kwh") * SLOTS_PER_HOUR > NEGLIGIBLE_THRESHOLD
    metrics = struct(
        col("n_readings").cast("long").alias("n"),
        when(is_comparable, col("actual_kwh") / col("expected_kwh")).alias("ratio"),
        try_divide(col("expected_revenue") * SLOTS_PER_HOUR, "n_priced").alias(
            "revenue_per_hour"
        ),
    )
    pivoted = totals.groupBy(*keys).agg(
        *[
            F.max(when(col("side") == side, metrics)).alias(side)
            for side in ("before", "after")
        ]
    )
    gain = (
        (col("after.ratio") - col("before.ratio"))
        * col("after.revenue_per_hour")
        * RUNNING_HOURS_PER_YEAR
    )
    gain = zero_if_negligible(gain, 0.01)
    return _with_severities(renewals.join(pivoted, keys), defects).select(
        *keys,
        "cost",
        *[
            col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in ("n", "ratio")
            for side in ("before", "after")
        ],
        gain.alias("annual_gain"),
        when((col("cost") > 0) & (gain > 0), col("cost") / gain).alias("payback_years"),
        "severity_before",
        "severity_after",
    )


def _with_severities(renewals: DataFrame, defects: DataFrame) -> DataFrame:
    """Add the turbine's mean severity at its last inspection on or before the repair date, and its first after it."""
    inspections = severity_history(defects).select("wtg_id", "inspect_date", "severity")
    day = coalesce("repair_date", "inspect_date")
    is_repair = all_not_null("repair_date")

    def fill_severity(*order_by: Column) -> Column:
        return last("severity", ignorenulls=True).over(
            Window.partitionBy("wtg_id").orderBy(*order_by)
        )

    severities = {
        "severity_before": fill_severity(day, is_repair),
        "severity_after": fill_severity(day.desc(), is_repair.desc()),
    }
    return (
        union_by_name([renewals, inspections]).withColumns(severities).filter(is_repair)
    )
