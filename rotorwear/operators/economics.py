"""Estimate revenue losses from blade erosion and the payback period of repairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from rotorwear.functions.clock import DAYS_PER_YEAR
from rotorwear.functions.values import all_not_null, nan_to_null
from rotorwear.operators.defects import (
    AFFECTS_PERFORMANCE,
    COSMETIC,
    STRUCTURAL,
    is_leading_edge_wear,
    has_valid_severity,
)
from rotorwear.operators.frames import join_null_safe
from rotorwear.operators.power import performance_after_first_year, performance_ratio
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.session import materialize

BLADES = ("A", "B", "C")


@dataclass(frozen=True)
class RepairEconomics:
    """Cost model parameters, with all prices in the same currency. The defaults are illustrative; pass your own.

    ``blade_costs`` holds the per-blade repair costs for gel coat, fiberglass and structural damage.
    ``prior_readings`` is the number of readings at which a turbine's measured loss and its peer group's
    loss have equal weight.
    """

    price_per_mwh: float = 50.0
    call_out_cost: float = 2_000.0
    blade_costs: tuple[float, float, float] = (1_500.0, 4_000.0, 12_000.0)
    down_days_per_blade: float = 1.0
    repair_lasts_years: float = 5.0
    prior_readings: int = 500


def latest_erosion(defects: DataFrame) -> DataFrame:
    """Return the maximum leading-edge severity and impaired blade count from each turbine's latest inspection."""
    score = when(
        is_leading_edge_wear() & has_valid_severity(), col("severity")
    ).otherwise(COSMETIC)
    is_impaired = score >= AFFECTS_PERFORMANCE
    n_known_blades = sum(
        (count_if(is_impaired & (col("blade") == blade)) > 0).cast("int")
        for blade in BLADES
    )
    n_blades = greatest(n_known_blades, F.max(is_impaired.cast("int")))
    visits = (
        defects.filter(all_not_null("wtg_id", "inspect_date"))
        .groupBy("wtg_id", "inspect_date")
        .agg(F.max(score).alias("erosion_severity"), n_blades.alias("n_blades"))
    )
    latest = visits.groupBy("wtg_id").agg(
        F.max(struct("inspect_date", "erosion_severity", "n_blades")).alias("last")
    )
    return latest.select("wtg_id", "last.*")


def erosion_losses(
    telemetry: DataFrame,
    turbines: DataFrame,
    defects: DataFrame,
    economics: RepairEconomics = RepairEconomics(),
) -> DataFrame:
    """Estimate each registered turbine's annual output and the share of potential output lost to erosion.

    ``measured_loss`` is the shortfall against the turbine's own first-year power curve. It is noisy for small
    samples, so ``loss_share`` shrinks it towards the pooled loss of all turbines with the same severity.
    Turbines inspected and found healthy have zero erosion loss. Their pooled loss has other causes
    that a repair cannot fix, so it is subtracted as a baseline from every other turbine's loss.
    """
    annual_mwh = avg(nan_to_null("power_kw")) * 24 * DAYS_PER_YEAR / 1000
    annual_output = (
        filter_attributable_readings(telemetry)
        .groupBy("wtg_id")
        .agg(annual_mwh.alias("annual_mwh"))
    )
    energy_aggs = [
        F.sum(name).alias(name) for name in ("n_readings", "actual_kwh", "expected_kwh")
    ]
    performance = (
        performance_after_first_year(telemetry, turbines)
        .groupBy("wtg_id")
        .agg(*energy_aggs)
    )
    fleet = turbines.select("wtg_id")
    for metrics in (annual_output, performance, latest_erosion(defects)):
        fleet = fleet.join(metrics, "wtg_id", "left")
    fleet = materialize(fleet.withColumn("measured_loss", 1 - performance_ratio()))

    # Safe to broadcast: one row per severity level, plus one for uninspected turbines.
    pooled_loss = coalesce(1 - performance_ratio(), lit(0.0)).alias("peer_loss")
    peers = broadcast(
        fleet.groupBy("erosion_severity")
        .agg(*energy_aggs)
        .select("erosion_severity", pooled_loss)
    )
    weight = col("n_readings") / (col("n_readings") + economics.prior_readings)
    blended_loss = coalesce(
        weight * col("measured_loss") + (1 - weight) * col("peer_loss"), "peer_loss"
    )
    is_healthy = col("erosion_severity") < AFFECTS_PERFORMANCE
    (baseline_loss,) = (
        fleet.filter(is_healthy).agg(*energy_aggs).select(pooled_loss).first()
    )
    loss = (
        when(is_healthy, 0.0)
        .otherwise(greatest(blended_loss - baseline_loss, lit(0.0)))
        .alias("loss_share")
    )
    return join_null_safe(fleet, peers, ["erosion_severity"]).select(
        "wtg_id",
        "inspect_date",
        "erosion_severity",
        "n_blades",
        "annual_mwh",
        "measured_loss",
        loss,
    )


def repair_payback(
    losses: DataFrame, economics: RepairEconomics = RepairEconomics()
) -> DataFrame:
    """Add lost revenue, repair cost, payback period and a recommendation to :func:`erosion_losses`.

    ``advice`` is 'repair_now' for structural damage, regardless of cost; 'repair' if the repair pays back
    within its lifetime; 'inspect' if it would for an uninspected turbine, assuming gel coat damage on all
    three blades; 'no_data' if there are no power readings; and 'monitor' otherwise.
    """
    severity = coalesce("erosion_severity", lit(AFFECTS_PERFORMANCE))
    revenue = when(col("annual_mwh") < 0, 0.0).otherwise(
        col("annual_mwh") * economics.price_per_mwh
    )
    lost_revenue = when(
        col("loss_share") < 1, revenue * col("loss_share") / (1 - col("loss_share"))
    )
    downtime_cost = (
        coalesce(revenue, lit(0.0)) * economics.down_days_per_blade / DAYS_PER_YEAR
    )
    cost_per_blade = (
        get(lit(list(economics.blade_costs)), severity - AFFECTS_PERFORMANCE)
        + downtime_cost
    )
    with_costs = losses.withColumns(
        {
            "lost_revenue_per_year": lost_revenue,
            "repair_cost": economics.call_out_cost
            + cost_per_blade * coalesce("n_blades", lit(len(BLADES))),
        }
    ).withColumn("payback_years", try_divide("repair_cost", "lost_revenue_per_year"))

    is_cost_effective = coalesce(
        col("payback_years") <= economics.repair_lasts_years, lit(False)
    )
    advice = (
        when(col("erosion_severity") == STRUCTURAL, "repair_now")
        .when(is_cost_effective & col("erosion_severity").isNotNull(), "repair")
        .when(is_cost_effective, "inspect")
        .when(col("annual_mwh").isNull(), "no_data")
        .otherwise("monitor")
    )
    return with_costs.withColumns({"repair_pays": is_cost_effective, "advice": advice})
