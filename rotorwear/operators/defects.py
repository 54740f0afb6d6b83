"""Filter, validate and label blade defects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, get, isnan, lit, when

from rotorwear.functions.values import all_not_null, nan_to_null, normalize_text
from rotorwear.operators.registers import attach_rotor, attach_model_specs
from rotorwear.schemas import require_columns
from rotorwear.session import broadcast_if_small, materialize

# The common severity scale.
SEVERITY_NAMES = {
    1: "Cosmetic Damage",
    2: "Some Spotting",
    3: "Gel Coat Damage",
    4: "Fiberglass Damage",
    5: "Structural Damage",
}
COSMETIC = 1
AFFECTS_PERFORMANCE = 3
NEEDS_REVIEW = 4
STRUCTURAL = 5

ROOT_ZONE_M = 20
NON_EROSION_TYPES = ("cosmetic", "lightning")
LABEL_KEYS = ("site", "inspect_date", "wpp_id", "wtg_id")


def has_valid_severity() -> Column:
    """Return whether a defect's severity is within the common 1-5 scale."""
    return col("severity").between(COSMETIC, STRUCTURAL)


def shows_wear(
    severity_threshold: int = COSMETIC, distance_threshold: float = ROOT_ZONE_M
) -> Column:
    """Return whether a defect is more than cosmetic and beyond the slow-moving root. Null and NaN never match."""
    distance = col("defect_distance")
    return (
        (col("severity") > severity_threshold)
        & (distance > distance_threshold)
        & ~isnan(distance)
    )


def filter_defects(
    defects: DataFrame,
    severity_threshold: int = COSMETIC,
    distance_threshold: float = ROOT_ZONE_M,
) -> DataFrame:
    """Filter to the defects that contribute to a label; see :func:`shows_wear`."""
    require_columns(defects, ["severity", "defect_distance"], "inspections")
    return defects.filter(shows_wear(severity_threshold, distance_threshold))


def distinct_defects(defects: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate defects, keeping the given columns. Rows that share a ``defect_id`` are assumed identical."""
    return defects.select("defect_id", *columns).distinct()


def distinct_sites(defects: DataFrame) -> DataFrame:
    """Return the distinct inspected sites, without normalizing their names."""
    return defects.select("site").filter(all_not_null("site")).distinct()


def inspection_visits(defects: DataFrame) -> DataFrame:
    """Return one row per turbine and inspection date."""
    return (
        defects.select("wtg_id", "inspect_date")
        .filter(all_not_null("wtg_id", "inspect_date"))
        .distinct()
    )


def inspection_severity(defects: DataFrame) -> DataFrame:
    """Build the labels: mean severity and count of wear defects per inspection with a non-null site."""
    wear_defects = filter_defects(
        require_columns(defects, LABEL_KEYS, "inspections")
    ).filter(all_not_null("site"))
    return wear_defects.groupBy(*LABEL_KEYS).agg(
        avg("severity").alias("severity"), count("*").alias("n_defects")
    )


def is_leading_edge_wear() -> Column:
    """Return whether a defect is on the leading edge and is neither cosmetic nor lightning damage."""
    defect_type = normalize_text("defect_type")
    return (
        (normalize_text("blade_edge") == "leading")
        & (defect_type.isNull() | ~defect_type.isin(*NON_EROSION_TYPES))
        & (col("severity") > COSMETIC)
    )


def erosion_defects(
    defects: DataFrame, turbines: DataFrame, models: DataFrame, min_span: float = 0.5
) -> DataFrame:
    """Filter to outer-blade leading-edge wear and add ``span_share``, its position from root (0) to tip (1)."""
    with_rotor = attach_rotor(defects.filter(is_leading_edge_wear()), turbines, models)
    radius = nan_to_null("rotor_diameter_m") / 2
    span_share = when(radius > 0, nan_to_null("defect_distance") / radius)
    return with_rotor.select(*defects.columns, span_share.alias("span_share")).filter(
        col("span_share") >= min_span
    )


def label_severity(defects: DataFrame) -> DataFrame:
    """Add the severity name and the performance impact and review flags; all null for an invalid severity."""
    score = when(has_valid_severity(), col("severity"))
    return defects.withColumns(
        {
            "severity_name": get(lit(list(SEVERITY_NAMES.values())), score - COSMETIC),
            "performance_impact": score >= AFFECTS_PERFORMANCE,
            "needs_review": score >= NEEDS_REVIEW,
        }
    )


def uninspected_turbines(turbines: DataFrame, defects: DataFrame) -> DataFrame:
    """Return the turbines with no defect records of any kind."""
    return turbines.join(defects.select("wtg_id").distinct(), "wtg_id", "left_anti")


def check_defects(
    defects: DataFrame, turbines: DataFrame, models: DataFrame, farms: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed validation rules; empty for a valid defect."""
    require_columns(
        defects,
        ["defect_id", *LABEL_KEYS, "severity", "defect_distance"],
        "inspections",
    )
    known_turbines = turbines.select(
        "wtg_id", "wtg_model_id", lit(True).alias("turbine_listed")
    )
    known_sites = broadcast_if_small(
        materialize(farms.select("site", lit(True).alias("site_listed")).distinct())
    )
    with_specs = attach_model_specs(
        defects.join(known_turbines, "wtg_id", "left"), models
    )
    enriched = with_specs.join(known_sites, "site", "left")

    distance = nan_to_null("defect_distance")
    rules = {
        "missing_key": ~all_not_null("site", "inspect_date", "wtg_id"),
        "bad_severity": col("severity").isNull() | ~has_valid_severity(),
        "bad_distance": distance.isNull() | (distance < 0),
        "beyond_tip": (distance >= 0)
        & (distance > nan_to_null("rotor_diameter_m") / 2),
        "unknown_turbine": col("wtg_id").isNotNull() & col("turbine_listed").isNull(),
        "unknown_site": col("site").isNotNull() & col("site_listed").isNull(),
    }
    reasons = concat_ws(
        ",", *[when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return enriched.select(*defects.columns, reasons.alias("reasons"))
