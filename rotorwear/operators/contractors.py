"""Map inspection contractors' scores to the common severity scale and upsert them into the defect table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rotorwear.functions.values import all_not_null, nan_to_null, normalize_text
from rotorwear.operators.defects import distinct_defects, has_valid_severity
from rotorwear.operators.registers import attach_farm, attach_turbine

# Identify the source report of a stored defect's score; null until a report has been merged.
REPORT_VERSION_COLUMNS = {"delivered_ts": "timestamp_ntz", "report_id": "bigint"}


def add_common_score(reports: DataFrame, score_map: DataFrame) -> DataFrame:
    """Normalize each report's contractor and raw score, and look up its ``severity``. Supports streaming."""
    cleaned = reports.withColumns(
        {
            "contractor": normalize_text("contractor"),
            "raw_score": normalize_text("raw_score"),
        }
    )
    return cleaned.join(
        score_map.select("contractor", "raw_score", "severity"),
        ["contractor", "raw_score"],
        "left",
    )


def harmonize_scores(reports: DataFrame, score_map: DataFrame) -> DataFrame:
    """Add ``severity`` and ``map_status``: 'mapped', 'unknown_contractor' or 'unknown_score'."""
    known_contractors = score_map.select(
        "contractor", lit(True).alias("contractor_known")
    ).distinct()
    status = (
        when(col("severity").isNotNull(), "mapped")
        .when(col("contractor_known"), "unknown_score")
        .otherwise("unknown_contractor")
    )
    scored = add_common_score(reports, score_map).join(
        known_contractors, "contractor", "left"
    )
    return scored.select(*reports.columns, "severity", status.alias("map_status"))


def is_usable() -> Column:
    """Return whether a report has a ``defect_id`` and a mapped severity."""
    return all_not_null("defect_id", "severity")


def unusable_reports(harmonized: DataFrame) -> DataFrame:
    """Return the reports that cannot be merged, each with a rejection ``reason``."""
    reason = when(col("defect_id").isNull(), "no_defect_id").otherwise(
        col("map_status")
    )
    return (
        harmonized.filter(~is_usable()).withColumn("reason", reason).drop("map_status")
    )


def get_latest_reports(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each defect's latest usable report by delivery time, with ``n_reports``. Supports streaming."""
    latest = F.max(struct(*REPORT_VERSION_COLUMNS, *columns)).alias("latest")
    grouped = (
        scored.filter(is_usable())
        .groupBy("defect_id")
        .agg(latest, F.count("*").alias("n_reports"))
    )
    return grouped.select("defect_id", "latest.*", "n_reports")


def contractor_agreement(defects: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare each contractor's scores for existing defects with the recorded scores.

    A ``mean_shift`` far from 0 indicates that the contractor's score mapping should be reviewed.
    """
    recorded = (
        distinct_defects(defects, "severity")
        .filter(has_valid_severity())
        .withColumnRenamed("severity", "recorded")
    )
    score_counts = (
        scored.filter(is_usable())
        .groupBy("defect_id", "contractor", "severity")
        .count()
    )
    score_diff = col("severity") - col("recorded")
    count = col("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("int") * count) / F.sum(count)

    return (
        score_counts.join(recorded, "defect_id")
        .groupBy("contractor")
        .agg(
            F.sum(count).alias("n_rescored"),
            weighted_mean(score_diff == 0).alias("same_share"),
            weighted_mean(F.abs(score_diff) <= 1).alias("within_one_share"),
            weighted_mean(score_diff).alias("mean_shift"),
        )
    )


def upsert_reports(
    defects: DataFrame, scored: DataFrame, turbines: DataFrame, farms: DataFrame
) -> DataFrame:
    """Upsert scored reports into a deduplicated defect table that has the :data:`REPORT_VERSION_COLUMNS`.

    For an existing defect, only the score and version are updated, and only if the report is newer than
    the last one merged, so reports may arrive out of order. A new defect is inserted with its
    turbine's farm and site. Adds ``merge_action``, and ``restamped`` to flag rows where a report was applied.
    """
    report_columns = [
        "severity",
        "wtg_id",
        "inspect_date",
        "defect_distance",
        "contractor",
    ]
    enriched = attach_farm(
        attach_turbine(get_latest_reports(scored, report_columns), turbines, "wpp_id"),
        farms,
        "site",
    )
    merge_columns = [
        name
        for name in defects.columns
        if name in enriched.columns and name != "defect_id"
    ]
    incoming = enriched.select("defect_id", struct(*merge_columns).alias("report"))
    joined = defects.withColumn("known", lit(True)).join(incoming, "defect_id", "full")

    is_new = col("known").isNull()
    report_is_newer = struct(
        *[col(f"report.{name}") for name in REPORT_VERSION_COLUMNS]
    ) > struct(*REPORT_VERSION_COLUMNS)
    severity_changed = report_is_newer & ~col("report.severity").eqNullSafe(
        col("severity")
    )

    def merge_value(name: str) -> Column:
        use_report = (
            report_is_newer if name in ("severity", *REPORT_VERSION_COLUMNS) else is_new
        )
        return when(use_report, col(f"report.{name}")).otherwise(col(name))

    outcome = {
        "merge_action": when(is_new, "inserted")
        .when(severity_changed, "updated")
        .otherwise("kept"),
        "restamped": report_is_newer,
    }
    result = joined.withColumns(
        {**{name: merge_value(name) for name in merge_columns}, **outcome}
    ).drop("known", "report")
    return result.withColumn("defect_distance", nan_to_null("defect_distance"))
