"""Blade inspection reports."""

from pyspark.sql import DataFrame, SparkSession

from rotorwear.operators import contractors, defect_summaries, defects
from rotorwear.operators.registers import attach_farm
from rotorwear.sources.fleet import FleetData


def inspection_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inspection's label: the mean severity of its non-cosmetic defects away from the blade root."""
    return defects.inspection_severity(FleetData(spark, data_dir).inspections)


def erosion_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leading-edge defects on the outer half of the blade, excluding cosmetic and lightning damage."""
    data = FleetData(spark, data_dir)
    erosion_df = defects.erosion_defects(
        data.inspections, data.turbines, data.turbine_models
    )
    return erosion_df.select(
        "defect_id", *defects.LABEL_KEYS, "severity", "defect_distance", "span_share"
    )


def label_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each defect's severity name and flags for performance impact and manual review."""
    return defects.label_severity(
        FleetData(spark, data_dir).inspections.select("defect_id", "wtg_id", "severity")
    )


def harmonize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each contractor's scores to the common severity scale and flag unmapped scores."""
    data = FleetData(spark, data_dir)
    reports = data.contractor_reports.select(
        "report_id", "defect_id", "contractor", "raw_score"
    )
    return contractors.harmonize_scores(reports, data.score_map)


def contractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the common scale by measuring agreement between each contractor's mapped and recorded scores."""
    data = FleetData(spark, data_dir)
    scored_reports = contractors.add_common_score(
        data.contractor_reports, data.score_map
    )
    return contractors.contractor_agreement(data.inspections, scored_reports)


def uninspected_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered turbines that have no inspection record, with their sites."""
    data = FleetData(spark, data_dir)
    turbines_with_site = attach_farm(
        defects.uninspected_turbines(data.turbines, data.inspections),
        data.farms,
        "site",
    )
    return turbines_with_site.select(
        "wtg_id", "wpp_id", "site", "wtg_model_id", "cod_date"
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of defects at each severity level."""
    return defect_summaries.severity_distribution(
        FleetData(spark, data_dir).inspections
    )


def fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects, turbines, farms and inspections per inspected site, with a fleet-wide rollup."""
    return defect_summaries.fleet_coverage(FleetData(spark, data_dir).inspections)


def defect_positions(
    spark: SparkSession, data_dir: str, bin_width_m: int = 2
) -> DataFrame:
    """Compute a histogram of defect positions along the blade for each defect type."""
    return defect_summaries.defect_positions(
        FleetData(spark, data_dir).inspections, bin_width_m
    )


def turbine_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each turbine's defects by severity, for display on a fleet map."""
    return defect_summaries.turbine_severity_mix(FleetData(spark, data_dir).inspections)


def repair_priority(
    spark: SparkSession, data_dir: str, per_site: int = 10
) -> DataFrame:
    """Return the top ``per_site`` turbines at each site, ranked by damage at their latest inspection."""
    return defect_summaries.repair_priority(
        FleetData(spark, data_dir).inspections, per_site
    )


def wear_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's annual severity increase and extrapolate the years until structural damage."""
    return defect_summaries.wear_rate(FleetData(spark, data_dir).inspections)
