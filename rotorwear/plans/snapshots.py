"""Jobs that build and save the wear snapshot.

An output folder contains ``sites/`` with one CSV output per site, ``fleet/`` with the CSV output of
all sites, and ``site_report/`` with each site's outcome.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from rotorwear.operators import snapshots
from rotorwear.operators.defects import distinct_sites, inspection_severity
from rotorwear.operators.frames import (
    filter_sites,
    replace_nan_with_null,
    union_by_name,
)
from rotorwear.operators.wear import daily_wear
from rotorwear.schemas import ASSET_IDS, INSPECTIONS, SNAPSHOT, require_columns
from rotorwear.session import (
    materialize,
    new_run_folder,
    map_concurrently,
    run_actions_concurrently,
)
from rotorwear.sources import files
from rotorwear.sources.fleet import FleetData, Inputs
from rotorwear.sources.keyed_table import KeyedTable
from rotorwear.sources.site_folders import site_folder
from rotorwear.sources.snapshot_csv import (
    scan_site_csv,
    scan_snapshot_csv,
    write_site_csv,
    write_snapshot_csv,
)

log = logging.getLogger(__name__)

SITE_REPORT_SCHEMA = {
    "site": "string",
    "outcome": "string",
    "n_labels": "bigint",
    "n_rows": "bigint",
}

_TIMESTAMPED_DEFECTS_SCHEMA = INSPECTIONS | {
    "severity": "double",
    "inspect_date": "timestamp_ntz",
    "inspect_ts": "timestamp_ntz",
}


def fleet_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save a snapshot of each turbine's cumulative wear before each inspection.

    All sites are built in one plan and all existing outputs are overwritten. A site without telemetry
    is skipped and reported.
    """
    output_dir = output_dir or new_run_folder(spark, "fleet_snapshot")
    data = FleetData(spark, data_dir)
    defects = _load_inspections(data)
    snapshot, report = _build_site_snapshots(
        data, defects, data.telemetry_covering(distinct_sites(defects))
    )
    run_actions_concurrently(
        spark,
        lambda: write_site_csv(snapshot, f"{output_dir}/sites"),
        lambda: write_snapshot_csv(snapshot, f"{output_dir}/fleet"),
        lambda: write_snapshot_csv(
            _materialize_and_log_skipped(report), f"{output_dir}/site_report"
        ),
    )
    return snapshot


def export_snapshot(
    spark: SparkSession,
    inspections: str,
    telemetry: str,
    turbines: str,
    turbine_models: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the fleet snapshot directly from source system exports, given one path per table.

    IDs may be strings and severities floating-point. ``inspect_ts`` (or ``inspect_date`` as a fallback) may include a
    time of day: two inspections on one day then produce two rows, each including that day's earlier readings.
    """
    paths = {
        "inspections": inspections,
        "telemetry": telemetry,
        "turbines": turbines,
        "turbine_models": turbine_models,
    }
    data = FleetData(spark, Inputs(paths=paths))
    defects = require_columns(
        data.table("inspections", _TIMESTAMPED_DEFECTS_SCHEMA),
        ["severity", *ASSET_IDS],
        "inspections",
    )
    if "inspect_ts" not in defects.columns:
        require_columns(defects, ["inspect_date"], "inspections")
        defects = defects.withColumnRenamed("inspect_date", "inspect_ts")
    readings = require_columns(
        data.telemetry_covering(distinct_sites(defects)), ASSET_IDS, "telemetry"
    )
    readings = readings.withColumns(
        {name: col(name).cast(defects.schema[name].dataType) for name in ASSET_IDS}
    )

    dimension_tables = data.turbines, data.turbine_models
    snapshot = materialize(
        snapshots.intraday_snapshot(
            replace_nan_with_null(defects), readings, *dimension_tables
        )
    )
    write_snapshot_csv(
        snapshot, f"{output_dir or new_run_folder(spark, 'export_snapshot')}/fleet"
    )
    return snapshot


def site_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, site: str = "AVO"
) -> DataFrame:
    """Rebuild and save one site's snapshot, leaving the other sites' outputs unchanged."""
    output_dir = output_dir or new_run_folder(spark, "site_snapshot")
    data = FleetData(spark, data_dir)
    defects = filter_sites(_load_inspections(data), [site])
    snapshot = snapshots.fleet_snapshot(
        defects, data.telemetry_of([site]), data.turbines, data.turbine_models
    )
    folder = site_folder(f"{output_dir}/sites", site)
    write_snapshot_csv(snapshot, folder)
    return scan_snapshot_csv(spark, folder, SNAPSHOT)


def resume_fleet_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    sites_per_wave: int = 32,
    max_sites: int | None = None,
) -> DataFrame:
    """Build the fleet snapshot as a resumable job, and return a report of the completed sites.

    Sites are built in batches and marked as completed once their output is fully written. A restart
    builds only the pending sites, overwriting any partial output. ``max_sites`` stops the run
    early, to fit it into a batch window. The fleet output is written once no sites are pending. Start
    each new snapshot in a new ``output_dir``, since completed sites are never rebuilt.
    """
    data = FleetData(spark, data_dir)
    site_root = f"{output_dir}/sites"
    completed = KeyedTable(
        spark, f"{output_dir}/finished_sites", SITE_REPORT_SCHEMA, ["site"]
    )
    defects = _load_inspections(data)
    pending = materialize(
        distinct_sites(defects).join(completed.read(), "site", "left_anti")
    )

    remaining_quota = math.inf if max_sites is None else max_sites
    while batch := _collect_sites(
        pending.orderBy("site").limit(min(sites_per_wave, remaining_quota))
    ):
        snapshot, report = _build_site_snapshots(
            data, filter_sites(defects, batch), data.telemetry_of(batch)
        )
        write_site_csv(snapshot, site_root, keep_other_sites=True)
        report = _materialize_and_log_skipped(report)
        for site in _collect_sites(report.filter(col("n_rows") == 0)):
            if files.exists(spark, site_folder(site_root, site)):
                write_snapshot_csv(
                    filter_sites(snapshot, [site]), site_folder(site_root, site)
                )
        completed.upsert(completed.next_version(), report)
        pending = pending.filter(col("site") > batch[-1])
        remaining_quota = remaining_quota - len(batch)

    if pending.isEmpty():
        saved_snapshot = scan_site_csv(spark, site_root, SNAPSHOT).join(
            completed.read(), "site", "left_semi"
        )
        write_snapshot_csv(saved_snapshot, f"{output_dir}/fleet")
    return completed.read()


def lifetime_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join leading-edge erosion labels to the cumulative wear from commissioning to inspection."""
    data = FleetData(spark, data_dir)
    return snapshots.lifetime_snapshot(
        data.inspections, data.telemetry, data.turbines, data.turbine_models
    )


def wear_between_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wear and the change in severity between consecutive inspections of each turbine."""
    data = FleetData(spark, data_dir)
    return snapshots.wear_between_inspections(
        data.inspections, data.telemetry, data.turbines, data.turbine_models
    )


def _load_inspections(data: FleetData) -> DataFrame:
    return require_columns(data.inspections, ["site"], "inspections")


def _collect_sites(batch_df: DataFrame) -> list[str]:
    return sorted(row.site for row in batch_df.collect())


def _build_site_snapshots(
    data: FleetData, defects: DataFrame, telemetry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized snapshot of the sites in ``defects``, and their outcomes, from one telemetry scan."""
    daily = daily_wear(telemetry, snapshots.SERIES_KEYS)
    labels, daily = map_concurrently(
        data.spark, materialize, [inspection_severity(defects), daily]
    )
    labeled_wear = snapshots.join_labels_to_wear(
        labels, daily, data.turbines, data.turbine_models
    )
    snapshot = materialize(labeled_wear.select(*SNAPSHOT))

    stages = {
        "n_defects": defects,
        "n_days": daily,
        "n_labels": labels,
        "n_rows": snapshot,
    }
    stage_rows = union_by_name(
        df.select("site", lit(stage).alias("stage")) for stage, df in stages.items()
    )
    counts = stage_rows.groupBy("site").agg(
        *[count_if(col("stage") == stage).alias(stage) for stage in stages]
    )
    outcome = (
        when(col("n_days") == 0, "no_telemetry")
        .when(col("n_rows") == 0, "no_rows")
        .otherwise("written")
    )
    inspected_sites = counts.filter(col("site").isNotNull() & (col("n_defects") > 0))
    return snapshot, inspected_sites.withColumn("outcome", outcome).select(
        *SITE_REPORT_SCHEMA
    )


def _materialize_and_log_skipped(report: DataFrame) -> DataFrame:
    """Materialize the site report and log a warning if any sites were skipped."""
    report = materialize(report)
    if examples := [
        row.site
        for row in report.filter(col("outcome") == "no_telemetry")
        .orderBy("site")
        .take(10)
    ]:
        log.warning(
            "The site report lists inspected sites that were skipped for lack of telemetry, like %s",
            examples,
        )
    return report
