"""Jobs that export the warehouse snapshot to external systems and read back the exported data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rotorwear.operators.frames import replace_nan_with_null, require_unique
from rotorwear.schemas import WEAR_ARCHIVE
from rotorwear.session import new_run_folder, is_local_mode
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.snapshot_csv import (
    scan_site_csv,
    scan_snapshot_csv,
    write_site_csv,
    write_snapshot_csv,
)
from rotorwear.sources.stores import Warehouse

WAREHOUSE_URL_CONF_KEY = "spark.rotorwear.warehouse.url"

# Derby ships with Spark. In in-memory mode it opens no port and is only accessible within a single JVM.
_EMBEDDED_WAREHOUSE_URL = "jdbc:derby:memory:rotorwear;create=true"


def snapshot_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the warehouse snapshot as per-site CSVs, union them into a fleet-wide CSV, and read it back."""
    output_dir = output_dir or new_run_folder(spark, "snapshot_csv")
    write_site_csv(
        replace_nan_with_null(FleetData(spark, data_dir).wear_archive),
        f"{output_dir}/sites",
    )
    write_snapshot_csv(
        scan_site_csv(spark, f"{output_dir}/sites", WEAR_ARCHIVE), f"{output_dir}/fleet"
    )
    return scan_snapshot_csv(spark, f"{output_dir}/fleet", WEAR_ARCHIVE)


def warehouse_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "wear-snapshot",
    mode: str = "overwrite",
    append_from: date = date(2016, 1, 1),
) -> DataFrame:
    """Write the snapshot to a JDBC table and read it back.

    Inspections before ``append_from`` are written with save mode ``mode``; the remaining rows are appended.
    The JDBC URL comes from ``url`` or the ``spark.rotorwear.warehouse.url`` config. If neither is set, a
    local-mode session falls back to an in-memory database, which cannot be shared across a cluster.
    """
    warehouse = Warehouse(spark, url or _get_warehouse_url(spark))
    snapshot = replace_nan_with_null(FleetData(spark, data_dir).wear_archive)
    is_before_cutoff = coalesce(col("inspect_date") < lit(append_from), lit(False))
    warehouse.write(snapshot.filter(is_before_cutoff), table, mode)
    loaded_df = warehouse.write(snapshot.filter(~is_before_cutoff), table, "append")
    # Spark retries a task that is lost just after it commits, which would insert duplicate rows.
    require_unique(loaded_df, "archive_id", table)
    return loaded_df


def _get_warehouse_url(spark: SparkSession) -> str:
    url = spark.conf.get(WAREHOUSE_URL_CONF_KEY, None)
    if url is None and not is_local_mode(spark):
        raise ValueError(
            f"Pass the JDBC URL of a database that all executors can reach, or set {WAREHOUSE_URL_CONF_KEY}"
        )
    return url or _EMBEDDED_WAREHOUSE_URL
