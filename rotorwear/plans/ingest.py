"""Jobs that validate, clean and merge incoming data.

Invalid records are written to a ``quarantined_*`` table with the rejection reason. Output names never
collide with inputs or with another job's outputs, so they can all share one directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from rotorwear.functions.values import all_not_null, or_zero
from rotorwear.operators.contractors import (
    REPORT_VERSION_COLUMNS,
    harmonize_scores,
    is_usable,
    upsert_reports,
    unusable_reports,
)
from rotorwear.operators.defects import check_defects
from rotorwear.operators.frames import (
    ensure_column,
    replace_nan_with_null,
    require_unique,
    union_by_name,
)
from rotorwear.operators.readings import CHANNELS, compact_readings
from rotorwear.operators.registers import upsert_register_lines
from rotorwear.schemas import (
    CONTRACTOR_REPORTS,
    INSPECTIONS,
    TURBINES,
    Columns,
    require_columns,
)
from rotorwear.session import materialize, new_run_folder
from rotorwear.sources import files
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.keyed_table import KeyedTable
from rotorwear.sources.registers import USABLE_STATUSES, parse_register_lines
from rotorwear.sources.site_datasets import scan_telemetry
from rotorwear.sources.site_folders import site_key
from rotorwear.sources.stores import ParquetStore


class MergedTables:
    """Target tables of the upsert jobs, stored under an output directory for downstream jobs to read."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, schema: Columns, key: str) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/{name}", schema, [key])

        self.defects = open_table(
            "merged_inspections",
            INSPECTIONS | REPORT_VERSION_COLUMNS | {"merge_action": "string"},
            "defect_id",
        )
        self.quarantined_reports = open_table(
            "quarantined_reports",
            CONTRACTOR_REPORTS | {"reason": "string"},
            "report_id",
        )
        self.turbines = open_table(
            "merged_turbines", TURBINES | {"merge_action": "string"}, "wtg_id"
        )


def site_dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-site datasets in ``telemetry/`` as one table and summarize the readings by site."""
    return (
        scan_telemetry(spark, f"{data_dir}/telemetry")
        .groupBy("site")
        .agg(
            count("*").alias("n_readings"),
            count_if(col("reading_ts").isNull()).alias("n_undated"),
            count_distinct("wtg_id").alias("n_turbines"),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            bool_or("has_rainfall").alias("has_rainfall"),
            F.sum(or_zero("rainfall")).alias("rainfall_sum"),
        )
    )


def telemetry_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent and corrected readings by turbine and timestamp, and write them partitioned by site.

    The ``current_readings`` table retains all columns so that any job can use it as telemetry input. The
    returned DataFrame includes only the wear channels and reading metadata.
    """
    store = ParquetStore(
        spark, output_dir or new_run_folder(spark, "telemetry_deduplicate")
    )
    telemetry = ensure_column(FleetData(spark, data_dir).telemetry, default=None)
    reason = when(col("wtg_id").isNull(), "no_turbine").otherwise("no_time")
    null_key_df = telemetry.filter(~all_not_null("wtg_id", "reading_ts"))
    store.write(null_key_df.withColumn("reason", reason), "quarantined_readings")

    deduplicated_df = replace_nan_with_null(compact_readings(telemetry)).withColumn(
        "site_key", site_key("site")
    )
    writer = files.overwriting(deduplicated_df).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("site_key").parquet(store.path("current_readings"))
    latest_readings = spark.read.schema(deduplicated_df.schema).parquet(
        store.path("current_readings")
    )
    return latest_readings.select(
        "wtg_id",
        "reading_ts",
        "reading_id",
        "site",
        "wpp_id",
        *CHANNELS,
        "received_ts",
        "n_versions",
        "n_rows",
    )


def inspections_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate defects against their schema and the registers. Write valid rows; quarantine and return the rest."""
    store = ParquetStore(
        spark, output_dir or new_run_folder(spark, "inspections_validate")
    )
    data = FleetData(spark, data_dir)
    checked_df = check_defects(
        data.inspections, data.turbines, data.turbine_models, data.farms
    )
    store.write(
        checked_df.filter(col("reasons") == "").drop("reasons"), "valid_inspections"
    )
    rejected_df = store.write(
        checked_df.filter(col("reasons") != ""), "quarantined_inspections"
    )
    return rejected_df.select(
        "defect_id", "site", "inspect_date", "wtg_id", "severity", "reasons"
    )


def inspections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map contractor reports to the common severity scale and upsert them into a stored copy of the defect table.

    The first run initializes the table from ``inspections``; later runs write only the defects to which a
    report is applied. ``merge_action`` records the effect of the last report applied to each defect. A
    quarantined report is released if it is reprocessed after its score has been added to the score map.
    """
    output_dir = output_dir or new_run_folder(spark, "inspections_merge")
    data = FleetData(spark, data_dir)
    reports = harmonize_scores(data.contractor_reports, data.score_map)
    merged_tables = MergedTables(spark, output_dir)
    table = merged_tables.defects
    quarantine = merged_tables.quarantined_reports

    released_reports = reports.filter(is_usable()).join(
        quarantine.read(), "report_id", "left_semi"
    )
    quarantine.upsert(
        quarantine.next_version(),
        union_by_name([unusable_reports(reports), released_reports]),
        remove=is_usable(),
    )

    if table.last_version() is None:
        defects = require_columns(
            data.inspections, INSPECTIONS, "inspections"
        ).dropDuplicates(["defect_id"])
        unversioned_defects = defects.withColumns(
            {
                name: lit(None).cast(dtype)
                for name, dtype in REPORT_VERSION_COLUMNS.items()
            }
        )
        changes = upsert_reports(
            unversioned_defects, reports, data.turbines, data.farms
        )
    else:
        matched_defects = table.read(matching=reports.select("defect_id").distinct())
        changes = upsert_reports(
            matched_defects, reports, data.turbines, data.farms
        ).filter("restamped")
    table.upsert(table.next_version(), changes)
    return table.read().select(
        "defect_id",
        "site",
        "inspect_date",
        "wpp_id",
        "wtg_id",
        "severity",
        "defect_distance",
        "merge_action",
    )


def register_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the turbine register CSV, quarantining lines that are malformed or lack a key along with their raw text."""
    store = ParquetStore(
        spark, output_dir or new_run_folder(spark, "register_csv_load")
    )
    parsed_df = materialize(
        parse_register_lines(FleetData(spark, data_dir).register_lines)
    )
    is_usable_line = col("line_status").isin(*USABLE_STATUSES)
    store.write(
        parsed_df.filter(~is_usable_line).select(
            "line_id", "file_name", "line_text", "line_status"
        ),
        "quarantined_lines",
    )
    store.write(parsed_df.filter(is_usable_line).drop("line_text"), "register_entries")
    return parsed_df.drop("line_text")


def register_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV corrections and additions into a stored copy of the turbine register.

    The first run initializes the table from ``turbines``; later runs write only new or changed turbines.
    """
    output_dir = output_dir or new_run_folder(spark, "register_upsert")
    data = FleetData(spark, data_dir)
    lines = materialize(parse_register_lines(data.register_lines)).filter(
        col("line_status").isin(*USABLE_STATUSES)
    )
    table = MergedTables(spark, output_dir).turbines
    is_first_run = table.last_version() is None
    merged_df = materialize(
        upsert_register_lines(data.turbines if is_first_run else table.read(), lines)
    )
    require_unique(merged_df, "wtg_id", "the turbine register")
    table.upsert(
        table.next_version(),
        merged_df if is_first_run else merged_df.filter(col("merge_action") != "kept"),
    )
    return table.read()
