"""Tests for readers and writers: round trips, file layouts and error messages."""

import csv
import io
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, input_file_name

from rotorwear.plans import exports, exports_sql, ingest, ingest_sql
from rotorwear.schemas import INSPECTIONS, TELEMETRY, SchemaError, conform_to_schema
from rotorwear.session import create_local_relation
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.keyed_table import KeyedTable, partition_by_day
from rotorwear.sources.registers import parse_register_lines, scan_metadata_csv
from rotorwear.sources.site_datasets import (
    list_site_datasets,
    scan_telemetry,
    write_site_datasets,
)
from rotorwear.sources.site_folders import site_folder
from rotorwear.sources.snapshot_csv import (
    scan_site_csv,
    scan_snapshot_csv,
    union_csv_outputs,
    write_site_csv,
)
from tests.support import assert_matches_sql, assert_same_rows, create_table_df

# Synthetic site names that exercise edge cases in CSV parsing and path handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "\\N",
    '""',
    '"',
    "a,b",
    "\n",
    "x\r\ny",
    "\r",
    "#",
    "\\",
    "é=/..",
    "AVO",
]


def test_site_csv_round_trip_is_lossless(spark, tmp_path):
    schema = {"site": "string", "id": "bigint", "wear": "double", "day": "date"}
    rows = [
        (site, 2**63 - 1 - i, i / 7e300, date(1500, 2, 28))
        for i, site in enumerate(EDGE_CASE_STRINGS)
    ]
    rows.append((None, None, None, None))
    df = create_local_relation(
        spark, rows, "site string, id bigint, wear double, day date"
    )
    root = str(tmp_path)
    for _ in range(2):
        write_site_csv(df, root)
    assert Counter(map(tuple, scan_site_csv(spark, root, schema).collect())) == Counter(
        rows
    )
    for site in ("AVO", "", "é=/..", None):
        assert {
            row.site
            for row in scan_snapshot_csv(
                spark, site_folder(root, site), schema
            ).collect()
        } == {site}


def test_csv_outputs_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("wtg_id,severity\n1,2.5\n")
    (tmp_path / "b.csv").write_text("Severity,extra,WTG_ID,Site\n3.5,x,2,NA\n")
    schema = {"site": "string", "wtg_id": "bigint", "severity": "double"}
    union_df = union_csv_outputs(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], schema
    )
    assert_same_rows(union_df, [(None, 1, 2.5), ("NA", 2, 3.5)])


def test_site_datasets_preserve_rows_and_site_names(spark, odd_fleet, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.site_dataset_inventory(spark, str(tmp_path))
    write_site_datasets(FleetData(spark, odd_fleet).telemetry, f"{tmp_path}/telemetry")
    inventory_df = ingest.site_dataset_inventory(spark, str(tmp_path))
    assert_matches_sql(inventory_df, ingest_sql.SITE_DATASET_INVENTORY, odd_fleet)


def test_site_without_rain_gauges_has_no_rainfall_column(spark, tmp_path):
    root = f"{tmp_path}/telemetry"
    telemetry_df = create_table_df(
        spark,
        "telemetry",
        [{"site": "DRY"}, {"site": "WET", "rainfall": 2.0}, {"site": "WET"}],
    )
    write_site_datasets(telemetry_df, root)

    assert sorted(path.name for path in (tmp_path / "telemetry").glob("*.parquet")) == [
        "DRY_tenAvg.parquet",
        "WET_tenAvg.parquet",
    ]
    assert not {"site", "rainfall"} & set(
        spark.read.parquet(list_site_datasets(spark, root)["DRY"]).columns
    )
    assert_same_rows(
        scan_telemetry(spark, root).select("site", "rainfall", "has_rainfall"),
        [("DRY", 0.0, False), ("WET", 2.0, True), ("WET", None, True)],
    )
    assert all(
        "WET_" in path
        for path in scan_telemetry(spark, root, sites=["WET"]).inputFiles()
    )
    with pytest.raises(FileExistsError):
        write_site_datasets(telemetry_df, root)


@pytest.mark.parametrize("rainfall", [None, 1.0])
def test_null_site_raises_instead_of_dropping_row(spark, tmp_path, rainfall):
    telemetry_df = create_table_df(
        spark,
        "telemetry",
        [{"site": "A", "rainfall": rainfall}, {"site": None, "rainfall": rainfall}],
    )
    with pytest.raises(SparkRuntimeException, match="without a site"):
        write_site_datasets(telemetry_df, f"{tmp_path}/telemetry")


@pytest.mark.parametrize("rainfall", [None, 1.0])
def test_single_partition_site_is_split_across_write_tasks(
    spark, tmp_path, configure, rainfall
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rows = [
        {"reading_id": i, "site": "A", "wtg_id": i, "rainfall": rainfall}
        for i in range(6000)
    ]
    write_site_datasets(
        create_table_df(spark, "telemetry", rows).coalesce(1), f"{tmp_path}/telemetry"
    )

    stored_df = spark.read.parquet(f"{tmp_path}/telemetry/A_tenAvg.parquet")
    ids, paths = zip(*stored_df.select("reading_id", input_file_name()).collect())
    assert sorted(ids) == list(range(6000))
    assert max(Counter(paths).values()) < 3000


def count_rows_per_file(spark, pattern: str) -> list[int]:
    return [
        n
        for _, n in spark.read.parquet(pattern)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]


def test_highly_compressible_readings_are_split_across_write_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    readings_df = spark.range(1_000_000).selectExpr(
        "'A' AS site", "id div 100 AS wtg_id", "0D AS rainfall"
    )
    write_site_datasets(readings_df, f"{tmp_path}/telemetry")

    row_counts = count_rows_per_file(spark, f"{tmp_path}/telemetry/A_tenAvg.parquet")
    assert sum(row_counts) == 1_000_000 and max(row_counts) < 500_000


@pytest.mark.parametrize(
    "n_readings, wtg_id",
    [(10_000, "id div 5"), (40_000, "id div 5"), (20_000, "bigint(NULL)")],
)
def test_write_task_count_scales_with_row_count(spark, tmp_path, n_readings, wtg_id):
    readings_df = spark.range(n_readings).selectExpr(
        "id AS reading_id",
        "IF(id < 100, 'SMALL', 'LARGE') AS site",
        f"{wtg_id} AS wtg_id",
        "timestamp_ntz'2020-01-01 00:00:00' AS reading_ts",
        "0D AS rainfall",
    )
    root = f"{tmp_path}/telemetry"
    write_site_datasets(readings_df, root, rows_per_task=1000)

    assert max(count_rows_per_file(spark, f"{root}/LARGE_tenAvg.parquet")) < 1300
    assert len(count_rows_per_file(spark, f"{root}/SMALL_tenAvg.parquet")) <= 2
    stored_df = scan_telemetry(spark, root, required=()).drop("has_rainfall")
    assert sorted(stored_df.columns) == sorted(readings_df.columns)
    assert_same_rows(stored_df.select(*readings_df.columns), readings_df)


def test_schema_error_names_site_dataset_with_missing_column(spark, tmp_path):
    readings_df = create_table_df(spark, "telemetry", [{}]).drop("site")
    readings_df.write.parquet(f"{tmp_path}/A_tenAvg.parquet")
    readings_df.drop("rotor_spd").write.parquet(f"{tmp_path}/B_tenAvg.parquet")
    with pytest.raises(
        SchemaError, match="B_tenAvg.parquet lacks required columns: rotor_spd"
    ):
        scan_telemetry(spark, str(tmp_path))


def test_conform_to_schema_renames_export_headers_and_widens_types(spark):
    export_schema = (
        "TimeStamp timestamp_ntz, WTG_ID int, WindSpeed_STD float, Note string"
    )
    exported_df = create_local_relation(
        spark, [(datetime(2020, 1, 1), 7, 1.5, "x")], export_schema
    )
    assert conform_to_schema(exported_df, TELEMETRY, "telemetry").dtypes == [
        ("reading_ts", "timestamp_ntz"),
        ("wtg_id", "bigint"),
        ("wind_speed_std", "double"),
        ("Note", "string"),
    ]


def test_conform_to_schema_rejects_incompatible_type(spark):
    with pytest.raises(
        SchemaError, match="severity of inspections is string, but must be int"
    ):
        conform_to_schema(
            create_local_relation(spark, [("high",)], "severity string"),
            INSPECTIONS,
            "inspections",
        )


def test_csv_register_parses_malformed_values_as_null(spark, tmp_path):
    (tmp_path / "turbines.csv").write_text(
        'COD_Date,WTG_ID,OEM_ID\n2018-01-31, 7 ,"3"\n2018-02-31,8.0,12.5\n'
    )
    turbines_df = FleetData(spark, str(tmp_path)).turbines
    assert turbines_df.dtypes == [
        ("cod_date", "date"),
        ("wtg_id", "bigint"),
        ("oem_id", "bigint"),
    ]
    assert_same_rows(turbines_df, [(date(2018, 1, 31), 7, 3), (None, 8, None)])


def test_register_schema_is_inferred_when_undeclared(spark, tmp_path):
    (tmp_path / "farms.csv").write_text("WPP_ID,Elevation_m\n1,12.5\n")
    farms_df = scan_metadata_csv(spark, str(tmp_path / "farms.csv"))
    assert farms_df.dtypes == [("WPP_ID", "int"), ("Elevation_m", "double")]


@settings(max_examples=4)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**63 - 1), st.dates(), st.text('a ,"\\é#\t')),
        min_size=10,
        max_size=30,
    )
)
def test_parse_register_lines_round_trips_csv_writer_output(spark, entries):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["header"], *[[key, "", "", "", day, remark] for key, day, remark in entries]]
    )
    lines = [
        {"line_id": line_id, "file_name": "a.csv", "line_text": line}
        for line_id, line in enumerate(buffer.getvalue().splitlines())
    ]
    parsed_df = parse_register_lines(create_table_df(spark, "register_lines", lines))
    assert_same_rows(
        parsed_df.select("wtg_id", "cod_date", "remark", "line_status"),
        [(key, day, remark or None, "ok") for key, day, remark in entries],
    )


def test_warehouse_round_trip_detects_duplicate_keys(spark, odd_fleet):
    url = "jdbc:derby:memory:loaded_twice;create=true"
    exports.warehouse_round_trip(spark, odd_fleet, url)
    with pytest.raises(ValueError, match="archive_id is not a unique key"):
        exports.warehouse_round_trip(spark, odd_fleet, url, mode="append")
    assert_matches_sql(
        exports.warehouse_round_trip(spark, odd_fleet, url),
        exports_sql.EXPORTED_SNAPSHOT,
        odd_fleet,
    )


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "int", "value": "string"},
        ["key"],
        compact_every=2,
    )
    changes = [
        {1: "a", 2: "b", None: "c"},
        {1: None},
        {2: "d", 3: "e"},
        {1: "f", None: None},
        {},
        {3: None, 9: None},
    ]
    expected = {}
    for version, change in enumerate(changes):
        change_df = create_local_relation(
            spark, change.items(), "key int, value string"
        )
        table.upsert(version, change_df, remove=col("value").isNull())
        expected = {
            key: value
            for key, value in {**expected, **change}.items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_compaction_neither_reads_nor_rewrites_untouched_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"day": "date", "value": "int"},
        ["day"],
        partition_by_day("day"),
        compact_every=1,
    )
    old_day = date(1970, 1, 2)
    new_day = date(1970, 1, 3)

    def upsert(version, day):
        table.upsert(
            version,
            create_local_relation(spark, [(day, version)], "day date, value int"),
        )

    upsert(0, old_day)
    upsert(1, new_day)
    (untouched_file,) = tmp_path.rglob("part=1/*.parquet")
    original_bytes = untouched_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    untouched_file.write_bytes(b"not parquet")
    upsert(2, new_day)
    upsert(3, new_day)
    assert_same_rows(
        table.read(matching=create_local_relation(spark, [(new_day,)], "day date")),
        [(new_day, 3)],
    )
    assert_same_rows(table.read(first_partition=2), table.last_change())
    assert (
        list(tmp_path.rglob("part=1/*.parquet")) == [untouched_file]
        and len(list(tmp_path.rglob("part=2"))) == 2
    )

    untouched_file.write_bytes(original_bytes)
    assert_same_rows(table.read(), [(old_day, 0), (new_day, 3)])


def test_conform_to_schema_accepts_integer_valued_floats_and_string_ids(spark):
    exported_df = create_local_relation(
        spark, [("T7", 3.0), ("T8", float("nan"))], "WTG_ID string, Severity double"
    )
    conformed_df = conform_to_schema(exported_df, INSPECTIONS, "inspections")
    assert conformed_df.dtypes == [("wtg_id", "string"), ("severity", "int")]
    assert_same_rows(conformed_df, [("T7", 3), ("T8", None)])
    with pytest.raises(SparkRuntimeException, match="whole numbers"):
        conform_to_schema(
            create_local_relation(spark, [(2.5,)], "Severity double"),
            INSPECTIONS,
            "inspections",
        ).collect()


def test_keyed_table_ignores_uncommitted_and_replayed_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"key": "int", "value": "string"}, ["key"])

    def upsert(version, value):
        table.upsert(
            version, create_local_relation(spark, [(1, value)], "key int, value string")
        )

    upsert(0, "first")
    upsert(1, "stopped")
    next(tmp_path.rglob("*1-changes/_SUCCESS")).unlink()
    assert table.read().first().value == "first"
    upsert(1, "redone")
    upsert(1, "repeated")
    assert_same_rows(table.read(), [(1, "redone")])
