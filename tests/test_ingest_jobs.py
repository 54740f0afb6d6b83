"""Tests for ingest job outputs: quarantining of all rejected rows and idempotent upserts."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from rotorwear.operators.readings import compact_readings
from rotorwear.plans import ingest, ingest_sql, power, telemetry, telemetry_sql
from rotorwear.schemas import TELEMETRY
from rotorwear.sources import files
from rotorwear.sources.fleet import FleetData, Inputs
from tests.odd_fleet import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_table_df,
    write_tables,
)


def test_compacted_readings_are_valid_downstream_telemetry_input(
    spark, odd_fleet, tmp_path
):
    ingest.telemetry_deduplicate(spark, odd_fleet, str(tmp_path))
    inputs = Inputs(odd_fleet, {"telemetry": f"{tmp_path}/current_readings.parquet"})
    assert TELEMETRY.keys() <= set(FleetData(spark, inputs).telemetry.columns)
    assert not power.power_curve(spark, inputs).isEmpty()
    assert_matches_sql(
        telemetry.fault_count_snapshot(spark, inputs),
        telemetry_sql.FAULT_COUNT_SNAPSHOT,
        odd_fleet,
    )


def test_compaction_deduplicates_skewed_timestamp(spark):
    rows = [
        {"reading_id": i // 2, "wtg_id": 1, "reading_ts": datetime(2020, 1, 1)}
        for i in range(400)
    ]
    rows.append({"reading_id": 999, "wtg_id": 2, "reading_ts": datetime(2020, 1, 1)})
    compacted = compact_readings(
        create_table_df(spark, "telemetry", rows), task_limit=100
    )
    assert_same_rows(
        compacted.select("reading_id", "n_versions", "n_rows"),
        [(199, 200, 400), (999, 1, 1)],
    )


def test_deduplication_and_partitioned_write_use_single_shuffle(
    spark, odd_fleet, tmp_path, monkeypatch, capsys
):
    original_overwriting = files.overwriting

    def explain_and_get_writer(df):
        df.explain()
        return original_overwriting(df)

    monkeypatch.setattr(files, "overwriting", explain_and_get_writer)
    ingest.telemetry_deduplicate(spark, odd_fleet, str(tmp_path))
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 1


def test_compaction_bounds_partition_size_and_clusters_by_site(spark):
    rows = [
        {
            "reading_id": i,
            "site": f"S{i % 5}",
            "wtg_id": i,
            "reading_ts": datetime(2020, 1, 1),
        }
        for i in range(10_000)
    ]
    compacted = compact_readings(
        create_table_df(spark, "telemetry", rows), task_limit=1000
    )
    partition_sites = compacted.select(spark_partition_id(), "site").collect()
    partition_sizes = Counter(partition_id for partition_id, _ in partition_sites)
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) <= 1000
    assert len(set(partition_sites)) < len(partition_sizes) + 5


def test_compaction_keeps_latest_version_when_site_changes(spark):
    versions = [(1, "A"), (1, "Z"), (2, "Z"), (2, None), (3, None), (3, ""), (4, "M")]
    rows = [
        {
            "reading_id": i,
            "site": site,
            "wtg_id": wtg_id,
            "reading_ts": datetime(2020, 1, 1),
        }
        for i, (wtg_id, site) in enumerate(versions)
    ]
    readings = create_table_df(spark, "telemetry", rows)
    assert_same_rows(
        compact_readings(readings).select("wtg_id", "site", "n_versions"),
        [(1, "Z", 2), (2, None, 2), (3, "", 2), (4, "M", 1)],
    )
    assert_same_rows(
        compact_readings(readings.drop("site")).select("reading_id"),
        [(1,), (3,), (5,), (6,)],
    )


def test_inspections_merge_is_idempotent(spark, odd_fleet, tmp_path):
    ingest.inspections_merge(spark, odd_fleet, str(tmp_path))
    rerun_result = ingest.inspections_merge(spark, odd_fleet, str(tmp_path))
    assert_matches_sql(rerun_result, ingest_sql.INSPECTIONS_MERGE, odd_fleet)

    rejected = (
        ingest.MergedTables(spark, str(tmp_path)).quarantined_reports.read().collect()
    )
    assert {row.reason for row in rejected} == {
        "no_defect_id",
        "unknown_contractor",
        "unknown_score",
    }
    assert len({row.report_id for row in rejected}) == len(rejected)


def test_quarantined_report_is_merged_once_its_score_is_mapped(spark, tmp_path):
    report = {
        "report_id": 1,
        "defect_id": 7,
        "contractor": "c",
        "raw_score": "x",
        "delivered_ts": datetime(2023, 1, 1),
    }
    score_mapping = {"map_id": 1, "contractor": "c", "raw_score": "x", "severity": 4}
    outputs = ingest.MergedTables(spark, f"{tmp_path}/stored")
    for score_map, n_quarantined, n_merged in [([], 1, 0), ([score_mapping], 0, 1)]:
        data_dir = write_tables(
            tmp_path / str(n_merged), contractor_reports=[report], score_map=score_map
        )
        ingest.inspections_merge(spark, data_dir, f"{tmp_path}/stored")
        assert (
            outputs.quarantined_reports.read().count(),
            outputs.defects.read().count(),
        ) == (n_quarantined, n_merged)


def test_writing_to_data_dir_does_not_modify_inputs(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    inputs = {path: path.read_bytes() for path in tmp_path.iterdir()}
    for job in (ingest.telemetry_deduplicate, ingest.inspections_validate):
        job(spark, data_dir, data_dir)
    assert all(path.read_bytes() == content for path, content in inputs.items())


def test_inspections_merge_handles_out_of_order_batches(spark, odd_fleet, tmp_path):
    tables = generate_edge_case_tables()
    for batch_id, days in enumerate([(3,), (1, 2)]):
        reports = [
            report
            for report in tables["contractor_reports"]
            if report["delivered_ts"].day in days
        ]
        data_dir = write_tables(
            tmp_path / str(batch_id), **{**tables, "contractor_reports": reports}
        )
        merged = ingest.inspections_merge(spark, data_dir, f"{tmp_path}/stored")
    expected_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({ingest_sql.INSPECTIONS_MERGE})"
    )
    assert_matches_sql(merged.drop("merge_action"), expected_sql, odd_fleet)


def test_register_upsert_is_incremental_and_idempotent(spark, odd_fleet, tmp_path):
    tables = generate_edge_case_tables()
    output_dir = f"{tmp_path}/stored"
    expected_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({ingest_sql.REGISTER_UPSERT})"
    )
    for batch_id in range(3):
        lines = [
            line
            for line in tables["register_lines"]
            if line["file_name"] == f"{batch_id}.csv"
        ]
        data_dir = write_tables(
            tmp_path / str(batch_id), turbines=tables["turbines"], register_lines=lines
        )
        register = ingest.register_upsert(spark, data_dir, output_dir)
    assert_matches_sql(register.drop("merge_action"), expected_sql, odd_fleet)
    assert_same_rows(ingest.register_upsert(spark, odd_fleet, output_dir), register)


def test_register_upsert_reads_corrections_from_raw_files(
    spark, odd_fleet, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "40k"})
    tables = generate_edge_case_tables()
    register_dir = tmp_path / "register_files"
    register_dir.mkdir()
    for line in tables["register_lines"]:
        with open(register_dir / line["file_name"], "a", encoding="utf-8") as file:
            print(line["line_text"] or "", file=file)
    register = ingest.register_upsert(
        spark, write_tables(tmp_path, turbines=tables["turbines"])
    )
    assert_matches_sql(register, ingest_sql.REGISTER_UPSERT, odd_fleet)


def test_register_upsert_rejects_duplicate_keys_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        turbines=[{"wtg_id": 5, "oem_id": 1}, {"wtg_id": 5, "oem_id": 2}],
    )
    with pytest.raises(ValueError, match=r"wtg_id is not a unique key .* \[5\]"):
        ingest.register_upsert(spark, data_dir, f"{tmp_path}/stored")
    assert not (tmp_path / "stored").exists()
