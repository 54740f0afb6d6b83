"""Tests for snapshot jobs: hand-calculated results, outputs, restarts and incremental refreshes."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, expr, floor, lit, lpad

from rotorwear.functions.statistics import deterministic_uniform
from rotorwear.plans import snapshots, snapshots_sql
from rotorwear.plans.incremental import IncrementalSnapshot, refresh_snapshot
from rotorwear.schemas import SNAPSHOT, SchemaError
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.site_datasets import write_site_datasets
from rotorwear.sources.site_folders import site_folder
from rotorwear.sources.snapshot_csv import scan_site_csv, scan_snapshot_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_table_df,
    write_rows,
    write_tables,
)

FIRST_VISIT = date(2018, 1, 11)
SECOND_VISIT = date(2018, 2, 1)
COMPARED_COLUMNS = (
    "wtg_id",
    "inspect_date",
    "severity",
    "turbulence_turbine",
    "rain_wind",
    "turbine_age",
)
DIMENSION_TABLES = {
    "turbines": [
        {"wtg_id": 1, "oem_id": 1, "wtg_model_id": 100, "cod_date": date(2018, 1, 1)},
        {"wtg_id": 2, "oem_id": 2, "wtg_model_id": 999},
    ],
    "turbine_models": [{"wtg_model_id": 100, "rotor_diameter_m": 100.0}],
}


def make_reading(wtg_id, reading_ts, wind_speed, wind_speed_std, rotor_spd, rainfall):
    measures = {
        "wind_speed": wind_speed,
        "wind_speed_std": wind_speed_std,
        "rotor_spd": rotor_spd,
        "rainfall": rainfall,
    }
    return {
        "site": "A",
        "wpp_id": 10,
        "wtg_id": wtg_id,
        "reading_ts": reading_ts,
        **measures,
    }


def make_defect(wtg_id, inspect_date, severity, distance):
    inspection = {
        "site": "A",
        "wpp_id": 10,
        "wtg_id": wtg_id,
        "inspect_date": inspect_date,
    }
    return {**inspection, "severity": severity, "defect_distance": distance}


READINGS = [
    make_reading(1, datetime(2017, 12, 31), 10, 1, 10, 0),
    make_reading(1, datetime(2018, 1, 5), 8, 2, 15, 2),
    make_reading(1, datetime(2018, 1, 10, 23, 50), 0, 1, 0, None),
    make_reading(1, datetime(2018, 1, 11), 10, 5, 10, 1),
    make_reading(1, None, 10, 1, 10, 0),
    make_reading(2, datetime(2018, 1, 5), None, 1, 12, 1),
    make_reading(3, datetime(2018, 3, 1), 10, 1, 10, 0),
]
DEFECTS = [
    make_defect(1, FIRST_VISIT, 2, 25),
    make_defect(1, FIRST_VISIT, 5, 40),
    make_defect(1, FIRST_VISIT, 1, 30),
    make_defect(1, FIRST_VISIT, 4, 20),
    make_defect(1, SECOND_VISIT, 4, 45),
    make_defect(3, FIRST_VISIT, 3, 30),
    make_defect(2, FIRST_VISIT, 3, 21),
]


def list_csv_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.csv"))


def test_fleet_snapshot_matches_hand_calculated_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, telemetry=READINGS, inspections=DEFECTS, **DIMENSION_TABLES
    )
    assert_same_rows(
        snapshots.fleet_snapshot(spark, data_dir).select(*COMPARED_COLUMNS),
        [
            (1, FIRST_VISIT, 3.5, 0.35, 2750 * math.pi, 10),
            (1, SECOND_VISIT, 4.0, 0.85, 3750 * math.pi, 31),
            (2, FIRST_VISIT, 3.0, None, 0.0, None),
        ],
    )


def test_fleet_snapshot_accepts_csv_registers_and_site_datasets_without_rainfall(
    spark, tmp_path
):
    no_rainfall_rows = [{**row, "rainfall": None} for row in READINGS]
    write_site_datasets(
        create_table_df(spark, "telemetry", no_rainfall_rows), f"{tmp_path}/telemetry"
    )
    write_rows(
        tmp_path / "inspections.parquet",
        "inspections",
        [*DEFECTS[:2], {**DEFECTS[0], "site": "B"}],
    )
    (tmp_path / "turbines.csv").write_text(
        "WTG_ID,OEM_ID,WTG_Model_ID,COD_Date\n1,1,100,2018-01-01\n"
    )
    (tmp_path / "turbine_models.csv").write_text(
        "WTG_Model_ID,Rotor_Diameter_m\n100,100\n"
    )
    snapshot_df = snapshots.fleet_snapshot(spark, str(tmp_path))
    assert_same_rows(
        snapshot_df.select(*COMPARED_COLUMNS),
        [(1, FIRST_VISIT, 3.5, 0.35, 1250 * math.pi, 10)],
    )


@pytest.mark.parametrize("hours, rain_wind", [(None, 2750), (15, 3750)])
def test_export_snapshot_accepts_string_ids_fractional_scores_and_timestamps(
    spark, tmp_path, hours, rain_wind
):
    string_id = {"wtg_id": lpad(col("wtg_id").cast("string"), 3, "0")}
    cutoff = (
        lit(FIRST_VISIT)
        if hours is None
        else expr(f"timestamp_ntz'{FIRST_VISIT} {hours}:00:00'")
    )
    defects_df = create_table_df(spark, "inspections", DEFECTS[:2]).withColumns(
        {**string_id, "severity": col("severity") - 0.25}
    )
    paths = [
        f"{tmp_path}/{name}" for name in ("flights", "scada", "assets.csv", "types.csv")
    ]
    defects_df.drop("inspect_date").withColumn("Date", cutoff).write.parquet(paths[0])
    write_site_datasets(
        create_table_df(spark, "telemetry", READINGS).withColumns(string_id), paths[1]
    )
    Path(paths[2]).write_text(
        "WTG_ID,OEM_ID,WTG_Model_ID,COD_Date\n001,1,100,2018-01-01\n1,2,7,2001-01-01\n"
    )
    Path(paths[3]).write_text("WTG_Model_ID,Rotor_Diameter_m\n100,100\n")

    snapshot_df = snapshots.export_snapshot(spark, *paths, f"{tmp_path}/output")
    actual_df = snapshot_df.select(
        "wtg_id", "inspect_date", "severity", "rain_wind", "turbine_age"
    )
    assert_same_rows(actual_df, [("001", FIRST_VISIT, 3.25, rain_wind * math.pi, 10)])
    assert list_csv_files(tmp_path / "output" / "fleet")


def test_skewed_turbine_is_split_across_write_tasks_and_fully_aggregated(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    string_id = {"wtg_id": concat(lit("T"), "wtg_id")}
    history = [
        make_reading(
            1, datetime(2018, 1, 10) - timedelta(hours=hour), 8.0, 2.0, 10.0, 0.0
        )
        for hour in range(6000)
    ]
    paths = [
        f"{tmp_path}/{name}" for name in ("flights", "scada", "assets.csv", "types.csv")
    ]
    create_table_df(spark, "inspections", DEFECTS[:2]).withColumns(
        string_id
    ).write.parquet(paths[0])
    write_site_datasets(
        create_table_df(spark, "telemetry", history).withColumns(string_id).coalesce(1),
        paths[1],
    )
    Path(paths[2]).write_text(
        "WTG_ID,OEM_ID,WTG_Model_ID,COD_Date\nT1,1,100,2017-01-01\n"
    )
    Path(paths[3]).write_text("WTG_Model_ID,Rotor_Diameter_m\n100,100\n")

    exported_df = spark.read.parquet(f"{paths[1]}/A_tenAvg.parquet")
    assert (
        max(n for _, n in exported_df.groupBy("_metadata.file_name").count().collect())
        < 3000
    )
    snapshot_df = snapshots.export_snapshot(spark, *paths, f"{tmp_path}/output")
    assert_same_rows(
        snapshot_df.select("wtg_id", "turbulence_turbine"), [("T1", 6000 * 2.0 / 8.0)]
    )


def test_site_report_handles_high_site_cardinality(spark, tmp_path):
    unmatched_defects = [{**DEFECTS[0], "site": f"site {i}"} for i in range(12_000)]
    data_dir = write_tables(
        tmp_path / "data",
        telemetry=READINGS,
        inspections=DEFECTS + unmatched_defects,
        **DIMENSION_TABLES,
    )
    assert snapshots.fleet_snapshot(spark, data_dir, str(tmp_path)).count() == 3
    assert (
        scan_snapshot_csv(
            spark, f"{tmp_path}/site_report", snapshots.SITE_REPORT_SCHEMA
        ).count()
        == 12_001
    )


def test_schema_error_names_missing_column(spark, tmp_path):
    write_rows(tmp_path / "inspections.parquet", "inspections", DEFECTS)
    create_table_df(spark, "telemetry", READINGS).drop("rotor_spd").write.parquet(
        f"{tmp_path}/telemetry.parquet"
    )
    with pytest.raises(
        SchemaError, match="telemetry lacks required columns: rotor_spd"
    ):
        snapshots.fleet_snapshot(spark, str(tmp_path))


def test_writes_site_and_fleet_outputs(spark, odd_fleet, tmp_path, caplog):
    snapshots.fleet_snapshot(spark, odd_fleet, str(tmp_path))
    sites_dir = f"{tmp_path}/sites"
    assert_matches_sql(
        scan_snapshot_csv(spark, f"{tmp_path}/fleet", SNAPSHOT),
        snapshots_sql.FLEET_SNAPSHOT,
        odd_fleet,
    )
    report_df = scan_snapshot_csv(
        spark, f"{tmp_path}/site_report", snapshots.SITE_REPORT_SCHEMA
    )
    assert_matches_sql(report_df, snapshots_sql.SITE_OUTCOMES, odd_fleet)
    assert "GT2" in caplog.text

    site_files = list_csv_files(site_folder(sites_dir, "Avo"))
    other_files = list_csv_files(sites_dir) - list_csv_files(
        site_folder(sites_dir, "Avo")
    )
    snapshots.site_snapshot(spark, odd_fleet, str(tmp_path), site="Avo")
    assert (
        other_files < list_csv_files(sites_dir)
        and site_files
        and not site_files & list_csv_files(sites_dir)
    )
    assert_matches_sql(
        scan_site_csv(spark, sites_dir, SNAPSHOT),
        snapshots_sql.FLEET_SNAPSHOT,
        odd_fleet,
    )


def test_resume_skips_completed_sites_and_overwrites_partial_output(
    spark, odd_fleet, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    sites_dir = f"{tmp_path}/sites"
    assert (
        snapshots.resume_fleet_snapshot(
            spark, odd_fleet, output_dir, max_sites=2
        ).count()
        == 2
    )
    completed_files = list_csv_files(sites_dir)
    assert completed_files and not (tmp_path / "fleet").exists()

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshots.KeyedTable, "upsert", simulate_crash)
        snapshots.resume_fleet_snapshot(spark, odd_fleet, output_dir, sites_per_wave=2)
    for site in ("NA", "GT2"):
        partial_dir = Path(site_folder(sites_dir, site))
        partial_dir.mkdir()
        # Simulate a partial write with a file truncated mid-row.
        (partial_dir / "part-0.csv").write_text(f"{','.join(SNAPSHOT)}\n{site},1")

    report_df = snapshots.resume_fleet_snapshot(
        spark, odd_fleet, output_dir, sites_per_wave=4
    )
    assert completed_files < list_csv_files(sites_dir)
    assert_matches_sql(report_df, snapshots_sql.SITE_OUTCOMES, odd_fleet)
    for stored_df in (
        scan_site_csv(spark, sites_dir, SNAPSHOT),
        scan_snapshot_csv(spark, f"{tmp_path}/fleet", SNAPSHOT),
    ):
        assert_matches_sql(stored_df, snapshots_sql.FLEET_SNAPSHOT, odd_fleet)


def test_incremental_snapshot_matches_full_snapshot(spark, odd_fleet, tmp_path):
    data = FleetData(spark, odd_fleet)
    snapshot = IncrementalSnapshot(spark, str(tmp_path), buckets=3, compact_every=1)

    def select_increment(df, key, increment):
        return df.filter(
            floor(deterministic_uniform(key, purpose="increment") * 3) == increment
        )

    for increment in (0, 1, 1, 2, 0):
        defects_df = select_increment(data.inspections, "defect_id", increment)
        readings_df = select_increment(data.telemetry, "reading_id", increment)
        snapshot.apply(
            increment, defects_df, readings_df, data.turbines, data.turbine_models
        )
    assert_matches_sql(
        snapshot.read().drop("refresh_action"), snapshots_sql.FLEET_SNAPSHOT, odd_fleet
    )


def test_late_reading_affects_only_later_inspections_of_same_turbine(spark, tmp_path):
    initial_dir = write_tables(
        tmp_path / "first", telemetry=READINGS, inspections=DEFECTS, **DIMENSION_TABLES
    )
    late_readings = [
        make_reading(1, datetime(2018, 1, 20), 10, 1, 10, 0),
        make_reading(3, datetime(2018, 1, 2), 10, 1, 10, 0),
    ]
    increment_dir = write_tables(
        tmp_path / "second", telemetry=late_readings, **DIMENSION_TABLES
    )
    output_dir = f"{tmp_path}/stored"

    refresh_snapshot(spark, initial_dir, output_dir, 0)
    with pytest.raises(ValueError, match="Increment 1 has to be applied before 2"):
        refresh_snapshot(spark, increment_dir, output_dir, 2)
    assert_same_rows(
        refresh_snapshot(spark, increment_dir, output_dir, 1).select(
            "wtg_id", "inspect_date", "rain_wind", "refresh_action"
        ),
        [
            (1, FIRST_VISIT, 2750 * math.pi, "kept"),
            (1, SECOND_VISIT, 4250 * math.pi, "updated"),
            (2, FIRST_VISIT, 0.0, "kept"),
            (3, FIRST_VISIT, 0.0, "inserted"),
        ],
    )
