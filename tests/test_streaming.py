"""Test streaming jobs against reference implementations, with out-of-order data, a crash and a restart."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rotorwear.operators.registers import attach_turbine
from rotorwear.operators.training_rows import add_log_features
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.keyed_table import KeyedTable
from rotorwear.streaming.icing_episodes import IcingEpisodes
from rotorwear.streaming.review_queue import ReviewQueue
from rotorwear.streaming.ten_minute_averages import TenMinuteAverages
from rotorwear.streaming.turbines import DailyFatigue, SeverityScoring, TurbineState
from rotorwear.streaming.turbines_sql import DAILY_WEAR, LIFETIME_WEAR
from tests.odd_fleet import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_same_rows, write_rows

TABLES = generate_edge_case_tables()


@pytest.fixture
def run_with_a_crash(tmp_path, monkeypatch):
    """Stream a table as three files, crash after the second micro-batch's first write, and restart with a new job."""

    def run(table_name, make_job):
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        for i in range(3):
            write_rows(input_dir / f"{i}.parquet", table_name, TABLES[table_name][i::3])
        original_upsert = KeyedTable.upsert

        def upsert_then_crash(self, version, *args, **kwargs):
            original_upsert(self, version, *args, **kwargs)
            if version == 1:
                raise InterruptedError("lost after writing")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after writing"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            make_job(output_dir).catch_up(
                str(input_dir), files_per_batch=1, state_partitions=3
            )
        job = make_job(output_dir)
        result_df = job.catch_up(str(input_dir), files_per_batch=1)
        assert job.table.last_version() == 2
        return result_df

    return run


def number(value):
    return None if value is None or math.isnan(value) else value


def group_distinct_rows(rows, id_column, key_fn):
    """Deduplicate rows by ID and group them by key, dropping rows whose key contains a null."""
    groups = defaultdict(list)
    for row in {row[id_column]: row for row in rows}.values():
        if None not in key_fn(row):
            groups[key_fn(row)].append(row)
    return groups


def test_ten_minute_averages(spark, run_with_a_crash):
    def get_window_key(row):
        ts = row["sample_ts"]
        return row["wtg_id"], ts and ts.replace(minute=ts.minute // 10 * 10)

    def aggregate(agg_fn, samples, column):
        values = [row[column] for row in samples if number(row[column]) is not None]
        return agg_fn(values) if values else None

    aggregations = [
        (fmean, column) for column in ("tem_out", "wind_speed", "rotor_spd", "gen_spd")
    ]
    aggregations.insert(2, (pstdev, "wind_speed"))
    expected = [
        (
            *key,
            len(samples),
            *[aggregate(agg_fn, samples, column) for agg_fn, column in aggregations],
        )
        for key, samples in group_distinct_rows(
            TABLES["minute_samples"], "sample_id", get_window_key
        ).items()
    ]
    assert_same_rows(
        run_with_a_crash(
            "minute_samples", lambda output_dir: TenMinuteAverages(spark, output_dir)
        ),
        expected,
    )


def test_icing_episodes(spark, run_with_a_crash):
    def shows_icing(row):
        air_temp, heated_speed, unheated_speed = (
            number(row[column])
            for column in ("air_tc_3m_avg", "ws_icefree_avg", "ws_80m_avg")
        )
        return (
            None not in (row["reading_ts"], air_temp, heated_speed, unheated_speed)
            and air_temp < 3
            and abs(heated_speed - unheated_speed) > 1
        )

    expected = []
    icing_readings = filter(shows_icing, TABLES["met_readings"])
    for (tower_id,), rows in group_distinct_rows(
        icing_readings, "met_id", lambda row: (row["tower_id"],)
    ).items():
        episodes = []
        for ts, air_temp in sorted(
            (row["reading_ts"], row["air_tc_3m_avg"]) for row in rows
        ):
            if not episodes or ts - episodes[-1][-1][0] > timedelta(minutes=30):
                episodes.append([])
            episodes[-1].append((ts, air_temp))
        expected += [
            (
                tower_id,
                episode[0][0],
                episode[-1][0],
                len(episode),
                min(air_temp for _, air_temp in episode),
            )
            for episode in episodes
        ]
    assert_same_rows(
        run_with_a_crash(
            "met_readings", lambda output_dir: IcingEpisodes(spark, output_dir)
        ),
        expected,
    )


def test_late_reading_merges_episodes_and_duplicate_is_ignored(spark, tmp_path):
    def make_timestamp(minute):
        return datetime(2020, 1, 1) + timedelta(minutes=minute)

    def ingest_batch(name, *minutes):
        icing_fields = {
            "tower_id": 1,
            "air_tc_3m_avg": -2.0,
            "ws_icefree_avg": 8.0,
            "ws_80m_avg": 0.0,
        }
        rows = [
            {"met_id": minute, "reading_ts": make_timestamp(minute), **icing_fields}
            for minute in minutes
        ]
        write_rows(tmp_path / "inbox" / f"{name}.parquet", "met_readings", rows)
        return IcingEpisodes(spark, f"{tmp_path}/output").catch_up(f"{tmp_path}/inbox")

    assert_same_rows(
        ingest_batch("first", 0, 60),
        [
            (1, make_timestamp(0), make_timestamp(0), 1, -2.0),
            (1, make_timestamp(60), make_timestamp(60), 1, -2.0),
        ],
    )
    assert_same_rows(
        ingest_batch("late", 30, 60),
        [(1, make_timestamp(0), make_timestamp(60), 3, -2.0)],
    )
    assert_same_rows(
        ingest_batch("empty"), [(1, make_timestamp(0), make_timestamp(60), 3, -2.0)]
    )


def test_review_queue(spark, odd_fleet, run_with_a_crash):
    severity_lookup = {
        (row["contractor"], row["raw_score"]): row["severity"]
        for row in TABLES["score_map"]
    }

    def get_severity(report):
        return severity_lookup.get(
            tuple(
                (report[column] or "").strip(" ").lower()
                for column in ("contractor", "raw_score")
            )
        )

    expected = []
    valid_reports = filter(get_severity, TABLES["contractor_reports"])
    for (defect_id,), reports in group_distinct_rows(
        valid_reports, "report_id", lambda row: (row["defect_id"],)
    ).items():
        latest = max(reports, key=lambda row: (row["delivered_ts"], row["report_id"]))
        if get_severity(latest) > 3:
            latest_fields = (
                latest["report_id"],
                latest["wtg_id"],
                get_severity(latest),
                latest["delivered_ts"],
            )
            expected.append((defect_id, *latest_fields, len(reports)))
    score_map_df = FleetData(spark, odd_fleet).score_map
    queue_df = run_with_a_crash(
        "contractor_reports",
        lambda output_dir: ReviewQueue(spark, output_dir, score_map_df),
    )
    assert_same_rows(queue_df, expected)


def test_turbine_state(spark, run_with_a_crash):
    expected = []
    timestamped_rows = [row for row in TABLES["telemetry"] if row["reading_ts"]]
    for (wtg_id,), rows in group_distinct_rows(
        timestamped_rows, "reading_id", lambda row: (row["wtg_id"],)
    ).items():
        rows.sort(
            key=lambda row: (row["reading_ts"], row["received_ts"], row["reading_id"])
        )
        latest, latest_fault = (
            rows[-1],
            [row for row in rows if (row["fault_code"] or 0) > 0][-1],
        )
        identifiers = [
            latest[column] for column in ("reading_id", "site", "reading_ts")
        ]
        measures = [
            number(latest[column])
            for column in ("wind_speed", "rotor_spd", "power_kw", "fault_code")
        ]
        expected.append(
            (
                wtg_id,
                *identifiers,
                *measures,
                latest_fault["reading_ts"],
                latest_fault["fault_code"],
            )
        )
    assert_same_rows(
        run_with_a_crash(
            "telemetry", lambda output_dir: TurbineState(spark, output_dir)
        ),
        expected,
    )


def test_daily_fatigue(spark, odd_fleet, run_with_a_crash):
    data = FleetData(spark, odd_fleet)
    daily_df = run_with_a_crash(
        "telemetry",
        lambda output_dir: DailyFatigue(
            spark, output_dir, data.turbines, data.turbine_models
        ),
    )
    assert_matches_sql(daily_df, DAILY_WEAR, odd_fleet)


def test_stream_accepts_export_headers_and_rejects_missing_required_column(
    spark, odd_fleet, tmp_path
):
    data = FleetData(spark, odd_fleet)
    input_dir = tmp_path / "inbox"
    export_headers = {
        "reading_ts": "TimeStamp",
        "site": "Site",
        "wind_speed_std": "WindSpeed_STD",
        "rotor_spd": "RotorSpd",
    }

    def ingest_batch(name, has_rainfall, transform):
        path = input_dir / f"{name}.parquet"
        write_rows(
            path,
            "telemetry",
            [
                row
                for row in TABLES["telemetry"]
                if bool(row["rainfall"]) == has_rainfall
            ],
        )
        pq.write_table(transform(pq.read_table(path)), path)
        job = DailyFatigue(
            spark, f"{tmp_path}/output", data.turbines, data.turbine_models
        )
        return job.catch_up(str(input_dir), state_partitions=2)

    ingest_batch(
        "dry", False, lambda table: table.drop_columns(["rainfall", "power_kw"])
    )
    with pytest.raises(
        StreamingQueryException, match="wet.parquet lacks the required column rotor_spd"
    ):
        ingest_batch("wet", True, lambda table: table.drop_columns("rotor_spd"))
    assert_matches_sql(
        ingest_batch("wet", True, lambda table: table.rename_columns(export_headers)),
        DAILY_WEAR,
        odd_fleet,
    )


def test_severity_scoring_reuses_model_after_restart(
    spark, odd_fleet, run_with_a_crash
):
    data, jobs = FleetData(spark, odd_fleet), []

    def make_job(output_dir):
        # Pass an empty training set on restart so the job cannot retrain.
        archive_df = data.wear_archive.filter("false") if jobs else data.wear_archive
        jobs.append(
            SeverityScoring(
                spark, output_dir, data.turbines, data.turbine_models, archive_df
            )
        )
        return jobs[-1]

    scores_df = run_with_a_crash("telemetry", make_job)
    assert_matches_sql(scores_df.drop("prediction"), LIFETIME_WEAR, odd_fleet)
    features_df = add_log_features(
        attach_turbine(scores_df.drop("prediction"), data.turbines, "wtg_model_id")
    )
    assert_same_rows(
        scores_df, jobs[0].model.predict(features_df).select(*scores_df.columns)
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    write_rows(tmp_path / "inbox" / "0.parquet", "telemetry", TABLES["telemetry"])
    original_conf = spark.conf.getAll
    query = TurbineState(spark, f"{tmp_path}/output").start(
        f"{tmp_path}/inbox", state_partitions=2
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 2 and any(
        metric.startswith("rocksdb") for metric in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf
