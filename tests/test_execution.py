"""Tests for the physical plan and session properties that let jobs scale to large tables."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from rotorwear.operators import snapshots
from rotorwear.operators.registers import attach_elevation
from rotorwear.operators.weather import attach_weather
from rotorwear.plans import inspections, telemetry, weather
from rotorwear.session import (
    broadcast_if_small,
    materialize,
    map_concurrently,
    ensure_shared_folder,
    create_local_relation,
)
from rotorwear.sources.fleet import FleetData
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_features_are_derived_without_a_shuffle(spark, sample_fleet, plan_of):
    plan = plan_of(telemetry.telemetry_features(spark, sample_fleet))
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(reading_ts)]" in plan


def test_registers_above_broadcast_threshold_are_not_broadcast(
    spark, sample_fleet, plan_of, many_tasks
):
    assert "Broadcast" not in plan_of(telemetry.telemetry_features(spark, sample_fleet))


def test_cumulative_fatigue_aggregates_pruned_scan_before_shuffle_or_join(
    spark, sample_fleet, plan_of, many_tasks
):
    plan = plan_of(telemetry.cumulative_fatigue(spark, sample_fleet))
    (scan,) = re.findall(r"FileScan parquet \[([^]]*rotor_spd[^]]*)]", plan)
    assert len(scan.split(",")) == 6
    between_scan_and_sum = plan[plan.index("partial_sum") : plan.index(scan)]
    assert "Exchange" not in between_scan_and_sum and "Join" not in between_scan_and_sum


@pytest.mark.parametrize(
    "report",
    [weather.attach_weather, weather.storm_exposure, weather.weather_exposure_snapshot],
)
def test_joins_on_time_are_equi_joins(spark, sample_fleet, plan_of, report):
    assert not re.search("Cartesian|NestedLoop", plan_of(report(spark, sample_fleet)))


def test_weather_join_splits_skewed_partitions(spark, odd_fleet, plan_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_readings = spark.range(0, 100_000, numPartitions=8).select(
        xxhash64("id").alias("reading_id"),
        (col("id") * 0 + 1).alias("wpp_id"),
        expr(
            "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 2)"
        ).alias("reading_ts"),
    )
    joined = attach_weather(
        skewed_readings, FleetData(spark, odd_fleet).met_readings, ["precip"]
    )
    assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)


def test_register_shuffle_join_spreads_hot_key_across_partitions(spark, many_tasks):
    readings = spark.range(40_000).select(
        when(col("id") % 10 > 0, 1)
        .when(col("id") % 20 == 0, 99)
        .cast("long")
        .alias("wpp_id"),
        lit(7).alias("wtg_id"),
        expr(
            "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, int(id))"
        ).alias("reading_ts"),
    )
    farms = create_local_relation(
        spark, [(1, 450.0), (2, 10.0)], "wpp_id long, elevation_m double"
    )
    partition_counts = (
        attach_elevation(readings, farms)
        .groupBy("elevation_m", spark_partition_id())
        .count()
        .collect()
    )
    assert sum(n for elevation, _, n in partition_counts if elevation == 450) == 36_000
    assert sum(n for elevation, _, n in partition_counts if elevation is None) == 4_000
    assert max(n for _, _, n in partition_counts) < 8_000


def test_intraday_snapshot_falls_back_to_shuffled_hash_join(
    spark, odd_fleet, plan_of, many_tasks, monkeypatch
):
    data = FleetData(spark, odd_fleet)
    inspect_ts = expr("CAST(inspect_date AS timestamp_ntz) + INTERVAL 9 HOURS")
    inputs = (
        data.inspections.withColumn("inspect_ts", inspect_ts),
        data.telemetry,
        data.turbines,
        data.turbine_models,
    )
    broadcast_rows = snapshots.intraday_snapshot(*inputs).collect()
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(snapshots, "fits_broadcast", lambda _: False)
    monkeypatch.setattr(snapshots, "materialize", capture_plan_and_materialize)
    assert broadcast_rows
    assert_same_rows(snapshots.intraday_snapshot(*inputs), broadcast_rows)
    (readings_plan,) = [plan for plan in plans if "rotor_spd" in plan]
    assert "ShuffledHashJoin" in readings_plan and "SortMergeJoin" not in readings_plan


def test_repair_priority_applies_window_group_limit_before_shuffle(
    spark, sample_fleet, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(inspections.repair_priority(spark, sample_fleet)),
    )


def test_label_filter_is_pushed_down(spark, sample_fleet, plan_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(inspections.inspection_severity(spark, sample_fleet))
    assert (
        "GreaterThan(severity,1)" in plan
        and "GreaterThan(defect_distance,20.0)" in plan
    )


def test_site_filter_is_pushed_down(spark, sample_fleet, plan_of):
    assert "EqualTo(site,AVO)" in plan_of(
        FleetData(spark, sample_fleet).telemetry_of(["AVO"])
    )


def test_tip_speed_series_filters_by_turbine_and_cutoff(spark, odd_fleet):
    cutoff = datetime(2020, 1, 1)
    all_rows = telemetry.tip_speed_series(spark, odd_fleet).collect()
    filtered = telemetry.tip_speed_series(
        spark, odd_fleet, wtg_id=0, before=cutoff
    ).collect()
    assert filtered and sorted(filtered) == sorted(
        row for row in all_rows if row.wtg_id == 0 and row.reading_ts < cutoff
    )


def test_broadcast_if_small_respects_size_limit(spark, plan_of, many_tasks):
    lookup = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    assert "Broadcast" in plan_of(
        spark.range(99).join(broadcast_if_small(lookup, limit_bytes=20_000), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(99).join(broadcast_if_small(lookup, limit_bytes=5_000), "id")
    )


def test_map_concurrently_preserves_order_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = map_concurrently(
            spark,
            lambda item: (item, context.getLocalProperty("spark.jobGroup.id")),
            range(25),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(item, "nightly") for item in range(25)]


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(conf, master="yarn"):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs

    session, checkpoint_dirs = make_fake_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert ensure_shared_folder(session) == "hdfs:///shared" and checkpoint_dirs == [
        "hdfs:///shared"
    ]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(make_fake_session({})[0])

    session, checkpoint_dirs = make_fake_session({}, master="local[2]")
    ensure_shared_folder(session)
    assert len(checkpoint_dirs) == 1
