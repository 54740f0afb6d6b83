"""Tests for sampling, train/test splits and approximate aggregates against exact results."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from rotorwear.operators.profiling import approximate_coverage
from rotorwear.operators.training_rows import clean_snapshot, train_test_split
from rotorwear.plans import features, profiles, telemetry
from rotorwear.plans.common_sql import READING_WEAR
from rotorwear.plans.profiles_sql import CHANNEL_VALUES, EXACT_COVERAGE
from rotorwear.sources.fleet import FleetData
from tests.support import assert_same_rows, run_sql, write_tables


def assert_approx_sample_fraction(
    sample_counts: Counter, total_counts: Counter, fraction: float
) -> None:
    for group, n in total_counts.items():
        assert abs(sample_counts[group] - fraction * n) <= 2 * math.sqrt(n) + 1, group


def test_sample_is_deterministic_and_keeps_ten_percent_per_site(spark, sample_fleet):
    sample = telemetry.sample_telemetry(spark, sample_fleet).collect()
    _, readings = run_sql("SELECT reading_id, site FROM telemetry", sample_fleet)
    assert not Counter((row.reading_id, row.site) for row in sample) - Counter(readings)
    assert_approx_sample_fraction(
        Counter(row.site for row in sample), Counter(site for _, site in readings), 0.1
    )
    assert_same_rows(telemetry.sample_telemetry(spark, sample_fleet), sample)

    reseeded_ids = {
        row.reading_id
        for row in telemetry.sample_telemetry(spark, sample_fleet, seed=1).collect()
    }
    assert len(reseeded_ids & {row.reading_id for row in sample}) < 0.2 * len(sample)


def test_full_sample_returns_exact_totals(spark, odd_fleet):
    sql = f"SELECT site, count(*), count(*), sum(rain_wind), 0 FROM ({READING_WEAR}) GROUP BY site"
    assert_same_rows(
        telemetry.sampled_fatigue_estimate(spark, odd_fleet, fraction=1.0),
        run_sql(sql, odd_fleet)[1],
    )


def test_duplicate_readings_are_sampled_independently(spark, tmp_path):
    # This rotor gives each reading a rain impact of 7. Duplicates of one reading make up a third of the site's rows.
    base_row = {
        "site": "A",
        "wtg_id": 1,
        "reading_ts": datetime(2020, 1, 1),
        "rotor_spd": 7.0,
    }
    data_dir = write_tables(
        tmp_path,
        telemetry=[{"reading_id": max(i, 3000), **base_row} for i in range(9000)],
        turbines=[{"wtg_id": 1, "wtg_model_id": 1}],
        turbine_models=[{"wtg_model_id": 1, "rotor_diameter_m": 2 / math.pi}],
    )
    (estimate,) = telemetry.sampled_fatigue_estimate(spark, data_dir).collect()
    assert abs(estimate.n_sampled - 900) <= 2 * math.sqrt(9000)
    assert abs(estimate.rain_wind_estimate - 7 * 9000) <= 20 * math.sqrt(49 * 9000)
    assert estimate[3:] == pytest.approx(
        (70 * estimate.n_sampled, math.sqrt(90 * 49 * estimate.n_sampled))
    )
    assert telemetry.sampled_fatigue_estimate(spark, data_dir).collect() == [estimate]


def test_split_holds_out_twenty_percent_regardless_of_partitioning(spark, sample_fleet):
    split_df = features.train_test_split(spark, sample_fleet)
    repartitioned_df = clean_snapshot(
        FleetData(spark, sample_fleet).wear_archive
    ).repartition(5, "severity")
    resplit_df = train_test_split(repartitioned_df, ["archive_id"])
    assert_same_rows(resplit_df.select(*split_df.columns), split_df)
    rows = resplit_df.collect()
    assert_approx_sample_fraction(
        Counter(row.site for row in rows if row.is_test),
        Counter(row.site for row in rows),
        0.2,
    )

    assignments = (
        train_test_split(repartitioned_df, ["wtg_id"])
        .select("wtg_id", "is_test")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.wtg_id for row in assignments})


def test_approximate_quantiles_are_within_rank_error(spark, sample_fleet):
    exact = {
        (site, channel): values
        for site, channel, values in run_sql(CHANNEL_VALUES, sample_fleet)[1]
    }
    profile = profiles.telemetry_quantiles_approx(spark, sample_fleet).collect()
    assert Counter((row.site, row.channel) for row in profile) == Counter(exact.keys())
    for row in profile:
        values = np.array(exact[row.site, row.channel])
        n = len(values)
        if n == 0:
            assert row[2:] == (0, None, None, None, None, None, None)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for p, estimate in zip(
            (0.25, 0.5, 0.75, 0.99), (row.q25, row.q50, row.q75, row.q99)
        ):
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - p * n).min()
                <= 0.001 * n + 1
            )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, sample_fleet
):
    _, exact = run_sql(EXACT_COVERAGE, sample_fleet)
    coverage = profiles.telemetry_coverage_approx(spark, sample_fleet)
    actual = {row[:2]: row[2:] for row in coverage.collect()}
    assert len(actual) == len(exact)
    for site, year, n_rows, *distinct_counts in exact:
        assert actual[site, year][0] == n_rows
        assert actual[site, year][1:] == pytest.approx(distinct_counts, rel=0.05)

    readings = FleetData(spark, sample_fleet).telemetry
    coverage_with_duplicates = approximate_coverage(
        readings.union(readings).repartition(7)
    )
    assert_same_rows(coverage_with_duplicates.drop("n_rows"), coverage.drop("n_rows"))
