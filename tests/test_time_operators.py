"""Test point-in-time totals, as-of joins and interval operators against brute-force reference results."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwear.operators.operating_history import daily_faults
from rotorwear.operators.point_in_time import period_totals, point_in_time_totals
from rotorwear.operators.temporal import (
    add_missing_months,
    as_of_join,
    split_intervals_by_day,
    merge_intervals,
)
from rotorwear.session import create_local_relation
from tests.support import assert_same_rows, create_table_df

MIDNIGHT = datetime(2020, 3, 1)

keys = st.sampled_from([1, 2, None])
days = st.dates(date(2020, 2, 27), date(2020, 3, 3))
times = st.builds(
    lambda slot, micros: MIDNIGHT + timedelta(minutes=10 * slot, microseconds=micros),
    st.integers(-6, 6),
    st.sampled_from([0, 1, -1, 95_000_000]),
)
daily_rows = st.lists(
    st.tuples(keys, days | st.none(), st.integers(-9, 9) | st.none()),
    min_size=10,
    max_size=30,
)


def make_timestamp(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def get_amounts_in_period(daily_amounts, key, start, end):
    amounts = [
        amount
        for row_key, day, amount in daily_amounts
        if key and row_key == key and day and end and start <= day < end
    ]
    return [amount for amount in amounts if amount is not None]


@settings(max_examples=8)
@given(st.lists(st.tuples(keys, days | st.none()), min_size=5, max_size=12), daily_rows)
def test_point_in_time_totals_match_range_join(spark, cutoffs, daily_amounts):
    actual_df = point_in_time_totals(
        create_local_relation(spark, cutoffs, "key int, inspect_date date"),
        create_local_relation(
            spark, daily_amounts, "key int, reading_day date, amount bigint"
        ),
        ["key"],
        ["amount"],
    )
    histories = [
        (key, day, get_amounts_in_period(daily_amounts, key, date.min, day))
        for key, day in cutoffs
    ]
    assert_same_rows(
        actual_df,
        [
            (key, day, sum(history) if history else None)
            for key, day, history in histories
        ],
    )


@settings(max_examples=8)
@given(
    st.sets(st.tuples(keys, days | st.none(), days), min_size=5, max_size=12),
    daily_rows,
)
def test_period_totals_match_range_join(spark, periods, daily_amounts):
    actual_df = period_totals(
        create_local_relation(spark, periods, "key int, opens date, closes date"),
        create_local_relation(
            spark, daily_amounts, "key int, reading_day date, amount bigint"
        ),
        ["key"],
        ["amount"],
        start="opens",
        end="closes",
    )
    totals = [
        float(sum(get_amounts_in_period(daily_amounts, key, start or date.min, end)))
        for key, start, end in periods
    ]
    assert_same_rows(
        actual_df, [(*period, total) for period, total in zip(periods, totals)]
    )


@settings(max_examples=10)
@given(
    st.lists(st.tuples(keys, times), min_size=15, max_size=40),
    st.sets(st.tuples(keys, times | st.none()), min_size=4, max_size=15),
    st.sampled_from([timedelta(minutes=30), timedelta(0), timedelta(days=2)]),
)
def test_as_of_join_finds_latest_observation_within_tolerance(
    spark, rows, observations, tolerance
):
    def get_latest_observed_ts(key, ts):
        candidates = [
            observed_ts
            for row_key, observed_ts in observations
            if key and row_key == key and observed_ts
        ]
        return max(
            (
                observed_ts
                for observed_ts in candidates
                if ts - tolerance <= observed_ts <= ts
            ),
            default=None,
        )

    actual_df = as_of_join(
        create_local_relation(spark, rows, "key int, time timestamp_ntz"),
        create_local_relation(spark, observations, "key int, seen timestamp_ntz"),
        "key",
        "time",
        "seen",
        tolerance,
    )
    assert_same_rows(
        actual_df, [(key, ts, get_latest_observed_ts(key, ts)) for key, ts in rows]
    )


def test_intervals_merge_when_nested_adjacent_or_within_gap(spark):
    intervals = [(0, 100), (10, 20), (50, 60), (100, 110), (115, 120), (126, 130)]
    rows = [(1, make_timestamp(start), make_timestamp(end)) for start, end in intervals]
    df = create_local_relation(
        spark, rows, "k int, start_ts timestamp_ntz, end_ts timestamp_ntz"
    )
    merged_df = merge_intervals(df, ["k"], gap=timedelta(minutes=5))
    assert_same_rows(
        merged_df,
        [
            (1, make_timestamp(0), make_timestamp(120)),
            (1, make_timestamp(126), make_timestamp(130)),
        ],
    )


def test_interval_ending_at_midnight_excludes_next_day(spark):
    df = create_local_relation(
        spark,
        [
            (make_timestamp(-30), make_timestamp(1440)),
            (make_timestamp(5), make_timestamp(5)),
        ],
        "start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    assert_same_rows(
        split_intervals_by_day(df),
        [
            (make_timestamp(-30), make_timestamp(0), date(2020, 2, 29)),
            (make_timestamp(0), make_timestamp(1440), date(2020, 3, 1)),
        ],
    )


def test_missing_months_are_added_only_within_observed_range(spark):
    rows = [
        (1, date(2019, 11, 1), 5),
        (1, date(2020, 2, 1), 6),
        (2, date(2020, 1, 1), 7),
    ]
    filled_df = add_missing_months(
        create_local_relation(spark, rows, "k int, month_start date, n int"), "k"
    )
    assert_same_rows(
        filled_df, [*rows, (1, date(2019, 12, 1), None), (1, date(2020, 1, 1), None)]
    )


def test_fault_episode_spans_midnight_but_ends_at_gap_or_correction(spark):
    readings = [(-10, 7), (0, 7), (10, 7), (21, 7), (30, 7), (30, 0), (40, 7), (50, 8)]
    telemetry_df = create_table_df(
        spark,
        "telemetry",
        [
            {
                "reading_id": reading_id,
                "wtg_id": 1,
                "reading_ts": make_timestamp(minute),
                "fault_code": code,
                "received_ts": MIDNIGHT,
            }
            for reading_id, (minute, code) in enumerate(readings)
        ],
    )
    assert_same_rows(
        daily_faults(telemetry_df),
        [
            (1, date(2020, 2, 29), 7, 1, 10),
            (1, date(2020, 3, 1), 7, 2, 40),
            (1, date(2020, 3, 1), 8, 1, 10),
        ],
    )
