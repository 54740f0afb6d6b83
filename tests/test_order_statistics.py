"""Tests for distributed quantiles, row numbering and ordinal encoding against in-memory reference results."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, floor, lit, spark_partition_id

from rotorwear.models.importance import with_shuffled_values
from rotorwear.operators.preprocessing import ordinal_encode
from rotorwear.operators.profiling import describe_numeric
from rotorwear.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    exact_summary,
)
from rotorwear.operators.ranking import add_row_number_by_time, add_row_number
from rotorwear.session import create_local_relation
from tests.support import assert_same_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 0.999, 1]

edge_case_numbers = st.one_of(
    st.floats(-1e100, 1e100),
    st.sampled_from([None, float("nan"), 0.0, -0.0, 1.0, 5e-324]),
    st.floats(1, 1.001),
)


def assert_quantiles_match_numpy(spark, groups, **options):
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_relation(spark, rows, "key string, value double")
    actual = dict(
        exact_quantiles(df, ["key"], "value", PROBABILITIES, **options).collect()
    )
    valid_values = {
        key: [v for v in values if v is not None and not np.isnan(v)]
        for key, values in groups.items()
    }
    assert actual.keys() == {key for key, values in valid_values.items() if values}
    for key, quantiles in actual.items():
        tolerance = 1e-15 * max(map(abs, valid_values[key]))
        assert quantiles == pytest.approx(
            np.quantile(valid_values[key], PROBABILITIES), rel=1e-15, abs=tolerance
        )


@settings(max_examples=6)
@given(
    st.fixed_dictionaries(
        {key: st.lists(edge_case_numbers, max_size=30) for key in [None, *"abcdefg"]}
    )
)
def test_quantiles_match_numpy(spark, groups):
    assert_quantiles_match_numpy(spark, groups)


def test_quantiles_match_numpy_when_buckets_exceed_task_limit(spark, many_tasks):
    rng = random.Random(1)
    groups = {
        "neighbouring ids": [1e12 + i for i in range(2000)],
        "one value holds a third": [7.0] * 700
        + [rng.gauss(7, 0.001) for _ in range(1400)],
        "negative": [-1 - rng.random() / 1000 for _ in range(500)],
    }
    assert_quantiles_match_numpy(spark, groups, task_limit=16)


def test_moments_merged_across_buckets_match_numpy(spark, many_tasks):
    rng = random.Random(3)
    groups = {
        None: [rng.gauss(0, 50) for _ in range(900)],
        "far from zero": [rng.gauss(1e9, 1e5) for _ in range(900)],
        "one outlier": [0.0] * 300 + [1e12],
        "constant": [0.1] * 77,
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in (*values, None, float("nan"))
    ]
    actual = exact_summary(
        create_local_relation(spark, rows, "key string, value double"),
        ["key"],
        "value",
        [0.5],
    ).collect()
    assert {row.key for row in actual} == groups.keys()
    for key, *moments, (median,) in actual:
        values = groups[key]
        expected = [
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            min(values),
            max(values),
            np.median(values),
        ]
        assert [*moments, median] == pytest.approx(expected, rel=1e-10, abs=1e-15)


def test_describe_numeric_scans_input_twice(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = create_local_relation(spark, [(4, None)], "once int, never double")
    summary = describe_numeric(df.mapInArrow(count_scans, df.schema)).collect()
    assert sorted(summary) == [
        ("never", 0, *[None] * 7),
        ("once", 1, 4.0, None, *[4.0] * 5),
    ]
    assert scan_count.value == 2


def test_frequency_weights_are_equivalent_to_repeated_rows(spark):
    value_counts = create_local_relation(
        spark, [(1.0, 3), (2.0, 1), (10.0, 4)], "value double, n bigint"
    )
    (actual,) = exact_quantiles(
        value_counts, [], "value", PROBABILITIES, frequency="n"
    ).first()
    assert actual == pytest.approx(
        np.quantile([1, 1, 1, 2, 10, 10, 10, 10], PROBABILITIES)
    )


def test_median_averages_middle_values_for_even_count(spark):
    df = create_local_relation(
        spark, [(age, None) for age in (1, 2, 3, 4)], "age int, nothing double"
    )
    assert column_quantiles(df, ["age", "nothing"], [0.5]) == {"age": [2.5]}


def test_row_numbers_follow_sort_order_within_each_group(spark, many_tasks):
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), rng.randrange(50)) for _ in range(3000)]
    numbered = add_row_number(
        create_local_relation(spark, rows, "key int, value int"),
        ["key"],
        ["value"],
        "n",
    ).collect()
    for key in {key for key, _ in rows}:
        expected = list(
            enumerate(
                sorted(value for row_key, value in rows if row_key == key), start=1
            )
        )
        assert (
            sorted((row.n, row.value) for row in numbered if row.key == key) == expected
        )


@pytest.mark.parametrize("task_limit", [10, 10_000])
def test_row_numbers_are_contiguous_across_months_regardless_of_task_limit(
    spark, many_tasks, task_limit
):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 2]), datetime(2020, rng.randint(1, 12), rng.randint(1, 3)))
        for _ in range(900)
    ]
    numbered = add_row_number_by_time(
        create_local_relation(spark, rows, "key int, time timestamp_ntz"),
        "key",
        ["time"],
        "n",
        task_limit,
    )
    sorted_groups = [sorted(row for row in rows if row[0] == key) for key in (1, 2)]
    assert_same_rows(
        numbered,
        [(*row, n) for group in sorted_groups for n, row in enumerate(group, start=1)],
    )


def test_row_numbering_spreads_duplicate_rows_across_partitions(spark, many_tasks):
    duplicates = spark.range(0, 8000, numPartitions=8).select(
        (col("id") * 0).alias("key"), lit("same").alias("value")
    )
    numbered = (
        add_row_number(duplicates, ["key"], ["value"], "n")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.n for row in numbered) == list(range(1, 8001))
    assert max(Counter(row.task for row in numbered).values()) <= 2000


def test_ordinal_encoding_is_contiguous_for_high_cardinality_ids(spark, many_tasks):
    ids = spark.range(50_000).withColumn("wtg_id", floor(col("id") / 2) * 7 - 1000)
    encoded = ordinal_encode(ids, {"wtg_id": "ordinal"})
    assert tuple(
        encoded.agg(count_if(col("ordinal") == floor(col("id") / 2))).first()
    ) == (50_000,)


def test_shuffled_values_form_a_permutation_without_fixed_points(spark, many_tasks):
    df = spark.range(2000).withColumn("value", col("id"))
    pairs = np.array(
        with_shuffled_values(df, "id", ("value",))
        .select("value", "shuffled.value")
        .collect()
    )
    assert sorted(pairs[:, 0]) == sorted(pairs[:, 1]) == list(range(2000))
    assert (pairs[:, 0] != pairs[:, 1]).all()
    assert abs(np.corrcoef(pairs.T)[0, 1]) < 0.1
