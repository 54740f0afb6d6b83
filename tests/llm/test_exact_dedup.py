"""Tests for exact deduplication and the Misra-Gries heavy hitters summary."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from rotorwear.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split

ROWS = [
    *(
        (doc_id, "a very" + " " * (1 + doc_id % 3) + "common text")
        for doc_id in range(60)
    ),
    (2, "a very   common text"),
    (None, "a very   common text"),
    (100, "tied text"),
    (101, "tie dtext"),
    (102, "Tied text"),
    *make_edge_case_rows(),
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256("".join(split(text)).encode()).digest()].append(
            (doc_id, text)
        )
    for digest, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, (doc_id, text) in enumerate(members):
            yield (doc_id, members[0][0], len(members), rank == 0, digest), text


@pytest.mark.parametrize("counters", [2, 1024])
def test_mark_duplicates_matches_brute_force_regardless_of_summary_size(
    spark, counters
):
    marked_df = mark_exact_duplicates(create_documents_df(spark, ROWS), counters)
    assert Counter(map(tuple, marked_df.collect())) == Counter(
        row for row, _ in brute_force_exact_dedup(ROWS)
    )


def test_drop_duplicates_keeps_canonical_rows_and_all_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters=2)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        (row[0], text) for row, text in brute_force_exact_dedup(ROWS) if row[3]
    )


def test_misra_gries_is_bounded_and_retains_all_heavy_hitters(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 5 == 0, -2).otherwise(col("id"))
    summary = dict(
        misra_gries(
            spark.range(3000, numPartitions=7).select(key.alias("key")), "key", 9
        ).collect()
    )
    assert len(summary) <= 9
    assert 1000 - 300 <= summary[-1] <= 1000 and 400 - 300 <= summary[-2] <= 400


def test_empty_input_returns_empty_output(spark):
    assert (
        mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()
        and drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    )


def test_misra_gries_retains_key_just_above_threshold_among_unique_keys(spark):
    n_rows, n_counters = 40_000, 9
    error_bound = n_rows // (n_counters + 1)
    # The heavy hitter comes first, so every later decrement applies to it.
    keys_df = spark.range(n_rows, numPartitions=5).selectExpr(
        f"if(id <= {error_bound}, -1, id) AS key"
    )
    ((key, estimated_count),) = misra_gries(keys_df, "key", n_counters).collect()
    assert key == -1
    assert 0 < estimated_count <= error_bound + 1
