"""Tests for word-level and byte-level substring deduplication against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotorwear.llm.prefix_free import sort_suffixes
from rotorwear.llm.substring_dedup import remove_repeated_passages
from rotorwear.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split,
)


def make_repetitive_rows() -> list[tuple]:
    original = generate_text(1, 400)
    rng = random.Random(0)
    words = original.split()
    rows = [
        (1, original),
        (2, original),
        (3, replace_words(original, [30, 81, 131, 300])),
        (4, original.replace(" ", " \n", 200)),
        (5, "echo " * 300),
        (6, "echo " * 50),
        (7, generate_text(7, 80) + " " + generate_text(7, 80)),
        (8, "y" * 200),
        (9, "z" * 201),
        (None, original),
        (9010, generate_text(9006, 3000)),
    ]
    for doc_id, length in enumerate(range(25, 56), start=100):
        start = rng.randrange(300)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, 20),
                        *words[start : start + length],
                        generate_text(-doc_id * 7, 9),
                    ]
                ),
            )
        )
    return rows + make_edge_case_rows()


def brute_force_passage_dedup(rows, window):
    def hash_windows(words):
        return enumerate(
            hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        )

    min_doc_id_by_hash = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None and row[1]):
        for _, window_hash in hash_windows(split(text)):
            min_doc_id_by_hash.setdefault(window_hash, doc_id)
    for doc_id, text in rows:
        words = split(text)
        starts = [
            i
            for i, window_hash in hash_windows(words)
            if doc_id is not None and min_doc_id_by_hash[window_hash] < doc_id
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def brute_force_byte_dedup(rows, length):
    def iter_substrings(data):
        return (data[i : i + length] for i in range(len(data) - length + 1))

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        substring
        for doc_id, data in rows
        if doc_id is not None
        for substring in iter_substrings(data)
    )
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for i, substring in enumerate(iter_substrings(data)):
            if doc_id is not None and substring_counts[substring] > 1:
                removed_mask[i : i + length] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(data), int(removed_mask.sum()), n_spans, np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


@pytest.mark.parametrize("window, first_probe", [(50, 13), (9, 2), (3, 13)])
def test_passage_dedup_matches_brute_force(spark, window, first_probe):
    rows = make_repetitive_rows()
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window, first_probe
    ).collect()
    assert Counter((*row[:3], " ".join(split(row.text))) for row in actual) == Counter(
        brute_force_passage_dedup(rows, window)
    )


def test_preserves_whitespace_in_texts_without_repeats(spark):
    rows = [
        (1, f" {generate_text(1, 60)}\n\n{generate_text(2, 60)}\t"),
        (2, generate_text(3, 60)),
    ]
    assert (
        sorted(
            remove_repeated_passages(create_documents_df(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )


@pytest.mark.parametrize(
    "length, bucket_bytes", [(200, 1 << 17), (200, 100), (24, 4000)]
)
def test_byte_dedup_matches_brute_force_even_when_anchor_buckets_overflow(
    spark, length, bucket_bytes
):
    rows = make_repetitive_rows()
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows), length, bucket_bytes
    ).collect()
    assert Counter((*row[:3], len(row.spans), row.kept) for row in actual) == Counter(
        brute_force_byte_dedup(rows, length)
    )


@given(
    st.lists(st.binary(min_size=1, max_size=40), min_size=1, max_size=4),
    st.randoms(),
    st.sampled_from([8, 9999]),
)
def test_prefix_free_parsing_sorts_suffixes(chunks, rng, depth):
    text = b"".join(rng.choices(chunks, k=30))
    order = sort_suffixes(np.frombuffer(text, np.uint8), np.arange(len(text)), depth)
    assert [text[i : i + depth] for i in order] == sorted(
        text[i : i + depth] for i in range(len(text))
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()
