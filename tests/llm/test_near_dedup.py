"""Tests for near-duplicate clustering (against brute force), sequential pruning and connected components."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from rotorwear.llm.components import connected_components
from rotorwear.llm.minhash import MinHash
from rotorwear.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from rotorwear.llm.stages import Scratch
from rotorwear.session import create_local_relation
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split,
)


def make_near_duplicate_rows() -> list[tuple]:
    original = generate_text(1, 200)
    rng = random.Random(0)
    # Variants of one text with similarities above and below the threshold. The first matches none of the others.
    rows = [(0, replace_words(original, range(5, 200, 40)))]
    rows += [
        (n, replace_words(original, rng.sample(range(10, 200, 20), rng.randint(2, 4))))
        for n in range(1, 70)
    ]
    # A chain in which only adjacent documents are similar.
    chain_words = generate_text(2, 400).split()
    rows += [
        (200 - step, " ".join(chain_words[7 * step : 7 * step + 104]))
        for step in range(12)
    ]
    # Pairs with Jaccard similarity 17/20 (exactly at the threshold) and 16/19 (just below it).
    rows += [
        (300, generate_text(3, 24)),
        (301, generate_text(3, 21)),
        (310, generate_text(4, 23)),
        (311, generate_text(4, 20)),
    ]
    rows += [
        (400, "Two Words"),
        (401, "two\nwords"),
        (402, "words two"),
        (403, "É"),
        (404, "é"),
        (None, original),
    ]
    return rows + make_edge_case_rows()


def brute_force_near_dedup(rows, threshold_pct):
    def get_shingles(text):
        words = split(lowercase_ascii(text))
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        n_shared = len(a & b)
        if 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("block_documents", [4, 256])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_documents):
    rows = make_near_duplicate_rows()
    marked_df = mark_near_duplicates(
        create_documents_df(spark, rows), MinHash(threshold=0.85), block_documents
    )
    assert Counter(map(tuple, marked_df.collect())) == Counter(
        brute_force_near_dedup(rows, 85)
    )


def test_all_versions_of_heavily_duplicated_document_match_across_blocks(spark):
    versions = [generate_text(1, 150), generate_text(2, 150)]
    rows = [(0, text) for text in versions]
    rows += [
        (n, replace_words(versions[n % 2], [n % 150], mark=n)) for n in range(1, 300)
    ]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, rows), block_documents=8
    )
    assert Counter(row.component_id for row in marked_df.collect()) == {0: len(rows)}


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (2, generate_text(1, 99)),
            (1, replace_words(generate_text(1, 99), [50])),
            (3, generate_text(2, 99)),
            (4, None),
        ],
    )
    assert sorted(drop_near_duplicates(docs).collect()) == sorted(
        docs.filter("doc_id != 2").collect()
    )


def test_sequential_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs_early():
    minhash = MinHash(threshold=0.85)

    def binomial_lower_tail(matches, hashes, similarity):
        return sum(
            math.comb(hashes, m) * similarity**m * (1 - similarity) ** (hashes - m)
            for m in range(matches)
        )

    bounds = dict(zip(range(32, minhash.n_hashes + 1, 32), minhash.least_matches()))
    assert (
        sum(
            binomial_lower_tail(min_matches, n_hashes, 0.85)
            for n_hashes, min_matches in bounds.items()
        )
        < 1e-4
    )
    assert binomial_lower_tail(bounds[32], 32, 0.2) > 0.99
    assert (1 - 0.85**minhash.band_rows) ** minhash.n_bands <= minhash.miss_probability


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((leaf, 199) for leaf in range(100, 199)), (7, 7)]
    with Scratch(spark) as scratch:
        actual = connected_components(
            create_local_relation(spark, edges, "doc_id long, other long"), scratch
        ).collect()
    assert sorted(actual) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 200)),
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
