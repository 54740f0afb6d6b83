"""Document scoring with a distributed Katz backoff language model (Katz, 1987), never loaded on a single machine.

A word ``w`` observed after context ``h`` has probability ``c*(h w) / c(h)``, where ``c*`` is the Good-Turing
discounted count. Any other word backs off to ``weight(h)`` times its probability given ``h`` without its first word,
where the backoff weight normalizes the probabilities to sum to exactly 1. The probability mass discounted from
unigrams is assigned to the unknown word. N-grams are not pruned. The end token also left-pads the context at the
start of a text.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rotorwear.llm.hashing import concat_ranges
from rotorwear.llm.ngram_tables import (
    SHARD_FIELDS,
    group_by_shard,
    distinct_ngrams,
    lookup_ngrams,
    to_shard_rows,
    sum_shard_rows,
)
from rotorwear.llm.stages import Scratch, store
from rotorwear.llm.tasks import map_groups, map_rows
from rotorwear.llm.word_blocks import (
    build_vocabulary,
    split_into_blocks,
    encode_blocks,
    unpack_columns,
)

ORDER = 2
SHARD_TOKENS = 1 << 20

# Counts above this threshold are considered reliable and are exempt from Good-Turing discounting.
MAX_DISCOUNTED_COUNT = 5
# Discount used when the Good-Turing estimate is invalid, as happens in very small or very repetitive corpora.
FALLBACK_DISCOUNT = 0.5
# Subtracted even from reliable counts, so that every context reserves some probability mass for unseen words.
RESERVED_PROBABILITY_MASS = 0.01


def good_turing_discounts(frequencies: Mapping[int, int]) -> np.ndarray:
    """Return the absolute discounts for counts 0 to 5, followed by one for all larger counts.

    ``frequencies`` maps each count to the number of n-grams with that count.
    """
    discounts = [0.0]
    singletons = frequencies.get(1, 0)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * frequencies.get(
        MAX_DISCOUNTED_COUNT + 1, 0
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        ratio = math.nan
        if frequencies.get(count) and singletons > cutoff_mass:
            adjusted_count = (
                (count + 1) * frequencies.get(count + 1, 0) / frequencies[count]
            )
            ratio = (adjusted_count / count - cutoff_mass / singletons) / (
                1 - cutoff_mass / singletons
            )
        discounts.append((1 - ratio) * count if 0 < ratio < 1 else FALLBACK_DISCOUNT)
    return np.array([*discounts, RESERVED_PROBABILITY_MASS])


def _discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1).astype(np.int64)]


class Unigrams:
    """Compact lookup of unigram counts by word id, built from a count-of-counts table.

    Ids are assigned in descending count order, and ``n`` tokens have fewer than ``sqrt(2 n)`` distinct counts, so
    the lookup is small enough to serialize with every task.
    """

    def __init__(self, frequencies: Mapping[int, int]):
        counts_desc = sorted(frequencies, reverse=True)
        self._counts = np.array([0, *counts_desc], float)
        self._last_ids = np.cumsum([0, *map(frequencies.get, counts_desc)])
        self.n_tokens = sum(count * n_words for count, n_words in frequencies.items())
        self.n_words = sum(frequencies.values())
        self.discounts = good_turing_discounts(frequencies)
        total_discount = _discount(self._counts[1:], self.discounts) @ np.diff(
            self._last_ids
        )
        self._unknown = total_discount / self.n_tokens if self.n_tokens else 1.0

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's count in the training data."""
        return self._counts[np.searchsorted(self._last_ids, word_ids)]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted unigram probabilities for the given word counts."""
        discounted_probs = (counts - _discount(counts, self.discounts)) / max(
            self.n_tokens, 1
        )
        return np.where(counts > 0, discounted_probs, self._unknown)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    ``vocabulary`` and ``tables`` are persisted in shared storage, and ``discounts`` is keyed by n-gram order.
    The ``counts`` tables hold the count of each n-gram of order 2 or higher. The ``contexts`` tables hold the total
    count and backoff weight of each context.
    """

    vocabulary: DataFrame
    tables: DataFrame
    n_shards: int
    unigrams: Unigrams
    discounts: dict[int, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, using the same output schema as :func:`train_and_score`."""
        with Scratch(docs.sparkSession) as scratch:
            blocks = scratch.store(split_into_blocks(docs, lit(False)))
            blocks = store(
                encode_blocks(blocks, self.vocabulary, scratch), "word-blocks"
            )
        return _score_blocks(self, blocks)


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[KatzModel, DataFrame]:
    """Train an n-gram model of the given ``order`` on the rows where ``is_training`` is true, and score all rows.

    The scores have one row per input row, even if ``doc_id`` is null or duplicated. The columns are ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under add-one
    smoothed unigrams) and ``score`` (log10 probability under the model). Duplicate rows are counted separately. Null
    or empty text is scored as a single end token. With no training rows, every token is unknown and both scores are 0.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2")
    with Scratch(docs.sparkSession) as scratch:
        blocks = scratch.store(split_into_blocks(docs, is_training))
        vocabulary = store(build_vocabulary(blocks, scratch), "vocabulary")
        blocks = store(encode_blocks(blocks, vocabulary, scratch), "word-blocks")

    unigrams = Unigrams(dict(vocabulary.groupBy("count").agg(F.count("*")).collect()))
    n_shards = unigrams.n_tokens // shard_tokens + 1
    counts = store(_count_ngrams(blocks, order, n_shards), "ngram-counts")
    discounts = {1: unigrams.discounts} | _estimate_discounts(counts, order)
    contexts = store(
        _compute_backoff_weights(counts, n_shards, unigrams, discounts),
        "backoff-weights",
    )

    model = KatzModel(
        vocabulary, counts.unionByName(contexts), n_shards, unigrams, discounts
    )
    return model, _score_blocks(model, blocks)


def _ngrams(block: dict, order: int) -> np.ndarray:
    """Return the n-gram ending at each token of a block, as a word id array of shape ``(order, n_tokens)``."""
    (tokens,) = unpack_columns(block["tokens"])
    positions = concat_ranges(np.zeros_like(block["lengths"]), block["lengths"])
    end_token = tokens[-1]
    return np.stack(
        [
            np.where(positions >= lag, np.roll(tokens, lag), end_token)
            for lag in reversed(range(order))
        ]
    )


def _count_ngrams(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    def count_block_ngrams(block: dict) -> Iterator[tuple]:
        ngrams = _ngrams(block, order).compress(
            np.repeat(block["training"], block["lengths"]), axis=1
        )
        for width in range(2, order + 1):
            unique_ngrams, inverse = distinct_ngrams(ngrams[-width:])
            yield from to_shard_rows(
                "counts", unique_ngrams, [np.bincount(inverse).astype(float)], n_shards
            )

    return sum_shard_rows(
        map_rows(blocks, count_block_ngrams, SHARD_FIELDS), lambda _, sums: sums
    )


def _estimate_discounts(counts: DataFrame, order: int) -> dict[int, np.ndarray]:
    def count_frequencies(shard: dict) -> Iterator[tuple]:
        ngram_counts = unpack_columns(shard["payload"])[-1].view(float)
        return (
            (shard["width"], count, np.count_nonzero(ngram_counts == count))
            for count in range(1, MAX_DISCOUNTED_COUNT + 2)
        )

    frequencies = (
        map_rows(counts, count_frequencies, "width int, seen int, n long")
        .groupBy("width", "seen")
        .sum("n")
        .collect()
    )
    return {
        width: good_turing_discounts(
            {count: n for ngram_width, count, n in frequencies if ngram_width == width}
        )
        for width in range(2, order + 1)
    }


def _lower_order_totals(
    ngrams: np.ndarray, totals: np.ndarray, unigrams: Unigrams
) -> np.ndarray:
    """For each n-gram in a shard, sum the totals of all n-grams that share its suffix (all but the first word)."""
    if len(ngrams) == 1:
        return np.full(len(totals), float(unigrams.n_tokens))
    if len(ngrams) == 2:
        return unigrams.counts(ngrams[1])
    _, inverse = distinct_ngrams(ngrams[1:])
    return np.bincount(inverse, totals)[inverse]


def _compute_backoff_weights(
    counts: DataFrame, n_shards: int, unigrams: Unigrams, discounts: dict
) -> DataFrame:
    def aggregate_by_context(shard: dict) -> Iterator[tuple]:
        columns = unpack_columns(shard["payload"])
        width = shard["width"]
        ngrams = columns[:width]
        ngram_counts = columns[width].view(float)
        suffix_counts = _lower_order_totals(ngrams, ngram_counts, unigrams)
        terms = (
            ngram_counts,
            _discount(ngram_counts, discounts[width]),
            suffix_counts - _discount(suffix_counts, discounts[width - 1]),
        )
        contexts, inverse = distinct_ngrams(ngrams[:-1])
        return to_shard_rows(
            "contexts",
            contexts,
            [np.bincount(inverse, term) for term in terms],
            n_shards,
        )

    def finalize_weights(contexts: np.ndarray, sums: np.ndarray) -> list[np.ndarray]:
        # Redistribute the discounted mass over unseen words in proportion to their lower-order probabilities.
        total, total_discount, suffix_seen_mass = sums
        suffix_total = _lower_order_totals(contexts, total, unigrams)
        return [
            total,
            (total_discount / total)
            / ((suffix_total - suffix_seen_mass) / suffix_total),
        ]

    return sum_shard_rows(
        map_rows(counts, aggregate_by_context, SHARD_FIELDS), finalize_weights
    )


def _score_blocks(model: KatzModel, blocks: DataFrame) -> DataFrame:
    n_shards = model.n_shards
    unigrams = model.unigrams
    discounts = model.discounts
    order = max(model.discounts)

    def build_lookup_requests(block: dict) -> Iterator[tuple]:
        ngrams = _ngrams(block, order)
        for width in range(2, order + 1):
            for table, lookup_keys in (
                ("counts", ngrams[-width:]),
                ("contexts", ngrams[-width:-1]),
            ):
                for shard_row in to_shard_rows(
                    table, distinct_ngrams(lookup_keys)[0], [], n_shards
                ):
                    yield *shard_row, block["block"]

    def score_block(group: Iterator[dict]) -> Iterator[tuple]:
        block = next(group)
        payloads = {
            (row["table"], row["width"], row["shard"]): row["payload"] for row in group
        }

        def lookup_values(table: str, ngrams: np.ndarray, n_values: int) -> np.ndarray:
            unique_ngrams, inverse = distinct_ngrams(ngrams)
            values = np.zeros((n_values, unique_ngrams.shape[1]))
            for shard, indices in group_by_shard(unique_ngrams, n_shards):
                if payload := payloads.get((table, len(ngrams), shard)):
                    values[:, indices] = unpack_columns(payload).view(float)
            return values.take(inverse, axis=1)

        def compute_probabilities(ngrams: np.ndarray) -> np.ndarray:
            if len(ngrams) == 1:
                return unigrams.probabilities(word_counts)
            lower_order_probs = compute_probabilities(ngrams[1:])
            (counts,), (total, weight) = lookup_values(
                "counts", ngrams, 1
            ), lookup_values("contexts", ngrams[:-1], 2)
            discounted_probs = (
                counts - _discount(counts, discounts[len(ngrams)])
            ) / np.maximum(total, 1)
            return np.where(
                counts > 0,
                discounted_probs,
                np.where(total > 0, weight, 1.0) * lower_order_probs,
            )

        block_ngrams = _ngrams(block, order)
        lengths = block["lengths"]
        word_counts = unigrams.counts(block_ngrams[-1])

        def sum_by_document(values: np.ndarray) -> list:
            return np.add.reduceat(values, np.cumsum(lengths) - lengths).tolist()

        return zip(
            block["doc_ids"],
            block["training"].tolist(),
            lengths.tolist(),
            sum_by_document((word_counts > 0).astype(np.int64)),
            sum_by_document(
                np.log10((word_counts + 1) / (unigrams.n_tokens + unigrams.n_words + 1))
            ),
            sum_by_document(np.log10(compute_probabilities(block_ngrams))),
        )

    lookup_results = lookup_ngrams(
        model.tables,
        map_rows(blocks, build_lookup_requests, f"{SHARD_FIELDS}, block long"),
    )
    schema = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    return map_groups(
        blocks.unionByName(lookup_results, True),
        ["block"],
        score_block,
        schema,
        order=["table"],
    )
