"""Tests comparing the Katz backoff model with a reference implementation that sums over the whole vocabulary."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from rotorwear.llm.katz import (
    FALLBACK_DISCOUNT,
    RESERVED_PROBABILITY_MASS,
    good_turing_discounts,
    train_and_score,
)
from tests.llm.corpus import (
    create_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split,
)
from tests.support import assert_same_rows

END, UNKNOWN = "", None
ROWS = [
    (doc_id, generate_text(doc_id % 50, 5 + doc_id, ("Ab", "ab", "é")).title())
    for doc_id in range(60)
] + make_edge_case_rows()


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, word_counts in self.after.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.discounts = list(map(good_turing_discounts, counts_of_counts))
        self.totals = {
            context: word_counts.total() for context, word_counts in self.after.items()
        }
        self.weight = cache(self.weight)

    def events(self, text):
        tokens = [END] * (self.order - 1) + split(lowercase_ascii(text)) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def probability(self, context, word):
        if context not in self.totals:
            return self.probability(context[1:], word)
        if count := self.after[context].get(word):
            return (count - self.discounts[len(context)][min(count, 6)]) / self.totals[
                context
            ]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context):
        def unseen_mass(history):
            return 1 - math.fsum(
                self.probability(history, word) for word in self.after[context]
            )

        return unseen_mass(context) / (unseen_mass(context[1:]) if context else 1)


@pytest.mark.parametrize("order, shard_tokens", [(2, 1 << 20), (4, 5000)])
def test_scores_match_reference_model(spark, order, shard_tokens):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 4 != 0

    reference = ReferenceKatzModel(
        [text for doc_id, text in ROWS if is_training_doc(doc_id)], order
    )
    unigram_counts = reference.after[()]
    smoothed_total = reference.totals[()] + len(reference.after[()]) + 1
    for context in list(reference.totals)[:12]:
        assert math.fsum(
            reference.probability(context, word) for word in [*unigram_counts, UNKNOWN]
        ) == pytest.approx(1)

    def build_expected_row(doc_id, text, is_training):
        ngrams = reference.events(text)
        unigram_score = math.fsum(
            math.log10((unigram_counts[word] + 1) / smoothed_total)
            for _, word in ngrams
        )
        score = math.fsum(math.log10(reference.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            is_training,
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            unigram_score,
            score,
        )

    model, scores_df = train_and_score(
        create_documents_df(spark, ROWS), col("doc_id") % 4 != 0, order, shard_tokens
    )
    assert_same_rows(
        scores_df, [build_expected_row(*row, is_training_doc(row[0])) for row in ROWS]
    )
    unseen_rows = [(1, "ab never ab abab seen"), (2, None)]
    assert_same_rows(
        model.score(create_documents_df(spark, unseen_rows)),
        [build_expected_row(*row, False) for row in unseen_rows],
    )


def test_good_turing_total_discount_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    discounts = good_turing_discounts(counts_of_counts)
    assert sum(
        discounts[count] * counts_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(1000)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.252) / (1 - 0.252))
    assert list(good_turing_discounts({})) == [
        0,
        *[FALLBACK_DISCOUNT] * 5,
        RESERVED_PROBABILITY_MASS,
    ]


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    _, scores_df = train_and_score(
        create_documents_df(spark, [(1, "some words")]), lit(False)
    )
    assert scores_df.collect() == [(1, False, 3, 0, 0.0, 0.0)]


def test_empty_input_returns_empty_output(spark):
    assert train_and_score(create_documents_df(spark, []), lit(True))[1].isEmpty()
