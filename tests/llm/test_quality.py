"""Tests for text statistics (against brute force) and for both quality models on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from rotorwear.llm.quality_classifier import fit_rule_ensemble
from rotorwear.llm.quality_rules import apply_quality_rules, learn_decision_list
from rotorwear.llm.statistics import COUNTS, text_statistics
from rotorwear.session import create_local_relation
from tests.llm.corpus import (
    create_documents_df,
    make_labelled_rows,
    make_edge_case_rows,
    generate_text,
    split,
)

ROWS, LABELS = make_labelled_rows()
HOLDOUT_LABELS = dict(LABELS[300:])


def create_quality_labels_df(spark, rows):
    return create_local_relation(spark, rows, "doc_id long, quality int")


def create_training_labels_df(spark):
    return create_quality_labels_df(
        spark, [*LABELS[:300], *LABELS[:5], (None, 0), (301, None), (77_777, 0)]
    )


def brute_force_quality_counts(text):
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rows = [
        *ROWS[:10],
        *make_edge_case_rows(),
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "x <y>\n \n \nx <y>\nx <y> \nx <y>"),
        (
            4,
            f"{generate_text(1, 11)} between {generate_text(1, 30)} and {generate_text(1, 7)}",
        ),
    ]
    actual = (
        text_statistics(create_documents_df(spark, rows))
        .select("document.doc_id", *COUNTS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *brute_force_quality_counts(text or "")) for doc_id, text in rows
    )


def test_decision_list_classifies_held_out_documents(spark):
    predictions = apply_quality_rules(
        create_documents_df(spark, ROWS + make_edge_case_rows()),
        create_training_labels_df(spark),
    ).collect()
    assert len(predictions) == len(ROWS + make_edge_case_rows())
    assert (
        sum(
            row.kept == HOLDOUT_LABELS[row.doc_id]
            for row in predictions
            if row.doc_id in HOLDOUT_LABELS
        )
        >= 97
    )
    assert all(
        row.base_failed and not row.kept for row in predictions if row.n_words < 20
    )
    assert any(row.rejected_by for row in predictions)


def test_sequential_covering_learns_conjunction_and_second_rule_with_noisy_labels(
    spark,
):
    grid = spark.range(1600).select(
        col("id").alias("doc_id"),
        (col("id") % 10).alias("x"),
        (floor(col("id") / 10) % 10).alias("y"),
    )
    true_label = ((col("x") > 5) & (col("y") > 4)) | (col("x") < 1)
    train_df = grid.withColumn(
        "bad", true_label != (pmod(F.hash("doc_id"), lit(40)) == 0)
    )
    decision_list = learn_decision_list(train_df, ["x", "y"])
    assert max(len(rule.conditions) for rule in decision_list.rules) >= 2
    assert grid.filter(decision_list.reason().isNotNull() != true_label).count() <= 32


def test_only_base_rules_apply_without_labels(spark):
    predictions_df = apply_quality_rules(
        create_documents_df(spark, ROWS[:20] + [(99, "short")]),
        create_quality_labels_df(spark, []),
    )
    assert all(row.kept != row.base_failed for row in predictions_df.collect())
    assert apply_quality_rules(
        create_documents_df(spark, []), create_training_labels_df(spark)
    ).isEmpty()


def test_rule_ensemble_scores_held_out_documents(spark):
    docs = create_documents_df(spark, ROWS + make_edge_case_rows())
    model = fit_rule_ensemble(docs, create_training_labels_df(spark), max_examples=250)
    scores = model.score(docs).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert (
        sum(
            (row.score >= 0.7) == HOLDOUT_LABELS[row.doc_id]
            for row in scores
            if row.doc_id in HOLDOUT_LABELS
        )
        >= 97
    )

    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scores if row.score >= 0.7
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_rule_ensemble_rejects_long_passage_repeated_on_one_line(spark):
    # The repetitive texts are synthetic. They match the clean texts in length and in diversity within any 100 words.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 600)
                if doc_id % 3
                else " ".join([generate_text(doc_id, 150)] * 4)
            ),
        )
        for doc_id in range(360)
    ]
    labels = create_quality_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    )
    filtered_df = fit_rule_ensemble(create_documents_df(spark, rows), labels).keep_good(
        create_documents_df(spark, rows[300:])
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(300, 360) if doc_id % 3
    ]


def test_long_repeated_passages_are_rejected_without_labelled_examples(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, doc_id - 800)) for doc_id in range(1000, 1600, 6)
    ]
    labels = create_quality_labels_df(
        spark, [*LABELS, *((doc_id, 1) for doc_id, _ in clean_rows)]
    )
    model = fit_rule_ensemble(create_documents_df(spark, ROWS + clean_rows), labels)
    # Both the long repeated passages and the short repeat are synthetic.
    test_rows = [
        (n_copies, " ".join([generate_text(2000, 150)] * n_copies))
        for n_copies in (1, 2, 4, 30)
    ]
    short_repeat_row = (0, f"{generate_text(2001, 600)} {generate_text(2001, 20)}")
    assert sorted(
        row.doc_id
        for row in model.keep_good(
            create_documents_df(spark, [short_repeat_row, *test_rows])
        ).collect()
    ) == [0, 1]


@pytest.mark.parametrize(
    "labels, score",
    [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (2, 1)], 0.5)],
)
def test_score_is_constant_when_no_rule_can_be_learned(spark, labels, score):
    docs = create_documents_df(spark, [(1, "the same"), (2, "the same")])
    model = fit_rule_ensemble(docs, create_quality_labels_df(spark, labels))
    assert [row.score for row in model.score(docs).collect()] == [score, score]
