"""Tests for domain posteriors and for fitting sampling rates to token targets."""

from collections import Counter

import numpy as np
import pytest

from rotorwear.llm.mixing import (
    resample_documents,
    fit_domain_classifier,
    fit_sampling_rates,
    compute_sampling_rates,
)
from rotorwear.session import create_local_relation
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

NORTH = ("kv", "ø", "sk")
SOUTH = ("la", "mi", "o")
ROWS = [
    (doc_id, generate_text(doc_id, 60, SOUTH if doc_id % 4 else NORTH))
    for doc_id in range(200)
]
BILINGUAL_ROW = (500, f"{generate_text(1, 40, NORTH)} {generate_text(1, 40, SOUTH)}")


def create_domain_labels_df(spark, n_labelled):
    rows = [
        (doc_id, "south" if doc_id % 4 else "north") for doc_id in range(n_labelled)
    ]
    return create_local_relation(
        spark, [*rows, (None, "west"), (150, None)], "doc_id long, domain string"
    )


def totals(rows) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)


def test_resampling_matches_domain_weights_and_copy_counts(spark):
    docs = create_documents_df(
        spark,
        [
            *ROWS,
            BILINGUAL_ROW,
            *(row for row in make_edge_case_rows() if row[0] != 9006),
        ],
    )
    classifier = fit_domain_classifier(docs, create_domain_labels_df(spark, 100))
    rates = compute_sampling_rates(
        docs, classifier, {"north": 3, "south": 2, "unheard of": 5}, total_tokens=10_000
    )
    rows = rates.collect()
    by_id = {row.doc_id: row for row in rows}

    assert classifier.domains == ("north", "south")
    assert all(
        by_id[doc_id].posterior[bool(doc_id % 4)] > 0.99 for doc_id in range(100, 200)
    )
    assert 0.001 < by_id[500].posterior[0] < 0.999
    assert totals(rows) == pytest.approx([6000, 4000], rel=0.01)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert by_id[9001].rate == by_id[9003].n_copies == 0

    resampled_df = resample_documents(docs, rates)
    assert resampled_df.columns == docs.columns
    expected_counts = Counter(row.doc_id for row in rows for _ in range(row.n_copies))
    assert Counter(row.doc_id for row in resampled_df.collect()) == expected_counts


@pytest.mark.parametrize("max_rate, reached", [(10.0, [225, 75]), (1.0, None)])
def test_rates_stay_within_bounds(spark, max_rate, reached):
    rows = [(100, [0.8, 0.2], 1.0), (100, [0.5, 0.5], 1.0), (100, [0.0, 1.0], 1.0)]
    rates_df = create_local_relation(
        spark, rows, "n_tokens long, posterior array<double>, rate double"
    )
    fitted = sorted(
        fit_sampling_rates(
            rates_df, np.array([0.75, 0.25]), max_rate=max_rate
        ).collect(),
        reverse=True,
    )
    assert fitted[2].rate == 0
    if reached:
        assert totals(fitted) == pytest.approx(reached, abs=1)
    else:
        assert fitted[0].rate == max_rate


def test_rare_domain_is_oversampled_to_target_weight(spark, caplog):
    docs = create_documents_df(
        spark, [row for row in ROWS if row[0] % 4 or row[0] < 12]
    )
    classifier = fit_domain_classifier(docs, create_domain_labels_df(spark, 12))
    rates = compute_sampling_rates(docs, classifier, {"north": 1, "south": 1})
    assert totals(rates.collect()) == pytest.approx([4590, 4590], rel=0.001)
    assert resample_documents(docs, rates).filter(
        "doc_id % 4 = 0"
    ).count() == pytest.approx(4590 / 60, abs=3)
    assert "misses its targets" not in caplog.text


@pytest.mark.parametrize(
    "posterior, limits",
    [([1.0, 0.0], {"max_rate": 1.0}), ([0.8, 0.2], {"max_steps": 1}), ([0.6, 0.4], {})],
    ids=["ceiling", "too few steps", "out of reach"],
)
def test_missed_targets_are_logged_with_actual_totals(spark, caplog, posterior, limits):
    rows = [(100, posterior, 1.0), (100, [0.5, 0.5], 1.0), (100, [0.0, 1.0], 1.0)]
    rates_df = create_local_relation(
        spark, rows, "n_tokens long, posterior array<double>, rate double"
    )
    actual_totals = totals(
        fit_sampling_rates(rates_df, np.array([0.75, 0.25]), **limits).collect()
    )
    assert (
        f"{actual_totals.round(1).tolist()} tokens by domain instead of [225.0, 75.0]"
        in caplog.text
    )


@pytest.mark.parametrize("n_labelled", [0, 1])
def test_fewer_than_two_domains_keeps_one_copy_per_document(spark, n_labelled):
    docs = create_documents_df(spark, [*ROWS[:5], (6, generate_text(6, 60_000))])
    rates = compute_sampling_rates(
        docs,
        fit_domain_classifier(docs, create_domain_labels_df(spark, n_labelled)),
        {"north": 1},
    )
    assert [row.n_copies for row in rates.collect()] == [1] * 6


def test_empty_input_returns_empty_result(spark):
    classifier = fit_domain_classifier(
        create_documents_df(spark, ROWS), create_domain_labels_df(spark, 8)
    )
    docs = create_documents_df(spark, [])
    assert resample_documents(
        docs, compute_sampling_rates(docs, classifier, {"north": 1})
    ).isEmpty()
