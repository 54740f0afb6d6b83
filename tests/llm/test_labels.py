"""Tests for bounded sampling of labelled documents."""

from rotorwear.llm.labels import sample_labelled_documents
from rotorwear.session import create_local_relation
from tests.llm.corpus import create_documents_df


def create_quality_labels_df(spark, rows):
    return create_local_relation(spark, rows, "doc_id long, quality int")


def test_sample_is_deduplicated_by_doc_id(spark):
    docs_df = create_documents_df(
        spark,
        [
            *[(1, "often")] * 500,
            (1, None),
            (2, None),
            (3, "unlabelled"),
            (None, "nameless"),
        ],
    )
    labels_df = create_quality_labels_df(
        spark, [(1, 1), (1, 0), (2, 1), (3, None), (4, 1), (None, 1)]
    )
    sample_df = sample_labelled_documents(docs_df, labels_df, "quality", max_examples=2)
    assert sorted(sample_df.select("doc_id", "text", "label").collect()) == [
        (1, "often", 0),
        (2, "", 1),
    ]


def test_sample_respects_limit_and_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id % 50, f"text {doc_id}") for doc_id in range(200)]
    )
    labels_df = create_quality_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(50)]
    )
    sample, coalesced_sample = (
        sorted(sample_labelled_documents(df, labels_df, "quality", 7).collect())
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert len(sample) == 7
    assert sample == coalesced_sample
