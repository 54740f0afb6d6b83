"""Tests for the predefined queries and the pipeline on the sample corpus and edge-case corpora."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from rotorwear.llm import queries, queries_sql
from rotorwear.llm.stages import store
from rotorwear.session import create_local_relation
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    make_labelled_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries_sql.EXACT_COPIES),
        (queries.substring_dedup, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["exact copies", "repeated passages"],
)
def test_results_match_reference_sql(spark, query, sql):
    data_dir = get_sample_data_dir("sf0.001")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        assert_same_rows(query(spark, data_dir), connection.sql(sql).fetchall())


def test_classifier_is_accurate_on_held_out_fold(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scored_df = queries.quality_classifier(spark, data_dir).join(
        queries.read_labels(spark, data_dir), "doc_id"
    )
    (accuracy,) = (
        scored_df.filter("held_out")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .first()
    )
    assert accuracy >= 0.95


def write_corpus(spark, data_dir, rows, labels) -> str:
    language = when(col("doc_id") % 7 != 0, "en")
    create_documents_df(spark, rows).withColumn("lang", language).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_relation(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows, labels = make_labelled_rows()
    duplicates = [(1000, rows[93][1]), (1001, replace_words(rows[94][1], [60]))]
    data_dir = write_corpus(
        spark, tmp_path, [*rows, *duplicates, *make_edge_case_rows()], labels
    )
    docs = queries.read_documents(spark, data_dir)
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()

    ids = {name: {row.doc_id for row in result} for name, result in results.items()}
    assert [
        doc_id
        for doc_id, is_good in labels
        if (doc_id in ids["quality_classifier"]) != is_good
    ] == []
    assert 1000 in ids["quality_classifier"] - ids["exact_dedup"]
    assert ids["exact_dedup"] - ids["near_dedup"] == {1001}
    assert (
        ids["mixing"] == ids["bpe"] >= {doc_id for doc_id, is_good in labels if is_good}
    )
    assert sorted(row.decoded_sha256 for row in results["bpe"]) == sorted(
        hashlib.sha256(row.text.encode()).hexdigest() for row in results["mixing"]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
