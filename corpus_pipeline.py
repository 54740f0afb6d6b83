"""Corpus pipeline that filters, deduplicates, resamples and tokenizes raw documents for training.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet in shared storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from rotorwear.llm.bpe import encode_documents
from rotorwear.llm.exact_dedup import drop_exact_duplicates
from rotorwear.llm.mixing import resample_documents
from rotorwear.llm.near_dedup import drop_near_duplicates
from rotorwear.llm.queries import (
    language_sampling_rates,
    fit_quality_model,
    read_documents,
    read_labels,
    load_default_vocabulary,
)
from rotorwear.llm.stages import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return fit_quality_model(docs, read_labels(spark, sf_dir)).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest ``doc_id`` in each cluster.

    Rows with a null ``doc_id`` are always kept.
    """
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target language weights, dropping texts with no words."""
    return resample_documents(
        docs, language_sampling_rates(docs, read_labels(spark, sf_dir))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and decoded-text digest for round-trip verification."""
    encoded = encode_documents(docs, load_default_vocabulary(), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_languages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training tokens."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
