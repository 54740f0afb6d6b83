"""Queries that run each operator with production settings on the full ``documents`` table in a data directory.

Outputs contain SHA-256 digests instead of a copy of the corpus, which is enough to compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, lower, sha2, size

from rotorwear.llm.bpe import encode_documents
from rotorwear.llm.exact_dedup import mark_exact_duplicates
from rotorwear.llm.katz import train_and_score
from rotorwear.llm.line_dedup import drop_template_lines
from rotorwear.llm.minhash import MinHash
from rotorwear.llm.mixing import fit_domain_classifier, compute_sampling_rates
from rotorwear.llm.near_dedup import mark_near_duplicates
from rotorwear.llm.quality_classifier import THRESHOLD, RuleEnsemble, fit_rule_ensemble
from rotorwear.llm.quality_rules import apply_quality_rules
from rotorwear.llm.substring_dedup import remove_repeated_passages
from rotorwear.llm.suffix_dedup import remove_repeated_bytes
from rotorwear.llm.text import extract_words
from rotorwear.llm.transducer import Vocabulary, load_vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"

# Target share of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``n_folds``. A null ID is never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit the quality classifier on three of four folds, holding out the fourth for evaluation."""
    return fit_rule_ensemble(docs, labels.filter(~held_out(4)))


def language_sampling_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute sampling rates to match :data:`LANGUAGE_WEIGHTS`. ``lang`` is trusted only for labelled documents."""
    examples = docs.select("doc_id", "lang").join(labels, "doc_id", "left_semi")
    return compute_sampling_rates(
        docs, fit_domain_classifier(docs, examples, "lang"), LANGUAGE_WEIGHTS
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_template_lines(read_documents(spark, data_dir))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six sevenths of the corpus."""
    model, scores = train_and_score(read_documents(spark, data_dir), ~held_out(7))
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return encode_documents(
        read_documents(spark, data_dir),
        load_default_vocabulary(tokenizer_dir),
        decode=True,
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def soft_domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior and the sampling rate needed to match the language weights."""
    return language_sampling_rates(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).drop("variant")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and return counts and a digest of the remaining text per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and a learned decision list."""
    return apply_quality_rules(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and return counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    remaining_text = concat_ws(" ", extract_words("text"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return mark_near_duplicates(
        read_documents(spark, data_dir), MinHash(threshold=0.85)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and its predicted label."""
    docs = read_documents(spark, data_dir)
    scores = fit_quality_model(docs, read_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out(4).alias("held_out"), "score", predicted.alias("predicted")
    )
