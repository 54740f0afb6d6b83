"""Sampling of labelled training examples for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from rotorwear.llm.stages import store
from rotorwear.llm.text import select_texts

MAX_EXAMPLES = 20_000


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, taking the minimum on conflict. Null ids and labels are dropped."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash and return their ``doc_id``, ``text`` and ``label``.

    The limit keeps the sampled ids small enough to broadcast, so only sampled texts are shuffled. Examples are
    deduplicated by id; if an id has several texts, the last in sort order is used.
    """
    texts = select_texts(docs)
    matched_labels = deduplicate_labels(labels, label_col).join(
        texts, "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return store(examples, "examples")
