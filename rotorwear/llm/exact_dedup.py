"""Skew-aware exact deduplication that avoids shuffling duplicates of the most frequent texts.

Texts are duplicates if they are identical after removing all whitespace. Each group keeps the text with the most
code points, breaking ties by smallest ``doc_id`` with nulls last.

Per-task Misra-Gries sketches find candidate heavy hitters: digests that account for more than
``1 / (counters + 1)`` of the rows. Their exact group sizes and surviving rows are then computed and broadcast, so
their duplicates are resolved map-side. Only the survivors and the remaining digests, none of which can exceed that
threshold, are shuffled. All processing runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    first,
    floor,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unbase64,
    unhex,
)

from rotorwear.llm.stages import store
from rotorwear.llm.text import WHITE_SPACE, document_struct, text_or_empty

DEFAULT_NUM_COUNTERS = 1024

# Number of sketches remaining after each level of the tree aggregation.
_MERGE_ROUNDS = (4096, 64, 1)
# Working counters per reported counter, chosen to keep total decrements below half of the error bound.
_WORKING_COUNTER_FACTOR = 6


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` for each input row.

    Null, empty and blank texts are treated as equal. Identical rows are counted separately, and only one is ``kept``.
    """
    digests = store(docs.select(*_digest_and_sort_key()), "digests")
    known_duplicates, candidates = _split(
        digests, aggregate_frequent_digests(digests, counters)
    )

    rank_window = Window.partitionBy("digest").orderBy("standing")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidates.withColumns(
        {
            "winner": first("standing").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    return ranked.unionByName(known_duplicates.withColumn("kept", lit(False))).select(
        "standing.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the documents that :func:`mark_exact_duplicates` keeps, without shuffling heavy-hitter duplicates."""
    heavy_hitters = aggregate_frequent_digests(
        store(docs.select(*_digest_and_sort_key()), "digests"), counters
    )
    _, candidates = _split(
        docs.select(document_struct(), *_digest_and_sort_key()), heavy_hitters
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("standing"))
    return (
        candidates.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )


def aggregate_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``group_size`` and ``winner`` for at most ``counters`` digests.

    The result includes every heavy hitter that has duplicates.
    """
    base64_digests = digests.select(base64("digest").alias("digest"))
    candidates = misra_gries(base64_digests, "digest", counters).select(
        unbase64("digest").alias("digest")
    )
    digest_stats = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("standing").alias("winner"))
    )
    return store(digest_stats.filter("group_size > 1"), "frequent-digests")


def misra_gries(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Return at most ``counters`` keys, each with a ``weight`` that undercounts it by at most ``n / (counters + 1)``.

    Every key whose count exceeds that bound is included. Keys must be numbers or strings.

    Spark's ``approx_top_k`` aggregates are mergeable Misra-Gries sketches (Anderson et al., 2017): when no counter
    is free for a new key, all counters are decremented and those that reach zero are evicted. Each task sketches its
    own rows, so only fixed-size sketches are shuffled and then merged by tree aggregation. Spark's estimates add the
    decrements back. Subtracting the full error bound from them leaves at most ``counters`` keys.
    """
    capacity = lit(_WORKING_COUNTER_FACTOR * (counters + 1))
    sketches = df.select(
        spark_partition_id().alias("branch"),
        col(key).alias("summary"),
        lit(1).alias("n"),
    )
    for level, n_sketches in enumerate(_MERGE_ROUNDS):
        agg_name = "approx_top_k_combine" if level else "approx_top_k_accumulate"
        sketches = sketches.groupBy((col("branch") % n_sketches).alias("branch")).agg(
            call_function(agg_name, col("summary"), capacity).alias("summary"),
            F.sum("n").alias("n"),
        )
    estimates = sketches.select(
        "n", inline(call_function("approx_top_k_estimate", "summary", lit(counters)))
    )
    weight = col("count") - floor(col("n") / (counters + 1))
    return estimates.select(col("item").alias(key), weight.alias("weight")).filter(
        "weight > 0"
    )


def _digest_and_sort_key() -> list[Column]:
    """Build the deduplication digest and a sort key that orders the surviving row first."""
    digest = unhex(sha2(regexp_replace(text_or_empty(), WHITE_SPACE, ""), 256))
    sort_key = struct(
        (-length(text_or_empty())).alias("brevity"),
        col("doc_id").isNull().alias("nameless"),
        col("doc_id").cast("long").alias("doc_id"),
    )
    return [digest.alias("digest"), sort_key.alias("standing")]


def _split(df: DataFrame, heavy_hitters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into known duplicates of the broadcast heavy hitters and candidates that still need ranking."""
    df = df.join(broadcast(heavy_hitters), "digest", "left")
    is_known_duplicate = coalesce(col("standing") > col("winner"), lit(False))
    return df.filter(is_known_duplicate), df.filter(~is_known_duplicate)
