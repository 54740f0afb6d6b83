"""Column expressions and DataFrame helpers for text, words and spans."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rotorwear.functions import ColumnOrName
from rotorwear.llm.stages import hint_shuffle_join

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Join key that identifies a text in the output of :func:`select_keyed_texts`.
TEXT_KEY = ["doc_id", "variant"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Add a ``variant`` hash to :func:`select_texts` so results join to the right text if a ``doc_id`` has several."""
    return select_texts(docs).withColumn("variant", F.hash("text"))


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("document")


def extract_words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an array of words, preserving order."""
    return array_remove(split(text, WHITE_SPACE), "")


def sequence_or_empty(start: int, stop: Column) -> Column:
    """Return the integers ``start`` to ``stop`` inclusive. Unlike ``sequence``, this is empty if ``stop < start``."""
    return when(stop >= start, sequence(lit(start), stop)).otherwise(array())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` uses it in nested lambdas."""
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that a filter on an expensive column does not inline and recompute its expression."""
    return explode(array(value))


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per key into ``starts`` and ``ends`` arrays."""
    grouped = spans.groupBy(*keys).agg(
        sort_array(collect_list("start")).alias("opens"),
        sort_array(collect_list("end")).alias("closes"),
    )
    # With both arrays sorted, a new merged span begins wherever a start exceeds the previous end.
    starts = F.filter(
        "opens", lambda start, i: coalesce(start > get("closes", i - 1), lit(True))
    )
    ends = F.filter(
        "closes", lambda end, i: coalesce(get("opens", i + 1) > end, lit(True))
    )
    return grouped.select(*keys, starts.alias("starts"), ends.alias("ends"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join :func:`select_keyed_texts` output to :func:`merge_spans` output. Unmatched texts get empty arrays."""
    joined = texts.join(hint_shuffle_join(spans), TEXT_KEY, "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("starts", "ends")}
    )


def span_list() -> Column:
    """Zip ``starts`` and ``ends`` into an array of ``(start, end)`` structs."""
    return zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def total_span_length() -> Column:
    """Return the total length of the spans in ``starts`` and ``ends``."""
    return aggregate(
        span_list(),
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
