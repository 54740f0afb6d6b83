"""Boilerplate line removal by template mining, based on the Drain log parser.

Lines are routed through a fixed-depth parse tree: first by token count, then by each leading token. Tokens that
contain a digit are masked up front. Within a leaf, a line's tokens are ranked by support, the number of lines with
the same token at the same position. The most frequent form the line's template, and the rest are also masked. The
cutoff is relative, so a variable field stays masked however often its values recur. Unlike in a sequential parser,
the templates do not depend on line order. Everything here runs in the JVM.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    least,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rotorwear.llm.stages import (
    Scratch,
    hint_shuffle_join,
    store,
    aggregate_for_skew_join,
)
from rotorwear.llm.text import (
    TEXT_KEY,
    sequence_or_empty,
    select_keyed_texts,
    bind_once,
    extract_words,
)

WILDCARD_TOKEN = "<*>"


def drop_template_lines(
    docs: DataFrame, min_docs: int = 5, leading_tokens: int = 3, similarity: float = 0.6
) -> DataFrame:
    """Drop lines whose template occurs in at least ``min_docs`` distinct ``doc_id``s, regardless of line position.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_dropped``.

    A template retains at least a ``similarity`` fraction of a line's tokens, including at least one without a digit.
    Blank and fully masked lines are never dropped, so a null or empty text is returned as one empty line. Duplicate
    rows get identical results. Rows with a null ``doc_id`` are left unchanged.
    """
    texts = select_keyed_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        leaves = scratch.store(_assign_lines_to_leaves(texts, leading_tokens))
        candidates = scratch.store(
            _collect_line_numbers(_filter_frequent_lines(leaves, "leaf", min_docs))
        )
        lines = scratch.store(
            _parse_lines(
                texts.join(hint_shuffle_join(candidates), TEXT_KEY), leading_tokens
            )
        )
        lines_to_drop = store(
            _collect_line_numbers(
                _find_boilerplate_lines(lines, min_docs, similarity, scratch)
            ),
            "template-lines",
        )

    marked = texts.join(hint_shuffle_join(lines_to_drop), TEXT_KEY, "left").select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("numbers", array()).alias("numbers"),
    )
    retained_line_numbers = array_except(
        sequence_or_empty(0, size("lines") - 1), "numbers"
    )
    return marked.select(
        "doc_id",
        array_join(
            transform(retained_line_numbers, lambda i: get("lines", i)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("numbers").cast("long").alias("n_dropped"),
    )


def _mask_numeric_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike("[0-9]"), WILDCARD_TOKEN).otherwise(token),
    )


def _leaf_key(tokens: Column, leading_tokens: int) -> Column:
    """Hash a line's token count and masked leading tokens to identify its parse tree leaf."""
    return xxhash64(
        size(tokens), _mask_numeric_tokens(F.slice(tokens, 1, leading_tokens))
    )


def _digest(tokens: Column) -> Column:
    return unhex(md5(array_join(tokens, " ")))


def _assign_lines_to_leaves(texts: DataFrame, leading_tokens: int) -> DataFrame:
    """Compute the ``leaf`` key of each non-blank line."""
    return (
        texts.select(*TEXT_KEY, posexplode(split("text", "\n")).alias("number", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumn("tokens", extract_words("line"))
        .select(
            *TEXT_KEY, "number", _leaf_key(col("tokens"), leading_tokens).alias("leaf")
        )
    )


def _filter_frequent_lines(lines: DataFrame, key_col: str, min_docs: int) -> DataFrame:
    """Return the lines whose ``key_col`` value occurs in at least ``min_docs`` documents."""
    doc_counts = aggregate_for_skew_join(
        lines.select(key_col, "doc_id").distinct(),
        [key_col],
        count("doc_id").alias("n_docs"),
    )
    return lines.join(
        doc_counts.filter(col("n_docs") >= min_docs), key_col, "left_semi"
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*TEXT_KEY).agg(collect_set("number").alias("numbers"))


def _parse_lines(texts: DataFrame, leading_tokens: int) -> DataFrame:
    """Parse the lines listed in ``numbers`` into masked ``tokens``, a ``leaf`` key and a token digest, ``shape``."""
    return (
        texts.withColumn("lines", split("text", "\n"))
        .withColumn("number", explode("numbers"))
        .select(
            *TEXT_KEY,
            "number",
            _mask_numeric_tokens(extract_words(get("lines", col("number")))).alias(
                "tokens"
            )
        )
        .withColumns(
            {
                "leaf": _leaf_key(col("tokens"), leading_tokens),
                "shape": _digest(col("tokens")),
            }
        )
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_docs: int, similarity: float, scratch: Scratch
) -> DataFrame:
    """Return the lines whose template occurs in at least ``min_docs`` documents.

    The variable values of a frequent template can outrank the constants of a rare one in the same leaf. Leaves with
    matches are therefore re-ranked without the matched lines, until no new matches are found.
    """
    boilerplate_dfs = []
    while not boilerplate_dfs or not lines.isEmpty():
        templates = scratch.store(_extract_templates(lines, similarity))
        templated = scratch.store(
            lines.drop("tokens").join(hint_shuffle_join(templates), "shape")
        )
        boilerplate = scratch.store(
            _filter_frequent_lines(templated, "template", min_docs).drop("template")
        )
        boilerplate_dfs.append(boilerplate)
        remaining = lines.join(
            hint_shuffle_join(boilerplate), [*TEXT_KEY, "number"], "left_anti"
        )
        remaining = scratch.store(
            remaining.join(
                aggregate_for_skew_join(boilerplate, ["leaf"]), "leaf", "left_semi"
            )
        )
        lines = scratch.store(_filter_frequent_lines(remaining, "leaf", min_docs))
    return reduce(DataFrame.unionByName, boilerplate_dfs)


def _extract_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Compute the ``template`` digest of each ``shape`` with at least one literal token."""
    shapes = lines.groupBy("leaf", "shape", "tokens").agg(count("*").alias("n_lines"))
    tokens = shapes.select(
        "leaf", "shape", "n_lines", posexplode("tokens").alias("position", "token")
    )
    join_keys = ["leaf", "position", "token"]
    support = aggregate_for_skew_join(
        tokens, join_keys, F.sum("n_lines").alias("support")
    )
    fields = sort_array(collect_list(struct("position", "token", "support"))).alias(
        "fields"
    )
    literal_support = F.max(when(col("token") != WILDCARD_TOKEN, col("support"))).alias(
        "literal_support"
    )
    shape_support = (
        tokens.join(support, join_keys).groupBy("shape").agg(fields, literal_support)
    )

    def mask_rare_tokens(cutoff: Column) -> Column:
        return transform(
            "fields",
            lambda field: when(field.support >= cutoff, field.token).otherwise(
                WILDCARD_TOKEN
            ),
        )

    n_constant = ceil(similarity * size("fields")).cast("int")
    cutoff = least(
        get(sort_array("fields.support", asc=False), n_constant - 1), "literal_support"
    )
    return shape_support.filter(col("literal_support").isNotNull()).select(
        "shape", _digest(bind_once(cutoff, mask_rare_tokens)).alias("template")
    )
