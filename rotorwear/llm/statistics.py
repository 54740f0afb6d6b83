"""Per-document statistics for quality filtering, computed row by row in the JVM without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rotorwear.llm.text import (
    sequence_or_empty,
    bind_once,
    document_struct,
    text_or_empty,
    extract_words,
)

REPEAT_WINDOW = 8
# Distinct words are counted per segment of this length, so that long texts do not appear repetitive.
SEGMENT_WORDS = 100

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbol_share",
    "capital_share",
    "digit_share",
    "distinct_word_share",
    "dup_line_share",
    "repeat_share",
]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``document`` struct, along with its :data:`COUNTS` and :data:`FEATURES`.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in 8-grams that occur at least
    twice. All statistics are 0 for null, empty or blank text.
    """
    tokenized = docs.select(
        document_struct(), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": extract_words("text"),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    count_exprs = {
        "n_words": size("words"),
        "n_lines": size("lines"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
        "n_distinct_words": _count_distinct_words(col("words")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    counts = tokenized.select(
        "document",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    return counts.select(
        "document",
        *COUNTS,
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_words", "n_lines").alias("words_per_line"),
        _ratio("n_symbols", "word_chars").alias("symbol_share"),
        _ratio("n_capitals", "word_chars").alias("capital_share"),
        _ratio("n_digits", "word_chars").alias("digit_share"),
        _ratio("n_distinct_words", "n_words").alias("distinct_word_share"),
        _ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        _ratio("n_repeat_words", "n_words").alias("repeat_share"),
    )


def _ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / greatest(denominator, lit(1))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0), lambda total, count: total + count)


def _count_distinct_words(tokens: Column) -> Column:
    def count_segment(segment_idx: Column) -> Column:
        return size(
            array_distinct(
                F.slice(tokens, segment_idx * SEGMENT_WORDS + 1, SEGMENT_WORDS)
            )
        )

    return _array_sum(
        transform(
            sequence_or_empty(0, (size(tokens) / SEGMENT_WORDS).cast("int")),
            count_segment,
        )
    )


def _count_repeated_words(tokens: Column) -> Column:
    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def coverage(starts: Column) -> Column:
        # Count each window only up to the next start to exclude overlaps; ``least`` ignores the null after the last.
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return _array_sum(lengths)

    def count_repeats(windows: Column) -> Column:
        entries = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        starts = bind_once(sort_array(entries), find_repeat_starts)
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            bind_once(starts, coverage)
        )

    return bind_once(
        transform(sequence_or_empty(0, size(tokens) - REPEAT_WINDOW), window_at),
        count_repeats,
    )
