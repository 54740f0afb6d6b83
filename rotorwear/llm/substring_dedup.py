"""Cross-document passage deduplication, using probes of doubling length to filter candidates.

A long window can repeat only if the shorter windows inside it do. Each full window is therefore represented by a
short probe: the minimizer (smallest hash) near its start, which is the same for identical windows and often shared
by adjacent ones. Only probes found in multiple documents are doubled in length, until no candidates remain or the
next length would reach the full window size. The remaining candidate windows are then compared by 128-bit
fingerprint. Each level reads only the text segments that passed the previous level.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rotorwear.llm.hashing import (
    WordSpans,
    minimizers,
    concat_ranges,
    find_runs,
    split_words,
    window_hashes,
    word_hashes,
)
from rotorwear.llm.stages import (
    Scratch,
    hint_shuffle_join,
    store,
    aggregate_for_skew_join,
)
from rotorwear.llm.tasks import map_slices
from rotorwear.llm.text import (
    TEXT_KEY,
    select_keyed_texts,
    merge_spans,
    span_list,
    total_span_length,
    with_spans,
)

# A segment is a contiguous part of a text, starting at word index ``offset``.
_SEGMENT_KEY = [*TEXT_KEY, "offset"]
_SEGMENT_FIELDS = "doc_id long, variant int, offset int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_probe: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and
    the remaining ``text``, with whitespace outside the spans preserved. ``first_probe`` affects only performance.

    Windows are matched against the original input. Repeats within one ``doc_id``, including duplicate rows, are
    ignored. Nothing is removed from null, empty or short texts. Rows with a null ``doc_id`` are never matched.
    """
    if window < 1 or first_probe < 1:
        raise ValueError("Windows and probes need at least one word")
    probe_lengths = [
        first_probe << level
        for level in range(window.bit_length())
        if first_probe << level < window
    ]
    texts = select_keyed_texts(docs)

    with Scratch(docs.sparkSession) as scratch:
        segments = texts.filter(col("doc_id").isNotNull()).withColumn("offset", lit(0))
        for probe_length in probe_lengths:
            with Scratch(docs.sparkSession) as level_scratch:
                probes = level_scratch.store(
                    _fingerprint_probes(segments, window, probe_lengths, probe_length)
                )
                candidates = level_scratch.store(
                    merge_spans(_filter_cross_document_probes(probes), _SEGMENT_KEY)
                )
                segments = scratch.store(
                    _trim_segments(
                        segments.join(hint_shuffle_join(candidates), _SEGMENT_KEY),
                        window,
                    )
                )
            if segments.isEmpty():
                break
        spans = store(
            merge_spans(_find_duplicate_windows(segments, window, scratch), TEXT_KEY),
            "repeated-passages",
        )

    schema = (
        "doc_id long, starts array<int>, ends array<int>, n_words long, text string"
    )
    result = map_slices(with_spans(texts, spans), _remove_spans, schema)
    return result.select(
        "doc_id",
        "n_words",
        total_span_length().alias("n_removed"),
        span_list().alias("spans"),
        "text",
    )


def _fingerprint_probes(
    segments: DataFrame, window: int, probe_lengths: list[int], probe_length: int
) -> DataFrame:
    """Fingerprint each probe at ``probe_length`` words. A probe represents the windows starting in ``[start, end)``."""

    def hash_probes(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        hashes = word_hashes(words)
        row_idx, first_word = _windows(words, window)
        # Limit the start position so that even the longest probe fits inside its window.
        probe_starts = minimizers(
            window_hashes(hashes, probe_lengths[0]), window - probe_lengths[-1] + 1
        )[first_word]
        run_starts, n_windows = find_runs(probe_starts)
        start = first_word[run_starts] - words.firsts[row_idx[run_starts]]
        fingerprint = window_hashes(hashes, probe_length)[
            probe_starts[run_starts]
        ].view(np.int64)
        return [
            *batch.select(_SEGMENT_KEY).take(row_idx[run_starts]).columns,
            start,
            start + n_windows,
            fingerprint,
        ]

    return map_slices(
        segments,
        hash_probes,
        f"{_SEGMENT_FIELDS}, start int, end int, fingerprint long",
    )


def _filter_cross_document_probes(probes: DataFrame) -> DataFrame:
    repeat_flags = aggregate_for_skew_join(
        probes, ["fingerprint"], (F.min("doc_id") < F.max("doc_id")).alias("repeats")
    )
    return probes.join(repeat_flags.filter("repeats"), "fingerprint", "left_semi")


def _trim_segments(segments: DataFrame, window: int) -> DataFrame:
    """Trim segments to the windows that start within the ranges given by ``starts`` and ``ends``."""

    def trim_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        row_idx = batch["starts"].value_parent_indices().to_numpy()
        start = batch["starts"].flatten().to_numpy()
        end = batch["ends"].flatten().to_numpy()
        byte_starts = words.starts[words.firsts[row_idx] + start]
        byte_ends = words.ends[words.firsts[row_idx] + end + window - 2]
        texts = [
            words.data[byte_start:byte_end].tobytes()
            for byte_start, byte_end in zip(byte_starts, byte_ends)
        ]
        return [
            *batch.select(TEXT_KEY).take(row_idx).columns,
            batch["offset"].to_numpy()[row_idx] + start,
            texts,
        ]

    return map_slices(segments, trim_batch, f"{_SEGMENT_FIELDS}, text binary")


def _find_duplicate_windows(
    segments: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the word range ``[start, end)`` of each full window that also occurs under a smaller ``doc_id``."""

    def hash_windows(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        row_idx, first_word = _windows(words, window)
        start = batch["offset"].to_numpy()[row_idx] + first_word - words.firsts[row_idx]
        hash_halves = [
            window_hashes(word_hashes(words, seed), window)[first_word].view(np.int64)
            for seed in (1, 2)
        ]
        return [*batch.select(TEXT_KEY).take(row_idx).columns, start, *hash_halves]

    windows = map_slices(
        segments,
        hash_windows,
        "doc_id long, variant int, start int, high long, low long",
    )
    doc_id_ranges = windows.groupBy("high", "low").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    first_occurrences = scratch.store(doc_id_ranges.filter("owner < last").drop("last"))
    duplicates = windows.join(
        hint_shuffle_join(first_occurrences), ["high", "low"]
    ).filter("doc_id > owner")
    return duplicates.withColumn("end", col("start") + window)


def _windows(words: WordSpans, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of every window."""
    n_windows = np.maximum(words.counts - window + 1, 0)
    return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
        words.firsts, n_windows
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"])

    def iter_remaining_texts() -> Iterator[bytes]:
        # ``words.data`` has one space before each text.
        text_offset = 1
        columns = (
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["starts"].to_pylist(),
            batch["ends"].to_pylist(),
        )
        for first_word, text, starts, ends in zip(words.firsts, *columns):
            keep_starts = [
                0,
                *(words.ends[first_word + end - 1] - text_offset for end in ends),
            ]
            keep_ends = [
                *(words.starts[first_word + start] - text_offset for start in starts),
                len(text),
            ]
            yield b"".join(
                text[keep_start:keep_end]
                for keep_start, keep_end in zip(keep_starts, keep_ends)
            )
            text_offset += len(text) + 1

    return [
        batch["doc_id"],
        batch["starts"],
        batch["ends"],
        words.counts,
        list(iter_remaining_texts()),
    ]
