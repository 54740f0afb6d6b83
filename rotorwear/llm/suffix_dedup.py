"""Byte-level deduplication of long repeated substrings, using suffix sorting with prefix-free parsing.

Suffixes are partitioned by their anchor, the substring with the smallest rolling hash in their first ``length``
bytes, which co-locates suffixes that share that prefix. Adjacent suffixes with the same anchor are shuffled as one
text fragment. Fragments with a unique anchor cannot contain a repeat and are filtered out, and identical fragments
are deduplicated. Each task therefore receives highly repetitive input, on which :mod:`rotorwear.llm.prefix_free`
performs best. After sorting, repeats are adjacent and are verified byte by byte.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zip_with,
)

from rotorwear.llm.hashing import (
    minimizers,
    concat_ranges,
    find_runs,
    concat_text_bytes,
)
from rotorwear.llm.prefix_free import rolling_hashes, find_prefix_matches, sort_suffixes
from rotorwear.llm.stages import (
    Scratch,
    hint_shuffle_join,
    store,
    aggregate_for_skew_join,
)
from rotorwear.llm.tasks import map_groups, map_slices
from rotorwear.llm.text import (
    TEXT_KEY,
    select_keyed_texts,
    merge_spans,
    span_list,
    total_span_length,
    bind_once,
    with_spans,
)

BUCKET_BYTES = 1 << 17

_SCAN_BYTES = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, within or across rows.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` as byte offsets, and
    the ``kept`` bytes, which are binary because a span may split a multi-byte character. ``bucket_bytes``, the amount
    of text sorted at a time, affects only performance.

    All occurrences are removed, including the first, so long duplicate rows become empty. Matches may overlap, never
    cross rows, and are computed on the original input. Nothing is removed from null, empty or short texts. Rows with
    a null ``doc_id`` are never matched.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with Scratch(docs.sparkSession) as scratch:
        finder = _RepeatFinder(scratch, length, bucket_bytes)
        repeat_starts = finder.starts(
            texts.filter(col("doc_id").isNotNull()), TEXT_KEY, anchor_bytes=length // 3
        )
        repeat_spans = repeat_starts.withColumn("end", col("end") + (length - 1))
        merged_spans = store(merge_spans(repeat_spans, TEXT_KEY), "repeated-bytes")

    return with_spans(texts, merged_spans).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        total_span_length().alias("n_removed"),
        span_list().alias("spans"),
        bind_once(col("text"), _text_outside_spans).alias("kept"),
    )


def _text_outside_spans(data: Column) -> Column:
    keep_starts = array_prepend("ends", 0)
    keep_ends = array_append("starts", F.length(data))
    parts = zip_with(
        keep_starts,
        keep_ends,
        lambda pos, end: substring(data, pos + 1, end - pos).cast("string"),
    )
    return concat_ws("", parts).cast("binary")


class _RepeatFinder:
    """Finds the start positions of repeated substrings of ``length`` bytes."""

    def __init__(self, scratch: Scratch, length: int, bucket_bytes: int):
        self._store = scratch.store
        self._length = length
        self._bucket_bytes = bucket_bytes

    def starts(
        self, texts: DataFrame, keys: Sequence[str], anchor_bytes: int
    ) -> DataFrame:
        """Return ``[start, end)`` ranges of repeat start positions for each ``text``, identified by ``keys``."""
        fragments = self._shared_fragments(texts, keys, anchor_bytes)
        fragment_counts = self._store(
            fragments.groupBy("anchor", "digest", "text").agg(
                count("*").alias("copies")
            )
        )
        repeats = self._store(
            merge_spans(
                self._starts_in_fragments(fragment_counts, anchor_bytes), ["digest"]
            )
        )
        spans = fragments.join(hint_shuffle_join(repeats), "digest").select(
            *keys, "offset", inline(span_list())
        )
        return spans.select(
            *keys,
            *((col("offset") + col(name)).alias(name) for name in ("start", "end")),
        )

    def _shared_fragments(
        self, texts: DataFrame, keys: Sequence[str], anchor_bytes: int
    ) -> DataFrame:
        """Extract the fragments whose anchor occurs more than once."""
        positions = self._store(
            _find_anchor_positions(texts, keys, self._length, anchor_bytes)
        )
        anchors = aggregate_for_skew_join(
            positions, ["anchor"], F.sum("occurrences").alias("total")
        ).filter("total > 1")
        candidate_positions = self._store(
            positions.join(anchors, "anchor", "left_semi")
            .groupBy(*keys)
            .agg(
                sort_array(collect_set(struct("offset", "n_suffixes", "anchor"))).alias(
                    "places"
                )
            )
        )
        fragment_text = substring(
            "text", col("offset") + 1, col("n_suffixes") + (self._length - 1)
        )
        return self._store(
            texts.join(hint_shuffle_join(candidate_positions), list(keys))
            .select(*keys, "text", inline("places"))
            .select(*keys, "offset", "anchor", fragment_text.alias("text"))
            .withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))
        )

    def _starts_in_fragments(
        self, fragments: DataFrame, anchor_bytes: int
    ) -> DataFrame:
        n_suffixes = F.length("text") - (self._length - 1)
        repeats = fragments.filter("copies > 1").select(
            "digest", lit(0).alias("start"), n_suffixes.alias("end")
        )

        # An anchor needs suffix sorting only if at least one of its fragments has no exact duplicate.
        is_hot = (F.sum(F.length("text")) > 8 * self._bucket_bytes) & lit(
            anchor_bytes < self._length
        )
        anchors = aggregate_for_skew_join(
            fragments, ["anchor"], F.min("copies").alias("fewest"), is_hot.alias("hot")
        )
        fragments_to_sort = self._store(
            fragments.join(anchors.filter("fewest = 1"), "anchor")
        )
        byte_counts = dict(
            fragments_to_sort.groupBy("hot").agg(F.sum(F.length("text"))).collect()
        )

        if False in byte_counts:
            bucket = pmod(
                xxhash64("anchor"), lit(byte_counts[False] // self._bucket_bytes + 1)
            )
            buckets = fragments_to_sort.filter("not hot").select(
                bucket.alias("bucket"), "digest", "text"
            )
            repeats = repeats.unionByName(
                _find_repeats_in_buckets(buckets, self._length)
            )
        if True in byte_counts:
            # A hot anchor has too many distinct contexts for one task. Recurse with longer anchors, which split
            # the skewed key and reduce each fragment's context to one eighth.
            hot_fragments = fragments_to_sort.filter("hot").select(
                col("digest").alias("parent"), "text"
            )
            hot_repeats = self.starts(
                hot_fragments,
                ["parent"],
                self._length - (self._length - anchor_bytes) // 8,
            )
            repeats = repeats.unionByName(
                hot_repeats.withColumnRenamed("parent", "digest")
            )
        return repeats


def _find_anchor_positions(
    texts: DataFrame, keys: Sequence[str], length: int, anchor_bytes: int
) -> DataFrame:
    """Return ``offset``, ``n_suffixes``, ``anchor`` and its ``occurrences`` per run of suffixes sharing an anchor."""

    def locate_anchors(batch: pa.RecordBatch) -> list:
        data, bounds = concat_text_bytes(batch["text"])
        offsets, anchors, counts = np.hstack(
            [np.empty((3, 0), np.int64), *_anchor_runs(data, length, anchor_bytes)]
        )
        # The texts were scanned as one buffer. Clip the runs to each text, excluding substrings that cross its end.
        begin = bounds[:-1]
        end = bounds[1:] - (length - 1)
        first_run = np.searchsorted(offsets, begin, side="right") - 1
        n_runs = np.where(end > begin, np.searchsorted(offsets, end) - first_run, 0)
        row_idx = np.repeat(np.arange(len(batch)), n_runs)
        run = concat_ranges(first_run, n_runs)
        start = np.maximum(offsets[run], begin[row_idx])
        stop = np.minimum(np.append(offsets[1:], len(data))[run], end[row_idx])
        return [
            *batch.select(keys).take(row_idx).columns,
            start - begin[row_idx],
            stop - start,
            anchors[run],
            counts[run],
        ]

    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.select(*keys).dtypes
    )
    schema = f"{key_schema}, offset int, n_suffixes int, anchor long, occurrences int"
    return map_slices(texts, locate_anchors, schema, slice_bytes=1 << 21)


def _anchor_runs(
    data: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the start position, anchor and anchor occurrence count for each run of suffixes sharing an anchor."""
    last_position = -1
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = rolling_hashes(
            data[chunk_start : chunk_start + _SCAN_BYTES + length - 1], anchor_bytes
        )
        positions = minimizers(hashes, length - anchor_bytes + 1)
        change_points, _ = find_runs(positions)
        # Skip the first run if it continues an anchor occurrence already emitted for the previous chunk.
        change_points = (
            change_points[1:]
            if chunk_start + positions[0] == last_position
            else change_points
        )
        last_position = chunk_start + positions[-1]
        anchors = hashes[positions[change_points]].view(np.int64)
        run_starts, occurrences = find_runs(anchors)
        yield np.stack(
            [chunk_start + change_points[run_starts], anchors[run_starts], occurrences]
        )


def _find_repeats_in_buckets(buckets: DataFrame, length: int) -> DataFrame:
    """Sort each bucket's suffixes and return ranges of those whose first ``length`` bytes match an adjacent suffix."""

    def find_repeats(rows: Iterator[dict]) -> Iterator[tuple]:
        digests, fragments = zip(*((row["digest"], row["text"]) for row in rows))
        data, bounds = concat_text_bytes(pa.array(fragments))
        suffix_array = sort_suffixes(
            data, concat_ranges(bounds[:-1], np.diff(bounds) - (length - 1)), length
        )
        matches = find_prefix_matches(data, suffix_array[:-1], suffix_array[1:], length)
        is_repeat = np.zeros(len(data), bool)
        is_repeat[suffix_array[matches]] = is_repeat[suffix_array[matches + 1]] = True

        starts, sizes = find_runs(is_repeat)
        starts, sizes = starts[is_repeat[starts]], sizes[is_repeat[starts]]
        fragment_idx = np.searchsorted(bounds, starts, side="right") - 1
        for i, start, size in zip(
            fragment_idx.tolist(),
            (starts - bounds[fragment_idx]).tolist(),
            sizes.tolist(),
        ):
            yield digests[i], start, start + size

    return map_groups(
        buckets, ["bucket"], find_repeats, "digest binary, start int, end int"
    )
