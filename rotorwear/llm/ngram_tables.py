"""Sharded n-gram tables with batched lookups.

One row per n-gram would make shuffles many times larger than the corpus. A table is therefore a DataFrame with one
row per ``shard``, whose ``payload`` packs the shard's n-grams as word id columns followed by value columns. N-grams
are sharded by their last two words, which co-locates them with their lower-order backoff n-grams. The shard count
scales with the corpus, and each block sends a distinct n-gram only once, regardless of its frequency.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rotorwear.llm.hashing import combine_hashes, find_runs
from rotorwear.llm.tasks import map_groups
from rotorwear.llm.word_blocks import pack_columns, unpack_columns

# ``table`` is the table name, and ``width`` is the number of words per n-gram.
SHARD_FIELDS = "table string, width int, shard long, payload binary"

_SHARD_KEY = ["table", "width", "shard"]
_MAX_UNMERGED_ROWS = 1 << 20


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in table (hash) order and the inverse indices that reconstruct the input.

    ``ngrams`` holds word ids, with one row per word position and one column per n-gram.
    """
    keys = _hash_ngrams(ngrams)
    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(np.arange(len(run_starts)), run_lengths)
    return ngrams.take(order[run_starts], axis=1), inverse


def group_by_shard(
    ngrams: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard's id and n-gram indices, in ascending shard order."""
    shards = (_hash_ngrams(ngrams[-2:]) >> np.uint64(32)) * np.uint64(
        n_shards
    ) >> np.uint64(32)
    order = np.argsort(shards, kind="stable")
    for start, size in zip(*find_runs(shards[order])):
        yield int(shards[order[start]]), order[start : start + size]


def to_shard_rows(
    table: str, ngrams: np.ndarray, values: Sequence[np.ndarray], n_shards: int
) -> Iterator[tuple]:
    """Partition distinct n-grams and their values into rows with the :data:`SHARD_FIELDS` schema."""
    for shard, indices in group_by_shard(ngrams, n_shards):
        yield table, len(ngrams), shard, pack_columns(
            [column[indices] for column in (*ngrams, *values)]
        )


def sum_shard_rows(
    shard_rows: DataFrame,
    finish_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Build tables by summing values per n-gram; ``finish_fn`` maps a shard's n-grams and sums to its final values."""

    def merge_parts(parts: list[np.ndarray], width: int) -> np.ndarray:
        columns = np.hstack(parts)
        ngrams, inverse = distinct_ngrams(columns[:width])
        return np.vstack(
            [
                ngrams,
                *(
                    np.bincount(inverse, row.view(float)).view(np.int64)
                    for row in columns[width:]
                ),
            ]
        )

    def aggregate_shard(group: Iterator[dict]) -> Iterator[tuple]:
        parts, n_unmerged = [], 0
        for row in group:
            parts.append(unpack_columns(row["payload"]))
            n_unmerged += parts[-1].shape[1]
            if n_unmerged > _MAX_UNMERGED_ROWS:
                parts = [merge_parts(parts, row["width"])]
                n_unmerged = 0
        ngrams, sums = np.vsplit(merge_parts(parts, row["width"]), [row["width"]])
        yield row["table"], row["width"], row["shard"], pack_columns(
            [*ngrams, *finish_fn(ngrams, sums.view(float))]
        )

    return map_groups(shard_rows, _SHARD_KEY, aggregate_shard, SHARD_FIELDS)


def lookup_ngrams(tables: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the n-grams requested by each ``block``, returning their values in request order, or 0 if missing.

    Requests to an empty shard produce no output row.
    """

    def lookup_in_shard(group: Iterator[dict]) -> Iterator[tuple]:
        shard_row = next(group)
        if shard_row["block"] is not None:
            return
        ngrams, values = np.vsplit(
            unpack_columns(shard_row["payload"]), [shard_row["width"]]
        )
        keys = _hash_ngrams(ngrams)
        for row in group:
            lookup_keys = _hash_ngrams(unpack_columns(row["payload"]))
            indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            found = keys[indices] == lookup_keys
            yield row["table"], row["width"], row["shard"], pack_columns(
                [column[indices] * found for column in values]
            ), row["block"]

    shards_and_requests = tables.withColumn(
        "block", lit(None).cast("long")
    ).unionByName(requests)
    return map_groups(
        shards_and_requests,
        _SHARD_KEY,
        lookup_in_shard,
        f"{SHARD_FIELDS}, block long",
        order=["block"],
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams to 64-bit keys, which only need to be unique within a block or shard."""
    keys = np.ones(ngrams.shape[1], np.uint64)
    for word_ids in ngrams:
        keys = combine_hashes(keys, word_ids.astype(np.uint64))
    return keys
