"""Build a distributed vocabulary and encode a corpus as blocks of word ids.

A block holds complete documents with about a million tokens in total. Its distinct words are joined to the
vocabulary with a regular join, so a frequent word is looked up once per block and the vocabulary is never broadcast.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    struct,
)

from rotorwear.llm.stages import Scratch
from rotorwear.llm.tasks import BATCH_BYTES, map_rows, map_slices
from rotorwear.llm.text import text_or_empty
from rotorwear.operators.ranking import add_row_number

# End-of-document token. It cannot collide with a word, because words are never empty.
END_TOKEN = ""
UNKNOWN_ID = 0

_BLOCK_FIELDS = (
    "block long, doc_ids array<long>, training array<boolean>, lengths array<long>"
)


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of 64-bit numbers, grouping bytes of equal significance into byte planes."""
    matrix = np.array([column.view(np.int64) for column in columns])
    plane_mask = np.bitwise_or.reduce(matrix, axis=1).view(np.uint8).reshape(-1, 8) > 0
    planes = b"".join(
        matrix[column].view(np.uint8)[byte_idx::8].copy()
        for column, byte_idx in np.argwhere(plane_mask)
    )
    return (
        np.array(matrix.shape, np.int64).tobytes()
        + plane_mask.tobytes()
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack_columns(payload: bytes) -> np.ndarray:
    """Decompress a :func:`pack_columns` payload into an int64 matrix with one row per original column."""
    n_columns, n_rows = np.frombuffer(payload, np.int64, 2).tolist()
    plane_ids = np.argwhere(
        np.frombuffer(payload, bool, 8 * n_columns, 16).reshape(n_columns, 8)
    )
    planes = pa.decompress(
        payload[16 + 8 * n_columns :], len(plane_ids) * n_rows, "zstd"
    )
    matrix = np.zeros((n_columns, n_rows, 8), np.uint8)
    for (column, byte_idx), plane in zip(
        plane_ids, np.frombuffer(planes, np.uint8).reshape(len(plane_ids), n_rows)
    ):
        matrix[column, :, byte_idx] = plane
    return matrix.view(np.int64)[:, :, 0]


def split_into_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into blocks: lowercase ASCII letters, split on whitespace and append :data:`END_TOKEN`.

    Each block holds its documents' ``doc_ids``, ``training`` flags and ``lengths``, its distinct ``words`` with
    their ``counts`` in the training documents, and its ``tokens`` as packed indices into ``words``.
    """
    block_counter = iter(range(1 << 32))

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.not_equal(pieces.flatten(), "")
        encoded = pieces.flatten().filter(is_word).dictionary_encode()
        n_words = np.bincount(
            pieces.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(batch),
        )
        words = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], encoded.dictionary.type)]
        )
        tokens = np.insert(
            encoded.indices.to_numpy().astype(np.int64),
            np.cumsum(n_words),
            len(words) - 1,
        )
        training_mask = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), n_words + 1
        )
        counts = np.bincount(tokens[training_mask], minlength=len(words))

        block_id = (TaskContext.get().partitionId() << 32) + next(block_counter)
        arrays = (
            batch["doc_id"],
            batch["training"],
            pa.array(n_words + 1),
            words,
            pa.array(counts),
        )
        return [
            [block_id],
            *(pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays),
            [pack_columns([tokens])],
        ]

    input_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(is_training, lit(False)).alias("training"),
    )
    schema = f"{_BLOCK_FIELDS}, words array<string>, counts array<long>, tokens binary"
    return map_slices(
        input_df, tokenize_batch, schema, slice_bytes=BATCH_BYTES + BATCH_BYTES // 4
    )


def build_vocabulary(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each training ``word`` with its ``count`` and a 1-based ``id`` assigned by descending count."""
    entries = blocks.select(inline(arrays_zip("words", "counts"))).filter("counts > 0")
    totals = scratch.store(
        entries.groupBy(col("words").alias("word")).agg(
            (-F.sum("counts")).alias("rarity")
        )
    )
    return add_row_number(totals, [], ["rarity", "word"], "id").select(
        "word", (-col("rarity")).alias("count"), "id"
    )


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map block-local indices in ``tokens`` to vocabulary ids. Out-of-vocabulary words get :data:`UNKNOWN_ID`."""
    id_lookup = scratch.store(
        blocks.select("block", posexplode("words").alias("position", "word"))
        .join(vocabulary, "word")
        .groupBy("block")
        .agg(collect_list(struct("position", "id")).alias("entries"))
        .select(
            "block",
            col("entries.position").alias("positions"),
            col("entries.id").alias("ids"),
        )
    )

    def encode_block(row: dict) -> Iterator[tuple]:
        (tokens,) = unpack_columns(row["tokens"])
        ids = np.full(tokens.max() + 1, UNKNOWN_ID)
        if row["ids"] is not None:
            ids[row["positions"]] = row["ids"]
        yield row["block"], row["doc_ids"], row["training"], row[
            "lengths"
        ], pack_columns([ids[tokens]])

    joined_df = blocks.drop("words", "counts").join(id_lookup, "block", "left")
    return map_rows(joined_df, encode_block, f"{_BLOCK_FIELDS}, tokens binary")
