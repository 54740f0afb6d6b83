"""Streaming BPE encoding and decoding of documents, with constant working memory and no shuffle.

Token ids are stored in the format that training code reads: one binary value of little-endian unsigned 32-bit
integers per document. ``numpy.frombuffer(value, "<u4")`` gives a zero-copy view of them.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rotorwear.llm.tasks import BATCH_BYTES, map_rows, map_slices
from rotorwear.llm.text import select_texts
from rotorwear.llm.transducer import Decoder, Encoder, Vocabulary

# Number of characters or token ids passed to a transducer at a time.
CHUNK_SIZE = 1 << 15


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, even if ``doc_id`` is null or duplicated.

    Token ids match the ``tokenizers`` library. Special tokens are not added, but any that appear literally in the
    text are mapped to their ids. Null or empty text produces no tokens. If ``decode`` is true, the same task also
    adds the ``text`` column that :func:`decode_documents` would produce.
    """
    get_encoder, get_decoder = _broadcast_transducer_factories(
        docs, vocabulary, Encoder, Decoder
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        token_ids = [bytearray() for _ in range(len(batch))]
        for row_idx, ids in get_encoder().encode(
            _chunks(text.as_py()) for text in batch["text"]
        ):
            token_ids[row_idx] += ids
        columns = [batch["doc_id"], [len(ids) // 4 for ids in token_ids], token_ids]
        return (
            [*columns, [_decode_token_ids(get_decoder(), ids) for ids in token_ids]]
            if decode
            else columns
        )

    schema = "doc_id long, n_tokens long, token_ids binary"
    return map_slices(
        select_texts(docs),
        encode_batch,
        f"{schema}, text string" if decode else schema,
        BATCH_BYTES,
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and decoded ``text``, including special tokens.

    Null ``token_ids`` decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    (get_decoder,) = _broadcast_transducer_factories(encoded, vocabulary, Decoder)

    def decode_row(row: dict) -> Iterator[tuple]:
        yield row["doc_id"], row["token_ids"], _decode_token_ids(
            get_decoder(), row["token_ids"] or b""
        )

    tokens_df = encoded.select(col("doc_id").cast("long"), "token_ids")
    return map_rows(tokens_df, decode_row, "doc_id long, token_ids binary, text string")


def _decode_token_ids(decoder: Decoder, token_ids: bytes) -> str:
    return "".join(decoder.decode(_chunks(np.frombuffer(token_ids, "<u4"))))


def _broadcast_transducer_factories(
    df: DataFrame, vocabulary: Vocabulary, *transducer_classes: type
) -> list[Callable]:
    """Broadcast the vocabulary and return factories that lazily build and cache each task's transducers.

    Broadcasting is safe because the vocabulary size does not depend on the data.
    """
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    cache = {}

    def get_transducer(transducer_class: type):
        if transducer_class not in cache:
            cache[transducer_class] = transducer_class(
                Vocabulary(**broadcast_vocabulary.value)
            )
        return cache[transducer_class]

    return [
        partial(get_transducer, transducer_class)
        for transducer_class in transducer_classes
    ]


def _chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + CHUNK_SIZE]
        for start in range(0, len(values), CHUNK_SIZE)
    )
