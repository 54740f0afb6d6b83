"""Tests comparing the streaming BPE encoder and decoder with the tokenizers library."""

import os
from collections import Counter
from itertools import islice, repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rotorwear.llm.bpe import decode_documents, encode_documents
from rotorwear.llm.queries import VOCABULARY_FILE, load_default_vocabulary
from rotorwear.llm.transducer import (
    Decoder,
    Encoder,
    load_vocabulary,
    sufficient_lookahead,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'l",
    "l",
    " ",
    "  ",
    "\n",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "1",
    "é",
    "\U0001f600",
    "՘",
]
RUNS = st.builds(
    lambda fragment, count: fragment * count,
    st.sampled_from([*" \n'=a9", "ab", " ", "語"]),
    st.integers(1, 40),
)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | RUNS | st.text(max_size=8), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def encode_in_chunks(encoder, text, size) -> list[int]:
    return unpack_token_ids(
        b"".join(ids for _, ids in encoder.encode([split_into_chunks(text, size)]))
    )


def split_into_chunks(values, size):
    return [values[start : start + size] for start in range(0, len(values), size)]


@settings(max_examples=400)
@given(text=TEXTS, size=st.integers(1, 40))
def test_token_ids_are_independent_of_chunk_size(encoder, library, text, size):
    assert encode_in_chunks(encoder, text, size) == library.encode(text).ids


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1, 3000).replace(" ", ""),
        "=" * 9001,
        "-=" * 4000,
        " " * 9000 + "x",
    ],
    ids=len,
)
def test_encodes_pretokens_longer_than_lookahead(encoder, library, text):
    assert encode_in_chunks(encoder, text, 311) == library.encode(text).ids


def test_emits_tokens_incrementally_for_unbounded_word(encoder, vocabulary):
    token_ids = unpack_token_ids(
        b"".join(
            ids for _, ids in islice(encoder.encode([repeat("ab" * 500)], buffer=1), 20)
        )
    )
    assert (
        sum(len(vocabulary.tokens[token_id]) for token_id in token_ids)
        > 20_000 - vocabulary.lookahead - 100
    )


def test_lookahead_covers_right_to_left_merge_chains():
    tokens = [b"a", b"b", b"c", b"d", b"cd", b"bc", b"ab"]
    right_to_left_merges = [(2, 3, 4), (1, 2, 5), (0, 1, 6)]
    assert sufficient_lookahead(right_to_left_merges, tokens) == 3
    assert sufficient_lookahead(right_to_left_merges[::-1], tokens) == 1


@given(
    ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300)), size=st.integers(1, 5)
)
def test_decoder_matches_library_for_arbitrary_ids(vocabulary, library, ids, size):
    decoded = "".join(
        Decoder(vocabulary).decode(split_into_chunks(np.array(ids, np.uint32), size))
    )
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_document_encoding_round_trips(spark, vocabulary, library):
    rows = [(1, "It's <|endoftext|> over"), *make_edge_case_rows()]
    actual = decode_documents(
        encode_documents(create_documents_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.token_ids)), row.text) for row in actual
    ) == Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )
    assert decode_documents(
        encode_documents(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
