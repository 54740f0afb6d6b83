"""A byte-level BPE vocabulary, and the streaming encoder and decoder that the tasks of ``bpe`` run."""

import codecs
import json
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from rotorwear.llm.hashing import concat_text_bytes

# How byte-level BPE cuts text into pieces before merging. L, N and S stand for letters, numbers and white space.
_PIECE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# The pattern looks at most so many characters past the end of a piece.
_PATTERN_LOOKAHEAD = 2
# So many characters at the end of a long piece are scanned again, which recognises its continuation.
_PIECE_TAIL = 4

_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")

# Pieces of up to so many bytes are merged together, as the rows of a matrix.
_SHORT_PIECE = 32
BUFFER_PIECES = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and for each pair of ids that merges, the merge's rank and result."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]
    lookahead: int
    basic_pattern: str
    full_pattern: str


def load_vocabulary(path: str) -> Vocabulary:
    """Read a plain byte-level BPE file of the ``tokenizers`` library. Only the submitting process opens it."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    extras = [
        spec["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    extras += [
        model.get(name) for name in ("dropout", "ignore_merges", "end_of_word_suffix")
    ]
    extras += [
        token[name] for token in added for name in ("single_word", "lstrip", "rstrip")
    ]
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or any(extras):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    ids, byte_of = model["vocab"], _byte_alphabet()
    special_ids = {token["content"]: token["id"] for token in added}
    spelled = {
        number: bytes(map(byte_of.get, name))
        for name, number in ids.items()
        if name not in special_ids
    }
    spelled |= {number: content.encode() for content, number in special_ids.items()}
    tokens = [spelled.get(number, b"") for number in range(max(spelled) + 1)]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        tokens,
        [ids[letter] for letter in sorted(byte_of, key=byte_of.get)],
        {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(rules)
        },
        special_ids,
        sufficient_lookahead(rules, tokens),
        *_piece_patterns(),
    )


def sufficient_lookahead(
    rules: Iterable[tuple[int, int, int]], tokens: list[bytes]
) -> int:
    """How many bytes back from the end of its input a tokenization can still change when more input arrives.

    ``rules`` are the merges in order, as ids of the left part, the right part and the result. A change spreads to
    the left by one token each time a merge's right part begins with a token that an earlier merge may or may not
    have consumed as its left part. The longest such chain bounds the reach of any continuation.
    """
    beginnings: dict[int, tuple[int, ...]] = {}
    reach: dict[int, int] = {}
    for left, right, merged in rules:
        if merged in beginnings or any(
            len(tokens[part]) > 1 and part not in beginnings for part in (left, right)
        ):
            raise ValueError(
                "Every token must be made by one merge, before it takes part in another"
            )
        inherited = max(
            reach.get(token, 0) for token in beginnings.get(right, (right,))
        )
        reach[left] = max(reach.get(left, 0), len(tokens[left]) + inherited)
        beginnings[merged] = (merged, *beginnings.get(left, (left,)))
    return max(reach.values(), default=0)


class Encoder:
    """Turns streams of text into token ids, as little-endian 32-bit integers, holding back only what may change."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._basic = re.compile(vocabulary.basic_pattern)
        self._full = re.compile(vocabulary.full_pattern)
        specials = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self._special_length = max(map(len, specials), default=0)

        self._results = np.array(
            [merged for _, merged in sorted(vocabulary.merges.values())]
        )
        rules = sorted(
            (left << 32 | right, rank)
            for (left, right), (rank, _) in vocabulary.merges.items()
        )
        self._pairs, self._pair_ranks = np.array(
            [*rules, (np.iinfo(np.int64).max, len(rules))]
        ).T.copy()

    def encode(
        self, streams: Iterable[Iterable[str]], buffer: int = BUFFER_PIECES
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the number of a stream with its next ids. They do not depend on how the streams are cut into chunks.

        Finished pieces wait until there are ``buffer`` of them, so that equal ones are merged only once.
        """
        steps, waiting = [], 0
        for number, chunks in enumerate(streams):
            for ids, pieces in self._scan(chunks):
                steps.append((number, ids, pieces))
                waiting += 1 + len(ids) + len(pieces)
                if waiting >= buffer:
                    yield from self._emit(steps)
                    steps, waiting = [], 0
        yield from self._emit(steps)

    def _scan(self, chunks: Iterable[str]) -> Iterator[tuple[bytes, list[str]]]:
        """Yield ids and, after them, whole pieces, as soon as no further text can change them."""
        # Characters whose piece is not certain yet, and the unsettled bytes of the piece that they continue.
        text, unsettled = "", b""
        for chunk, is_last in _with_last_flag(chunks):
            text += chunk
            # What lies beyond this point may be the beginning of a special token.
            horizon = len(text) if is_last else len(text) - self._special_length
            done = 0
            for special in self._special.finditer(text):
                if special.start() >= horizon:
                    break
                yield self._settle(unsettled, self._split(text[done : special.start()]))
                yield _pack_token_ids(
                    [self._vocabulary.special_ids[special.group()]]
                ), []
                done, unsettled = special.end(), b""

            horizon = max(horizon, done)
            pieces = self._split(text[done:horizon])
            text = text[horizon:]
            held = []
            while pieces and not is_last and sum(map(len, held)) < _PATTERN_LOOKAHEAD:
                held.insert(0, pieces.pop())
            if pieces:
                yield self._settle(unsettled, pieces)
                unsettled = b""
            if held and len(held[0]) > 2 * _PIECE_TAIL:
                stable, unsettled = self._stable_part(
                    unsettled + held[0][:-_PIECE_TAIL].encode()
                )
                held[0] = held[0][-_PIECE_TAIL:]
                yield stable, []
            text = "".join(held) + text

    def _split(self, text: str) -> list[str]:
        # Character classes that end with the basic plane are much faster to match.
        return (
            self._full if _BEYOND_BASIC_PLANE.search(text) else self._basic
        ).findall(text)

    def _settle(self, unsettled: bytes, pieces: list[str]) -> tuple[bytes, list[str]]:
        """Finish ``unsettled`` with the first of ``pieces``; return its ids and the other pieces."""
        if not unsettled:
            return b"", pieces
        return _pack_token_ids(self._merge(unsettled + pieces[0].encode())), pieces[1:]

    def _stable_part(self, beginning: bytes) -> tuple[bytes, bytes]:
        """The ids that the beginning of a piece has whatever follows, and the bytes after them."""
        ids, end = self._merge(beginning), len(beginning)
        while ids and end > len(beginning) - self._vocabulary.lookahead:
            end -= len(self._vocabulary.tokens[ids.pop()])
        return _pack_token_ids(ids), beginning[end:]

    def _emit(
        self, steps: list[tuple[int, bytes, list[str]]]
    ) -> Iterator[tuple[int, bytes]]:
        coded = pa.array(
            list(chain.from_iterable(step[2] for step in steps)), pa.large_string()
        ).dictionary_encode()
        merged, bounds = concat_text_bytes(
            self._merge_each(coded.dictionary).take(coded.indices)
        )
        first = 0
        for number, ids, pieces in steps:
            yield number, ids + merged[
                bounds[first] : bounds[first + len(pieces)]
            ].tobytes()
            first += len(pieces)

    def _merge_each(self, pieces: pa.Array) -> pa.Array:
        """:meth:`_merge` for many pieces. Those of equal width make one merge at once, and join the next narrower."""
        data, bounds = concat_text_bytes(pieces)
        lengths = np.diff(bounds)
        results = np.empty(len(pieces), object)
        for piece in np.flatnonzero(lengths > _SHORT_PIECE):
            results[piece] = _pack_token_ids(
                self._merge(data[bounds[piece] : bounds[piece + 1]].tobytes())
            )

        tokens = np.array(self._vocabulary.byte_ids, "<u4")[data]
        no_merge = len(self._results)
        widest = int(min(lengths.max(initial=0), _SHORT_PIECE))
        rows, ids, ranks = (
            np.empty(0, int),
            np.empty((0, widest), "<u4"),
            np.empty((0, widest), np.int32),
        )
        for width in range(widest, 0, -1):
            fresh = np.flatnonzero(lengths == width)
            fresh_ids = tokens[bounds[fresh, None] + np.arange(width)]
            # The rank of the merge of each token with the next; the last token has none.
            fresh_ranks = np.full(fresh_ids.shape, no_merge, np.int32)
            fresh_ranks[:, :-1] = self._ranks(fresh_ids[:, :-1], fresh_ids[:, 1:])
            rows, ids, ranks = (
                np.append(rows, fresh),
                np.vstack([ids, fresh_ids]),
                np.vstack([ranks, fresh_ranks]),
            )

            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            goes_on = best < no_merge
            results[rows[~goes_on]] = (
                ids[~goes_on].view(f"V{4 * width}")[:, 0].astype(object)
            )

            rows, stays = rows[goes_on], goes_on[:, None] & (
                np.arange(width) != at[:, None]
            )
            ids, ranks = (
                matrix[stays].reshape(len(rows), width - 1) for matrix in (ids, ranks)
            )
            at = at[goes_on]
            ids[np.arange(len(rows)), at] = self._results[best[goes_on]]
            for place in (at - 1, at):
                row = np.flatnonzero((place >= 0) & (place < width - 2))
                ranks[row, place[row]] = self._ranks(
                    ids[row, place[row]], ids[row, place[row] + 1]
                )
        return pa.array(results, pa.large_binary())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self._pairs, wanted)
        return np.where(
            self._pairs[place] == wanted, self._pair_ranks[place], len(self._results)
        )

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merge of the lowest rank, leftmost first, until none applies."""
        merge_of = self._vocabulary.merges.get
        byte_ids = self._vocabulary.byte_ids
        # A linked list of tokens. -1 marks one that was merged away, and lies beyond both ends.
        ids = [*map(byte_ids.__getitem__, data), -1]
        before = list(range(-1, len(data)))
        after = list(range(1, len(data) + 2))
        queue = [
            (merge, at)
            for at, merge in enumerate(map(merge_of, zip(ids, ids[1:])))
            if merge
        ]
        heapify(queue)
        while queue:
            merge, at = heappop(queue)
            absorbed = after[at]
            if merge_of((ids[at], ids[absorbed])) is merge:
                left = before[at]
                right = after[absorbed]
                merged = merge[1]
                ids[at], ids[absorbed], after[at], before[right] = merged, -1, right, at
                if merge := merge_of((ids[left], merged)):
                    heappush(queue, (merge, left))
                if merge := merge_of((merged, ids[right])):
                    heappush(queue, (merge, at))
        return [token for token in ids if token >= 0]


class Decoder:
    """Turns a stream of token ids into text. Between tokens it holds at most the bytes of one unfinished character."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters that each chunk completes. Unknown ids are skipped; broken UTF-8 becomes U+FFFD."""
        characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            data, _ = concat_text_bytes(self._tokens.take(ids[ids < len(self._tokens)]))
            yield characters.decode(data.tobytes())
        yield characters.decode(b"", final=True)


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _with_last_flag(chunks: Iterable[str]) -> Iterator[tuple[str, bool]]:
    remaining = iter(chunks)
    current = next(remaining, "")
    for following in remaining:
        yield current, False
        current = following
    yield current, True


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a token's name stands for: itself if it is visible, else one from U+0100 on."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + place): byte for place, byte in enumerate(hidden)
    }


@cache
def _piece_patterns() -> list[str]:
    """The piece pattern for texts within the basic plane and for all texts.

    The character classes are those of the ``tokenizers`` library, whose version of Unicode need not be Python's.
    """
    codes = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    everything = [
        part.tobytes().decode("utf-32-le") for part in np.array_split(codes, 64)
    ]
    members = {}
    for name, category in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items():
        found = "".join(
            map(
                normalizers.Replace(Regex(f"[^{category}]+"), "").normalize_str,
                everything,
            )
        )
        members[name] = np.frombuffer(found.encode("utf-32-le"), "<u4")

    def as_ranges(chosen: np.ndarray) -> str:
        stretches = np.split(chosen, np.flatnonzero(np.diff(chosen) > 1) + 1)
        return "".join(
            f"\\U{stretch[0]:08x}-\\U{stretch[-1]:08x}" for stretch in stretches
        )

    return [
        _PIECE_PATTERN.format(
            **{
                name: as_ranges(chosen[chosen <= last])
                for name, chosen in members.items()
            }
        )
        for last in (0xFFFF, sys.maxunicode)
    ]
