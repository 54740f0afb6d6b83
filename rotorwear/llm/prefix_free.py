"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), run within each ``suffix_dedup`` task.

A trigger is a short string whose rolling hash is below a threshold. Each phrase spans from one trigger to the end of
the next, so no phrase suffix longer than a trigger can be a proper prefix of another. Text suffixes can therefore be
ordered by their phrase suffixes, with ties broken by the phrases that follow. Only the phrase dictionary and the
parse are suffix-sorted, and both shrink as the text gets more repetitive.
"""

import numpy as np
import pyarrow as pa

from rotorwear.llm.hashing import (
    sliding_uint64,
    concat_ranges,
    find_runs,
    concat_text_bytes,
)

TRIGGER_BYTES = 4
MEAN_PHRASE_BYTES = 16

_HASH_BASE = 0xD6E8FEB86659FD93


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each ``width``-byte window. Only the high bits are well mixed."""
    hashed_bytes = min(width, 8)
    hashes = sliding_uint64(data)[: max(len(data) - hashed_bytes + 1, 0)] & np.uint64(
        (1 << 8 * hashed_bytes) - 1
    )
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
        hashed_bytes += step
    return hashes * np.uint64(_HASH_BASE)


def sort_suffixes(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``positions`` by their suffixes in ``data``. Order is unspecified if the first ``depth`` bytes are equal."""
    is_trigger = rolling_hashes(data, TRIGGER_BYTES) < np.uint64(
        (1 << 64) // MEAN_PHRASE_BYTES
    )
    starts = np.append(0, np.flatnonzero(is_trigger[1:]) + 1)
    lengths = np.append(starts[1:] + TRIGGER_BYTES, len(data)) - starts
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(lengths))),
        pa.py_buffer(data[concat_ranges(starts, lengths)]),
    ]
    parse = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()

    dictionary, offsets = concat_text_bytes(parse.dictionary)
    dictionary_ranks = suffix_ranks(dictionary, offsets, depth)
    phrase_offsets = offsets[parse.indices.to_numpy()]
    parse_ranks = suffix_ranks(
        dictionary_ranks[phrase_offsets], np.array([0, len(phrase_offsets)]), depth
    )

    phrase_idx = np.searchsorted(starts, positions, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        phrase_offsets[phrase_idx] + positions - starts[phrase_idx]
    ]
    next_parse_ranks = np.append(parse_ranks[1:], 0)[phrase_idx]
    return positions[np.argsort((phrase_suffix_ranks << 32) | next_parse_ranks)]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the 1-based inverse suffix array of the strings delimited by ``offsets``, using prefix doubling.

    Equal suffixes share a rank. Suffixes whose first ``depth`` symbols are equal may also share one.
    """
    size = len(symbols)
    pending = np.arange(size)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - pending

    # The first pass sorts by as many symbols as fit in one integer. 0 is the end-of-string sentinel.
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    shifted = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for i in range(prefix_length):
        keys <<= symbol_bits
        keys |= shifted[i : i + size]
    padding_bits = symbol_bits * np.maximum(prefix_length - suffix_lengths, 0)
    keys = keys >> padding_bits << padding_bits

    ranks = np.zeros(size + 1, np.int64)
    slots = np.arange(1, size + 1)
    while len(pending):
        order = np.argsort(keys)
        pending = pending[order]
        run_starts, run_lengths = find_runs(keys[order])
        ranks[pending] = np.repeat(slots[run_starts], run_lengths)
        is_unresolved = np.repeat(
            (run_lengths > 1)
            & (suffix_lengths[pending[run_starts]] >= prefix_length)
            & (prefix_length < depth),
            run_lengths,
        )
        pending = pending[is_unresolved]
        slots = slots[is_unresolved]
        keys = (ranks[pending] << 32) | ranks[
            np.where(
                suffix_lengths[pending] > prefix_length, pending + prefix_length, size
            )
        ]
        prefix_length *= 2
    return ranks[:size]


def find_prefix_matches(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of position pairs whose next ``length`` bytes match. ``length`` must be at least 8."""
    windows = sliding_uint64(data)
    matches = np.arange(len(left))
    # Compare from the end, where adjacent sorted suffixes are most likely to differ.
    for offset in [*range(length - 8, 0, -8), 0]:
        matches = matches[
            windows[left[matches] + offset] == windows[right[matches] + offset]
        ]
    return matches
