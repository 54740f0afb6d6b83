"""Vectorised hashes of words and of sliding windows, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, by the position of the first."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the leftmost one whose upper half is smallest.

    Equal stretches choose the same member, and neighbouring stretches mostly share their choice.
    """
    ranked = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    return (ranked & _LOW_32_BITS_MASK).view(np.int64)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position of ``data`` as a little-endian number; zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the bounds between the texts."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class WordSpans(NamedTuple):
    """The words of several texts as ranges of ``data``. Text ``i`` has ``counts[i]`` of them from ``firsts[i]`` on."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Find the runs of bytes other than ASCII white space."""
    data, bounds = concat_text_bytes(texts)
    data = np.insert(data, bounds, ord(" "))
    blank = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    firsts = np.searchsorted(starts, bounds + np.arange(len(bounds)))
    return WordSpans(data, starts, ends, firsts[:-1], np.diff(firsts))


def word_hashes(words: WordSpans, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each whole word: the sum of its eight-byte parts, each scrambled with its place."""
    n_parts = (words.ends - words.starts + 7) >> 3
    first_part = np.cumsum(n_parts) - n_parts
    position = np.repeat(words.starts - 8 * first_part, n_parts) + 8 * np.arange(
        n_parts.sum()
    )
    bytes_left = np.repeat(words.ends, n_parts) - position
    parts = sliding_uint64(words.data)[position] << (
        8 * np.maximum(8 - bytes_left, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        combine_hashes((bytes_left + (seed << 32)).view(np.uint64), parts), first_part
    )
