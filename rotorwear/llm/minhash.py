"""MinHash signatures over word shingles, and a sequential Bayesian test for pruning candidate pairs."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotorwear.llm.hashing import (
    combine_hashes,
    mix64,
    find_runs,
    split_words,
    window_hashes,
    word_hashes,
)

_SHINGLE_BATCH_SIZE = 2048
_POSTERIOR_GRID = 10_000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``, where a
    shingle is ``shingle_words`` consecutive words. ``miss_probability`` bounds both the probability that a pair at
    the threshold shares no band and the posterior probability that a pruned pair is a false negative.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def n_hashes(self) -> int:
        """The signature length needed to cover all bands, rounded up to a multiple of ``batch_hashes``."""
        return (
            math.ceil(self.n_bands * self.band_rows / self.batch_hashes)
            * self.batch_hashes
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text with fewer than ``shingle_words`` words yields a single shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = word_hashes(words)
        shingles = window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                shingle_sets.append(
                    window_hashes(
                        hashes[start : start + count] + np.uint64(count), count
                    )
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature per set: the minimum 32-bit shingle hash under each of ``n_hashes`` permutations."""
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        masks = (seeds >> np.uint64(32)).astype(np.uint32)
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[offset : offset + _SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    ^ masks
                )
                permuted *= multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of LSH band keys per signature, seeding each key with its band index."""
        keys = np.tile(
            mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64)), (len(signatures), 1)
        )
        for row in range(self.band_rows):
            keys = combine_hashes(
                keys,
                signatures[:, row : self.n_bands * self.band_rows : self.band_rows],
            )
        return keys.view(np.int64)

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each batch to remain a candidate.

        Under a uniform prior, ``m`` matches among ``n`` hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior. A pair is pruned once P(similarity >= threshold) falls below ``miss_probability``.
        """
        similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
        min_matches = []
        for n_compared in range(
            self.batch_hashes, self.n_hashes + 1, self.batch_hashes
        ):
            matches = np.arange(n_compared + 1)[:, None]
            log_density = matches * np.log(similarity) + (
                n_compared - matches
            ) * np.log1p(-similarity)
            density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
            tail_probability = density[:, similarity >= self.threshold].sum(
                axis=1
            ) / density.sum(axis=1)
            min_matches.append(
                int(np.argmax(tail_probability >= self.miss_probability))
            )
        return min_matches

    def survivors(
        self, signatures: np.ndarray, pairs: np.ndarray, min_matches: list[int]
    ) -> np.ndarray:
        """Return the ``pairs`` of row indices into ``signatures`` that meet ``min_matches`` after every batch."""
        matches = np.zeros(len(pairs), np.int64)
        for batch, cutoff in zip(np.hsplit(signatures, len(min_matches)), min_matches):
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= cutoff]
            matches = matches[matches >= cutoff]
        return pairs

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        union_size = len(
            find_runs(np.sort(np.concatenate([left, right]), kind="stable"))[0]
        )
        return (len(left) + len(right) - union_size) / union_size >= self.threshold


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that is identical for equal shingle sets."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
