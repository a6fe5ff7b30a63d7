"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012).
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import distinct, mix64
from millrace.llm.words import split_words, window_hashes

HASHES_PER_BATCH = 32
SHINGLES_PER_BATCH = 1024
SIGNATURE_DTYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            return distinct(shingles[start : end - shingle_words + 1])
        return window_hashes(
            np.pad(hashes[start:end], (0, shingle_words - 1)), shingle_words
        )[:1]

    return [
        build_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a set produced by :func:`shingle_sets`."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def min_required_matches(
    num_hashes: int, threshold: float, min_probability: float
) -> int:
    """Return the minimum matches out of ``num_hashes`` such that ``P(similarity >= threshold) >= min_probability``.

    With a uniform prior, ``m`` matches give the posterior Beta(m + 1, num_hashes - m + 1). Its mass above the threshold
    equals the binomial CDF at ``m`` for ``num_hashes + 1`` trials with success probability ``threshold``.
    """
    if threshold == 1:
        return num_hashes
    trials = num_hashes + 1
    log_match = math.log(threshold)
    log_mismatch = math.log1p(-threshold)
    log_pmf = (
        math.log(math.comb(trials, m)) + m * log_match + (trials - m) * log_mismatch
        for m in range(trials)
    )
    return min(
        num_hashes,
        sum(cdf < min_probability for cdf in accumulate(map(math.exp, log_pmf))),
    )


class MinHasher:
    """Compute and compare MinHash signatures, missing a pair at ``threshold`` with at most ``miss_probability``.

    Half of this false-negative budget goes to LSH banding, and half is split across the per-batch pruning tests.
    """

    def __init__(self, threshold: float, rows_per_band: int, miss_probability: float):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and rows_per_band > 0):
            raise ValueError(
                "threshold and miss_probability must be probabilities, and a band needs rows"
            )
        band_miss_probability = max(1 - threshold**rows_per_band, miss_probability / 2)
        self.rows_per_band = rows_per_band
        self.bands = math.ceil(
            math.log(miss_probability / 2) / math.log(band_miss_probability)
        )
        num_batches = math.ceil(self.bands * rows_per_band / HASHES_PER_BATCH)
        self.size = num_batches * HASHES_PER_BATCH
        # A pair exactly at the threshold fails a test up to 1 / (1 - threshold) times as often as its posterior implies.
        min_probability = miss_probability / 2 / num_batches * (1 - threshold)
        self.needed = [
            min_required_matches(
                (batch + 1) * HASHES_PER_BATCH, threshold, min_probability
            )
            for batch in range(num_batches)
        ]
        self.multipliers = (
            mix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def sign(self, shingles: np.ndarray) -> bytes:
        """Compute the signature of a shingle set: a 16-bit hash of its minimum under each permutation."""
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.size, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                (odd_hashes[start : start + SHINGLES_PER_BATCH] * self.multipliers).min(
                    axis=0
                ),
                out=min_hashes,
            )
        return mix64(min_hashes.astype(np.uint64)).astype(SIGNATURE_DTYPE).tobytes()

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), SIGNATURE_DTYPE).reshape(
            -1, self.size
        )

    def survivors(
        self, matrix: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass every test. A pair is pruned at its first failure."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(matrix, len(self.needed)), self.needed, strict=True
        ):
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def first_shared_band(
        self, matrix: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each row pair, assuming the pair shares a band."""
        banded = matrix[:, : self.bands * self.rows_per_band].reshape(
            -1, self.bands, self.rows_per_band
        )
        return (banded[left] == banded[right]).all(axis=2).argmax(axis=1)
