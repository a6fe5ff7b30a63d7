"""Vectorised word splitting and hashing for a chunk of texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import mix64, ranges

# Word delimiters: space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 48


def _byte_classes(punctuation: int) -> bytes:
    """Build a byte-to-class lookup table. A word is a run of bytes with the same nonzero class."""
    overrides = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(overrides.get(chr(byte), 1) for byte in range(256))


PUNCTUATION_DROPPED, PUNCTUATION_ATTACHED, PUNCTUATION_APART = map(
    _byte_classes, range(3)
)


@dataclass(frozen=True)
class Words:
    """The words in a chunk of texts, indexed consecutively across the chunk.

    Word ``i`` is ``data[begin[i]:end[i]]``. Text ``t`` spans the words ``bounds[t]:bounds[t + 1]`` and the bytes
    ``byte_bounds[t]:byte_bounds[t + 1]``, including an appended trailing space.
    """

    data: bytes
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_texts(self, width: int) -> np.ndarray:
        """Return the text index of each window in :meth:`window_starts`."""
        return np.repeat(
            np.arange(len(self.counts)), np.maximum(self.counts - width + 1, 0)
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range ``[start, end)``, including the separators between words."""
        spans = zip(
            self.begin[starts].tolist(), self.end[ends - 1].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    def _load(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[byte_offsets] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self.begin, self.end - self.begin)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.end - self.begin
        hashes = mix64(
            lengths.astype(np.uint64) * HASH_MULTIPLIER
            + self._load(self.begin, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                + self._load(self.begin[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.passages(pending, pending + 1)),
            np.uint64,
        )
        return hashes


def split_words(texts: pa.Array, class_table: bytes = PUNCTUATION_ATTACHED) -> Words:
    """Split strings or UTF-8 bytes into words. Null texts yield no words."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b"", b" ", null_handling="replace"
    )
    byte_bounds = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    data = b"".join([memoryview(padded.buffers()[2])[: byte_bounds[-1]], b" " * 8])
    byte_classes = np.frombuffer(b"\0" + data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    if class_table == PUNCTUATION_APART:
        begin = boundaries[byte_classes[boundaries + 1] > 0]
        end = boundaries[byte_classes[boundaries] > 0]
    else:
        begin = boundaries[0::2].copy()
        end = boundaries[1::2].copy()
    return Words(data, begin, end, np.searchsorted(begin, byte_bounds), byte_bounds)


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from one item to ``width`` by repeatedly merging it with a shifted copy."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. The result is indexed by window start."""
    for shift in doubling_steps(width):
        hashes = mix64(hashes[:-shift] * HASH_MULTIPLIER + hashes[shift:])
    return hashes
