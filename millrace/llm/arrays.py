"""Helpers for the vectorised work inside tasks: runs of equal values, ragged ranges and bounded chunks of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made from this much text still fit in a core's cache.
CHUNK_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def changes(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before it in any column."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for values in columns:
        marks[1:] |= values[1:] != values[:-1]
    return marks


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run of equal rows."""
    first = np.flatnonzero(changes(*columns))
    return first, np.diff(first, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in rising order."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_intervals(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite each owner's half-open intervals where they overlap or touch. They come back in order."""
    lift = owners.astype(np.int64) << 32
    starts = np.sort(lift + starts)
    ends = np.sort(lift + ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[gap[:-1]], ends[gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a chunk holds about ``size`` bytes of ``text`` or one longer text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        first, _ = find_runs(offsets(lengths)[:-1] // size)
        for start, end in pairwise([*first, len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Move the borders of batches that are sorted by ``keys``, so that no group of rows straddles one."""
    waiting = []
    for batch in filter(len, batches):
        last_group = find_runs(*(batch[key].to_numpy() for key in keys))[0][-1]
        if last_group or (
            waiting and any(waiting[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)
