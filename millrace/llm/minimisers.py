"""Minimisers: content-defined anchor positions within windows of words.

A window's seed is the short n-gram in it with the smallest hash, and its minimiser is the position where that seed
first occurs. Identical windows select the same seed at the same offset, and adjacent windows usually select the same
position. A window can therefore be a duplicate only if its seed is selected twice, which can be checked with one row
for every few dozen words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import find_runs
from millrace.llm.corpus import DOCUMENT_KEY_COLUMNS, Columns, map_chunks
from millrace.llm.words import doubling_steps, split_words, window_hashes
from millrace.session import Materializer

POSITION_MASK = np.uint64(2**32 - 1)


def find_minimisers(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimiser positions and seed hashes of the ``width``-word windows at ``starts``."""
    seed_words = max(1, width // 4)
    seeds = window_hashes(hashes, seed_words)
    rolling_min = (seeds & ~POSITION_MASK) | np.arange(len(seeds), dtype=np.uint64)
    for step in doubling_steps(width - seed_words + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    positions = (rolling_min[starts] & POSITION_MASK).view(np.int64)
    return positions, seeds[positions]


def _find_seed_runs(texts: DataFrame, width: int) -> DataFrame:
    def find_chunk_runs(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        starts = words.window_starts(width)
        rows = words.window_texts(width)
        positions, seeds = find_minimisers(words.hashes(), starts, width)
        run_starts, run_lengths = find_runs(rows, seeds)
        return {
            **{
                name: chunk[name].take(rows[run_starts])
                for name in DOCUMENT_KEY_COLUMNS
            },
            "start": starts[run_starts] - words.bounds[rows[run_starts]],
            "windows": run_lengths,
            "seed": seeds[run_starts].view(np.int64),
            "recurs": positions[run_starts] != positions[run_starts + run_lengths - 1],
        }

    return map_chunks(
        texts,
        find_chunk_runs,
        "doc_id long, text_hash long, start int, windows int, seed long, recurs boolean",
    )


def with_shared_runs(
    texts: DataFrame, width: int, store: Materializer, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return the keyed texts that may contain a duplicate window, each with its ``runs`` of candidate windows.

    A run is ``windows`` consecutive windows, beginning at word ``start``, that share a seed also selected elsewhere.
    ``extra_fields`` can include ``seed`` and ``seed_runs``, the number of runs in the corpus with that seed.
    """
    runs = store(_find_seed_runs(texts, width))
    seed_stats = runs.groupBy("seed").agg(
        F.count("*").alias("seed_runs"), F.bool_or("recurs").alias("recurs")
    )
    shared_runs = runs.join(
        store(seed_stats.filter("seed_runs > 1 OR recurs").drop("recurs")), "seed"
    )
    grouped = shared_runs.groupBy(F.struct(*DOCUMENT_KEY_COLUMNS).alias("key"))
    runs_by_doc = grouped.agg(
        F.collect_set(F.struct("start", "windows", *extra_fields)).alias("runs")
    )
    return texts.join(
        runs_by_doc, F.struct(*DOCUMENT_KEY_COLUMNS) == F.col("key")
    ).drop("key")
