"""Find duplicate passages using a sparse suffix array.

Only suffixes that start at a minimiser are indexed (see :mod:`millrace.llm.minimisers`). They are first grouped by seed
to eliminate those with a unique seed. The rest are extracted with their surrounding words and sorted. Comparing
adjacent suffixes extends matches to the right. To extend them to the left, the suffixes are stably re-sorted by one
preceding word at a time. This keeps equal passages adjacent, so no match is missed because of an intervening suffix.

Seeds with many suffixes are salted into parts. Each part emits its distinct windows, which are then matched across parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    changes,
    chunks,
    merge_intervals,
    find_runs,
    align_batches_to_groups,
)
from millrace.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    select_keyed_texts,
    map_chunks,
)
from millrace.llm.minimisers import find_minimisers, with_shared_runs
from millrace.llm.spans import SPAN_SCHEMA, remove_spans
from millrace.llm.words import split_words
from millrace.session import materialize, working_tables

GROUP_KEY_COLUMNS = ["seed", "part"]


def repeated_suffix_spans(
    docs: DataFrame, min_words: int = 50, part_size: int = 512
) -> DataFrame:
    """Return spans covering exactly the passages of at least ``min_words`` words that occur more than once.

    Occurrences may be in the same document. Words are compared verbatim, ignoring the whitespace between them.
    ``part_size`` controls how many occurrences of a seed are sorted together and does not affect the result.

    Null, blank and short texts have no passages, and texts are never truncated. Each row is counted separately, even if
    its id is null, so duplicate rows match each other. Other columns are ignored, and empty input produces an empty
    result.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    with working_tables(docs.sparkSession, "suffix-dedup") as materializer:
        candidates = with_shared_runs(
            select_keyed_texts(docs), min_words, materializer, ["seed", "seed_runs"]
        )
        n_parts = F.ceil(F.col("seed_runs") / part_size)
        salt_cols = {
            "part": F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS, "start"), n_parts),
            "is_split": n_parts > 1,
        }
        contexts = (
            _extract_contexts(candidates, min_words)
            .withColumns(salt_cols)
            .drop("seed_runs")
        )
        results = map_chunks(
            contexts.repartition(*GROUP_KEY_COLUMNS).sortWithinPartitions(
                *GROUP_KEY_COLUMNS
            ),
            partial(_match_contexts, width=min_words),
            f"{SPAN_SCHEMA}, digest binary",
            cut=lambda batches: align_batches_to_groups(
                chunks(batches), GROUP_KEY_COLUMNS
            ),
        )
        # Confirmed matches have a null digest and only pass through. Partition them by document to avoid skew.
        is_match = F.col("digest").isNull()
        digest_window = Window.partitionBy(
            "digest", F.when(is_match, F.xxhash64(*DOCUMENT_KEY_COLUMNS))
        )
        spans = results.withColumn("parts", F.count("*").over(digest_window)).filter(
            is_match | (F.col("parts") > 1)
        )
        return materialize(
            spans.select(*DOCUMENT_KEY_COLUMNS, "start", "end"), "repeated-suffixes"
        )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, report: str | None = None
) -> DataFrame:
    """Remove the spans found by :func:`repeated_suffix_spans`. See :func:`millrace.llm.spans.remove_spans` for details."""
    return remove_spans(docs, repeated_suffix_spans(docs, min_words), report)


def _extract_contexts(candidates: DataFrame, width: int) -> DataFrame:
    """Extract the words covered by each run's windows, which is all the context needed to extend its minimiser matches."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        runs = chunk["runs"].flatten()
        rows = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        starts = words.bounds[rows] + runs.field("start").to_numpy()
        return {
            **{name: chunk[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
            **{name: runs.field(name) for name in ("start", "seed", "seed_runs")},
            "text": words.passages(
                starts, starts + runs.field("windows").to_numpy() + width - 1
            ),
        }

    return map_chunks(
        candidates,
        extract_from_chunk,
        "doc_id long, text_hash long, start int, seed long, seed_runs long, text binary",
    )


def _sort_suffixes(
    hashes: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` words and return the order and the longest common prefix (LCP) array."""
    prefixes = sliding_window_view(np.pad(hashes, (0, depth)), depth)[positions]
    order = np.argsort(
        prefixes.view(f"V{prefixes.itemsize * depth}").ravel(), kind="stable"
    )
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _group_equal_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each distance from window start to minimiser, yield the window starts and the runs of equal windows."""
    minimiser_positions, _ = find_minimisers(hashes, starts, width)
    run_starts, run_lengths = find_runs(minimiser_positions)
    order, lcp = _sort_suffixes(hashes, minimiser_positions[run_starts], width)
    run_starts = run_starts[order]
    run_lengths = run_lengths[order]
    positions = minimiser_positions[run_starts]
    max_distances = positions - starts[run_starts]
    min_distances = max_distances - run_lengths + 1

    suffixes = np.arange(len(positions))
    left_rank = np.zeros(len(positions), np.int64)
    for distance in range(max_distances.max() + 1):
        right_rank = np.cumsum(lcp < width - distance)
        active = suffixes[min_distances[suffixes] <= distance]
        yield positions[active] - distance, *find_runs(
            left_rank[active], right_rank[active]
        )

        suffixes = suffixes[max_distances[suffixes] > distance]
        prev_hashes = hashes[positions[suffixes] - distance - 1]
        word_order = np.argsort(prev_hashes, kind="stable")
        suffixes = suffixes[word_order]
        left_rank[suffixes] = np.cumsum(
            changes(prev_hashes[word_order], left_rank[suffixes])
        )


def _match_contexts(contexts: pa.RecordBatch, width: int) -> Columns:
    """Return the duplicate spans within ``contexts``, plus each distinct window of a salted seed with its ``digest``."""
    words = split_words(contexts["text"])
    hashes = words.hashes()
    duplicate_starts, distinct_starts = [], []
    for starts, run_starts, run_lengths in _group_equal_windows(
        hashes, words.window_starts(width), width
    ):
        duplicate_starts.append(starts[np.repeat(run_lengths > 1, run_lengths)])
        distinct_starts.append(starts[run_starts])

    duplicate_starts = np.concatenate(duplicate_starts)
    distinct_starts = np.concatenate(distinct_starts)
    _, starts, ends = merge_intervals(
        words.text_of(duplicate_starts), duplicate_starts, duplicate_starts + width
    )
    pending_starts = distinct_starts[
        contexts["is_split"].to_numpy(zero_copy_only=False)[
            words.text_of(distinct_starts)
        ]
    ]
    digests = [None] * len(starts) + [
        xxhash.xxh3_128_digest(hashes[pos : pos + width].tobytes())
        for pos in pending_starts
    ]
    starts = np.append(starts, pending_starts)
    ends = np.append(ends, pending_starts + width)
    rows = words.text_of(starts)
    source_offsets = (contexts["start"].to_numpy() - words.bounds[:-1])[rows]
    keys = {name: contexts[name].take(rows) for name in DOCUMENT_KEY_COLUMNS}
    return {
        **keys,
        "start": starts + source_offsets,
        "end": ends + source_offsets,
        "digest": digests,
    }
