"""Find duplicate passages by compacting the corpus's de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along these
edges. A node is a junction unless all its occurrences have the same preceding word and the same following word. The
path between two junctions is nonbranching: a walk that takes one of its edges takes them all, so the path is duplicated
either entirely or not at all. Joining the junctions back to the walks compacts each path into one row, with offsets
into the source text. Paths count as duplicates only if their words are equal; a node hash collision only adds a junction.

The graph excludes the edges that :mod:`millrace.llm.minimisers` proves unique, which are the majority.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import distinct, merge_intervals
from millrace.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    select_keyed_texts,
    map_chunks,
)
from millrace.llm.minimisers import with_shared_runs
from millrace.llm.spans import SPAN_SCHEMA, remove_spans
from millrace.llm.words import HASH_MULTIPLIER, split_words, window_hashes
from millrace.session import materialize, working_tables


def repeated_paths(
    docs: DataFrame, window_words: int = 35, keep_first: bool = False
) -> DataFrame:
    """Return spans covering exactly the windows of ``window_words`` words that occur more than once.

    Occurrences may be in the same document. Words are compared verbatim, ignoring the whitespace between them. With
    ``keep_first``, each window's first occurrence, ordered by id and position, is excluded.

    Null, blank and short texts have no windows, and texts are never truncated. Each row is counted separately, even if
    its id is null, so duplicate rows match each other; with ``keep_first`` they tie and all count as first.
    Other columns are ignored, and empty input produces an empty result.
    """
    if window_words < 2:
        raise ValueError("an edge needs at least two words")
    with working_tables(docs.sparkSession, "substring-dedup") as materializer:
        walks = materializer(
            _build_walks(
                with_shared_runs(select_keyed_texts(docs), window_words, materializer),
                window_words,
            )
        )
        visits = _explode_walk_nodes(walks, window_words - 1)
        nodes = visits.groupBy("node").agg(
            (F.min("passage") < F.max("passage")).alias("branches")
        )
        junctions = visits.join(
            materializer(nodes.filter("branches").select("node")), "node", "left_semi"
        )
        walks_with_junctions = walks.join(
            junctions.groupBy("walk").agg(F.collect_list("step").alias("stops")),
            "walk",
            "left",
        )
        paths = materializer(_extract_paths(walks_with_junctions, window_words))

        location = F.struct(*DOCUMENT_KEY_COLUMNS, "start")
        path_counts = paths.groupBy("digest").agg(
            F.count("*").alias("places"), F.min(location).alias("first")
        )
        duplicates = materializer(
            path_counts.filter("places > 1").select("digest", *["first"] * keep_first)
        )
        spans = paths.join(duplicates, "digest").filter(
            location > F.col("first") if keep_first else F.lit(True)
        )
        return materialize(
            spans.select(*DOCUMENT_KEY_COLUMNS, "start", "end"), "repeated-paths"
        )


def remove_repeated_substrings(
    docs: DataFrame,
    window_words: int = 35,
    keep_first: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`repeated_paths`. See :func:`millrace.llm.spans.remove_spans` for details."""
    return remove_spans(docs, repeated_paths(docs, window_words, keep_first), report)


def _build_walks(candidates: DataFrame, edge_words: int) -> DataFrame:
    """Return one row per run of consecutive, potentially duplicate edges, with its words joined by single spaces."""

    def extract_walks(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        runs = chunk["runs"].flatten()
        rows, starts = (
            np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths()),
            runs.field("start").to_numpy(),
        )
        rows, starts, ends = merge_intervals(
            rows, starts, starts + runs.field("windows").to_numpy()
        )
        passages = words.passages(
            words.bounds[rows] + starts, words.bounds[rows] + ends + edge_words - 1
        )
        texts = [b" ".join(passage.split()) for passage in passages]
        return {
            **{name: chunk[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
            "start": starts,
            "text": texts,
        }

    walks = map_chunks(
        candidates, extract_walks, "doc_id long, text_hash long, start int, text binary"
    )
    return walks.withColumn("walk", F.monotonically_increasing_id())


def _explode_walk_nodes(walks: DataFrame, node_words: int) -> DataFrame:
    """Return the ``node`` at each ``step`` of each walk. ``passage`` is a hash of the words before and after the node."""

    def extract_nodes(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        hashes = words.hashes()
        starts = words.window_starts(node_words)
        rows = words.window_texts(node_words)
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        prev_hashes[words.bounds[:-1]] = next_hashes[words.bounds[1:] - 1] = 0
        return {
            "walk": chunk["walk"].take(rows),
            "step": starts - words.bounds[rows],
            "node": window_hashes(hashes, node_words)[starts].view(np.int64),
            "passage": (
                prev_hashes[starts] * HASH_MULTIPLIER
                + next_hashes[starts + node_words - 1]
            ).view(np.int64),
        }

    return map_chunks(
        walks.select("walk", "text"),
        extract_nodes,
        "walk long, step int, node long, passage long",
    )


def _extract_paths(walks_with_junctions: DataFrame, edge_words: int) -> DataFrame:
    """Split walks at their junctions and return each path's span with a 128-bit ``digest`` of its words."""

    def compact_paths(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        first_nodes = words.bounds[:-1]
        last_nodes = words.bounds[1:] - (edge_words - 1)
        steps = chunk["stops"].flatten().to_numpy()
        junctions = (
            np.repeat(first_nodes, chunk["stops"].value_lengths().fill_null(0)) + steps
        )
        endpoints = distinct(np.concatenate([first_nodes, junctions, last_nodes]))
        rows = words.text_of(endpoints)
        same_walk = rows[:-1] == rows[1:]
        rows, starts, ends = (
            rows[:-1][same_walk],
            endpoints[:-1][same_walk],
            endpoints[1:][same_walk] + edge_words - 1,
        )
        source_offsets = (chunk["start"].to_numpy() - first_nodes)[rows]
        return {
            **{name: chunk[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
            "start": starts + source_offsets,
            "end": ends + source_offsets,
            "digest": list(map(xxhash.xxh3_128_digest, words.passages(starts, ends))),
        }

    return map_chunks(
        walks_with_junctions, compact_paths, f"{SPAN_SCHEMA}, digest binary"
    )
