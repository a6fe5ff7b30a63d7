"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the sequence length. The packing plan is built from a histogram of piece
lengths, which has one entry per possible length regardless of corpus size. The planner starts a window with the longest
remaining piece, solves a subset sum to fill the remaining capacity, and repeats that pattern while enough pieces remain
(Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem", 1999). Each piece is then
assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.common import column
from millrace.llm.arrays import chunks, offsets, ranges
from millrace.llm.corpus import (
    limit_arrow_batch_size,
    select_utf8_texts,
    temp_column_name,
)
from millrace.llm.tokens import Encoder
from millrace.operators.ordered import number_rows
from millrace.session import materialize, create_small_dataframe

TOKEN_DTYPE = np.dtype("<u4")
ENCODE_CHUNK_BYTES = 1 << 22
SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    See :class:`millrace.llm.tokens.Encoder` for ``by_word``.

    A null or empty text produces only ``eos_id``, and texts are never truncated. Each row is treated as a separate
    document, even if its id is null. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": storage.read_text(spark, tokenizer_path)}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its token cache.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], by_word)
        for chunk in chunks(batches, ENCODE_CHUNK_BYTES):
            ids, bounds = worker_state["encoder"].encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype(TOKEN_DTYPE)
            doc_tokens = np.diff(bounds).astype(np.int64) + 1
            n_pieces = -(-doc_tokens // capacity)
            rows = np.repeat(np.arange(len(chunk)), n_pieces)
            starts = ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            buffers = [
                None,
                pa.py_buffer(offsets(lengths) * TOKEN_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(rows), buffers
            ).cast(pa.binary())
            piece_columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                {**piece_columns, "doc_tokens": doc_tokens[rows], "ids": packed_ids}
            )

    return select_utf8_texts(docs).mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both contiguous from 0, on the output of :func:`tokenize_and_split`.

    Only ``doc_id``, ``start`` and ``length`` are required; other columns are passed through. Pieces of equal length
    are assigned positions in ``doc_id`` and ``start`` order. Duplicate rows each get their own position.
    """
    row_id_col = temp_column_name()
    position_col = temp_column_name()
    materialized = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    counts = dict(
        materialized.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"every piece must hold 1 to {capacity} ids")
    slots = create_small_dataframe(
        pieces.sparkSession, _iter_slots(plan_windows(counts, capacity)), SLOT_SCHEMA
    )

    # Full-length pieces hold a large share of all tokens. To avoid skew, rank only the keys and join the tokens back.
    order_cols = ["doc_id", "start", row_id_col]
    ranked = number_rows(
        materialized.select("length", *order_cols),
        "rank",
        order_cols,
        ["length"],
        start=0,
    )
    assignments = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = "first_sequence + (rank - first_rank) DIV copies"
    offset = "offset + (rank - first_rank) % copies * length"
    packed = materialized.join(
        assignments.selectExpr(
            row_id_col, f"array({sequence_id}, {offset}) AS {position_col}"
        ),
        row_id_col,
    )
    return packed.withColumns(
        {"sequence_id": F.col(position_col)[0], "offset": F.col(position_col)[1]}
    ).drop(row_id_col, position_col)


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct(column("offset"), "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    metadata_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    ]
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", padded_ids.alias("ids"), *metadata_cols)
    )


def plan_windows(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) with the number of windows that use it.

    After each pattern, one of its lengths has fewer than half of its pieces left, and fewer than ``capacity``. This
    bounds the number of patterns at roughly ``capacity * log2(capacity)`` for any corpus.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest, free_space = lengths[-1], capacity - lengths[-1]
        candidates = reversed(lengths[: bisect_right(lengths, free_space)])
        pattern = solve_subset_sum(
            (
                (length, remaining[length] - (length == longest))
                for length in candidates
            ),
            free_space,
        )
        pattern[longest] += 1
        n_windows = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= n_windows * copies
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_windows


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many pieces of each ``(length, count)`` pair best fill ``capacity``, preferring earlier lengths.

    ``reachable`` is a bitset in which bit ``n`` is set if a subset of the pieces seen so far sums to ``n``.
    """
    reachable, history = 1, []
    for length, count in length_counts:
        history.append((length, reachable))
        count = min(count, capacity // length)
        group_size = 1
        while count > 0:
            reachable |= reachable << min(group_size, count) * length
            count = count - group_size
            group_size = group_size * 2
        reachable &= (2 << capacity) - 1
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _iter_slots(plan: Iterable[tuple[Counter[int], int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row for each length in each pattern, with its rank range and starting position."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_windows in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_windows, copies, sequence_id, offset
            next_rank[length] += copies * n_windows
            offset += copies * length
        sequence_id += n_windows
