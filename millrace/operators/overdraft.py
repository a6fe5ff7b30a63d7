"""Running balances that reject any debit that would take them below a floor.

A rejection changes every later balance, so a hot account's slices cannot be combined with a prefix sum. Instead, they
are simulated speculatively, in parallel, from estimated entry balances. Each simulation reports the range of entry
balances for which all its decisions hold, and a slice is resolved once its actual entry balance falls in such a range.
Estimates only affect the number of passes, never the result.

An account that never breaches its floor uses plain running totals. For one that hits it repeatedly, simulations from
different balances may converge slowly. So after ``SPECULATIVE_PASSES``, the chunked amounts of its unresolved slices
are streamed once, in order, to find their entry balances. The rows are always replayed in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column
from millrace.functions.money import from_cents, to_cents
from millrace.functions.numbers import floor_divide
from millrace.operators.fold import (
    ENTRY_STATE,
    FOLD_SLICE_ROWS,
    INITIAL_STATE,
    replay_events,
    summarize_slices,
)
from millrace.operators.ordered import running_total
from millrace.operators.slices import IS_SPLIT, SLICE, TASK, Sliced, slice_groups
from millrace.session import materialize, create_small_dataframe

AMOUNT = "_change"
AMOUNTS = "_changes"
CHUNK = "_chunk"
FLOOR = "_floor"

CHUNK_MOVEMENTS = 1024
SPECULATIVE_PASSES = 2
UNBOUNDED = 2**62


class _SliceSimulation(NamedTuple):
    """A slice's ``net`` balance change, valid for entry balances from ``lowest`` to ``highest`` inclusive."""

    lowest: int
    highest: int
    net: int
    tried_exit: int


def apply_floor(
    transactions: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    change: str,
    opening_balance: str,
    floor: str,
    min_slice_rows: int = FOLD_SLICE_ROWS,
) -> DataFrame:
    """Replace the three monetary columns with the ``balance`` after each transaction and whether it was ``applied``.

    ``change``, ``opening_balance`` and ``floor`` hold non-null decimals of scale 2, and the last two are constant per
    key. A zero amount is never applied. Balances are stored as 64-bit cents; an overflow fails the job.
    """
    cents_columns = {
        AMOUNT: to_cents(change),
        INITIAL_STATE: to_cents(opening_balance),
        FLOOR: to_cents(floor),
    }
    cents_df = transactions.withColumns(cents_columns).drop(
        change, opening_balance, floor
    )
    running_totals = materialize(
        running_total(cents_df, AMOUNT, "_net", order_by, [key]), "movements"
    )
    breaches = running_totals.filter(
        f"{AMOUNT} < 0 AND {INITIAL_STATE} + _net < {FLOOR}"
    ).select(column(key).alias("_strained"))
    breached_keys = materialize(breaches.distinct(), "strained")
    balance_columns = {
        "_before": F.expr(f"{INITIAL_STATE} + _net - {AMOUNT}"),
        "_after": F.expr(f"{INITIAL_STATE} + _net"),
    }
    balances = running_totals.withColumns(balance_columns).drop(INITIAL_STATE, "_net")
    if not breached_keys.isEmpty():
        join_condition = column(key).eqNullSafe(F.col("_strained"))
        sliced = slice_groups(
            running_totals.drop("_net").join(breached_keys, join_condition, "semi"),
            [key],
            order_by,
            min_slice_rows,
        )
        entry_balances = _find_entry_balances(sliced) if sliced.cut_count else None
        replayed = replay_events(
            sliced,
            _next_balance,
            [AMOUNT, FLOOR],
            ("_before", "_after"),
            entry_balances,
        )
        balances = replayed.unionByName(
            balances.join(breached_keys, join_condition, "anti")
        )
    output_columns = {
        "balance": from_cents("_after"),
        "applied": F.col("_after") != F.col("_before"),
    }
    return balances.withColumns(output_columns).drop(AMOUNT, FLOOR, "_before", "_after")


def _next_balance(balance: int, change: int, floor: int) -> int:
    return balance + change if change >= 0 or balance + change >= floor else balance


def _chunk_amounts(sliced: Sliced) -> DataFrame:
    """For each slice of a split account, collect the ordered amounts into numbered arrays of up to ``CHUNK_MOVEMENTS``."""
    partition_by = [*map(column, sliced.unit), TASK]
    split_rows = sliced.deal(sliced.rows.filter(IS_SPLIT))
    numbered = split_rows.withColumn(
        "_step",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*sliced.order)),
    )
    chunks = numbered.groupBy(
        *partition_by,
        INITIAL_STATE,
        FLOOR,
        floor_divide("_step", CHUNK_MOVEMENTS).alias(CHUNK),
    )
    return chunks.agg(
        F.sort_array(F.collect_list(F.struct("_step", AMOUNT)))[AMOUNT].alias(AMOUNTS)
    )


def _simulate_slice(
    chunks: Iterator[tuple[int, int, np.ndarray]],
) -> list[_SliceSimulation]:
    """Simulate a slice in two ways in one pass: with no debits rejected, and from its estimated entry balance."""
    net = unconstrained_net = 0
    min_entry = -UNBOUNDED
    max_entry = UNBOUNDED
    unconstrained_min_entry = -UNBOUNDED
    for estimated_entry, floor, amounts in chunks:
        for amount in amounts.tolist():
            unconstrained_net += amount
            if amount < 0:
                unconstrained_min_entry = max(
                    unconstrained_min_entry, floor - unconstrained_net
                )
                required_entry = floor - net - amount
                if estimated_entry < required_entry:
                    max_entry = min(max_entry, required_entry - 1)
                    continue
                min_entry = max(min_entry, required_entry)
            net += amount
    return [
        _SliceSimulation(
            unconstrained_min_entry, UNBOUNDED, unconstrained_net, estimated_entry + net
        ),
        _SliceSimulation(min_entry, max_entry, net, estimated_entry + net),
    ]


def _propagate_balances(
    opening_balance: int, simulations_by_slice: Mapping[int, list[_SliceSimulation]]
) -> Iterator[tuple[int, int, bool]]:
    """For each of an account's slices in order, yield its id, entry balance and whether a simulation covers that balance."""
    balance = opening_balance
    for slice_id, simulations in sorted(simulations_by_slice.items()):
        matching_sim = next(
            (sim for sim in simulations if sim.lowest <= balance <= sim.highest), None
        )
        yield slice_id, balance, matching_sim is not None
        balance = (
            balance + matching_sim.net if matching_sim else simulations[0].tried_exit
        )


def _run_trials(sliced: Sliced, guessed: DataFrame) -> Iterator[tuple]:
    """Yield each slice's account, id, opening balance and simulations. Collects only two small rows per slice."""
    summary = summarize_slices(
        sliced,
        guessed,
        [F.col(CHUNK)],
        _simulate_slice,
        [ENTRY_STATE, FLOOR, AMOUNTS],
        _SliceSimulation._fields,
    )
    simulations_by_slice = defaultdict(list)
    for account, slice_id, opening_balance, *fields in summary.collect():
        simulations_by_slice[account, slice_id, opening_balance].append(
            _SliceSimulation(*fields)
        )
    return (
        (*slice_key, simulations)
        for slice_key, simulations in simulations_by_slice.items()
    )


def _find_entry_balances(sliced: Sliced) -> DataFrame:
    """Find the exact entry balance for each slice of a split account."""
    chunks = materialize(_chunk_amounts(sliced), "busy-accounts")
    spark = chunks.sparkSession
    schema = chunks.select(
        *map(column, sliced.unit), F.col(INITIAL_STATE).alias(ENTRY_STATE)
    ).schema
    speculative_chunks = chunks.withColumn(ENTRY_STATE, F.col(INITIAL_STATE))
    opening_balances = {}
    simulations_by_account = defaultdict(dict)
    for _ in range(SPECULATIVE_PASSES):
        for account, slice_id, opening_balance, simulations in _run_trials(
            sliced, speculative_chunks
        ):
            opening_balances[account] = opening_balance
            simulations_by_account[account][slice_id] = simulations
        slice_states = [
            (account, *state)
            for account, opening_balance in opening_balances.items()
            for state in _propagate_balances(
                opening_balance, simulations_by_account[account]
            )
        ]
        retries = [
            (account, slice_id, balance)
            for account, slice_id, balance, is_covered in slice_states
            if not is_covered
        ]
        if not retries:
            return create_small_dataframe(
                spark, [state[:-1] for state in slice_states], schema
            )
        unresolved_chunks = chunks.filter(
            F.col(SLICE).isin({slice_id for _, slice_id, _ in retries})
        )
        # Safe to broadcast: there is at most one estimate per slice, and the slice count has a fixed upper bound.
        speculative_chunks = unresolved_chunks.join(
            F.broadcast(create_small_dataframe(spark, retries, schema)), sliced.unit
        )

    # Entry balances are exact up to and including each account's first unresolved slice.
    first_unresolved = {
        account: (slice_id, balance) for account, slice_id, balance in reversed(retries)
    }
    resolved = [
        state[:-1]
        for state in slice_states
        if state[0] not in first_unresolved or state[1] < first_unresolved[state[0]][0]
    ]
    starts = create_small_dataframe(
        spark,
        [(account, *start) for account, start in first_unresolved.items()],
        schema,
    )
    return create_small_dataframe(spark, resolved, schema).union(
        _stream_entry_balances(chunks, starts)
    )


def _stream_entry_balances(chunks: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute slice entry balances sequentially, beginning at each account's slice and balance in ``starts``."""
    key = starts.columns[0]

    def compute_chunk_balances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        account = balance = None
        for batch in batches:
            entry_balances = []
            for chunk, amounts in zip(
                batch.drop_columns(AMOUNTS).to_pylist(), batch[AMOUNTS], strict=True
            ):
                if balance is None or chunk[key] != account:
                    account, balance = chunk[key], chunk[ENTRY_STATE]
                entry_balances.append(balance)
                for amount in amounts.values.to_numpy().tolist():
                    balance = _next_balance(balance, amount, chunk[FLOOR])
            yield batch.select([key, SLICE, CHUNK]).append_column(
                ENTRY_STATE, pa.array(entry_balances, pa.int64())
            )

    remaining = chunks.join(
        F.broadcast(starts.withColumnRenamed(SLICE, "_first")), key
    ).filter(f"{SLICE} >= _first")
    sorted_chunks = remaining.repartition(column(key)).sortWithinPartitions(
        column(key), SLICE, CHUNK
    )
    chunk_balances = sorted_chunks.mapInArrow(
        compute_chunk_balances,
        sorted_chunks.select(column(key), SLICE, CHUNK, ENTRY_STATE).schema,
    )
    return materialize(
        chunk_balances.groupBy(column(key), SLICE).agg(
            F.min_by(ENTRY_STATE, CHUNK).alias(ENTRY_STATE)
        ),
        "entry-balances",
    )
