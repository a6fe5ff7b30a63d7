"""Stateful event replay, where each step depends on which earlier events were accepted or rejected.

Window functions cannot express this logic, so it runs in Python. Spark shuffles and sorts the events by slice (see
:mod:`millrace.operators.slices`) and streams them through the transition function in Arrow batches, in constant memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from millrace.operators.slices import IS_SPLIT, SLICE, TASK, Sliced

INITIAL_STATE = "_start"
ENTRY_STATE = "_entry"

# Propagating state across slices takes extra passes, which is not worthwhile for groups of a few thousand events.
FOLD_SLICE_ROWS = 4_000


def _iter_tuples(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
    arrays = [batch.column(name) for name in names]
    column_values = [
        a.to_pylist() if a.null_count else a.to_numpy(zero_copy_only=False).tolist()
        for a in arrays
    ]
    return zip(*column_values, strict=True)


def _add_long_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType(
        [*schema.fields, *[StructField(name, LongType()) for name in names]]
    )


def replay_events(
    sliced: Sliced,
    transition: Callable[..., int | None],
    input_cols: Sequence[str],
    output_cols: tuple[str, str],
    entry_states: DataFrame | None,
) -> DataFrame:
    """Add the state before and after each event as ``output_cols``, where ``after = transition(before, *event)``.

    An event is a row's values for ``input_cols``. A state is a 64-bit integer or null, and each group starts from its
    ``INITIAL_STATE`` column. If groups were split, ``entry_states`` holds each slice's starting state (``ENTRY_STATE``).
    """
    rows, slice_cols = sliced.rows, sliced.unit
    if entry_states is not None:
        # Safe to broadcast: one small row per slice, and the number of slices has a fixed upper bound.
        rows = rows.join(F.broadcast(entry_states), slice_cols, "left")
        rows = rows.withColumn(
            INITIAL_STATE,
            F.when(F.col(IS_SPLIT), F.col(ENTRY_STATE)).otherwise(F.col(INITIAL_STATE)),
        ).drop(ENTRY_STATE)
    shuffled = sliced.deal(rows) if sliced.cut_count else rows.repartition(*slice_cols)
    events = shuffled.drop(IS_SPLIT, TASK).sortWithinPartitions(
        *slice_cols, *sliced.order
    )

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            before, after = [], []
            slice_keys, initial_states, event_args = (
                _iter_tuples(batch, names)
                for names in (slice_cols, [INITIAL_STATE], input_cols)
            )
            for slice_key, (initial_state,), event in zip(
                slice_keys, initial_states, event_args, strict=True
            ):
                if slice_key != current_key:
                    current_key, state = slice_key, initial_state
                before.append(state)
                state = transition(state, *event)
                after.append(state)
            states = [pa.array(before, pa.int64()), pa.array(after, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *states], [*batch.schema.names, *output_cols]
            )

    return events.mapInArrow(
        replay_partition, _add_long_fields(events.schema, output_cols)
    ).drop(SLICE, INITIAL_STATE)


def summarize_slices(
    sliced: Sliced,
    rows: DataFrame,
    order_by: Sequence[Column],
    summarize: Callable[[Iterator[tuple]], Iterable[tuple]],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Stream the ``input_cols`` of each slice in ``rows`` through ``summarize``.

    ``summarize`` returns rows of 64-bit integers matching ``output_cols``. Each is prefixed with its slice key
    (``sliced.unit``) and its group's ``INITIAL_STATE``.
    """
    key_cols = [*sliced.unit, INITIAL_STATE]
    events = (
        sliced.deal(rows)
        .sortWithinPartitions(*sliced.unit, *order_by)
        .select(*key_cols, *input_cols)
    )
    schema = _add_long_fields(events.select(*key_cols).schema, output_cols)
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_events = (
            pair
            for batch in batches
            for pair in zip(
                _iter_tuples(batch, key_cols),
                _iter_tuples(batch, input_cols),
                strict=True,
            )
        )
        for key, group in groupby(keyed_events, itemgetter(0)):
            summary = [(*key, *row) for row in summarize(map(itemgetter(1), group))]
            yield pa.record_batch(list(zip(*summary, strict=True)), arrow_schema)

    return events.mapInArrow(summarize_partition, schema)
