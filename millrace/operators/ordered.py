"""Operators that depend on row order: running totals, row numbering, forward and backward fill, sorting.

Running aggregates shuffle the rows once, by slice (see :mod:`millrace.operators.slices`). The state a slice needs
from preceding slices is aggregated map-side and added to the shuffle as one extra seed row.
``order_by`` sorts ascending with nulls first and must be unique within a group; see also :func:`nulls_last`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column
from millrace.operators.missing import nan_to_null
from millrace.operators.slices import IS_SPLIT, SLICE, TASK, Sliced, slice_groups

SEED = "_seed"


@dataclass(frozen=True)
class _RunningAggregate:
    """A running aggregate of ``value``: ``accumulate`` runs over a window, ``summarize`` over a whole slice."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    backward: bool = False


def _window_frame(
    partition_by: Sequence[str], order_by: Sequence[Column], backward: bool, end: int
) -> WindowSpec:
    # Reverse the sort to look ahead, because Spark recomputes an unbounded following frame for every row.
    window = Window.partitionBy(*map(column, partition_by)).orderBy(
        *[col.desc() if backward else col for col in order_by]
    )
    return window.rowsBetween(Window.unboundedPreceding, end)


def _build_seed_rows(
    sliced: Sliced, aggregates: Mapping[str, _RunningAggregate]
) -> DataFrame:
    """Build rows of carried-over aggregates that sort before (``SEED`` -1) or after (1) each slice of a split group."""
    totals = sliced.rows.filter(IS_SPLIT).groupBy(*map(column, sliced.unit))
    totals = totals.agg(
        *[spec.summarize(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    directions = sorted({spec.backward for spec in aggregates.values()})
    windows = {
        backward: _window_frame(sliced.keys, [F.col(SLICE)], backward, -1)
        for backward in directions
    }
    seed_values = {
        name: spec.accumulate(column(name)).over(windows[spec.backward])
        for name, spec in aggregates.items()
    }
    seed_positions = F.lit([1 if backward else -1 for backward in directions])
    return totals.withColumns(seed_values).withColumn(SEED, F.explode(seed_positions))


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, _RunningAggregate],
) -> DataFrame:
    sliced = slice_groups(df, keys, order_by)
    rows = sliced.rows.withColumns(
        {**{name: spec.value for name, spec in aggregates.items()}, SEED: F.lit(0)}
    )
    partition_by, sort_keys = sliced.unit, [column(SEED), *sliced.order]
    if sliced.cut_count:
        rows = sliced.deal(
            rows.unionByName(
                _build_seed_rows(sliced, aggregates), allowMissingColumns=True
            )
        )
        partition_by = [*partition_by, TASK]
    directions = {spec.backward for spec in aggregates.values()}
    windows = {
        backward: _window_frame(partition_by, sort_keys, backward, Window.currentRow)
        for backward in directions
    }
    output_columns = {
        name: spec.accumulate(column(name)).over(windows[spec.backward])
        for name, spec in aggregates.items()
    }
    return (
        rows.withColumns(output_columns)
        .filter(F.col(SEED) == 0)
        .drop(SEED, SLICE, IS_SPLIT, TASK)
    )


def running_total(
    df: DataFrame,
    value: ColumnOrName,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    return _accumulate(
        df, keys, order_by, {output_col: _RunningAggregate(column(value), F.sum, F.sum)}
    )


def running_max(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``values`` with its cumulative maximum within each group, including the current row."""
    aggregates = {
        output_col: _RunningAggregate(column(value), F.max, F.max)
        for output_col, value in values.items()
    }
    return _accumulate(df, keys, order_by, aggregates)


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group, beginning at ``start``."""
    return running_total(df, F.lit(1), output_col, order_by, keys).withColumn(
        output_col, column(output_col) + (start - 1)
    )


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    direction: Literal["forward", "backward", "both"] = "forward",
) -> DataFrame:
    """Forward-fill or backward-fill null and NaN within each group. ``both`` fills forward, then backward.

    Rows with a null key belong to no group and are not filled.
    """
    backward_flags = {"forward": [False], "backward": [True], "both": [False, True]}[
        direction
    ]
    sort_key = (
        F.struct(*map(column, order_by)) if len(order_by) > 1 else column(order_by[0])
    )

    def build_fill_aggregate(name: str, backward: bool) -> _RunningAggregate:
        boundary_agg = F.min_by if backward else F.max_by
        return _RunningAggregate(
            column(name),
            accumulate=lambda value: F.last(value, ignorenulls=True),
            summarize=lambda value: boundary_agg(
                value, F.when(value.isNotNull(), sort_key)
            ),
            backward=backward,
        )

    df = nan_to_null(df)
    if not keys and len(backward_flags) == 1:
        return _accumulate(
            df,
            keys,
            order_by,
            {name: build_fill_aggregate(name, backward_flags[0]) for name in columns},
        )

    temp_columns = {
        name: [f"_nearest_{index}_{backward}" for backward in backward_flags]
        for index, name in enumerate(columns)
    }
    aggregates = {
        temp_col: build_fill_aggregate(name, backward)
        for name in columns
        for temp_col, backward in zip(temp_columns[name], backward_flags, strict=True)
    }
    has_null_key = reduce(or_, [column(key).isNull() for key in keys], F.lit(False))
    filled = {
        name: F.when(has_null_key, column(name)).otherwise(
            F.coalesce(*temp_columns[name])
        )
        for name in columns
    }
    return (
        _accumulate(df, keys, order_by, aggregates)
        .withColumns(filled)
        .drop(*aggregates)
    )


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return ``order_by`` expressions that sort ``value`` ascending with nulls last."""
    return [column(value).isNull(), column(value)]


def sort_rows(
    df: DataFrame, by: Sequence[ColumnOrName], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort a DataFrame globally by columns or expressions, with nulls last in either direction."""
    ascending_flags = (
        [ascending] * len(by) if isinstance(ascending, bool) else ascending
    )
    sort_keys = [
        column(key).asc_nulls_last() if is_ascending else column(key).desc_nulls_last()
        for key, is_ascending in zip(by, ascending_flags, strict=True)
    ]
    # The last key lets the range partitioner spread a large block of tied rows over several tasks.
    return df.orderBy(*sort_keys, F.spark_partition_id())


def first_rows(
    df: DataFrame,
    count: int,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows, numbered from 1. Uses a per-partition top-N instead of a full sort."""
    sort_keys = [column(key) for key in order_by]
    return (
        df.orderBy(*sort_keys)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*sort_keys)).alias(output_col), "*")
    )


def first_rows_per_group(
    df: DataFrame,
    count: int,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Return each group's first ``count`` rows, numbered from 1. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, order_by))
    return df.withColumn(output_col, F.row_number().over(window)).filter(
        column(output_col) <= count
    )
