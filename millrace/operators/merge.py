"""Upserts and high-water marks, as pure DataFrame operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column, identifier, struct_of

MERGE_ACTION = "merge_action"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. With map-side aggregation, each task shuffles one row per key."""
    latest = F.max_by(F.struct("*"), F.struct(*map(column, order_by)))
    return (
        df.groupBy(*map(column, keys)).agg(latest.alias("_latest")).select("_latest.*")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    latest_by: Sequence[ColumnOrName] = (),
    in_key_order: bool = False,
) -> DataFrame:
    """Update matched target rows and insert unmatched ``source`` rows. No rows are deleted.

    Both sides must have one row per key, and null keys match. The ``insert_only`` columns, such as a first-load
    timestamp, keep their target value. With ``latest_by`` the source may have duplicate keys, and the result equals
    merging their versions in that order. ``merge_action`` records whether a row was inserted, updated or kept.
    With ``in_key_order`` the result is range-partitioned and sorted by key, at the cost of a sampling scan.
    """
    # A struct makes the join key null-safe, but plain columns sort much faster.
    key_exprs = list(map(column, keys)) if in_key_order else [struct_of(keys)]
    key_names = [f"_key{index}" for index in range(len(key_exprs))]
    key_columns = [
        expr.alias(name) for expr, name in zip(key_exprs, key_names, strict=True)
    ]
    row_struct = struct_of(target.columns)
    target_rows = target.select(*key_columns, row_struct.alias("_old"))
    source_structs = [
        row_struct.alias("_new"),
        struct_of([name for name in target.columns if name in insert_only]).alias(
            "_first"
        ),
    ]
    if latest_by:
        # Deduplication starts map-side. A row already packed in a struct is copied whole, not field by field.
        versions = source.select(
            *key_columns,
            *source_structs,
            F.struct(*map(column, latest_by)).alias("_age"),
        )
        latest = F.max_by("_new", "_age").alias("_new")
        earliest = F.min_by("_first", "_age").alias("_first")
        source_rows = versions.groupBy(*key_names).agg(latest, earliest)
    else:
        source_rows = source.select(*key_columns, *source_structs)

    def build_merge_expr(name: str) -> str:
        field = identifier(name)
        if name in insert_only:
            return f"if(_old IS NULL, _first.{field}, _old.{field}) AS {field}"
        return f"coalesce(_new, _old).{field} AS {field}"

    action = "CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'kept' ELSE 'updated' END"
    joined = (
        _full_join_sorted(target_rows, source_rows, key_names)
        if in_key_order
        else target_rows.join(source_rows, key_names, "full")
    )
    return joined.selectExpr(
        *map(build_merge_expr, target.columns), f"{action} AS {MERGE_ACTION}"
    )


def _full_join_sorted(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join and sort in one shuffle. Range partitioning already co-locates both rows of a key."""
    combined = target.unionByName(source, allowMissingColumns=True).repartitionByRange(
        *keys
    )
    aggregates = [
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*aggregates).sortWithinPartitions(*keys)


def is_after_watermark(value: ColumnOrName, mark: date | None) -> Column:
    """Match values strictly after the watermark, or all non-null values if it is unset. Supports predicate pushdown."""
    return (
        column(value).isNotNull()
        if mark is None
        else column(value) > F.lit(mark.isoformat()).cast("date")
    )


def advance_mark(mark: date | None, latest_loaded: date | None) -> date | None:
    """Return the watermark after a load. It never decreases."""
    return max((day for day in (mark, latest_loaded) if day is not None), default=None)
