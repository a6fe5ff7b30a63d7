"""Range-partition large ordered groups into slices to spread order-dependent work across tasks.

A window partitioned by account sends all rows of a hot account to one task, and an unpartitioned window does so
with the whole table. :func:`slice_groups` samples the data to choose slice boundaries within such groups. Operators
then process each slice and propagate only a summary between slices. Sampling affects only load balancing: any
boundaries give the same result, and because they are literals in the query plan, a retried task gets the same slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.common import ColumnOrName, column, identifier
from millrace.session import cached

SLICE = "_slice"
IS_SPLIT = "_is_split"
TASK = "_task"
POSITION = "_position"

# Approximate maximum number of boundaries for any input size. This bounds the total per-slice state.
MAX_SLICES = 32_768
SLICES_PER_CORE = 4
SAMPLES_PER_SLICE = 16
MIN_ROWS_PER_SLICE = 32
MAX_ROWS_PER_SLICE = 2_000_000
COUNTING_STRIDE = 64

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Sliced:
    """Rows with a ``SLICE`` ID that increases in each group's sort order, and an ``IS_SPLIT`` flag for split groups."""

    rows: DataFrame
    keys: list[str]
    order: list[Column]
    cut_count: int

    @property
    def unit(self) -> list[str]:
        """The columns that uniquely identify a slice."""
        return [*self.keys, SLICE] if self.cut_count or not self.keys else self.keys

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each slice a ``TASK`` round-robin and repartition. Unlike hashing, this spreads a group evenly."""
        num_partitions = _get_shuffle_partitions(rows)
        offset = f"pmod({_group_hash(map(identifier, self.keys))}, {num_partitions})"
        return rows.withColumn(
            TASK, F.expr(f"int(({offset} + {SLICE}) % {num_partitions})")
        ).repartitionById(num_partitions, TASK)


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    min_rows: int = MIN_ROWS_PER_SLICE,
) -> Sliced:
    """Split each group that is too large for one task into slices of roughly ``min_rows`` rows or more.

    ``order_by`` sorts ascending with nulls first and should be unique within a group. Empty ``keys`` means a single
    group. Computing the boundaries takes one scan of the key and sort columns.
    """
    sort_cols = [column(col) for col in order_by]
    position_fields = [
        col.alias(f"part_{index}")
        for index, col in enumerate([*map(column, keys), *sort_cols])
    ]
    positioned_df = df.withColumn(POSITION, F.struct(*position_fields))
    boundaries, split_group_hashes = _compute_slice_boundaries(
        positioned_df.select(POSITION), len(keys), min_rows
    )
    if not boundaries:
        return Sliced(
            df.withColumns({IS_SPLIT: F.lit(False), SLICE: F.lit(0)}),
            list(keys),
            sort_cols,
            0,
        )

    # Hash collisions are harmless: a small group that collides with a large one is treated as a single slice.
    is_split = F.expr(
        f"{_group_hash(map(identifier, keys))} IN ({', '.join(map(str, split_group_hashes))})"
    )
    sliced_df = _assign_slice_ids(
        positioned_df.withColumn(IS_SPLIT, is_split), boundaries
    )
    return Sliced(sliced_df.drop(POSITION), list(keys), sort_cols, len(boundaries))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_hash(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def _assign_slice_ids(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Set ``SLICE`` to the number of boundaries at or before each row, by binary search with one projection per bit."""
    boundaries_type = ArrayType(df.schema[POSITION].dataType)
    sliced_df = df.withColumn(SLICE, F.lit(0))
    slice_id = column(SLICE)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[(1 << bit) - 1 :: 2 << bit])
        midpoint = F.get(
            F.from_json(
                F.lit(f"[{midpoints}]"), boundaries_type, MICROSECOND_TIMESTAMP_OPTIONS
            ),
            slice_id,
        )
        in_upper_half = column(IS_SPLIT) & (midpoint <= column(POSITION))
        sliced_df = sliced_df.withColumn(
            SLICE, F.shiftleft(slice_id, 1) + F.when(in_upper_half, 1).otherwise(0)
        )
    return sliced_df


def _sample_by_hash(positions_df: DataFrame, stride: int) -> DataFrame:
    """Sample by hash, so that a smaller sample is a subset of any larger one.

    Unlike ``sample``, this filter can be pushed down through upstream joins and deduplication.
    """
    return positions_df.filter(F.xxhash64(POSITION) <= -(2**63) + (2**64 - 1) // stride)


def _compute_slice_boundaries(
    positions_df: DataFrame, key_count: int, min_rows: int
) -> tuple[list[str], list[int]]:
    """Return the sorted slice boundaries as JSON strings, and the hashes of the groups they split."""
    with cached(_sample_by_hash(positions_df, COUNTING_STRIDE)) as initial_sample_df:
        estimated_rows = initial_sample_df.count() * COUNTING_STRIDE
        # An autoscaling cluster starts with few cores, so also consider the number of shuffle partitions.
        num_cores = positions_df.sparkSession.sparkContext.defaultParallelism
        rows_per_task = estimated_rows // max(
            num_cores * SLICES_PER_CORE, _get_shuffle_partitions(positions_df)
        )
        rows_per_slice = max(
            min_rows,
            min(rows_per_task, MAX_ROWS_PER_SLICE),
            estimated_rows // MAX_SLICES,
        )
        if estimated_rows + COUNTING_STRIDE < rows_per_slice:
            return [], []
        stride = max(1, rows_per_slice // SAMPLES_PER_SLICE)
        sample_df = _sample_by_hash(
            initial_sample_df if stride >= COUNTING_STRIDE else positions_df, stride
        )
        return _select_boundaries_from_sample(
            sample_df, key_count, spacing=rows_per_slice // stride
        )


def _select_boundaries_from_sample(
    sample_df: DataFrame, key_count: int, spacing: int
) -> tuple[list[str], list[int]]:
    """Select evenly spaced boundaries from the sorted sample, where one group spans a full interval on both sides."""

    def group_hash_sql(position: str) -> str:
        return _group_hash(f"{position}.part_{index}" for index in range(key_count))

    is_boundary = f"""
        i % {spacing} = 0 AND i BETWEEN {spacing} AND size(sample) - {spacing} - 1
        AND {group_hash_sql(f"get(sample, i - {spacing})")} = {group_hash_sql(f"get(sample, i + {spacing})")}
    """
    # The sample holds at most about MAX_SLICES * SAMPLES_PER_SLICE positions, so it fits in one row.
    sorted_df = sample_df.agg(F.sort_array(F.collect_set(POSITION)).alias("sample"))
    boundaries_df = sorted_df.selectExpr(
        f"filter(sample, (cut, i) -> {is_boundary}) AS cuts"
    )
    boundaries_json = F.transform(
        "cuts", lambda boundary: F.to_json(boundary, MICROSECOND_TIMESTAMP_OPTIONS)
    )
    return tuple(
        boundaries_df.select(
            boundaries_json,
            F.expr(f"array_distinct(transform(cuts, cut -> {group_hash_sql('cut')}))"),
        ).first()
    )
