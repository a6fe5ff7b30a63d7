"""Exact and approximate quantiles.

Spark's exact ``percentile`` keeps all distinct values of a column in one task's memory, and ranking them would
shuffle them all. Here a sketch estimates a value range for each quantile, and histograms then narrow that range
to the exact value. That usually takes two scans, and only sketches and bucket counts are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column, identifier
from millrace.operators.missing import nan_to_null
from millrace.session import create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

SKETCH_RANK_ERROR = 1e-3
HISTOGRAM_BUCKETS = 8192


class _ValueRange(NamedTuple):
    """An inclusive range of one column's values, from ``low`` to ``high``."""

    name: str
    low: float
    high: float


class _Bucket(NamedTuple):
    smallest: float
    greatest: float
    size: int


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per column that has values, with ``column_name`` and each named quantile.

    Quantile ``p`` of ``n`` values has zero-based rank ``p * (n - 1)``. A fractional rank is linearly
    interpolated, or rounded down with ``interpolate=False``.
    """
    numeric_df = nan_to_null(
        df.select(*[column(name).cast("double") for name in columns])
    )
    ranks, candidate_ranges = defaultdict(list), {}
    for name, rank, value_range in _estimate(numeric_df, list(probabilities.values())):
        rank = rank if interpolate else math.floor(rank)
        ranks[name].append(rank)
        candidate_ranges[name, math.floor(rank)] = candidate_ranges[
            name, math.ceil(rank)
        ] = value_range
    values = _find_values_at_ranks(numeric_df, candidate_ranges)

    def compute_quantile(name: str, rank: float) -> float:
        low = values[name, math.floor(rank)]
        high = values[name, math.ceil(rank)]
        return low if low == high else low + (high - low) * (rank % 1)

    rows = [
        (name, *[compute_quantile(name, rank) for rank in ranks[name]])
        for name in ranks
    ]
    schema = ", ".join(
        [
            "column_name string",
            *[f"{identifier(label)} double" for label in probabilities],
        ]
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def _estimate(
    df: DataFrame, probabilities: Sequence[float]
) -> Iterable[tuple[str, float, _ValueRange]]:
    """Yield the column name, rank and sketch-estimated value range for each quantile of each column."""
    margin = 2 * SKETCH_RANK_ERROR
    probability_bounds = [
        bound
        for p in probabilities
        for bound in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    accuracy = round(1 / SKETCH_RANK_ERROR)
    columns = [column(name) for name in df.columns]
    sketches = [
        F.struct(
            F.count(value), F.percentile_approx(value, probability_bounds, accuracy)
        )
        for value in columns
    ]
    for name, (count, bounds) in zip(
        df.columns, df.agg(*sketches).first(), strict=True
    ):
        if count:
            for p, low, high in zip(
                probabilities, bounds[::2], bounds[1::2], strict=True
            ):
                yield name, p * (count - 1), _ValueRange(name, low, high)


def _find_values_at_ranks(
    df: DataFrame, candidate_ranges: Mapping[tuple[str, int], _ValueRange]
) -> dict[tuple[str, int], float]:
    """Find the value for each (column, rank). A wrong candidate range costs an extra scan but not correctness."""
    values = {}
    while candidate_ranges:
        histograms = _compute_histograms(df, sorted(set(candidate_ranges.values())))
        narrowed_ranges = {}
        for (name, rank), value_range in candidate_ranges.items():
            bucket, offset = _locate_rank(histograms[value_range], rank)
            if offset == 0 or bucket.smallest == bucket.greatest:
                values[name, rank] = bucket.smallest
            elif offset == bucket.size - 1:
                values[name, rank] = bucket.greatest
            else:
                narrowed_ranges[name, rank] = _ValueRange(
                    name, bucket.smallest, bucket.greatest
                )
        candidate_ranges = narrowed_ranges
    return values


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing ``rank`` and the offset within that bucket."""
    for bucket in sorted(buckets):
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("the table changed while its quantiles were being computed")


def _compute_histograms(
    df: DataFrame, value_ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[_Bucket]]:
    """Build an equal-width histogram for each range in one scan, with underflow and overflow buckets.

    Both endpoints get their own buckets, so every interior bucket holds fewer distinct values than the range.
    """

    def assign_bucket(index: int, value_range: _ValueRange) -> Column:
        value = column(value_range.name)
        interior_bucket = F.width_bucket(
            value, F.lit(value_range.low), F.lit(value_range.high), HISTOGRAM_BUCKETS
        )
        if not math.isfinite((value_range.high - value_range.low) * HISTOGRAM_BUCKETS):
            interior_bucket = F.lit(1)
        out_of_range_bucket = F.when(value < value_range.low, -1).when(
            value > value_range.high, -2
        )
        bucket = (
            out_of_range_bucket.when(value == value_range.low, -3)
            .when(value == value_range.high, -4)
            .otherwise(interior_bucket)
        )
        return F.struct(
            F.lit(index).alias("stretch"), bucket.alias("bucket"), value.alias("value")
        )

    bucketed = df.select(
        F.inline(
            F.array(
                *[
                    assign_bucket(*indexed_range)
                    for indexed_range in enumerate(value_ranges)
                ]
            )
        )
    )
    counts = bucketed.groupBy("stretch", "bucket").agg(
        F.min("value"), F.max("value"), F.count("value").alias("size")
    )
    histograms = defaultdict(list)
    # Safe to collect: there are at most HISTOGRAM_BUCKETS + 4 rows per range.
    for index, _, *bucket in counts.filter("size > 0").collect():
        histograms[value_ranges[index]].append(_Bucket(*bucket))
    return histograms


def estimated_quantiles(
    value: ColumnOrName, probabilities: Mapping[str, float], rank_error: float = 1e-4
) -> list[Column]:
    """Return named quantile aggregates from one mergeable sketch, with relative rank error at most ``rank_error``."""
    sketch = F.percentile_approx(
        column(value), list(probabilities.values()), round(1 / rank_error)
    )
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
