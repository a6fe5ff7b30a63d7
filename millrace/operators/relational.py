"""Relational operators: joins, key lookups, unions and set operations.

No join here uses a broadcast hint. Spark broadcasts a side when runtime statistics show it is small, and otherwise
splits skewed partitions. Inputs that only supply join keys are deduplicated map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import column


def inner_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Inner join on the ``on`` columns. Null join keys match only if ``nulls_match`` is set."""
    if not nulls_match:
        return left.join(right, list(on))
    # Struct equality treats null fields as equal, which makes the join null-safe.
    left, right = (
        df.withColumn("_key", F.struct(*map(column, on))).drop(*on)
        for df in (left, right)
    )
    return left.join(right, "_key").select("_key.*", "*").drop("_key")


def skew_join(
    rows: DataFrame,
    per_key_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a DataFrame already aggregated or joined on that key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and it would not reshuffle
    ``per_key_df``. Wrapping the join key in a struct hides its partitioning, enabling the split at the cost of
    one small shuffle.
    """
    struct_key = F.struct(column(key))
    right = per_key_df.withColumn("_key", struct_key).drop(key)
    return (
        rows.withColumn("_key", F.when(column(key).isNotNull(), struct_key))
        .join(right, "_key", how)
        .drop("_key")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows with a match in ``keys_df``, which must contain only the join key columns."""
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with a match in ``keys_df``, which must contain only the join key columns."""
    return df.join(keys_df.distinct(), keys_df.columns, "left_anti")


def flag_known(
    df: DataFrame, key: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``key`` is in ``lookup_df``, a single column of unique values."""
    joined_df = df.join(
        lookup_df.toDF(key).withColumn(output_col, F.lit(True)), key, "left"
    )
    return joined_df.select(
        *map(column, df.columns), column(output_col).isNotNull().alias(output_col)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_by_membership(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Filter distinct rows by which inputs contain them, using map-side aggregation and a single shuffle.

    Spark's built-in set operations join before they deduplicate.
    """
    cols = [column(name) for name in left.columns]
    union_df = left.withColumn("_side", F.lit(0)).unionByName(
        right.withColumn("_side", F.lit(1))
    )
    flagged_df = union_df.groupBy(*cols).agg(
        (F.min("_side") == 0).alias("_left"), (F.max("_side") == 1).alias("_right")
    )
    return flagged_df.filter(condition).select(*cols)


def set_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows in either DataFrame. Set operations treat nulls as equal."""
    return left.unionByName(right).distinct()


def set_intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames."""
    return _filter_by_membership(left, right, F.col("_left") & F.col("_right"))


def set_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows in ``left`` that are not in ``right``."""
    return _filter_by_membership(left, right, ~F.col("_right"))
