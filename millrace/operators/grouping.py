"""Grouped aggregations: count, sum, collect and pivot by key. Rows with a null key are excluded."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column
from millrace.functions.numbers import floor_divide
from millrace.operators.missing import drop_incomplete_rows
from millrace.operators.ordered import number_rows, running_total
from millrace.session import materialize


def _groups(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return drop_incomplete_rows(df, keys).groupBy(*map(column, keys))


def count_by(
    df: DataFrame, keys: Sequence[str], **named_cols: ColumnOrName
) -> DataFrame:
    """Count non-null values per group. Each keyword maps an output name to the column to count."""
    return _groups(df, keys).agg(
        *[F.count(column(value)).alias(name) for name, value in named_cols.items()]
    )


def sum_by(df: DataFrame, keys: Sequence[str], **named_cols: ColumnOrName) -> DataFrame:
    """Sum values per group. Each keyword maps an output name to the column to sum.

    The sum is 0 if all values are null, and null on overflow.
    """

    def safe_sum(value: Column) -> Column:
        return F.when(F.count(value) > 0, F.try_sum(value)).otherwise(0)

    return _groups(df, keys).agg(
        *[safe_sum(column(value)).alias(name) for name, value in named_cols.items()]
    )


def value_counts(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct value's ``frequency`` and rank (``position``), most frequent first, ties broken by value."""
    frequencies = materialize(
        count_by(df, [value_col], frequency=value_col), "value-counts"
    )
    return number_rows(
        frequencies, "position", order_by=[-F.col("frequency"), value_col]
    )


def collect_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's non-null values into an ascending array, keeping duplicates.

    The array must fit in a single row. Use :func:`collect_pages` for groups that may be too large.
    """
    return _groups(df, keys).agg(
        F.sort_array(F.collect_list(column(value_col))).alias(output_col)
    )


def collect_pages(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, page_size: int
) -> DataFrame:
    """Like :func:`collect_by`, but paginate each array into rows of up to ``page_size`` values, numbered by ``page``.

    No task holds more than a slice of a group, so groups can be arbitrarily large.
    """
    counts = materialize(
        _groups(df, [*keys, value_col]).agg(F.count("*").alias("_copies")),
        "value-copies",
    )
    with_offsets = running_total(
        counts, "_copies", "_end", order_by=[value_col], keys=keys
    )
    first_index = F.col("_end") - F.col("_copies")
    last_index = F.col("_end") - 1
    page = F.col("page")
    pages = F.sequence(
        floor_divide(first_index, page_size), floor_divide(last_index, page_size)
    )
    exploded = with_offsets.withColumn("page", F.explode(pages))
    count_on_page = F.least(last_index + 1, (page + 1) * page_size) - F.greatest(
        first_index, page * page_size
    )
    runs = F.collect_list(F.array_repeat(column(value_col), count_on_page.cast("int")))
    return exploded.groupBy(*map(column, keys), (page + 1).alias("page")).agg(
        F.sort_array(F.flatten(runs)).alias(output_col)
    )


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    columns: Mapping[str, str],
    other: str | None = None,
) -> DataFrame:
    """Build a pivot table of row counts, with a row per ``index_col`` value and a column per listed ``pivot_col`` value.

    ``columns`` maps pivot values to column names, and ``other`` names a catch-all column for the remaining values.
    Cells with no matching rows are null.
    """
    return _pivot(
        drop_incomplete_rows(df, [index_col, pivot_col]),
        index_col,
        pivot_col,
        columns,
        other,
        weight=F.lit(1),
    )


def _pivot(
    rows: DataFrame,
    index_col: str,
    pivot_col: str,
    columns: Mapping[str, str],
    other: str | None,
    weight: Column,
) -> DataFrame:
    value = column(pivot_col)
    conditions = {name: value == pivot_value for pivot_value, name in columns.items()}
    if other is not None:
        conditions[other] = ~value.isin(list(columns))
    if not conditions:
        return rows.select(column(index_col)).distinct()
    return rows.groupBy(column(index_col)).agg(
        *[
            F.sum(F.when(condition, weight)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def pivot_counts_found(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Like :func:`pivot_counts`, but infer the columns from the distinct values of ``pivot_col``.

    Column names are sanitized for storage and made unique ignoring case; each column's ``value`` metadata holds the
    original value. Raises ``ValueError`` if there are more distinct values than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    counts = materialize(
        count_by(df, [index_col, pivot_col], _rows=F.lit(1)), "pivot-cells"
    )
    pivot_values = sorted(
        value
        for (value,) in counts.select(column(pivot_col)).distinct().head(max_values + 1)
    )
    if len(pivot_values) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values, too many for columns"
        )
    names = _storable_names(pivot_values, taken=[index_col])
    pivoted = _pivot(
        counts, index_col, pivot_col, names, other=None, weight=F.col("_rows")
    )
    cols_with_metadata = [
        column(name).alias(name, metadata={"value": str(value)})
        for value, name in names.items()
    ]
    return pivoted.select(column(index_col), *cols_with_metadata)


def _storable_names(values: Sequence, taken: Sequence[str]) -> dict:
    """Map each value to a column name of word characters, adding a numeric suffix on case-insensitive collisions."""
    names = {}
    used_names = {name.lower() for name in taken}
    for value in values:
        base_name = re.sub(r"\W", "_", str(value)) or "_"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[value] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[value].lower())
    return names
