"""Drop and fill missing values. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millrace.functions.common import column, identifier
from millrace.operators.columns import text_columns


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl({identifier(name)}, NULL)") for name in float_columns}
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return df.withColumns(
        {name: F.nullif(column(name), F.lit("")) for name in text_columns(df)}
    )


def drop_incomplete_rows(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    how: Literal["any", "all"] = "any",
    min_values: int | None = None,
) -> DataFrame:
    """Drop rows missing ``any`` or ``all`` of the ``subset`` columns, or with fewer than ``min_values`` present."""
    if how not in ("any", "all"):
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    columns = df.columns if subset is None else subset
    if min_values is None:
        min_values = len(columns) if how == "any" else 1
    return nan_to_null(
        df.dropna(thresh=min_values, subset=[identifier(name) for name in columns])
    )


def fill_by_column(
    df: DataFrame, values: Mapping[str, Any], suffix: str = ""
) -> DataFrame:
    """Fill each listed column with its own constant, cast to the column's type. Set ``suffix`` to keep the original."""
    fill_values = {
        name: F.lit(value).cast(df.schema[name].dataType)
        for name, value in values.items()
    }
    return nan_to_null(df).withColumns(
        {
            name + suffix: F.coalesce(column(name), fill)
            for name, fill in fill_values.items()
        }
    )


def fill_constant(df: DataFrame, value: float) -> DataFrame:
    """Fill all numeric and string columns with one number. ``fillna`` would skip the string columns."""
    fillable_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return fill_by_column(df, dict.fromkeys(fillable_columns, value))
