"""Operators for renaming, mapping and casting columns. Each operator is a single projection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column, identifier
from millrace.functions.parsing import parse_as_type
from millrace.functions.text import standardize


@dataclass(frozen=True)
class Field:
    """A field in a text feed: its source header, target column name and target data type."""

    header: str
    name: str
    data_type: str


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing spaces and hyphens with underscores."""
    names = [
        name.strip().lower().translate(str.maketrans(" -", "__")) for name in df.columns
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)


def map_and_cast(
    df: DataFrame,
    fields: Sequence[Field],
    text_width: int | None = None,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Select string columns by header or name, then cast and rename them. Empty and unparseable values become null.

    ``text_width`` truncates strings to fit a target table. The columns in ``keep`` are appended unchanged.
    """
    source_columns = set(df.columns)

    def convert_field(field: Field) -> Column:
        value = parse_as_type(
            field.header if field.header in source_columns else field.name,
            field.data_type,
        )
        if field.data_type == "string" and text_width is not None:
            value = F.substring(value, 1, text_width)
        return value.alias(field.name)

    return df.select(*map(convert_field, fields), *map(column, keep))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, preserving column order. Values that cannot be cast become null."""
    casts = {
        name: f"try_cast({identifier(name)} AS {data_type}) AS {identifier(name)}"
        for name, data_type in types.items()
    }
    return df.selectExpr(*[casts.get(name, identifier(name)) for name in df.columns])


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def standardize_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim and lowercase the values in the given columns, or in all string columns by default."""
    return df.withColumns(
        {
            name: standardize(name)
            for name in (text_columns(df) if columns is None else columns)
        }
    )
