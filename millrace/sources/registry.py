"""Readers for headerless exports whose column names come from a JSON schema registry.

The registry maps each dataset to its columns: ``{"orders": [{"column_name": ..., "column_position": ...}]}``.
Entries may also declare a ``data_type``, which is ignored because declared types drift from the data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.operators.columns import cast_columns
from millrace.sources.delimited import read_csv, with_inferred_types


def get_column_names(
    spark: SparkSession,
    registry_path: str,
    dataset: str,
    sort_key: str = "column_position",
) -> list[str]:
    """Return a dataset's column names in field order. Raises ``KeyError`` for an unknown dataset."""
    registry = json.loads(storage.read_text(spark, registry_path))
    if dataset not in registry:
        raise KeyError(
            f"data set {dataset!r} is not in the registry, which has {sorted(registry)}"
        )
    return [
        name
        for _, name in sorted(
            (entry[sort_key], entry["column_name"]) for entry in registry[dataset]
        )
    ]


def read_dataset(
    spark: SparkSession,
    path: str,
    registry_path: str,
    dataset: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a headerless CSV export using the column names from the registry.

    ``column_types`` gives the types of the non-string columns. If omitted, an extra pass over the files infers them.
    """
    raw_df = read_csv(
        spark,
        path,
        get_column_names(spark, registry_path, dataset),
        header=False,
        multiline=multiline,
    )
    return (
        with_inferred_types(raw_df)
        if column_types is None
        else cast_columns(raw_df, column_types)
    )
