"""File writers whose output round-trips losslessly. Each output is a directory of part files written in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from millrace.functions.common import column
from millrace.operators.profiling import null_counts
from millrace.session import materialize, side_jobs
from millrace.sources.delimited import CSV_QUOTE_OPTIONS


def _create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back, so downstream steps do not recompute ``df``."""
    _create_overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    separator: str = ",",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with CSV using doubled quotes and ISO dates, disabling Spark's default whitespace trimming."""
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _create_overwrite_writer(df, partition_by).options(
        header=header, sep=separator, **no_trim_options, **CSV_QUOTE_OPTIONS
    ).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines, including null fields."""
    _create_overwrite_writer(df).json(path, ignoreNullFields=False)


def write_lines(
    lines: DataFrame, path: str, mode: Literal["overwrite", "append"] = "overwrite"
) -> None:
    """Write a DataFrame with a single string column as UTF-8 text lines."""
    lines.write.mode(mode).text(path)


@contextmanager
def publishing(
    spark: SparkSession, folder: str
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield ``publish(df, name)``, which overwrites ``<name>.parquet``, returns that table and exports it to CSV.

    The export, ``<name>_csv``, is written in the background and completes before the context exits.
    """
    with side_jobs(spark) as submit:

        def publish(df: DataFrame, name: str) -> DataFrame:
            written_df = write_parquet(df, f"{folder}/{name}.parquet")
            submit(write_csv, written_df, f"{folder}/{name}_csv")
            return written_df

        yield publish


def write_with_quarantine(df: DataFrame, path: str) -> DataFrame:
    """In one pass, write rows to ``verdict=valid`` or ``verdict=quarantined`` by ``is_valid``. Returns all of them.

    A filter on the returned ``is_valid`` reads only the matching folder.
    """
    output_df = df.withColumn(
        "verdict", F.when(F.col("is_valid"), "valid").otherwise("quarantined")
    ).drop("is_valid")
    _create_overwrite_writer(output_df, ["verdict"]).parquet(path)
    written_df = df.sparkSession.read.schema(output_df.schema).parquet(path)
    return written_df.withColumn("is_valid", F.col("verdict") == "valid").select(
        *map(column, df.columns)
    )


def write_complete_columns(df: DataFrame, path: str) -> DataFrame:
    """Write only the columns with no missing values. Return each column's null count and whether it was kept."""
    counts = materialize(null_counts(df), "null-counts")
    complete_columns = [
        row.column_name for row in sorted(counts.collect()) if not row.null_count
    ]
    if not complete_columns:
        raise ValueError("every column has gaps, and a table needs at least one column")
    written_df = write_parquet(df.select(*map(column, complete_columns)), path)
    return counts.withColumn("kept", F.col("column_name").isin(written_df.columns))
