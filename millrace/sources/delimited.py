"""Readers for delimited text files that escape quotes by doubling them.

Fields are always read as strings and cast afterwards, so one malformed field never invalidates the rest of its record.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace import storage
from millrace.functions.common import column
from millrace.functions.numbers import is_odd
from millrace.operators.columns import cast_columns
from millrace.operators.ordered import running_total
from millrace.operators.profiling import infer_types
from millrace.session import materialize
from millrace.sources.direct import read_first_records

CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    column_names: Sequence[str] | None = None,
    *,
    header: bool = True,
    separator: str = ",",
    multiline: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Read delimited files as string columns. Empty fields become null, and a missing path raises an error.

    ``column_names`` binds columns by position. If omitted, names come from the header, and mismatched headers across
    files fail the read. ``multiline`` allows line breaks inside quotes: an initial scan finds the files that contain
    them, and only those are read unsplit, one task per file. ``also`` adds columns derived from file metadata.
    """

    def scan_files(files: str | list[str], line_sep: str | None) -> DataFrame:
        reader = spark.read.options(header=header, sep=separator, **CSV_QUOTE_OPTIONS)
        if line_sep:
            # By default Spark infers lineSep from the first line break, even a quoted one, and normalizes the others.
            reader = reader.options(multiLine=True, lineSep=line_sep[-1])
        df = (
            reader.csv(files, enforceSchema=False)
            if column_names is None
            else reader.schema(build_string_schema(column_names)).csv(files)
        )
        if line_sep != "\r\n":
            return df.select("*", *also) if also else df
        *other_cols, last_col = df.columns
        last_value = F.nullif(
            F.regexp_replace(column(last_col), r"\r\z", ""), F.lit("")
        )
        return df.select(
            *map(column, other_cols),
            last_value.alias(last_col.removesuffix("\r")),
            *also,
        )

    file_groups = _group_files_by_line_separator(spark, path) if multiline else {}
    scans = (
        [scan_files(files, line_sep) for line_sep, files in file_groups.items()]
        if any(file_groups)
        else [scan_files(path, None)]
    )
    if len({tuple(df.columns) for df in scans}) > 1:
        raise ValueError(f"the files at {path} have different headers")
    return reduce(DataFrame.union, scans)


def _group_files_by_line_separator(
    spark: SparkSession, path: str | list[str]
) -> dict[str | None, list[str]]:
    """Group files that contain multiline records by line separator, and all other files under ``None``."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    by_file = spark.read.text(path).groupBy(
        F.struct("_metadata.file_path").alias("_metadata")
    )
    file_flags = (
        by_file.agg(F.bool_or(is_odd(quote_count)).alias("spans"))
        .select(storage.source_file(), "spans")
        .collect()
    )
    first_records = read_first_records(
        spark, [file for file, is_multiline in file_flags if is_multiline]
    )
    file_groups = defaultdict(list)
    for file, is_multiline in sorted(file_flags):
        line_sep = (
            next(
                (sep for sep in ("\r\n", "\r") if first_records[file].endswith(sep)),
                "\n",
            )
            if is_multiline
            else None
        )
        file_groups[line_sep].append(storage.escape_glob(file))
    return file_groups


def with_inferred_types(
    df: DataFrame, known_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, unless ``known_types`` overrides it."""
    inferred_types = {
        row.column_name: row.data_type for row in infer_types(df).collect()
    }
    return cast_columns(df, {**inferred_types, **(known_types or {})})


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read files with headers into a ``fields`` array and a ``record`` map by header. Values are non-null strings."""
    df = read_csv(spark, path, separator=separator, multiline=True)
    fields = F.array(*[F.coalesce(column(name), F.lit("")) for name in df.columns])
    return df.select(fields.alias("fields")).withColumn(
        "record", F.map_from_arrays(F.lit(df.columns), "fields")
    )


def position_in_file() -> Column:
    """Return a sort key for the original record order within a scanned file, regardless of how it was split."""
    return F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("record"),
    )


def file_position_columns() -> list[Column]:
    """Return the file name and position columns required by :func:`with_position`."""
    return [
        storage.source_file("file_name").alias("_file"),
        position_in_file().alias("_place"),
    ]


def with_position(rows: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a 1-based row number to the records of a Spark output directory, ordering its files by name.

    ``rows`` must include :func:`file_position_columns`. Each file was written by one task, so one task can number it.
    Cumulative row counts then give each file its offset.
    """
    data_cols = rows.drop("_file", "_place").columns
    counts_df = rows.groupBy("_file").agg(F.count("*").alias("_size"))
    offsets_df = running_total(
        materialize(counts_df, "file-sizes"), "_size", "_end", order_by=["_file"]
    )
    file_row_number = F.row_number().over(Window.partitionBy("_file").orderBy("_place"))
    numbered_df = rows.withColumn(output_col, file_row_number).join(offsets_df, "_file")
    return numbered_df.select(
        (F.col("_end") - F.col("_size") + F.col(output_col)).alias(output_col),
        *map(column, data_cols),
    )
