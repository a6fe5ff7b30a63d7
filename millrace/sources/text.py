"""Readers for plain UTF-8 text, line by line or as whole files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.text import strip
from millrace.sources import direct

# Directories where Spark's writers store uncommitted output and metadata logs.
SPARK_INTERNAL_DIRS = ("/_temporary/", "/_spark_metadata/")


def _read_path(spark: SparkSession, path: str, whole: bool) -> DataFrame:
    listing = storage.list_files(spark, path)
    if not listing and not storage.exists(spark, path):
        raise FileNotFoundError(path)
    return read_files(spark, listing, whole)


def read_files(
    spark: SparkSession, listing: Sequence[storage.FileInfo], whole: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``value`` per line, or per file if ``whole``, even for file names Spark cannot scan."""
    files = [
        file
        for file in listing
        if file.size
        and not any(directory in file.path for directory in SPARK_INTERNAL_DIRS)
    ]
    scannable = [
        storage.escape_glob(file.path)
        for file in files
        if direct.is_scannable(file.path)
    ]
    df = spark.read.text(scannable, wholetext=whole).select(
        storage.source_file().alias("path"), "value"
    )
    if unscannable := [file for file in files if not direct.is_scannable(file.path)]:
        df = df.union(
            (direct.contents_of if whole else direct.lines_of)(
                spark, unscannable
            ).select("path", "value")
        )
    return df.select(F.substring_index("path", "/", -1).alias("file_name"), "value")


def read_lines(spark: SparkSession, path: str, stripped: bool = False) -> DataFrame:
    """Return ``file_name`` and ``line`` for each line of every file under ``path``, including blank lines."""
    line = strip("value") if stripped else F.col("value")
    return _read_path(spark, path, whole=False).select("file_name", line.alias("line"))


def count_line_occurrences(spark: SparkSession, path: str) -> DataFrame:
    """Count how often each stripped line occurs in the files under ``path``."""
    lines_df = read_lines(spark, path, stripped=True)
    return lines_df.groupBy(F.col("line").alias("line_text")).agg(
        F.count("*").alias("occurrences")
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``content`` for each non-empty file. Each file must fit in one task's memory."""
    return _read_path(spark, path, whole=True).withColumnRenamed("value", "content")


def fingerprint_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's line feed count, code point count and SHA-256 digest. The content is never shuffled."""
    content = F.col("content")
    line_feed_count = F.octet_length(content) - F.octet_length(
        F.replace(content, F.lit("\n"))
    )
    return read_whole_files(spark, path).select(
        "file_name",
        line_feed_count.cast("bigint").alias("line_count"),
        F.length(content).cast("bigint").alias("char_count"),
        F.sha2(content, 256).alias("sha256"),
    )
