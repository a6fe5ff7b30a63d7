"""A table partitioned by time window, so that any range of windows can be backfilled independently."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column, timestamp_ntz_literal
from millrace.storage import EPOCH

WINDOW_COLUMN = "window"
PLACEHOLDER = "_placeholder"
SECOND = timedelta(seconds=1)


def _format_partition_value(start: Column) -> Column:
    """Format a window start as ``yyyy-MM-ddTHH.mm.ss``. Some file systems do not allow colons."""
    return F.translate(start.cast("string"), " :", "T.")


def _assign_windows(
    rows: DataFrame, time_col: ColumnOrName, origin: datetime, duration: timedelta
) -> DataFrame:
    """Assign a window partition to each row with a non-null timestamp."""
    if duration < SECOND or duration.microseconds or origin.microsecond:
        raise ValueError(
            "windows start on whole seconds and last a positive number of them"
        )
    offset = (origin - EPOCH) % duration
    window = F.window(
        column(time_col),
        f"{duration // SECOND} seconds",
        startTime=f"{offset // SECOND} seconds",
    )
    return rows.withColumns(
        {
            PLACEHOLDER: F.lit(False),
            WINDOW_COLUMN: _format_partition_value(window["start"]),
        }
    )


def _overwrite_window_partitions(rows: DataFrame, path: str) -> None:
    # Rebalancing writes a small window to one file and splits a large one across many tasks.
    writer = (
        rows.hint("rebalance", WINDOW_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(WINDOW_COLUMN).parquet(path)


def write_windows(
    rows: DataFrame,
    path: str,
    time_col: ColumnOrName,
    origin: datetime,
    duration: timedelta,
) -> None:
    """Overwrite the window partitions present in ``rows``. Windows are aligned to ``origin`` and end-exclusive."""
    _overwrite_window_partitions(
        _assign_windows(rows, time_col, origin, duration), path
    )


def backfill(
    rows: DataFrame,
    path: str,
    time_col: ColumnOrName,
    start: datetime,
    end: datetime,
    duration: timedelta,
) -> None:
    """Overwrite every window in ``[start, end)`` in one job, leaving all others untouched.

    ``start`` must align with one of the table's window boundaries. Safe to rerun, including after a failure.
    """
    in_range_df = rows.filter(
        (column(time_col) >= timestamp_ntz_literal(start))
        & (column(time_col) < timestamp_ntz_literal(end))
    )
    windowed_df = _assign_windows(in_range_df, time_col, start, duration)
    if end <= start or (end - start) % duration:
        raise ValueError("the range must cover one or more whole windows")
    # Dynamic overwrite replaces only the partitions it writes to, so a window that is now empty needs a placeholder.
    window_start = F.timestamp_add(
        "SECOND", F.col("id") * (duration // SECOND), timestamp_ntz_literal(start)
    )
    windows_df = rows.sparkSession.range((end - start) // duration)
    placeholders_df = windows_df.select(
        F.lit(True).alias(PLACEHOLDER),
        _format_partition_value(window_start).alias(WINDOW_COLUMN),
    )
    _overwrite_window_partitions(
        windowed_df.unionByName(placeholders_df, allowMissingColumns=True), path
    )


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with a ``window_start`` column. Filtering on that column prunes partitions."""
    window_start = F.translate(WINDOW_COLUMN, "T.", " :").cast("timestamp_ntz")
    df = spark.read.parquet(path).filter(~F.col(PLACEHOLDER))
    return df.withColumn("window_start", window_start).drop(WINDOW_COLUMN, PLACEHOLDER)
