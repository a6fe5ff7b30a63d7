"""Server log analysis.

A line is an *entry* if its first two tokens are a valid ``yyyy-MM-dd HH:mm:ss`` timestamp followed by a third, the
level. The remaining tokens are its message. Any other line is malformed; it is counted and never fails a job.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.common import column
from millrace.functions.parsing import TIME_PATTERN, ISO_DATE_PATTERN
from millrace.functions.text import NOT_SPACE, normalize_whitespace
from millrace.operators.ordered import first_rows, first_rows_per_group, running_max
from millrace.sinks.files import write_lines
from millrace.sinks.windows import backfill, read_windows
from millrace.sources.text import count_line_occurrences, read_lines

# Levels included in every report, even when their count is zero.
STANDARD_LEVELS = ["INFO", "WARNING", "ERROR"]
ERROR = "ERROR"

# Matches the start of an entry after whitespace normalization. The timestamp has a fixed length.
ENTRY_PREFIX_PATTERN = f"^{ISO_DATE_PATTERN} {TIME_PATTERN} "
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read every line of the files under a directory as ``file_name`` and ``log_line``."""
    return read_lines(spark, log_dir).withColumnRenamed("line", "log_line")


def parse_lines(lines: DataFrame, text_col: str = "log_line") -> DataFrame:
    """Add ``log_ts``, ``level``, ``message`` and ``is_malformed`` to a batch or streaming DataFrame of lines."""
    normalized = column("_words")
    is_entry = column("log_ts").isNotNull()
    log_ts = F.when(
        normalized.rlike(ENTRY_PREFIX_PATTERN),
        F.substring(normalized, 1, TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )
    time_and_level = F.substring_index(normalized, " ", 3)
    fields = {
        "level": F.when(is_entry, F.substring_index(time_and_level, " ", -1)),
        "message": F.when(is_entry, F.substr(normalized, F.length(time_and_level) + 2)),
        "is_malformed": ~is_entry,
    }
    return (
        lines.withColumn("_words", normalize_whitespace(text_col))
        .withColumn("log_ts", log_ts)
        .withColumns(fields)
        .drop("_words")
    )


def parse_error_entries(lines: DataFrame, text_col: str = "log_line") -> DataFrame:
    """Parse only the ERROR entries. A substring pre-filter avoids parsing most lines."""
    return parse_lines(lines.filter(F.col(text_col).contains(ERROR)), text_col).filter(
        F.col("level") == ERROR
    )


def _most_frequent_agg(text_col: str, count_col: str) -> Column:
    """Aggregate to a struct of the most frequent non-null ``text`` (smallest on ties) and its ``negated`` count."""
    return F.min(
        F.when(
            F.col(text_col).isNotNull(),
            F.struct(
                (-F.col(count_col)).alias("negated"), F.col(text_col).alias("text")
            ),
        )
    )


def summarize(parsed: DataFrame) -> DataFrame:
    """Return one row with line counts, the most frequent level and the most frequent error, using a single scan."""
    level = F.col("level")
    by_message = parsed.groupBy(
        "level", F.when(level == ERROR, F.col("message")).alias("error")
    ).count()
    top_error = _most_frequent_agg("error", "count").alias("top")
    by_level = by_message.groupBy("level").agg(F.sum("count").alias("lines"), top_error)

    def count_lines_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

    return by_level.agg(
        count_lines_where(F.lit(True)).alias("total_lines"),
        count_lines_where(level.isNull()).alias("malformed_lines"),
        *[
            count_lines_where(level == name).alias(f"{name.lower()}_count")
            for name in STANDARD_LEVELS
        ],
        _most_frequent_agg("level", "lines")["text"].alias("top_level"),
        F.min("top")["text"].alias("top_error"),
        F.coalesce(-F.min("top")["negated"], F.lit(0)).alias("top_error_count"),
    )


def summarize_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Summarize all log files under a directory."""
    return summarize(parse_lines(read_log_lines(spark, log_dir)))


def count_by_level(parsed: DataFrame) -> DataFrame:
    """Count lines by file and level, zero-filling missing standard levels, and add each file's total."""
    observed_counts = parsed.groupBy("file_name", "level").agg(
        F.count("*").alias("line_count")
    )
    totals = observed_counts.groupBy("file_name").agg(
        F.sum("line_count").alias("total_lines")
    )
    zero_counts = totals.select(
        "file_name",
        F.explode(F.lit(STANDARD_LEVELS)).alias("level"),
        F.lit(0).alias("line_count"),
    )
    counts = (
        observed_counts.unionByName(zero_counts)
        .groupBy("file_name", "level")
        .agg(F.sum("line_count").alias("line_count"))
    )
    return counts.join(totals, "file_name")


def rank_most_frequent(entries: DataFrame, value_col: str, top_n: int = 1) -> DataFrame:
    """Rank the ``top_n`` most frequent values of ``level`` or ``message``. Ties are broken lexicographically."""
    frequencies = (
        entries.groupBy(value_col)
        .agg(F.count(value_col).alias("occurrences"))
        .filter(F.col("occurrences") > 0)
    )
    return first_rows(frequencies, top_n, [F.desc("occurrences"), value_col])


def rank_errors_by_day(errors: DataFrame, top_n: int) -> DataFrame:
    """Rank each day's ``top_n`` most frequent error messages and count the files in which each appears."""
    daily = errors.groupBy(F.col("log_ts").cast("date").alias("log_date"), "message")
    daily = daily.agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("file_name").alias("file_count"),
    )
    ranked = first_rows_per_group(
        daily, top_n, ["log_date"], [F.desc("occurrences"), "message"]
    )
    return ranked.select("log_date", "position", "message", "occurrences", "file_count")


def extract_error_traces(lines: DataFrame) -> DataFrame:
    """Attach to each ERROR entry the malformed, non-blank lines that follow it in its file, such as a stack trace.

    ``lines`` has ``file_name``, ``line_no`` and ``log_line``. For non-ERROR entries, only the line number is shuffled.
    """
    is_error = F.col("level") == ERROR
    is_continuation = F.col("is_malformed")
    classified = parse_lines(lines.filter(F.col("log_line").rlike(NOT_SPACE))).select(
        "file_name",
        "line_no",
        F.when(is_error, F.struct("log_ts", "message")).alias("error"),
        F.when(is_continuation, F.col("log_line")).alias("continuation"),
    )
    line_markers = {
        "entry_line": F.when(F.col("continuation").isNull(), F.col("line_no")),
        "error_line": F.when(F.col("error").isNotNull(), F.col("line_no")),
    }
    error_lines = running_max(
        classified, line_markers, ["line_no"], ["file_name"]
    ).filter(F.col("entry_line") == F.col("error_line"))
    numbered_line = F.when(
        F.col("continuation").isNotNull(), F.struct("line_no", "continuation")
    )
    trace = F.array_join(
        F.sort_array(F.collect_list(numbered_line))["continuation"], "\n"
    )
    error_traces = error_lines.groupBy("error_line", "file_name").agg(
        F.first("error", ignorenulls=True).alias("error"),
        F.count("continuation").alias("trace_lines"),
        F.nullif(trace, F.lit("")).alias("trace"),
    )
    return error_traces.select(
        F.col("error_line").alias("line_no"),
        "file_name",
        "error.*",
        "trace_lines",
        "trace",
    )


def combine_files(lines: DataFrame, output_path: str) -> DataFrame:
    """Overwrite a text output with the first file by name, then append the others.

    Returns the number of occurrences of each stripped line in the output.
    """
    is_first_file = F.col("file_name") == lines.agg(F.min("file_name")).first()[0]
    write_lines(
        lines.filter(is_first_file).select("log_line"), output_path, "overwrite"
    )
    write_lines(lines.filter(~is_first_file).select("log_line"), output_path, "append")
    return count_line_occurrences(lines.sparkSession, output_path)


def build_run_entries(
    lines: DataFrame, run_no: int, text_col: str = "log_line"
) -> DataFrame:
    """Parse lines into rows for the windowed log store, tagged with the run number."""
    return (
        parse_lines(lines, text_col)
        .drop(text_col, "is_malformed")
        .withColumn("run_no", F.lit(run_no))
    )


def backfill_entries(
    lines: DataFrame,
    store_path: str,
    start: datetime,
    end: datetime,
    window_length: timedelta,
    run_no: int,
    text_col: str = "log_line",
) -> None:
    """Backfill the log store from ``start`` up to ``end`` in one job, overwriting only the windows in that range."""
    backfill(
        build_run_entries(lines, run_no, text_col),
        store_path,
        "log_ts",
        start,
        end,
        window_length,
    )


def summarize_stored_windows(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the entry count, ERROR count and run number for each window in the log store."""
    return (
        read_windows(spark, store_path)
        .groupBy("window_start")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("level") == ERROR).alias("error_entries"),
            F.max("run_no").alias("run_no"),
        )
    )
