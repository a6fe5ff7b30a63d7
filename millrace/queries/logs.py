"""Queries over server log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import logs
from millrace.queries.sql import PARSED_LOG_CTE
from millrace.sources.tables import read_table


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into timestamp, level and message. Malformed lines are kept and flagged."""
    parsed = logs.parse_lines(read_table(spark, data_dir, "server_log"))
    return parsed.select(
        "line_no", "file_name", "log_ts", "level", "message", "is_malformed"
    )


LOG_TABLE_SQL = f"""
WITH {PARSED_LOG_CTE} SELECT line_no, file_name, log_ts, level, message, log_ts IS NULL AS is_malformed FROM parsed
"""


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file and log level, with zeros for standard levels that never occur."""
    return logs.count_by_level(
        logs.parse_lines(read_table(spark, data_dir, "server_log"))
    )


LOG_LEVEL_COUNTS_SQL = f"""
WITH {PARSED_LOG_CTE},
weighted AS (
    SELECT file_name, level, 1 AS weight FROM parsed
    UNION ALL SELECT file_name, unnest({logs.STANDARD_LEVELS}), 0 FROM (SELECT DISTINCT file_name FROM server_log)
)
SELECT file_name, level, sum(weight)::BIGINT AS line_count,
       (sum(sum(weight)) OVER (PARTITION BY file_name))::BIGINT AS total_lines
FROM weighted GROUP BY file_name, level
"""


def log_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent log level."""
    return logs.rank_most_frequent(
        logs.parse_lines(read_table(spark, data_dir, "server_log")), "level"
    ).drop("position")


LOG_TOP_LEVEL_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT level, count(*) AS occurrences FROM parsed WHERE level IS NOT NULL
GROUP BY level ORDER BY occurrences DESC, level LIMIT 1
"""


def log_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent error messages overall."""
    return logs.rank_most_frequent(
        logs.parse_error_entries(read_table(spark, data_dir, "server_log")),
        "message",
        10,
    )


LOG_TOP_ERRORS_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, message)::INT AS position, message, count(*) AS occurrences
FROM parsed WHERE level = 'ERROR' GROUP BY message QUALIFY position <= 10
"""


def log_top_errors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent error messages per day across all files."""
    return logs.rank_errors_by_day(
        logs.parse_error_entries(read_table(spark, data_dir, "server_log")), 5
    )


LOG_TOP_ERRORS_DAILY_SQL = f"""
WITH {PARSED_LOG_CTE},
daily AS (
    SELECT log_ts::DATE AS log_date, message, count(*) AS occurrences, count(DISTINCT file_name) AS file_count
    FROM parsed WHERE level = 'ERROR' GROUP BY ALL
)
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY occurrences DESC, message)::INT AS position,
       message, occurrences, file_count
FROM daily QUALIFY position <= 5
"""


def log_error_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error entry with its stack trace or other continuation lines."""
    return logs.extract_error_traces(read_table(spark, data_dir, "server_log"))


LOG_ERROR_TRACES_SQL = f"""
WITH {PARSED_LOG_CTE},
owned AS (
    SELECT *, max(line_no) FILTER (level IS NOT NULL) OVER (PARTITION BY file_name ORDER BY line_no) AS entry_line
    FROM parsed WHERE len(words) > 0
),
traces AS (
    SELECT entry_line, count(*) AS lines, string_agg(log_line, chr(10) ORDER BY line_no) AS trace
    FROM owned WHERE level IS NULL GROUP BY entry_line
)
SELECT line_no, file_name, log_ts, message, coalesce(lines, 0) AS trace_lines, trace
FROM parsed LEFT JOIN traces ON entry_line = line_no WHERE level = 'ERROR'
"""
