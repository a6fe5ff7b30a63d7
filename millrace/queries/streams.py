"""Streaming queries that process all available data in a table and return the persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.sales import REVENUE_KEYS
from millrace.plans.sales_feed import COLUMN_NAMES
from millrace.queries import sql
from millrace.queries.bank import LEDGER_CTE
from millrace.queries.lending import LOAN_OUTCOMES_CTE
from millrace.session import create_scratch_dir
from millrace.sources.delimited import build_string_schema
from millrace.sources.tables import read_table, stream_table
from millrace.streaming import aggregates
from millrace.streaming.batches import run_aggregate_upsert
from millrace.streaming.ledger import TXN_SCHEMA, StreamingLedger
from millrace.streaming.lending import LOAN_EVENT_SCHEMA, StreamingLending

# Loan requests can be processed in any arrival order, so a backlog can be split into bounded micro-batches.
FILES_PER_BATCH = 1000


def stream_revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales and profit by region and month from a stream of raw sales records."""
    records = stream_table(
        spark, data_dir, "order_feed", build_string_schema(COLUMN_NAMES)
    )
    return run_aggregate_upsert(
        aggregates.aggregate_revenue(records),
        REVENUE_KEYS,
        create_scratch_dir(spark, "revenue"),
    )


STREAM_REVENUE_BY_REGION_MONTH_SQL = f"""
WITH {sql.TYPED_FEED_CTE}
SELECT region, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, count(*) AS line_count,
       count(*) FILTER (profit > 0) AS profitable_lines,
       round(sum(exact_sales), 2)::DOUBLE AS total_sales, round(sum(exact_profit), 2)::DOUBLE AS total_profit
FROM typed WHERE row_id IS NOT NULL GROUP BY ALL
"""


def stream_log_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count log entries by hour and level from a stream of log lines."""
    lines = stream_table(spark, data_dir, "server_log", "log_line string")
    return run_aggregate_upsert(
        aggregates.count_hourly_levels(lines),
        aggregates.HOURLY_KEYS,
        create_scratch_dir(spark, "levels"),
    )


STREAM_LOG_HOURLY_LEVELS_SQL = f"""
WITH {sql.PARSED_LOG_CTE}
SELECT date_trunc('hour', log_ts) AS hour_start, level, count(*) AS entries,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM parsed WHERE log_ts IS NOT NULL GROUP BY ALL
"""


def stream_ledger_overdraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track account balances within the overdraft limit, counting accepted, refused and late transactions."""
    ledger = StreamingLedger(
        read_table(spark, data_dir, "bank_accounts"),
        create_scratch_dir(spark, "ledger"),
    )
    ledger.start(
        stream_table(spark, data_dir, "bank_txns", TXN_SCHEMA)
    ).awaitTermination()
    return ledger.balances.read()


STREAM_LEDGER_OVERDRAFT_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER arrival AS n, txn_ts < max(txn_ts) OVER arrival AS is_late
    FROM cash WINDOW arrival AS (PARTITION BY account_id ORDER BY txn_id)
),
replay AS (
    SELECT account_id, 0::BIGINT AS n, false AS accepted, opening AS balance FROM terms
    UNION ALL
    SELECT s.account_id, s.n,
           (NOT is_late AND amount > 0 AND (txn_type = 'deposit' OR amount <= balance + overdraft)) IS TRUE AS ok,
           balance + CASE WHEN ok THEN signed_amount ELSE 0 END
    FROM replay r JOIN steps s ON s.account_id = r.account_id AND s.n = r.n + 1
)
SELECT account_id, arg_max(balance, n) AS balance, count(*) FILTER (accepted) AS accepted_count,
       count(*) FILTER (NOT accepted AND NOT is_late) AS refused_count, count(*) FILTER (is_late) AS late_count,
       max(txn_ts) AS last_ts
FROM replay JOIN steps USING (account_id, n) GROUP BY ALL
"""


def stream_lending_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each book's current holder and loan counts, correcting for late-arriving requests."""
    lending = StreamingLending(
        read_table(spark, data_dir, "books"), create_scratch_dir(spark, "lending")
    )
    lending.start(
        stream_table(spark, data_dir, "loan_events", LOAN_EVENT_SCHEMA, FILES_PER_BATCH)
    ).awaitTermination()
    return lending.holders()


STREAM_LENDING_STATE_SQL = f"""
WITH RECURSIVE {LOAN_OUTCOMES_CTE},
totals AS (
    SELECT book_id, arg_max_null(holder_id, n) AS holder_id, max(event_ts) FILTER (outcome = 'borrowed') AS borrowed_at,
           count(*) FILTER (outcome = 'borrowed') AS loan_count, count(*) FILTER (outcome LIKE 'not%') AS refused_count
    FROM decided GROUP BY book_id
)
SELECT book_id, holder_id, CASE WHEN holder_id IS NOT NULL THEN borrowed_at END AS held_since, loan_count, refused_count
FROM totals
"""
