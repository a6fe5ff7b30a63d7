"""Jobs exposed by the CLI. Each takes a SparkSession and plain values, so a scheduler can also call it directly.

Positional parameters become CLI arguments, and keyword-only parameters become CLI options.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.database import Database
from millrace.operators import profiling
from millrace.plans import bank, database_loads, incremental, lending, logs, sales, shop
from millrace.plans.incremental import LoadRun, Warehouse
from millrace.plans.revenue_summary import RevenueSummary
from millrace.plans.sales_feed import COLUMN_NAMES
from millrace.session import create_small_dataframe
from millrace.sinks.files import write_parquet
from millrace.sources.delimited import read_csv, with_inferred_types
from millrace.sources.landing import LandingFolder
from millrace.storage import source_file
from millrace.streaming import aggregates
from millrace.streaming.file_arrival import load_on_arrival
from millrace.streaming.ledger import TXN_SCHEMA, StreamingLedger
from millrace.streaming.lending import LOAN_EVENT_SCHEMA, StreamingLending

# JDBC credentials are read from environment variables to keep them out of shell history and process lists.
CREDENTIAL_ENV_VARS = {"user": "MILLRACE_DB_USER", "password": "MILLRACE_DB_PASSWORD"}


def _get_database(spark: SparkSession, jdbc_url: str) -> Database:
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, jdbc_url, credentials)


def sales_etl(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Clean the raw sales CSV and write cleaned order lines, order lines with metrics and monthly revenue."""
    return sales.run_sales_etl(spark, input_path, output_dir).revenue


def split_sales(
    spark: SparkSession, input_path: str, output_dir: str
) -> dict[int | None, int]:
    """Partition the raw sales CSV by order year and write each year as CSV files with headers."""
    return sales.split_by_year(spark, input_path, output_dir)


def check_sales(spark: SparkSession, input_path: str, quarantine_dir: str) -> DataFrame:
    """Quarantine raw sales records that would lose a field when parsed, and list their validation errors."""
    raw_df = sales.read_raw_sales(spark, input_path).withColumn(
        "file_name", source_file("file_name")
    )
    return sales.quarantine_bad_records(
        raw_df.toDF(*COLUMN_NAMES, "file_name"), quarantine_dir
    )


def check_landing(spark: SparkSession, landing_dir: str, *file_names: str) -> DataFrame:
    """Report whether each expected file is missing, ignored, empty or ready."""
    return LandingFolder(spark, landing_dir).manifest(
        create_small_dataframe(spark, zip(file_names), "file_name string")
    )


def load_file(
    spark: SparkSession, landing_dir: str, file_name: str, warehouse_dir: str
) -> LoadRun:
    """Upsert new order lines from one landed file into the orders table and advance the watermark."""
    return incremental.load_file(
        LandingFolder(spark, landing_dir), file_name, Warehouse(spark, warehouse_dir)
    )


def load_backlog(spark: SparkSession, landing_dir: str, warehouse_dir: str) -> LoadRun:
    """Load all landed files in a single merge, equivalent to loading them one by one in arrival order."""
    return incremental.load_backlog(
        LandingFolder(spark, landing_dir), Warehouse(spark, warehouse_dir)
    )


def rescan(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    *,
    run_time: datetime | None = None,
) -> LoadRun:
    """Load all files that had landed by the run time (UTC, defaults to now) as one batch."""
    run_time = run_time or datetime.now(UTC).replace(tzinfo=None)
    return incremental.rescan(
        LandingFolder(spark, landing_dir), run_time, Warehouse(spark, warehouse_dir)
    )


def recover_late_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Merge late-arriving rows skipped by the watermark into the orders table, and count orders by merge action."""
    return (
        incremental.recover_warehouse(Warehouse(spark, warehouse_dir))
        .groupBy("merge_action")
        .count()
    )


def load_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Show the staged, rejected, skipped, inserted and updated counts for each load, most recent first."""
    return (
        Warehouse(spark, warehouse_dir)
        .control.history()
        .orderBy("run_no", ascending=False)
    )


def refresh_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Refresh monthly revenue per region from the orders table."""
    summary = RevenueSummary(
        Warehouse(spark, warehouse_dir).orders, f"{warehouse_dir}/revenue"
    )
    summary.refresh()
    return summary.read()


def profile_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Profile each column of a CSV with a header: inferred type, value count and, if numeric, distribution."""
    df = with_inferred_types(read_csv(spark, csv_path, multiline=True))
    stats_df = profiling.describe_numeric(df).drop("value_count")
    return (
        profiling.table_info(df)
        .join(stats_df, "column_name", "left")
        .orderBy("position")
    )


def profile_archives(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count missing values and duplicate rows in zipped game sales data."""
    return database_loads.profile_game_archives(spark, archive_path)


def load_csv(
    spark: SparkSession,
    csv_path: str,
    jdbc_url: str,
    table: str,
    quarantine_dir: str,
    *,
    columns: str = database_loads.RESULTS_TABLE,
    chunk_size: int = 1000,
) -> int:
    """Append a CSV with a header to a database table. Columns default to tournament results; pass '' to infer them."""
    return database_loads.load_csv(
        _get_database(spark, jdbc_url),
        csv_path,
        table,
        quarantine_dir,
        columns,
        chunk_size,
    )


def load_archives(
    spark: SparkSession,
    archive_path: str,
    jdbc_url: str,
    table: str,
    quarantine_dir: str,
    *,
    chunk_size: int = 1000,
) -> int:
    """Clean, deduplicate and validate zipped game sales data, and load it into a database table."""
    database = _get_database(spark, jdbc_url)
    return database_loads.load_game_archives(
        database, archive_path, table, quarantine_dir, chunk_size
    )


def query_database(
    spark: SparkSession, jdbc_url: str, sql: str, *, split_by: str | None = None
) -> DataFrame:
    """Push a query down to the database, reading in parallel if a numeric or date partition column is given."""
    return _get_database(spark, jdbc_url).read_query(sql, split_by)


def export_orders(
    spark: SparkSession, orders_path: str, registry_path: str, output_dir: str
) -> None:
    """Sort the headerless order export and write it as CSV with a header and as JSON Lines."""
    shop.export_sorted_orders(spark, orders_path, registry_path, output_dir)


def summarize_customers(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    registry_path: str,
    output_path: str,
) -> DataFrame:
    """Export one order summary per customer as JSON Lines."""
    return shop.export_customer_summary(
        spark, customers_path, orders_path, registry_path, output_path
    )


def log_report(spark: SparkSession, log_dir: str) -> DataFrame:
    """Count log lines by level and report the most frequent level and error."""
    return logs.summarize_logs(spark, log_dir)


def backfill_logs(
    spark: SparkSession,
    log_dir: str,
    store_dir: str,
    start: datetime,
    end: datetime,
    *,
    window_minutes: int = 60,
    run_no: int = 1,
) -> DataFrame:
    """Backfill the log store from log files, overwriting the windows from start up to end."""
    lines_df = logs.read_log_lines(spark, log_dir)
    window_duration = timedelta(minutes=window_minutes)
    logs.backfill_entries(lines_df, store_dir, start, end, window_duration, run_no)
    return logs.summarize_stored_windows(spark, store_dir).orderBy("window_start")


def close_period(
    spark: SparkSession, accounts_path: str, requests_path: str, output_dir: str
) -> DataFrame:
    """Post valid bank transactions, credit interest and publish a statement per account. Inputs are Parquet."""
    return bank.close_period(
        spark.read.parquet(accounts_path), spark.read.parquet(requests_path), output_dir
    )


def publish_catalog(
    spark: SparkSession, books_path: str, events_path: str, output_path: str
) -> DataFrame:
    """Replay all loan events and publish each book's holder, availability and display line. Inputs are Parquet."""
    catalog_df = lending.compute_catalog_status(
        spark.read.parquet(books_path), spark.read.parquet(events_path)
    )
    return write_parquet(catalog_df, output_path)


def list_holdings(spark: SparkSession, books_path: str, events_path: str) -> DataFrame:
    """Replay all loan events and list the books each member still has on loan. Inputs are Parquet."""
    return lending.compute_member_holdings(
        spark.read.parquet(books_path), spark.read.parquet(events_path)
    )


def follow_landing(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Load each new order file as it lands."""
    landing = LandingFolder(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_on_arrival(
        landing, warehouse, f"{warehouse_dir}/checkpoint", every
    ).awaitTermination()
    return load_history(spark, warehouse_dir)


def follow_revenue(
    spark: SparkSession, landing_dir: str, state_dir: str, *, every: str | None = None
) -> DataFrame:
    """Stream raw sales files and update sales and profit totals per region and month."""
    aggregator = aggregates.build_revenue_aggregator(
        LandingFolder(spark, landing_dir), state_dir
    )
    return aggregates.round_revenue(aggregator.follow(every))


def follow_logs(
    spark: SparkSession, log_dir: str, state_dir: str, *, every: str | None = None
) -> DataFrame:
    """Stream completed log files and update entry counts per hour and level."""
    return aggregates.build_level_aggregator(
        LandingFolder(spark, log_dir), state_dir
    ).follow(every)


def follow_ledger(
    spark: SparkSession,
    accounts_path: str,
    requests_dir: str,
    state_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Stream transaction requests from Parquet files and update account balances, enforcing overdraft limits."""
    ledger = StreamingLedger(spark.read.parquet(accounts_path), state_dir)
    ledger.start(
        spark.readStream.schema(TXN_SCHEMA).parquet(requests_dir), every
    ).awaitTermination()
    return ledger.balances.read()


def follow_lending(
    spark: SparkSession,
    books_path: str,
    events_dir: str,
    state_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Stream loan events from Parquet files and update each book's holder, allowing arbitrarily late events."""
    loans = StreamingLending(spark.read.parquet(books_path), state_dir)
    loans.start(
        spark.readStream.schema(LOAN_EVENT_SCHEMA).parquet(events_dir), every
    ).awaitTermination()
    return loans.holders()


COMMANDS = (
    sales_etl,
    split_sales,
    check_sales,
    check_landing,
    load_file,
    load_backlog,
    rescan,
    recover_late_rows,
    load_history,
    refresh_revenue,
    profile_csv,
    profile_archives,
    load_csv,
    load_archives,
    query_database,
    export_orders,
    summarize_customers,
    log_report,
    backfill_logs,
    close_period,
    publish_catalog,
    list_holdings,
    follow_landing,
    follow_revenue,
    follow_logs,
    follow_ledger,
    follow_lending,
)
