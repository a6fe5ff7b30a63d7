"""Queries that export a table and read it back to show that the round trip is lossless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.columns import cast_columns
from millrace.plans import sales, shop
from millrace.plans.sales_feed import HEADERS, COLUMN_NAMES
from millrace.queries import sql
from millrace.session import create_scratch_dir
from millrace.sinks import files
from millrace.sources.delimited import read_csv
from millrace.sources.tables import read_table
from millrace.sources.text import read_lines


def _make_export_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'export')}/rows"


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip bank transactions through Parquet, preserving decimals and timestamps."""
    return files.write_parquet(
        read_table(spark, data_dir, "bank_txns"), _make_export_path(spark)
    )


SINK_PARQUET_SQL = "SELECT * FROM bank_txns"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip customers through CSV with a header. Keeps padding, quotes and newlines; empty strings become null."""
    path = _make_export_path(spark)
    files.write_csv(read_table(spark, data_dir, "shop_customers"), path)
    return cast_columns(read_csv(spark, path, multiline=True), shop.CUSTOMER_TYPES)


SINK_CSV_SQL = """
SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id, customer_zipcode)), ''), customer_zipcode FROM shop_customers
"""


def sink_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip customers through JSON Lines, which distinguishes nulls from empty strings."""
    customers = read_table(spark, data_dir, "shop_customers")
    path = _make_export_path(spark)
    files.write_json_lines(customers, path)
    return spark.read.schema(customers.schema).json(path)


SINK_JSON_LINES_SQL = "SELECT * FROM shop_customers"


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip log lines through plain text files, preserving blank lines."""
    path = _make_export_path(spark)
    files.write_lines(
        read_table(spark, data_dir, "server_log").select("log_line"), path
    )
    return read_lines(spark, path).select("line")


SINK_TEXT_SQL = "SELECT log_line AS line FROM server_log"


def sink_split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales feed as CSV partitioned by year and count the records in each partition."""
    path = _make_export_path(spark)
    sales.write_year_partitions(
        read_table(spark, data_dir, "order_feed").select(*COLUMN_NAMES).toDF(*HEADERS),
        path,
    )
    return (
        sales.read_year_partitions(spark, path)
        .groupBy("order_year")
        .count()
        .withColumnRenamed("count", "row_count")
    )


SINK_SPLIT_BY_YEAR_SQL = f"""
SELECT year({sql.parse_slash_date("order_date")})::INT AS order_year, count(*) AS row_count FROM order_feed GROUP BY ALL
"""
