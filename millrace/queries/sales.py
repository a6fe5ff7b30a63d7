"""Queries over the store sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import sales
from millrace.plans.sales_feed import FIELDS
from millrace.queries import sql
from millrace.session import create_scratch_dir
from millrace.sources.tables import read_table


def revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and order counts by region and month."""
    return sales.aggregate_monthly_revenue(
        sales.enrich_sales(read_table(spark, data_dir, "order_feed"))
    )


REVENUE_BY_REGION_MONTH_SQL = f"""
WITH {sql.TYPED_FEED_CTE}
SELECT region, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       round(sum(exact_sales), 2)::DOUBLE AS total_sales, round(sum(exact_profit), 2)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS order_count, sum(order_id)::DECIMAL(38,0) AS order_id_sum
FROM typed WHERE row_id IS NOT NULL GROUP BY ALL
"""


def derive_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the profit margin, year, month and profitability flag for each cleaned sales line."""
    enriched_sales = sales.enrich_sales(
        read_table(spark, data_dir, "order_feed"), keep=["record_no"]
    )
    metric_columns = ["profit_margin_pct", "order_year", "order_month", "is_profitable"]
    return enriched_sales.select(
        "record_no", "row_id", "order_date", "sales", "profit", *metric_columns
    )


DERIVE_SALES_METRICS_SQL = f"""
WITH {sql.TYPED_FEED_CTE},
scaled AS (
    SELECT *, replace(exact_profit::VARCHAR, '.', '')::HUGEINT AS p,
              nullif(replace(exact_sales::VARCHAR, '.', '')::HUGEINT, 0) AS s
    FROM typed WHERE row_id IS NOT NULL
)
SELECT record_no, row_id, order_date, sales, profit,
       (sign(p) * sign(s) * ((20000 * abs(p) + abs(s)) // (2 * abs(s))))::DOUBLE / 100 AS profit_margin_pct,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, profit > 0 AS is_profitable
FROM scaled
"""


def validate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in the raw feed: a failed cast, or a missing row ID or order date."""
    feed = read_table(spark, data_dir, "order_feed")
    errors = sales.quarantine_bad_records(
        feed, f"{create_scratch_dir(spark, 'sales')}/quarantine"
    )
    return errors.select("record_no", "field_name", "file_name", "problem", "raw_value")


VALIDATE_SALES_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT record_no, '{field.name}' AS field_name, file_name,
           CASE WHEN {field.name} <> '' THEN 'unreadable' ELSE 'missing' END AS problem, {field.name} AS raw_value
    FROM order_feed
    WHERE {sql.cast_field(field.name, field.data_type)} IS NULL
      AND ({field.name} <> '' OR '{field.name}' IN ('row_id', 'order_date'))
    """ for field in FIELDS if field.data_type != "string")
