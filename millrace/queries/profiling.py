"""Data profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import plain_decimal
from millrace.operators import grouping, profiling
from millrace.operators.quantiles import QUARTILES, estimated_quantiles
from millrace.plans import sales
from millrace.plans.database_loads import GAME_COLUMNS, GAME_NUMERIC_COLUMNS
from millrace.queries import sql
from millrace.sources.tables import read_table

TOURNAMENT_TYPES = {
    "cup_year": "int",
    **dict.fromkeys(
        ["host_country", "winner", "runners_up", "third", "fourth"], "string"
    ),
    "goals_scored": "double",
    "qualified_teams": "int",
    "matches_played": "int",
}


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, name, data type and non-null count of each tournament column."""
    return profiling.table_info(read_table(spark, data_dir, "tournaments"))


TABLE_INFO_SQL = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
               count({sql.nan_to_null(name) if data_type == "double" else name}) AS non_null_count FROM tournaments"""
    for position, (name, data_type) in enumerate(TOURNAMENT_TYPES.items(), start=1)
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each game column."""
    return profiling.null_counts(
        read_table(spark, data_dir, "game_catalog").select(*GAME_COLUMNS)
    )


NULL_COUNTS_SQL = f"WITH {sql.GAMES_CTE} " + " UNION ALL ".join(
    f"SELECT {position} AS position, '{name}' AS column_name, count(*) - count({name}) AS null_count FROM games"
    for position, name in enumerate(GAME_COLUMNS, start=1)
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and duplicate web order rows."""
    return profiling.duplicate_count(read_table(spark, data_dir, "shop_orders"))


DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM shop_orders) AS row_count, count(*) AS distinct_rows,
       (SELECT count(*) FROM shop_orders) - count(*) AS duplicate_rows
FROM (SELECT DISTINCT * FROM shop_orders)
"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs, distinguishing exact duplicates from conflicting versions."""
    return profiling.find_duplicate_keys(
        read_table(spark, data_dir, "shop_orders"), ["order_id"]
    )


DUPLICATE_KEY_AUDIT_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT (order_date, customer_id, order_status)) AS versions,
       row_count - versions AS duplicate_rows, versions > 1 AS has_conflict
FROM shop_orders GROUP BY order_id HAVING count(*) > 1
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric game column."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "game_catalog"), GAME_NUMERIC_COLUMNS
    )


DESCRIBE_NUMERIC_SQL = f"WITH {sql.GAMES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean, stddev_samp({name}) AS std,
               min({name}) AS min_value, quantile_cont({name}, 0.25) AS p25, quantile_cont({name}, 0.5) AS p50,
               quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value FROM games"""
    for name in GAME_NUMERIC_COLUMNS
)


def min_max_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, max, min and sum of quantities across all order lines."""
    quantities = read_table(spark, data_dir, "order_messages").select(
        F.explode("quantities").alias("quantity")
    )
    return profiling.summarize_integers(quantities, "quantity")


MIN_MAX_SUM_SQL = """
SELECT count(q) AS value_count, max(q) AS largest, min(q) AS smallest, coalesce(sum(q), 0)::BIGINT AS total
FROM (SELECT unnest(quantities) AS q FROM order_messages)
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer names by their number of sales lines."""
    return grouping.value_counts(
        read_table(spark, data_dir, "order_feed"), "customer_name"
    )


VALUE_COUNTS_SQL = """
SELECT customer_name, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, customer_name) AS position
FROM order_feed WHERE customer_name IS NOT NULL GROUP BY customer_name
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order statuses, including null."""
    return read_table(spark, data_dir, "shop_orders").select("order_status").distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT order_status FROM shop_orders"


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and the exact min and max of line sales per region. Only sketches are shuffled."""
    lines = read_table(spark, data_dir, "order_feed").select(
        "region", plain_decimal("sales").alias("sales")
    )
    summary = lines.groupBy("region").agg(
        F.count("sales").alias("value_count"),
        F.min("sales").alias("min_sales"),
        *estimated_quantiles("sales", QUARTILES),
        F.max("sales").alias("max_sales"),
    )
    return summary.filter(F.col("value_count") > 0)


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per region and year. Only sketches are shuffled."""
    return (
        sales.enrich_sales(read_table(spark, data_dir, "order_feed"))
        .groupBy("region", "order_year")
        .agg(
            F.count("*").alias("line_count"),
            profiling.estimated_distinct("order_id").alias("approx_orders"),
            profiling.estimated_distinct("customer_name").alias("approx_customers"),
        )
    )
