"""Queries that project, filter, sort, join, group, pivot and combine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import exceeds
from millrace.functions.parsing import slash_date, whole_number
from millrace.operators import columns, grouping, ordered, relational
from millrace.plans import shop
from millrace.plans.database_loads import GAME_RENAMES
from millrace.plans.sales_feed import ORDER_FIELDS
from millrace.queries import sql
from millrace.sources.tables import read_table

BEST_SELLER_MILLIONS = 10
LISTED_STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CLOSED", "ON_HOLD", "CANCELED"]
CUSTOMER_DETAILS = [
    "customer_fname",
    "customer_lname",
    "customer_email",
    "customer_city",
    "customer_state",
]
ORDERS_PER_PAGE = 100


def _read_shop_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shop_customers"), read_table(
        spark, data_dir, "shop_orders"
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers without the credential and street columns, which are pruned from the scan."""
    return read_table(spark, data_dir, "shop_customers").drop(
        "customer_email", "customer_password", "customer_street"
    )


SELECT_COLUMNS_SQL = "SELECT * EXCLUDE (customer_email, customer_password, customer_street) FROM shop_customers"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the game catalog columns to match the games database schema."""
    return read_table(spark, data_dir, "game_catalog").withColumnsRenamed(GAME_RENAMES)


RENAME_COLUMNS_SQL = """
SELECT * RENAME (title AS game_title, na_sales AS namr_sales, jp_sales AS japan_sales) FROM game_catalog
"""


def map_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 18 sales feed fields used by the orders table and cast them to their target types."""
    return columns.map_and_cast(
        read_table(spark, data_dir, "order_feed"), ORDER_FIELDS, keep=["record_no"]
    )


MAP_AND_CAST_SQL = f"""
WITH {sql.TYPED_FEED_CTE} SELECT {", ".join(field.name for field in ORDER_FIELDS)}, record_no FROM typed
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that sold more than ten million copies."""
    games = read_table(spark, data_dir, "game_catalog").filter(
        exceeds("total_sales", BEST_SELLER_MILLIONS)
    )
    return games.select("line_no", "title", "console", "publisher", "total_sales")


FILTER_COMPARE_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT line_no, title, console, publisher, total_sales FROM games WHERE total_sales > {BEST_SELLER_MILLIONS}
"""


def filter_expression(
    spark: SparkSession,
    data_dir: str,
    condition: str = "order_status = 'CLOSED' OR order_status = 'ON_HOLD'",
) -> DataFrame:
    """Filter web orders by a Spark SQL predicate. The default selects orders that are closed or on hold."""
    return read_table(spark, data_dir, "shop_orders").filter(condition)


FILTER_EXPRESSION_SQL = (
    "SELECT * FROM shop_orders WHERE order_status IN ('CLOSED', 'ON_HOLD')"
)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web orders with a non-null customer ID."""
    return read_table(spark, data_dir, "shop_orders").filter(
        F.col("customer_id").isNotNull()
    )


FILTER_NOT_NULL_SQL = "SELECT * FROM shop_orders WHERE customer_id IS NOT NULL"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five best-selling games in file order."""
    return ordered.first_rows(
        filter_compare(spark, data_dir).drop("publisher"), 5, order_by=["line_no"]
    )


HEAD_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no)::INT AS position, * EXCLUDE (publisher)
FROM ({FILTER_COMPARE_SQL}) QUALIFY position <= 5
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort web orders by customer ID ascending (nulls last), then by order ID descending."""
    return ordered.sort_rows(
        read_table(spark, data_dir, "shop_orders"),
        ["customer_id", "order_id"],
        [True, False],
    )


SORT_ROWS_SQL = (
    "SELECT * FROM shop_orders ORDER BY customer_id NULLS LAST, order_id DESC"
)


def sort_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book a row number, ordered by title length."""
    books = read_table(spark, data_dir, "books").select(
        "book_id", "title", F.length("title").alias("title_length")
    )
    numbered = ordered.number_rows(
        books, "position", order_by=[*ordered.nulls_last("title_length"), "book_id"]
    )
    return numbered.select("position", *books.columns)


SORT_BY_EXPRESSION_SQL = """
SELECT row_number() OVER (ORDER BY length(title) NULLS LAST, book_id) AS position, book_id, title,
       length(title)::INT AS title_length
FROM books
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join web orders with their customer details."""
    customers, orders = _read_shop_tables(spark, data_dir)
    return relational.inner_join(
        customers.select("customer_id", *CUSTOMER_DETAILS), orders, on=["customer_id"]
    )


JOIN_INNER_SQL = f"""
SELECT customer_id, {", ".join(CUSTOMER_DETAILS)}, order_id, order_date, order_status
FROM shop_customers JOIN shop_orders USING (customer_id)
"""


def join_semi_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that appear as the sender or receiver of any bank transaction."""
    account_id_col = F.explode(F.array("account_id", "to_account_id")).alias(
        "account_id"
    )
    txn_account_ids = read_table(spark, data_dir, "bank_txns").select(account_id_col)
    accounts = relational.semi_join(
        read_table(spark, data_dir, "bank_accounts"), txn_account_ids
    )
    return accounts.select(
        "account_id", "account_type", "holder_name", "opening_balance"
    )


JOIN_SEMI_LOOKUP_SQL = """
SELECT account_id, account_type, holder_name, opening_balance FROM bank_accounts
WHERE account_id IN (SELECT account_id FROM bank_txns UNION SELECT to_account_id FROM bank_txns)
"""


def join_anti_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders."""
    customers, orders = _read_shop_tables(spark, data_dir)
    unmatched_customers = relational.anti_join(customers, orders.select("customer_id"))
    return unmatched_customers.select(
        "customer_id", "customer_fname", "customer_lname", "customer_email"
    )


JOIN_ANTI_REMOVE_SQL = """
SELECT customer_id, customer_fname, customer_lname, customer_email
FROM shop_customers ANTI JOIN shop_orders USING (customer_id)
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, both in total and with a non-null customer ID."""
    orders = read_table(spark, data_dir, "shop_orders")
    return grouping.count_by(
        orders, ["order_status"], order_count="order_id", with_customer="customer_id"
    )


GROUP_COUNT_SQL = """
SELECT order_status, count(order_id) AS order_count, count(customer_id) AS with_customer
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY ALL
"""


def _read_orders_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.with_order_month(read_table(spark, data_dir, "shop_orders"))


def count_by_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by calendar month and status."""
    return grouping.count_by(
        _read_orders_with_month(spark, data_dir),
        ["order_month", "order_status"],
        order_count=F.lit(1),
    )


COUNT_BY_MONTH_STATUS_SQL = f"""
WITH {sql.DATED_ORDERS_CTE}
SELECT order_month, order_status, count(*) AS order_count
FROM dated WHERE order_month IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL
"""


def pivot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly order counts on ``LISTED_STATUSES``, grouping the remaining statuses as ``other_status``."""
    status_to_column = {status: status.lower() for status in LISTED_STATUSES}
    orders = _read_orders_with_month(spark, data_dir)
    return grouping.pivot_counts(
        orders, "order_month", "order_status", status_to_column, other="other_status"
    )


PIVOT_COUNT_SQL = f"""
WITH {sql.DATED_ORDERS_CTE}
SELECT order_month,
       {", ".join(f"nullif(count(*) FILTER (order_status = '{s}'), 0) AS {s.lower()}" for s in LISTED_STATUSES)},
       nullif(count(*) FILTER (order_status NOT IN {tuple(LISTED_STATUSES)}), 0) AS other_status
FROM dated WHERE order_month IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL
"""


def pivot_found_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly order counts on status, inferring the pivot values from the data."""
    return grouping.pivot_counts_found(
        _read_orders_with_month(spark, data_dir), "order_month", "order_status"
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a derived per-order value by customer first name."""
    return shop.sum_order_value_by_first_name(*_read_shop_tables(spark, data_dir))


GROUP_SUM_SQL = """
SELECT customer_fname, TRY_CAST(sum(customer_id::HUGEINT * order_id) AS DECIMAL(38,0)) AS total_value,
       count(*) AS order_rows
FROM shop_customers JOIN shop_orders USING (customer_id) WHERE customer_fname IS NOT NULL GROUP BY ALL
"""


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each customer's order IDs into an array."""
    grouped = grouping.collect_by(
        read_table(spark, data_dir, "shop_orders"),
        ["customer_id"],
        "order_id",
        "order_ids",
    )
    return grouped.withColumn("order_rows", F.size("order_ids").cast("bigint"))


GROUP_COLLECT_SQL = """
SELECT customer_id, list(order_id ORDER BY order_id) AS order_ids, count(*) AS order_rows
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def group_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each customer's order IDs into numbered pages, so that no array is too large for one row."""
    orders = read_table(spark, data_dir, "shop_orders")
    return grouping.collect_pages(
        orders, ["customer_id"], "order_id", "order_ids", ORDERS_PER_PAGE
    )


GROUP_COLLECT_PAGES_SQL = f"""
SELECT customer_id, (n - 1) // {ORDERS_PER_PAGE} + 1 AS page, list(order_id ORDER BY order_id) AS order_ids
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_id) AS n FROM shop_orders)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union web orders and store sales lines by column name."""
    web_orders = read_table(spark, data_dir, "shop_orders").select(
        F.lit("web").alias("channel"), "*"
    )
    store_sales = read_table(spark, data_dir, "order_feed").select(
        F.lit("store").alias("channel"),
        "customer_name",
        "order_date",
        "order_priority",
        whole_number("order_id").alias("order_id"),
    )
    return relational.union_by_name(web_orders, store_sales)


APPEND_ROWS_SQL = f"""
SELECT 'web' AS channel, * FROM shop_orders
UNION ALL BY NAME
SELECT 'store' AS channel, customer_name, order_date, order_priority, {sql.parse_integer("order_id")} AS order_id
FROM order_feed
"""


def _read_buyers_by_year(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    feed = read_table(spark, data_dir, "order_feed")
    has_valid_date = slash_date("order_date").isNotNull()
    year_filters = [
        F.col("order_date").endswith(f"/{year}") & has_valid_date
        for year in (2023, 2024)
    ]
    return [
        feed.filter(year_filter).select("customer_name") for year_filter in year_filters
    ]


def _buyer_sets_sql(set_operator: str) -> str:
    query_prefix = f"SELECT customer_name FROM order_feed WHERE year({sql.parse_slash_date('order_date')})"
    return f"{query_prefix} = 2023 {set_operator} {query_prefix} = 2024"


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered in 2023 but not in 2024."""
    return relational.set_difference(*_read_buyers_by_year(spark, data_dir))


SET_DIFFERENCE_SQL = _buyer_sets_sql("EXCEPT")


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered in 2023 or 2024."""
    return relational.set_union(*_read_buyers_by_year(spark, data_dir))


SET_UNION_SQL = _buyer_sets_sql("UNION")


def set_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered in both 2023 and 2024."""
    return relational.set_intersection(*_read_buyers_by_year(spark, data_dir))


SET_INTERSECTION_SQL = _buyer_sets_sql("INTERSECT")
