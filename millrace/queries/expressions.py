"""Queries that derive columns with row-level expressions: dates, arithmetic, strings, arrays and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json_values, money, numbers, parsing, text
from millrace.plans import shop
from millrace.queries import sql
from millrace.sources.tables import read_table

LARGE_QUANTITY = 150


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each web order's date string as a timestamp, returning null for malformed or invalid dates."""
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.select(
        "order_id", "order_date", parsing.iso_timestamp("order_date").alias("order_ts")
    )


PARSE_DATES_SQL = f"SELECT order_id, order_date, {sql.parse_iso_datetime('order_date', 'TIMESTAMP')} AS order_ts FROM shop_orders"


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web order's year, month number and month label."""
    orders = shop.with_order_month(read_table(spark, data_dir, "shop_orders"))
    parts = [
        F.year("order_day").alias("order_year"),
        F.month("order_day").alias("month_no"),
        "order_month",
    ]
    return orders.select("order_id", "order_day", *parts)


DATE_PARTS_SQL = f"""
WITH {sql.DATED_ORDERS_CTE}
SELECT order_id, order_day, year(order_day)::INT AS order_year, month(order_day)::INT AS month_no, order_month
FROM dated
"""


def column_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales line's list value, billed amount, squared quantity, and quantity in dozens plus remainder."""
    parsed_columns = {
        name: parsing.decimal_text(name)
        for name in ("unit_price", "sales", "shipping_cost")
    }
    parsed_columns["order_quantity"] = parsing.whole_number("order_quantity", "int")
    lines = read_table(spark, data_dir, "order_feed").withColumns(parsed_columns)
    return lines.select(
        "record_no",
        money.times("unit_price", "order_quantity").alias("list_value"),
        money.exact_add("sales", "shipping_cost").alias("billed"),
        numbers.square("order_quantity").alias("quantity_squared"),
        numbers.floor_divide("order_quantity", 12).cast("int").alias("dozens"),
        F.pmod("order_quantity", F.lit(12)).alias("loose"),
    )


COLUMN_ARITHMETIC_SQL = f"""
WITH {sql.TYPED_FEED_CTE}
SELECT record_no, order_quantity * unit_price AS list_value, sales + shipping_cost AS billed,
       order_quantity::BIGINT * order_quantity AS quantity_squared, floor(order_quantity / 12)::INT AS dozens,
       (order_quantity - 12 * dozens::BIGINT)::INT AS loose
FROM typed
"""


def reverse_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse every word in each document and add a capitalized version of the result."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    reversed_documents = documents.select(
        "doc_id", text.reverse_words("text").alias("reversed_text")
    )
    return reversed_documents.withColumn("capitalized_text", F.initcap("reversed_text"))


def array_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square every element of each quantity array."""
    squares = F.transform("quantities", numbers.square)
    return read_table(spark, data_dir, "order_messages").select(
        "message_id", squares.alias("squares")
    )


ARRAY_MAP_SQL = "SELECT message_id, [q::BIGINT * q FOR q IN quantities] AS squares FROM order_messages"


def array_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each quantity array into separate arrays of even, odd, large and positive elements."""
    return read_table(spark, data_dir, "order_messages").select(
        "message_id",
        F.filter("quantities", numbers.is_even).alias("evens"),
        F.filter("quantities", numbers.is_odd).alias("odds"),
        F.filter("quantities", lambda quantity: quantity > LARGE_QUANTITY).alias(
            "large"
        ),
        F.filter("quantities", lambda quantity: quantity > 0).alias("positives"),
    )


ARRAY_FILTER_SQL = f"""
SELECT message_id, [q FOR q IN quantities IF q % 2 = 0] AS evens, [q FOR q IN quantities IF q % 2 <> 0] AS odds,
       [q FOR q IN quantities IF q > {LARGE_QUANTITY}] AS large, [q FOR q IN quantities IF q > 0] AS positives
FROM order_messages
"""


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "order_messages", spread=True)
    return messages.select(
        "message_id", json_values.parse_object("body").alias("message")
    )


def json_object_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order messages that are JSON objects and extract their order ID, order date and keys."""
    return _read_parsed_messages(spark, data_dir).select(
        "message_id",
        F.col("message").isNotNull().alias("is_object"),
        json_values.as_long(json_values.get_member("message", "order_id")).alias(
            "order_id"
        ),
        json_values.as_string(json_values.get_member("message", "order_date")).alias(
            "order_date"
        ),
        json_values.get_member_names("message").alias("member_names"),
    )


def json_array_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each order message's second city, line count and product names sorted by line position."""
    arrays = {
        "cities": json_values.as_array(json_values.get_member("message", "cities")),
        "lines": json_values.as_records(json_values.get_member("message", "lines")),
    }
    messages = _read_parsed_messages(spark, data_dir).withColumns(arrays)
    return messages.select(
        "message_id",
        json_values.as_string(F.get("cities", 1)).alias("second_city"),
        F.array_size("lines").alias("line_count"),
        json_values.pluck("lines", "product_name", order_by="position").alias(
            "product_names"
        ),
    )
