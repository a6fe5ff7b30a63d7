"""Web shop exports and reports. Customers and orders are headerless CSV with column names from a schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import iso_date, format_year_month
from millrace.functions.text import standardize
from millrace.operators.columns import cast_columns
from millrace.operators.grouping import sum_by
from millrace.operators.ordered import sort_rows
from millrace.operators.relational import union_by_name, skew_join
from millrace.session import cached
from millrace.sinks.files import write_csv, write_json_lines
from millrace.sources.delimited import (
    file_position_columns,
    read_csv,
    read_records,
    with_position,
)
from millrace.sources.registry import read_dataset

CUSTOMER_TYPES = {"customer_id": "bigint", "customer_zipcode": "int"}
ORDER_TYPES = {"order_id": "bigint", "customer_id": "bigint"}

# Sort order of the export: column name -> ascending flag.
EXPORT_ORDER = {
    "customer_id": False,
    "order_date": False,
    "order_id": True,
    "order_status": True,
}
CLOSED_OR_ON_HOLD_STATUSES = ["CLOSED", "ON_HOLD"]


def read_customers(spark: SparkSession, path: str, registry_path: str) -> DataFrame:
    """Read the customer export. Street addresses may contain line breaks."""
    return read_dataset(spark, path, registry_path, "customers", CUSTOMER_TYPES)


def read_customer_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read customer files with headers as strings: all ``fields``, the id by position, email and street by header."""
    return read_records(spark, path, separator).select(
        F.col("fields")[0].alias("record_id"),
        "fields",
        F.col("record")["customer_email"].alias("email"),
        F.col("record")["customer_street"].alias("street"),
    )


def read_orders(spark: SparkSession, path: str, registry_path: str) -> DataFrame:
    """Read the order export. Dates remain strings because some cannot be parsed."""
    return read_dataset(spark, path, registry_path, "orders", ORDER_TYPES)


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_day`` and ``order_month``, both null when the order date cannot be parsed."""
    order_day = iso_date("order_date", allow_time=True)
    return orders.withColumn("order_day", order_day).withColumn(
        "order_month", format_year_month("order_day")
    )


def export_sorted_orders(
    spark: SparkSession, orders_path: str, registry_path: str, output_dir: str
) -> None:
    """Overwrite ``orders_csv`` and ``orders_json`` with all orders, globally sorted across files in file name order."""
    orders = read_orders(spark, orders_path, registry_path)
    with cached(
        sort_rows(orders, list(EXPORT_ORDER), list(EXPORT_ORDER.values()))
    ) as sorted_orders:
        write_csv(sorted_orders, f"{output_dir}/orders_csv")
        write_json_lines(sorted_orders, f"{output_dir}/orders_json")


def read_sorted_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read both sorted exports, adding each row's ``export_format`` and its ``position`` in that export."""
    raw_csv = read_csv(
        spark, f"{output_dir}/orders_csv", multiline=True, also=file_position_columns()
    )
    csv_orders = cast_columns(with_position(raw_csv), ORDER_TYPES)
    raw_json = spark.read.schema(csv_orders.drop("position").schema).json(
        f"{output_dir}/orders_json"
    )
    json_orders = with_position(raw_json.select("*", *file_position_columns()))
    exports = {"csv": csv_orders, "json": json_orders}
    return union_by_name(
        *[
            df.select(F.lit(name).alias("export_format"), "*")
            for name, df in exports.items()
        ]
    )


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one summary row per customer with orders. Orders are aggregated before the join to avoid key skew."""
    closed_or_held_id = F.when(
        F.col("order_status").isin(CLOSED_OR_ON_HOLD_STATUSES), F.col("order_id")
    )
    order_stats = (
        with_order_month(orders)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct(closed_or_held_id).alias("closed_or_held"),
            F.min("order_day").alias("first_order_date"),
            F.max("order_day").alias("last_order_date"),
            F.count_distinct(F.trunc("order_day", "month")).alias("active_months"),
        )
    )
    return customers.select("customer_id", "customer_fname", "customer_state").join(
        order_stats, "customer_id"
    )


def export_customer_summary(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    registry_path: str,
    output_path: str,
) -> DataFrame:
    """Overwrite a JSON Lines export with the result of :func:`summarize_customers` and return the written rows."""
    customers = read_customers(spark, customers_path, registry_path)
    summary = summarize_customers(
        customers, read_orders(spark, orders_path, registry_path)
    )
    write_json_lines(summary, output_path)
    return spark.read.schema(summary.schema).json(output_path)


def validate_emails(customers: DataFrame) -> DataFrame:
    """Standardize emails and, for each valid one, add the lowest customer id and the number of customers sharing it."""
    cleaned = customers.select(
        "customer_id", standardize("customer_email").alias("clean_email")
    )
    validated = cleaned.withColumn(
        "is_valid", F.col("clean_email").contains("@").eqNullSafe(True)
    )
    email_stats = validated.filter("is_valid").groupBy("clean_email")
    email_stats = email_stats.agg(
        F.min("customer_id").alias("first_customer_id"),
        F.count("*").alias("sharing_count"),
    )
    # A window partitioned by email would send millions of rows sharing a placeholder address to a single task.
    return skew_join(validated, email_stats, "clean_email", "left")


def sum_order_value_by_first_name(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the exact sum of ``customer_id * order_id`` and the order count per first name."""
    per_customer = sum_by(
        orders,
        ["customer_id"],
        id_sum=F.col("order_id").cast("decimal(28,0)"),
        rows=F.lit(1),
    )
    customer_values = per_customer.join(customers, "customer_id").withColumn(
        "value", F.try_multiply("customer_id", "id_sum")
    )
    overflow_flag = F.col("value").isNull().cast("int")
    totals = sum_by(
        customer_values,
        ["customer_fname"],
        total_value="value",
        order_rows="rows",
        overflows=overflow_flag,
    )
    return totals.withColumn(
        "total_value", F.when(F.col("overflows") == 0, F.col("total_value"))
    ).drop("overflows")
