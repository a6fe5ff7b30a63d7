"""Batch sales ETL: read raw CSV and write cleaned order lines, derived metrics and monthly revenue."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import exact_sum, percentage
from millrace.functions.parsing import slash_date
from millrace.operators.columns import map_and_cast
from millrace.operators.validation import faulty_records
from millrace.plans.sales_feed import FIELDS, HEADERS, COLUMN_NAMES, parse_exact_amounts
from millrace.sinks.files import publishing, write_csv, write_parquet
from millrace.sources.delimited import read_csv

log = logging.getLogger(__name__)

REVENUE_KEYS = ["region", "order_year", "order_month"]
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class SalesRun:
    """Row counts and published revenue from one run of the batch job."""

    raw_rows: int
    cleaned_rows: int
    dropped_rows: int
    derived_rows: int
    revenue: DataFrame


def read_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales CSV as string columns named after the feed's headers. Fields are mapped by position."""
    return read_csv(spark, path, HEADERS)


def convert_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast string records to the feed's schema, also keeping sales and profit as exact decimal strings."""
    return map_and_cast(raw, FIELDS, keep=[*parse_exact_amounts(raw), *keep])


def read_typed_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales CSV (with header) using its fixed schema. Unparseable fields become null; no record is dropped."""
    return convert_records(read_raw_sales(spark, path))


def clean_sales(typed: DataFrame) -> DataFrame:
    """Drop rows with a null ``row_id``, fill null base margins with 0 and move the two date columns to the end."""
    date_cols = ["order_date", "ship_date"]
    cleaned = typed.filter(F.col("row_id").isNotNull()).fillna(
        {"product_base_margin": 0.0}
    )
    return cleaned.select(
        *[name for name in typed.columns if name not in date_cols], *date_cols
    )


def with_order_month(lines: DataFrame) -> DataFrame:
    """Add ``order_year`` and ``order_month``, both null when the order date is null."""
    return lines.withColumns(
        {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    )


def add_metrics(cleaned: DataFrame) -> DataFrame:
    """Add each line's profit margin, order year, order month and profitability flag."""
    lines = cleaned.withColumn(
        "profit_margin_pct", percentage("exact_profit", "exact_sales")
    )
    return with_order_month(lines).withColumn("is_profitable", F.col("profit") > 0)


def enrich_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast, clean and add metrics to a batch or streaming DataFrame of raw string records."""
    return add_metrics(clean_sales(convert_records(raw, keep)))


def aggregate_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum sales and profit per region and month, with the distinct order count and a checksum of order ids."""
    return lines.groupBy(*REVENUE_KEYS).agg(
        exact_sum("exact_sales").alias("total_sales"),
        exact_sum("exact_profit").alias("total_profit"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("order_id").cast("decimal(28,0)")).alias("order_id_sum"),
    )


def compute_stage_counts(typed: DataFrame) -> DataFrame:
    """Return one row with the counts a run would report, using only ``row_id``. Adding metrics drops no rows."""
    raw_count = F.count("*")
    cleaned_count = F.count("row_id")
    counts = {
        "raw_rows": raw_count,
        "cleaned_rows": cleaned_count,
        "dropped_rows": raw_count - cleaned_count,
        "derived_rows": cleaned_count,
    }
    return typed.agg(*[count.alias(name) for name, count in counts.items()])


def run_sales_etl(spark: SparkSession, input_path: str, output_dir: str) -> SalesRun:
    """Overwrite ``cleaned_sales``, ``derived_sales`` and ``revenue_by_region_month``, each as Parquet and as CSV.

    The input is parsed once: each later stage reads the previous Parquet output, and row counts come from observations.
    """
    observations = {stage: Observation() for stage in ("raw", "cleaned", "derived")}

    def observe_row_count(df: DataFrame, stage: str) -> DataFrame:
        return df.observe(observations[stage], F.count("*").alias("rows"))

    try:
        with publishing(spark, output_dir) as publish:
            typed = observe_row_count(read_typed_sales(spark, input_path), "raw")
            cleaned = publish(
                observe_row_count(clean_sales(typed), "cleaned"), "cleaned_sales"
            )
            derived = publish(
                observe_row_count(add_metrics(cleaned), "derived"), "derived_sales"
            )
            revenue = publish(
                aggregate_monthly_revenue(derived), "revenue_by_region_month"
            )
    except Exception:
        log.exception("the sales job failed on %s", input_path)
        raise
    raw_count, cleaned_count, derived_count = (
        observation.get["rows"] for observation in observations.values()
    )
    log.info(
        "sales rows: %d raw, %d cleaned, %d dropped, %d derived",
        raw_count,
        cleaned_count,
        raw_count - cleaned_count,
        derived_count,
    )
    return SalesRun(
        raw_count, cleaned_count, raw_count - cleaned_count, derived_count, revenue
    )


def write_year_partitions(raw: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with unmodified records as CSV with headers, partitioned by order year or ``undated``.

    Each task writes its own files for every partition, so there is no shuffle and a large year causes no skew.
    """
    year = F.coalesce(
        F.year(slash_date("Order Date")).cast("string"), F.lit(UNDATED_PARTITION)
    )
    write_csv(
        raw.withColumn("order_year", year), output_dir, partition_by=["order_year"]
    )


def read_year_partitions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all year partitions as strings. ``order_year`` identifies the partition and is null for undated records."""
    records = read_csv(spark, output_dir, [*HEADERS, "order_year"]).toDF(
        *COLUMN_NAMES, "order_year"
    )
    return records.select(F.col("order_year").try_cast("int"), *COLUMN_NAMES)


def split_by_year(
    spark: SparkSession, input_path: str, output_dir: str
) -> dict[int | None, int]:
    """Partition the raw CSV by year so each year can be delivered separately. Returns the row count per partition."""
    write_year_partitions(read_raw_sales(spark, input_path), output_dir)
    counts = dict(
        read_year_partitions(spark, output_dir).groupBy("order_year").count().collect()
    )
    log.info("rows per order year: %s", counts)
    return counts


def quarantine_bad_records(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine raw records with an unparseable field or a missing id or order date. Returns one row per problem."""
    quarantined = write_parquet(
        faulty_records(feed, FIELDS, required={"row_id", "order_date"}), quarantine_path
    )
    return quarantined.select(
        *[name for name in feed.columns if name not in COLUMN_NAMES],
        F.inline("problems"),
    )
