"""Streaming aggregations over sales records and log lines.

No watermark is set because late rows must never be dropped. The state holds one row per output group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.money import (
    merge_partial_sums,
    partial_sum,
    finalize_partial_sum,
)
from millrace.plans.logs import parse_lines
from millrace.plans.sales import REVENUE_KEYS, enrich_sales
from millrace.plans.sales_feed import HEADERS
from millrace.sources.landing import Delivery, LandingFolder
from millrace.streaming.file_totals import IncrementalFileAggregator

AMOUNT_COLUMNS = ["total_sales", "total_profit"]
HOURLY_KEYS = ["hour_start", "level"]


def aggregate_revenue(raw_records: DataFrame) -> DataFrame:
    """Aggregate raw sales records into line count, profitable line count, sales and profit per region and month."""
    return round_revenue(_compute_partial_revenue(raw_records))


def _compute_partial_revenue(raw_records: DataFrame) -> DataFrame:
    return (
        enrich_sales(raw_records)
        .groupBy(*REVENUE_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_profitable").alias("profitable_lines"),
            partial_sum("exact_sales").alias("total_sales"),
            partial_sum("exact_profit").alias("total_profit"),
        )
    )


def round_revenue(partial_sums: DataFrame) -> DataFrame:
    """Finalize the exact partial sums of sales and profit, rounding only once."""
    return partial_sums.withColumns(
        {name: finalize_partial_sum(name) for name in AMOUNT_COLUMNS}
    )


def build_revenue_aggregator(
    landing: LandingFolder, base_path: str
) -> IncrementalFileAggregator:
    """Build an incremental :func:`aggregate_revenue` over incoming CSVs. Finalize with :func:`round_revenue`."""

    def aggregate_files(files: Sequence[Delivery]) -> DataFrame:
        return _compute_partial_revenue(
            landing.read(files, HEADERS).drop("file_name", "place")
        )

    count_exprs = [
        F.sum(name).alias(name) for name in ("line_count", "profitable_lines")
    ]
    amount_exprs = [merge_partial_sums(name).alias(name) for name in AMOUNT_COLUMNS]
    return IncrementalFileAggregator(
        landing.deliveries,
        aggregate_files,
        REVENUE_KEYS,
        [*count_exprs, *amount_exprs],
        base_path,
    )


def count_hourly_levels(lines: DataFrame, text: str = "log_line") -> DataFrame:
    """Count log entries per hourly event-time window and level, with each group's first and last timestamps."""
    grouped = parse_lines(lines, text).groupBy(
        F.window("log_ts", "1 hour")["start"].alias("hour_start"), "level"
    )
    ts_bounds = [F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts")]
    return grouped.agg(F.count("*").alias("entries"), *ts_bounds)


def build_level_aggregator(
    landing: LandingFolder, base_path: str
) -> IncrementalFileAggregator:
    """Build an incremental :func:`count_hourly_levels` over incoming log files."""

    def aggregate_files(files: Sequence[Delivery]) -> DataFrame:
        return count_hourly_levels(landing.read_lines(files), text="value")

    ts_bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    return IncrementalFileAggregator(
        landing.files,
        aggregate_files,
        HOURLY_KEYS,
        [F.sum("entries").alias("entries"), *ts_bounds],
        base_path,
    )
