"""Monthly revenue per region, maintained incrementally to avoid rescanning the full orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.money import (
    merge_partial_sums,
    negate_partial_sum,
    partial_sum,
    finalize_partial_sum,
)
from millrace.plans.sales import REVENUE_KEYS, with_order_month
from millrace.session import create_small_dataframe
from millrace.sinks.keyed_table import KeyedTable

AMOUNT_COLUMNS = ("sales", "profit")
SUMMARY_SCHEMA = """
    region string, order_year int, order_month int, line_count bigint, total_sales double, total_profit double
"""


class RevenueSummary:
    """A materialized summary of an orders table that tracks the last processed version of that table."""

    def __init__(self, orders: KeyedTable, path: str):
        self.orders = orders
        self.table = KeyedTable(orders.spark, path, REVENUE_KEYS)

    def refresh(self) -> None:
        """Apply changes to the orders table since the last refresh. This is a no-op if nothing changed.

        Old row versions are subtracted and new ones added, so a line that changes month is removed from its old month.
        """
        summary_version = self.table.version()
        orders_version = self.orders.version()
        if (summary_version.progress or 0) == orders_version.number:
            return
        added, removed = map(
            _compute_partial_sums,
            self.orders.changes(
                self.orders.version(summary_version.progress or 0), orders_version
            ),
        )
        negated = {
            "line_count": -F.col("line_count"),
            **{amount: negate_partial_sum(amount) for amount in AMOUNT_COLUMNS},
        }
        partial_sums = added.unionByName(removed.withColumns(negated))
        if summary_version.number:
            partial_sums = partial_sums.unionByName(self.table.read(summary_version))
        agg_exprs = [
            F.sum("line_count").alias("line_count"),
            *[merge_partial_sums(amount).alias(amount) for amount in AMOUNT_COLUMNS],
        ]
        totals = (
            partial_sums.groupBy(*REVENUE_KEYS)
            .agg(*agg_exprs)
            .filter(F.col("line_count") > 0)
        )
        self.table.replace(totals, progress=orders_version.number)

    def read(self) -> DataFrame:
        """Return the line count, total sales and total profit per region and month, as of the last refresh."""
        if self.table.version().number == 0:
            return create_small_dataframe(self.table.spark, [], SUMMARY_SCHEMA)
        totals = [
            finalize_partial_sum(amount).alias(f"total_{amount}")
            for amount in AMOUNT_COLUMNS
        ]
        return self.table.read().select(*REVENUE_KEYS, "line_count", *totals)


def _compute_partial_sums(lines: DataFrame) -> DataFrame:
    agg_exprs = [
        partial_sum(f"exact_{amount}").alias(amount) for amount in AMOUNT_COLUMNS
    ]
    return (
        with_order_month(lines)
        .groupBy(*REVENUE_KEYS)
        .agg(F.count("*").alias("line_count"), *agg_exprs)
    )
