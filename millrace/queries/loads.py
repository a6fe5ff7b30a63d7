"""Queries over the incremental order load: watermarks, merges and skipped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.merge import is_after_watermark, latest_per_key, upsert
from millrace.plans import load_audit
from millrace.plans.incremental import ControlTable, merge_deliveries
from millrace.queries import sql
from millrace.session import create_scratch_dir
from millrace.sinks.keyed_table import COMPACTION_THRESHOLD_BYTES, KeyedTable
from millrace.sources.tables import read_table

MERGED_COLUMNS = [
    "row_id",
    "record_no",
    "order_id",
    "order_date",
    "customer_name",
    "order_quantity",
    "sales",
    "profit",
]

# Flags valid records as source (newest delivery) or target, then selects the latest row per ID on each side.
SOURCE_TARGET_CTE = f"""{sql.TYPED_FEED_CTE},
sides AS (
    SELECT *, coalesce(landed_at = (SELECT max(landed_at) FROM landing_files), false) AS is_newest
    FROM typed LEFT JOIN landing_files USING (file_name) WHERE row_id IS NOT NULL AND order_date IS NOT NULL
),
latest AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (PARTITION BY is_newest, row_id ORDER BY order_date DESC, record_no DESC) = 1
)"""


def _read_delivery_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landing_files"), read_table(
        spark, data_dir, "order_feed"
    )


def _get_valid_lines(feed: DataFrame) -> DataFrame:
    return load_audit.converted_lines(feed).dropna(subset=["row_id", "order_date"])


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's watermarks and its staged, rejected, skipped, superseded, inserted and updated row counts."""
    control = ControlTable(spark, create_scratch_dir(spark, "control"), "orders")
    return load_audit.rebuild_history(*_read_delivery_tables(spark, data_dir), control)


LOAD_RUN_HISTORY_SQL = f"""
WITH {sql.CLASSIFIED_FEED_CTE},
flagged AS (
    SELECT *, disposition = 'taken' AS taken,
           min(run_no) FILTER (disposition = 'taken') OVER (PARTITION BY row_id) AS first_run
    FROM classified
)
SELECT m.run_no, m.file_name, count(record_no) AS staged_rows,
       count(*) FILTER (disposition = 'rejected') AS rejected_rows,
       count(*) FILTER (disposition = 'skipped') AS skipped_rows,
       count(*) FILTER (taken) - count(DISTINCT row_id) FILTER (taken) AS superseded_rows,
       count(DISTINCT row_id) FILTER (taken AND first_run = m.run_no) AS inserted_rows,
       count(DISTINCT row_id) FILTER (taken AND first_run < m.run_no) AS updated_rows,
       m.mark_before, m.mark_after
FROM marks m LEFT JOIN flagged USING (file_name) GROUP BY m.run_no, m.file_name, m.mark_before, m.mark_after
"""


def watermark_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving rows skipped because their order date is on or before the watermark."""
    return load_audit.skipped_rows(*_read_delivery_tables(spark, data_dir))


WATERMARK_SKIPPED_ROWS_SQL = f"""
WITH {sql.CLASSIFIED_FEED_CTE}
SELECT record_no, file_name, row_id, order_date, mark_before AS mark, (mark_before - order_date)::INT AS days_behind
FROM classified WHERE disposition = 'skipped'
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered order lines per month that are current, stale or missing after the load."""
    return load_audit.reconcile(*_read_delivery_tables(spark, data_dir))


LOAD_RECONCILIATION_SQL = f"""
WITH {sql.CLASSIFIED_FEED_CTE},
newest AS (
    SELECT *, bool_or(disposition = 'taken') OVER (PARTITION BY row_id) AS is_stored
    FROM classified WHERE disposition <> 'rejected'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY order_date DESC, run_no DESC, record_no DESC) = 1
)
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS delivered_ids,
       count(*) FILTER (disposition = 'taken') AS current_ids,
       count(*) FILTER (disposition <> 'taken' AND is_stored) AS stale_ids,
       count(*) FILTER (NOT is_stored) AS missing_ids,
       coalesce(sum(exact_sales) FILTER (NOT is_stored), 0)::DOUBLE AS missing_sales
FROM newest GROUP BY ALL
"""


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark before and after each file. It advances to the latest valid date and never decreases."""
    return load_audit.file_marks(*_read_delivery_tables(spark, data_dir))


WATERMARK_ADVANCE_SQL = f"WITH {sql.CLASSIFIED_FEED_CTE} SELECT run_no, file_name, mark_before, mark_after FROM marks"


def watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the newest delivery to lines dated after the watermark stored for earlier deliveries."""
    landing_files, feed = _read_delivery_tables(spark, data_dir)
    earlier_lines, newest_lines = load_audit.split_newest_delivery(
        landing_files, _get_valid_lines(feed)
    )
    control = ControlTable(spark, create_scratch_dir(spark, "control"), "orders")
    control.advance(earlier_lines.agg(F.max("order_date")).first()[0])
    _, watermark = control.last_run()
    return newest_lines.filter(is_after_watermark("order_date", watermark)).select(
        "record_no", "file_name", "row_id", "order_date"
    )


WATERMARK_FILTER_SQL = f"""
WITH {SOURCE_TARGET_CTE}
SELECT record_no, file_name, row_id, order_date FROM sides
WHERE is_newest AND coalesce(order_date > (SELECT max(order_date) FROM sides WHERE NOT is_newest), true)
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest delivery into previously delivered orders and return each row with its merge action."""
    landing_files, feed = _read_delivery_tables(spark, data_dir)
    deliveries = load_audit.split_newest_delivery(
        landing_files, load_audit.converted_lines(feed)
    )
    target = KeyedTable(
        spark,
        create_scratch_dir(spark, "orders"),
        ["row_id"],
        compact_bytes=COMPACTION_THRESHOLD_BYTES,
    )
    return merge_deliveries(
        [lines.select(*MERGED_COLUMNS) for lines in deliveries], target
    )


MERGE_UPSERT_SQL = f"""
WITH {SOURCE_TARGET_CTE}
SELECT {", ".join(MERGED_COLUMNS)},
       CASE WHEN count(*) OVER (PARTITION BY row_id) = 2 THEN 'updated'
            WHEN is_newest THEN 'inserted' ELSE 'kept' END AS merge_action
FROM latest QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY is_newest DESC) = 1
"""


def load_audit_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest delivery, setting ``load_timestamp`` on insert and preserving it on update."""
    landing_files, feed = _read_delivery_tables(spark, data_dir)
    load_timestamps = landing_files.withColumnRenamed("landed_at", "load_timestamp")
    lines = _get_valid_lines(feed).select(
        "file_name", "row_id", "record_no", "order_date"
    )
    target, source = (
        latest_per_key(batch, ["row_id"], ["order_date", "record_no"]).join(
            load_timestamps, "file_name", "left"
        )
        for batch in load_audit.split_newest_delivery(landing_files, lines)
    )
    return upsert(target, source, ["row_id"], insert_only=["load_timestamp"]).drop(
        "file_name"
    )


LOAD_AUDIT_COLUMN_SQL = f"""
WITH {SOURCE_TARGET_CTE}
SELECT row_id, record_no, order_date,
       first_value(landed_at) OVER (PARTITION BY row_id ORDER BY is_newest) AS load_timestamp,
       CASE WHEN count(*) OVER (PARTITION BY row_id) = 2 THEN 'updated'
            WHEN is_newest THEN 'inserted' ELSE 'kept' END AS merge_action
FROM latest QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY is_newest DESC) = 1
"""
