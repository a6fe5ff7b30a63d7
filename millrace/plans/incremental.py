"""Incremental order load: stage landed files, upsert rows newer than the watermark, then advance the watermark.

The watermark is the latest order date loaded so far, and only rows dated strictly after it are loaded. This makes
loads idempotent, but it also excludes late-arriving rows. Those are quarantined for inspection and recovery.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, fields
from datetime import date, datetime, timedelta
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.functions.common import column, timestamp_ntz_literal
from millrace.operators.columns import map_and_cast
from millrace.operators.merge import (
    MERGE_ACTION,
    advance_mark,
    is_after_watermark,
    latest_per_key,
)
from millrace.plans.sales_feed import (
    EXACT_AMOUNT_COLUMNS,
    HEADERS,
    ORDER_FIELDS,
    parse_exact_amounts,
)
from millrace.session import materialize, side_jobs, create_small_dataframe
from millrace.sinks.files import write_parquet
from millrace.sinks.keyed_table import (
    COMPACTION_THRESHOLD_BYTES,
    KeyedTable,
    MergeCounts,
)
from millrace.sources.landing import Delivery, LandingFolder

log = logging.getLogger(__name__)

ORDER_HEADERS = [field.header for field in ORDER_FIELDS]
ORDER_COLUMNS = [field.name for field in ORDER_FIELDS]
ORDER_TYPES = ", ".join(f"{field.name} {field.data_type}" for field in ORDER_FIELDS)
ORDERS_SCHEMA = f"{ORDER_TYPES}, load_timestamp timestamp_ntz, exact_sales string, exact_profit string"
EXCLUDED_ROWS_SCHEMA = f"""
    {ORDERS_SCHEMA}, raw_row_id string, raw_order_date string, file_name string,
    place struct<block: bigint, record: bigint>, disposition string
"""

# Corrections can update order lines of any age, so eagerly rewriting their files would copy all orders on every load.
MAX_STALE_ROW_RATIO = 0.2

# Rescans run hourly, at six minutes past the hour.
RESCAN_INTERVAL = timedelta(hours=1)
RESCAN_OFFSET = timedelta(minutes=6)


@dataclass(frozen=True)
class LoadRun:
    """Audit record for one load. ``staged_rows`` is the sum of the five counts that follow it."""

    run_no: int
    file_name: str
    staged_rows: int
    rejected_rows: int
    skipped_rows: int
    superseded_rows: int
    inserted_rows: int
    updated_rows: int
    mark_before: date | None
    mark_after: date | None

    SCHEMA = """
        run_no int, file_name string, staged_rows bigint, rejected_rows bigint, skipped_rows bigint,
        superseded_rows bigint, inserted_rows bigint, updated_rows bigint, mark_before date, mark_after date
    """


class ControlTable:
    """Watermark store for one table. Each load appends a record, so it also serves as the audit trail."""

    def __init__(self, spark: SparkSession, path: str, table_name: str):
        self.table_name = table_name
        self._journal = storage.Journal(spark, f"{path}/{table_name}")
        self._run_of_delivery: dict[str, int] = {}
        self._runs_read: int | None = None

    def last_run(self) -> tuple[int, date | None]:
        """Return the last recorded run's number and watermark, or ``(0, None)`` if there are no runs."""
        run_no = self._journal.last_number()
        watermark = self._journal.get(run_no)["last_loaded_date"] if run_no else None
        return run_no, date.fromisoformat(watermark) if watermark else None

    def advance(self, latest_loaded: date | None, **details: Any) -> None:
        """Record a run and advance the watermark to ``latest_loaded``. The watermark never moves backwards."""
        run_no, watermark = self.last_run()
        record = {
            "table_name": self.table_name,
            "last_loaded_date": advance_mark(watermark, latest_loaded),
            **details,
        }
        self._journal.put(run_no + 1, record)

    def loaded_deliveries(self) -> Mapping[str, int]:
        """Map each delivery to the number of the run that loaded it.

        The first call reads all existing records with Spark; later calls read only new ones.
        """
        last_run_no = self._journal.last_number()
        if self._runs_read is None and last_run_no:
            self._run_of_delivery = dict(
                self._journal.read("delivery string, run_no int").dropna().collect()
            )
        else:
            new_runs = map(
                self._journal.get, range((self._runs_read or 0) + 1, last_run_no + 1)
            )
            self._run_of_delivery |= {
                run["delivery"]: run["run_no"]
                for run in new_runs
                if run.get("delivery")
            }
        self._runs_read = last_run_no
        return self._run_of_delivery

    def run_of(self, delivery: str) -> LoadRun | None:
        """Return the audit record for a delivery, or ``None`` if it has not been loaded."""
        run_no = self.loaded_deliveries().get(delivery)
        if run_no is None:
            return None
        record = self._journal.get(run_no)
        record |= {
            name: record[name] and date.fromisoformat(record[name])
            for name in ("mark_before", "mark_after")
        }
        return LoadRun(**{field.name: record[field.name] for field in fields(LoadRun)})

    def history(self) -> DataFrame:
        """Return the audit records of all loads, one :class:`LoadRun` per row."""
        return self._journal.read(LoadRun.SCHEMA).dropna(subset=["run_no"])


class Warehouse:
    """The load's staging, orders, control and quarantine tables, stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.staging_path = f"{path}/staging_orders"
        self.set_aside_path = f"{path}/set_aside"
        self.orders = KeyedTable(
            spark,
            f"{path}/orders",
            ["row_id"],
            ORDERS_SCHEMA,
            COMPACTION_THRESHOLD_BYTES,
            MAX_STALE_ROW_RATIO,
        )
        self.control = ControlTable(spark, f"{path}/watermark_control", "orders")

    def exclusive_run(self) -> AbstractContextManager[None]:
        """Lock the warehouse for one run. Concurrent runs would race on the staging table and the watermark."""
        return storage.exclusive_run(self.spark, f"{self.path}/leases")

    def read_orders(self) -> DataFrame:
        """Read the orders with their typed fields and ``load_timestamp``."""
        return self.orders.read().drop(*EXACT_AMOUNT_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Read the quarantined rows with their ``disposition`` (``rejected`` or ``skipped``) and ``run_no``."""
        paths = (
            [self.set_aside_path]
            if storage.exists(self.spark, self.set_aside_path)
            else []
        )
        return self.spark.read.schema(f"{EXCLUDED_ROWS_SCHEMA}, run_no int").parquet(
            *paths
        )


def classify_row(is_new: Column) -> Column:
    """Classify a parsed row as ``rejected`` if its ID or date is null, else ``taken`` if new, else ``skipped``."""
    is_invalid = F.expr("row_id IS NULL OR order_date IS NULL")
    return F.when(is_invalid, "rejected").when(is_new, "taken").otherwise("skipped")


def load_file(landing: LandingFolder, file_name: str, warehouse: Warehouse) -> LoadRun:
    """Load one landed file. A missing file raises ``FileNotFoundError`` before anything is written."""
    return load_delivery(landing, landing.delivery(file_name), warehouse)


def load_delivery(
    landing: LandingFolder, delivery: Delivery, warehouse: Warehouse
) -> LoadRun:
    """Load a file unless one with the same name, size and landing time was already loaded."""
    records = landing.read([delivery], ORDER_HEADERS)
    landed_at = timestamp_ntz_literal(delivery.landed_at)
    return load_records(
        records, delivery.name, landed_at, warehouse, delivery=delivery.identity
    )


def load_landed_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    after_each: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Load each CSV file in the landing folder as a separate batch, in arrival order, and return the orders."""
    for delivery in landing.deliveries():
        load_delivery(landing, delivery, warehouse)
        after_each()
    return warehouse.read_orders()


def load_backlog(landing: LandingFolder, warehouse: Warehouse) -> LoadRun:
    """Load all pending files in one merge, producing the same orders and watermark as :func:`load_landed_files`.

    Each file's watermark is the latest valid order date in the preceding files, so one scan computes them all.
    """
    deliveries = landing.deliveries()
    records = landing.read(deliveries, ORDER_HEADERS)
    keyed_df = map_and_cast(records, ORDER_FIELDS, keep=["file_name"]).dropna(
        subset=["row_id"]
    )
    max_date_by_file = dict(
        keyed_df.groupBy("file_name").agg(F.max("order_date")).collect()
    )
    watermarks = accumulate(
        [None, *[max_date_by_file.get(delivery.name) for delivery in deliveries]],
        advance_mark,
    )
    file_metadata = [
        (delivery.name, delivery.landed_at, watermark)
        for delivery, watermark in zip(deliveries, watermarks, strict=False)
    ]
    schema = "file_name string, landed_at timestamp_ntz, file_mark date"
    enriched_df = records.join(
        create_small_dataframe(landing.spark, file_metadata, schema), "file_name"
    )
    return load_records(
        enriched_df,
        "backlog",
        column("landed_at"),
        warehouse,
        also_after=column("file_mark"),
    )


def rescan(landing: LandingFolder, run_time: datetime, warehouse: Warehouse) -> LoadRun:
    """Load all CSV files that had landed by ``run_time`` as one batch. Only the watermark filters out old rows.

    If two versions of an order line have the same date, the tie goes to the later file, then the later record.
    """
    deliveries = [
        delivery for delivery in landing.deliveries() if delivery.landed_at <= run_time
    ]
    file_ranks = [(delivery.name, rank) for rank, delivery in enumerate(deliveries)]
    records = landing.read(deliveries, ORDER_HEADERS)
    records = records.join(
        create_small_dataframe(landing.spark, file_ranks, "file_name string, rank int"),
        "file_name",
    )
    records = records.withColumn("place", F.struct("rank", "place"))
    # A rescan rereads every old row, so quarantining them would copy the whole feed on each run.
    return load_records(
        records, "*.csv", timestamp_ntz_literal(run_time), warehouse, set_aside=False
    )


def get_rescan_times(
    landing: LandingFolder,
    interval: timedelta = RESCAN_INTERVAL,
    offset: timedelta = RESCAN_OFFSET,
) -> list[datetime]:
    """Return the scheduled times at which a rescan finds a new file. A backfill can skip the rest, which are no-ops."""
    origin = storage.EPOCH + offset
    return sorted(
        {
            delivery.landed_at + (origin - delivery.landed_at) % interval
            for delivery in landing.deliveries()
        }
    )


def catch_up_rescans(landing: LandingFolder, warehouse: Warehouse) -> DataFrame:
    """Run a rescan for each time from :func:`get_rescan_times`, in order, and return the orders."""
    for run_time in get_rescan_times(landing):
        rescan(landing, run_time, warehouse)
    return warehouse.read_orders()


def load_records(
    records: DataFrame,
    source: str,
    loaded_at: Column,
    warehouse: Warehouse,
    *,
    also_after: Column | None = None,
    set_aside: bool = True,
    delivery: str | None = None,
) -> LoadRun:
    """Stage, merge and audit one batch of raw string records with a ``file_name`` and a ``place`` tiebreaker.

    The watermark is committed last, so retrying a failed run uses the old watermark and merges the same rows again.
    ``also_after`` is an additional per-record watermark, which may be null.
    If ``delivery`` was already loaded, this is a no-op that returns the existing audit record.
    """
    with warehouse.exclusive_run():
        if delivery and (existing_run := warehouse.control.run_of(delivery)):
            return existing_run
        last_run_no, watermark = warehouse.control.last_run()
        is_new = is_after_watermark("order_date", watermark)
        if also_after is not None:
            is_new &= also_after.isNull() | (column("order_date") > also_after)
        batch = _stage_batch(records, is_new, warehouse.staging_path)
        with side_jobs(warehouse.spark) as submit:
            if set_aside and batch.rejected + batch.skipped:
                excluded_df = batch.rows.filter("disposition <> 'taken'").withColumn(
                    "load_timestamp", loaded_at
                )
                quarantine_dir = f"{warehouse.set_aside_path}/run_no={last_run_no + 1}"
                submit(
                    write_parquet,
                    excluded_df.to(StructType.fromDDL(EXCLUDED_ROWS_SCHEMA)),
                    quarantine_dir,
                )
            merge_counts = _merge_batch(batch, loaded_at, warehouse.orders)
        run = LoadRun(
            run_no=last_run_no + 1,
            file_name=source,
            staged_rows=batch.rejected + batch.skipped + batch.taken,
            rejected_rows=batch.rejected,
            skipped_rows=batch.skipped,
            superseded_rows=batch.taken - merge_counts.inserted - merge_counts.updated,
            inserted_rows=merge_counts.inserted,
            updated_rows=merge_counts.updated,
            mark_before=watermark,
            mark_after=advance_mark(watermark, batch.latest_date),
        )
        warehouse.control.advance(run.mark_after, delivery=delivery, **asdict(run))
    log.info("%s", run)
    return run


@dataclass(frozen=True)
class _StagedBatch:
    """Staged rows, row counts per ``disposition``, and the latest date and ID range of the ``taken`` rows."""

    rows: DataFrame
    rejected: int
    skipped: int
    taken: int
    latest_date: date | None
    lowest_id: int | None
    highest_id: int | None


def _stage_batch(records: DataFrame, is_new: Column, staging_path: str) -> _StagedBatch:
    """Overwrite the staging table with the parsed records, collecting batch metrics in the same pass."""
    raw_cols = [
        column("Row ID").alias("raw_row_id"),
        column("Order Date").alias("raw_order_date"),
    ]
    metadata_cols = [name for name in records.columns if name not in HEADERS]
    typed_df = map_and_cast(
        records,
        ORDER_FIELDS,
        keep=[*parse_exact_amounts(records), *raw_cols, *metadata_cols],
    )
    disposition = classify_row(is_new)
    observation = Observation()
    taken_date, taken_id = (
        F.when(disposition == "taken", column(name))
        for name in ("order_date", "row_id")
    )
    observed_df = typed_df.observe(
        observation,
        *[
            F.count_if(disposition == label).alias(label)
            for label in ("rejected", "skipped", "taken")
        ],
        F.max(taken_date).alias("latest_date"),
        F.min(taken_id).alias("lowest_id"),
        F.max(taken_id).alias("highest_id"),
    )
    return _StagedBatch(
        write_parquet(observed_df, staging_path).withColumn("disposition", disposition),
        **observation.get,
    )


def _merge_batch(
    batch: _StagedBatch, loaded_at: Column, orders: KeyedTable
) -> MergeCounts:
    """Upsert the latest version of each ``taken`` order line. Updates preserve the original ``load_timestamp``."""
    if not batch.taken:
        return MergeCounts()
    return orders.upsert(
        batch.rows.filter("disposition = 'taken'").withColumn(
            "load_timestamp", loaded_at
        ),
        insert_only=["load_timestamp"],
        latest_by=["order_date", "place"],
        id_range=(batch.lowest_id, batch.highest_id),
    )


def recover_late_rows(orders: KeyedTable, skipped_df: DataFrame) -> DataFrame:
    """Upsert the ``skipped`` rows from :meth:`Warehouse.set_aside` into the orders, unless a newer row is stored.

    A skipped row with the same date as a stored row always came from a later file, so it takes precedence. The
    watermark and existing ``load_timestamp`` values are preserved, and rerunning changes no stored values.
    Returns the orders with a ``merge_action`` column.
    """
    latest_df = latest_per_key(
        skipped_df, ["row_id"], ["order_date", "load_timestamp", "file_name", "place"]
    )
    joined_df = latest_df.join(
        orders.read().selectExpr("row_id", "order_date AS stored_date"),
        "row_id",
        "left",
    )
    upserts_df = materialize(
        joined_df.filter("stored_date IS NULL OR order_date >= stored_date"), "repairs"
    )
    orders.upsert(upserts_df, insert_only=["load_timestamp"])
    actions_df = upserts_df.selectExpr(
        "row_id", f"if(stored_date IS NULL, 'inserted', 'updated') AS {MERGE_ACTION}"
    )
    return (
        orders.read()
        .join(actions_df, "row_id", "left")
        .fillna({MERGE_ACTION: "kept"})
        .drop(*EXACT_AMOUNT_COLUMNS)
    )


def recover_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run :func:`recover_late_rows` on all rows skipped by the warehouse's previous loads."""
    with warehouse.exclusive_run():
        return recover_late_rows(
            warehouse.orders, warehouse.set_aside().filter("disposition = 'skipped'")
        )


def reload_staging(
    landing: LandingFolder,
    staging_path: str,
    text_width: int | None = None,
    deliveries: Sequence[Delivery] | None = None,
) -> DataFrame:
    """Overwrite a staging table with the parsed records from ``deliveries`` (all CSV files by default).

    Strings are truncated to ``text_width``, the width of the staging columns.
    """
    records = landing.read(
        landing.deliveries() if deliveries is None else deliveries, ORDER_HEADERS
    )
    return write_parquet(map_and_cast(records, ORDER_FIELDS, text_width), staging_path)


def merge_deliveries(batches: Iterable[DataFrame], target: KeyedTable) -> DataFrame:
    """Upsert batches of parsed order lines in sequence, without a watermark.

    An incoming row overwrites the stored row even if it is older. Each batch is deduplicated by latest ``order_date``,
    then highest ``record_no``. Returns the table with the ``merge_action`` that the last batch applied to each row.
    """
    for batch_df in batches:
        next_version = F.lit(target.version().number + 1)
        valid_df = batch_df.dropna(subset=["row_id", "order_date"])
        versioned_df = valid_df.withColumns(
            {"inserted_in": next_version, "written_in": next_version}
        )
        target.upsert(
            versioned_df,
            insert_only=["inserted_in"],
            latest_by=["order_date", "record_no"],
        )
    current_version = target.version()
    action = (
        F.when(F.col("inserted_in") == current_version.number, "inserted")
        .when(F.col("written_in") == current_version.number, "updated")
        .otherwise("kept")
    )
    return (
        target.read(current_version)
        .withColumn("merge_action", action)
        .drop("inserted_in", "written_in")
    )
