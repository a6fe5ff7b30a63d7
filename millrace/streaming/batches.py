"""Helpers for starting ``foreachBatch`` queries that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.session import cached
from millrace.sinks.keyed_table import COMPACTION_THRESHOLD_BYTES, KeyedTable


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The batch is not cached, as it may be a whole backlog.

    ``every`` is the trigger interval, such as ``"1 hour"``. If omitted, the query processes available data and stops.
    On restart Spark replays an uncommitted batch with the same ID, so ``process_batch`` must be idempotent.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def start_polling(
    spark: SparkSession,
    poll: Callable[[], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``poll`` on each trigger, using a rate source as a timer, for jobs that do their own file discovery."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_foreach_batch(
        rate_stream, lambda _batch_df, _batch_id: poll(), checkpoint_path, every
    )


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed. A table's ``progress`` is committed atomically with its rows."""
    last_batch_id = table.version().progress
    return last_batch_id is not None and last_batch_id >= batch_id


def start_aggregate_upsert(
    aggregates: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation. Rows hold full totals, so the writes are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df, progress=batch_id)

    return start_foreach_batch(aggregates, upsert_batch, checkpoint_path, every)


def run_aggregate_upsert(
    aggregates: DataFrame, keys: Sequence[str], base_path: str, every: str | None = None
) -> DataFrame:
    """Run :func:`start_aggregate_upsert` under ``base_path`` and return the table's rows once the query terminates."""
    table = KeyedTable(
        aggregates.sparkSession,
        f"{base_path}/totals",
        keys,
        aggregates.schema,
        COMPACTION_THRESHOLD_BYTES,
    )
    start_aggregate_upsert(
        aggregates, table, f"{base_path}/checkpoint", every
    ).awaitTermination()
    return table.read()
