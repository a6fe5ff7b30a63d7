"""Incremental ingestion of order files as they arrive."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from millrace.plans.incremental import Warehouse, load_delivery
from millrace.sources.landing import LandingFolder
from millrace.streaming.batches import start_polling


def load_on_arrival(
    landing: LandingFolder,
    warehouse: Warehouse,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run one incremental load for each new non-empty CSV file, in arrival order.

    Load order determines which rows pass the high-water mark. Spark's file source does not order files that arrive
    together and skips some file names, so the stream is only a timer: each trigger lists the directory and reads each
    new file once. The control table tracks loaded files, so a restart resumes from the first unrecorded file.
    """

    def load_new_files() -> None:
        loaded_ids = warehouse.control.loaded_deliveries()
        for delivery in landing.deliveries():
            if delivery.size and delivery.identity not in loaded_ids:
                load_delivery(landing, delivery, warehouse)

    return start_polling(landing.spark, load_new_files, checkpoint_path, every)
