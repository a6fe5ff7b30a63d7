"""Incremental aggregation over the files in a landing directory, regardless of file name.

Spark's file source skips names that begin with ``.`` or ``_``, so this module lists the directory itself and merges
the aggregates of new files into the stored totals of the affected groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame

from millrace import storage
from millrace.functions.common import column, struct_of
from millrace.session import working_tables
from millrace.sinks.keyed_table import COMPACTION_THRESHOLD_BYTES, KeyedTable
from millrace.sources.landing import Delivery
from millrace.streaming.batches import is_batch_applied, start_polling

FILES_PER_BATCH = 1000


class IncrementalFileAggregator:
    """Maintains aggregates grouped by ``keys`` under ``base_path``, over all files returned by ``list_files``.

    ``summarize`` computes partial aggregates for a batch of files, and ``merge_exprs`` merges them. Each file name is
    processed once, when first seen non-empty, so files must arrive complete. A batch's file names are journaled before
    it is read, and its ID is committed with the aggregates. A job interrupted in between replays only that batch.
    """

    def __init__(
        self,
        list_files: Callable[[], Sequence[Delivery]],
        summarize: Callable[[Sequence[Delivery]], DataFrame],
        keys: Sequence[str],
        merge_exprs: Sequence[Column],
        base_path: str,
    ):
        self.listing = list_files
        self.summarize = summarize
        self.keys = keys
        self.combine = merge_exprs
        empty_df = self._added_up(summarize([]))
        self.spark = empty_df.sparkSession
        self.checkpoint_path = f"{base_path}/ticks"
        self.table = KeyedTable(
            self.spark,
            f"{base_path}/file_totals",
            keys,
            empty_df.schema,
            COMPACTION_THRESHOLD_BYTES,
        )
        self._batches = storage.Journal(self.spark, f"{base_path}/batches")
        self._counted: set[str] = set()
        self._batches_done = 0

    def follow(self, every: str | None = None) -> DataFrame:
        """Process new files once, or at the interval ``every`` until the query is stopped. Returns the aggregates."""
        if every is None:
            self.catch_up()
        else:
            start_polling(
                self.spark, self.catch_up, self.checkpoint_path, every
            ).awaitTermination()
        return self.table.read()

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Replay any uncommitted batch, then process all new files."""
        files_by_name = {file.name: file for file in self.listing() if file.size}
        for batch_id in range(self._batches_done + 1, self._batches.last_number() + 1):
            self._finish(batch_id, files_by_name)
        for file_names in batched(
            [name for name in files_by_name if name not in self._counted],
            files_per_batch,
        ):
            self._batches.put(self._batches_done + 1, {"files": file_names})
            self._finish(self._batches_done + 1, files_by_name)

    def _finish(self, batch_id: int, files_by_name: dict[str, Delivery]) -> None:
        file_names = self._batches.get(batch_id)["files"]
        if not is_batch_applied(self.table, batch_id):
            if missing := [name for name in file_names if name not in files_by_name]:
                raise FileNotFoundError(f"gone before they were counted: {missing}")
            self._add([files_by_name[name] for name in file_names], batch_id)
        self._counted.update(file_names)
        self._batches_done = batch_id

    def _add(self, files: Sequence[Delivery], batch_id: int) -> None:
        with working_tables(self.spark, "file-totals") as materialize:
            batch_totals = materialize(self.summarize(files))
            join_key = struct_of(self.keys)
            affected = self.table.read().join(
                batch_totals.select(join_key.alias("_key")),
                join_key == column("_key"),
                "left_semi",
            )
            self.table.upsert(
                materialize(self._added_up(affected.unionByName(batch_totals))),
                progress=batch_id,
            )

    def _added_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*map(column, self.keys)).agg(*self.combine)
