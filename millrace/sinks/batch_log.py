"""An append-only streaming sink with idempotent micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.session import create_small_dataframe
from millrace.sinks.files import write_parquet


class BatchLog:
    """A Parquet table with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition, replacing any output of an incomplete attempt, and return its rows."""
        return write_parquet(
            rows.select(*self.schema.names), f"{self.path}/batch_id={batch_id}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        return self.read_numbered(before).drop("batch_id")

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch_id`` column. Filtering on it prunes partitions."""
        schema = f"{self.schema.toDDL()}, batch_id bigint"
        if before == 0 or not storage.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if before is None else df.filter(F.col("batch_id") < before)
