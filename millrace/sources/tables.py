"""Readers for Parquet tables stored in a shared directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage

ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, directory: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table stored as a single file or a directory of files.

    A table with far fewer row groups than cores leaves most cores idle. Set ``spread`` to repartition such a table
    across all cores before expensive per-row work. Larger tables are never repartitioned.
    """
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if not spread or len(df.inputFiles()) >= num_cores:
        return df
    if (
        sum(file.size for file in storage.list_files(spark, path))
        >= num_cores * ROW_GROUP_BYTES
    ):
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if non_empty_partitions * 2 < num_cores else df


def stream_table(
    spark: SparkSession,
    directory: str,
    name: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, processing each existing or new file once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob, and only a glob also matches a single-file table.
    return reader.parquet(f"{directory}/{{{name}.parquet}}")
