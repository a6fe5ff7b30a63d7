"""Readers that bypass Spark's file index.

The index silently skips files with hidden or temporary names, and Hadoop cannot open certain other names. Upstream
feeds still use such names, so tasks open those files directly.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.session import create_small_dataframe
from millrace.storage import FileInfo, read_head, get_task_file_system

BLOCK_BYTES = 32 << 20
# Opening up to this many files sequentially on the driver is faster than launching a job.
MAX_DRIVER_FILES = 32
FIRST_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]++|"[^"]*+"?)*+(?:\r\n?|\n)?')


def is_scannable(path: str) -> bool:
    """Return whether Spark's readers can read the file when given its exact path."""
    name = path.rpartition("/")[2]
    return not (
        name.startswith((".", "_")) or name.endswith("._COPYING_") or ":" in name
    )


def _open(path: str) -> io.BufferedReader:
    fs, fs_path = get_task_file_system(path)
    return io.BufferedReader(fs.open_input_file(fs_path))


def _read_blocks_in_parallel(
    spark: SparkSession,
    blocks: Sequence[tuple[str, int]],
    read_block: Callable,
    schema: str,
) -> DataFrame:
    """Distribute ``(path, offset)`` pairs evenly across tasks and read each into a record batch with ``read_block``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            read_block(row["path"], row["block"])
            for batch in batches
            for row in batch.to_pylist()
        )

    indexed_blocks = [(task_id, *block) for task_id, block in enumerate(blocks)]
    blocks_df = create_small_dataframe(
        spark, indexed_blocks, "task int, path string, block long"
    )
    num_partitions = min(len(blocks), 4 * spark.sparkContext.defaultParallelism)
    return blocks_df.repartitionById(max(1, num_partitions), "task").mapInArrow(
        read_partition, schema
    )


def lines_of(
    spark: SparkSession, files: Sequence[FileInfo], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each line as ``value``, with its ``path`` and its ``record`` index within the ``block`` where it starts."""

    def read_block(path: str, offset: int) -> pa.RecordBatch:
        with _open(path) as file:
            if offset:
                file.seek(offset - 1)
                file.readline()
            data = file.read(max(0, offset + block_bytes - file.tell()))
            if data and not data.endswith(b"\n"):
                data += file.readline()
        lines = (data if offset else data.removeprefix(codecs.BOM_UTF8)).splitlines()
        metadata_cols = {
            "path": pa.repeat(path, len(lines)),
            "block": pa.repeat(offset, len(lines)),
        }
        record_indices = pa.array(range(len(lines)), pa.int64())
        return pa.record_batch(
            {
                **metadata_cols,
                "record": record_indices,
                "value": pa.array(lines, pa.binary()),
            }
        )

    blocks = [
        (file.path, offset)
        for file in files
        for offset in range(0, file.size, block_bytes)
    ]
    lines_df = _read_blocks_in_parallel(
        spark, blocks, read_block, "path string, block long, record long, value binary"
    )
    return lines_df.withColumn("value", lines_df["value"].cast("string"))


def contents_of(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Read each file into one row with its ``path`` and its full content as ``value``."""

    def read_file(path: str, _: int) -> pa.RecordBatch:
        with _open(path) as file:
            return pa.record_batch({"path": [path], "value": [file.read()]})

    contents_df = _read_blocks_in_parallel(
        spark,
        [(file.path, 0) for file in files],
        read_file,
        "path string, value binary",
    )
    return contents_df.withColumn("value", contents_df["value"].cast("string"))


def read_first_records(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return each delimited file's full first record, including any quoted line breaks and its line terminator."""

    def read_first_record(path: str, _: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "path": [path],
                "record": [_extract_first_record(partial(_read_head, path))],
            }
        )

    if len(paths) > MAX_DRIVER_FILES or not all(map(is_scannable, paths)):
        return dict(
            _read_blocks_in_parallel(
                spark,
                [(path, 0) for path in paths],
                read_first_record,
                "path string, record string",
            ).collect()
        )
    return {
        path: _extract_first_record(partial(read_head, spark, path)) for path in paths
    }


def _read_head(path: str, most_bytes: int) -> bytes:
    with _open(path) as file:
        return file.read(most_bytes)


def _extract_first_record(read_prefix: Callable[[int], bytes]) -> str:
    read_size = 1024
    while (
        len(record := FIRST_RECORD_PATTERN.match(read_prefix(read_size))[0])
        == read_size
    ):
        read_size *= 16
    return record.decode("utf-8-sig", "replace")
