"""Shared Spark helpers for reading, sampling and keying documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.common import column
from millrace.llm.arrays import chunks

# The text hash distinguishes documents with null or duplicate ids.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Columns = Mapping[str, Any]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default limit is sixteen times as large.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and replace invalid UTF-8 with U+FFFD, for operators that decode the text."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    cut: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] = chunks,
) -> DataFrame:
    """Apply ``func`` to each partition in bounded chunks. ``func`` must return the columns of ``schema`` by name."""
    limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in cut(batches):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a hash-based sample of at most ``max_rows`` labelled ids.

    Labels with a null id or value are ignored. If an id has several labels, the maximum is used. The limit keeps the
    ids small enough to broadcast, so no text is shuffled.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), column(label_column).cast("int").alias("label")
    ).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return select_utf8_texts(docs).join(F.broadcast(sampled), "doc_id")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and add ``text_hash``, so results can reference ``DOCUMENT_KEY_COLUMNS``."""
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def document_key() -> Column:
    """Compute an input row's ``DOCUMENT_KEY_COLUMNS`` as a struct, which makes comparing the fields null-safe."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )
