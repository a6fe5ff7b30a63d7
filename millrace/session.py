"""Spark session configuration and shared scratch storage for truncating lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings. Query results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory in shared storage that lasts until the application exits."""
    return storage.create_temp_dir(
        spark, get_shared_dir(spark), f"{label}-{uuid.uuid4().hex}"
    )


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and survives executor loss."""
    return _write_and_reread(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` for a job's intermediate tables, which are deleted on context exit.

    Eager shuffle cleanup is enabled because a step's shuffle files are no longer needed once its table is written.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with storage.working_folder(spark, get_shared_dir(spark), label) as temp_dir:
            yield lambda df: _write_and_reread(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Partitions lost to executor failure are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs an action in a background thread to make use of idle cores.

    On exit, wait for all actions to finish and raise the first failure in submission order.
    """
    futures = []

    def submit(action: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame whose size is known to the optimizer from a few metadata rows, such as a file listing."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
