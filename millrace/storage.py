"""Path, listing and metadata file utilities for any Hadoop-compatible file system. Not used for table data."""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class FileInfo:
    """A file's qualified path, its size in bytes and its modification time in UTC."""

    path: str
    size: int
    modified_at: datetime


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lease."""


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_file_info(status: Any) -> FileInfo:
    modified_at = EPOCH + timedelta(milliseconds=status.getModificationTime())
    return FileInfo(status.getPath().toString(), status.getLen(), modified_at)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def source_file(metadata_field: str = "file_path") -> Column:
    """Return a row's source ``file_path`` or ``file_name``, URL-decoded to match file listings."""
    return F.url_decode(
        F.replace(F.col(f"_metadata.{metadata_field}"), F.lit("+"), F.lit("%2B"))
    )


def get_file_info(spark: SparkSession, path: str) -> FileInfo:
    """Return a file's metadata without glob expansion. Raises ``FileNotFoundError`` if there is no such file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(path)
    return _to_file_info(fs.getFileStatus(hadoop_path))


def list_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files matching ``pattern``, recursing into matching directories. Includes empty files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or [])
    files = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            files.append(_to_file_info(status))
    return sorted(files, key=lambda file: file.path)


def read_head(spark: SparkSession, path: str, most_bytes: int) -> bytes:
    """Read up to ``most_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(most_bytes))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a schema registry."""
    return read_head(spark, path, 2**31 - 1).decode("utf-8-sig")


def _write(fs: Any, hadoop_path: Any, text: str) -> None:
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    _write(fs, temp_path, text)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def create_temp_dir(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new directory that is deleted when the application exits."""
    path = f"{parent}/{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a new temporary directory and delete it when the context exits."""
    path = create_temp_dir(spark, parent, f"{label}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def get_task_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use in tasks, which have no SparkSession."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", path).replace("%", "%25").replace(" ", "%20")
    )


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_seconds: float = 120.0
) -> Iterator[None]:
    """Acquire a lease that prevents concurrent runs, or raise :class:`RunInProgressError`.

    Each run writes its lease file before checking for others, so if two runs race, at least one backs off.
    A heartbeat thread renews the lease during the run; the lease of a killed run expires.
    """
    fs, lease_path = _resolve_hadoop_path(
        spark, qualify_path(spark, f"{folder}/{uuid.uuid4().hex}.lease")
    )
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            _write(fs, lease_path, "")

    _write(fs, lease_path, "")
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        expiry_cutoff = EPOCH + timedelta(seconds=time.time() - lease_seconds)
        for lease in list_files(spark, escape_glob(folder)):
            if (
                lease.path != lease_path.toString()
                and lease.modified_at > expiry_cutoff
            ):
                raise RunInProgressError(f"another run holds {lease.path}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        fs.delete(lease_path, False)


class Journal:
    """An append-only directory of JSON records, numbered from 1, that Spark can also read as a DataFrame."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _file(self, sequence_number: int) -> str:
        return f"{self.path}/{sequence_number:010d}.json"

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Uses binary search to avoid listing the directory."""
        low, high = 0, 1
        while exists(self.spark, self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if exists(self.spark, self._file(mid)) else (low, mid)
            )
        return low

    def get(self, sequence_number: int) -> dict[str, Any]:
        """Read one record."""
        return json.loads(read_text(self.spark, self._file(sequence_number)))

    def put(self, sequence_number: int, record: dict[str, Any]) -> None:
        """Write a record. Raises ``FileExistsError`` if another writer has already used ``sequence_number``."""
        create_text(
            self.spark,
            self._file(sequence_number),
            json.dumps(record, default=str) + "\n",
        )

    def read(self, schema: str) -> DataFrame:
        """Return all records as a DataFrame."""
        return self.spark.read.schema(schema).json(
            [escape_glob(self.path)] if self.last_number() else []
        )
