"""A landing folder where upstream systems deliver CSV files with header rows."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.common import column
from millrace.session import create_small_dataframe
from millrace.sources import direct
from millrace.sources.delimited import (
    CSV_QUOTE_OPTIONS,
    position_in_file,
    read_csv,
    build_string_schema,
)
from millrace.sources.text import read_files

LOADABLE_SUFFIX = ".csv"


@dataclass(frozen=True, order=True)
class Delivery:
    """A landed file, named by its path relative to the landing folder. Deliveries sort in arrival order."""

    landed_at: datetime
    name: str
    size: int

    @property
    def identity(self) -> str:
        """An identifier that distinguishes this delivery from a later one with the same name."""
        return f"{self.landed_at.isoformat()} {self.size} {self.name}"

    @property
    def is_loadable(self) -> bool:
        """Whether the file has the extension that triggers a load."""
        return self.name.endswith(LOADABLE_SUFFIX)


class LandingFolder:
    """Lists and reads the files in a landing folder and its subfolders.

    A file's arrival time is its modification time in UTC. Copying a folder loses those timestamps, so ``arrivals``
    can override them by file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        arrivals: Mapping[str, datetime] | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path).rstrip("/")
        self.arrivals = arrivals or {}
        self._layouts: dict[Delivery, tuple[str, ...]] = {}

    def _file(self, delivery: Delivery) -> storage.FileInfo:
        return storage.FileInfo(
            f"{self.path}/{delivery.name}", delivery.size, delivery.landed_at
        )

    def _delivery(self, file: storage.FileInfo) -> Delivery:
        name = file.path[len(self.path) + 1 :]
        return Delivery(self.arrivals.get(name, file.modified_at), name, file.size)

    def _file_name(self, path: Column) -> Column:
        return F.substr(path, F.lit(len(self.path) + 2)).alias("file_name")

    def files(self) -> list[Delivery]:
        """List all files in arrival order, regardless of name."""
        return sorted(
            map(
                self._delivery,
                storage.list_files(self.spark, storage.escape_glob(self.path)),
            )
        )

    def deliveries(self) -> list[Delivery]:
        """List all CSV files in arrival order, including empty ones."""
        return [delivery for delivery in self.files() if delivery.is_loadable]

    def delivery(self, name: str) -> Delivery:
        """Look up one file. Raises ``FileNotFoundError`` if it has not landed."""
        return self._delivery(storage.get_file_info(self.spark, f"{self.path}/{name}"))

    def read(
        self, deliveries: Sequence[Delivery], column_names: Sequence[str]
    ) -> DataFrame:
        """Read ``column_names`` as strings, with each record's ``file_name`` and position in that file (``place``).

        Column order may differ between files; those that share a layout are read in one scan.
        Raises ``ValueError`` if a file is missing a requested column.
        """
        non_empty = [delivery for delivery in deliveries if delivery.size]
        uncached = {
            self._file(delivery).path: delivery
            for delivery in non_empty
            if delivery not in self._layouts
        }
        for path, header in direct.read_first_records(
            self.spark, list(uncached)
        ).items():
            self._layouts[uncached[path]] = tuple(next(csv.reader([header])))
        by_layout = defaultdict(list)
        for delivery in non_empty:
            if missing := [
                name for name in column_names if name not in self._layouts[delivery]
            ]:
                raise ValueError(f"{delivery.name} lacks the columns {missing}")
            by_layout[self._layouts[delivery]].append(delivery)
        scans = (
            self._scan(group, layout, column_names)
            for layout, group in (by_layout or {tuple(column_names): []}).items()
        )
        return reduce(DataFrame.union, scans)

    def _scan(
        self,
        deliveries: Sequence[Delivery],
        layout: Sequence[str],
        column_names: Sequence[str],
    ) -> DataFrame:
        files = list(map(self._file, deliveries))
        scannable = [
            storage.escape_glob(file.path)
            for file in files
            if direct.is_scannable(file.path)
        ]
        output_cols = [
            *map(column, column_names),
            self._file_name(storage.source_file()),
            position_in_file().alias("place"),
        ]
        records_df = read_csv(self.spark, scannable, layout).select(*output_cols)
        if unscannable := [
            file for file in files if not direct.is_scannable(file.path)
        ]:
            lines_df = direct.lines_of(self.spark, unscannable).filter(
                "(block > 0 OR record > 0) AND trim(value) <> ''"
            )
            parsed = F.from_csv(
                "value", build_string_schema(layout).toDDL(), CSV_QUOTE_OPTIONS
            )
            metadata_cols = [
                self._file_name(F.col("path")),
                F.struct("block", "record"),
            ]
            records_df = records_df.union(
                lines_df.select(
                    *[parsed[name] for name in column_names], *metadata_cols
                )
            )
        return records_df

    def read_lines(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read files as plain text, with each line as ``value``."""
        return read_files(self.spark, list(map(self._file, deliveries)))

    def manifest(self, expected_df: DataFrame) -> DataFrame:
        """Report each expected ``file_name`` as missing, ignored, empty or ready, with its record count."""
        files = self.files()
        listing_rows = [(file.name, file.is_loadable) for file in files]
        listing_df = create_small_dataframe(
            self.spark, listing_rows, "file_name string, loadable boolean"
        )
        counts_df = self._scan(files, ["first_field"], []).groupBy("file_name").count()
        status = (
            F.when(F.col("loadable").isNull(), "missing")
            .when(~F.col("loadable"), "ignored")
            .when(F.col("count").isNull(), "empty")
            .otherwise("ready")
        )
        record_count = F.when(
            F.col("loadable").isNotNull(), F.coalesce("count", F.lit(0))
        )
        return (
            expected_df.select("file_name")
            .join(listing_df, "file_name", "left")
            .join(counts_df, "file_name", "left")
            .select(
                "file_name", status.alias("status"), record_count.alias("record_count")
            )
        )
