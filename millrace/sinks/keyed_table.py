"""A Parquet table with one row per key that supports upserts.

Plain Parquet has no ``MERGE``, and overwriting a directory while reading it loses data. Each change therefore writes
new files and then commits one small journal entry listing the files in the table. A job that fails before the commit
leaves the table unchanged. Each file holds one sorted range of a write's keys, and the entry records that range. An
upsert prunes files by key range and rewrites those that contain an updated key (copy-on-write). Because even a few
updates can touch every file, a table may instead record position deletes, apply them with an anti-join, and rewrite
files only once enough deletes accumulate (merge-on-read). Replaced files are retained, so every earlier version
remains readable.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from millrace import storage
from millrace.functions.common import ColumnOrName, column, struct_of
from millrace.operators.merge import MERGE_ACTION, upsert
from millrace.session import cached

# Roughly one task's output. Recommended ``compact_bytes`` for tables with frequent small upserts.
COMPACTION_THRESHOLD_BYTES = 32 << 20
PILE_OF_FILES = 16
KEY_RANGE_PREFIX_LENGTH = 32
# A row's file name and row index. Up to ``BROADCAST_PLACES`` positions are broadcast; more use a shuffle join.
ROW_POSITION_SCHEMA = StructType().add("_file", "string").add("_row", "long")
BROADCAST_PLACES = 1_000_000

KeyRange = Sequence[int | str]
# Maps each file to its size and key range.
WrittenFiles = dict[str, tuple[int, KeyRange]]
# Maps each position delete file to its number of deleted rows per data file.
PositionDeleteFiles = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its ``files`` with their sizes and key ``ranges``, and the writer's ``progress``.

    ``outdated`` holds the position deletes that apply to those files. The ``superseded`` files hold a copy of the
    rows that this version marked as deleted.
    """

    number: int = 0
    files: Mapping[str, int] = field(default_factory=dict)
    schema: StructType | None = None
    progress: int | None = None
    ranges: Mapping[str, KeyRange] = field(default_factory=dict)
    outdated: PositionDeleteFiles = field(default_factory=dict)
    superseded: Sequence[str] = ()

    def outdated_in(self, files: Collection[str]) -> PositionDeleteFiles:
        """Return the position delete files that reference any of the given data files."""
        return {
            name: counts
            for name, counts in self.outdated.items()
            if any(file in files for file in counts)
        }

    def outdated_counts(self) -> Counter[str]:
        """Return the number of deleted rows per data file, omitting files with no deletes."""
        counts = sum(map(Counter, self.outdated.values()), Counter())
        return Counter(
            {file: count for file, count in counts.items() if file in self.files}
        )

    def files_within(self, min_key: int | str, max_key: int | str) -> set[str]:
        """Return the files that overlap the given key range. Files with no recorded range are always included."""
        ranges = {
            name: self.ranges.get(name, (min_key, max_key)) for name in self.files
        }
        return {
            name
            for name, (file_min, file_max) in ranges.items()
            if file_min <= max_key and min_key <= file_max
        }


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and updated by an upsert."""

    inserted: int = 0
    updated: int = 0


class KeyedTable:
    """A persisted table with unique ``keys``. If two writers run concurrently, the second to commit fails.

    With a ``schema``, the table reads as empty before its first write; otherwise that write defines the schema.
    ``compact_bytes`` is an upsert's budget for optional rewrites. The smallest files are compacted once
    ``PILE_OF_FILES`` of them fit in the budget, and the files in the upsert's key range are rewritten without a key
    lookup if they all fit. Above the budget, files with updated keys are retained as long as the fraction of their
    rows marked as deleted does not exceed ``outdated_share``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        compact_bytes: int = 0,
        outdated_share: float = 0.0,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.keys = list(keys)
        self.compact_bytes = compact_bytes
        self.outdated_share = outdated_share
        self._unwritten = TableVersion(
            schema=StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._journal = storage.Journal(spark, f"{self.path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the table before its first write."""
        number = self._journal.last_number() if number is None else number
        if number == 0:
            return self._unwritten
        entry = self._journal.get(number)
        schema = StructType.fromJson(entry["schema"])
        ranges = entry.get("ranges", {}).get(self.keys[0], {})
        delete_files = entry.get("outdated", {})
        superseded = entry.get("superseded", ())
        return TableVersion(
            number,
            entry["files"],
            schema,
            entry["progress"],
            ranges,
            delete_files,
            superseded,
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later writes do not affect the result."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._current(version, version.files, version.schema).drop(
            *ROW_POSITION_SCHEMA.names
        )

    def changes(
        self, old: TableVersion, new: TableVersion
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to add to and remove from ``old`` to produce ``new``, reading only the changed files."""
        unchanged, superseded = old.files.keys() & new.files, new.superseded
        if new.number != old.number + 1:
            old_deletes = old.outdated_counts()
            new_deletes = new.outdated_counts()
            unchanged, superseded = {
                file for file in unchanged if old_deletes[file] == new_deletes[file]
            }, ()
        added_df, removed_df = (
            self._current(version, version.files.keys() - unchanged, new.schema)
            for version in (new, old)
        )
        return added_df.drop(*ROW_POSITION_SCHEMA.names), removed_df.drop(
            *ROW_POSITION_SCHEMA.names
        ).union(self._scan(superseded, new.schema))

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table. ``rows`` may be derived from the table itself."""
        base = self.version()
        keys = list(map(column, self.keys))
        new_files = self._write(
            rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        )
        self._commit(
            TableVersion(
                base.number + 1, schema=rows.schema.toNullable(), progress=progress
            ),
            new_files,
        )

    def upsert(
        self,
        source_df: DataFrame,
        insert_only: Sequence[str] = (),
        latest_by: Sequence[ColumnOrName] = (),
        id_range: tuple[int, int] | None = None,
        progress: int | None = None,
    ) -> MergeCounts:
        """Merge ``source_df`` into the table, as described in :func:`millrace.operators.merge.upsert`.

        If the first key is an integer that is never null in ``source_df``, pass its minimum and maximum there as
        ``id_range`` to save a scan. ``source_df`` may be evaluated several times and must not change in between.
        """
        base = self.version()
        schema = (base.schema or source_df.schema).toNullable()
        to_rewrite, to_compact = self._files_in_range(
            base, source_df, id_range
        ), self._piled_up_files(base)
        delete_files, superseded = {}, []
        if sum(base.files[name] for name in to_rewrite) > self.compact_bytes:
            with cached(
                self._places_matching(base, to_rewrite - to_compact, source_df)
            ) as positions_df:
                update_counts = _count_positions_by_file(positions_df, to_rewrite)
                to_rewrite = self._files_to_rewrite(base, update_counts)
                if update_counts and not to_rewrite:
                    delete_files = {self._store(positions_df): update_counts}
                    superseded_df = self._join_places(
                        self._placed(update_counts, schema), delete_files, "left_semi"
                    )
                    superseded = list(
                        self._write(superseded_df.drop(*ROW_POSITION_SCHEMA.names))
                    )
        to_rewrite |= to_compact

        target_df = self._current(base, to_rewrite, schema).drop(
            *ROW_POSITION_SCHEMA.names
        )
        if superseded:
            target_df = target_df.union(self._scan(superseded, schema))
        merged_df = upsert(
            target_df, source_df, self.keys, insert_only, latest_by, in_key_order=True
        )
        observation = Observation()
        metrics = [
            F.count_if(column(MERGE_ACTION) == action).alias(action)
            for action in ("inserted", "updated")
        ]
        new_files = self._write(
            merged_df.observe(observation, *metrics).drop(MERGE_ACTION).to(schema)
        )
        retained_files = {
            name: size for name, size in base.files.items() if name not in to_rewrite
        }
        delete_files |= base.outdated_in(retained_files)
        self._commit(
            TableVersion(
                base.number + 1,
                retained_files,
                schema,
                progress,
                base.ranges,
                delete_files,
                superseded,
            ),
            new_files,
        )
        return MergeCounts(**observation.get)

    def replaced_files(self, oldest_needed: int) -> list[str]:
        """Return the paths referenced only by versions before ``oldest_needed``. The table's owner may delete them."""
        versions = map(self.version, range(oldest_needed + 1))
        *expired, retained = (
            {*version.files, *version.outdated, *version.superseded}
            for version in versions
        )
        return [
            f"{self.path}/{name}" for name in sorted(set().union(*expired) - retained)
        ]

    def _scan(self, files: Collection[str], schema: StructType) -> DataFrame:
        paths = [storage.escape_glob(f"{self.path}/{file}") for file in sorted(files)]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if files else df.filter(F.lit(False))

    def _placed(self, files: Collection[str], schema: StructType) -> DataFrame:
        return self._scan(files, schema).selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        )

    def _current(
        self, version: TableVersion, files: Collection[str], schema: StructType
    ) -> DataFrame:
        """Read ``files`` with the ``ROW_POSITION_SCHEMA`` columns, applying the position deletes in ``version``."""
        df = self._placed(files, schema)
        delete_files = version.outdated_in(files)
        return self._join_places(df, delete_files, "left_anti") if delete_files else df

    def _join_places(
        self, rows: DataFrame, delete_files: PositionDeleteFiles, how: str
    ) -> DataFrame:
        positions_df = self._scan(delete_files, ROW_POSITION_SCHEMA).selectExpr(
            "xxhash64(_file) AS _listed_file", "_row AS _listed_row"
        )
        if (
            sum(sum(counts.values()) for counts in delete_files.values())
            <= BROADCAST_PLACES
        ):
            positions_df = F.broadcast(positions_df)
        return rows.join(
            positions_df,
            F.expr("xxhash64(_file) = _listed_file AND _row = _listed_row"),
            how,
        )

    def _relative(self, path: str) -> str:
        return path[len(self.path) + 1 :]

    def _piled_up_files(self, version: TableVersion) -> set[str]:
        by_size = sorted(version.files, key=version.files.get)
        totals = accumulate(version.files[name] for name in by_size)
        small_files = {
            name
            for name, total in zip(by_size, totals, strict=True)
            if total <= self.compact_bytes
        }
        return small_files if len(small_files) >= PILE_OF_FILES else set()

    def _key_range(self, schema: StructType) -> Column:
        bound = _to_range_bound(column(self.keys[0]), schema[self.keys[0]].dataType)
        return F.array(F.min(bound), F.max(bound))

    def _files_in_range(
        self, version: TableVersion, source_df: DataFrame, key_range: KeyRange | None
    ) -> set[str]:
        if not version.files:
            return set()
        min_key, max_key = (
            key_range or source_df.agg(self._key_range(version.schema)).first()[0]
        )
        return set() if min_key is None else version.files_within(min_key, max_key)

    def _places_matching(
        self, version: TableVersion, files: Collection[str], source_df: DataFrame
    ) -> DataFrame:
        """Return the positions of rows in ``files`` whose key is in ``source_df``. Only the key columns are read."""
        keys_df = source_df.select(*map(column, self.keys))
        if files and all(name in version.ranges for name in files):
            min_keys, max_keys = zip(
                *(version.ranges[name] for name in files), strict=True
            )
            bound = _to_range_bound(
                column(self.keys[0]), version.schema[self.keys[0]].dataType
            )
            keys_df = keys_df.filter(bound.between(min(min_keys), max(max_keys)))
        join_key = struct_of(self.keys).alias("key")
        target_df = self._current(version, files, version.schema).select(
            join_key, *ROW_POSITION_SCHEMA.names
        )
        return target_df.join(
            keys_df.select(join_key).distinct(), "key", "left_semi"
        ).drop("key")

    def _files_to_rewrite(
        self, version: TableVersion, update_counts: Mapping[str, int]
    ) -> set[str]:
        """Return the updated files, or none if their fraction of deleted rows would stay within ``outdated_share``."""
        if update_counts and self.outdated_share:
            existing_deletes = version.outdated_counts()
            total_deletes = sum(
                count + existing_deletes[name] for name, count in update_counts.items()
            )
            if (
                total_deletes
                <= self.outdated_share
                * self._scan(update_counts, version.schema).count()
            ):
                return set()
        return set(update_counts)

    def _store(self, rows: DataFrame) -> str:
        directory = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{directory}")
        return directory

    def _write(self, rows: DataFrame) -> WrittenFiles:
        """Write ``rows`` to new data files and return the size and key range of each non-empty file."""
        directory = f"{self.path}/{self._store(rows)}"
        schema = rows.schema.toNullable()
        written_df = self.spark.read.schema(schema).parquet(
            storage.escape_glob(directory)
        )
        by_file = written_df.groupBy(
            F.struct("_metadata.file_path", "_metadata.file_size").alias("_metadata")
        )
        stats_df = by_file.agg(self._key_range(schema).alias("range"))
        file_stats = stats_df.select(
            storage.source_file(), "_metadata.file_size", "range"
        ).collect()
        return {
            self._relative(path): (size, key_range)
            for path, size, key_range in file_stats
        }

    def _commit(self, version: TableVersion, new_files: WrittenFiles) -> None:
        """Commit ``version`` to the journal with ``new_files`` added to its existing files."""
        files = dict(version.files)
        ranges = {
            name: version.ranges[name] for name in files if name in version.ranges
        }
        for name, (size, key_range) in new_files.items():
            files[name], ranges[name] = size, key_range
        entry = {
            "files": files,
            "ranges": {self.keys[0]: ranges},
            "schema": version.schema.jsonValue(),
            "progress": version.progress,
            "outdated": version.outdated,
            "superseded": version.superseded,
        }
        self._journal.put(version.number, entry)


def _count_positions_by_file(
    positions_df: DataFrame, files: Collection[str]
) -> dict[str, int]:
    """Count row positions per file. Relies on Spark's output file names being unique across directories."""
    by_name = {file.rpartition("/")[2]: file for file in files}
    return {
        by_name[name]: count
        for name, count in positions_df.groupBy("_file").count().collect()
    }


def _to_range_bound(key: Column, data_type: DataType) -> Column:
    """Map ``key`` to a short, JSON-serializable, non-decreasing bound. Unsupported types map to a constant."""
    if isinstance(data_type, IntegralType):
        return F.coalesce(key.cast("long"), F.lit(-(2**63)))
    if isinstance(data_type, DateType | TimestampNTZType):
        return F.coalesce(F.unix_date(key.cast("date")), F.lit(-(2**31)))
    if data_type == StringType():
        return F.coalesce(
            F.hex(F.substring(key, 1, KEY_RANGE_PREFIX_LENGTH)), F.lit("")
        )
    return F.lit(0)
