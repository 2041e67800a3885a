"""Versioned output tables with atomic commits.

Spark's ``overwrite`` deletes the old output before the new output exists, and ``append`` makes
files visible one at a time. Here each write goes to a new versioned directory, and a small commit
file then lists the directories that make up the table::

    user_activity/
        _commits/00000002.json
        00000001-4f.../part-*.csv      superseded
        00000002-9a.../part-*.csv      current

Directories from earlier jobs are never deleted; ``superseded`` lists those that can be expired.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from claque.sources import files
from claque.sources.csv import csv_writer, round_trip_csv_reader
from claque.sources.dataset import create_empty_df

LATEST = "latest"

_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
_PARTITION_COLUMN = "filed_under"
_WRITE_DIR_PATTERN = re.compile(r"(?P<version>\d{8})-[0-9a-f]{32}")


class IdempotencyKey(NamedTuple):
    """Identifies a write so that it is applied exactly once, even when retried.

    ``number`` must increase monotonically for each source, like a streaming batch ID.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, int] = field(default_factory=dict)


class Table:
    """A snapshot of a Parquet table taken at construction, plus this instance's own writes.

    A table supports one writer at a time. If another writer commits first, the stale instance
    raises ``FileExistsError`` instead of overwriting that commit. ``partition`` is the expression
    to partition by, and must evaluate to a date, number or simple string.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self.partition = partition
        self._written: list[files.OwnFolder] = []
        self._head = _Commit()
        if commits := files.list_names(spark, f"{path}/_commits"):
            self._head = _Commit(
                **files.read_json(spark, f"{path}/_commits/{commits[-1]}")
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head.version > 0

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the write with this idempotency key is already committed."""
        return (
            self._head.receipts.get(idempotency_key.source, -1)
            >= idempotency_key.number
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories, optionally filtered to the given partitions."""
        return [
            f"{self.path}/{folder}"
            for folder in self._head.folders
            if partitions is None or _get_partition_value(folder) in partitions
        ]

    def superseded(self) -> list[str]:
        """Return the replaced or uncommitted directories that contain no current data."""
        active_dirs, candidates = _get_write_dirs(self._head), []
        for name in files.list_names(self.spark, self.path):
            match = _WRITE_DIR_PATTERN.fullmatch(name)
            if match and int(match["version"]) <= self._head.version:
                has_active_partitions = (
                    name in active_dirs and name not in self._head.folders
                )
                candidates += (
                    self._partition_folders(name) if has_active_partitions else [name]
                )
        current_dirs = set(self._head.folders)
        return [
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in current_dirs
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        partition_values = df.select(self.partition.cast("string")).distinct()
        return [value for (value,) in partition_values.collect()]

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value to avoid small files; large partitions are split."""
        keyed_df = df.withColumn(_PARTITION_COLUMN, self.partition)
        return keyed_df.hint("rebalance", _PARTITION_COLUMN).drop(_PARTITION_COLUMN)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. The result stays readable through one more commit."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been published at {self.path}")
        if folders := self.folders(partitions):
            return self._reader().schema(self._schema()).load(folders)
        return create_empty_df(self.spark, self._schema())

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema, [], None)

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._change(df, idempotency_key, kept=[])

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append ``df`` to the table."""
        self._require_same_columns(df)
        self._change(df, idempotency_key, kept=self._head.folders)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other files untouched."""
        self._require_same_columns(df)
        retained_dirs = [
            folder
            for folder in self._head.folders
            if _get_partition_value(folder) not in partitions
        ]
        self._change(df, idempotency_key, retained_dirs)

    def compact(self, most_folders: int = 50) -> None:
        """Compact partitions that are fragmented across more than ``most_folders`` directories."""
        dir_counts = Counter(map(_get_partition_value, self._head.folders))
        if fragmented := [
            name for name, count in dir_counts.items() if count > most_folders
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def remove_own_superseded(self) -> None:
        """Immediately delete the superseded directories written by this instance."""
        self._remove_own_except(_get_write_dirs(self._head))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Snappy, Spark's default, only compresses repeated bytes and barely shrinks tokens and IDs.
        codec = self.spark.conf.get(_CODEC_CONFIG_KEY, "zstd")
        return df.write.format("parquet").option("compression", codec)

    def _change(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None, kept: list[str]
    ) -> None:
        if idempotency_key and self.has(idempotency_key):
            return
        if self.partition is None and any(
            map(_get_partition_value, self._head.folders)
        ):
            raise ValueError(
                f"{self.path} is partitioned; open it with its partition to change it"
            )
        previous_commit = self._head
        self._commit(df.schema, kept + self._write(df), idempotency_key)
        # Streaming jobs overwrite tables repeatedly, so clean up this instance's older versions.
        self._remove_own_except(
            _get_write_dirs(previous_commit) | _get_write_dirs(self._head)
        )

    def _remove_own_except(self, retained_dirs: set[str]) -> None:
        for folder in [
            folder for folder in self._written if folder.name not in retained_dirs
        ]:
            folder.remove()
            self._written.remove(folder)

    def _require_same_columns(self, df: DataFrame) -> None:
        input_schema = df.schema.simpleString()
        table_schema = self._schema().simpleString() if self.exists() else input_schema
        if input_schema != table_schema:
            raise ValueError(f"{self.path} holds {table_schema}, not {input_schema}")

    def _schema(self) -> StructType:
        return StructType.fromJson(self._head.schema)

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{write_dir}")
        ]

    def _write(self, df: DataFrame) -> list[str]:
        folder = files.OwnFolder(self.spark, self.path, f"{self._head.version + 1:08d}")
        if self.partition is None:
            writer = self._writer(df)
        else:
            writer = self._writer(df.withColumn(_PARTITION_COLUMN, self.partition))
            writer = writer.partitionBy(_PARTITION_COLUMN)
        try:
            writer.save(folder.path)
        except Exception:
            folder.remove()
            raise
        self._written.append(folder)
        return (
            [folder.name]
            if self.partition is None
            else self._partition_folders(folder.name)
        )

    def _commit(
        self,
        schema: StructType,
        folders: list[str],
        idempotency_key: IdempotencyKey | None,
    ) -> None:
        applied_keys = self._head.receipts | dict(
            [idempotency_key] if idempotency_key else []
        )
        commit = _Commit(
            self._head.version + 1, schema.jsonValue(), folders, applied_keys
        )
        commit_path = f"{self.path}/_commits/{commit.version:08d}.json"
        files.create_json(self.spark, commit_path, asdict(commit))
        self._head = commit


class CsvTable(Table):
    """A table stored as CSV files with headers, for consumers outside Spark."""

    def _reader(self) -> DataFrameReader:
        return round_trip_csv_reader(self.spark)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return csv_writer(df)


class Report(CsvTable):
    """A CSV table that also keeps a copy of its current snapshot at the fixed path ``latest``.

    The copy is swapped in with two renames. The path is missing between them, but never contains
    mixed versions. The previous copy becomes another superseded directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.latest = f"{path}/{LATEST}"
        self._own_copy: files.OwnFolder | None = None

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table, then its ``latest`` copy. ``df`` is evaluated once per write."""
        super().replace(df, idempotency_key)
        staging_dir = self._version_folder()
        self._writer(df).save(staging_dir.path)
        self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: files.OwnFolder) -> None:
        if files.exists(self.spark, self.latest):
            files.move(
                self.spark, self.latest, (self._own_copy or self._version_folder()).path
            )
        files.move(self.spark, staging_dir.path, self.latest)
        if self._own_copy:
            self._own_copy.remove()
        self._own_copy = staging_dir

    def _version_folder(self) -> files.OwnFolder:
        return files.OwnFolder(self.spark, self.path, f"{self._head.version:08d}")


class BulkReport(Report):
    """A report too large to write twice, whose current snapshot is stored only at ``latest``.

    A failed write leaves the previous data in place. A crash between the two renames leaves the
    path missing until the report is published again.
    """

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with ``df``."""
        with self._version_folder() as staging_dir:
            self._writer(df).save(staging_dir.path)
            self._commit(df.schema, [LATEST], idempotency_key)
            self._swap_in(staging_dir)


def resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return a published table's current data directories, or the path itself for plain files."""
    table = Table(spark, path)
    return table.folders() if table.exists() else [path]


def _get_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _get_write_dirs(commit: _Commit) -> set[str]:
    return {folder.partition("/")[0] for folder in commit.folders}
