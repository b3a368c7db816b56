"""Versioned Parquet tables with atomic partition-level updates.

Spark's built-in partition overwrite deletes files that readers may be using, and an interrupted
job leaves a mix of old and new data. Here every write goes to a new folder, and a small versioned
manifest, written last, lists the folders that make up the table. Nothing is ever deleted.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote, unquote_plus
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pmod, url_encode, xxhash64
from pyspark.sql.types import StructType

from shelfcast.columns import SERIES_KEY
from shelfcast.session import MAX_FILE_WRITERS_SETTING, SESSION_SETTINGS
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import materialize

MAX_FOLDERS_PER_PARTITION = 16
SERIES_BUCKETS = 32

_PARTITION_COLUMN = "part"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each open file buffers one row group in memory.
_FILE_OPTIONS = {"parquet.block.size": str(16 << 20), "compression": "zstd"}

CommitMetadata = Mapping[str, Any]


def write_partitions(
    rows: DataFrame, partition: Column, root: Location, **file_options: str
) -> dict[str, str]:
    """Write ``rows`` to a new folder and return each partition's path relative to ``root``."""
    batch_folder = f"data/{uuid4().hex}"
    output_df = rows.withColumn(_PARTITION_COLUMN, url_encode(partition.cast("string")))
    writer = output_df.write.options(**_FILE_OPTIONS | file_options).partitionBy(
        _PARTITION_COLUMN
    )
    with _enable_concurrent_writers(rows.sparkSession):
        writer.parquet((root / batch_folder).path)
    partition_paths = {}
    for name in (root / batch_folder).names():
        column, _, value = name.partition("=")
        if column == _PARTITION_COLUMN:
            value = (
                "" if value == _HIVE_DEFAULT_PARTITION else unquote_plus(unquote(value))
            )
            partition_paths[value] = f"{batch_folder}/{name}"
    return partition_paths


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, even in sessions not from ``build_session``.

    Otherwise each task sorts all its rows by partition, spilling many times the output file size.
    """
    if int(spark.conf.get(MAX_FILE_WRITERS_SETTING)) > 0:
        yield
        return
    spark.conf.set(MAX_FILE_WRITERS_SETTING, SESSION_SETTINGS[MAX_FILE_WRITERS_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)


@dataclass(frozen=True)
class Version:
    """A committed table snapshot; version 0 is the state before the first write."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A partitioned table with atomic commits, for one writer and any number of readers.

    ``partition`` is the partition expression. It must be non-null and have low cardinality, such
    as a store or calendar period. A commit can include job progress metadata in ``notes``, which
    is committed atomically with its rows. ``file_options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column,
        file_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.partition = partition.cast("string")
        self._file_options = file_options or {}

    def version(self) -> Version:
        """Return the latest committed version."""
        manifest_folder = self.root / "versions"
        names = [name for name in manifest_folder.names() if name.endswith(".json")]
        return (
            Version(**json.loads((manifest_folder / names[-1]).read_text()))
            if names
            else Version()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version().number > 0

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later commits."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been committed at {self.root.path}")
        selected = version.folders if partitions is None else set(partitions)
        folders = sorted(
            folder for name in selected for folder in version.folders.get(name, [])
        )
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*((self.root / folder).path for folder in folders))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            name for (name,) in rows.select(self.partition).distinct().collect()
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not already exist."""
        if not self.exists():
            self.overwrite(rows)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``partitions``."""
        base_version = self.version()
        partition_paths = write_partitions(
            rows, self.partition, self.root, **self._file_options
        )
        folders = {name: [] for name in partitions}
        folders.update({name: [path] for name, path in partition_paths.items()})
        self._commit(base_version, rows.schema, folders, notes)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``rows``, compacting only partitions that exceed ``MAX_FOLDERS_PER_PARTITION``."""
        base_version = self.version()
        partition_paths = write_partitions(
            rows, self.partition, self.root, **self._file_options
        )
        folders = {
            name: [*base_version.folders.get(name, []), path]
            for name, path in partition_paths.items()
        }
        self._commit(base_version, rows.schema, folders, notes)
        to_compact = [
            name for name in folders if len(folders[name]) > MAX_FOLDERS_PER_PARTITION
        ]
        if to_compact:
            self.overwrite(self.read(to_compact))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite only the partitions affected by ``changes`` as ``merge_fn(existing, changes)``."""
        if not self.exists():
            self.overwrite(merge_fn(changes.limit(0), changes), notes=notes)
            return
        changes = materialize(changes)
        affected_partitions = self.partitions_of(changes)
        if affected_partitions:
            self.overwrite(
                merge_fn(self.read(affected_partitions), changes),
                affected_partitions,
                notes,
            )

    def upsert(self, rows: DataFrame, key: list[str]) -> None:
        """Insert ``rows``, replacing existing rows that have the same ``key``."""

        def replace_matching_rows(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df.hint("merge"), key, "left_anti")
            )

        self.merge(rows, replace_matching_rows)

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest version, for cleanup by a retention policy."""
        active_folders = {
            folder for folders in self.version().folders.values() for folder in folders
        }
        return [
            (self.root / f"data/{batch}/{name}").path
            for batch in (self.root / "data").names()
            for name in (self.root / f"data/{batch}").names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
            and f"data/{batch}/{name}" not in active_folders
        ]

    def _commit(
        self,
        base_version: Version,
        schema: StructType,
        folders: Mapping[str, list[str]],
        notes: CommitMetadata | None,
    ) -> None:
        new_version = Version(
            number=base_version.number + 1,
            schema=schema.jsonValue(),
            folders={**base_version.folders, **folders},
            notes={**base_version.notes, **(notes or {})},
        )
        (self.root / f"versions/{new_version.number:010d}.json").create_text(
            json.dumps(asdict(new_version))
        )


class SeriesTable(VersionedTable):
    """A table hash-partitioned by series key, so an update rewrites only the affected buckets.

    Tables with the same ``num_buckets`` assign a given series to the same partition name.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = SERIES_BUCKETS
    ) -> None:
        bucket = pmod(xxhash64(*SERIES_KEY), lit(num_buckets))
        suffix = f"-of-{num_buckets}"
        super().__init__(spark, path, concat(bucket.cast("string"), lit(suffix)))
        if not all(name.endswith(suffix) for name in self.version().folders):
            raise ValueError(f"the table in {path} does not have {num_buckets} buckets")

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rebalance by bucket before overwriting to avoid writing one file per task and bucket."""
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        super().overwrite(rebalanced_df.drop(_PARTITION_COLUMN), partitions, notes)
