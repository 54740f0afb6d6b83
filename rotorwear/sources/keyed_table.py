"""A merge-on-read Parquet table that supports upserts and exposes the latest row per key."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from rotorwear.functions.clock import to_day
from rotorwear.schemas import Columns, to_ddl
from rotorwear.session import create_local_relation
from rotorwear.sources import files

_METADATA_COLUMNS = {"_version": "bigint", "_removed": "boolean"}


class Partitioning(NamedTuple):
    """A partition spec that derives a non-null partition ``number`` from a subset of the key ``columns``."""

    columns: Sequence[str]
    number: Callable[[], Column]


def partition_by_day(time_column: str) -> Partitioning:
    """Partition by calendar day, numbered as days since the Unix epoch."""
    return Partitioning(
        [time_column], lambda: coalesce(unix_date(to_day(time_column)), lit(0))
    )


def partition_by_hash(*keys: str, buckets: int = 64) -> Partitioning:
    """Hash-partition keys evenly into a fixed number of buckets."""
    return Partitioning(keys, lambda: pmod(xxhash64(*keys), lit(buckets)))


class _Generation(NamedTuple):
    """Table state since a compaction: its version, the generation that wrote each partition, and later deltas."""

    number: int
    version: int | None
    partitions: dict[int, int]
    changes: list[str]

    @property
    def last_version(self) -> int | None:
        return (
            int(files.base_name(self.changes[-1]).split("-")[0])
            if self.changes
            else self.version
        )


@dataclass(frozen=True)
class KeyedTable:
    """Upserts on plain Parquet, with cost proportional to the size of the change rather than the table.

    Each upsert writes only its own rows to a delta directory named after the caller's ``version``, and
    reads return the latest row per key. A delta becomes visible only once its write completes, so
    interrupted upserts are ignored and retries are idempotent.

    After ``compact_every`` upserts, the deltas are compacted into the affected partitions (hash buckets
    of the keys by default). Each compaction starts a new generation whose manifest records the location
    of every partition; unaffected partitions are not rewritten. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Columns
    keys: Sequence[str]
    partitioning: Partitioning | None = None
    compact_every: int = 32

    def last_version(self) -> int | None:
        """Return the latest committed version, or None for a new table."""
        return self._current().last_version

    def has_version(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def next_version(self) -> int:
        """Return the next version number, for callers that do not track their own."""
        latest_version = self.last_version()
        return 0 if latest_version is None else latest_version + 1

    def read(
        self, matching: DataFrame | None = None, first_partition: int | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``matching``.

        ``matching`` holds a subset of the key columns. If it includes the partition columns, other partitions are
        pruned. Partitions before ``first_partition`` are also pruned. Filters on key columns are pushed down.
        """
        current = self._current()
        partitioning = self._partitioning
        partition_ids = {
            part
            for part in current.partitions
            if first_partition is None or part >= first_partition
        }
        if (
            partition_ids
            and matching is not None
            and set(partitioning.columns) <= set(matching.columns)
        ):
            partition_ids &= self._partitions_of(matching)
        df = self._merged(current, partition_ids, matching)
        return (
            df
            if first_partition is None
            else df.filter(partitioning.number() >= first_partition)
        )

    def last_change(self) -> DataFrame:
        """Return the rows inserted or updated by the latest committed upsert."""
        current = self._current()
        folder = self._change_folder(
            current.number if current.changes else current.number - 1,
            current.last_version,
        )
        return self._scan([folder]).filter(~col("_removed")).select(*self.columns)

    def upsert(self, version: int, df: DataFrame, remove: Column | None = None) -> None:
        """Upsert ``df``, deleting keys where ``remove`` is true. No-op if ``version`` is already committed.

        Versions must be strictly increasing, and keys must be unique within each upsert.
        """
        current = self._current()
        if current.last_version is not None and current.last_version >= version:
            return
        folder = self._change_folder(current.number, version)
        files.overwriting(
            self._stamped(df, version, remove).sortWithinPartitions(*self.keys)
        ).parquet(folder)
        if len(current.changes) >= self.compact_every:
            self._compact(current._replace(changes=[*current.changes, folder]))

    @property
    def _partitioning(self) -> Partitioning:
        return self.partitioning or partition_by_hash(*self.keys)

    def _compact(self, current: _Generation) -> None:
        affected_parts = self._partitions_of(self._scan(current.changes))
        next_gen = current.number + 1
        df = self._stamped(
            self._merged(current, affected_parts & current.partitions.keys()),
            current.last_version,
        )
        rebalanced_df = df.withColumn("part", self._partitioning.number()).hint(
            "rebalance", "part"
        )
        writer = files.overwriting(
            rebalanced_df.sortWithinPartitions("part", *self.keys)
        )
        writer.option("partitionOverwriteMode", "static").partitionBy("part").parquet(
            f"{self._folder(next_gen)}/rows"
        )

        partitions = {
            part: generation
            for part, generation in current.partitions.items()
            if part not in affected_parts
        }
        for folder in files.glob_paths(
            self.spark, f"{self._folder(next_gen)}/rows/part=*"
        ):
            partitions[int(folder.rpartition("=")[2])] = next_gen
        manifest_json = json.dumps(
            {"version": current.last_version, "partitions": list(partitions.items())}
        )
        files.overwriting(
            create_local_relation(
                self.spark, [(manifest_json,)], "value string"
            ).coalesce(1)
        ).text(self._manifest(next_gen))

    def _merged(
        self,
        current: _Generation,
        parts: Collection[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        compacted_paths = [
            f"{self._folder(current.partitions[part])}/rows/part={part}"
            for part in parts
        ]
        if not compacted_paths and not current.changes:
            return create_local_relation(self.spark, [], to_ddl(self.columns))
        df = self._scan([*compacted_paths, *current.changes])
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(current.changes) + bool(compacted_paths) > 1:
            payload = struct(
                "_removed", *[name for name in self.columns if name not in self.keys]
            )
            latest_df = df.groupBy(*self.keys).agg(
                max_by(payload, "_version").alias("_newest")
            )
            df = latest_df.select(*self.keys, "_newest.*")
        return df.filter(~col("_removed")).select(*self.columns)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.columns, **_METADATA_COLUMNS}))
        return reader.option("recursiveFileLookup", True).parquet(*folders)

    def _stamped(
        self, df: DataFrame, version: int, remove: Column | None = None
    ) -> DataFrame:
        typed_columns = [col(name).cast(dtype) for name, dtype in self.columns.items()]
        is_removed = lit(False) if remove is None else remove
        return df.select(
            *typed_columns,
            lit(version).cast("bigint").alias("_version"),
            is_removed.alias("_removed"),
        )

    def _partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition numbers in ``df``. The result is bounded by the number of days or buckets."""
        keys_df = df.select(
            *[col(name).cast(self.columns[name]) for name in self._partitioning.columns]
        )
        return {
            part
            for (part,) in keys_df.select(self._partitioning.number())
            .distinct()
            .collect()
        }

    def _current(self) -> _Generation:
        """Find the latest generation by exponential search, without listing older generations."""
        generation, step = 0, 1
        while step:
            if files.is_write_complete(self.spark, self._manifest(generation + step)):
                generation, step = generation + step, 2 * step
            else:
                step //= 2
        manifest = {"version": None, "partitions": []}
        if generation:
            (manifest_path,) = files.glob_paths(
                self.spark, f"{self._manifest(generation)}/part-*"
            )
            manifest = json.loads(files.read_first_line(self.spark, manifest_path))
        change_folders = files.list_complete_folders(
            self.spark, f"{self._folder(generation)}/*-changes"
        )
        return _Generation(
            generation,
            manifest["version"],
            dict(manifest["partitions"]),
            change_folders,
        )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:06d}"

    def _manifest(self, generation: int) -> str:
        return f"{self._folder(generation)}/manifest"

    def _change_folder(self, generation: int, version: int) -> str:
        return f"{self._folder(generation)}/{version:019d}-changes"
