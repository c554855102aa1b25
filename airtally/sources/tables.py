"""Plain Parquet tables with atomic writes.

Overwriting a folder in place deletes the old data before the new data is durable. Instead, each
write is staged in a location that Parquet readers ignore, committed with a small versioned
manifest, and only then renamed into place::

    history/run_date=2024-04-01/part-....parquet
    history/_manifests/000000002.json
    history/_retired/w3f9.../replaced/run_date=2024-04-01/part-....parquet

A job interrupted before its commit leaves the table unchanged. If it is interrupted during the
swap, ``read`` already returns the new rows and the next write completes the renames. The manifest
also tracks applied loads and micro-batches, which makes replays idempotent. Concurrent writers are
not supported.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airtally.sources.files import Folder, OwnFile, UniqueFolder, StagedSwap
from airtally.sources.scratch import materialize

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""


class ChangeId(NamedTuple):
    """Idempotency key for a write. Numbers must increase monotonically for each name."""

    name: str
    number: int = 0


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    writes_by_partition: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    last_write: str | None = None
    last_replaced: list[str] = field(default_factory=list)

    def has(self, change: ChangeId | None) -> bool:
        return (
            change is not None
            and self.applied.get(change.name, -math.inf) >= change.number
        )


def _partition_of(entry: str) -> str:
    """Return the partition of an entry: a partition folder or an unpartitioned table's file."""
    return entry if "=" in entry else _UNPARTITIONED


def _is_in_partitions(entry: str, partitions: set[str] | None) -> bool:
    return partitions is None or _partition_of(entry) in partitions


def _list_data_entries(folder: Folder) -> set[str]:
    return {name for name in folder.names() if "=" in name or name.endswith(".parquet")}


class StoredTable:
    """A Parquet table, optionally partitioned by one date or integer column.

    Writes shuffle by the partition column. Pass ``gathered=True`` to skip the shuffle when each
    table partition's rows are already clustered into as few tasks as possible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._folder = Folder(spark, self.path)
        self._manifests = self._folder / "_manifests"
        self._own_writes: set[str] = set()
        self._own_manifests: list[OwnFile] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().schema is not None

    def has(self, change: ChangeId | None) -> bool:
        """Return whether the change has already been applied."""
        return self._manifest().has(change)

    def last_applied(self, name: str) -> int | None:
        """Return the last applied change number for ``name``, if any."""
        return self._manifest().applied.get(name)

    def partitions(self) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return sorted(
            name.partition("=")[2] for name in self._manifest().writes_by_partition
        )

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Collect the distinct partition values in ``rows``: one per folder, such as a day."""
        values_df = rows.select(col(self.partition_by).cast("string")).distinct()
        return [row[0] for row in values_df.collect()]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current table, optionally restricted to the given partitions."""
        return self._read_folders(
            None if partitions is None else self._folder_names(partitions)
        )

    def replace(
        self, rows: DataFrame, change: ChangeId | None = None, gathered: bool = False
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, change, replaces=lambda name: True, gathered=gathered)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        change: ChangeId | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving all others untouched."""
        target_partitions = self._folder_names(partitions)
        self._write(rows, change, replaces=lambda name: name in target_partitions)

    def append(
        self, rows: DataFrame, change: ChangeId | None = None, gathered: bool = False
    ) -> None:
        """Append ``rows`` without rewriting existing files."""
        self._write(rows, change, replaces=lambda name: False, gathered=gathered)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: ChangeId | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_fn(existing rows, rows)``."""
        manifest = self._settled_manifest()
        if manifest.has(change):
            return
        if manifest.schema is None:
            self.replace(rows, change)
        elif self.partition_by is None:
            self.replace(merge_fn(self.read(), rows), change)
        else:
            rows = materialize(rows)
            partitions = self.partitions_of(rows)
            self.replace_partitions(
                merge_fn(self.read(partitions), rows), partitions, change
            )

    def accumulate(
        self,
        rows: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        change: ChangeId | None = None,
    ) -> None:
        """Incrementally update an aggregate table. ``agg_fn`` must re-aggregate its own output."""
        self.merge(
            agg_fn(rows),
            lambda old_df, new_df: agg_fn(old_df.unionByName(new_df)),
            change,
        )

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table, using null-safe equality.

        Only the partitions present in ``rows`` are scanned, so the key must determine the
        partition. ``rows`` is evaluated more than once and should be materialized.
        """
        if not self.exists():
            return rows
        existing_df = self.read(self.partitions_of(rows) if self.partition_by else None)
        existing_df = existing_df.select(
            *(col(name).alias(f"stored_{name}") for name in key)
        )
        join_cond = [col(name).eqNullSafe(col(f"stored_{name}")) for name in key]
        # Semi join first so a small batch is broadcast and the existing rows are not shuffled.
        return rows.join(
            existing_df.join(rows, join_cond, "semi").distinct(), join_cond, "anti"
        )

    def insert_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        change: ChangeId | None = None,
        gathered: bool = False,
    ) -> None:
        """Append the rows whose key is not in the table, leaving existing rows unchanged."""
        if self._settled_manifest().has(change):
            return
        if self.exists():
            self.append(self.unseen(materialize(rows), key), change)
        else:
            self.append(rows, change, gathered)

    def compact(
        self,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_writes: int = 50,
    ) -> None:
        """Rewrite partitions with more than ``max_writes`` writes, applying ``compact_fn``."""
        partition_writes = self._settled_manifest().writes_by_partition
        if fragmented := {
            name for name, ids in partition_writes.items() if len(ids) > max_writes
        }:
            compacted_df = compact_fn(self._read_folders(fragmented))
            self._write(compacted_df, None, replaces=lambda name: name in fragmented)

    def record(self, change: ChangeId) -> None:
        """Mark a change as applied without modifying any data."""
        self._commit(self._settled_manifest(), change)

    def unused_folders(self) -> list[str]:
        """List folders left by overwritten or interrupted writes, for retention cleanup."""
        staged = self._folder / StagedSwap.STAGED
        retired = self._folder / StagedSwap.RETIRED
        paths = [
            f"{folder.path}/{name}"
            for folder in (staged, retired)
            for name in folder.names()
        ]
        return [
            path
            for path in paths
            if path != f"{staged.path}/{self._manifest().last_write}"
        ]

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Older versions are not needed and may be pruned."""
        names = self._manifests.names()
        return _Manifest(
            **json.loads(self._manifests.read_text(names[-1])) if names else {}
        )

    def _settled_manifest(self) -> _Manifest:
        """Load the manifest for a write, first completing any interrupted swap."""
        manifest = self._manifest()
        if swap := self._unfinished_swap(manifest):
            swap.exchange()
            swap.retire()
        return manifest

    def _unfinished_swap(self, manifest: _Manifest) -> StagedSwap | None:
        swap = StagedSwap(self._folder, manifest.last_write, manifest.last_replaced)
        return swap if manifest.last_write and swap.is_pending() else None

    def _folder_names(self, partitions: Iterable[object]) -> set[str]:
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        return {f"{self.partition_by}={value}" for value in values}

    def _read_folders(self, names: set[str] | None) -> DataFrame:
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table is stored in {self.path}")
        schema = StructType.fromJson(manifest.schema)
        entries_by_base = {self.path: _list_data_entries(self._folder)}
        if swap := self._unfinished_swap(manifest):
            entries_by_base[self.path] -= swap.still_outgoing()
            entries_by_base[swap.incoming.path] = _list_data_entries(swap.incoming)
        dfs = [
            self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, entries in entries_by_base.items()
            if (
                paths := [
                    f"{base}/{e}"
                    for e in sorted(entries)
                    if _is_in_partitions(e, names)
                ]
            )
        ]
        if not dfs:
            nulls = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(1).select(*nulls).limit(0)
        return reduce(DataFrame.union, dfs).select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        change: ChangeId | None,
        replaces: Callable[[str], bool],
        gathered: bool = False,
    ) -> None:
        manifest = self._settled_manifest()
        existing_entries = _list_data_entries(self._folder)
        if manifest.has(change):
            return
        if manifest.schema is None and existing_entries:
            raise FileExistsError(
                f"{self.path} holds Parquet files that belong to no stored table"
            )
        partition_writes = manifest.writes_by_partition
        replaced = {
            p: partition_writes.pop(p) for p in list(partition_writes) if replaces(p)
        }
        replaced_writes = {write_id for ids in replaced.values() for write_id in ids}

        staging = UniqueFolder(self.spark, f"{self.path}/{StagedSwap.STAGED}", "w")
        manifest.schema, manifest.last_write = rows.schema.jsonValue(), staging.name
        manifest.last_replaced = sorted(
            e for e in existing_entries if _partition_of(e) in replaced
        )
        swap = StagedSwap(self._folder, staging.name, manifest.last_replaced)
        self._write_files(rows, swap.incoming.path, gathered)
        for name in set(map(_partition_of, _list_data_entries(swap.incoming))):
            partition_writes.setdefault(name, []).append(staging.name)
        self._commit(manifest, change)

        swap.exchange()
        # Delete replaced files written by this instance so a long-running stream does not
        # accumulate them. Files from earlier runs are never deleted.
        if replaced_writes <= self._own_writes:
            staging.remove()
        else:
            swap.retire()
        self._own_writes.add(staging.name)

    def _write_files(self, rows: DataFrame, path: str, gathered: bool) -> None:
        if self.partition_by is None:
            rows.write.parquet(path)
            return
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
        output_df = rows if gathered else rows.hint("rebalance", self.partition_by)
        output_df = output_df.sortWithinPartitions(self.partition_by, *self.sort_by)
        output_df.write.partitionBy(self.partition_by).parquet(path)

    def _commit(self, manifest: _Manifest, change: ChangeId | None) -> None:
        manifest.version += 1
        if change is not None:
            manifest.applied[change.name] = change.number
        filename = f"{manifest.version:09}.json"
        manifest_json = json.dumps(asdict(manifest))
        self._own_manifests.append(self._manifests.create_text(filename, manifest_json))
        # Keep the previous manifest in case a concurrent reader has just listed it.
        if len(self._own_manifests) > 2:
            self._own_manifests.pop(0).remove()


def overwrite_table(
    rows: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, partition_by)
    table.replace(rows, gathered=gathered)
    return table.read()
