"""Merge-on-read upserts: writers append only changed rows, and readers take the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from airtally.operators.groups import greatest_row
from airtally.sources.tables import ChangeId, StoredTable

BUCKET = "bucket"
_NUM_BUCKETS = 16


def channel_bucket() -> Column:
    """Return the hash bucket of ``channel_id``, used to prune partitions in channel lookups."""
    return pmod(xxhash64("channel_id"), lit(_NUM_BUCKETS)).cast("int").alias(BUCKET)


class KeyedTable:
    """A stored table with one current row per ``key``. The key must determine the partition."""

    def __init__(self, table: StoredTable, key: Sequence[str]) -> None:
        self.table = table
        self.key = list(key)

    def upsert(self, df: DataFrame, change_id: ChangeId) -> None:
        """Insert or update rows by key. Periodic compaction removes superseded versions."""
        self.table.append(
            df.withColumn("version", lit(change_id.number).cast("long")), change_id
        )
        self.table.compact(self._newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.table.read()).drop("version")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Look up the latest rows. ``keys`` must be materialized and have the partition column."""
        versions = self.table.read(self.table.partitions_of(keys))
        return self._newest(versions.join(keys, self.key, "semi")).drop("version")

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versions.columns if name not in (*self.key, "version")
        ]
        return greatest_row(versions, self.key, ["version", *value_columns]).select(
            *versions.columns
        )
