"""Upserts and SCD Type 2 history for the channel dimension table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct, timestamp_seconds, when

from airtally.config import DEFAULTS, Config
from airtally.functions.periods import split_time_at_days
from airtally.operators.groups import greatest_row
from airtally.operators.sequences import detect_changes, with_next_time
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import scratch_path
from airtally.sources.tables import StoredTable, overwrite_table

DELETE = "delete"

# The first two columns determine a channel's latest record; the rest are the payload.
_STATE_COLUMNS = ["changed_at", "update_id", "change_kind", "name", "language"]

# Sentinel for an unknown start time, so that initial snapshot rows sort before all updates.
_MIN_TIMESTAMP_SECONDS = -(10**12)


def channel_upsert(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Apply inserts, name and language updates, and deletes to the stored channel table.

    A new table is initialised from ``channels``. Updates are merged in two batches: those from
    before the previous run date, then the rest. Returns the channels that are not deleted.
    """
    inputs = open_inputs(spark, source)
    channel_table = StoredTable(spark, output or scratch_path(spark, "channels"))
    if not channel_table.exists():
        channel_table.replace(inputs.channels)
    for batch_range in split_time_at_days([config.days_back(config.run_interval_days)]):
        merge_updates(
            channel_table,
            inputs.channel_updates.filter(batch_range.holds("changed_at")),
        )
    return current_channels(channel_table)


def merge_updates(channel_table: StoredTable, updates: DataFrame) -> None:
    """Upsert a batch of updates, keeping the latest record for each channel.

    A deleted channel is kept as a tombstone, so an older, late-arriving update cannot restore it.
    The merge is therefore idempotent and independent of batch order.
    """

    def get_latest_records(existing: DataFrame, batch: DataFrame) -> DataFrame:
        records = existing.unionByName(batch, allowMissingColumns=True)
        return greatest_row(records, ["channel_id"], _STATE_COLUMNS)

    channel_table.merge(
        greatest_row(updates, ["channel_id"], _STATE_COLUMNS), get_latest_records
    )


def current_channels(channel_table: StoredTable) -> DataFrame:
    """Return the non-deleted channels, each with the id of its latest update, if any."""
    active_channels = channel_table.read().filter(
        ~col("change_kind").eqNullSafe(DELETE)
    )
    last_update_id = col("update_id").alias("last_update_id")
    return active_channels.select("channel_id", "name", "language", last_update_id)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by channel and timestamp, keeping the highest ``update_id``."""
    return greatest_row(updates, ["channel_id", "changed_at"], _STATE_COLUMNS[1:])


def channel_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each channel's name and language.

    ``valid_from`` is null for versions from the initial snapshot. ``valid_to`` is exclusive, and
    null for the current version. No-op updates do not create a new version.
    """
    inputs = open_inputs(spark, source)
    min_timestamp = timestamp_seconds(lit(_MIN_TIMESTAMP_SECONDS))
    attributes = struct("name", "language")
    snapshot = inputs.channels.select(
        "channel_id", min_timestamp.alias("changed_at"), attributes.alias("state")
    )
    updates = deduplicate_updates(inputs.channel_updates).select(
        "channel_id",
        "changed_at",
        when(col("change_kind") != DELETE, attributes).alias("state"),
    )
    changes = detect_changes(
        snapshot.unionByName(updates), ["channel_id"], "changed_at", "state"
    )
    is_not_deleted = col("state").isNotNull()
    history = (
        with_next_time(
            changes.drop("previous"),
            ["channel_id"],
            "changed_at",
            counted=is_not_deleted,
        )
        .filter(is_not_deleted)
        .select(
            "channel_id",
            col("running_count").cast("int").alias("version_no"),
            "state.*",
            nullif("changed_at", min_timestamp).alias("valid_from"),
            col("next_time").alias("valid_to"),
        )
    )
    return overwrite_table(history, output or scratch_path(spark, "channel-history"))
