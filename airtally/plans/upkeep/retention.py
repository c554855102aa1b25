"""Sample store retention: archive expired samples and purge deleted channels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import sum_or_zero
from airtally.functions.periods import utc_day
from airtally.operators.groups import greatest_row
from airtally.operators.salting import salted_join
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path
from airtally.sources.tables import ChangeId, StoredTable

log = logging.getLogger(__name__)

_ARCHIVAL_CHANGE_NAME = "archival"


def sample_store_purge(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Archive samples that scoring no longer needs and purge samples of deleted channels.

    ``output`` contains the ``samples`` and ``archive`` tables. A new store is initialized from
    ``stream_peeks``.
    """
    inputs = open_inputs(spark, source)
    output = output or scratch_path(spark, "store")
    table = StoredTable(spark, f"{output}/samples", "pulled_day")
    archive = StoredTable(spark, f"{output}/archive", "pulled_day")
    if not table.exists():
        table.replace(inputs.samples.withColumn("pulled_day", utc_day("pulled_at")))
    return purge_samples(table, archive, inputs.channel_updates, config)


def purge_samples(
    table: StoredTable, archive: StoredTable, updates: DataFrame, config: Config
) -> DataFrame:
    """Purge channels whose latest update is a delete, and archive days before the lookback window.

    Both tables are partitioned by ``pulled_day``, and only partitions that lose rows are rewritten.
    Samples with a null timestamp are never archived. Rerun an interrupted purge before adding more
    samples. Returns, per day, the rows ``erased`` in this run and the row and viewer totals
    ``archived`` and ``kept``.

    Replaced files from earlier runs are retired, not deleted. Erasure is complete only after the
    owner removes the directories listed in the logged warning.
    """
    latest = greatest_row(
        updates, ["channel_id"], ["changed_at", "update_id", "change_kind"]
    )
    deleted_ids = materialize(
        latest.filter(col("change_kind") == "delete").select("channel_id")
    )
    if not archive.exists():
        archive.replace(table.read([]))
    erased_counts = _purge_deleted_channels(table, deleted_ids).union(
        _purge_deleted_channels(archive, deleted_ids)
    )
    _archive_days_before(table, archive, str(config.days_back(config.lookback_days)))
    if unused := table.unused_folders() + archive.unused_folders():
        log.warning(
            "Remove these folders, which may still hold erased rows: %s",
            ", ".join(unused),
        )

    counts = erased_counts
    for name, stored_table in (("archived", archive), ("kept", table)):
        agg_exprs = count("*").alias(name), F.sum("viewers").alias(f"{name}_viewers")
        daily_totals = stored_table.read().groupBy("pulled_day").agg(*agg_exprs)
        counts = counts.unionByName(daily_totals, allowMissingColumns=True)
    measures = ("erased", "archived", "kept", "archived_viewers", "kept_viewers")
    return counts.groupBy("pulled_day").agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


def _purge_deleted_channels(table: StoredTable, deleted_ids: DataFrame) -> DataFrame:
    channel_counts = table.read().groupBy("pulled_day", "channel_id").count()
    erased_counts = materialize(
        channel_counts.join(deleted_ids, "channel_id")
        .groupBy("pulled_day")
        .agg(F.sum("count").alias("erased"))
    )
    if affected_days := table.partitions_of(erased_counts):
        samples = table.read(affected_days)
        retained = salted_join(samples, deleted_ids, ["channel_id"], "anti")
        table.replace_partitions(retained.select(*samples.columns), affected_days)
    return erased_counts


def _archive_days_before(
    table: StoredTable, archive: StoredTable, cutoff_day: str
) -> None:
    """Archive expired partitions in two commits.

    The archive is ahead of the table only if a run was interrupted between the commits.
    """
    sequence = (table.last_applied(_ARCHIVAL_CHANGE_NAME) or 0) + 1
    manifest = StoredTable(table.spark, f"{archive.path}/_moving/days")
    if archive.has(ChangeId(_ARCHIVAL_CHANGE_NAME, sequence)):
        archived_days = table.partitions_of(manifest.read())
        table.replace_partitions(
            table.read([]), archived_days, ChangeId(_ARCHIVAL_CHANGE_NAME, sequence)
        )
        sequence += 1
    # The null partition's name sorts after all dates, so it is never archived.
    if expired_days := [day for day in table.partitions() if day < cutoff_day]:
        manifest.replace(table.read(expired_days).select("pulled_day").distinct())
        archive.append(
            table.read(expired_days), ChangeId(_ARCHIVAL_CHANGE_NAME, sequence)
        )
        table.replace_partitions(
            table.read([]), expired_days, ChangeId(_ARCHIVAL_CHANGE_NAME, sequence)
        )
