"""Sample ingestion, compaction and rollups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import (
    audience_totals,
    merge_audience_totals,
    sum_or_zero,
)
from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    DAY,
    SECOND,
    TimeRange,
    interval_start,
    start_of_day,
    utc_day,
)
from airtally.operators.dealing import TASK_COL, repartition_and_aggregate
from airtally.operators.groups import greatest_row
from airtally.plans.scoring.activity import rollup_days
from airtally.plans.scoring.jobs import build_channel_profiles
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.sample_export import FIELDS, parse_export_lines
from airtally.sources.scratch import materialize, scratch_path
from airtally.sources.tables import ChangeId, StoredTable, overwrite_table

_POLL_KEY = ["channel_id", "pulled_at"]
_ROLLUP_KEY = ["pulled_day", "channel_id", "game_id"]

# The rollup's watermark packs a timestamp in microseconds and a row count into one increasing int.
_LOAD_WATERMARK_NAME = "loaded through"
_ROWS_PER_INSTANT = 10**15


def sample_export_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse a text export of polls and return each line's status and values.

    Valid lines are written to ``samples``, partitioned by UTC day. All other lines are written to
    ``quarantine`` with their raw text.
    """
    output = output or scratch_path(spark, "ingest")
    lines = materialize(parse_export_lines(open_inputs(spark, source).sample_export))
    is_valid = col("status") == "ok"
    overwrite_table(
        _polls_to_samples(lines.filter(is_valid)), f"{output}/samples", "pulled_day"
    )
    overwrite_table(
        lines.filter(~is_valid).select("line_id", "raw_line", "status"),
        f"{output}/quarantine",
    )
    return lines.select("line_id", "status", *FIELDS)


def sample_export_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert an export's new polls into the samples table and return a daily summary of the table.

    A new table is initialized from ``stream_peeks``. Existing rows are never updated, even if the
    export has different values, so the merge is idempotent.
    """
    inputs = open_inputs(spark, source)
    table = StoredTable(spark, output or scratch_path(spark, "samples"), "pulled_day")
    if not table.exists():
        metadata_cols = {"pulled_day": utc_day("pulled_at"), "from_export": lit(False)}
        table.replace(inputs.samples.withColumns(metadata_cols))
    merge_export(table, inputs.sample_export)
    return (
        table.read()
        .groupBy("pulled_day")
        .agg(
            count("*").alias("samples"),
            count_if("from_export").alias("inserted"),
            sum_or_zero("viewers").alias("viewer_sum"),
        )
    )


def merge_export(table: StoredTable, lines: DataFrame) -> None:
    """Insert exported polls missing from the table, keeping the last valid line per poll."""
    valid = materialize(parse_export_lines(lines).drop("raw_line")).filter(
        col("status") == "ok"
    )
    polls = greatest_row(valid, _POLL_KEY, ["line_id", "game_id", "viewers"])
    table.insert_new(
        _polls_to_samples(polls).withColumn("from_export", lit(True)), _POLL_KEY
    )


def sample_slot_compaction(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate samples by channel and polling slot so that duplicates cannot inflate airtime.

    The most recently loaded row is kept because it may be a correction. The result is written to
    ``samples``, partitioned by UTC day. Rows with a null channel or timestamp go to ``quarantine``.
    """
    output = output or scratch_path(spark, "compaction")
    samples = open_inputs(spark, source).samples
    overwrite_table(samples.filter(~not_null(*_POLL_KEY)), f"{output}/quarantine")
    slots = _deduplicate_by_slot(samples, config, by_day=True).drop(TASK_COL)
    return _write_partitioned_by_day(slots, f"{output}/samples", gathered=True)


def sample_gap_repair(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fill missed and failed polls within broadcasts, which understate airtime and hours watched.

    Samples are deduplicated by slot, then viewer counts are linearly interpolated between valid
    polls of the same broadcast. ``origin`` is ``observed`` for a valid poll, ``repaired`` for a
    failed poll, ``inserted`` for a missed poll, or ``unknown`` for a failed poll outside such a gap.
    """
    slot_seconds = config.slot // SECOND
    slot = col("slot")
    is_valid = col("viewers") >= 0
    valid_poll = when(is_valid, struct("slot", "viewers"))
    # With one row per slot, the size of each window partition is bounded by the time span.
    channel_window = Window.partitionBy(TASK_COL, "channel_id")
    forward_window = channel_window.orderBy(slot)
    lookahead_window = channel_window.orderBy(slot.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    timeline = (
        _deduplicate_by_slot(open_inputs(spark, source).samples, config, by_day=False)
        .withColumn("slot", (unix_seconds("slot_start") / slot_seconds).cast("long"))
        .withColumn("next_slot", lead(slot).over(forward_window))
        .withColumn("before", last(valid_poll, ignorenulls=True).over(forward_window))
        .withColumn("after", last(valid_poll, ignorenulls=True).over(lookahead_window))
    )
    gap_slots = col("after.slot") - col("before.slot")
    in_gap = gap_slots <= config.broadcast_gap // config.slot
    last_slot = when(in_gap, col("next_slot") - 1).otherwise(slot)
    filled_slot = col("filled")
    has_sample = col("filled") == slot
    viewer_delta = col("after.viewers") - col("before.viewers")
    interpolated = col("before.viewers") + viewer_delta * (
        (filled_slot - col("before.slot")) / gap_slots
    )
    repaired = timeline.withColumn("filled", explode(sequence(slot, last_slot))).select(
        "channel_id",
        timestamp_seconds(filled_slot * slot_seconds).alias("slot_start"),
        "game_id",
        when(has_sample & is_valid, col("viewers"))
        .when(in_gap, interpolated)
        .alias("viewers"),
        when(~has_sample, "inserted")
        .when(is_valid, "observed")
        .when(in_gap, "repaired")
        .otherwise("unknown")
        .alias("origin"),
    )
    return _write_partitioned_by_day(
        repaired, output or scratch_path(spark, "repaired")
    )


def daily_rollup_merge(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
    load_cuts: Sequence[datetime] | None = None,
) -> DataFrame:
    """Incrementally update and return the stored rollup by day, channel and game.

    Samples are batched by ``loaded_at``: one batch per cutoff in ``load_cuts`` (by default, the
    ends of the last two run dates), then one for the remainder. The table stores a watermark, so
    the job can be rerun at any time, with any cutoffs, and merges only newly loaded samples.
    """
    samples = open_inputs(spark, source).samples
    rollup = StoredTable(spark, output or scratch_path(spark, "rollup"), "pulled_day")
    if load_cuts is None:
        load_cuts = [start_of_day(run_date + DAY) for run_date in config.latest_runs(2)]
    for cutoff in [*sorted(load_cuts), None]:
        merge_load(rollup, samples, cutoff)
    return rollup.read()


def rollup_channel_profile(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build channel profiles from the stored daily rollup instead of the raw sample history.

    The rollup in ``output`` is updated first, which reads only the newly loaded samples.
    """
    inputs = open_inputs(spark, source)
    daily_rollup = daily_rollup_merge(spark, inputs, config, output, load_cuts=[])
    return build_channel_profiles(rollup_days(daily_rollup, config), inputs, config)


def merge_load(
    rollup: StoredTable, samples: DataFrame, cutoff: datetime | None = None
) -> None:
    """Merge samples loaded since the watermark into the rollup, up to ``cutoff`` if given.

    Late-arriving samples count toward the day they were pulled, and only affected partitions are
    rewritten. The watermark records the latest ``loaded_at`` seen (never the cutoff) and the number
    of rows with that timestamp. If more such rows arrive later, their days are recomputed.
    """
    polls = samples.filter(not_null(*_POLL_KEY)).withColumn(
        "pulled_day", utc_day("pulled_at")
    )
    loaded_at = col("loaded_at")
    watermark = rollup.last_applied(_LOAD_WATERMARK_NAME)
    watermark_micros, watermark_row_count = divmod(watermark or 0, _ROWS_PER_INSTANT)
    at_watermark = (
        loaded_at == _timestamp_from_micros(watermark_micros)
        if watermark
        else lit(False)
    )
    after_watermark = (
        loaded_at > _timestamp_from_micros(watermark_micros) if watermark else lit(True)
    )

    batch = polls.filter(at_watermark | after_watermark).filter(
        TimeRange(end=cutoff).holds("loaded_at")
    )
    stats = batch.agg(
        F.max(unix_micros(loaded_at)).alias("newest"),
        count_if(at_watermark).alias("rows_on_mark"),
        collect_set(when(at_watermark, col("pulled_day"))).alias("days_on_mark"),
        collect_set(when(after_watermark, col("pulled_day"))).alias("days"),
    ).first()
    if stats.newest is None:
        if not rollup.exists():
            rollup.replace(_rollup_polls(batch))
        return
    max_loaded_at = _timestamp_from_micros(stats.newest)
    new_watermark = (
        stats.newest * _ROWS_PER_INSTANT
        + polls.filter(loaded_at == max_loaded_at).count()
    )

    stale_days = stats.days_on_mark if stats.rows_on_mark > watermark_row_count else []
    is_stale = col("pulled_day").isin(stale_days)
    affected_days = [*stale_days, *stats.days]
    totals = _rollup_polls(
        polls.filter((after_watermark | is_stale) & (loaded_at <= max_loaded_at))
    )
    if rollup.exists():
        totals = _merge_totals(
            rollup.read(affected_days).filter(~is_stale).unionByName(totals)
        )
    rollup.replace_partitions(
        totals, affected_days, ChangeId(_LOAD_WATERMARK_NAME, new_watermark)
    )


def _deduplicate_by_slot(samples: DataFrame, config: Config, by_day: bool) -> DataFrame:
    """Return the most recently loaded sample per channel and slot, including ``TASK_COL``.

    Rows are repartitioned by UTC day if ``by_day`` is set, and by channel otherwise.
    """
    slot_start = interval_start("pulled_at", config.slot)

    def get_latest_per_slot(polls: DataFrame) -> DataFrame:
        return greatest_row(
            polls.withColumn("slot_start", slot_start),
            [TASK_COL, "channel_id", "slot_start"],
            ["loaded_at", "pulled_at", "viewers", "game_id"],
            F.sum("copies").alias("copies"),
        )

    polls = samples.filter(not_null(*_POLL_KEY)).withColumn("copies", lit(1))
    if by_day:
        slots = repartition_and_aggregate(
            polls, ["channel_id", slot_start], get_latest_per_slot, utc_day(slot_start)
        )
    else:
        slots = repartition_and_aggregate(polls, ["channel_id"], get_latest_per_slot)
    value_cols = ["game_id", "viewers", "pulled_at", "copies"]
    return slots.select(TASK_COL, "channel_id", "slot_start", *value_cols)


def _write_partitioned_by_day(
    slots: DataFrame, path: str, gathered: bool = False
) -> DataFrame:
    with_day = slots.withColumn("pulled_day", utc_day("slot_start"))
    return overwrite_table(with_day, path, "pulled_day", gathered).drop("pulled_day")


def _timestamp_from_micros(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def _rollup_polls(polls: DataFrame) -> DataFrame:
    return polls.groupBy(*_ROLLUP_KEY).agg(*audience_totals())


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_ROLLUP_KEY).agg(*merge_audience_totals())


def _polls_to_samples(polls: DataFrame) -> DataFrame:
    return polls.select(
        *FIELDS,
        current_timestamp().alias("loaded_at"),
        utc_day("pulled_at").alias("pulled_day"),
    )
