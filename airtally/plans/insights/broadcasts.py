"""Channel time series analyses: broadcast sessions, game switches and viewer spikes."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import (
    audience_totals,
    average_viewers,
    tukey_fences,
    merge_audience_totals,
)
from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    MICROSECOND,
    TimeRange,
    follows_within,
    interval_number,
    utc_day,
)
from airtally.operators.dealing import TASK_COL, repartition_and_aggregate
from airtally.operators.groups import greatest_row
from airtally.operators.quantiles import viewer_quartiles
from airtally.operators.salting import salted_join
from airtally.operators.sequences import (
    CHUNK_DURATION,
    detect_changes,
    find_runs,
    sliding_mean,
    with_chunk,
    with_overlapping_chunks,
    with_session_number,
)
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize

# Tasks that also scan and aggregate the polls get fewer rows than tasks that only deduplicate.
_POLLS_PER_TASK = 500_000


def deduplicate_polls(samples: DataFrame, by_chunk: bool = False) -> DataFrame:
    """Keep the most recently loaded row per channel and timestamp, as it may be a correction.

    With ``by_chunk``, the same shuffle also co-locates each ``chunk`` of a channel in one task.
    The ``chunk`` and ``TASK_COL`` columns are added, and a window or aggregation whose keys
    include ``TASK_COL`` needs no further shuffle.
    """
    keys = ["channel_id", "pulled_at"]
    order_by = ["loaded_at", "viewers", "game_id"]
    polls = samples.filter(not_null(*keys))
    if not by_chunk:
        return greatest_row(polls, keys, order_by).drop("loaded_at")

    def deduplicate(df: DataFrame) -> DataFrame:
        # This key order lets a window over each chunk reuse the aggregation's sort.
        group_keys = [TASK_COL, "channel_id", "chunk", "pulled_at"]
        return greatest_row(with_chunk(df, "pulled_at"), group_keys, order_by)

    chunk_keys = ["channel_id", interval_number("pulled_at", CHUNK_DURATION)]
    day = utc_day("pulled_at")
    return repartition_and_aggregate(
        polls, chunk_keys, deduplicate, day, _POLLS_PER_TASK
    ).drop("loaded_at")


def time_span(start_col: str = "started_at", end_col: str = "ended_at") -> list[Column]:
    """Return aggregate expressions for the earliest ``started_at`` and latest ``ended_at``."""
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def broadcast_sessions(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Sessionize each channel's polls into broadcasts with time span, audience and game metrics.

    Each chunk is pre-aggregated to one row per partial session and game, and only those rows are
    shuffled by channel. Their count is bounded by the time covered and the games aired, regardless
    of how many polls the channel has.
    """
    polls = deduplicate_polls(open_inputs(spark, source).samples, by_chunk=True)
    chunk_keys = [TASK_COL, "channel_id", "chunk"]
    gap = config.broadcast_gap
    session_keys = ["channel_id", "session_no"]
    partial_sessions = materialize(
        with_session_number(polls, chunk_keys, "pulled_at", "pulled_at", gap)
        .groupBy(*chunk_keys, col("session_no").alias("piece"), "game_id")
        .agg(*time_span("pulled_at", "pulled_at"), *audience_totals())
        .drop(TASK_COL, "chunk", "piece")
    )
    game_sort_key = when(col("game_id").isNotNull(), struct(-col("samples"), "game_id"))
    return (
        with_session_number(
            partial_sessions, ["channel_id"], "started_at", "ended_at", gap
        )
        .groupBy(*session_keys, "game_id")
        .agg(*time_span(), *merge_audience_totals())
        .groupBy(*session_keys)
        .agg(
            *time_span(),
            *merge_audience_totals(),
            count("game_id").alias("game_count"),
            min_by("game_id", game_sort_key).alias("main_game_id"),
        )
        .select(
            *session_keys,
            "started_at",
            "ended_at",
            "samples",
            average_viewers().alias("acv"),
            "peak_viewers",
            "game_count",
            "main_game_id",
        )
    )


def game_switch_retention(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Compute audience retention for each game switch within a live broadcast.

    Retention is the new game's mean viewers just after the switch divided by the old game's just
    before. Each window spans one broadcast gap. Switches before ``since`` are excluded.
    """
    polls = _polls_with_game(open_inputs(spark, source).samples)
    gap = config.broadcast_gap
    if since is not None:
        # A lookback of one gap covers both the previous poll and the pre-switch audience window.
        polls = polls.filter(TimeRange(since.astimezone(UTC) - gap).holds())
    game_keys = ["channel_id", "chunk", "game_id"]
    zero = timedelta(0)
    # Each switch also emits a row with null viewers for the old game to anchor its lookback window.
    both_games = array(
        struct("game_id", "viewers"),
        struct(col("from_game_id").alias("game_id"), lit(None).alias("viewers")),
    )
    is_old_game = col("game_id") == col("from_game_id")
    before = col("viewers_before")
    after = col("viewers_after")
    return (
        _polls_near_live_switches(polls, gap)
        .select(
            "channel_id",
            "chunk",
            "is_home",
            "micros",
            "from_game_id",
            inline(both_games),
        )
        .filter(not_null("game_id"))
        .withColumn(
            "viewers_before", sliding_mean("viewers", game_keys, "micros", -gap, zero)
        )
        .withColumn(
            "viewers_after", sliding_mean("viewers", game_keys, "micros", zero, gap)
        )
        .filter(col("is_home") & col("from_game_id").isNotNull())
        .withColumn("switched_at", timestamp_micros("micros"))
        .filter(TimeRange(since).holds("switched_at"))
        .groupBy("channel_id", "chunk", "switched_at", "from_game_id")
        .agg(
            F.max(when(~is_old_game, col("game_id"))).alias("to_game_id"),
            F.max(when(is_old_game, before)).alias("viewers_before"),
            F.max(when(~is_old_game, after)).alias("viewers_after"),
        )
        .withColumn("retention", when(before > 0, after / before))
        .drop("chunk")
    )


def game_transitions(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute game-to-game transition counts and probabilities, within and between broadcasts."""
    polls = _polls_with_game(open_inputs(spark, source).samples)
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_game_id"))
    return (
        _detect_game_switches(polls, config)
        .groupBy("from_game_id", "to_game_id")
        .agg(
            count("*").alias("transitions"),
            count_if("is_live").alias("live_transitions"),
            count_distinct("channel_id").alias("channel_count"),
        )
        .withColumn("probability", col("transitions") / total_outgoing)
    )


def viewer_spike_episodes(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Find runs of consecutive polls above a channel's upper Tukey fence (e.g. raids, features)."""
    samples = open_inputs(spark, source).samples
    polls = materialize(deduplicate_polls(samples).filter(not_null("viewers")))
    _, upper_fence = tukey_fences(config.fence_multiplier)
    quartiles = viewer_quartiles(polls, ["channel_id"])
    bounds = quartiles.select("channel_id", upper_fence.alias("upper_bound"))
    episodes = find_runs(
        salted_join(polls, materialize(bounds), ["channel_id"]),
        ["channel_id"],
        "pulled_at",
        col("viewers") > col("upper_bound"),
        config.broadcast_gap,
        {
            "samples": (F.sum, lit(1)),
            "peak_viewers": (F.max, "viewers"),
            "first_poll": (F.min, struct("pulled_at", "game_id")),
            "upper_bound": (F.max, "upper_bound"),
        },
    )
    return episodes.select(
        "channel_id",
        "started_at",
        "ended_at",
        "samples",
        "peak_viewers",
        "first_poll.game_id",
        "upper_bound",
    )


def _polls_with_game(samples: DataFrame) -> DataFrame:
    return deduplicate_polls(samples).filter(not_null("game_id"))


def _polls_near_live_switches(polls: DataFrame, gap: timedelta) -> DataFrame:
    """Return polls within ``gap`` of a live switch, in overlapping chunks.

    ``from_game_id`` is set only on switch rows.
    """
    micros = col("micros")
    gap_us = gap // MICROSECOND
    window = Window.partitionBy("channel_id", "chunk").orderBy(micros)
    prev_game = lag("game_id").over(window)
    is_switch = (prev_game != col("game_id")) & (
        micros - lag(micros).over(window) <= gap_us
    )
    switch_time = when(col("from_game_id").isNotNull(), micros)
    latest_switch = F.max(switch_time).over(
        window.rangeBetween(Window.unboundedPreceding, gap_us)
    )
    return (
        with_overlapping_chunks(polls, "pulled_at", gap)
        .withColumn("micros", unix_micros("pulled_at"))
        .withColumn("from_game_id", when(is_switch, prev_game))
        .withColumn("is_near", latest_switch > micros - gap_us)
        .filter("is_near")
    )


def _detect_game_switches(polls: DataFrame, config: Config) -> DataFrame:
    is_live = follows_within("previous.pulled_at", "pulled_at", config.broadcast_gap)
    return (
        detect_changes(polls, ["channel_id"], "pulled_at", "game_id")
        .filter(not_null("previous"))
        .select(
            "channel_id",
            "pulled_at",
            col("previous.game_id").alias("from_game_id"),
            col("game_id").alias("to_game_id"),
            is_live.alias("is_live"),
        )
    )
