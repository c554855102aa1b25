"""Audience metrics by game, genre, language and time of the week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    percentile,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import square, sum_or_zero
from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    DAY,
    TimeRange,
    interval_start,
    local_weekday_and_hour,
    utc_day,
)
from airtally.operators.groups import top_n_per_group
from airtally.operators.salting import salted_join
from airtally.operators.sequences import with_chunk
from airtally.plans.insights.channels import channel_languages
from airtally.plans.upkeep.channels import DELETE, deduplicate_updates
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, materialize_with_metrics


def game_market(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each game's recent hours watched, market share, median viewers and top channel.

    ``channel_concentration`` is the Herfindahl-Hirschman index: 1 if one channel has the whole
    audience, and near 0 if it is spread across many.
    """
    inputs = open_inputs(spark, source)
    is_complete = not_null("channel_id", "game_id", "viewers")
    polls = inputs.samples_within(config.trailing_window).filter(is_complete)
    is_channel_row = col("channel_id").isNotNull()
    sort_key = struct(-col("viewer_sum"), "channel_id")
    games, market_totals = materialize_with_metrics(
        _summarize_by_channel_and_viewers(polls, ["game_id"])
        .groupBy("game_id")
        .agg(
            count("channel_id").alias("channel_count"),
            F.sum(when(is_channel_row, col("viewer_sum"))).alias("viewer_sum"),
            F.sum(when(is_channel_row, square("viewer_sum"))).alias("squares"),
            min_by("channel_id", when(is_channel_row, sort_key)).alias(
                "top_channel_id"
            ),
            _median_viewers().alias("median_viewers"),
        ),
        viewer_sum=sum_or_zero("viewer_sum"),
    )
    return games.join(inputs.games, "game_id", "left").select(
        "game_id",
        "title",
        "channel_count",
        (col("viewer_sum") / config.samples_per_hour).alias("hours_watched"),
        try_divide("viewer_sum", lit(market_totals["viewer_sum"])).alias(
            "market_share"
        ),
        "median_viewers",
        try_divide("squares", square("viewer_sum")).alias("channel_concentration"),
        "top_channel_id",
    )


def prime_time_grid(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Aggregate audience and competition by language, local weekday and hour for scheduling."""
    inputs = open_inputs(spark, source)
    weekday, hour = local_weekday_and_hour("pulled_at", config.timezone)
    group_keys = ["lang", "weekday_no", "hour_no"]
    polls = salted_join(
        inputs.samples_within(config.local_window),
        channel_languages(inputs.channels),
        ["channel_id"],
    ).withColumns({"weekday_no": weekday, "hour_no": hour})
    total_samples = F.sum(when(col("channel_id").isNotNull(), col("samples")))
    non_null_samples = F.sum(when(col("viewers").isNotNull(), col("samples")))
    return (
        _summarize_by_channel_and_viewers(polls, group_keys)
        .groupBy(*group_keys)
        .agg(
            count("channel_id").alias("channel_count"),
            (total_samples / config.samples_per_hour).alias("airtime"),
            (F.sum(col("viewers") * col("samples")) / non_null_samples).alias("acv"),
            _median_viewers().alias("median_viewers"),
        )
    )


def trending_games(
    spark: SparkSession, source: Source, config: Config = DEFAULTS, length: int = 100
) -> DataFrame:
    """Return the top games by growth in channel count from the previous period to the latest.

    ``adopters`` counts the latest period's channels that had never aired the game before.
    """
    inputs = open_inputs(spark, source)
    latest = config.period(0).span
    previous = config.period(1).span
    games = (
        inputs.samples.filter(TimeRange(end=latest.end).holds())
        .filter(not_null("channel_id", "game_id"))
        .groupBy("game_id", "channel_id")
        .agg(
            bool_or(previous.holds()).alias("before"),
            bool_or(latest.holds()).alias("after"),
            bool_and(latest.holds()).alias("adopted"),
        )
        .filter(col("before") | col("after"))
        .groupBy("game_id")
        .agg(
            count_if("before").alias("channels_before"),
            count_if("after").alias("channels_after"),
            count_if("adopted").alias("adopters"),
        )
        .withColumn("gain", col("channels_after") - col("channels_before"))
    )
    return (
        top_n_per_group(games, [], [desc("gain"), "game_id"], length)
        .join(inputs.games, "game_id", "left")
        .select(
            "place", "game_id", "title", "channels_before", "channels_after", "adopters"
        )
    )


def genre_weekly_share(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each genre's weekly hours watched, share of the week and week-over-week ratio.

    A title with several genres counts in full toward each.
    """
    inputs = open_inputs(spark, source)
    game_genres = inputs.games.join(inputs.genres.dropna().distinct(), "title")
    week_window = Window.partitionBy("week_start")
    genre_window = Window.partitionBy("genre").orderBy(unix_date("week_start"))
    previous_week = genre_window.rangeBetween(-7, -7)
    return (
        inputs.samples.filter(not_null("pulled_at", "viewers"))
        .groupBy(_week_start("pulled_at"), "game_id")
        .agg(F.sum("viewers").alias("viewer_sum"))
        .join(game_genres, "game_id")
        .groupBy("week_start", "genre")
        .agg(F.sum("viewer_sum").alias("viewer_sum"))
        .select(
            "week_start",
            "genre",
            (col("viewer_sum") / config.samples_per_hour).alias("hours_watched"),
            try_divide("viewer_sum", F.sum("viewer_sum").over(week_window)).alias(
                "week_share"
            ),
            try_divide("viewer_sum", F.sum("viewer_sum").over(previous_week)).alias(
                "week_ratio"
            ),
        )
    )


def daily_game_peaks(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Find each game's daily peak concurrent viewers across channels and when it first occurred."""
    peak_sort_key = struct(
        (-col("audience")).alias("order"), "slot", "audience", "channels"
    )
    return (
        open_inputs(spark, source)
        .samples.filter(not_null("channel_id", "game_id", "viewers", "pulled_at"))
        .groupBy(
            "game_id",
            interval_start("pulled_at", config.slot).alias("slot"),
            "channel_id",
        )
        .agg(F.max("viewers").alias("viewers"))
        .groupBy("game_id", "slot")
        .agg(F.sum("viewers").alias("audience"), count("*").alias("channels"))
        .groupBy("game_id", utc_day("slot").alias("pulled_day"))
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(
            "game_id",
            "pulled_day",
            col("peak.audience").alias("peak_viewers"),
            col("peak.slot").alias("peak_slot"),
            col("peak.channels").alias("channels_at_peak"),
        )
    )


def language_hours_as_of(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute weekly hours watched by each channel's language as of the sample timestamp.

    To avoid a range join, updates are unioned with the samples and forward-filled within each
    chunk. Samples before their chunk's first update use the latest state from an earlier chunk,
    falling back to the channels table. Deleted channels and those without a language are excluded.
    """
    inputs = open_inputs(spark, source)
    language = when(col("change_kind") != DELETE, col("language"))
    updates = deduplicate_updates(inputs.channel_updates).select(
        "channel_id",
        col("changed_at").alias("time"),
        struct("changed_at", language.alias("lang")).alias("state"),
    )
    polls = _totals_between_updates(inputs.samples, inputs.channel_updates)
    chunk_window = Window.partitionBy("channel_id", "chunk").orderBy("time")
    channel_window = Window.partitionBy("channel_id").orderBy("chunk")
    preceding_chunks = channel_window.rangeBetween(Window.unboundedPreceding, -1)
    state = col("state")
    return (
        with_chunk(polls.unionByName(updates, allowMissingColumns=True), "time")
        .withColumn("state", F.max(state).over(chunk_window))
        .groupBy(
            "channel_id", "chunk", _week_start("time"), state.isNull(), "state.lang"
        )
        .agg(
            F.max(state).alias("state"),
            F.sum("samples").alias("samples"),
            F.sum("viewer_sum").alias("viewer_sum"),
        )
        .withColumn("state", coalesce(state, F.max(state).over(preceding_chunks)))
        .join(inputs.channels, "channel_id", "left")
        .withColumn(
            "lang", when(state.isNull(), col("language")).otherwise(state["lang"])
        )
        .filter(not_null("lang", "samples"))
        .groupBy("week_start", "lang")
        .agg(
            F.sum("samples").alias("samples"),
            count_distinct("channel_id").alias("channel_count"),
            (sum_or_zero("viewer_sum") / config.samples_per_hour).alias(
                "hours_watched"
            ),
        )
    )


def _totals_between_updates(samples: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate samples per channel and day, or per timestamp on days the channel was updated."""
    day = interval_start("time", DAY).alias("day")
    join_keys = ["channel_id", "day"]
    polls = samples.withColumnRenamed("pulled_at", "time").filter(
        not_null("channel_id", "time")
    )
    changes = updates.withColumnRenamed("changed_at", "time")
    changed_days = changes.groupBy("channel_id", day).count()
    time = when(col("count").isNull(), col("day")).otherwise(col("time"))
    return (
        salted_join(
            polls.select("*", day), materialize(changed_days), join_keys, "left"
        )
        .groupBy("channel_id", time.alias("time"))
        .agg(count("*").alias("samples"), F.sum("viewers").alias("viewer_sum"))
    )


def _week_start(timestamp_col: str) -> Column:
    return trunc(utc_day(timestamp_col), "week").alias("week_start")


def _summarize_by_channel_and_viewers(
    polls: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate each group by channel and by viewer count in one pass using grouping sets.

    Per-channel rows have null ``viewers``, and per-viewer-count rows have a null ``channel_id``.
    """
    grouping_sets = [[*keys, "channel_id"], [*keys, "viewers"]]
    return (
        polls.withColumn("audience", col("viewers"))
        .groupingSets(grouping_sets, *keys, "channel_id", "viewers")
        .agg(count("*").alias("samples"), F.sum("audience").alias("viewer_sum"))
    )


def _median_viewers() -> Column:
    return percentile("viewers", 0.5, col("samples"))
