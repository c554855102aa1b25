"""Per-channel trends, rankings and audience share."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import (
    audience_totals,
    average_viewers,
    gini_simpson_index,
    merge_audience_totals,
    sum_or_zero,
    whole_hours,
)
from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    enclosing_range,
    interval_number,
    period_number,
    utc_day,
)
from airtally.operators.groups import join_group_aggregates, top_n_per_group
from airtally.operators.quantiles import viewer_quantiles
from airtally.operators.ranking import sum_before, with_rank_stats
from airtally.operators.salting import salted_join
from airtally.plans.scoring.jobs import channel_acv
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize

# Split points that reach this fraction of the best gain are treated as tied; the earliest is used.
_NEAR_BEST_RATIO = 0.999999


def channel_languages(channels: DataFrame) -> DataFrame:
    """Return ``channel_id`` and ``lang`` for channels with a non-null language."""
    return channels.select("channel_id", col("language").alias("lang")).dropna()


def acv_standing(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Rank channels by average concurrent viewers (ACV), overall and within each language.

    ``audience_above`` is the share of total ACV that belongs to higher-ranked channels.
    """
    inputs = open_inputs(spark, source)
    acv = channel_acv(spark, inputs, config).select("channel_id", "acv").dropna()
    channels = materialize(acv.join(channel_languages(inputs.channels), "channel_id"))
    rank = col("standing.rows_before") + 1
    overall_ranks = with_rank_stats(
        channels, [], "acv", True, {"audience": "acv"}
    ).withColumns(
        {
            "overall_rank": rank,
            "audience_above": try_divide(
                "standing.audience_before", "standing.audience_total"
            ),
        }
    )
    language_ranks = with_rank_stats(channels, ["lang"], "acv", descending=True)
    return overall_ranks.join(
        language_ranks.select("channel_id", rank.alias("language_rank")), "channel_id"
    ).select(
        "channel_id", "lang", "acv", "overall_rank", "language_rank", "audience_above"
    )


def period_channel_trend(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each channel's airtime and audience per period, including inactive periods.

    Period 0 is the most recent, and ``acv_ratio`` compares a period with the one before it.
    """
    active_periods = (
        open_inputs(spark, source)
        .samples_within(config.local_window)
        .filter(not_null("channel_id"))
        .groupBy(
            "channel_id", period_number(config.periods).alias("period_no"), "game_id"
        )
        .agg(*audience_totals())
        .groupBy("channel_id", "period_no")
        .agg(*merge_audience_totals(), count("game_id").alias("game_count"))
    )
    metrics = struct("samples", average_viewers().alias("acv"), "game_count")
    by_period = map_from_entries(collect_list(struct("period_no", metrics)))
    current, previous = (
        try_element_at("by_period", col("period_no") + lag) for lag in (0, 1)
    )
    return (
        active_periods.groupBy("channel_id")
        .agg(by_period.alias("by_period"))
        .withColumn("period_no", explode(lit(list(range(config.period_count)))))
        .select(
            "channel_id",
            "period_no",
            (current["samples"] / config.samples_per_hour).alias("airtime"),
            current["acv"].alias("acv"),
            current["game_count"].alias("game_count"),
            try_divide(current["acv"], previous["acv"]).alias("acv_ratio"),
        )
        .fillna(0, ["airtime", "game_count"])
    )


def rolling_game_variety(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each channel's trailing-window game variety for every day since the previous run.

    Most days fall in the same set of windows, so they are pre-aggregated before being exploded
    to one row per window.
    """
    inputs = open_inputs(spark, source)
    earliest = config.on(config.days_back(config.run_interval_days - 1))
    day = utc_day("pulled_at")
    first_run = greatest(day, lit(earliest.run_date))
    last_run = least(date_add(day, config.lookback_days), lit(config.run_date))
    return (
        inputs.samples_within(
            enclosing_range([earliest.trailing_window, config.trailing_window])
        )
        .groupBy(
            "channel_id",
            "game_id",
            first_run.alias("first_run"),
            last_run.alias("last_run"),
        )
        .agg(F.sum("viewers").alias("viewer_sum"))
        .join(inputs.games.filter(not_null("title")), "game_id", "semi")
        .join(inputs.channels, "channel_id", "semi")
        .withColumn("run_date", explode(sequence("first_run", "last_run")))
        .groupBy("run_date", "channel_id", "game_id")
        .agg(sum_or_zero("viewer_sum").alias("viewer_sum"))
        .withColumn("hours", whole_hours("viewer_sum", config.samples_per_hour))
        .groupBy("run_date", "channel_id")
        .agg(
            count("*").alias("game_count"),
            F.sum("hours").alias("hours_watched"),
            gini_simpson_index("hours").alias("variety_game_score"),
        )
    )


def audience_level_shift(
    spark: SparkSession, source: Source, min_days: int = 14, min_days_per_side: int = 5
) -> DataFrame:
    """Detect the strongest change point in each channel's daily median viewers.

    A sustained level shift skews the comparison of titles aired before and after it, which lowers
    the loyalty score. The series is split where two segment means explain the most variance.
    """
    polls = open_inputs(spark, source).samples.filter(
        not_null("channel_id", "pulled_at")
    )
    daily_medians = viewer_quantiles(
        polls.withColumn("shift_day", utc_day("pulled_at")),
        ["channel_id", "shift_day"],
        {"level": 0.5},
    )
    # These window partitions contain only one row per day.
    channel_window = Window.partitionBy("channel_id")
    ordered_window = channel_window.orderBy("shift_day")
    days = col("live_days")
    days_before = col("days_before")
    days_after = days - days_before
    shift = col("level_after") - col("level_before")
    best_splits = (
        daily_medians.withColumns(
            {
                "live_days": count("*").over(channel_window),
                "total": F.sum("level").over(channel_window),
                "days_before": row_number().over(ordered_window) - 1,
                "total_before": sum_before("level", ordered_window),
            }
        )
        .filter(
            (days >= min_days) & (least(days_before, days_after) >= min_days_per_side)
        )
        .withColumn("level_before", col("total_before") / days_before)
        .withColumn("level_after", (col("total") - col("total_before")) / days_after)
        .withColumn("gain", days_before * days_after / days * shift * shift)
        .withColumn("best_gain", F.max("gain").over(channel_window))
        .filter(col("gain") >= _NEAR_BEST_RATIO * col("best_gain"))
    )
    return top_n_per_group(best_splits, ["channel_id"], ["shift_day"], 1).select(
        "channel_id", "live_days", "shift_day", "level_before", "level_after"
    )


def channel_audience_share(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each channel's share of viewers in the markets it appeared in.

    A market is one game in one language during one polling slot.
    """
    inputs = open_inputs(spark, source)
    slot = interval_number("pulled_at", config.slot)
    market_keys = ["game_id", "lang", "slot"]
    is_valid = (col("viewers") >= 0) & col("game_id").isNotNull()
    polls = inputs.samples_within(config.trailing_window).filter(is_valid)
    appearances = materialize(
        salted_join(polls, channel_languages(inputs.channels), ["channel_id"])
        .withColumn("slot", slot)
        .groupBy(*market_keys, "channel_id")
        .agg(F.max("viewers").alias("viewers"))
    )
    # Most markets have a single channel and need no lookup: the totals are that channel's own.
    multi_channel_markets = (
        appearances.groupBy(*market_keys)
        .agg(
            (count("*") - 1).alias("rivals"),
            F.max("viewers").alias("leader"),
            F.sum("viewers").alias("everyone"),
        )
        .filter(col("rivals") > 0)
    )
    max_viewers = coalesce("leader", "viewers")
    total_viewers = coalesce("everyone", "viewers")
    return (
        join_group_aggregates(appearances, multi_channel_markets, market_keys, "left")
        .groupBy("channel_id")
        .agg(
            count("*").alias("appearances"),
            (sum_or_zero("rivals") / count("*")).alias("mean_rivals"),
            count_if(col("viewers") == max_viewers).alias("times_first"),
            try_divide(F.sum("viewers"), F.sum(total_viewers)).alias("audience_share"),
        )
    )
