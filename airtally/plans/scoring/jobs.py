"""Job entry points for the scorecard and each of its intermediate stages."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide

from airtally.config import DEFAULTS, Config
from airtally.functions.bands import shooter_band, variety_band
from airtally.functions.measures import (
    tukey_fences,
    is_within_fences,
    square,
    sum_where,
    whole_hours,
)
from airtally.functions.nulls import not_null
from airtally.operators.groups import join_group_aggregates
from airtally.operators.salting import salted_star_join
from airtally.plans.scoring import activity, loyalty, variety
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Inputs, Source, open_inputs
from airtally.sources.scratch import materialize


def channel_game_activity(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute average viewers, airtime and hours watched per channel and game, with game flags.

    Covers the trailing window. Rows with null or unmatched ids are kept, with a null name or title.
    """
    inputs = open_inputs(spark, source)
    rollup = activity.rollup_samples(inputs, config)
    return (
        activity.compute_game_activity(rollup, inputs.games, inputs.title_lists, config)
        .join(inputs.channels, "channel_id", "left")
        .select(
            "channel_id",
            "name",
            col("language").alias("lang"),
            "game_id",
            "title",
            "acv",
            "airtime",
            "hours_watched",
            "is_shooter",
            "is_nongaming",
        )
    )


def channel_acv(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute average concurrent viewers per channel in the trailing window, including outliers."""
    samples = open_inputs(spark, source).samples_within(config.trailing_window)
    return samples.groupBy("channel_id").agg(
        F.count("*").alias("samples"), avg("viewers").alias("acv")
    )


def content_mix(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute shooter and non-gaming shares of airtime and hours watched per eligible channel.

    A channel is eligible if it has a name, a language and more than the minimum airtime.
    """
    inputs = open_inputs(spark, source)
    rollup = activity.rollup_samples(inputs, config)
    return activity.compute_eligible_content_mix(rollup, inputs, config).select(
        "channel_id",
        "name",
        "lang",
        "nongaming_airtime",
        "shooter_airtime",
        "nongaming_hw",
        "shooter_hw",
        "total_airtime",
        "total_hw",
        "pct_shooter",
        "pct_nonshooter",
        "pct_non_gaming",
        "pct_shooter_airtime",
        "pct_nonshooter_airtime",
    )


def viewer_fences(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute viewer quartiles, Tukey fences and outlier counts per eligible entity."""
    cells = ScoringRun.start(spark, source, config).pooled_cells.filter(
        not_null("viewers")
    )
    lower, upper = tukey_fences(config.fence_multiplier)
    return (
        cells.groupBy(config.entity_key, "p25", "p75")
        .agg(
            F.sum("local_samples").alias("samples"),
            sum_where(col("viewers") < lower, "local_samples").alias("too_low"),
            sum_where(col("viewers") > upper, "local_samples").alias("too_high"),
        )
        .select(
            config.entity_key,
            "samples",
            "p25",
            "p75",
            (col("p75") - col("p25")).alias("iqr"),
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
            "too_low",
            "too_high",
        )
    )


def clean_samples(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Return each eligible entity's samples in the local window, with its viewer outliers removed.

    A raid or a front-page feature would otherwise look like a change in the regular audience.
    """
    run = ScoringRun.start(spark, source, config)
    samples = run.inputs.samples_within(config.local_window)
    sample_counts = run.cells.withColumnRenamed("local_samples", "count")
    return (
        salted_star_join(
            samples, sample_counts, channel_id=run.quartiles, game_id=run.inputs.games
        )
        .filter(is_within_fences(config.fence_multiplier))
        .select("name", "title", "channel_id", "viewers", "game_id")
    )


def title_audience(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute mean viewers per entity and title, flagging titles with enough samples to score."""
    return ScoringRun.start(spark, source, config).title_audience.drop("run_date")


def loyalty_scores(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each entity's loyalty score and tier, which measure audience stability across titles.

    The raw score is the mean of the supported titles' audiences divided by their standard
    deviation. It requires at least two titles, so a channel that airs a single game is not scored.
    """
    scores = ScoringRun.start(spark, source, config).tiered_scores
    return scores.select(config.entity_key, "loyalty_category", "final_loyalty_score")


def game_shares(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute whole hours watched per known channel and game, and each game's share of the total.

    Games with a null title are excluded from the output but count toward the channel's total.
    """
    inputs = open_inputs(spark, source)
    return _compute_game_shares(activity.rollup_samples(inputs, config), inputs, config)


def title_shares(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each title's share of an entity's hours watched, and its rank."""
    inputs = open_inputs(spark, source)
    return _compute_label_shares(
        inputs, variety.build_title_labels(inputs.games), config
    ).select(
        config.entity_key,
        col("label").alias("title"),
        col("share").alias("title_share"),
        col("squared_parts").alias("title_share_sq"),
        col("rank").alias("game_rank"),
    )


def genre_shares(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each genre's share of an entity's genre-mapped hours watched, and its rank."""
    inputs = open_inputs(spark, source)
    return _compute_label_shares(
        inputs, variety.build_genre_labels(inputs.games, inputs.genres), config
    ).select(
        config.entity_key,
        col("label").alias("genre"),
        col("share").alias("genre_share"),
        square("share").alias("genre_share_sq"),
        col("rank").alias("genre_rank"),
    )


def game_variety(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each entity's game variety score and band, regardless of airtime or genre coverage.

    An entity with no hours watched scores 1. A name shared by multiple channels can score below 0.
    """
    inputs = open_inputs(spark, source)
    return (
        _compute_label_shares(inputs, variety.build_title_labels(inputs.games), config)
        .groupBy(config.entity_key)
        .agg(variety.game_variety_score().alias("variety_game_score"))
        .withColumn(
            "variety_cat", variety_band("variety_game_score", config.variety_edges)
        )
    )


def variety_scores(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each entity's variety scores and its top games and genres by hours watched.

    Includes only entities that aired at least one title with a genre.
    """
    inputs = open_inputs(spark, source)
    rollup = activity.rollup_samples(inputs, config)
    return _build_variety_summary(rollup, inputs, config).drop("run_date")


def channel_profile(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Return one wide row per eligible channel: audience, content mix, shooter band and variety."""
    inputs = open_inputs(spark, source)
    return build_channel_profiles(
        activity.rollup_samples(inputs, config), inputs, config
    )


def build_channel_profiles(
    rollup: DataFrame, inputs: Inputs, config: Config
) -> DataFrame:
    """Build the ``channel_profile`` output from a rollup of the trailing window."""
    rollup = materialize(rollup)
    mix = activity.compute_eligible_content_mix(rollup, inputs, config)
    summary = _build_variety_summary(rollup, inputs, config)
    return join_group_aggregates(
        mix, summary, loyalty.entity_keys(config), "left"
    ).select(
        "channel_id",
        "name",
        "acv",
        "lang",
        shooter_band("pct_shooter_airtime", config.shooter_edges).alias(
            "shooter_group"
        ),
        "pct_shooter_airtime",
        "pct_nonshooter_airtime",
        "pct_non_gaming",
        "total_airtime",
        "variety_game_score",
        *variety.rank_columns("genre", config),
        *variety.rank_columns("game", config),
    )


def scorecard(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Return loyalty, variety and audience metrics for eligible channels with a loyalty score."""
    inputs = open_inputs(spark, source).checked("game_genres", "title_lists")
    return ScoringRun.start(spark, inputs, config).scorecard.drop("run_date")


def scorecard_by_channel_id(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Build the scorecard keyed by channel id instead of name, without truncating hours watched."""
    return scorecard(
        spark, source, replace(config, entity_key="channel_id", whole_hours=False)
    )


def stage_counts(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Count the rows after each stage, to show where samples and channels are filtered out."""
    run = ScoringRun.start(spark, source, config)
    row_count = F.count("*")
    sample_count = F.sum("local_samples")
    counts_by_table = [
        (run.rollup, {"activity": row_count}),
        (
            run.local_cells.join(run.inputs.channels, "channel_id", "semi"),
            {"fetched": sample_count},
        ),
        (
            run.pooled_cells,
            {
                "eligible_samples": sample_count,
                "clean_samples": sum_where(
                    is_within_fences(config.fence_multiplier), "local_samples"
                ),
            },
        ),
        (
            run.title_audience,
            {"title_pairs": row_count, "supported_pairs": count_if("supported")},
        ),
        (
            run.supported_entities,
            {"supported_names": row_count, "scored_names": F.count("raw_score")},
        ),
        (
            _compute_game_shares(run.rollup, run.inputs, config),
            {"game_shares": row_count},
        ),
        (run.eligible.join(run.scores, run.keys, "semi"), {"scorecard": row_count}),
    ]
    count_dfs = (
        df.agg(*(count.alias(stage) for stage, count in counts.items())).unpivot(
            [], list(counts), "stage", "row_count"
        )
        for df, counts in counts_by_table
    )
    return reduce(DataFrame.unionByName, count_dfs).fillna(0, ["row_count"])


def _build_variety_summary(
    rollup: DataFrame, inputs: Inputs, config: Config
) -> DataFrame:
    labels = variety.build_all_labels(inputs.games, inputs.genres)
    return variety.build_variety_summary(
        variety.with_channel_names(rollup, inputs.channels), labels, config
    )


def _compute_label_shares(
    inputs: Inputs, labels: DataFrame, config: Config
) -> DataFrame:
    rollup = activity.rollup_samples(inputs, config)
    return variety.compute_label_shares(
        variety.with_channel_names(rollup, inputs.channels), labels, config
    )


def _compute_game_shares(
    rollup: DataFrame, inputs: Inputs, config: Config
) -> DataFrame:
    channel_hours = F.sum("hours_watched").over(Window.partitionBy("channel_id"))
    return (
        rollup.join(inputs.games, "game_id")
        .join(inputs.channels, "channel_id")
        .withColumn("hours_watched", whole_hours("viewer_sum", config.samples_per_hour))
        .withColumn("percentage_played", try_divide("hours_watched", channel_hours))
        .filter(not_null("title"))
        .select(
            "channel_id",
            "game_id",
            "name",
            "title",
            "hours_watched",
            "percentage_played",
            square("percentage_played").alias("percentage_played_sq"),
        )
    )
