"""Approximate quantiles: observed values with a relative rank error of at most ``1 / accuracy``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from airtally.config import DEFAULTS, Config
from airtally.functions.bands import loyalty_tier
from airtally.functions.measures import is_within_fences
from airtally.functions.nulls import not_null
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source, open_inputs


def approx_outlier_filter(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each channel's average viewers, excluding outliers beyond approximate IQR fences.

    Quartiles use the nearest-rank method, without interpolation. Both the quartiles and the totals
    come from one histogram, so the samples are scanned once and no join is needed.
    """
    samples = open_inputs(spark, source).samples_within(config.local_window)
    channel_window = Window.partitionBy("channel_id")
    count, viewers = col("count"), col("viewers")
    quartiles = {
        name: F.min(when(col("reached") >= q * col("samples"), viewers)).over(
            channel_window
        )
        for name, q in (("p25", 0.25), ("p75", 0.75))
    }
    inlier_count = when(is_within_fences(config.fence_multiplier), count)
    return (
        samples.filter(not_null("channel_id", "viewers"))
        .groupBy("channel_id", "viewers")
        .count()
        .withColumn("reached", F.sum(count).over(channel_window.orderBy(viewers)))
        .withColumn("samples", F.sum(count).over(channel_window))
        .withColumns(quartiles)
        .groupBy("channel_id", "samples", *quartiles)
        .agg(
            F.sum(inlier_count).alias("kept"),
            (F.sum(inlier_count * viewers) / F.sum(inlier_count)).alias("clean_acv"),
        )
    )


def approx_game_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 5_000
) -> DataFrame:
    """Compute approximate viewer quantiles for each game over all samples."""
    samples = open_inputs(spark, source).samples.filter(not_null("game_id", "viewers"))
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    max_viewers = F.max("viewers").alias("max_viewers")
    game_stats = _approx_quantiles(
        samples, ["game_id"], "viewers", quantiles, accuracy, max_viewers
    )
    return game_stats.select("game_id", "samples", *quantiles, "max_viewers")


def approx_loyalty_tiers(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return exact loyalty scores with their tiers and the approximate tier thresholds used."""
    score_col = "final_loyalty_score"
    scores = ScoringRun.start(spark, source, config).scores.select(
        config.entity_key, score_col
    )
    quantiles = dict(zip(("low_edge", "medium_edge"), config.tier_quantiles))
    thresholds = _approx_quantiles(scores, [], score_col, quantiles, accuracy).first()
    tier = loyalty_tier(score_col, *(col(score_col) <= col(name) for name in quantiles))
    return scores.withColumns(
        {name: lit(thresholds[name]).cast("double") for name in quantiles}
    ).withColumn("loyalty_category", tier)


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int,
    *extra_aggs: Column,
) -> DataFrame:
    estimates = percentile_approx(value_col, list(quantiles.values()), accuracy)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("samples"), estimates.alias("found"), *extra_aggs)
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )
