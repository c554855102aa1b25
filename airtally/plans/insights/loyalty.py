"""Loyalty score calibration, sensitivity analysis and breakdowns by language, genre and title."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.bands import LOYALTY_TIERS
from airtally.functions.measures import is_within_fences, inverse_cv
from airtally.operators.quantiles import exact_quantiles
from airtally.operators.ranking import sum_before
from airtally.operators.tiers import with_tiers
from airtally.plans.scoring.loyalty import (
    compute_mean_audience,
    score_titles,
    with_loyalty_category,
)
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source
from airtally.sources.scratch import materialize, materialize_with_metrics


def loyalty_tiers_by_language(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Assign each scored entity a loyalty tier within its language.

    A language with fewer than three distinct scores has two tiers instead of three.
    """
    run = ScoringRun.start(spark, source, config)
    entity_languages = run.eligible.select("lang", config.entity_key).distinct()
    columns = ["lang", config.entity_key, "final_loyalty_score"]
    scores = materialize(
        entity_languages.join(run.scores, config.entity_key).select(*columns)
    )
    tiered = with_tiers(scores, ["lang"], "final_loyalty_score", config.tier_quantiles)
    return tiered.select(*columns, "tier_count", col("tier").alias("language_category"))


def loyalty_calibration(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Summarize the current run's raw scores by title count to check the fixed centre and scale.

    Infinite scores are counted, but excluded from the mean, standard deviation and quantiles.
    """
    title_count = col("title_count")
    raw_score = col("raw_score")
    band = when(title_count <= 2, "2").when(title_count <= 4, "3-4").otherwise("5+")
    scores = ScoringRun.start(spark, source, config).scores.select(
        explode(array(band, lit("all"))).alias("title_band"),
        raw_score,
        when(raw_score < math.inf, raw_score).alias("finite"),
    )
    moments = scores.groupBy("title_band").agg(
        count("*").alias("name_count"),
        count_if(raw_score == math.inf).alias("infinite_count"),
        count_if(raw_score > config.score_centre).alias("above_centre"),
        avg("finite").alias("raw_mean"),
        stddev_samp("finite").alias("raw_std"),
    )
    quartiles = exact_quantiles(
        scores, ["title_band"], "finite", {"p25": 0.25, "raw_median": 0.5, "p75": 0.75}
    )
    return (
        moments.join(quartiles, "title_band", "left")
        .withColumn("raw_iqr", col("p75") - col("p25"))
        .drop("p25", "p75")
    )


def loyalty_sensitivity(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    fence_multipliers: Sequence[float] = (1, 3, 6),
    min_supports: Sequence[int] = (6, 18, 36),
) -> DataFrame:
    """Count scored entities per tier for each combination of fence multiplier and minimum support.

    ``gained``, ``lost`` and ``moved`` are relative to the configured baseline, which is always in
    the parameter grid. All combinations share one pass over the samples and one set of quartiles.
    """
    run = ScoringRun.start(spark, source, config)
    entity_key = config.entity_key
    param_keys = ["fence_multiplier", "min_support"]
    fence_values = explode(lit(sorted({*fence_multipliers, config.fence_multiplier})))
    support_values = explode(lit(sorted({*min_supports, config.min_title_samples})))

    inliers = run.pooled_cells.withColumn("fence_multiplier", fence_values).filter(
        is_within_fences(col("fence_multiplier"))
    )
    supported = (
        compute_mean_audience(inliers, ["fence_multiplier", entity_key, "title"])
        .withColumn("min_support", support_values)
        .filter(col("samples") > col("min_support"))
    )
    scores = materialize(
        score_titles(supported, [*param_keys, entity_key], config).dropna()
    )
    is_baseline = (col("fence_multiplier") == config.fence_multiplier) & (
        col("min_support") == config.min_title_samples
    )
    tiers, baseline_metrics = materialize_with_metrics(
        with_loyalty_category(scores, param_keys, config), names=count_if(is_baseline)
    )

    tier = col("loyalty_category")
    baseline = tiers.filter(is_baseline).select(entity_key, tier.alias("baseline"))
    counts = (
        tiers.join(baseline, entity_key, "left")
        .groupBy(*param_keys)
        .agg(
            count("*").alias("scored"),
            *(
                count_if(tier == name).alias(f"{name.lower()}_count")
                for name in LOYALTY_TIERS
            ),
            count_if(col("baseline").isNull()).alias("gained"),
            (baseline_metrics["names"] - count("baseline")).alias("lost"),
            count_if(col("baseline") != tier).alias("moved"),
        )
    )
    fence_grid = spark.range(1).select(fence_values.alias("fence_multiplier"))
    return (
        fence_grid.withColumn("min_support", support_values)
        .join(counts, param_keys, "left")
        .fillna(baseline_metrics["names"], ["lost"])
        .fillna(0)
    )


def genre_loyalty(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each entity's audience loyalty across genres, with its best and worst genre.

    This is the raw loyalty score over genres instead of titles. It requires at least two genres
    above the minimum support.
    """
    run = ScoringRun.start(spark, source, config)
    by_genre = run.clean_cells.join(run.inputs.genres.dropna().distinct(), "title")
    mean_viewers = col("mean_viewers")
    return (
        compute_mean_audience(by_genre, [config.entity_key, "genre"])
        .filter(col("samples") > config.min_title_samples)
        .groupBy(config.entity_key)
        .agg(
            count("*").cast("int").alias("genre_count"),
            inverse_cv("mean_viewers").alias("genre_loyalty"),
            min_by("genre", struct(-mean_viewers, "genre")).alias("best_genre"),
            min_by("genre", struct(mean_viewers, "genre")).alias("worst_genre"),
        )
        .filter(col("genre_count") >= 2)
    )


def game_audience_lift(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute quartiles of each title's audience lift across the entities that air it.

    For each entity, lift is the title's mean audience divided by the average of its other supported
    titles, so large and small channels are weighted equally.
    """
    supported = ScoringRun.start(spark, source, config).title_audience.filter(
        "supported"
    )
    window = Window.partitionBy(config.entity_key)
    # Subtracting a title from the total could leave floating-point error instead of an exact 0.
    before = sum_before("mean_viewers", window.orderBy("title"))
    after = sum_before("mean_viewers", window.orderBy(desc("title")))
    lifts = materialize(
        supported.withColumn(
            "others", try_divide(before + after, count("*").over(window) - 1)
        )
        .filter(col("others") > 0)
        .select("title", (col("mean_viewers") / col("others")).alias("lift"))
    )
    quartiles = {"lift_p25": 0.25, "lift_median": 0.5, "lift_p75": 0.75}
    return exact_quantiles(lifts, ["title"], "lift", quartiles, name_count=count("*"))
