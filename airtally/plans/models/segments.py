"""Segment channels by clustering instead of manually defined bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import gini_simpson_index, sum_where
from airtally.functions.nulls import not_null
from airtally.plans.models.training import fit, with_prediction
from airtally.plans.scoring.activity import (
    aggregate_channel_totals,
    rollup_samples,
    with_game_flags,
)
from airtally.sources.inputs import Inputs, Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path

FEATURES = ["shooter_share", "nongaming_share", "airtime_variety", "log_acv"]


def channel_segments(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
    segment_count: int = 6,
) -> DataFrame:
    """Cluster established channels by content mix, variety and audience size using k-means.

    Features are standardised to give them equal weight. Segment IDs are arbitrary.
    """
    channels = materialize(build_segment_features(open_inputs(spark, source), config))
    stages = [
        StandardScaler(inputCol="features", outputCol="standardised", withMean=True),
        # The default solver fails when there are fewer distinct channels than segments.
        KMeans(
            featuresCol="standardised",
            k=segment_count,
            maxIter=100,
            seed=0,
            solver="row",
        ),
    ]
    model = fit(
        channels, FEATURES, stages, output or scratch_path(spark, "segments"), prior=0
    )
    segmented = with_prediction(model, channels, "segment")
    return segmented.withColumn("segment", col("segment").cast("int"))


def build_segment_features(inputs: Inputs, config: Config) -> DataFrame:
    """Build clustering features for each channel with more than the minimum airtime."""
    viewers = when(col("viewers") >= 0, col("viewers"))
    samples = inputs.samples_within(config.trailing_window).filter(
        not_null("channel_id")
    )
    inputs = inputs.replacing(stream_peeks=samples.withColumn("viewers", viewers))
    game_stats = with_game_flags(
        rollup_samples(inputs, config), inputs.games, inputs.title_lists
    )
    totals = aggregate_channel_totals(
        game_stats,
        (sum_where(col("is_shooter"), "samples") / F.sum("samples")).alias(
            "shooter_share"
        ),
        (sum_where(col("is_nongaming"), "samples") / F.sum("samples")).alias(
            "nongaming_share"
        ),
        gini_simpson_index("samples").alias("airtime_variety"),
    )
    return (
        totals.filter(col("samples") > config.min_samples)
        .withColumn("log_acv", coalesce(log1p("acv"), lit(0.0)))
        .select("channel_id", *FEATURES)
    )
