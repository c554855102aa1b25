"""Predict a channel's loyalty tier from the first days of the scoring window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    length,
    log,
    log1p,
    sqrt,
    stddev_pop,
    stddev_samp,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.bands import HIGH
from airtally.functions.periods import DAY, TimeRange
from airtally.plans.models import training
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source
from airtally.sources.scratch import materialize, scratch_path

FEATURES = [
    "log_games",
    "log_supported_games",
    "log_samples",
    "level",
    "noise",
    "top_game_share",
    "supported_spread",
    "lacks_supported_spread",
    "early_spread",
    "lacks_early_spread",
]

# Hold out channels whose name length is divisible by this value. Channels with the same name share
# a score, so this keeps them on the same side of the train/test split.
_HOLDOUT_MODULUS = 3


def early_loyalty_forecast(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
    early_days: int = 30,
) -> DataFrame:
    """Predict each scored channel's probability of ending in the High tier from early data only."""
    output = output or scratch_path(spark, "early-loyalty")
    run = ScoringRun.start(spark, source, config)
    labels = run.scored_channels.select(
        "channel_id",
        (col("loyalty_category") == HIGH).alias("is_high"),
        (length("name") % _HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    start = config.trailing_window.start
    early_window = TimeRange(start, start + early_days * DAY)
    features = build_early_features(run.inputs.samples, early_window, config)
    channels = materialize(labels.join(features, "channel_id"))

    model = training.fit_classifier(
        channels.filter(~col("held_out")), FEATURES, "is_high", output
    )
    forecast = materialize(
        training.with_prediction(model, channels, "high_probability").drop(*FEATURES)
    )
    holdout_df = forecast.filter("held_out")
    training.report_classifier_quality(
        model, holdout_df, "is_high", "high_probability", output
    )
    return forecast


def build_early_features(
    samples: DataFrame, time_range: TimeRange, config: Config
) -> DataFrame:
    """Build model features for each channel with samples in ``time_range``.

    Viewer counts are log-transformed to dampen spikes. On that scale, the dispersion across a
    channel's games is an early estimate of the inverse of its raw loyalty score.
    """
    log_viewers = log1p(when(col("viewers") >= 0, col("viewers")))
    game_stats = (
        samples.filter(time_range.holds())
        .groupBy("channel_id", "game_id")
        .agg(
            count("*").alias("samples"),
            avg(log_viewers).alias("game_level"),
            stddev_pop(log_viewers).alias("game_noise"),
        )
    )
    game_samples = col("samples")
    total_samples = F.sum("samples")
    is_supported = col("game_id").isNotNull() & (
        game_samples > config.min_title_samples
    )
    has_full_hour = col("game_id").isNotNull() & (
        game_samples >= config.samples_per_hour
    )

    def compute_spread(game_filter: Column) -> Column:
        return sqrt(stddev_samp(when(game_filter, col("game_level"))))

    agg_exprs = {
        "log_games": log(count("*")),
        "log_supported_games": log1p(count_if(is_supported)),
        "log_samples": log(total_samples),
        "level": F.sum(game_samples * col("game_level")) / total_samples,
        "noise": F.sum(game_samples * col("game_noise")) / total_samples,
        "top_game_share": F.max(game_samples) / total_samples,
        "supported_spread": compute_spread(is_supported),
        "lacks_supported_spread": compute_spread(is_supported).isNull(),
        "early_spread": compute_spread(has_full_hour),
        "lacks_early_spread": compute_spread(has_full_hour).isNull(),
    }
    features = game_stats.groupBy("channel_id").agg(
        *(agg_exprs[name].alias(name) for name in FEATURES)
    )
    return features.fillna(0.0, FEATURES)
