"""Forecast each channel's churn and average concurrent viewers (ACV) for the next period.

The latest period is held out, and the cutoff is the UTC midnight at its start. To prevent data
leakage, the models train on snapshots at earlier cutoffs whose labels all predate the forecast
cutoff, so samples pulled at or after it cannot affect a forecast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import sum_where
from airtally.functions.nulls import not_null
from airtally.functions.periods import DAY, TimeRange, day_range, start_of_day, utc_day
from airtally.plans.models import training
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path

CHURN_FEATURES = [
    "log_live_days",
    "log_last_week_days",
    "log_earlier_days",
    "is_new",
    "days_silent",
    "broadcasts_missed",
    "log_samples_per_day",
]
ACV_FEATURES = [
    "log_acv",
    "typical_gap",
    "history_gap",
    "history_typical_gap",
    "unreliability",
]

_HISTORY_PERIODS = 3
_TRAINING_CUTOFFS = 2


def channel_churn_forecast(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict the churn probability of each channel that was live in the period before the cutoff.

    A channel churns if it is inactive for the entire next period. ``went_silent`` is the label.
    """
    output = output or scratch_path(spark, "churn")
    train_df, holdout_df = _split_snapshots(open_inputs(spark, source).samples, config)
    model = training.fit_classifier(train_df, CHURN_FEATURES, "went_silent", output)
    forecast = materialize(
        training.with_prediction(model, holdout_df, "silent_probability").select(
            "channel_id", "live_days", "went_silent", "silent_probability"
        )
    )
    training.report_classifier_quality(
        model, forecast, "went_silent", "silent_probability", output
    )
    return forecast


def acv_forecast(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Return each channel's forecast and actual ACV for the period starting at the cutoff.

    The model predicts the change in log ACV, mainly from how far spikes or short-term noise moved
    the last period away from the channel's baseline.
    """
    output = output or scratch_path(spark, "acv-forecast")
    valid_samples = open_inputs(spark, source).samples.filter(col("viewers") >= 0)
    train_df, holdout_df = _split_snapshots(valid_samples, config)
    labelled = train_df.withColumn("label", log1p("actual_acv") - col("log_acv"))
    regression = LinearRegression(regParam=0.001, solver="normal")
    model = training.fit(
        labelled.filter(not_null("label")), ACV_FEATURES, [regression], output, 0
    )
    forecast = training.with_prediction(model, holdout_df, "change").select(
        "channel_id",
        "previous_acv",
        "actual_acv",
        greatest(expm1(col("log_acv") + col("change")), lit(0.0)).alias("forecast_acv"),
    )

    def compute_rmsle(column: str) -> Column:
        return sqrt(avg((log1p(column) - log1p("actual_acv")) ** 2))

    metrics = {
        "rows": count("actual_acv"),
        "forecast_log_error": compute_rmsle("forecast_acv"),
        "no_change_log_error": compute_rmsle("previous_acv"),
        "is_learned": lit(training.is_learned(model)),
    }
    training.report_quality(forecast, metrics, output)
    return forecast


def build_snapshots(
    samples: DataFrame, cutoffs: Sequence[date], config: Config
) -> DataFrame:
    """Build one row per ``cutoff`` and channel that was live in the preceding period.

    Each row has the features for both models, computed only from days before the cutoff, and the
    targets ``went_silent`` and ``actual_acv`` for the following period.
    """
    period_days = config.period_days
    lookback_days = _HISTORY_PERIODS * config.period_days
    time_range = day_range(
        min(cutoffs) - lookback_days * DAY, max(cutoffs) + (period_days - 1) * DAY
    )
    viewers = when(col("viewers") >= 0, col("viewers"))
    daily_stats = (
        samples.filter(time_range.holds())
        .filter(not_null("channel_id"))
        .groupBy("channel_id", utc_day("pulled_at").alias("day"))
        .agg(
            count("*").alias("samples"),
            count(viewers).alias("viewer_samples"),
            F.sum(viewers).alias("viewer_sum"),
            F.sum(log1p(viewers)).alias("log_sum"),
        )
    )

    age = datediff("cutoff", "day")
    in_next_period = age <= 0
    in_history = age > 0
    in_last_period = age.between(1, period_days)

    def mean_where(column: str, condition: Column) -> Column:
        return try_divide(
            sum_where(condition, column), sum_where(condition, "viewer_samples")
        )

    live_days = count_if(in_last_period)
    earlier_days = count_if(age > period_days)
    days_inactive = F.min(when(in_history, age))
    activity_rate = (live_days + earlier_days) / (
        F.max(age) - days_inactive + period_days
    )
    log_acv = log1p(mean_where("viewer_sum", in_last_period))
    agg_exprs = {
        "live_days": live_days,
        "previous_acv": mean_where("viewer_sum", in_last_period),
        "went_silent": count_if(in_next_period) == 0,
        "actual_acv": mean_where("viewer_sum", in_next_period),
        "log_live_days": log1p(live_days),
        "log_last_week_days": log1p(count_if(age.between(1, 7))),
        "log_earlier_days": log1p(earlier_days),
        "is_new": earlier_days == 0,
        "days_silent": days_inactive,
        "broadcasts_missed": days_inactive * activity_rate,
        "log_samples_per_day": log(avg(when(in_last_period, col("samples")))),
        "log_acv": log_acv,
        "typical_gap": mean_where("log_sum", in_last_period) - log_acv,
        "history_gap": log1p(mean_where("viewer_sum", in_history)) - log_acv,
        "history_typical_gap": mean_where("log_sum", in_history) - log_acv,
        "unreliability": try_divide(lit(1), live_days),
    }
    return (
        daily_stats.withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(age.between(1 - period_days, lookback_days))
        .groupBy("cutoff", "channel_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(col("live_days") > 0)
    )


def forecast_cutoff(config: Config) -> date:
    """Return the first day of the holdout period."""
    return config.period(0).first_day


def _split_snapshots(samples: DataFrame, config: Config) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshots and the holdout snapshots at the forecast cutoff.

    If the history is too short for a cutoff one period earlier, use its midpoint instead.
    """
    cutoff = forecast_cutoff(config)
    cutoffs = [
        config.period(offset).first_day for offset in range(_TRAINING_CUTOFFS + 1)
    ]
    snapshots = materialize(build_snapshots(samples, cutoffs, config))
    train_df = snapshots.filter(col("cutoff") < cutoff)
    holdout_df = snapshots.filter(col("cutoff") == cutoff)
    if train_df.filter(~col("went_silent")).isEmpty():
        history = samples.filter(
            TimeRange(start_of_day(cutoffs[1]), start_of_day(cutoff)).holds()
        )
        if first_day := history.agg(utc_day(F.min("pulled_at"))).first()[0]:
            midpoint = cutoff - (cutoff - first_day).days // 2 * DAY
            train_df = train_df.union(
                materialize(
                    build_snapshots(history, [min(midpoint, cutoff - DAY)], config)
                )
            )
    return train_df, holdout_df
