"""Detect viewer counts that appear artificially inflated.

Organic viewers join and leave independently, so an organic count fluctuates by at least roughly its
square root and ramps up gradually. Purchased viewers join at once and stay: the count jumps far
above the channel's baseline and barely varies. This inflates both audience size and loyalty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import square
from airtally.functions.nulls import not_null
from airtally.operators.groups import greatest_row
from airtally.operators.quantiles import viewer_histogram, viewer_quantiles
from airtally.operators.salting import salted_join
from airtally.operators.sequences import StepCondition, find_runs
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize

_MAX_VIEWERS_SENTINEL = 2**63 - 1


def inflated_audience_detection(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    max_step: float = 0.04,
    min_viewers: int = 50,
    min_rise: float = 4.0,
) -> DataFrame:
    """Return channels with suspicious viewer plateaus, with supporting metrics for manual review.

    A plateau is at least an hour of polls with ``min_viewers`` or more, each within ``max_step`` of
    the previous poll, with lower variance than independent viewers would produce. ``usual_viewers``
    is the channel's baseline: its median excluding plateaus. ``pattern`` is one of:

    * ``raised``: plateaus at least ``min_rise`` times the baseline.
    * ``always_flat``: the channel has no samples outside a plateau.

    A constant count may just be a stuck counter, so it is never classified as ``always_flat``, and
    constant raised plateaus are flagged ``is_frozen``.
    ``excess_hours`` is the hours watched above the baseline during the reported plateaus, and
    ``excess_share`` is that value as a fraction of the channel's total hours watched.
    """
    inputs = open_inputs(spark, source)
    polls = inputs.samples.filter(col("viewers") >= 0).filter(
        not_null("channel_id", "pulled_at")
    )
    plateaus = materialize(
        _detect_plateaus(polls.filter(col("viewers") >= min_viewers), config, max_step)
    )
    mean_viewers = col("level")
    poll_count = col("polls")
    baseline = col("usual_viewers")
    has_variation = col("lowest") < col("highest")
    is_raised = mean_viewers >= min_rise * baseline
    pattern = when(is_raised, "raised").when(
        baseline.isNull() & has_variation, "always_flat"
    )
    excess_viewer_sum = F.sum((mean_viewers - coalesce(baseline, lit(0))) * poll_count)
    return (
        plateaus.join(_compute_baseline_audiences(polls, plateaus), "channel_id")
        .withColumn("pattern", pattern)
        .filter(not_null("pattern"))
        .join(inputs.channels, "channel_id", "left")
        .groupBy("channel_id", "name", "pattern", "usual_viewers")
        .agg(
            (F.sum(mean_viewers * poll_count) / F.sum(poll_count)).alias(
                "plateau_viewers"
            ),
            count("*").alias("plateaus"),
            (F.sum(poll_count) / config.samples_per_hour).alias("plateau_hours"),
            F.min("started_at").alias("first_plateau_at"),
            bool_and(~has_variation).alias("is_frozen"),
            (excess_viewer_sum / config.samples_per_hour).alias("excess_hours"),
            (excess_viewer_sum / F.max("all_viewers")).alias("excess_share"),
        )
    )


def _detect_plateaus(
    candidate_polls: DataFrame, config: Config, max_step: float
) -> DataFrame:
    def is_within_max_step(previous: Column, current: Column) -> Column:
        return F.abs(current - previous) <= max_step * previous

    deduplicated = greatest_row(
        candidate_polls,
        ["channel_id", "pulled_at"],
        ["loaded_at", "viewers"],
        count("*").alias("copies"),
    )
    aggregations = {
        "polls": (F.sum, lit(1)),
        "samples": (F.sum, "copies"),
        "viewer_sum": (F.sum, "viewers"),
        "square_sum": (F.sum, square("viewers")),
        "lowest": (F.min, "viewers"),
        "highest": (F.max, "viewers"),
    }
    max_gap = config.broadcast_gap
    step = StepCondition("viewers", is_within_max_step)
    variance = col("square_sum") / col("polls") - square("level")
    return (
        find_runs(
            deduplicated,
            ["channel_id"],
            "pulled_at",
            lit(True),
            max_gap,
            aggregations,
            step,
        )
        .withColumn("level", col("viewer_sum") / col("polls"))
        .filter((col("polls") >= config.samples_per_hour) & (variance < col("level")))
    )


def _compute_baseline_audiences(polls: DataFrame, plateaus: DataFrame) -> DataFrame:
    """Compute ``usual_viewers`` and the ``all_viewers`` total for each channel with a plateau."""
    plateau_counts = materialize(
        plateaus.groupBy("channel_id").agg(F.sum("samples").alias("count"))
    )
    matched_polls = salted_join(polls, plateau_counts, ["channel_id"], "semi")
    histogram = materialize(viewer_histogram(matched_polls, ["channel_id"]))
    # Subtracting the plateau sample count from the top of the histogram gives the same median as
    # filtering out the plateau samples, provided they lie above that median.
    negative_counts = plateau_counts.select(
        "channel_id", lit(_MAX_VIEWERS_SENTINEL), -col("count")
    )
    medians = viewer_quantiles(
        histogram.union(negative_counts),
        ["channel_id"],
        {"usual_viewers": 0.5},
        "samples",
    )
    return (
        histogram.groupBy("channel_id")
        .agg(F.sum(col("viewers") * col("samples")).alias("all_viewers"))
        .join(medians.filter(col("samples") > 0).drop("samples"), "channel_id", "left")
    )
