"""Low, Medium and High tiers based on exact quantiles of a score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airtally.functions.bands import loyalty_tier
from airtally.operators.ranking import with_rank_stats

# Scores that match to this many decimals are tied; smaller differences are floating-point error.
_TIE_DECIMALS = 10


def with_tiers(
    scores: DataFrame,
    keys: Sequence[str],
    score_col: str,
    quantiles: tuple[float, float],
) -> DataFrame:
    """Add each score's ``tier`` within its group, and the group's ``tier_count``.

    The two quantiles are the inclusive upper bounds of Low and Medium. A group with fewer than
    three distinct scores has two tiers: its lowest score is Low and the other High. Tied scores
    share a tier, and +Infinity is always High. ``scores`` should be materialized.

    A quantile is interpolated between adjacent scores, so a score is at or below it exactly when
    its first position is at or below the quantile's position. The threshold values are not needed.
    """
    position = col("standing.rows_before")
    last_position = col("standing.rows_total") - 1
    has_three_tiers = col("standing.values_total") >= 3
    is_low, is_medium = (
        position <= when(has_three_tiers, last_position * quantile).otherwise(0)
        for quantile in quantiles
    )
    return (
        with_rank_stats(
            scores.withColumn("rounded", F.round(score_col, _TIE_DECIMALS)),
            keys,
            "rounded",
        )
        .withColumn("tier_count", when(has_three_tiers, 3).otherwise(2))
        .withColumn("tier", loyalty_tier(score_col, is_low, is_medium))
        .drop("rounded", "standing")
    )
