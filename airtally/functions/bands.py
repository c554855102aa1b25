"""Column expressions that bucket scores and shares into labeled bands."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Published labels, lowest band first. Downstream scorecard consumers match on these exact strings.
LOYALTY_TIERS = ("Low", "Medium", "High")
VARIETY_BANDS = (
    "One Category",
    "Mostly One Category",
    "Moderate Variety",
    "Very Variety",
)
UNKNOWN_VARIETY = "Unknown"
SHOOTER_BANDS = (
    "never_played_shooter",
    "nonshooter1to20",
    "enthusiast_2050",
    "shooter50plus",
)

LOW, MEDIUM, HIGH = LOYALTY_TIERS

# Shares are rounded to this many decimals before comparison, so that floating-point summation
# order cannot push a value across a band boundary or break a tie.
SHARE_DECIMALS = 12


def loyalty_tier(score_col: str, is_low: Column, is_medium: Column) -> Column:
    """Return the first matching loyalty tier. A score of +Infinity is always in the top tier."""
    return (
        when(col(score_col) == math.inf, HIGH)
        .when(is_low, LOW)
        .when(is_medium, MEDIUM)
        .otherwise(HIGH)
    )


def variety_band(score_col: str, edges: Sequence[float]) -> Column:
    """Return the band for a game variety score. Upper bounds are inclusive."""
    rounded = F.round(score_col, SHARE_DECIMALS)
    band = when(rounded.isNull(), UNKNOWN_VARIETY)
    for edge, label in zip(edges, VARIETY_BANDS):
        band = band.when(rounded <= edge, label)
    return band.otherwise(VARIETY_BANDS[-1])


def shooter_band(airtime_share_col: str, edges: Sequence[float]) -> Column:
    """Return the band for a shooter share, or null if it is above 0 but below the first edge."""
    share = col(airtime_share_col)
    occasional_threshold, enthusiast_threshold, majority_threshold = edges
    never_label, occasional_label, enthusiast_label, majority_label = SHOOTER_BANDS
    return (
        when(share > majority_threshold, majority_label)
        .when(share >= enthusiast_threshold, enthusiast_label)
        .when(share >= occasional_threshold, occasional_label)
        .when(share == 0, never_label)
    )
