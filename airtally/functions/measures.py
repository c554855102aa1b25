"""Ratios, audience totals and dispersion measures used in scoring.

Undefined values are always null, never NaN: Spark sorts NaN above every number, so bucketing would
assign it to the top band.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum the column over rows matching the condition, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))


def square(column: str) -> Column:
    """Square the column, casting to double to avoid overflow on large counts."""
    value = col(column).cast("double")
    return value * value


def whole_hours(viewer_sum_col: str, samples_per_hour: int) -> Column:
    """Convert a sum of viewer counts to hours watched, truncated toward zero."""
    return call_function("div", col(viewer_sum_col), lit(samples_per_hour))


def audience_totals() -> list[Column]:
    """Return partial aggregates over samples, mergeable with ``merge_audience_totals``."""
    return [
        count("*").alias("samples"),
        count("viewers").alias("viewer_samples"),
        F.sum("viewers").alias("viewer_sum"),
        F.max("viewers").alias("peak_viewers"),
    ]


def merge_audience_totals() -> list[Column]:
    """Return aggregates that merge partial ``audience_totals`` rows into overall totals."""
    return [
        F.sum("samples").alias("samples"),
        F.sum("viewer_samples").alias("viewer_samples"),
        F.sum("viewer_sum").alias("viewer_sum"),
        F.max("peak_viewers").alias("peak_viewers"),
    ]


def average_viewers() -> Column:
    """Return average concurrent viewers (ACV) from audience totals; null if no viewer counts."""
    return try_divide("viewer_sum", "viewer_samples")


def inverse_cv(column: str) -> Column:
    """Return a group's inverse coefficient of variation (mean / sample standard deviation).

    The result is null for a single value. Multiple identical values give +Infinity if positive and
    null otherwise. Zero variance is detected by comparing min and max, which avoids rounding errors
    in the standard deviation.
    """
    return when(
        F.min(column) < F.max(column), try_divide(avg(column), stddev_samp(column))
    ).when((count(column) > 1) & (F.min(column) > 0), math.inf)


def gini_simpson_index(column: str) -> Column:
    """Return a group's Gini-Simpson index (1 - sum of squared shares), or 1 if its total is 0."""
    total = F.sum(column).cast("double")
    return 1 - ratio_or_zero(F.sum(square(column)), total * total)


def tukey_fences(multiplier: Column | float) -> tuple[Column, Column]:
    """Return Tukey's lower and upper outlier fences from the ``p25`` and ``p75`` columns."""
    margin = (col("p75") - col("p25")) * multiplier
    return col("p25") - margin, col("p75") + margin


def is_within_fences(multiplier: Column | float) -> Column:
    """Check whether ``viewers`` is within the Tukey fences, inclusive."""
    return col("viewers").between(*tukey_fences(multiplier))
