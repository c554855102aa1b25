"""Exact, linearly interpolated quantiles per group, without moving a group's rows to one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from airtally.functions.nulls import not_null
from airtally.operators.ranking import magnitude_band, sum_before
from airtally.sources.scratch import materialize


def viewer_histogram(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the ``samples`` per group and non-null viewer count.

    Each row counts once, or ``weight`` times if given. A group's histogram size is bounded by its
    range of viewer counts, regardless of the number of samples.
    """
    sample_count = count("*") if weight is None else F.sum(weight)
    non_null_rows = df.filter(not_null("viewers"))
    return non_null_rows.groupBy(*keys, "viewers").agg(sample_count.alias("samples"))


def viewer_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``samples`` count and the named quantiles of its viewer histogram."""
    ordered_window = Window.partitionBy(*keys).orderBy("viewers")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_values = viewer_histogram(df, keys, weight).withColumns(
        {
            "first_position": sum_before("samples", ordered_window),
            "total": F.sum("samples").over(full_window),
        }
    )
    result = _interpolate_quantiles(ranked_values, keys, "viewers", quantiles)
    return result.withColumnRenamed("total", "samples")


def viewer_quartiles(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each group's ``samples`` and the quartiles ``p25`` and ``p75`` for outlier fences."""
    return viewer_quantiles(df, keys, {"p25": 0.25, "p75": 0.75}, weight)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the named quantiles per group for a high-cardinality column of finite values.

    The first pass counts rows per magnitude band and finds the bands containing the quantile
    positions. The second sorts only those bands. ``extra_aggs`` are additive aggregates to compute
    in the first pass. Rows with a null value are excluded entirely. Keys must not be null: wrap
    nullable keys in a struct.
    """
    values = df.filter(not_null(value_col)).select(
        *keys, value_col, magnitude_band(value_col).alias("band")
    )
    group_window = Window.partitionBy(*keys)
    start = col("start")
    end = col("start") + col("count")
    positions = map(_quantile_position, quantiles.values())
    target_bands = materialize(
        values.groupBy(*keys, "band")
        .agg(
            count("*").alias("count"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .withColumns({name: F.sum(name).over(group_window) for name in extra_aggs})
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("start", sum_before("count", group_window.orderBy("band")))
        .filter(
            reduce(
                or_, ((ceil(pos) >= start) & (floor(pos) < end) for pos in positions)
            )
        )
        .drop("count")
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked_values = (
        values.join(target_bands, [*keys, "band"])
        .groupBy(*target_bands.columns, value_col)
        .count()
        .withColumn("first_position", start + sum_before("count", band_window))
    )
    return _interpolate_quantiles(
        ranked_values, [*keys, *extra_aggs], value_col, quantiles
    ).drop("total")


def _quantile_position(quantile: float) -> Column:
    return (col("total") - 1) * quantile


def _interpolate_quantiles(
    ranked_values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Interpolate quantiles from each distinct value's ``first_position`` and group ``total``."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("first_position") <= position, col(value_col))).cast(
            "double"
        )

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    quantile_exprs = (
        interpolate(_quantile_position(q)).alias(name) for name, q in quantiles.items()
    )
    return ranked_values.groupBy(*keys, "total").agg(*quantile_exprs)
