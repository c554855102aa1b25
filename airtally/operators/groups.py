"""Per-group aggregations and helpers for joining them back to skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from airtally.sources.scratch import materialize


def greatest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts highest per key. Nulls sort lowest.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    max_row = F.max(struct(*order_by)).alias("winner")
    return (
        df.groupBy(*keys)
        .agg(max_row, *aggregates)
        .select("*", "winner.*")
        .drop("winner")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so group size does not
    matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates to each row, computed over all rows with the same non-null keys.

    Unlike a window function, this pre-aggregates hot keys before the shuffle and lets Spark split
    skewed partitions in the join. ``df`` is read twice, so it should be materialized.
    """
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(materialize(aggregated), list(keys))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the next join is broadcast.

    Broadcasts pass through the driver. Spark limits the compressed size of each one but not their
    total, which matters for jobs that rejoin growing tables in every batch.
    """
    return df.hint("merge")


def join_group_aggregates(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same keys, preserving skew join optimization.

    By default Spark reuses the aggregate's partitioning for the join, but it only splits skewed
    joins when both sides come directly from a shuffle. Rebalancing the small side restores that.
    """
    return df.join(aggregated.hint("rebalance"), list(keys), how)
