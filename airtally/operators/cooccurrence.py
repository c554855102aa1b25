"""Pairwise item co-occurrence counts: the product of a sparse binary matrix and its transpose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from airtally.operators.groups import with_group_totals

_ITEMS_PER_TILE = 128


def count_cooccurrences(
    memberships: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Return each co-occurring pair ``item_a`` < ``item_b`` with its count of ``shared`` groups.

    ``memberships`` has one row per group and item, and should be materialized. Each group's items
    are split into tiles, so a large group is multiplied in bounded blocks spread across all tasks,
    and identical blocks are multiplied only once. Pair counts are aggregated map-side, so
    per-group pairs are never shuffled or stored.
    """
    tiles = (
        with_group_totals(
            memberships, [group_col], tiles=ceil(count("*") / _ITEMS_PER_TILE)
        )
        .groupBy(group_col, "tiles", pmod(xxhash64(item_col), "tiles").alias("tile"))
        .agg(sort_array(collect_list(item_col)).alias("items"))
    )
    row_tiles = tiles.select(
        group_col,
        col("items").alias("row_items"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    # Use an explicit partition count: blocks are small until they are exploded, so Spark would
    # otherwise coalesce them into a few tasks.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = (
        row_tiles.join(tiles, [group_col, "tile"])
        .filter(array_min("row_items") < array_max("items"))
        .groupBy("row_items", "items")
        .count()
        .repartition(num_partitions)
    )
    return (
        blocks.select(explode("row_items").alias("item_a"), "items", "count")
        .select("item_a", explode("items").alias("item_b"), "count")
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("shared"))
    )
