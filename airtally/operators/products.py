"""Exact top-k entries per row of a sparse matrix product, computed in blocks.

A join would produce a row for every group, item and linked item: thousands per group, of which only
a few are kept. Instead, each task takes a shard of the groups and a tile of the links, accumulates
each group's products in one vector, and emits the top k. Neither input is collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from airtally.operators.groups import top_n_per_group
from airtally.sources.scratch import materialize_with_count

_GROUPS_PER_SHARD = 50_000
_LINKS_PER_TILE = 2_000_000


def top_unseen_items(
    groups: DataFrame, key: str, links: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` items that each ``key`` does not already have, ranked in ``place``.

    ``groups`` has one row per key, with its ``items`` as structs of ``item`` and ``weight``.
    ``links`` has a ``value`` per ``item`` and ``other`` item. An item's score is the sum of weight
    times value over its incoming links. Items are integer IDs, and ties go to the smaller ID.
    """
    groups, group_count = materialize_with_count(groups.select(key, "items"))
    links, link_count = materialize_with_count(links)
    parallelism = groups.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(math.ceil(link_count / _LINKS_PER_TILE), 1)
    num_shards = math.ceil(
        max(group_count / _GROUPS_PER_SHARD, parallelism / num_tiles)
    )

    def partition_by_block(df: DataFrame, shard: Column, tile: Column) -> DataFrame:
        block = (col("shard") * num_tiles + col("tile")).cast("int")
        assigned = (
            df.withColumn("shard", shard)
            .withColumn("tile", tile)
            .withColumn("block", block)
        )
        return assigned.repartitionById(num_shards * num_tiles, "block")

    def explode_range(size: int) -> Column:
        return explode(sequence(lit(0), lit(size - 1)))

    tiled_links = links.groupBy(
        "item", pmod(xxhash64("other"), lit(num_tiles)).alias("tile")
    ).agg(collect_list(struct("other", "value")).alias("links"))
    block_top_items = (
        partition_by_block(
            groups, pmod(xxhash64(key), lit(num_shards)), explode_range(num_tiles)
        )
        .groupBy("block")
        .cogroup(
            partition_by_block(
                tiled_links, explode_range(num_shards), col("tile")
            ).groupBy("block")
        )
        .applyInArrow(
            lambda shard, tile: _top_items_in_block(shard, tile, key, k),
            StructType(
                [groups.schema[key], *StructType.fromDDL("item long, score double")]
            ),
        )
    )
    return top_n_per_group(block_top_items, [key], [desc("score"), "item"], k).drop(
        "score"
    )


def _top_items_in_block(shard: pa.Table, tile: pa.Table, key: str, k: int) -> pa.Table:
    link_lists = tile["links"].combine_chunks()
    targets, values = link_lists.flatten().flatten()
    candidates = pc.unique(targets).sort()
    column_by_item = {
        item: column for column, item in enumerate(candidates.to_pylist())
    }
    offsets = np.cumsum(link_lists.value_lengths().to_numpy())
    columns = np.split(
        pc.index_in(targets, candidates).to_numpy().astype(np.intp), offsets
    )
    links_by_item = dict(
        zip(
            tile["item"].to_pylist(), zip(columns, np.split(values.to_numpy(), offsets))
        )
    )

    limit = min(k, len(candidates))
    top_indices = np.zeros((len(shard), limit), np.intp)
    top_scores = np.zeros((len(shard), limit))
    for row, items in enumerate(shard["items"] if limit else ()):
        scores = np.zeros(len(candidates))
        for entry in items.as_py():
            if entry["item"] in links_by_item:
                target_columns, link_values = links_by_item[entry["item"]]
                scores[target_columns] += entry["weight"] * link_values
            if entry["item"] in column_by_item:
                scores[column_by_item[entry["item"]]] = -np.inf
        # Round so that floating-point summation order cannot affect tie-breaking.
        scores = np.rint(scores * 1e10)
        top_with_ties = np.flatnonzero(scores >= np.partition(scores, -limit)[-limit])
        top_indices[row] = top_with_ties[
            np.argsort(-scores[top_with_ties], kind="stable")[:limit]
        ]
        top_scores[row] = scores[top_indices[row]]

    is_unseen = top_scores > -np.inf
    return pa.table(
        {
            key: shard[key].take(np.nonzero(is_unseen)[0]),
            "item": candidates.take(top_indices[is_unseen]).cast(pa.int64()),
            "score": top_scores[is_unseen],
        }
    )
