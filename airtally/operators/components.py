"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration merges every node into its leader: the node with the lowest hash among itself and
its neighbours. This shrinks the graph by a constant factor regardless of topology, so even a long
chain takes only O(log n) iterations, and a high-degree node costs only a ``min`` aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from airtally.operators.groups import with_group_totals
from airtally.sources.scratch import materialize, materialize_with_count


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest member id) and ``component_size``.

    ``nodes`` has one column of unique ids, and ``edges`` has two columns of those ids. Edge
    direction, duplicate edges and self-loops are ignored.
    """
    contractions: list[DataFrame] = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges.toDF("a", "b")))
    while edge_count:
        contractions.append(materialize(_elect_leaders(edges, salt=len(contractions))))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )
        edges, edge_count = materialize_with_count(_normalize_edges(contracted))

    # Resolve roots backwards from the smallest graph so each contraction is joined only once.
    *earlier_mappings, roots = [
        nodes.toDF("node").withColumn("leader", col("node")),
        *contractions,
    ]
    for leaders in reversed(earlier_mappings):
        roots = _relabel_nodes(leaders, "leader", roots)
    return with_group_totals(
        materialize(roots),
        ["leader"],
        component=F.min("node"),
        component_size=count("*"),
    ).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _elect_leaders(edges: DataFrame, salt: int) -> DataFrame:
    hashed_a, hashed_b = (
        struct(xxhash64(lit(salt), endpoint).alias("hash"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(hashed_a, hashed_b).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    label_mapping = leaders.select(
        col("node").alias(node_col), col("leader").alias("new_label")
    )
    joined = df.join(label_mapping, node_col, "left")
    return joined.withColumn(node_col, coalesce("new_label", node_col)).drop(
        "new_label"
    )
