"""Graph jobs that relate channels by shared games or names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lit,
    log1p,
    monotonically_increasing_id,
    sqrt,
    stack,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import average_viewers
from airtally.functions.nulls import not_null
from airtally.operators.components import connected_components
from airtally.operators.fixed_point import solve_fixed_point
from airtally.operators.groups import with_group_totals
from airtally.operators.neighbours import nearest_neighbours
from airtally.plans.scoring.activity import rollup_samples
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, materialize_with_metrics


def similar_channels(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    count: int = 5,
    accuracy: float = 0.9,
) -> DataFrame:
    """Find each eligible channel's nearest neighbours by cosine similarity of airtime per game.

    A channel is eligible if it has more than ``config.min_samples`` samples. Similarities are
    exact, but a neighbour may be missed. The search targets a total similarity of at least
    ``accuracy`` times that of the true nearest neighbours. Cost is linear in the channel count.
    """
    rollup = rollup_samples(open_inputs(spark, source), config)
    vectors = materialize(
        rollup.select("channel_id", "game_id", "samples")
        .toDF("id", "feature", "amount")
        .dropna()
    )
    eligible_vectors = with_group_totals(
        vectors, ["id"], samples=F.sum("amount")
    ).filter(col("samples") > config.min_samples)
    return nearest_neighbours(eligible_vectors, count, accuracy).select(
        col("id").alias("channel_id"),
        "place",
        col("neighbour").alias("neighbour_id"),
        "similarity",
    )


def channel_game_effects(
    spark: SparkSession, source: Source, config: Config = DEFAULTS, penalty: float = 1.0
) -> DataFrame:
    """Estimate the multiplicative effect of each channel and each game on viewership.

    Log viewership for each channel-game pair is fitted as the global mean plus a channel effect
    plus a game effect, by least squares with a ridge ``penalty`` on the effects.
    """
    inputs = open_inputs(spark, source)
    valid_samples = inputs.samples_within(config.trailing_window).filter(
        col("viewers") >= 0
    )
    pairs, metrics = materialize_with_metrics(
        rollup_samples(inputs.replacing(stream_peeks=valid_samples), config)
        .filter(not_null("channel_id", "game_id"))
        .filter(col("samples") > config.min_title_samples)
        .select("channel_id", "game_id", log1p(average_viewers()).alias("y")),
        mean=coalesce(avg("y"), lit(0.0)),
    )
    endpoints = pairs.withColumnsRenamed(
        {"channel_id": "channel", "game_id": "game"}
    ).unpivot("y", ["channel", "game"], "kind", "entity_id")
    # At the optimum, (pair_count + penalty) * effect = sum(y - mean - the other endpoint's effect).
    # Solving for effect * scale instead makes the system symmetric and speeds up convergence.
    scale = sqrt(F.count("*") + penalty)
    entities = materialize(
        endpoints.groupBy("kind", "entity_id")
        .agg(
            F.count("*").alias("pair_count"),
            scale.alias("scale"),
            (F.sum(col("y") - metrics["mean"]) / scale).alias("constant"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    for kind in ("channel", "game"):
        nodes = entities.filter(col("kind") == kind).select(
            "entity_id", "node", "scale"
        )
        pairs = pairs.join(
            nodes.toDF(f"{kind}_id", kind, f"{kind}_scale"), f"{kind}_id"
        )
    weight = (-1 / (col("channel_scale") * col("game_scale"))).alias("weight")
    symmetric_edges = stack(lit(2), "channel", "game", "game", "channel").alias(
        "node", "target"
    )
    return (
        solve_fixed_point(
            entities.select("node", "constant"), pairs.select(symmetric_edges, weight)
        )
        .join(entities, "node")
        .withColumn("factor", exp(col("value") / col("scale")))
        .select("kind", "entity_id", "pair_count", "factor")
    )


def name_reuse_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group channels linked by current or past names, which a history keyed by name would conflate.

    Each group is identified by its smallest channel ID. Channels sharing a name are linked only to
    the smallest channel ID with that name, so a placeholder name adds just one edge per channel.
    """
    inputs = open_inputs(spark, source)
    columns = ["channel_id", "name"]
    name_history = inputs.channels.select(*columns).union(
        inputs.channel_updates.select(*columns)
    )
    channel_names = materialize(name_history.filter(col("name") != "").distinct())
    edges = with_group_totals(channel_names, ["name"], first_bearer=F.min("channel_id"))
    groups = connected_components(
        name_history.select("channel_id").distinct(),
        edges.select("channel_id", "first_bearer"),
    ).toDF("channel_id", "group_id", "group_size")
    name_counts = (
        edges.filter(col("channel_id") == col("first_bearer"))
        .join(groups, "channel_id")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_names"))
    )
    return (
        groups.join(materialize(name_counts), "group_id", "left")
        .fillna(0, ["group_names"])
        .select(*groups.columns, "group_names")
    )
