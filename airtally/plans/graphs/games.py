"""Game graph analyses based on shared channels and game transitions."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.nulls import not_null
from airtally.operators.components import connected_components
from airtally.operators.cooccurrence import count_cooccurrences
from airtally.operators.fixed_point import solve_fixed_point
from airtally.plans.insights.broadcasts import game_transitions
from airtally.plans.scoring.activity import rollup_samples
from airtally.sources.inputs import Inputs, Source, open_inputs
from airtally.sources.scratch import materialize, materialize_with_metrics


def game_pair_affinity(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute channel overlap metrics for each pair of games regularly aired by the same channel.

    ``lift`` is the observed overlap divided by the overlap expected under independence.
    """
    channel_games = _regular_channel_games(open_inputs(spark, source), config)
    total_channels = channel_games.agg(count_distinct("channel_id")).scalar()
    shared = col("shared_channels")
    return (
        _compute_channel_overlaps(channel_games)
        .withColumn("jaccard", shared / col("either_channels"))
        .withColumn(
            "lift", shared / col("channels_a") * total_channels / col("channels_b")
        )
        .drop("either_channels")
    )


def game_families(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    min_shared_channels: int = 2,
    min_jaccard: float = 0.05,
) -> DataFrame:
    """Group games into families, the connected components of the channel overlap graph.

    Genres are ignored. ``family_id`` is the smallest game id in the component.
    """
    channel_games = _regular_channel_games(open_inputs(spark, source), config)
    shared = col("shared_channels")
    edges = _compute_channel_overlaps(channel_games, min_shared_channels).filter(
        shared / col("either_channels") >= min_jaccard
    )
    games = channel_games.select("game_id").distinct()
    families = connected_components(games, edges.select("game_a", "game_b"))
    return families.toDF("game_id", "family_id", "family_size")


def genre_spread(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Impute missing genres by label propagation over shared channels.

    An unlabelled game takes the genre whose games share the most channels with it. ``round_no`` is
    the iteration that labelled it, or 0 if the genre came from the lookup table. Votes are
    aggregated per channel to avoid generating game pairs. Only the frontier (games labelled in the
    previous iteration) votes, since games labelled earlier have no unlabelled neighbours.
    """
    inputs = open_inputs(spark, source)
    channel_games = _regular_channel_games(inputs, config)
    genre = col("genre")
    labels = (
        channel_games.select("game_id")
        .distinct()
        .join(first_genre_per_game(inputs).drop("title"), "game_id", "left")
        .withColumn("round_no", when(genre.isNotNull(), 0))
    )
    for step in count(1):
        in_frontier = col("round_no") == step - 1
        labels, metrics = materialize_with_metrics(
            labels, voters=count_if(in_frontier), unlabelled=count_if(genre.isNull())
        )
        if not (metrics["voters"] and metrics["unlabelled"]):
            break
        frontier_edges = channel_games.join(labels.filter(in_frontier), "game_id")
        votes = frontier_edges.groupBy("channel_id", genre).count()
        new_labels = (
            channel_games.join(labels.filter(genre.isNull()), "game_id", "semi")
            .join(votes, "channel_id")
            .groupBy("game_id", genre)
            .agg(F.sum("count").alias("weight"))
            .groupBy("game_id")
            .agg(min_by(genre, struct(-col("weight"), genre)).alias("elected"))
        )
        labels = labels.join(new_labels, "game_id", "left").select(
            "game_id",
            coalesce(genre, "elected").alias("genre"),
            coalesce("round_no", when(col("elected").isNotNull(), step)).alias(
                "round_no"
            ),
        )
    return labels


def game_switch_rank(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank over the game transition graph.

    The random walk follows an observed transition with probability ``damping``. Otherwise, or at a
    dangling node, it teleports to any game. Uniform teleportation only scales the scores, so it is
    enough to solve for one initial visit per game and normalise the visit counts at the end.
    """
    transitions = materialize(game_transitions(spark, source, config))
    incoming = transitions.select(col("to_game_id").alias("node"), "transitions")
    games = (
        incoming.union(transitions.select("from_game_id", lit(0)))
        .groupBy("node")
        .agg(F.sum("transitions").alias("inflow"))
    )
    edges = transitions.select(
        col("from_game_id").alias("node"),
        col("to_game_id").alias("target"),
        (col("probability") * damping).alias("weight"),
    )
    visits = solve_fixed_point(games.select("node", lit(1.0).alias("constant")), edges)
    total_visits = visits.agg(F.sum("value")).scalar()
    return visits.join(games, "node").select(
        col("node").alias("game_id"),
        (col("value") / total_visits).alias("score"),
        "inflow",
    )


def first_genre_per_game(inputs: Inputs) -> DataFrame:
    """Return each titled game with its title's alphabetically first ``genre``, or null if none."""
    genres = inputs.genres.groupBy("title").agg(F.min("genre").alias("genre"))
    return inputs.games.filter(not_null("title")).join(genres, "title", "left")


def _regular_channel_games(inputs: Inputs, config: Config) -> DataFrame:
    """Return the (channel, game) pairs with more than ``min_title_samples`` recent samples."""
    rollup = rollup_samples(inputs, config)
    regular_pairs = rollup.filter(col("samples") > config.min_title_samples)
    return materialize(regular_pairs.select("channel_id", "game_id").dropna())


def _compute_channel_overlaps(
    channel_games: DataFrame, min_shared_channels: int = 1
) -> DataFrame:
    sizes = materialize(channel_games.groupBy("game_id").count())
    candidates = channel_games.join(
        sizes.filter(col("count") >= min_shared_channels), "game_id", "semi"
    )
    union_size = col("channels_a") + col("channels_b") - col("shared_channels")
    pair_columns = ["game_a", "game_b", "shared_channels"]
    return (
        count_cooccurrences(candidates, "channel_id", "game_id")
        .toDF(*pair_columns)
        .filter(col("shared_channels") >= min_shared_channels)
        .join(sizes.toDF("game_a", "channels_a"), "game_a")
        .join(sizes.toDF("game_b", "channels_b"), "game_b")
        .select(
            *pair_columns,
            "channels_a",
            "channels_b",
            union_size.alias("either_channels")
        )
    )
