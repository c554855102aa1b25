"""Loyalty scoring, which measures audience stability across titles.

Scores are computed per entity. An entity is either a channel name (the default), which pools the
samples of all channels with that name, or a single channel. See ``Config.entity_key``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airtally.config import Config
from airtally.functions.measures import inverse_cv
from airtally.functions.nulls import not_null
from airtally.operators.groups import join_group_aggregates
from airtally.operators.quantiles import viewer_quartiles
from airtally.operators.tiers import with_tiers
from airtally.plans.scoring.activity import CHANNEL_KEYS


def entity_keys(config: Config) -> list[str]:
    """Return the key columns that identify a scored entity and its run."""
    return ["run_date", config.entity_key]


def get_pooled_channels(
    eligible_channels: DataFrame, channels: DataFrame, config: Config
) -> DataFrame:
    """Return all channels of the entities that have at least one eligible channel."""
    entities = eligible_channels.select(*entity_keys(config)).distinct()
    return channels.join(entities, config.entity_key).select(*CHANNEL_KEYS, "name")


def local_cells(cells: DataFrame, games: DataFrame) -> DataFrame:
    """Filter audience cells to known games in the local window and add the game title."""
    return (
        cells.filter(col("local_samples") > 0)
        .drop("trailing_samples")
        .join(games, "game_id")
    )


def compute_channel_quartiles(
    cells: DataFrame, pooled_channels: DataFrame, config: Config
) -> DataFrame:
    """Add the entity's viewer quartiles to each pooled channel; null if it has no viewer counts."""
    keys = entity_keys(config)
    quartiles = viewer_quartiles(
        cells.join(pooled_channels, CHANNEL_KEYS), keys, weight="local_samples"
    )
    return join_group_aggregates(
        pooled_channels, quartiles.drop("samples"), keys, "left"
    )


def compute_mean_audience(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``samples`` and ``mean_viewers`` per group of cells, dropping rows with null keys."""
    sample_count = F.sum("local_samples")
    viewer_sum = F.sum(col("viewers") * col("local_samples"))
    return (
        cells.filter(not_null(*keys))
        .groupBy(*keys)
        .agg(
            sample_count.alias("samples"),
            (viewer_sum / sample_count).alias("mean_viewers"),
        )
    )


def standardise_score(raw_score: Column, config: Config) -> Column:
    """Standardise the score with a fixed centre and scale, so that runs stay comparable."""
    return (raw_score - config.score_centre) / config.score_scale


def score_titles(
    supported_titles: DataFrame, keys: Sequence[str], config: Config
) -> DataFrame:
    """Score each group from the mean audiences of its supported titles.

    Titles are weighted equally. The score is null for a group with one title or no viewers.
    """
    return (
        supported_titles.groupBy(*keys)
        .agg(
            count("*").alias("title_count"),
            inverse_cv("mean_viewers").alias("raw_score"),
        )
        .withColumn("final_loyalty_score", standardise_score(col("raw_score"), config))
    )


def with_loyalty_category(
    scores: DataFrame, keys: Sequence[str], config: Config
) -> DataFrame:
    """Add ``loyalty_category``, the quantile tier of each score within its ``keys`` group."""
    tiered_scores = with_tiers(
        scores, keys, "final_loyalty_score", config.tier_quantiles
    )
    return tiered_scores.withColumnRenamed("tier", "loyalty_category").drop(
        "tier_count"
    )
