"""Variety scoring, which measures how an entity's hours watched are spread over games and genres.

Titles and genres are both modelled as game labels, distinguished by ``kind``, so the same shuffles
compute shares and ranks for both. The size of every window partition here is bounded by the number
of labels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from airtally.config import Config
from airtally.functions.bands import SHARE_DECIMALS
from airtally.functions.measures import ratio_or_zero, square, whole_hours
from airtally.functions.nulls import not_null
from airtally.plans.scoring.activity import CHANNEL_KEYS
from airtally.plans.scoring.loyalty import entity_keys

_LABEL_COLUMNS = ("game_id", "kind", "label", "copies")


def build_title_labels(games: DataFrame) -> DataFrame:
    """Label each game with its title, skipping null titles."""
    titled_games = games.filter(not_null("title"))
    return titled_games.select("game_id", lit("game"), "title", lit(1)).toDF(
        *_LABEL_COLUMNS
    )


def build_genre_labels(games: DataFrame, genres: DataFrame) -> DataFrame:
    """Label each game with the genres of its title. Duplicate lookup rows are each counted."""
    # Aggregate to one row per title so Spark estimates the join as small enough to broadcast.
    genres_by_title = (
        genres.dropna()
        .groupBy("title", "genre")
        .count()
        .groupBy("title")
        .agg(collect_list(struct("genre", "count")).alias("genres"))
    )
    games_with_genres = games.join(genres_by_title, "title")
    return games_with_genres.select("game_id", lit("genre"), inline("genres")).toDF(
        *_LABEL_COLUMNS
    )


def build_all_labels(games: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the union of the title and genre labels."""
    return build_title_labels(games).unionByName(build_genre_labels(games, genres))


def with_channel_names(rollup: DataFrame, channels: DataFrame) -> DataFrame:
    """Join channel names to the rollup, dropping channels without a name."""
    return rollup.join(channels.select("channel_id", "name").dropna(), "channel_id")


def compute_label_shares(
    named_rollup: DataFrame, labels: DataFrame, config: Config
) -> DataFrame:
    """Compute each label's ``share`` of an entity's hours watched and its ``rank`` within its kind.

    A channel's shares cover its labelled games only, and are all 0 if it had no viewers. They are
    then summed across the entity's channels, so the shares of a name used by two channels sum
    to 2. ``squared_parts`` is the sum of the individual shares, squared before that aggregation.
    """
    # Fractional hours need no division by the sampling rate, since it cancels out in the shares.
    hours = col("viewer_sum")
    if config.whole_hours:
        hours = whole_hours("viewer_sum", config.samples_per_hour)
    weighted_hours = hours * col("copies")
    channel_total = F.sum(weighted_hours).over(
        Window.partitionBy(*CHANNEL_KEYS, "kind")
    )
    rank_window = Window.partitionBy(*entity_keys(config), "kind").orderBy(
        F.round("share", SHARE_DECIMALS).desc(), "label"
    )
    return (
        named_rollup.join(labels, "game_id")
        .withColumn("part", ratio_or_zero(weighted_hours, channel_total))
        .groupBy(*entity_keys(config), "kind", "label")
        .agg(F.sum("part").alias("share"), F.sum(square("part")).alias("squared_parts"))
        # Repartition so the ranking and any downstream per-entity aggregation share one shuffle.
        .repartition(config.entity_key)
        .withColumn("rank", row_number().over(rank_window))
    )


def rank_columns(kind: str, config: Config) -> list[str]:
    """Return the column names for the top N labels of the given kind."""
    top_n = config.top_games if kind == "game" else config.top_genres
    return [f"{kind}_rank_{rank}" for rank in range(1, top_n + 1)]


def game_variety_score() -> Column:
    """Return an aggregate expression for 1 minus the sum of squared game shares.

    The score is 0 for a single game and approaches 1 for many evenly watched games.
    """
    return 1 - F.sum(when(col("kind") == "game", col("squared_parts")))


def build_variety_summary(
    named_rollup: DataFrame, labels: DataFrame, config: Config
) -> DataFrame:
    """Compute variety scores and top games and genres for each entity with a genre-mapped title.

    ``variety_genre_score`` is inverted relative to the game score: 1 means a single genre.
    """

    def collect_top_labels(kind: str) -> Column:
        is_top_n = (col("kind") == kind) & (
            col("rank") <= len(rank_columns(kind, config))
        )
        return sort_array(collect_list(when(is_top_n, struct("rank", "label"))))[
            "label"
        ]

    def expand_to_rank_columns(kind: str) -> list[Column]:
        return [
            get(kind, i).alias(name)
            for i, name in enumerate(rank_columns(kind, config))
        ]

    return (
        compute_label_shares(named_rollup, labels, config)
        .groupBy(*entity_keys(config))
        .agg(
            game_variety_score().alias("variety_game_score"),
            F.sum(when(col("kind") == "genre", square("share"))).alias(
                "variety_genre_score"
            ),
            collect_top_labels("game").alias("game"),
            collect_top_labels("genre").alias("genre"),
        )
        .filter(not_null("variety_genre_score"))
        .select(
            *entity_keys(config),
            "variety_game_score",
            *expand_to_rank_columns("game"),
            "variety_genre_score",
            *expand_to_rank_columns("genre"),
        )
    )
