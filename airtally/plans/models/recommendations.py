"""Recommend games to channels using item-based collaborative filtering.

The model stores co-occurrence counts (shared channels per game pair) and each game's overall
popularity, the prior toward which estimates from rarely streamed games are shrunk. Every game in a
channel's history contributes, with a weight that increases with airtime.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    log1p,
    row_number,
    sequence,
    sort_array,
    struct,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.nulls import not_null
from airtally.functions.periods import TimeRange, start_of_day
from airtally.operators.cooccurrence import count_cooccurrences
from airtally.operators.groups import top_n_per_group
from airtally.operators.products import top_unseen_items
from airtally.operators.ranking import with_rank_stats
from airtally.plans.models.forecasts import forecast_cutoff
from airtally.plans.models.training import report_quality
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path
from airtally.sources.tables import StoredTable, overwrite_table

_CHANNEL_GAME_KEYS = ["channel_id", "game_id"]

# Sentinel rank for the popularity prior. No real game has it, and it is paired with every game.
_ANY_GAME = 0

# Strength of the popularity prior, as a pseudo-count of channels streaming the game.
_SHRINKAGE = 5.0


@dataclass(frozen=True)
class Recommender:
    """The fitted model: two tables whose size is bounded by the number of games."""

    games: DataFrame
    pairs: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, output: str) -> "Recommender":
        """Fit the model on the ``samples`` per channel and game, and save it to ``output``."""
        channel_counts = materialize(
            history.groupBy("game_id").agg(F.count("*").alias("channels"))
        )
        tie_break = row_number().over(Window.partitionBy("channels").orderBy("game_id"))
        total_channels = history.agg(count_distinct("channel_id")).scalar()
        games = with_rank_stats(channel_counts, [], "channels", descending=True).select(
            "game_id",
            "channels",
            (col("channels") / total_channels).alias("popularity"),
            (col("standing.rows_before") + tie_break).alias("popularity_rank"),
        )
        pairs = count_cooccurrences(
            history.select(*_CHANNEL_GAME_KEYS), "channel_id", "game_id"
        )
        return cls(
            overwrite_table(games, f"{output}/model/games"),
            overwrite_table(pairs, f"{output}/model/pairs"),
        )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "Recommender":
        """Load the model saved in ``output``."""
        tables = (
            StoredTable(spark, f"{output}/model/{name}") for name in ("games", "pairs")
        )
        return cls(*(table.read() for table in tables))

    def popular(self, history: DataFrame, count: int) -> DataFrame:
        """Return the ``count`` most popular games that each channel has not streamed."""
        candidate_ranks = sequence(lit(1), col("count") + count)
        unseen_games = (
            history.groupBy("channel_id")
            .count()
            .select("channel_id", explode(candidate_ranks).alias("popularity_rank"))
            .join(self.games, "popularity_rank")
            .join(history, _CHANNEL_GAME_KEYS, "anti")
        )
        return top_n_per_group(
            unseen_games, ["channel_id"], ["popularity_rank"], count
        ).select(*_CHANNEL_GAME_KEYS)

    def recommend(self, history: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` games each channel has not streamed, ranked by ``place``."""
        weight = log1p("samples") / (coalesce("channels", lit(0)) + _SHRINKAGE)
        weighted_item = struct(
            col("popularity_rank").alias("item"), weight.alias("weight")
        )
        prior_weight = _SHRINKAGE * F.sum(weight)
        prior = struct(
            lit(_ANY_GAME).cast("long").alias("item"), prior_weight.alias("weight")
        )
        channel_profiles = (
            history.join(self.games, "game_id", "left")
            .filter(weight.isNotNull())
            .groupBy("channel_id")
            .agg(
                array_append(sort_array(collect_list(weighted_item)), prior).alias(
                    "items"
                )
            )
        )
        top_items = top_unseen_items(
            channel_profiles, "channel_id", self._companions(), count
        )
        recommendations = top_items.join(self._ranks("game_id", "item"), "item")
        return recommendations.select("channel_id", "place", "game_id")

    def _companions(self) -> DataFrame:
        """Return symmetric co-occurrence counts and popularity priors, keyed by popularity rank."""
        cooccurrences = (
            self.pairs.join(self._ranks("item_a", "item"), "item_a")
            .join(self._ranks("item_b", "other"), "item_b")
            .select("item", "other", col("shared").cast("double").alias("value"))
        )
        popularity = self.games.select(lit(_ANY_GAME), "popularity_rank", "popularity")
        return cooccurrences.union(
            cooccurrences.select("other", "item", "value")
        ).union(popularity)

    def _ranks(self, game_col: str, rank_col: str) -> DataFrame:
        return self.games.select("game_id", "popularity_rank").toDF(game_col, rank_col)


def game_recommendations(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Recommend and rank games that each channel had not streamed before the latest period.

    That period is held out. The quality report gives the hit rate among channels that streamed a
    new game during it, along with the hit rate of a popularity baseline.
    """
    output = output or scratch_path(spark, "recommendations")
    is_history = TimeRange(end=start_of_day(forecast_cutoff(config))).holds()
    interactions = materialize(
        open_inputs(spark, source)
        .samples.filter(not_null(*_CHANNEL_GAME_KEYS, "pulled_at"))
        .groupBy(*_CHANNEL_GAME_KEYS)
        .agg(count_if(is_history).alias("samples"))
    )
    history = interactions.filter(col("samples") > 0)
    model = Recommender.fit(history, output)
    recommendations = materialize(model.recommend(history, count))

    channel_hits = (
        interactions.filter(col("samples") == 0)
        .join(history.select("channel_id").distinct(), "channel_id")
        .join(recommendations, _CHANNEL_GAME_KEYS, "left")
        .join(
            model.popular(history, count).withColumn("popular", lit(True)),
            _CHANNEL_GAME_KEYS,
            "left",
        )
        .groupBy("channel_id")
        .agg(
            (F.count("place") > 0).alias("hit"),
            (F.count("popular") > 0).alias("popular_hit"),
        )
    )
    hit_rates = {
        f"{hit}_rate": avg(col(hit).cast("int")) for hit in ("hit", "popular_hit")
    }
    report_quality(channel_hits, {"rows": F.count("*"), **hit_rates}, output)
    return recommendations
