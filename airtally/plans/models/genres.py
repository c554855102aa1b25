"""Predict a game's genre from its title words and the channels that stream it.

Each word and channel is a feature (the ``clue`` column), and the model is a table of the genre
distribution of labelled games per feature. It grows with the number of channels, so it is applied
with a join instead of being stored as a coefficient vector.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    struct,
    when,
)

from airtally.functions.measures import square, sum_or_zero, sum_where
from airtally.functions.text import words
from airtally.plans.graphs.games import first_genre_per_game
from airtally.plans.models.training import report_quality
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path
from airtally.sources.tables import overwrite_table

# Hold out labelled games whose title length is divisible by this value.
_HOLDOUT_MODULUS = 4

# A game's channel features combined get half the weight of one perfectly predictive word. The genre
# base rate only breaks ties and acts as a fallback for games with no known features.
_CHANNEL_WEIGHT = 0.5
_BASE_RATE_WEIGHT = 0.001


def genre_prediction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict a genre for every streamed game with a title, to impute missing lookup values.

    The labels of ``held_out`` titles are excluded from training and used to measure accuracy.
    """
    output = output or scratch_path(spark, "genre-prediction")
    inputs = open_inputs(spark, source)
    game_channels = materialize(
        inputs.samples.select("game_id", "channel_id").distinct()
    )
    has_genre = col("genre").isNotNull()
    games = materialize(
        first_genre_per_game(inputs)
        .join(game_channels.select("game_id").distinct(), "game_id")
        .withColumn("held_out", has_genre & (length("title") % _HOLDOUT_MODULUS == 0))
    )
    features = build_genre_features(games, game_channels)
    model = overwrite_table(
        _genre_shares(features, games.filter(has_genre & ~col("held_out"))),
        f"{output}/model",
    )
    predictions = materialize(
        games.join(predict_genres(model, features), "game_id", "left").select(
            "game_id",
            "title",
            col("genre").alias("known_genre"),
            "held_out",
            "predicted_genre",
        )
    )
    is_correct = (col("predicted_genre") == col("known_genre")).cast("int")
    metrics = {"rows": count("*"), "accuracy": avg(is_correct)}
    report_quality(predictions.filter("held_out"), metrics, output)
    return predictions


def build_genre_features(games: DataFrame, game_channels: DataFrame) -> DataFrame:
    """Build feature rows for games with a title, given the distinct (game, channel) pairs."""
    title_words = games.select("game_id", lit("word"), explode(words("title")))
    channels = (
        game_channels.dropna()
        .join(games, "game_id", "semi")
        .select("game_id", lit("channel"), col("channel_id").cast("string"))
    )
    base_rate = games.select("game_id", lit("base_rate"), lit(""))
    return title_words.union(channels).union(base_rate).toDF("game_id", "kind", "clue")


def predict_genres(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return each game's ``predicted_genre``, chosen by a weighted vote over its features."""
    kind = col("kind")
    votes = (
        features.join(model, ["kind", "clue"])
        .groupBy("game_id", "genre")
        .agg(
            # Squaring lets one discriminative word outweigh several that occur in every genre.
            sum_or_zero(when(kind == "word", square("share"))).alias("words"),
            sum_where(kind == "channel", "share").alias("channels"),
            sum_where(kind == "base_rate", "share").alias("base_rate"),
        )
    )
    channel_share = col("channels") / (
        F.sum("channels").over(Window.partitionBy("game_id")) + 1
    )
    tie_break = _BASE_RATE_WEIGHT * col("base_rate")
    score = col("words") + _CHANNEL_WEIGHT * channel_share + tie_break
    return (
        votes.withColumn("score", F.round(score, 10))
        .groupBy("game_id")
        .agg(min_by("genre", struct(-col("score"), "genre")).alias("predicted_genre"))
    )


def _genre_shares(features: DataFrame, labelled_games: DataFrame) -> DataFrame:
    # Smooth by adding 1 to the denominator, so a feature seen only once does not get a share of 1.
    smoothed_total = F.sum("count").over(Window.partitionBy("kind", "clue")) + 1
    return (
        features.join(labelled_games, "game_id")
        .groupBy("kind", "clue", "genre")
        .count()
        .select("kind", "clue", "genre", (col("count") / smoothed_total).alias("share"))
    )
