"""Approximate counts of distinct channels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.nulls import not_null
from airtally.functions.periods import utc_day
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path
from airtally.sources.tables import overwrite_table

# HyperLogLog with 2^13 registers: at most 8 kB per sketch, with a standard error of 1.1%.
_HLL_LG_CONFIG_K = 13


def approx_active_channels(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each game's active channels per day and over the trailing 7 and 90 days.

    Writes one sketch per game and day to ``output``, and computes the estimates from those alone.
    """
    sketches = (
        open_inputs(spark, source)
        .samples.filter(not_null("channel_id", "game_id", "pulled_at"))
        .groupBy("game_id", utc_day("pulled_at").alias("pulled_day"))
        .agg(_channel_sketch())
    )
    return estimate_active_channels(
        overwrite_table(sketches, output or scratch_path(spark, "channel-sketches"))
    )


def estimate_active_channels(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 90)
) -> DataFrame:
    """Estimate each game's distinct channels over trailing windows from stored daily sketches."""
    # Each window partition holds only one sketch per day.
    game_window = Window.partitionBy("game_id").orderBy(unix_date("pulled_day"))

    def estimate(days: int) -> Column:
        merged = hll_union_agg("sketch").over(game_window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"channels_{days}d")

    return sketches.select("game_id", "pulled_day", *map(estimate, window_days))


def approx_genre_overlap(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate how many channels recently streamed either or both genres, for each genre pair.

    Samples are first aggregated to one sketch per genre, so the cost of the pairwise step depends
    only on the number of genres in the manually maintained lookup table.
    """
    inputs = open_inputs(spark, source)
    genre_sketches = materialize(
        inputs.samples_within(config.trailing_window)
        .filter(not_null("channel_id", "game_id"))
        .groupBy("game_id")
        .agg(_channel_sketch())
        .join(inputs.games.join(inputs.genres.dropna().distinct(), "title"), "game_id")
        .groupBy("genre")
        .agg(hll_union_agg("sketch").alias("sketch"))
        # This unpartitioned window holds only one row per genre.
        .withColumn("number", row_number().over(Window.orderBy("genre")))
    )
    preceding_numbers = explode(sequence(lit(1), col("number") - 1))
    replicated = genre_sketches.filter(col("number") > 1).withColumn(
        "number", preceding_numbers
    )
    size_a = hll_sketch_estimate("a.sketch")
    size_b = hll_sketch_estimate("b.sketch")
    union_estimate = hll_sketch_estimate(hll_union("a.sketch", "b.sketch"))
    union_size = least(greatest(union_estimate, size_a, size_b), size_a + size_b)
    return (
        genre_sketches.alias("a")
        .join(replicated.alias("b"), "number")
        .select(
            col("a.genre").alias("genre_a"),
            col("b.genre").alias("genre_b"),
            union_size.alias("either_channels"),
            (size_a + size_b - union_size).alias("both_channels"),
        )
    )


def _channel_sketch() -> Column:
    return hll_sketch_agg("channel_id", _HLL_LG_CONFIG_K).alias("sketch")
