"""Airtime, audience and content mix per channel.

Every table here and in the other scoring stages has a ``run_date`` column, so that multiple run
dates can be scored in a single pass over the samples.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    from_utc_timestamp,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from airtally.config import Config
from airtally.functions.measures import (
    audience_totals,
    average_viewers,
    merge_audience_totals,
    sum_or_zero,
    sum_where,
)
from airtally.functions.nulls import not_null
from airtally.functions.periods import TimeRange, enclosing_range, utc_day
from airtally.sources.inputs import Inputs

CHANNEL_KEYS = ["run_date", "channel_id"]


def scoring_span(config: Config, run_dates: Sequence[date]) -> TimeRange:
    """Return the time range covering the trailing and local windows of all run dates."""
    run_configs = map(config.on, run_dates)
    return enclosing_range(
        window
        for cfg in run_configs
        for window in (cfg.trailing_window, cfg.local_window)
    )


def build_audience_cells(
    samples: DataFrame, config: Config, run_dates: Sequence[date]
) -> DataFrame:
    """Aggregate samples into audience cells: sample counts by channel, game and viewer count.

    Scoring needs no other sample data. ``trailing_samples`` and ``local_samples`` count a cell's
    samples in the run date's two windows. The counts are additive across disjoint sets of samples.
    """
    run_configs = [config.on(run_date) for run_date in sorted(set(run_dates))]
    window_counts = (
        struct(
            lit(cfg.run_date).alias("run_date"),
            count_if(cfg.trailing_window.holds()).alias("trailing_samples"),
            count_if(cfg.local_window.holds()).alias("local_samples"),
        )
        for cfg in run_configs
    )
    return (
        samples.filter(scoring_span(config, run_dates).holds())
        .groupBy("channel_id", "game_id", "viewers")
        .agg(array(*window_counts).alias("runs"))
        .select("channel_id", "game_id", "viewers", inline("runs"))
        .filter((col("trailing_samples") > 0) | (col("local_samples") > 0))
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Sum the sample counts into one row per cell.

    This only saves space, since every scoring stage aggregates duplicate cells itself. Extra
    columns that are functionally dependent on the cell, such as a partition column, are preserved.
    """
    count_cols = ("trailing_samples", "local_samples")
    key_cols = (name for name in cells.columns if name not in count_cols)
    return cells.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def build_daily_cells(samples: DataFrame, config: Config) -> DataFrame:
    """Build audience cells per UTC day and local day, which can be rolled up for any run date."""
    local_day = utc_day(from_utc_timestamp("pulled_at", config.timezone))
    day_cols = utc_day("pulled_at").alias("pulled_day"), local_day.alias("local_day")
    return (
        samples.filter(not_null("pulled_at"))
        .groupBy(*day_cols, "channel_id", "game_id", "viewers")
        .agg(count("*").alias("samples"))
    )


def roll_up_daily_cells(daily_cells: DataFrame, config: Config) -> DataFrame:
    """Roll up the output of ``build_daily_cells`` into audience cells for the run date."""
    return _aggregate_rollup(
        daily_cells.withColumns(_window_sample_counts(config)), config.run_date
    )


def update_cells_incrementally(
    cells: DataFrame, daily_cells: DataFrame, previous_run_date: date, config: Config
) -> DataFrame:
    """Incrementally update audience cells from ``previous_run_date`` to the configured run date.

    ``daily_cells`` must include every daily cell that enters or leaves a window between the two
    dates. Any other rows have no effect.
    """
    old_counts = _window_sample_counts(config.on(previous_run_date))
    new_counts = _window_sample_counts(config)
    deltas = daily_cells.withColumns(
        {name: new_counts[name] - old_counts[name] for name in new_counts}
    )
    deltas = deltas.filter((col("trailing_samples") != 0) | (col("local_samples") != 0))
    return _aggregate_rollup(
        cells.unionByName(deltas, allowMissingColumns=True), config.run_date
    )


def _window_sample_counts(config: Config) -> dict[str, Column]:
    """Return expressions for a daily cell's sample count in each window, or 0 if outside it."""

    def count_in_window(day_col: str, days_back: int) -> Column:
        is_in_window = col(day_col).between(
            config.days_back(days_back), config.run_date
        )
        return when(is_in_window, col("samples")).otherwise(0)

    return {
        "trailing_samples": count_in_window("pulled_day", config.lookback_days),
        "local_samples": count_in_window("local_day", config.lookback_days - 1),
    }


def _aggregate_rollup(df: DataFrame, run_date: date) -> DataFrame:
    key_cols = ["channel_id", "game_id", "viewers"]
    count_cols = ["trailing_samples", "local_samples"]
    return (
        merge_cells(df.select(*key_cols, *count_cols))
        .filter((col("trailing_samples") > 0) | (col("local_samples") > 0))
        .select(*key_cols, lit(run_date).alias("run_date"), *count_cols)
    )


def rollup_samples(inputs: Inputs, config: Config) -> DataFrame:
    """Compute audience totals per channel and game over the trailing window, keeping null ids."""
    return (
        inputs.samples_within(config.trailing_window)
        .groupBy("channel_id", "game_id")
        .agg(*audience_totals())
        .withColumn("run_date", lit(config.run_date))
    )


def rollup_days(daily_totals: DataFrame, config: Config) -> DataFrame:
    """Compute the same rollup as ``rollup_samples`` from audience totals per ``pulled_day``."""
    first_day = config.days_back(config.lookback_days)
    return (
        daily_totals.filter(col("pulled_day").between(first_day, config.run_date))
        .groupBy("channel_id", "game_id")
        .agg(*merge_audience_totals())
        .withColumn("run_date", lit(config.run_date))
    )


def rollup_cells(cells: DataFrame, by_game: bool = True) -> DataFrame:
    """Compute the same rollup as ``rollup_samples`` from audience cells.

    If ``by_game`` is false, aggregate per channel instead of per channel and game.
    """
    sample_count = col("trailing_samples")
    return (
        cells.filter(sample_count > 0)
        .groupBy([*CHANNEL_KEYS, "game_id"] if by_game else CHANNEL_KEYS)
        .agg(
            F.sum(sample_count).alias("samples"),
            sum_where(col("viewers").isNotNull(), "trailing_samples").alias(
                "viewer_samples"
            ),
            F.sum(col("viewers") * sample_count).alias("viewer_sum"),
        )
    )


def with_game_flags(
    df: DataFrame, games: DataFrame, title_lists: DataFrame
) -> DataFrame:
    """Add ``title``, ``is_shooter`` and ``is_nongaming``. Both flags are false for unknown games."""
    title_flags = title_lists.groupBy("title").agg(
        bool_or(col("list_name") == "shooter").alias("is_shooter"),
        bool_or(col("list_name") == "nongaming").alias("is_nongaming"),
    )
    game_flags = games.join(title_flags, "title", "left")
    return df.join(game_flags, "game_id", "left").fillna(
        False, ["is_shooter", "is_nongaming"]
    )


def compute_game_activity(
    rollup: DataFrame, games: DataFrame, title_lists: DataFrame, config: Config
) -> DataFrame:
    """Add the game flags, ``acv``, ``airtime`` and ``hours_watched`` to the rollup.

    A sample with a null viewer count adds to airtime and is imputed with the game's average.
    """
    airtime = col("samples") / config.samples_per_hour
    return with_game_flags(rollup, games, title_lists).withColumns(
        {
            "acv": average_viewers(),
            "airtime": airtime,
            "hours_watched": airtime * average_viewers(),
        }
    )


def aggregate_channel_totals(rollup: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``samples``, ``acv`` and any extra aggregates per channel, across all its games."""
    return rollup.groupBy(*CHANNEL_KEYS).agg(
        F.sum("samples").alias("samples"),
        try_divide(F.sum("viewer_sum"), F.sum("viewer_samples")).alias("acv"),
        *aggregates,
    )


def filter_eligible_channels(
    totals: DataFrame, channels: DataFrame, config: Config
) -> DataFrame:
    """Filter the totals to channels with enough airtime, a ``name`` and a language (``lang``)."""
    valid_channels = channels.filter(not_null("name", "language")).withColumnRenamed(
        "language", "lang"
    )
    return totals.filter(col("samples") > config.min_samples).join(
        valid_channels, "channel_id"
    )


def compute_eligible_content_mix(
    rollup: DataFrame, inputs: Inputs, config: Config
) -> DataFrame:
    """Compute shooter and non-gaming shares of airtime and hours watched per eligible channel.

    The ``pct_`` columns are fractions. The two that end in ``_airtime`` are based on sample
    counts, the others on hours watched (``hw``).
    """
    is_shooter = col("is_shooter")
    is_nongaming = col("is_nongaming")
    totals = aggregate_channel_totals(
        compute_game_activity(rollup, inputs.games, inputs.title_lists, config),
        sum_where(is_shooter, "samples").alias("shooter_samples"),
        sum_where(is_nongaming, "samples").alias("nongaming_samples"),
        sum_where(is_shooter, "hours_watched").alias("shooter_hw"),
        sum_where(is_nongaming, "hours_watched").alias("nongaming_hw"),
        sum_or_zero("hours_watched").alias("total_hw"),
    )
    shooter_hw_share = try_divide("shooter_hw", "total_hw")
    shooter_airtime_share = col("shooter_samples") / col("samples")
    return filter_eligible_channels(totals, inputs.channels, config).withColumns(
        {
            "nongaming_airtime": col("nongaming_samples") / config.samples_per_hour,
            "shooter_airtime": col("shooter_samples") / config.samples_per_hour,
            "total_airtime": col("samples") / config.samples_per_hour,
            "pct_shooter": shooter_hw_share,
            "pct_nonshooter": 1 - shooter_hw_share,
            "pct_non_gaming": try_divide("nongaming_hw", "total_hw"),
            "pct_shooter_airtime": shooter_airtime_share,
            "pct_nonshooter_airtime": 1 - shooter_airtime_share,
        }
    )
