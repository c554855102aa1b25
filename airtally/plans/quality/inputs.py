"""Data quality checks for the collector and the input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    median,
    pmod,
    timestamp_seconds,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import sum_or_zero, sum_where
from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    interval_number,
    micros_between,
    shift_timestamp,
    utc_day,
)
from airtally.operators.quantiles import exact_quantiles
from airtally.operators.sequences import find_runs
from airtally.sources.inputs import Inputs, Source, open_inputs
from airtally.sources.scratch import materialize_with_metrics, scratch_path
from airtally.sources.tables import overwrite_table


def input_quality_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a report of data quality issues that would distort scores without failing a refresh.

    Each check reports the number of rows ``checked`` and the number that ``failed``. A missing
    column or a data type mismatch raises an error instead.
    """
    inputs = open_inputs(spark, source)
    reports = [
        _run_sample_checks(inputs),
        _run_checks(
            inputs.channels,
            {
                "null_name": _count_nulls("name"),
                "null_language": _count_nulls("language"),
                "repeated_name": _count_duplicates("name"),
            },
        ),
        _run_checks(inputs.games, {"null_title": _count_nulls("title")}),
        _run_checks(
            inputs.genres,
            {
                "null_genre": _count_nulls("genre"),
                "repeated_lookup_title": _count_duplicates("title"),
            },
        ),
    ]
    return overwrite_table(
        reduce(DataFrame.unionByName, reports), output or scratch_path(spark, "quality")
    )


def collector_outages(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Detect full or partial polling outages, which understate airtime for all channels.

    A polling slot has low coverage if its channel count is below half the median for that time of
    day. Consecutive low-coverage slots are grouped into one outage.
    """
    slot_seconds = config.slot // SECOND
    channel_counts, slot_range = materialize_with_metrics(
        open_inputs(spark, source)
        .samples.filter(not_null("channel_id", "pulled_at"))
        .groupBy(interval_number("pulled_at", config.slot).alias("slot"))
        .agg(count_distinct("channel_id").alias("seen")),
        start=coalesce(F.min("slot"), lit(0)),
        end=coalesce(F.max("slot") + 1, lit(0)),
    )
    # Each window partition has only one row per day.
    time_of_day_window = Window.partitionBy(pmod("slot", lit(DAY // config.slot)))
    slots = (
        spark.range(slot_range["start"], slot_range["end"])
        .toDF("slot")
        .join(channel_counts, "slot", "left")
        .fillna(0, ["seen"])
        .withColumn("usual", median("seen").over(time_of_day_window))
        .withColumn("slot_start", timestamp_seconds(col("slot") * slot_seconds))
    )
    measures = {
        "slots": (F.sum, lit(1)),
        "seen": (F.sum, "seen"),
        "expected": (F.sum, "usual"),
    }
    is_low_coverage = col("seen") < col("usual") / 2
    return find_runs(
        slots, [], "slot_start", is_low_coverage, config.slot, measures
    ).select(
        col("started_at").alias("outage_start"),
        shift_timestamp("ended_at", config.slot).alias("outage_end"),
        *measures,
    )


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily ingestion latency in seconds, to show when a day is complete enough to score."""
    delay_seconds = micros_between("pulled_at", "loaded_at") / (SECOND // MICROSECOND)
    delays = (
        open_inputs(spark, source)
        .samples.filter(not_null("pulled_at"))
        .select(utc_day("pulled_at").alias("pulled_day"), delay_seconds.alias("delay"))
    )
    return exact_quantiles(
        delays,
        ["pulled_day"],
        "delay",
        {"median_delay": 0.5, "p99_delay": 0.99, "max_delay": 1.0},
        samples=count("*"),
        over_hour=count_if(col("delay") > HOUR // SECOND),
        over_day=count_if(col("delay") > DAY // SECOND),
    )


def _count_nulls(column: str) -> Column:
    return count_if(col(column).isNull())


def _count_duplicates(column: str) -> Column:
    return count(column) - count_distinct(column)


def _run_checks(
    df: DataFrame, failure_counts: Mapping[str, Column], checked: Column | None = None
) -> DataFrame:
    checked = count("*") if checked is None else checked
    counts = df.agg(
        checked.alias("checked"), *(c.alias(name) for name, c in failure_counts.items())
    )
    check_results = counts.unpivot(
        "checked", list(failure_counts), "check_name", "failed"
    )
    return check_results.select("check_name", "checked", "failed")


def _run_sample_checks(inputs: Inputs) -> DataFrame:
    """Run the sample checks, pre-aggregating by channel and game before the dimension joins."""
    row_checks = {
        "null_viewers": sum_where(col("viewers").isNull(), "count"),
        "null_time": sum_where(col("pulled_at").isNull(), "count"),
        "negative_viewers": sum_where(col("viewers") < 0, "count"),
        "repeated_sample": F.sum(col("count") - 1),
    }
    channel_game_counts = (
        inputs.samples.groupBy("channel_id", "game_id", "viewers", "pulled_at")
        .count()
        .groupBy("channel_id", "game_id")
        .agg(
            F.sum("count").alias("samples"),
            *(c.alias(name) for name, c in row_checks.items()),
        )
    )
    failure_counts = {name: sum_or_zero(name) for name in row_checks}
    for dim_name, dim_df in (("channel", inputs.channels), ("game", inputs.games)):
        join_key = f"{dim_name}_id"
        match_col = f"known_{dim_name}"
        channel_game_counts = channel_game_counts.join(
            dim_df.select(join_key, lit(True).alias(match_col)), join_key, "left"
        )
        is_unmatched = col(join_key).isNotNull() & col(match_col).isNull()
        failure_counts[f"null_{dim_name}"] = sum_where(
            col(join_key).isNull(), "samples"
        )
        failure_counts[f"unknown_{dim_name}"] = sum_where(is_unmatched, "samples")
    return _run_checks(
        channel_game_counts, failure_counts, checked=sum_or_zero("samples")
    )
