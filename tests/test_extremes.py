"""Test pruning to each key's earliest and latest candidate rows before sort-based aggregation."""

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, unix_seconds

from airtally.operators.extremes import prune_intermediate_rows
from airtally.streaming import channels


@pytest.fixture
def polls(spark):
    """Return out-of-order polls for five channels, two per channel at each of 100 timestamps."""
    timestamp = timestamp_seconds(floor(col("id") / 10) * 37 % 100)
    return spark.range(0, 1_000, numPartitions=1).select(
        (col("id") % 5).alias("channel_id"),
        lit(None).cast("long").alias("game_id"),
        (col("id") + 2**60).alias("viewers"),
        timestamp.alias("pulled_at"),
        timestamp.alias("loaded_at"),
    )


@pytest.mark.parametrize("rows_at_once, most_kept", [(30, 700), (100, 20), (10**6, 20)])
def test_keeps_all_earliest_and_latest_rows(
    polls, spark_settings, rows_at_once, most_kept
):
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        retained = prune_intermediate_rows(
            polls, "channel_id", "pulled_at", rows_at_once
        ).collect()
    boundary_rows = polls.filter(unix_seconds("pulled_at").isin(0, 99)).collect()
    assert set(boundary_rows) <= set(retained) <= set(polls.collect())
    assert len(retained) == len(set(retained)) <= most_kept


def test_live_status_prunes_rows_before_sorting(spark, polls, tmp_path, monkeypatch):
    monkeypatch.setattr(channels, "greatest_row", lambda df, *_: df)
    assert (
        channels.LiveStatusJob(spark, tmp_path, output=tmp_path).prepare(polls).count()
        == 20
    )
