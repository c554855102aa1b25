"""Edge-case tests for broadcast sessions and game switches. All polls are synthetic."""

from pyspark.sql.functions import col, lit

from airtally.plans.insights.broadcasts import broadcast_sessions, game_switch_retention
from tests.compare import assert_matches_definition, assert_same_rows
from tests.worlds import MINUTE, MICROSECOND, World, at


def test_game_switches_since_timestamp_match_filtered_full_history(spark, tmp_path):
    dataset, since = World(), at("2024-03-05 08:00")
    for channel_id, switched_at in [
        (1, since),
        (2, since - MICROSECOND),
        (None, since),
    ]:
        dataset.poll(channel_id, 1, 999, switched_at - 30 * MINUTE - MICROSECOND)
        dataset.poll(channel_id, 1, 10, switched_at - 30 * MINUTE)
        dataset.poll(channel_id, None, 7, switched_at - MINUTE)
        for _ in range(2):
            dataset.air(channel_id, 2, [5, None], switched_at)
        dataset.poll(channel_id, 3, 1, None)
    dataset.poll(1, 1, 20, since - 30 * MINUTE, delay=90 * MINUTE)
    data_dir = dataset.write(tmp_path)

    incremental_df = game_switch_retention(spark, data_dir, since=since)
    assert incremental_df.select("channel_id", "retention").collect() == [(1, 0.25)]
    full_df = game_switch_retention(spark, data_dir)
    assert_same_rows(incremental_df, full_df.filter(col("switched_at") >= lit(since)))


def test_sessions_handle_nulls_many_reloads_and_interleaved_games(spark, tmp_path):
    dataset, midnight = World(), at("2024-03-02")
    for index, game_id in enumerate([1, 2, None, 1, 1, 1, 1, 2, 1]):
        dataset.poll(1, game_id, index or None, midnight + (index - 7) * 30 * MINUTE)
    dataset.poll(1, None, None, midnight + 60 * MINUTE + MICROSECOND)
    dataset.poll(1, 1, 1, None)
    dataset.poll(None, 1, 1, midnight)
    for reload_index in range(12_000):
        dataset.poll(
            2,
            reload_index % 3,
            reload_index,
            midnight,
            delay=-reload_index * MICROSECOND,
        )
    dataset.air(2, 5, [4, 6], midnight - 20 * MINUTE)
    data_dir = dataset.write(tmp_path)

    sessions_df = broadcast_sessions(spark, data_dir)
    actual_df = sessions_df.select(
        "channel_id", "session_no", "samples", "peak_viewers", "main_game_id"
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, 9, 8, 1),
        (1, 2, 1, None, None),
        (2, 1, 3, 6, 5),
    ]
    assert_matches_definition(sessions_df, data_dir, "broadcast_sessions")


def test_empty_input_returns_no_sessions(spark, tmp_path):
    data_dir = World().write(tmp_path)
    assert_matches_definition(
        broadcast_sessions(spark, data_dir), data_dir, "broadcast_sessions"
    )
