"""Test reports on small datasets against hand-computed results: ties, nulls and boundaries."""

from datetime import date

import pytest
from pytest import approx

from airtally.catalog import BATCH_JOBS
from tests.worlds import MINUTE, MICROSECOND, World, at, make_example_dataset

NOON = at("2024-03-06 12:00")


def minutes_after_noon(minutes):
    return NOON + minutes * MINUTE


@pytest.fixture
def world():
    return World()


@pytest.fixture
def result(spark, world, tmp_path):
    """Return a job runner that collects the given columns (all by default) as sorted tuples."""

    def run_job(job, *columns, source=world):
        result_df = BATCH_JOBS[job](spark, source.write(tmp_path / "in")).select(
            *columns or "*"
        )
        rows = [tuple(row.values()) for row in result_df.toArrow().to_pylist()]
        rows.sort(key=lambda row: [(value is None, value) for value in row])
        return [
            tuple(approx(v) if isinstance(v, float) else v for v in row) for row in rows
        ]

    return run_job


def test_stage_counts(result):
    assert dict(result("stage_counts", source=make_example_dataset())) == {
        "activity": 25,
        "fetched": 1848,
        "eligible_samples": 1428,
        "clean_samples": 1422,
        "title_pairs": 21,
        "supported_pairs": 21,
        "supported_names": 6,
        "scored_names": 5,
        "game_shares": 25,
        "scorecard": 5,
    }


def test_loyalty_sensitivity(result):
    rows = {
        row[:2]: row[2:]
        for row in result("loyalty_sensitivity", source=make_example_dataset())
    }
    assert len(rows) == 9
    assert rows[3, 18] == rows[3, 6] == rows[6, 18] == (5, 1, 2, 2, 0, 0, 0)
    # "wide" has only 24 samples per title; the other four channels keep their tiers.
    assert rows[3, 36] == (4, 1, 1, 2, 0, 1, 0)


def test_genre_shares_count_duplicate_mappings_and_break_ties_by_name(world, result):
    world.game(1, "Twice", "RPG", "RPG")
    world.game(2, "Once", "FPS", None)
    world.game(3, "Unmapped")
    world.channel(1, "busy")
    world.channel(2, "unwatched")
    for channel_id, game_id, viewers in [
        (1, 1, 11),
        (1, 2, 17),
        (1, 3, 600),
        (2, 1, 5),
    ]:
        world.air(channel_id, game_id, [viewers, None])
    assert result("genre_shares") == [
        ("busy", "FPS", 0.5, 0.25, 1),
        ("busy", "RPG", 0.5, 0.25, 2),
        ("unwatched", "RPG", 0.0, 0.0, 1),
    ]


def test_scorecard_by_channel_id_separates_duplicate_names_and_keeps_fractions(
    world, result
):
    world.game(1, "A", "RPG")
    world.game(2, "B", "FPS")
    for channel_id, viewers_a, viewers_b in [(1, 1, 3), (2, 2, 2)]:
        world.channel(channel_id, "twin")
        world.air(channel_id, 1, [viewers_a] * 91)
        world.air(channel_id, 2, [viewers_b] * 91)
    low_score = (2**0.5 - 3.119576806) / 1.62
    assert result("scorecard_by_channel_id") == [
        (
            1,
            "twin",
            "en",
            2.0,
            0.0,
            "FPS",
            "B",
            0.375,
            low_score,
            "Mostly One Category",
            "Low",
        ),
        (
            2,
            "twin",
            "en",
            2.0,
            0.0,
            "FPS",
            "A",
            0.5,
            float("inf"),
            "Mostly One Category",
            "High",
        ),
    ]


def test_broadcast_sessions_split_on_gaps_over_thirty_minutes(world, result):
    world.poll(1, 9, 99, minutes_after_noon(0))
    world.poll(1, 2, 10, minutes_after_noon(0), delay=9 * MINUTE)
    world.poll(1, 1, 20, minutes_after_noon(30))
    world.poll(1, None, None, minutes_after_noon(60) + MICROSECOND)
    world.poll(None, 1, 5, minutes_after_noon(45))
    assert result("broadcast_sessions") == [
        (1, 1, minutes_after_noon(0), minutes_after_noon(30), 2, 15.0, 20, 2, 1),
        (
            1,
            2,
            minutes_after_noon(60) + MICROSECOND,
            minutes_after_noon(60) + MICROSECOND,
            1,
            None,
            None,
            0,
            None,
        ),
    ]


def test_game_switches(world, result):
    polls = [
        (-31, 1, 999),
        (-30, 1, 10),
        (-10, 1, 30),
        (-5, None, 999),
        (0, 2, 10),
        (29, 2, None),
    ]
    for minute_offset, game_id, viewers in [*polls, (30, 2, 0), (60, 1, 7), (91, 3, 7)]:
        world.poll(1, game_id, viewers, minutes_after_noon(minute_offset))
    assert result("game_switch_retention") == [
        (1, minutes_after_noon(0), 1, 2, 20.0, 10.0, 0.5),
        (1, minutes_after_noon(60), 2, 1, 0.0, 7.0, None),
    ]
    assert result("game_transitions") == [
        (1, 2, 1, 1, 1, 0.5),
        (1, 3, 1, 0, 1, 0.5),
        (2, 1, 1, 1, 1, 1.0),
    ]


def test_language_hours_use_language_as_of_sample_time(world, result):
    world.channel(1, "a", "en")
    world.rows["channel_updates"] = [
        (1, 1, "upsert", "a", "fr", minutes_after_noon(10)),
        *[(2, 1, "upsert", "a", "de", minutes_after_noon(10))] * 2,
        (3, 1, "delete", None, None, minutes_after_noon(30)),
    ]
    world.air(1, 1, [6, 9, None, 600], start=NOON)
    world.poll(1, 1, None, at("2024-03-04") - MICROSECOND)
    world.poll(2, 1, 600, NOON)
    assert result("language_hours_as_of") == [
        (date(2024, 2, 26), "en", 1, 1, 0.0),
        (date(2024, 3, 4), "de", 2, 1, 1.5),
        (date(2024, 3, 4), "en", 1, 1, 1.0),
    ]


def test_game_market(world, result):
    world.game(1, "A")
    for channel_id, game_id, viewer_counts in [
        (2, 1, [1, 5]),
        (1, 1, [2, 4, None]),
        (1, 7, [0]),
    ]:
        world.air(channel_id, game_id, viewer_counts)
    world.air(None, 1, [600])
    assert result("game_market") == [
        (1, "A", 2, 2.0, 1.0, 3.0, 0.5, 1),
        (7, None, 1, 0.0, 0.0, 0.0, None, 1),
    ]


def test_daily_peaks_break_ties_by_earliest_time(world, result):
    for channel_id, viewers, minute_offset in [
        (1, 3, 0),
        (1, 4, 9),
        (2, 6, 1),
        (1, 10, 10),
    ]:
        world.poll(channel_id, 1, viewers, minutes_after_noon(minute_offset))
    assert result("daily_game_peaks") == [(1, NOON.date(), 10, NOON, 2)]


def test_trending_games(world, result):
    cutoff = at("2024-03-15 07:00")
    world.game(1, "A")
    for channel_id, game_id, time in [
        (1, 1, cutoff),
        (1, 1, at("2023-12-01")),
        (2, 2, cutoff),
    ]:
        world.poll(channel_id, game_id, 1, time)
    world.poll(3, 3, 1, cutoff - MICROSECOND)
    assert result("trending_games") == [
        (1, 1, "A", 0, 1, 0),
        (2, 2, None, 0, 1, 1),
        (3, 3, None, 1, 0, 0),
    ]


def test_game_pairs_require_more_than_eighteen_samples_per_game(world, result):
    for channel_id, game_id, polls in [
        (1, 1, 19),
        (1, 2, 19),
        (2, 1, 19),
        (2, 2, 18),
        (3, 3, 19),
    ]:
        world.air(channel_id, game_id, [None] * polls)
    assert result("game_pair_affinity") == [(1, 2, 1, 2, 1, 0.5, 1.5)]


def test_spike_episodes_skip_failed_polls_and_end_at_non_outlier(world, result):
    world.air(1, 1, [11, None, 12, 10, 13, *[10] * 12], start=NOON)
    assert result("viewer_spike_episodes") == [
        (1, minutes_after_noon(0), minutes_after_noon(20), 2, 12, 1, 10.0),
        (1, minutes_after_noon(40), minutes_after_noon(40), 1, 13, 1, 10.0),
    ]


def test_delay_of_exactly_one_hour_is_not_late(world, result):
    for minutes in (-1, 60, 1440):
        world.poll(None, None, None, NOON, delay=minutes * MINUTE)
    assert result("late_arrival_report") == [
        (NOON.date(), 3, 1, 0, 3600.0, 84744.0, 86400.0)
    ]


def test_channels_with_equal_acv_share_rank(world, result):
    for channel_id, (language, viewers) in enumerate(
        [("en", 4), ("de", 4), ("en", 2), (None, 9)]
    ):
        world.channel(channel_id, "a", language)
        world.air(channel_id, 1, [viewers, None])
    assert result("acv_standing") == [
        (0, "en", 4.0, 1, 1, 0.0),
        (1, "de", 4.0, 1, 1, 0.0),
        (2, "en", 2.0, 3, 2, 0.8),
    ]


def test_prime_time_handles_dst_transition(world, result):
    world.channel(1, "a")
    world.air(1, 1, [None, 1, 2], start=at("2024-03-10 09:50"))
    assert result("prime_time_grid") == [
        ("en", 7, 1, 1, 1 / 6, None, None),
        ("en", 7, 3, 1, 2 / 6, 1.5, 1.5),
    ]


def test_shared_channel_names(world, result):
    for channel_id, name in enumerate(["Ab", "Ab", " aB ", "É", "é", None, None]):
        world.channel(channel_id, name)
    world.air(0, 1, [1] * 3)
    world.air(1, 1, [None])
    assert result("shared_channel_names") == [
        (0, "Ab", "ab", 3, 2, 3, 0.75),
        (1, "Ab", "ab", 3, 2, 1, 0.25),
        (2, " aB ", "ab", 3, 1, 0, None),
    ]


def test_unmapped_titles(world, result):
    for game_id, entry in enumerate(
        [("Mapped", "RPG"), ("a", None), ("B",), ("B",), (None,)]
    ):
        world.game(game_id, *entry)
    for channel_id, game_id, viewers in [
        (1, 0, 12),
        (1, 1, 6),
        (1, 2, 3),
        (None, 3, 3),
        (1, 4, 9),
    ]:
        world.air(channel_id, game_id, [viewers])
    assert result("unmapped_titles") == [
        ("B", 2, 1, 1.0, 1, 0.75),
        ("a", 1, 1, 1.0, 2, 1.0),
    ]


def test_genre_upload_impact_reports_top_genre_changes(result):
    dataset = make_example_dataset()
    dataset.lines("genre_upload", ["Game,Primary Genre", "Indie 5,Puzzle"])
    assert result("genre_upload_impact", source=dataset) == [
        ("unmapped", None, "Puzzle", None, 1.0),
        ("wide", "Racing", "Puzzle", 30 / 100, 55 / 225),
    ]


def test_rollup_channel_profile(result):
    columns = [
        "name",
        "acv",
        "total_airtime",
        "variety_game_score",
        "game_rank_1",
        "game_rank_3",
    ]
    rows = result("rollup_channel_profile", *columns, source=make_example_dataset())
    assert [row[0] for row in rows] == [
        "pair",
        "single",
        "spike",
        "tied",
        "unmapped",
        "wide",
    ]
    assert rows[0] == ("pair", 20.0, 40.0, 0.375, "Racer", None)


def test_gaps_of_up_to_thirty_minutes_are_repaired(world, result):
    polls = [
        (-10, 1, None),
        (0, 1, 10),
        (10, None, -1),
        (30, 2, 20),
        (50, 2, None),
        (70, 2, 0),
    ]
    for minute_offset, game_id, viewers in polls:
        world.poll(1, game_id, viewers, minutes_after_noon(minute_offset + 2))
    assert result("sample_gap_repair") == [
        (1, minutes_after_noon(-10), 1, None, "unknown"),
        (1, minutes_after_noon(0), 1, 10.0, "observed"),
        (1, minutes_after_noon(10), None, 40 / 3, "repaired"),
        (1, minutes_after_noon(20), None, 50 / 3, "inserted"),
        (1, minutes_after_noon(30), 2, 20.0, "observed"),
        (1, minutes_after_noon(50), 2, None, "unknown"),
        (1, minutes_after_noon(70), 2, 0.0, "observed"),
    ]


def test_loyalty_backtest_uses_only_switches_after_scoring_window(world, result):
    world.game(1, "A")
    world.game(2, "B")
    for channel_id, viewers_b in [(1, 11), (2, 30)]:
        world.channel(channel_id, f"name {channel_id}")
        world.air(channel_id, 1, [10] * 91, start=at("2024-02-01"))
        world.air(channel_id, 2, [viewers_b] * 91)
    world.air(1, 1, [8], start=at("2024-03-05 07:50"))
    world.air(1, 2, [4])
    world.air(1, 3, [8])
    assert result("loyalty_backtest") == [
        ("High", 1, 1, 2, 1.25, 0.75, 0.75, 0.75),
        ("Low", 1, 0, 0, None, None, None, None),
    ]


def test_scorecard_segments(result):
    rows = {
        row[:4]: row[4:]
        for row in result("scorecard_segments", source=make_example_dataset())
    }
    spike_acv = 58_200 / 216
    assert rows[7, None, None, None] == (5, spike_acv + 149, 50.0, (13 / 18 + 0.3) / 5)
    assert rows[6, None, None, "Medium"] == (2, 79.0, 39.5, 0.15)
    assert rows[0, "fr", "Unknown", "High"] == (1, 50.0, 50.0, 0.0)


def test_sponsor_shortlist_returns_top_ten_and_breaks_ties_by_id(world, result):
    world.game(1, "A", "RPG")
    world.game(2, "B")
    for channel_id in range(11):
        world.channel(channel_id, f"name {channel_id}")
        for game_id in (1, 2):
            world.air(channel_id, game_id, [9 if channel_id == 10 else 5] * 91)
    assert result("sponsor_shortlist", "place", "channel_id") == list(
        enumerate([10, *range(9)], 1)
    )


def test_newly_scored_channel_shifts_tier_thresholds(result):
    dataset = make_example_dataset()
    dataset.poll(6, 3, 50, at("2024-03-19"))
    assert result("tier_migration", source=dataset)[:5] == [
        ("loyalty", "High", "High", 2, 1.0),
        ("loyalty", "Low", "Low", 1, 1.0),
        ("loyalty", "Medium", "Low", 1, 0.5),
        ("loyalty", "Medium", "Medium", 1, 0.5),
        ("loyalty", "Unscored", "High", 1, 1.0),
    ]


def test_score_correlations_exclude_incomplete_rows(result):
    rows = result("score_correlations", source=make_example_dataset())
    assert [row[2:] for row in rows] == [
        (4, value) for value in (1, 0.8, -0.2, 0.8, -0.2, -0.4)
    ]


def test_genre_loyalty(result):
    assert result("genre_loyalty", source=make_example_dataset()) == [
        ("pair", 2, 20 / 200**0.5, "Racing", "RPG"),
        ("spike", 2, 110 / 200**0.5, "Non-Gaming", "FPS"),
        ("tied", 4, 31.25 / 406.25**0.5, "RPG", "Racing"),
        ("wide", 4, 25 / (500 / 3) ** 0.5, "Racing", "FPS"),
    ]


def test_audience_lift_excludes_single_title_channels(result):
    rows = {
        row[0]: row[1:]
        for row in result("game_audience_lift", source=make_example_dataset())
    }
    low = 10 / 30
    median = 30 / (520 / 9)
    high = 60 / (65 / 3)
    assert rows["Quest"] == (3, (low + median) / 2, median, (median + high) / 2)


def test_loyalty_calibration(result):
    rows = result("loyalty_calibration", source=make_example_dataset())
    sqrt2 = 2**0.5
    tied_score = 1.5504342
    assert [row[:2] for row in rows] == [("2", 3), ("3-4", 1), ("5+", 1), ("all", 5)]
    assert rows[0][2:] == (0, 2, 3 * sqrt2, 10.5**0.5, 2.5 * sqrt2, 2.25 * sqrt2)
    assert rows[1][2:] == (0, 0, tied_score, None, tied_score, 0.0)


def test_single_score_in_language_gets_low_tier(result):
    columns = ["lang", "name", "tier_count", "language_category"]
    assert result(
        "loyalty_tiers_by_language", *columns, source=make_example_dataset()
    ) == [
        ("de", "pair", 2, "Low"),
        ("en", "spike", 2, "High"),
        ("en", "tied", 2, "Low"),
        ("es", "wide", 2, "Low"),
        ("fr", "unmapped", 2, "Low"),
    ]


def test_channel_trend_includes_inactive_periods(world, result):
    cutoff = at("2024-03-15 07:00")
    for game_id, viewers, time in [
        (None, 6, cutoff),
        (1, 4, cutoff - MICROSECOND),
        (1, 0, at("2024-02-20")),
    ]:
        world.poll(1, game_id, viewers, time)
    assert result("period_channel_trend") == [
        (1, 0, 1 / 6, 6.0, 0, 1.5),
        (1, 1, 1 / 6, 4.0, 1, None),
        (1, 2, 1 / 6, 0.0, 1, None),
        (1, 3, 0.0, None, 0, None),
        (1, 4, 0.0, None, 0, None),
    ]


def test_rolling_variety_excludes_games_outside_window(world, result):
    world.channel(1, None)
    for game_id, (viewers, day) in enumerate([(18, 20), (11, 21), (5, 22)]):
        world.game(game_id, "same title")
        world.poll(1, game_id, viewers, at(f"2023-12-{day}"))
    assert result("rolling_game_variety") == [
        (date(2024, 3, 19), 1, 3, 4, 0.375),
        (date(2024, 3, 20), 1, 2, 1, 0.0),
        (date(2024, 3, 21), 1, 1, 0, 1.0),
    ]


def test_level_shift_requires_fourteen_days_with_five_on_each_side(world, result):
    for channel_id, daily_viewers in enumerate(
        [[1] * 10 + [6] * 4, [3] * 14, [1] * 7 + [9] * 6]
    ):
        for day, viewers in enumerate(daily_viewers, start=1):
            world.poll(channel_id, 1, viewers, at(f"2024-01-{day:02}"))
    assert result("audience_level_shift") == [
        (0, 14, date(2024, 1, 10), 1.0, 5.0),
        (1, 14, date(2024, 1, 6), 3.0, 3.0),
    ]


def test_weekly_share_attributes_full_game_hours_to_each_genre(world, result):
    world.game(1, "A", "RPG", "RPG", "FPS")
    world.game(2, "B", "RPG")
    for game_id, viewers, day in [(1, 3, "03"), (2, 9, "04"), (2, 0, "18")]:
        world.poll(None, game_id, viewers, at(f"2024-03-{day}"))
    assert result("genre_weekly_share") == [
        (date(2024, 2, 26), "FPS", 0.5, 0.5, None),
        (date(2024, 2, 26), "RPG", 0.5, 0.5, None),
        (date(2024, 3, 4), "RPG", 1.5, 1.0, 3.0),
        (date(2024, 3, 18), "RPG", 0.0, None, None),
    ]


def test_channels_tied_in_market_both_rank_first(world, result):
    for channel_id, language in enumerate(["en", "en", "EN"]):
        world.channel(channel_id, "a", language)
    for channel_id, viewers, minute_offset in [
        (0, 1, 0),
        (0, 4, 9),
        (1, 4, 5),
        (2, 0, 5),
        (0, 2, 10),
    ]:
        world.poll(channel_id, 1, viewers, minutes_after_noon(minute_offset))
    assert result("channel_audience_share") == [
        (0, 2, 0.5, 2, 0.6),
        (1, 1, 1.0, 1, 0.5),
        (2, 1, 0.0, 1, None),
    ]


def test_outliers_are_trimmed_iteratively(world, result):
    world.air(1, 1, [1, 1, 1, 1, 2, 100, None])
    assert result("repeated_outlier_trim") == [(1, 6, 4, 2, 1.0, 1)]


def test_normalized_titles_match_within_edit_distance_two(world, result):
    world.rows["game_genres"] = [
        ("quests", "A"),
        ("Quest", "C"),
        ("Quest", "B"),
        ("!", "D"),
    ]
    for game_id, title in enumerate(["QUEST: 12", "Quest 1234", "?"]):
        world.game(game_id, title)
        world.air(None, game_id, [None])
    assert result("title_match_suggestions") == [("QUEST: 12", "Quest", "B", 2, 1)]


def test_game_families_transitively_link_games_sharing_two_channels(world, result):
    for channel_id, games in enumerate([(3, 2), (3, 2), (2, 1), (2, 1), (3, 4)]):
        for game_id in games:
            world.air(channel_id, game_id, [1] * 19)
    assert result("game_families") == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_name_reuse_groups_are_transitive_and_ignore_empty_names(world, result):
    for channel_id, name in enumerate(["a", "b", "", "", "A"]):
        world.channel(channel_id, name)
    world.rows["channel_updates"] = [
        (1, 9, "upsert", "a", "en", NOON),
        (2, 9, "upsert", "b", "en", NOON),
        (3, 9, "delete", None, None, NOON),
    ]
    assert result("name_reuse_groups") == [
        *((0, 0, 3, 2), (1, 0, 3, 2)),
        *((2, 2, 1, 0), (3, 3, 1, 0), (4, 4, 1, 1), (9, 0, 3, 2)),
    ]
