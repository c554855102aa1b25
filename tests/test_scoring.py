"""Tests for the scoring rules, using datasets small enough to verify by hand."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from airtally import Config
from airtally.plans.quality.channels import unscored_channel_reasons
from airtally.plans.scoring import jobs
from tests.worlds import MICROSECOND, World, at


def collect_by_key(key, df):
    return {row[key]: row for row in df.collect()}


def test_scorecard_matches_worked_example(spark, example):
    rows = sorted(jobs.scorecard(spark, example).collect())
    assert [row[:3] + row[5:7] + row[9:] for row in rows] == [
        (1, "spike", "en", "FPS", "Blaster", "One Category", "High"),
        (2, "pair", "de", "Racing", "Racer", "Mostly One Category", "Low"),
        (3, "tied", "en", "FPS", "Blaster", "Moderate Variety", "Medium"),
        (4, "unmapped", "fr", None, None, "Unknown", "High"),
        (8, "wide", "es", "Racing", "Indie 10", "Very Variety", "Medium"),
    ]
    expected = [
        (269.444444, 0.722222, 0.216814, 2.875678),
        (20.0, 0.0, 0.375, -1.052693),
        (24.0, 0.2, 0.75, -0.968607),
        (50.0, 0.0, None, 0.256764),
        (55.0, 0.1, 0.872727, -0.804313),
    ]
    assert [row[3:5] + row[7:9] for row in rows] == [
        approx(row, abs=1e-6) for row in expected
    ]


def test_worked_example_reports_reasons_for_unscored_channels(spark, example):
    reasons = dict(unscored_channel_reasons(spark, example).drop("samples").collect())
    assert [reasons[i] for i in (5, 6, 7, 8)] == [
        "too_few_titles",
        "low_airtime",
        "no_language",
        "scored",
    ]


def test_config_controls_airtime_threshold_and_rank_columns(spark, example):
    config = Config(min_airtime_hours=29, top_games=2, top_genres=1)
    profiles_df = jobs.channel_profile(spark, example, config)
    assert [name for name in profiles_df.columns if "_rank_" in name] == [
        "genre_rank_1",
        "game_rank_1",
        "game_rank_2",
    ]
    assert "short" in collect_by_key("name", profiles_df)


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    dataset = World()
    for game_id, title in enumerate(["a", "B", "twice", "twice"], start=1):
        dataset.game(game_id, title)
    dataset.game(5, None)
    dataset.rows["game_genres"] = [("a", "x"), ("B", "y")]
    dataset.rows["title_lists"] = [("a", "shooter")]
    schedules = {
        "exactly 180": [(1, [5] * 180)],
        "exactly 181": [(1, [5] * 181)],
        "on the fence": [(1, [10] * 100 + [20] * 100 + [50, 51])],
        "no spread": [(1, [10] * 200 + [11] * 20)],
        "support": [(1, [10] * 150), (2, [10] * 18), (3, [10] * 19)],
        "odd games": [(1, [10] * 100), (5, [20] * 100), (99, [30] * 100)],
        "equal means": [(1, [50] * 100), (2, [50] * 100)],
        "no audience": [(1, [0] * 100), (2, [0] * 100)],
        "missing count": [(1, [10, 20, None])],
        "eleven": [(1, [5, 6])],
        "one title": [(3, [6] * 10), (4, [6] * 10)],
    }
    for channel_id, (name, schedule) in enumerate(schedules.items(), start=1):
        dataset.channel(channel_id, name)
        for game_id, viewer_counts in schedule:
            dataset.air(channel_id, game_id, viewer_counts)
    for channel_id, game_id in ((50, 1), (51, 2)):
        dataset.channel(channel_id, "namesake")
        dataset.air(channel_id, game_id, [6] * 10)
    dataset.channel(60, "borders")
    dataset.air(60, 1, list(range(200)))
    boundaries = ["2024-01-02", "2024-01-03 08:00", "2024-04-02", "2024-04-02 07:00"]
    for i, boundary in enumerate(map(at, boundaries)):
        dataset.poll(60, 2, 10 * i, boundary - MICROSECOND)
        dataset.poll(60, 2, 10 * i + 1, boundary)
    return dataset.write(tmp_path_factory.mktemp("edges"))


@pytest.fixture(scope="module")
def result(spark, edges):
    """Return a function that filters a job's edge-case output by name, running each job once."""
    rows_by_job = {}

    def get_rows_by_name(job, name):
        if job not in rows_by_job:
            rows_by_job[job] = job(spark, edges).collect()
        return [row for row in rows_by_job[job] if row.name == name]

    return get_rows_by_name


def test_eligibility_requires_more_than_thirty_hours(result):
    assert not result(jobs.content_mix, "exactly 180")
    assert result(jobs.content_mix, "exactly 181")


def test_trailing_and_local_windows_are_half_open(result):
    [trailing] = [
        row for row in result(jobs.channel_game_activity, "borders") if row.game_id == 2
    ]
    assert trailing.acv == (1 + 10 + 11 + 20) / 4
    local = [
        row.viewers for row in result(jobs.clean_samples, "borders") if row.game_id == 2
    ]
    assert sorted(local) == [11, 20, 21, 30]


def test_outlier_fence_is_inclusive(result):
    assert max(row.viewers for row in result(jobs.clean_samples, "on the fence")) == 50


def test_zero_iqr_treats_all_other_viewer_counts_as_outliers(result):
    assert {row.viewers for row in result(jobs.clean_samples, "no spread")} == {10}


def test_title_support_requires_more_than_eighteen_samples(result):
    supported = {
        row.title: row.supported for row in result(jobs.title_audience, "support")
    }
    assert supported == {"a": True, "B": False, "twice": True}


def test_unknown_games_add_airtime_and_untitled_games_also_affect_quartiles(result):
    [mix], [fence] = result(jobs.content_mix, "odd games"), result(
        jobs.viewer_fences, "odd games"
    )
    assert mix.total_airtime == 50
    assert (fence.samples, fence.p25, fence.p75) == (200, 10, 20)


def test_equal_audiences_score_infinity_and_zero_audience_is_unscored(result):
    [row] = result(jobs.loyalty_scores, "equal means")
    assert (row.final_loyalty_score, row.loyalty_category) == (math.inf, "High")
    assert not result(jobs.loyalty_scores, "no audience")
    assert not result(jobs.loyalty_scores, "exactly 181")


def test_null_viewer_count_adds_airtime_at_average_audience(result):
    [row] = result(jobs.channel_game_activity, "missing count")
    assert (row.airtime, row.acv, row.hours_watched) == (0.5, 15, 7.5)


def test_only_shares_truncate_hours_watched(result):
    assert result(jobs.channel_game_activity, "eleven")[0].hours_watched == approx(
        11 / 6
    )
    assert result(jobs.game_shares, "eleven")[0].hours_watched == 1


def test_game_ids_with_same_title_are_combined_but_shares_are_squared_per_id(result):
    [row] = result(jobs.title_shares, "one title")
    assert (row.title_share, row.title_share_sq) == (1, 0.5)


def test_channel_without_mapped_title_has_only_game_variety(result):
    assert not result(jobs.variety_scores, "one title")
    assert result(jobs.game_variety, "one title")[0].variety_game_score == 0.5


def test_zero_hours_watched_gives_max_game_variety_and_null_shares(result):
    [variety] = result(jobs.variety_scores, "no audience")
    assert (variety.variety_game_score, variety.variety_genre_score) == (1, 0)
    assert result(jobs.content_mix, "no audience")[0].pct_shooter is None


def test_ties_break_by_code_point_and_ranks_are_null_padded(result):
    [row] = result(jobs.variety_scores, "equal means")
    assert [row[f"game_rank_{rank}"] for rank in range(1, 11)] == ["B", "a"] + [
        None
    ] * 8


def test_channels_with_same_name_are_grouped_unless_keyed_by_id(spark, edges, result):
    assert result(jobs.game_variety, "namesake")[0].variety_game_score == -1
    by_id = collect_by_key(
        "channel_id", jobs.game_variety(spark, edges, Config(entity_key="channel_id"))
    )
    assert by_id[50].variety_game_score == by_id[51].variety_game_score == 0


def test_periods_cover_local_window_contiguously_across_dst_change():
    config = Config(run_date=date(2024, 4, 1))
    spans = [period.span for period in reversed(config.periods)]
    assert (spans[0].start, spans[-1].end) == (
        at("2024-01-03 08:00"),
        at("2024-04-02 07:00"),
    )
    assert [span.start for span in spans[1:]] == [span.end for span in spans[:-1]]


@pytest.mark.parametrize(
    "fault",
    [
        {"entity_key": "title"},
        {"period_count": 7},
        {"samples_per_hour": 0},
        {"tier_quantiles": (0.5, 0.2)},
        {"variety_edges": (0.5,)},
    ],
)
def test_invalid_config_is_rejected(fault):
    with pytest.raises(ValueError):
        replace(Config(), **fault)
