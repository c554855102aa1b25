"""Test holdout metrics, absence of data leakage and reproducible scoring with saved models."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, length, when
from pytest import approx

from airtally import Inputs, StoredTable
from airtally.config import DEFAULTS
from airtally.definitions import load_definition
from airtally.functions.periods import TimeRange
from airtally.plans.models import forecasts, segments, training
from airtally.plans.models.early_loyalty import (
    build_early_features,
    early_loyalty_forecast,
)
from airtally.plans.models.genres import genre_prediction
from airtally.plans.models.inflation import inflated_audience_detection
from airtally.plans.models.recommendations import Recommender, game_recommendations
from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.worlds import World, at

BEFORE_CUTOFF_FILTER = "pulled_at >= '2024-02-26' AND pulled_at < '2024-03-15'"
AFTER_CUTOFF_FILTER = "pulled_at >= '2024-03-15' AND pulled_at < '2024-04-02'"
HISTORY_SQL = """
    SELECT DISTINCT channel_id, game_id FROM stream_peeks
    WHERE pulled_at < '2024-03-15' AND channel_id IS NOT NULL AND game_id IS NOT NULL
"""


def quality(spark, output):
    return StoredTable(spark, output / "quality").read().first()


def roc_area(probabilities, labels):
    margins = (
        probabilities[labels].to_numpy()[:, None] - probabilities[~labels].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def test_segments_are_compact_and_reproducible_from_saved_model(spark, large, tmp_path):
    result_df = segments.channel_segments(spark, large, output=tmp_path)
    pdf = result_df.toPandas()
    features = pdf[segments.FEATURES]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        <= (scaled**2).to_numpy().sum() / 2
    )

    model = training.load_model(tmp_path)
    rescored_df = training.with_prediction(model, result_df.drop("segment"), "segment")
    assert_same_rows(rescored_df, result_df)


def test_segment_features(spark, awkward):
    def title_list_filter(list_name):
        return f"FILTER (title IN (SELECT title FROM title_lists WHERE list_name = '{list_name}'))"

    sql = f"""
        SELECT channel_id, count(*) {title_list_filter("shooter")} / count(*) AS shooter_share,
               count(*) {title_list_filter("nongaming")} / count(*) AS nongaming_share,
               1 - sum(game_rows) / count(*) ** 2 AS airtime_variety,
               coalesce(ln(1 + avg(viewers) FILTER (viewers >= 0)), 0) AS log_acv
        FROM (
            SELECT *, count(*) OVER (PARTITION BY channel_id, game_id) AS game_rows
            FROM ({load_definition("recent_samples")})
        ) LEFT JOIN games USING (game_id)
        WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(*) > 180
    """
    assert_matches_sql(
        segments.channel_segments(spark, awkward).drop("segment"), awkward, sql
    )


def test_fewer_channels_than_segments(spark, tmp_path):
    dataset = World()
    dataset.air(1, 1, [5] * 200)
    [row] = segments.channel_segments(spark, dataset.write(tmp_path)).collect()
    assert row.segment == 0


def test_churn_forecast_meets_auc_and_calibration_thresholds(spark, large, tmp_path):
    result_df = forecasts.channel_churn_forecast(spark, large, output=tmp_path)
    sql = f"""
        SELECT channel_id, count(DISTINCT pulled_at::DATE) FILTER ({BEFORE_CUTOFF_FILTER}) AS live_days,
               count(*) FILTER ({AFTER_CUTOFF_FILTER}) = 0 AS went_silent
        FROM stream_peeks WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING live_days > 0
    """
    assert_matches_sql(result_df.drop("silent_probability"), large, sql)
    pdf = result_df.toPandas()
    auc = roc_area(pdf.silent_probability, pdf.went_silent)
    assert auc >= 0.75
    assert pdf.silent_probability.mean() == approx(pdf.went_silent.mean(), abs=0.1)
    assert quality(spark, tmp_path).roc_area == approx(auc)

    samples_df = Inputs.from_folder(spark, large).samples
    cutoff = forecasts.forecast_cutoff(DEFAULTS)
    features_df = forecasts.build_snapshots(samples_df, [cutoff], DEFAULTS)
    rescored_df = training.with_prediction(
        training.load_model(tmp_path), features_df, "silent_probability"
    )
    assert_same_rows(rescored_df.select(*result_df.columns), result_df)


def test_acv_forecast_beats_naive_baseline(spark, large, tmp_path):
    result_df = forecasts.acv_forecast(spark, large, output=tmp_path)
    sql = f"""
        SELECT channel_id, avg(viewers) FILTER ({BEFORE_CUTOFF_FILTER}) AS previous_acv,
               avg(viewers) FILTER ({AFTER_CUTOFF_FILTER}) AS actual_acv
        FROM stream_peeks WHERE channel_id IS NOT NULL AND viewers >= 0
        GROUP BY channel_id HAVING previous_acv IS NOT NULL
    """
    assert_matches_sql(result_df.drop("forecast_acv"), large, sql)
    log_pdf = np.log1p(result_df.toPandas())
    assert np.isfinite(log_pdf.forecast_acv).all() and log_pdf.forecast_acv.min() >= 0
    rmsle, baseline_rmsle = (
        ((log_pdf[column] - log_pdf.actual_acv) ** 2).mean() ** 0.5
        for column in ("forecast_acv", "previous_acv")
    )
    assert rmsle < baseline_rmsle
    assert quality(spark, tmp_path)[1:] == approx((rmsle, baseline_rmsle, True))


@pytest.mark.parametrize(
    "job, outcome",
    [
        (forecasts.channel_churn_forecast, "went_silent"),
        (forecasts.acv_forecast, "actual_acv"),
        (game_recommendations, ""),
    ],
)
def test_samples_at_or_after_cutoff_do_not_leak_into_model(
    spark, awkward, job, outcome
):
    inputs = Inputs.from_folder(spark, awkward)
    pre_cutoff_df = inputs.samples.where(col("pulled_at") < at("2024-03-15"))
    pre_cutoff_result_df = job(spark, inputs.replacing(stream_peeks=pre_cutoff_df))
    assert_same_rows(
        pre_cutoff_result_df.drop(outcome), job(spark, inputs).drop(outcome)
    )


def test_recommendations_beat_popularity_baseline(spark, large, tmp_path):
    sql = f"""
        WITH history AS ({HISTORY_SQL}),
        taken_up AS (
            SELECT channel_id, game_id FROM stream_peeks SEMI JOIN history USING (channel_id)
            WHERE pulled_at IS NOT NULL AND game_id IS NOT NULL
            EXCEPT FROM history
        ),
        popular AS (
            SELECT channel_id, game_id
            FROM (SELECT DISTINCT channel_id FROM taken_up)
            JOIN (SELECT game_id, count(*) AS reach FROM history GROUP BY game_id) ON true
            ANTI JOIN history USING (channel_id, game_id)
            QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY reach DESC, game_id) <= 10
        )
        SELECT (SELECT count(DISTINCT channel_id) FROM taken_up),
               (SELECT count(DISTINCT channel_id) FROM taken_up NATURAL JOIN result),
               (SELECT count(DISTINCT channel_id) FROM taken_up NATURAL JOIN popular)
    """
    result_df = game_recommendations(spark, large, output=tmp_path)
    [(evaluated, hits, baseline_hits)] = query(large, sql, result=result_df)
    assert hits > baseline_hits
    assert quality(spark, tmp_path) == approx(
        (evaluated, hits / evaluated, baseline_hits / evaluated)
    )


def test_recommends_ten_unseen_games_per_channel_or_all_available(
    spark, awkward, tmp_path
):
    result_df = game_recommendations(spark, awkward, output=tmp_path)
    history = query(awkward, HISTORY_SQL)
    rows = sorted(result_df.collect())
    for channel_id in {pair[0] for pair in history} | {row.channel_id for row in rows}:
        unseen_games = {game for _, game in history} - {
            g for c, g in history if c == channel_id
        }
        ranks = {row.game_id: row.place for row in rows if row.channel_id == channel_id}
        assert set(ranks) <= unseen_games
        assert list(ranks.values()) == list(range(1, min(10, len(unseen_games)) + 1))

    samples_df = Inputs.from_folder(spark, awkward).samples
    interactions = samples_df.where(col("pulled_at") < at("2024-03-15")).groupBy(
        "channel_id", "game_id"
    )
    interactions = interactions.agg(count("*").alias("samples")).dropna()
    assert_same_rows(
        Recommender.load(spark, tmp_path).recommend(interactions, 10), result_df
    )


def test_sixth_game_in_history_affects_recommendations(spark, tmp_path):
    shared_rows = [
        (channel_id, game_id, 50) for channel_id in (1, 2) for game_id in range(5)
    ]
    extra_rows = [
        (1, 10, 1),
        (2, 20, 1),
        (3, 10, 9),
        (3, 11, 9),
        (4, 20, 9),
        (4, 21, 9),
    ]
    history_df = spark.createDataFrame(
        shared_rows + extra_rows, "channel_id long, game_id long, samples long"
    )
    rows = sorted(
        Recommender.fit(history_df, tmp_path).recommend(history_df, 3).collect()
    )
    recommendations = {
        channel: [row.game_id for row in rows if row.channel_id == channel]
        for channel in (1, 2)
    }
    assert recommendations == {1: [20, 11, 21], 2: [10, 21, 11]}


def test_trains_on_short_history_and_logs_empty_training_set(
    spark, typical, tmp_path, caplog
):
    inputs = Inputs.from_folder(spark, typical)
    for start_date, expect_trained in [("2024-03-14", False), ("2024-02-26", True)]:
        recent_df = inputs.samples.where(col("pulled_at") >= at(start_date))
        result_df = forecasts.acv_forecast(
            spark, inputs.replacing(stream_peeks=recent_df), output=tmp_path
        )
        matches_baseline = [
            row.forecast_acv == approx(row.previous_acv) for row in result_df.collect()
        ]
        assert (sum(matches_baseline) < len(matches_baseline) / 10) == expect_trained
        assert quality(spark, tmp_path).is_learned == expect_trained
        assert training.is_learned(training.load_model(tmp_path)) == expect_trained
    assert caplog.text.count("Nothing to learn from") == 1


def test_genre_prediction_meets_holdout_accuracy_threshold(spark, large, tmp_path):
    pdf = genre_prediction(spark, large, tmp_path).toPandas()
    accuracy = (pdf.predicted_genre == pdf.known_genre)[pdf.held_out].mean()
    assert accuracy >= 0.7
    assert quality(spark, tmp_path).accuracy == approx(accuracy)


def test_holdout_genre_labels_do_not_leak_into_model(spark, awkward):
    inputs = Inputs.from_folder(spark, awkward)
    result_df = genre_prediction(spark, inputs)
    sql = """
        SELECT game_id, title, min(genre) AS known_genre,
               known_genre IS NOT NULL AND length(title) % 4 = 0 AS held_out
        FROM games SEMI JOIN stream_peeks USING (game_id) LEFT JOIN game_genres USING (title)
        WHERE title IS NOT NULL GROUP BY game_id, title
    """
    assert_matches_sql(result_df.drop("predicted_genre"), awkward, sql)
    rows = result_df.collect()
    training_genres = {row.known_genre for row in rows if not row.held_out} - {None}
    assert {row.predicted_genre for row in rows} <= training_genres

    is_held_out = (length("title") % 4 == 0) & col("genre").isNotNull()
    masked_df = inputs.genres.withColumn(
        "genre", when(is_held_out, "?").otherwise(col("genre"))
    )
    masked_result_df = genre_prediction(spark, inputs.replacing(game_genres=masked_df))
    assert_same_rows(
        masked_result_df.drop("known_genre"), result_df.drop("known_genre")
    )


def test_early_features_use_only_feature_window_and_are_finite(spark, awkward):
    samples_df = Inputs.from_folder(spark, awkward).samples
    window = TimeRange(at("2024-02-15"), at("2024-03-02"))
    features_df = build_early_features(samples_df, window, DEFAULTS)
    assert_same_rows(
        build_early_features(samples_df.where(window.holds()), window, DEFAULTS),
        features_df,
    )
    assert np.isfinite(features_df.drop("channel_id").toPandas().to_numpy(float)).all()


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([False] * 2, 0), ([True], 1)])
def test_classifier_handles_empty_or_single_class_training_data(
    spark, tmp_path, labels, expected
):
    train_df = spark.createDataFrame(
        [(1.0, label) for label in labels], "x double, y boolean"
    )
    training.fit_classifier(train_df, ["x"], "y", tmp_path)
    scored_df = training.with_prediction(
        training.load_model(tmp_path), spark.sql("SELECT 2D x"), "p"
    )
    assert scored_df.first().p == expected


def test_only_abrupt_flat_plateaus_are_flagged(spark, tmp_path):
    rng, dataset = random.Random(6), World()

    def make_organic(level, num_polls):
        return [
            round(rng.gauss(level, 0.08 * level + level**0.5)) for _ in range(num_polls)
        ]

    def make_plateau(level, num_polls):
        return [level + rng.randrange(4) for _ in range(num_polls)]

    viewer_series = {
        "bought": make_organic(20, 60) + make_plateau(1000, 30) + make_organic(20, 60),
        "mostly bought": make_organic(20, 10)
        + make_plateau(1000, 40)
        + [None, -1]
        + make_plateau(1000, 40),
        "only bought": make_plateau(800, 12),
        "raided": make_organic(20, 60)
        + [900, 700, 550, 400, 300, 200, 120]
        + make_organic(20, 60),
        "grew": make_organic(100, 200) + make_organic(1000, 100),
        "large": make_organic(50_000, 500),
        "stuck": [275] * 100,
    }
    for channel_id, (name, viewer_counts) in enumerate(viewer_series.items()):
        dataset.channel(channel_id, name)
        dataset.air(channel_id, 1, viewer_counts)
    dataset.rows["stream_peeks"] += dataset.rows["stream_peeks"][::7]

    rows = inflated_audience_detection(spark, dataset.write(tmp_path)).collect()
    assert {
        row.name: (row.pattern, row.plateaus, row.plateau_hours * 6) for row in rows
    } == {
        "bought": ("raised", 1, 30),
        "mostly bought": ("raised", 1, 80),
        "only bought": ("always_flat", 1, 12),
    }
    assert all(0.7 < row.excess_share <= 1 for row in rows)
