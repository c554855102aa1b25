"""Test that approximate jobs match the exact results within their error bounds."""

import pytest

from airtally import StoredTable
from airtally.definitions import load_definition
from airtally.plans.estimates import distinct, quantiles
from tests.compare import assert_same_rows, assert_same_table, query_definition, query


@pytest.fixture(params=["awkward", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_quantile_check_sql(value_col, estimate_col, quantile, rank_error):
    """Build a SQL aggregate checking that the estimate is an input value near the target rank."""
    return f"""(
        bool_or({value_col} = {estimate_col})
        AND count(*) FILTER ({value_col} < {estimate_col}) <= {quantile + rank_error} * count(*) + 1
        AND count(*) FILTER ({value_col} <= {estimate_col}) >= {quantile - rank_error} * count(*) - 1
    )"""


def all_true(rows):
    return bool(rows) and all(all(row) for row in rows)


def test_outlier_filter(spark, tables):
    inlier_filter = "FILTER (viewers BETWEEN 4 * p25 - 3 * p75 AND 4 * p75 - 3 * p25)"
    sql = f"""
        SELECT {approx_quantile_check_sql("viewers", "p25", 0.25, 0.01)}, {approx_quantile_check_sql("viewers", "p75", 0.75, 0.01)},
               samples = count(*), kept = count(*) {inlier_filter},
               abs(clean_acv - avg(viewers) {inlier_filter}) < 1e-9
        FROM (FROM ({load_definition("local_samples")}) WHERE channel_id + viewers IS NOT NULL)
        FULL JOIN result USING (channel_id)
        GROUP BY channel_id, samples, kept, clean_acv
    """
    assert all_true(
        query(tables, sql, result=quantiles.approx_outlier_filter(spark, tables))
    )


def test_game_quantiles(spark, tables):
    rank_checks = [
        approx_quantile_check_sql("viewers", f"p{pct}", pct / 100, 0.002)
        for pct in (25, 50, 75, 99)
    ]
    sql = f"""
        SELECT {", ".join(rank_checks)}, samples = count(*), max_viewers = max(viewers)
        FROM (FROM stream_peeks WHERE game_id + viewers IS NOT NULL)
        FULL JOIN result USING (game_id)
        GROUP BY game_id, samples, max_viewers
    """
    assert all_true(
        query(tables, sql, result=quantiles.approx_game_quantiles(spark, tables))
    )


def test_loyalty_tiers(spark, tables):
    tiers_df = quantiles.approx_loyalty_tiers(spark, tables)
    score_col = "final_loyalty_score"
    expected = query_definition(tables, "loyalty_scores").select(["name", score_col])
    assert_same_table(tiers_df.select("name", score_col).toArrow(), expected)
    sql = f"""
        SELECT {approx_quantile_check_sql(score_col, "low_edge", 0.2, 0.005)},
               {approx_quantile_check_sql(score_col, "medium_edge", 0.5, 0.005)},
               bool_and(loyalty_category = CASE WHEN isinf({score_col}) THEN 'High'
                                                WHEN {score_col} <= low_edge THEN 'Low'
                                                WHEN {score_col} <= medium_edge THEN 'Medium'
                                                ELSE 'High' END)
        FROM result
    """
    assert all_true(query(tables, sql, result=tiers_df))


def test_active_channels_are_estimated_from_stored_sketches(spark, tables, tmp_path):
    estimates_df = distinct.approx_active_channels(spark, tables, tmp_path)
    assert_same_rows(
        distinct.estimate_active_channels(StoredTable(spark, tmp_path).read()),
        estimates_df,
    )
    for days in (1, 7, 90):
        sql = f"""
            WITH aired AS (
                SELECT DISTINCT game_id, pulled_day, channel_id FROM ({load_definition("dated_samples")})
                WHERE game_id + channel_id IS NOT NULL AND pulled_at IS NOT NULL
            ),
            exact AS (
                SELECT game_id, today.pulled_day, count(DISTINCT channel_id) AS channels
                FROM (SELECT DISTINCT game_id, pulled_day FROM aired) today
                JOIN aired USING (game_id)
                WHERE today.pulled_day - aired.pulled_day BETWEEN 0 AND {days - 1}
                GROUP BY ALL
            )
            SELECT count(error) = count(*),
                   avg((error <= greatest(2, 0.05 * channels))::INT) >= 0.99,
                   bool_and(error <= greatest(3, 0.15 * channels))
            FROM (
                SELECT channels, abs(channels_{days}d - channels) AS error
                FROM exact FULL JOIN result USING (game_id, pulled_day)
            )
        """
        assert all_true(query(tables, sql, result=estimates_df))


def test_genre_overlap(spark, tables):
    sql = f"""
        WITH genres AS (
            SELECT genre, list(DISTINCT channel_id) AS members
            FROM ({load_definition("recent_samples")})
            JOIN games USING (game_id) JOIN game_genres USING (title)
            WHERE genre IS NOT NULL AND channel_id IS NOT NULL
            GROUP BY genre
        ),
        exact AS (
            SELECT a.genre AS genre_a, b.genre AS genre_b,
                   len(list_intersect(a.members, b.members)) AS shared,
                   len(a.members) + len(b.members) - shared AS united
            FROM genres a JOIN genres b ON a.genre < b.genre
        )
        SELECT abs(either_channels - united) <= 2 + 0.06 * united,
               abs(both_channels - shared) <= 2 + 0.06 * united,
               both_channels BETWEEN 0 AND either_channels
        FROM exact FULL JOIN result USING (genre_a, genre_b)
    """
    assert all_true(
        query(tables, sql, result=distinct.approx_genre_overlap(spark, tables))
    )
