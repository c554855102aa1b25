"""Test iterative and approximate graph jobs against dense linear algebra reference results."""

import numpy as np
import pytest
from pytest import approx

from airtally.definitions import load_definition
from airtally.plans.graphs.channels import channel_game_effects, similar_channels
from airtally.plans.graphs.games import game_switch_rank, genre_spread
from tests.compare import assert_matches_definition, query_definition, query
from tests.worlds import World

RECENT_PAIRS_SQL = f"""
    FROM ({load_definition("recent_samples")}) WHERE channel_id IS NOT NULL AND game_id IS NOT NULL
"""


@pytest.fixture(params=["awkward", "typical"])
def tables(request):
    return request.getfixturevalue(request.param)


def numbered(values):
    return {value: index for index, value in enumerate(sorted(set(values)))}


def test_switch_rank_matches_stationary_distribution(spark, tables):
    edges = query_definition(tables, "game_transitions").to_pylist()
    games = numbered(
        edge[column] for edge in edges for column in ("from_game_id", "to_game_id")
    )
    counts = np.zeros((len(games), len(games)))
    for edge in edges:
        counts[games[edge["from_game_id"]], games[edge["to_game_id"]]] = edge[
            "transitions"
        ]
    weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(games)

    rows = sorted(game_switch_rank(spark, tables).collect())
    assert [row.game_id for row in rows] == list(games)
    assert [row.inflow for row in rows] == list(counts.sum(axis=0))
    assert [row.score for row in rows] == approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-8
    )


def test_effects_match_ridge_regression_solution(spark, tables):
    pairs = query(
        tables,
        f"""SELECT channel_id, game_id, ln(1 + avg(viewers)) {RECENT_PAIRS_SQL} AND viewers >= 0
            GROUP BY ALL HAVING count(*) > 18""",
    )
    entities = numbered(
        entity for pair in pairs for entity in zip(("channel", "game"), pair)
    )
    design = np.zeros((len(pairs), len(entities)))
    for row, (channel_id, game_id, _) in enumerate(pairs):
        design[row, [entities["channel", channel_id], entities["game", game_id]]] = 1
    y = np.array([pair[2] for pair in pairs])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(entities)), design.T @ (y - y.mean())
    )

    rows = sorted(channel_game_effects(spark, tables).collect())
    assert [row[:2] for row in rows] == list(entities)
    assert [row.pair_count for row in rows] == list(design.sum(axis=0))
    assert [row.factor for row in rows] == approx(np.exp(effects), rel=1e-7)


def test_similar_channels_approximate_exact_nearest_neighbours(spark, tables):
    pairs = query(
        tables,
        f"""SELECT channel_id, game_id, count(*) {RECENT_PAIRS_SQL} GROUP BY channel_id, game_id
            QUALIFY sum(count(*)) OVER (PARTITION BY channel_id) > 180""",
    )
    channels, games = (numbered(pair[i] for pair in pairs) for i in (0, 1))
    vectors = np.zeros((len(channels), len(games)))
    for channel_id, game_id, sample_count in pairs:
        vectors[channels[channel_id], games[game_id]] = sample_count
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - np.eye(len(channels))

    pdf = (
        similar_channels(spark, tables).toPandas().sort_values(["channel_id", "place"])
    )
    expected = similarities[
        pdf.channel_id.map(channels), pdf.neighbour_id.map(channels)
    ]
    assert pdf.similarity.to_numpy() == approx(expected)
    assert pdf.similarity.min() > 0
    assert pdf.similarity.sum() >= 0.9 * np.sort(similarities)[:, -5:].sum()
    for _, neighbours in pdf.groupby("channel_id"):
        assert list(neighbours.place) == [1, 2, 3, 4, 5][: len(neighbours)]
        assert (
            neighbours.neighbour_id.is_unique
            and neighbours.similarity.is_monotonic_decreasing
        )


def test_genre_labels_propagate_one_hop_per_iteration(spark, tmp_path):
    dataset = World()
    dataset.game(0, "Left end", "b")
    dataset.game(6, "Right end", "c", "a")
    for channel_id, games in enumerate(
        [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (8, 9)]
    ):
        for game_id in games:
            dataset.air(channel_id, game_id, [1] * 19)
    labels_df = genre_spread(spark, dataset.write(tmp_path))
    expected = [*zip("bbbaaaa", [0, 1, 2, 3, 2, 1, 0]), (None, None), (None, None)]
    assert [row[1:] for row in sorted(labels_df.collect())] == expected
    assert_matches_definition(labels_df, tmp_path, "genre_spread")
