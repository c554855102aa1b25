"""Tests that blockwise recommendations match brute-force scoring of every channel-game pair."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from airtally.operators import products
from airtally.plans.models.recommendations import Recommender
from airtally.sources.scratch import materialize


@pytest.fixture(scope="module")
def aired():
    """Return sample counts by channel and game. One channel aired all games, one all but two."""
    rng = random.Random(4)
    game_counts = [40, 38, *(rng.randint(1, 4) for _ in range(60))]
    return [
        {game: rng.randint(1, 3) for game in rng.sample(range(40), n)}
        for n in game_counts
    ]


@pytest.fixture(scope="module")
def history(spark, aired):
    rows = [
        (channel, *item)
        for channel, games in enumerate(aired)
        for item in games.items()
    ]
    return materialize(
        spark.createDataFrame(rows, "channel_id long, game_id long, samples long")
    )


@pytest.fixture(scope="module")
def model(history, tmp_path_factory):
    return Recommender.fit(history, tmp_path_factory.mktemp("model"))


def expected_recommendations(aired, top_k):
    cooccurrence = Counter(pair for games in aired for pair in product(games, games))
    for channel, games in enumerate(aired):
        weights = {
            game: math.log1p(games[game]) / (cooccurrence[game, game] + 5)
            for game in games
        }
        candidates = []
        for candidate in set(range(40)) - set(games):
            prior = 5 * cooccurrence[candidate, candidate] / len(aired)
            score = sum(
                w * (cooccurrence[game, candidate] + prior)
                for game, w in weights.items()
            )
            candidates.append(
                (-round(score * 1e10), -cooccurrence[candidate, candidate], candidate)
            )
        for rank, (*_, candidate) in enumerate(sorted(candidates)[:top_k], 1):
            yield channel, rank, candidate


@pytest.mark.parametrize("links_per_tile", [200, 10**6])
def test_results_are_independent_of_tile_size(
    aired, history, model, monkeypatch, links_per_tile
):
    monkeypatch.setattr(products, "_LINKS_PER_TILE", links_per_tile)
    monkeypatch.setattr(products, "_GROUPS_PER_SHARD", 25)
    assert sorted(model.recommend(history, 5).collect()) == list(
        expected_recommendations(aired, 5)
    )


def test_plan_does_not_aggregate_by_channel_and_candidate(history, model, capsys):
    model.recommend(history, 5).explain()
    assert not re.search(
        r"Aggregate\(keys?=\[channel_id#\w+, game_id", capsys.readouterr().out
    )
