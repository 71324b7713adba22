"""Checks of the feature table and readable predictions against plain loops."""

from __future__ import annotations

import math
import random
import re

import pytest
from courtline.plans.common import box, games, standings
from courtline.plans.features.jobs import (
    GAME_FEATURES, feature_moments_by_season, game_features, season_feature_drift, single_feature_auc,
)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    made = []
    for k in range(300):
        won = rnd.random() < 0.6
        features = [float(rnd.randint(0, 4)) + 0.5 * won for _ in GAME_FEATURES]
        features[-2:] = [3.0 if won else -3.0, -3.0 if won else 3.0]
        features[0] = rnd.random()
        made.append((2019 + k % 2, int(won), *features))
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, ["season", "home_team_wins", *GAME_FEATURES])


def test_auc_equals_a_count_of_all_pairs(table, rows):
    found = {row["feature"]: row for row in single_feature_auc(table, ranges=7).collect()}
    assert list(sorted(found)) == sorted(GAME_FEATURES)
    for k, name in enumerate(GAME_FEATURES, start=2):
        wins, losses = ([row[k] for row in rows if row[1] == won] for won in (1, 0))
        better = sum((a > b) + 0.5 * (a == b) for a in wins for b in losses)
        assert (found[name]["wins"], found[name]["losses"]) == (len(wins), len(losses))
        assert found[name]["auc"] == pytest.approx(better / len(wins) / len(losses))
    assert found["point_diff_home"]["auc"] == 1 and found["point_diff_away"]["auc"] == 0


def test_auc_without_rows_or_losses(table):
    assert {tuple(row)[1:] for row in single_feature_auc(table.where("false")).collect()} == {(0, 0, None)}
    assert {row["auc"] for row in single_feature_auc(table.where("home_team_wins = 1")).collect()} == {None}


def test_moments_by_season(table, rows):
    found = {(row["season"], row["feature"]): row for row in feature_moments_by_season(table).collect()}
    assert len(found) == 2 * len(GAME_FEATURES)
    for season in (2019, 2020):
        for k, name in enumerate(GAME_FEATURES, start=2):
            values = [row[k] for row in rows if row[0] == season]
            mean = sum(values) / len(values)
            row = found[season, name]
            assert row["n"] == len(values) and row["mean"] == pytest.approx(mean)
            assert row["std_pop"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)))


def test_drift_covers_the_whole_feature_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    drift = season_feature_drift(spark, folder).collect()
    complete = game_features(games(spark, folder), box(spark, folder), standings(spark, folder)).na.drop().count()
    of_one = [row for row in drift if row["feature"] == "point_diff_home"]
    assert len(drift) == 17 * len(of_one) and sum(row["n"] for row in of_one) == complete
    away = {row["season"]: row["mean"] for row in drift if row["feature"] == "point_diff_away"}
    assert all(away[row["season"]] == pytest.approx(-row["mean"]) for row in of_one)
