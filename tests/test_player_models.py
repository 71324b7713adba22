"""Player models on small leagues: the exact ridge solution, and forecasts without look-ahead."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.models.player_models import impact_ratings, points_forecast

GAMES = ("game_id long, game_date date, home_team_id long, visitor_team_id long, season int, pts_home double, "
         "pts_away double, loaded_at long")
BOX = "game_id long, team_id long, player_id long, min string, pts double, reb double, ast double"


@pytest.fixture(scope="module")
def league():
    rnd, games, box = random.Random(2), [], []
    for k in range(150):
        home, away = rnd.sample(range(1, 5), 2)
        games.append((k, dt.date(2020, 10, 20) + dt.timedelta(days=k // 2), home, away, 2020,
                      None if k == 7 else float(rnd.randint(70, 110)), float(rnd.randint(70, 110)), 1))
        for team in (home, away) if k != 9 else (home,):  # one game lists a single side
            for player in rnd.sample(range(10 * team, 10 * team + 8), 5):
                minutes = None if rnd.random() < 0.1 else "20:00"
                stats = [float(max(0, player % 10 * 3 + rnd.randint(-8, 8))) if minutes else None for _ in range(3)]
                box.append((k, team, player, minutes, *stats))
    return games, box + box[:20] + [(3, 77, 10, "5:00", 1.0, 1.0, 1.0)]  # repeats, and a team that didn't play


def test_impacts_solve_the_ridge_problem(spark, league):
    games, box = league
    found = impact_ratings(spark.createDataFrame(box, BOX), spark.createDataFrame(games, GAMES), penalty=20.0).collect()
    players = sorted(row["player_id"] for row in found)
    on = {(game, team, player) for game, team, player, minutes, *_ in box if minutes}
    lineups, margins = [], []
    for game, _, home, away, _, scored, allowed, _ in games:
        sides = [{p for g, t, p in on if (g, t) == (game, team)} for team in (home, away)]
        if scored is not None and all(sides):
            lineups.append([1.0] + [(p in sides[0]) - (p in sides[1]) for p in players])
            margins.append(scored - allowed)
    x = np.array(lineups, float)
    best = np.linalg.solve(x.T @ x + 20.0 * np.diag([0.0] + [1.0] * len(players)), x.T @ np.array(margins))
    assert {row["player_id"]: row["impact"] for row in found} == pytest.approx(dict(zip(players, best[1:])), abs=1e-4)
    assert all(row["home_edge"] == pytest.approx(best[0], abs=1e-4) for row in found)
    assert {row["player_id"]: row["games"] for row in found} == dict(zip(players, np.abs(x[:, 1:]).sum(axis=0)))


def test_impacts_without_games(spark, league):
    assert impact_ratings(spark.createDataFrame(league[1], BOX), spark.createDataFrame([], GAMES)).count() == 0


def test_forecasts_use_earlier_games_only(spark, league):
    games, box = league
    g = spark.createDataFrame(games, GAMES)
    found = {(row["game_id"], row["player_id"]): row for row in points_forecast(spark.createDataFrame(box, BOX), g).collect()}
    assert found and all(row["predicted"] is not None for row in found.values())
    error = lambda name: np.mean([abs(row[name] - row["pts"]) for row in found.values() if row["pts_form"] is not None])
    assert error("predicted") < error("pts_form")
    last = max(game for game, _ in found)
    changed = spark.createDataFrame(box, BOX).withColumn("pts", F.when(F.col("game_id") == last, F.col("pts") + 30).otherwise(F.col("pts")))
    again = {(row["game_id"], row["player_id"]): row["predicted"] for row in points_forecast(changed, g).collect()}
    assert again == pytest.approx({key: row["predicted"] for key, row in found.items()})


def test_forecasts_without_training_games(spark, league):
    games, box = league
    one_day = spark.createDataFrame([game for game in games if game[0] < 2], GAMES)
    found = points_forecast(spark.createDataFrame(box, BOX), one_day).collect()
    assert found and all(row["predicted"] is not None for row in found)
    assert points_forecast(spark.createDataFrame([], BOX), one_day).count() == 0
