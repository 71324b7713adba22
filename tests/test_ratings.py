"""Ratings and season simulations against plain loops over small leagues."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from courtline.plans.ratings import jobs

GAMES = ("game_id long, game_date date, home_team_id long, visitor_team_id long, season int, pts_home double, "
         "pts_away double, loaded_at long")


def league(seed=3, n=160):
    """Two leagues that don't meet, days with several games, ties, missing scores and a game
    of a team against itself."""
    rnd, rows = random.Random(seed), []
    for k in range(n):
        home, away = rnd.sample(rnd.choice([[1, 2, 3, 4], [11, 12, 13]]), 2)
        score = rnd.choice([None, float("nan"), 90.0]) if k % 17 == 0 else float(rnd.randint(80, 99))
        rows.append((1000 - k if k % 5 else 2000 + k, dt.date(2020, 10, 20) + dt.timedelta(days=k // 4), home, away, 2020,
                     score, float(rnd.randint(80, 99)), 1))
    return rows + [(5000, dt.date(2020, 11, 1), 2, 2, 2020, 90.0, 80.0, 1)]


def plain_ratings(rows):
    ratings, found = {}, {}
    for game, _, home, away, _, scored, allowed, _ in sorted(rows, key=lambda row: (row[1], row[0])):
        a, b = ratings.get(home, 1500.0), ratings.get(away, 1500.0)
        expected = 1 / (1 + 10 ** ((b - a) / 400))
        found[game] = (a, b, expected)
        if home != away and scored is not None and not math.isnan(scored):
            change = 20 * ((scored > allowed) + 0.5 * (scored == allowed) - expected)
            ratings[home], ratings[away] = a + change, b - change
    return found, ratings


@pytest.mark.parametrize("block_games", [1000, 13])
def test_ratings_equal_a_plain_loop(spark, block_games):
    rows = league()
    rated = jobs.rate_games(spark.createDataFrame(rows, GAMES).repartition(3), block_games)
    found = {row["game_id"]: (row["rating_home"], row["rating_away"], row["expected_home"]) for row in rated.collect()}
    expected, after = plain_ratings(rows)
    assert found.keys() == expected.keys()
    assert all(found[game] == pytest.approx(expected[game], abs=1e-9) for game in expected)
    last = {row["team_id"]: row["rating"] for row in jobs.latest_ratings(rated).collect()}
    assert last == pytest.approx(after, abs=1e-9) and sum(last.values()) == pytest.approx(1500 * len(last))


def test_no_games_have_no_ratings(spark):
    assert jobs.rate_games(spark.createDataFrame([], GAMES)).count() == 0


def test_simulation_against_all_outcomes(spark):
    cut = dt.date(2020, 11, 28)
    rows = [row for row in league() if row[1] < cut]
    left = [(1, 2), (3, 1), (2, 3), (4, 1), (3, 4), (1, 2), (11, 12), (2, 12)]
    rows += [(9000 + k, cut + dt.timedelta(days=k), *teams, 2020, 1.0, 2.0, 1) for k, teams in enumerate(left)]
    rows.append((8000, dt.date(2020, 10, 25), 21, 4, 2019, 90.0, 80.0, 1))  # another season: no row for team 21
    snapshots = [(team, "22020", "2020-11-01", "old" if team == 1 else "a") for team in (1, 2, 3, 4)]
    snapshots += [(1, "22020", "2020-11-20", "a"), (1, "22020", "2020-12-20", "later"), (11, "22020", "2020-11-01", "b"), (12, "22019", "2020-01-01", "b")]
    st = spark.createDataFrame(snapshots, "team_id long, season_id string, standings_date string, conference string")
    games = spark.createDataFrame(rows, GAMES)
    found = {row["team_id"]: row for row in jobs.simulate_season(games, st, 2020, cut).collect()}

    _, ratings = plain_ratings([row for row in rows if row[1] < cut])
    chance = lambda home, away: 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
    won = {team: 0 for team in found}
    for _, day, home, away, season, scored, allowed, _ in rows:
        if season == 2020 and day < cut and scored is not None and scored != allowed and not math.isnan(scored):
            won[home if scored > allowed else away] += 1
    conference, shares = [1, 2, 3, 4], dict.fromkeys([1, 2, 3, 4], 0.0)
    for outcome in itertools.product([True, False], repeat=len(left)):
        weight, totals = 1.0, dict(won)
        for (home, away), home_won in zip(left, outcome):
            weight *= chance(home, away) if home_won else 1 - chance(home, away)
            totals[home if home_won else away] += 1
        best = max(totals[team] for team in conference)
        first = [team for team in conference if totals[team] == best]
        for team in first:
            shares[team] += weight / len(first)
    assert sorted(found) == [1, 2, 3, 4, 11, 12, 13]
    for team, row in found.items():
        chances = [chance(*pair) if pair[0] == team else 1 - chance(*pair) for pair in left if team in pair]
        assert (row["wins_now"], row["games_left"]) == (won[team], len(chances))
        assert row["expected_wins"] == pytest.approx(won[team] + sum(chances))
        assert row["conference"] == ("a" if team < 5 else "b" if team == 11 else None)
    assert {team: found[team]["first_share"] for team in conference} == pytest.approx(shares, abs=0.03)
    assert found[11]["first_share"] == 1.0 and found[12]["first_share"] is None

    changed = games.repartition(5).withColumn("pts_home", F.when(F.col("game_date") >= F.lit(cut), 500.0).otherwise(F.col("pts_home")))
    assert {row["team_id"]: row for row in jobs.simulate_season(changed, st, 2020, cut).collect()} == found


def test_simulated_wins_are_not_broadcast(spark):
    st = spark.createDataFrame([(1, "22020", "2020-10-01", "a")], "team_id long, season_id string, standings_date string, conference string")
    plan = jobs.simulate_season(spark.createDataFrame(league(), GAMES), st, 2020, dt.date(2020, 11, 1))._jdf.queryExecution().executedPlan().toString()
    assert "play(" in plan
    # A step stands above its inputs. Only the shares, one number per team, may be broadcast.
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines = plan.splitlines()
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            inputs = itertools.takewhile(lambda below: depth(below) > depth(line), lines[at + 1:])
            assert "play(" not in next((below for below in inputs if "InPandas" in below), "")
