"""Walk-forward forecasts over a small league in which the higher team number usually wins."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from courtline.models.backtest import backtest_scores, calibration, walk_forward

SCHEMA = ("game_id long, game_date date, home_team_id long, visitor_team_id long, season int, pts_home double, "
          "pts_away double, loaded_at long, game_status_text string")


@pytest.fixture(scope="module")
def league(spark):
    rnd, rows = random.Random(1), []
    for season in (2018, 2019, 2020):
        for k in range(120):
            home, away = rnd.sample(range(1, 7), 2)
            rows.append((season * 1000 + k, dt.date(season, 10, 20) + dt.timedelta(days=k // 3), home, away, season,
                         80.0 + 6 * home + rnd.randint(0, 9), 80.0 + 6 * away + rnd.randint(0, 9), 1, "Final"))
    rows.append((1, dt.date(2021, 1, 1), 99, 1, 2020, 90.0, 80.0, 1, "Final"))  # a first game isn't forecast
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


def test_seasons_are_forecast_from_earlier_ones(spark, league):
    forecasts = walk_forward(league)
    rows = {row["season"]: row for row in backtest_scores(forecasts).collect()}
    assert sorted(rows) == [2019, 2020]
    assert rows[2019]["n_test"] == rows[2020]["n_test"] == 120 and rows[2020]["n_train"] == rows[2019]["n_train"] + 120
    tested = forecasts.collect()
    for season, row in rows.items():
        of_season = [game for game in tested if game["season"] == season]
        right = lambda guess: sum(guess(game) == bool(game["label"]) for game in of_season) / len(of_season)
        assert row["accuracy_model"] == pytest.approx(right(lambda game: game["probability"] > 0.5)) and row["accuracy_model"] > 0.75
        assert row["accuracy_home"] == pytest.approx(right(lambda game: True))
        assert row["accuracy_elo"] == pytest.approx(right(lambda game: game["rating_home"] > game["rating_away"] + 1e-6))

    groups = calibration(forecasts).collect()
    for name in ("model", "elo"):
        own = [group for group in groups if group["forecaster"] == name]
        assert sum(group["games"] for group in own) == len(tested)
        assert sum(group["games"] * group["home_win_share"] for group in own) == pytest.approx(sum(game["label"] for game in tested))
        assert all(abs(100 * group["mean_probability"] - group["stated_percent"]) <= 5.001 for group in own)


def test_later_results_change_no_earlier_season(spark, league):
    swapped = league.withColumn("pts_home", F.when(F.col("season") == 2020, F.lit(10.0)).otherwise(F.col("pts_home")))
    of_2019 = lambda table: backtest_scores(walk_forward(table)).where("season = 2019").collect()
    assert of_2019(swapped) == of_2019(league)


def test_one_season_is_not_tested(spark, league):
    assert backtest_scores(walk_forward(league.where("season = 2018"))).count() == 0
    assert calibration(walk_forward(league.where("false"))).count() == 0
