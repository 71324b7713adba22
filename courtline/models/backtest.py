"""Walk-forward test of game forecasts: each season is forecast by a model that has seen
earlier seasons only, beside the plain guesses that it has to beat."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.models.game_models import fit_logistic
from courtline.models.scaling import fit_scaler
from courtline.plans.common import completed, games, latest_games
from courtline.plans.games.jobs import either_role_history, team_games
from courtline.plans.ratings.jobs import rate_games
from courtline.session import run_dir, write_table

FORM = ["rest_days", "win_rate_prior", "win_streak_before"]
FORECAST_INPUTS = [f"{c}_{side}" for side in ("home", "away") for c in FORM] + ["rating_home", "rating_away"]
# Ratings closer than this count as equal.
RATING_MARGIN = 1e-6


def forecast_rows(g: DataFrame) -> DataFrame:
    """Completed games, each side's form and rating before the game, and whether the home team
    won. Games that are either team's first are left out, as they have no form."""
    played = completed(latest_games(g)).select("game_id", "season", (F.col("pts_home") > F.col("pts_away")).cast("int").alias("label"))
    history = write_table(either_role_history(team_games(g)).select("game_id", "role", "pos", *FORM),
                          run_dir(g.sparkSession, "team_form"))
    for side in ("home", "away"):
        of_side = history.where((F.col("role") == side) & (F.col("pos") > 0))
        played = played.join(of_side.select("game_id", *[F.col(c).alias(f"{c}_{side}") for c in FORM]), "game_id")
    ratings = rate_games(latest_games(g)).select("game_id", "rating_home", "rating_away", "expected_home")
    return played.join(ratings, "game_id")


def walk_forward(g: DataFrame, parallelism: int = 4) -> DataFrame:
    """The tested games with ``probability`` of a home win by the model of their season, and
    ``n_train``, the number of games that it learned from.

    The model is a logistic regression (C = 1) on features standardised over its training
    games. A season without earlier games isn't tested.
    """
    spark, base = g.sparkSession, run_dir(g.sparkSession, "season_backtest")
    rows = write_table(forecast_rows(g), f"{base}/rows", ["season"])
    sizes = {row["season"]: row["count"] for row in rows.groupBy("season").count().collect() if row["season"] is not None}
    n_train = {season: sum(n for other, n in sizes.items() if other < season) for season in sorted(sizes)}

    def forecast(season: int) -> DataFrame:
        train = rows.where(F.col("season") < season)
        scaler = fit_scaler(train, FORECAST_INPUTS)
        scaled = [f"{c}__z" for c in FORECAST_INPUTS]
        model = fit_logistic(scaler.transform(train, "__z").coalesce(max(1, n_train[season] // 100_000)), n_train[season], scaled)
        tested = model.transform(scaler.transform(rows.where(F.col("season") == season), "__z"))
        return tested.select(*rows.columns, vector_to_array("probability")[1].alias("probability"),
                             F.lit(n_train[season]).cast("bigint").alias("n_train"))

    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(spark)(forecast), [season for season, n in n_train.items() if n])
    nothing = rows.where("false").select("*", F.lit(0.0).alias("probability"), F.lit(0).cast("bigint").alias("n_train"))
    return write_table(reduce(DataFrame.unionByName, found, nothing), f"{base}/forecasts")


def backtest_scores(forecasts: DataFrame) -> DataFrame:
    """Per season, the share of games that the model, the home team and the higher rating get right."""
    share = lambda guess: F.avg((guess.cast("int") == F.col("label")).cast("double"))
    return forecasts.groupBy("season").agg(
        F.max("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        share(F.col("probability") > 0.5).alias("accuracy_model"), share(F.lit(True)).alias("accuracy_home"),
        share(F.col("rating_home") - F.col("rating_away") > RATING_MARGIN).alias("accuracy_elo"))


def calibration(forecasts: DataFrame) -> DataFrame:
    """Per forecaster and stated probability, to the nearest 10 percent, how often the home team won."""
    stated = F.array(*[F.struct(F.lit(name).alias("forecaster"), F.col(c).alias("p"), F.col("label").alias("label"))
                       for name, c in (("model", "probability"), ("elo", "expected_home"))])
    return (forecasts.select(F.inline(stated))
            .groupBy("forecaster", (F.round(F.col("p") * 10) * 10).cast("int").alias("stated_percent"))
            .agg(F.count(F.lit(1)).alias("games"), F.avg("p").alias("mean_probability"), F.avg("label").alias("home_win_share")))


def season_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per season of a model trained on earlier seasons, and of two simple guesses."""
    return backtest_scores(walk_forward(games(spark, folder)))


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Whether stated home-win probabilities come true, for the season models and the ratings."""
    return calibration(walk_forward(games(spark, folder)))
