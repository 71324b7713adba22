"""Team ratings carried from game to game, and season simulations from them.

A rating depends on all earlier results of both teams, so games are rated in order. They
are cut into blocks of consecutive games; inside a block, groups of teams that don't
meet run side by side, and only one rating per team passes to the next block.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import day_of, nan_to_null
from courtline.plans.common import games, latest_games, number_history, standings
from courtline.session import run_dir, write_table

START_RATING = 1500.0
STEP = 20.0
SPREAD = 400.0
BLOCK_GAMES = 500_000
RUNS = 10_000
RUNS_TOGETHER = 500

SIDES = ["home_team_id", "visitor_team_id"]


# ---------------------------------------------------------------- ratings

def teams_that_meet(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each team of one block's pairs with a member of its group, the same for the whole group."""
    parent: dict[int, int] = {}

    def root(team: int) -> int:
        while parent.setdefault(team, team) != team:
            parent[team] = parent[parent[team]]
            team = parent[team]
        return team

    for batch in pairs:
        for one, other in zip(*(batch[side].tolist() for side in SIDES)):
            parent[root(one)] = root(other)
    yield pd.DataFrame({"team_id": list(parent), "group": [root(team) for team in parent]}, dtype="int64")


def rate_in_order(block: pd.DataFrame) -> pd.DataFrame:
    """Ratings before each game, expected home score and the points that change hands."""
    block = block.sort_values("pos")
    ratings: dict[int, float] = {}
    rows = []
    for home, away, home_start, away_start, result in zip(
            *(block[c].tolist() for c in [*SIDES, "home_start", "away_start", "result"])):
        before = ratings.get(home, home_start), ratings.get(away, away_start)
        expected = 1 / (1 + 10 ** ((before[1] - before[0]) / SPREAD))
        change = 0.0 if home == away or result != result else STEP * (result - expected)
        if home != away:
            ratings[home], ratings[away] = before[0] + change, before[1] - change
        rows.append((*before, expected, change))
    block[["rating_home", "rating_away", "expected_home", "change"]] = np.array(rows).reshape(-1, 4)
    return block.drop(columns=["home_start", "away_start", "result"])


def latest_ratings(rated: DataFrame) -> DataFrame:
    """(team_id, rating, pos) after each team's last game in ``rated``."""
    after = F.array(*[F.struct(F.col(side).alias("team_id"), rating.alias("rating"), F.col("pos").alias("pos"))
                      for side, rating in zip(SIDES, (F.col("rating_home") + F.col("change"),
                                                      F.col("rating_away") - F.col("change")))])
    return (rated.select(F.inline(after)).groupBy("team_id")
            .agg(F.max_by("rating", "pos").alias("rating"), F.max("pos").alias("pos")))


def rate_games(g: DataFrame, block_games: int = BLOCK_GAMES) -> DataFrame:
    """One row per row of ``g`` (one version per game): its position in (game_date, game_id)
    order, both teams' ratings just before it, the expected home score from 0 to 1, and
    ``change``, which the home team gains and the visitor loses.

    A game with a missing score, or of a team against itself, changes no rating. A task
    holds the games of one block at most.
    """
    spark, base = g.sparkSession, run_dir(g.sparkSession, "ratings")
    home, away = nan_to_null("pts_home"), nan_to_null("pts_away")
    result = F.when(home > away, 1.0).when(home == away, 0.5).when(home < away, 0.0)
    narrow = number_history(g.select("game_id", "game_date", *SIDES, result.alias("result")), [], ["game_date", "game_id"])
    narrow = write_table(narrow.withColumn("block", F.floor(F.col("pos") / block_games)), f"{base}/games", ["block"])
    blocks = (narrow.agg(F.max("block")).first()[0] or 0) + 1
    ratings = spark.createDataFrame([], "team_id bigint, rating double, pos bigint")
    kinds = dict(narrow.dtypes)
    rated_columns = ", ".join([f"{c} {kinds[c]}" for c in ["game_id", "game_date", *SIDES, "pos"]]
                              + [f"{c} double" for c in ["rating_home", "rating_away", "expected_home", "change"]])
    for number in range(blocks):
        block = narrow.where(F.col("block") == number).drop("block")
        groups = block.select(SIDES).distinct().coalesce(1).mapInPandas(teams_that_meet, "team_id bigint, group bigint")
        block = block.join(groups.withColumnRenamed("team_id", SIDES[0]), SIDES[0])
        for side, start in zip(SIDES, ("home_start", "away_start")):
            block = block.join(ratings.select(F.col("team_id").alias(side), F.col("rating").alias(start)), side, "left")
        block = block.fillna(START_RATING, ["home_start", "away_start"])
        rated = (block.groupBy("group").applyInPandas(lambda rows: rate_in_order(rows.drop(columns="group")), rated_columns))
        rated = write_table(rated, f"{base}/rated/block={number}")
        if number + 1 < blocks:
            both = ratings.unionByName(latest_ratings(rated))
            ratings = write_table(both.groupBy("team_id").agg(F.max_by("rating", "pos").alias("rating"), F.max("pos").alias("pos")),
                                  f"{base}/after/{number}")
    return spark.read.schema(rated_columns).parquet(f"{base}/rated")


def team_elo_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' ratings just before each game and the expected home score."""
    rated = rate_games(latest_games(games(spark, folder)))
    return rated.select("game_id", "game_date", *SIDES, "rating_home", "rating_away", "expected_home")


# ---------------------------------------------------------------- season simulation

def play_season(seed: int, runs: int):
    """A function that plays a team's remaining games ``runs`` times and gives its wins by run, in
    parts of ``RUNS_TOGETHER`` runs. A game's outcomes follow from its id alone, so both of its
    teams see the same ones wherever they are played."""

    def play(team: pd.DataFrame) -> pd.DataFrame:
        wins = np.full(runs, team["wins_now"].iloc[0], np.int32)
        to_play = team[team["game_id"].notna()]
        for game, at_home, expected in zip(*(to_play[c].tolist() for c in ["game_id", "at_home", "expected_home"])):
            won = np.random.default_rng([seed, game % (1 << 64)]).random(runs) < expected
            wins += won if at_home else ~won
        starts = range(0, runs, RUNS_TOGETHER)
        return pd.DataFrame({"conference": team["conference"].iloc[0], "team_id": team["team_id"].iloc[0], "part": starts,
                             "wins": [wins[start:start + RUNS_TOGETHER].tobytes() for start in starts]})

    return play


def first_places(conference: pd.DataFrame) -> pd.DataFrame:
    """First places of each team of a conference over one part of the runs; ties share one."""
    table = np.stack([np.frombuffer(wins, np.int32) for wins in conference["wins"]])
    first = table == table.max(axis=0)
    return pd.DataFrame({"team_id": conference["team_id"], "firsts": (first / first.sum(axis=0)).sum(axis=1)})


def simulate_season(g: DataFrame, st: DataFrame, season: int, cut: dt.date, runs: int = RUNS, seed: int = 42) -> DataFrame:
    """Per team with a game in ``season``: wins before ``cut``, games left, expected wins, and
    the share of ``runs`` simulated seasons in which it has the most wins of its conference.

    Ratings are those just before ``cut`` and stay fixed. Teams without a snapshot before
    ``cut`` have no conference and no share. Only one season's games are simulated.
    """
    latest = latest_games(g).withColumns({"pts_home": nan_to_null("pts_home"), "pts_away": nan_to_null("pts_away")})
    early = F.col("game_date") < F.lit(cut)
    ratings = latest_ratings(rate_games(latest.where(early)))
    of_season = latest.where(F.col("season") == season)
    left = of_season.where(~early).select("game_id", *SIDES)
    for side, name in zip(SIDES, ("home", "away")):
        left = left.join(ratings.select(F.col("team_id").alias(side), F.col("rating").alias(name)), side, "left")
    left = left.fillna(START_RATING, ["home", "away"]).withColumn(
        "expected_home", 1 / (1 + F.pow(F.lit(10.0), (F.col("away") - F.col("home")) / SPREAD)))
    left = write_table(left.drop("home", "away"), run_dir(g.sparkSession, "games_left"))

    def both(game_left: Column, home_wins: Column, away_wins: Column) -> Column:
        return F.inline(F.array(*[F.struct(F.col(side).alias("team_id"), "game_id", game_left.alias("game_left"), wins.alias("wins"))
                                  for side, wins in zip(SIDES, (home_wins, away_wins))]))

    won = lambda more, less: F.coalesce((F.col(more) > F.col(less)).cast("double"), F.lit(0.0))
    played = of_season.where(early).select(both(F.lit(False), won("pts_home", "pts_away"), won("pts_away", "pts_home")))
    to_play = left.select(both(F.lit(True), F.col("expected_home"), 1 - F.col("expected_home")))
    teams = played.unionByName(to_play).groupBy("team_id").agg(
        F.coalesce(F.sum(F.when(~F.col("game_left"), F.col("wins"))), F.lit(0)).cast("bigint").alias("wins_now"),
        F.count_distinct(F.when(F.col("game_left"), F.col("game_id"))).alias("games_left"), F.sum("wins").alias("expected_wins"))
    day = day_of("standings_date")
    conferences = (st.where((F.col("season_id") == f"2{season}") & (day < F.lit(cut)))
                   .groupBy("team_id").agg(F.max_by("conference", day).alias("conference")))
    teams = write_table(teams.join(conferences, "team_id", "left"), run_dir(g.sparkSession, "season_teams"))
    sides = left.select("game_id", "expected_home", F.inline(F.array(*[
        F.struct(F.col(side).alias("team_id"), F.lit(side == SIDES[0]).alias("at_home")) for side in SIDES])))
    wins = (teams.where("conference IS NOT NULL").select("conference", "team_id", "wins_now").join(sides, "team_id", "left")
            .groupBy("team_id").applyInPandas(play_season(seed, runs), "conference string, team_id bigint, part int, wins binary"))
    shares = (wins.groupBy("conference", "part").applyInPandas(first_places, "team_id bigint, firsts double")
              .groupBy("team_id").agg(F.array_sort(F.collect_list("firsts")).alias("firsts"))
              .select("team_id", (F.aggregate("firsts", F.lit(0.0), lambda total, part: total + part) / runs).alias("first_share")))
    return teams.join(shares, "team_id", "left").select(
        "team_id", "conference", "wins_now", "games_left", "expected_wins", "first_share")


def season_simulation(spark: SparkSession, folder: str, season: int | None = None, cut: dt.date | None = None,
                      runs: int = RUNS) -> DataFrame:
    """Expected wins and chance of finishing first, from the middle of a season (by default
    of the latest one, from 1 January on)."""
    g = games(spark, folder)
    if season is None:
        season = g.agg(F.max("season")).first()[0] or 0
    return simulate_season(g, standings(spark, folder), season, cut or dt.date(season + 1, 1, 1), runs)
