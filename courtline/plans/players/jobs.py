"""Player jobs: form before each game, team results with and without a player, and the
box-score shares that explain a team's season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import nan_to_null
from courtline.operators.sequence import positions, sequence_windows
from courtline.plans.common import box, completed, games, latest_games, role_entries
from courtline.session import run_dir, write_table

FORM_GAMES = 5
FORM_STATS = ["pts", "reb", "ast"]


def merged_box(b: DataFrame, keys: list[str], stats: list[str]) -> DataFrame:
    """One row per ``keys`` however often it is listed: whether the player played (some row
    has minutes) and the greatest value of each statistic."""
    return b.groupBy(*keys).agg(F.max(F.col("min").isNotNull()).alias("played"),
                                *[F.max(nan_to_null(c)).alias(c) for c in stats])


# ---------------------------------------------------------------- form

def rolling_form(b: DataFrame, g: DataFrame, n: int = FORM_GAMES) -> DataFrame:
    """Per (game, player) listed in a known game: whether the player played, the game's own
    statistics, and their means over the up to ``n`` games before it that the player played.

    Games played are counted per player, so a row's form is that of the games whose count
    is up to ``n`` below its own, however many listed games without play lie between.
    """
    narrow = b.select("game_id", "player_id", F.when(F.col("min").isNotNull(), True).alias("min"), *FORM_STATS)
    # Dealt by game, rows are merged and meet their game without another shuffle.
    listed = merged_box(narrow.repartition("game_id"), ["game_id", "player_id"], FORM_STATS).join(
        latest_games(g).select("game_id", "game_date"), "game_id")
    listed = write_table(listed, run_dir(b.sparkSession, "player_games"))
    counted = positions(listed, ["player_id"], ["game_date", "game_id"], F.year("game_date"), "played_before", F.col("played"))
    return sequence_windows(counted, ["player_id"], "played_before", n, recent=lambda w: {
        f"{c}_form": F.avg(F.when(F.col("played"), F.col(c))).over(w.rangeBetween(-n, -1)) for c in FORM_STATS
    }).withColumn("games_before", F.least("played_before", F.lit(n)).cast("int"))


def player_rolling_form(spark: SparkSession, folder: str, n: int = FORM_GAMES) -> DataFrame:
    """Points, rebounds and assists of each player over the previous ``n`` games played."""
    return rolling_form(box(spark, folder), games(spark, folder), n).select(
        "game_id", "player_id", "game_date", "games_before", *[f"{c}_form" for c in FORM_STATS])


# ---------------------------------------------------------------- with and without a player

def team_results(g: DataFrame) -> DataFrame:
    """Both sides of every completed game, without games of a team against itself."""
    met = completed(latest_games(g)).where(F.col("home_team_id") != F.col("visitor_team_id"))
    return role_entries(met, ["game_id", "season"])


def player_on_off_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and team: the team's win share and mean margin with the player, and without
    a player it had listed."""
    listed = merged_box(box(spark, folder), ["game_id", "team_id", "player_id"], [])
    margin = F.col("scored") - F.col("allowed")
    results = team_results(games(spark, folder)).select("game_id", "team_id", margin.alias("margin"))
    when = lambda played, value: F.when(F.col("played") == F.lit(played), value)
    sides = [("on", True), ("off", False)]
    return listed.join(results, ["game_id", "team_id"]).groupBy("player_id", "team_id").agg(
        *[F.count(when(played, 1)).alias(f"games_{side}") for side, played in sides],
        *[F.avg(when(played, (F.col("margin") > 0).cast("int"))).alias(f"win_share_{side}") for side, played in sides],
        *[F.avg(when(played, F.col("margin"))).alias(f"margin_{side}") for side, played in sides])


# ---------------------------------------------------------------- team efficiency

SHARE_STATS = ["fgm", "fga", "fg3m", "ftm", "fta", "oreb", "dreb", "tov"]


def team_advanced_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and season: points scored and allowed per 100 possessions, and the shares of
    shooting, turnovers, rebounds and free throws, over games with box rows of both sides."""
    per_player = merged_box(box(spark, folder), ["game_id", "team_id", "player_id"], SHARE_STATS)
    totals = per_player.groupBy("game_id", "team_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SHARE_STATS])
    opponents = totals.select("game_id", F.col("team_id").alias("opponent_id"), *[F.col(c).alias(f"o_{c}") for c in SHARE_STATS])
    sums = (team_results(games(spark, folder)).join(totals, ["game_id", "team_id"]).join(opponents, ["game_id", "opponent_id"])
            .groupBy("team_id", "season").agg(F.count(F.lit(1)).alias("games"), *[
                F.sum(c).alias(c) for c in ["scored", "allowed", *SHARE_STATS, *[f"o_{c}" for c in SHARE_STATS]]]))
    c = lambda name: F.col(name)
    possessions = lambda side: c(f"{side}fga") + 0.44 * c(f"{side}fta") - c(f"{side}oreb") + c(f"{side}tov")
    share = lambda part, whole: F.try_divide(part, whole)  # null where the whole is 0
    return sums.select(
        "team_id", "season", "games", possessions("").alias("possessions"),
        share(100 * c("scored"), possessions("")).alias("off_rating"),
        share(100 * c("allowed"), possessions("o_")).alias("def_rating"),
        share(c("fgm") + 0.5 * c("fg3m"), c("fga")).alias("efg_pct"),
        share(c("tov"), c("fga") + 0.44 * c("fta") + c("tov")).alias("tov_pct"),
        share(c("oreb"), c("oreb") + c("o_dreb")).alias("oreb_pct"),
        share(c("ftm"), c("fga")).alias("ft_rate"))
