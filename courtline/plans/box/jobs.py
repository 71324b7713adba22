"""Box-score jobs: efficiency, stars, team-game totals, player summaries and
data-quality reports over ``game_details`` (one row per player listed in a game)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import minutes_format, minutes_seconds, nan_to_null, strip_ws
from courtline.operators.quantile import approx_quantiles, exact_quantile
from courtline.operators.sequence import sequence_windows
from courtline.plans.common import (
    box, box_clean_values, games, latest_games, number_history, with_efficiency,
)
from courtline.session import run_dir, write_table

STAR_QUANTILE = 0.8
# Look-back, in team-games, of the leakage-free team efficiency.
PRIOR_GAMES = 100


# ---------------------------------------------------------------- building blocks

def player_means(b: DataFrame) -> DataFrame:
    """Per player: mean of non-null efficiencies, rows listed, rows with an efficiency."""
    e = with_efficiency(b)
    return e.groupBy("player_id").agg(
        F.avg("eff").alias("mean_eff"),
        F.count(F.lit(1)).alias("rows"),
        F.count("eff").alias("scored_rows"),
    )


def star_table(means: DataFrame, q: float = STAR_QUANTILE) -> DataFrame:
    """Players whose mean is strictly above the exact ``q`` quantile of all means."""
    threshold, _ = exact_quantile(means, "mean_eff", q)
    if threshold is None:
        return means.limit(0).select("player_id", "mean_eff", F.lit(None).cast("double").alias("threshold"))
    return (means.where(F.col("mean_eff") > F.lit(threshold))
            .select("player_id", "mean_eff", F.lit(threshold).alias("threshold")))


def team_totals(b: DataFrame, stars: DataFrame) -> DataFrame:
    """Per (game, team) of box rows: mean efficiency, distinct stars listed,
    point/rebound/assist totals (0 when all missing) and rows listed."""
    e = with_efficiency(box_clean_values(b))
    flagged = e.join(stars.select("player_id", F.lit(True).alias("is_star")), "player_id", "left")
    return flagged.groupBy("game_id", "team_id").agg(
        F.avg("eff").alias("team_eff"),
        F.count_distinct(F.when(F.col("is_star"), F.col("player_id"))).alias("stars"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_pts"),
        F.coalesce(F.sum("reb"), F.lit(0.0)).alias("total_reb"),
        F.coalesce(F.sum("ast"), F.lit(0.0)).alias("total_ast"),
        F.count(F.lit(1)).alias("players"),
    )


def game_seasons(g: DataFrame) -> DataFrame:
    """game_id -> season and date of the game's latest published version."""
    return latest_games(g).select("game_id", "season", "game_date")


def _one_row(spark: SparkSession, values: tuple, ddl: str) -> DataFrame:
    return spark.createDataFrame([values], ddl)


# ---------------------------------------------------------------- jobs

def box_with_game_info(spark: SparkSession, folder: str) -> DataFrame:
    """Box rows left-joined to every games row of their game (date, both team ids)."""
    b = box(spark, folder).select("game_id", "team_id", "player_id", "pts", "reb", "ast")
    g = games(spark, folder).select("game_id", "game_date", "home_team_id", "visitor_team_id")
    return b.join(g, "game_id", "left").select(
        "game_id", "team_id", "player_id", "pts", "reb", "ast", "game_date", "home_team_id", "visitor_team_id")


def player_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Efficiency score of every box row."""
    return with_efficiency(box(spark, folder)).select("game_id", "team_id", "player_id", "eff")


def player_mean_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean efficiency per player over all listed rows."""
    return player_means(box(spark, folder))


def efficiency_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """The star threshold: exact 0.8 quantile of player mean efficiencies."""
    threshold, n = exact_quantile(player_means(box(spark, folder)), "mean_eff", STAR_QUANTILE)
    return _one_row(spark, (threshold, n), "threshold double, players bigint")


def star_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players with mean efficiency strictly above the star threshold."""
    return star_table(player_means(box(spark, folder)))


def team_game_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and team: mean efficiency, star count and totals."""
    b = box(spark, folder)
    return team_totals(b, star_table(player_means(b)))


def top_players_by_season(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the highest mean efficiency in each season.

    The rank filter lets Spark keep only the top ``k`` per season inside each
    task before the shuffle (window group limit)."""
    e = with_efficiency(box(spark, folder)).join(game_seasons(games(spark, folder)), "game_id")
    means = (e.groupBy("season", "player_id").agg(F.avg("eff").alias("mean_eff"))
             .where(F.col("mean_eff").isNotNull()))
    w = Window.partitionBy("season").orderBy(F.desc("mean_eff"), "player_id")
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("season", "rank", "player_id", "mean_eff"))


def top_single_games(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` highest single-game efficiency scores (distinct rows).

    The top ``k`` scores are found from narrow rows; only rows with one of them are
    compared as a whole."""
    e = with_efficiency(box(spark, folder)).where(F.col("eff").isNotNull())
    keys = ["eff", "game_id", "team_id", "player_id"]
    order = [F.desc("eff"), *keys[1:]]
    highest = e.select(keys).distinct().orderBy(*order).limit(k)
    top = (e.join(F.broadcast(highest), keys, "left_semi").dropDuplicates().orderBy(*order).limit(k)
           .select("game_id", "team_id", "player_id", "player_name", "eff"))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))) \
        .select("rank", "game_id", "team_id", "player_id", "player_name", "eff")


def anomaly_report(b: DataFrame, g: DataFrame) -> DataFrame:
    groups = b.groupBy("game_id", "team_id", "player_id").agg(F.count(F.lit(1)).alias("copies"))
    known = g.select("game_id").distinct().withColumn("_known", F.lit(True))
    sides = (g.select("game_id", F.explode(F.array("home_team_id", "visitor_team_id")).alias("team_id"))
             .distinct().withColumn("_side", F.lit(True)))
    r = groups.join(known, "game_id", "left").join(sides, ["game_id", "team_id"], "left")
    r = r.select(
        "game_id", "team_id", "player_id", "copies",
        F.col("_known").isNull().alias("unknown_game"),
        (F.col("_known").isNotNull() & F.col("_side").isNull()).alias("team_not_in_game"),
        (F.col("copies") > 1).alias("repeated"),
    )
    return r.where(F.col("unknown_game") | F.col("team_not_in_game") | F.col("repeated"))


def box_score_anomalies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return box groups with an unknown game, a team that is not a
    side of the game, or more than one row."""
    report = anomaly_report(box(spark, folder), games(spark, folder))
    return write_table(report, out or run_dir(spark, "box_score_anomalies"))


CLEAN_COLUMNS = ["game_id", "team_id", "player_id", "player_name", "start_position", "min",
                 "pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "ftm", "fta"]


def distinct_box(b: DataFrame) -> DataFrame:
    """Distinct box rows, NaN statistics as null. Rows stay dealt by game, so that joins and
    groups by game that follow don't move them again."""
    return box_clean_values(b.repartition("game_id").dropDuplicates())


def check_box(b: DataFrame, g: DataFrame) -> DataFrame:
    """Distinct box rows with the ``reason`` why a row can't be used, or null."""
    sides = latest_games(g).select("game_id", F.col("home_team_id").alias("_h"),
                                   F.col("visitor_team_id").alias("_v"), F.lit(True).alias("_known"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_game"))
              .when(~F.col("team_id").isin(F.col("_h"), F.col("_v")), F.lit("team_not_in_game")))
    return distinct_box(b).join(sides, "game_id", "left").withColumn("reason", reason).drop("_h", "_v", "_known")


def clean_game_details(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the distinct box rows, divided into the cleaned table and a quarantine for rows of
    unknown games or foreign teams with their reason, plus a count of dropped repeats."""
    base = out or run_dir(spark, "clean_game_details")
    b = box(spark, folder)
    table = F.when(F.col("reason").isNull(), F.lit("game_details")).otherwise(F.lit("quarantine"))
    rows = write_table(check_box(b, games(spark, folder)).withColumn("table", table), f"{base}/rows", ["table"])
    counts = b.agg(F.count(F.lit(1)).alias("input_rows")).crossJoin(rows.agg(F.count(F.lit(1)).alias("distinct_rows")))
    write_table(counts.withColumn("dropped_repeats", F.col("input_rows") - F.col("distinct_rows")),
                f"{base}/counts")
    return rows.where(F.col("table") == "game_details").select(*CLEAN_COLUMNS)


def score_box_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose published score differs from the summed box points of a side,
    or whose side has no box rows."""
    lg = latest_games(games(spark, folder))
    pts = (distinct_box(box(spark, folder))
           .groupBy("game_id", "team_id").agg(F.coalesce(F.sum("pts"), F.lit(0.0)).alias("box_pts")))
    home = pts.select("game_id", F.col("team_id").alias("home_team_id"), F.col("box_pts").alias("box_pts_home"))
    away = pts.select("game_id", F.col("team_id").alias("visitor_team_id"), F.col("box_pts").alias("box_pts_away"))
    j = (lg.withColumns({"pts_home": nan_to_null("pts_home"), "pts_away": nan_to_null("pts_away")})
         .join(home, ["game_id", "home_team_id"], "left").join(away, ["game_id", "visitor_team_id"], "left"))

    def off(boxed: str, published: str):
        return F.col(boxed).isNull() | ~F.col(boxed).eqNullSafe(F.col(published))

    listed = (F.col("pts_home").isNotNull() | F.col("pts_away").isNotNull()) & \
        (off("box_pts_home", "pts_home") | off("box_pts_away", "pts_away"))
    return j.where(listed).select("game_id", "pts_home", "box_pts_home", "pts_away", "box_pts_away")


def parse_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes-played text of every box row as whole seconds, with its format."""
    return box(spark, folder).select(
        "game_id", "team_id", "player_id", "min",
        minutes_seconds("min").alias("seconds"), minutes_format("min").alias("format"))


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and season: games listed and played, minutes, per-game means.

    Rows are first reduced per (player, season, game), so no distinct
    aggregate (and no row expansion) is needed for the per-season counts."""
    b = distinct_box(box(spark, folder)).join(game_seasons(games(spark, folder)).select("game_id", "season"), "game_id")
    played = F.col("min").isNotNull()
    per_game = b.groupBy("player_id", "season", "game_id").agg(
        F.max(played.cast("int")).alias("played"),
        F.sum(minutes_seconds("min") / 60.0).alias("minutes"),
        *[F.sum(F.when(played, F.col(c))).alias(f"s_{c}") for c in ("pts", "reb", "ast")],
        *[F.count(F.when(played, F.col(c))).alias(f"n_{c}") for c in ("pts", "reb", "ast")],
    )
    return per_game.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games_listed"),
        F.count(F.when(F.col("played") == 1, 1)).alias("games_played"),
        F.sum("minutes").alias("minutes"),
        *[(F.sum(f"s_{c}") / F.sum(f"n_{c}")).alias(f"{c}_mean") for c in ("pts", "reb", "ast")],
    )


def player_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player: usual name, spellings, teams, games, rows, seasons."""
    b = box(spark, folder)
    seasons = game_seasons(games(spark, folder)).select("game_id", "season")
    names = (b.groupBy("player_id", strip_ws("player_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("player_id").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name")))
    summary = b.join(seasons, "game_id", "left").groupBy("player_id").agg(
        F.count_distinct("player_name").alias("name_variants"),
        F.count_distinct("team_id").alias("teams"),
        F.count_distinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("rows"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return summary.join(names, "player_id").select(
        "player_id", "name", "name_variants", "teams", "games", "rows", "first_season", "last_season")


def prior_team_efficiency(spark: SparkSession, folder: str, lookback: int = PRIOR_GAMES) -> DataFrame:
    """Each team-game's mean efficiency over the team's previous ``lookback``
    team-games in either role (no same-game leakage)."""
    e = with_efficiency(box(spark, folder))
    tg = e.groupBy("game_id", "team_id").agg(F.avg("eff").alias("team_eff"))
    tg = tg.join(game_seasons(games(spark, folder)).select("game_id", "game_date"), "game_id")
    tg = number_history(tg, ["team_id"], ["game_date", "game_id"])
    out = sequence_windows(
        tg, ["team_id"], "pos", lookback,
        recent=lambda w: {"prior_eff": F.avg("team_eff").over(w.rowsBetween(-lookback, -1))})
    return out.select("game_id", "team_id", "game_date", "team_eff", "prior_eff")


def stars_before_cut(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Star players chosen only from box rows of games dated before ``cut``
    (default: the training/test cut of the 0.8 date quantile, rounded up to a
    whole day), so test-period games do not leak into the star list."""
    from courtline.plans.games.jobs import date_cut, default_cut_day

    g = games(spark, folder)
    cut_day = cut if cut is not None else default_cut_day(date_cut(g))
    early = game_seasons(g).where(F.col("game_date") < F.lit(cut_day)).select("game_id")
    return star_table(player_means(box(spark, folder).join(early, "game_id", "left_semi")))


# ---------------------------------------------------------------- approximate variants

APPROX_ACCURACY = 1_000


def approx_star_threshold(spark: SparkSession, folder: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate star threshold (rank error at most 1/accuracy of the players)
    from one mergeable sketch, for tables with very many players."""
    means = player_means(box(spark, folder)).where(F.col("mean_eff").isNotNull())
    return means.agg(F.percentile_approx("mean_eff", STAR_QUANTILE, accuracy).cast("double").alias("threshold"),
                     F.count(F.lit(1)).alias("players"))


def approx_star_players(spark: SparkSession, folder: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Stars by the approximate threshold; the mean efficiencies stay exact."""
    means = player_means(box(spark, folder)).where(F.col("mean_eff").isNotNull())
    threshold = means.agg(F.percentile_approx("mean_eff", STAR_QUANTILE, accuracy).cast("double").alias("threshold"))
    return (means.crossJoin(F.broadcast(threshold))
            .where(F.col("mean_eff") > F.col("threshold"))
            .select("player_id", "mean_eff", "threshold"))


def approx_distinct_players_by_season(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players listed and played per season (HyperLogLog++)."""
    b = box(spark, folder).join(game_seasons(games(spark, folder)).select("game_id", "season"), "game_id")
    return b.groupBy("season").agg(
        F.approx_count_distinct("player_id", rsd).alias("listed"),
        F.approx_count_distinct(F.when(F.col("min").isNotNull(), F.col("player_id")), rsd).alias("played"),
    )


def approx_points_quantiles_by_season(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 0.9 and 0.99 quantiles of points per played box row, per season."""
    b = box(spark, folder).join(game_seasons(games(spark, folder)).select("game_id", "season"), "game_id")
    q = approx_quantiles(b, "pts", [0.5, 0.9, 0.99], accuracy, by=["season"])
    return q.select("season", "rows", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))
