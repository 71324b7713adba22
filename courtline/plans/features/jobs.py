"""Model-ready feature tables.

``game_feature_table`` rebuilds the 17 per-game features of the boosted game
model in the order the original analysis computes them: player features (which
drop games lacking a side's box rows), then standings as of the game day, then
form windows over the remaining games, then rows with any missing feature are
dropped. Several of those features use the game's own result; the forecasting
variant uses only information from before each game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import home_win_label
from courtline.plans.box.jobs import (
    player_means, star_table, team_totals, PRIOR_GAMES,
)
from courtline.plans.common import box, games, latest_games, number_history, standings, with_efficiency
from courtline.plans.games.jobs import (
    away_role_history, either_role_history, home_role_history, running_role_means, team_games,
    with_point_differentials,
)
from courtline.plans.standings.jobs import standings_feature_table
from courtline.operators.sequence import sequence_windows
from courtline.session import run_dir, write_table

# The 17 features of the boosted game model, in model order.
GAME_FEATURES = [
    "team_eff_home", "team_eff_away", "stars_home", "stars_away",
    "rank_home", "rank_away", "rank_change_home", "rank_change_away",
    "w_pct_home", "w_pct_away", "win_rate_home",
    "rest_days_home", "rest_days_away", "streak_home", "streak_away",
    "point_diff_home", "point_diff_away",
]
GAME_LABEL = "home_team_wins"
GAME_KEYS = ["game_id", "game_date", "home_team_id", "visitor_team_id", "loaded_at"]

# The four features of the baseline model, in model order.
BASELINE_FEATURES = ["avg_scored", "avg_allowed", "avg_scored_away", "avg_allowed_away"]


def attach_sides(g: DataFrame, per_team: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join a per-(game_id, team_id) table to games rows once per side, suffixing
    ``_home`` and ``_away``. With ``inner``, games lacking either side drop out."""
    home = per_team.select("game_id", F.col("team_id").alias("home_team_id"),
                           *[F.col(c).alias(f"{c}_home") for c in cols])
    away = per_team.select("game_id", F.col("team_id").alias("visitor_team_id"),
                           *[F.col(c).alias(f"{c}_away") for c in cols])
    return g.join(home, ["game_id", "home_team_id"], how).join(away, ["game_id", "visitor_team_id"], how)


def player_feature_table(g: DataFrame, b: DataFrame) -> DataFrame:
    totals = team_totals(b, star_table(player_means(b)))
    return attach_sides(g, totals, ["team_eff", "stars", "total_pts", "total_reb", "total_ast"])


def player_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per games row with box rows for both sides: each side's mean efficiency,
    star count and point, rebound and assist totals."""
    g = games(spark, folder).select(*GAME_KEYS)
    out = player_feature_table(g, box(spark, folder))
    return out.select(*GAME_KEYS, *[f"{c}_{s}" for s in ("home", "away")
                                    for c in ("team_eff", "stars", "total_pts", "total_reb", "total_ast")])


def game_features(g: DataFrame, b: DataFrame, st: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 17-feature table with its label and the games columns in ``keep``, before dropping
    incomplete rows.

    Look-ups and histories read their input several times, so each step is written once as
    a narrow table and the feeds are scanned only by the first step that needs them.
    """
    base = run_dir(g.sparkSession, "game_features")
    rows = g.select(*GAME_KEYS, *keep, "pts_home", "pts_away", "home_team_wins")
    box_columns = ["team_eff_home", "team_eff_away", "stars_home", "stars_away"]
    p = write_table(player_feature_table(rows, b).select(*rows.columns, *box_columns), f"{base}/players")
    s = write_table(standings_feature_table(p, st), f"{base}/standings")
    h = write_table(home_role_history(s), f"{base}/home_history")
    f = with_point_differentials(away_role_history(h))
    return f.select(*GAME_KEYS, *keep, *GAME_FEATURES, F.col("home_team_wins").alias(GAME_LABEL))


def clean_feature_table(df: DataFrame, features: list[str], label: str = GAME_LABEL) -> DataFrame:
    return df.na.drop("any", subset=[*features, label])


def build_game_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return clean_feature_table(game_features(games(spark, folder), box(spark, folder), standings(spark, folder)),
                               GAME_FEATURES)


def game_feature_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cleaned 17-feature game table with its home-win label."""
    return write_table(build_game_feature_table(spark, folder), out or run_dir(spark, "game_feature_table"))


# ---------------------------------------------------------------- checks of the table

def feature_moments_by_season(table: DataFrame) -> DataFrame:
    """Per season and feature: rows, mean and population deviation, from one pass."""
    wide = table.groupBy("season").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("std_pop")).alias(c)
        for c in GAME_FEATURES])
    return wide.select("season", "n", F.inline(F.array(*GAME_FEATURES))).select("season", "feature", "n", "mean", "std_pop")


def season_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of each feature of the game table, season by season."""
    table = game_features(games(spark, folder), box(spark, folder), standings(spark, folder), ["season"])
    return feature_moments_by_season(clean_feature_table(table, GAME_FEATURES))


def single_feature_auc(table: DataFrame, ranges: int = 200) -> DataFrame:
    """Per feature, the share of pairs of a win and a loss in which the win has the greater
    value, ties counting half: 0.5 tells nothing, 0 and 1 tell the result.

    Rows are first counted per value. Losses below a value are those below its range, from
    a small table, and those inside it, so no task orders all values of a feature.
    """
    won = F.col(GAME_LABEL) == 1
    values = (table.select(won.alias("won"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in GAME_FEATURES])))
        .groupBy("feature", "value").agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")))
    values = write_table(values, run_dir(table.sparkSession, "feature_values"))
    cuts = values.groupBy("feature").agg(F.percentile_approx("value", [k / ranges for k in range(1, ranges)], 10_000).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut <= F.col("value")))
    values = values.join(F.broadcast(cuts), "feature").withColumn("range", place).drop("cuts")
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy("feature", "range").agg(F.sum("losses").alias("in_range"))
               .select("feature", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce(F.sum("losses").over(inside), F.lit(0))
    scored = values.join(F.broadcast(offsets), ["feature", "range"]).withColumn("below", below)
    sums = scored.groupBy("feature").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses"),
        F.sum(F.col("wins") * (F.col("below") + F.col("losses") / 2)).alias("pairs"))
    names = table.sparkSession.createDataFrame([(c,) for c in GAME_FEATURES], "feature string")
    auc = F.when(F.col("wins") * F.col("losses") > 0, F.col("pairs") / (F.col("wins").cast("double") * F.col("losses")))
    return names.join(sums, "feature", "left").fillna(0, ["wins", "losses"]).select("feature", "wins", "losses", auc.alias("auc"))


def feature_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature of the game table alone tells the result."""
    return single_feature_auc(build_game_feature_table(spark, folder))


# ---------------------------------------------------------------- forecasting variant

FORECAST_FEATURES = [
    "prior_eff_home", "prior_eff_away", "stars_home", "stars_away",
    "rank_home", "rank_away", "rank_change_home", "rank_change_away",
    "w_pct_home", "w_pct_away", "win_rate_home",
    "rest_days_home", "rest_days_away", "streak_home", "streak_away",
    "win_rate_prior_home", "win_rate_prior_away", "win_streak_before_home", "win_streak_before_away",
]


def stars_of_earlier_seasons(seasons: DataFrame, last_season: int, q: float = 0.8) -> DataFrame:
    """(player_id, season): players whose mean efficiency over all earlier seasons is
    above the ``q`` quantile of such means. ``seasons`` has sums per player and season."""
    later = seasons.where(F.col("season") < last_season).select(
        "player_id", "total", "n", F.explode(F.sequence(F.col("season") + 1, F.lit(last_season))).alias("season"))
    means = later.groupBy("player_id", "season").agg((F.sum("total") / F.sum("n")).alias("mean")).where("mean is not null")
    cuts = means.groupBy("season").agg(F.percentile_approx("mean", q, 10_000).alias("cut"))
    return means.join(cuts, "season").where(F.col("mean") > F.col("cut")).select("player_id", "season")


def forecast_features(g: DataFrame, b: DataFrame, st: DataFrame, lookback: int = PRIOR_GAMES) -> DataFrame:
    """Per game (its latest version), features that use only earlier games, earlier
    box rows and snapshots dated before the game day:

    * prior_eff: the team's mean efficiency over its previous ``lookback`` games;
    * stars: players listed in the team's previous game who were stars by earlier seasons;
    * rank, rank change, win share: the latest snapshot strictly before the game day;
    * home win rate, rest days and home-win counts of each role (all prior);
    * prior win share and win streak over both roles, from completed games.
    """
    g = latest_games(g)
    base = g.select(*GAME_KEYS, "pts_home", "pts_away", "home_team_wins")
    e = with_efficiency(b).join(g.select("game_id", "season", "game_date"), "game_id")
    last_season = g.agg(F.max("season")).first()[0] or 0
    sums = e.groupBy("player_id", "season").agg(F.sum("eff").alias("total"), F.count("eff").alias("n")).where("n > 0")
    stars = stars_of_earlier_seasons(sums, last_season).withColumn("star", F.lit(1))
    tg = (e.join(stars, ["player_id", "season"], "left").groupBy("game_id", "team_id", "game_date")
          .agg(F.avg("eff").alias("team_eff"),
               F.count_distinct(F.when(F.col("star") == 1, F.col("player_id"))).alias("n_stars")))
    tg = number_history(tg, ["team_id"], ["game_date", "game_id"])
    per_team = sequence_windows(tg, ["team_id"], "pos", lookback, recent=lambda w: {
        "prior_eff": F.avg("team_eff").over(w.rowsBetween(-lookback, -1)),
        "stars": F.max("n_stars").over(w.rowsBetween(-1, -1)),
    }).select("game_id", "team_id", "prior_eff", "stars")
    out = attach_sides(base, per_team, ["prior_eff", "stars"], how="left").fillna(0, ["stars_home", "stars_away"])
    out = standings_feature_table(out, st, strict=True)
    out = away_role_history(home_role_history(out))
    form = either_role_history(team_games(g)).select("game_id", "team_id", "win_rate_prior", "win_streak_before")
    out = attach_sides(out, form, ["win_rate_prior", "win_streak_before"], how="left")
    return out.select(*GAME_KEYS, *FORECAST_FEATURES, F.col("home_team_wins").alias(GAME_LABEL))


def forecast_feature_table(spark: SparkSession, folder: str, features: list[str] | None = None,
                           out: str | None = None) -> DataFrame:
    """Write the leakage-free game table with the chosen ``features`` (default:
    all forecasting features), dropping rows with any missing feature."""
    chosen = features or FORECAST_FEATURES
    t = forecast_features(games(spark, folder), box(spark, folder), standings(spark, folder))
    t = clean_feature_table(t.select(*GAME_KEYS, *chosen, GAME_LABEL), chosen)
    return write_table(t, out or run_dir(spark, "forecast_feature_table"))


# ---------------------------------------------------------------- baseline input

def cumulative_table(g: DataFrame, include_current: bool = True) -> DataFrame:
    """Games rows joined, by (team, game day), to the home team's running home
    means and the visitor's running away means; rows multiply when a team has
    several same-role games that day; label 1 only for a higher home score."""
    r = running_role_means(g, include_current)
    home = r.where(F.col("role") == "home").select(
        F.col("team_id").alias("home_team_id"), "game_date", "avg_scored", "avg_allowed")
    away = r.where(F.col("role") == "away").select(
        F.col("team_id").alias("visitor_team_id"), "game_date",
        F.col("avg_scored").alias("avg_scored_away"), F.col("avg_allowed").alias("avg_allowed_away"))
    j = (g.select("game_id", "game_date", "home_team_id", "visitor_team_id", "pts_home", "pts_away")
         .join(home, ["home_team_id", "game_date"]).join(away, ["visitor_team_id", "game_date"]))
    j = j.withColumn("label", home_win_label())
    return j.na.drop("any", subset=BASELINE_FEATURES).select(
        "game_id", "game_date", "home_team_id", "visitor_team_id", *BASELINE_FEATURES, "label")


def cumulative_features(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline model input: running home and away scoring means and the win label."""
    return cumulative_table(games(spark, folder), include_current=True)
