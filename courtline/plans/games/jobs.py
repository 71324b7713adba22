"""Games jobs: latest versions, team logs and records, feed monitoring, the
training/test date cut, and per-team history features (rolling win rate, rest
days, home-win counts, running scoring means, streaks)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import home_win_label, nan_to_null, two_decimals, utc_date
from courtline.models.metrics import classification_report
from courtline.operators.latest import merge_latest
from courtline.operators.quantile import exact_quantile
from courtline.operators.sequence import sequence_windows
from courtline.plans.common import (
    HISTORY_ORDER, completed, games, latest_games, number_history, role_entries,
)
from courtline.session import run_dir, write_table
from courtline.sources.versions import VersionedTable

CUT_QUANTILE = 0.8
WIN_RATE_GAMES = 100
STREAK_GAMES = 5
TOURING_TEAM = 1610000000001
MICROS_PER_DAY = 86_400_000_000
# Position of a games row in its home team's history, kept as a tie-breaker.
HOME_POS = "_home_pos"
_EPOCH = dt.datetime(1970, 1, 1)


# ---------------------------------------------------------------- curated games

LATEST_COLUMNS = ["game_id", "game_date", "game_status_text", "home_team_id", "visitor_team_id", "season",
                  "pts_home", "pts_away", "ast_home", "ast_away", "reb_home", "reb_away",
                  "home_team_wins", "loaded_at"]


def games_latest_version(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the games feed into a curated table keyed by game_id, newer
    ``loaded_at`` winning, and return the table."""
    curated = VersionedTable(spark, out or run_dir(spark, "games_latest_version"))
    merged = merge_latest(curated.read(), games(spark, folder), ["game_id"], ["loaded_at"])
    return curated.write(merged).select(*LATEST_COLUMNS)


def team_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each latest game restated from both sides."""
    e = role_entries(latest_games(games(spark, folder)), ["game_id", "game_date"])
    won = F.when(F.col("scored").isNull() | F.col("allowed").isNull(), F.lit(None)) \
        .otherwise((F.col("scored") > F.col("allowed")).cast("int"))
    return e.select("game_id", "team_id", "role", "opponent_id", "game_date", "scored", "allowed", won.alias("won"))


def _completed_latest(spark: SparkSession, folder: str) -> DataFrame:
    return completed(latest_games(games(spark, folder)))


def head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """Games and wins of each side for every pair of teams that met."""
    g = _completed_latest(spark, folder)
    a, b = F.least("home_team_id", "visitor_team_id"), F.greatest("home_team_id", "visitor_team_id")
    winner = F.when(F.col("pts_home") > F.col("pts_away"), F.col("home_team_id")) \
        .when(F.col("pts_away") > F.col("pts_home"), F.col("visitor_team_id"))
    return (g.select(a.alias("team_a"), b.alias("team_b"), winner.alias("w"))
            .groupBy("team_a", "team_b").agg(
                F.count(F.lit(1)).alias("games"),
                F.count(F.when(F.col("w") == F.col("team_a"), 1)).alias("wins_a"),
                F.count(F.when(F.col("w") == F.col("team_b"), 1)).alias("wins_b")))


def matchup_pair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, the earlier meetings of its two teams in either role, and each one's share of wins."""
    g = latest_games(games(spark, folder)).where(F.col("home_team_id") != F.col("visitor_team_id"))
    lead = nan_to_null("pts_home") - nan_to_null("pts_away")
    lead_a = F.when(F.col("home_team_id") < F.col("visitor_team_id"), lead).otherwise(-lead)
    met = g.select("game_id", "game_date", F.least("home_team_id", "visitor_team_id").alias("team_a"),
                   F.greatest("home_team_id", "visitor_team_id").alias("team_b"), lead_a.alias("lead"))
    pair = ["team_a", "team_b"]
    counts = {"meetings_before": F.col("lead").isNotNull(), "wins_a": F.col("lead") > 0, "wins_b": F.col("lead") < 0}
    out = sequence_windows(number_history(met, pair, ["game_date", "game_id"]), pair, "pos", running={
        name: (flag.cast("bigint"), "sum", False) for name, flag in counts.items()})
    share = lambda wins: F.when(F.col("meetings_before") > 0, F.col(wins) / F.col("meetings_before"))
    return out.select("game_id", "game_date", *pair, "meetings_before", share("wins_a").alias("win_share_a"),
                      share("wins_b").alias("win_share_b"))


def team_season_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and season: games, wins, losses, home and road wins, points for and against."""
    e = role_entries(_completed_latest(spark, folder), ["season"])
    win, loss = F.col("scored") > F.col("allowed"), F.col("scored") < F.col("allowed")
    return e.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(win, 1)).alias("wins"),
        F.count(F.when(loss, 1)).alias("losses"),
        F.count(F.when(win & (F.col("role") == "home"), 1)).alias("home_wins"),
        F.count(F.when(win & (F.col("role") == "away"), 1)).alias("road_wins"),
        F.sum("scored").alias("points_for"),
        F.sum("allowed").alias("points_against"))


def home_advantage_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: completed games, home wins, ties and home-win share."""
    g = _completed_latest(spark, folder)
    return g.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("pts_home") > F.col("pts_away"), 1)).alias("home_wins"),
        F.count(F.when(F.col("pts_home") == F.col("pts_away"), 1)).alias("ties"),
    ).withColumn("home_win_share", F.col("home_wins") / F.col("games"))


def game_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last versions of every game published more than once."""
    v = games(spark, folder).dropDuplicates(["game_id", "loaded_at"]) \
        .withColumns({"pts_home": nan_to_null("pts_home"), "pts_away": nan_to_null("pts_away")})
    score = F.struct("loaded_at", "pts_home", "pts_away")
    r = v.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(score, "loaded_at").alias("f"), F.max_by(score, "loaded_at").alias("l"))
    changed = ~F.col("f.pts_home").eqNullSafe(F.col("l.pts_home")) | ~F.col("f.pts_away").eqNullSafe(F.col("l.pts_away"))
    return r.where(F.col("versions") >= 2).select(
        "game_id", "versions",
        F.col("f.loaded_at").alias("first_loaded_at"), F.col("l.loaded_at").alias("last_loaded_at"),
        F.col("f.pts_home").alias("first_pts_home"), F.col("l.pts_home").alias("last_pts_home"),
        F.col("f.pts_away").alias("first_pts_away"), F.col("l.pts_away").alias("last_pts_away"),
        changed.alias("score_changed"))


def late_arrivals(spark: SparkSession, folder: str, min_lag_days: int = 2) -> DataFrame:
    """Distinct games rows published ``min_lag_days`` or more after the game
    day (UTC), marking corrections of an earlier publication."""
    d = games(spark, folder).dropDuplicates()
    first = Window.partitionBy("game_id")
    d = d.withColumn("lag_days", F.datediff(utc_date("loaded_at"), F.col("game_date"))) \
        .withColumn("is_correction", F.min("loaded_at").over(first) < F.col("loaded_at"))
    return d.where(F.col("lag_days") >= min_lag_days).select("game_id", "loaded_at", "game_date", "lag_days", "is_correction")


def team_schedule(spark: SparkSession, folder: str, team_id: int = TOURING_TEAM) -> DataFrame:
    """Every games row in which ``team_id`` plays, in either role (the filter
    reaches the Parquet scan as an OR of two equalities)."""
    g = games(spark, folder).where((F.col("home_team_id") == team_id) | (F.col("visitor_team_id") == team_id))
    home = F.col("home_team_id") == team_id
    return g.select(
        "game_id", "game_date", "loaded_at",
        F.when(home, F.lit("home")).otherwise(F.lit("away")).alias("role"),
        F.when(home, F.col("visitor_team_id")).otherwise(F.col("home_team_id")).alias("opponent_id"),
        "pts_home", "pts_away", "game_status_text")


def point_differential_label(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away point differentials and the home-win label of each games row."""
    g = games(spark, folder)
    diff = nan_to_null("pts_home") - nan_to_null("pts_away")
    return g.select("game_id", "loaded_at", diff.alias("point_diff_home"), (-diff).alias("point_diff_away"),
                    home_win_label().alias("label"))


# ---------------------------------------------------------------- the time cut

def date_cut(g: DataFrame, q: float = CUT_QUANTILE) -> tuple[int, int | None]:
    """``(n, cut)``: the exact ``q`` quantile of game dates (at midnight) over
    all rows, in microseconds since the epoch (fraction of a microsecond dropped)."""
    micros = F.unix_date("game_date").cast("double") * MICROS_PER_DAY
    value, n = exact_quantile(g, micros, q)
    return n, (None if value is None else math.floor(value))


def default_cut_day(cut: tuple[int, int | None]) -> dt.date | None:
    """The cut as a date: its day, rounded up to the next midnight if it has a fraction."""
    micros = cut[1]
    if micros is None:
        return None
    return (_EPOCH + dt.timedelta(days=math.ceil(micros / MICROS_PER_DAY))).date()


def date_quantile_cut(spark: SparkSession, folder: str) -> DataFrame:
    """The training/test cut: exact 0.8 quantile of game dates over all games rows."""
    n, micros = date_cut(games(spark, folder))
    cut = None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)
    return spark.createDataFrame([(n, cut)], "n bigint, cut timestamp_ntz")


def with_time_split(g: DataFrame, cut_micros: int | None, name: str = "split") -> DataFrame:
    midnight = F.unix_date("game_date").cast("double") * MICROS_PER_DAY
    return g.withColumn(name, F.when(midnight < F.lit(cut_micros), F.lit("train")).otherwise(F.lit("test")))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every games row labelled train (before the cut) or test; a day never straddles."""
    g = games(spark, folder)
    _, micros = date_cut(g)
    return with_time_split(g, micros).select("game_id", "loaded_at", "game_date", "split")


# ---------------------------------------------------------------- per-role history

def home_role_history(g: DataFrame, lookback: int = WIN_RATE_GAMES, streak: int = STREAK_GAMES) -> DataFrame:
    """Per games row, over earlier rows of the same home team: win rate over up
    to ``lookback`` rows, days since the previous one, home wins in up to ``streak``."""
    h = number_history(g, ["home_team_id"])
    return sequence_windows(h, ["home_team_id"], "pos", max(lookback, streak), recent=lambda w: {
        "win_rate_home": F.avg("home_team_wins").over(w.rowsBetween(-lookback, -1)),
        "rest_days_home": F.datediff("game_date", F.lag("game_date").over(w)),
        "streak_home": F.sum("home_team_wins").over(w.rowsBetween(-streak, -1)),
    }).withColumnRenamed("pos", HOME_POS)


def away_role_history(g: DataFrame, streak: int = STREAK_GAMES) -> DataFrame:
    """Per games row, over earlier rows of the same visitor: days since the
    previous one, and the home-win flag summed over up to ``streak`` rows (so
    it counts the visitor's away losses)."""
    # Exact repeats tie on the history order; ordering them by their home
    # position as well makes the first repeat first in both histories.
    order = HISTORY_ORDER + ([HOME_POS] if HOME_POS in g.columns else [])
    a = number_history(g, ["visitor_team_id"], order)
    return sequence_windows(a, ["visitor_team_id"], "pos", streak, recent=lambda w: {
        "rest_days_away": F.datediff("game_date", F.lag("game_date").over(w)),
        "streak_away": F.sum("home_team_wins").over(w.rowsBetween(-streak, -1)),
    }).drop("pos", HOME_POS)


def with_point_differentials(g: DataFrame) -> DataFrame:
    diff = nan_to_null("pts_home") - nan_to_null("pts_away")
    return g.withColumns({"point_diff_home": diff, "point_diff_away": -diff})


def form_table(g: DataFrame) -> DataFrame:
    return with_point_differentials(away_role_history(home_role_history(g)))


def home_win_rate_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Home team's win rate over its up to 100 previous home rows."""
    h = home_role_history(games(spark, folder))
    return h.select("game_id", "loaded_at", "home_team_id", "game_date", "win_rate_home")


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the home team's previous home row and the visitor's previous away row."""
    f = away_role_history(home_role_history(games(spark, folder)))
    return f.select("game_id", "loaded_at", "game_date", "rest_days_home", "rest_days_away")


def win_streak_count(spark: SparkSession, folder: str) -> DataFrame:
    """Home wins among each side's previous five rows in the same role."""
    f = away_role_history(home_role_history(games(spark, folder)))
    return f.select("game_id", "loaded_at", "game_date", "streak_home", "streak_away")


def form_features(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate, rest days, five-row home-win counts and point differentials per games row."""
    return form_table(games(spark, folder)).select(
        "game_id", "game_date", "home_team_id", "visitor_team_id", "loaded_at", "win_rate_home",
        "rest_days_home", "rest_days_away", "streak_home", "streak_away", "point_diff_home", "point_diff_away")


def running_role_means(g: DataFrame, include_current: bool = True) -> DataFrame:
    """Per (team, role) entry: running means of points scored and allowed over
    the entries before it, and the entry itself when ``include_current``."""
    return running_entry_means(role_entries(g, ["game_id", "loaded_at", "game_date"]), include_current)


def running_entry_means(e: DataFrame, include_current: bool = True) -> DataFrame:
    """Running means over (team, role) entries with ``scored``/``allowed``."""
    e = number_history(e, ["team_id", "role"], HISTORY_ORDER)
    running = {}
    for c in ("scored", "allowed"):
        running[f"s_{c}"] = (F.coalesce(F.col(c), F.lit(0.0)), "sum", include_current)
        running[f"n_{c}"] = (F.col(c).isNotNull().cast("long"), "sum", include_current)
    r = sequence_windows(e, ["team_id", "role"], "pos", 0, running=running)
    return r.withColumns({
        f"avg_{c}": F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}") / F.col(f"n_{c}")) for c in ("scored", "allowed")
    })


def running_points_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Running means of points scored and allowed per team and role, including each entry."""
    r = running_role_means(games(spark, folder), include_current=True)
    return r.select("game_id", "loaded_at", "team_id", "role", "game_date", "avg_scored", "avg_allowed")


def running_points_mean_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Running means over earlier entries only (no same-game leakage)."""
    r = running_role_means(games(spark, folder), include_current=False)
    return r.select("game_id", "loaded_at", "team_id", "role", "game_date",
                    F.col("avg_scored").alias("avg_scored_prior"), F.col("avg_allowed").alias("avg_allowed_prior"))


def latest_role_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and role, the running means at its last entry (= means over all entries)."""
    e = role_entries(games(spark, folder), ["game_id", "loaded_at", "game_date"])
    return e.groupBy("team_id", "role").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("scored").alias("avg_scored"), F.avg("allowed").alias("avg_allowed"),
        F.max_by(F.struct("game_id", "game_date"), F.struct(*HISTORY_ORDER)).alias("last"),
    ).select("team_id", "role", "entries", "avg_scored", "avg_allowed",
             F.col("last.game_id").alias("last_game_id"), F.col("last.game_date").alias("last_game_date"))


def latest_team_game(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's most recent games row in either role."""
    e = role_entries(games(spark, folder), ["game_id", "loaded_at", "game_date"])
    payload = F.struct("game_id", "game_date", "loaded_at", "role", "opponent_id", "scored", "allowed")
    return e.groupBy("team_id").agg(F.max_by(payload, F.struct(*HISTORY_ORDER)).alias("g")).select(
        "team_id", "g.game_id", "g.game_date", "g.loaded_at", "g.role", "g.opponent_id",
        F.col("g.scored").alias("pts_for"), F.col("g.allowed").alias("pts_against"))


# ---------------------------------------------------------------- either-role history

def team_games(g: DataFrame, require_scores: bool = True) -> DataFrame:
    """One row per (latest game, side), numbered in each team's (date, game) order."""
    lg = latest_games(g)
    lg = completed(lg) if require_scores else lg.where(F.col("game_status_text") != "PPD")
    e = role_entries(lg, ["game_id", "game_date"])
    e = e.withColumn("won", (F.col("scored") > F.col("allowed")).cast("int"))
    return number_history(e, ["team_id"], ["game_date", "game_id"])


def either_role_history(t: DataFrame, lookback: int = WIN_RATE_GAMES) -> DataFrame:
    """Rest days, prior win share over up to ``lookback`` games, games averaged,
    and consecutive wins carried into each game."""
    out = sequence_windows(
        t, ["team_id"], "pos", lookback,
        recent=lambda w: {
            "rest_days": F.datediff("game_date", F.lag("game_date").over(w)),
            "win_rate_prior": F.avg("won").over(w.rowsBetween(-lookback, -1)),
            "games_before": F.count("won").over(w.rowsBetween(-lookback, -1)).cast("int"),
        },
        running={"_last_loss": (F.when(F.col("won") == 0, F.col("pos")), "max", False)})
    streak = F.col("pos") - 1 - F.coalesce(F.col("_last_loss"), F.lit(-1))
    return out.withColumn("win_streak_before", streak.cast("int")).drop("_last_loss")


def rest_days_any_role(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the team's previous played game in either role."""
    t = team_games(games(spark, folder), require_scores=False)
    out = sequence_windows(t, ["team_id"], "pos", 1, recent=lambda w: {
        "rest_days": F.datediff("game_date", F.lag("game_date").over(w))})
    return out.select("game_id", "team_id", "game_date", "role", "rest_days")


def win_rate_any_role(spark: SparkSession, folder: str) -> DataFrame:
    """Win share over the team's up to 100 previous completed games in either role."""
    out = either_role_history(team_games(games(spark, folder)))
    return out.select("game_id", "team_id", "game_date", "won", "win_rate_prior", "games_before")


def true_win_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive wins carried into each game, home and away games together."""
    out = either_role_history(team_games(games(spark, folder)))
    return out.select("game_id", "team_id", "game_date", "role", (F.col("won") == 1).alias("won"),
                      "win_streak_before")


def team_rest_and_form(spark: SparkSession, folder: str) -> DataFrame:
    """Serving table per team-game: rest days, prior win share, streak carried in."""
    out = either_role_history(team_games(games(spark, folder)))
    return out.select("game_id", "team_id", "game_date", "rest_days", "win_rate_prior", "win_streak_before")


# ---------------------------------------------------------------- home baseline

def home_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of always predicting a home win, on completed latest games."""
    g = _completed_latest(spark, folder)
    preds = g.select(home_win_label().alias("label"), F.lit(1).alias("prediction"))
    return classification_report(preds)


def metrics_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The home-baseline report as printed text, two decimals, halves to even."""
    r = home_baseline_report(spark, folder)
    return r.select("row_name", two_decimals("precision").alias("precision_text"),
                    two_decimals("recall").alias("recall_text"), two_decimals("f1").alias("f1_text"),
                    F.col("support").cast("string").alias("support_text"))
