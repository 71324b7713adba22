"""Standings jobs: conference ranks, rank changes, season-final and gap-filled
snapshots, record validation, and as-of joins of snapshots onto games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import day_of, plain_decimal, strip_ws
from courtline.operators.asof import asof_join
from courtline.plans.common import completed, games, latest_games, role_entries, snapshots, standings


def ranked_snapshots(st: DataFrame) -> DataFrame:
    """Distinct snapshots with ``conference_rank`` (by win share, highest first,
    missing last, then team id) and ``rank_change`` (rank minus the team's rank
    in its previous snapshot in (conference, date) order; 0 for the first).

    Partitions are one conference-day and one team's snapshots respectively, so
    their size is bounded by the league size and the calendar, not by data volume."""
    s = snapshots(st)
    by_day = Window.partitionBy("conference", "snapshot_date").orderBy(
        F.desc_nulls_last("w_pct_value"), F.asc("team_id"))
    s = s.withColumn("conference_rank", F.row_number().over(by_day))
    by_team = Window.partitionBy("team_id").orderBy("conference", "snapshot_date", "conference_rank")
    change = F.coalesce(F.col("conference_rank") - F.lag("conference_rank").over(by_team), F.lit(0))
    return s.withColumn("rank_change", change.cast("int"))


def conference_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each team within its conference on each snapshot date."""
    r = ranked_snapshots(standings(spark, folder))
    return r.select("team_id", F.col("snapshot_date").alias("standings_date"), "conference",
                    F.col("w_pct_value").alias("w_pct"), "conference_rank")


def rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Conference rank minus the team's previous snapshot rank (positive: fell)."""
    r = ranked_snapshots(standings(spark, folder))
    return r.select("team_id", F.col("snapshot_date").alias("standings_date"), "conference",
                    "conference_rank", "rank_change")


def current_standings(s: DataFrame) -> DataFrame:
    """Latest snapshot per (team, season) from typed snapshots."""
    payload = F.struct("snapshot_date", "conference", "g", "w", "l", "w_pct_value")
    return s.groupBy("team_id", "season_id").agg(F.max_by(payload, "snapshot_date").alias("s")).select(
        "team_id", "season_id", F.col("s.snapshot_date").alias("standings_date"), "s.conference",
        "s.g", "s.w", "s.l", F.col("s.w_pct_value").alias("w_pct"))


def final_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's last snapshot of each season."""
    return current_standings(snapshots(standings(spark, folder)))


def standings_daily_filled(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team, season and day between its first and last snapshot,
    carrying the latest earlier snapshot over missing days.

    Each snapshot expands to the days until the next one, so no join is needed."""
    s = snapshots(standings(spark, folder)).select("team_id", "season_id", "snapshot_date", "g", "w", "l")
    nxt = F.lead("snapshot_date").over(Window.partitionBy("team_id", "season_id").orderBy("snapshot_date"))
    s = s.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("snapshot_date")))
    days = F.explode(F.sequence(F.col("snapshot_date"), F.col("_until")))
    return s.select("team_id", "season_id", days.alias("day"), "snapshot_date", "g", "w", "l") \
        .withColumn("filled", F.col("snapshot_date") != F.col("day"))


def standings_record_check(spark: SparkSession, folder: str, tolerance: float = 0.0005) -> DataFrame:
    """Snapshots whose games, wins and losses, home/road records or win-share
    text do not add up."""
    s = standings(spark, folder).dropDuplicates()
    rec = r"^([0-9]+)-([0-9]+)$"
    home, road = strip_ws("home_record"), strip_ws("road_record")

    def part(c, i):
        return F.regexp_extract(c, rec, i).try_cast("long")

    bad_format = ~home.rlike(rec) | ~road.rlike(rec) | home.isNull() | road.isNull()
    record_mismatch = F.coalesce(
        bad_format | (part(home, 1) + part(road, 1) != F.col("w")) | (part(home, 2) + part(road, 2) != F.col("l")),
        F.lit(True))
    value = plain_decimal("w_pct")
    w_pct_bad = value.isNull() | ((F.col("g") > 0) & (F.abs(value - F.col("w") / F.col("g")) > tolerance))
    g_mismatch = F.coalesce(F.col("g") != F.col("w") + F.col("l"), F.lit(True))
    out = s.select("team_id", "standings_date", "g", "w", "l", "w_pct", g_mismatch.alias("g_mismatch"),
                   record_mismatch.alias("record_mismatch"), F.coalesce(w_pct_bad, F.lit(True)).alias("w_pct_bad"))
    return out.where(F.col("g_mismatch") | F.col("record_mismatch") | F.col("w_pct_bad"))


def standings_results_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot beside its team's games and wins of the season, dated before its day
    and up to it, and whether its own figures include that day.

    Results are counted per team and day first, so a window holds a season's days, not games."""
    met = completed(latest_games(games(spark, folder))).where(F.col("home_team_id") != F.col("visitor_team_id"))
    per_day = (role_entries(met, ["season", "game_date"]).groupBy("team_id", "season", F.col("game_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("scored") > F.col("allowed")).alias("wins")))
    snaps = standings(spark, folder).dropDuplicates().select(
        "team_id", F.substring("season_id", 2, 10).try_cast("int").alias("season"), day_of("standings_date").alias("day"),
        F.lit(0).cast("bigint").alias("games"), F.lit(0).cast("bigint").alias("wins"), F.struct("standings_date", "g", "w").alias("snapshot"))
    season = Window.partitionBy("team_id", "season").orderBy(F.unix_date("day"))
    total = lambda c, last: F.coalesce(F.sum(c).over(season.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    out = snaps.unionByName(per_day, allowMissingColumns=True).withColumns({
        "games_before": total("games", -1), "wins_before": total("wins", -1),
        "games_through": total("games", 0), "wins_through": total("wins", 0)}).where("snapshot IS NOT NULL")
    equal = lambda when: (F.col("snapshot.g").eqNullSafe(F.col(f"games_{when}"))
                          & F.col("snapshot.w").eqNullSafe(F.col(f"wins_{when}")))
    includes = (F.when(equal("before") & equal("through"), "same").when(equal("before"), "no")
                .when(equal("through"), "yes").otherwise("mismatch"))
    return out.select("team_id", "snapshot.standings_date", "snapshot.g", "snapshot.w", "games_before", "wins_before",
                      "games_through", "wins_through", includes.alias("includes_day"))


def attach_snapshots(g: DataFrame, snaps: DataFrame, payload: list[str], strict: bool = False) -> DataFrame:
    """Give each games row both teams' latest snapshot not after (or strictly
    before) the game day; payload columns get ``home_``/``away_`` prefixes.

    Each team and day is looked up once, whichever side and however many games."""
    sides = {"home": "home_team_id", "away": "visitor_team_id"}
    days = g.select(F.inline(F.array(*[F.struct(F.col(team).alias("_team"), F.col("game_date").alias("_day"))
                                       for team in sides.values()]))).distinct()
    found = asof_join(days, snaps, ["_team"], ["team_id"], "_day", "snapshot_date", payload, prefix="_as_of_", strict=strict)
    for side, team in sides.items():
        of_side = found.select(F.col("_team").alias(team), F.col("_day").alias("game_date"),
                               *[F.col(f"_as_of_{c}").alias(f"{side}_{c}") for c in payload])
        g = g.join(of_side, [team, "game_date"], "left")
    return g


def _asof(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    snaps = snapshots(standings(spark, folder)).select("team_id", "snapshot_date", "w_pct_value")
    g = games(spark, folder).select("game_id", "loaded_at", "game_date", "home_team_id", "visitor_team_id")
    out = attach_snapshots(g, snaps, ["snapshot_date", "w_pct_value"], strict)
    return out.select("game_id", "loaded_at", "game_date",
                      F.col("home_snapshot_date"), F.col("home_w_pct_value").alias("home_w_pct"),
                      F.col("away_snapshot_date"), F.col("away_w_pct_value").alias("away_w_pct"))


def standings_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' latest snapshot dated on or before the game day."""
    return _asof(spark, folder, strict=False)


def standings_asof_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' latest snapshot dated strictly before the game day."""
    return _asof(spark, folder, strict=True)


def standings_feature_table(g: DataFrame, st: DataFrame, strict: bool = False) -> DataFrame:
    """Games rows with each side's rank, rank change and win share as of the game day."""
    r = ranked_snapshots(st).select("team_id", "snapshot_date", F.col("conference_rank").alias("rank"),
                                    "rank_change", F.col("w_pct_value").alias("w_pct"))
    out = attach_snapshots(g, r, ["rank", "rank_change", "w_pct"], strict)
    return out.select(*g.columns, *[F.col(f"{side}_{c}").alias(f"{c}_{side}")
                                    for side in ("home", "away") for c in ("rank", "rank_change", "w_pct")])


def standings_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per games row, each side's conference rank, rank change and win share."""
    g = games(spark, folder).select("game_id", "game_date", "home_team_id", "visitor_team_id", "loaded_at")
    out = standings_feature_table(g, standings(spark, folder))
    return out.select("game_id", "game_date", "home_team_id", "visitor_team_id", "loaded_at",
                      "rank_home", "rank_change_home", "w_pct_home", "rank_away", "rank_change_away", "w_pct_away")
