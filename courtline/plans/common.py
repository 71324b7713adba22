"""Typed views of the feeds shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import day_of, efficiency, nan_to_null, plain_decimal
from courtline.operators.latest import latest_per_key
from courtline.operators.sequence import positions
from courtline.sources.schemas import BOX_STATS
from courtline.sources.tables import read_table

# Order of a team's history: game day, then game id, then publication time.
HISTORY_ORDER = ["game_date", "game_id", "loaded_at"]
# Width in days of the coarse buckets used to number a team's games in parallel.
HISTORY_BUCKET_DAYS = 7


def games(spark: SparkSession, folder: str) -> DataFrame:
    """Every games row (repeats and versions kept) with ``game_date`` typed."""
    return read_table(spark, folder, "games").withColumn("game_date", day_of("game_date_est"))


def latest_games(g: DataFrame) -> DataFrame:
    """The most recently published version of each game."""
    return latest_per_key(g, ["game_id"], ["loaded_at"])


def completed(g: DataFrame) -> DataFrame:
    return g.where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
                   & ~F.isnan("pts_home") & ~F.isnan("pts_away"))


def box(spark: SparkSession, folder: str) -> DataFrame:
    """Every box-score row as delivered (repeats kept)."""
    return read_table(spark, folder, "game_details")


def box_clean_values(b: DataFrame) -> DataFrame:
    """Box rows with NaN statistics turned into null."""
    return b.withColumns({c: nan_to_null(c) for c in BOX_STATS if c in b.columns})


def with_efficiency(b: DataFrame, name: str = "eff") -> DataFrame:
    return b.withColumn(name, nan_to_null(efficiency()))


def standings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "standings")


def snapshots(st: DataFrame) -> DataFrame:
    """Distinct standings snapshots with the date typed and win share coerced."""
    return (st.dropDuplicates()
            .withColumn("snapshot_date", day_of("standings_date"))
            .withColumn("w_pct_value", plain_decimal("w_pct")))


def role_entries(g: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Restate each games row from both sides: (team_id, role, opponent_id,
    scored, allowed) plus the row's own columns in ``extra``."""
    extra = extra or []
    keep = [F.col(c) for c in extra]

    def side(role: str, team: str, opp: str, scored: str, allowed: str) -> Column:
        return F.struct(F.lit(role).alias("role"), F.col(team).alias("team_id"),
                        F.col(opp).alias("opponent_id"), nan_to_null(scored).alias("scored"),
                        nan_to_null(allowed).alias("allowed"), *keep)

    both = F.array(side("home", "home_team_id", "visitor_team_id", "pts_home", "pts_away"),
                   side("away", "visitor_team_id", "home_team_id", "pts_away", "pts_home"))
    return g.select(F.inline(both))


def week_bucket(date_col: str = "game_date") -> Column:
    return F.floor(F.unix_date(F.col(date_col)) / HISTORY_BUCKET_DAYS)


def number_history(df: DataFrame, by: list[str], order: list[str] | None = None,
                   date_col: str = "game_date", name: str = "pos") -> DataFrame:
    """Position of each row in its team's history (skew-safe, see ``positions``)."""
    return positions(df, by, order or HISTORY_ORDER, week_bucket(date_col), name)
