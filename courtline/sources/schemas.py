"""Declared schemas of the raw feeds. Readers apply them by column name."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType()

GAMES = _schema(
    ("game_date_est", S), ("game_id", L), ("game_status_text", S), ("home_team_id", L),
    ("visitor_team_id", L), ("season", I),
    ("pts_home", D), ("fg_pct_home", D), ("ft_pct_home", D), ("fg3_pct_home", D),
    ("ast_home", D), ("reb_home", D),
    ("pts_away", D), ("fg_pct_away", D), ("ft_pct_away", D), ("fg3_pct_away", D),
    ("ast_away", D), ("reb_away", D),
    ("home_team_wins", I), ("loaded_at", T),
)

# Box-score counting statistics and shooting shares, in feed order.
BOX_STATS = [
    "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus",
]

GAME_DETAILS = _schema(
    ("game_id", L), ("team_id", L), ("team_abbreviation", S), ("player_id", L),
    ("player_name", S), ("start_position", S), ("comment", S), ("min", S),
    *[(c, D) for c in BOX_STATS],
)

STANDINGS = _schema(
    ("team_id", L), ("league_id", L), ("season_id", S), ("standings_date", S),
    ("conference", S), ("team_city", S), ("g", I), ("w", I), ("l", I), ("w_pct", S),
    ("home_record", S), ("road_record", S),
)

TEAMS = _schema(
    ("team_id", L), ("league_id", L), ("min_year", I), ("max_year", I),
    ("abbreviation", S), ("nickname", S), ("yearfounded", I), ("city", S), ("arena", S),
)

MATCHUP_REQUESTS = _schema(
    ("request_id", L), ("home_name", S), ("away_name", S), ("requested_at", T),
)

HOUSING_FEATURES = [
    "med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
    "latitude", "longitude",
]
HOUSING_TARGET = "med_house_val"

HOUSING = _schema(("row_id", L), *[(c, D) for c in HOUSING_FEATURES], (HOUSING_TARGET, D))

SCHEMAS = {
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "standings": STANDINGS,
    "teams": TEAMS,
    "matchup_requests": MATCHUP_REQUESTS,
    "housing": HOUSING,
}
