"""Scalar column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Counting statistics that make up the efficiency score: added, then subtracted.
EFFICIENCY_PLUS = ["pts", "reb", "ast", "stl", "blk"]
EFFICIENCY_MINUS = ["tov"]
# Missed field goals and missed free throws are also subtracted.
EFFICIENCY_MISSES = [("fga", "fgm"), ("fta", "ftm")]

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_MM_SS = r"^([0-9]+):([0-9]{2})$"
_MM = r"^([0-9]+)$"
_MM_FRAC_SS = r"^([0-9]+)\.0+:([0-9]{2})$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))


def strip_ws(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, new lines) at both ends."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def plain_decimal(c: str | Column) -> Column:
    """Text to double when, after stripping white space, it is a plain decimal
    number (optional sign, digits, optional point and digits); else null.
    Empty text, ``n/a``, ``NaN``, ``-`` and ``1d`` all give null."""
    t = strip_ws(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def day_of(c: str | Column) -> Column:
    """ISO ``YYYY-MM-DD`` text (white space around it ignored) to a date; null if invalid."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def efficiency(prefix: str = "") -> Column:
    """pts + reb + ast + stl + blk - tov - (fga - fgm) - (fta - ftm); null if any term is."""
    total = F.col(prefix + EFFICIENCY_PLUS[0])
    for n in EFFICIENCY_PLUS[1:]:
        total = total + F.col(prefix + n)
    for n in EFFICIENCY_MINUS:
        total = total - F.col(prefix + n)
    for attempted, made in EFFICIENCY_MISSES:
        total = total - (F.col(prefix + attempted) - F.col(prefix + made))
    return total


def home_win_label(home: str | Column = "pts_home", away: str | Column = "pts_away") -> Column:
    """1 if the home score is strictly higher, else 0 -- ties and missing scores give 0."""
    return F.when(nan_to_null(home) > nan_to_null(away), F.lit(1)).otherwise(F.lit(0))


def minutes_format(c: str | Column) -> Column:
    """Format class of minutes-played text: mm_ss, mm, mm_frac_ss, missing or bad."""
    t = strip_ws(c)

    def ss_ok(pattern: str) -> Column:
        return F.regexp_extract(t, pattern, 2).cast("int") < 60

    return (F.when(_c(c).isNull(), F.lit("missing"))
            .when(t.rlike(_MM_SS) & ss_ok(_MM_SS), F.lit("mm_ss"))
            .when(t.rlike(_MM), F.lit("mm"))
            .when(t.rlike(_MM_FRAC_SS) & ss_ok(_MM_FRAC_SS), F.lit("mm_frac_ss"))
            .otherwise(F.lit("bad")))


def minutes_seconds(c: str | Column) -> Column:
    """Whole seconds played from minutes text; null when missing or malformed."""
    t = strip_ws(c)
    fmt = minutes_format(c)

    def mins(pattern: str) -> Column:
        return F.regexp_extract(t, pattern, 1).try_cast("bigint")

    def secs(pattern: str) -> Column:
        return F.regexp_extract(t, pattern, 2).try_cast("bigint")

    total = (F.when(fmt == "mm_ss", mins(_MM_SS) * 60 + secs(_MM_SS))
             .when(fmt == "mm", mins(_MM) * 60)
             .when(fmt == "mm_frac_ss", mins(_MM_FRAC_SS) * 60 + secs(_MM_FRAC_SS)))
    return total.try_cast("int")


def two_decimals(c: str | Column) -> Column:
    """A double as text with exactly two decimals, rounded half-to-even from its
    exact binary value (0.125 gives 0.12; 2.675, stored just below the half,
    gives 2.67); null stays null.

    Spark's decimal casts and ``format_string`` round from the shortest decimal
    form instead, so this small formatter runs as an Arrow-batched pandas UDF.
    It is meant for report-sized outputs, not for fact tables."""
    return _two_decimals(_c(c).cast("double"))


@F.pandas_udf(StringType())
def _two_decimals(values):
    return values.map(lambda v: None if v != v or v is None else format(v, ".2f"))
