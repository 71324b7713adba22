"""Exact and approximate quantiles.

``exact_quantile`` gives the linearly interpolated quantile at position
q·(n-1) of the sorted values, as pandas and NumPy do, without ever holding all
values in one task: an approximate pass brackets the target ranks, the bracket
is verified by counting, and only the values inside it -- about 4n/accuracy of
them -- are ranked exactly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _finite(df: DataFrame, value: str | Column) -> DataFrame:
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_quantile(df: DataFrame, value: str | Column, q: float,
                   accuracy: int = 10_000) -> tuple[float | None, int]:
    """Return ``(quantile, n)`` over the non-null, non-NaN values of ``value``.

    Three small aggregations run; each returns scalars only. The caller
    typically uses the result as a literal in a later, lazy plan.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    vals = _finite(df, value).persist()
    try:
        eps = 1.0 / accuracy
        spread = 2 * eps
        first = vals.agg(
            F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
            F.percentile_approx("v", [max(0.0, q - spread), min(1.0, q + spread)], accuracy).alias("b"),
        ).first()
        n = int(first["n"])
        if n == 0:
            return None, 0
        # In whole numbers: a floating-point position drifts by rows' worth of value on large tables.
        pos = Fraction(q).limit_denominator(1_000_000) * (n - 1)
        k0, k1 = math.floor(pos), math.ceil(pos)
        lo, hi = first["b"]
        while True:
            counts = vals.agg(
                F.count(F.when(F.col("v") < lo, 1)).alias("below"),
                F.count(F.when(F.col("v").between(lo, hi), 1)).alias("inside"),
            ).first()
            below, inside = int(counts["below"]), int(counts["inside"])
            if below <= k0 and below + inside > k1:
                break
            # The approximate bracket missed (never expected); widen to the full range.
            lo, hi = first["lo"], first["hi"]
        ranked = (vals.where(F.col("v").between(lo, hi)).groupBy("v").count()
                  .withColumn("upto", F.lit(below) + F.sum("count").over(
                      Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))))
        pick = ranked.agg(
            F.min(F.when(F.col("upto") > k0, F.col("v"))).alias("v0"),
            F.min(F.when(F.col("upto") > k1, F.col("v"))).alias("v1"),
        ).first()
        v0, v1 = float(pick["v0"]), float(pick["v1"])
        return v0 + float(pos - k0) * (v1 - v0), n
    finally:
        vals.unpersist()


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000,
                     by: list[str] | None = None) -> DataFrame:
    """Approximate quantiles (rank error at most 1/accuracy of the rows), per
    group when ``by`` is given. A single mergeable sketch per group."""
    v = F.col(value).cast("double")
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    agg = F.percentile_approx(v, qs, accuracy).alias("_q")
    out = clean.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("rows"), agg)
    return out.select(*(by or []), "rows", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(qs))])
