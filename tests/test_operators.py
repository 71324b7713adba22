"""Operators checked against brute-force Python on small rows built here,
including null keys, tied times, a hot key and tiny buckets and blocks so that
the carry-in and halo paths are exercised."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from courtline.operators.latest import latest_per_key, merge_latest
from courtline.operators.quantile import exact_quantile
from courtline.operators.sequence import positions, sequence_windows

D0 = dt.date(2020, 1, 1)


def _left_right(seed: int = 7):
    rnd = random.Random(seed)
    left, right = [], []
    for i in range(300):
        key = 1 if rnd.random() < 0.4 else rnd.choice([2, 3, 4, None])  # key 1 is hot
        day = None if rnd.random() < 0.03 else D0 + dt.timedelta(days=rnd.randint(0, 120))
        left.append((i, key, day))
    seen = set()
    for j in range(200):
        key = rnd.choice([1, 1, 2, 3, 5, None])
        day = None if rnd.random() < 0.03 else D0 + dt.timedelta(days=rnd.randint(0, 120))
        if (key, day) in seen:
            continue
        seen.add((key, day))
        right.append((key, day, j, None if rnd.random() < 0.1 else float(j)))
    return left, right


def _brute_asof(left, right, strict):
    out = {}
    for i, key, day in left:
        best = None
        for rk, rday, rid, val in right:
            if key is None or day is None or rk is None or rday is None or rk != key:
                continue
            if (rday < day) if strict else (rday <= day):
                if best is None or rday > best[0]:
                    best = (rday, rid, val)
        out[i] = (best[1], best[2]) if best else (None, None)
    return out


def test_positions_equal_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, None]), D0 + dt.timedelta(days=rnd.randint(0, 60)), i) for i in range(400)]
    df = spark.createDataFrame(rows, "key int, day date, id int")
    got = positions(df, ["key"], ["day", "id"], F.floor(F.unix_date("day") / 5))
    want = df.withColumn("pos", (F.row_number().over(Window.partitionBy("key").orderBy("day", "id")) - 1).cast("long"))
    assert {r["id"]: r["pos"] for r in got.collect()} == {r["id"]: r["pos"] for r in want.collect()}


def test_sequence_windows_equal_plain_windows(spark):
    rnd = random.Random(5)
    rows = []
    for key, n in ((1, 150), (2, 20), (None, 9)):
        for p in range(n):
            rows.append((key, p, None if rnd.random() < 0.1 else float(rnd.randint(0, 9))))
    df = spark.createDataFrame(rows, "key int, pos long, x double")
    got = sequence_windows(
        df, ["key"], "pos", lookback=3,
        recent=lambda w: {"avg3": F.avg("x").over(w.rowsBetween(-3, -1)), "prev": F.lag("x").over(w)},
        running={"total": (F.col("x"), "sum", True), "before": (F.col("x"), "sum", False),
                 "peak": (F.col("x"), "max", True)},
        block=8)
    w = Window.partitionBy("key").orderBy("pos")
    want = df.select(
        "key", "pos", "x",
        F.avg("x").over(w.rowsBetween(-3, -1)).alias("avg3"), F.lag("x").over(w).alias("prev"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("before"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("peak"))
    cols = ["key", "pos", "x", "avg3", "prev", "total", "before", "peak"]

    def keyed(df):
        return {(r["key"], r["pos"]): tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                for r in df.select(cols).collect()}

    assert len(got.collect()) == len(rows)
    assert keyed(got) == keyed(want)


def test_offsets_join_rows_where_they_are(spark):
    """Numbering and windows shuffle their rows once; what joins them are small tables of offsets."""
    rows = spark.range(100).select((F.col("id") % 3).alias("key"), "id")
    numbered = positions(rows, ["key"], ["id"], F.floor(F.col("id") / 10))
    summed = sequence_windows(rows, ["key"], "id", running={"total": (F.col("id"), "sum", True)})
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = [table._jdf.queryExecution().executedPlan().toString() for table in (numbered, summed)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    # The rows, their counts, these by key, and the offsets.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [4, 4]


def test_positions_can_count_rows_that_meet_a_condition(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 2, None]), rnd.randint(0, 60), i, rnd.choice([True, False, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "key int, day int, id int, good boolean")
    got = positions(df, ["key"], ["day", "id"], F.floor(F.col("day") / 5), "before", F.col("good"))
    want = {i: sum(1 for k, d, j, good in rows if k == key and (d, j) < (day, i) and good) for key, day, i, _ in rows}
    assert {r["id"]: r["before"] for r in got.collect()} == want


def test_latest_per_key_and_merge(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x"), (2, 5, "x"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (30, "c"), 2: (5, "x"), None: (1, "n")}
    late = spark.createDataFrame([(1, 15, "late"), (2, 6, "fix")], "k int, t int, v string")
    merged = merge_latest(latest_per_key(df, ["k"], ["t"]), late, ["k"], ["t"])
    again = merge_latest(merged, late, ["k"], ["t"])
    want = {1: (30, "c"), 2: (6, "fix"), None: (1, "n")}
    assert {r["k"]: (r["t"], r["v"]) for r in merged.collect()} == want
    assert {r["k"]: (r["t"], r["v"]) for r in again.collect()} == want


def _pandas_quantile(values, q):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    pos = q * (len(vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])


def test_exact_quantile_interpolates_like_pandas(spark):
    rnd = random.Random(11)
    values = [float(rnd.randint(0, 50)) for _ in range(997)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.0, 0.2, 0.5, 0.8, 0.999, 1.0):
        got, n = exact_quantile(df, "v", q, accuracy=50)
        assert n == 997
        assert math.isclose(got, _pandas_quantile(values, q), abs_tol=1e-12)
