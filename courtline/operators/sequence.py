"""Per-key sequence windows that stay parallel when one key is hot.

A plain ``Window.partitionBy(team).orderBy(date)`` sends a team's whole history
to one task; if one team holds a third of all rows, that task holds a third of
the data. These operators split each key's sequence instead:

``positions``
    Numbers each key's rows 0, 1, 2, ... in a total order, in two levels: a
    ``row_number`` inside (key, coarse time bucket) plus an offset from a small
    per-(key, bucket) count table. The bucket must not decrease along the order.

``sequence_windows``
    Cuts each key's positions into fixed-size blocks. Frames that look back at
    most ``lookback`` rows are computed per block, with the last ``lookback``
    rows of the previous block copied in as a halo, so they are exact.
    Running (unbounded-preceding) sums and maxima are computed per block and
    shifted by the totals of earlier blocks, taken from a per-(key, block)
    table. No task ever holds more than one block plus its halo.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], coarse: Column,
              name: str = "pos", counted: Column | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``by`` in ``order``, or, with
    ``counted``, how many earlier rows meet that condition.

    ``coarse`` is a bucket (for example the week of the game date) that never
    decreases along ``order``; its number of values per key bounds the size of
    the offset table, independent of data volume.
    """
    # Structs with equal fields are equal, nulls included, so rows numbered by this key join without another shuffle.
    d = df.withColumn("_part", F.struct(*by, coarse.alias("_coarse")))
    one = F.lit(1) if counted is None else F.coalesce(counted.cast("int"), F.lit(0))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum(one).over(before), F.lit(0)))
    counts = d.groupBy("_part").agg(F.sum(one).alias("_n"))
    earlier = Window.partitionBy(*[F.col("_part")[c] for c in by]).orderBy(F.col("_part")["_coarse"]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (d.join(offsets, "_part").withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def sequence_windows(
    df: DataFrame,
    by: Sequence[str],
    pos: str,
    lookback: int = 0,
    recent: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    running: Mapping[str, tuple[Column, str, bool]] | None = None,
    block: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns over each key's sequence ordered by ``pos``.

    recent
        Called with a window spec partitioned and ordered over the block (with
        halo); returns columns whose frames look back at most ``lookback`` rows,
        e.g. ``F.avg(x).over(w.rowsBetween(-100, -1))`` or ``F.lag(x).over(w)``.
    running
        ``name -> (value, op, include_current)`` with op ``sum`` (nulls count as
        0) or ``max`` (null when no non-null value); frames run from the key's
        first row to the current row, or to the previous row.
    """
    if lookback >= block:
        raise ValueError("lookback must be smaller than the block size")
    running = dict(running or {})
    home_blk = F.floor(F.col(pos) / block)
    if lookback > 0:
        in_halo = (F.col(pos) % block) >= block - lookback
        copies = F.when(in_halo, F.array(home_blk, home_blk + 1)).otherwise(F.array(home_blk))
    else:
        copies = F.array(home_blk)
    d = df.withColumn("_blk", F.explode(copies)).withColumn("_halo", F.col("_blk") != home_blk)
    d = d.withColumn("_part", F.struct(*by, "_blk"))
    w = Window.partitionBy("_part").orderBy(pos)

    cols: dict[str, Column] = dict(recent(w)) if recent else {}
    for name, (value, op, include_current) in running.items():
        d = d.withColumn(f"_v_{name}", F.when(~F.col("_halo"), value))
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        agg = F.sum if op == "sum" else F.max
        cols[f"_in_{name}"] = agg(f"_v_{name}").over(frame)
    d = d.withColumns(cols).where(~F.col("_halo")).drop("_halo")

    if running:
        totals = d.groupBy("_part").agg(*[
            (F.sum if op == "sum" else F.max)(f"_v_{name}").alias(f"_t_{name}")
            for name, (_, op, _inc) in running.items()
        ])
        earlier = Window.partitionBy(*[F.col("_part")[c] for c in by]).orderBy(F.col("_part")["_blk"]) \
            .rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select("_part", *[
            (F.sum if op == "sum" else F.max)(f"_t_{name}").over(earlier).alias(f"_o_{name}")
            for name, (_, op, _inc) in running.items()
        ])
        d = d.join(offsets, "_part")
        finals = {}
        for name, (_, op, _inc) in running.items():
            inner, off = F.col(f"_in_{name}"), F.col(f"_o_{name}")
            finals[name] = (F.coalesce(inner, F.lit(0)) + F.coalesce(off, F.lit(0))) if op == "sum" \
                else F.greatest(inner, off)
        d = d.withColumns(finals).drop(*[c for n in running for c in (f"_v_{n}", f"_in_{n}", f"_o_{n}")])
    return d.drop("_blk", "_part")
