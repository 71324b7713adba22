"""Latest-version selection and merging of published rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``.

    Runs as a single aggregation with ``max_by``, which Spark combines on
    the map side, so a key repeated millions of times (a hot group of copies)
    is reduced inside each task before the shuffle. Rows tied in ``order`` must
    be identical for the choice to be deterministic.
    """
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, rank).alias("_latest"))
            .select([F.col("_latest")[c].alias(c) for c in cols]))


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` rows into ``current`` by ``keys``: for each key the row
    greatest in ``order`` wins, so a later correction replaces an earlier row and
    an older row arriving late never replaces a newer one. Merging the same
    input twice gives the same table (idempotent)."""
    both = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return latest_per_key(both, keys, order)
