"""Compress vectors to one byte per part, with codebooks refined where the parts live.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Lloyd's algorithm refines the
codebooks: the parts of an entry stay with the partition that owns (position, entry,
salt), the owner adds up its residents to move the entry, and only the parts that are
then closer to another entry go through the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import run_dir, write_table

SCALE = 256
LIMIT = 1 << 27  # keeps the squared distance of a whole vector within 64 bits
OWNER = ["position", "entry", "salt"]
BLOCK = "position int, entry int, salt int, moved boolean, rows binary, parts binary"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    return np.clip(np.floor(vectors.astype(float) * SCALE), -LIMIT, LIMIT).astype(np.int32)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` (the first of equals) and its squared distance for each of ``parts``."""
    parts = parts.astype(np.int64)
    apart = (entries ** 2).sum(axis=1) - 2 * (parts @ entries.T)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(parts)), best] + (parts ** 2).sum(axis=1)


def nearest_by_position(position: np.ndarray, parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for one in np.unique(position):
        members = np.flatnonzero(position == one)
        entry[members], error[members] = nearest(parts[members], books[one])
    return entry, error


def blocks(position: np.ndarray, entry: np.ndarray, rows: np.ndarray, parts: np.ndarray, moved: bool) -> dict:
    """Members packed into one block per position and entry."""
    order = np.lexsort((entry, position))
    position, entry, rows, parts = position[order], entry[order], rows[order], parts[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(position) != 0) | (np.diff(entry) != 0)][:len(rows)])
    ends = [*starts[1:], len(rows)]
    return {"position": position[starts], "entry": entry[starts],
            "salt": np.full(len(starts), TaskContext.get().partitionId()), "moved": np.full(len(starts), moved),
            "rows": [rows[a:b].tobytes() for a, b in zip(starts, ends)],
            "parts": [parts[a:b].tobytes() for a, b in zip(starts, ends)]}


def arrow(columns: dict) -> pa.RecordBatch:
    kinds = {"moved": pa.bool_(), "rows": pa.binary(), "parts": pa.binary(), "total": pa.int64(), "n": pa.int64(),
             "row": pa.int64(), "error": pa.int64()}
    return pa.RecordBatch.from_pydict({name: pa.array(values, kinds.get(name, pa.int32()))
                                       for name, values in columns.items()})


def members(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position, entry, row and part of each member of a batch of blocks."""
    packed = batch["rows"].to_pylist()
    sizes = [len(rows) // 8 for rows in packed]
    repeated = lambda name: np.repeat(batch[name].to_numpy(), sizes)
    parts = np.frombuffer(b"".join(batch["parts"].to_pylist()), np.int32).reshape(-1, width)
    return repeated("position"), repeated("entry"), np.frombuffer(b"".join(packed), np.int64), parts


def resident_sums(blocks_: DataFrame, width: int) -> DataFrame:
    """Per position, entry and place within the part: sum and number of the members."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry, _, parts = members(batch, width)
            keys, group = np.unique(np.stack([position, entry], axis=1), axis=0, return_inverse=True)
            totals = np.zeros((len(keys), width), np.int64)
            np.add.at(totals, group.ravel(), parts)
            yield arrow({"position": np.repeat(keys[:, 0], width), "entry": np.repeat(keys[:, 1], width),
                         "place": np.tile(np.arange(width), len(keys)), "total": totals.ravel(),
                         "n": np.repeat(np.bincount(group.ravel(), minlength=len(keys)), width)})

    return (blocks_.mapInArrow(add_up, "position int, entry int, place int, total bigint, n bigint")
            .groupBy("position", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def refined(books: np.ndarray, residents: DataFrame) -> np.ndarray:
    """``books`` with every entry that has residents moved to their mean, rounded down."""
    books = books.copy()
    for row in resident_sums(residents, books.shape[2]).collect():  # one row per number in the codebooks
        books[row["position"], row["entry"], row["place"]] = row["total"] // row["n"]
    return books


def migrated(residents: DataFrame, books: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The members with their nearest entry in ``books``: those that keep it stay where
    they are, the others go to the owner of their new entry. Also returns what is cached."""

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry, rows, parts = members(batch, books.shape[2])
            closest, _ = nearest_by_position(position, parts, books)
            for moved in (False, True):
                chosen = (closest != entry) == moved
                yield arrow(blocks(position[chosen], closest[chosen], rows[chosen], parts[chosen], moved))

    reassigned = residents.mapInArrow(reassign, BLOCK).persist()
    return reassigned.where("NOT moved").unionAll(reassigned.where("moved").repartition(*OWNER)), reassigned


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", positions: int = 16, entries: int = 64,
                     rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """One row per usable row of ``vectors`` (its id, its label, ``codes`` and ``error``), and
    the codebooks as an array (position, entry, place).

    Components are multiplied by 256 and rounded down; beyond 2^27 they count as that.
    Codebooks start as the parts of the ``entries`` rows with the smallest ids. Rows with
    a null vector or a null or non-finite component are left out. Vectors shorter than
    others, or not divisible into ``positions`` parts, are filled up with zeros. Repeated
    rows and repeated or null ids keep one result each; other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    usable = vector.isNotNull() & ~F.coalesce(
        F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    kept = vectors.where(usable).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                                        vector.cast("array<double>").alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // positions))
    missing = F.lit(width * positions) - F.size("vector")
    kept = kept.withColumn("vector", F.when(missing > 0, F.concat("vector", F.array_repeat(F.lit(0.0), missing)))
                           .otherwise(F.col("vector")))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = whole_numbers(np.array([row["vector"] for row in first]).reshape(-1, positions, width))
    start = books = books.transpose(1, 0, 2).astype(np.int64)
    kinds = dict(kept.dtypes)
    owners = f"owners array<struct<row: bigint, id: {kinds['id']}, label: {kinds['label']}>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of parts, each with its nearest entry; one more block keeps the ids and labels."""
        seen = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = np.arange(seen, seen + len(batch))
            seen += len(batch)
            parts = whole_numbers(batch["vector"].flatten().to_numpy()).reshape(-1, width)
            position = np.tile(np.arange(positions), len(batch))
            entry, _ = nearest_by_position(position, parts, start)
            packed = arrow(blocks(position, entry, np.repeat(rows, positions), parts, True))
            names = pa.StructArray.from_arrays([pa.array(rows), batch["id"], batch["label"]], ["row", "id", "label"])
            listed = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), names)
            yield packed.append_column("owners", pa.nulls(len(packed), listed.type))
            nothing = [pa.nulls(1, kind) for kind in packed.schema.types]
            yield pa.RecordBatch.from_arrays([*nothing, listed], [*packed.schema.names, "owners"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, _, rows, parts = members(batch, width)
            entry, error = nearest_by_position(position, parts, books)
            yield arrow({"row": rows, "position": position, "entry": entry, "error": error})

    placed = kept.mapInArrow(cut, f"{BLOCK}, {owners}").repartition(*OWNER).persist()
    cached = [placed]
    residents = placed.where("position IS NOT NULL").drop("owners")
    for done in range(rounds if first else 0):
        if done:
            residents, reassigned = migrated(residents, books)
            cached.append(reassigned)
        books = refined(books, residents)
    codes = (residents.mapInArrow(encode, "row bigint, position int, entry int, error bigint").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("position", "entry"))).alias("codes"), F.sum("error").alias("error")))
    names = placed.where("position IS NULL").select(F.inline("owners"))
    result = names.join(codes, "row").select(F.col("id").alias(id_column), F.col("label").alias(label_column),
                                             F.col("codes.entry").alias("codes"), "error")
    result = write_table(result, run_dir(spark, "vector-codes"))
    for table in cached:
        table.unpersist()
    return result, books


def vector_code_report(vectors: DataFrame, **options) -> DataFrame:
    """Per vector: its code as hexadecimal digits, its squared error, the error of all
    vectors with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(vectors, **options)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
