"""Write documents as Huffman-coded token ids in id order, and read them back.

A token folder holds two Parquet tables. ``codebook`` gives the code length of each
id, from the counts over all documents. ``documents`` has one independently
decodable block per document: its code bits, how many ids they hold, and the bit
offset of every 256th id. Files are numbered in ascending order of document id;
``start`` orders the documents in a file and counts the ids before each.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.encoder import default_tokenizer, in_parts, utf8, word_encoder
from courtline.llm.huffman import MOST_BITS, CodeBook, code_lengths
from courtline.session import run_dir

END_ID = 1


def lists(column: pa.Array, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(one, dtype) for one in column.to_pylist()]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(id, n_ids, ids) with the ids of each ``text``, the end id last, as 32-bit integers in little-endian bytes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in in_parts(batches, "text", 12_000_000):
            ids, counts = encoder.encode(utf8(batch.column("text")))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4").tobytes()
            ends = 4 * np.cumsum(counts + 1)
            rows = [ids[end - 4 * (count + 1):end] for end, count in zip(ends.tolist(), counts.tolist())]
            yield pa.record_batch([batch.column("id"), pa.array(counts + 1), pa.array(rows, pa.binary())], ["id", "n_ids", "ids"])

    return docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, n_ids bigint, ids binary")


def file_starts(sizes: DataFrame, file_ids: int) -> list:
    """The smallest document id of every file but the first, so that a file holds about
    ``file_ids`` token ids. ``sizes`` has (id, n_ids) of each document.

    Documents are dealt into many ranges of ids; neighbouring ranges share a file until it is full."""
    total = sizes.agg(F.sum("n_ids")).first()[0] or 0
    ranges = (sizes.where("id IS NOT NULL").repartitionByRange(1 + 4 * total // file_ids, "id")
              .groupBy(F.spark_partition_id()).agg(F.min("id").alias("first"), F.sum("n_ids").alias("n_ids"))
              .orderBy("first").collect())  # a few rows for each file to write
    starts, held = [], 0
    for one in ranges:
        if held and held + one["n_ids"] > file_ids:
            starts.append(one["first"])
            held = 0
        held += one["n_ids"]
    return starts


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents. The driver gets one number per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in in_parts(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "count"])

    table = (encoded.select("ids").mapInArrow(count, "id bigint, count bigint")
             .groupBy("id").agg(F.sum("count").alias("count")).toPandas())
    counts = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    counts[table["id"]] = table["count"]
    return counts


def write_token_files(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                      tokenizer_file: str | None = None, end_id: int = END_ID, file_ids: int = 20_000_000) -> None:
    """Write ``docs`` as a token folder at the new folder ``path``.

    A null text has only the end id. Documents without an id come first; rows with
    equal ids follow each other. A file holds about ``file_ids`` token ids. Other
    columns are ignored. An empty table gives an empty folder of both tables.
    """
    spark = docs.sparkSession
    plain = run_dir(spark, "token-ids")
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    (encode_documents(named, tokenizer_file or default_tokenizer(), end_id)
     .write.option("compression", "zstd").parquet(plain))
    encoded = spark.read.parquet(plain)
    lengths = code_lengths(count_ids(encoded), MOST_BITS)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, bits int").coalesce(1).write.parquet(
        f"{path}/codebook")

    starts = file_starts(encoded.select("id", "n_ids"), file_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(lengths)
        for batch in in_parts(batches, "ids"):
            rows = lists(batch.column("ids"), "<u4")
            counts = np.fromiter(map(len, rows), np.int64, len(rows))
            blocks, checkpoints = book.pack(np.concatenate(rows), counts)
            files = [0 if one is None else bisect_right(starts, one) for one in batch.column("id").to_pylist()]
            yield pa.record_batch(
                [pa.array(files, pa.int32()), batch.column("id"), pa.array(counts), pa.array(blocks, pa.binary()),
                 pa.array([one.astype("<i4").tobytes() for one in checkpoints], pa.binary())],
                ["file", "id", "n_ids", "bits", "checkpoints"])

    kind = encoded.schema["id"].dataType.simpleString()
    in_order = Window.partitionBy("file").orderBy("id", F.xxhash64("bits")).rowsBetween(Window.unboundedPreceding, 0)
    (encoded.select("id", "ids")
     .mapInArrow(pack, f"file int, id {kind}, n_ids bigint, bits binary, checkpoints binary")
     .withColumn("start", F.sum("n_ids").over(in_order) - F.col("n_ids"))
     .write.partitionBy("file").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """(id, start, n_tokens, ids) of each document in a token folder whose ids have type ``id_type``.

    ``start`` counts the ids of all documents before it, ``ids`` holds 32-bit
    integers in little-endian bytes.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # at most one row per id of the vocabulary
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["id"]] = book["bits"]
    documents = spark.read.schema(
        f"id {id_type}, n_ids bigint, bits binary, checkpoints binary, start bigint, file int").parquet(f"{path}/documents")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = CodeBook(lengths)
        for batch in in_parts(batches, "bits", 2_000_000):
            counts = batch.column("n_ids").to_numpy()
            ids = coded.unpack(batch.column("bits").to_pylist(), lists(batch.column("checkpoints"), "<i4"), counts)
            content, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(counts)
            rows = [content[end - 4 * count:end] for end, count in zip(ends.tolist(), counts.tolist())]
            yield pa.record_batch([*(batch.column(name) for name in ("id", "start", "n_ids")),
                                   pa.array(rows, pa.binary())], ["id", "start", "n_tokens", "ids"])

    sizes = documents.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))  # one row per file
    before = sizes.select("file", (F.sum("file_ids").over(Window.orderBy("file")) - F.col("file_ids")).alias("before"))
    placed = documents.join(F.broadcast(before), "file").withColumn("start", F.col("before") + F.col("start"))
    return placed.select("id", "start", "n_ids", "bits", "checkpoints").mapInArrow(
        unpack, f"id {id_type}, start bigint, n_tokens bigint, ids binary")


def token_file_report(docs: DataFrame, **options) -> DataFrame:
    """Write ``docs`` as token files, read them back, and give each document's place, size and checksum."""
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, **options)
    return read_token_files(docs.sparkSession, path, docs.schema["doc_id"].dataType.simpleString()).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
