"""Find benchmark items inside documents with a prefix-filtered containment join.

Every window of an item (``window_words`` consecutive words, or the whole item if
it is shorter) must stand in the document word for word. A window is seen as its
shingles of three consecutive words. For full containment the necessary prefix of
its shingles, ordered from rare to common, is the rarest alone, so documents are
joined on that shingle only. Its place in the window fixes where the window must lie
in the document; windows that would start before or end after the text are dropped
and the rest are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import words
from courtline.session import run_dir, write_table


SHINGLE_WORDS = 3


def item_words(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id (as text) and words of every item that has words."""
    split = items.select(F.col(id_column).cast("string").alias("item"), words(F.col(text_column)).alias("words"))
    return split.where(F.size("words") > 0)


def item_windows(split: DataFrame, window_words: int) -> DataFrame:
    """One row per window of an item: ``item``, ``window`` and its number, the same for equal windows."""
    last = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    windows = split.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.slice("words", i, window_words))).alias("window"))
    # Two hashes, since numbers stand for windows where items are listed.
    return windows.withColumn("number", F.struct(F.xxhash64("window"), F.hash("window")))


def shingle_hash(text_words: Column, at: Column, shingle_words: int) -> Column:
    """Hash of the ``shingle_words`` words from ``at`` on; of those left at the end of the text."""
    return F.xxhash64(*(F.get(text_words, at + k) for k in range(shingle_words)))


def document_shingles(split: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per place and size, with the shingle's ``hash``; a single row for a text without words."""
    placed = split.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    hashes = [shingle_hash(F.col("words"), F.col("at"), size) for size in sizes]
    return placed.withColumn("hash", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))


def contained_windows(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text", window_words: int = 10,
                      block_windows: int = 500_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists (start, length) in words of every place where an item window
    stands, ``items`` the ids (as text) of the items they come from. The item
    windows are broadcast in blocks of at most ``block_windows``, each block in a
    pass of its own, so a large benchmark takes more passes, not more memory.
    Null and empty texts have no words and no spans; empty or null items never
    match; an item without an id marks spans but is not listed. Repeated rows and
    repeated or null document ids keep one result each; other columns are ignored.
    """
    spark = docs.sparkSession
    members = write_table(item_windows(item_words(items, item_id_column, item_text_column), window_words),
                          run_dir(spark, "item-windows"))
    shingle_words = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    windows = members.select("number", "window", shingle_words.alias("shingle_words")).distinct()
    sizes = {row["shingle_words"]: row["count"] for row in windows.groupBy("shingle_words").count().collect()}
    n_blocks = max(1, -(-sum(sizes.values()) // block_windows))

    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        words(F.col(text_column)).alias("words"))
    said = document_shingles(split, sorted(sizes) or [1])
    hash_by_size = reduce(lambda other, size: F.when(
        F.col("shingle_words") == size, shingle_hash(F.col("window"), F.col("offset"), size)).otherwise(other),
        range(1, SHINGLE_WORDS + 1), F.lit(None))
    passes = []
    for block in range(n_blocks):
        shingles = (windows.where(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block)
                    .select("*", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("shingle_words"))).alias("offset"))
                    .withColumn("hash", hash_by_size))
        counts = (said.select("hash").join(F.broadcast(shingles.select("hash").distinct()), "hash", "left_semi")
                  .groupBy("hash").count())
        rarest = F.min_by(F.struct("offset", "hash"), F.struct(F.coalesce("count", F.lit(0)), "hash", "offset"))
        prefixes = (shingles.join(F.broadcast(counts), "hash", "left")
                    .groupBy("number").agg(F.first("window").alias("window"), rarest.alias("prefix"))
                    .select("number", "window", F.size("window").alias("length"), "prefix.offset",
                            F.col("prefix.hash").alias("prefix_hash")))
        start = F.col("at") - F.col("offset")
        stands = ((start >= 0) & (start + F.col("length") <= F.size("words"))
                  & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window")))
        passes.append(said.join(F.broadcast(prefixes), (F.col("hash") == F.col("prefix_hash")) & stands, "left")
                      .where(F.col("number").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
                      .select("row", "id", F.size("words").alias("n_words"), "number",
                              F.when(F.col("number").isNotNull(), F.struct(start.alias("start"), "length")).alias("span")))
    found = write_table(reduce(DataFrame.unionAll, passes), run_dir(spark, "found-windows"))
    listed = (found.where("number is not null").select("row", "number").distinct()
              .join(members.where("item is not null").select("number", "item").distinct(), "number")
              .groupBy("row").agg(F.collect_set("item").alias("items")))
    return (found.groupBy("row").agg(F.first("id").alias(id_column), F.first("n_words").cast("long").alias("n_words"),
                                     F.array_sort(F.collect_set("span")).alias("spans"))
            .join(listed, "row", "left")
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))).drop("row"))


def contamination_report(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Per document: words, words inside a contained window, items found and their digest."""
    found = contained_windows(docs, items, **options)
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda total, span: F.struct(
            F.greatest(total["end"], span["start"] + span["length"]).alias("end"),
            (total["words"] + F.greatest(
                F.lit(0), span["start"] + span["length"] - F.greatest(total["end"], span["start"]))).alias("words")),
        lambda total: total["words"].cast("long"))
    return (found.withColumn("n_hit", covered)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "items"))


def keep_uncontaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which a window of an item stands."""
    by_text = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    found = contained_windows(by_text, items, id_column="text_hash", **options)
    hit = found.where(F.size("spans") > 0).select("text_hash").distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["text_hash"], "left_anti")
