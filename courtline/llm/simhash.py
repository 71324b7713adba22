"""Near-duplicate groups by SimHash fingerprints compared exactly, tile by tile.

Fingerprints within ``radius`` bits are links. Equal fingerprints are folded into
one first. Two fingerprints that differ in at most three bits agree in at least two
of five bit ranges, so they meet in one of ten keyed groups; inside a group they are
ordered by population count and compared as numpy tiles, skipping tile pairs whose
population counts are further apart than the radius. A large group is dealt over
many tasks in pairs of slices. Tasks return one link per member, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import run_dir, write_table

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
RANGES = 5  # bit ranges of a fingerprint
TILE = 512


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles (repeats included); 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(shingle), 42) for shingle in shingles], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes)).view("<u8")[0])


def merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` after joining the classes of each pair; a class is named by its smallest member."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        labels = parent[labels]


def linked_classes(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, a member of its class of fingerprints linked within ``radius`` bits."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(int)
    labels = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(prints)) - 1] > radius:
                break
            apart = np.bitwise_count(prints[i:i + TILE, None] ^ prints[None, j:j + TILE])
            left, right = np.nonzero(apart <= radius)
            labels = merge(labels, left + i, right + j)
    result = np.empty_like(prints)
    result[order] = prints[labels]
    return result


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Each round maps a node to its smallest neighbour and replaces links by those
    between the mapped nodes, until none is left. Rounds grow with the logarithm of
    the longest chain; each is written to the shared folder.
    """
    spark = links.sparkSession
    links = write_table(links.where("a <> b").distinct(), run_dir(spark, "links"))
    found = None
    while found is None or not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = write_table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), run_dir(spark, "lowest"))
        named = lambda node, low: lowest.select(F.col("a").alias(node), F.col("low").alias(low))
        if found is None:
            found = named("node", "component")
        else:
            found = found.join(named("component", "low"), "component", "left").select(
                "node", F.coalesce("low", "component").alias("component"))
        found = write_table(found, run_dir(spark, "components"))
        links = write_table(links.join(named("a", "low_a"), "a").join(named("b", "low_b"), "b")
                            .select(F.col("low_a").alias("a"), F.col("low_b").alias("b"))
                            .where("a <> b").distinct(), run_dir(spark, "links"))
    return found


def near_links(prints: DataFrame, radius: int, slice_rows: int) -> DataFrame:
    """Links (a, b) that connect every two of the distinct ``fingerprint`` values within ``radius`` bits."""
    if radius > RANGES - 2:
        raise ValueError(f"radius must be at most {RANGES - 2}")
    cuts = [64 * k // RANGES for k in range(RANGES + 1)]
    ranges = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(ranges, 2)]
    keys = F.array(*[F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for k, mask in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = (keyed.groupBy("key").count().where("count > 1")
              .select("key", F.ceil(F.col("count") / slice_rows).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                        lambda other: F.struct(F.least(other, "own").alias("low"), F.greatest(other, "own").alias("high")))

    @F.pandas_udf("array<bigint>")
    def classes(groups: pd.Series) -> pd.Series:
        return pd.Series([linked_classes(np.asarray(group).view(np.uint64), radius).view(np.int64)
                          for group in groups])

    # A cell holds two slices at most, about 2 * slice_rows fingerprints.
    grouped = (keyed.join(shared, "key").withColumn("own", own)
               .select("key", "fingerprint", F.explode(cells).alias("cell"))
               .groupBy("key", "cell").agg(F.collect_list("fingerprint").alias("group"))
               .select("group", classes("group").alias("root")))
    return (grouped.select(F.explode(F.arrays_zip("group", "root")).alias("link"))
            .select(F.col("link.group").alias("a"), F.col("link.root").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3,
                    radius: int = 3, slice_rows: int = 2048) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``radius``
    differing bits, the row's own id included. Null and empty texts have fingerprint
    0 and link like any other. Null ids never name a component: it is null where no
    member has an id. Repeated rows keep one result each; other columns are ignored.
    """
    spark = docs.sparkSession
    printed = F.pandas_udf(
        lambda texts: pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="uint64").astype("int64"),
        "bigint")
    marked = write_table(docs.select(F.col(id_column).alias("id"), printed(text_column).alias("fingerprint")),
                         run_dir(spark, "fingerprints"))
    prints = write_table(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
                         run_dir(spark, "distinct-fingerprints"))
    components = connected_components(near_links(prints, radius, slice_rows))
    rooted = (prints.join(components, prints["fingerprint"] == components["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def duplicate_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: fingerprint as 16 hexadecimal digits and the id of its near-duplicate group."""
    return near_duplicates(docs, **options).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of rows that share that id one stays. Rows without an id are all kept, since
    nothing tells them apart.
    """
    found = near_duplicates(docs, **options)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
            .unionAll(docs.where(F.col("doc_id").isNull())))
