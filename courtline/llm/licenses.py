"""Find license notices in documents by voting on text diagonals.

A word of a document at position p that starts the same word k-gram as position
t of a license text votes for the diagonal p - t. A notice quoted in a document
puts most of its votes on one diagonal; an inserted or dropped word moves the
rest to a neighbouring one. Neighbouring diagonals are merged and a span counts
when it covers enough of the license text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.words import BETWEEN_WORDS, words
from courtline.session import run_dir, write_table

# Short phrases whose every place is reported, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Notices as projects and pages quote them, by label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the "
               "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
               "either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "All rights reserved"),
]


def gram_table(spark: SparkSession, notices: list[tuple[str, str]], gram_words: int) -> DataFrame:
    """One row per distinct word k-gram of the notices with every place it has in them.

    The notices are an argument held in memory, so this table is as small as they are.
    """
    places = defaultdict(list)
    for number, (label, text) in enumerate(notices):
        found = [word for word in re.split(BETWEEN_WORDS, text.lower()) if word]
        grams = len(found) - gram_words + 1
        for at in range(grams):
            places[tuple(found[at:at + gram_words])].append((number, label, at, grams))
    rows = [(list(gram), at) for gram, at in sorted(places.items())]
    table = spark.createDataFrame(
        rows, "gram array<string>, places array<struct<notice:int,label:string,at:int,grams:int>>")
    return table.select(F.xxhash64(*[F.col("gram")[i] for i in range(gram_words)]).alias("gram_hash"),
                        "gram", "places")


def starts_phrase(phrase: str) -> Column:
    """Whether the words from position ``at`` on are those of ``phrase``."""
    first, *rest = phrase.split()
    return reduce(lambda a, b: a & b,
                  [F.get("words", F.col("at") + i + 1) == word for i, word in enumerate(rest)],
                  F.col("word") == first)


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES, id_column: str = "doc_id", text_column: str = "text",
                  gram_words: int = 3, max_shift: int = 4, min_cover: float = 0.6) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``phrases`` and ``spans``.

    ``phrases`` lists (label, start) of every exact phrase, ``spans`` lists
    (label, start, end, cover) of every notice that covers at least ``min_cover``
    of its text; positions are in words from 0, end exclusive. Null and empty
    texts have no words and empty lists. Repeated rows and repeated or null ids
    keep one result each; other columns of ``docs`` are ignored. A notice
    repeated back to back gives one long span.
    """
    spark = docs.sparkSession
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        words(F.col(text_column)).alias("words"))
    placed = split.select("row", "id", "words", F.size("words").alias("n_words"),
                          F.posexplode_outer("words").alias("at", "word"))
    following = [F.get("words", F.col("at") + i) for i in range(1, gram_words)]
    placed = placed.withColumn(
        "doc_hash", F.when(F.col("at") + gram_words <= F.col("n_words"), F.xxhash64("word", *following)))
    grams = gram_table(spark, notices, gram_words)
    same_words = reduce(lambda a, b: a & b,
                        [F.get("words", F.col("at") + i) == F.col("gram")[i] for i in range(gram_words)])
    found_phrase = {label: starts_phrase(phrase) for label, phrase in phrases.items()}
    votes = (placed.join(F.broadcast(grams), (F.col("doc_hash") == F.col("gram_hash")) & same_words, "left")
             .where(F.col("places").isNotNull() | (F.coalesce("at", F.lit(0)) == 0)
                    | reduce(lambda a, b: a | b, found_phrase.values()))
             .select("row", "id", "n_words", "at", "places",
                     F.array(*[F.when(hit, F.lit(label)) for label, hit in found_phrase.items()]).alias("labels")))
    votes = write_table(votes, run_dir(spark, "license-votes"))

    phrase_places = F.flatten(F.collect_list(F.transform(
        F.filter("labels", lambda x: x.isNotNull()),
        lambda x: F.struct(x.alias("label"), F.col("at").cast("long").alias("start")))))
    per_doc = votes.groupBy("row").agg(F.first("id").alias(id_column), F.first("n_words").cast("long").alias("n_words"),
                                       phrase_places.alias("phrases"))

    diagonals = (votes.select("row", "at", F.explode("places").alias("place"))
                 .select("row", "at", "place.notice", "place.label", "place.grams", F.col("place.at").alias("notice_at"))
                 .groupBy("row", "notice", "label", "grams", (F.col("at") - F.col("notice_at")).alias("diagonal"))
                 .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.collect_set("notice_at").alias("covered")))
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > max_shift
    spans = (diagonals.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
             .withColumn("group", F.sum("apart").over(in_order))
             .groupBy("row", "notice", "label", "grams", "group")
             .agg(F.min("low").cast("long").alias("start"), (F.max("high") + gram_words).cast("long").alias("end"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n_covered"))
             .withColumn("cover", F.col("n_covered") / F.col("grams"))
             .where(F.col("cover") >= min_cover)
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "start", "end", "cover"))).alias("spans")))
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return (per_doc.join(spans, "row", "left")
            .select(id_column, "n_words", "phrases", F.coalesce("spans", nothing).alias("spans")))


def license_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: word count, places of the exact phrases, their labels, all
    labels, and as ``score`` the best cover of a notice (1 where a phrase stands)."""
    found = find_licenses(docs, **options)
    starts = F.transform("phrases", lambda x: x["start"])
    phrase_labels = F.transform("phrases", lambda x: x["label"])
    span_labels = F.transform("spans", lambda x: x["label"])
    best = F.array_max(F.transform("spans", lambda x: x["cover"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(phrase_labels).alias("base_labels"), joined(F.concat(phrase_labels, span_labels)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
        "spans")
