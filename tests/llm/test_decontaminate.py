"""Benchmark windows inside documents: rare shingles as prefixes, and windows that many items share."""

from __future__ import annotations

import random

from courtline.llm.decontaminate import contained_windows


def test_windows_of_few_different_words(spark):
    """Every place of every window, where all texts use the same few words."""
    random.seed(11)
    made = lambda low, high: random.choices("abcd", k=random.randint(low, high))
    docs = {k: made(0, 300) for k in range(40)}
    items = {k: made(0, 9) for k in range(60)} | {k: docs[k % 40][5:20] for k in range(60, 90)}
    table = lambda rows, name: spark.createDataFrame([(k, " ".join(text)) for k, text in rows.items()], f"{name} long, text string")
    for size, block in ((6, 500_000), (10, 40)):
        spans, names = {k: set() for k in docs}, {k: set() for k in docs}
        for item, text in items.items():
            for first in range(max(1, len(text) - size + 1) if text else 0):
                window = text[first:first + size]
                for doc, said in docs.items():
                    places = {(at, len(window)) for at in range(len(said) - len(window) + 1)
                              if said[at:at + len(window)] == window}
                    spans[doc] |= places
                    names[doc] |= {str(item)} if places else set()
        found = contained_windows(table(docs, "doc_id"), table(items, "item_id"), window_words=size, block_windows=block)
        rows = {row["doc_id"]: row for row in found.collect()}
        assert set(rows) == set(docs)
        for doc, row in rows.items():
            assert {tuple(span) for span in row["spans"]} == spans[doc]
            assert len(row["items"]) == len(names[doc]) and set(row["items"]) == names[doc]
            assert row["n_words"] == len(docs[doc])


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, None), (2, " ")], "item_id long, text string")
    for some_items in (items, items.limit(0)):
        rows = sorted(tuple(row) for row in contained_windows(docs, some_items).collect())
        assert rows == [(1, 3, [], []), (2, 0, [], [])]
    assert contained_windows(docs.limit(0), items).count() == 0
