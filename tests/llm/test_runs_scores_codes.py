"""Repeated runs and vector codes against plain loops, quality scores on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm.quality_model import FEATURES, fit_additive, measure, quality_score_report
from courtline.llm.repeated_runs import find_runs, run_report, runs_of_texts
from courtline.llm.vector_codes import compress_vectors, vector_code_report


def plain_runs(words, min_length, min_repeats):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stretch = words[start:i + q]
            if len(stretch) >= max(min_length, min_repeats * q) and not any(
                    stretch[:-p] == stretch[p:] for p in range(1, q)):
                found.append((start, len(stretch), q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rnd = random.Random(4)
    for _ in range(400):
        texts = []
        for _ in range(rnd.randint(1, 5)):
            kinds, words = rnd.choice([1, 2, 3, 40]), []
            while len(words) < rnd.randint(0, 110):
                words += [rnd.randrange(kinds) for _ in range(rnd.randint(1, 11))] * rnd.choice([1, 1, 2, 4, 6])
            texts.append(words)
        min_length, min_repeats = rnd.choice([(24, 3), (6, 3), (4, 2)])
        starts = np.cumsum([0, *map(len, texts)])
        found = runs_of_texts(np.array(sum(texts, []), np.int64), starts, min_length, min_repeats)
        assert [found.get(k, []) for k in range(len(texts))] == [plain_runs(t, min_length, min_repeats) for t in texts]


def test_run_report_on_odd_rows(spark):
    texts = [None, "", " \n", "one", "a " * 23, "a\tb " * 12, "x " + "a b c " * 9 + "a d", "ab " * 60_000]
    # ``runs``, ``found`` and ``words`` also name columns inside the operator.
    docs = spark.createDataFrame([(k, text, 1, 1, "w") for k, text in enumerate(texts)] + [(6, texts[6], 1, 1, "w"), (None, "n", 1, 1, "w")],
                                 "doc_id long, text string, runs int, found int, words string")
    rows = find_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    by_id = {row["doc_id"]: ([tuple(run) for run in row["runs"]], row["collapsed"]) for row in rows}
    assert [by_id[k][1] for k in range(4)] == ["", "", "", "one"]
    assert by_id[4] == ([], " ".join("a" * 23))
    assert by_id[5] == ([(0, 24, 2)], "a b")
    assert by_id[6] == ([(1, 28, 3)], "x a b c d")
    assert by_id[7] == ([(0, 60_000, 1)], "ab")
    report = {row["doc_id"]: row for row in run_report(docs).collect()}
    assert report[6]["exponent_milli"] == 9333 and report[0]["start"] is None
    assert run_report(docs.where("false")).count() == 0


def plain_codes(vectors, positions, entries, rounds):
    parts = np.floor(np.array(vectors, float) * 256).astype(int).reshape(len(vectors), positions, -1)
    books = parts[:entries].copy()
    for done in range(rounds + 1):
        apart = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=1)
        if done == rounds:
            return codes.tolist(), apart.min(axis=1).sum(axis=1).tolist(), books
        for k in range(positions):
            for entry in range(len(books)):
                members = parts[codes[:, k] == entry, k]
                if len(members):
                    books[entry, k] = members.sum(axis=0) // len(members)


VECTORS = "vec_id long, embedding array<float>, label int, position int, row string, entry string"


@pytest.mark.parametrize("rounds", [0, 1, 3])
def test_codes_equal_a_plain_loop(spark, rounds):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype("float32").tolist()
    vectors[40:140] = [vectors[3]] * 100  # many copies of one vector
    rows = [(k, vector, [None, 1, 2][k % 3], 5, "x", "x") for k, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0] * 7 + [None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + [(*row, 1, 5, "x", "x") for row in odd], VECTORS).repartition(5)
    coded, books = compress_vectors(table, positions=4, entries=6, rounds=rounds)
    found = {row["vec_id"]: row for row in coded.collect()}
    codes, errors, expected = plain_codes(vectors, 4, 6, rounds)
    assert sorted(found) == list(range(300))
    assert [found[k]["codes"] for k in range(300)] == codes and [found[k]["error"] for k in range(300)] == errors
    assert (books.transpose(1, 0, 2) == expected).all()


def test_code_report_on_odd_rows(spark):
    rows = [(1, [0.5, 1.0], None), (1, [0.5, 1.0], None), (None, [9.0], 3), (2, [], 3), (3, [1e30, -1e30], 3)]
    table = spark.createDataFrame([(*row, 5, "x", "x") for row in rows], VECTORS)
    report = vector_code_report(table, positions=2, entries=2).collect()
    assert len(report) == len(rows)
    for row in report:
        same = [r["error"] for r in report if (r["vec_id"] == 1) == (row["vec_id"] == 1)]
        assert row["label_error"] == sum(same) and len(row["code"]) == 4
    assert vector_code_report(table.where("false")).count() == 0


def test_features_of_small_texts():
    rows = measure([None, "", " \n ", "Ab ab, ab, 12\n| é"])
    assert rows.shape == (4, len(FEATURES)) and not rows[:3, FEATURES.index("words")].any() and np.isfinite(rows).all()
    found = dict(zip(FEATURES, rows[3]))
    assert (found["words"], found["longest_word"], found["words_per_line"]) == (6, 3, 3)
    assert found["distinct_words"] == 5 / 6 and found["repeated_words"] == found["lone_signs"] == 1 / 6
    assert found["capitalised_words"] == 1 / 6 and found["words_ending_in_signs"] == 3 / 6
    assert measure(["a b " * 900_000, "a"])[:, 0].tolist() == [1_800_000, 1] and measure([]).shape == (0, len(FEATURES))


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(4000, 4))
    labels = ((features[:, 0] > 0) ^ (features[:, 2] > 0)).astype(float)
    right = lambda model: ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean()
    assert right(fit_additive(features[:3000], labels[:3000], pairs=0)) < 0.6
    assert right(fit_additive(features[:3000], labels[:3000], pairs=1)) > 0.95


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(8)
    words = ["river", "stone", "the", "of", "bridge", "walked", "under", "light"]
    good = lambda: " ".join(rnd.choices(words, k=rnd.randint(20, 90))).capitalize() + "."
    bad = lambda: "".join(word.upper() + "!!! " for word in rnd.choices(words, k=rnd.randint(20, 90)))
    rows = [(k, good() if k % 3 else bad(), "x", "x") for k in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, "x", "x"), (901, "", "x", "x"), (None, "null id", "x", "x"), rows[4]],
                                 "doc_id long, text string, pick string, wanted string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)] + [(900, None), (None, 1)], "doc_id long, quality int")
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    report = quality_score_report(docs, labels, held_out, sample_rows=300)
    found = report.collect()
    assert len(found) == len(rows) + 4 and all(0 <= row["score"] <= 1 for row in found)
    tested = [row for row in found if row["held_out"] and row["doc_id"] < 600]
    assert np.mean([row["predicted"] == int(row["doc_id"] % 3 > 0) for row in tested]) > 0.95
    unlabelled = quality_score_report(docs, labels.where("false"), held_out).collect()
    assert {row["score"] for row in unlabelled} == {0.5}
    assert quality_score_report(docs.where("false"), labels, held_out).count() == 0
