"""Score texts for quality with a generalised additive model with pairwise interactions.

A text is described by a few counts and shares. Each feature has a table with one value
per bin, learned by boosting: in turn, each table gets a small step of a shallow tree
fitted to what the others leave unexplained. Tables for the most telling pairs of
features follow in the same way. A score is the sum of one value from each table.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["words", "bytes_per_word", "longest_word", "words_per_line", "distinct_words", "distinct_triples",
            "repeated_words", "capitalised_words", "lone_signs", "words_ending_in_signs",
            "upper_case", "digits", "symbols", "stops", "other_signs", "beyond_ascii"]
SPACES = b" \t\n\x0b\x0c\r"
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS, STOPS, OTHER_SIGNS = b"#*$%&|<>", b".,;:?", b"!\"'()+-/=@[\\]^_`{}~"
PART_BYTES = 1 << 21  # texts are measured together up to this size; a longer one alone
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def among(wanted: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(wanted, np.uint8))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse."""
    raised = lambda factor: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, factor, np.uint64)])
    return raised(FACTOR), raised(pow(FACTOR, -1, 1 << 64))


def distinct_per_text(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][:len(text)]
    return np.bincount(text[new], minlength=n_texts)


def measure_part(texts: list[bytes]) -> np.ndarray:
    n_texts = len(texts)
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    begins = np.r_[0, np.cumsum([len(text) + 1 for text in texts])[:-1]]
    count = lambda wanted: np.add.reduceat(among(wanted)[data], begins, dtype=np.int64)
    edges = np.flatnonzero(np.diff(np.r_[True, among(SPACES)[data]]))
    starts, ends = edges[::2], edges[1::2]  # of words
    text = np.searchsorted(begins, starts, side="right") - 1
    lengths = ends - starts
    per_text = lambda mask: np.bincount(text[mask], minlength=n_texts)

    rounded = 1 << int(len(data)).bit_length()
    factors, inverses = powers(rounded)
    summed = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * factors[:len(data)])]
    hashes = (summed[ends] - summed[starts]) * inverses[starts]
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])][:len(text)]
    whole = text[2:] == text[:-2]
    triples = (hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7))[whole]

    n_words = np.bincount(text, minlength=n_texts)
    n_bytes = np.bincount(text, lengths, minlength=n_texts)
    longest = np.zeros(n_texts, np.int64)
    np.maximum.at(longest, text, lengths)
    signs = among(SYMBOLS + STOPS + OTHER_SIGNS)
    of_words = lambda counts: counts / np.maximum(n_words, 1)
    of_bytes = lambda counts: counts / np.maximum(n_bytes, 1)
    return np.column_stack([
        n_words, of_words(n_bytes), longest, n_words / (count(b"\n") + 1),
        of_words(distinct_per_text(text, hashes, n_texts)),
        distinct_per_text(text[2:][whole], triples, n_texts) / np.maximum(n_words - 2, 1),
        of_words(per_text(again)), of_words(per_text(among(UPPER)[data[starts]])),
        of_words(per_text((lengths == 1) & signs[data[starts]])), of_words(per_text(signs[data[ends - 1]])),
        *[of_bytes(count(wanted)) for wanted in (UPPER, DIGITS, SYMBOLS, STOPS, OTHER_SIGNS, bytes(range(128, 256)))]])


def measure(texts: list[str | None]) -> np.ndarray:
    """The features of each text, in the order of ``FEATURES``; null counts as empty."""
    encoded = [(text or "").encode() for text in texts]
    part = np.cumsum([len(text) + 1 for text in encoded]) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(encoded)]
    return np.concatenate([np.zeros((0, len(FEATURES))),
                           *[measure_part(encoded[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]])


class AdditiveModel(NamedTuple):
    """``tables[k]`` has one axis, of bins, for each feature in ``terms[k]``."""

    cuts: list[np.ndarray]
    intercept: float
    terms: list[tuple[int, ...]]
    tables: list[np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column, side="right") for cuts, column in zip(self.cuts, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for term, table in zip(self.terms, self.tables):
            total += table[tuple(bins[k] for k in term)]
        return 1 / (1 + np.exp(-total))


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int, penalty: float) -> tuple[np.ndarray, float]:
    """Leaf values, one for each cell, of a greedy tree over the bins, and how much it explains."""
    total, mass = slope.sum(), weight.sum() + penalty
    leaf = np.full(slope.shape, total / mass), total ** 2 / mass
    best = (0.0, None, None)
    for axis in range(slope.ndim) if depth else ():
        others = tuple(k for k in range(slope.ndim) if k != axis)
        left, low = slope.sum(axis=others).cumsum()[:-1], weight.sum(axis=others).cumsum()[:-1]
        gains = left ** 2 / (low + penalty) + (total - left) ** 2 / (mass - low) - leaf[1]
        if len(gains) and gains.max() > best[0]:
            best = gains.max(), axis, int(gains.argmax()) + 1
    if best[1] is None:
        return leaf
    _, axis, at = best
    sides = [shallow_tree(*(np.split(a, [at], axis)[side] for a in (slope, weight)), depth - 1, penalty)
             for side in (0, 1)]
    return np.concatenate([values for values, _ in sides], axis), sum(explained for _, explained in sides)


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 48, rounds: int = 300, pairs: int = 8,
                 rate: float = 0.1, depth: int = 2, penalty: float = 4.0) -> AdditiveModel:
    """A model of the chance of label 1. Without rows it gives 0.5 for every text."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in features.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [], [])
    if len(set(labels.tolist())) < 2:
        return model
    binned = model.bins(features)
    total = np.full(len(labels), model.intercept)

    def tree(term: tuple[int, ...], places: np.ndarray) -> tuple[np.ndarray, float]:
        chance = 1 / (1 + np.exp(-total))
        shape = tuple(len(cuts[k]) + 1 for k in term)
        summed = lambda values: np.bincount(places, values, int(np.prod(shape))).reshape(shape)
        return shallow_tree(summed(labels - chance), summed(chance * (1 - chance)), depth, penalty)

    def place(term: tuple[int, ...]) -> np.ndarray:
        return np.ravel_multi_index([binned[k] for k in term], [len(cuts[k]) + 1 for k in term])

    def boost(terms: list[tuple[int, ...]]) -> None:
        nonlocal total
        places = [place(term) for term in terms]
        tables = [np.zeros([len(cuts[k]) + 1 for k in term]) for term in terms]
        for _ in range(rounds):
            for term, at, table in zip(terms, places, tables):
                step = rate * tree(term, at)[0]
                table += step
                total = total + step.ravel()[at]
        model.terms.extend(terms)
        model.tables.extend(tables)

    boost([(k,) for k in range(features.shape[1])])
    candidates = list(combinations(range(features.shape[1]), 2))
    explained = [tree(term, place(term))[1] for term in candidates]
    boost([candidates[k] for k in np.argsort(explained)[::-1][:pairs]])
    return model


def features_of(text: Column) -> Column:
    """The features of a text column as an array."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        found = measure(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32()),
                                        pa.array(found.ravel()))

    return measured(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample_rows: int = 20_000, **options) -> AdditiveModel:
    """A model of ``label_column`` learned from at most ``sample_rows`` labelled texts, picked
    by a hash of their ids. Only their features reach the driver. Rows without an id or a
    label are not used."""
    pick = F.xxhash64(F.col(id_column).cast("string"))
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("double").alias("wanted"), pick.alias("pick"))
              .orderBy("pick", "wanted").limit(sample_rows))
    rows = (docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("labelled_text"))
            .join(F.broadcast(chosen), "labelled_id").limit(sample_rows)
            .select("pick", "wanted", features_of(F.col("labelled_text")).alias("features")).collect())
    rows.sort()  # the same model however the rows arrive
    features = np.array([row["features"] for row in rows]).reshape(-1, len(FEATURES))
    return fit_additive(features, np.array([row["wanted"] for row in rows]), **options)


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """The chance, from 0 to 1, that a text has label 1; null and empty texts get one too."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measure(texts.to_pylist())))

    return scored(text)


def quality_score_report(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3,
                         **options) -> DataFrame:
    """Per document: whether it was kept from learning, its score, and 1 if that is at least
    ``threshold``. Repeated rows keep one result each; a null id counts as not held out."""
    model = learn_quality(docs, labels.where(~held_out), **options)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
