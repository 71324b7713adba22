"""Find stretches of text that repeat the same words over and over.

A stretch with period q has its first word and the word q places on as the two starts
of a maximal pair: the texts from there on agree for a while, and differ in the word
after it and in the word before. So the words of a text are sorted by what follows
them, the tree of intervals with a common beginning is walked from the bottom up, and
each interval lists its places in text order with the word on the left of each. Where
two lists join, neighbours with different words on the left are maximal pairs, and
those close enough together for the length they share are exactly the runs.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import tokens

PART_WORDS = 1 << 20  # texts are searched together up to this many words; a longer one alone
CHUNK = 1024
RUNS = "array<struct<start: int, length: int, period: int>>"


class Places:
    """Places in text order, kept in chunks so that adding one to a long list stays cheap."""

    __slots__ = ("chunks", "firsts", "size")

    def __init__(self, place: int) -> None:
        self.chunks, self.firsts, self.size = [[place]], [place], 1

    def __iter__(self) -> Iterator[int]:
        return (place for chunk in self.chunks for place in chunk)

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The listed places just before and just after ``place``."""
        k = max(bisect_right(self.firsts, place) - 1, 0)
        chunk = self.chunks[k]
        at = bisect_right(chunk, place)
        after = chunk[at] if at < len(chunk) else self.firsts[k + 1] if k + 1 < len(self.firsts) else None
        return (chunk[at - 1] if at else None), after

    def add(self, place: int) -> None:
        k = max(bisect_right(self.firsts, place) - 1, 0)
        chunk = self.chunks[k]
        insort(chunk, place)
        self.firsts[k] = chunk[0]
        self.size += 1
        if len(chunk) > CHUNK:
            self.chunks[k:k + 1] = chunk[:CHUNK // 2], chunk[CHUNK // 2:]
            self.firsts.insert(k + 1, self.chunks[k + 1][0])


def has_repeats(words: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Numbers of the texts in which some ``window`` words may occur twice (equal hashes)."""
    with np.errstate(over="ignore"):
        hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        total, factor, done = np.zeros(max(len(words) - window + 1, 0), np.uint64), np.uint64(1), 0
        while done < window:
            total += hashes[done:done + len(total)] * factor
            factor *= np.uint64(0xD6E8FEB86659FD93)
            done += 1
        inside = text[:len(total)] == text[window - 1:]
        total = (total + text[:len(total)].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))[inside]
    order = np.argsort(total)
    twice = np.flatnonzero(total[order[1:]] == total[order[:-1]])
    return np.unique(text[:len(inside)][inside][order[twice]])


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``words`` in the order of what follows them within their text, and
    how many words each shares with the one before it."""
    n = len(words)
    keys = text * (int(words.max()) + 1) + words
    levels, reach = [], 1
    while True:
        ranks = np.unique(keys, return_inverse=True)[1].astype(np.int64) + 1
        levels.append(np.append(ranks, 0))
        if ranks.max() == n:
            break
        following = np.zeros(n, np.int64)
        same_text = text[reach:] == text[:n - reach]
        following[:n - reach][same_text] = ranks[reach:][same_text]
        keys = ranks * (n + 1) + following
        reach *= 2
    places = np.argsort(levels[-1][:n])
    left, right = places[:-1].copy(), places[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][np.minimum(left, n)] == levels[level][np.minimum(right, n)]
        step = equal.astype(np.int64) << level
        shared[1:] += step
        left += step
        right += step
    return places, shared


def runs_of_group(places: list[int], shared: list[int], before: np.ndarray, min_length: int,
                  min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) among ``places``, which are sorted by what follows them;
    ``shared[k]`` words are common to the k-th and the one before it."""
    found = []

    def check(first: int | None, second: int | None, depth: int) -> None:
        if first is None or second is None:
            return
        period = second - first
        if (depth >= (min_repeats - 1) * period and depth + period >= min_length
                and before[first] != before[second]):
            found.append((first, depth + period, period))

    def joined(one: Places, other: Places, depth: int) -> Places:
        small, large = (one, other) if one.size < other.size else (other, one)
        members = list(small)
        for k, place in enumerate(members):
            left, right = large.around(place)
            if left is not None and (k == 0 or members[k - 1] < left):
                check(left, place, depth)
            if right is not None and (k + 1 == len(members) or right < members[k + 1]):
                check(place, right, depth)
        for place in members:
            large.add(place)
        return large

    open_intervals, closed = [], Places(places[0])
    for place, depth in zip(places[1:], shared[1:]):
        while open_intervals and open_intervals[-1][0] >= depth:
            inner, siblings = open_intervals.pop()
            closed = joined(siblings, closed, inner)
        open_intervals.append((depth, closed))
        closed = Places(place)
    while open_intervals:
        inner, siblings = open_intervals.pop()
        closed = joined(siblings, closed, inner)
    return found


def runs_of_texts(words: np.ndarray, starts: np.ndarray, min_length: int, min_repeats: int) -> dict[int, list]:
    """Runs of each text that has any, by its number. ``words`` are the word numbers of all
    texts one after the other; ``starts`` has one more entry than there are texts."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # A run of this length shares at least so many words with itself one period later.
    window = max(1, -(-min_length * (min_repeats - 1) // min_repeats))
    chosen = np.isin(text, has_repeats(words, text, window))
    if not chosen.any():
        return {}
    at = np.flatnonzero(chosen)
    words, text = words[at], text[at]
    first = np.r_[True, text[1:] != text[:-1]]
    before = np.where(first, -1, np.r_[-1, words[:-1]])
    places, shared = sorted_suffixes(words, text)
    deep = np.r_[shared >= window, False]
    begins = np.flatnonzero(~deep[:-1] & deep[1:])
    ends = np.flatnonzero(deep[:-1] & ~deep[1:]) + 1
    found: dict[int, list] = {}
    for begin, end in zip(begins.tolist(), ends.tolist()):
        group = places[begin:end].tolist()
        for place, length, period in runs_of_group(group, shared[begin:end].tolist(), before, min_length, min_repeats):
            number = int(text[place])
            found.setdefault(number, []).append((int(at[place] - starts[number]), length, period))
    return {number: sorted(runs, key=lambda run: (run[0], run[2])) for number, runs in found.items()}


def kept_stretches(runs: list[tuple[int, int, int]], n_words: int) -> list[tuple[int, int]]:
    """(start, length) of what is left when each run keeps only its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if start > at:
            kept.append((at, start - at))
        at = max(at, end)
    return kept + [(at, n_words - at)] * (at < n_words)


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = 24,
              min_repeats: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``min_length`` words that repeats its first ``period``
    words at least ``min_repeats`` times and can't be extended; runs are ordered by start,
    then period, and words are numbered from 0. ``collapsed`` is the text without the words
    that some run holds after its first period, joined by single spaces. Null and empty
    texts have no runs and collapse to an empty text. Repeated rows and repeated or null
    ids keep one result each; other columns are ignored.
    """

    @F.arrow_udf(f"runs {RUNS}, kept array<struct<start: int, length: int>>")
    def search(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        starts = texts.offsets.to_numpy().astype(np.int64)
        words = texts.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        starts -= starts[0]
        parts = np.unique(np.r_[0, np.searchsorted(starts, np.arange(PART_WORDS, len(words), PART_WORDS)), len(texts)])
        for a, b in zip(parts[:-1].tolist(), parts[1:].tolist()):
            part = words[starts[a]:starts[b]]
            for number, runs in runs_of_texts(part, starts[a:b + 1] - starts[a], min_length, min_repeats).items():
                size = int(starts[a + number + 1] - starts[a + number])
                results[a + number] = {"runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                                       "kept": [dict(zip(("start", "length"), one)) for one in kept_stretches(runs, size)]}
        whole = {"runs": [], "kept": None}
        kind = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "length", "period")]))),
                          ("kept", pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "length")])))])
        return pa.array([result or whole for result in results], kind)

    split = docs.select(F.col(id_column), tokens(F.col(text_column)).alias("of_text"))
    left = F.flatten(F.transform("found.kept", lambda one: F.slice("of_text", one["start"] + 1, one["length"])))
    return (split.withColumn("found", search("of_text"))
            .select(id_column, F.col("found.runs").alias("runs"),
                    F.array_join(F.coalesce(left, F.col("of_text")), " ").alias("collapsed")))


def run_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: the number of its runs, the one that repeats most often for its period
    (the first of equals), and digests of all runs and of the text without repetitions."""
    rank = F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("repeats"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length")))
    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    most = lambda name: F.col(f"most.{name}").cast("long")
    return (find_runs(docs, **options).withColumn("most", F.array_min(rank))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), most("start").alias("start"),
                    most("length").alias("length"), most("period").alias("period"),
                    F.expr("1000L * most.length DIV most.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
