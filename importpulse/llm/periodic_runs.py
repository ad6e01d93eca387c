"""Stretches of a text that repeat with a short period, such as looping boilerplate.

A run is a stretch of words that repeats with a period q, holds it at least
twice, and ends where the next word would break it. A run of period q covers two
neighbouring points of the grid 0, q, 2q, ... that hold the same word; all grids
together have about n ln n points. From each such pair the run is measured by the
longest common extension (LCE) to both sides.

For the LCE only some suffixes are sorted: those at positions of a difference
cover, a set of residues for which any two positions reach two of its members
after the same few steps. These steps are compared word by word; the rest is
the minimum over a range of common prefix lengths, from a sparse table. Most
texts have no candidates and never sort anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12  # words of the shortest run
# All differences modulo 13 occur between these residues.
MODULUS, COVER = 13, (0, 1, 3, 9)
FEWEST = 4  # words compared before any suffix is looked up; they settle most cases
PAIRS_AT_ONCE = 1 << 20
SHORT = 4096  # words of a text whose grid points are kept for the next one
_IN_COVER = np.isin(np.arange(MODULUS), COVER)


def _steps(i: int, j: int) -> int:
    """Steps, FEWEST at least, after which positions with residues i and j are both in the cover."""
    return next(d for d in range(FEWEST, FEWEST + MODULUS) if _IN_COVER[(i + d) % MODULUS] and _IN_COVER[(j + d) % MODULUS])


_STEPS = np.array([[_steps(i, j) for j in range(MODULUS)] for i in range(MODULUS)])


class CommonExtensions:
    """Answers how many words from positions i and j on are the same, for a text given as word numbers from 0."""

    def __init__(self, words: np.ndarray):
        self.n = n = len(words)
        self.words = np.concatenate([words, np.full(FEWEST + MODULUS, -1, words.dtype)])
        self.table: list[np.ndarray] = []

    def _sort(self) -> None:
        """Rank the suffixes in the cover and tabulate the minima of their common prefix lengths."""
        n = self.n
        places = np.flatnonzero(_IN_COVER[np.arange(n) % MODULUS])
        blocks = self.words[places[:, None] + np.arange(MODULUS)]
        order = np.lexsort(blocks.T[::-1])
        new = np.concatenate([[False], (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)])
        levels, step = [], MODULUS
        while True:  # the ranks of two blocks rank a block of twice the length
            rank = np.full(n + step, -1, np.int64)
            rank[places[order]] = np.cumsum(new)
            levels.append((step, rank))
            if new[1:].all():
                break
            first, second = rank[places], rank[places + step]
            order = np.lexsort([second, first])
            new = np.concatenate([[False], (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])])
            step *= 2
        self.rank = levels[-1][1]
        ordered = places[order]
        x, y = ordered[:-1].copy(), ordered[1:].copy()
        for step, rank in reversed(levels[:-1]):
            same = (x < n) & (y < n) & (rank[np.minimum(x, n)] == rank[np.minimum(y, n)])
            x[same] += step
            y[same] += step
        self._compare(x, y, np.full(len(x), MODULUS))
        self.table, width = [x - ordered[:-1]], 1
        while 2 * width <= len(self.table[0]):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _compare(self, x: np.ndarray, y: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Move x and y on while their words are the same, at most `steps` words; says which went all the way."""
        going = np.arange(len(x))
        for done in range(FEWEST + MODULUS):
            going = going[steps[going] > done]
            going = going[self.words[x[going]] == self.words[y[going]]]
            if not len(going):
                break
            x[going] += 1
            y[going] += 1
        return going

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Numbers of equal words from i and j on, for positions i < j."""
        x, y = i.copy(), j.copy()
        steps = _STEPS[i % MODULUS, j % MODULUS]
        self._compare(x, y, steps)
        open_ = np.flatnonzero((x - i == steps) & (y < self.n))
        if len(open_):
            if not self.table:
                self._sort()
            a, b = self.rank[x[open_]], self.rank[y[open_]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                minima = self.table[k]
                x[open_[at]] += np.minimum(minima[low[at]], minima[high[at] - (1 << k)])
        return x - i


@cache
def _short_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid points i and periods q of all texts up to SHORT words, by i + q, and how many a text of each length has."""
    end = np.concatenate([np.arange(q, SHORT, q) for q in range(1, SHORT)])
    q = np.repeat(np.arange(1, SHORT), (SHORT - 1) // np.arange(1, SHORT))
    order = np.argsort(end, kind="stable")
    return (end - q)[order], q[order], np.searchsorted(end[order], np.arange(SHORT + 1))


def _equal_neighbours(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points i of periods q with the same word at i and i + q, some at a time."""
    n, half = len(words), len(words) // 2
    if n <= SHORT:
        points, periods, counts = _short_grid()
        i, q = points[: counts[n]], periods[: counts[n]]
        same = np.flatnonzero(words[i] == words[i + q])
        yield i[same], q[same]
        return
    root, found, size = int(half**0.5), [], 0
    short = ((np.arange(0, n - q, q), q) for q in range(1, root + 1))  # all points of a short period
    longer = ((k * q, q) for k in range(n // root) for q in [np.arange(root + 1, min(half, (n - 1) // (k + 1)) + 1)])  # the k-th points of all others
    for i, q in chain(short, longer):
        same = np.flatnonzero(words[i] == words[i + q])
        found.append((i[same], np.broadcast_to(q, i.shape)[same]))
        size += len(same)
        if size > PAIRS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
            found, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least `shortest` words, by start, then period."""
    n = len(words)
    found = [np.zeros((0, 3), np.int64)]
    if n < max(shortest, 2):
        return found[0]
    ahead, back = CommonExtensions(words), CommonExtensions(words[::-1])
    for i, q in _equal_neighbours(words):
        after = ahead.lengths(i, i + q)
        # Reading backwards, the words before i + q come first.
        before = back.lengths(n - i - q, n - i)
        long = before + after >= np.maximum(shortest - q, q)
        if not long.any():
            continue
        i, q, after, before = i[long], q[long], after[long], before[long]
        found.append(np.unique(np.stack([i - before, before + after + q, q], axis=1), axis=0))
    if len(found) == 1:
        return found[0]
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also shows up under the multiples of its period; the smallest comes first.
    first = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _runs_and_rest(text: str | None, shortest: int) -> tuple[np.ndarray, str]:
    """The runs of a text, and its words without their repetitions."""
    words = (text or "").encode("utf-8", "replace").split()  # bytes split at ASCII white space alone
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), shortest)
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return runs, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `docs`.

    `runs` holds (start, length, period) of every run of at least `shortest` words,
    by start, then period; start is a word number from 0 and period the smallest
    with which the run repeats. Words are separated by ASCII white space and
    compared exactly. `collapsed` is the text without any word that stands in a
    run after its first period, with one space between words. A null text counts
    as an empty one, which has no runs. Repeated rows are answered one by one.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = [_runs_and_rest(text, shortest) for text in texts]
        return pd.DataFrame([(*runs.T, rest) for runs, rest in found], columns=["start", "length", "period", "collapsed"])

    zipped = F.arrays_zip(F.col("r.start").alias("start"), F.col("r.length").alias("length"), F.col("r.period").alias("period"))
    return docs.select("doc_id", measured("text").alias("r")).select("doc_id", zipped.alias("runs"), "r.collapsed")


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, text) of every row of `docs`, without the repetitions inside runs."""
    return periodic_runs(docs, shortest).select("doc_id", F.col("collapsed").alias("text"))
