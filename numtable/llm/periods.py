"""Find runs of words that repeat with a fixed period inside a text, and collapse them.

A suffix tree (Ukkonen's construction) of the words, and one of their reversal,
tell how far two places agree onwards and backwards: an Euler tour of each tree
turns that into a range minimum, answered in constant time.  Every run holds a
Lyndon word that repeats, and such words start and end at next smaller or next
larger suffixes.  So each place offers two candidates, which are extended in
both directions to whole runs.

Trees are built of the stretches in which runs can lie.  In a run, every short
group of words comes again within one period; stretches where that fails for
any period cannot hold a run, so leaving them out loses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numtable.llm.common import body, slices
from numtable.llm.words import mix

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(s: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Children by first symbol, and depth, of every inner node; the leaf of suffix ``i`` is ``~i``.

    ``s`` must end with a symbol that occurs nowhere else.  An edge is not stored:
    it is read at a place where the node below it occurs.
    """
    children: list[dict[int, int]] = [{}]
    place, depth, link = [0], [0], [0]
    node = first = 0  # where the next suffix to insert leaves the tree, and its start
    for i, symbol in enumerate(s):
        waiting = 0   # the new inner node whose suffix link is still open
        while first <= i:
            above = depth[node]
            at = first + above
            below = children[node]
            if at == i:
                if waiting:
                    link[waiting], waiting = node, 0
                if symbol in below:
                    break
                below[symbol] = ~first
            else:
                edge = s[at]
                child = below[edge]
                if child >= 0:
                    if i - first >= depth[child]:
                        node = child
                        continue
                    other = s[place[child] + i - first]
                else:
                    other = s[~child + i - first]
                if other == symbol:
                    break
                new = len(children)
                children.append({other: child, symbol: ~first})
                place.append(first)
                depth.append(i - first)
                link.append(0)
                below[edge] = new
                if waiting:
                    link[waiting] = new
                waiting = new
            first += 1
            node = link[node]
    return children, depth


class Agreement:
    """How many symbols any two suffixes share from their start, in constant time a question."""

    def __init__(self, s: list[int]):
        children, depth = suffix_tree([*s, -1])
        leaves, turns, stack = [], [], [(0, 0)]
        while stack:  # the tour: leaves in order, and the depth where it turns between two of them
            node, turn = stack.pop()
            if node < 0:
                leaves.append(~node)
                turns.append(turn)
                continue
            below = children[node]
            order = sorted(below, reverse=True)
            last, here = order.pop(), depth[node]
            for symbol in order:
                stack.append((below[symbol], here))
            stack.append((below[last], turn))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [np.array(turns, np.int32)]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            before, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(before[:-step], before[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared symbols of the suffixes at ``a`` and at ``b``, which differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out


def _next_smaller(rank: list[int]) -> tuple[list[int], list[int]]:
    """Pairs of a place and the next one with a smaller rank."""
    left, right, stack = [], [], []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            left.append(stack.pop())
            right.append(i)
        stack.append(i)
    return left, right


def runs_of(s: list[int], exponent: int, shortest: int) -> np.ndarray:
    """``(start, length, period)`` of the runs of ``s`` with at least ``exponent`` periods and ``shortest`` symbols."""
    n = len(s)
    onwards, backwards = Agreement(s), Agreement(s[::-1])
    rank = onwards.rank[:n].tolist()
    smaller, larger = _next_smaller(rank), _next_smaller([-r for r in rank])
    a, b = np.array(smaller[0] + larger[0], np.int64), np.array(smaller[1] + larger[1], np.int64)
    short = (b - a) * exponent <= n
    a, b = a[short], b[short]
    # Position n is the end of the reversed text's last symbol: nothing lies before place 0.
    before = np.zeros(len(a), np.int64)
    inner = a > 0
    before[inner] = backwards(n - a[inner], n - b[inner])
    start, period = a - before, b - a
    length = b + onwards(a, b) - start
    long = length >= np.maximum(shortest, exponent * period)
    return np.unique(np.stack([start, length, period], axis=1)[long], axis=0)


def _stretches(words: np.ndarray, ends: np.ndarray, exponent: int) -> Iterator[tuple[int, int, int]]:
    """``(start, last, end)``: runs that start in ``start..last`` end before ``end``, or at their text's end.

    In a run of period q, ``(exponent - 1) q - group + 1`` places or more begin a
    group of words that comes again after at most q.
    """
    group = min(3, exponent - 1)
    if len(words) < group:
        return
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    key = text[: len(words) - group + 1].astype(np.uint64)
    for i in range(group):
        key = mix(key) + words[i: len(words) - group + 1 + i].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    far = np.full(len(key), len(words), np.int64)
    same = key[order[1:]] == key[order[:-1]]
    far[order[:-1][same]] = (order[1:] - order[:-1])[same]
    held = (far < len(words)) & (text[: len(key)] == text[group - 1:])
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]).astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        most = (stop - start + group - 1) // (exponent - 1)
        fits = np.zeros(len(key), bool)
        at = np.flatnonzero(held)
        fits[at] = far[at] <= np.repeat(most, stop - start)
        if (fits == held).all():
            break
        held = fits
    for a, b, q in zip(start.tolist(), stop.tolist(), most.tolist(), strict=True):
        yield a, b - 1, min(b + q + group, int(ends[text[a]]))


def _find(texts: list[list[bytes]], exponent: int, shortest: int) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, by start and period."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ends = np.cumsum([len(t) for t in texts])
    words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, int(ends[-1]) if len(ends) else 0)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last, end in _stretches(words, ends, exponent):
        at = int(np.searchsorted(ends, first, side="right"))
        offset = first - (int(ends[at - 1]) if at else 0)
        for start, length, period in runs_of(words[first:end].tolist(), exponent, shortest).tolist():
            if start <= last - first:
                found[at].append((start + offset, length, period))
    for runs in found:
        runs.sort(key=lambda r: (r[0], r[2]))
    return found


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut to its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, gone in zip(words, np.cumsum(change).tolist(), strict=False) if not gone]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", exponent: int = 4, shortest: int = 6) -> DataFrame:
    """``(id, runs, collapsed)`` per row.

    A run is a stretch of words in which every word equals the one ``period``
    before, for the smallest such period, that cannot be longer on either side and
    has at least ``exponent`` (2 or more) periods and ``shortest`` words.  ``runs``
    are ordered by start and period; ``collapsed`` is the text without what runs
    repeat after their first period, its words joined by one space.

    Words end at ASCII white space and count as they are written.  NULL and empty
    texts have no runs; repeated rows and NULL keys are treated like others, and
    further columns of ``docs`` are ignored.  Texts are read whole: a task needs
    memory for one batch of texts, and about 500 bytes a word of its longest stretch.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [x.encode().split() for x in batch.column("text").to_pylist()]
            found = _find(texts, exponent, shortest)
            runs = pa.array([[{"start": a, "length": n, "period": p} for a, n, p in r] for r in found], _RUNS)
            whole = pa.array([_collapse(t, r) for t, r in zip(texts, found, strict=True)], pa.binary()).cast(pa.string())
            yield pa.record_batch([batch.column("id"), runs, whole], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(key).cast("long").alias("id"), body(text).alias("text"))
    return rows.mapInArrow(scan, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods (exactly compared; ties: the first), NULL without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
