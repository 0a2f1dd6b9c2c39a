"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Labelled examples are kept as an inverted index over the terms that set the
toxic examples apart.  Each term's postings carry the largest weight within
every block of examples.  A query adds these up to an upper bound per block and
scores blocks from the highest bound down, until no block can beat the k-th
neighbour; so the neighbours are exact.  Their votes, weighted by closeness,
are calibrated on the examples themselves, each left out in turn.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices, store

#: Most labelled examples of each class that are indexed, and most terms.
EXAMPLES, TERMS = 6_000, 8_192
#: Examples in a block, neighbours that vote, and the least evidence (a z-score) for a term to be indexed.
BLOCK, NEIGHBOURS, EVIDENCE = 64, 15, 5.0
#: Longer words also count by their first letters, so that inflected forms share a term.
STEM = 5

_words = re.compile(r"[^\W\d_]+").findall


def _terms(text: str) -> list[str]:
    """Lower-case words, and the stems of longer words marked with a hyphen."""
    words = _words(text.lower())
    return words + [w[:STEM] + "-" for w in words if len(w) > STEM]


class ExampleIndex:
    """Block-max inverted index of labelled TF-IDF vectors of length one."""

    def __init__(self, terms: list[str], idf: np.ndarray, rows: list[tuple[int, int, dict[str, int]]], prior: float):
        """``rows``: (key, label, count of each term); ``prior``: share of toxic texts among all labelled ones."""
        self.terms, self.idf = {t: i for i, t in enumerate(terms)}, idf
        vectors = [v for v in ((key, label, *self.vector(counts)) for key, label, counts in rows) if len(v[2])]
        self.keys = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], np.float64)
        self.blocks = -(-len(vectors) // BLOCK) or 1
        self.block_max = np.zeros((len(terms), self.blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in terms]
        for i, (_, _, at, weight) in enumerate(vectors):
            for t, w in zip(at.tolist(), weight.tolist(), strict=True):
                postings[t].append((i, w))
                self.block_max[t, i // BLOCK] = max(self.block_max[t, i // BLOCK], w)
        self.ids = [np.array([i for i, _ in p], np.int64) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        self.starts = [np.searchsorted(i, np.arange(self.blocks + 1) * BLOCK) for i in self.ids]
        # Examples are a balanced sample; these factors give the classes their true shares back.
        toxic = max(sum(label for _, label, _ in rows), 1)
        self.factor = np.array([(1 - prior) / max(len(rows) - toxic, 1), prior / toxic])
        self.prior, self.edges, self.rates = prior, np.array([]), np.array([prior])
        self._calibrate(rows)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        known = sorted((self.terms[t], n) for t, n in counts.items() if t in self.terms)
        at = np.array([i for i, _ in known], np.int64)
        weight = (1 + np.log([n for _, n in known])) * self.idf[at]
        return at, weight / max(np.sqrt((weight ** 2).sum()), 1e-12)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine (ties: first indexed), leaving out the example ``without``."""
        bound = weight @ self.block_max[at]
        ids, scores, least = np.empty(0, np.int64), np.empty(0), 0.0
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or (len(ids) == k and bound[b] < least - 1e-12):
                break
            dots = np.zeros(BLOCK)
            for t, w in zip(at, weight, strict=True):
                lo, hi = self.starts[t][b], self.starts[t][b + 1]
                if hi > lo:
                    dots[self.ids[t][lo:hi] - b * BLOCK] += w * self.weights[t][lo:hi]
            hit = np.flatnonzero(dots > 0)
            found = hit + b * BLOCK
            if without is not None:
                keep = self.keys[found] != without
                hit, found = hit[keep], found[keep]
            ids, scores = np.concatenate([ids, found]), np.concatenate([scores, dots[hit]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            least = scores[-1] if len(scores) == k else 0.0
        return ids, scores

    def vote(self, ids: np.ndarray, scores: np.ndarray) -> float:
        """Toxic share of the neighbours' votes, -1 if there are none.

        A vote weighs 1 / d^2 - 1 / 2 at distance d, which is 0 where the texts share
        nothing; one more vote against keeps far neighbours from deciding alone.
        """
        if not len(ids):
            return -1.0
        weight = 1 / np.maximum(2 - 2 * scores, 0.05) - 0.5
        return float((weight * self.labels[ids]).sum() / (weight.sum() + 1))

    def _calibrate(self, rows: list[tuple[int, int, dict[str, int]]]) -> None:
        """Map votes to the observed share of toxic examples, never falling as the vote rises."""
        votes = []
        for key, label, counts in rows:
            at, weight = self.vector(counts)
            votes.append((self.vote(*self.nearest(at, weight, without=key)) if len(at) else -1.0, label))
        votes = np.array(sorted(votes)).reshape(-1, 2)
        groups: list[list[float]] = []  # pool adjacent violators: first vote, toxic mass, mass
        for value in np.unique(votes[:, 0]):
            y = votes[votes[:, 0] == value, 1]
            mass = self.factor[0] * (y == 0).sum() + self.factor[1] * (y == 1).sum()
            groups.append([value, self.factor[1] * (y == 1).sum(), mass])
            while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
                _, a, b = groups.pop()
                groups[-1][1] += a
                groups[-1][2] += b
        if groups:
            least = 0.5 * float(self.factor.max())  # a little of the prior keeps small groups off 0 and 1
            self.edges = np.array([g[0] for g in groups])[1:]
            self.rates = np.array([(g[1] + least * self.prior) / (g[2] + least) for g in groups])

    def score(self, text: str) -> tuple[float, list[tuple[int, float, int]]]:
        """Calibrated score 0..1 and the neighbours (key, cosine, label) behind it."""
        counts = Counter(filter(self.terms.__contains__, _terms(text)))
        if not counts:
            return float(self.rates[0]), []
        ids, scores = self.nearest(*self.vector(counts))
        found = [(int(self.keys[i]), float(s), int(self.labels[i])) for i, s in zip(ids, scores, strict=True)]
        return float(self.rates[np.searchsorted(self.edges, self.vote(ids, scores), side="right")]), found


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        examples: int = EXAMPLES, terms: int = TERMS) -> ExampleIndex:
    """Index at most ``examples`` labelled texts of each class, chosen by a hash of their key.

    Terms are the words whose document frequency in toxic examples stands out;
    their inverse document frequency is counted over all of ``docs``.  Rows of
    ``labels`` with a NULL key or label are not used; a key labelled twice and
    texts that are equal count once, lest copies pass for evidence, as toxic if
    any of them is.  Without any labelled text the index is empty and every score is 0.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(key).alias("key"), (F.col(label) > 0).cast("int").alias("label")).dropna().groupBy("key").agg(F.max("label").alias("label"))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = shares.get(1, 0) / max(sum(shares.values()), 1)
    chosen = known.where("label = 1").orderBy(F.xxhash64("key"), "key").limit(examples).unionByName(
        known.where("label = 0").orderBy(F.xxhash64("key"), "key").limit(examples))
    # At most 2 * examples rows of two numbers, so that the texts need not be shuffled.
    texts = docs.select(F.col(key).alias("key"), body(text).alias("text"))
    picked = texts.join(F.broadcast(chosen), "key").groupBy("text").agg(F.min("key").alias("key"), F.max("label").alias("label")).select("key", "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for i, x in enumerate(batch.column("text").to_pylist()):
                counts = Counter(_terms(x)) or {"": 1}
                n = len(counts)
                yield pa.record_batch([pa.repeat(batch.column("key")[i], n), pa.repeat(batch.column("label")[i], n),
                                       pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int32())], ["key", "label", "term", "n"])

    rows = store(spark, picked.mapInArrow(count, "key long, label int, term string, n int"), "toxicity-examples")
    size = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count_distinct("key").alias("n")).collect()}
    toxic, clean = max(size.get(1, 0), 1), max(size.get(0, 0), 1)
    p, q = F.col("a") / toxic, F.col("b") / clean
    pooled = (F.col("a") + F.col("b") + 1) / (toxic + clean + 2)
    z = (p - q) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    telling = (rows.where("term <> ''").groupBy("term").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
               .where((F.col("a") >= 3) & (z >= EVIDENCE) & (p > 3 * q)).orderBy(z.desc(), "term").limit(terms))
    names = sorted(r["term"] for r in telling.select("term").collect())
    wanted = frozenset(names)

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            for x in batch.column("text").to_pylist():
                seen.update(wanted.intersection(_terms(x)))
                total += 1
        yield pa.record_batch([pa.array([*seen, ""], pa.string()), pa.array([*seen.values(), total], pa.int64())], ["term", "n"])

    found = {r["term"]: r["n"] for r in docs.select(body(text).alias("text")).mapInArrow(frequency, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([1 + np.log((1 + found.get("", 0)) / (1 + found.get(t, 0))) for t in names])
    vectors = (rows.groupBy("key", "label").agg(F.collect_list(F.when(F.col("term").isin(names) if len(names) < 100 else _isin(names), F.struct("term", "n"))).alias("counts"))
               .orderBy(F.xxhash64("key"), "key").collect())
    return ExampleIndex(names, idf, [(r["key"], r["label"], {c["term"]: c["n"] for c in r["counts"]}) for r in vectors], prior)


def _isin(names: list[str]) -> Column:
    return F.array_contains(F.lit(names), F.col("term"))


def toxicity(index: ExampleIndex, text: str = "text") -> Column:
    """``struct<score, neighbours>`` of a text column; NULL and empty texts score as texts without any indexed term."""
    kind = "struct<score: double, neighbours: array<struct<id: bigint, cosine: double, toxic: int>>>"

    @F.pandas_udf(kind)
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for part in parts:
            yield pd.DataFrame([fitted.score(x) for x in part], columns=["score", "neighbours"], index=part.index)

    shared = SparkSession.active().sparkContext.broadcast(index)  # bounded by the numbers of examples and terms
    return scored(body(text))


def drop_toxic(docs: DataFrame, index: ExampleIndex, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), toxicity(index, text).alias("toxicity"))
    return rows.where(F.col("toxicity.score") < threshold).select("row.*")


def may_learn(key: str = "doc_id") -> Column:
    """True for the three quarters of the keys whose labels may be learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4, F.lit(0)) != 2


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: calibrated toxicity, learnt from the labels outside the held-out quarter, and its evidence."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    index = fit(docs, read_table(spark, base, "labels").where(may_learn()))
    scored = docs.select("doc_id", (~may_learn()).alias("held_out"), toxicity(index).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.neighbours")
