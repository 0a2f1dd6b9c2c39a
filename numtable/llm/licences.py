"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over sparse word n-grams names the licence families of
each paragraph, or none.  It is trained on notices put together from the
templates below and on paragraphs sampled from the collection as unknown text;
part of both is held out to calibrate how likely a paragraph is to be unknown.
A prediction counts only if the template itself confirms it.  Notices are often
wrapped, so a paragraph is up to ``LINES`` lines without an empty one between.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices

#: Licence families and the sentences that announce them.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Released under the BSD License.", "under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "under the terms of the GNU General Public License as published by the Free Software Foundation", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
FAMILIES = [None, *TEMPLATES]
#: Unknown paragraphs to train on, probability that a family needs, and share of a template's word pairs that must be present.
UNKNOWN, SURE, CONFIRMED = 4_000, 0.5, 0.8
#: Most lines over which a notice may be wrapped, and one in how many training paragraphs is held out.
LINES, HELD_OUT = 6, 5

_words = re.compile(r"[^\W_]+").findall


def _grams(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _pairs(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}


class NoticeClassifier:
    """Softmax regression over the n-grams of the templates; paragraphs without any are unknown."""

    def __init__(self, unknown: list[str], steps: int = 400):
        notices = [(FAMILIES.index(f), _words(t.lower())) for f, texts in TEMPLATES.items() for t in texts]
        self.grams = {g: i for i, g in enumerate(sorted({g for _, w in notices for g in _grams(w)}))}
        self.single = frozenset(g for g in self.grams if " " not in g)
        of = {f: set().union(*(_pairs(w) for g, w in notices if g == f)) for f, _ in notices}
        # Pairs that no other family has tell related notices apart, such as two variants of one licence.
        self.templates = [(f, _pairs(w), of[f].difference(*(p for g, p in of.items() if g != f))) for f, w in notices]
        random, rows, labels = np.random.default_rng(0), [], []
        plain = [w for w in (_words(x.lower()) for x in unknown) if w] or [["text"]]
        for family, words in notices:
            for k in range(40):  # the notice with words lost and with ordinary text around it
                kept = [w for w in words if k == 0 or random.random() > 0.1]
                around = plain[random.integers(len(plain))]
                rows.append(around[: random.integers(12)] * (k % 2) + kept + around[: random.integers(12)] * (k % 3 == 0))
                labels.append(family)
            for _ in range(20):  # scattered words of a notice do not make one
                rows.append([w for w in words if random.random() < 0.3] + plain[random.integers(len(plain))])
                labels.append(0)
        x = np.array([self._vector(_grams(w)) for w in rows + plain])
        y = np.array(labels + [0] * len(plain))
        held = np.arange(len(x)) % HELD_OUT == 0
        self._learn(x[~held], np.eye(len(FAMILIES))[y[~held]], steps)
        self._calibrate(x[held], y[held])

    def _learn(self, x: np.ndarray, y: np.ndarray, steps: int) -> None:
        self.weights, self.bias = np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])
        for _ in range(steps):
            z = np.exp((z := x @ self.weights + self.bias) - z.max(axis=1, keepdims=True))
            gap = (z / z.sum(axis=1, keepdims=True) - y) / np.sqrt(len(x) * y.sum(axis=0).clip(1)) / 4
            self.weights -= 4 * (x.T @ gap + 1e-4 * self.weights)
            self.bias -= 4 * gap.sum(axis=0)

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit the probability that a paragraph is a family's notice, given that family's lead over unknown text.

        A sigmoid with smoothed targets, by Newton's method on the held-out paragraphs.
        """
        self.slope, self.offset = 1.0, 0.0
        lead = self._leads(x)
        lead = np.where(y > 0, lead[np.arange(len(y)), np.maximum(y, 1) - 1], lead.max(axis=1))
        known = (y > 0).sum()
        target = np.where(y > 0, (known + 1) / (known + 2), 1 / (len(y) - known + 2))
        a = np.column_stack([lead, np.ones(len(lead))])
        fitted = np.array([self.slope, self.offset])
        for _ in range(30):
            p = self._sigmoid(a @ fitted)
            fitted -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (p - target) + 1e-3 * (fitted - [1, 0]))
        if np.isfinite(fitted).all() and fitted[0] > 0:
            self.slope, self.offset = map(float, fitted)

    @staticmethod
    def _sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    def _vector(self, grams: Iterable[str]) -> np.ndarray:
        out = np.zeros(len(self.grams))
        out[[self.grams[g] for g in grams if g in self.grams]] = 1
        return out

    def _leads(self, x: np.ndarray) -> np.ndarray:
        """By how much each family's score exceeds that of unknown text."""
        z = x @ self.weights + self.bias
        return z[..., 1:] - z[..., :1]

    def known_grams(self, words: list[str]) -> set[str]:
        """The words and word pairs of a line that templates have."""
        single = self.single
        found = single.intersection(words)
        if len(found) > 1:
            found |= {g for a, b in zip(words, words[1:], strict=False) if a in found and b in found and (g := f"{a} {b}") in self.grams}
        return found

    def classify(self, grams: set[str]) -> dict[str, float]:
        """Every licence family that the n-grams of a paragraph announce, with its probability."""
        confirmed = {f for f, pairs, own in self.templates if len(pairs & grams) >= CONFIRMED * len(pairs) and pairs & own & grams}
        if not confirmed:  # no prediction could stand
            return {}
        chance = self._sigmoid(self.slope * self._leads(self._vector(grams)) + self.offset)
        return {FAMILIES[f]: float(chance[f - 1]) for f in sorted(confirmed) if chance[f - 1] >= SURE}

    def notices(self, text: str) -> list[dict]:
        """The notices of a text: family, probability, and the line on which each begins."""
        out: list[dict] = []
        ended: dict[str, int] = {}  # line on which a family's last notice ends
        before: list[tuple[set[str], str, str]] = []  # n-grams, first and last word of the lines just before
        for at, line in enumerate(text.split("\n")):
            words = _words(line.lower())
            if not words:
                before = []
                continue
            before = [*before[1 - LINES:], (self.known_grams(words), words[0], words[-1])]
            grams: set[str] = set()
            after = None
            # The fewest lines up to this one that make a notice are the notice.
            for back, (found, first, last) in enumerate(reversed(before)):
                grams = grams | found
                if after and (joint := f"{last} {after}") in self.grams:
                    grams.add(joint)
                after = first
                for family, chance in self.classify(grams).items():
                    if at - back > ended.get(family, -1):
                        ended[family] = at
                        out.append({"family": family, "probability": chance, "paragraph": at - back})
        return out


def fit(docs: DataFrame, text: str = "text", unknown: int = UNKNOWN) -> NoticeClassifier:
    """Train on the templates and on one paragraph of each of ``unknown`` texts without the word stem "licen"."""
    plain = docs.select(body(text).alias("t")).where(~F.lower("t").contains("licen") & (F.length("t") > 0)).select(
        F.xxhash64("t").alias("order"), F.substring(F.substring_index("t", "\n", 1), 1, 2_000).alias("t"))
    # Only hashes are sorted; the driver gets no more than the texts it asked for.
    last = plain.select("order").distinct().orderBy("order").limit(unknown).agg(F.max("order")).first()[0]
    chosen = plain.where(F.col("order") <= F.lit(last)).distinct().orderBy("order", "t") if last is not None else plain.limit(0)
    return NoticeClassifier([r["t"] for r in chosen.collect()])


def find_licences(docs: DataFrame, classifier: NoticeClassifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, licences)`` per row: each notice's family, probability and first line.

    A text that names several licences gets them all.  NULL and empty texts have
    none; repeated rows are read on their own, and neither a NULL key nor other
    columns matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # a few hundred n-grams
    kind = "array<struct<family: string, probability: double, paragraph: int>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()), ("paragraph", pa.int32())]))
        for batch in slices(batches, "text"):
            found = [shared.value.notices(x) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(found, of)], ["id", "licences"])

    rows = docs.select(F.col(key).alias("id"), body(text).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, licences {kind}")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: the licence families it announces, and where."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_licences(docs, fit(docs))
    return found.select(F.col("id").alias("doc_id"), F.array_distinct("licences.family").alias("families"), "licences")
