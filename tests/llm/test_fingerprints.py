"""Fingerprints of texts made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from numtable.llm import fingerprints


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of 30 to 6,000 words, near copies, odd texts, repeated rows, a NULL key and columns named like the operator's own."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghé", k=6)) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([30, 100, 300, 1500, 6000]))) for _ in range(80)]
    copies = []
    for t in texts[:40]:  # one word in thirty replaced
        copies.append(" ".join(w if rng.random() > 1 / 30 else rng.choice(words) for w in t.split()))
    rows = [*texts, *copies, None, "", " \n ", "?!", "x", texts[0].upper(), texts[3]]
    frame = [(i, t, "w", 1, None) for i, t in enumerate(rows)]
    return spark.createDataFrame([*frame, frame[4], (None, texts[1], None, None, None)], "doc_id long, text string, words string, scale int, row string")


def test_fingerprints_tell_copies_from_others(docs):
    lexicon = fingerprints.fit(docs, band=(0.5, 8.0))
    found = fingerprints.with_fingerprint(docs, lexicon)
    assert found.columns == [*docs.columns, "fingerprint"] and found.count() == docs.count()
    a, b = found.where("doc_id < 40").alias("a"), found.alias("b")
    near = a.join(b, F.col("b.doc_id") == F.col("a.doc_id") + 80).select(fingerprints.likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("v")).collect()
    other = a.join(b, F.col("b.doc_id") == F.col("a.doc_id") + 1).select(fingerprints.likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("v")).collect()
    assert sum(r["v"] for r in near) / 40 > 0.6 and min(r["v"] for r in near) > max(r["v"] for r in other)
    strings = {r["doc_id"]: r["f"] for r in found.select("doc_id", fingerprints.as_text(F.col("fingerprint")).alias("f")).collect()}
    assert strings[3] == strings[126] and strings[0] == strings[125] and strings[None] == strings[1]
    assert strings[120] == strings[121] == strings[122] == strings[123] != strings[124]
    assert fingerprints.with_fingerprint(docs.limit(0), lexicon).count() == 0


def test_lexicon_holds_the_band(spark, docs):
    rows = [(i, " ".join(["all", *(["half"] if i % 2 else []), *(["few"] if i < 5 else []), f"own{i}"])) for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = fingerprints.fit(frame, band=(math.log(3), math.log(300)))
    words = spark.createDataFrame([("all",), ("half",), ("few",), ("own7",)], "w string")
    assert [r[0] for r in words.select(lexicon.holds(F.xxhash64("w"))).collect()] == [False, False, True, False]
    assert not any(fingerprints.fit(docs.limit(0)).bits)
