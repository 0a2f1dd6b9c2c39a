"""Periodic runs against a direct search, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from numtable.llm import periods


def runs_by_search(s: list, exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    """Every period is tried at every place; runs of a smaller period that divides it do not count again."""
    found = []
    for q in range(1, len(s) // exponent + 1):
        i = 0
        while i + q < len(s):
            a = i
            while i + q < len(s) and s[i] == s[i + q]:
                i += 1
            if i > a and i + q - a >= max(shortest, exponent * q):
                inside = any(q % p == 0 and b <= a and b + n >= i + q for b, n, p in found)
                found += [] if inside else [(a, i + q - a, q)]
            i += i == a
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def rows():
    """Texts with many runs, odd white space, letter case, repeated rows, a NULL key and columns named like the operator's own."""
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "x", "a " * 5, "a " * 6, "A a " * 9, "\x85b c " * 8, "one two three " * 300, " ".join(map(str, range(400)))]
    for _ in range(300):
        middle = [rng.choice("abcd") for _ in range(rng.randint(1, 6))] * rng.randint(0, 9)
        around = [rng.choices("ab", k=rng.randint(0, 12)) for _ in range(2)]
        texts.append(rng.choice([" ", "\n", "  "]).join(around[0] + middle[:rng.randint(0, 40)] + around[1]))
    out = [(i, t, "runs", 1) for i, t in enumerate(texts)]
    return [*out, out[5], (None, "b " * 8, None, None)]


@pytest.mark.parametrize(("exponent", "shortest"), [(4, 6), (2, 2), (3, 5)])
def test_runs_and_collapsed_text(spark, rows, exponent, shortest):
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int").repartition(3)
    found = periods.periodic_runs(frame, exponent=exponent, shortest=shortest).collect()
    texts = {i: t for i, t, *_ in rows}
    assert len(found) == len(rows)
    for r in found:
        words = (texts[r["id"]] or "").encode().split()
        runs = [tuple(x) for x in r["runs"]]
        assert runs == runs_by_search(words, exponent, shortest)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        assert r["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    assert periods.periodic_runs(frame.limit(0)).count() == 0


def test_strongest_run_compares_exactly(spark):
    frame = spark.createDataFrame([([(0, 13, 3), (9, 26, 6), (40, 12, 3)],), ([(3, 8, 2), (20, 9, 2)],), ([],), (None,)],
                                  "runs array<struct<start: long, length: long, period: long>>")
    best = [r["b"] and tuple(r["b"]) for r in frame.select(periods.strongest(frame["runs"]).alias("b")).collect()]
    assert best == [(0, 13, 3), (20, 9, 2), None, None]


def test_agreement_equals_shared_prefixes():
    rng = random.Random(2)
    s = rng.choices(range(2), k=80)
    agree = periods.Agreement(s)
    pairs = [(i, j) for i in range(80) for j in range(80) if i != j]
    a, b = (periods.np.array(x) for x in zip(*pairs, strict=True))
    for (i, j), n in zip(pairs, agree(a, b).tolist(), strict=True):
        assert s[i:i + n] == s[j:j + n] and (max(i, j) + n == 80 or s[i + n] != s[j + n])
