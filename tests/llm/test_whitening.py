"""Whitening against numpy and exact fractions, on vectors made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from numtable.llm import whitening


def _vectors(n: int, dims: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))
    return np.floor(100 * mixed).astype(np.int64) + 1_000_000


def _frame(spark, x):
    """Rows with a repeated row, a NULL key and columns named like the operator's own."""
    rows = [(i, [int(v) for v in row], 1.0, "x") for i, row in enumerate(x)]
    return spark.createDataFrame([*rows, rows[0], (None, rows[1][1], None, None)], "vec_id long, vector array<long>, deviation double, id string")


def _exact_polynomial(m: np.ndarray) -> list[int]:
    """Faddeev and Leverrier's recurrence in fractions."""
    d, out, power = len(m), [Fraction(1)], np.zeros((len(m), len(m)), object)
    for k in range(1, d + 1):
        power = m @ power + out[-1] * np.eye(d, dtype=int).astype(object)
        out.append(-Fraction(int(np.trace(m @ power)), k) if k == 1 else -Fraction(np.trace(m @ power)) / k)
    return [int(v) for v in out]


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(4)
    for a in (rng.integers(-9, 9, (6, 6)), np.diag([3, 3, 0, 5]), np.zeros((3, 3), int), np.array([[7]]), np.kron(np.eye(3, dtype=int), rng.integers(-5, 5, (2, 2)))):
        m = (a @ a.T).astype(object)
        assert whitening.characteristic_polynomial(spark, m) == _exact_polynomial(m)


def test_roots_repeat_by_multiplicity():
    polynomial = [int(v) for v in np.poly([7, 7, 7, 4, 1, 0, 0]).round()]
    roots = [float(r) for r in whitening.largest_roots(polynomial, 7)]
    assert roots == pytest.approx([7, 7, 7, 4, 1, 0, 0], abs=1e-30)
    assert [float(r) for r in whitening.largest_roots(polynomial, 2)] == [7, 7]


def test_components_match_numpy(spark):
    x = _vectors(200, 12)
    frame = _frame(spark, x)
    model = whitening.fit(frame, components=5)
    everything = np.vstack([x, x[:2]]).astype(float)
    values, vectors = np.linalg.eigh(np.cov(everything.T, bias=True))
    assert model.n == 202 and model.variances == pytest.approx(values[::-1][:5])
    assert model.explained == pytest.approx(values[::-1][:5] / values.sum())
    assert np.abs((model.vectors * vectors[:, ::-1][:, :5]).sum(axis=0)) == pytest.approx(np.ones(5))
    found = whitening.whiten(frame, model)
    rows = found.collect()
    assert len(rows) == 202 and whitening.identity_error(found, 5) < 1e-9
    centred = (everything - everything.mean(axis=0)) @ model.vectors / np.sqrt(model.variances)
    sums = np.vstack([x, x[:2]]).sum(axis=0)
    for r in rows:
        if r["id"] is not None:
            assert r["whitened"] == pytest.approx(centred[r["id"]])
            assert int(r["deviation"]) == sum((202 * int(v) - int(s)) ** 2 for v, s in zip(x[r["id"]], sums, strict=True))


def test_equal_variances_give_orthogonal_components(spark):
    x = np.vstack([np.eye(4, dtype=np.int64) * s for s in (10, -10)])
    model = whitening.fit(_frame(spark, x).limit(8), components=4)
    assert model.vectors.T @ model.vectors == pytest.approx(np.eye(4), abs=1e-12)


def test_constant_and_missing_vectors(spark):
    """A dimension without variance has no whitened coordinate; an empty table has no components."""
    flat = np.column_stack([_vectors(30, 2), np.full(30, 5)])
    frame = _frame(spark, flat)
    model = whitening.fit(frame)
    found = whitening.whiten(frame, model)
    assert [v is None for v in found.first()["whitened"]] == [False, False, True]
    assert whitening.identity_error(found, 3) < 1e-9
    empty = frame.limit(0)
    nothing = whitening.fit(empty)
    assert nothing.n == 0 and whitening.whiten(empty, nothing).count() == 0
