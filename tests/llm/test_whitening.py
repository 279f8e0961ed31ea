"""Whitening against a direct computation, and eigenvectors of matrices with clustered eigenvalues."""

import math

import numpy as np
import pytest

from pedalflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, x string"


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [3, 3, 3, 1, 1, 0], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 1e-12], [2, 2 - 1e-6, 2 - 2e-6, 1, 1], [0, 0, 0],
    [7.0], list(np.linspace(1, 1.00001, 40))])
def test_eigenvectors_are_exact_to_double_precision(values):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    symmetric = turn * values @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    found, x = whitening.eigenvectors(symmetric)
    size = max(map(abs, values), default=0) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * size * len(values), rtol=0)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-13
    assert np.abs(symmetric @ x - x * found).max() < 1e-13 * size


def vectors(n=300, width=6):
    rng = np.random.default_rng(2)
    table = rng.normal(size=(n, width)) * [3, 2, 2, 1, 0.5, 0.1]
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(table)]
    return rows + rows[:40] + [(900, None, "a", "b"), (901, [1.0, None], "a", "b"), (902, [math.nan] * width, None, None),
                               (903, [math.inf] * width, "a", "b"), (904, [], "a", "b"), (905, [2.0], "a", "b"),
                               (None, rows[7][1], "a", "b")]


def test_whitened_values_equal_a_direct_computation(spark):
    rows = vectors()
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), scale=256, components=4).collect()
    kept = [(i, v) for i, v, *_ in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(256 * c) for c in v] + [0] * (6 - len(v)) for _, v in kept]
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(kept) and {r["n"] for r in got} == {n}
    want = {}
    for (name, _), row in zip(kept, x):
        want[name] = (sum((n * a - int(s)) ** 2 for a, s in zip(row, sums)),
                      np.abs((np.array(row) - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])))
    for r in got:
        deviation, white = want[r["vector_id"]]
        assert r["deviation"] == deviation
        assert abs(abs(r["whitened"]) - white[r["component"] - 1]) < 1e-9
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12 and r["identity_error"] < 1e-10


def test_vectors_without_variance_give_no_rows(spark):
    same = [(i, [1.0, 2.0], None, None) for i in range(5)]
    for rows in ([], same, [(1, None, None, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA), 256, 4).count() == 0
    on_a_line = [(i, [float(i), 2.0 * i], None, None) for i in range(5)]
    assert {r["component"] for r in whitening.whiten(spark.createDataFrame(on_a_line, SCHEMA), 256, 4).collect()} == {1}


def test_deviations_are_exact_beyond_double_precision():
    x, sums = np.array([[3, -5], [2, 2]]), np.array([7, 11])
    for n in (10, 400_000_000):
        assert whitening._deviations(x, n, sums).tolist() == [
            sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    with pytest.raises(OverflowError):
        whitening._deviations(x, 10 ** 12, sums)
