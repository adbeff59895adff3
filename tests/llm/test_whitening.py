from fractions import Fraction

import numpy as np
import pytest

from cardsentry.llm import whitening as m


def plain_polynomial(matrix):
    """Faddeev and LeVerrier's recurrence, in fractions."""
    d, found = len(matrix), [Fraction(1)]
    unit = np.eye(d, dtype=int).astype(object)
    power = unit * 0
    for k in range(1, d + 1):
        power = matrix.dot(power) + unit * found[-1]
        found.append(-Fraction(np.trace(matrix.dot(power))) / k)
    return found


MATRICES = {
    "random": np.random.default_rng(1).integers(-(10**6), 10**6, (7, 9)),
    "low rank": np.random.default_rng(2).integers(-9, 9, (6, 2)),
    "diagonal": np.diag([3, 3, 0, 5, 3]),
    "one": np.array([[7]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_polynomial_and_roots(spark, name):
    x = MATRICES[name].astype(object)
    matrix = x.dot(x.T)
    polynomial = m.characteristic_polynomial(spark, matrix)
    assert polynomial == plain_polynomial(matrix)
    values = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    roots, shift = m.largest_roots(polynomial, len(matrix), int(np.trace(matrix)) + 1)
    np.testing.assert_allclose([r / 2**shift for r in roots], values, atol=1e-9 * values[0])


def test_exact_products_of_large_numbers():
    x = np.random.default_rng(3).integers(-(2**61), 2**61, (50, 3))
    assert (m.exact_products(x) == x.astype(object).T.dot(x.astype(object))).all()


def whiten(spark, rows, components=3):
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "vec_id long, v array<double>, whitened string")
    fitted = m.fit(table, "v", components)
    return fitted, {r.vec_id: r for r in m.apply(table, "v", fitted).collect()}


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).tolist()
    odd = [None, [], [1.0], [None] * 5, [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1e300] * 5]
    fitted, got = whiten(spark, good + good[:3] + odd)
    assert sorted(got) == list(range(63)) and fitted.n == 63
    x = np.floor(1024 * np.array(good + good[:3])).astype(object)
    away = 63 * x - x.sum(0)
    assert [got[i].deviation for i in range(63)] == (away**2).sum(1).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    expected = (x.astype(float) - x.astype(float).mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    white = np.array([got[i].whitened for i in range(63)])
    np.testing.assert_allclose(np.abs(white), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-9)
    np.testing.assert_allclose(fitted.explained, values[::-1][:3] / values.sum())
    assert fitted.identity_error < 1e-9


def test_repeated_and_missing_variance(spark):
    corners = [[float(a), float(b), 0.0, 1.0] for a in (-1, 1) for b in (-1, 1)]  # two equal variances, two of zero
    fitted, got = whiten(spark, corners, 4)
    assert len(fitted.explained) == 2 and fitted.identity_error < 1e-12
    np.testing.assert_allclose(np.cov(np.array([r.whitened for r in got.values()]).T, bias=True), np.eye(2), atol=1e-12)


def test_equal_vectors_and_empty_tables(spark):
    fitted, got = whiten(spark, [[1.0, 2.0]] * 3)
    assert fitted.n == 3 and [(r.deviation, r.whitened) for r in got.values()] == [(0, [])] * 3
    fitted, got = whiten(spark, [None])
    assert fitted is None and not got
