"""Spectrum slicing against known spectra; whitening against plain matrices."""

import numpy as np
import pytest

from ridelens.llm import whitening


def with_spectrum(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    made = (q * np.array(values, float)) @ q.T
    return (made + made.T) / 2


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 1], [9, 9, 9, 2, 2, 1e-3, 0, 0], [1e12, 1e6, 1e-3, 1e-3], [7], [0, 0, 0],
                                    [3 + 1e-9, 3, 1, 1 - 1e-10], [1e-9, 1e-12], list(range(1, 65)), [1.0] * 40 + [2.0] * 24])
def test_eigenpairs_have_the_given_spectrum(values):
    matrix, expected = with_spectrum(values), np.sort(np.array(values, float))[::-1]
    top = expected[0] or 1
    for shift in {0.5 * (a + b) for a, b in zip(expected, expected[1:]) if a - b > 1e-11 * top}:
        assert whitening.eigenvalues_above(matrix, shift) == (expected > shift).sum()
    found, vectors = whitening.leading_eigenpairs(matrix, 16)
    assert len(found) == min(16, (expected > 1e-12 * top).sum())
    assert np.abs(found - expected[:len(found)]).max(initial=0) <= 1e-13 * len(values) * top
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) <= 1e-13 * len(values) * top


def test_counts_with_zero_diagonal():
    assert whitening.eigenvalues_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0) == 1
    assert whitening.eigenvalues_above(np.array([[0.0, 1, 1], [1, 0, 1], [1, 1, 0]]), 0) == 1


def test_whitening_equals_plain_matrices(spark):
    rng = np.random.default_rng(3)
    plain = np.floor(64 * rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))).astype(int) + 1_000_000
    rows = [(i, v, "clash") for i, v in enumerate(plain.tolist())] + [(900 + i, plain[7].tolist(), None) for i in range(300)]
    vectors = spark.createDataFrame(rows, "id int, vector array<bigint>, whitened string").repartition(5)
    model = whitening.fit(vectors, 4)
    centred = plain - plain.mean(axis=0)
    values, base = np.linalg.eigh(centred.T @ centred / 400)
    assert model.fitted.n == 400 and (model.fitted.sums == plain.sum(axis=0)).all() and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    for r in model.apply(vectors).collect():
        own = (plain[r.id if r.id < 900 else 7] - plain.mean(axis=0)) @ base[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r.whitened), np.abs(own), atol=1e-8)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [3.0, 1.0], 0), (2, None, 0), (3, [None, 1.0], 0), (4, [nan, 1.0], 0),
            (5, [inf, 1.0], 0), (6, [], 0), (7, [1.0, 2.0, 3.0], 0), (8, [5.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, vector int")
    vectors = whitening.complete_vectors(table)
    assert sorted(r.id or 0 for r in vectors.collect()) == [0, 1, 1, 8]
    model = whitening.fit(vectors, 16)
    assert model.fitted.n == 3 and len(model.values) == 1 + (abs(np.linalg.det(model.fitted.covariance)) > 1e-9)
    for few in (table.limit(0), table.filter("vec_id = 1")):
        model = whitening.fit(whitening.complete_vectors(few))
        assert len(model.values) == 0 and [r.whitened for r in model.apply(whitening.complete_vectors(few)).collect()] == [[]] * few.count()
