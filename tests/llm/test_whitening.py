"""Whitening against numpy's eigenvectors and exact integer sums."""

import math

import numpy as np
import pytest

from trapline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component int, n long, whitened double"


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 1, 2, 3.0) for i, v in enumerate(vectors)], SCHEMA)


def random_vectors(n, d, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) / 8).astype(np.float32).tolist()


@pytest.mark.parametrize("d", [1, 2, 5, 9])
def test_polynomial_is_exact_for_small_matrices(spark, d):
    a = np.random.default_rng(d).integers(-50, 50, (d + 3, d)).astype(object)
    matrix = a.T @ a
    got = whitening.characteristic_polynomial(spark, matrix)
    # At d + 1 places the polynomial must equal the determinant, here by fraction-free elimination.
    for x in range(-1, d):
        m, sign, last = [[int(x * (i == j) - matrix[i, j]) for j in range(d)] for i in range(d)], 1, 1
        for k in range(d - 1):
            if not m[k][k]:
                swap = next(i for i in range(k + 1, d) if m[i][k])
                m[k], m[swap], sign = m[swap], m[k], -sign
            for i in range(k + 1, d):
                for j in range(k + 1, d):
                    m[i][j] = (m[i][j] * m[k][k] - m[i][k] * m[k][j]) // last
            last = m[k][k]
        assert sum(c * x ** i for i, c in enumerate(got)) == sign * m[-1][-1]


def test_repeated_and_zero_eigenvalues():
    polynomial = np.array([1], object)
    for root in (5, 5, 5, 2, 0, 0):
        polynomial = np.convolve(polynomial, [-root, 1])
    roots = whitening.largest_roots([int(c) for c in polynomial], 8)
    assert [r / 2 ** whitening.POINT for r in roots] == pytest.approx([5, 5, 5, 2])
    vectors = whitening.components(np.diag([5, 2, 5, 0, 5, 0]).astype(object), roots)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-15)


def test_job_equals_direct_calculation(spark, tmp_path):
    vectors = random_vectors(300, 12) + [None, [], [1.0] * 3, [float("nan")] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11]
    rows = embeddings(spark, vectors)
    rows = rows.union(rows.filter("vec_id < 3"))
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array(vectors[:300] + vectors[:3], float) * 1024).astype(np.int64) + whitening.OFFSET
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    deviations = {i: int(((n * row - sums) ** 2).sum()) for i, row in enumerate(x[:300])}
    for r in got:
        k = -r["component"]
        assert r["deviation"] == deviations[r["vec_id"]]
        assert abs(r["whitened"]) == pytest.approx(abs(centred[r["vec_id"]] @ parts[:, k]) / math.sqrt(values[k]), abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum()) and r["identity_error"] < 1e-9


def test_large_entries_stay_exact():
    rows = np.array([[(1 << 43) - 1, -(1 << 43)], [-3, 70_000], [0, -1]])
    assert (whitening.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_that_do_not_vary_have_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whiten_embeddings(spark, str(tmp_path)).count() == 0
