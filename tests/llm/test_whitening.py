"""Whitening against numpy's own eigenvectors, and exact whole-number sums."""

import math

import numpy as np
import pytest

from codetally.llm import whitening as W
from codetally.session import new_work_dir


@pytest.mark.parametrize("values", [
    [3.0, 2.0, 1.0], [5.0], [1.0, 1.0, 1.0], [2.0, 2.0, 1.0, 0.0, 0.0], [1e6, 1.0, 1e-3], list(range(64)), [0.0, 0.0],
])
def test_eigen(values):
    r = np.random.default_rng(len(values))
    q, _ = np.linalg.qr(r.standard_normal((len(values),) * 2))
    a = (q * values) @ q.T
    found, vectors = W.eigen((a + a.T) / 2)
    size = max(values) + 1e-300
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=2e-13 * size)


def test_eigen_of_matrices_with_shifts_on_eigenvalues():
    for a in ([[0, 1, 0], [1, 0, 0], [0, 0, 0]], [[1, 1], [1, 1]], [[0, 1], [1, 0]], np.kron(np.eye(3), [[2, 1], [1, 2]])):
        a = np.array(a, float)
        found, vectors = W.eigen(a)
        assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], atol=1e-14)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-14)


def check(rows, got):
    x = {}
    for i, v in rows:
        if v and all(c is not None and math.isfinite(c) for c in v):
            x.setdefault(i, []).append([math.floor(64 * float(c)) + 1_000_000 for c in v])
    fit = sorted({tuple(v) for vs in x.values() for v in vs})
    n, d = len(fit), len(fit[0])
    sums = [sum(v[j] for v in fit) for j in range(d)]
    centred = np.array([[(n * v[j] - sums[j]) / n for j in range(d)] for v in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = min(16, d)
    assert len(got) == sum(map(len, x.values())) * used
    signs = {}
    for r in got:
        candidates = x[r.vec_id]
        j = r.component - 1
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[j] / values.sum(), rel=1e-9)
        errors = []
        for v in candidates:
            if r.deviation == sum((n * v[k] - sums[k]) ** 2 for k in range(d)):
                y = np.array([(n * v[k] - sums[k]) / n for k in range(d)]) @ vectors[:, j] / math.sqrt(values[j])
                if abs(y) > 1e-6:
                    signs.setdefault(j, math.copysign(1, y * r.whitened))
                errors.append(abs(r.whitened - signs.get(j, 1) * y))
        assert errors and min(errors) < 1e-7


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(rows, W.whitened_embeddings(spark, folder).collect())


def test_odd_vectors(spark, tmp_path):
    r = np.random.default_rng(2)
    rows = [(i, [float(np.float32(c)) for c in r.standard_normal(3) * (1, 5, 0.3)]) for i in range(60)]
    rows += [(3, rows[3][1]), (3, rows[4][1]), (80, rows[5][1])] * 20  # repeated rows and ids
    rows += [(90, None), (91, [None, 1.0, 2.0]), (92, [math.nan] * 3), (93, [math.inf, 0.0, 0.0]), (94, [])]
    spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>").selectExpr("*", "1 AS id", "2 AS vector").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    check(rows, W.whitened_embeddings(spark, str(tmp_path)).collect())


def test_tables_without_variance(spark):
    def rows(data):
        df = spark.createDataFrame(data, "id BIGINT, vector ARRAY<BIGINT>")
        return W.whiten(df, new_work_dir(spark, "t")).orderBy("id", "component").collect()

    assert rows([]) == [] and rows([(1, None), (2, [])]) == [] and rows([(1, [5, 6]), (2, [5, 6])]) == []
    # One direction only; another length; a huge entry, whose deviation does not fit.
    got = rows([(1, [0, 4]), (2, [2, 4]), (None, [7]), (4, [9]), (5, [0, 0, 0]), (6, [1 << 62, 0, 0])])
    assert [(r.id, r.component, r.n, r.deviation, abs(r.whitened)) for r in got] == [
        (None, 1, 2, 4, 1.0), (1, 1, 2, 4, 1.0), (2, 1, 2, 4, 1.0), (4, 1, 2, 4, 1.0), (5, 1, 2, None, 1.0), (6, 1, 2, None, 1.0)]
