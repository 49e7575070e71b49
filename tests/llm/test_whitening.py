"""Components equal a dense eigendecomposition, and whitened vectors have unit covariance."""

from __future__ import annotations

import numpy as np
import pytest

from wreckon.llm.whitening import fit_whitening, identity_error, leading_eigenvectors, usable_vectors, whitening_report


@pytest.mark.parametrize("size, count", [(64, 32), (200, 12), (6, 6), (5, 32), (1, 1)])
def test_solver_matches_dense_eigenvectors(size, count):
    rows = np.random.default_rng(size).standard_normal((500, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / 500
    values, vectors = leading_eigenvectors(lambda x: matrix @ x, size, count)
    want, dense = np.linalg.eigh(matrix)
    want, dense = want[::-1][:count], dense[:, ::-1][:, :count]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(np.abs((vectors * dense).sum(axis=0)), 1, atol=1e-9)


def test_repeated_and_zero_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))[0]
    matrix = turn @ np.diag([3.0] * 10 + [1.0] * 10 + [0.0] * 20) @ turn.T
    values, vectors = leading_eigenvectors(lambda x: matrix @ x, 40, 25)
    assert np.allclose(values, [3] * 10 + [1] * 10 + [0] * 5, atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((300, 8)) @ rng.standard_normal((8, 8)) + 50
    rows[:, 7] = rows[:, 6]  # one direction has no variance
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<double>")
    fitted = fit_whitening(vectors, components=8)
    assert (fitted.count, len(fitted.variances)) == (300, 7)
    assert fitted.total_variance == pytest.approx(rows.var(axis=0).sum())
    whitened = fitted.apply(vectors)
    assert identity_error(whitened, "whitened", 7) < 1e-10
    got = np.array([r.whitened for r in whitened.orderBy("vec_id").collect()])
    want = (rows - rows.mean(axis=0)) @ fitted.components / np.sqrt(fitted.variances)
    assert np.allclose(got, want)


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, []), (7, [1.0]), (8, [3.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert sorted(r.vec_id for r in usable_vectors(table, "vector").collect()) == [1, 8]


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25], 1)], [(i, [0.5, 0.25], None) for i in range(5)], [(1, None, 2)]])
def test_report_without_variance_is_empty(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    report = whitening_report(spark, str(tmp_path))
    assert report.count() == 0
    assert dict(report.dtypes)["explained"] == "double"


def test_report_matches_dense_arithmetic(spark, tmp_path):
    rows = np.random.default_rng(4).standard_normal((120, 5)).astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, whitened string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = np.floor(rows.astype(float) * 64).astype(np.int64)
    deviation = np.square(120 * steps - steps.sum(axis=0)).sum(axis=1)
    got = whitening_report(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert [r.deviation for r in got] == np.repeat(deviation, 5).tolist()
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    assert np.allclose([r.explained for r in got[:5]], values / values.sum())
    assert got[0].identity_error < 1e-10 and got[0].n == 120
