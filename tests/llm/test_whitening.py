"""Whitened embeddings against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.whitening import eigenpairs, fit_whitening, intervals, on_grid, usable, whiten

SCHEMA = "vec_id long, whitened string, v array<float>"


def solved(matrix, wanted):
    pairs = [eigenpairs(matrix, *part) for part in intervals(matrix, wanted)]
    return np.concatenate([v for v, _ in pairs])[:wanted], np.concatenate([u.T for _, u in pairs])[:wanted]


@pytest.mark.parametrize("spectrum", [
    np.arange(40.0, 0, -1), np.r_[1e6, 1e3, np.linspace(5, 4.9, 60)], np.r_[9.0, 9, 9, 9, 9, 9, 9, 9, 9, 9, 2, 1, 0, 0],
    np.geomspace(1e8, 1, 30), np.array([3.0]), np.array([5.0, 0.0]),
])
def test_components_equal_a_full_decomposition(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, axes = solved(matrix, 12)
    assert len(values) == min(12, (spectrum > 0).sum())
    assert np.abs(values - spectrum[: len(values)]).max() < 1e-12 * spectrum[0]
    assert np.abs(axes @ axes.T - np.eye(len(axes))).max() < 1e-8
    assert np.abs(matrix @ axes.T - axes.T * values).max() < 1e-12 * spectrum[0]


def vectors(spark, rows):
    """Made-up embeddings; a column of the table has the name of the result."""
    return spark.createDataFrame([(k, "clash", row) for k, row in enumerate(rows)], SCHEMA)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((300, 12)) * np.linspace(3, 1, 12) + 5).astype(np.float32).tolist()
    odd = [None, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("-inf"), *rows[0][1:]], [1.0], []]
    grid = usable(vectors(spark, rows + rows[:50] + odd), "v").withColumn("v", on_grid(F.col("v"), 64, 1000))
    model, error = fit_whitening(grid.select("vec_id", "v"), "v", 5)
    found = whiten(grid.select("vec_id", "v"), "v", model, "w").orderBy("vec_id").toPandas()
    w = np.array(found["w"].tolist())
    x = np.floor(64 * np.array(rows, np.float64))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 300 and len(w) == 350 and error < 1e-10
    assert np.abs(np.cov(w[:300].T, bias=True) - np.eye(5)).max() < 1e-10
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(np.abs(w[:300]) - np.abs(expected)).max() < 1e-9


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [None]])
def test_without_variance_there_are_no_components(spark, rows):
    grid = usable(vectors(spark, rows), "v").select("vec_id", on_grid(F.col("v"), 64, 0).alias("v"))
    model, error = fit_whitening(grid, "v", 3)
    assert [r.w for r in whiten(grid, "v", model, "w").collect()] == [[]] * sum(r is not None for r in rows)
    assert error == 0 and not len(model.variances)


def test_huge_entries_stay_in_range(spark):
    row = vectors(spark, [[3e38, -3e38, 0.5]]).select(on_grid(F.col("v"), 64, 7)).first()
    assert row[0] == [2**30 + 7, -(2**30) + 7, 39]
