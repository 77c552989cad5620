"""Columns without spread, solvers that fail, vectors that are not finite, and few distinct points."""

import numpy as np
import pandas as pd
import pytest

from pixelfold.operators import audit, clustering, reduce


def test_outlier_in_a_constant_column(spark):
    rows = [(f"p{i}", "l", 0.0) for i in range(50)] + [("bad", "l", -12345.678)]
    assert [row.path for row in audit.score_outliers(spark.createDataFrame(rows, "path string, label string, pca_0 double")).collect()] == ["bad"]


def test_components_without_the_full_solver(monkeypatch):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(8, 8)))[0]
    cov = basis @ np.diag([9.0, 7, 5, 3, 1, 0.5, 0.2, 0.1]) @ basis.T
    want = reduce.decompose(cov, 4)

    def fail(_):
        raise np.linalg.LinAlgError("made to fail")

    monkeypatch.setattr(np.linalg, "eigh", fail)
    got = reduce.decompose(cov, 4)
    assert got.k < 4 or got.tries > 1
    np.testing.assert_allclose(got.loadings, want.loadings[:, : got.k], atol=1e-6)
    np.testing.assert_allclose(got.ratios, want.ratios[: got.k], atol=1e-9)


@pytest.mark.parametrize("vector", [[1.0, float("nan")], [1.0, 2.0, 3.0]])
def test_projection_refuses_unusable_vectors(vector):
    project = reduce.project_fn("features", np.ones((2, 1)), ["path"])
    with pytest.raises(reduce.UnusableVectors):
        list(project([pd.DataFrame({"path": ["a"], "features": [vector]})]))


@pytest.mark.parametrize(("distinct", "copies"), [(3, 400), (12, 1), (10, 30)])
def test_clusters_fall_short_only_of_distinct_points(spark, distinct, copies):
    rows = [(f"{i}-{j}", "l", [float(i), float(i * i)]) for i in range(distinct) for j in range(copies)]
    found = clustering.kmeans(spark.createDataFrame(rows, "id string, label string, vec array<double>"))
    assert found.select("cluster").distinct().count() == min(10, distinct)
