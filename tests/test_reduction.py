import os

import numpy as np
import pytest

import numpy_reduce as ref
from pixelfold.operators import reduce
from pixelfold.plans import reduction


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected(tables):
    return ref.fit(ref.sample(ref.load_features(tables)))


def test_explained_variance(spark, tables, expected):
    got = sorted(reduction.explained_variance_job(spark, tables).collect())
    k = expected["k"]
    assert [r.component for r in got] == list(range(k))
    np.testing.assert_allclose([r.ratio for r in got], expected["ratios"][:k], rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose([r.cumulative for r in got], np.cumsum(expected["ratios"][:k]), rtol=1e-6, atol=1e-9)


def test_loadings_and_scores(spark, tables, expected):
    k = expected["k"]
    rows = reduction.pca_loadings_job(spark, tables).collect()
    w = np.zeros((1280, k))
    for r in rows:
        w[r.dim, r.component] = r.loading
    gaps = np.abs(np.diff(expected["ratios"][: k + 1]))
    stable = [j for j in range(k) if (j == 0 or gaps[j - 1] > 1e-6) and gaps[j] > 1e-6]
    np.testing.assert_allclose(w[:, stable], expected["w"][:, stable], atol=1e-6)
    np.testing.assert_allclose(w.T @ w, np.eye(k), atol=1e-8)
    scores = reduction.reduce_features_job(spark, tables).collect()
    got = {(r.path, r.component): r.score for r in scores}
    want = expected["z"] @ expected["w"]
    assert len(got) == len(expected["paths"]) * k
    for i, p in enumerate(expected["paths"]):
        for j in stable:
            assert abs(got[(p, j)] - want[i, j]) < 1e-6


def test_scaler_stats(spark, tables):
    rows = ref.load_features(tables)
    x = np.array([np.asarray(r["features"], dtype=np.float64) for r in rows if r["features"] is not None])
    got = sorted(reduction.scaler_stats_job(spark, tables).collect())
    np.testing.assert_allclose([r.std for r in got], x.std(axis=0, ddof=1), rtol=1e-9, atol=1e-12)


def test_feasible_k(spark, tables, expected):
    row = reduction.feasible_k_job(spark, tables).collect()[0]
    assert row.n_valid == len(expected["paths"]) and row.d == 1280 and row.k_requested == 128
    assert row.k_effective == expected["k"]


def test_components_for_variance(spark, tables, expected):
    row = reduction.components_for_variance_job(spark, tables).collect()[0]
    cum = np.cumsum(expected["ratios"])
    j = int(np.flatnonzero(cum >= 0.9 - 1e-12)[0]) + 1
    assert row.k_needed == j
    assert abs(row.retained - cum[j - 1]) < 1e-6
    assert abs(row.retained_at_k - cum[expected["k"] - 1]) < 1e-6


def test_reconstruction_errors(spark, tables, expected):
    got = {r.path: (r.error, r.relative) for r in reduction.reconstruction_errors_job(spark, tables).collect()}
    z, w = expected["z"], expected["w"]
    r = z - (z @ w) @ w.T
    for i, p in enumerate(expected["paths"]):
        err = float(r[i] @ r[i])
        assert abs(got[p][0] - err) < 1e-6 * max(1.0, float(z[i] @ z[i]))


def test_pca_scores_full_table(spark, tables):
    full = ref.fit(ref.load_features(tables))
    got = {(r.path, r.component): r.score for r in reduction.pca_scores_job(spark, tables).collect()}
    want = full["z"] @ full["w"]
    assert len(got) == len(full["paths"]) * full["k"]
    i = 0
    assert abs(got[(full["paths"][i], 0)] - want[i, 0]) < 1e-6


def test_retry_sequence():
    assert reduce.retry_sequence(128) == [128, 112, 96, 80, 64, 48, 36, 27, 21, 16, 12, 9, 7, 6, 5, 4, 3, 2, 1]


def test_fallback_reports_k_used():
    calls = []

    def fit(k):
        calls.append(k)
        if k > 64:
            raise RuntimeError("solver failed")
        return "model"

    assert reduce.fit_with_fallback(fit, 128) == ("model", 64, 5)
    with pytest.raises(RuntimeError):
        reduce.fit_with_fallback(lambda k: (_ for _ in ()).throw(RuntimeError("no")), 128)


def test_constant_dimension_and_uncentred(spark):
    df = spark.createDataFrame(
        [("a", "l", [1.0, 2.0, 7.0]), ("b", "l", [2.0, 4.0, 7.0]), ("c", "l", [3.0, 6.0, 7.0])],
        "path string, label string, features array<float>",
    )
    fit = reduction.fit_reduction(df, k=1, d=3)
    got = {r.path: r.scores[0] for r in reduction.apply_reduction(df, fit).collect()}
    np.testing.assert_allclose([got["a"], got["b"], got["c"]], [1.414214, 2.828427, 4.242641], atol=1e-6)
    assert abs(float(fit.comps.ratios[0]) - 1.0) < 1e-9


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", "l", [1.0, 2.0])],
        [("a", "l", [1.0, 2.0]), ("b", "l", [1.0, float("nan")])],
        [("a", "l", [1.0, 2.0]), ("b", "l", [1.0])],
    ],
)
def test_unusable_inputs_fail(spark, rows):
    df = spark.createDataFrame(rows, "path string, label string, features array<float>")
    with pytest.raises(reduce.UnusableVectors):
        reduction.fit_reduction(df, k=1, d=2)


def test_identical_rows_fail(spark):
    df = spark.createDataFrame([("a", "l", [1.0, 2.0]), ("b", "l", [1.0, 2.0])], "path string, label string, features array<float>")
    with pytest.raises(Exception):
        reduction.fit_reduction(df, k=1, d=2)


def test_scale_features_matches_numpy(spark, tables):
    rows = ref.load_features(tables)
    valid = [r for r in rows if r["features"] is not None]
    x = np.array([np.asarray(r["features"], dtype=np.float32).astype(np.float64) for r in valid])
    std = x.std(axis=0, ddof=1)
    want = np.where(std > 0, x / np.where(std > 0, std, 1), 0.0)
    got = {r.path: np.array(r.scaled) for r in reduction.scale_features_job(spark, tables).collect()}
    assert len(got) == len(valid)
    for i, r in enumerate(valid[:10]):
        np.testing.assert_allclose(got[r["path"]], want[i], rtol=1e-9, atol=1e-12)


def test_project_all_scores_every_valid_path(spark, tables, expected):
    rows = ref.load_features(tables)
    valid = [r for r in rows if r["features"] is not None]
    x = np.array([np.asarray(r["features"], dtype=np.float32).astype(np.float64) for r in valid])
    sample = {p: i for i, p in enumerate(expected["paths"])}
    got = {(r.path, r.component): r.score for r in reduction.project_all_features_job(spark, tables).collect()}
    assert len(got) == len(valid) * expected["k"]
    z = np.where(expected["std"] > 0, x / np.where(expected["std"] > 0, expected["std"], 1), 0.0)
    want = z @ expected["w"]
    for i, r in enumerate(valid):
        assert abs(got[(r["path"], 0)] - want[i, 0]) < 1e-6
    assert sample


def test_moment_merge_matches_numpy_for_any_split():
    rng = np.random.default_rng(11)
    x = rng.standard_normal((57, 6)) * 3 + 100
    for cuts in ([0, 57], [0, 1, 57], [0, 20, 21, 40, 57], list(range(0, 58, 4)) + [57]):
        acc = None
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = x[a:b]
            if len(part) == 0:
                continue
            mean = part.mean(axis=0)
            acc = reduce._merge(acc, (len(part), mean, (part - mean).T @ (part - mean), 0, 0))
        m = reduce.Moments(acc[0], acc[1], acc[2])
        np.testing.assert_allclose(m.scatter / (m.n - 1), np.cov(x, rowvar=False), rtol=1e-10, atol=1e-10)
        np.testing.assert_allclose(m.std, x.std(axis=0, ddof=1), rtol=1e-12)


def test_fit_does_not_depend_on_partitioning(spark, tables):
    rows = reduction.materialize(reduction.sampled_rows(reduction.read_features(spark, tables)))
    one = reduction.fit_reduction(rows.repartition(1))
    many = reduction.fit_reduction(rows.repartition(7))
    np.testing.assert_allclose(one.std, many.std, rtol=1e-10, atol=1e-12)
    np.testing.assert_allclose(one.comps.ratios, many.comps.ratios, rtol=1e-8, atol=1e-12)
