import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixelfold.operators import neighbors
from pixelfold.plans import analytics


def _valid_rows(tables):
    rows = pq.read_table(f"{tables}/image_scores.parquet").to_pylist()
    out = []
    for r in rows:
        v = [r[f"pca_{i}"] for i in range(128)]
        if all(x is not None and not np.isnan(x) for x in v):
            out.append((r["path"], r["label"], np.array(v)))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def valid(tables):
    return _valid_rows(tables)


def _centroids(valid):
    by = {}
    for p, label, v in valid:
        by.setdefault(label, []).append(v)
    return {label: np.mean(vs, axis=0) for label, vs in by.items()}


def test_label_centroids(spark, tables, valid):
    got = {(r.label, r.component): (r.n, r.mean) for r in analytics.label_centroids_job(spark, tables).collect()}
    cents = _centroids(valid)
    counts = {}
    for _, label, _ in valid:
        counts[label] = counts.get(label, 0) + 1
    assert len(got) == 128 * len(cents)
    for label, c in cents.items():
        for j in (0, 5, 127):
            n, m = got[(label, j)]
            assert n == counts[label] and abs(m - c[j]) < 1e-9 * max(1, abs(c[j]))


def test_nearest_centroid_and_confusion(spark, tables, valid):
    cents = _centroids(valid)
    labels = sorted(cents)
    mat = np.array([cents[l] for l in labels])
    got = {r.path: (r.predicted, r.distance) for r in analytics.nearest_centroid_labels_job(spark, tables).collect()}
    confusion = {}
    for p, label, v in valid:
        d = np.sqrt(((mat - v) ** 2).sum(axis=1))
        j = int(np.argmin(np.round(d, 9)))
        assert got[p][0] == labels[j] and abs(got[p][1] - d[j]) < 1e-6
        confusion[(label, labels[j])] = confusion.get((label, labels[j]), 0) + 1
    conf = {(r.label, r.predicted): r.n for r in analytics.centroid_confusion_job(spark, tables).collect()}
    assert conf == confusion


def _exact_knn(valid, k=5):
    ids = [p for p, _, _ in valid]
    x = np.array([v for _, _, v in valid])
    out = {}
    for i, p in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (round(float(d[j]), 9), ids[j].encode()))
        out[p] = [(ids[j], d[j]) for j in order[:k]]
    return out


def test_nearest_images_exact(spark, tables, valid):
    want = _exact_knn(valid)
    got = {}
    for r in analytics.nearest_images_job(spark, tables).collect():
        got.setdefault(r.path, []).append((r.rank, r.neighbor, r.distance))
    assert set(got) == set(want)
    for p, items in got.items():
        items.sort()
        assert [nb for _, nb, _ in items] == [nb for nb, _ in want[p]], p
        assert all(abs(d - wd) < 1e-9 for (_, _, d), (_, wd) in zip(items, want[p]))


def test_knn_small_blocks_and_pivots(spark, tables, valid):
    """Tiny blocks force hot cells to split into many bounded tasks; results must not change."""
    items = spark.createDataFrame([(p, [float(x) for x in v]) for p, _, v in valid], "id string, vec array<double>")
    want = _exact_knn(valid, 3)
    got = {}
    for r in neighbors.knn(items, items, k=3, block_rows=4, max_pivots=3).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbor))
    for p, items_ in got.items():
        assert [nb for _, nb in sorted(items_)] == [nb for nb, _ in want[p]]


def test_approx_recall(spark, tables, valid):
    want = _exact_knn(valid)
    got = {}
    for r in analytics.approx_nearest_images_job(spark, tables).collect():
        got.setdefault(r.path, []).append(r)
    recall = []
    for p, exact in want.items():
        kth = exact[-1][1]
        rows = got.get(p, [])
        assert len({r.neighbor for r in rows}) == len(rows) and all(r.neighbor != p for r in rows)
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
        hits = sum(1 for r in rows if r.distance <= kth + 1e-9)
        recall.append(min(hits, len(exact)) / len(exact))
    assert np.mean(recall) >= 0.9


def test_classifier_quality(spark, tables, valid):
    rows = analytics.label_classifier_job(spark, tables).collect()
    by = {}
    for p, label, v in valid:
        by.setdefault(label, []).append((p, v))
    held, train = set(), {}
    for label, items in by.items():
        items.sort(key=lambda t: t[0].encode())
        for i, (p, v) in enumerate(items, start=1):
            if i % 5 == 0:
                held.add(p)
            else:
                train.setdefault(label, []).append(v)
    assert {r.path for r in rows} == held
    assert all(r.predicted in train for r in rows)
    if rows:
        labels = sorted(train)
        cents = np.array([np.mean(train[l], axis=0) for l in labels])
        vec = {p: v for p, _, v in valid}
        truth = {p: label for p, label, _ in valid}
        baseline = np.mean([labels[int(np.argmin(np.round(np.sqrt(((cents - vec[r.path]) ** 2).sum(axis=1)), 9)))] == truth[r.path] for r in rows])
        accuracy = np.mean([r.predicted == r.label for r in rows])
        assert accuracy >= baseline - 0.02


def test_cluster_laws(spark, tables, valid):
    rows = analytics.cluster_scores_job(spark, tables).collect()
    x = {p: v for p, _, v in valid}
    assert {r.path for r in rows} == set(x)
    clusters = {}
    for r in rows:
        clusters.setdefault(r.cluster, []).append(x[r.path])
    assert set(clusters) == set(range(10))
    centres = {c: np.mean(vs, axis=0) for c, vs in clusters.items()}
    for r in rows:
        d = {c: np.sqrt(((x[r.path] - m) ** 2).sum()) for c, m in centres.items()}
        best = min(d.values())
        assert d[r.cluster] <= best * (1 + 1e-6) + 1e-9
        assert abs(r.distance - d[r.cluster]) < 1e-6 * max(1, d[r.cluster])
