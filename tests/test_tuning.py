import numpy as np
import pytest

from pixelfold.operators import neighbors
from pixelfold.operators.reduce import UnusableVectors
from pixelfold.plans import tuning

SCHEMA = "path string, label string, features array<float>"


def _expected(rows: list[tuple], samples, components) -> dict:
    """The same measures, one image at a time."""
    labels: dict = {}
    for path, label, vector in sorted(set((p, g, None if v is None else tuple(v)) for p, g, v in rows), key=lambda row: row[0].encode()):
        labels.setdefault(label, []).append(vector)
    test = [(label, np.float64(v)) for label, own in labels.items() for v in own[4::5] if v is not None]
    found = {}
    for n in samples:
        train = [(label, np.float64(v)) for label, own in labels.items() for v in [v for at, v in enumerate(own) if at % 5 != 4][:n] if v is not None]
        matrix = np.array([v for _, v in train])
        std = matrix.std(axis=0, ddof=1)
        inverse = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
        mean = (matrix * inverse).mean(axis=0)
        _, _, axes = np.linalg.svd(matrix * inverse - mean, full_matrices=False)
        for k in components:
            used = max(1, min(k, matrix.shape[1], len(train) - 1))
            scores = {label: np.mean([(v * inverse - mean) @ axes[:used].T for own, v in train if own == label], axis=0) for label, _ in train}
            kept = total = right = 0
            for label, v in test:
                z = v * inverse - mean
                s = axes[:used] @ z
                kept, total = kept + s @ s, total + z @ z
                apart = {other: np.linalg.norm(s - centre) for other, centre in scores.items()}
                right += label in apart and apart[label] <= min(apart.values()) * (1 + 1e-6)
            found[n, k] = (len(train), len(test), used, kept / total if test else None, right / len(test) if test else None)
    return found


def _rows(seed: int = 3, d: int = 12) -> list[tuple]:
    """Made-up vectors around one centre per label, some missing, some rows written twice."""
    random = np.random.default_rng(seed)
    rows = []
    for label, number in (("a", 40), ("b", 23), ("c", 7), ("d", 1)):
        centre = random.normal(size=d)
        for at in range(number):
            vector = None if at % 11 == 10 else [float(x) for x in np.float32(centre + random.normal(size=d))]
            rows.append((f"t/{label}/{at}.jpg", label, vector))
    return rows + rows[::9]


@pytest.mark.parametrize("block_bytes", [neighbors.BROADCAST_BYTES, 200])
def test_measures_match_those_made_image_by_image(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(neighbors, "BROADCAST_BYTES", block_bytes)
    rows = _rows()
    got = tuning.tune_reduction(spark.createDataFrame(rows, SCHEMA), (2, 10), (3, 50), d=12).collect()
    want = _expected(rows, (2, 10), (3, 50))
    assert {(r.n, r.k) for r in got} == set(want)
    for r in got:
        assert (r.n_train, r.n_test, r.k_used) == want[r.n, r.k][:3]
        assert (r.retained, r.accuracy) == pytest.approx(want[r.n, r.k][3:], rel=1e-9)


def test_nothing_held_out_and_unusable_vectors(spark):
    few = spark.createDataFrame([("t/a/1", "a", [1.0, 2.0]), ("t/a/2", "a", [2.0, 5.0])], SCHEMA)
    row = tuning.tune_reduction(few, (5,), (1,), d=2).collect()[0]
    assert (row.n_train, row.n_test, row.retained, row.accuracy) == (2, 0, None, None)
    for bad in ([1.0], [1.0, float("nan")], [float("inf"), 0.0]):
        with pytest.raises(UnusableVectors):
            tuning.tune_reduction(few.union(spark.createDataFrame([("t/a/3", "a", bad)], SCHEMA)), (5,), (1,), d=2)
    with pytest.raises(UnusableVectors):
        tuning.tune_reduction(few.limit(0), (5,), (1,), d=2)


def test_over_the_feature_table(spark, tables_dir):
    rows = {(r.n, r.k): r for r in tuning.tune_reduction_job(spark, tables_dir).collect()}
    assert len(rows) == 9
    for (n, k), row in rows.items():
        assert row.n_test > 0 and row.k_used <= k and 0 < row.retained <= 1 + 1e-9 and 0 <= row.accuracy <= 1
        assert row.retained >= rows[n, 16].retained
