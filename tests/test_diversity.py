import numpy as np
import pytest

from pixelfold.operators import neighbors
from pixelfold.operators.reduce import UnusableVectors
from pixelfold.plans import diversity
from pixelfold.plans.reduction import read_features

SCHEMA = "path string, label string, features array<float>"


def _expected(rows: list[tuple], n: int) -> dict:
    """The same choice, one image after the other over all images of a label."""
    labels: dict = {}
    for path, label, vector in rows:
        if vector is not None:
            labels.setdefault(label, {})[path] = np.float64(np.float32(vector))
    found = {}
    for label, images in labels.items():
        chosen = [min(images)]
        found[chosen[0]] = (label, 1, None)
        while len(chosen) < n:
            gaps = {path: min(round(float(np.sqrt(((v - images[c]) ** 2).sum())), 9) for c in chosen) for path, v in images.items()}
            path = min(gaps, key=lambda path: (-gaps[path], path))
            if gaps[path] == 0:
                break
            chosen.append(path)
            found[path] = (label, len(chosen), gaps[path])
    return found


def _check(got: list, want: dict) -> None:
    assert len(got) == len(want)
    for r in got:
        label, rank, gap = want[r.path]
        assert (r.label, r.rank) == (label, rank)
        assert r.gap == (gap if gap is None else pytest.approx(gap, abs=2e-9))


@pytest.mark.parametrize(("pool", "block_bytes"), [(500, neighbors.BROADCAST_BYTES), (6, 700)])
def test_same_choice_as_one_image_after_the_other(spark, monkeypatch, pool, block_bytes):
    """Made-up vectors: few distinct values, so that many gaps tie and many images are equal."""
    monkeypatch.setattr(neighbors, "BROADCAST_BYTES", block_bytes)
    random = np.random.default_rng(5)
    rows = []
    for label, number, values in (("a", 60, 4), ("b ", 25, 9), ("é", 9, 1), ("one", 1, 3)):
        for at in range(number):
            vector = None if at % 10 == 9 else [float(x) for x in random.integers(0, values, size=3)]
            rows.append((f"t/{label}/{at}_100.jpg", label, vector))
    frame = spark.createDataFrame(rows + rows[::7], SCHEMA)
    _check(diversity.diverse_sample(frame, n=12, d=3, pool=pool).collect(), _expected(rows, 12))


def test_empty_table_and_unusable_vectors(spark):
    frame = spark.createDataFrame([("t/a/1", "a", [1.0, 2.0]), ("t/a/2", None, [2.0, 5.0]), ("t/a/3", "a", None)], SCHEMA)
    assert [tuple(r) for r in diversity.diverse_sample(frame, d=2).collect()] == [("t/a/1", "a", 1, None)]
    assert diversity.diverse_sample(frame.limit(0), d=2).columns == ["path", "label", "rank", "gap"]
    assert diversity.diverse_sample(frame.limit(0), d=2).isEmpty()
    for bad in ([1.0], [1.0, float("nan")], [float("inf"), 0.0]):
        with pytest.raises(UnusableVectors):
            diversity.diverse_sample(spark.createDataFrame([("t/a/4", "a", bad)], SCHEMA), d=2)


def test_over_the_feature_table(spark, tables_dir):
    rows = [tuple(r) for r in read_features(spark, tables_dir).select("path", "label", "features").collect()]
    _check(diversity.diverse_sample_job(spark, tables_dir).collect(), _expected(rows, 45))
