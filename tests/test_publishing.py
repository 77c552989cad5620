"""Published tables, listings by tasks, clean collections and photo streams on small made-up inputs."""

import os
import shutil
import tempfile

import numpy as np

from pixelfold.functions import codecs
from pixelfold.operators import clustering
from pixelfold.plans import cleaning, publishing
from pixelfold.sources import versioned


def _scores(spark, *values):
    return spark.createDataFrame([(f"a/{k}", "a", v, 1.0) for k, v in enumerate(values)], "path string, label string, pca_0 double, pca_1 double")


def _current(spark, root):
    return sorted(row.pca_0 for row in versioned.read_current(spark, root).collect())


def test_only_sound_tables_are_published_and_old_ones_go(spark):
    root = tempfile.mkdtemp(prefix="pixelfold-published-")
    publisher = publishing.Publisher(spark, root)
    publisher.publish(_scores(spark, 1.0))
    publisher.publish(_scores(spark, 5.0, float("nan")))
    publisher.publish(_scores(spark))
    assert _current(spark, root) == [1.0]
    publisher.publish(_scores(spark, 2.0, 3.0))
    publisher.publish(_scores(spark, 4.0))
    assert _current(spark, root) == [4.0]
    assert [tuple(row) for row in publisher.report().orderBy("attempt").collect()] == [
        (1, 1, 0, 0, True, False), (2, 2, 1, 0, False, False), (3, 0, 0, 0, False, False), (4, 2, 0, 0, True, True), (5, 1, 0, 0, True, True)
    ]
    versioned.write_draft(_scores(spark, 9.0), root)  # an attempt that stopped before its audit
    publisher.undo()
    assert _current(spark, root) == [2.0, 3.0]


def test_every_distinct_image_is_kept_once(spark):
    picture = [codecs.encode_png(np.full((4, 4, 3), shade, dtype=np.uint8)) for shade in range(4)]
    rows = [
        ("T/Fig 1/2.jpg", picture[0]), ("T/fig  1/1.jpg", picture[0]), ("T/Fig 1/3.jpg", picture[1]), ("T/Kiwi/3.jpg", picture[1]),
        ("T/Kiwi/4.jpg", picture[2]), ("T/Kiwi/5.jpg", picture[2][:-9]), ("6.jpg", picture[3]), ("T/Kiwi/7.jpg", picture[3]), ("T/Kiwi/8.jpg", picture[2]),
    ]
    listed = spark.createDataFrame([(path, path.split("/")[-2] if "/" in path else None, content) for path, content in rows], "path string, label string, content binary")
    root = tempfile.mkdtemp(prefix="pixelfold-clean-")
    found = {row.path: (row.category, row.status, row.kept_path) for row in cleaning.clean_collection(listed, root).collect()}
    assert found == {
        "T/Fig 1/2.jpg": ("fig 1", "kept", "T/Fig 1/2.jpg"), "T/fig  1/1.jpg": ("fig 1", "copy", "T/Fig 1/2.jpg"),
        "T/Fig 1/3.jpg": ("fig 1", "conflict", None), "T/Kiwi/3.jpg": ("kiwi", "conflict", None),
        "T/Kiwi/4.jpg": ("kiwi", "kept", "T/Kiwi/4.jpg"), "T/Kiwi/8.jpg": ("kiwi", "copy", "T/Kiwi/4.jpg"), "T/Kiwi/5.jpg": ("kiwi", "invalid", None),
        "6.jpg": (None, "conflict", None), "T/Kiwi/7.jpg": ("kiwi", "conflict", None),
    }
    clean = {row.path: bytes(row.content) for row in versioned.read_current(spark, f"{root}/clean").collect()}
    assert clean == {"T/Fig 1/2.jpg": picture[0], "T/Kiwi/4.jpg": picture[2]}
    assert versioned.read_current(spark, f"{root}/aside").count() == 7


def test_clusters_of_few_distinct_vectors(spark):
    vectors = [[0.1, 0.7, 1e3], [0.3, 0.2, 1e3 / 3]]
    items = spark.createDataFrame([(f"{k}", "a", vectors[k % 2]) for k in range(6)], "id string, label string, vec array<double>")
    found = clustering.kmeans(items, k=5).collect()
    assert len({row.cluster for row in found}) == 2 and max(row.distance for row in found) < 1e-9
