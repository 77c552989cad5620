import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from duck_views import duck
from pixelfold.operators import catalog, features
from pixelfold.plans import maintenance
from pixelfold.session import new_folder
from pixelfold.sources import store, versioned


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_store_changes(spark, tables):
    assert_same_rows(maintenance.store_changes_job(spark, tables), duck(tables).execute(maintenance.STORE_CHANGES_SQL).fetchall())


def test_refresh_equals_listing_and_is_idempotent(spark, tables):
    got = maintenance.refresh_image_store_job(spark, tables)
    listed = duck(tables).execute(
        "SELECT path, string_split(path, '/')[-2], content FROM image_files WHERE ends_with(string_split(path, '/')[-1], '.jpg') "
        "AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.') AND length > 0"
    ).fetchall()
    assert_same_rows(got, listed)
    root = new_folder(spark, "store-again")
    versioned.write_version(got, root)
    tree = catalog.listed_files(spark.read.parquet(f"{tables}/image_files.parquet"))
    again = store.refresh_store(root, tree)
    assert_same_rows(again, listed)
    assert len(versioned.committed_versions(spark, root)) == 2


def test_uncommitted_version_is_invisible(spark, tables):
    root = new_folder(spark, "store-crash")
    first = versioned.write_version(spark.createDataFrame([("a", "l", b"x")], "path string, label string, content binary"), root)
    spark.createDataFrame([("b", "l", b"y")], "path string, label string, content binary").write.parquet(f"{root}/v-99999999999999999999-crashed")
    assert versioned.current_path(spark, root) == first
    assert [r.path for r in versioned.read_current(spark, root).collect()] == ["a"]


def test_compact_features(spark, tables):
    got = maintenance.compact_features_job(spark, tables)
    want = duck(tables).execute("SELECT DISTINCT path, label, features FROM image_features").fetchall()
    assert_same_rows(got, want)
    assert_same_rows(features.compact_features(got), want)


def test_feature_quarantine(spark, tables):
    assert_same_rows(maintenance.feature_quarantine_job(spark, tables), duck(tables).execute(features.QUARANTINE_SQL).fetchall())


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [("a", "l", None), ("b", "l", [1.0, 2.0]), ("c", "l", [1.0, float("nan")]), ("d", "l", [1.0, None]), ("e", "l", [1.0, 2.0])],
        "path string, label string, features array<float>",
    )
    usable, bad = features.split_quarantine(df, d=2)
    assert sorted(r.path for r in usable.collect()) == ["b", "e"]
    assert {r.path: (r.reason, r.n_values) for r in bad.collect()} == {"a": ("null", None), "c": ("non_finite", 2), "d": ("non_finite", 2)}
    longer = spark.createDataFrame([("f", "l", [1.0, 2.0, 3.0])], "path string, label string, features array<float>")
    assert features.split_quarantine(longer, d=2)[1].select("reason").first()[0] == "length"
    assert F is not None
