import pytest

from compare import assert_same_rows
from duck_views import duck
from pixelfold.operators import audit, catalog, validity
from pixelfold.plans import reports

DIRS = ["sf0.01", "odd"]


def _dir(data_root, name):
    import os

    return os.path.join(data_root, name)


CASES = [
    (reports.label_counts, catalog.LABEL_COUNTS_SQL),
    (reports.smallest_label, catalog.SMALLEST_LABEL_SQL),
    (reports.file_labels, catalog.FILE_LABELS_SQL),
    (reports.skipped_files, catalog.SKIPPED_FILES_SQL),
    (reports.tree_size_profile, catalog.TREE_SIZE_PROFILE_SQL),
    (reports.unfeaturized_files, catalog.UNFEATURIZED_FILES_SQL),
    (reports.duplicate_images, catalog.DUPLICATE_CONTENTS_SQL),
    (reports.sample_shortfall, catalog.SAMPLE_SHORTFALL_SQL),
    (reports.sample_images, catalog.SAMPLE_IMAGES_SQL),
    (reports.sample_summary, catalog.SAMPLE_SUMMARY_SQL),
    (reports.invalid_by_label, validity.INVALID_BY_LABEL_SQL),
    (reports.invalid_overall, validity.INVALID_OVERALL_SQL),
    (reports.worst_labels, validity.WORST_LABELS_SQL),
    (reports.sample_features, validity.SAMPLE_FEATURES_SQL),
    (reports.sample_invalid_by_label, validity.SAMPLE_INVALID_BY_LABEL_SQL),
    (reports.nan_counts, audit.nan_counts_sql()),
    (reports.nan_summary, audit.nan_summary_sql()),
    (reports.score_l1_norms, audit.score_l1_norms_sql()),
    (reports.zero_vector_count, audit.zero_vector_count_sql()),
    (reports.audit_scores, audit.audit_scores_sql()),
    (reports.score_column_stats, audit.score_column_stats_sql()),
]


@pytest.mark.parametrize("folder", DIRS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    tables = _dir(data_root, folder)
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows(job(spark, tables), expected)


@pytest.mark.parametrize("folder", DIRS)
def test_quantiles_within_rank_error(spark, data_root, folder):
    tables = _dir(data_root, folder)
    got = {r["column_name"]: r for r in reports.score_quantiles(spark, tables).collect()}
    con = duck(tables)
    for i in range(128):
        c = f"pca_{i}"
        values = sorted(
            v for (v,) in con.execute(f"SELECT {c} FROM image_scores WHERE {c} IS NOT NULL AND NOT {audit.is_nan_sql(c)}").fetchall()
        )
        n = len(values)
        for q, name in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            value = got[c][name]
            if n == 0:
                assert value is None
                continue
            import math

            target = max(1, math.ceil(q * n))
            ranks = [r + 1 for r, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (c, name, value)


def test_preview_format(spark, data_root):
    tables = _dir(data_root, "sf0.01")
    out = reports.preview_scores(spark, tables)
    assert out.columns == ["path", "label", "pca_0", "pca_1", "pca_2", "pca_3", "pca_4"]
    rows = out.collect()
    assert len(rows) == 3 and len({r.path for r in rows}) == 3
    df = spark.createDataFrame([("a", "x", 1234.5), ("b", "y", -12345.678), ("c", "z", None)], "path string, label string, pca_0 double")
    got = {r.path: r.pca_0 for r in audit.preview_scores(df, rows=5).collect()}
    assert got == {"a": "1,234.5000", "b": "-12,345.67", "c": None}


def test_preview_seed_repeats(spark, data_root):
    scores = reports.read(spark, _dir(data_root, "sf0.01"), "image_scores")
    a = [r.path for r in audit.preview_scores(scores, seed=7).collect()]
    b = [r.path for r in audit.preview_scores(scores, seed=7).collect()]
    assert sorted(a) == sorted(b)


def test_sampling_plans_group_limit(spark, data_root):
    plan = reports.sample_features(spark, _dir(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_sample_string_order_and_copies(spark):
    df = spark.createDataFrame(
        [("c/36_100.jpg", "c", None), ("c/100_100.jpg", "c", [1.0]), ("c/100_100.jpg", "c", [1.0])],
        "path string, label string, features array<float>",
    )
    got = validity.sample_features(df, n=1).collect()
    assert [r.path for r in got] == ["c/100_100.jpg"]


def test_label_rules(spark):
    df = spark.createDataFrame(
        [("Red Fruit 1/a.jpg", 1), ("x/deep/e.jpg", 1), ("a+b c/0.jpg", 1), ("a.jpg", 1), ("r/_h.jpg", 1), ("r/B.JPG", 1), ("r/e.jpg", 0)],
        "path string, length bigint",
    )
    got = {r.path: (r.label, r.listed) for r in catalog.file_labels(df).collect()}
    assert got["Red Fruit 1/a.jpg"] == ("Red Fruit 1", True)
    assert got["x/deep/e.jpg"] == ("deep", True)
    assert got["a+b c/0.jpg"] == ("a+b c", True)
    assert got["a.jpg"] == (None, True)
    assert got["r/_h.jpg"][1] is False and got["r/B.JPG"][1] is False and got["r/e.jpg"][1] is False
    reasons = {r.path: r.reason for r in catalog.skipped_files(df).collect()}
    assert reasons == {"r/_h.jpg": "hidden", "r/B.JPG": "pattern", "r/e.jpg": "empty"}


def test_worst_labels_empty_when_all_valid(spark):
    df = spark.createDataFrame([("a/1", "a", [1.0]), ("b/1", "b", [2.0])], "path string, label string, features array<float>")
    assert validity.worst_labels(validity.invalid_by_label(df)).count() == 0


def test_invalid_overall_empty(spark):
    df = spark.createDataFrame([], "path string, label string, features array<float>")
    assert [tuple(r) for r in validity.invalid_overall(df).collect()] == [(0, 0, None)]


def test_label_variants(spark):
    df = spark.createDataFrame(
        [("T/Crème/a.jpg", 1), ("T/Crème/b.jpg", 1), ("T/crème /c.jpg", 1), ("T/Other/d.jpg", 1), ("T/Pima  Cress/e.jpg", 1), ("T/pima cress/f.jpg", 1)],
        "path string, length bigint",
    )
    got = {r.label: (r.canonical, r.n_files) for r in catalog.label_variants(catalog.listed_files(df)).collect()}
    assert got == {
        "Crème": ("crème", 1),
        "Crème": ("crème", 1),
        "crème ": ("crème", 1),
        "Pima  Cress": ("pima cress", 1),
        "pima cress": ("pima cress", 1),
    }


def test_wide_l1_norm(spark):
    cols = [f"pca_{i}" for i in range(1280)]
    schema = "path string, label string, " + ", ".join(f"{c} double" for c in cols)
    rows = [("z", "l", *([0.0] * 1280)), ("n", "l", *([0.0] * 1279 + [float("nan")])), ("o", "l", *([1.0] * 1280))]
    df = spark.createDataFrame(rows, schema)
    got = audit.audit_scores(df).collect()[0]
    assert tuple(got) == (3, 1, 1)
    l1 = {r.path: r.l1 for r in audit.score_l1_norms(df).collect()}
    assert l1["z"] == 0.0 and l1["o"] == 1280.0


def test_row_count_and_label_cardinality(spark):
    df = spark.createDataFrame([("a/1.jpg", "a"), ("a/2.jpg", "a"), ("3.jpg", None), ("b/4.jpg", "b")], "path string, label string")
    assert catalog.row_count(df).collect()[0].n_rows == 4
    assert catalog.label_cardinality(df).collect()[0].n_labels == 3
    assert catalog.row_count(df.limit(0)).collect()[0].n_rows == 0


@pytest.mark.parametrize("folder", DIRS)
def test_payload_sample_equals_window_sample(spark, data_root, folder):
    from pixelfold.operators import sampling

    feats = reports.read(spark, _dir(data_root, folder), "image_features")
    window = sampling.first_n_per_group(feats, n=3, copies=True)
    light = sampling.first_n_with_payload(feats, n=3, copies=True)
    assert_same_rows(light.select("path", "label", "features"), [tuple(r) for r in window.select("path", "label", "features").collect()])
    shuffled = sampling.first_n_with_payload(feats, n=3, copies=True, broadcast_rows=0)
    assert_same_rows(shuffled.select("path", "label", "features"), [tuple(r) for r in window.select("path", "label", "features").collect()])


def test_score_outliers_flag_sentinels(spark, data_root):
    tables = _dir(data_root, "sf0.1")
    got = reports.score_outliers(spark, tables).collect()
    import pyarrow.parquet as pq

    t = pq.read_table(f"{tables}/image_scores.parquet").to_pandas()
    sentinel = set(t.loc[t["pca_0"] == -12345.678, "path"])
    flagged = {r.path for r in got if r.column_name == "pca_0"}
    assert sentinel and sentinel <= flagged
    for r in got:
        assert abs(r.value - r.median) > 10 * 1.4826 * r.mad > 0


def test_score_outliers_small_frame(spark):
    rows = [(f"p{i}", "l", float(i % 5)) for i in range(50)] + [("bad", "l", 1e6), ("nan", "l", float("nan")), ("null", "l", None)]
    df = spark.createDataFrame(rows, "path string, label string, pca_0 double")
    assert [r.path for r in audit.score_outliers(df).collect()] == ["bad"]


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_reports_do_not_depend_on_partitioning(spark, data_root, parts):
    tables = _dir(data_root, "sf0.01")
    files = reports.read(spark, tables, "image_files").select("path", "modification_time", "length").repartition(parts)
    feats = reports.read(spark, tables, "image_features").repartition(parts)
    scores = reports.read(spark, tables, "image_scores").repartition(parts)
    con = duck(tables)
    assert_same_rows(catalog.label_counts(catalog.listed_files(files)), con.execute(catalog.LABEL_COUNTS_SQL).fetchall())
    assert_same_rows(validity.invalid_by_label(feats), con.execute(validity.INVALID_BY_LABEL_SQL).fetchall())
    assert_same_rows(validity.sample_features(feats), con.execute(validity.SAMPLE_FEATURES_SQL).fetchall())
    assert_same_rows(audit.audit_scores(scores), con.execute(audit.audit_scores_sql()).fetchall())
