import os
import tempfile

from pixelfold.sources import files, versioned


def _tree() -> str:
    root = tempfile.mkdtemp(prefix="pixelfold-scan-") + "/Test"
    os.makedirs(f"{root}/Red Fruit 1", exist_ok=True)
    os.makedirs(f"{root}/x/deep", exist_ok=True)
    # made-up file contents; the scan only looks at names and sizes
    for name, data in {
        "Red Fruit 1/a.jpg": b"abc",
        "Red Fruit 1/B.JPG": b"abc",
        "Red Fruit 1/c.jpeg": b"abc",
        "Red Fruit 1/_h.jpg": b"abc",
        "Red Fruit 1/.d.jpg": b"abc",
        "Red Fruit 1/empty.jpg": b"",
        "Red Fruit 1/bad.jpg": b"not an image",
        "x/deep/e.jpg": b"e",
        "top.jpg": b"t",
    }.items():
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(data)
    return root


def test_scan_lists_only_matching_visible_non_empty_files(spark):
    root = _tree()
    rows = {r.path.split("/Test/", 1)[1]: r for r in files.scan_files(spark, root).collect()}
    assert set(rows) == {"Red Fruit 1/a.jpg", "Red Fruit 1/bad.jpg", "x/deep/e.jpg", "top.jpg"}
    assert rows["Red Fruit 1/a.jpg"].label == "Red Fruit 1"
    assert rows["x/deep/e.jpg"].label == "deep"
    assert rows["top.jpg"].label == "Test"
    assert rows["Red Fruit 1/bad.jpg"].length == len(b"not an image")


def test_compacted_first_load_and_refresh(spark):
    root = _tree()
    copy = tempfile.mkdtemp(prefix="pixelfold-copy-") + "/copy"
    first = sorted(r.path for r in files.load_images(spark, root, copy).collect())
    assert files.has_copy(spark, copy)
    with open(f"{root}/Red Fruit 1/new.jpg", "wb") as fh:
        fh.write(b"n")
    stale = sorted(r.path for r in files.load_images(spark, root, copy).collect())
    assert stale == first
    fresh = sorted(r.path for r in files.load_images(spark, root, copy, refresh=True).collect())
    assert len(fresh) == len(first) + 1
    assert sorted(r.path for r in files.load_images(spark, root, copy).collect()) == fresh
    assert len(versioned.committed_versions(spark, copy)) == 2


def test_result_file_cap(spark):
    df = spark.range(300).selectExpr("cast(id as string) as path", "'l' as label", "cast(id as double) as pca_0").repartition(3)
    out = tempfile.mkdtemp(prefix="pixelfold-out-") + "/result"
    one = files.write_result(df, out, target_files=1)
    assert files.file_stats(spark, one).collect()[0].n_files == 1
    three = files.write_result(df, out, target_files=9)
    assert files.file_stats(spark, three).collect()[0].n_files == 3
    assert spark.read.parquet(files.read_copy(spark, out).inputFiles()[0].rsplit("/", 1)[0]).count() == 300


def test_failed_copy_write_falls_back_to_the_listing(spark):
    root = _tree()
    blocker = tempfile.mkdtemp(prefix="pixelfold-block-") + "/a-file"
    with open(blocker, "wb") as fh:
        fh.write(b"x")
    got = sorted(r.path.split("/Test/", 1)[1] for r in files.compact_tree(spark, root, blocker + "/copy").collect())
    assert got == sorted(["Red Fruit 1/a.jpg", "Red Fruit 1/bad.jpg", "x/deep/e.jpg", "top.jpg"])


def test_unreadable_copy_counts_as_absent(spark):
    root = _tree()
    copy = tempfile.mkdtemp(prefix="pixelfold-bad-copy-")
    # made-up garbage standing in for a damaged copy that still carries its marker
    with open(f"{copy}/part-00000.parquet", "wb") as fh:
        fh.write(b"garbage, not parquet")
    with open(f"{copy}/_SUCCESS", "wb") as fh:
        fh.write(b"")
    got = files.load_images(spark, root, copy).collect()
    assert len(got) == 4
