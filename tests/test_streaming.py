import tempfile

from pixelfold.sources import versioned

SCHEMA = "path string, label string, features array<float>"


def _arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(folder)


def test_latest_report_is_current(spark):
    root = tempfile.mkdtemp(prefix="pixelfold-versions-") + "/t"
    for path in ("x", "y"):
        versioned.write_version(spark.createDataFrame([(path, "l", [1.0])], SCHEMA), root)
    assert [row.path for row in versioned.read_current(spark, root).collect()] == ["y"]
    assert len(versioned.committed_versions(spark, root)) == 2
