"""A feature table that follows a photo tree without running the network on photos it has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import inference
from pixelfold.plans.reduction import materialize
from pixelfold.sources import files, versioned

SCHEMA = "path string, label string, digest string, features array<float>"


def refresh_features(spark: SparkSession, root: str, table: str, model: inference.ImageModel) -> DataFrame:
    """Brings the feature table at ``table`` in step with the photos under ``root``; returns ``path, label, features``.

    The table keeps a digest of the bytes behind each vector. Photos whose path and digest are known keep their
    vector, the network runs on the others, and rows of vanished photos go. ``features`` is NULL for files that are
    not whole images; they are not tried again until their bytes change. The new table is committed last, so a run
    that stops half-way leaves the old one readable. Nothing is written where nothing has changed.

    Vectors of another model do not mix with old ones: give each model a table of its own.
    """
    held = versioned.read_current(spark, table) if versioned.current_version(spark, table) else spark.createDataFrame([], SCHEMA)
    tree = files.scan_files(spark, root).select(files.plain_path(F.col("path")).alias("path"), F.sha2("content", 256).alias("digest"))
    listed = materialize(tree)
    fresh = materialize(listed.join(held.select("path", "digest"), ["path", "digest"], "left_anti"))
    kept = held.join(listed, ["path", "digest"], "left_semi").select("path", "label", "digest", "features")
    n_fresh, n_listed = fresh.count(), listed.count()
    if n_fresh or not versioned.current_version(spark, table) or held.count() > n_listed:
        photos = files.read_images(spark, root)
        if 0 < n_fresh < n_listed:
            # a short list is sent to the photos, so their pixels are not moved
            paths = fresh.select("path")
            photos = photos.join(F.broadcast(paths) if n_fresh <= files.BROADCAST_ROWS else paths, "path", "left_semi")
        seen = inference.featurize_decoded(photos, model).select("path", "label", "features").join(fresh, "path") if n_fresh else spark.createDataFrame([], SCHEMA)
        versioned.write_version(kept.unionByName(seen), table)
    return versioned.read_current(spark, table).select("path", "label", "features")
