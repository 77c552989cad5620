"""From an image tree to a clean collection: every distinct image once, under one category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import catalog, images
from pixelfold.session import new_folder, table_path
from pixelfold.sources import versioned
from pixelfold.sources.files import BROADCAST_ROWS


def file_status(listed: DataFrame) -> DataFrame:
    """Status of listed files with ``path, label, content``: ``path, category, status, kept_path``.

    ``category`` is the label without differences in case, white space or Unicode form. A file is 'invalid'
    if it is no whole PNG or BMP image. Of valid files with equal bytes the first by path is 'kept' and the
    others are each a 'copy', unless they lie in several categories: then all are a 'conflict'. Bytes are
    reduced to digests where they are read.
    """
    category = catalog.canonical_label(F.col("label")).alias("category")
    facts = listed.select("path", category, F.sha2("content", 256).alias("digest"), images.decodable().alias("valid")).checkpoint()
    named = F.struct(F.col("category").isNull(), F.col("category"))
    groups = facts.filter("valid").groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("first"), F.min(named).alias("low"), F.max(named).alias("high"))
    several = groups.filter("n > 1").select("digest", "first", (~F.col("low").eqNullSafe(F.col("high"))).alias("mixed"))
    kept_path = F.when(F.col("valid") & ~F.coalesce("mixed", F.lit(False)), F.coalesce("first", "path"))
    status = F.when(~F.col("valid"), "invalid").when(F.col("mixed"), "conflict").when(kept_path == F.col("path"), "kept").otherwise("copy")
    return facts.join(several, "digest", "left").select("path", "category", status.alias("status"), kept_path.alias("kept_path"))


def clean_collection(listed: DataFrame, root: str) -> DataFrame:
    """Writes the kept images to ``root/clean`` and the other files' paths with their reasons to ``root/aside``.

    Returns the status of every listed file. The few files set aside are taken out of a second scan, so no
    bytes are shuffled while their list is small enough to be sent to every task.
    """
    status = file_status(listed).checkpoint()
    aside = status.filter("status != 'kept'")
    versioned.write_version(aside, f"{root}/aside")
    gone = aside.select("path")
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone
    kept = listed.join(gone, "path", "left_anti")
    versioned.write_version(kept.select("path", catalog.canonical_label(F.col("label")).alias("category"), "content"), f"{root}/clean")
    return status


def clean_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean collection of the listed files of the image tree."""
    files = spark.read.parquet(table_path(tables_dir, "image_files")).select("path", "length", "content")
    return clean_collection(catalog.listed_files(files), new_folder(spark, "collection"))
