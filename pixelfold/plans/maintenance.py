"""Maintenance jobs over a folder of tables: store refresh and diff, feature compaction and quarantine.

Each job writes its result as a committed version under the session's shared folder and
returns the committed rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import catalog, features
from pixelfold.session import new_folder, table_path
from pixelfold.sources import image_copy, store, versioned


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.listed_files(_read(spark, tables_dir, "image_files"))


def store_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each path of the store or the listing: added, removed, changed or unchanged, with sizes."""
    return store.store_changes(_read(spark, tables_dir, "image_store"), _listed(spark, tables_dir))


def refresh_image_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes a store that holds the old copy; returns its new rows."""
    root = new_folder(spark, "image-store")
    image_copy.replace(_read(spark, tables_dir, "image_store"), root)
    return store.refresh_store(root, _listed(spark, tables_dir))


def compact_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_folder(spark, "image-features")
    folder = versioned.write_version(features.compact_features(_read(spark, tables_dir, "image_features")), root)
    return spark.read.parquet(folder)


def feature_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes usable vectors and quarantined rows to separate tables; returns the quarantine."""
    root = new_folder(spark, "feature-quarantine")
    usable, bad = features.split_quarantine(_read(spark, tables_dir, "image_features"))
    versioned.write_version(usable, f"{root}/usable")
    folder = versioned.write_version(bad, f"{root}/quarantine")
    return spark.read.parquet(folder)


STORE_CHANGES_SQL = """
WITH listed AS (
  SELECT path, length, modification_time, content FROM image_files
  WHERE ends_with(string_split(path, '/')[-1], '.jpg')
    AND NOT starts_with(string_split(path, '/')[-1], '_')
    AND NOT starts_with(string_split(path, '/')[-1], '.')
    AND length > 0)
SELECT coalesce(s.path, l.path) AS path,
       string_split(coalesce(s.path, l.path), '/')[-2] AS label,
       CASE WHEN s.path IS NULL THEN 'added' WHEN l.path IS NULL THEN 'removed'
            WHEN s.content = l.content THEN 'unchanged' ELSE 'changed' END AS status,
       octet_length(s.content)::BIGINT AS old_length,
       l.length AS new_length,
       l.modification_time
FROM image_store s FULL OUTER JOIN listed l ON s.path = l.path
"""


COMPACT_FEATURES_SQL = "SELECT DISTINCT ON (path) path, label, features FROM image_features"

REFRESH_IMAGE_STORE_SQL = """
SELECT path, string_split(path, '/')[-2] AS label, content FROM image_files
WHERE ends_with(string_split(path, '/')[-1], '.jpg')
  AND NOT starts_with(string_split(path, '/')[-1], '_')
  AND NOT starts_with(string_split(path, '/')[-1], '.')
  AND length > 0
"""
