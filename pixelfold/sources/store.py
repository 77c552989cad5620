"""Keeping the compacted image store in step with the tree, and reporting how they differ.

Bytes are compared through a SHA-256 digest and the length computed on each side before the
join, so the join shuffles ``path, length, digest`` instead of image bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.paths import label_from_path
from pixelfold.sources import image_copy

STATUS_ADDED = "added"
STATUS_REMOVED = "removed"
STATUS_CHANGED = "changed"
STATUS_UNCHANGED = "unchanged"


def _fingerprints(df: DataFrame, prefix: str, extra=()) -> DataFrame:
    return df.select(
        "path",
        F.octet_length("content").cast("long").alias(f"{prefix}_length"),
        F.sha2(F.col("content"), 256).alias(f"{prefix}_digest"),
        *extra,
    )


def store_changes(store: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per path in the store or the listing: added, removed, changed or unchanged.

    ``listed`` is the current tree listing (``path, length, modification_time, content``);
    paths compare byte for byte.
    """
    old = _fingerprints(store, "old")
    new = _fingerprints(listed, "new", extra=[F.col("length").alias("listed_length"), "modification_time"])
    both = old.join(new, on="path", how="full_outer")
    status = (
        F.when(F.col("old_digest").isNull(), F.lit(STATUS_ADDED))
        .when(F.col("new_digest").isNull(), F.lit(STATUS_REMOVED))
        .when((F.col("old_digest") == F.col("new_digest")) & (F.col("old_length") == F.col("new_length")), F.lit(STATUS_UNCHANGED))
        .otherwise(F.lit(STATUS_CHANGED))
    )
    return both.select(
        "path",
        label_from_path("path").alias("label"),
        status.alias("status"),
        F.col("old_length"),
        F.col("listed_length").alias("new_length"),
        "modification_time",
    )


def refresh_store(store_root: str, listed: DataFrame) -> DataFrame:
    """Brings the store at ``store_root`` up to date with the tree listing and returns its rows.

    The result is the upsert of the listing into the store by path, with rows of vanished
    files deleted: every listed path with the tree's current bytes, nothing else. Only buckets
    of the store whose digests differ are written anew. They are committed last and together,
    so the store stays readable and complete, and an interrupted run leaves the old rows current.
    ``store_changes`` reports what changed.
    """
    image_copy.refresh(listed.select("path", label_from_path("path").alias("label"), "content"), store_root)
    return image_copy.read(listed.sparkSession, store_root)
