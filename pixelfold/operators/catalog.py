"""Reports over a file listing ``path, modification_time, length[, content]`` before sampling.

Everything here is a projection or a partial-then-final hash aggregate, so a hot category
costs one pre-aggregated row per partition in the shuffle. Only the label-variant report runs
Python, and only on the distinct labels after aggregation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions.paths import DEFAULT_SUFFIX, is_listed, label_from_path, name_from_path, skip_reason


def with_labels(files: DataFrame) -> DataFrame:
    """Adds ``label``, the parent folder of ``path``."""
    return files.withColumn("label", label_from_path("path"))


def listed_files(files: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Files the ``*<suffix>`` scan lists, with their label."""
    return with_labels(files.filter(is_listed("path", "length", suffix)))


def file_labels(files: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Name, label and listing status of every path."""
    return files.select(
        "path",
        name_from_path("path").alias("name"),
        label_from_path("path").alias("label"),
        is_listed("path", "length", suffix).alias("listed"),
    )


def skipped_files(files: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Files the scan leaves out, with the first reason that applies."""
    return (
        files.select("path", label_from_path("path").alias("label"), skip_reason("path", "length", suffix).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def label_counts(listed: DataFrame, by: str = "label") -> DataFrame:
    """Files per label."""
    return listed.groupBy(by).agg(F.count(F.lit(1)).alias("count"))


def smallest_label(listed: DataFrame, by: str = "label") -> DataFrame:
    """The label with the fewest rows, ties to the smallest label; no row on empty input."""
    return label_counts(listed, by).orderBy(F.col("count").asc(), F.col(by).asc()).limit(1)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def label_cardinality(df: DataFrame, by: str = "label") -> DataFrame:
    """One row: the number of distinct labels, a NULL label counting as one."""
    return sample_summary(df, by).select("n_labels")


def sample_summary(sample: DataFrame, by: str = "label") -> DataFrame:
    """Rows and distinct labels of a sample; a NULL label counts as one label."""
    return sample.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(F.col(by)) + F.max(F.when(F.col(by).isNull(), 1).otherwise(0))).cast("long").alias("n_labels"),
    ).select("n_rows", F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"))


def sample_shortfall(listed: DataFrame, n: int = 45) -> DataFrame:
    """Labels with fewer than ``n`` listed files: how many they have and how many slots stay empty.

    These labels enter the per-label sample whole and leave it unbalanced.
    """
    counts = label_counts(listed).withColumnRenamed("count", "n_files")
    return counts.filter(F.col("n_files") < n).select(
        "label",
        F.col("n_files").cast("long"),
        (F.lit(n) - F.col("n_files")).cast("long").alias("shortfall"),
    )


def tree_size_profile(listed: DataFrame) -> DataFrame:
    """Per label: file count, byte totals and modification-time range."""
    return listed.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("long").alias("total_bytes"),
        F.min("length").alias("min_bytes"),
        F.max("length").alias("max_bytes"),
        F.min("modification_time").alias("first_modified"),
        F.max("modification_time").alias("last_modified"),
    )


def canonical_label_text(label: str | None) -> str | None:
    """NFC, then full case folding, then trimmed with inner white space runs collapsed."""
    if label is None:
        return None
    return " ".join(unicodedata.normalize("NFC", label).casefold().split())


@F.pandas_udf(T.StringType())
def canonical_label(labels: pd.Series) -> pd.Series:
    return labels.map(canonical_label_text)


def label_variants(listed: DataFrame) -> DataFrame:
    """Labels whose canonical form is shared with another label, with their file counts."""
    counts = label_counts(listed).withColumnRenamed("count", "n_files")
    forms = counts.withColumn("canonical", canonical_label(F.col("label")))
    shared = Window.partitionBy("canonical")
    return (
        forms.withColumn("_labels", F.count(F.lit(1)).over(shared))
        .filter(F.col("_labels") >= 2)
        .select("label", "canonical", F.col("n_files").cast("long"))
    )


def unfeaturized_files(listed: DataFrame, features: DataFrame) -> DataFrame:
    """Listed files with no feature row at all (a NULL vector still counts as present)."""
    present = features.select("path")
    return listed.join(present, on="path", how="left_anti").select("path", "label", "length")


def duplicate_contents(listed: DataFrame) -> DataFrame:
    """Listed files whose bytes equal another listed file's, with the group size and first path.

    Bytes are reduced to a SHA-256 digest next to the scan, so only ``path, digest`` rows
    shuffle. Group sizes come from a partial aggregate joined back on the digest (a skewed
    join that adaptive execution splits), not from a window, so one digest repeated across
    a third of the tree never lands in a single task.
    """
    digests = listed.select("path", "label", F.sha2(F.col("content"), 256).alias("digest"))
    groups = (
        digests.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("path").alias("first_path"))
        .filter(F.col("n_copies") >= 2)
    )
    return digests.join(groups, on="digest", how="inner").select(
        "path", "label", "digest", F.col("n_copies").cast("long"), "first_path"
    )


LISTED_SQL = """
SELECT path, modification_time, length, content, string_split(path, '/')[-2] AS label
FROM image_files
WHERE ends_with(string_split(path, '/')[-1], '.jpg')
  AND NOT starts_with(string_split(path, '/')[-1], '_')
  AND NOT starts_with(string_split(path, '/')[-1], '.')
  AND length > 0
"""

LABEL_COUNTS_SQL = f"SELECT label, count(*)::BIGINT AS count FROM ({LISTED_SQL}) GROUP BY label"

SMALLEST_LABEL_SQL = f"{LABEL_COUNTS_SQL} ORDER BY count ASC, label ASC LIMIT 1"

FILE_LABELS_SQL = """
SELECT path,
       string_split(path, '/')[-1] AS name,
       string_split(path, '/')[-2] AS label,
       (ends_with(string_split(path, '/')[-1], '.jpg')
        AND NOT starts_with(string_split(path, '/')[-1], '_')
        AND NOT starts_with(string_split(path, '/')[-1], '.')
        AND length > 0) AS listed
FROM image_files
"""

SKIPPED_FILES_SQL = """
SELECT path, label, reason FROM (
  SELECT path, string_split(path, '/')[-2] AS label,
         CASE WHEN starts_with(string_split(path, '/')[-1], '_')
                OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
              WHEN NOT ends_with(string_split(path, '/')[-1], '.jpg') THEN 'pattern'
              WHEN length = 0 THEN 'empty' END AS reason
  FROM image_files)
WHERE reason IS NOT NULL
"""

TREE_SIZE_PROFILE_SQL = f"""
SELECT label, count(*)::BIGINT AS n_files, sum(length)::BIGINT AS total_bytes,
       min(length) AS min_bytes, max(length) AS max_bytes,
       min(modification_time) AS first_modified, max(modification_time) AS last_modified
FROM ({LISTED_SQL}) GROUP BY label
"""

UNFEATURIZED_FILES_SQL = f"""
SELECT l.path, l.label, l.length FROM ({LISTED_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM image_features f WHERE f.path = l.path)
"""

FIRST_45_LISTED_SQL = f"""
SELECT * FROM ({LISTED_SQL})
QUALIFY row_number() OVER (PARTITION BY label ORDER BY path) <= 45
"""

SAMPLE_IMAGES_SQL = f"SELECT path, label, content FROM ({FIRST_45_LISTED_SQL})"

SAMPLE_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT label)::BIGINT
       + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_labels
FROM ({FIRST_45_LISTED_SQL})
"""

DUPLICATE_CONTENTS_SQL = f"""
WITH d AS (SELECT path, label, sha256(content) AS digest FROM ({LISTED_SQL})),
     g AS (SELECT digest, count(*)::BIGINT AS n_copies, min(path) AS first_path FROM d GROUP BY digest HAVING count(*) >= 2)
SELECT d.path, d.label, d.digest, g.n_copies, g.first_path FROM d JOIN g USING (digest)
"""

SAMPLE_SHORTFALL_SQL = f"""
SELECT label, count(*)::BIGINT AS n_files, (45 - count(*))::BIGINT AS shortfall
FROM ({LISTED_SQL}) GROUP BY label HAVING count(*) < 45
"""
