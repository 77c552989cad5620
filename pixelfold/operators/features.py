"""Maintenance of the append-only feature table: de-duplication and quarantine of bad vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.operators.reduce import FEATURE_DIM
from pixelfold.operators.sampling import distinct_by

REASON_NULL = "null"
REASON_LENGTH = "length"
REASON_NON_FINITE = "non_finite"


def quarantine_reason(col: str = "features", d: int = FEATURE_DIM) -> Column:
    """Why a vector cannot enter scaling or PCA: 'null', then 'length', then 'non_finite'."""
    v = F.col(col)
    bad_value = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(v.isNull(), F.lit(REASON_NULL))
        .when(F.size(v) != F.lit(d), F.lit(REASON_LENGTH))
        .when(bad_value, F.lit(REASON_NON_FINITE))
    )


def compact_features(features: DataFrame) -> DataFrame:
    """One row per path; rows with equal path are copies, so any one stands for the path."""
    return distinct_by(features.select("path", "label", "features"))


def split_quarantine(features: DataFrame, d: int = FEATURE_DIM) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with ``reason`` and ``n_values``), one row per path."""
    tagged = compact_features(features).withColumn("reason", quarantine_reason("features", d))
    usable = tagged.filter(F.col("reason").isNull()).select("path", "label", "features")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "path", "label", "reason", F.size("features").alias("n_values")
    ).withColumn("n_values", F.when(F.col("reason") == REASON_NULL, F.lit(None)).otherwise(F.col("n_values")).cast("int"))
    return usable, bad


QUARANTINE_SQL = """
SELECT path, label, reason, n_values FROM (
  SELECT path, label,
         CASE WHEN features IS NULL THEN 'null'
              WHEN len(features) <> 1280 THEN 'length'
              WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(list_extract([x], 1)) OR isinf(list_extract([x], 1)))) THEN 'non_finite'
         END AS reason,
         CAST(len(features) AS INTEGER) AS n_values
  FROM (SELECT DISTINCT ON (path) path, label, features FROM image_features))
WHERE reason IS NOT NULL
"""
