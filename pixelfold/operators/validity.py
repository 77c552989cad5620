"""Validity reports: how many rows per label carry no usable vector (or image).

The per-label report is a hash aggregate with partial aggregation, so a hot label costs one
row per partition in the shuffle. Rates use ``try_divide`` so an empty group or table gives
NULL instead of an ANSI division error. The overall rate is a ratio of summed counts, never
a mean of per-label rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.operators.sampling import DEFAULT_N, first_n_per_group, first_n_with_payload


def drop_invalid(df: DataFrame, col: str = "features") -> DataFrame:
    """Rows whose vector is not NULL, the only rows scaling and PCA may see."""
    return df.filter(F.col(col).isNotNull())


def flag_invalid(features: DataFrame, col: str = "features") -> DataFrame:
    """One row per distinct path with ``label`` and a boolean ``invalid`` (vector is NULL).

    Rows with equal path are copies, so any one of them stands for the path. Only the flag,
    not the vector, goes through the de-duplicating shuffle.
    """
    return features.select("path", "label", F.col(col).isNull().alias("invalid")).dropDuplicates(["path"])


def validity_by_label(flags: DataFrame, invalid: Column | str = "invalid", by: str = "label") -> DataFrame:
    """Per label: total rows, invalid rows and their share."""
    flag = F.col(invalid) if isinstance(invalid, str) else invalid
    return (
        flags.groupBy(by)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(flag).alias("invalid"))
        .withColumn("invalid_rate", F.try_divide(F.col("invalid").cast("double"), F.col("total").cast("double")))
    )


def invalid_by_label(features: DataFrame, col: str = "features") -> DataFrame:
    """Per label: distinct paths, paths with a NULL vector, and their share."""
    return validity_by_label(flag_invalid(features, col))


def invalid_overall(features: DataFrame, col: str = "features") -> DataFrame:
    """One row: distinct paths, NULL vectors and their ratio; zero counts on empty input."""
    return (
        flag_invalid(features, col)
        .agg(F.count(F.lit(1)).alias("g_total"), F.count_if("invalid").alias("g_invalid"))
        .select(
            F.col("g_total").cast("long"),
            F.coalesce(F.col("g_invalid"), F.lit(0)).cast("long").alias("g_invalid"),
            F.try_divide(F.col("g_invalid").cast("double"), F.col("g_total").cast("double")).alias("g_invalid_rate"),
        )
    )


def worst_labels(stats: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` labels by invalid rate, then invalid count, then label; none if all are valid.

    The label with the highest rate has an invalid row whenever any label does, so the
    "some vector is invalid" test reads the bounded top-n rows only.
    """
    order = [F.col("invalid_rate").desc_nulls_last(), F.col("invalid").desc(), F.col("label").asc()]
    top = stats.orderBy(*order).limit(n)
    everything = Window.partitionBy(F.lit(0))
    return (
        top.withColumn("rank", F.row_number().over(everything.orderBy(*order)))
        .withColumn("_any", F.max("invalid").over(everything))
        .filter(F.col("_any") > 0)
        .select(F.col("rank").cast("int"), "label", "total", "invalid", "invalid_rate")
    )


def sample_features(features: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """First ``n`` distinct paths of each label in byte order, NULL vectors keeping their slot.

    Only ``label, path`` are ranked; the vectors of the sampled paths are fetched afterwards.
    """
    return first_n_with_payload(features, by="label", order="path", n=n, copies=True)


def sample_invalid_by_label(features: DataFrame, n: int = DEFAULT_N, col: str = "features") -> DataFrame:
    """Validity report of the per-label sample that enters the fit."""
    flags = features.select("path", "label", F.col(col).isNull().alias("invalid"))
    return validity_by_label(first_n_per_group(flags, n=n, copies=True))


DISTINCT_FEATURES_SQL = "SELECT DISTINCT ON (path) path, label, features FROM image_features"

INVALID_BY_LABEL_SQL = f"""
SELECT label, count(*)::BIGINT AS total, count_if(features IS NULL)::BIGINT AS invalid,
       count_if(features IS NULL)::DOUBLE / count(*) AS invalid_rate
FROM ({DISTINCT_FEATURES_SQL}) GROUP BY label
"""

INVALID_OVERALL_SQL = f"""
SELECT count(*)::BIGINT AS g_total, count_if(features IS NULL)::BIGINT AS g_invalid,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(features IS NULL)::DOUBLE / count(*) END AS g_invalid_rate
FROM ({DISTINCT_FEATURES_SQL})
"""

WORST_LABELS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY invalid_rate DESC, invalid DESC, label ASC)::INTEGER AS rank,
         label, total, invalid, invalid_rate
  FROM ({INVALID_BY_LABEL_SQL}))
WHERE rank <= 5 AND (SELECT count_if(features IS NULL) FROM image_features) > 0
"""

SAMPLE_FEATURES_SQL = f"""
SELECT path, label, features FROM ({DISTINCT_FEATURES_SQL})
QUALIFY row_number() OVER (PARTITION BY label ORDER BY path) <= 45
"""

SAMPLE_INVALID_BY_LABEL_SQL = f"""
SELECT label, count(*)::BIGINT AS total, count_if(features IS NULL)::BIGINT AS invalid,
       count_if(features IS NULL)::DOUBLE / count(*) AS invalid_rate
FROM ({SAMPLE_FEATURES_SQL}) GROUP BY label
"""
