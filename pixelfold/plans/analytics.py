"""Analyses of a written score table: centroids, classification, neighbours and clusters.

Valid rows are those with no NULL and no NaN score; distances are Euclidean over all score
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import clustering, neighbors, ranking
from pixelfold.operators.audit import valid_score_rows
from pixelfold.session import table_path

HOLDOUT_EVERY = 5
APPROX_PROBES = 8
APPROX_SHARE = 0.25


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_score_rows(spark.read.parquet(table_path(tables_dir, "image_scores")))


def label_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score vector of each label over valid score rows, one row per component."""
    return neighbors.label_centroids(_valid(spark, tables_dir))


def _nearest(valid: DataFrame, train: DataFrame | None = None) -> DataFrame:
    cents = neighbors.centroid_vectors(neighbors.label_centroids(train if train is not None else valid))
    return neighbors.nearest_centroid(valid, cents)


def nearest_centroid_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid score row with the label of the nearest centroid and its distance."""
    return _nearest(_valid(spark, tables_dir)).select("path", "label", "predicted", "distance")


def centroid_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (true label, nearest-centroid label) pairs over valid score rows."""
    pred = _nearest(_valid(spark, tables_dir))
    return pred.groupBy("label", "predicted").agg(F.count(F.lit(1)).cast("long").alias("n"))


def label_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-centroid classifier trained on four of every five rows per label (path order)."""
    positioned = ranking.group_positions(_valid(spark, tables_dir), "label", "path")
    held = F.col("position") % F.lit(HOLDOUT_EVERY) == 0
    train = positioned.filter(~held)
    test = positioned.filter(held)
    return _nearest(test.select("path", "label", "scores"), train.select("path", "label", "scores")).select(
        "path", "label", "predicted"
    )


def nearest_images_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five nearest other rows of every valid score row, exactly."""
    return neighbors.nearest_images(_valid(spark, tables_dir), k=k)


def approx_nearest_images_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to five close neighbours of every valid score row, with bounded work per row."""
    return neighbors.nearest_images(_valid(spark, tables_dir), k=k, probes=APPROX_PROBES, probe_share=APPROX_SHARE)


def cluster_scores_job(spark: SparkSession, tables_dir: str, clusters: int = 10) -> DataFrame:
    """Ten k-means clusters of the valid score rows, each row with its cluster and distance."""
    valid = _valid(spark, tables_dir)
    out = clustering.kmeans(valid.select(F.col("path").alias("id"), "label", F.col("scores").alias("vec")), k=clusters)
    return out.select(F.col("id").alias("path"), "label", F.col("cluster").cast("int"), "distance")


def _valid_sql(k: int = 128) -> str:
    cond = " AND ".join(f"pca_{i} IS NOT NULL AND NOT isnan(list_extract([pca_{i}], 1))" for i in range(k))
    return f"SELECT * FROM image_scores WHERE {cond}"


def _long_sql(k: int = 128) -> str:
    parts = " UNION ALL ".join(f"SELECT path, label, {i} AS component, pca_{i}::DOUBLE AS v FROM valid" for i in range(k))
    return f"WITH valid AS ({_valid_sql(k)}) {parts}"


LABEL_CENTROIDS_SQL = f"""
SELECT label, component::INTEGER AS component, count(*)::BIGINT AS n, avg(v) AS mean
FROM ({_long_sql()}) GROUP BY label, component
"""

NEAREST_CENTROID_SQL = f"""
WITH long AS ({_long_sql()}),
cent AS (SELECT label AS clabel, component, avg(v) AS m FROM long GROUP BY label, component),
dist AS (SELECT l.path, l.label, c.clabel, sqrt(sum((l.v - c.m) * (l.v - c.m))) AS d
         FROM long l JOIN cent c ON l.component = c.component GROUP BY l.path, l.label, c.clabel)
SELECT path, label, clabel AS predicted, d AS distance FROM dist
QUALIFY row_number() OVER (PARTITION BY path ORDER BY round(d, 9), clabel) = 1
"""

CENTROID_CONFUSION_SQL = f"""
SELECT label, predicted, count(*)::BIGINT AS n FROM ({NEAREST_CENTROID_SQL}) GROUP BY label, predicted
"""

NEAREST_IMAGES_SQL = f"""
WITH long AS ({_long_sql()}),
pairs AS (SELECT a.path, b.path AS neighbor, sqrt(sum((a.v - b.v) * (a.v - b.v))) AS distance
          FROM long a JOIN long b ON a.component = b.component AND a.path <> b.path
          GROUP BY a.path, b.path)
SELECT path, rank::INTEGER AS rank, neighbor, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(distance, 9), neighbor) AS rank FROM pairs)
WHERE rank <= 5
"""
