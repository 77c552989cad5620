"""Report jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``image_files.parquet`` (the tree listing with bytes),
``image_store.parquet`` (the compacted copy), ``image_features.parquet`` (vectors) and
``image_scores.parquet`` (a written score table). Reads select only the columns a report
needs, so Parquet never decodes image bytes or vectors that a report does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import audit, catalog, validity
from pixelfold.operators.sampling import DEFAULT_N, first_n_per_group, first_n_with_payload
from pixelfold.session import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "image_files")


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.listed_files(_files(spark, tables_dir).select("path", "modification_time", "length"))


def file_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path of the tree with its name, label and whether the *.jpg scan lists it."""
    return catalog.file_labels(_files(spark, tables_dir).select("path", "length"))


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the *.jpg scan leaves out, with the reason: hidden, pattern or empty."""
    return catalog.skipped_files(_files(spark, tables_dir).select("path", "length"))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files per label, before sampling."""
    return catalog.label_counts(_listed(spark, tables_dir))


def smallest_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label with the fewest listed files (ties to the smallest label)."""
    return catalog.smallest_label(_listed(spark, tables_dir))


def sample_shortfall(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Labels with fewer than n listed files, and the empty slots they leave in the sample."""
    return catalog.sample_shortfall(_listed(spark, tables_dir), n)


def tree_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: listed files, byte totals and modification-time range."""
    return catalog.tree_size_profile(_listed(spark, tables_dir))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that differ only in case, white space or Unicode form from another label."""
    return catalog.label_variants(_listed(spark, tables_dir))


def sample_images(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The first n listed files of each label in path order, with their bytes."""
    listed = catalog.listed_files(_files(spark, tables_dir))
    return first_n_with_payload(listed, n=n).select("path", "label", "content")


def sample_summary(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Rows and distinct labels of the per-label sample of listed files."""
    listed = catalog.listed_files(_files(spark, tables_dir).select("path", "length"))
    return catalog.sample_summary(first_n_per_group(listed, n=n))


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files whose bytes repeat another listed file, with group size and first path."""
    listed = catalog.listed_files(_files(spark, tables_dir).select("path", "length", "content"))
    return catalog.duplicate_contents(listed)


def unfeaturized_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files with no feature row yet: the input of an incremental featurization run."""
    return catalog.unfeaturized_files(_listed(spark, tables_dir), read(spark, tables_dir, "image_features"))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "image_features")


def invalid_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: distinct feature paths, NULL vectors among them and their share."""
    return validity.invalid_by_label(_features(spark, tables_dir))


def invalid_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feature paths, NULL vectors and their ratio over the whole table."""
    return validity.invalid_overall(_features(spark, tables_dir))


def worst_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five labels with the highest share of NULL vectors, when any vector is NULL."""
    return validity.worst_labels(validity.invalid_by_label(_features(spark, tables_dir)))


def sample_features(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The first n distinct feature paths of each label in path order, NULL vectors included."""
    return validity.sample_features(_features(spark, tables_dir), n=n).select("path", "label", "features")


def sample_invalid_by_label(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Validity report of the per-label feature sample that enters the fit."""
    return validity.sample_invalid_by_label(_features(spark, tables_dir), n=n)


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "image_scores")


def nan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN cells in every score column of the score table."""
    return audit.nan_counts(_scores(spark, tables_dir))


def nan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total NaN cells and the score columns holding any, by component number."""
    return audit.nan_summary(_scores(spark, tables_dir))


def score_l1_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of absolute scores of every row of the score table."""
    return audit.score_l1_norms(_scores(spark, tables_dir))


def zero_vector_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the score table whose scores are all (near) zero."""
    return audit.zero_vector_count(_scores(spark, tables_dir))


def audit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NaN cells and zero-vector rows of the score table, from one scan."""
    return audit.audit_scores(_scores(spark, tables_dir))


def score_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every score column (NULL and NaN left out)."""
    return audit.score_column_stats(_scores(spark, tables_dir))


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of every score column."""
    return audit.score_quantiles(_scores(spark, tables_dir))


def score_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score cells more than ten robust deviations from their column's median."""
    return audit.score_outliers(_scores(spark, tables_dir))


def preview_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three random rows of the score table with their first five scores as fixed-width text."""
    return audit.preview_scores(_scores(spark, tables_dir))
