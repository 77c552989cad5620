"""Feature-table reduction jobs: sample, validate, scale, fit PCA, project, write and audit.

The fit input is checkpointed into the session's shared folder once it is de-duplicated
(and sampled), so the validation, scaler, PCA and projection passes all read the same
materialised rows instead of re-running the shuffle, and a lost executor recomputes nothing
upstream of the checkpoint.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import audit, reduce, validity
from pixelfold.operators.sampling import DEFAULT_N, distinct_by, first_n_with_payload
from pixelfold.session import new_folder, shared_dir, table_path
from pixelfold.sources import versioned
from pixelfold.sources.files import write_result

log = logging.getLogger("pixelfold.reduction")

FEATURE_COLUMNS = ("path", "label", "features")


@dataclass
class ReductionFit:
    std: np.ndarray
    comps: reduce.Components
    n_valid: int
    d: int
    k_requested: int
    k_effective: int

    @property
    def weights(self) -> np.ndarray:
        """Loadings divided by the deviations, so raw vectors project in one product."""
        return self.comps.loadings * reduce.inverse_std(self.std)[:, None]


def read_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "image_features")).select(*FEATURE_COLUMNS)


def sampled_rows(features: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The per-label sample (first n distinct paths per label), NULL vectors included."""
    return first_n_with_payload(features, n=n, copies=True)


def distinct_valid_rows(features: DataFrame) -> DataFrame:
    """Every distinct path with a non-NULL vector."""
    return distinct_by(validity.drop_invalid(features))


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: cuts the lineage and survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_reduction(
    fit_rows: DataFrame, k: int = reduce.DEFAULT_K, d: int = reduce.FEATURE_DIM, attempts: int = reduce.MAX_ATTEMPTS
) -> ReductionFit:
    """Fits deviations and components from one pass of moments that also validates the vectors."""
    m = reduce.moments(fit_rows, "features", d)
    m.require_usable(d)
    std, cov = reduce.scaled_covariance(m)
    k_eff = reduce.feasible_k(m.n, d, k)
    comps = reduce.decompose(cov, k_eff, attempts)
    log.info("fitted %d components on %d vectors (k requested %d)", comps.k, m.n, k)
    return ReductionFit(std, comps, m.n, d, k, comps.k)


def apply_reduction(rows: DataFrame, fit: ReductionFit, keep=("path", "label")) -> DataFrame:
    """``path, label, scores``: each non-NULL vector scaled, then projected uncentred."""
    keep = list(keep)
    valid = validity.drop_invalid(rows).select(*keep, "features")
    schema = ", ".join(f"{c} string" for c in keep) + ", scores array<double>"
    return valid.mapInPandas(reduce.project_fn("features", fit.weights, keep), schema)


def scale_rows(rows: DataFrame, std: np.ndarray) -> DataFrame:
    """``path, label, scaled``: each non-NULL vector divided by the deviations (0 where constant)."""
    valid = validity.drop_invalid(rows).select("path", "label", "features")
    return valid.mapInPandas(
        reduce.scale_fn("features", reduce.inverse_std(std), ["path", "label"]), "path string, label string, scaled array<double>"
    )


def save_fit(spark: SparkSession, fit: ReductionFit, folder: str) -> str:
    """Keeps the fitted deviations and components (one small row) as a committed version."""
    row = (
        [float(x) for x in fit.std],
        [float(x) for x in fit.comps.loadings.reshape(-1)],
        [float(x) for x in fit.comps.ratios],
        [float(x) for x in fit.comps.all_ratios],
        fit.n_valid,
        fit.d,
        fit.k_requested,
        fit.k_effective,
        fit.comps.tries,
    )
    schema = (
        "std array<double>, loadings array<double>, ratios array<double>, all_ratios array<double>, "
        "n_valid bigint, d int, k_requested int, k_effective int, tries int"
    )
    return versioned.write_version(spark.createDataFrame([row], schema).coalesce(1), folder)


def load_fit(spark: SparkSession, folder: str) -> ReductionFit:
    r = versioned.read_current(spark, folder).collect()[0]
    d, k = r["d"], r["k_effective"]
    loadings = np.array(r["loadings"], dtype=np.float64).reshape(d, k)
    comps = reduce.Components(loadings, np.array(r["ratios"]), np.array(r["all_ratios"]), k, r["tries"])
    return ReductionFit(np.array(r["std"]), comps, r["n_valid"], d, r["k_requested"], k)


def _long_from_wide(wide: DataFrame, k: int) -> DataFrame:
    arr = F.array(*[F.col(f"pca_{i}") for i in range(k)])
    return wide.select("path", "label", F.posexplode(arr).alias("component", "score")).withColumn(
        "component", F.col("component").cast("int")
    )


def audit_output(spark: SparkSession, path: str) -> DataFrame:
    """Re-reads a written score table and checks it: rows, NaN cells and zero-vector rows."""
    return audit.audit_scores(spark.read.parquet(path))


@dataclass
class ReductionRun:
    scores: DataFrame
    output: str
    fit: ReductionFit
    sample_validity: DataFrame
    explained: DataFrame
    audit: DataFrame


def reduce_sample(
    spark: SparkSession,
    sample: DataFrame,
    output: str,
    k: int = reduce.DEFAULT_K,
    d: int = reduce.FEATURE_DIM,
    target_files: int | None = None,
) -> ReductionRun:
    """Validity report, fit, projection, wide write and audit of an already drawn sample.

    ``sample`` holds ``path, label, features`` (NULL vectors included) and should be
    materialised, since every step reads it. Nothing is written unless the fit succeeds.
    """
    sample_validity = validity.validity_by_label(sample.select("label", F.col("features").isNull().alias("invalid")))
    totals = sample_validity.agg(
        F.sum("total").alias("rows"), F.sum("invalid").alias("invalid"), F.count(F.lit(1)).alias("labels")
    ).collect()[0]
    log.info("sample before the fit: %s rows in %s labels, %s invalid", totals["rows"], totals["labels"], totals["invalid"])
    fit = fit_reduction(sample, k, d)
    log.info("effective k: %d", fit.k_effective)
    explained = reduce.explained_variance(spark, fit.comps)
    log.info("variance retained: %.4f", float(np.sum(fit.comps.ratios)))
    scored = apply_reduction(sample, fit)
    written_at = write_result(reduce.widen(scored, "scores", fit.k_effective), output, target_files)
    written = spark.read.parquet(written_at)
    checks = audit_output(spark, written_at)
    row = checks.collect()[0]
    log.info("audit: %d rows, %d NaN cells, %d zero vectors", row["n_rows"], row["total_nans"], row["zero_vector_rows"])
    return ReductionRun(_long_from_wide(written, fit.k_effective), written_at, fit, sample_validity, explained, checks)


def reduce_features(
    spark: SparkSession,
    features: DataFrame,
    output: str,
    n: int = DEFAULT_N,
    k: int = reduce.DEFAULT_K,
    target_files: int | None = None,
) -> ReductionRun:
    """The job: sample n per label, drop NULL vectors, scale, PCA to k, write wide, audit.

    Fails before writing anything when fewer than two usable vectors remain, the variance is
    zero, or a vector is not of the expected length and finite.
    """
    return reduce_sample(spark, materialize(sampled_rows(features, n)), output, k, target_files=target_files)


def project_all_features(
    spark: SparkSession,
    features: DataFrame,
    output: str,
    model_folder: str,
    n: int = DEFAULT_N,
    k: int = reduce.DEFAULT_K,
) -> tuple[DataFrame, ReductionFit]:
    """Fits on the per-label sample, keeps the model, then scores every distinct valid vector."""
    fit = fit_reduction(materialize(sampled_rows(features, n)), k)
    save_fit(spark, fit, model_folder)
    everything = distinct_valid_rows(features)
    written_at = write_result(reduce.widen(apply_reduction(everything, fit), "scores", fit.k_effective), output)
    return _long_from_wide(spark.read.parquet(written_at), fit.k_effective), fit


# Jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.


def _sample_fit(spark: SparkSession, tables_dir: str, k: int = reduce.DEFAULT_K) -> tuple[DataFrame, ReductionFit]:
    sample = materialize(sampled_rows(read_features(spark, tables_dir)))
    return sample, fit_reduction(sample, k)


def reduce_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduction job on the feature table; returns the written scores, one row per path and component."""
    run = reduce_features(spark, read_features(spark, tables_dir), new_folder(spark, "reduced"))
    return run.scores


def project_all_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits on the per-label sample, then scores every distinct valid vector of the table."""
    scores, _ = project_all_features(
        spark, read_features(spark, tables_dir), new_folder(spark, "projected"), new_folder(spark, "reduction-model")
    )
    return scores


def feasible_k_job(spark: SparkSession, tables_dir: str, k: int = reduce.DEFAULT_K) -> DataFrame:
    """Valid vectors of the sample, their length, and the number of components they allow."""
    sample = sampled_rows(read_features(spark, tables_dir))
    valid = sample.filter(F.col("features").isNotNull())
    row = valid.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("d")).collect()[0]
    n_valid, d = int(row["n"]), row["d"]
    k_eff = reduce.feasible_k(n_valid, d if d is not None else 0, k) if n_valid >= 2 else 1
    return spark.createDataFrame(
        [(n_valid, d, k, k_eff)], "n_valid bigint, d int, k_requested int, k_effective int"
    )


def explained_variance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total variance of each fitted component, with the running total."""
    _, fit = _sample_fit(spark, tables_dir)
    return reduce.explained_variance(spark, fit.comps)


def pca_loadings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted components, one row per component and dimension."""
    _, fit = _sample_fit(spark, tables_dir)
    return reduce.loadings_frame(spark, fit.comps)


def components_for_variance_job(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """k_needed comes from all d eigenvalues of the fit, so it may exceed the kept k."""
    _, fit = _sample_fit(spark, tables_dir)
    k_needed, retained = reduce.components_needed(fit.comps.all_ratios, threshold)
    at_k = float(np.sum(fit.comps.ratios))
    return spark.createDataFrame(
        [(float(threshold), k_needed, retained, at_k)], "threshold double, k_needed int, retained double, retained_at_k double"
    )


def reconstruction_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sampled vector: squared residual outside the kept components, and its share."""
    sample, fit = _sample_fit(spark, tables_dir)
    valid = validity.drop_invalid(sample).select("path", "label", "features")
    fn = reduce.residual_fn("features", reduce.inverse_std(fit.std), fit.comps.loadings)
    return valid.mapInPandas(fn, "path string, label string, error double, relative double")


def pca_with_fallback_job(spark: SparkSession, tables_dir: str, k: int = reduce.DEFAULT_K) -> DataFrame:
    """Reports the k requested, the k the solver accepted, the attempts and the variance kept."""
    _, fit = _sample_fit(spark, tables_dir, k)
    return spark.createDataFrame(
        [(k, fit.k_effective, fit.comps.tries, float(np.sum(fit.comps.ratios)))],
        "k_requested int, k_used int, attempts int, retained double",
    )


def _all_valid(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, np.ndarray]:
    rows = materialize(distinct_valid_rows(read_features(spark, tables_dir)))
    return rows, reduce.fit_scaler(rows)


def scaler_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviation of each dimension over every distinct valid vector (no sampling)."""
    _, std = _all_valid(spark, tables_dir)
    return reduce.deviations_frame(spark, std)


def scale_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct valid vector divided by the per-dimension deviations."""
    rows, std = _all_valid(spark, tables_dir)
    return scale_rows(rows, std)


def pca_scores_job(spark: SparkSession, tables_dir: str, k: int = reduce.DEFAULT_K) -> DataFrame:
    """Fits scaling and PCA on every distinct valid vector (no sampling) and scores each."""
    rows = materialize(distinct_valid_rows(read_features(spark, tables_dir)))
    fit = fit_reduction(rows, k)
    return reduce.to_long(apply_reduction(rows, fit))


def refit_check(rows: DataFrame, cutoff: str, k: int = reduce.DEFAULT_K, d: int = reduce.FEATURE_DIM) -> DataFrame:
    """How much of the variation of older and newer vectors a reduction fitted on the older ones keeps.

    ``rows`` holds ``modification_time, features``. Vectors written before ``cutoff`` (with its time zone)
    give the deviations, the mean and the components. One row per group, 'old' and 'new': ``n``, ``k_used``
    and ``retained``, the share of the squared lengths around the old mean that lies within the components.
    Both shares follow from the groups' moments, so no vector is projected. A clearly lower share for 'new'
    speaks for a new fit.
    """
    is_old = F.coalesce(F.col("modification_time") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    old, new = reduce.moments(rows.filter(is_old), "features", d), reduce.moments(rows.filter(~is_old), "features", d)
    old.require_usable(d)
    new.require_usable(d, minimum=0)
    std, cov = reduce.scaled_covariance(old)
    comps = reduce.decompose(cov, reduce.feasible_k(old.n, d, k))
    inverse = reduce.inverse_std(std)

    def retained(m: reduce.Moments) -> float | None:
        shift = (m.mean - old.mean) * inverse
        spread = m.scatter * np.outer(inverse, inverse) + m.n * np.outer(shift, shift)
        total = float(np.trace(spread))
        return float(np.sum(comps.loadings * (spread @ comps.loadings))) / total if total > 0 else None

    report = [(name, m.n, comps.k, retained(m)) for name, m in (("old", old), ("new", new))]
    return rows.sparkSession.createDataFrame(report, "group string, n long, k_used int, retained double")


def refit_check_job(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-15 00:00:00+00:00") -> DataFrame:
    """Whether scaling and PCA fitted on the images of before the cutoff still fit those written since."""
    files = spark.read.parquet(table_path(tables_dir, "image_files")).groupBy("path").agg(F.min("modification_time").alias("modification_time"))
    vectors = distinct_valid_rows(read_features(spark, tables_dir)).join(files, "path")
    return refit_check(materialize(vectors.select("modification_time", "features")), cutoff)


SCALER_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (path) path, features FROM image_features WHERE features IS NOT NULL)
SELECT (i - 1)::INTEGER AS dim, stddev_samp(features[i]::DOUBLE) AS std
FROM d, range(1, 1281) t(i) GROUP BY i
"""

FEASIBLE_K_SQL = """
WITH s AS (
  SELECT path, features FROM (SELECT DISTINCT ON (path) path, label, features FROM image_features)
  QUALIFY row_number() OVER (PARTITION BY label ORDER BY path) <= 45),
v AS (SELECT count(*)::BIGINT AS n_valid, max(len(features))::INTEGER AS d FROM s WHERE features IS NOT NULL)
SELECT n_valid, d, 128 AS k_requested,
       CASE WHEN n_valid < 2 THEN 1 ELSE greatest(1, least(128, d, n_valid - 1)) END::INTEGER AS k_effective
FROM v
"""

SCALE_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT ON (path) path, label, features FROM image_features WHERE features IS NOT NULL),
s AS (SELECT i, stddev_samp(features[i]::DOUBLE) AS sd FROM d, range(1, 1281) t(i) GROUP BY i)
SELECT path, label, list(CASE WHEN sd = 0 THEN 0.0 ELSE features[i]::DOUBLE / sd END ORDER BY i) AS scaled
FROM d, s GROUP BY path, label
"""
