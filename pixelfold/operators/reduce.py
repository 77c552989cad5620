"""Scaling by per-dimension deviation and uncentred PCA from one distributed pass of moments.

Each task folds its rows, batch by batch, into a count, a mean and a centred scatter matrix
(``Σ (x - mean)(x - mean)ᵀ``) with NumPy; partials are merged pairwise with the stable
parallel-variance formula in a tree reduce, so the driver receives one d × d matrix
(12.5 MiB at d = 1,280) whatever the row count. The deviations come from its diagonal, the
covariance of the scaled vectors from dividing it by those deviations, and the driver
decomposes that d × d matrix with LAPACK. Projection multiplies each Arrow batch by the
d × k loadings (already divided by the deviations), which travel with the function and are
bounded by the parameters.

Conventions:

* the deviation uses n − 1, the mean is never subtracted, and a constant dimension scales to 0;
* the scores are the scaled vector times the loadings, **not** centred;
* each component is negated when needed so that its largest-magnitude entry is positive
  (lowest index among entries within 1e-9 of the largest), which makes signs repeatable;
* ``k`` is capped at ``max(1, min(k, d, m - 1))``; a failing fit retries with smaller k;
* explained-variance ratios divide by the sum of all d eigenvalues.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import blas

log = logging.getLogger("pixelfold.reduce")

FEATURE_DIM = 1280
DEFAULT_K = 128
SIGN_TIE = 1e-9
MAX_ATTEMPTS = 19
TREE_DEPTH = 3


# rows of a batch that are computed on at once, so that their copies stay small beside the batch
SLICE_ROWS = 1000


def _slices(batches):
    """Batches of rows cut into slices, without empty ones."""
    for pdf in batches:
        for start in range(0, len(pdf), SLICE_ROWS):
            yield pdf.iloc[start : start + SLICE_ROWS]


class UnusableVectors(ValueError):
    """The vectors cannot be scaled or reduced: too few, wrong length, not finite or no variance."""


@dataclass(frozen=True)
class VectorCheck:
    n_valid: int
    d: int | None
    bad_length: int
    non_finite: int


def require_usable(check: VectorCheck, d: int = FEATURE_DIM, minimum: int = 2) -> None:
    if check.bad_length:
        raise UnusableVectors(f"{check.bad_length} vectors do not hold exactly {d} values")
    if check.non_finite:
        raise UnusableVectors(f"{check.non_finite} vectors hold NaN, infinite or NULL values")
    if check.n_valid < minimum:
        raise UnusableVectors(f"need at least {minimum} valid vectors, found {check.n_valid}")


def feasible_k(n_valid: int, d: int, k: int = DEFAULT_K) -> int:
    """``max(1, min(k, d, n_valid - 1))``."""
    return max(1, min(k, d, n_valid - 1))


@dataclass
class Moments:
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    bad_length: int = 0
    non_finite: int = 0

    @property
    def std(self) -> np.ndarray:
        """Sample deviation per dimension (n − 1 divisor)."""
        return np.sqrt(np.maximum(np.diag(self.scatter), 0.0) / (self.n - 1))

    def require_usable(self, d: int = FEATURE_DIM, minimum: int = 2) -> None:
        require_usable(VectorCheck(self.n, d, self.bad_length, self.non_finite), d, minimum)


def _merge(a: tuple | None, b: tuple | None) -> tuple | None:
    """Pairwise merge of (count, mean, centred scatter, bad lengths, non-finite); None is empty."""
    if a is None:
        return b
    if b is None:
        return a
    na, ma, sa, la, fa = a
    nb, mb, sb, lb, fb = b
    if na == 0:
        return nb, mb, sb, la + lb, fa + fb
    if nb == 0:
        return na, ma, sa, la + lb, fa + fb
    n = na + nb
    delta = mb - ma
    mean = ma + delta * (nb / n)
    scatter = sa + sb + np.outer(delta, delta) * (na * nb / n)
    return n, mean, scatter, la + lb, fa + fb


def _partial_moments(col: str, d: int):
    def fold(batches):
        blas.worker_single_thread()
        acc = (0, np.zeros(d), np.zeros((d, d)), 0, 0)
        for pdf in _slices(batches):
            values = pdf[col].to_numpy()
            sized = [v for v in values if len(v) == d]
            bad_length = len(values) - len(sized)
            if not sized:
                acc = _merge(acc, (0, np.zeros(d), np.zeros((d, d)), bad_length, 0))
                continue
            x = np.stack(sized).astype(np.float64)
            finite = np.isfinite(x).all(axis=1)
            x = x[finite]
            non_finite = int((~finite).sum())
            if x.shape[0] == 0:
                acc = _merge(acc, (0, np.zeros(d), np.zeros((d, d)), bad_length, non_finite))
                continue
            mean = x.mean(axis=0)
            c = x - mean
            acc = _merge(acc, (x.shape[0], mean, c.T @ c, bad_length, non_finite))
        if acc[0] or acc[3] or acc[4]:
            yield pd.DataFrame(
                {"n": [acc[0]], "mean": [acc[1].tobytes()], "scatter": [acc[2].tobytes()], "bad_length": [acc[3]], "non_finite": [acc[4]]}
            )

    return fold


def moments(df: DataFrame, col: str = "features", d: int = FEATURE_DIM) -> Moments:
    """Count, mean and centred scatter of the usable non-NULL vectors, in one pass with a tree reduce.

    The same pass counts vectors that are not of length ``d`` or hold NaN, ±inf or NULL, so
    validation needs no scan of its own. The scan is coalesced (no shuffle) to the cluster's
    parallelism first, so there is about one d × d partial per core, not one per input split.
    """
    rows = df.filter(F.col(col).isNotNull()).select(col)
    tasks = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    if rows.rdd.getNumPartitions() > tasks:
        rows = rows.coalesce(tasks)
    partials = rows.mapInPandas(_partial_moments(col, d), "n long, mean binary, scatter binary, bad_length long, non_finite long")

    def parse(row):
        mean = np.frombuffer(row["mean"], dtype=np.float64)
        scatter = np.frombuffer(row["scatter"], dtype=np.float64).reshape(d, d)
        return int(row["n"]), mean, scatter, int(row["bad_length"]), int(row["non_finite"])

    merged = partials.rdd.map(parse).treeAggregate(None, _merge, _merge, depth=TREE_DEPTH)
    if merged is None:
        return Moments(0, np.zeros(d), np.zeros((d, d)))
    n, mean, scatter, bad_length, non_finite = merged
    return Moments(n, np.array(mean), np.array(scatter), bad_length, non_finite)


def fit_scaler(df: DataFrame, col: str = "features", d: int = FEATURE_DIM) -> np.ndarray:
    """Sample deviation of each dimension over the non-NULL vectors, after validating them."""
    m = moments(df, col, d)
    m.require_usable(d)
    return m.std


def scaled_covariance(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """(deviations, covariance of the scaled vectors); constant dimensions scale to 0."""
    std = m.std
    inv = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)
    cov = m.scatter / (m.n - 1)
    return std, cov * inv[:, None] * inv[None, :]


def retry_sequence(k: int, attempts: int = MAX_ATTEMPTS) -> list[int]:
    """The k values tried in order: each failure lowers k by max(1, min(16, k // 4))."""
    out = []
    while k >= 1 and len(out) < attempts:
        out.append(k)
        k -= max(1, min(16, k // 4))
    return out


def fit_with_fallback(fit, k: int, attempts: int = MAX_ATTEMPTS):
    """Calls ``fit(k)`` along the retry sequence; returns (model, k_used, tries) or re-raises."""
    last = None
    tried = retry_sequence(k, attempts)
    for i, kk in enumerate(tried):
        try:
            return fit(kk), kk, i + 1
        except Exception as exc:  # any solver failure moves on to the next, smaller k
            last = exc
            log.warning("PCA fit with k=%d failed: %s", kk, exc)
    raise RuntimeError(f"PCA failed for every k in {tried}") from last


@dataclass
class Components:
    """Sign-fixed loadings (d × k), their variance ratios, all d ratios and the k used."""

    loadings: np.ndarray
    ratios: np.ndarray
    all_ratios: np.ndarray
    k: int
    tries: int = 1


def sign_fix(loadings: np.ndarray, tie: float = SIGN_TIE) -> np.ndarray:
    """+1/−1 per column so that its largest-magnitude entry (lowest index on ties) is positive."""
    signs = np.ones(loadings.shape[1])
    for j in range(loadings.shape[1]):
        col = loadings[:, j]
        mag = np.abs(col)
        top = int(np.flatnonzero(mag >= mag.max() - tie)[0])
        signs[j] = -1.0 if col[top] < 0 else 1.0
    return signs


def leading_components(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues with their vectors, by repeated multiplication of a k-column basis.

    Works where the full decomposition fails, and needs less the smaller k is.
    """
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(cov), k)))[0]
    before = np.zeros(k)
    for _ in range(10_000):
        basis, upper = np.linalg.qr(cov @ basis)
        values = np.abs(np.diag(upper))
        if np.allclose(values, before, rtol=1e-13, atol=1e-15 * values.max()):
            order = np.argsort(values)[::-1]
            return values[order], basis[:, order]
        before = values
    raise np.linalg.LinAlgError(f"{k} components did not converge")


def decompose(cov: np.ndarray, k: int, attempts: int = MAX_ATTEMPTS) -> Components:
    """Top-k eigenvectors of a covariance matrix, largest eigenvalue first, sign-fixed."""
    total = float(np.trace(cov))
    if not np.isfinite(total) or total <= 0:
        raise UnusableVectors("total variance is zero; components are undefined")

    whole = True

    def fit(kk: int):
        nonlocal whole
        with blas.single_thread():
            if not whole:
                return leading_components(cov, kk)
            whole = False
            vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        return vals[order], vecs[:, order[:kk]]

    (vals, vecs), used, tries = fit_with_fallback(fit, k, attempts)
    loadings = vecs * sign_fix(vecs)
    all_ratios = vals / total
    return Components(loadings, all_ratios[:used], all_ratios, used, tries)


def project_fn(col: str, weights: np.ndarray, keep: list[str]):
    """Batch function: ``scores = features @ weights`` for each row, other columns kept."""

    def project(batches):
        blas.worker_single_thread()
        for pdf in _slices(batches):
            x = np.stack(pdf[col].to_numpy()).astype(np.float64)
            if x.shape[1] != len(weights) or not np.isfinite(x).all():
                raise UnusableVectors(f"every vector must have {len(weights)} finite values")
            out = pdf[keep].copy()
            out["scores"] = list(x @ weights)
            yield out

    return project


def scale_fn(col: str, inv_std: np.ndarray, keep: list[str]):
    def scale(batches):
        blas.worker_single_thread()
        for pdf in _slices(batches):
            x = np.stack(pdf[col].to_numpy()).astype(np.float64)
            if x.shape[1] != len(inv_std) or not np.isfinite(x).all():
                raise UnusableVectors(f"every vector must have {len(inv_std)} finite values")
            out = pdf[keep].copy()
            out["scaled"] = list(x * inv_std)
            yield out

    return scale


def inverse_std(std: np.ndarray) -> np.ndarray:
    return np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)


def to_long(df: DataFrame, col: str = "scores", keys=("path", "label")) -> DataFrame:
    """One row per (key, component) with the component number and its score."""
    return df.select(*keys, F.posexplode(F.col(col)).alias("component", "score")).withColumn(
        "component", F.col("component").cast("int")
    )


def widen(df: DataFrame, col: str = "scores", k: int | None = None, prefix: str = "pca_", keys=("path", "label")) -> DataFrame:
    """Spreads an array over k zero-indexed double columns."""
    if k is None:
        raise ValueError("k is required to widen scores")
    return df.select(*keys, *[F.col(col)[i].cast("double").alias(f"{prefix}{i}") for i in range(k)])


def explained_variance(spark: SparkSession, comps: Components) -> DataFrame:
    """One row per kept component: share of the total variance and the running total."""
    ratios = comps.ratios.astype(float)
    cumulative = np.cumsum(ratios)
    rows = [(i, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, cumulative))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def loadings_frame(spark: SparkSession, comps: Components) -> DataFrame:
    """One row per (component, dimension) with the loading."""
    w = comps.loadings
    pdf = pd.DataFrame(
        {
            "component": np.repeat(np.arange(w.shape[1], dtype=np.int32), w.shape[0]),
            "dim": np.tile(np.arange(w.shape[0], dtype=np.int32), w.shape[1]),
            "loading": w.T.reshape(-1),
        }
    )
    return spark.createDataFrame(pdf, "component int, dim int, loading double")


def deviations_frame(spark: SparkSession, std: np.ndarray) -> DataFrame:
    pdf = pd.DataFrame({"dim": np.arange(len(std), dtype=np.int32), "std": std.astype(np.float64)})
    return spark.createDataFrame(pdf, "dim int, std double")


def components_needed(all_ratios: np.ndarray, threshold: float) -> tuple[int, float]:
    """Smallest j whose first j ratios reach ``threshold`` of the total, and that share."""
    cumulative = np.cumsum(all_ratios)
    hit = np.flatnonzero(cumulative >= threshold - 1e-12)
    j = int(hit[0]) + 1 if hit.size else len(all_ratios)
    return j, float(cumulative[j - 1])


def residual_fn(col: str, inv_std: np.ndarray, loadings: np.ndarray):
    """Batch function: squared residual of the scaled vector outside the components, and its share."""

    def residuals(batches):
        blas.worker_single_thread()
        for pdf in _slices(batches):
            z = np.stack(pdf[col].to_numpy()).astype(np.float64) * inv_std
            r = z - (z @ loadings) @ loadings.T
            err = np.einsum("ij,ij->i", r, r)
            norm = np.einsum("ij,ij->i", z, z)
            rel = [float(e / n) if n > 0 else None for e, n in zip(err, norm)]
            yield pd.DataFrame({"path": pdf["path"], "label": pdf["label"], "error": err, "relative": rel})

    return residuals
