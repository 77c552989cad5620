"""Choosing the sample size and the number of components of a reduction by what they do to held-out images."""

from __future__ import annotations

from functools import reduce as fold

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import blas
from pixelfold.operators import neighbors, ranking, reduce
from pixelfold.plans.reduction import ReductionFit, apply_reduction, materialize, read_features

HELD_OUT_EVERY = 5
# an image counts as nearest to its own label if no other label is closer by more than this share
TIE = 1e-6
MEASURES = "path string, n int, k int, kept double, length double, own double, nearest double"


def tune_reduction(features: DataFrame, samples: tuple[int, ...] = (5, 15, 45), components: tuple[int, ...] = (16, 64, 128), d: int = reduce.FEATURE_DIM) -> DataFrame:
    """How well a reduction fitted on n images per label, with k components, serves images it has not seen.

    Every fifth image of a label, in path order, is held out; the first n others are the sample. One row comes out
    per n and k: ``n, k, n_train, n_test, k_used, retained, accuracy``. ``retained`` is the share of the held-out
    vectors' variation that the components keep, ``accuracy`` the share of held-out images that lie nearest to the
    mean of their own label. Both are null without held-out vectors.

    Rows with equal paths count once, and rows without a vector count only for the order. Raises
    ``UnusableVectors`` for vectors that are not ``d`` finite values and for samples without variance.
    """
    usable = (F.size("features") == d) & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    if not features.filter(F.col("features").isNotNull() & ~usable).isEmpty():
        raise reduce.UnusableVectors(f"every vector must have {d} finite values")
    place = F.col("position")
    others = place - F.floor(place / HELD_OUT_EVERY)
    keys = ranking.group_positions(features.select("label", "path").distinct(), "label", "path")
    picked = keys.select("path", (place % HELD_OUT_EVERY == 0).alias("held_out"), others.alias("rank")).filter(F.col("held_out") | (F.col("rank") <= max(samples)))
    rows = materialize(features.filter("features is not null").join(picked, "path").dropDuplicates(["path"]))

    fits, means = {}, {}
    centroids = []
    for n in samples:
        train = rows.filter(~F.col("held_out") & (F.col("rank") <= n))
        moments = reduce.moments(train, "features", d)
        moments.require_usable(d)
        std, covariance = reduce.scaled_covariance(moments)
        found = reduce.decompose(covariance, reduce.feasible_k(moments.n, d, max(components)))
        fits[n], means[n] = ReductionFit(std, found, moments.n, d, max(components), found.k), moments.mean
        means_by_label = neighbors.centroid_vectors(neighbors.label_centroids(apply_reduction(train, fits[n])))
        centroids.append(means_by_label.select(F.lit(n).alias("n"), "label", "centroid"))
    centres = materialize(fold(DataFrame.union, centroids))

    settings = [(n, k, fits[n].n_valid, reduce.feasible_k(min(fits[n].n_valid, fits[n].comps.k + 1), d, k)) for n in samples for k in components]
    blocks = -(-centres.count() * max(components) * 8 // neighbors.BROADCAST_BYTES)
    test = rows.filter("held_out").select("path", "label", "features")
    parts = []
    for block in range(blocks):
        near = centres.filter(F.pmod(F.xxhash64("label"), F.lit(blocks)) == block).orderBy("n", "label").collect()
        parts.append(test.mapInPandas(_measure_fn(fits, means, near, settings), MEASURES))
    return _summary(fold(DataFrame.union, parts), settings)


def _measure_fn(fits: dict[int, ReductionFit], means: dict[int, np.ndarray], centres: list, settings: list[tuple]):
    """Batch function: for each vector and setting, what the components keep and how near the given centres are."""
    models = {}
    for n, fit in fits.items():
        own = [row for row in centres if row.n == n]
        matrix = np.array([row.centroid for row in own]).reshape(len(own), fit.comps.k)
        models[n] = fit.weights, reduce.inverse_std(fit.std), {row.label: at for at, row in enumerate(own)}, matrix

    def measure(batches):
        blas.worker_single_thread()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            vectors = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            for n, k, _, used in settings:
                weights, inverse, numbers, matrix = models[n]
                scores = vectors @ weights[:, :used]
                centred = scores - means[n] @ weights[:, :used]
                length = (((vectors - means[n]) * inverse) ** 2).sum(axis=1)
                apart = np.sqrt(neighbors._exact_sq(scores, matrix[:, :used]))
                at = pdf["label"].map(numbers).to_numpy(dtype=float)
                known = np.flatnonzero(~np.isnan(at))
                own = np.full(len(pdf), np.inf)
                own[known] = apart[known, at[known].astype(int)]
                nearest = apart.min(axis=1, initial=np.inf)
                yield pd.DataFrame({"path": pdf["path"], "n": n, "k": k, "kept": (centred**2).sum(axis=1), "length": length, "own": own, "nearest": nearest})

    return measure


def _summary(measures: DataFrame, settings: list[tuple]) -> DataFrame:
    """One row per setting. A label's centre lies in one block only, so the smallest distances count."""
    images = measures.groupBy("path", "n", "k").agg(*[F.min(name).alias(name) for name in ("kept", "length", "own", "nearest")])
    right = (F.col("own") < float("inf")) & (F.col("own") <= F.col("nearest") * (1 + TIE))
    found = images.groupBy("n", "k").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.try_divide(F.sum("kept"), F.sum("length")).alias("retained"),
        F.avg(right.cast("double")).alias("accuracy"),
    )
    table = measures.sparkSession.createDataFrame(settings, "n int, k int, n_train bigint, k_used int")
    return table.join(found, ["n", "k"], "left").select("n", "k", "n_train", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"), "k_used", "retained", "accuracy")


def tune_reduction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of 5, 15 and 45 images per label, each with 16, 64 and 128 components."""
    return tune_reduction(read_features(spark, tables_dir))
