"""k-means in score space: MLlib's k-means|| start, then Lloyd steps to an exact fixed point.

MLlib's model stops on a movement tolerance, so its last assignment need not match its
centres. The Lloyd steps here repeat (assign to the nearest centre, recompute the means) until
the means equal the centres used, so every row's cluster has the nearest centre and each
centre is the mean of its rows. Each step is one distributed pass: k × d centres (bounded
by the parameters) go out with the function, and k × d partial sums come back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions import blas

TIE = 1e-6
SAME = 1e-9


def _assign_fn(centres: np.ndarray, tie: float = TIE):
    def assign(batches):
        blas.worker_single_thread()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            diff = x[:, None, :] - centres[None, :, :]
            d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            best = d.min(axis=1, keepdims=True)
            chosen = np.argmax(d <= best * (1 + tie) + 1e-300, axis=1)
            yield pd.DataFrame({"id": pdf["id"], "label": pdf["label"], "vec": pdf["vec"], "cluster": chosen.astype(np.int32), "distance": d[np.arange(len(chosen)), chosen]})

    return assign


def _assign(items: DataFrame, centres: np.ndarray) -> DataFrame:
    return items.mapInPandas(_assign_fn(centres), "id string, label string, vec array<double>, cluster int, distance double")


def _means(items: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and number of the rows nearest to each centre; every task adds up its own rows first."""
    k, dim = centres.shape
    assign = _assign_fn(centres)

    def totals(batches):
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dim))
        for pdf in assign(batches):
            cluster = pdf["cluster"].to_numpy()
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, np.stack(pdf["vec"].to_numpy()))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": np.repeat(used, dim), "j": np.tile(np.arange(dim), len(used)), "n": np.repeat(counts[used], dim), "s": sums[used].ravel()})

    rows = items.mapInPandas(totals, "cluster int, j int, n long, s double").groupBy("cluster", "j").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()
    means = np.full((k, dim), np.nan)
    counts = np.zeros(k, dtype=np.int64)
    for r in rows:
        means[r["cluster"], r["j"]] = r["s"] / r["n"]
        counts[r["cluster"]] = r["n"]
    return means, counts


def kmeans(items: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """``id, label, cluster, distance`` for rows with ``vec array<double>``; clusters 0..k-1.

    There are fewer than ``k`` clusters only when there are fewer distinct vectors.
    """
    items = items.select("id", "label", "vec").checkpoint(eager=True)
    first = items.first()
    if first is None:
        return items.sparkSession.createDataFrame([], "id string, label string, cluster int, distance double")
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="_v").fit(items.withColumn("_v", array_to_vector("vec")))
    centres = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()], dtype=np.float64)
    # a mean of equal vectors can differ from them in its last bits
    apart = F.col("distance") > SAME * (1 + F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)))
    while True:
        means, counts = _means(items, centres)
        missing = k - np.count_nonzero(counts)
        means = means[counts > 0]
        if missing:
            far = _assign(items, centres).filter(apart).orderBy(F.col("distance").desc(), "id").limit(1).collect()
            means = np.concatenate([means, [np.array(row["vec"]) for row in far]]) if far else means
        if means.shape == centres.shape and np.allclose(means, centres, rtol=1e-9, atol=1e-9):
            return _assign(items, centres).select("id", "label", "cluster", "distance")
        centres = means
