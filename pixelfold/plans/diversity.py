"""A sample of each label whose images differ as much as possible, for labels whose first files show one object."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce as fold

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelfold.operators import neighbors, reduce
from pixelfold.operators.sampling import DEFAULT_N
from pixelfold.plans.reduction import materialize, read_features

DECIMALS = 9
BATCH_ROWS = 1000
PICKS = "label string, path string, rank int, gap double, features array<double>, more boolean"


def diverse_sample(features: DataFrame, n: int = DEFAULT_N, d: int = reduce.FEATURE_DIM, pool: int = 500) -> DataFrame:
    """Up to n images per label, each the farthest from those chosen before it: ``path, label, rank, gap``.

    A label starts with its smallest path. ``gap`` is the Euclidean distance to the nearest image chosen before,
    to nine decimals, and null for the first; equal gaps go to the smallest path. A label ends early when all its
    other images equal a chosen one. Rows with equal paths count once; rows without path, label or vector are left
    out. Raises ``UnusableVectors`` for vectors that are not ``d`` finite values.

    Gaps only shrink while images are chosen. So each pass over the table takes the ``pool`` rows of a label with
    the largest gaps, and chooses among them for as long as no other row can be farther. A pass thus chooses many
    images, and no task holds more than a pool of one label.
    """
    rows = features.select("label", "path", "features").dropna()
    usable = (F.size("features") == d) & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    if not rows.filter(~usable).isEmpty():
        raise reduce.UnusableVectors(f"every vector must have {d} finite values")
    smallest = rows.groupBy("label").agg(F.min("path").alias("path"))
    start = rows.join(smallest, ["label", "path"]).dropDuplicates(["label"])
    firsts = materialize(start.select("label", "path", F.lit(1).alias("rank"), F.lit(None).cast("double").alias("gap"), F.col("features").cast("array<double>"), F.lit(n > 1).alias("more")))
    blocks = max(1, -(-firsts.count() * n * d * 8 // neighbors.BROADCAST_BYTES))
    picks = [firsts]
    for block in range(blocks):
        picks += _later_picks(rows, firsts.filter(F.pmod(F.xxhash64("label"), F.lit(blocks)) == block), n, pool)
    return fold(DataFrame.union, picks).select("path", "label", "rank", "gap")


def _later_picks(rows: DataFrame, picked: DataFrame, n: int, pool: int) -> list[DataFrame]:
    """What each pass chooses for the labels of `picked`, few enough for their chosen vectors to be sent to all tasks."""
    chosen: dict[str, list[np.ndarray]] = {}
    passes: list[DataFrame] = []
    farthest = Window.partitionBy("label").orderBy(F.desc("gap"), "path")
    while True:
        latest = picked.orderBy("label", "rank").collect()
        for row in latest:
            chosen.setdefault(row.label, []).append(np.array(row.features))
        unfinished = {row.label: np.array(chosen[row.label]) for row in latest if row.more}
        if not unfinished:
            return passes
        own = rows.filter(F.col("label").isin(list(unfinished)))
        gaps = own.mapInPandas(_gaps_to(unfinished), "label string, path string, gap double").distinct()
        keys = gaps.withColumn("place", F.row_number().over(farthest)).filter(F.col("place") <= pool).drop("place")
        candidates = own.join(keys, ["label", "path"]).dropDuplicates(["label", "path"])
        counts = {label: len(vectors) for label, vectors in unfinished.items()}
        picked = materialize(candidates.groupBy("label").applyInPandas(_choose(counts, n, pool), PICKS))
        passes.append(picked)


def _nearest(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each vector to the nearest of the others."""
    squares = np.full(len(vectors), np.inf)
    for other in others:
        squares = np.minimum(squares, ((vectors - other) ** 2).sum(axis=1))
    return np.round(np.sqrt(squares), DECIMALS)


def _gaps_to(chosen: dict[str, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Batch function: the rows that differ from all chosen images of their label, with their gaps."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[start : start + BATCH_ROWS]
                vectors = np.stack(part["features"].to_numpy()).astype(np.float64)
                gap = np.zeros(len(part))
                for label, at in part.groupby("label").indices.items():
                    gap[at] = _nearest(vectors[at], chosen[label])
                yield part[["label", "path"]].assign(gap=gap)[gap > 0]

    return measure


def _choose(counts: dict[str, int], n: int, pool: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Group function: the next images of a label, from the rows with its largest gaps.

    A full pool may have left rows out. They come after its last row, so an image is certain only up to there.
    """

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("path", ignore_index=True)
        vectors = np.stack(group["features"].to_numpy()).astype(np.float64)
        paths, gap = group["path"].to_numpy(), group["gap"].to_numpy().copy()
        before = counts[group["label"][0]]
        full = len(group) >= pool
        last = (-gap.min(), paths[gap == gap.min()][-1])
        taken, gaps = [], []
        while before + len(taken) < n:
            at = int(gap.argmax())
            if gap[at] == 0 or (full and (-gap[at], paths[at]) > last):
                break
            taken.append(at)
            gaps.append(gap[at])
            gap = np.minimum(gap, _nearest(vectors, vectors[at : at + 1]))
        found = group.loc[taken, ["label", "path"]].assign(rank=range(before + 1, before + len(taken) + 1), gap=gaps)
        return found.assign(features=list(vectors[taken]), more=full and before + len(taken) < n)

    return choose


def diverse_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 45 images of each label that differ most, from the feature table."""
    return diverse_sample(read_features(spark, tables_dir))
