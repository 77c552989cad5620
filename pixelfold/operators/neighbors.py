"""Centroids, nearest-centroid labels and k-nearest-neighbour search in score space.

Neighbour search never forms all pairs. It picks P pivot rows (P grows like the square root
of the row count and is capped), puts every row in the cell of its nearest pivot, and records
each cell's radius. By the triangle inequality a query q can only have a neighbour in cell c
if ``d(q, pivot_c) - radius_c`` is at most q's current k-th distance bound, which the pivots
themselves provide (they are real rows). The exact search visits exactly those cells; the
approximate search visits at most a fixed share of those, nearest pivot first. The exact
search first looks in each query's own cell; the k-th distance found there is usually a much
tighter bound than the pivots give, so fewer other cells need a visit.

Work is done per block: small cells are packed together, and large ones split, into blocks of
about ``block_rows`` reference rows, and the queries visiting a block are split the same way. A
query travels once to each block, not to each cell, and is compared with the cells it visits
there. Blocks grow with the table up to a bound, so a hot cell becomes many bounded tasks. Each block keeps its own top k per query under the final order (distance, then
neighbour id; distances equal to nine decimals are ties), and a ``WindowGroupLimit`` merges
the bounded candidate lists.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions import blas

MAX_PIVOTS = 1024
BLOCK_ROWS = 1024
MAX_BLOCK_ROWS = 16384
# queries of a block that are compared at once
COMPARED_ROWS = 256
BROADCAST_BYTES = 64 * 1024 * 1024
SLACK = 1e-9
# distances equal to this many decimals are ties, broken by neighbour or label order
TIE_DIGITS = 9


def label_centroids(valid: DataFrame, vec: str = "scores") -> DataFrame:
    """Per (label, component): rows of the label and the mean of that component.

    The explode feeds a partial aggregation in the same stage, so a hot label ships one
    partial row per component and task.
    """
    return (
        valid.select("label", F.posexplode(F.col(vec)).alias("component", "v"))
        .groupBy("label", "component")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))
        .select("label", F.col("component").cast("int"), F.col("n").cast("long"), "mean")
    )


def centroid_vectors(centroids_long: DataFrame) -> DataFrame:
    """``label, centroid array<double>`` from the long centroid table."""
    return centroids_long.groupBy("label").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("component", "mean"))), lambda s: s["mean"]).alias("centroid")
    )


def _exact_sq(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact squared distances (rows of q × rows of r), in bounded chunks."""
    out = np.empty((q.shape[0], r.shape[0]))
    step = max(1, 2_000_000 // max(1, r.shape[0] * max(1, r.shape[1])))
    for s in range(0, q.shape[0], step):
        diff = q[s : s + step, None, :] - r[None, :, :]
        out[s : s + step] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def nearest_centroid(valid: DataFrame, centroids: DataFrame, vec: str = "scores") -> DataFrame:
    """Per row: the label of the nearest centroid (ties to the smallest label) and the distance.

    The centroid matrix is one row per label. When its size is within ``BROADCAST_BYTES`` it
    ships with the function to every task; otherwise the blocked neighbour search runs with
    the centroids as the reference rows.
    """
    cents = centroids.select("label", "centroid")
    n_labels = cents.count()
    width = len(cents.first()["centroid"]) if n_labels else 0
    if n_labels * max(1, width) * 8 > BROADCAST_BYTES:
        found = knn(valid.select(F.col("path").alias("id"), F.col(vec).alias("vec")),
                    cents.select(F.col("label").alias("id"), F.col("centroid").alias("vec")), k=1, exclude_self=False)
        pred = found.select(F.col("id").alias("path"), F.col("neighbor").alias("predicted"), "distance")
        return valid.select("path", "label").join(pred, on="path", how="inner")
    rows = sorted(cents.collect(), key=lambda r: r["label"])
    labels = [r["label"] for r in rows]
    matrix = np.array([r["centroid"] for r in rows], dtype=np.float64) if rows else np.zeros((0, width))

    def assign(batches):
        blas.worker_single_thread()
        for pdf in batches:
            if len(pdf) == 0 or not labels:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            d2 = _exact_sq(x, matrix)
            best = np.argmin(np.round(np.sqrt(d2), TIE_DIGITS), axis=1)
            yield pd.DataFrame(
                {
                    "path": pdf["path"],
                    "label": pdf["label"],
                    "predicted": [labels[i] for i in best],
                    "distance": np.sqrt(d2[np.arange(len(best)), best]),
                }
            )

    return valid.select("path", "label", vec).mapInPandas(assign, "path string, label string, predicted string, distance double")


@dataclass(frozen=True)
class SearchPlan:
    pivots: np.ndarray
    pivot_ids: list
    radius: np.ndarray
    packs: np.ndarray

    def by_pack(self, cells: list[int]) -> list[list[int]]:
        """Cells grouped by the pack that holds them; each group begins with the pack's number."""
        groups: dict[int, list[int]] = {}
        for cell in cells:
            groups.setdefault(int(self.packs[cell]), [int(self.packs[cell])]).append(cell)
        return list(groups.values())


def _packed(rows: np.ndarray, block_rows: int) -> tuple[np.ndarray, list[int]]:
    """The pack of each cell, and the number of blocks of each pack: several small cells, or a large one in many blocks."""
    packs, sizes = np.zeros(len(rows), dtype=np.int64), [0]
    for cell, n in enumerate(rows.tolist()):
        if sizes[-1] and sizes[-1] + n > block_rows:
            sizes.append(0)
        sizes[-1] += n
        packs[cell] = len(sizes) - 1
    return packs, [max(1, math.ceil(n / block_rows)) for n in sizes]


def _empty_found() -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series([], dtype=object), "neighbor": pd.Series([], dtype=object), "distance": pd.Series([], dtype="float64")})


def _pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(_exact_sq(x, pivots))


def knn(
    queries: DataFrame,
    refs: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    probes: int | None = None,
    block_rows: int | None = None,
    max_pivots: int = MAX_PIVOTS,
    probe_share: float = 0.0,
) -> DataFrame:
    """k nearest reference rows of every query: ``id, rank, neighbor, distance``.

    Inputs have ``id string, vec array<double>``. Ties are broken by neighbour id in byte
    order. Every query first searches its own cell. With ``probes=None`` the search is then
    exact. Otherwise each query visits at most ``max(probes, probe_share * P)`` cells in all,
    taking the cells that can still hold a neighbour nearest pivot first: the approximate
    search, exact whenever that many cells suffice, with work per query bounded at any scale. ``exclude_self`` drops a reference with the query's own id.
    """
    spark = queries.sparkSession
    n_refs = refs.count()
    if n_refs == 0:
        return spark.createDataFrame([], "id string, rank int, neighbor string, distance double")
    block_rows = block_rows or min(MAX_BLOCK_ROWS, max(BLOCK_ROWS, math.ceil(n_refs / 8)))
    p = max(1, min(max_pivots, int(math.ceil(math.sqrt(n_refs)))))
    max_cells = None if probes is None else max(probes, int(math.ceil(probe_share * p)))
    picked = refs.orderBy(F.xxhash64("id"), "id").limit(p).collect()
    pivots = np.array([r["vec"] for r in picked], dtype=np.float64)
    pivot_ids = [r["id"] for r in picked]

    def to_cells(batches):
        blas.worker_single_thread()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            d = _pivot_distances(x, pivots)
            cell = np.argmin(d, axis=1)
            yield pd.DataFrame({"id": pdf["id"], "vec": pdf["vec"], "cell": cell.astype(np.int32), "dcell": d[np.arange(len(cell)), cell]})

    cells = refs.select("id", "vec").mapInPandas(to_cells, "id string, vec array<double>, cell int, dcell double")
    cells = cells.checkpoint(eager=True)
    stats = {r["cell"]: (r["n"], r["radius"]) for r in cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("dcell").alias("radius")).collect()}
    radius = np.full(p, -np.inf)
    sizes = np.zeros(p, dtype=np.int64)
    for c, (n, r) in stats.items():
        radius[c] = r
        sizes[c] = n
    packs, blocks = _packed(sizes, block_rows)
    plan = SearchPlan(pivots, pivot_ids, radius, packs)
    pivot_index = {pid: j for j, pid in enumerate(pivot_ids)}

    n_blocks = F.element_at(F.array(*map(F.lit, blocks)), F.col("pack") + 1)
    pack = F.element_at(F.array(*map(F.lit, packs.tolist())), F.col("cell") + 1).cast("int")
    ref_blocks = cells.withColumn("pack", pack).withColumn("sub", F.pmod(F.xxhash64("id"), n_blocks).cast("int")).select("id", "vec", "cell", "pack", "sub")

    def own_cell(batches):
        blas.worker_single_thread()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            cell = np.argmin(_pivot_distances(x, plan.pivots), axis=1)
            yield pd.DataFrame({"id": pdf["id"], "vec": pdf["vec"], "cells": [plan.by_pack([int(c)]) for c in cell]})

    def to_targets(batches):
        blas.worker_single_thread()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            d = _pivot_distances(x, plan.pivots)
            lower = np.maximum(0.0, d - plan.radius[None, :])
            lower[:, plan.radius == -np.inf] = np.inf
            found_bound = pdf["bound"].to_numpy() if "bound" in pdf else None
            targets = []
            for i, qid in enumerate(pdf["id"]):
                order = np.argsort(lower[i] if max_cells is None else d[i], kind="stable")
                dist = d[i].copy()
                if exclude_self and qid in pivot_index:
                    dist[pivot_index[qid]] = np.inf
                finite = np.sort(dist[np.isfinite(dist)])
                bound = finite[k - 1] if finite.size >= k else np.inf
                if found_bound is not None and found_bound[i] is not None and np.isfinite(found_bound[i]):
                    bound = min(bound, float(found_bound[i]))
                limit = bound * (1 + SLACK) + SLACK
                chosen = [int(c) for c in order if lower[i, c] <= limit]
                if found_bound is not None:
                    own = int(np.argmin(d[i]))
                    chosen = [c for c in chosen if c != own]
                if max_cells is not None:
                    chosen = chosen[: max(0, max_cells - (1 if found_bound is not None else 0))]
                targets.append(plan.by_pack(chosen))
            yield pd.DataFrame({"id": pdf["id"], "vec": pdf["vec"], "cells": targets})

    def block_topk(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        blas.worker_single_thread()
        if len(qpdf) == 0 or len(rpdf) == 0:
            return _empty_found()
        q = np.stack(qpdf["vec"].to_numpy()).astype(np.float64)
        r = np.stack(rpdf["vec"].to_numpy()).astype(np.float64)
        rid = rpdf["id"].to_numpy()
        qn = np.einsum("ij,ij->i", q, q)
        rn = np.einsum("ij,ij->i", r, r)
        visited = np.zeros((len(q), len(plan.pivots)), dtype=bool)
        for i, own in enumerate(qpdf["cells"]):
            visited[i, own[1:]] = True
        rcell = rpdf["cell"].to_numpy()
        out_id, out_nb, out_d = [], [], []
        tol = 1e-9 * (qn.max(initial=0.0) + rn.max(initial=0.0)) + 1e-12
        for i, qid in enumerate(qpdf["id"]):
            if i % COMPARED_ROWS == 0:
                part = slice(i, i + COMPARED_ROWS)
                approx = np.where(visited[part][:, rcell], qn[part, None] + rn[None, :] - 2.0 * (q[part] @ r.T), np.inf)
            row = approx[i % COMPARED_ROWS]
            if exclude_self:
                row[rid == qid] = np.inf
            finite = np.isfinite(row)
            if not finite.any():
                continue
            kth = np.partition(row[finite], min(k, finite.sum()) - 1)[min(k, finite.sum()) - 1]
            cand = np.flatnonzero(row <= kth + tol)
            diff = r[cand] - q[i]
            exact = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            order = sorted(range(len(cand)), key=lambda j: (round(float(exact[j]), TIE_DIGITS), rid[cand[j]].encode("utf-8")))[:k]
            for j in order:
                out_id.append(qid)
                out_nb.append(rid[cand[j]])
                out_d.append(float(exact[j]))
        if not out_id:
            return _empty_found()
        return pd.DataFrame({"id": pd.Series(out_id, dtype=object), "neighbor": pd.Series(out_nb, dtype=object), "distance": np.asarray(out_d, dtype=np.float64)})

    def search(wanted: DataFrame) -> DataFrame:
        """Candidates of every query in the cells it lists: at most k per query and block."""
        wanted = wanted.persist(StorageLevel.MEMORY_AND_DISK)
        visits = wanted.select("id", "vec", F.explode("cells").alias("cells")).withColumn("pack", F.col("cells")[0])
        visits = visits.withColumn("sub", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        # one row per block; adaptive execution broadcasts it from its measured size
        load_side = visits.groupBy("pack", "sub").agg(F.count(F.lit(1)).alias("_q")).withColumn(
            "_chunks", F.greatest(F.lit(1), F.ceil(F.col("_q") / F.lit(block_rows))).cast("int")
        ).select("pack", "sub", "_chunks")
        q_side = visits.join(load_side, ["pack", "sub"]).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("_chunks")).cast("int"))
        r_side = ref_blocks.join(load_side, ["pack", "sub"]).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        keys = ["pack", "sub", "chunk"]
        return (
            q_side.select(*keys, "id", "vec", "cells")
            .groupBy(*keys)
            .cogroup(r_side.select(*keys, "id", "vec", "cell").groupBy(*keys))
            .applyInPandas(block_topk, "id string, neighbor string, distance double")
        )

    best = Window.partitionBy("id").orderBy(F.round("distance", TIE_DIGITS).asc(), F.col("neighbor").asc())
    items = queries.select("id", "vec")
    schema = "id string, vec array<double>, cells array<array<int>>"
    # search each query's own cell first; the k-th distance found there tightens the bound
    # that decides which other cells can hold a neighbour
    first = search(items.mapInPandas(own_cell, schema)).persist(StorageLevel.MEMORY_AND_DISK)
    top = first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    bounds = top.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.max("distance").alias("_d")).select(
        "id", F.when(F.col("_n") >= k, F.col("_d")).alias("bound")
    )
    rest = items.join(bounds, on="id", how="left").select("id", "vec", "bound")
    found = first.unionByName(search(rest.mapInPandas(to_targets, schema)))
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("id", F.col("rank").cast("int"), "neighbor", "distance")
    )


def nearest_images(
    valid: DataFrame, k: int = 5, probes: int | None = None, probe_share: float = 0.0, vec: str = "scores"
) -> DataFrame:
    """The k nearest other rows of every row: ``path, rank, neighbor, distance``."""
    items = valid.select(F.col("path").alias("id"), F.col(vec).alias("vec"))
    return knn(items, items, k=k, exclude_self=True, probes=probes, probe_share=probe_share).withColumnRenamed("id", "path")
