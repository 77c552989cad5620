"""Independent NumPy computation of sampling, scaling and uncentred PCA for comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq


def load_features(tables_dir: str):
    t = pq.read_table(f"{tables_dir}/image_features.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault(r["path"], r)
    return list(seen.values())


def sample(rows, n=45):
    by = {}
    for r in rows:
        by.setdefault(r["label"], []).append(r)
    out = []
    for label, group in by.items():
        group.sort(key=lambda r: r["path"].encode("utf-8"))
        out.extend(group[:n])
    return out


def fit(rows, k=128, d=1280):
    valid = [r for r in rows if r["features"] is not None]
    x = np.array([np.asarray(r["features"], dtype=np.float32).astype(np.float64) for r in valid])
    std = x.std(axis=0, ddof=1)
    z = np.where(std > 0, x / np.where(std > 0, std, 1), 0.0)
    cov = np.cov(z, rowvar=False, ddof=1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    kk = max(1, min(k, d, len(valid) - 1))
    w = vecs[:, :kk].copy()
    for j in range(kk):
        mag = np.abs(w[:, j])
        top = int(np.flatnonzero(mag >= mag.max() - 1e-9)[0])
        if w[top, j] < 0:
            w[:, j] = -w[:, j]
    ratios = vals / vals.sum()
    return {"paths": [r["path"] for r in valid], "labels": [r["label"] for r in valid], "z": z, "w": w, "ratios": ratios, "k": kk, "std": std}
