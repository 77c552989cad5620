"""Work on batches in small parts: results stay whole while little is held at once."""

import sys

import numpy as np
import pandas as pd

from pixelfold.operators import  neighbors, reduce


def test_vectors_are_scaled_in_slices():
    rows = pd.DataFrame({"path": [str(i) for i in range(2500)], "features": list(np.arange(5000, dtype=np.float32).reshape(-1, 2))})
    parts = list(reduce.scale_fn("features", np.array([1.0, 2.0]), ["path"])([rows]))
    assert max(map(len, parts)) <= 1000
    assert np.stack(pd.concat(parts)["scaled"]).sum(axis=0).tolist() == [sum(range(0, 5000, 2)), 2 * sum(range(1, 5000, 2))]


def test_small_cells_share_a_block_and_large_ones_are_split():
    packs, blocks = neighbors._packed(np.array([3, 4, 0, 25, 2, 2]), 10)
    assert packs.tolist() == [0, 0, 0, 1, 2, 2]
    assert blocks == [1, 3, 1]
