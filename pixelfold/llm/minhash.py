"""Near duplicates by MinHash signatures whose coordinates all come from two permutations."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import linking
from pixelfold.llm import textbytes as tb
from pixelfold.llm.linking import Similarity

SPREAD = np.uint64(0x2545F4914F6CDD1D)


def _permuted(places: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    places = places * np.uint32(0x7FEB352D)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x846CA68B)
    places ^= places >> np.uint32(16)
    return places


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash of non-empty shingle sets, one row per set.

    A first permutation gives each shingle its place on a circle of 2**32. Coordinate k is the smallest value
    that a second permutation, shifted k places around the circle, gives to the set's places.
    """
    places = (tb.mix(np.concatenate(sets) ^ SPREAD) >> np.uint64(32)).astype(np.uint32)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(_permuted(places + np.uint32(k)), firsts) for k in range(length)], axis=1)


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> list[np.ndarray]:
    """One key per band of a set's signature; empty sets have none."""
    filled = [k for k, own in enumerate(sets) if len(own)]
    keys = [np.zeros(0, np.uint64)] * len(sets)
    if filled:
        parts = signatures([sets[k] for k in filled], bands * rows).reshape(len(filled), bands, rows).astype(np.uint64)
        found = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(filled), bands))
        for row in range(rows):
            found = tb.mix(found * SPREAD + parts[:, :, row])
        for k, own in zip(filled, found, strict=True):
            keys[k] = own
    return keys


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    bands: int = 30,
    rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Component of every document: `doc_id, n_shingles, component_id, kept`.

    Texts are compared in lower case (A-Z only), as words between ASCII white space. Texts that agree in a band
    of their signatures are candidates, and only pairs whose whole shingle sets are similar enough link. A pair
    of similarity s has no band in common with probability `(1 - s**rows)**bands`: 2 in 100 million at 0.85,
    6 in a million at 0.8.

    `component_id` is the smallest id that a document reaches by links, and `kept` marks the document of that
    id. One row comes out per input row, linked by its own text even where rows share an id. Null and empty
    texts have no shingles and no links, and stay. Rows without an id take part in links, but have neither
    component nor `kept`. An empty table gives an empty result.
    """
    found = linking.search(docs, similarity, partial(band_keys, bands=bands, rows=rows), id_col, text_col)
    return linking.component_ids(found).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def minhash_components(spark, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles, over the whole collection."""
    return find_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), Similarity(words=3, percent=85))
