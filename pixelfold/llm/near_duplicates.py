"""Near duplicates by the Jaccard similarity of word shingles, joined on grouped prefixes."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import linking
from pixelfold.llm import textbytes as tb
from pixelfold.llm.linking import Similarity


def prefixes(sets: list[np.ndarray], similarity: Similarity) -> list[np.ndarray]:
    """Keys of each shingle set, of which two linked sets have at least one in common.

    A set's shingles fall into cells by their hashes, a few to a cell, and the contents of a cell are one
    element. Each shingle that only one of two sets holds changes one cell. So if linked sets can differ by
    d shingles, their first d + 1 elements meet, in any order common to all sets. An element holds several
    shingles, which texts of different origin hardly ever share. The number of cells is a power of two that
    follows from the size; a set that can link to one with more cells has the keys for both numbers.

    Where sets have too few elements for that, the first single shingles are keys as well. Sets that can
    link to equal ones only have no keys.
    """
    sizes = np.array([len(own) for own in sets], dtype=np.int64)
    differ = similarity.may_differ(sizes)
    per_cell = 0.45 * similarity.percent / (100 - similarity.percent) if similarity.percent < 100 else 1.0
    own = _cell_bits(sizes, per_cell)
    larger = _cell_bits(100 * sizes // similarity.percent, per_cell)
    keys: list[list[np.ndarray]] = [[] for _ in sets]
    few = np.zeros(len(sets), dtype=bool)
    for more in range(int((larger - own).max(initial=-1)) + 1):
        bits, rows = own + more, np.flatnonzero((differ > 0) & (own + more <= larger))
        if not len(rows):
            continue
        hashes = np.concatenate([sets[row] for row in rows])
        owner = np.repeat(rows, sizes[rows])
        cell = (hashes >> np.uint64(1)) >> (63 - bits[owner]).astype(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (cell[1:] != cell[:-1])]))
        elements, owner = tb.mix(np.add.reduceat(tb.mix(hashes), starts)), owner[starts]
        order = np.lexsort((elements, owner))
        elements, firsts = elements[order], np.append(np.searchsorted(owner, rows), len(owner))
        few[rows] |= np.diff(firsts) <= differ[rows]
        for row, first, last in zip(rows, firsts[:-1], firsts[1:], strict=True):
            keys[row].append(elements[first : min(last, first + differ[row] + 1)])
    for row in np.flatnonzero(few):
        keys[row].append(tb.mix(sets[row][: similarity.prefix(int(sizes[row]))]))
    return [np.concatenate([np.zeros(0, np.uint64), *own]) for own in keys]


def _cell_bits(sizes: np.ndarray, per_cell: float) -> np.ndarray:
    """Logarithm of the number of cells for sets of these sizes."""
    return np.maximum(np.log2(np.maximum(sizes, 1) / per_cell).astype(np.int64), 0)


def _search(docs: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    return linking.search(docs, similarity, partial(prefixes, similarity=similarity), id_col, text_col)


def find_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document: `doc_id, n_shingles, component_id`, the smallest id it reaches by links.

    Texts are compared in lower case (A-Z only), as words between ASCII white space. One row comes out per
    input row, linked by its own text even where rows share an id. Null and empty texts have no shingles and
    no links. Rows without an id take part in links, but name no component and are given none.
    """
    return linking.component_ids(_search(docs, similarity, id_col, text_col))


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id, rows without an id last.

    Rows are told apart by id and text. Texts without words stay.
    """
    found = _search(docs, similarity, id_col, text_col).filter("n_shingles > 0")
    stays = F.col("key").eqNullSafe(F.col("first.key")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return linking.keep_rows(docs, found.select("doc_id", "key", stays.alias("stays")), id_col, text_col)


def near_duplicate_components(spark, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles, over the whole collection."""
    return find_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), Similarity(words=3, percent=90))
