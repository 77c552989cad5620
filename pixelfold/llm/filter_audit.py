"""What each text filter of a sequence removes, for every order of the filters, and each one's fair share.

A game gives every coalition of filters the number of documents that it removes together. Its potential is
found from smaller to larger coalitions, and a filter's Shapley value is the potential of all filters less
that of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb

FILTERS = "ABCDE"
UPPER_CASE = bytes(range(0x41, 0x5B))
LATER_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#$%&*|"
PIECE_BYTES = 1 << 20
REPORT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def word_counts(text: bytes, piece: int = PIECE_BYTES) -> tuple[int, int]:
    """Number of words and of distinct words; long texts are split piece by piece."""
    seen: set[bytes] = set()
    words, start = 0, 0
    while start < len(text):
        end = start + piece
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        own = text[start:end].split()
        words += len(own)
        seen.update(own)
        start = end
    return words, len(seen)


def failed_filters(text: bytes, min_words: int = 200, min_distinct_pct: int = 50, max_upper_pct: int = 2) -> int:
    """Bits of the filters that a text fails on its own: few words, few distinct words, many capitals, symbols."""
    words, distinct = word_counts(text)
    upper = len(text) - len(text.translate(None, UPPER_CASE))
    characters = len(text.translate(None, LATER_BYTES))
    fails = (words < min_words, 100 * distinct < min_distinct_pct * words, 100 * upper > max_upper_pct * characters, len(text.translate(None, SYMBOLS)) < len(text))
    return sum(failed << k for k, failed in enumerate(fails))


def failures(docs: DataFrame, id_col: str = "doc_id", part_col: str = "source", text_col: str = "text") -> DataFrame:
    """Filters that each document fails, as bits in the order of `FILTERS`: `doc_id, part, failed`.

    The fifth filter turns down a text that a row with a smaller id has as well, anywhere in the table. Rows
    without an id count as the last. Null texts are empty, and a null part is the empty string.
    """

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        whole = data.tobytes()
        texts = [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return [np.array([failed_filters(text) for text in texts], dtype=np.int32), [sha256(text).digest() for text in texts]]

    keys = F.struct(tb.column(id_col).alias("doc_id"), F.coalesce(tb.column(part_col).cast("string"), F.lit("")).alias("part"))
    measured = tb.scan_texts(docs.select(keys.alias("keys"), tb.column(text_col).alias("text")), run, "failed int, digest binary", "keys").select("doc_id.*", "failed", "digest").checkpoint()
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("first")).select(F.col("digest").alias("same"), "first", F.lit(0).alias("copy"))
    found = measured.join(firsts, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    return found.select("doc_id", "part", F.col("failed").bitwiseOR(F.coalesce("copy", F.lit(1 << (len(FILTERS) - 1)))).alias("failed"))


def removed_by(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition of filters removes, from the number of documents by the set of filters they fail."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) > 0) @ counts


def shapley_sums(removed: np.ndarray, filters: int) -> list[int]:
    """Documents that each filter removes, summed over all orders of the filters."""
    scale = factorial(filters)
    potential = [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [k for k in range(filters) if coalition >> k & 1]
        potential[coalition] = (scale * int(removed[coalition]) + sum(potential[coalition ^ 1 << k] for k in members)) // len(members)
    return [potential[-1] - potential[-1 - (1 << k)] for k in range(filters)]


def report(counts: np.ndarray, filters: str = FILTERS) -> Iterator[tuple]:
    """One row per order and step, from the number of all, good and toxic documents by the set of filters they fail."""
    removed = removed_by(counts)
    shares = shapley_sums(removed[:, 0], len(filters))
    total = int(counts[:, 0].sum())
    for order in permutations(range(len(filters))):
        before = 0
        for step, own in enumerate(order, 1):
            after = before | 1 << own
            here, good, toxic = (removed[after] - removed[before]).tolist()
            fails = int(removed[1 << own, 0])
            yield "".join(filters[k] for k in order), step, total - int(removed[after, 0]), here, fails - here, int(counts[1 << own, 0]), good, toxic, shares[own]
            before = after


def audit(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Effect of each filter at each step of every order, per part of the collection.

    `failed` has `doc_id, part, failed`, and `labels` has the id with `quality` and `toxic`, each 1 where it holds.
    Where an id has several labels, one that holds is enough. Documents without labels are neither good nor
    toxic. A row says how many documents the step keeps and removes, how many that fail its filter were gone
    before, how many fail its filter alone, how many good and toxic ones it removes, and what the filter
    removes summed over all orders. An empty table gives an empty result.
    """
    holds = [F.max(F.coalesce((F.col(name) == 1).cast("long"), F.lit(0))).alias(name) for name in ("quality", "toxic")]
    known = labels.groupBy(tb.column(id_col).alias("doc_id")).agg(*holds)
    counts = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in ("quality", "toxic")])

    def rows(table: pa.Table) -> pa.Table:
        found = np.zeros((1 << len(FILTERS), 3), dtype=np.int64)
        found[table.column("failed").to_numpy()] = np.stack([table.column(name).to_numpy() for name in ("n", "quality", "toxic")], axis=1)
        columns = list(zip(*report(found), strict=True))
        part = table.column("part")[0].as_py()
        arrays = [pa.array([part] * len(columns[0])), pa.array(columns[0]), pa.array(columns[1], pa.int32()), *[pa.array(column, pa.int64()) for column in columns[2:]]]
        return pa.Table.from_arrays(arrays, names=[field.split()[0] for field in REPORT.split(", ")])

    return counts.groupBy("part").applyInArrow(rows, REPORT)


def filter_interactions(spark, tables_dir: str) -> DataFrame:
    """Effect of five text filters in every order, per source of the collection."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return audit(failures(docs), spark.read.parquet(f"{tables_dir}/labels.parquet"))
