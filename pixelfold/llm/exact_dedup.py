"""Exact deduplication by composable polynomial fingerprints, confirmed by comparing the texts chunk by chunk."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold import session
from pixelfold.llm import textbytes as tb
from pixelfold.llm.linking import keep_rows, row_key
from pixelfold.llm.parts import ranges

BASE = 1_000_003
MODULI = (2_147_483_647, 2_147_483_629)
CHUNK_BYTES = 1 << 16


def combine(left: tuple[int, int], right: tuple[int, int], modulus: int) -> tuple[int, int]:
    """Hash and length of two joined byte strings, from the hash and length of each."""
    return (left[0] * pow(BASE, right[1], modulus) + right[0]) % modulus, left[1] + right[1]


def chunk_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, modulus: int) -> np.ndarray:
    """Polynomial hash of each non-empty chunk; the chunks cover `data` without gaps."""
    powers = np.ones(int(lengths.max(initial=0)) + 1, dtype=np.uint64)
    known = 1
    while known < len(powers):
        powers[known : 2 * known] = powers[: min(known, len(powers) - known)] * np.uint64(pow(BASE, known, modulus)) % np.uint64(modulus)
        known *= 2
    to_end = np.repeat(starts + lengths, lengths) - np.arange(len(data)) - 1
    return np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[to_end], starts) % np.uint64(modulus)


def fingerprints(data: np.ndarray, offsets: np.ndarray, moduli: tuple[int, int] = MODULI, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """62-bit fingerprint of each text, put together from the hashes of its chunks."""
    sizes = np.diff(offsets)
    chunks = -(-sizes // chunk_bytes)
    number = ranges(np.zeros(len(chunks), dtype=np.int64), chunks)
    starts = np.repeat(offsets[:-1], chunks) + number * chunk_bytes
    lengths = np.minimum(chunk_bytes, np.repeat(offsets[1:], chunks) - starts)
    firsts = np.concatenate([[0], np.cumsum(chunks)])
    result = np.zeros(len(sizes), dtype=np.int64)
    for modulus in moduli:
        hashes = chunk_hashes(data, starts, lengths, modulus) if len(starts) else np.zeros(0, dtype=np.uint64)
        whole = np.zeros(len(sizes), dtype=np.int64)
        whole[chunks > 0] = hashes[firsts[:-1][chunks > 0]]
        for row in np.flatnonzero(chunks > 1):
            found = (0, 0)
            for k in range(firsts[row], firsts[row + 1]):
                found = combine(found, (int(hashes[k]), int(lengths[k])), modulus)
            whole[row] = found[0]
        result = (result << 31) | whole
    return result


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without white space."""
    kept = tb.flags(tb.IN_WORD, data)
    return data[kept], np.concatenate([[0], np.cumsum(tb.counts(kept, offsets))])


def find_copies(docs: DataFrame, moduli: tuple[int, int] = MODULI, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of every document: `doc_id, keep_id, group_size, kept, text_sha256`.

    Texts are equal when they agree after white space is deleted. Of a group, the document with the most
    characters stays, on a tie the one with the smallest id. Null texts count as empty, and all empty
    texts are equal. One row comes out per input row; rows that repeat an id with an equal text count in
    `group_size`, and all of them carry `kept` if their id stays. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    session.shared_dir(spark)

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        characters = tb.counts(tb.flags(tb.CHARACTER_START, data), offsets)
        data, offsets = normalized(data, offsets)
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [fingerprints(data, offsets, moduli), np.diff(offsets), characters, digests]

    marks = tb.scan_texts(docs, measure, "mark long, size long, characters long, digest binary", id_col, text_col).checkpoint()
    several = marks.groupBy("mark", "size").count().filter("count > 1").select("mark", "size")
    suspects = marks.join(several, ["mark", "size"]).groupBy("doc_id").agg(F.first("mark").alias("any_mark"))
    false_matches = _differing(docs, suspects, moduli, id_col, text_col).checkpoint()
    groups = marks.withColumn("apart", F.lit(None).cast("binary"))
    if not false_matches.isEmpty():
        groups = marks.join(false_matches.withColumn("differs", F.lit(True)), ["mark", "size"], "left").withColumn("apart", F.when(F.col("differs"), F.col("digest"))).drop("differs")
    group = ["mark", "size", "apart"]
    kept = groups.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("characters"), F.col("doc_id"))).alias("first"))
    larger = kept.filter("group_size > 1").select(*[F.col(c).alias(f"its_{c}") for c in group], "group_size", F.col("first.doc_id").alias("first_id"), F.lit(True).alias("found"))
    same = (F.col("mark") == F.col("its_mark")) & (F.col("size") == F.col("its_size")) & F.col("apart").eqNullSafe(F.col("its_apart"))
    keep_id = F.when(F.col("found"), F.col("first_id")).otherwise(F.col("doc_id"))
    return groups.join(larger, same, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _differing(docs: DataFrame, suspects: DataFrame, moduli: tuple[int, int], id_col: str, text_col: str) -> DataFrame:
    """Fingerprints under which texts differ.

    The texts of equal fingerprints are compared as a stream of chunks: the smallest and the largest
    version of a chunk agree exactly when all versions do, so a group of any size needs room for two.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in tb.slices(batches):
            data, offsets = normalized(data, offsets)
            marks = fingerprints(data, offsets, moduli)
            for first in range(0, int(np.diff(offsets).max(initial=0)), CHUNK_BYTES):
                rows = np.flatnonzero(np.diff(offsets) > first)
                parts = [data[offsets[row] + first : min(offsets[row] + first + CHUNK_BYTES, offsets[row + 1])].tobytes() for row in rows]
                yield pa.RecordBatch.from_pydict({"mark": marks[rows], "size": np.diff(offsets)[rows], "chunk": np.full(len(rows), first), "part": pa.array(parts, pa.binary())})

    texts = docs.select(tb.column(id_col).alias("id"), tb.column(text_col).cast("string").alias("text"))
    compared = texts.join(suspects, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    parts = compared.mapInArrow(chunks, "mark long, size long, chunk long, part binary")
    versions = parts.groupBy("mark", "size", "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    return versions.filter("low != high").select("mark", "size").distinct()


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    rows = docs.select(F.struct(tb.column(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key")).alias("row"), tb.column(text_col).alias("text"))
    found = find_copies(rows, id_col="row").select("doc_id.*", F.col("kept").alias("stays"))
    return keep_rows(docs, found, id_col, text_col)


def exact_copies(spark, tables_dir: str) -> DataFrame:
    """Exact copies among all documents of the collection, white space aside."""
    return find_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
