"""Substring deduplication: remove passages that occur anywhere else in the collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.llm import textbytes as tb
from pixelfold.llm.repeats import bucket_count, repeated_places


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tb.spans(tb.flags(tb.IN_WORD, data), offsets)


def _lists(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry of a column of lists."""
    ends = places.offsets.to_numpy()
    return np.repeat(np.arange(len(places)), np.diff(ends)), places.values.to_numpy()[ends[0] : ends[-1]].astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every document: `doc_id, n_words, n_removed, kept_text`.

    Words are separated by ASCII white space. A word goes if a run of `window` words around it also begins
    at another place of the collection, in the same document or another; all runs are judged on the input,
    so every copy of a passage goes. The words that stay are joined by one space.

    The reference blocks are the non-overlapping blocks of half a window that each document divides into;
    every passage of `window` words holds one. All runs of that length in all documents are looked up among
    them. Around each block that occurs elsewhere, the runs of `window` words are compared in turn, and
    neighbouring finds make up the maximal repeat. Runs are told apart by 64-bit hashes.

    One row comes out per input row. A repeated row repeats all its passages. Null and empty texts have
    no words; documents shorter than `window` stay whole.
    """
    block = (window + 1) // 2
    buckets = bucket_count(docs, text_col)
    text = tb.column(text_col).cast("string")
    keyed = docs.select(F.struct(tb.column(id_col).alias("id"), F.xxhash64(tb.column(id_col), text).alias("key")).alias("row"), text.alias("text"))

    def probe(data: np.ndarray, offsets: np.ndarray, _: pa.Array) -> tuple[np.ndarray, ...]:
        starts, ends, firsts = _words(data, offsets)
        at, values = tb.window_hashes(tb.span_hashes(data, starts, ends), firsts, block)
        rows = np.searchsorted(firsts, at, side="right") - 1
        places = at - firsts[rows]
        return values, rows, places, places % block == 0

    def extend(data: np.ndarray, offsets: np.ndarray, structs: pa.Array) -> tuple[np.ndarray, ...]:
        starts, ends, firsts = _words(data, offsets)
        at, values = tb.window_hashes(tb.span_hashes(data, starts, ends), firsts, window)
        rows, places = _lists(structs.field("places"))
        near = np.zeros(len(starts) + 1, dtype=bool)
        for shift in range(block):
            around = places - shift
            near[(firsts[rows] + around)[around >= 0]] = True
        values, at = values[near[at]], at[near[at]]
        rows = np.searchsorted(firsts, at, side="right") - 1
        return values, rows, at - firsts[rows], np.ones(len(at), dtype=bool)

    def remove(data: np.ndarray, offsets: np.ndarray, places: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        starts, ends, firsts = _words(data, offsets)
        rows, at = _lists(places)
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(change, firsts[rows] + at, 1)
        np.add.at(change, firsts[rows] + at + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        own = np.zeros(len(data) + 1, dtype=np.int8)
        own[starts[kept]] += 1
        own[ends[kept]] -= 1
        own = np.cumsum(own[:-1], dtype=np.int8).astype(bool)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[kept]
        gaps = ends[kept][:-1][row[1:] == row[:-1]]
        data = data.copy()
        data[gaps], own[gaps] = 0x20, True
        cuts = np.concatenate([[0], np.cumsum(tb.counts(own, offsets))])
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(cuts.astype(np.int64).tobytes()), pa.py_buffer(data[own].tobytes()))
        return np.diff(firsts), tb.counts(~kept, firsts), texts

    anchors = repeated_places(keyed, probe, buckets, np.uint32)
    around = _with_places(keyed, anchors, "inner")
    repeats = repeated_places(around, extend, buckets)
    marked = _with_places(keyed, repeats, "left")
    schema = T.StructType([T.StructField("doc_id", docs.select(tb.column(id_col)).schema[0].dataType), *T._parse_datatype_string("n_words long, n_removed long, kept_text string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for structs, data, offsets in tb.slices(batches):
            words, removed, texts = remove(data, offsets, structs.field("places"))
            yield pa.RecordBatch.from_arrays([structs.field("id"), pa.array(words), pa.array(removed), texts.cast(pa.string())], names=schema.names)

    return marked.mapInArrow(run, schema)


def _with_places(keyed: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The texts with all places found for their key; an inner join leaves out texts without any."""
    places = F.coalesce("places", F.array().cast("array<int>"))
    return keyed.join(found, F.col("row.key") == F.col("key"), how).select(F.struct("row.id", "row.key", places.alias("places")).alias("row"), "text")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Every document of the collection without its repeated passages, as word counts and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
