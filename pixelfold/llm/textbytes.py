"""Words, counts and rolling hashes of whole Arrow string columns, computed on their UTF-8 bytes with NumPy.

A column is handled as slices of whole texts: `data` holds the bytes of all texts of a slice one after
another, and text i is `data[offsets[i]:offsets[i + 1]]`. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 1 << 21
PIECE_BITS = 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
IN_WORD = ~WHITE_SPACE
CHARACTER_START = ~byte_table((0x80, 0xBF))


def column(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def scan_texts(
    docs: DataFrame,
    function: Callable[[np.ndarray, np.ndarray], list],
    fields: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """One output row per document: its id, and the columns that `function(data, offsets)` returns for a slice of texts."""
    schema = T.StructType([T.StructField("doc_id", docs.select(column(id_col)).schema[0].dataType), *T._parse_datatype_string(fields)])
    kinds = [to_arrow_type(field.dataType) for field in schema.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in slices(batches, slice_bytes):
            found = [pa.array(values).cast(kind) for values, kind in zip(function(data, offsets), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *found], names=schema.names)

    return docs.select(column(id_col).alias("doc_id"), column(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of runs of whole texts of about `slice_bytes`; a longer text makes a slice of its own."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(1))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
            last = min(last, len(batch))
            yield batch.column(0).slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last
    pa.default_memory_pool().release_unused()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of an Arrow string array, and their offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[: offsets[-1]], offsets


def flags(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The table's boolean for each byte."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=bool)


def counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true flags in each text."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags, cut where a text ends, and the index of each text's first run."""
    size = len(inside)
    before, after = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    inner = offsets[(offsets > 0) & (offsets < size)]
    before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(bits: int = PIECE_BITS) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = np.ones(1 << bits, dtype=np.uint64), np.ones(1 << bits, dtype=np.uint64)
    for k in range(bits):
        half = 1 << k
        powers[half : 2 * half] = powers[:half] * np.uint64(pow(_BASE, half, 1 << 64))
        inverses[half : 2 * half] = inverses[:half] * np.uint64(pow(_INVERSE, half, 1 << 64))
    return powers, inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def _range_hashes(values: np.ndarray, added: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of `values + added`, whose starts and ends both ascend.

    The values are taken in pieces, so the tables of powers have one size for texts of any length. A range
    that lies in several pieces is put together from its parts.
    """
    powers, inverses = _powers()
    hashes = (ends - starts).astype(np.uint64)
    for low in range(0, len(values), len(powers)):
        codes = values[low : low + len(powers)].astype(np.uint64) + np.uint64(added)
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=total[1:])
        inside = slice(np.searchsorted(ends, low, side="right"), np.searchsorted(starts, low + len(codes)))
        first, last = np.maximum(starts[inside] - low, 0), np.minimum(ends[inside] - low, len(codes))
        parts = (total[last] - total[first]) * inverses[first]
        begun = np.flatnonzero(starts[inside] < low)
        parts[begun] *= np.array([pow(_BASE, int(low - start), 1 << 64) for start in starts[inside][begun]], dtype=np.uint64)
        hashes[inside] += parts
    return mix(hashes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    return _range_hashes(data, 0x5851F42D4C957F2D, starts, ends)


def window_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of `size` words that lies in one text."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(text[: max(0, len(words) - size + 1)] == text[size - 1 :])
    return at, _range_hashes(words, 0, at, at + size)
