"""Find which hashes of a large collection occur twice or more, without moving more than a few bytes for each.

Every task sorts the hashes of its rows and sends each value at most twice, packed by bucket, so a value
that a third of all rows share costs a bucket one or two entries per task. Entries ask for an answer: those
settled within a task travel along as answers, the others are settled in their bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb

MESSAGE = "bucket int, seen binary, asked binary, keys binary, places binary, settled_keys binary, settled_places binary"
TEXT_BYTES_PER_BUCKET = 32 << 20
HASHES_PER_MESSAGE = 2 << 20


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as differences, byte by byte, so that compression removes the leading zeros."""
    return pack_plain(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack_plain(data, kind), dtype=kind)


def pack_plain(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack_plain(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, dtype=np.uint8).reshape(width, len(data) // width).T.copy().reshape(-1).view(kind)


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash, by its upper half."""
    return ((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def bucket_count(texts: DataFrame, text_col: str = "text") -> int:
    """Buckets for a collection, in proportion to its bytes."""
    size = texts.agg(F.sum(F.octet_length(tb.column(text_col)))).first()[0] or 0
    return 1 + size // TEXT_BYTES_PER_BUCKET


def repeated_places(
    texts: DataFrame,
    hashes: Callable[[np.ndarray, np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]],
    buckets: int,
    kind: type = np.uint64,
) -> DataFrame:
    """Places whose hash occurs twice or more in the collection: `key, places`, one row per key.

    `texts` has a column with a struct that holds a long `key`, and a text column. `hashes(data, offsets, structs)`
    gives the 64-bit hashes of a slice, their rows and places, and which of them ask for an answer.
    `kind` is the width in which a bucket tells hashes apart.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for structs, data, offsets in tb.slices(batches):
            values, rows, places, asks = hashes(data, offsets, structs)
            keys = structs.field("key").to_numpy(zero_copy_only=False).astype(np.int64)
            held.append((values, keys[rows], places.astype(np.uint32), asks))
            if sum(len(part[0]) for part in held) >= HASHES_PER_MESSAGE:
                yield messages(*map(np.concatenate, zip(*held, strict=True)))
                held = []
        if held:
            yield messages(*map(np.concatenate, zip(*held, strict=True)))

    def messages(values: np.ndarray, keys: np.ndarray, places: np.ndarray, asks: np.ndarray) -> pa.RecordBatch:
        bucket = bucket_of(values, buckets)
        values = (values * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(64 - 8 * np.dtype(kind).itemsize)
        order = np.lexsort((values, bucket))
        values, bucket, keys, places, asks = values[order].astype(kind), bucket[order].astype(np.int64), keys[order], places[order], asks[order]
        same = np.zeros(len(values) + 1, dtype=bool)
        same[1:-1] = (values[1:] == values[:-1]) & (bucket[1:] == bucket[:-1])
        several, third = same[:-1] | same[1:], np.zeros(len(values), dtype=bool)
        third[2:] = same[1:-2] & same[2:-1] if len(values) > 2 else False
        columns: list[list] = [[] for _ in range(7)]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            settled, open_ = asks[part] & several[part], asks[part] & ~several[part]
            packed = (
                pack_sorted(values[part][~third[part]]),
                pack_sorted(values[part][open_]),
                pack_plain(keys[part][open_]),
                pack_plain(places[part][open_]),
                pack_plain(keys[part][settled]),
                pack_plain(places[part][settled]),
            )
            for column, value in zip(columns, (int(k), *packed), strict=True):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(column, pa.binary()) for column in columns[1:]]], names=[field.split()[0] for field in MESSAGE.split(", ")])

    def settle(table: pa.Table) -> pa.Table:
        found = {name: table.column(name).to_pylist() for name in table.column_names}
        seen = np.sort(np.concatenate([unpack_sorted(data, kind) for data in found["seen"]]))
        repeated = np.unique(seen[1:][seen[1:] == seen[:-1]])
        keys, places = [], []
        for asked, own, at, settled, settled_at in zip(*(found[name] for name in ("asked", "keys", "places", "settled_keys", "settled_places")), strict=True):
            values = unpack_sorted(asked, kind)
            hit = repeated[np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)] == values if len(repeated) else np.zeros(len(values), dtype=bool)
            keys += [unpack_plain(own, np.int64)[hit], unpack_plain(settled, np.int64)]
            places += [unpack_plain(at, np.uint32)[hit], unpack_plain(settled_at, np.uint32)]
        key, place = np.concatenate(keys), np.concatenate(places)
        owner = bucket_of(tb.mix(key.view(np.uint64)), buckets)
        order = np.argsort(owner, kind="stable")
        owners, firsts = np.unique(owner[order], return_index=True)
        parts = np.split(order, firsts[1:])
        return pa.table({"owner": pa.array(owners, pa.int32()), "keys": [pack_plain(key[own]) for own in parts], "places": [pack_plain(place[own]) for own in parts]}, schema=pa.schema(answer))

    def gather(table: pa.Table) -> pa.Table:
        key = np.concatenate([unpack_plain(keys.as_py(), np.int64) for keys in table.column("keys")])
        place = np.concatenate([unpack_plain(places.as_py(), np.uint32) for places in table.column("places")])
        order = np.lexsort((place, key))
        key, place = key[order], place[order].astype(np.int32)
        firsts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(key)), pa.int32()), pa.array(place))
        return pa.table({"key": key[firsts], "places": lists})

    answer = [("owner", pa.int32()), ("keys", pa.binary()), ("places", pa.binary())]
    answers = texts.mapInArrow(send, MESSAGE).groupBy("bucket").applyInArrow(settle, "owner int, keys binary, places binary")
    return answers.groupBy("owner").applyInArrow(gather, "key long, places array<int>")
