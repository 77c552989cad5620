"""Components of texts that share most of their word shingles, for any way of finding texts that might.

A caller gives each shingle set some keys, such that two linked sets have a key in common. This module
then compares only texts that share a key, and of those only as many as the components need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold import session
from pixelfold.llm import textbytes as tb
from pixelfold.llm.components import components
from pixelfold.llm.licenses import LOWER_CASE

SKETCH_BITS = 2048
BLOCK_MEMBERS = 1000


@dataclass(frozen=True)
class Similarity:
    """Two texts link when `100 * common >= percent * all` for their sets of `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many of a set's first shingles, in an order common to all sets, must meet those of any linked set."""
        return size + self.percent * size // -100 + 1

    def may_differ(self, size: np.ndarray) -> np.ndarray:
        """The most shingles that only one of two linked sets can hold, if one of them has this size."""
        return (100 - self.percent) * size // self.percent

    def alike(self, size: Column, other: Column) -> Column:
        """Whether sets of two sizes can link at all."""
        return 100 * F.least(size, other) >= self.percent * F.greatest(size, other)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one none."""
    lower = np.frombuffer(data.tobytes().translate(LOWER_CASE), dtype=np.uint8)
    starts, ends, firsts = tb.spans(tb.flags(tb.IN_WORD, lower), offsets)
    hashes = tb.span_hashes(lower, starts, ends)
    at, windows = tb.window_hashes(hashes, firsts, words)
    bounds = np.searchsorted(at, firsts)
    number = np.diff(firsts)
    sets = [np.unique(windows[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    for row in np.flatnonzero((number > 0) & (number < words)):
        sets[row] = tb.window_hashes(hashes[firsts[row] : firsts[row + 1]], np.array([0, number[row]]), int(number[row]))[1]
    return sets


def row_key(id_col: str, text_col: str) -> Column:
    """Hash of a row's id and text, by which a row is found again when the documents are read anew."""
    return F.xxhash64(tb.column(id_col), tb.column(text_col).cast("string"))


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the session's shared folder and read again."""
    path = session.new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def search(docs: DataFrame, similarity: Similarity, keys_of: Callable[[list[np.ndarray]], list[np.ndarray]], id_col: str, text_col: str) -> DataFrame:
    """Every row as `doc_id, key, n_shingles, first`, where `first` is the row that stands for its component.

    That is the row with the smallest id, rows without an id last; `first` is null for texts without shingles.
    `keys_of` gives the keys of shingle sets, as 64-bit integers. Within the search, rows go by their numbers
    in the described table.

    Rows with equal sets are one member, and members with equal keys and sizes form a group, which stands
    for them until groups that share a key are known. Their members are then tied together by comparing each
    with two others, and each component with the nearest other one, as long as that finds links. Only members
    that still lie in different components are then paired, in blocks.
    """

    def describe(data: np.ndarray, offsets: np.ndarray) -> list:
        sets = shingle_sets(data, offsets, similarity.words)
        marks = [(int(own.sum(dtype=np.uint64)), int(tb.mix(own).sum(dtype=np.uint64))) for own in sets]
        low, high = np.array(marks, dtype=np.uint64).reshape(-1, 2).T
        return [np.array([len(own) for own in sets]), low.view(np.int64), high.view(np.int64), pa.array([keys.view(np.int64) for keys in keys_of(sets)], pa.list_(pa.int64())), pa.array(_sketches(sets), pa.binary()), pa.array(_long_sketches(sets), pa.binary())]

    named = docs.select(F.struct(tb.column(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key")).alias("row"), tb.column(text_col).alias("text"))
    measured = tb.scan_texts(named, describe, "n_shingles long, low long, high long, keys array<long>, sketch binary, long_sketch binary", "row", "text")
    described = stored(measured.select("doc_id.*", F.monotonically_increasing_id().alias("number"), "n_shingles", "low", "high", F.xxhash64("keys", "n_shingles").alias("group"), "keys", "sketch", "long_sketch"), "described")
    sets = ["n_shingles", "low", "high"]
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "number")
    leaders = stored(described.filter("n_shingles > 0").groupBy(*sets, "group").agg(F.min(order).alias("first")).withColumn("member", F.col("first.number")), "leaders")

    sketches = described.select(F.col("number").alias("member"), F.col("n_shingles").alias("size"), "sketch", "long_sketch")
    found = _connect(docs, _placed(described, leaders), sketches, leaders.select("member", "first.key"), similarity, id_col, text_col)
    reached = leaders.join(found.withColumnRenamed("id", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    firsts = reached.groupBy("component").agg(F.min("first").alias("first"))
    classes = reached.select(*sets, "component").join(firsts, "component").drop("component")
    return described.join(classes, sets, "left").select("doc_id", "key", "n_shingles", "first")


def _placed(described: DataFrame, leaders: DataFrame) -> DataFrame:
    """Members by the keys they share with others: `bucket, member, size`. Of keys with the same members, one is enough.

    Only the first member of each group posts its keys. They are moved once, to find those that several members post.
    """
    members = leaders.select("group", "member", F.col("n_shingles").alias("size"))
    heads = stored(members.groupBy("group").agg(F.min("member").alias("number"), F.count(F.lit(1)).alias("n")), "heads")
    others = stored(described.select("number").join(heads.select("number"), "number", "left_anti"), "others")
    posts = described.select("number", "keys").join(others, "number", "left_anti").select("number", F.explode("keys").alias("bucket"))
    owners = Window.partitionBy("bucket")
    met = posts.withColumns({"low": F.min("number").over(owners), "high": F.max("number").over(owners)}).filter("low != high")
    shared = stored(met.select("bucket", "number"), "shared").join(heads.select("number", "group"), "number").drop("number")
    groups = shared.unionByName(heads.filter("n > 1").select("group", F.col("group").alias("bucket")))
    placed = stored(groups.distinct().join(members, "group").drop("group"), "placed")
    own = F.xxhash64("member")
    signs = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(own).alias("low"), F.sum(F.pmod(own, F.lit(1 << 31))).alias("high"))
    return placed.join(signs.groupBy("n", "low", "high").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket", "left_semi")


def _connect(docs: DataFrame, placed: DataFrame, sketches: DataFrame, keys: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Components of the members in `placed`, as `id, component`; members without a link are absent.

    Small sketches turn most pairs away, and sketches that grow with the sets nearly all others that do not
    link. Whole sets are made and moved only for the pairs that are left, and no pair is compared twice.
    """

    compared: list[DataFrame] = []

    def linked(pairs: DataFrame) -> DataFrame:
        distinct = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct()
        for known in compared:
            distinct = distinct.join(known, ["a", "b"], "left_anti")
        distinct = stored(distinct, "pairs")
        compared.append(distinct)
        likely = stored(_likely_pairs(distinct, sketches, similarity), "likely")
        members = stored(likely.select(F.explode(F.array("a", "b")).alias("member")).distinct().join(keys, "member"), "members")
        return _similar_pairs(likely, _whole_sets(docs, members, similarity, id_col, text_col), similarity).checkpoint()

    placed = stored(placed, "placed")
    sketches = stored(sketches.join(placed.select("member").distinct(), "member", "left_semi"), "sketches")
    links = sketches.select(F.col("member").alias("a"), F.col("member").alias("b")).limit(0)
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    more = linked(_stars(_by_component(placed, found), sketches, similarity))
    while not more.isEmpty():
        links = links.union(more)
        found = components(links)
        more = linked(_close_pairs(_by_component(placed, found), sketches, similarity, nearest=True))
    rest = linked(_close_pairs(_by_component(placed, found), sketches, similarity))
    return found if rest.isEmpty() else components(links.union(rest))


def _by_component(placed: DataFrame, found: DataFrame) -> DataFrame:
    """`placed` with each member's component, without the buckets that lie in one component."""
    known = placed.join(found.withColumnRenamed("id", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    known = stored(known, "known")
    split = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).filter("low != high")
    return known.join(split.select("bucket", "n"), "bucket")


def _stars(placed: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Up to two pairs `a, b` for each component: one of its members with one drawn from a bucket they share.

    Pairs that cannot link by their sketches are left out.
    """

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series, both: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(side), dtype=np.uint64).reshape(len(side), SKETCH_BITS // 64) for side in (left, right))
        return pd.Series((100 + similarity.percent) * _apart(one, other) <= (100 - similarity.percent) * both.to_numpy())

    drawn = F.struct(F.xxhash64("member", "bucket").alias("draw"), "member", "size", "component")
    hubs = placed.groupBy("bucket").agg(F.min(drawn).alias("hub"))
    met = placed.join(hubs, "bucket").filter((F.col("component") != F.col("hub.component")) & similarity.alike(F.col("size"), F.col("hub.size")))
    pair = F.struct(F.xxhash64("bucket").alias("draw"), F.col("member").alias("a"), F.col("hub.member").alias("b"), (F.col("size") + F.col("hub.size")).alias("both"))
    ends = met.groupBy("component").agg(F.min(pair).alias("low"), F.max(pair).alias("high"))
    pairs = ends.select(F.explode(F.array("low", "high")).alias("pair")).select("pair.*")
    left, right = (sketches.select(F.col("member").alias(end), F.col("sketch").alias(side)) for end, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").filter(near("left", "right", "both")).select("a", "b")


def _apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A number of shingles in which two sets differ at least, from their sketches."""
    return np.bitwise_count(one ^ other).sum(axis=-1, dtype=np.int64)


def _close_pairs(placed: DataFrame, sketches: DataFrame, similarity: Similarity, nearest: bool = False) -> DataFrame:
    """Pairs `a, b` of members that share a bucket, lie in different components and may link by their sketches.

    A bucket is cut into blocks, and each task pairs two blocks, whatever the bucket's size. Where the
    parities of two sketches differ, a shingle is in one set only, so no linked pair is turned away. With
    `nearest`, each component gives only the pair that looks most alike, per task and run of rows.
    """
    percent = similarity.percent
    columns = ["bucket", "low", "high", "own", "member", "size", "component", "sketch"]

    def near(rows: pa.Table) -> pa.RecordBatch:
        values = {name: rows.column(name).to_numpy() for name in columns[:-1]}
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(rows), SKETCH_BITS // 64)
        found, distance = [np.zeros((2, 0), dtype=np.int64)], [np.zeros(0)]
        for step in range(1, len(rows)):
            one, other = ({name: own[part] for name, own in values.items()} for part in (slice(None, -step), slice(step, None)))
            same = (one["bucket"] == other["bucket"]) & (one["low"] == other["low"]) & (one["high"] == other["high"])
            if not same.any():
                break
            alike = 100 * np.minimum(one["size"], other["size"]) >= percent * np.maximum(one["size"], other["size"])
            at = np.flatnonzero(same & alike & (one["component"] != other["component"]) & ((one["low"] == one["high"]) | (one["own"] != other["own"])))
            apart = _apart(sketch[at], sketch[at + step])
            both = one["size"][at] + other["size"][at]
            near = (100 + percent) * apart <= (100 - percent) * both
            found.append(np.stack([at[near], at[near] + step]))
            distance.append(apart[near] / both[near])
        pairs = np.concatenate(found, axis=1)
        if nearest:
            order = np.argsort(np.concatenate(distance), kind="stable")
            firsts = [np.unique(values["component"][side[order]], return_index=True)[1] for side in pairs]
            pairs = pairs[:, order[np.concatenate(firsts)]]
        pairs = np.unique(np.sort(values["member"][pairs], axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            last = [rows.column(name).to_numpy() for name in columns[:3]]
            start = int(np.flatnonzero(np.logical_and.reduce([own == own[-1] for own in last]))[0]) if len(rows) else 0
            if start:
                yield near(rows.slice(0, start))
            held = rows.slice(start)
        if held is not None:
            yield near(held)

    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    sized = placed.withColumn("own", F.pmod(F.xxhash64("member"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cut = sized.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).join(sketches.select("member", "sketch"), "member")
    return cut.select(*columns).repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(run, "a long, b long")


def _sketches(sets: list[np.ndarray]) -> list[bytes]:
    """Which of 2,048 cells hold an odd number of each set's shingles."""
    return _parities(sets, np.full(len(sets), SKETCH_BITS), SKETCH_BITS)


def _long_sketches(sets: list[np.ndarray]) -> list[bytes]:
    """The same for two to four cells per shingle, so that long texts can be told apart as well as short ones.

    Numbers of cells are powers of two: the halves of a sketch, laid over each other, are the next shorter one.
    """
    sizes = np.array([len(own) for own in sets], dtype=np.int64)
    return _parities(sets, np.maximum(64, 2 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)), 1)


def _parities(sets: list[np.ndarray], cells: np.ndarray, divisor: int, at_once: int = 500) -> list[bytes]:
    """Whether each of a set's cells holds an odd number of its hashes, as bits. The divisor picks the hashes' digits."""
    found: list[bytes] = []
    for start in range(0, len(sets), at_once):
        part, own = sets[start : start + at_once], cells[start : start + at_once]
        ends = np.cumsum(own)
        sizes = [len(hashes) for hashes in part]
        cell = (np.concatenate(part) // np.uint64(divisor) % np.repeat(own, sizes).astype(np.uint64)).astype(np.int64)
        odd = np.bincount(np.repeat(ends - own, sizes) + cell, minlength=int(ends[-1])) & 1
        bits = np.packbits(odd.astype(bool)).tobytes()
        found += [bits[first // 8 : last // 8] for first, last in zip((ends - own).tolist(), ends.tolist(), strict=True)]
    return found


def _folded(sketch: bytes, length: int) -> np.ndarray:
    """A long sketch brought to a smaller number of bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint64).reshape(-1, length // 8), axis=0)


def _likely_pairs(pairs: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs `a, b` that can link by their long sketches. No linked pair is turned away."""

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series, both: pd.Series) -> pd.Series:
        lengths = [min(len(one), len(other)) for one, other in zip(left, right, strict=True)]
        apart = [int(_apart(_folded(one, length), _folded(other, length))) for one, other, length in zip(left, right, lengths, strict=True)]
        return pd.Series((100 + similarity.percent) * np.array(apart, dtype=np.int64) <= (100 - similarity.percent) * both.to_numpy())

    ends = _both_ends(pairs, sketches.select("member", F.struct("long_sketch", "size").alias("own")), "own")
    return ends.filter(near("left.long_sketch", "right.long_sketch", F.col("left.size") + F.col("right.size"))).select("a", "b")


def _both_ends(pairs: DataFrame, members: DataFrame, value: str) -> DataFrame:
    """Pairs `a, b` with a value of each of their members, as `left` and `right`."""
    left, right = (pairs.join(members.select(F.col("member").alias(end), F.col(value).alias(side)), end) for end, side in (("a", "left"), ("b", "right")))
    return left.join(right, ["a", "b"])


def _whole_sets(docs: DataFrame, members: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    """The shingle sets of the members with these row keys: `member, shingles`.

    The texts are read anew. A short list of keys is sent to them, so they are not moved.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, data, offsets in tb.slices(batches):
            fresh = np.array([member not in seen and not seen.add(member) for member in rows.to_pylist()], dtype=bool)
            sizes = np.diff(offsets)
            own = shingle_sets(data[np.repeat(fresh, sizes)], np.concatenate([[0], np.cumsum(sizes[fresh])]), similarity.words)
            yield pa.RecordBatch.from_arrays([rows.filter(pa.array(fresh)), pa.array([hashes.tobytes() for hashes in own], pa.binary())], names=["member", "shingles"])

    texts = docs.select(row_key(id_col, text_col).alias("key"), tb.column(text_col).cast("string").alias("text"))
    found = stored(texts.join(members, "key").select("member", "text").mapInArrow(run, "member long, shingles binary"), "sets")
    repeated = not found.groupBy("member").count().filter("count > 1").isEmpty()
    return found.dropDuplicates(["member"]) if repeated else found


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs `a, b` of members whose shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(left, right, strict=True):
            one, other = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
            common = len(np.intersect1d(one, other, assume_unique=True))
            found.append(100 * common >= similarity.percent * (len(one) + len(other) - common))
        return pd.Series(found, dtype=bool)

    return _both_ends(pairs, sets, "shingles").filter(similar("left", "right")).select("a", "b")


def keep_rows(docs: DataFrame, judged: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents without the rows that `judged`, as `doc_id, key, stays`, turns down; of equal rows one is left.

    Rows are matched by id and row key. The list of rows to remove is written first, so that Spark sees its
    size and sends a short one to the texts instead of moving them.
    """
    rows = stored(judged, "judged")

    def marked(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("doc_id").alias("__id"), F.col("key").alias("__key"))

    same = tb.column(id_col).eqNullSafe(F.col("__id")) & (row_key(id_col, text_col) == F.col("__key"))
    repeated = stored(marked(rows.filter("stays").groupBy("doc_id", "key").count().filter("count > 1")), "repeated")
    gone = stored(marked(rows.filter("not stays")).union(repeated), "removed")
    left = docs.join(gone, same, "left_anti")
    if repeated.isEmpty():
        return left
    once = docs.join(repeated, same, "left_semi").withColumn("__own_key", row_key(id_col, text_col)).dropDuplicates([id_col, "__own_key"]).drop("__own_key")
    return left.union(once)


def component_ids(found: DataFrame) -> DataFrame:
    """Result of a search as `doc_id, n_shingles, component_id`, the smallest id that each row reaches by links."""
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id")).alias("component_id"))
