"""Merkle manifest of a document collection: one tree per group, one tree over the groups, a proof for every document.

A digest is the lower-case hexadecimal SHA-256 of its inputs joined together, digests among them as hexadecimal
text. Within a group, documents stand in the order of their ids, and every eight consecutive nodes become one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb
from pixelfold.llm.linking import stored
from pixelfold.operators.ranking import group_positions

FANOUT = 8
PATH = "before array<string>, after array<string>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its value, or `-` if null."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]), 256)


def with_slots(rows: DataFrame) -> DataFrame:
    """Rows of `tree, id, leaf, ...` with their `slot` in the tree, from 0, and the tree's size `n`.

    The ids of a tree form a bitmap of 64-bit words, built by the tasks and merged by word. A directory holds
    the number of rows before each word, so the bits below an id's own give its slot, and no row is sorted.
    Rows without an id come first. Rows that share an id are ordered by their leaves.
    """
    no_id = -(1 << 57) - 1
    placed = rows.withColumns({"word": F.coalesce(F.shiftright("id", 6), F.lit(no_id)), "bit": F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")})
    words = stored(placed.groupBy("tree", F.col("word").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count(F.lit(1)).alias("n")), "bitmap")
    sizes = words.groupBy("tree").agg(F.sum("n").alias("n"))
    starts = words.join(_rows_before(words.select("tree", "at", "n")), ["tree", "at"]).select("tree", F.col("at").alias("word"), "bits", "before")
    crowded = words.filter(F.col("n") > F.bit_count("bits")).select("tree", F.col("at").alias("word"))
    copies = F.lit(0)
    if not crowded.isEmpty():
        repeated = placed.join(crowded, ["tree", "word"], "left_semi").groupBy("tree", "word", "bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
        surplus = repeated.groupBy("tree", "word").agg(F.collect_list(F.struct("bit", (F.col("n") - 1).alias("more"))).alias("surplus"))
        starts = starts.join(surplus, ["tree", "word"], "left")
        own = ["tree", "word", "bit"]
        several = placed.join(repeated, own, "left_semi").withColumns({"_id": F.concat_ws(":", *own), "_order": F.concat("leaf", F.monotonically_increasing_id().cast("string"))})
        ranked = group_positions(several, "_id", "_order").drop("_id", "_order").withColumn("copy", F.col("position") - 1).drop("position")
        placed = placed.join(repeated, own, "left_anti").withColumn("copy", F.lit(0).cast("long")).unionByName(ranked)
        copies = F.col("copy") + F.expr("coalesce(aggregate(filter(surplus, s -> s.bit < bit), 0L, (total, s) -> total + s.more), 0L)")
    slot = F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, bit))") + copies
    return placed.join(starts, ["tree", "word"]).withColumn("slot", slot).join(sizes, "tree").select(*rows.columns, "slot", "n")


def _rows_before(counts: DataFrame, levels: int = 3) -> DataFrame:
    """Sum of `n` over the smaller `at` of the same tree: `tree, at, before`.

    Sums run within pages of 65,536 entries, and the pages' own sums are added up in the same way.
    """
    paged = counts.withColumn("page", F.shiftright("at", 16) if levels else F.lit(0).cast("long"))
    earlier = Window.partitionBy("tree", "page").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    within = paged.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if not levels:
        return within.select("tree", "at", "before")
    pages = _rows_before(paged.groupBy("tree", F.col("page").alias("at")).agg(F.sum("n").alias("n")), levels - 1)
    return within.join(pages.select("tree", F.col("at").alias("page"), F.col("before").alias("pages_before")), ["tree", "page"]).select("tree", "at", (F.col("before") + F.col("pages_before")).alias("before"))


def levels_above(nodes: list[bytes], n: int, most: int) -> list[list[bytes]]:
    """The nodes of a block and the levels above them, as far as a tree of `n` nodes has them, at most `most`."""
    levels = [nodes]
    while n > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([sha256(b"".join(below[k : k + FANOUT])).hexdigest().encode() for k in range(0, len(below), FANOUT)])
        n = -(-n // FANOUT)
    return levels


def _slots(table: pa.Table, most: int) -> tuple[list[int], list[list[bytes]]]:
    """Place of each row in its block, and the block's levels, with every node put into its slot."""
    places = [slot % FANOUT**most for slot in table.column("slot").to_pylist()]
    nodes = [b""] * len(places)
    for place, node in zip(places, table.column("leaf").to_pylist(), strict=True):
        nodes[place] = node.encode()
    return places, levels_above(nodes, table.column("n")[0].as_py(), most)


def _path(levels: list[list[bytes]], place: int) -> Iterator[tuple[bytes, bytes]]:
    """Siblings before and after a node and its ancestors, level by level."""
    for level in levels[:-1]:
        first = place - place % FANOUT
        yield b"".join(level[first:place]), b"".join(level[place + 1 : first + FANOUT])
        place //= FANOUT


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of every block, as the nodes of a smaller tree: `tree, slot, n, leaf`."""

    def top(table: pa.Table) -> pa.Table:
        _, levels = _slots(table, most)
        slot, n = table.column("slot")[0].as_py() // FANOUT**most, -(-table.column("n")[0].as_py() // FANOUT**most)
        return pa.table({"tree": table.column("tree")[:1], "slot": [slot], "n": [n], "leaf": [levels[-1][0].decode()]})

    return nodes.select("tree", "slot", "n", "leaf").groupBy("tree", _block(most)).applyInArrow(top, "tree string, slot long, n long, leaf string")


def _block(most: int) -> Column:
    return F.shiftright("slot", 3 * most).alias("block")


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes and the block tops above them, up to one node per tree."""
    tables, largest = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(tables) == 1 or largest > 1:
        tables.append(stored(_tops(tables[-1], most), "tops"))
        largest = -(-largest // FANOUT**most)
    return tables


def _descend(nodes: DataFrame, tops: DataFrame, most: int) -> DataFrame:
    """Paths of all nodes, from the paths of their blocks' tops: `tree, slot, before, after`."""

    def paths(table: pa.Table, above: pa.Table) -> pa.Table:
        places, levels = _slots(table, most)
        upper = [above.column(name)[0].as_py() for name in ("before", "after")]
        own = [list(zip(*_path(levels, place), strict=True)) or [(), ()] for place in places]
        before, after = ([[node.decode() for node in path[side]] + upper[side] for path in own] for side in (0, 1))
        kind = pa.list_(pa.string())
        return pa.table({"tree": table.column("tree"), "slot": table.column("slot"), "before": pa.array(before, kind), "after": pa.array(after, kind)})

    lower = nodes.select("tree", "slot", "n", "leaf").groupBy("tree", _block(most))
    return lower.cogroup(tops.groupBy("tree", F.col("slot").alias("block"))).applyInArrow(paths, f"tree string, slot long, {PATH}")


def prove(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    received: Mapping[str, str] | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
    block_levels: int = 4,
) -> DataFrame:
    """Manifest entry and check of every document: `doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`.

    `leaf` covers the `fields` of a row, `subroot` its group and `root` all groups, in the order of their
    names as UTF-8 bytes, null first. `proof_sha256` is the digest of the siblings met on the way from leaf to
    root. `received` names, for some fields, the columns that hold what arrived elsewhere: `folded_root` is
    computed from those values and the stored siblings, and `verified` says whether it is the root.

    Ids are integers. Rows without an id come first in their group; rows that share an id are ordered by their
    leaves, and equal rows have a leaf each. An empty table gives an empty result. A task holds a block of
    `8**block_levels` nodes at a time.
    """
    received = received or {}
    leaf, arrived = (leaf_digest([tb.column(names.get(name, name)) for name in fields]) for names in ({}, received))
    tree = F.coalesce(F.concat(F.lit("="), tb.column(group_col).cast("string")), F.lit("-"))
    leaves = stored(docs.select(tree.alias("tree"), tb.column(id_col).cast("long").alias("id"), leaf.alias("leaf"), (arrived if received else F.lit(None).cast("string")).alias("arrived")), "leaves")
    slotted = stored(with_slots(leaves), "slots")
    groups = _climb(slotted, block_levels)

    names = Window.orderBy("tree")
    subroots = groups[-1].select("tree", F.col("leaf").alias("subroot"))
    numbered = stored(subroots.withColumns({"slot": F.row_number().over(names).cast("long") - 1, "n": F.count(F.lit(1)).over(Window.partitionBy())}), "subroots")
    whole = _climb(numbered.select(F.lit("").alias("tree"), "slot", "n", F.col("subroot").alias("leaf")), block_levels)
    root = (whole[-1].first() or {"leaf": None})["leaf"]
    nothing = F.array().cast("array<string>")
    paths = whole[-1].select("tree", "slot", nothing.alias("before"), nothing.alias("after"))
    for nodes in whole[-2::-1]:
        paths = _descend(nodes, paths, block_levels)
    paths = numbered.join(paths.drop("tree"), "slot").select("tree", F.lit(0).cast("long").alias("slot"), "before", "after")
    for nodes in groups[-2:0:-1]:
        paths = _descend(nodes, paths, block_levels)
    tops = paths.join(subroots, "tree").groupBy("tree", F.col("slot").alias("block"))

    def check(table: pa.Table, above: pa.Table) -> pa.Table:
        places, levels = _slots(table, block_levels)
        upper = [(a.encode(), b.encode()) for a, b in zip(above.column("before")[0].as_py(), above.column("after")[0].as_py(), strict=True)]
        proofs, folded = [], []
        for place, own, now in zip(places, table.column("leaf").to_pylist(), table.column("arrived").to_pylist(), strict=True):
            proof, node = sha256(), (now or own).encode()
            for before, after in (*_path(levels, place), *upper):
                proof.update(before + after)
                node = sha256(before + node + after).hexdigest().encode()
            proofs.append(proof.hexdigest())
            folded.append(node.decode())
        subroot = pa.array([above.column("subroot")[0].as_py()] * len(table))
        return pa.table({"doc_id": table.column("id"), "leaf": table.column("leaf"), "subroot": subroot, "proof_sha256": proofs, "folded_root": folded})

    checked = slotted.groupBy("tree", _block(block_levels)).cogroup(tops).applyInArrow(check, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
