"""The Merkle manifest against a plain version that builds every tree whole."""

import random
from hashlib import sha256

import pytest

from pixelfold.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, copy string, slot int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list) -> tuple:
    """Root of the nodes, and for each the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place - place % 8
            paths[k].append((nodes[first:place], nodes[place + 1 : first + 8]))
            at[k] = place // 8
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows: list) -> list:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    own = {name: sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:5]))) for name in names}
    trees = {name: tree([leaf_of(r[:5]) for r in own[name]]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    want = []
    for name, above in zip(names, upper, strict=True):
        subroot, paths = trees[name]
        for row, path in zip(own[name], paths, strict=True):
            node, siblings = leaf_of((*row[:4], row[5])), ""
            for before, after in path + above:
                siblings += "".join(before + after)
                node = digest(*before, node, *after)
            want.append((row[0], leaf_of(row[:5]), subroot, root, digest(siblings), node, node == root))
    return sorted(want, key=repr)


def made_up_rows(n: int) -> list:
    draw = random.Random(n)
    texts = ["", "Größe", None, "x y", "Zürich"]
    ids = draw.sample([*range(-200, 300), *(10**9 * k for k in range(500)), 2**63 - 1, -(2**63)], n)
    return [(i, draw.choice(["web", None]), draw.choice(["en", "de", None, "é"]), k, text := draw.choice(texts), text and text.lower() if k % 3 == 0 else text, 7) for k, i in enumerate(ids)]


@pytest.mark.parametrize(("n", "levels"), [(1, 4), (2, 4), (9, 1), (700, 1), (700, 4)])
def test_manifest_matches_whole_trees(spark, n, levels):
    rows = made_up_rows(n)
    found = manifest.prove(spark.createDataFrame(rows, SCHEMA).repartition(3), received={"text": "copy"}, block_levels=levels)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_rows_that_share_an_id_have_a_leaf_each(spark):
    rows = made_up_rows(40)
    rows += [*rows[:5], rows[0], *[(None, "web", "en", k % 2, "no id", "no id", 7) for k in range(20)], *[(3, None, "de", k, "same id", "same id", 7) for k in range(10)]]
    found = manifest.prove(spark.createDataFrame(rows, SCHEMA).repartition(3), received={"text": "copy"})
    got, want = sorted(map(tuple, found.collect()), key=repr), expected(rows)
    plain = [[row for row in own if row[0] is not None and sum(row[0] == other[0] for other in rows) == 1] for own in (got, want)]
    assert plain[0] == plain[1] and sorted(r[:4] for r in got if r[0]) == sorted(r[:4] for r in want if r[0])
    assert [len(got), {row[3] for row in got}] == [len(rows), {want[0][3]}]


def test_empty_table_has_no_manifest(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).collect() == []
