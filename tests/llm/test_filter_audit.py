"""The audit of filter orders against a version that applies the filters one by one."""

import random
import re
from itertools import permutations

from pixelfold.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, text string, quality int, part string"


def fails(letter: str, text: str, row, rows) -> bool:
    words = WORD.findall(text)
    if letter == "E":
        return any((other[2] or "") == text and other[0] is not None and (row[0] is None or other[0] < row[0]) for other in rows)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }[letter]


def test_audit_matches_filters_applied_in_turn(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices([f"wörd{k}" for k in range(draw.choice([30, 400]))] + draw.choice([[], ["AB"] * 60, ["|"]]), k=draw.choice([20, 210, 230]))) for _ in range(40)]
    rows = [(i, draw.choice(["web", "news", None]), draw.choice([*texts, None, "", "a\x1cb\x0bc"]), 5, "x") for i in draw.sample(range(1000), 120)]
    rows += [rows[3], (None, "web", rows[4][2], 5, "x"), (None, "web", "only here", 5, "x")]
    labels = [(row[0], draw.choice([0, 1, None]), draw.choice([0, 1])) for row in rows[:80]] + [(None, 1, 1), (rows[0][0], 0, 0)]
    good, toxic = ({row[0] for row in labels if row[k] == 1 and row[0] is not None} for k in (1, 2))
    found = filter_audit.audit(filter_audit.failures(spark.createDataFrame(rows, SCHEMA).repartition(3)), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = sorted(tuple(row) for row in found.collect())
    want, shares = [], {}
    for part in ("", "news", "web"):
        own = [(row[0], {letter for letter in "ABCDE" if fails(letter, row[2] or "", row, rows)}) for row in rows if (row[1] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[1]], [d for d in left if letter not in d[1]]
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
                failing = [d for d in own if letter in d[1]]
                want.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), sum(len(d[1]) == 1 for d in failing), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)))
    assert got == sorted((*row, shares[row[0], row[1][row[2] - 1]]) for row in want)


def test_words_do_not_depend_on_pieces():
    text = ("äb c  dd\x0b\x1f \n" * 50).encode()
    assert {filter_audit.word_counts(text, piece) for piece in (1, 7, 1000)} == {(200, 4)}


def test_empty_table_has_no_audit(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(filter_audit.failures(nothing), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
