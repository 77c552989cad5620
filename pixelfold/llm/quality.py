"""Quality rules: text measures of each document, and a cascade of rules ordered by rejections per cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
UPPER, LOWER = tb.byte_table((0x41, 0x5A)), tb.byte_table((0x61, 0x7A))
LETTERS = UPPER | LOWER | tb.byte_table((0xC3, 0xF4))
IN_LINE = ~tb.byte_table((0x0A, 0x0A))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rule:
    """`rejects(data, offsets)` says for each text of a slice whether the rule turns it down."""

    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _many_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return 100 * tb.counts(tb.flags(SYMBOLS, data), offsets) > 3 * np.diff(offsets)


def _mostly_upper_case(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    upper = tb.counts(tb.flags(UPPER, data), offsets)
    return 10 * upper > 3 * (upper + tb.counts(tb.flags(LOWER, data), offsets))


def _few_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    characters = tb.counts(tb.flags(tb.IN_WORD, data) & tb.flags(tb.CHARACTER_START, data), offsets)
    return 10 * tb.counts(tb.flags(LETTERS, data), offsets) < 6 * characters


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return 10 * duplicate_lines(data, offsets)[1] > 3 * np.diff(offsets)


def _in_unspaced_script(data: np.ndarray) -> np.ndarray:
    """Flags of the first bytes of characters from scripts without spaces between words.

    These are Chinese and Japanese with their punctuation, Thai, Lao, Tibetan, Burmese and Khmer.
    """
    second = np.append(data[1:], np.uint8(0))
    southern = (data == 0xE0) & (second >= 0xB8) | (data == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    full_width = (data == 0xEF) & ((second == 0xBC) | (second == 0xBD))
    return (data >= 0xE3) & (data <= 0xE9) | southern | full_width | (data == 0xF0) & (second >= 0xA0)


def _odd_word_length(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, _, firsts = tb.spans(tb.flags(tb.IN_WORD, data), offsets)
    characters, words = tb.counts(tb.flags(tb.IN_WORD, data) & tb.flags(tb.CHARACTER_START, data), offsets), np.diff(firsts)
    long = characters > 15 * words
    if long.any():
        long &= 2 * tb.counts(_in_unspaced_script(data), offsets) <= characters
    return (characters < 2 * words) | long


RULES = (
    Rule("many_symbols", _many_symbols),
    Rule("mostly_upper_case", _mostly_upper_case),
    Rule("few_letters", _few_letters),
    Rule("repeated_lines", _repeated_lines),
    Rule("odd_word_length", _odd_word_length),
)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur twice or more, and of those that are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    several, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    several[order], later[order] = same[:-1] | same[1:], same[:-1]
    return several, later


def duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: number and total bytes of the lines with a word that equal an earlier line."""
    starts, ends, firsts = tb.spans(tb.flags(IN_LINE, data), offsets)
    in_words = np.concatenate([[0], np.cumsum(tb.flags(tb.IN_WORD, data))])
    with_word = in_words[ends] > in_words[starts]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[with_word]
    starts, ends = starts[with_word], ends[with_word]
    _, later = _repeats(tb.span_hashes(data, starts, ends) ^ tb.mix(text.astype(np.uint64)))
    number = np.bincount(text[later], minlength=len(offsets) - 1)
    return number, np.bincount(text[later], weights=(ends - starts)[later], minlength=len(offsets) - 1).astype(np.int64)


def repeated_words(data: np.ndarray, offsets: np.ndarray, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the words inside runs of `size` words that the text holds twice or more, and all words."""
    starts, ends, firsts = tb.spans(tb.flags(tb.IN_WORD, data), offsets)
    at, hashes = tb.window_hashes(tb.span_hashes(data, starts, ends), firsts, size)
    text = np.searchsorted(firsts, at, side="right") - 1
    several, _ = _repeats(hashes ^ tb.mix(text.astype(np.uint64)))
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(size):
        covered[at[several] + k] = True
    return tb.counts(covered, firsts), np.diff(firsts)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_bytes: int = 1 << 18, text_col: str = "text") -> tuple[Rule, ...]:
    """Rules by rejected texts per second, best first, as measured on the first texts of every task.

    A task tries the rules on about `sample_bytes` of its texts and sends only the sums.
    The sample only sets the order in which rules run. A document is kept when no rule rejects it, so
    the verdicts are the same in any order.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in islice(tb.slices(batches, sample_bytes), 1):
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule.rejects(data, offsets).sum())
                yield pa.RecordBatch.from_pydict({"rule": pa.array([k], pa.int32()), "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    text = tb.column(text_col).cast("string")
    found = docs.select(F.lit(0).alias("id"), text.alias("text")).mapInArrow(trial, "rule int, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect()
    gain = {k: rejected / max(seconds, 1e-9) for k, rejected, seconds in found}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0)))


def cascade(data: np.ndarray, offsets: np.ndarray, alive: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which of the `alive` texts pass every rule; each rule sees only texts that all rules before it let through."""
    alive = alive.copy()
    for rule in rules:
        rows = np.flatnonzero(alive)
        if not len(rows):
            break
        kept = np.repeat(alive, np.diff(offsets))
        rest = np.concatenate([[0], np.cumsum(np.diff(offsets)[rows])])
        alive[rows] = ~rule.rejects(data if kept.all() else data[kept], rest)
    return alive


def judge(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeated_pct: int = 50,
    sample_bytes: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measures and verdict of every document: `doc_id`, the measures, `base_failed`, `kept`.

    A document fails the base test with fewer than `min_words` words, or with more than
    `max_repeated_pct` percent of its words in three-word runs that it repeats. The others are kept when
    no rule of the cascade rejects them. One row comes out per input row, repeated rows included; null
    and empty texts have no words and fail; an empty table gives an empty result.
    """
    measure = _measure(order_rules(docs, rules, sample_bytes, text_col), min_words, max_repeated_pct)
    return tb.scan_texts(docs, measure, f"{MEASURES}, base_failed boolean, kept boolean", id_col, text_col)


def _measure(ordered: tuple[Rule, ...], min_words: int, max_repeated_pct: int) -> Callable[[np.ndarray, np.ndarray], list]:
    """Function from a slice of texts to their measures, `base_failed` and `kept`."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        repeated, words = repeated_words(data, offsets)
        failed = (words < min_words) | (100 * repeated > max_repeated_pct * words)
        characters = tb.counts(tb.flags(tb.IN_WORD, data) & tb.flags(tb.CHARACTER_START, data), offsets)
        measures = [words, characters, tb.counts(tb.flags(SYMBOLS, data), offsets), duplicate_lines(data, offsets)[0], repeated]
        return [*measures, failed, cascade(data, offsets, ~failed, ordered)]

    return measure


def keep_good(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeated_pct: int = 50,
    sample_bytes: int = 1 << 18,
    text_col: str = "text",
) -> DataFrame:
    """The rows that `judge` keeps, with all their columns. Each row is judged by its own text, whatever its id."""
    measure = _measure(order_rules(docs, rules, sample_bytes, text_col), min_words, max_repeated_pct)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, texts], names=["id", "text"])
        return pa.array(np.concatenate([np.zeros(0, dtype=bool), *[measure(data, offsets)[-1] for _, data, offsets in tb.slices(iter([batch]))]]))

    return docs.filter(good(tb.column(text_col).cast("string")))


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the collection."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
