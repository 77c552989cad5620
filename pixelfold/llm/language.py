"""Language identification: known words by their frequency per language, unknown ones by character n-grams."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb
from pixelfold.llm.byte_bpe import texts_of
from pixelfold.llm.linking import row_key

WORDS = re.compile(r"[^\W\d_]+").findall
LONGEST = 4
SIZES = "1234"
UNKNOWN = "und"


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between its edges; a word's own entry has no edges."""
    edged = f" {word} "
    return [edged[k : k + size] for k in range(len(edged) - size + 1)]


@dataclass(frozen=True)
class Model:
    """Log posteriors of the languages, one row per word or n-gram."""

    languages: tuple[str, ...]
    rows: dict[str, int]
    scores: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word(self, word: str) -> np.ndarray:
        """Scores of a word: its own if known, else the mean of its longest known n-grams."""
        own = self.rows.get(word)
        if own is not None:
            return self.scores[own]
        for size in range(LONGEST, 0, -1):
            known = [row for gram in grams(word, size) if (row := self.rows.get(f"{size}{gram}")) is not None]
            if known:
                return self.scores[known].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)


def fit(docs: DataFrame, learn_from: Column, max_docs: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from at most `max_docs` labelled documents of each language, those with the smallest hashes.

    Every language with a labelled document is learned, whatever the number of documents. Rows with a null
    text or language are left out.
    """
    known = docs.filter(learn_from & tb.column(lang_col).isNotNull() & tb.column(text_col).isNotNull())
    key, lang = row_key(id_col, text_col), tb.column(lang_col).cast("string")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    drawn = known.select(lang.alias("lang"), key.alias("key")).withColumn("place", place).filter(F.col("place") <= max_docs).select("key").distinct()
    chosen = known.select(lang.alias("lang"), tb.column(text_col).cast("string").alias("text"), key.alias("key")).join(drawn, "key", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for languages, data, offsets in tb.slices(batches):
            for language, text in zip(languages.to_pylist(), texts_of(data, offsets), strict=True):
                found.setdefault(language, Counter()).update(WORDS(text.lower()))
        for language, words in found.items():
            entries = Counter(words)
            for word, n in words.items():
                for size in range(1, LONGEST + 1):
                    for gram in grams(word, size):
                        entries[f"{size}{gram}"] += n
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(entries), pa.string()), "entry": list(entries), "n": list(entries.values())})

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, entry string, n long").groupBy("entry", "lang").agg(F.sum("n").alias("n"))
    by_entry = counted.groupBy("entry").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"), F.sum("n").alias("total"))
    entries = by_entry.orderBy("entry").toPandas()
    languages = tuple(sorted({language for counts in entries["by_lang"] for language in counts}))
    column = {language: k for k, language in enumerate(languages)}
    counts = np.zeros((len(entries), len(languages)), dtype=np.float64)
    for row, by_lang in enumerate(entries["by_lang"]):
        for language, n in by_lang.items():
            counts[row, column[language]] = n
    kind = np.array([int(entry[0]) if entry[0] in SIZES else 0 for entry in entries["entry"]], dtype=np.int64)
    for size in range(LONGEST + 1):
        rows = kind == size
        shares = np.log((counts[rows] + 0.5) / (counts[rows].sum(axis=0) + 0.5 * rows.sum() + 1))
        counts[rows] = shares - np.log(np.exp(shares).sum(axis=1, keepdims=True))
    return Model(languages, {entry: row for row, entry in enumerate(entries["entry"])}, counts.astype(np.float32))


class Scorer:
    """Adds up the scores of the words of whole texts; words once scored are remembered."""

    def __init__(self, model: Model, remembered: int = 800_000):
        self.model, self.remembered = model, remembered
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)), dtype=np.float32)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed scores of each text, and whether it has a letter."""
        words: list[str] = []
        firsts = [0]
        for text in texts:
            words += WORDS(text.lower())
            firsts.append(len(words))
        if len(self.known) > self.remembered:
            self.known, self.scores = {}, self.scores[:0]
        if fresh := [word for word in set(words) if word not in self.known]:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.scores = np.concatenate([self.scores, np.array([self.model.word(word) for word in fresh], dtype=np.float32)])
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        total = np.zeros((len(words) + 1, len(self.model.languages)))
        np.cumsum(self.scores[at], axis=0, dtype=np.float64, out=total[1:])
        has_letter = np.array([b > a and any(map(str.isalpha, text)) for a, b, text in zip(firsts[:-1], firsts[1:], texts, strict=True)], dtype=bool)
        return total[firsts[1:]] - total[firsts[:-1]], has_letter


_SCORERS: dict[str, Scorer] = {}


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document: `doc_id, lang_pred, score`, the score being the language's posterior.

    A null text, or one without a letter, is `und` with score 0, and so is every text if the model knows
    no language. Ties go to the first language in alphabetical order. One row comes out per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        own = shared.value
        if not own.languages:
            return [[UNKNOWN] * (len(offsets) - 1), np.zeros(len(offsets) - 1)]
        if own.key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[own.key] = Scorer(own)
        scores, has_letter = _SCORERS[own.key].texts(texts_of(data, offsets))
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        best = scores.argmax(axis=1)
        return [[own.languages[k] if known else UNKNOWN for k, known in zip(best, has_letter, strict=True)], np.where(has_letter, 1 / odds.sum(axis=1), 0.0)]

    return tb.scan_texts(docs, run, "lang_pred string, score double", id_col, text_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for measuring: one in five, by the checksum of its id; always without an id."""
    return F.coalesce(F.crc32(tb.column(id_col).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the collection, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs, fit(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
