"""Licence scans: find licence statements in texts by rare words and their relative positions."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb

WORD = tb.byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Template:
    """A licence statement in lower-case words, and the phrase that must stand in any copy of it."""

    label: str
    text: str
    required: str


# Customary statements of common licences, punctuation left out.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("lgpl", "licensed under the gnu lesser general public license version 3", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word after lower-casing A-Z, and the index of each text's first word."""
    lower = np.frombuffer(data.tobytes().translate(LOWER_CASE), dtype=np.uint8)
    starts, ends, firsts = tb.spans(tb.flags(WORD, lower), offsets)
    return tb.span_hashes(lower, starts, ends), firsts


def phrase_hashes(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), dtype=np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def places(words: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Indexes of the words where the phrase begins, its words being consecutive words of one text."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at[text[at] == text[at + len(phrase) - 1]]


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Number of documents that hold each word, the words being given as sorted hashes."""

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        words, firsts = word_hashes(data, offsets)
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == words)
        text = np.searchsorted(firsts, known, side="right") - 1
        held = np.unique(text * len(vocabulary) + at[known])
        bounds = np.searchsorted(held, np.arange(len(offsets)) * len(vocabulary))
        return [[held[a:b] % len(vocabulary) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]]

    found = tb.scan_texts(docs, run, "words array<long>", id_col, text_col)
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in found.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        counts[word] = n
    return counts


def scan_licenses(
    docs: DataFrame,
    templates: tuple[Template, ...] = TEMPLATES,
    anchors: int = 4,
    least_share: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence labels of every document: `doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`.

    The index holds, for each template, its `anchors` words of highest inverse document frequency over
    all documents, with their positions. Where two or more of them stand in a text at the template's
    distances, the template is laid over the text there. It counts if its required phrase is in place and
    `least_share` of its words agree. `score` is the best such share, 1 for a document with a base phrase
    and 0 without any find. One row comes out per input row, repeated rows included; null and empty texts
    have no words and no labels.
    """
    bodies = [phrase_hashes(template.text) for template in templates]
    vocabulary = np.unique(np.concatenate(bodies))
    frequency = document_frequencies(docs, vocabulary, id_col, text_col)
    idf = {word: -log(1 + n) for word, n in zip(vocabulary.tolist(), frequency.tolist(), strict=True)}
    postings = [(word, t, k) for t, body in enumerate(bodies) for word, k in _rarest(body, idf, anchors)]
    index = np.unique(np.array([word for word, _, _ in postings], dtype=np.uint64))
    required = [phrase_hashes(template.required) for template in templates]
    base = [(label, phrase_hashes(phrase)) for phrase, label in PHRASES.items()]

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        words, firsts = word_hashes(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        rows = len(offsets) - 1
        base_labels: list[set[str]] = [set() for _ in range(rows)]
        score = np.zeros(rows)
        found = []
        for label, phrase in base:
            at = places(words, text, phrase)
            found.append(at)
            score[text[at]] = 1.0
            for row in set(text[at].tolist()):
                base_labels[row].add(label)
        labels = [set(own) for own in base_labels]
        for t, start in _candidates(words, index, postings):
            row, share = _overlay(words, text, firsts, bodies[t], required[t], start)
            if share >= least_share:
                labels[row].add(templates[t].label)
                score[row] = max(score[row], share)
        at = np.sort(np.concatenate(found))
        bounds = np.searchsorted(at, firsts)
        ends = [(int(at[a] - firsts[row]), int(at[b - 1] - firsts[row])) if b > a else (None, None) for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
        joined = [[",".join(sorted(own)) for own in kind] for kind in (base_labels, labels)]
        return [np.diff(firsts), np.diff(bounds), [a for a, _ in ends], [b for _, b in ends], *joined, score]

    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return tb.scan_texts(docs, run, fields, id_col, text_col)


def _rarest(body: np.ndarray, idf: dict[int, float], anchors: int) -> list[tuple[int, int]]:
    """The `anchors` words of highest inverse document frequency, each at all its positions."""
    rare = sorted(set(body.tolist()), key=lambda word: (-idf[word], word))[:anchors]
    return [(word, k) for k, word in enumerate(body.tolist()) if word in rare]


def _candidates(words: np.ndarray, index: np.ndarray, postings: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Template and first word of every alignment on which two or more rare words agree."""
    slot = np.minimum(np.searchsorted(index, words), len(index) - 1)
    at = np.flatnonzero(index[slot] == words)
    slot = slot[at]
    votes = [(t << 48) + (1 << 40) + at[index[slot] == np.uint64(word)] - k for word, t, k in postings]
    keys, number = np.unique(np.concatenate(votes), return_counts=True)
    keys = keys[number >= 2]
    return list(zip((keys >> 48).tolist(), ((keys & ((1 << 48) - 1)) - (1 << 40)).tolist(), strict=True))


def _overlay(words: np.ndarray, text: np.ndarray, firsts: np.ndarray, body: np.ndarray, required: np.ndarray, start: int) -> tuple[int, float]:
    """Text under the template laid at `start`, and the share of the template that agrees; 0 without the required phrase."""
    inside = np.arange(max(start, 0), min(start + len(body), len(words)))
    agree = inside[words[inside] == body[inside - start]]
    row = int(text[agree[len(agree) // 2]])
    agree = agree[text[agree] == row]
    low, high = max(start, int(firsts[row])), min(start + len(body), int(firsts[row + 1]))
    held = len(places(words[low:high], text[low:high], required)) > 0
    return row, len(agree) / len(body) if held else 0.0


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence statements found in every document of the collection."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
