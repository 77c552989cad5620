"""Personal data in texts: e-mail and IP addresses, card and phone numbers, by patterns and a trained tagger."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import textbytes as tb
from pixelfold.llm.byte_bpe import texts_of
from pixelfold.llm.tagger import Tagger, symbols, train

KINDS = ("email", "ip", "card", "phone")
MARKS = tb.byte_table((0x30, 0x39), (0x40, 0x40))
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WINDOW, STEP = 96, 48

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; every @ is looked at once, so long words cost no more than their length."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of everything the patterns find, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def plausible(kind: int, text: str) -> bool:
    """Whether a text the tagger marks can be of its kind at all."""
    digits = digits_of(text)
    if kind == 0:
        return "@" in text[1:-1]
    if kind == 1:
        return len(parts := re.split(r"[.:]", text)) >= 4 and all(part.isdecimal() and len(part) < 4 and int(part) < 256 for part in parts[:4])
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 10 <= len(digits) <= 15 and not text.isdigit()


def labelled_windows(docs: DataFrame, max_windows: int = 1500, text_col: str = "text") -> list[tuple[str, list[Span]]]:
    """At most `max_windows` pieces of text around digits and @ signs, with the spans that the patterns find in them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in tb.slices(batches):
            rows = []
            for text in texts_of(data, offsets):
                spans = pattern_spans(text) if DIGIT.search(text) or "@" in text else []
                for start, _, end in spans:
                    first = max(0, start - (start * 7 + end) % max(1, WINDOW - min(end - start, WINDOW - 1)))
                    inside = [[a - first, kind, b - first] for a, kind, b in spans if a >= first and b <= first + WINDOW]
                    rows.append((text[first : first + WINDOW], inside))
            if rows:
                texts, spans = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict({"text": pa.array(texts), "spans": pa.array(spans, pa.list_(pa.list_(pa.int32())))})

    texts = docs.select(F.lit(0).alias("id"), tb.column(text_col).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
    return [(row.text, [tuple(span) for span in row.spans]) for row in texts.mapInArrow(cut, "text string, spans array<array<int>>").limit(max_windows).collect()]


def rewritten(text: str, spans: list[Span], draw: np.random.Generator) -> tuple[str, list[Span]]:
    """The window with its phone numbers in national notation, or with other numbers in place of its spans."""
    harmless = draw.random() < 0.4
    parts, moved, done, size = [], [], 0, 0
    for start, kind, end in spans:
        if start < done:
            continue
        own, keep = text[start:end], True
        if harmless:
            own, keep = str(draw.choice(["2019", "12:30", "1,250", "3.14", "v1.2.3", "2021-03-04", "7f3a9c", "#4711"])), False
        elif kind == 3 and draw.random() < 0.6:
            own = re.sub(r"^\+[0-9]{1,2}[ -]?", "", own)
        parts += [text[done:start], own]
        size += start - done
        if keep:
            moved.append((size, kind, size + len(own)))
        size += len(own)
        done = end
    return "".join([*parts, text[done:]]), moved


def fit(windows: list[tuple[str, list[Span]]], steps: int = 200, seed: int = 0) -> Tagger | None:
    """Train a tagger on labelled windows and on rewritten versions of them; None without any.

    Tag 0 stands for other text, 2k + 1 and 2k + 2 for the first and the further characters of kind k.
    """
    if not windows:
        return None
    draw = np.random.default_rng(seed)
    examples = sorted(windows, key=lambda window: window[0])
    examples += [rewritten(text, spans, draw) for text, spans in examples]
    texts, tags = np.full((len(examples), WINDOW), ord(" ")), np.zeros((len(examples), WINDOW), dtype=np.int64)
    for row, (text, spans) in enumerate(examples):
        own = symbols(text)[:WINDOW]
        texts[row, : len(own)] = own
        for start, kind, end in spans:
            tags[row, start:end] = 2 * kind + 2
            if start < WINDOW:
                tags[row, start] = 2 * kind + 1
    return train(texts, tags, 2 * len(KINDS) + 1, steps, seed=seed)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger marks in each text.

    All personal data it knows holds a digit or an @ sign, so only windows with one of these need the
    network. Windows overlap by half. Where they do, their scores are averaged, each weighted by the distance to
    its window's edge, and the tags of the whole stretch are then decoded at once.
    """
    characters = [symbols(text) for text in texts]
    stretches: list[tuple[int, int, int]] = []
    windows, owners = [], []
    for row, own in enumerate(characters):
        marked = np.flatnonzero(((own >= 48) & (own <= 57)) | (own == 64))
        for step in np.unique(np.concatenate([marked // STEP, np.maximum(marked // STEP - 1, 0)])).tolist():
            start = step * STEP
            if stretches and stretches[-1][0] == row and start <= stretches[-1][2]:
                stretches[-1] = (row, stretches[-1][1], start + WINDOW)
            else:
                stretches.append((row, start, start + WINDOW))
            window = np.full(WINDOW, ord(" "))
            part = own[start : start + WINDOW]
            window[: len(part)] = part
            windows.append(window)
            owners.append((len(stretches) - 1, start - stretches[-1][1]))
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    emitted = np.concatenate([tagger.emissions(np.stack(windows[k : k + 512]).T).transpose(1, 0, 2) for k in range(0, len(windows), 512)])
    weight = (np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0)[:, None]
    lengths = np.array([end - start for _, start, end in stretches])
    firsts = np.cumsum(lengths) - lengths
    total, weights = np.zeros((int(lengths.sum()), emitted.shape[2])), np.zeros((int(lengths.sum()), 1))
    for scores, (stretch, offset) in zip(emitted, owners, strict=True):
        at = firsts[stretch] + offset
        total[at : at + WINDOW] += scores * weight
        weights[at : at + WINDOW] += weight
    total /= weights
    order = np.argsort(lengths, kind="stable")
    first = 0
    while first < len(order):
        last = first + 1
        while last < len(order) and last - first < 512 and lengths[order[last]] <= 2 * lengths[order[first]]:
            last += 1
        some = order[first:last]
        padded = np.zeros((int(lengths[some].max()), len(some), total.shape[1]))
        for k, stretch in enumerate(some):
            padded[: lengths[stretch], k] = total[firsts[stretch] : firsts[stretch] + lengths[stretch]]
        tags = tagger.best_tags(padded, lengths[some])
        for k, stretch in enumerate(some):
            row, start, _ = stretches[stretch]
            found[row] += _spans(tags[: lengths[stretch], k], start, texts[row])
        first = last
    return found


def _spans(tags: np.ndarray, offset: int, text: str) -> list[Span]:
    """Runs of one kind, each from a first character to the last further one."""
    kind = np.where(tags > 0, (tags - 1) // 2, -1)
    starts = np.flatnonzero((kind >= 0) & ((tags % 2 == 1) | (np.diff(kind, prepend=-1) != 0)))
    spans = []
    for start in starts.tolist():
        end = start + 1
        while end < len(tags) and kind[end] == kind[start] and tags[end] % 2 == 0:
            end += 1
        first, end = offset + start, min(offset + end, len(text))
        alone = not text[first - 1 : first].isalnum() and not text[end : end + 1].isalnum()
        if first < end and alone and plausible(int(kind[start]), text[first:end]):
            spans.append((first, int(kind[start]), end))
    return spans


def all_spans(data: np.ndarray, offsets: np.ndarray, tagger: Tagger | None) -> tuple[dict[int, list[Span]], dict[int, list[Span]], dict[int, str]]:
    """By text: the patterns' spans, these and the tagger's that overlap none of them, and the text; without personal data there is no entry."""
    rows = np.flatnonzero(tb.counts(tb.flags(MARKS, data), offsets)).tolist()
    texts = {row: data[offsets[row] : offsets[row + 1]].tobytes().decode() for row in rows}
    base = {row: pattern_spans(text) for row, text in texts.items()}
    every = dict(base)
    if tagger and rows:
        for row, spans in zip(rows, tagged_spans(list(texts.values()), tagger), strict=True):
            free = [(a, kind, b) for a, kind, b in spans if all(b <= start or a >= end for start, _, end in base[row])]
            every[row] = sorted(base[row] + free)
    return base, every, texts


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: `doc_id`, a count for each kind, `base_spans` and `spans`.

    `base_spans` and the counts are those of the patterns; `spans` adds what only the tagger finds. A span
    reads `kind:start:end` in characters, its end exclusive. One row comes out per input row, repeated rows
    included; null and empty texts have no spans.
    """

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        base, every, _ = all_spans(data, offsets, tagger)
        rows = range(len(offsets) - 1)
        counts = [[sum(kind == own for _, own, _ in base.get(row, ())) for row in rows] for kind in range(len(KINDS))]
        return [*counts, *[[listed(found.get(row, [])) for row in rows] for found in (base, every)]]

    return tb.scan_texts(docs, run, "n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string", id_col, text_col)


def redacted(text: Column, tagger: Tagger | None) -> Column:
    """The text with each find replaced by its kind in square brackets; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        result = texts.copy()
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], names=["at", "text"])
        for places, data, offsets in tb.slices(iter([batch])):
            _, every, whole = all_spans(data, offsets, tagger)
            for row, spans in every.items():
                parts, done = [], 0
                for start, kind, end in spans:
                    if start >= done:
                        parts += [whole[row][done:start], f"[{KINDS[kind]}]"]
                    done = max(done, end)
                if parts:
                    result.iloc[places[row].as_py()] = "".join([*parts, whole[row][done:]])
        return result

    return redact(text)


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in every document of the collection."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, fit(labelled_windows(docs)))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
