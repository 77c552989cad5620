"""Packing tokenized examples into training sequences under several limits at once."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pixelfold.llm import textbytes as tb
from pixelfold.llm.parts import PartIds, ranges

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 2
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 4096
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Tokens of one example from `start` on; `no_loss` of the example's tokens, its first ones, bear no loss."""

    key: object
    ids: np.ndarray
    start: int
    total: int
    no_loss: int = 0

    @property
    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.no_loss))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first `length` tokens, and the rest."""
        return (
            Piece(self.key, self.ids[:length], self.start, self.total, self.no_loss),
            Piece(self.key, self.ids[length:], self.start + length, self.total, self.no_loss),
        )


@dataclass
class Packer:
    """Places examples into open sequences; a sequence is full at `tokens` tokens, `segments` pieces or `loss` loss-bearing tokens.

    An example goes whole into the open sequence whose free space, as shares of the three limits, has the
    largest dot product with the example's needs. If it fits nowhere and `open_sequences` are open, the
    fullest one is filled up with its beginning. A sequence leaves with exactly `tokens` tokens, or is cut
    back to a power of two and the rest placed again, so no sequence needs padding.
    """

    tokens: int = 4096
    segments: int = 512
    loss: int = 4096
    open_sequences: int = 64
    held: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.limits = np.array([self.tokens, self.segments, self.loss], dtype=float)
        self.free = np.zeros((0, 3))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place an example; yields the sequences that this completes."""
        waiting = [piece]
        while waiting:
            piece = waiting.pop()
            if len(piece.ids) >= self.tokens and self.loss >= self.tokens:
                whole, rest = piece.cut(self.tokens)
                yield [whole]
                waiting += [rest] if len(rest.ids) else []
                continue
            needs = np.array([len(piece.ids), 1, piece.loss])
            fits = np.flatnonzero((self.free >= needs).all(axis=1))
            if len(fits):
                at = int(fits[np.argmax((self.free[fits] / self.limits) @ (needs / self.limits))])
            elif len(self.held) < self.open_sequences:
                self.held.append([])
                self.free = np.vstack([self.free, self.limits])
                at = len(self.held) - 1
            else:
                at = int(np.argmin(self.free[:, 0]))
            room = int(min(self.free[at, 0], self.free[at, 2] if piece.loss else self.tokens))
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            self.held[at].append(piece)
            self.free[at] -= [len(piece.ids), 1, piece.loss]
            if not self.free[at].all():
                yield from self._close(at, waiting)

    def finish(self) -> Iterator[list[Piece]]:
        """Pour the emptiest sequences into the others and complete all that are left."""
        while self.held:
            at = int(np.argmax(self.free[:, 0]))
            if len(self.held) == 1:
                waiting: list[Piece] = []
                yield from self._close(at, waiting)
            else:
                waiting = self._take(at)
            self.open_sequences = len(self.held)
            for piece in waiting:
                self.open_sequences = max(1, len(self.held))
                yield from self.add(piece)

    def _take(self, at: int) -> list[Piece]:
        self.free = np.delete(self.free, at, axis=0)
        return self.held.pop(at)

    def _close(self, at: int, waiting: list[Piece]) -> Iterator[list[Piece]]:
        pieces = self._take(at)
        total = sum(len(piece.ids) for piece in pieces)
        surplus = 0 if total == self.tokens else total - (1 << (total.bit_length() - 1))
        while surplus:
            last = pieces.pop()
            if len(last.ids) > surplus:
                last, rest = last.cut(len(last.ids) - surplus)
                pieces.append(last)
            else:
                rest = last
            surplus -= len(rest.ids)
            waiting.append(rest)
        yield pieces


class WordTokenizer:
    """Ids of whole texts by a tokenizer that never joins characters across a space or line feed, nor a letter and the mark after it."""

    def __init__(self, definition: str, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.closes_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.closes_word[[token for name, token in self.tokenizer.get_vocab().items() if suffix and name.endswith(suffix)]] = True
        self.words = PartIds(self._encode_words, remembered)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words go to the tokenizer a few thousand at a time, because it needs many times their size while it works."""
        portions = [self._encode_portion(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        ids, lengths = zip(*portions, strict=True)
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_portion(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that end in a comma or full stop share the ids of the word without it."""
        stems: list[str] = []
        firsts = [0]
        for word in words:
            marked = word[-1:] in (",", ".") and word[-2:-1].isalpha() and len(word[-2].lower()) == 1
            stems += (word[:-1], word[-1]) if marked else (word,)
            firsts.append(len(stems))
        ids, offsets = PartIds(self._encode_stems).ids(stems)
        return ids, np.diff(offsets[firsts])

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters are encoded as one text, in which the token that closes a word tells them apart."""
        letters = np.array([stem.isalpha() for stem in stems])
        order = np.argsort(~letters, kind="stable")
        plain = [stems[k] for k in order[: letters.sum()]]
        joined = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(self.closes_word[joined]) + 1
        if len(ends) != len(plain):
            plain, joined, ends, order = [], joined[:0], ends[:0], np.arange(len(stems))
        rest = [encoding.ids for encoding in self.tokenizer.encode_batch_fast([stems[k] for k in order[len(plain) :]], add_special_tokens=False)]
        lengths = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, rest), dtype=np.int64, count=len(rest))])
        ids = np.concatenate([joined, np.fromiter(chain.from_iterable(rest), dtype=np.uint32)])
        back = np.argsort(order, kind="stable")
        return ids[ranges((np.cumsum(lengths) - lengths)[back], lengths[back])], lengths[back]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        words: list[str] = []
        firsts = [0]
        for text in texts:
            words += text.replace("\n", " ").split(" ")
            firsts.append(len(words))
        ids, offsets = self.words.ids(words)
        return np.split(ids, offsets[firsts[1:-1]]) if texts else []


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer; it outlives a task, and with it the words it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def read_tokenizer(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Definition of a tokenizer; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack(
    docs: DataFrame,
    definition: str,
    max_tokens: int = 4096,
    max_segments: int = 512,
    max_loss_tokens: int = 4096,
    prompt_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents, placed in sequences: `doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`.

    A document's tokens are those of its text and a closing end-of-text token. With `prompt_col`, the
    prompt's tokens come first and bear no loss. Each token lies in exactly one piece. Null texts count as
    empty and have the closing token alone. Repeated rows are packed as often as they occur. Every task
    packs its own rows, without a shuffle; a few sequences per task are shorter than `max_tokens`, each a
    power of two.
    """
    id_type = docs.select(tb.column(id_col)).schema[0].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), *T._parse_datatype_string(PIECES)])

    def rows(sequences: Iterator[list[Piece]], numbers: Iterator[int]) -> list[tuple]:
        found = []
        for pieces in sequences:
            number, offset = next(numbers), 0
            for piece in pieces:
                found.append((piece.key, piece.start, len(piece.ids), zlib.crc32(piece.ids.astype("<u4")), piece.total, number, offset))
                offset += len(piece.ids)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(definition), Packer(max_tokens, max_segments, max_loss_tokens)
        numbers = iter(range(TaskContext.get().partitionId() << 40, 1 << 62))
        arrow = None

        def batch(found: list[tuple]) -> pa.RecordBatch:
            types = [arrow, *[pa.int64()] * 6]
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)], names=schema.names)

        for keys, data, offsets in tb.slices(batches, SLICE_BYTES):
            arrow = keys.field(0).type
            whole = data.tobytes()
            texts = [whole[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            prompts = tokenizer.ids([prompt or "" for prompt in keys.field(1).to_pylist()]) if prompt_col else [np.empty(0, np.uint32)] * len(keys)
            found = []
            for key, prompt, text in zip(keys.field(0).to_pylist(), prompts, tokenizer.ids(texts), strict=True):
                ids = np.concatenate([prompt, text, np.array([END_OF_TEXT], dtype=np.uint32)])
                found += rows(packer.add(Piece(key, ids, 0, len(ids), len(prompt))), numbers)
            if found:
                yield batch(found)
        if found := rows(packer.finish(), numbers):
            yield batch(found)

    prompt = tb.column(prompt_col).cast("string") if prompt_col else F.lit(None).cast("string")
    keys = F.struct(tb.column(id_col).alias("id"), prompt.alias("prompt"))
    return docs.select(keys.alias("keys"), tb.column(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents of the collection, tokenized and packed into training sequences."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_tokenizer())
