"""Byte-level BPE: encode texts with given merge ranks, and decode the ids again."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame

from pixelfold.llm import textbytes as tb
from pixelfold.llm.parts import PartIds, ranges

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPACE_BEFORE_SPACE = re.compile(r" \s").search
NO_PAIR = np.int64(1) << 62


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Encodes pieces of text by merge ranks; equal parts are merged once and remembered, until there are `remembered` of them."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 800_000):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.split = regex.compile(pattern).findall
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)
        rank_of = self.ranks.get
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := rank_of(token[:cut])) is not None and (right := rank_of(token[cut:])) is not None
        )
        self.pair_keys, self.pair_ranks = np.array(pairs, dtype=np.int64).T
        self.parts = PartIds(self._encode_chunks, remembered)

    def _chunks(self, text: str) -> list[str | tuple[str]]:
        """Parts of a text that the split pattern never matches across.

        No match goes from other characters on to white space, so a text can be cut before every space
        that has no white space after it. A part that follows its space stands as a string without it,
        any other part as a tuple.
        """
        if SPACE_BEFORE_SPACE(text) or text.endswith(" "):
            return [(piece,) for piece in self.split(text)]
        first, *rest = text.split(" ")
        return [(first,), *rest]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text's ids."""
        chunks: list[str | tuple[str]] = []
        firsts = [0]
        for text in texts:
            chunks += self._chunks(text)
            firsts.append(len(chunks))
        ids, offsets = self.parts.ids(chunks)
        return ids, offsets[firsts]

    def _encode_chunks(self, chunks: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split(chunk[0] if isinstance(chunk, tuple) else " " + chunk) for chunk in chunks]
        pieces = {piece: k for k, piece in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        ids, lengths = self._merge([piece.encode() for piece in pieces])
        at = np.fromiter(map(pieces.__getitem__, chain.from_iterable(split)), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[np.cumsum([0, *map(len, split)])]
        return ids[ranges((np.cumsum(lengths) - lengths)[at], lengths[at])], np.diff(ends)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.token_bytes[ranges(self.token_starts[ids], self.token_lengths[ids])]

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces, in order, and their number for each piece."""
        if not pieces:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        lengths = np.array([len(piece) for piece in pieces])
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces])
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        levels = np.array([(int(length) - 1).bit_length() for length in lengths])
        for level in np.unique(levels[whole < 0]):
            rows = np.flatnonzero((levels == level) & (whole < 0))
            step = max(1, (1 << 20) >> int(level))
            for first in range(0, len(rows), step):
                some = rows[first : first + step]
                text = np.zeros((len(some), 1 << int(level)), dtype=np.int64)
                held = np.arange(text.shape[1]) < lengths[some, None]
                text[held] = np.frombuffer(b"".join(pieces[row] for row in some), dtype=np.uint8)
                row, ids = self._merge_rows(self.byte_ids[text], lengths[some])
                found.append((some[row], ids))
        rows, ids = (np.concatenate(parts) for parts in zip(*found, strict=True))
        return ids[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(pieces))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form, or NO_PAIR."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def _merge_rows(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the byte tokens of equally wide rows, all rows in step; returns row and id of every token left.

        Each row has a segment tree over its byte positions. The leaf of a live token holds the rank of the
        pair it forms with the next live token, made unique by the position, so that the root holds the
        leftmost pair of lowest rank. A merge changes three leaves and the nodes above them.
        """
        n, width = tokens.shape
        bits = width.bit_length() - 1
        place = np.arange(width)
        after = np.where(place + 1 < lengths[:, None], place + 1, -1)
        before = np.broadcast_to(place - 1, (n, width)).copy()
        tree = np.full((n, 2 * width), NO_PAIR)
        ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:-1] = np.where((ranks != NO_PAIR) & (after[:, :-1] >= 0), ranks << bits | place[:-1], NO_PAIR)
        for level in range(bits - 1, -1, -1):
            nodes = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(nodes[:, ::2], nodes[:, 1::2])
        live = place < lengths[:, None]
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            at = best & (width - 1)
            gone, left = after[rows, at], before[rows, at]
            right = after[rows, gone]
            tokens[rows, at], after[rows, at], live[rows, gone] = best >> bits, right, False
            linked = right >= 0
            before[rows[linked], right[linked]] = at[linked]
            tree[rows, width + gone] = NO_PAIR
            rank = self._rank(tokens[rows, at], tokens[rows, right])
            tree[rows, width + at] = np.where(linked & (rank != NO_PAIR), rank << bits | at, NO_PAIR)
            rank = self._rank(tokens[rows, left], tokens[rows, at])
            first = left < 0
            left = np.where(first, at, left)
            tree[rows, width + left] = np.where(first, tree[rows, width + at], np.where(rank != NO_PAIR, rank << bits | left, NO_PAIR))
            nodes = width + np.stack([gone, at, left])
            for _ in range(bits):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != NO_PAIR]
        row, at = np.nonzero(live)
        return row, tokens[row, at]


@lru_cache(maxsize=1)
def encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """The worker's encoder; it outlives a task, and with it the pieces it remembers."""
    return Encoder(rank_file, pattern)


def texts_of(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The texts of a slice as strings."""
    whole = data.tobytes()
    return [whole[start:end].decode() for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def encode_and_decode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    `ids_sha256` covers the ids as little-endian unsigned 32-bit integers. One row comes out per input
    row, repeated rows included. Null and empty texts have no tokens and the digests of no bytes.
    """

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        own = encoder(rank_file)
        ids, firsts = own.encode(texts_of(data, offsets))
        decoded, ends = own.decode(ids), np.concatenate([[0], np.cumsum(own.token_lengths[ids])])[firsts]
        digests = [[hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for values, cuts in ((ids.astype("<u4"), firsts), (decoded, ends))]
        return [np.diff(firsts), *digests]

    return tb.scan_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document of the collection."""
    return encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_ranks())
