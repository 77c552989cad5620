"""Token counts of the sections of a document, from one encoding of the whole text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from pixelfold.llm import byte_bpe
from pixelfold.llm import textbytes as tb
from pixelfold.llm.parts import ranges

LINE_END = 0x0A


def lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a line begins; a line ends with its line feed or with the text."""
    starts = np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == LINE_END) + 1])
    return np.unique(starts[starts < len(data)])


def attribute(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each token's span of characters, the section that holds most of them; the earliest on a tie.

    Sections lie one after another: section i runs from `cuts[i]` to `cuts[i + 1]`, the last one to the end.
    """
    first = np.searchsorted(cuts, starts, side="right") - 1
    last = np.searchsorted(cuts, ends - 1, side="right") - 1
    chosen = first.copy()
    crossing = np.flatnonzero(last > first)
    if len(crossing):
        sections = ranges(first[crossing], last[crossing] - first[crossing] + 1)
        token = np.repeat(crossing, last[crossing] - first[crossing] + 1)
        limits = np.append(cuts, ends.max())
        shared = np.minimum(ends[token], limits[sections + 1]) - np.maximum(starts[token], limits[sections])
        best = np.lexsort((sections, -shared, token))
        tokens, at = np.unique(token[best], return_index=True)
        chosen[tokens] = sections[best][at]
    return chosen


def section_tokens(
    docs: DataFrame,
    rank_file: bytes,
    sections: Callable[[np.ndarray, np.ndarray], np.ndarray] = lines,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every document and of each of its sections: `doc_id, n_tokens, section_tokens`.

    `sections(data, offsets)` gives the byte positions where sections begin, every text's start among
    them. Each text is encoded once, as a whole, so the sections add up to `n_tokens`. A token over a
    boundary counts for the section that holds most of its characters, the earliest on a tie. One row
    comes out per input row; null and empty texts have no tokens and no sections.
    """

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        own = byte_bpe.encoder(rank_file)
        ids, firsts = own.encode(byte_bpe.texts_of(data, offsets))
        character = np.cumsum(tb.flags(tb.CHARACTER_START, data)) - 1
        ends = np.cumsum(own.token_lengths[ids])
        cuts = sections(data, offsets)
        if len(ids):
            at = attribute(character[ends - own.token_lengths[ids]], character[ends - 1] + 1, character[cuts])
            tokens = np.bincount(at, minlength=len(cuts))
        else:
            tokens = np.zeros(0, dtype=np.int64)
        bounds = np.searchsorted(cuts, offsets)
        return [np.diff(firsts), [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]]

    return tb.scan_texts(docs, run, "n_tokens long, section_tokens array<long>", id_col, text_col)


def line_token_counts(spark, tables_dir: str) -> DataFrame:
    """Tokens of every document of the collection, in all and line by line."""
    return section_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), byte_bpe.read_ranks())
