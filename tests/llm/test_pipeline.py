"""The chain of stages on documents made up for the test, against what each stage has to do with them."""

import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pixelfold.llm import packing


def sentence(draw: random.Random) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 8))) for _ in range(120))


def test_pipeline_keeps_one_clean_version_of_each_text(spark, tmp_path):
    draw = random.Random(8)
    plain = [sentence(draw) for _ in range(30)]
    texts = [
        *plain,
        *[text.replace(" ", "\n", 3) for text in plain[:10]],
        *[text + " and more" for text in plain[10:20]],
        "too short", None, "", "## $$ %% " * 80, "again and again " * 60,
        f"{sentence(draw)} someone@example.org {sentence(draw)}",
    ]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {*range(30), len(texts) - 1}
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    for doc_id in range(30):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        own = [piece for piece in pieces if piece.doc_id == doc_id]
        assert sum(piece.length for piece in own) == len(ids)
        assert all(zlib.crc32(ids[piece.start : piece.start + piece.length]) == piece.ids_crc32 for piece in own)
    docs = spark.createDataFrame(rows[-1:], "doc_id long, text string, lang string, source string, n_chars int")
    clean = corpus_pipeline.redact_personal_data(spark, docs, folder).first()
    assert not re.search("someone|example", clean.text) and clean.n_chars == len(clean.text)
