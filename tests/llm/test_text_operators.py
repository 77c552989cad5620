"""Text operators against plain Python versions, over small made-up documents with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from pixelfold.llm import byte_bpe, exact_dedup, language, licenses, linking, minhash, near_duplicates, packing, personal_data, quality, substring_dedup, textbytes, token_counts
from pixelfold.llm.parts import PartIds
from pixelfold.llm.tagger import Tagger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, extra string, bucket int"


def made_up_texts(seed: int, n: int = 80) -> list:
    draw = random.Random(seed)
    texts = ["".join(draw.choice("abcé") + draw.choice(["", " ", "\n", "  "]) for _ in range(draw.randint(0, 90))) for _ in range(n)]
    return [*texts, *texts[:5], None, "", " \n ", "日本 語 🙂", "x" * 70_000, "a b c " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, 1) for i, text in enumerate(made_up_texts(1))]
    return spark.createDataFrame([*rows, rows[3], rows[-1]], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs) -> list:
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def rows(frame) -> list:
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("window", [4, 7, 35])
def test_repeated_passages_go(docs, empty, window):
    words = [(i, WORD.findall(text)) for i, text in pairs(docs)]
    seen = Counter(tuple(own[k : k + window]) for _, own in words for k in range(len(own) - window + 1))
    want = []
    for i, own in words:
        gone = {k + j for k in range(len(own) - window + 1) if seen[tuple(own[k : k + window])] > 1 for j in range(window)}
        want.append((i, len(own), len(gone), " ".join(word for k, word in enumerate(own) if k not in gone)))
    assert rows(substring_dedup.remove_repeats(docs, window)) == sorted(want, key=repr)
    assert rows(substring_dedup.remove_repeats(empty, window)) == []


def test_packed_pieces_hold_every_token_once(docs, empty):
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    found = packing.pack(docs, definition, max_tokens=64, max_segments=5, max_loss_tokens=60).collect()
    for doc_id, text in set(pairs(docs)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((row for row in found if row.doc_id == doc_id), key=lambda row: row.start)
        copies = sum(doc_id == other for other, _ in pairs(docs))
        assert sum(row.length for row in own) == len(ids) * copies
        assert all(row.doc_tokens == len(ids) and zlib.crc32(ids[row.start : row.start + row.length]) == row.ids_crc32 for row in own)
    for sequence in {row.sequence_id for row in found}:
        own = sorted((row for row in found if row.sequence_id == sequence), key=lambda row: row.offset)
        size = sum(row.length for row in own)
        assert [row.offset for row in own] == [sum(row.length for row in own[:k]) for k in range(len(own))]
        assert size <= 60 and size & (size - 1) == 0 and len(own) <= 5
    assert rows(packing.pack(empty, definition)) == []


def test_common_words_stay_known_while_others_are_forgotten():
    encoded = Counter()

    def encode(parts):
        encoded.update(parts)
        return np.array([ord(c) for part in parts for c in part]), np.array([len(part) for part in parts])

    known = PartIds(encode, remembered=100)
    for k in range(50):
        words = ["the", "of", *(f"rare{k}-{i}" for i in range(20)), "the", "of"]
        ids, offsets = known.ids(words)
        assert [bytes(ids[a:b].tolist()).decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == words
        assert len(known.known) == len(known.lengths) <= 122
    assert encoded["the"] == encoded["of"] == 1
    known.ids(["x" * 5000])
    known.ids(["the"])
    assert len(known.pool) <= 400 and encoded["the"] == 1


def test_tokenizer_gets_few_words_at_once():
    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(len(text.split(" ")) for text in texts))
            return plain.encode_batch_fast(texts, **options)

    sizes: list[int] = []
    draw = random.Random(5)
    # The words are made up for the test.
    texts = [" ".join("".join(draw.choices("aeioulnrst", k=7)) + draw.choice(["", "", ",", "."]) for _ in range(6000)) for _ in range(3)]
    tokenizer = packing.WordTokenizer(packing.read_tokenizer(), remembered=2000)
    plain, tokenizer.tokenizer = tokenizer.tokenizer, Watched()
    for _ in range(2):
        assert [ids.tolist() for ids in tokenizer.ids(texts)] == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert max(sizes) <= packing.WORDS_AT_ONCE


def test_prompts_bear_no_loss():
    packer = packing.Packer(tokens=16, segments=4, loss=8)
    sequences = [s for k in range(20) for s in packer.add(packing.Piece(k, np.arange(7), 0, 7, 4))] + list(packer.finish())
    assert sum(len(piece.ids) for s in sequences for piece in s) == 140
    assert all(sum(piece.loss for piece in s) <= 8 and len(s) <= 4 for s in sequences)


def test_quality_measures(docs, empty):
    want = []
    for i, text in pairs(docs):
        words = WORD.findall(text)
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    found = quality.judge(docs)
    assert rows(found.drop("kept")) == sorted(want, key=repr)
    assert found.filter("base_failed and kept").isEmpty() and rows(quality.judge(empty)) == []


def test_order_of_rules_leaves_verdicts_alone(docs):
    forth, back = (quality.judge(docs, rules, min_words=1, max_repeated_pct=100) for rules in (quality.RULES, quality.RULES[::-1]))
    assert rows(forth) == rows(back)


def test_long_words_are_odd_only_in_scripts_with_spaces(spark):
    # The texts are random characters, made up for the test.
    draw = random.Random(5)
    scripts = {"Chinese": (0x4E00, 0x9FA5), "Japanese": (0x3041, 0x30FA), "Thai": (0x0E01, 0x0E2E), "Burmese": (0x1000, 0x1020), "Latin": (0x61, 0x7A), "Russian": (0x430, 0x44F)}
    texts = [(name, " ".join("".join(chr(draw.randint(*span)) for _ in range(25)) for _ in range(60))) for name, span in scripts.items()]
    found = quality.judge(spark.createDataFrame(texts, "doc_id string, text string"))
    assert {row.doc_id for row in found.filter("kept").collect()} == {"Chinese", "Japanese", "Thai", "Burmese"}


def test_good_texts_stay_whatever_their_id(spark, empty):
    good = [" ".join(f"word{chr(97 + k % 26)}{chr(97 + (k + i) // 26)}" for k in range(60)) for i in (0, 26)]
    frame = spark.createDataFrame([(None, good[0], "a", 1), (None, "short", "b", 1), (7, good[1], "c", 1), (7, None, "d", 1), (8, "", "e", 1)], SCHEMA)
    assert rows(corpus_pipeline.keep_good_quality(spark, frame, "")) == rows(frame.filter("extra in ('a', 'c')"))
    assert rows(quality.keep_good(empty)) == []


def test_patterns_for_personal_data():
    # Addresses and numbers are made up for the test.
    text = "mail a.b@mail.example.com+x@y.org or 10.0.0.256, 10.0.0.255, card 4111 1111 1111 1111, +1 (555) 555-0100."
    found = [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("email", "+x@y.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert personal_data.pattern_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_tagger_finds_other_notations(spark, docs, empty):
    # Phone numbers are made up for the test.
    draw = random.Random(2)
    texts = [f"{'so it goes ' * draw.randint(1, 6)}+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} and on it went" for _ in range(120)]
    labelled = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], SCHEMA)
    tagger = personal_data.fit(personal_data.labelled_windows(labelled))
    unseen = spark.createDataFrame([(1, "so it goes (321) 555-4567 and on it went", None, 1), (2, None, None, 1), (3, "it goes on", None, 1)], SCHEMA)
    assert [row.spans for row in personal_data.find_personal_data(unseen, tagger).orderBy("doc_id").collect()] == ["phone:11:25", "", ""]
    assert unseen.select(personal_data.redacted(unseen.text, tagger).alias("t")).first().t == "so it goes [phone] and on it went"
    assert personal_data.find_personal_data(docs, tagger).count() == docs.count()
    assert personal_data.fit(personal_data.labelled_windows(empty)) is None


def test_tagger_gradient():
    draw = np.random.default_rng(1)
    tagger = Tagger.fresh(3, 4)
    tagger.weights = {name: value.astype(float) for name, value in tagger.weights.items()}
    text, tags = draw.integers(0, 129, (6, 3)), draw.integers(0, 3, (6, 3))
    grads = tagger.gradients(text, tags)[1]
    for name, value in tagger.weights.items():
        at = (text[2, 1], 5) if name.endswith("_in") else tuple(size - 1 for size in value.shape)
        value[at] += 1e-5
        above = tagger.gradients(text, tags)[0]
        value[at] -= 2e-5
        assert (above - tagger.gradients(text, tags)[0]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-3, abs=1e-7)


@pytest.mark.parametrize(("size", "percent"), [(1, 60), (3, 90), (5, 80)])
def test_near_duplicate_components(spark, size, percent):
    draw = random.Random(size)
    texts = []
    for i in range(120):
        words = [random.Random(i % 9 + 100 * k).choice("abcdefghijklmnop") * (k % 3 + 1) for k in range(i % 9 * 6)]
        for _ in range(draw.randint(0, 2)):
            if words:
                words[draw.randrange(len(words))] = draw.choice("XYZ")
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if own == high else own for own in component]
    frame = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    want = sorted([(i, len(sets[i]), component[i]) for i in range(len(sets))], key=repr)
    assert rows(near_duplicates.find_near_duplicates(frame, near_duplicates.Similarity(size, percent))) == want
    found = minhash.find_near_duplicates(frame, near_duplicates.Similarity(size, percent), bands=60, rows=2)
    assert rows(found.drop("kept")) == want and found.filter("kept != (doc_id = component_id)").isEmpty()


def test_near_duplicates_of_odd_rows(docs, empty):
    found = near_duplicates.find_near_duplicates(docs.unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", "text", "extra", "bucket")))
    assert found.count() == docs.count() + 1 and found.filter("doc_id is null").first().component_id is None
    assert rows(near_duplicates.find_near_duplicates(empty)) == []


def test_keys_are_moved_once(docs, monkeypatch):
    plans, stored = [], linking.stored

    def noted(table, name):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return stored(table, name)

    monkeypatch.setattr(linking, "stored", noted)
    near_duplicates.find_near_duplicates(docs)
    assert sum(plan.count("Generate explode(keys") for plan in plans) == 1


def test_minhash_of_odd_rows(docs, empty):
    found = minhash.find_near_duplicates(docs)
    assert found.count() == docs.count() and found.filter("n_shingles = 0").select("kept").distinct().collect() == [(True,)]
    assert rows(minhash.find_near_duplicates(empty)) == []


def test_signatures_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(3)
    common = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    one, other = (np.unique(np.concatenate([common, draw.integers(0, 1 << 63, 100, dtype=np.uint64)])) for _ in range(2))
    left, right = minhash.signatures([one, other], 2000)
    assert abs(np.mean(left == right) - 0.6) < 0.05


def test_linked_sets_share_a_prefix_element():
    draw = np.random.default_rng(4)
    for percent in (60, 80, 90):
        similarity = linking.Similarity(3, percent)
        for size in (*range(1, 40), 300, 2000):
            own = np.unique(draw.integers(0, 1 << 64, size, dtype=np.uint64))
            differ = int(similarity.may_differ(len(own)))
            removed = draw.integers(0, differ + 1)
            added = (100 * (len(own) - removed)) // percent - len(own)
            other = np.unique(np.concatenate([draw.permutation(own)[removed:], draw.integers(0, 1 << 64, max(added, 0), dtype=np.uint64)]))
            common = len(np.intersect1d(own, other))
            if 100 * common >= percent * (len(own) + len(other) - common) and common < max(len(own), len(other)):
                assert len(np.intersect1d(*near_duplicates.prefixes([own, other], similarity)))


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(linking, "_stars", lambda placed, sketches, similarity: placed.selectExpr("member a", "member b"))
    frame = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i, i + 60))) for i in range(50)], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(frame, linking.Similarity(1, 95))
    assert {row.component_id for row in found.collect()} == {0}


def test_one_near_copy_stays_whatever_the_ids(spark):
    one, other, third = ([f"{name}{k}" for k in range(60)] for name in "abc")
    texts = [
        (1, one), (5, [*one, "x"]), (5, other), (9, [*other, "x"]), (None, [*other, "y"]),
        (None, third), (None, [*third, "x"]), (None, third), (7, None), (None, None),
    ]
    frame = spark.createDataFrame([(i, words and " ".join(words), None, 1) for i, words in texts], SCHEMA).repartition(3)
    kept = near_duplicates.drop_near_duplicates(frame).collect()
    assert sorted((row.doc_id or 0, (row.text or "-")[0]) for row in kept) == [(0, "-"), (0, "c"), (1, "a"), (5, "b"), (7, "-")]
    found = near_duplicates.find_near_duplicates(frame).filter("n_shingles > 0 and doc_id is not null")
    assert sorted((row.doc_id, row.component_id) for row in found.collect()) == [(1, 1), (5, 1), (5, 5), (9, 5)]


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (7, 11)])
def test_exact_copies_even_when_fingerprints_collide(docs, empty, moduli):
    groups = {}
    for i, text in pairs(docs):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    want = [(i, min(own)[1], len(own), i == min(own)[1], hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for _, i in own]
    assert rows(exact_dedup.find_copies(docs, moduli)) == sorted(want, key=repr)
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert rows(exact_dedup.find_copies(empty)) == []


def test_fingerprints_do_not_depend_on_chunks():
    data = np.frombuffer(os.urandom(1000), dtype=np.uint8)
    cuts = np.array([0, 0, 300, 1000])
    assert len({tuple(exact_dedup.fingerprints(data, cuts, chunk_bytes=size)) for size in (7, 64, 5000)}) == 1


def test_byte_bpe_matches_the_library(docs, empty):
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.Encoder(ranks).ranks, special_tokens={})
    want = []
    for i, text in pairs(docs):
        ids = np.array(library.encode_ordinary(text), dtype="<u4")
        want.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert rows(byte_bpe.encode_and_decode(docs, ranks)) == sorted(want, key=repr)
    assert rows(byte_bpe.encode_and_decode(empty, ranks)) == []


def test_section_tokens_add_up(docs):
    for row in token_counts.section_tokens(docs, byte_bpe.read_ranks()).collect():
        assert sum(row.section_tokens) == row.n_tokens


def test_crossing_tokens_go_to_the_larger_part():
    starts, ends, cuts = np.array([0, 2, 6, 8]), np.array([2, 6, 8, 15]), np.array([0, 3, 7, 9, 10])
    assert token_counts.attribute(starts, ends, cuts).tolist() == [0, 1, 1, 4]


def test_hashes_of_long_texts_do_not_depend_on_their_place():
    draw = np.random.default_rng(1)
    piece = 1 << textbytes.PIECE_BITS
    word, text = draw.integers(65, 90, 3000, dtype=np.uint8), draw.integers(65, 90, 3 * piece, dtype=np.uint8)
    starts = np.array([5, piece - 1000, piece + 9000, 2 * piece - 3000])
    for start in starts:
        text[start : start + 3000] = word
    assert len(set(textbytes.span_hashes(text, starts, starts + 3000).tolist())) == 1
    assert textbytes.span_hashes(text, np.array([3]), np.array([3 * piece])) == textbytes.span_hashes(text[2:], np.array([1]), np.array([3 * piece - 2]))


def test_superscript_digits_are_no_numbers(spark):
    # The texts are made up for the test.
    assert not personal_data.plausible(1, "91.211.183.\u00b2")
    texts = [(i, f"the area is 10\u00b2 and {word}", lang) for i, (word, lang) in enumerate([("this", "en"), ("dieser", "de")] * 4)]
    frame = spark.createDataFrame([*texts, (9, "rare words", "xx")], "doc_id long, text string, lang string")
    model = language.fit(frame, language.F.lit(True), max_docs=2)
    assert model.languages == ("de", "en", "xx")
    assert [row.lang_pred for row in language.identify(frame, model).orderBy("doc_id").collect()] == ["en", "de"] * 4 + ["xx"]


def test_languages(spark, empty):
    # The sentences are made up for the test.
    words = {"en": "the of and with this that from have", "de": "der und mit dieser nicht auch werden über"}
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choices(words[lang].split(), k=12)), lang) for i in range(60) for lang in ("en", "de")]
    model = language.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"), language.F.lit(True))
    odd = spark.createDataFrame([(1, "with that", "x"), (2, "dieserlich", "x"), (3, None, "x"), (4, "12 ² !", "x")], "doc_id long, text string, lang string")
    assert [row.lang_pred for row in language.identify(odd, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    nothing = language.fit(empty.withColumnRenamed("extra", "lang"), language.F.lit(True))
    assert {row.lang_pred for row in language.identify(odd, nothing).collect()} == {"und"}


def test_license_statements(spark, empty):
    texts = ["x. Released under the MIT License.", "All rights reserved! CC-BY, all rights reserved", "the license of the apache", None, "Licensed under the Apache License, Version 2.0"]
    frame = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], SCHEMA)
    found = [tuple(row)[1:7] for row in licenses.scan_licenses(frame).orderBy("doc_id").collect()]
    assert found == [(6, 0, None, None, "", "mit"), (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"), (5, 0, None, None, "", ""), (0, 0, None, None, "", ""), (8, 0, None, None, "", "apache-2.0")]
    assert rows(licenses.scan_licenses(empty)) == []


def test_slices_without_any_value_keep_the_column_type(spark):
    frame = spark.createDataFrame([(1, "a"), (2, ""), (3, "bcd")], "doc_id long, text string").coalesce(1)
    sizes = textbytes.scan_texts(frame, lambda data, offsets: [[len(data) or None], [[1] * len(data)]], "size long, ones array<long>", slice_bytes=0)
    assert rows(sizes) == [(1, 1, [1]), (2, None, []), (3, 3, [1, 1, 1])]


def test_long_texts_with_a_common_passage_are_told_apart_without_their_shingles(spark):
    rng = np.random.default_rng(5)
    base, other = (np.unique(rng.integers(0, 2**64, 9000, dtype=np.uint64)) for _ in range(2))
    sets = [base, np.concatenate([base[:1000], other[1000:]]), base[:7600]]
    rows = [(member, len(own), sketch) for member, (own, sketch) in enumerate(zip(sets, linking._long_sketches(sets), strict=True))]
    sketches = spark.createDataFrame(rows, "member long, size long, long_sketch binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(pair) for pair in linking._likely_pairs(pairs, sketches, linking.Similarity()).collect()] == [(0, 2)]
