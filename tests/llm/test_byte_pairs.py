"""Byte-level BPE against the vocabulary's own library, and packed ids back to text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tessera.llm.byte_pairs import WORDS, decode_texts, encode_texts, load_byte_pairs

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary())


def test_ids_equal_the_librarys(spark, library):
    rng = random.Random(5)
    signs = list("  \n\n\tabcs'1,.ßé漢ุ🎉\x00 ́") + ["'s", "'ll", " the", "<|endoftext|>", " wording", "<|end"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["", None, "a" * 3000, "ab" * 400 + "the" * 300, " " * 500 + "x", "word " * 20_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "x y", 1), (0, texts[0], 1)],
                                 "doc_id long, text string, ids int")
    rows = encode_texts(docs, vocabulary(), decode=True).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "x y" if r.doc_id is None else texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids and r.n_tokens == len(ids)
        assert r.text == text
    assert encode_texts(docs.limit(0), vocabulary()).count() == 0


def test_words_equal_the_librarys_for_every_character(library):
    splits = lambda t: [t[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(t)]
    for start in range(0, 0x110000, 64):
        signs = [chr(c) for c in range(start, start + 64) if not 0xD800 <= c < 0xE000]
        text = "\n".join(f"a{c}1{c}-{c} {c}{c}\t" for c in signs)
        assert WORDS.findall(text) == splits(text), hex(start)


def test_scanned_and_queued_merges_agree():
    pairs, rng = load_byte_pairs(vocabulary()), random.Random(6)
    words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(1, 60))).encode() for _ in range(500)]
    assert pairs.merged(words) == [pairs.merged_long(w) for w in words]


def test_decoding_keeps_nulls(spark):
    encoded = encode_texts(spark.createDataFrame([(1, "one two")], "doc_id long, text string"), vocabulary())
    rows = encoded.unionByName(spark.createDataFrame([(2, 0, None)], "doc_id long, n_tokens long, ids binary"))
    assert sorted(decode_texts(rows, vocabulary()).collect()) == [(1, "one two"), (2, None)]
