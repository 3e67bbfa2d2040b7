"""The corpus pipeline over the small table folders."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from corpus_pipeline import COLUMNS, STAGES, mix_sources, remove_long_repeats, run
from tessera.llm.queries import MIX


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")
def test_stages_keep_the_columns_and_encode(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == list(COLUMNS)
    encoded = run(spark, odd)
    assert {r.sample for r in encoded.select("sample").distinct().collect()} == {0, 1}


def test_mixed_documents_have_the_target_shares(spark):
    rows = []  # made-up documents of 20 words: few books, little Estonian and few texts on software
    for i in range(6000):
        text = "w " * 19 + ("http" if i % 13 == 0 else "w")
        rows.append((i, text, "et" if i % 17 == 0 else "en", "books" if i % 11 == 0 else "web", len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mix_sources(spark, docs, "").collect()
    assert abs(len(mixed) / len(rows) - 1) < 0.03
    for name, value in (("source", lambda r: r[3]), ("topic", lambda r: "http" in r[1]), ("lang", lambda r: r[2])):
        before, after = Counter(map(value, rows)), Counter(value((r.doc_id, r.text, r.lang, r.source)) for r in mixed)
        total = sum(n ** MIX[name] for n in before.values())
        for key, n in before.items():
            assert abs(after[key] / len(mixed) - n ** MIX[name] / total) < 0.02


def test_passages_of_51_words_go_from_every_document(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(900)]  # made-up words
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, clean = prose(51), [prose(120) for _ in range(20)]
    texts = clean + [f"{prose(60)}\n{passage}\n{prose(60)}" for _ in range(5)] + [passage, passage, None, ""]
    docs = spark.createDataFrame([(i, t, None, "web", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in remove_long_repeats(spark, docs, "").collect()}
    assert all(kept[i] == t for i, t in enumerate(clean))
    assert sorted(kept) == list(range(25)) and not any(passage[20:60] in t for t in kept.values())
    assert remove_long_repeats(spark, docs.limit(0), "").count() == 0
