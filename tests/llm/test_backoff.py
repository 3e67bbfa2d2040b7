"""N-gram scores against a plain computation on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.backoff import backoff_scores, count_block, pack_texts


def expected(texts: list[str | None], order: int, backoff: float) -> list[float | None]:
    words = [(t or "").lower().split() for t in texts]
    counts = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    every = sum(counts, Counter())
    total = sum(map(len, words))

    def score(w: list[str], own: Counter, at: int) -> float:
        for n in range(min(order, at + 1), 1, -1):
            gram = tuple(w[at - n + 1:at + 1])
            if every[gram] > own[gram]:
                return math.log((every[gram] - own[gram]) / (every[gram[:-1]] - own[gram[:-1]])) + (order - n) * math.log(backoff)
        word = (w[at],)
        return math.log(max(1, every[word] - own[word]) / total) + (order - 1) * math.log(backoff)

    return [sum(score(w, own, i) for i in range(len(w))) if w else None for w, own in zip(words, counts)]


TEXTS = ["The cat sat on the mat", "the cat ran", "the  cat\tsat\nhere", None, "", "on the mat on the mat", "x", "x", "only here only here"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_computation(spark, order):
    rng = random.Random(5)
    texts = [*TEXTS, *(" ".join(rng.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=rng.randrange(40))) for _ in range(40)),
             " ".join(rng.choices("abcdefgh", k=30_000))]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in backoff_scores(docs, order=order).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts, order, 0.4)):
        assert got[i].score == want or math.isclose(got[i].score, want, rel_tol=1e-9)
        assert got[i].n_words == len((texts[i] or "").split())


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b")], "doc_id long, text string")
    rows = backoff_scores(docs).collect()
    assert len(rows) == 3
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert backoff_scores(docs.limit(0)).count() == 0


def test_texts_in_many_small_blocks(spark):
    rng = random.Random(6)
    texts = [*TEXTS, *(" ".join(rng.choices("abcdefgh", k=rng.randrange(60))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    got = {r.doc_id: r.score for r in backoff_scores(docs, block_words=100).collect()}
    assert got == {i: want if want is None else pytest.approx(want) for i, want in enumerate(expected(texts, 3, 0.4))}


def test_few_bytes_are_sent_for_each_word():
    words = np.random.default_rng(1).zipf(1.3, 300_000).astype(np.int64) * 0x5851F42D4C957F2D  # made-up hashes of words
    texts = pa.RecordBatch.from_pydict({"row": range(600), "doc_id": range(600), "words": words.reshape(600, 500).tolist()})
    block, = pack_texts(iter([texts]), 1_000_000)
    sent = count_block(block.to_pylist()[0], 3, 4)
    assert len(sent) == 4
    assert block.nbytes + sent.nbytes < 15 * len(words)
