"""Importance resampling against a plain computation over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tessera.llm.importance import cutoff, importance_sample


def plain_sample(docs: list, target: list, percent: int, longest: int, buckets: int, min_words: int) -> dict:
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    def features(text):
        w = words(text)
        return [crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(f for text in texts for f in features(text)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, order = {}, []
    for doc_id, text in docs:
        f = features(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        out[doc_id] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if len(words(text)) >= min_words:
            order.append((-out[doc_id][2], doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[:percent * len(order) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_sample_equals_the_plain_one(spark):
    rng = random.Random(7)
    words = ["Alpha", "beta", "GAMMA9", "éTÉ", "d-e", "漢字", "x", "ß_y"] + [f"w{i}" for i in range(60)]
    text = lambda n, pool: " ".join(rng.choice(pool) for _ in range(n))
    docs = [(i, text(rng.randrange(60), words)) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "?! --"), (603, text(30_000, words)), (604, docs[9][1]), (605, docs[9][1])]
    target = [text(50, words[:12]) for _ in range(10)] + [None]
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = importance_sample(table, goal, percent=15, longest=longest, buckets=97, min_words=20).collect()
        assert {r[0]: list(r[1:]) for r in got} == plain_sample(docs, target, 15, longest, 97, 20)
        assert len(got) == len(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    goal = spark.createDataFrame([("a b",)], "text string")
    assert importance_sample(spark.createDataFrame([], schema), goal).count() == 0
    rows = spark.createDataFrame([(None, "a " * 25), (3, "a " * 25), (3, "a " * 25), (4, None)], schema)
    got = importance_sample(rows, goal.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and [r["rank"] for r in got if r.doc_id == 4] == [None]


def test_cutoff_of_spread_and_crowded_values(spark):
    rng = random.Random(8)
    spread, crowded = [rng.randrange(-10 ** 12, 10 ** 12) for _ in range(5000)], [rng.choice([3, 3, 3, 4, 900]) for _ in range(5000)]
    for values in (spread, crowded, [5] * 5000):
        rows = spark.createDataFrame([(v,) for v in values], "v long").checkpoint()
        for place in (1, 700, 2500, 5000):
            assert cutoff(rows, "v", place, sortable=50) == sorted(values, reverse=True)[place - 1]
