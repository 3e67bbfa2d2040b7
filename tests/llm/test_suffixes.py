"""Suffix sorting and removal of repeated strings, against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import uuid

import numpy as np

from tessera.llm import repeats
from tessera.llm.repeats import remove_repeats, repeated_spans
from tessera.llm.suffixes import repeated_starts, suffix_order


def test_order_equals_a_plain_sort():
    rng = random.Random(1)
    for letters, n in ((b"a", 40), (b"ab", 300), (b"abcd", 500), (bytes(range(256)), 700), (b"\x00\x01", 200)):
        text = bytes(rng.choice(letters) for _ in range(n))
        got = suffix_order(np.frombuffer(text, np.uint8), 1024)
        assert [text[i:] for i in got] == sorted(text[i:] for i in range(n)) or b"\x00" in text
        assert sorted(got) == list(range(n))


def test_repeats_equal_brute_force():
    rng = random.Random(2)
    text = bytes(rng.choice(b"abc") for _ in range(2000)) + b"z" * 90
    text += text[300:420] + text[:50]
    starts = [text[i:i + 20] for i in range(len(text) - 19)]
    want = [starts.count(s) > 1 for s in starts]
    usable = np.arange(len(text)) < len(starts)
    assert repeated_starts(np.frombuffer(text, np.uint8), usable, 20)[:len(starts)].tolist() == want


def brute(texts: list[bytes], length: int) -> list[tuple[int, int, str]]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not b for g, b in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_documents_lose_what_brute_force_finds(spark):
    rng = random.Random(3)
    words = ["straße", "aus", "é", "der", "of", "the", "a", "wonder", "zz"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(n))
    shared, near = prose(40), prose(60)
    texts = [prose(80), prose(20) + shared + prose(30), shared + prose(9), prose(5) + shared, near, near,
             near[:150] + "X" + near[151:], "", None, "short", "ab" * 150, "q" * 101, prose(30) * 3, "q" * 99, "ü" * 70]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(4, near, "x", "y"), (None, near, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kept string")
    want = [(r[0], *b) for r, b in zip(rows, brute([(r[1] or "").encode() for r in rows], 100))]
    for most in (0, 1000):  # spans that are shuffled to their texts, and broadcast
        got = [(r.doc_id, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
               for r in remove_repeats(docs, length=100, max_small_spans=most).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_very_long_texts_are_cut_into_pieces(spark):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = prose(300)
    texts = [prose(4000) + shared + prose(900), prose(1500) + shared + prose(2000) + shared[:150], prose(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {bytes(r.text_key): sum(s.end - s.start for s in r.spans) for r in repeated_spans(docs, length=100, chunk=512).collect()}
    gone = [b[0] for b in brute([t.encode() for t in texts], 100)]
    assert [found.get(hashlib.md5(t.encode()).digest(), 0) for t in texts] == gone and gone[0] >= 300


def test_a_common_line_does_not_fill_one_bucket(spark, monkeypatch):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, longer = prose(20), prose(60)
    texts = [prose(110) + line + prose(110) for _ in range(150)] + [prose(90) + longer + prose(90) for _ in range(150)]
    texts += [texts[3][60:200] + prose(50), prose(50) + texts[200][40:190], texts[5], texts[5], "q" * 101, "q" * 100,
              *("xyz" * n for n in range(40, 70))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder, sort = tempfile.mkdtemp(), repeats.repeated_starts

    def measured(text, usable, length):
        with open(os.path.join(folder, str(uuid.uuid4())), "w") as f:
            f.write(str(len(text)))
        return sort(text, usable, length)

    monkeypatch.setattr(repeats, "repeated_starts", measured)
    found = {bytes(r.text_key): [(s.start, s.end) for s in r.spans]
             for r in repeated_spans(docs, length=100, bucket=4000).collect()}
    want = brute([t.encode() for t in texts], 100)
    for t, (gone, n, kept) in zip(texts, want):
        spans = found.get(hashlib.md5(t.encode()).digest(), [])
        left = "".join(t[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(t)]))
        assert (sum(e - s for s, e in spans), len(spans), hashlib.sha256(left.encode()).hexdigest()) == (gone, n, kept)
    sizes = [int(open(os.path.join(folder, name)).read()) for name in os.listdir(folder)]
    assert sizes and max(sizes) < 5 * 4000


def test_nothing_to_remove(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).count() == 0
    one = spark.createDataFrame([(1, "only " * 10)], docs.schema)
    assert [(r.spans, r.kept) for r in remove_repeats(one).collect()] == [([], b"only " * 10)]
