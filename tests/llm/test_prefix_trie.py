"""The prefix trie against a plain one built from whole rebuilt conversations."""

from __future__ import annotations

import hashlib
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tessera.llm import prefix_trie as trie


def plain_trie(rows: list, shared: bool) -> dict:
    """Nodes by their smallest conversation and depth."""
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 6 if shared else 0
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:]) if shared else tuple(turns)
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if built[c] == node)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(all(len(m) <= len(n) or m[:len(n)] != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def made_up_chats() -> list:
    """Invented chat turns: few different ones, so that many conversations begin alike."""
    rng = random.Random(9)
    rows = []
    for conv in [*range(60), *range(100, 140), *range(203, 230), 300, 301, 7000]:
        for turn in range(rng.choice([1, 2, 4, 7, 9])):
            rows.append((conv, turn, rng.choice(["user", "bot"]), rng.choice(["hi", "hello", "é 🎉"])))
    rows += [(301, None, None, None), (302, 0, "user", ""), (303, 5, "user", "last"), (303, None, "user", "first"), (None, 0, "user", "x")]
    rows += [(310, turn, "user", "ha") for turn in range(1500)] + [(311, turn, "user", "ha") for turn in range(1100)]
    return rows


@pytest.mark.parametrize("shared", [True, False])
def test_trie_equals_the_plain_one(spark, shared):
    rows = made_up_chats() if shared else [r for r in made_up_chats() if r[1] is None or r[1] < 20]
    rows = [r for r in rows if r[0] not in (310, 311) or r[1] < 40]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    conv = F.col("conv_id")
    how = {"base": conv - conv % 100, "head": F.crc32(conv.cast("string")) % 6} if shared else {}
    got = trie.prefix_trie(table.repartition(4), **how).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:8] for r in got} == plain_trie(rows, shared)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert trie.prefix_trie(table.limit(0)).count() == 0


def test_long_conversations_cross_blocks(spark):
    rows = [r for r in made_up_chats() if r[0] in (310, 311)]  # 1,500 and 1,100 equal turns
    got = {r.depth: r for r in trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 1501 and got[1100].n_convs == 2 and got[1101].n_convs == 1
    assert [got[d].saved_tokens for d in (0, 1, 600, 1100, 1101)] == [2200, 2200, 1002, 2, 0]
    assert {r.n_leaves for r in got.values()} == {1}
    assert got[1100].ends_sha256 == hashlib.sha256(b"311").hexdigest()


def test_digests_of_crowded_ends(spark):
    ids = [*range(0, 30_000, 2), 5]
    ends = spark.createDataFrame([(i, 1, 2, 3) for i in ids] + [(7, 1, 2, 4)], "conv_id long, depth long, a long, b long")
    got = {r.b: r.digest for r in trie.ends_digests(ends).collect()}
    assert got == {3: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest(), 4: hashlib.sha256(b"7").hexdigest()}
