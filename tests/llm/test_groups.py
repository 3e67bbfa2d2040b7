"""Near-duplicate groups of texts and vectors against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.simhash import SEGMENTS, codeword_keys, drop_near_copies, near_fingerprints, simhash_groups
from tessera.llm.vectors import near_vector_groups


def groups_of(nodes: list, linked) -> dict:
    """Smallest member of each node's group, by repeated search."""
    left, out = set(nodes), {}
    while left:
        group, queue = set(), [min(left)]
        while queue:
            a = queue.pop()
            if a not in group:
                group.add(a)
                queue += [b for b in nodes if b not in group and linked(a, b)]
        out |= {a: min(group) for a in group}
        left -= group
    return out


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)]
    rows = [*chain, *((b, a) for a, b in hub), (7, 300), (5, 5), (None, 3), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in (300, *range(200, 260))}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_segments_one_bit_apart_share_a_key():
    rng = random.Random(1)
    for _, width in SEGMENTS:
        words = np.array([rng.getrandbits(width) for _ in range(300)])
        other = words ^ (1 << np.array([rng.randrange(width) for _ in words]))
        for own, probing in zip(codeword_keys(words, width), codeword_keys(other, width)):
            assert own[0] in probing and len(probing) <= 6


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {(r.a, r.b) for r in near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert got == {(a, b) for a in signed for b in signed if a < b and apart(a, b) <= 3}


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["É", "ÀB"]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 3, 300, 400, 500)]
    texts += [texts[5] + " end", texts[4].upper(), texts[3], None, "", " \t", "w1\u00a0w2 x y"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y"), (None, "alone here", "z")],
                                 "doc_id long, text string, fp string")
    got = simhash_groups(docs).collect()
    assert len(got) == len(texts) + 2
    prints = [plain_fingerprint(t) for t in texts]
    want = groups_of(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert simhash_groups(docs.limit(0)).count() == 0


def test_vector_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 24))
    rows = [(base[i % 12] + rng.standard_normal(24) * rng.choice([0.02, 0.25, 0.3])).tolist() for i in range(150)]
    data = [(i, v, i % 2) for i, v in enumerate(rows)]
    data += [(150, rows[0], 0), (151, rows[0], 0), (152, [0.0] * 24, 0), (153, None, 0), (154, rows[0], None), (155, [], 0),
             (156, [float("nan")] * 24, 0), (157, [None] + rows[0][1:], 0), (158, rows[0][:5], 0), (159, [1e30 * x for x in rows[0]], 0)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    usable = {i: np.array(v, np.float32).astype(float) for i, v, label in data if label is not None and v and None not in v
              and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in data}

    def linked(a, b):
        if a == b or a not in usable or b not in usable or label[a] != label[b] or len(usable[a]) != len(usable[b]):
            return False
        x, y = usable[a], usable[b]
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    ids = [i for i, *_ in data]
    component = groups_of(ids, linked)
    for tile in (4096, 7):  # small tiles split every cell
        got = {r.vec_id: r for r in near_vector_groups(vectors, tile=tile).collect()}
        assert len(got) == len(data)
        assert {i: r.n_links for i, r in got.items()} == {i: sum(linked(i, j) for j in ids) for i in ids}
        assert {i: r.component_id for i, r in got.items()} == component
        assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert near_vector_groups(vectors.filter(F.lit(False))).count() == 0
