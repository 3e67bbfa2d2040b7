"""Sampled segmentations: exact round trips, distinct samples, and the distribution on a word that can be enumerated."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm import segmentation
from tessera.llm.lattice import SPACE, Lattice, split_words
from tessera.llm.segmentation import decode_segmentations, draw_paths, load_pieces, sample_segmentations

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no vocabulary files")


def all_paths(lattice: Lattice, node: int) -> dict[tuple, float]:
    if lattice.size[node] == 0:
        return {(): 0.0}
    return {(e, *rest): lattice.log_share[e] + p for e in range(lattice.low[node], lattice.low[node] + lattice.size[node])
            for rest, p in all_paths(lattice, lattice.end[e]).items()}


def test_samples_follow_the_lattice():
    lattice = Lattice(["a", "the"], load_pieces(MODEL, 0.5))
    one, two = (all_paths(lattice, n) for n in lattice.first)
    chance = {a + b: np.exp(p + q) for a, p in one.items() for b, q in two.items()}
    assert abs(sum(chance.values()) - 1) < 1e-9
    tries, firsts, seconds = 20_000, Counter(), Counter()
    for search in draw_paths(lattice, [np.array([0, 1])] * tries, [np.uint64(k) for k in range(tries)], 2):
        found = [tuple(p.tolist()) for p, *_ in search.results()]
        assert len(set(found)) == 2
        firsts[found[0]] += 1
        seconds[found[1]] += 1
    later = {p: sum(chance[q] * chance[p] / (1 - chance[q]) for q in chance if q != p) for p in chance}
    for counts, want in ((firsts, chance), (seconds, later)):
        assert all(abs(counts[p] / tries - w) < 5 * (w / tries) ** 0.5 + 1e-3 for p, w in want.items())


def test_every_segmentation_is_found_once():
    lattice = Lattice(["the"], load_pieces(MODEL, 1.0))
    paths = all_paths(lattice, lattice.first[0])
    search, = draw_paths(lattice, [np.array([0])], [np.uint64(5)], 99)
    found = [(tuple(p.tolist()), q) for p, _, q in search.results()]
    assert {p for p, _ in found} == set(paths) and len(found) == len(paths)
    assert all(q == 0 for _, q in found)


def test_runs_of_blanks_use_their_pieces():
    model = SentencePieceProcessor(model_file=MODEL)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    runs = {i: len(name) for i, name in enumerate(names) if len(name) > 1 and set(name) == {SPACE}}
    assert runs
    pieces = load_pieces(MODEL, 1.0)
    for piece, blanks in runs.items():
        text = "b" + " " * blanks + "c"
        lattice = Lattice(split_words(text), pieces)
        assert piece in lattice.code
        for search in draw_paths(lattice, [np.array([0, 1])] * 20, [np.uint64(k) for k in range(20)], 2):
            assert all(pieces.decode(lattice.ids(path)) == text for path, *_ in search.results())


def test_added_words_have_the_same_paths():
    words = ["the", "", "straße", "a\tb", "of"]
    whole, grown = Lattice(words, load_pieces(MODEL)), Lattice(words[:2], load_pieces(MODEL))
    for more in (words[2:4], [], words[4:]):
        grown.extend(more)
    for a, b in zip(whole.first, grown.first, strict=True):
        one, two = ({tuple(lattice.ids(np.array(path)).tolist()): p for path, p in all_paths(lattice, node).items()}
                    for lattice, node in ((whole, a), (grown, b)))
        assert one == pytest.approx(two)


def test_later_paths_are_sought_in_whole_texts(monkeypatch):
    lattice = Lattice(["the", "of", "1", "theatre"], load_pieces(MODEL, 3.0))
    texts = [np.arange(n) % 4 for n in (1, 5, 700, 3000)] * 10

    def drawn(edges: int) -> list:
        monkeypatch.setattr(segmentation._leave_paths, "__defaults__", (edges,))
        searches = draw_paths(lattice, texts, [np.uint64(k) for k in range(len(texts))], 4)
        return [(path.tolist(), p, pytest.approx(q)) for s in searches for path, p, q in s.results()]

    assert drawn(1) == drawn(100_000)


def test_draws_do_not_depend_on_batches(spark):
    docs = spark.createDataFrame([(i, f"the theatre of\n{i} {'word ' * i}") for i in range(40)], "doc_id long, text string")
    one, two = (sorted(map(str, sample_segmentations(docs, MODEL, **sizes).select("doc_id", "sample", "ids").collect()))
                for sizes in ({}, {"batch_words": 7, "kept_edges": 50}))
    assert one == two


def test_round_trip(spark):
    texts = ["The  theatre\nof\tthe straße — 日本 \U0001f600 ", " x", "", None, "▁ ▁a", "a" * 3000, "same", "same", "\x00",
             "  if x:\n    return  1   ", "   "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(6, "same", "y")],
                                 "doc_id long, text string, ids string")
    rows = decode_segmentations(sample_segmentations(docs, MODEL, samples=3), MODEL).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows if r.doc_id != 6}) == sum(r.doc_id != 6 for r in rows)
    assert sorted(r.sample for r in rows if r.doc_id == 0) == [0, 1, 2]
    again = Counter((r.sample, tuple(r.ids)) for r in rows if r.doc_id == 6)
    assert set(again.values()) == {2}
    assert sample_segmentations(docs.limit(0), MODEL).count() == 0
