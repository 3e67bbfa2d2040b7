"""Language identification and raking against plain computations on random made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from tessera.llm.language import UNKNOWN, identify_language, learn_profiles
from tessera.llm.mixing import rake


def frequent_ngrams(texts: list[str], size: int) -> list[str]:
    """The most frequent strings of one to three characters in words between blanks; ties in order of code points."""
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(padded[i:i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    return sorted(counts, key=lambda g: (-counts[g], _code(g)))[:size]


def _code(gram: str) -> int:
    code = 0
    for c in gram:
        code = code << 21 | ord(c)
    return code


def closest(text: str | None, profiles: dict[str, list[str]], top: int) -> tuple[str, float]:
    grams = frequent_ngrams([text or ""], top)
    if not grams:
        return UNKNOWN, 0.0
    absent = max(map(len, profiles.values()))
    apart = {lang: sum(min(abs(profile.index(g) - i), absent) if g in profile else absent for i, g in enumerate(grams))
             for lang, profile in profiles.items()}
    best = min(sorted(apart), key=apart.get)
    return best, 1 - apart[best] / (absent * len(grams))


def test_language_equals_a_plain_comparison_of_ranks(spark):
    rng = random.Random(3)
    letters = {"aa": "aeiouknt", "bb": "aeszcwyłk", "cc": "абвгдеио"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=rng.randrange(1, 8))) for _ in range(rng.randrange(1, 60)))

    labelled = [(text(lang), lang) for lang in letters for _ in range(20)]
    labelled += [(t, "ab") for t, lang in labelled if lang == "aa"]  # as near to every text as "aa", which comes first
    learned = learn_profiles(spark.createDataFrame(labelled, "text string, lang string"), size=50)
    profiles = {lang: frequent_ngrams([t for t, l in labelled if l == lang], 50) for lang in (*letters, "ab")}
    texts = [*(text(lang) for lang in letters for _ in range(15)), None, "", "12 !?", "É", "a1b_c", text("bb") * 300]
    got = identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), learned, top=30).collect()
    assert len(got) == len(texts)
    for row in got:
        lang, score = closest(texts[row.doc_id], profiles, 30)
        assert (row.lang_pred, round(row.score, 9)) == (lang, round(score, 9))


def test_raking_equals_a_plain_computation(spark):
    rng = random.Random(4)
    keys = [(s, l, t) for s in ("web", "books", None) for l in ("en", "de") for t in ("x", "y", "z") if rng.random() < 0.8]
    tokens = {k: rng.randrange(1, 10_000) for k in keys}
    targets = {"source": {"web": 3, "books": 1}, "lang": 0.5, "topic": 0.0}
    total, weight, wanted = sum(tokens.values()), dict(tokens), []
    for at, target in enumerate(targets.values()):
        sums = defaultdict(float)
        for k, n in tokens.items():
            sums[k[at]] += n
        if isinstance(target, dict):
            shares = {v: target.get(v, 0) / sum(target.values()) for v in sums}
        else:
            shares = {v: n ** target / sum(m ** target for m in sums.values()) for v, n in sums.items()}
        wanted.append({v: share * total for v, share in shares.items()})
    for _ in range(12):
        for at, want in enumerate(wanted):
            sums = defaultdict(float)
            for k, w in weight.items():
                sums[k[at]] += w
            weight = {k: w * want[k[at]] / sums[k[at]] if sums[k[at]] else 0.0 for k, w in weight.items()}
    cells = spark.createDataFrame([(*k, n) for k, n in tokens.items()], "source string, lang string, topic string, tokens long")
    for small in (100_000, 1):
        got = {(r.source, r.lang, r.topic): r.weight for r in rake(cells, targets, max_small_cells=small).collect()}
        assert got.keys() == weight.keys()
        assert all(math.isclose(got[k], weight[k], rel_tol=1e-9, abs_tol=1e-9) for k in got)
