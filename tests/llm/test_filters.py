"""URL rules, quality rules, language profiles, archives and mixing on made-up rows, odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, identify_language, learn_profiles
from tessera.llm.mixing import mix_documents, rake
from tessera.llm.quality_rules import quality_verdicts
from tessera.llm.queries import URL_RULES
from tessera.llm.storage import shared_path
from tessera.llm.url_rules import judge_urls
from tessera.llm.warc import read_warc, write_warc


def test_url_rules(spark):
    want = {
        "http://a.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/a#b": ("x.com", "/de/a", "com/de/", "block"),
        "https://x.com/it": ("x.com", "/it", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "a." * 3000 + "com/fr/" + "b" * 5000: ("a." * 3000 + "com", "/fr/" + "b" * 5000, "com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*want, "https://x.com/it"]], "url string, rule string")
    got = judge_urls(pages, spark.sql(URL_RULES)).collect()
    assert len(got) == len(want) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.url] for r in got)


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_random_urls_equal_a_plain_search(spark):
    rng = random.Random(12)
    hosts, paths = ["com", "a.com", "b.a.com", "xa.com", "org", "a.org"], ["/", "/de", "/de/", "/de/x", "/x", "/é"]
    rules = {(h, p): rng.choice(["allow", "block"]) for h in hosts[:5] for p in paths if rng.random() < 0.5}
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(['', 'w.', 'A.'])}{rng.choice(hosts)}{rng.choice([*paths, '', '?/de'])}{rng.choice(['', 'y', '#/x', '?q'])}"
            for _ in range(400)] + [None, "", "a.com/de", "://", "http:///de/"]

    def judged(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), table).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judged(u) for i, u in enumerate(urls)}


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("abcdefghij"[rng.randrange(10)] * rng.randrange(2, 8) + str(rng.randrange(500)) for _ in range(n))
    texts = [prose(rng.randrange(60, 200)) for _ in range(60)]
    odd = [None, "", " \n\t ", "a b", "a b c a b c a", "x\ny\nx\n x\nx", "é日本 #*$ \u00a0|", "q " * 3000, prose(80) + "\n" + "# $ % " * 60]
    rows = [(i, t, "en", "web", 0) for i, t in enumerate(texts + odd)] + [(0, texts[0], None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain_measures((texts + odd)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (r.doc_id < len(texts))
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ß"], "cc": ["日", "本", "語", "の"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(text(x, 50), x) for x in syllables for _ in range(20)] + [(None, "aa"), ("x", None)],
                                     "text string, lang string")
    profiles = learn_profiles(labelled)
    rows = [(text(x, 30).upper(), x) for x in syllables for _ in range(10)] + [
        (None, UNKNOWN), ("", UNKNOWN), ("12 _ !", UNKNOWN), (text("bb", 200_000), "bb")]
    got = identify_language(spark.createDataFrame(rows, "text string, lang_pred string").withColumnRenamed("lang_pred", "want"), profiles)
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got.collect())
    empty = learn_profiles(labelled.limit(0))
    assert {r.lang_pred for r in identify_language(labelled, empty).collect()} == {UNKNOWN}


def test_archives_read_back_in_small_ranges(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1" * 50, "x" * 100_000, "<p>a</p>", "z\x1f"]
    rows = [(2**60 + i, f"http://x/{i} \n", h, 1) for i, h in enumerate(html)] + [(None, None, "alone", 1), (None, None, "z\x1f", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3)
    archives = [write_warc(pages, shared_path(spark, "archive"), common) for common in (10_000, 4, 1)]  # all, one and no payload
    want = set()
    for page, _, h, _ in rows:
        body = (h or "").encode()
        newest = max((p for p, _, x, _ in rows if (x or "") == (h or "") and p is not None), default=None)
        refers = newest if page != newest else None
        want.add((page, "revisit" if refers else "response", refers, base64.b32encode(hashlib.sha1(body).digest()).decode(),
                  len(body), None if refers else body))
    for files, split in zip([archives[0], *archives], (64 << 20, 100, 100, 100)):
        got = read_warc(files, split=split, block=64).collect()
        assert len(got) == len(rows)
        assert {(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
                 None if r.payload is None else bytes(r.payload)) for r in got} == want
    assert read_warc(write_warc(pages.filter(F.lit(False)), shared_path(spark, "archive"))).count() == 0


def test_raking_meets_all_margins(spark):
    rng = random.Random(7)
    rows = [(s, x, t, rng.randrange(1, 1000)) for s in "abc" for x in ("en", None) for t in "pq"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 1, "b": 1, "c": 2}, "lang": {"en": 3, None: 1}, "topic": 0.0}
    got = rake(cells, targets, rounds=20).collect()
    total = sum(r[3] for r in rows)
    share = lambda name, value: sum(r.weight for r in got if r[name] == value) / total
    for name, value, part in (("source", "c", 0.5), ("lang", "en", 0.75), ("lang", None, 0.25), ("topic", "p", 0.5)):
        assert abs(share(name, value) - part) < 1e-3


def test_mix_draws_by_expected_use(spark):
    rows = [(i, "w " * 20, "big" if i % 10 else "small", "en", 0) for i in range(3000)] + [(None, None, None, None, 0), (1, "", "big", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, copies int")
    got = mix_documents(docs, {"source": {"big": 1, "small": 1}, "lang": 1.0, "topic": 1.0}).collect()
    used = Counter()
    for r in got:
        assert r.copies in (int(r.expected), int(r.expected) + 1) and r.copies > 0
        used[r.source] += r.copies
    assert abs(used["big"] - 1500) < 120 and abs(used["small"] - 1500) < 120
    assert mix_documents(docs.limit(0), {"source": 0.5}).count() == 0
