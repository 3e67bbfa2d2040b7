"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import hand_over_fewer_rows

UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_BITS = 21  # of a code point


def ngram_counts(text: str | None, chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters in the words of a whole text, as ascending codes, and their counts.

    Words are padded with one blank on either side; no n-gram spans two words.  Both arrays are empty for a text
    without letters.
    """
    words = _NOT_LETTERS.sub(" ", f" {text or ''} ".lower())
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not any(map(str.isalpha, words)):
        return codes, counts
    for start in range(0, len(words), chunk):
        c = np.frombuffer(words[start:start + chunk + 2].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        last, letter = min(chunk, len(c)), c != ord(" ")
        two, three = c[:-1] << _BITS | c[1:], c[:-2] << 2 * _BITS | c[1:-1] << _BITS | c[2:]
        found = np.concatenate([c[:last][letter[:last]], two[:last], three[:last][letter[1:-1][:last]]])
        new, n = np.unique(found, return_counts=True)
        if start:
            new, where = np.unique(np.concatenate([codes, new]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        codes, counts = new, n
    return codes, counts


def learn_profiles(labelled: DataFrame, size: int = 400, sample: int = 4000) -> pd.DataFrame:
    """Profiles ``lang, code, rank``: the ``size`` most frequent n-grams of each language, most frequent first.

    ``labelled(text, lang)``: rows with a null language or text are left out.  A language is learned from about
    ``sample`` of its documents, drawn by a hash of the text, or from all if it has fewer; their texts are read
    whole.  The result has at most ``size`` rows for each language and comes to the driver.  It is empty if nothing
    is labelled.
    """
    labelled = hand_over_fewer_rows(labelled).select("text", "lang").filter("text is not null and lang is not null")
    rates = {r.lang: min(1.0, sample / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return pd.DataFrame({"lang": [], "code": [], "rank": []})
    rate = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))[F.col("lang")]
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rate * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [ngram_counts(t) for t in texts]
                codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n for _, n in found]), len(codes))
                yield pd.DataFrame({"lang": lang, "code": codes, "n": n.astype(np.int64)})

    totals = drawn.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code")) - 1
    return totals.select("lang", "code", rank.alias("rank")).filter(F.col("rank") < size).toPandas()


class Profiles:
    """Learned profiles, laid out to measure one text against all languages at once."""

    def __init__(self, table: pd.DataFrame, top: int = 300):
        self.langs = sorted(table["lang"].unique())
        self.codes, self.top = np.unique(table["code"].to_numpy("int64")), top
        self.absent = int(table["rank"].max()) + 1 if len(table) else 1
        self.ranks = np.full((len(self.codes) + 1, len(self.langs)), self.absent)  # the last row: in no profile
        at = np.searchsorted(self.codes, table["code"].to_numpy("int64"))
        self.ranks[at, np.searchsorted(self.langs, table["lang"])] = table["rank"]

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 minus its share of the largest distance."""
        codes, counts = ngram_counts(text)
        if not len(codes) or not self.langs:
            return UNKNOWN, 0.0
        frequent = codes[np.argsort(-counts, kind="stable")[:self.top]]
        at = np.minimum(np.searchsorted(self.codes, frequent), len(self.codes) - 1)
        ranks = self.ranks[np.where(self.codes[at] == frequent, at, len(self.codes))]
        places = np.arange(len(frequent))[:, None]
        apart = np.where(ranks == self.absent, self.absent, np.minimum(abs(ranks - places), self.absent)).sum(0)
        best = int(apart.argmin())
        return str(self.langs[best]), 1 - float(apart[best]) / (self.absent * len(frequent))


def identify_language(docs: DataFrame, profiles: pd.DataFrame, top: int = 300) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from the whole ``text`` alone.

    The ``top`` most frequent n-grams of a text are compared with each profile; of equal distances, the first
    language in alphabetical order wins.  Texts that are null or hold no letters get ``und`` and score 0, as do all
    texts when there are no profiles.  Columns of ``docs`` with these names are replaced.
    """
    model = Profiles(profiles, top)

    @F.pandas_udf("lang string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.closest(t) for t in texts], columns=["lang", "score"])

    closest = closest.asNondeterministic()  # else a later filter on the result would evaluate it twice

    docs = hand_over_fewer_rows(docs.drop("lang_pred", "score"))
    return (docs.select("*", closest("text").alias("_closest"))
            .select(*docs.columns, F.col("_closest.lang").alias("lang_pred"), F.col("_closest.score").alias("score")))
