"""Quality rules for documents whose cut-offs adapt to each language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# The judged ratios and the least distance from the quartiles that may count as an outlier.
SLACK = {"word_length": 2.0, "symbol_share": 0.05, "line_share": 0.05, "repeat_share": 0.25}
# Ratios for which a small value is suspicious too.
TWO_SIDED = ("word_length",)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(
            p, lambda x, i: ((i > 0) & (F.get(p, i - 1)["h"] == x["h"])) | (F.get(p, i + 1)["h"] == x["h"])))
        return F.size(F.array_distinct(F.flatten(
            F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def windows(h: Column) -> Column:
        n = F.size(h) - 2
        pairs = F.zip_with(F.slice(h, 1, n), F.slice(h, 2, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(h, 3, n), lambda a, b: F.xxhash64(a, b))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) < 4, 0).otherwise(
        _let(windows(h), lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), 0).otherwise(covered(t)))))


def text_measures(text: Column) -> Column:
    """Struct of long counts over a whole text; a null text counts as empty.

    ``n_words`` (runs of characters other than ASCII white space), ``word_chars`` (their code points),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in three-word windows found twice or more, the first included).  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    counts = _let(F.array_remove(F.split(text, r"[ \x09-\x0D]+"), ""),
                  lambda w: F.struct(F.size(w).alias("words"), _repeated(w).alias("repeated")))
    return _let(counts, lambda c: F.struct(
        c["words"].cast("long").alias("n_words"), without(SPACES).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        c["repeated"].cast("long").alias("n_repeat_words")))


def _limits(sketches: DataFrame, prefix: str, reach: float) -> DataFrame:
    """Lower and upper limit of each ratio, ``reach`` quartile distances outside the quartiles."""
    out = {}
    for name, slack in SLACK.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest((high - low) * reach, F.lit(slack))
        out[name] = F.struct((low - room if name in TWO_SIDED else F.lit(float("-inf"))).alias("low"),
                             (high + room).alias("high"))
    keys = [c for c in sketches.columns if c not in SLACK and c != "n"]
    return sketches.select(*keys, F.struct("n", *(c.alias(k) for k, c in out.items())).alias(prefix))


def quality_verdicts(docs: DataFrame, reach: float = 3.0, least_group: int = 200, min_words: int = 50,
                     max_small_groups: int = 100_000) -> DataFrame:
    """Return ``doc_id``, the text measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in repeated windows.  Of the rest, a
    document is kept unless its mean word length, its share of symbols, duplicate lines or repeated words lies more
    than ``reach`` quartile distances outside the quartiles of its language and source.  The quartiles come from KLL
    sketches of the rows that pass the base rules; groups of fewer than ``least_group`` rows use their language's
    merged sketch.  Null languages and sources form groups of their own; other columns of ``docs`` are ignored.

    The measures are checkpointed, so texts are read once.  The limits are broadcast only when they have at most
    ``max_small_groups`` rows; beyond that the join is an ordinary one.
    """
    measured = docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m"))
    words = F.greatest("n_words", F.lit(1))
    rows = (measured.select("doc_id", "lang", "source", "m.*").withColumns({
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "line_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words}).checkpoint())
    sketches = rows.filter("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in SLACK)).checkpoint()
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in SLACK))
    wide = _limits(by_lang, "wide", reach).withColumnRenamed("lang", "l")
    limits = (_limits(sketches, "own", reach).join(wide, F.col("lang").eqNullSafe(F.col("l")), "left")
              .select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"),
                      F.when(F.col("own.n") >= least_group, F.col("own")).otherwise(F.col("wide")).alias("limit")))
    if sketches.count() <= max_small_groups:
        limits = F.broadcast(limits)
    inside = F.lit(True)
    for name in SLACK:
        inside &= F.col(name).between(F.col(f"limit.{name}.low"), F.col(f"limit.{name}.high"))
    return (rows.join(limits, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")),
                      "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
                    "lang", "source", F.col("limit").alias("limits")))
