"""URL filtering against host and path rules, by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty when it is null or holds no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains when the URL's path starts with its
    path.  The longest fitting rule (host and path together, then the longer host) decides; of equal rules with
    different verdicts, ``block`` wins.  Where none fits, ``rule`` is null and ``verdict`` is ``default``.
    Null, empty and malformed URLs have an empty host and path and meet no rule.  Repeated rows are all kept, and
    columns of ``pages`` named like the added ones are replaced.

    Every distinct URL is expanded into the host suffixes and path prefixes whose lengths occur among the rules.
    The expressions meet the rules on eight hex digits of their SHA-256; the whole digest then confirms.
    Only the two sets of lengths, which URL syntax bounds, come to the driver.
    """
    rules = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"))
    depths, lengths = rules.agg(F.collect_set(_labels(F.col("r_host"))), F.collect_set(F.length("r_path"))).first()
    host, path = url_parts(F.col(url))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    ints = lambda values: F.array(*map(F.lit, sorted(values))).cast("array<int>")
    digest = lambda h, p: F.sha2(F.concat_ws("\n", h, p).cast("binary"), 256)
    expressions = (
        pages.select("host", "path").distinct()
        .withColumn("n", F.explode(ints(depths))).filter(F.col("n") <= _labels(F.col("host")))
        .withColumn("k", F.explode(ints(lengths))).filter(F.col("k") <= F.length("path"))
        .select("host", "path", digest(F.expr("substring_index(host, '.', -n)"), F.expr("substring(path, 1, k)")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8)))
    rules = rules.withColumn("r_digest", digest(F.col("r_host"), F.col("r_path"))).withColumn(
        "short", F.substring("r_digest", 1, 8))
    order = F.struct(F.length("r_host") + F.length("r_path"), F.length("r_host"), "r_verdict")
    decided = (expressions.join(rules, "short").filter("digest = r_digest").groupBy("host", "path")
               .agg(F.max_by(F.struct(F.concat("r_host", "r_path").alias("rule"), "r_verdict"), order).alias("best")))
    return (pages.join(decided, ["host", "path"], "left")
            .select(*pages.columns, F.col("best.rule").alias("rule"),
                    F.coalesce("best.r_verdict", F.lit(default)).alias("verdict")))
