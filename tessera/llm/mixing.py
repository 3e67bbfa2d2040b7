"""Mixing documents to target shares of several properties at once, by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A document's topic is the first whose phrases occur in its text.
TOPICS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "software": ("token =", "password", "api_key", "http"),
    "tabular": (" | ",),
}


def topic_of(text: Column) -> Column:
    """Topic by the phrases of ``TOPICS``; ``general`` for all other texts, null ones included."""
    lower = F.lower(text)
    topic = F
    for name, phrases in TOPICS.items():
        found = F.lit(False)
        for phrase in phrases:
            found |= F.contains(lower, F.lit(phrase))
        topic = topic.when(found, name)
    return topic.otherwise("general")


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], rounds: int = 12,
         max_small_cells: int = 100_000) -> DataFrame:
    """Add ``weight`` to ``cells``: tokens rescaled until every property has its target share of the total.

    ``cells`` holds one row for each combination of properties that occurs, with its ``tokens`` (above 0).
    ``targets`` gives for each property either its share by value, or a power: shares then follow the tokens of each
    value to that power, so 1 keeps the mix and 0 makes the values equal.  Values without a given share get weight 0.
    A property's last rescaling is exact; the earlier ones agree as closely as ``rounds`` allow.  Up to
    ``max_small_cells`` rows are fitted in one partition, which spares a shuffle for each rescaling.
    """
    if cells.count() <= max_small_cells:
        cells = cells.coalesce(1)
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, target in targets.items():
        if isinstance(target, Mapping):
            share = F.lit(0.0)
            for value, part in target.items():
                share = F.when(F.col(name).eqNullSafe(F.lit(value)), part / sum(target.values())).otherwise(share)
        else:
            sums = cells.groupBy(name).agg(F.sum("tokens").alias("t")).agg(F.sum(F.pow("t", F.lit(target)))).first()[0]
            share = F.pow(F.sum("tokens").over(Window.partitionBy(name)), F.lit(target)) / F.lit(sums or 1.0)
        cells = cells.withColumn(f"_{name}", share * total)
    for step in range(rounds):
        for name in targets:
            now = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"_{name}") / now).otherwise(0.0))
        if step % 2:
            cells = cells.checkpoint()
    return cells.drop(*(f"_{name}" for name in targets))


def mix_documents(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]], topic: Column | None = None,
                  share: float = 1.0, seed: int = 7, max_small_cells: int = 100_000) -> DataFrame:
    """Draw documents so that their tokens meet the target shares of ``source``, ``lang`` and ``topic``.

    Returns the drawn rows of ``docs`` with ``topic``, ``expected`` and ``copies``.  ``expected`` is how often a
    document should be used for the sample to hold ``share`` times all tokens in the target mix; ``copies`` is that
    number rounded up or down at random, by a hash of id, text and ``seed``, and rows with none are left out.  Equal
    rows share their draw.  Null properties are values of their own; texts without words carry no tokens and count as
    one.  Columns of ``docs`` with the added names are replaced, and an empty table gives an empty result.

    Tokens are summed for each combination of properties before any shuffle.  The fitted table is broadcast only when
    it has at most ``max_small_cells`` rows.
    """
    docs = docs.drop("topic", "expected", "copies").withColumn("topic", topic_of(F.col("text")) if topic is None else topic)
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \x09-\x0D]+")), F.lit(1))
    cells = docs.groupBy("source", "lang", "topic").agg(F.sum(words).alias("tokens")).checkpoint()
    fitted = rake(cells, targets).select(F.struct("source", "lang", "topic").alias("_cell"),
                                         (F.col("weight") / F.col("tokens") * share).alias("expected"))
    if cells.count() <= max_small_cells:
        fitted = F.broadcast(fitted)
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.floor(F.col("expected") + chance).cast("int")
    return (docs.join(fitted, F.struct("source", "lang", "topic").eqNullSafe(F.col("_cell"))).drop("_cell")
            .withColumn("copies", copies).filter("copies > 0"))
