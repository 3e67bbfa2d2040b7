"""Importance resampling of documents towards a target collection, by hashed n-gram features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import hand_over_fewer_rows, written

# Each byte of a text as words need it: ASCII letters in lower case, digits and bytes of other characters as they are,
# the rest blank.
WORD_BYTES = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))


def feature_buckets(text: str | None, longest: int, buckets: int) -> np.ndarray:
    """The buckets of all runs of one to ``longest`` words, repeats included."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = [words if n == 1 else list(map(b" ".join, zip(*(words[i:] for i in range(n))))) for n in range(1, longest + 1)]
    return np.concatenate([np.fromiter(map(crc32, r), np.int64, len(r)) for r in runs]) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket; counts are added up inside tasks first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                total += np.bincount(feature_buckets(text, longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # no more rows than buckets
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the corpus, rounded down."""
    all_corpus, all_target = (float(x.sum() + len(x)) for x in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def cutoff(rows: DataFrame, column: str, place: int, sortable: int = 10_000, accuracy: int = 1000) -> int:
    """The ``place``-th largest value of a column of whole numbers, found without sorting the table.

    A quantile sketch gives a bracket around the place.  Exact counts of the rows above it and inside it confirm the
    bracket or widen it, and a new sketch of the rows inside narrows it.  Only a bracket of at most ``sortable`` rows,
    or one value, is sorted.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above, inside = 0, rows.count()
    slack = 2 / accuracy
    while inside > sortable and low < high:
        share = 1 - (place - above) / inside
        ends = [min(max(share + d, 0.0), 1.0) for d in (-slack, slack)]
        below, over = rows.filter(value.between(low, high)).agg(F.percentile_approx(value, ends, accuracy)).first()[0]
        over_it, in_it = rows.agg(F.count_if(value > over), F.count_if(value.between(below, over))).first()
        if not over_it < place <= over_it + in_it:
            slack *= 4
        elif (below, over) == (low, high):
            # Few values fill the bracket, so it is cut in the middle.
            middle = (low + high) // 2
            upper = rows.filter((value > middle) & (value <= high)).count()
            if place - above <= upper:
                low, inside = middle + 1, upper
            else:
                high, above, inside = middle, above + upper, inside - upper
        else:
            low, high, above, inside = below, over, over_it, in_it
    if low == high:
        return low
    return rows.filter(value.between(low, high)).orderBy(value.desc()).offset(place - above - 1).first()[column]


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the place of each row in a total order: ranges are sorted in parallel and their sizes added up."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = written(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                          .withColumn("at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("at", 33)  # the partition's number, above the row's place in it
    sizes = sorted(sorted_rows.groupBy(part).count().collect())  # one row for each range
    before = dict(zip([p for p, _ in sizes], accumulate([0, *(n for _, n in sizes)])))
    starts = rows.sparkSession.createDataFrame([*before.items()], "part long, before long")
    return (sorted_rows.join(F.broadcast(starts), part == F.col("part"))
            .withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("at", "part", "before"))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1,
                      buckets: int = 10_000, min_words: int = 20) -> DataFrame:
    """Draw documents that resemble the texts of ``target``; return ``doc_id, n_features, weight, score, rank`` for all.

    Features are runs of one to ``longest`` words of a whole text, hashed into ``buckets``.  ``weight`` adds up what each
    feature's bucket gains: the log ratio of its shares in the target and in all ``docs``, in thousandths.  ``score``
    adds Gumbel noise that depends on ``seed`` and ``doc_id`` alone, so taking the largest scores samples without
    replacement in proportion to the weights.  Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn; ``rank`` is their place by score, then ``doc_id``, and null for all others.

    Null and empty texts have no features and weight 0; a null ``doc_id`` draws the noise of an empty one and comes last
    among equal scores; repeated rows are drawn one by one.  Empty tables give an empty result, an empty target only
    smoothed shares.  Other columns are ignored.  Tasks hold one array of gains; scores are written once and the cut-off
    is found from a quantile sketch.
    """
    docs = hand_over_fewer_rows(docs).select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(t, longest, buckets) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_features": pa.array([len(f) for f in found], pa.int64()),
                "weight": pa.array([int(gains[f].sum()) for f in found], pa.int64())})

    # n words have n + (n - 1) + ... features, so the least number of words gives the least number of features.
    least = sum(max(0, min_words - n) for n in range(longest))
    weights = docs.mapInArrow(weighed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scores = written(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    eligible = F.col("n_features") >= least
    drawn = scores.filter(eligible).count() * percent // 100
    none = F.lit(None).cast("long")
    if not drawn:
        return scores.withColumn("rank", none)
    candidate = eligible & (F.col("score") >= cutoff(scores.filter(eligible), "score", drawn))
    first = ranked(scores.filter(candidate), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scores.filter(~candidate).withColumn("rank", none)))
