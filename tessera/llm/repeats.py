"""Removal of long strings that occur more than once in a corpus, by suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rolling import powers, rolling_hashes
from .storage import hand_over_fewer_rows, written
from .suffixes import repeated_starts


def window_anchors(text: np.ndarray, length: int, gram: int, table: tuple[np.ndarray, np.ndarray]
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``gram`` bytes, and for each window of ``length`` bytes the least in it.

    Equal windows have equal least hashes (anchors), and neighbouring windows mostly share theirs.
    """
    low = hashes = rolling_hashes(text, gram, table)
    width, wanted = 1, length - gram + 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return hashes, np.minimum(low[:len(low) - (wanted - width)], low[wanted - width:])


def _segments(texts: list[bytes], length: int, gram: int, table, chunk: int) -> Iterator[tuple]:
    """Runs of windows with one anchor: text number, first window, windows, anchor, hash of the bytes covered, and
    whether the anchor's string occurs twice in the run, so that the run may repeat itself.

    Where anchors are whole windows, those of a run are equal, and the hash is that of one."""
    pieces = [(i, at, t[at:at + chunk + length - 1]) for i, t in enumerate(texts)
              for at in range(0, len(t) - length + 1, chunk)]
    while pieces:
        size, k = 0, 0
        while k < len(pieces) and (k == 0 or size + len(pieces[k][2]) <= chunk + length):
            size += len(pieces[k][2])
            k += 1
        joined = b"".join(p[2] for p in pieces[:k])
        hashes, anchors = window_anchors(np.frombuffer(joined, np.uint8), length, gram, table)
        new = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        start = 0
        for i, at, piece in pieces[:k]:
            end = start + len(piece) - length + 1  # after the last window of this piece
            cuts = [start, *new[np.searchsorted(new, start, "right"):np.searchsorted(new, end)].tolist(), end]
            for a, b in zip(cuts, cuts[1:]):
                yield i, at + a - start, b - a, int(anchors[a].view(np.int64)), xxhash.xxh3_64_intdigest(
                    joined[a:(b if gram < length else a + 1) + length - 1]) - (1 << 63), (
                    b - a + length - gram > 1 and np.count_nonzero(hashes[a:b + length - gram] == anchors[a]) > 1)
            start += len(piece)
        pieces = pieces[k:]


def repeated_spans(docs: DataFrame, length: int = 400, chunk: int = 1 << 19, bucket: int = 1 << 20) -> DataFrame:
    """Spans of the UTF-8 bytes of ``docs(doc_id, text)`` covered by strings of ``length`` bytes that occur twice.

    Returns ``text_key`` (MD5 of the text's bytes) and ``spans``, an array of ``start, end`` with maximal spans in
    order, for each text that has any.  Occurrences may overlap and lie in the same text; none crosses texts.

    Windows of ``length`` bytes are grouped by an anchor that depends on their content alone, so equal windows meet.
    Runs whose anchor occurs nowhere else, nor twice in the run, are dropped; equal runs are merged and counted.  The bytes of the others
    are suffix-sorted in buckets of about ``bucket`` bytes, where neighbours with a common prefix of ``length`` bytes
    are repeats, as is all that a merged run holds.  Where the distinct runs of one anchor exceed a bucket, they are
    grouped again by longer anchors, at last by whole windows, which need no sorting.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    texts = hand_over_fewer_rows(docs).select(F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("binary").alias("bytes")).filter(
        F.octet_length("bytes") >= length).withColumn("text_key", F.unhex(F.md5("bytes")))
    return _spans(texts, length, length // 6, chunk, bucket)


def _spans(texts: DataFrame, length: int, gram: int, chunk: int, bucket: int) -> DataFrame:
    """``repeated_spans`` of ``texts(row, text_key, bytes)``, grouped by anchors of ``gram`` bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = powers(chunk + 2 * length)
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), -(-len(batch) // 500)):
                part = batch.iloc[rows]
                found = pd.DataFrame(_segments(part["bytes"].tolist(), length, gram, table, chunk),
                                     columns=["text", "start", "n", "anchor", "content", "loops"])
                ids = part[["row", "text_key"]].iloc[found.pop("text").astype(int)].reset_index(drop=True)
                yield pd.concat([ids, found], axis=1)

    key = ["anchor", "content", "n"]
    same = ["anchor"] if gram < length else ["anchor", "content"]
    runs = written(texts.select("row", "text_key", "bytes").mapInPandas(
        cut, "row long, text_key binary, start long, n long, anchor long, content long, loops boolean"), "runs")
    shared = runs.groupBy(*same).agg(F.count("*").alias("times"), F.max("loops").alias("loop"))
    runs = written(runs.drop("loops").join(shared.filter("times > 1 or loop").select(*same), same), "shared-runs")
    if gram == length:
        return _merged(runs.select("text_key", F.col("start").alias("low"), (F.col("start") + F.col("n") + length - 1).alias("high")))
    classes = written(runs.groupBy(*key).agg(F.count("*").alias("copies"),
                                             F.min(F.struct("text_key", "row", "start")).alias("first")), "classes")
    sizes = classes.groupBy("anchor").agg(F.sum(F.col("n") + length).alias("size"))
    large = F.col("size") > bucket
    total, crowded = sizes.agg(F.sum("size"), F.sum(F.when(large, F.col("size")))).first()
    buckets = max(1, -(-(total or 0) // bucket))
    classes = (classes.join(sizes.filter(large).select("anchor", F.lit(True).alias("split")), "anchor", "left")
               if crowded else classes.withColumn("split", F.lit(None).cast("boolean")))

    wanted = classes.groupBy("first.text_key", "first.row").agg(
        F.collect_list(F.struct(F.col("first.start").alias("start"), *key, "copies", "split")).alias("wanted"))
    taken = F.transform("wanted", lambda w: F.struct(*(w[k].alias(k) for k in (*key, "copies", "split")), F.substr(
        F.col("bytes"), (w["start"] + 1).cast("int"), (w["n"] + length - 1).cast("int")).alias("bytes")))
    pieces = (texts.join(wanted, ["text_key", "row"])
              .select(F.inline(taken)).withColumn("bucket", F.pmod("anchor", F.lit(buckets))))

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(key)
        text = np.frombuffer(b"".join(group["bytes"]), np.uint8)
        size = group["n"].to_numpy()
        offset = np.cumsum(size + length - 1) - (size + length - 1)
        edges = np.zeros(len(text) + 1, np.int64)
        np.add.at(edges, offset, 1)
        np.add.at(edges, offset + size, -1)
        usable = np.cumsum(edges[:-1]) > 0
        again = repeated_starts(text, usable, length)
        for at, n, copies in zip(offset, size, group["copies"]):
            if copies > 1:
                again[at:at + n] = True
        change = np.flatnonzero(np.diff(np.concatenate([[0], again, [0]]).astype(np.int8)))
        low, high = change[::2], change[1::2]
        row = np.searchsorted(offset, low, "right") - 1
        out = group[key].iloc[row].reset_index(drop=True)
        return out.assign(low=low - offset[row], high=high - offset[row] + length - 1)

    if crowded:
        pieces = written(pieces, "pieces")
    again = pieces.filter("split is null").drop("split").groupBy("bucket").applyInPandas(
        sort, "anchor long, content long, n long, low long, high long")
    if crowded:
        parts = (pieces.filter("split").repartition(-(-crowded // bucket), *key).dropDuplicates(key)
                 .withColumn("row", F.xxhash64(*key)).withColumn("text_key", F.unhex(F.md5("bytes"))))
        found = _spans(parts.select("row", "text_key", "bytes"), length, length // 2 if gram < length // 2 else length, chunk, bucket)
        inside = parts.select("text_key", *key).join(found, "text_key").select(*key, F.inline("spans").alias("low", "high"))
        whole = parts.filter("copies > 1").select(*key, F.lit(0).cast("long"), F.col("n") + length - 1)
        again = again.union(inside).union(whole)
    return _merged(runs.join(again, key).select(
        "text_key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))


def _merged(covered: DataFrame) -> DataFrame:
    """The maximal spans of each text, in order, from ``covered(text_key, low, high)``."""
    covered = covered.distinct()
    by_text = Window.partitionBy("text_key").orderBy("low", "high")
    reached = F.max("high").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("low") <= F.col("reached"), 0).otherwise(1)).over(by_text)
    return (covered.withColumn("reached", reached).withColumn("island", island).groupBy("text_key", "island")
            .agg(F.min("low").alias("start"), F.max("high").alias("end")).groupBy("text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400, max_small_spans: int = 250_000) -> DataFrame:
    """Add ``spans`` (removed byte ranges) and ``kept`` (the remaining bytes) to every row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it also starts elsewhere in the corpus, so every copy goes.
    Null and short texts lose nothing unless they repeat a long string; a null text has empty ``kept``.  A cut may split
    a character.  Repeated rows count as occurrences and are all returned; columns with these names are replaced.

    Up to ``max_small_spans`` spans, of about 120 bytes each, are broadcast to the texts; beyond that both are shuffled.
    """
    docs = docs.drop("spans", "kept")
    found = written(repeated_spans(docs, length).withColumnRenamed("text_key", "_key"), "spans")
    if (found.agg(F.sum(F.size("spans"))).first()[0] or 0) <= max_small_spans:
        found = F.broadcast(found)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    spans = F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>"))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.hex(F.substr(text, (a + 1).cast("int"), (b - a).cast("int"))))
    kept = F.when(F.size("spans") == 0, text).otherwise(F.unhex(F.array_join(pieces, "")))
    return (docs.join(found, F.unhex(F.md5(F.col("text").cast("binary"))) == F.col("_key"), "left")
            .select(*docs.columns, spans.alias("spans")).withColumn("kept", kept))
