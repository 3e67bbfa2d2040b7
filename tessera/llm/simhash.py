"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .components import connected_components
from .storage import hand_over_fewer_rows, written

# Generator polynomial of the binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
# First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 3


def simhash(text: str | None, shingle: int = 3, seed: int = 42, chunk: int = 1 << 16) -> int:
    """Fingerprint of a text: each bit is the majority of the XXH64 hashes of its word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, chunk):
        h = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s, _ in zip(shingles, range(chunk))), np.uint64,
                        min(chunk, n - start))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long; null and blank texts have fingerprint 0."""
    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return hashed(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words on division by the generator; 0 for codewords."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << bit - 11, words)
    return words


def _corrections() -> np.ndarray:
    """The error pattern of at most three bits for each of the 2048 syndromes."""
    errors = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(23), k)])
    table = np.zeros(2048, np.int64)
    table[_syndrome(errors)] = errors
    return table


def codeword_keys(segments: np.ndarray, width: int, errors: np.ndarray | None = None) -> list[np.ndarray]:
    """Indices of the codewords nearest to each segment and to the segments one bit away; the own index is first.

    Two segments that differ in one bit at most: the own index of either is among the keys of the other.
    """
    errors = _corrections() if errors is None else errors
    flips = np.concatenate([[0], 1 << np.arange(width)])
    near = segments[:, None] ^ flips
    index = (near ^ errors[_syndrome(near)]) >> 11
    return [np.concatenate([row[:1], np.setdiff1d(row, row[:1])]) for row in index]


def _key_lists(prints: pd.Series) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Own and probing keys of each fingerprint: codeword indices of two segments and which two they are."""
    bits, errors = prints.to_numpy("int64").view(np.uint64), _corrections()
    parts = [codeword_keys((bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64), width, errors)
             for at, width in SEGMENTS]
    own, probing = [], []
    for row in zip(*parts):
        products = [(i << 24 | a[:, None] << 12 | b).ravel() for i, (a, b) in enumerate(combinations(row, 2))]
        own.append(np.array([p[0] for p in products]))
        probing.append(np.concatenate(products))
    return own, probing


def _golay_keys(prints: pd.Series) -> pd.DataFrame:
    """Keys under which fingerprints are stored and those under which they look for others."""
    own, probing = _key_lists(prints)
    return pd.DataFrame({"own": own, "probing": probing})


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints in column ``fp`` that differ in at most three bits.

    Of three segments, at least two differ in one bit at most, so both share a codeword key there: each fingerprint
    is stored under three keys and looks under all keys within one bit.  Joined pairs are verified bit by bit.
    """
    golay_keys = pandas_udf(_golay_keys, "own array<int>, probing array<int>")
    # A set number of partitions: Spark would merge these small rows into few tasks, though their keys take long.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.select("fp").repartition(tasks, "fp").select("fp", golay_keys("fp").alias("k")).checkpoint()
    stored = keyed.select(F.col("fp").alias("a"), F.explode("k.own").alias("key"))
    probes = keyed.select(F.col("fp").alias("b"), F.explode("k.probing").alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    return stored.join(probes, (stored.key == probes.key) & close).select("a", "b").distinct()


def fingerprint_groups(rows: DataFrame) -> DataFrame:
    """Groups of the fingerprints in ``rows(doc_id, fp)``: one row for each distinct ``fp``.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``first`` marks the one fingerprint that stands for it.
    """
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_fingerprints(classes))
    labelled = classes.join(groups, classes.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min_by(
        "fp", F.struct(F.col("first_id").isNull(), "first_id", "fp")).alias("first_fp"))
    return labelled.join(smallest, "component").select("fp", "component_id", (F.col("fp") == F.col("first_fp")).alias("first"))


def simhash_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most three bits are linked; ``component_id`` is the smallest
    ``doc_id`` that links reach (null only where no document of the group has an id).  Texts are read whole; null
    and blank texts share fingerprint 0 and link like others.  Repeated rows are returned as often as they occur,
    an empty table gives an empty result, and other columns are ignored.  Equal fingerprints are merged before the
    search, so a group of copies costs one row.
    """
    rows = hand_over_fewer_rows(docs).select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    return rows.join(fingerprint_groups(rows), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group that :func:`simhash_groups` finds, all columns kept.

    Documents meet the kept ids by fingerprint and id together, so the copies of one text are spread over tasks.
    """
    marked = written(hand_over_fewer_rows(docs).select(F.struct(*docs.columns).alias("doc"), fingerprint(F.col("text"), shingle).alias("fp")), "marked")
    groups = fingerprint_groups(marked.select("doc.doc_id", "fp"))
    chosen = lambda i: F.coalesce(i, F.lit(-1)).alias("id")  # no id comes after all others
    first = marked.select("doc", "fp", chosen("doc.doc_id")).join(groups.filter("first").select("fp", chosen("component_id")), ["fp", "id"])
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "doc.text")
    return first.groupBy("fp", "id").agg(F.min_by("doc", order).alias("doc")).select("doc.*")
