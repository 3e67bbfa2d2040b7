"""Scores of documents under an n-gram language model of all other documents, with stupid backoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import hand_over_fewer_rows

_MIX = np.uint64(0x9E3779B97F4A7C15)  # any odd number


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \x09-\x0D]+"), "")


def pack(numbers: np.ndarray, plain: int = 0) -> bytes:
    """Numbers of eight bytes, compressed: their number, all lowest bytes, then all second ones and so on.

    The ``plain`` lowest bytes are random and stay as they are.
    """
    planes = numbers.view(np.uint8).reshape(-1, 8).T
    return np.int64(len(numbers)).tobytes() + planes[:plain].tobytes() + pa.compress(planes[plain:].tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, plain: int = 0) -> np.ndarray:
    size = int(np.frombuffer(packed, np.int64, 1)[0])
    upto = 8 + plain * size
    planes = packed[8:upto] + pa.decompress(packed[upto:], size * (8 - plain), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view(np.int64).ravel()


def pack_hashes(ascending: np.ndarray) -> bytes:
    return pack(np.diff(ascending, prepend=np.uint64(0)), 5)


def unpack_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, 5).view(np.uint64), dtype=np.uint64)


def pack_texts(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Join texts, given as ``row, doc_id, words``, into blocks of one row: the block's first row number, all ids, how many
    words each text has, the distinct words and which of them the texts consist of."""
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        texts = pa.Table.from_batches(parts).combine_chunks()
        known, codes = np.unique(_flat(texts["words"]).view(np.uint64), return_inverse=True)
        whole = pa.array([0, len(texts)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [texts["row"].chunk(0)[:1], pa.ListArray.from_arrays(whole, texts["doc_id"].chunk(0)),
             pa.ListArray.from_arrays(whole, pc.list_value_length(texts["words"]).chunk(0)),
             pa.array([pack_hashes(known)]), pa.array([pack(codes)])], ["block", "doc_id", "sizes", "known", "codes"])

    waiting, words = [], 0
    for batch in batches:
        upto = np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(upto // block_words)) + 1).tolist(), len(upto)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                waiting.append(batch.slice(a, b - a))
                words += int(upto[b - 1] - (upto[a - 1] if a else 0))
            if words >= block_words:
                yield block(waiting)
                waiting, words = [], 0
    if waiting:
        yield block(waiting)


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def block_ngrams(known: bytes, codes: bytes, order: int) -> list[np.ndarray]:
    """For each length up to ``order`` the hashes of the n-grams that end at each word of a block.

    Where a text has too few words before, the hash means nothing.
    """
    words = unpack_hashes(known)[unpack(codes)]
    grams = []
    for n in range(order):
        gram = words.copy()
        if n:
            gram[1:] += (grams[-1][:-1] ^ grams[-1][:-1] >> np.uint64(31)) * _MIX
        grams.append(gram ^ gram >> np.uint64(29))
    return grams


def _places(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def count_block(block: dict, order: int, ranges: int) -> pa.RecordBatch:
    """The distinct n-grams of a block, ascending, and their counts: one row for each range of hashes."""
    place = _places(np.array(block["sizes"], np.int64))
    grams = block_ngrams(block["known"], block["codes"], order)
    distinct, counts = np.unique(np.concatenate([g[place >= n] for n, g in enumerate(grams)]), return_counts=True)
    found, first = np.unique((distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
    parts = list(zip(first, np.append(first[1:], len(distinct))))
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), pa.array([block["block"]] * len(found), pa.int64()),
         pa.array([pack_hashes(distinct[a:b]) for a, b in parts], pa.binary()),
         pa.array([pack(counts[a:b]) for a, b in parts], pa.binary())], ["range", "block", "grams", "counts"])


def count_elsewhere(sent: pa.Table) -> pa.Table:
    """For the n-grams that each block sent for one range of hashes, how often the other blocks have them."""
    grams = [unpack_hashes(g) for g in sent["grams"].to_pylist()]
    counts = np.concatenate([unpack(c) for c in sent["counts"].to_pylist()])
    _, inverse = np.unique(np.concatenate(grams), return_inverse=True)
    elsewhere = np.bincount(inverse, counts).astype(np.int64)[inverse] - counts
    parts = np.split(elsewhere, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"range": sent["range"], "block": sent["block"], "elsewhere": pa.array(map(pack, parts), pa.binary())})


def score_block(block: pa.Table, answers: pa.Table, order: int, backoff: float, all_words: int) -> pa.Table:
    """Scores of the texts of a block, given how often other blocks have its n-grams."""
    sizes = _flat(block["sizes"]).astype(np.int64)
    grams = block_ngrams(block["known"][0].as_py(), block["codes"][0].as_py(), order)
    place, text = _places(sizes), np.repeat(np.arange(len(sizes)), sizes)
    _, inverse, counts = np.unique(np.concatenate([g[place >= n] for n, g in enumerate(grams)]),
                                   return_inverse=True, return_counts=True)
    elsewhere = map(unpack, answers.sort_by("range")["elsewhere"].to_pylist())
    total = counts + np.concatenate([np.zeros(0, np.int64), *elsewhere])
    score, before, start = np.zeros(len(text)), None, 0
    for n in range(order):
        ends = np.flatnonzero(place >= n)
        gram = inverse[start:start + len(ends)]
        start += len(ends)
        own = np.ones(len(ends), np.int64)
        again = np.flatnonzero(counts[gram] > 1)
        _, pair, times = np.unique(text[ends[again]] * len(counts) + gram[again], return_inverse=True, return_counts=True)
        own[again] = times[pair]
        others = np.zeros(len(text), np.int64)
        others[ends] = total[gram] - own
        if n == 0:
            score = np.log(np.maximum(others, 1) / all_words) + (order - 1) * np.log(backoff)
        else:
            found = np.flatnonzero(others > 0)
            score[found] = np.log(others[found] / before[found - 1]) + (order - 1 - n) * np.log(backoff)
        before = others
    sums = np.bincount(text, score, len(sizes))
    blank = sizes == 0
    return pa.table({"doc_id": pc.list_flatten(block["doc_id"]), "n_words": pa.array(sizes), "score": pa.array(sums, mask=blank),
                     "mean_score": pa.array(sums / np.maximum(sizes, 1), mask=blank)})


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, block_words: int = 1_500_000) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``score`` and ``mean_score`` for every row of ``docs``.

    ``score`` sums, over all words of a text, the log relative frequency of the longest n-gram ending there that another
    row's text has too, less ``log(1 / backoff)`` for each word that had to be left off.  Frequencies are those of all
    rows without the scored one, so a text doesn't predict itself; only the number of all words includes it, and a word
    that no other text has counts as seen once.  Words are runs of characters other than ASCII white space, in lower
    case.  Null and blank texts have no words and null scores; repeated rows are texts of their own and get equal
    scores; other columns are ignored.

    Texts are joined into blocks of about ``block_words`` words.  Each block sends its distinct n-grams of all lengths once,
    with their counts, to groups that hold a range of hashes each, and gets back how often other blocks have them.
    So an n-gram that all texts share is one number for each block, and what is shuffled is three bytes for each word,
    about six for each distinct n-gram of a block, and the answers.
    """
    docs = hand_over_fewer_rows(docs).select("doc_id", _words(F.col("text")).alias("words"))
    all_words = docs.agg(F.sum(F.size("words"))).first()[0] or 1
    parts, ranges = all_words // block_words + 1, all_words * order // (2 * block_words) + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashes = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    blocks = (hashes.mapInArrow(lambda texts: pack_texts(texts, block_words),
                                f"block long, doc_id array<{id_type}>, sizes array<int>, known binary, codes binary")
              .repartition(parts, "block"))  # both uses below share this shuffle

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield count_block(batch.slice(row, 1).to_pylist()[0], order, ranges)

    answers = (blocks.mapInArrow(count, "range int, block long, grams binary, counts binary")
               .repartition(ranges, "range").groupBy("range")
               .applyInArrow(count_elsewhere, "range int, block long, elsewhere binary").repartition(parts, "block"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda b, a: score_block(b, a, order, backoff, all_words),
        f"doc_id {id_type}, n_words long, score double, mean_score double")
