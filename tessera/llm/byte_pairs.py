"""Byte-level BPE: whole texts to token ids and back, with the vocabulary and merges of a ``tokenizer.json``."""

from __future__ import annotations

import bisect
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .storage import hand_over_fewer_rows

# Letters and digits that Unicode got after version 16: the vocabulary's own word splitter takes them for symbols.
NEWER = (r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C\uAB6D"
         r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
         r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
         r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
         r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
         r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
         r"\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
         r"\U0003D000-\U0003FC3F")
# The words of byte-level vocabularies: English endings, letters, digits or symbols with a blank before them, white space.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{NEWER}]]+| ?[\p{{N}}--[{NEWER}]]+"
                      rf"| ?[[^\s\p{{L}}\p{{N}}]||[{NEWER}]]+|\s+(?!\S)|\s+", regex.V1)
# Text that can't be cut at its blanks and line ends alone.
TANGLED = re.compile(r"\s\s|\0")

NO_RANK, NO_PART = 1 << 30, -1
SHORT = 64  # longest word, in bytes, whose ranks are scanned for the least one
REMEMBERED = 1 << 19  # a Python process that knows more strings than this starts anew with the next batch


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: its own if it can be printed, else the next one from U+0100."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs(dict):
    """A vocabulary.  It maps words, and strings that stand between blanks, to their packed ids: little-endian unsigned
    32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split, model = spec["pre_tokenizer"], spec["model"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        letters, ids = byte_letters(), model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs] + [1 << 62])
        self.keys, self.ranks = np.unique(keys, return_index=True)  # sorted; of equal pairs the first one's rank
        self.ranks[-1] = NO_RANK
        self.made = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.bytes = np.zeros(256, np.int32)
        self.bytes[list(letters.values())] = [ids[letter] for letter in letters]
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.cut = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})")
        self.pieces = {i: bytes(map(letters.__getitem__, piece)) for piece, i in ids.items() if set(piece) <= letters.keys()}
        self.pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of ids; those that no merge lists have ``NO_RANK``."""
        pairs = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[at] == pairs, self.ranks[at], NO_RANK).astype(np.int32)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of short words, each in a row of two arrays: its parts, and the ranks of neighbouring parts.

        Each turn finds the least rank of every row, deletes the boundary there and ranks the new part's neighbours.
        """
        sizes = np.array([len(w) for w in words])
        columns, rows = np.arange(sizes.max() + 1), np.arange(len(words))
        parts = np.full((len(words), len(columns)), NO_PART, np.int32)
        parts[columns < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        done: list[bytes] = [b""] * len(words)
        while len(rows):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), at]
            ended = least == NO_RANK
            if ended.any():
                for row, ids in zip(rows[ended].tolist(), parts[ended].astype("<u4")):
                    done[row] = ids[:sizes[row]].tobytes()
                rows, parts, ranks, at, least = (x[~ended] for x in (rows, parts, ranks, at, least))
            sizes[rows] -= 1
            own, at = np.arange(len(rows)), at[:, None]
            parts[own, at[:, 0]] = self.made[least]
            columns = columns[:parts.shape[1] - 1]
            parts = np.take_along_axis(parts, columns + (columns > at), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at), 1)
            for i in (at[:, 0] - 1, at[:, 0]):
                inside = (i >= 0) & (i < ranks.shape[1])
                r, c = own[inside], i[inside]
                ranks[r, c] = self.rank(parts[r, c], parts[r, c + 1])
        return done

    def merged_long(self, word: bytes) -> bytes:
        """The same for a word of any length: a queue holds the ranks, so the time stays nearly linear."""
        parts, end = self.bytes[np.frombuffer(word, np.uint8)].tolist(), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = dict(zip(self.keys.tolist(), self.ranks.tolist()))

        def rank(at: int) -> int:
            return ranks.get((parts[at] << 32) + parts[after[at]], NO_RANK) if at >= 0 and after[at] < end else NO_RANK

        queue = [(r, at) for at in range(end) if (r := rank(at)) < NO_RANK]
        heapq.heapify(queue)
        while queue:
            least, at = heapq.heappop(queue)
            if parts[at] < 0 or rank(at) != least:
                continue  # one of the two parts has merged with another since
            gone = after[at]
            parts[at], parts[gone], after[at] = int(self.made[least]), NO_PART, after[gone]
            if after[at] < end:
                before[after[at]] = at
            for i in (before[at], at):
                if (r := rank(i)) < NO_RANK:
                    heapq.heappush(queue, (r, i))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def units(self, text: str) -> list[str]:
        """The text in pieces that merge on their own: special tokens, and words or what stands between blanks."""
        if self.special and len(parts := self.cut.split(text)) > 1:
            return [u for part in parts for u in ([part] if part in self.special else self.units(part))]
        if TANGLED.search(text):
            return WORDS.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def learn(self, units: set[str]) -> None:
        """Remember the ids of ``units``."""
        words = {u: [u] if u[u[:1] == " ":].isalpha() else WORDS.findall(u) for u in units}
        new = sorted({w.encode() for ws in words.values() for w in ws if w not in self}, key=len)
        short = bisect.bisect(new, SHORT, key=len)
        for start in range(0, short, 4096):
            some = new[start:min(start + 4096, short)]
            self.update(zip([w.decode() for w in some], self.merged(some)))
        self.update((w.decode(), self.merged_long(w)) for w in new[short:])
        self.update((u, b"".join(map(self.__getitem__, ws))) for u, ws in words.items() if ws != [u])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; special tokens count wherever they stand in it."""
        if len(self) > REMEMBERED:
            self.clear()
        self.update(self.special)
        split = [self.units(t) for t in texts]
        self.learn(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, units)) for units in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache
def load_byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a file, read once by each Python process."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row of ``docs``, encoded from its whole ``text``.

    ``ids`` holds little-endian unsigned 32-bit integers, as in memory-mapped token files.  With ``decode``, ``text`` holds
    what they decode to.  Null and empty texts have no tokens.  Repeated rows are returned as often as they occur, an
    empty table gives an empty result, and other columns are ignored.  ``tokenizer_file`` is a ``tokenizer.json`` that
    every executor can read.  Texts need no shuffle; memory grows with the longest text of a batch, not with the table.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(tokenizer_file)
        for batch in batches:
            ids = pairs.encode([t or "" for t in batch["text"].to_pylist()])
            columns = {"doc_id": batch["doc_id"], "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["text"] = pa.array(map(pairs.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    docs = hand_over_fewer_rows(docs).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encoded, f"doc_id {kind}, n_tokens long, ids binary" + ", text string" * decode)


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and ``text``, decoded from packed ``ids``; null ids give a null text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(tokenizer_file)
        for batch in batches:
            texts = [None if i is None else pairs.decode(i) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(decoded, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
