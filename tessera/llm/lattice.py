"""Segmentation lattices of words and paths drawn from them."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how a vocabulary writes a blank
_CHAR = 21  # bits of a code point
_SLOTS = 1 << 18


def _home_slot(steps: np.ndarray) -> np.ndarray:
    """Where a hash table's search for each step begins."""
    return (steps * 0x9E3779B97F4A7C1 >> 40) & (_SLOTS - 1)


@dataclass
class Pieces:
    """A SentencePiece vocabulary as a trie, with a log weight for each piece."""

    keys: np.ndarray  # hash table of the trie's steps: node << 21 | next character, or -1
    nodes: np.ndarray  # the node that each key leads to
    piece: np.ndarray  # by trie node: its piece, or -1
    weight: np.ndarray  # by piece
    text: np.ndarray  # bytes of all pieces' texts, one after the other
    begin: np.ndarray  # by piece: where its text begins, and at last where the last one ends
    first_byte: int  # id of the piece for byte 0
    rare: float  # log weight of a character that has no piece and is written in bytes

    @classmethod
    def load(cls, model_file: str, smoothing: float = 1.0) -> Pieces:
        """Read a model with byte pieces.  It ranks its pieces, so the weight of a piece falls as 1 / rank (Zipf's law),
        to the power ``smoothing``."""
        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        usual = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        rank = {i: r for r, i in enumerate(sorted(usual, key=lambda i: (-model.get_score(i), i)))}
        weight = np.full(n, -np.inf)
        for i in usual:
            weight[i] = -smoothing * np.log(rank[i] + 2)
        trie, piece = {}, [-1]
        for i in usual:
            node = 0
            if SPACE in names[i].lstrip(SPACE):
                continue  # a blank after other characters begins a new word
            for c in map(ord, names[i]):
                if node << _CHAR | c not in trie:
                    trie[node << _CHAR | c] = len(piece)
                    piece.append(-1)
                node = trie[node << _CHAR | c]
            piece[node] = i
        steps, nodes = np.array(list(trie)), np.array(list(trie.values()))
        table, left, slot = np.full(_SLOTS + len(steps), -1), np.arange(len(steps)), _home_slot(steps)
        while len(left):  # of the steps that want a free slot one gets it, and the others try the next slot
            free = left[table[slot[left]] < 0]
            table[slot[free]] = free
            left = left[table[slot[left]] != left]
            slot[left] += 1
        taken = table >= 0
        text = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(s[3:5], 16)]) if model.is_byte(i)
                else s.replace(SPACE, " ").encode() for i, s in enumerate(names)]
        return cls(np.where(taken, steps[table], -1), np.where(taken, nodes[table], -1), np.array(piece), weight,
                   np.frombuffer(b"".join(text), np.uint8), np.cumsum([0, *map(len, text)]), names.index("<0x00>"), weight[usual].min() - smoothing * np.log(n))

    def follow(self, steps: np.ndarray) -> np.ndarray:
        """The trie node that each step leads to, or -1."""
        slot = _home_slot(steps)
        there = self.keys[slot]
        node = np.where(there == steps, self.nodes[slot], -1)
        left = np.flatnonzero((there != steps) & (there >= 0))
        while len(left):
            slot[left] += 1
            there = self.keys[slot[left]]
            same = there == steps[left]
            node[left[same]] = self.nodes[slot[left[same]]]
            left = left[~same & (there >= 0)]
        return node

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, whichever segmentation it is."""
        return self.decode_all([ids])[0]

    def decode_all(self, sequences: list[np.ndarray]) -> list[str]:
        """The texts of some sequences of ids."""
        ids = np.concatenate([np.zeros(0, np.int32), *sequences]).astype(np.int64)
        size = self.begin[ids + 1] - self.begin[ids]
        ends = np.append(0, np.cumsum(size))
        raw = self.text[np.repeat(self.begin[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.cumsum([0, *map(len, sequences)])].tolist()
        return [raw[a:b].decode("utf-8", "replace")[1:] for a, b in zip(cuts, cuts[1:])]


def split_words(text: str) -> list[str]:
    """Words of a text, each with all blanks before it but one; the first word has one blank more than the text."""
    text = " " + text
    return re.findall(" ( *[^ ]*)", text) if "  " in text else text[1:].split(" ")


class Lattice:
    """All segmentations of some distinct words, each after a blank, weighted so that those of each word sum to 1.

    Nodes are the gaps between characters, numbered by their distance from the end of the word.  The edges of a node
    are consecutive.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        self.pieces = pieces
        text = "".join(f" {w}\x00" for w in words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.first = np.cumsum(length) - length  # node before each word
        last = self.first + length - 1
        left = np.repeat(last, length) - np.arange(len(chars))  # characters up to the end of the word
        symbols = np.where(chars == ord(" "), ord(SPACE), chars)
        symbols[(left == 0) | (chars == ord(SPACE))] = (1 << _CHAR) - 1  # in no piece; a written U+2581 isn't a blank
        narrow = left.astype(np.uint16) if left[self.first].max(initial=0) < 1 << 16 else left
        order = np.argsort(narrow, kind="stable")
        number = np.empty_like(order)  # nodes at the ends of words come first, so that sums over paths can be built up
        number[order] = np.arange(len(order))
        self.first = number[self.first]
        size, found_edges = np.zeros(len(chars), np.int64), []

        def add(start: np.ndarray, step: int, code: np.ndarray) -> None:
            from_, to = number[start], number[start + step]
            found_edges.append((from_, size[from_], to, code))
            size[from_] += 1

        at, node, step = np.flatnonzero(left > 0), np.zeros((left > 0).sum(), np.int64), 0
        while len(at):
            node = pieces.follow(node << _CHAR | symbols[at + step])
            known = node >= 0
            at, node, step = at[known], node[known], step + 1
            full = pieces.piece[node] >= 0
            add(at[full], step, pieces.piece[node[full]])
            if step == 1:  # characters without a piece are written in bytes
                bare = left > 0
                bare[at[full]] = False
                bare = np.flatnonzero(bare)
                add(bare, 1, -chars[bare] - 1)
        self.size, self.low = size, np.cumsum(size) - size
        self.start = np.repeat(np.arange(len(size), dtype=np.int32), size)
        self.end, self.code = np.empty_like(self.start), np.empty_like(self.start)
        for from_, place, to, code in found_edges:
            edge = self.low[from_] + place
            self.end[edge], self.code[edge] = to, code
        weight = np.where(self.code < 0, pieces.rare, pieces.weight[self.code])
        total = np.zeros(len(chars))
        levels = np.cumsum(np.bincount(left))
        for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
            low, high = self.low[a], self.low[b - 1] + size[b - 1]
            reach, first = weight[low:high] + total[self.end[low:high]], self.low[a:b] - low
            top = np.maximum.reduceat(reach, first)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(reach - np.repeat(top, size[a:b])), first))
        self.log_share = weight + total[self.end] - total[self.start]  # of an edge among those of its node
        passed = np.cumsum(np.exp(self.log_share))
        self.upto = passed - np.append(0.0, passed)[self.low[self.start]]  # of the edges of its node up to this one
        self.upto[(self.low + size - 1)[size > 0]] = np.inf
        follower = np.where(size > 0, self.low, -1).astype(np.int32)
        self.next = follower[self.end]  # by edge: the first edge of the node that it leads to, or -1 at the end of a word

    def extend(self, words: list[str]) -> None:
        """Add words, numbered after those that are there."""
        parts = [self, *(Lattice(words[i:i + 4096], self.pieces) for i in range(0, len(words), 4096))]
        nodes = np.cumsum([0, *(len(p.size) for p in parts)])
        edges = np.cumsum([0, *(len(p.end) for p in parts)])
        none = np.zeros_like(nodes)
        for name, shifts in {"first": nodes, "size": none, "low": edges, "start": nodes, "end": nodes, "next": edges,
                             "code": none, "log_share": none, "upto": none}.items():
            arrays = [getattr(p, name) for p in parts]
            for array, shift in zip(arrays, shifts.tolist()):
                if shift:
                    np.add(array, shift, out=array, where=array >= 0 if name == "next" else True)
            setattr(self, name, np.concatenate(arrays))

    def walk(self, nodes: np.ndarray, uniform) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each node to the end of its word: all edges in order, and how many each path has.

        ``uniform(paths, step)`` gives the random numbers.
        """
        count, taken = np.zeros(len(nodes), np.int64), []
        path = np.flatnonzero(self.size[nodes] > 0)
        edge = self.low[nodes[path]]
        while len(path):
            u = uniform(path, len(taken))
            later = np.flatnonzero(self.upto[edge] <= u)
            while len(later):
                edge[later] += 1
                later = later[self.upto[edge[later]] <= u[later]]
            taken.append((path, edge))
            count[path] += 1
            edge = self.next[edge]
            more = edge >= 0
            path, edge = path[more], edge[more]
        first = np.cumsum(count) - count
        out = np.zeros(count.sum(), np.int64)
        for step, (path, edge) in enumerate(taken):
            out[first[path] + step] = edge
        return out, count

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path; characters without a piece become those of their UTF-8 bytes."""
        return self.ids_of_all([edges])[0]

    def ids_of_all(self, paths: list[np.ndarray]) -> list[np.ndarray]:
        """Piece ids of some paths."""
        codes = self.code[np.concatenate([np.zeros(0, np.int64), *paths])]
        cuts = np.cumsum([0, *map(len, paths)])
        bare = np.flatnonzero(codes < 0)
        if len(bare):
            chars, which = np.unique(codes[bare], return_inverse=True)
            raw = [np.frombuffer(chr(-c - 1).encode("utf-8", "surrogatepass"), np.uint8) for c in chars.tolist()]
            width = np.ones(len(codes), np.int64)
            width[bare] = np.array([len(r) for r in raw])[which]
            codes = np.repeat(codes, width)
            codes[codes < 0] = np.concatenate([raw[i] for i in which.tolist()]).astype(np.int64) + self.pieces.first_byte
            cuts = np.append(0, np.cumsum(width))[cuts]
        codes, cuts = codes.astype(np.int32), cuts.tolist()
        return [codes[a:b] for a, b in zip(cuts, cuts[1:])]
