"""Sampled SentencePiece segmentations of whole documents, without replacement."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lattice import Lattice, Pieces, split_words
from .storage import hand_over_fewer_rows

_STEPS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7], np.uint64)


@lru_cache
def load_pieces(model_file: str, smoothing: float = 1.0) -> Pieces:
    """The vocabulary of a model file, read once by each Python process."""
    return Pieces.load(model_file, smoothing)


def _place(key, *place) -> np.ndarray:
    """A row's key moved to a place in its search."""
    z = np.asarray(key, np.uint64)
    with np.errstate(over="ignore"):
        for step, x in zip(_STEPS, place):
            z = z + np.asarray(x).astype(np.uint64) * step
    return z


def _mixed(z: np.ndarray) -> np.ndarray:
    """Random numbers in (0, 1), one for each moved key."""
    with np.errstate(over="ignore"):
        z = z ^ z >> np.uint64(30)
        z *= np.uint64(0xBF58476D1CE4E5B9)
        z ^= z >> np.uint64(27)
        z *= np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return ((z >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _uniform(key, *place) -> np.ndarray:
    """Random numbers in (0, 1) that depend on a row's key and a place in its search alone."""
    return _mixed(_place(key, *place))


def _gumbel_below(top, log_mass: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The largest perturbed log-probability in sets of paths of this mass, given that it is below ``top``."""
    return log_mass - np.log(np.exp(np.minimum(log_mass - top, 700)) - np.log(u))


class _Search:
    """Perturbed A* search for one document: an agenda of disjoint sets of paths, the most promising first.

    A set holds the paths that follow a drawn path up to an edge and there take none of some edges.  Its bound is the
    largest perturbed log-probability in it, so each set taken from the agenda gives the next best path.
    """

    def __init__(self, lattice: Lattice, words: np.ndarray, key: np.uint64, top: float):
        self.lattice, self.words, self.key = lattice, words, key
        self.agenda: list[tuple] = []
        self.found: list[tuple[np.ndarray, float]] = []
        self.begun, self.log_begun, self.top = np.zeros(0, np.int64), 0.0, top

    def nodes(self) -> np.ndarray | None:
        """Where the next path goes on at random, one node for each word left; None when no path is left."""
        if not self.found:
            return self.lattice.first[self.words]
        if not self.agenda:
            return None
        lattice, turn = self.lattice, len(self.found)
        bound, origin, at, barred = heapq.heappop(self.agenda)
        path = self.found[origin][0]
        node = lattice.start[path[at]]
        low = int(lattice.low[node])
        edges = [e for e in range(low, low + int(lattice.size[node])) if e not in barred]
        share = np.exp(lattice.log_share[edges])
        pick, again = _uniform(self.key, turn, at, [-2, -3])
        chosen = min(int(np.searchsorted(share.cumsum(), share.sum() * pick, "right")), len(edges) - 1)
        edge, before = edges[chosen], lattice.log_share[path[:at]].sum()
        self.begun, self.top = np.append(path[:at], edge), -bound
        self.log_begun = before + lattice.log_share[edge]
        if len(edges) > 1:
            share[chosen] = 0
            left = _gumbel_below(self.top, before + np.log(share.sum()), again)
            heapq.heappush(self.agenda, (-float(left), origin, at, (*barred, edge)))
        done = int((lattice.size[lattice.end[path[:at]]] == 0).sum())  # words that end before this edge
        return np.append(lattice.end[edge], lattice.first[self.words[done + 1:]])

    def add(self, rest: np.ndarray) -> None:
        """Complete the path."""
        path = np.concatenate([self.begun, rest]) if len(self.begun) else rest
        self.found.append((path, float(self.lattice.log_share[path].sum())))

    def results(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """The paths found, best first, with their log-probability and log inclusion score."""
        least = -self.agenda[0][0] if self.agenda else -np.inf
        for path, log_p in self.found:
            rate = np.exp(min(log_p - least, 700.0))
            yield path, log_p, float(log_p - least if rate < 1e-9 else np.log(-np.expm1(-rate)))


def _leave_paths(lattice: Lattice, searches: list[_Search], turn: int, wanted: int, edges: int = 400) -> None:
    """Put the ``wanted`` best sets that leave the new part of each search's last path on its agenda.

    They are sought among the first ``edges`` of the new part, and among twice as many where a later set could be better.
    """
    since = np.array([len(s.begun) for s in searches])
    length = np.array([len(s.found[-1][0]) for s in searches]) - since
    path = np.zeros((len(searches), max(1, min(edges, length.max()))), np.int64)
    for row, search in zip(path, searches):
        new = search.found[-1][0][len(search.begun):][:len(row)]
        row[:len(new)] = new
    share = np.where(np.arange(path.shape[1]) < length[:, None], lattice.log_share[path], 0.0)
    upto = np.array([s.log_begun for s in searches])[:, None] + share.cumsum(axis=1)
    row, at = np.nonzero(share < -1e-12)
    some = share[row, at]
    mass = upto[row, at] - some + np.log(-np.expm1(some))
    key, top = np.array([s.key for s in searches], np.uint64), np.array([s.top for s in searches])
    bound = np.full(path.shape, -np.inf)
    bound[row, at] = _gumbel_below(top[row], mass, _uniform(key[row], turn, at + since[row], -1))
    best = np.argpartition(-bound, min(wanted, bound.shape[1]) - 1, axis=1)[:, :wanted]
    bounds = np.take_along_axis(bound, best, axis=1)
    # Later sets have less mass than the path so far, and no perturbation exceeds 37.
    whole = (length <= path.shape[1]) | (best.shape[1] == wanted) & (bounds.min(axis=1) > upto[:, -1] + 37)
    chosen = np.take_along_axis(path, best, axis=1).tolist()
    places = (best + since[:, None]).tolist()
    for i in np.flatnonzero(whole).tolist():
        for bound_, place, edge in zip(bounds[i].tolist(), places[i], chosen[i]):
            if bound_ > -np.inf:
                heapq.heappush(searches[i].agenda, (-bound_, turn, place, (edge,)))
    if not whole.all():
        _leave_paths(lattice, [searches[i] for i in np.flatnonzero(~whole)], turn, wanted, 2 * edges)


def draw_paths(lattice: Lattice, texts: list[np.ndarray], keys: list[np.uint64], samples: int) -> list[_Search]:
    """Distinct paths for each text, given as word numbers; all texts take their random steps together."""
    tops = -np.log(-np.log(_uniform(np.array(keys, np.uint64), -1)))
    searches = [_Search(lattice, words, key, top) for words, key, top in zip(texts, keys, tops.tolist())]
    for turn in range(samples):
        going = [(s, nodes) for s in searches if (nodes := s.nodes()) is not None]
        if not going:
            break
        sizes = np.array([len(nodes) for _, nodes in going])
        ends = np.cumsum(sizes)
        key = np.repeat(np.array([s.key for s, _ in going], np.uint64), sizes)
        place = np.arange(ends[-1]) - np.repeat(ends - np.array([len(s.words) for s, _ in going]), sizes)
        origin = _place(key, turn, place)
        edges, counts = lattice.walk(np.concatenate([nodes for _, nodes in going]),
                                     lambda path, step: _mixed(origin[path] + _STEPS[2:] * np.uint64(step)))
        upto = np.append(0, np.cumsum(counts))[np.append(0, ends)].tolist()
        for (search, _), a, b in zip(going, upto, upto[1:]):
            search.add(edges[a:b])
        _leave_paths(lattice, [s for s, _ in going], turn, samples + 1 - turn)  # no more sets can be taken
    return searches


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2, smoothing: float = 1.0, seed: int = 11,
                         decode: bool = False, batch_words: int = 50_000, kept_edges: int = 1_000_000) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every whole text, drawn without replacement.

    Returns ``doc_id``, ``sample`` (0 for the largest perturbed log-probability), ``ids``, ``log_prob`` and
    ``log_inclusion``, the log-probability of being among the drawn ones given the next perturbed value.  Texts with
    fewer segmentations give them all, with ``log_inclusion`` 0.  Null and empty texts give one row without ids.  The
    draw depends on ``doc_id``, text and ``seed`` alone, so repeated rows and repeated tasks agree.  Other columns are
    ignored.  ``model_file`` must be readable on every executor.  With ``decode``, ``text`` holds what the ids decode to.
    Tasks search ``batch_words`` words at once and keep the lattices of words that they have met, up to about
    ``kept_edges`` edges.
    """
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model_file, smoothing)
        lattice = None
        for batch in batches:
            texts = [split_words(t or "") for t in batch["text"]]
            doc_ids, keys = batch["doc_id"].tolist(), batch["key"].to_numpy("int64").view(np.uint64)
            group = (np.cumsum([len(t) for t in texts]) - 1) // batch_words
            for g in np.unique(group):
                rows = np.flatnonzero(group == g).tolist()
                if lattice is None or len(lattice.end) > kept_edges:
                    lattice, number = Lattice([], pieces), defaultdict(count().__next__)
                words = [np.fromiter(map(number.__getitem__, texts[r]), np.int64, len(texts[r])) for r in rows]
                lattice.extend(list(islice(number, len(lattice.first), None)))
                out = []
                for r, search in zip(rows, draw_paths(lattice, words, list(keys[rows]), samples)):
                    drawn = search.results() if batch["text"].iat[r] else [(np.zeros(0, np.int64), 0.0, 0.0)]
                    out += [(doc_ids[r], i, *path) for i, path in enumerate(drawn)]
                found = pd.DataFrame(out, columns=["doc_id", "sample", "ids", "log_prob", "log_inclusion"])
                found["ids"] = lattice.ids_of_all(found["ids"].tolist())
                yield found.assign(text=pieces.decode_all(found["ids"].tolist())) if decode else found

    # Ids travel as text: pandas would turn a column of longs with nulls into floating-point numbers.
    keyed = hand_over_fewer_rows(docs).select(F.col("doc_id").cast("string"), "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"))
    drawn = keyed.mapInPandas(draw, "doc_id string, sample int, ids array<int>, log_prob double, log_inclusion double"
                              + ", text string" * decode)
    return drawn.withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_segmentations(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``; null ids give a null text."""
    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        pieces = load_pieces(model_file)
        return column.map(lambda ids: None if ids is None else pieces.decode(ids))

    return encoded.withColumn("text", decoded("ids"))
