"""Near-duplicate embeddings: an exact similarity join over blocks of rotated coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components

_SAFE = 1e-9  # far above rounding errors of unit vectors, far below any distance that matters


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _blocks(size: int, blocks: int, threshold: float) -> list[tuple[slice, float]]:
    """Coordinates of each block and its part of the squared distance that the threshold allows."""
    edges = np.linspace(0, size, min(blocks, size) + 1).astype(int)
    return [(slice(a, b), 2 * (1 - threshold) * (b - a) / size + _SAFE) for a, b in zip(edges, edges[1:])]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _grouped(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first item that the links ``a-b`` reach."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _links(left: pd.DataFrame, right: pd.DataFrame | None, block: int, blocks: int, threshold: float,
           seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of linked pairs that this block and cell own; ``right`` is None for pairs within ``left``.

    A pair belongs to the first block whose budget it keeps, and to the home cell of its smaller node.
    """
    other = left if right is None else right
    a, b = (_unit(np.stack(x["v"].to_numpy()).astype(np.float64)) for x in (left, other))
    turn, parts = rotation(a.shape[1], seed), _blocks(a.shape[1], blocks, threshold)
    ra, rb = a @ turn, b @ turn
    at, budget = parts[block]
    (na, ha), (nb, hb) = ((x["node"].to_numpy(), x["home"].to_numpy()) for x in (left, other))
    near_b = (rb[:, at] ** 2).sum(1)
    found = []
    step = max(1, (1 << 21) // len(b))
    for start in range(0, len(a), step):
        part = ra[start:start + step, at]
        i, j = np.nonzero((part ** 2).sum(1)[:, None] + near_b - 2 * part @ rb[:, at].T <= budget)
        i += start
        owned = np.where(na[i] < nb[j], ha[i], hb[j]) & ((na[i] < nb[j]) if right is None else (na[i] != nb[j]))
        i, j = i[owned], j[owned]
        for k in range(0, len(i), 1 << 16):
            p, q = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            apart = (ra[p] - rb[q]) ** 2
            first = np.ones(len(p), bool)
            for earlier, most in parts[:block]:
                first &= apart[:, earlier].sum(1) > most
            linked = first & (np.einsum("ij,ij->i", a[p], b[q]) >= threshold)
            found.append((p[linked], q[linked]))
    none = np.zeros(0, int)
    return tuple(np.concatenate([none, *(f[k] for f in found)]) for k in (0, 1))


def near_vector_groups(vectors: DataFrame, threshold: float = 0.93, blocks: int = 4, tile: int = 4096,
                       seed: int = 0) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``threshold``; return every row of ``vectors`` once.

    From ``vec_id, embedding, label``, returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` that links reach) and ``kept`` (whether it is this row's).  Vectors link with nothing when
    the label is null or the embedding is null, empty, zero, or holds null or non-finite numbers; vectors of
    different lengths never link.  Repeated rows count as other vectors.  Other columns are ignored.

    Equal vectors are merged first.  Unit vectors are rotated at random and cut into blocks; a pair within the allowed
    squared distance keeps a proportional budget in at least one block, so each block is range-joined on cells of its
    first coordinate, and candidates are verified in double precision on the unrotated vectors.  Cells of more than
    ``tile`` vectors are split into pairs of tiles.  Tasks return link counts and one tree per group, never the pairs.
    """
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("v"))
    classes = (rows.filter("v is not null").groupBy("label", "v")
               .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                turned = _unit(np.stack(part["v"].to_numpy()).astype(np.float64)) @ rotation(size, seed)
                for k, (at, budget) in enumerate(_blocks(size, blocks, threshold)):
                    reach = budget ** 0.5
                    first = turned[:, at.start] / (2 * reach)
                    home = np.floor(first)
                    for shift in (0, -1, 1):
                        here = np.floor(first + shift * (0.5 + _SAFE)) != home if shift else np.ones(len(part), bool)
                        yield part[here].assign(size=size, block=k, cell=(home + shift)[here].astype(int), home=shift == 0)

    key = ["label", "size", "block", "cell"]
    placed = (classes.select("label", "node", "copies", "v").mapInPandas(
        cells, "label int, node long, copies long, v array<float>, size int, block int, cell int, home boolean"))
    counts = classes.select("label", "node", "copies", "v").mapInPandas(
        cells, placed.schema).groupBy(*key).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    tiled = (placed.join(counts, key).withColumn("t", F.pmod(F.hash("node"), F.col("tiles")))
             .withColumn("s", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"i": F.least("t", "s"), "j": F.greatest("t", "s")}))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        left = group[group["t"] == i] if i != j else group
        right = group[group["t"] == j] if i != j else None
        if not len(left) or right is not None and not len(right):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        a, b = _links(left, right, int(group["block"].iloc[0]), blocks, threshold, seed)
        both = left if right is None else pd.concat([left, right])
        b = b + (len(left) if right is not None else 0)
        node, copies = both["node"].to_numpy(), both["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(both)) + np.bincount(b, copies[a], len(both))
        out = pd.DataFrame({"node": node, "links": links.astype(np.int64), "root": node[_grouped(len(both), a, b)]})
        return out[out["links"] > 0]

    found = tiled.groupBy(*key, "i", "j").applyInPandas(link, "node long, links long, root long").checkpoint()
    groups = connected_components(found.select("node", "root"))
    labelled = (classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = labelled.join(smallest, "component").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(known, ["label", "v"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
