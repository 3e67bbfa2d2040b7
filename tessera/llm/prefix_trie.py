"""The prefix trie of conversations, also of those that begin with the turns of another one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

PRIME = (1 << 31) - 1
# A sequence of turns has one fingerprint for each of these bases: the sum of turn k's hash times the base's k-th power.
BASES = (7_368_787, 179_424_673, 982_451_653, 1_618_033_988)
NODE = ("depth", "a", "b")
BLOCK = 512  # turns, or nodes of one path, whose running totals one window computes
IDS = 4096  # conversation ids that are joined into one text before hashing


def power(base: int, n: Column) -> Column:
    """``base`` to the power of ``n`` below 2^32, modulo the prime, from tables of powers for each byte of ``n``."""
    out = F.lit(1).cast("long")
    for shift in (0, 8, 16, 24):
        table = ",".join(str(pow(base, digit << shift, PRIME)) for digit in range(256))
        digit = F.shiftright(n, shift).bitwiseAND(255).cast("int")
        out = out * F.get(F.split(F.lit(table), ",").cast("array<bigint>"), digit) % PRIME
    return out


def packed(values: list[Column]) -> list[Column]:
    """Four fingerprints in the two numbers ``a`` and ``b``."""
    low = [F.pmod(v, F.lit(PRIME)) for v in values]
    return [low[0] * PRIME + low[1], low[2] * PRIME + low[3]]


def running_totals(rows: DataFrame, key: str, place: Column, order: list, totals: dict[str, Column]) -> DataFrame:
    """Add the totals of some columns over the rows of a key up to each row.

    Rows are added up in blocks of ``place``, then the totals of the blocks, so a key with most rows isn't one task.
    """
    rows = rows.withColumn("block", F.floor(place / BLOCK))
    inside = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("k").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(F.col(key).alias("k"), F.col("block").alias("at")).agg(*(F.sum(c).alias(n) for n, c in totals.items()))
    blocks = blocks.select("k", "at", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals))
    own = rows.select(*rows.columns, *(F.sum(c).over(inside).alias(n) for n, c in totals.items()))
    return (own.join(blocks, (F.col(key) == F.col("k")) & F.col("block").eqNullSafe(F.col("at")))
            .select(*(c for c in rows.columns if c != "block"), *((F.col(n) + F.col(f"_{n}")).alias(n) for n in totals)))


def numbered_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn's place in its conversation, code points, and fingerprints of the turns up to it (s) and its share (t)."""
    hashes = F.xxhash64(F.lit(seed), "role", "text"), F.xxhash64("text", F.lit(seed), "role")
    parts = [F.pmod(F.shiftright(h, s), F.lit(PRIME)) for h in hashes for s in (0, 31)]
    small = written(turns.select("conv_id", "turn", F.length("text").cast("long").alias("chars"),
                                 *(p.alias(f"x{j}") for j, p in enumerate(parts))), "turns")
    order = [F.col("turn").asc_nulls_first(), *(f"x{j}" for j in range(len(BASES)))]
    placed = running_totals(small, "conv_id", F.col("turn"), order, {"place": F.lit(1)})
    # Turns without a number make up a block of their own, which comes first.
    terms = {f"t{j}": F.col(f"x{j}") * power(base, F.col("place")) % PRIME for j, base in enumerate(BASES)}
    placed = written(placed.select("conv_id", "place", "chars", *(t.alias(n) for n, t in terms.items())), "places")
    return running_totals(placed, "conv_id", F.col("place"), ["place"], {f"s{j}": F.col(f"t{j}") for j in range(len(BASES))})


def same_hash_same_text(turns: DataFrame, seed: int) -> bool:
    """Whether no two different turns have equal hashes: the turns behind each hash are compared as they are stored."""
    hashes = F.xxhash64(F.lit(seed), "role", "text"), F.xxhash64("text", F.lit(seed), "role")
    turn = F.struct("role", "text")
    return (turns.groupBy(*(F.pmod(F.shiftright(h, s), F.lit(PRIME)) for h in hashes for s in (0, 31)))
            .agg(F.min(turn).alias("first"), F.max(turn).alias("last")).filter("first != last").isEmpty())


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for each rebuilt conversation and depth: the prefix's node, its parent, and where its last turn is stored.

    A rebuilt prefix is a base conversation's head and then own turns.  Its fingerprint is computed from those of the two
    parts, so no text is copied: the own part is shifted to the place where the head ends.
    """
    j4 = range(len(BASES))
    entry = F.struct("place", "chars", *(f"{x}{j}" for x in "st" for j in j4))
    convs = written(turns.groupBy("conv_id").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(F.when(F.col("place") <= longest_head, entry))).alias("first"))
        .withColumns({"base": base, "head": F.least(head, F.lit(longest_head))}), "conversations")
    heads = convs.select(F.col("conv_id").alias("h_id"), F.col("first").alias("h_first"))
    plan = convs.join(heads, F.col("base") == F.col("h_id"), "left")
    plan = plan.withColumn("h_first", F.when((F.col("head") > 0) & F.col("h_id").isNotNull(), F.slice("h_first", 1, F.greatest("head", F.lit(1)).cast("int")))
                           .otherwise(F.slice("first", 1, 0)))
    taken = F.size("h_first").cast("long")
    plan = plan.withColumns({"taken": taken, "length": taken + F.greatest(F.col("n") - F.col("head"), F.lit(0))})

    def prefix(depth: Column, values: list[Column], terms: list[Column], stored: Column) -> list[Column]:
        node, parent = packed(values), packed([v - t for v, t in zip(values, terms)])
        return [F.col("conv_id"), depth.alias("depth"), node[0].alias("a"), node[1].alias("b"), parent[0].alias("up_a"),
                parent[1].alias("up_b"), F.col("chars"), stored.alias("stored_in"), F.col("place").alias("stored_at"),
                (depth == F.col("length")).alias("ends")]

    from_base = plan.select("conv_id", "base", "length", F.explode("h_first").alias("t")).select("conv_id", "base", "length", "t.*")
    from_base = from_base.select(*prefix(F.col("place"), [F.col(f"s{j}") for j in j4], [F.col(f"t{j}") for j in j4], F.col("base")))
    # What own fingerprints lose and gain: the own turns left out, and the head before the rest.
    last, skipped = F.try_element_at("h_first", F.lit(-1)), F.get("first", (F.col("head") - 1).cast("int"))
    moves = plan.filter("length > taken").select(F.col("conv_id").alias("c"), "taken", "head", "length", *(
        F.coalesce(x.getField(f"s{j}") % PRIME, F.lit(0)).alias(f"{n}{j}") for n, x in (("h", last), ("o", skipped)) for j in j4))
    own = turns.join(moves, F.col("conv_id") == F.col("c")).filter(F.col("place") > F.col("head"))
    shift = [power(pow(b, -1, PRIME), F.col("head") - F.col("taken")) for b in BASES]
    from_own = own.select(*prefix(
        F.col("place") - F.col("head") + F.col("taken"),
        [F.col(f"h{j}") + F.pmod(F.col(f"s{j}") - F.col(f"o{j}"), F.lit(PRIME)) * shift[j] % PRIME for j in j4],
        [F.col(f"t{j}") * shift[j] % PRIME for j in j4], F.col("conv_id")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = plan.select("conv_id", zero, zero, zero, none, none, zero, none, none, F.col("length") == 0)
    return roots.toDF(*from_own.columns).union(from_base).union(from_own)


def ends_digests(ends: DataFrame) -> DataFrame:
    """``digest`` of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in blocks first; the digest then reads a node's blocks in order and holds one at a time.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "digest"])
            done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], [*NODE, "digest"])

    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(hashed, "depth long, a long, b long, digest string"))


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None, longest_head: int = 5) -> DataFrame:
    """Every distinct sequence of first turns of the conversations in ``turns(conv_id, turn, role, text)``.

    A conversation may begin with the first turns of another one, as branched and edited chats do: ``base`` names that
    one and ``head`` how many turns come from it (at most ``longest_head``); they replace as many own turns.  Both are
    expressions over ``conv_id``.  Without them conversations stay as they are.

    Each node has ``conv_id``, the smallest conversation that begins with it, ``depth``, ``parent_conv_id``, ``n_convs``
    (conversations that begin with it), ``n_children``, ``n_leaves``, ``saved_tokens`` (code points that storing each
    node's last turn once saves in the node's subtree), ``ends_sha256`` (of the ids that end there), and ``stored_in``
    and ``stored_at``, the conversation and place where the last turn is stored.  The root has depth 0 and no turn.

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of the turn.  Null roles and texts count as
    empty, rows without ``conv_id`` are ignored, repeated rows are turns of their own, an empty table gives an empty
    result, and other columns are ignored.

    Equal fingerprints are proven to mean equal turns: stored turns with equal hashes are compared, and so are the parents
    of all prefixes in a node.  If a comparison fails, other hashes are drawn.  Sums over subtrees take one pass: the
    nodes that a conversation is the smallest of are a path's end, so its nodes count for every prefix of that path.
    """
    fill = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), fill("role"), fill("text"))
    base, head = (F.col("conv_id") if base is None else base), (F.lit(0) if head is None else head)
    up = F.struct("up_a", "up_b")
    for seed in count():
        prefixes = written(rebuilt_prefixes(numbered_turns(turns, seed), base, head.cast("long"), longest_head), "prefixes")
        nodes = written(prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
            F.min("chars").alias("chars"), F.min(F.struct("stored_in", "stored_at")).alias("stored"),
            F.min(up).alias("up"), F.max(up).alias("other_up")), "nodes")
        if nodes.filter("up != other_up").isEmpty() and same_hash_same_text(turns, seed):
            break
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = written(running_totals(nodes.drop("other_up"), "conv_id", F.col("depth"), ["depth"], {"upto": saved})
                    .withColumn("before", F.col("upto") - saved), "trie")
    owners = nodes.groupBy(F.col("conv_id").alias("c")).agg(F.sum(saved).alias("saved"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaves"))
    zero = F.lit(0).cast("long")
    below = (prefixes.join(owners, F.col("conv_id") == F.col("c")).select(*NODE, "saved", "leaves", zero.alias("children"))
             .union(nodes.filter("depth > 0").select(F.col("depth") - 1, "up.*", zero, zero, F.lit(1).cast("long")))
             .groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("saved", "leaves", "children"))))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.struct(F.col("a").alias("up_a"), F.col("b").alias("up_b")).alias("up"),
                           F.col("conv_id").alias("parent_conv_id"))
    digests = ends_digests(prefixes.filter("ends"))
    return (nodes.join(below, [*NODE]).join(digests, [*NODE], "left").join(parents, ["depth", "up"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), (F.col("saved") - F.col("before")).alias("saved_tokens"),
                    F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), "stored.*"))
