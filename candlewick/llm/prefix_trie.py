"""A trie of conversation openings: which conversations share their first turns, and what sharing them saves.

A node stands for one sequence of first turns. It is named by a 128-bit digest of that
sequence, so texts are hashed once and never moved. Counting members is one aggregate with a partial phase;
what concerns a whole subtree is added up inside tasks: a task numbers its nodes with a minimal perfect hash
of their digests, keeps counts in flat arrays, finds every parent's slot once, and adds children to parents
from the deepest turn upwards.

A task takes whole subtrees of bounded size. Nodes above those, whose subtrees are larger, are few: they get
the sums of the subtrees below them and are added up last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.pieces import mixed
from candlewick.llm.stored import stored
from candlewick.session import ship_package

# Turns below a node, over all its conversations, up to which its subtree is added up in one task.
SUBTREE_TURNS = 250_000
DIGEST = ["a", "b"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


class NodeTable:
    """Slots 0 to n - 1 for n distinct 128-bit digests: a minimal perfect hash that also knows strangers.

    Each level is a bit array. A digest that has a bit to itself takes it; the others go on to the next
    level. A digest's slot is the number of bits before its own. Every slot keeps its digest, so looking up
    one that is not in the table gives -1.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        left, taken = np.arange(len(a)), 0
        while len(left):
            bits = np.zeros(2 * len(left) + 1, bool)
            place = self._place(a[left], b[left], len(self.levels), len(bits))
            alone = np.bincount(place, minlength=len(bits))[place] == 1
            bits[place[alone]] = True
            self.levels.append(bits)
            self.before.append(taken + np.cumsum(bits) - bits)
            taken += int(alone.sum())
            left = left[~alone]
        self.a, self.b = np.zeros(len(a), np.uint64), np.zeros(len(a), np.uint64)
        slots = self._slots(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a ^ mixed(b + np.full(1, level, np.uint64) * _STEP)) % np.uint64(size)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(a), -1), np.arange(len(a))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            place = self._place(a[open_], b[open_], level, len(bits))
            hit = bits[place]
            slots[open_[hit]] = before[place[hit]]
            open_ = open_[~hit]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 if it is not in the table."""
        slots = self._slots(a, b)
        return np.where((slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b), slots, -1) if len(self.a) else slots


def add_up(nodes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add ``children``, ``leaves`` and ``saved`` of nodes to their parents', deepest first; find parents' names."""
    a, b = nodes["a"].view(np.uint64), nodes["b"].view(np.uint64)
    table = NodeTable(a, b)
    slots = table.find(a, b)
    flat = {name: np.empty_like(values) for name, values in nodes.items()}
    for name, values in nodes.items():
        flat[name][slots] = values
    parent = table.find(flat["parent_a"].view(np.uint64), flat["parent_b"].view(np.uint64))
    parent[flat["depth"] == 0] = -1
    order = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(flat["depth"][order])) + 1):
        flat["leaves"][level[flat["children"][level] == 0]] = 1
        inner = level[parent[level] >= 0]
        np.add.at(flat["children"], parent[inner], 1)
        for name in ("leaves", "saved"):
            np.add.at(flat[name], parent[inner], flat[name][inner])
    flat["parent_conv"] = np.where(parent >= 0, flat["conv"][parent], 0)
    flat["has_parent"] = parent >= 0
    return flat


def whole_subtrees(nodes: DataFrame) -> DataFrame:
    """Add up all nodes with equal ``top``. A task holds one such group, or several small ones, at a time."""
    names = [*DIGEST, "parent_a", "parent_b", "depth", "conv", "n_convs", "children", "leaves", "saved"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tops = batch.column("top").to_numpy()
            if held and sum(x.num_rows for x in held) >= SUBTREE_TURNS:
                # Everything before the last change of group is complete.
                last = held[-1].column("top")[-1].as_py()
                cut = int((tops == last).argmin()) if tops[-1] != last else len(tops)
                if cut < len(tops):
                    yield added([*held, batch.slice(0, cut)])
                    held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield added(held)

    def added(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        flat = add_up({name: table.column(name).to_numpy().copy() for name in names})
        return pa.RecordBatch.from_arrays([pa.array(values) for values in flat.values()], names=list(flat))

    ordered = nodes.select("top", *names).repartition("top").sortWithinPartitions("top")
    return ordered.mapInArrow(add, ", ".join(f"{name} long" for name in [*names, "parent_conv"]) + ", has_parent boolean")


def opening_rows(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """For each conversation and number of first turns: the digest of those turns and of all but the last of them.

    ``left`` counts the turns from here to the conversation's end, and ``size`` is the last turn's bytes.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv IS NOT NULL").select(
        "conv", F.lit(1).alias("part"), "turn", F.xxhash64(F.lit(1), role, text).alias("u"),
        F.xxhash64(F.lit(2), role, text).alias("v"), F.octet_length(text).cast("long").alias("size"),
    )
    named = hashed.select("conv") if ids is None else hashed.select("conv").union(ids.where("conv IS NOT NULL"))
    zero = F.lit(0).cast("long")
    starts = named.distinct().select("conv", F.lit(0).alias("part"), F.lit(None).alias("turn"), zero.alias("u"), zero.alias("v"), zero.alias("size"))
    whole = Window.partitionBy("conv")
    ordered = whole.orderBy("part", F.col("turn").asc_nulls_first(), "u", "v")
    placed = starts.union(hashed).select(
        "conv", "u", "v", "size", (F.row_number().over(ordered) - 1).cast("long").alias("depth"), F.count("*").over(whole).alias("rows")
    )
    own = [F.when(F.col("depth") > 0, F.xxhash64("depth", x, y)).otherwise(zero) for x, y in (("u", "v"), ("v", "u"))]
    by_depth = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    # The digest joins the hashes of all turns with their places, so a turn only adds its own.
    joined = placed.select("*", *(F.bit_xor(x).over(by_depth).alias(name) for name, x in zip(DIGEST, own)), *(x.alias(f"own_{n}") for n, x in zip(DIGEST, own)))
    return joined.select(
        "conv", "depth", *DIGEST, *(F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"parent_{n}") for n in DIGEST),
        (F.col("rows") - F.col("depth")).alias("left"), "size",
    )


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids, ascending and joined by commas, of the conversations that end there.

    Ids pass through the hash one batch at a time, so a node may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            a, b, conv = (batch.column(name).to_numpy() for name in (*DIGEST, "conv"))
            edges = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1 if len(a) else []
            done = []
            for first, last in zip([0, *edges], [*edges, len(a)]):
                if first == last:
                    continue
                if node != (a[first], b[first]):
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state, comma = (a[first], b[first]), hashlib.sha256(), ""
                state.update((comma + ",".join(map(str, conv[first:last].tolist()))).encode())
                comma = ","
            if done:
                yield rows(done)
        if node is not None:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, text = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text)], names=[*DIGEST, "ends"])

    ordered = ends.select(*DIGEST, "conv").repartition(*DIGEST).sortWithinPartitions(*DIGEST, "conv")
    return ordered.mapInArrow(digest, "a long, b long, ends string")


def prefix_trie(
    turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns, equal in role and text, and one for the root.

    Columns: ``conv_id``, the smallest conversation that starts so; ``depth``, the number of turns;
    ``parent_conv_id``, the ``conv_id`` of the sequence without its last turn, null for the root;
    ``n_convs``, how many conversations start so; ``n_children``; ``n_leaves``, the childless nodes at or below
    it; ``saved_tokens``, the bytes of last turns, at or below it, that need no second copy if openings are
    stored once; ``ends_sha256``, a digest of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and text, so repeated rows are turns of their own.
    A null role or text is empty. Conversations are integers; turns without one are left out. ``ids`` may name
    conversations that have no turns; they count at the root. Without any conversation there are no rows. Other
    columns are left out, so their names cannot clash.
    """
    ship_package(turns.sparkSession)
    named = turns.select(turns[conv].cast("long").alias("conv"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    openings = stored(opening_rows(named, None if ids is None else ids.select(ids[conv].cast("long").alias("conv"))), "openings")
    zero = F.lit(0).cast("long")
    nodes = stored(
        openings.groupBy(*DIGEST).agg(
            F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum("left").alias("below"),
            *(F.min(name).alias(name) for name in ("depth", "parent_a", "parent_b", "size")),
        ).select(
            "*", zero.alias("children"), zero.alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
            ((F.col("below") > SUBTREE_TURNS) | (F.col("depth") == 0)).alias("upper"),
        ),
        "nodes",
    )
    # A subtree's top is the first node on a conversation's way down that is not an upper one.
    upper = nodes.where("upper")
    tops = openings.join(upper.select(*DIGEST), DIGEST, "left_anti").groupBy("conv").agg(
        F.min_by(F.xxhash64(*DIGEST), "depth").alias("top")
    )
    lower = stored(whole_subtrees(nodes.where("NOT upper").join(tops, "conv")), "subtrees")
    sums = lower.where("NOT has_parent").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("more"), F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below")
    )
    filled = upper.join(sums, DIGEST, "left").withColumns({
        "top": zero, "children": F.coalesce("more", zero), "leaves": F.coalesce("leaves_below", zero),
        "saved": F.col("saved") + F.coalesce("saved_below", zero),
    })
    above = stored(whole_subtrees(filled), "upper-nodes")
    names = above.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("upper_conv"))
    edge = lower.where("NOT has_parent").join(names, ["parent_a", "parent_b"]).withColumn("parent_conv", F.col("upper_conv")).select(*lower.columns)
    found = lower.where("has_parent").union(edge).union(above)
    ends = ends_digests(openings.where("left = 1"))
    return found.join(ends, DIGEST, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent_conv")).alias("parent_conv_id"),
        "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
