"""The tree of beginnings that conversations share.

A node stands for one sequence of turns from the start; conversations that begin with it
are its members.  Conversations are dealt into shards by their ids.  Each shard gives every
different beginning a slot of a minimal perfect hash table and scatters its counts into
flat arrays.  Spark adds up the shards' nodes, hands the weight of each node to one shard
that has it, and the shards carry the weights up to the root through the slots of parents.
What a popular node sends is one row per shard, however many conversations share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turns that a shard holds, more only if its last conversation is longer.
SHARD_TURNS = 1 << 20
_NODES = ("shard long, slot int, parent_slot int, depth int, a long, b long, parent_a long, parent_b long, "
          "members long, first_id long, length long, ends string")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class SlotTable:
    """Gives each of n different 128-bit digests its own slot from 0 to n - 1.

    Every level hashes the digests left over into twice as many places.  A digest alone in
    its place gets the next free slot; the others go on to the next level."""

    def __init__(self, digests: np.ndarray):
        self.levels, taken, left = [], 0, np.arange(len(digests))
        self.digests = np.zeros_like(digests)
        while len(left):
            place = self._place(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            settled = alone[place]
            self.digests[slots[place[settled]]] = digests[left[settled]]
            taken, left = taken + alone.sum(), left[~settled]

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        return (_mix(_mix(digests[:, 0] + _ODD[:1] * np.uint64(level + 1)) ^ digests[:, 1]) % np.uint64(places)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for one that isn't in the table, whose slot holds
        another digest."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(digests[left], level, len(slots))]
            found[left[slot >= 0]] = slot[slot >= 0]
            left = left[slot < 0]
        right = found >= 0
        right[right] = (self.digests[found[right]] == digests[right]).all(axis=1)
        return np.where(right, found, -1)


def _prefix_digests(conversation: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For turns (two hashes each) grouped by ``conversation`` (numbers from 0, ascending):
    their depth, the digest of the conversation up to each turn, and up to the one before;
    last, the digest of each whole conversation."""
    depth = np.arange(len(conversation)) - np.searchsorted(conversation, conversation) + 1
    state = np.zeros((conversation.max(initial=-1) + 1, 2), np.uint64)
    here, before = np.zeros_like(turns), np.zeros_like(turns)
    by_depth = np.argsort(depth, kind="stable")
    for rows in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        before[rows] = state[conversation[rows]]
        here[rows] = _mix((before[rows] + np.uint64(1)) * _ODD + turns[rows])
        state[conversation[rows]] = here[rows]
    return depth, here, before, state


def _shard_nodes(shard: int, rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard; ``rows`` are its turns in order, and a row without hashes
    for every conversation."""
    conv = rows["conv_id"].to_numpy()
    is_turn = rows["one"].is_valid().to_numpy()
    ids = np.unique(conv)
    turns = np.column_stack([rows[c].drop_null().to_numpy().view(np.uint64) for c in ("one", "two")])
    number = np.searchsorted(ids, conv[is_turn])
    depth, here, before, last = _prefix_digests(number, turns)
    whole = np.zeros((len(ids), 2), np.uint64)  # the root's digest is zero
    whole[:len(last)] = last

    table = SlotTable(np.unique(np.vstack([whole[:1] * 0, here]), axis=0))
    n, at = len(table.digests), table.slots(here)
    root = table.slots(np.zeros((1, 2), np.uint64))[0]
    # Written from last to first, so that the smallest member stays.
    first = np.full(n, ids[0])
    first[at[::-1]] = conv[is_turn][::-1]
    members = np.bincount(at, minlength=n)
    members[root] = len(ids)
    parent, depths, length, above = np.full(n, -1), np.zeros(n, int), np.zeros(n, int), np.zeros((n, 2), np.uint64)
    parent[at], depths[at], above[at] = table.slots(before), depth, before
    length[at] = rows["length"].drop_null().to_numpy()

    end = table.slots(whole)
    by_end = np.argsort(end, kind="stable")
    ends = np.full(n, None, object)
    for group in np.split(by_end, np.flatnonzero(np.diff(end[by_end])) + 1):
        ends[end[group[0]]] = ",".join(map(str, ids[group]))
    columns = [np.full(n, shard), np.arange(n), parent, depths, *table.digests.view(np.int64).T, *above.view(np.int64).T,
               members, first, length]
    schema = [f.split(" ") for f in _NODES.split(", ")]
    types = {"int": pa.int32(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays([*(pa.array(c).cast(types[t]) for c, (_, t) in zip(columns, schema)), pa.array(ends, pa.string())],
                                      [name for name, _ in schema])


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows into shards of whole conversations."""
    shard, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        if size >= shard_turns and (begins := np.flatnonzero(ids != held[-1]["conv_id"][-1].as_py())).size:
            held.append(batch.slice(0, begins[0]))
            yield _shard_nodes(shard, pa.Table.from_batches(held))
            shard, held, size, batch = shard + 1, [], 0, batch.slice(begins[0])
        held.append(batch)
        size += batch.num_rows
    if size:
        yield _shard_nodes(shard, pa.Table.from_batches(held))


def _carry_up(nodes: pa.Table) -> pa.Table:
    """Adds the weights of a shard's nodes to all nodes above them, deepest first."""
    slot, parent, depth = (nodes[c].to_numpy() for c in ("slot", "parent_slot", "depth"))
    totals = {}
    for name in ("leaves", "saved"):
        total = np.zeros(len(slot), np.int64)
        total[slot] = nodes[name].to_numpy()
        by_depth = np.argsort(-depth, kind="stable")
        for rows in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            if depth[rows[0]]:
                np.add.at(total, parent[rows], total[slot[rows]])
        totals[name] = total[slot]
    return pa.table({"a": nodes["a"], "b": nodes["b"], **totals})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ends, whose parts come in order, one at a time."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for a, b, ends in zip(*(batch[c].to_pylist() for c in ("a", "b", "ends"))):
            if (a, b) == node:
                digest.update(b"," + ends.encode())
            else:
                if node:
                    yield done()
                node, digest = (a, b), hashlib.sha256(ends.encode())
    if node:
        yield done()


def conversation_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None,
                      shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), the textless root included.

    Turns are taken in ascending order, NULL first; repeated numbers are ordered by role and
    text hashes.  NULL role and text count as empty.  ``conversations`` may name further
    ids (``conv_id``), which have no turns and end at the root.  Rows without ``conv_id`` and other columns are
    left out; without conversations there are no nodes.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of the
    node above; ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without children
    at or below; ``saved``, the characters that needn't be repeated if members share the
    turns at or below; ``ends_sha256``, the SHA-256 of the ids that end here, ascending and
    joined by commas.  The shards' nodes are written below ``folder``.  A task holds one
    shard, about 100 bytes a turn and no texts."""
    spark = turns.sparkSession
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    narrow = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(F.lit(1), role, text).alias("one"),
                          F.xxhash64(F.lit(2), role, text).alias("two"), F.length(text).cast("long").alias("length"))
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    rows = narrow.unionByName(known.distinct(), allowMissingColumns=True).where("conv_id IS NOT NULL")
    in_order = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "one", "two", "length")
                .repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "one", "two"))
    in_order.mapInArrow(lambda batches: _shards(batches, shard_turns), _NODES).write.parquet(folder)
    local = spark.read.parquet(folder)

    key = ["a", "b"]
    nodes = local.groupBy(*key).agg(
        F.sum("members").alias("n_convs"), F.min("first_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("length").alias("length"),
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.min(F.struct("shard", "slot")).alias("owner"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, key, "left").fillna(0, ["n_children"])

    weights = nodes.select("owner.*", (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("length")).alias("saved"))
    weighted = (local.select("shard", "slot", "parent_slot", "depth", *key).join(weights, ["shard", "slot"], "left")
                .fillna(0, ["leaves", "saved"]))
    below = (weighted.groupBy("shard").applyInArrow(_carry_up, "a long, b long, leaves long, saved long")
             .groupBy(*key).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    ends = (local.where("ends IS NOT NULL").select(*key, "shard", "ends").repartition(*key).sortWithinPartitions(*key, "shard")
            .mapInArrow(_hash_ends, "a long, b long, ends_sha256 string"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    above = nodes.where("depth > 0").join(parents, ["parent_a", "parent_b"]).select(*key, "parent_conv_id")
    return (nodes.join(below, key).join(ends, key, "left").join(above, key, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
