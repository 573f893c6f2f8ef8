"""The trie of conversation beginnings, from sorted conversations.

Every sequence of turns that some conversation starts with is a node.  Once
conversations are sorted by their turns, a node's members stand in a row, and
the number of turns that neighbours share (their common prefix) is at least the
node's depth throughout it.  A sparse table of range minima over these numbers
lets each node find where its row of members begins and ends by binary search,
all nodes at once and without a stack.

Turns are compared by 128 bits of their hash.  Conversations are sorted over the
whole cluster and cut into blocks of a bounded number of turns.  Nodes whose
members reach the edge of a block are counted there in part, and the parts are
added up by key.  Only these nodes, at most as many as the first and the last
conversation of a block have turns, ever meet outside their block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.llm.mixing import word_count
from labelscore.llm.rows import text_or_empty
from labelscore.storage import ship_package, stored

#: Bytes of a turn's hash.
WIDTH = 16
BLOCKS = "part int, block int, before binary, last binary, conv_ids array<long>, lengths array<int>, path binary, words array<int>"
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = (
    "part int, block int, slot int, parent_slot int, key binary, parent_key binary, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, its ``path`` (the hashes of its turns in a row) and the
    ``words`` of each turn."""
    role, text = text_or_empty("role"), text_or_empty("text")
    mark = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", mark.alias("mark"), word_count("text").cast("int").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn")).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    found = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return found.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.mark", "")).alias("path"), F.col("turns.words").alias("words"))


def _blocks(most: int):
    """Sorted conversations as blocks of about ``most`` turns, each with the path ahead of it."""
    names = ["part", "block", "before", "last", "conv_ids", "lengths", "path", "words"]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32())]

    def run(batches):
        part, block, before, held, size = TaskContext.get().partitionId(), 0, None, [], 0

        def row():
            ids, paths, words = zip(*held)
            values = [part, block, before, paths[-1], ids, [len(p) // WIDTH for p in paths], b"".join(paths), np.concatenate(words)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for rows in batches:
            words = rows.column("words")
            for i, (conv, path) in enumerate(zip(rows.column("conv_id").to_pylist(), rows.column("path").to_pylist())):
                held.append((conv, path, words[i].values.to_numpy()))
                size += len(path) // WIDTH + 1
                if size >= most:
                    yield row()
                    block, before, held, size = block + 1, path, [], 0
        if held:
            yield row()

    return run


class RangeMinimum:
    """A sparse table: the minimum of any range of ``values`` in two lookups."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            low, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(low[:-half], low[half:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k, values in enumerate(self.levels):
            own = level == k
            out[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        return out

    def reach_right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far each range that starts behind ``at`` goes with values of ``least`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(at + (1 << k) < len(self.levels[0]))
            fits = fits[self.levels[k][at[fits] + 1] >= least[fits]]
            at[fits] += 1 << k
        return at

    def reach_left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position from which all values up to ``at`` (without its own first) are ``least`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(at - (1 << k) >= 0)
            fits = fits[self.levels[k][at[fits] - (1 << k) + 1] >= least[fits]]
            at[fits] -= 1 << k
        return at


def shared_turns(path: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each conversation but the first: how many turns it begins with like the one before."""
    starts = np.cumsum(lengths) - lengths
    common = np.minimum(lengths[1:], lengths[:-1])
    firsts = np.cumsum(common) - common
    at = np.arange(common.sum()) - np.repeat(firsts, common)
    same = path[np.repeat(starts[1:], common) + at] == path[np.repeat(starts[:-1], common) + at]
    differ = np.append(np.flatnonzero(~same), len(same))
    return np.minimum(differ[np.searchsorted(differ, firsts)] - firsts, common)


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each beginning of ``path`` with up to ``depth`` turns."""
    seen, keys = hashlib.sha256(), []
    for at in range(0, (depth + 1) * WIDTH, WIDTH):
        keys.append(seen.digest()[:WIDTH])
        seen.update(path[at : at + WIDTH])
    return keys


def block_nodes(conv_ids: np.ndarray, lengths: np.ndarray, path: bytes, words: np.ndarray, before: bytes | None) -> pd.DataFrame:
    """The nodes with members in one block of sorted conversations.

    ``before`` is the path of the conversation ahead of the block, if any.  Nodes
    at an edge of the block have a ``slot`` and a ``key``: other blocks may have
    more of them.  ``ends`` is the hash of the members that end at the node, but
    for nodes at an edge it is the list of them (null where there are none)."""
    n = len(conv_ids)
    ahead = 0 if before is None else len(before) // WIDTH
    every = np.append(ahead, lengths)
    up = shared_turns(np.frombuffer((before or b"") + path, f"V{WIDTH}"), every)
    if before is None:
        up[0] = -1
    lowest, smallest = RangeMinimum(up), RangeMinimum(conv_ids)
    total = np.append(0, np.cumsum(words))
    starts = np.cumsum(lengths) - lengths

    # conversation i adds the nodes below what it shares; the first one lists all of its own
    first = up + 1
    first[0] = 0
    count = lengths + 1 - first
    base = np.cumsum(count) - count
    i = np.repeat(np.arange(n), count)
    depth = np.arange(count.sum()) - base[i] + first[i]
    new = depth > up[i]
    right = lowest.reach_right(i, depth)

    # what neighbours share, summed over a node's members but its very first
    ended = np.append(0, np.cumsum(up < every[:-1]))
    shared = np.append(0, np.cumsum(total[starts + np.maximum(up, 0)] - total[starts]))
    later = np.where(new, i + 1, i)
    above = total[starts[i] + np.maximum(depth - 1, 0)] - total[starts[i]]
    leaves = ended[right + 1] - ended[later] + new
    saved = shared[right + 1] - shared[later] - (right + 1 - later) * above

    # a conversation's first new node hangs below the node where it leaves its neighbour
    fork = np.arange(1, n)
    left = lowest.reach_left(fork, up[1:])
    parent = np.arange(len(i)) - 1
    joint = base[left] + up[1:] - first[left]
    grows = count[1:] > 0
    parent[base[1:][grows]] = joint[grows]
    children = np.bincount(joint[grows], minlength=len(i)) + ((depth < lengths[i]) & (depth + 1 > up[i]))

    nodes = pd.DataFrame({"conv_id": smallest(i, right), "depth": depth, "n_convs": right - i + 1, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})
    edge = (right == n - 1) | ~new
    open_nodes = np.flatnonzero(edge)
    slot = np.full(len(i), -1)
    slot[open_nodes] = np.arange(len(open_nodes))
    heads, tails = prefix_keys(path, int(lengths[0])), prefix_keys(path[len(path) - lengths[-1] * WIDTH :], int(lengths[-1]))
    keys = np.full(len(i) + 1, None, object)
    for at in open_nodes.tolist():
        keys[at] = (tails if right[at] == n - 1 else heads)[depth[at]]
    nodes["slot"] = pd.array(np.where(edge, slot, 0), "Int32")
    nodes.loc[~edge, "slot"] = pd.NA
    nodes["key"], nodes["parent_key"] = keys[:-1], np.where(edge, keys[parent], None)
    known = ~edge & ~edge[parent]
    nodes["parent_conv_id"] = pd.array(nodes["conv_id"].to_numpy()[parent], "Int64")
    nodes.loc[~known, "parent_conv_id"] = pd.NA
    nodes["parent_slot"] = pd.array(slot[parent], "Int32")
    nodes.loc[edge | known, "parent_slot"] = pd.NA

    # equal conversations stand in a row, in order of their ids
    ends = np.where(edge, None, NO_ENDS)
    fresh = np.flatnonzero((up < lengths) | (up < every[:-1]) | (np.arange(n) == 0))
    written = conv_ids.astype(str).tolist()
    for a, b, at in zip(fresh.tolist(), np.append(fresh[1:], n).tolist(), (base + lengths - first)[fresh].tolist()):
        listed = ",".join(written[a:b])
        ends[at] = listed if edge[at] else hashlib.sha256(listed.encode()).hexdigest()
    nodes["ends"] = ends
    return nodes


def _nodes(batches):
    names = [c.split()[0] for c in NODES.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(c, kinds[kind]) for c, kind in (column.split() for column in NODES.split(", "))])
    for rows in batches:
        for at in range(len(rows)):
            row = {c: rows.column(c)[at] for c in rows.schema.names}
            ids, lengths, words = (row[c].values.to_numpy() for c in ("conv_ids", "lengths", "words"))
            nodes = block_nodes(ids, lengths.astype(np.int64), row["path"].as_py(), words, row["before"].as_py())
            nodes["part"], nodes["block"] = row["part"].as_py(), row["block"].as_py()
            yield from pa.Table.from_pandas(nodes[names], schema, preserve_index=False).to_batches(100_000)


def _hashed(batches):
    """``key`` and the hash of its lists of members, which arrive in order."""
    key, seen, first = None, None, True
    for rows in batches:
        done = []
        for at in range(len(rows)):
            own = rows.column("key")[at].as_py()
            if own != key:
                if key is not None:
                    done.append((key, seen.hexdigest()))
                key, seen, first = own, hashlib.sha256(), True
            seen.update(("" if first else ",").encode() + rows.column("ends")[at].as_buffer())
            first = False
        yield _pairs(done)
    if key is not None:
        yield _pairs([(key, seen.hexdigest())])


def _pairs(pairs: list[tuple[bytes, str]]) -> pa.RecordBatch:
    keys, hashes = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], ["key", "ends_sha256"])


def sorted_blocks(paths: DataFrame, most: int) -> DataFrame:
    """All conversations in order of their turns, then of their ids, as blocks that
    know the path before them."""
    spark = paths.sparkSession
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = stored(ordered.mapInArrow(_blocks(most), BLOCKS), "trie-blocks")
    # the driver sees the numbers of the partitions that have rows
    parts = sorted(r[0] for r in blocks.select("part").distinct().collect())
    follows = spark.createDataFrame(list(zip(parts, parts[1:])), "part int, next int")
    last = blocks.groupBy("part").agg(F.max_by("last", "block").alias("ahead")).join(F.broadcast(follows), "part")
    joined = blocks.drop("last").join(last.select(F.col("next").alias("part"), F.lit(0).alias("block"), "ahead"), ["part", "block"], "left")
    return joined.withColumn("before", F.coalesce("before", "ahead")).drop("ahead")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 1 << 18) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    (``conv_id``) may name further ones that have no turns.  A node has

    * ``conv_id``: the smallest conversation that starts with it, and ``depth``, its turns;
    * ``parent_conv_id``: the same of the node one turn up (null for the root);
    * ``n_convs``: conversations that start with it; ``n_children``; ``n_leaves``
      (childless nodes below it, or itself);
    * ``saved_tokens``: words that need not be read again when the turns that
      conversations share below it, itself included, are read once;
    * ``ends_sha256``: the hash of the ids of conversations that end with it,
      ascending and joined by commas.

    Null roles and texts are empty.  Turns without a number come first; turns with
    equal numbers follow in an order that only their content decides, and repeated
    rows are repeated turns.  Turns without ``conv_id`` belong to no conversation
    and are left out.  No conversations, no nodes.  A task holds 16 bytes for each
    turn of a conversation, never its texts, and ``block`` turns at once."""
    ship_package(turns.sparkSession)
    own = turns.select("conv_id", "turn", "role", "text")
    blocks = sorted_blocks(conversation_paths(own, own if conversations is None else conversations), block)
    found = stored(blocks.mapInArrow(_nodes, NODES), "trie-nodes")
    inner, edge = found.filter("key is null"), found.filter("key is not null")

    sums = [F.sum(c).alias(c) for c in COUNTS]
    merged = edge.groupBy("key").agg(F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *sums)
    lists = edge.filter("ends is not null").select("key", "part", "block", "ends").repartition("key").sortWithinPartitions("key", "part", "block")
    hashes = lists.drop("part", "block").mapInArrow(_hashed, "key binary, ends_sha256 string")
    merged = stored(merged.join(hashes, "key", "left").fillna(NO_ENDS, "ends_sha256"), "trie-edges")
    owner = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("owner"))
    outer = merged.join(owner, "parent_key", "left").withColumn("parent_conv_id", F.col("owner"))

    # a block's own edge nodes tell its inner nodes their parents, so no parent is a hot key
    slots = edge.select("part", "block", F.col("slot").alias("parent_slot"), F.col("key").alias("parent_key")).join(owner, "parent_key")
    inner = inner.drop("parent_key").join(slots, ["part", "block", "parent_slot"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "owner")).withColumn("ends_sha256", F.col("ends"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    return inner.select(columns).unionByName(outer.select(columns))
