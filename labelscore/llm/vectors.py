"""Near-duplicate vectors: which pairs have a cosine at or above a limit, and
what their links connect.

Vectors are dealt into shards.  Each shard's task builds a small-world graph
of its own vectors, and then answers every vector's query, a block at a time.
A query whose whole beam lies above the limit stands in a crowd of near copies
and is compared with the whole shard, which counts its links without listing
them.  A fixed number of queries of each shard is audited in the same way; the
beam doubles until their mean share of links found is high enough.  Cosines are
computed in double precision, and only links that hold count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.llm.small_world import NONE, SmallWorld
from labelscore.operators.components import connected_components, roots
from labelscore.storage import ship_package, stored

LINKED = "vec_id long, links long, root long"


class Shard:
    """One shard's vectors, their graph and the beam that has been enough so far."""

    def __init__(self, ids, times, vectors, limit: float, audits: int, recall: float):
        self.ids, self.times, self.vectors = ids, times, vectors
        self.graph = SmallWorld(vectors)
        self.limit, self.audits, self.recall, self.beam = limit, audits, recall, 64

    def near(self, queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each query is linked with the shard's vectors (copies counted),
        and ids ``(a, b)`` whose links connect all that these links connect.

        The first queries of a shard are audited, each counting alike, however many
        links it has."""
        sample = np.arange(0, len(queries), 20)[: self.audits]
        self.audits -= len(sample)
        truth = ((queries[sample] @ self.vectors.T >= self.limit) & (ids[sample, None] != self.ids)).sum(axis=1)
        while True:
            rows, at, crowded = self._found(queries, self.beam)
            other = ids[rows] != self.ids[at]
            rows, at = rows[other], at[other]
            checked = (truth > 0) & ~np.isin(sample, crowded)
            shares = np.bincount(rows, minlength=len(queries))[sample][checked] / truth[checked]
            if shares.sum() >= self.recall * len(shares) or self.beam >= len(self.vectors):
                break
            self.beam *= 2
        links = np.bincount(rows, self.times[at], len(queries)).astype(np.int64)
        joined = [np.stack([ids[rows], self.ids[at]])]
        for start in range(0, len(crowded), 256):
            some = crowded[start : start + 256]
            links[some], own = self._compared(queries[some], ids[some])
            joined.append(own)
        return links, *np.concatenate(joined, axis=1)

    def _found(self, queries, beam):
        """``(query, vector)`` places of the pairs in the beams, and the queries whose
        whole beam is linked, so that there may be more."""
        rows, places, crowded = [], [], []
        size = max(1, 2_000_000 // beam)
        for some in np.split(np.arange(len(queries)), range(size, len(queries), size)):
            sims, ids = self.graph.search(queries[some].astype(np.float32), min(beam, len(self.vectors)))
            more = (sims[:, -1] >= self.limit - 1e-4) & (beam < len(self.vectors))
            crowded.append(some[more])
            row, column = np.nonzero((sims >= self.limit - 1e-4) & (ids != NONE) & ~more[:, None])
            at = self.graph.order[ids[row, column]]
            holds = np.einsum("ed,ed->e", queries[some[row]], self.vectors[at]) >= self.limit
            rows.append(some[row[holds]])
            places.append(at[holds])
        return np.concatenate(rows), np.concatenate(places), np.concatenate(crowded)

    def _compared(self, queries, ids):
        """Compares queries with the whole shard.  Their links are counted, not
        listed: queries that share a vector are joined, and each vector is joined
        with one of its queries."""
        links, meet, joined = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(ids)), np.float32), []
        for start in range(0, len(self.ids), 50_000):
            part = slice(start, start + 50_000)
            near = queries @ self.vectors[part].T >= self.limit
            links += (near & (ids[:, None] != self.ids[part])) @ self.times[part]
            found = np.flatnonzero(near.any(axis=0))
            joined.append(np.stack([ids[near[:, found].argmax(axis=0)], self.ids[part][found]]))
            some = near[:, found].astype(np.float32)
            meet += some @ some.T
        a, b = np.nonzero(np.triu(meet, 1))
        first = roots(a, b, len(ids))
        joined.append(np.stack([ids, ids[first]]))
        return links, np.concatenate(joined, axis=1)


def _arrays(rows) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, counts and unit vectors of a batch, by the vectors' length."""
    ids, times = rows.column("vec_id").to_numpy(), rows.column("times").to_numpy()
    lists = rows.column("embedding")
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    ends = np.cumsum(sizes)
    out = {}
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        x = flat[(ends[own] - size)[:, None] + np.arange(size)].astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        out[int(size)] = ids[own], times[own], x / np.linalg.norm(x, axis=1, keepdims=True)
    return out


def shard_links(vectors: DataFrame, shards: int, limit: float, audits: int, recall: float) -> DataFrame:
    """Per vector and shard with links: how many there are (copies counted), and
    a link towards the smallest id that the block's links reach."""

    def answer(batches):
        members: dict[int, list] = {}
        built: dict[int, Shard] = {}
        for rows in batches:
            asks = rows.column("asks").to_numpy(zero_copy_only=False)
            for size, found in _arrays(rows.filter(pa.array(~asks))).items() if not asks.all() else ():
                members.setdefault(size, []).append(found)
            if not asks.any():
                continue
            for size, (ids, _, queries) in _arrays(rows.filter(pa.array(asks))).items():
                if size in members:
                    built[size] = Shard(*map(np.concatenate, zip(*members.pop(size))), limit, audits, recall)
                if size not in built:
                    continue
                shard = built[size]
                for at in range(0, len(ids), 1000):
                    some = ids[at : at + 1000]
                    found, a, b = shard.near(queries[at : at + 1000], some)
                    nodes, codes = np.unique(np.concatenate([some, a, b]), return_inverse=True)
                    links = np.zeros(len(nodes), np.int64)
                    links[codes[: len(some)]] = found
                    root = nodes[roots(codes[len(some) : len(some) + len(a)], codes[len(some) + len(a) :], len(nodes))]
                    linked = (links > 0) | (root != nodes)
                    nodes, links, root = nodes[linked], links[linked], root[linked]
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(root)], ["vec_id", "links", "root"])

    ship_package(vectors.sparkSession)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    to = F.explode(F.concat(F.array(F.struct(own.alias("shard"), F.lit(False).alias("asks"))), F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(s.alias("shard"), F.lit(True).alias("asks")))))
    dealt = vectors.withColumn("to", to).select("vec_id", "times", "embedding", "to.shard", "to.asks")
    return dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("asks").drop("shard").mapInArrow(answer, LINKED)


def near_duplicates(vectors: DataFrame, limit: float = 0.95, shard_size: int = 200_000, audits: int = 2000, recall: float = 0.99) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest id that links reach)
    and ``kept`` (whether that is the vector itself).

    ``vectors`` needs ``vec_id`` and ``embedding``.  Equal vectors are compared
    once and count as many.  Vectors that are null, empty, zero, or hold a null
    or non-finite number link with nothing, as do vectors of unlike lengths.
    ``shard_size`` bounds what one task holds; ``audits`` and ``recall`` say how
    many queries each shard audits and which part of their links must be found."""
    spark = vectors.sparkSession
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, x).alias("embedding"))
    distinct = stored(rows.filter("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("times")), "distinct-vectors")
    shards = max(spark.sparkContext.defaultParallelism, -(-distinct.count() // shard_size))
    linked = stored(shard_links(distinct, shards, limit, audits, recall), "vector-links")
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    classes = stored(distinct.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        F.col("embedding").alias("like"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root")), "vector-classes")
    component = F.coalesce("root", "vec_id")
    return rows.join(classes, F.col("embedding") == F.col("like"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
