"""Exact near-duplicate classes of documents by the Jaccard distance of their shingles.

The distance (one less the Jaccard index) is a metric.  Documents are dealt
into regions: each goes to the regions of its rarest shingles, as many as it
takes for any two documents within the limit to meet.  A region's most central
document is its pivot.

A profile, the number of a document's shingles by hash in ``BUCKETS`` places,
has a distance of its own that is a metric too and never above the real one.
It is a fraction of the text's size, so profiles go first, and texts follow
only where profiles leave room for a link:

* Every document is measured against the pivots of its regions.  Those within
  the limit are in the pivot's class.
* Two documents can only be within the limit if their distances to a pivot
  differ by no more than that (triangle inequality).  So each document goes to
  the windows around its distance, and those of different classes are compared
  there, in blocks.

Rarity comes from counts over all documents, in a table of fixed size; any
order gives the same classes, a good one keeps regions small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscore.operators.components import connected_components, roots
from labelscore.llm.shingles import set_id, shingles
from labelscore.storage import ship_package, spread, stored

CELLS = 1 << 20
BUCKETS = 512
#: Two documents within the limit have as many of their rarest shingles in common.
SHARED = 3
#: Documents that one task measures against a pivot, or in a block of a window, at a stretch.
GROUP = 256
#: Shingles that are compared at a time in a block.
STRETCH = 8192


def _profile(found: np.ndarray) -> bytes:
    """The number of shingles in each bucket, in one byte each if that is enough."""
    times = np.bincount((found >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS)
    return times.astype("u1" if times.max() < 256 else "<u4").tobytes()


def profile(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the set's number; null if empty) and
    ``buckets``, and for each task one row with its ``counts`` of shingles by cell."""

    def measure(batches):
        counts = np.zeros(CELLS, np.uint32)
        for rows in batches:
            sizes, nodes, buckets = [], [], []
            for text in rows.column("text").to_pylist():
                found = shingles(text)
                np.add.at(counts, found % CELLS, 1)
                sizes.append(len(found))
                nodes.append(set_id(found) if len(found) else None)
                buckets.append(_profile(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(buckets, pa.binary()), pa.nulls(len(sizes), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [pa.nulls(1, pa.binary()), pa.array([counts.tobytes()])], names)

    names = ["doc_id", "n_shingles", "node", "buckets", "counts"]
    return docs.mapInArrow(measure, "doc_id long, n_shingles long, node long, buckets binary, counts binary")


def summed_counts(measured: DataFrame) -> np.ndarray:
    def add(batches):
        total = np.zeros(CELLS, np.uint64)
        for rows in batches:
            for row in rows.column("counts"):
                total += np.frombuffer(row.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["counts"])

    tasks = measured.filter("counts is not null").select("counts").repartition(2)
    return sum(np.frombuffer(r[0], np.float32) for r in tasks.mapInArrow(add, "counts binary").toLocalIterator())


def regions(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``(pivot, node)``: the sets of all regions with two or more, by their pivot.

    Where two sets are alone in their regions, they must meet in ``SHARED`` of them."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(counts)
    posting = np.dtype([("key", "<u4"), ("node", "<i8"), ("rare", "<u2")])

    def deal(batches):
        for rows in batches:
            for at in range(0, len(rows), 2000):
                keys, nodes, rare = [], [], []
                for text in rows.column("text").slice(at, 2000).to_pylist():
                    found = shingles(text)
                    least = -(-percent * len(found) // 100)
                    if least >= SHARED:  # smaller sets are only within the limit of equal ones
                        first = len(found) - least + SHARED
                        times = shared.value[found % CELLS]
                        rarest = np.lexsort((found, times))[:first]
                        # a document whose rarest shingles are common is the centre of its copies
                        rare.append(int(60_000 / (1 + np.log1p(times[rarest]).mean())))
                        keys.append(found[rarest])
                        nodes.append(set_id(found))
                if not keys:
                    continue
                lengths = list(map(len, keys))
                key = np.concatenate(keys)
                out = np.empty(len(key), posting)
                out["key"], out["node"], out["rare"] = key >> np.uint64(32), np.repeat(nodes, lengths), np.repeat(rare, lengths)
                part = (key % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                ends = np.cumsum(np.bincount(part, minlength=parts))
                pieces = [x.tobytes() for x in np.split(out[order], ends[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array(pieces, pa.binary())], ["part", "postings"])

    def meet(batches):
        held = [np.frombuffer(x.as_buffer(), posting) for rows in batches for x in rows.column("postings")]
        if not held:
            return
        rows = np.concatenate(held)
        del held
        rows = rows[np.lexsort((rows["node"], rows["rare"], rows["key"]))]
        new = np.append(True, (rows["key"][1:] != rows["key"][:-1]) | (rows["node"][1:] != rows["node"][:-1]))
        rows = rows[new]
        first = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1]))
        size = np.diff(np.append(first, len(rows)))
        pivot, size = np.repeat(rows["node"][first], size), np.repeat(size, size)
        pairs = pd.DataFrame({"pivot": pivot, "node": rows["node"], "times": np.where(size == 2, 1, SHARED)})
        yield pa.RecordBatch.from_pandas(pairs[pivot != rows["node"]].groupby(["pivot", "node"], as_index=False).sum(), preserve_index=False)

    dealt = docs.select("text").mapInArrow(deal, "part int, postings binary").repartitionById(parts, F.col("part"))
    met = dealt.mapInArrow(meet, "pivot long, node long, times long")
    return met.groupBy("pivot", "node").agg(F.sum("times").alias("times")).filter(F.col("times") >= SHARED).drop("times")


def texts_of(docs: DataFrame, measured: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, value)``: for each of the given nodes, the text of one of its documents."""
    one = measured.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    return docs.join(one.hint("merge"), "doc_id").select("node", F.col("text").alias("value"))


def _read(value: str | bytes, node: int) -> np.ndarray | None:
    """A profile's counts or a text's shingles; None for another text under the node's id."""
    if isinstance(value, bytes):
        return np.frombuffer(value, "u1" if len(value) == BUCKETS else "<u4").astype(np.int64)
    found = shingles(value)
    return found if len(found) and set_id(found) == node else None


def distances(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``(node, pivot)`` of each pair, with the sizes of their intersection
    (``both``) and union (``either``) and that of the node (``size``).

    ``values`` has profiles or texts by node; with profiles, the distance is the
    least possible one.  A pivot with many partners is sent to several tasks."""

    def compare(batches):
        key, pivot = None, None
        for rows in batches:
            out = []
            for group, part, node, value in zip(*(rows.column(c).to_pylist() for c in ("pivot", "part", "node", "value"))):
                if node != group and key != (group, part):
                    continue
                found = _read(value, node)
                if found is None:
                    continue
                if node == group:
                    key, pivot = (group, part), found
                elif isinstance(value, bytes):
                    out.append((node, group, int(np.minimum(found, pivot).sum()), int(np.maximum(found, pivot).sum()), int(found.sum())))
                else:
                    both = np.intersect1d(found, pivot, assume_unique=True).size
                    out.append((node, group, both, len(found) + len(pivot) - both, len(found)))
            if out:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["node", "pivot", "both", "either", "size"]), preserve_index=False)

    numbered = pairs.join(stored(pairs.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP).alias("parts")), "pivots"), "pivot")
    numbered = stored(numbered.withColumn("part", F.pmod(F.xxhash64("node"), "parts")), "measured-pairs")
    asks = numbered.select("pivot", "part", "node", F.lit(1).alias("place")).union(
        numbered.select("pivot", "part", F.col("pivot").alias("node"), F.lit(0).alias("place")).distinct())
    sent = asks.join(values, "node").repartition("pivot", "part").sortWithinPartitions("pivot", "part", "place")
    return sent.mapInArrow(compare, "node long, pivot long, both long, either long, size long")


def windows(measured: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``(pivot, ring, low, high, node, root)``: documents by the windows of their
    distance to a pivot, where a window has several classes.

    A window takes two neighbouring rings, so any two documents whose distances
    differ by no more than the limit are in one.  Its documents are dealt into
    blocks, and each pair of blocks (``low``, ``high``) meets."""
    apart = (F.col("either") - F.col("both")) / F.col("either")
    ring = F.floor(apart / (1 - percent / 100) + 1e-9)
    around = measured.select("pivot", "node", ring.alias("ring")).union(
        measured.select("pivot", F.col("pivot").alias("node"), F.lit(0).cast("long").alias("ring")).distinct())
    known = around.join(classes, "node", "left").select("pivot", "node", F.coalesce("root", "node").alias("root"), F.explode(F.array("ring", F.col("ring") + 1)).alias("ring"))
    known = stored(known, "windows")
    mixed = known.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / GROUP).alias("blocks"), F.min("root").alias("a"), F.max("root").alias("b"))
    dealt = known.join(stored(mixed.filter("a < b").drop("a", "b"), "mixed-windows"), ["pivot", "ring"])
    own = F.pmod(F.xxhash64("node"), "blocks")
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: F.struct(F.least(o, own).alias("low"), F.greatest(o, own).alias("high")))
    return dealt.select("pivot", "ring", "node", "root", F.inline(meetings))


def _groups(batches, keys: list[str]):
    """Rows that follow each other and agree in ``keys``, as lists."""
    now, held = None, []
    for rows in batches:
        for row in rows.to_pylist():
            key = [row[k] for k in keys]
            if key != now and held:
                yield held
                held = []
            now = key
            held.append(row)
    if held:
        yield held


def _in_common(sets: list[np.ndarray]) -> np.ndarray:
    """The size of each two sets' intersection."""
    which = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[codes] > 1
    order = np.argsort(codes[shared], kind="stable")
    codes, which = codes[shared][order], which[shared][order]
    place = np.cumsum(np.append(False, codes[1:] != codes[:-1])) if len(codes) else codes
    both = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, STRETCH):
        lo, hi = np.searchsorted(place, [first, first + STRETCH])
        has = np.zeros((len(sets), min(STRETCH, int(place[hi - 1]) - first + 1)), np.float32)
        has[which[lo:hi], place[lo:hi] - first] = 1
        both += (has @ has.T).astype(np.int64)
    return both


def compare_blocks(met: DataFrame, values: DataFrame, percent: int) -> DataFrame:
    """Compares the documents of different classes in each pair of blocks.

    With profiles in ``values``: the rows of ``met`` that may have a link.  With
    texts: the links, as rows with the linked document in ``root``, no more than
    it takes to connect what is linked in the block."""
    keys = ["pivot", "ring", "low", "high"]
    names = [*keys, "node", "root"]

    def compare(batches):
        for group in _groups(batches, keys):
            read = [(row, found) for row in group if (found := _read(row["value"], row["node"])) is not None]
            root = np.array([row["root"] for row, _ in read])
            if len(np.unique(root)) < 2:
                continue
            found = [x for _, x in read]
            profiles = isinstance(group[0]["value"], bytes)
            size = np.array([x.sum() if profiles else len(x) for x in found])
            if profiles:
                grid = np.stack(found).astype(np.int32)
                both = np.stack([np.minimum(x, grid).sum(axis=1) for x in grid])
            else:
                both = _in_common(found)
            linked = (both * 100 >= (size[:, None] + size - both) * percent) & (root[:, None] != root)
            if profiles:
                out = [[row[c] for c in names] for (row, _), some in zip(read, linked.any(axis=1)) if some]
            else:
                a, b = np.nonzero(np.triu(linked))
                least = roots(a, b, len(read))
                out = [[*(row[c] for c in names[:5]), read[to][0]["node"]] for i, ((row, _), to) in enumerate(zip(read, least)) if i != to]
            if out:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), preserve_index=False)

    sent = met.select(*names).join(values, "node").repartition(*keys).sortWithinPartitions(*keys)
    return sent.select(*names, "value").mapInArrow(compare, ", ".join(f"{c} long" for c in names))


def near_duplicate_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest ``doc_id``
    that links reach.

    Two documents are linked when their sets' intersection is ``percent`` of
    their union or more.  ``docs`` needs ``doc_id`` and ``text``; null or blank
    text has no shingles and links with nothing.  Rows that share an id count
    as one document where links are followed."""
    if percent < 67:
        raise ValueError("sets of two shingles would need comparing below 67 percent")
    ship_package(docs.sparkSession)
    rows = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    measured = stored(profile(rows), "shingle-profile")
    members = stored(regions(rows, summed_counts(measured), percent), "regions")
    measured = measured.filter("counts is null")
    inside = members.select("node").union(members.select("pivot")).distinct()
    # copies become one before anything is joined
    profiles = measured.filter("node is not null").groupBy("node").agg(F.first("buckets").alias("value"))
    profiles = stored(profiles.join(inside, "node", "left_semi"), "region-profiles")
    measured = measured.select("doc_id", "n_shingles", "node")
    linked = F.col("both") * 100 >= F.col("either") * percent
    first = stored(distances(members, profiles), "least-distances")
    near = first.filter(linked).select("pivot", "node")
    texts = stored(texts_of(rows, measured, near.select("node").union(near.select("pivot"))), "near-texts")
    classes = connected_components(distances(near, texts).filter(linked).select("node", "pivot"))
    open_rows = stored(compare_blocks(windows(first, classes, percent), profiles, percent), "open-windows")
    if not open_rows.isEmpty():
        texts = stored(texts_of(rows, measured, open_rows.select("node")), "window-texts")
        more = compare_blocks(open_rows, texts, percent).select("node", F.col("root").alias("pivot"))
        classes = connected_components(classes.select("node", F.col("root").alias("pivot")).union(more))
    label = F.coalesce("root", "node")
    labelled = stored(measured.join(classes, "node", "left").select("doc_id", "n_shingles", label.alias("label")), "document-classes")
    least = stored(labelled.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("least")), "class-ids")
    return labelled.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each class, the smallest ``doc_id``
    stays.  Of rows that share an id, the one with the smallest text stays; rows
    with a null id all stay."""
    classes = near_duplicate_classes(docs, percent)
    gone = stored(classes.filter("doc_id <> component_id").select(F.col("doc_id").alias("of")).distinct(), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.col("text").alias("body"))
    left = rows.join(gone.hint("merge"), F.col("id") == F.col("of"), "left_anti")
    nth = F.row_number().over(Window.partitionBy("id").orderBy("body"))
    return left.withColumn("nth", nth).filter("nth = 1 or id is null").select("row.*")
