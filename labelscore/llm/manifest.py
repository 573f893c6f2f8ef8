"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

The rows of each group are leaves in order.  ``fan_out`` leaves in a row are
hashed into a node, these again, and so on to one hash per group; the groups'
hashes then make one tree in the same way.

Every node is labelled with the interval of leaf ranks that it covers.  An
interval says which bucket of the next level covers it, so parents are joined by
level and bucket, and never by scanning a tree.  Within a parent, the nodes
whose intervals lie before or behind one's own are its siblings.  Ranks come
from sorted partitions and their counts, so a group with a third of all rows is
spread like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelscore.storage import stored

STEPS = "array<struct<left: string, right: string>>"


def digest(*columns: str | Column) -> Column:
    """Hash of a row's columns, each written as its length in bytes, a colon and
    its value, or as ``-`` where it is null."""

    def written(c: str | Column) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def hashed(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``lo`` and ``hi``, the interval of their rank within their
    ``tree``, and ``size``, its number of leaves."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    # a row for each partition and tree in it, no more than there are partitions and trees together
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("of"), F.col("part").alias("run"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    lo = F.col("at") + F.col("shift")
    return rows.join(runs, F.expr("part = run and tree <=> of")).select(*leaves.columns, "size", lo.alias("lo"), (lo + 1).alias("hi"))


def grow(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The parents of each level, lowest first, with the ``nodes`` they are made of."""
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels, width = leaves, [], 1
    while width < tallest:
        own = [c for c in ("lo", "hi", "digest", "row") if c in nodes.columns]
        bucket = F.floor(F.col("lo") / (width * fan_out)).alias("bucket")
        # a tree that has come down to one node grows no further
        runs = nodes.filter(F.col("size") > width).groupBy("tree", "size", bucket).agg(F.array_sort(F.collect_list(F.struct(*own))).alias("nodes"))
        covers = {"lo": F.array_min("nodes.lo"), "hi": F.array_max("nodes.hi"), "digest": hashed(F.col("nodes.digest"))}
        nodes = stored(runs.drop("bucket").withColumns(covers), "manifest-level")
        levels.append(nodes)
        nodes = nodes.drop("nodes")
        width *= fan_out
    return levels


def tree_roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``(tree, size, digest)`` of the one node that each tree ends in."""
    roots = leaves.filter("size = 1").select("tree", "size", "digest")
    for level in levels:
        roots = roots.unionByName(level.filter("hi - lo = size").select("tree", "size", "digest"))
    return roots


def descend(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``row``, ``leaf``, ``subroot`` and ``steps`` of every leaf.  ``roots`` has each
    tree's ``size``, ``subroot`` and the ``steps`` that lead on from there."""
    tops = roots.select(F.col("tree").alias("of"), F.col("size").alias("width"), "subroot", "steps")
    lone = leaves.filter("size = 1").join(tops.filter("width = 1"), F.expr("tree <=> of"))
    found = lone.select("row", F.col("digest").alias("leaf"), "subroot", "steps")
    below = None
    for level in reversed(levels):
        down = level.filter("hi - lo = size").join(tops, F.expr("tree <=> of")).select("tree", "size", "nodes", "subroot", "steps")
        if below is not None:
            inner = below.select(F.col("tree").alias("of"), F.col("lo").alias("start"), "subroot", "steps")
            inner = level.filter("hi - lo < size").join(inner, F.expr("tree <=> of and lo = start"))
            down = down.unionByName(inner.select("tree", "size", "nodes", "subroot", "steps"))

        def with_siblings(node: Column) -> Column:
            left = F.filter("nodes", lambda other: other["hi"] <= node["lo"])
            right = F.filter("nodes", lambda other: other["lo"] >= node["hi"])
            step = F.struct(*(F.array_join(side["digest"], "").alias(name) for side, name in ((left, "left"), (right, "right"))))
            return F.struct(node.alias("node"), step.alias("step"))

        each = down.select("tree", "subroot", "steps", F.explode(F.transform("nodes", with_siblings)).alias("n"))
        below = each.select("tree", "n.node.*", "subroot", F.concat(F.array("n.step"), "steps").alias("steps"))
    if below is None:
        return found
    return found.unionByName(below.select("row", F.col("digest").alias("leaf"), "subroot", "steps"))


def prove(rows: DataFrame, leaf: str, group: str, order: str, fan_out: int = 16) -> DataFrame:
    """A proof for each row: ``row`` (all columns of ``rows``), its ``leaf``, its
    group's ``subroot``, the ``root`` of all, and ``steps`` from leaf to root, each
    with the hashes of the siblings to the ``left`` and ``right`` in a row.

    ``leaf`` names the column with each row's hash, ``group`` and ``order`` those
    that arrange the rows.  Nulls come first and form a group of their own; rows
    with equal keys follow in order of their hashes, and repeated rows are leaves
    of their own.  No rows, no proofs.  Columns of ``rows`` must have an order."""
    whole = rows.select(F.col(group).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    leaves = ranked(stored(whole, "manifest-hashes"), "key", "digest")  # hashes the rows once, not again to find the sort ranges
    levels = grow(leaves, fan_out)
    groups = tree_roots(leaves, levels).select(F.lit(0).alias("tree"), "digest", F.struct(F.col("tree").alias("of"), F.col("size").alias("held")).alias("row"))
    tops = ranked(groups, "row")
    upper = grow(tops, fan_out)
    root = tree_roots(tops, upper).select("tree", "size", F.col("digest").alias("subroot"), F.array().cast(STEPS).alias("steps"))
    above = descend(tops, upper, root).select(
        F.col("row.of").alias("tree"), F.col("row.held").alias("size"), F.col("leaf").alias("subroot"), "steps", F.col("subroot").alias("root")
    )
    above = stored(above, "manifest-groups")
    one = above.first()
    return descend(leaves, levels, above).withColumn("root", F.lit(one["root"] if one else None).cast("string"))


def fold(leaf: str | Column, steps: str | Column) -> Column:
    """The root that ``leaf`` leads to by way of ``steps``; another one than the
    manifest's if the row was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda found, step: F.sha2(F.concat(step["left"], found, step["right"]), 256))


def proof_digest(steps: str | Column) -> Column:
    """Hash of all siblings on the way, level by level and left to right."""
    return hashed(F.transform(steps, lambda step: F.concat(step["left"], step["right"])))
