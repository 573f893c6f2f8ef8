"""Connected components of a graph given as a table of links.

Each round brings a node's links together and joins what meets in one task
(union-find on the task's own links), then moves every node from its root to
that root's root.  A hub's many leaves are keyed by themselves, not by the
hub, and the join that moves them reads stored tables, so Spark can split it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.storage import by_key, ship_package, stored


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes ``0 .. size-1`` linked by ``a[i] - b[i]``: each one's smallest
    reachable node."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def _joined(frames):
    """Replaces a task's links by one from each node to its smallest reachable one."""
    held = [f for f in frames if len(f)]
    if held:
        links = pd.concat(held, ignore_index=True)
        codes, nodes = pd.factorize(np.concatenate([links["node"], links["root"]]), sort=True)
        root = roots(codes[: len(links)], codes[len(links) :], len(nodes))
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"node": nodes[moved], "root": nodes[root[moved]]})


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not its component's
    smallest; ``links`` has two columns of one type, a link in each row.

    Self-links and nulls link nothing.  Nodes absent from the result are roots
    or have no link."""
    ship_package(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    kind = links.dtypes[0][1]
    schema = f"node {kind}, root {kind}"
    now = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).mapInPandas(_joined, schema)
    while True:
        now = stored(now.repartition("node").mapInPandas(_joined, schema), "links")
        up = now.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(by_key(up), "root", "left").select("node", "root", "next"), "links")
        state = moved.agg(F.count("next"), F.count("*"), F.countDistinct("node")).first()
        if state[0] == 0 and state[1] == state[2]:
            return moved.select("node", "root")
        now = moved.select("node", F.coalesce("next", "root").alias("root")).union(
            moved.filter("next is not null").select("root", "next").distinct()
        )
