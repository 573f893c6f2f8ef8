"""Clusters of near-identical tokens: connected components of the graph
linking tokens within Levenshtein distance 1.

The links are never listed pair by pair.  Two distinct tokens are one edit
apart exactly when either

* they have the same length and, deleting the character at one position
  from each, give the same string: every token sharing a ``(variant,
  position)`` key differs from every other by one substitution, so each is
  linked to the smallest of them (a star instead of all pairs); or
* one is a one-character deletion of the other: each deletion variant is
  joined to the token table.

That gives a spanning set of links, linear in the total token length even
when one key is shared by a great many tokens, with the same components as
the full link graph.  Components are found by union-find within tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.operators.components import connected_components
from labelscore.storage import by_key, stored


def deletion_variants(tokens: DataFrame) -> DataFrame:
    """``(token, position, variant)``: the token with the character at
    ``position`` (0-based, in code points) removed, for every position."""
    n = F.length("token")
    variants = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            i.alias("position"),
            F.concat(F.substring("token", 1, i), F.substring("token", i + 2, 1 << 30)).alias("variant"),
        ),
    )
    return tokens.filter(n > 0).select("token", F.explode(variants).alias("d")).select(
        "token", "d.position", "d.variant"
    )


def spanning_links(tokens: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct tokens one edit apart that connect
    the same components as all such pairs; ``tokens`` must be distinct."""
    variants = deletion_variants(tokens)
    # one substitution: tokens sharing a (position, variant) key form a clique
    roots = variants.groupBy("position", "variant").agg(
        F.min("token").alias("root"), F.count(F.lit(1)).alias("members")
    ).filter(F.col("members") > 1)
    substituted = variants.join(by_key(roots), ["position", "variant"]).where(F.col("token") != F.col("root")).select(
        F.col("root").alias("a"), F.col("token").alias("b")
    )
    # one insertion or deletion: a token equal to a deletion variant of another
    shorter = tokens.select(F.col("token").alias("variant"))
    inserted = variants.select("token", "variant").distinct().join(by_key(shorter), "variant").select(
        F.col("variant").alias("a"), F.col("token").alias("b")
    )
    return substituted.unionByName(inserted)


def token_clusters(tokens: DataFrame) -> DataFrame:
    """``(token, cluster, size)`` for distinct ``tokens``: cluster is the
    smallest token of its component, size the component's token count."""
    # the distinct tokens are materialised once; links and labels read them
    nodes = stored(tokens.select("token").distinct(), "tokens")
    labels = connected_components(spanning_links(nodes)).withColumnRenamed("node", "token")
    clusters = nodes.join(by_key(labels), "token", "left").select("token", F.coalesce("root", "token").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(by_key(sizes), "cluster").select("token", "cluster", "size")
