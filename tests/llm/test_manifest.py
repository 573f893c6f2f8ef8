"""Merkle manifests of small made-up rows against a plain computation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from labelscore.llm import manifest

SCHEMA = "doc_id long, source string, text string, row string, tree int, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves, fan_out):
    """The root, and for each leaf its siblings on the way, as (left, right) pairs."""
    nodes, steps, own = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = at // fan_out * fan_out
            steps[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + fan_out])))
        own = [at // fan_out for at in own]
        nodes = [sha(*nodes[at : at + fan_out]) for at in range(0, len(nodes), fan_out)]
    return nodes[0], steps


@pytest.mark.parametrize("fan_out,sizes", [(16, {None: 1, "": 17, "a": 300, "b": 16}), (2, {"x": 5}), (3, {f"s{i:02}": i % 4 + 1 for i in range(11)})])
def test_proofs_match_a_plain_tree(spark, fan_out, sizes):
    rows = [(None if i == 3 else i * 7 % 1000, s, None if i % 5 == 0 else "é " * (i % 9), "r", 1, "d") for s, n in sizes.items() for i in range(n)]
    rows += rows[-2:]  # repeated rows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("leaf", manifest.digest("doc_id", "source", "text"))
    proofs = manifest.prove(docs, "leaf", "source", "doc_id", fan_out)
    found = proofs.select(
        "row.doc_id", "row.source", "leaf", "subroot", "root", manifest.proof_digest("steps").alias("proof"), manifest.fold("leaf", "steps").alias("folded"),
        manifest.fold(F.sha2("leaf", 256), "steps").alias("changed"), "steps",
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((-1 if r[0] is None else r[0], written(*r[:3])))
    names = sorted(groups, key=lambda s: (s is not None, s))
    trees = {s: plain_tree([h for _, h in sorted(groups[s])], fan_out) for s in names}
    root, above = plain_tree([trees[s][0] for s in names], fan_out)
    expected = []
    for s, higher in zip(names, above):
        for (_, leaf), steps in zip(sorted(groups[s]), trees[s][1]):
            expected.append((leaf, trees[s][0], root, sha(*(a + b for a, b in steps + higher)), root, steps + higher))
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.folded, list(map(tuple, r.steps))) for r in found) == sorted(expected)
    assert all(r.changed != root for r in found)


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.digest("text"))
    assert manifest.prove(docs, "leaf", "source", "doc_id").count() == 0
