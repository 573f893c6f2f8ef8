"""Token clusters against a brute-force union-find over all token pairs."""

from labelscore.operators.clusters import spanning_links, token_clusters
from labelscore.plans.manual import unmatched_label_tokens
from tests.rule_reading import lev


def brute(tokens):
    parent = {t: t for t in tokens}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ts = sorted(tokens)
    for i, a in enumerate(ts):
        for b in ts[i + 1:]:
            if abs(len(a) - len(b)) <= 1 and lev(a, b) <= 1:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for t in ts:
        comp.setdefault(find(t), []).append(t)
    return {t: (min(m), len(m)) for m in comp.values() for t in m}


def test_chain_and_singletons(spark):
    # a chain links transitively; "ba" is two edits from "ab"
    tokens = ["abc", "abd", "xbd", "xbdy", "ab", "ba", "q", "", "é", "e"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r["token"]: (r["cluster"], r["size"]) for r in token_clusters(df).collect()}
    assert got == brute(tokens)


def test_links_are_one_edit_apart(spark):
    tokens = ["pneumonia", "pneumonai", "pnemonia", "pneumonias", "pneumothorax", "ab", "ba", "abc", "xbc"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    links = {(r["a"], r["b"]) for r in spanning_links(df).collect()}
    assert all(a != b and lev(a, b) == 1 for a, b in links)
    assert ("pnemonia", "pneumonia") in links and ("pneumonia", "pneumonias") in links


def test_one_shared_key_gives_a_star_not_all_pairs(spark):
    # every one-letter token is one edit from every other: a clique that
    # must be linked in linear size
    tokens = [chr(c) for c in range(0x4E00, 0x4E00 + 400)]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    assert spanning_links(df).count() == len(tokens) - 1
    got = {r["token"]: (r["cluster"], r["size"]) for r in token_clusters(df).collect()}
    assert got == {t: (min(tokens), len(tokens)) for t in tokens}


def test_matches_brute_force_on_sheet_tokens(spark, sf01):
    tokens = [r["token"] for r in unmatched_label_tokens(spark, sf01).select("token").collect()]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r["token"]: (r["cluster"], r["size"]) for r in token_clusters(df).collect()}
    assert got == brute(tokens)
    assert any(size > 1 for _, size in got.values())
