"""Vectors, URL rules and connected components on small made-up rows."""

import numpy as np

from labelscore.llm import url_rules, vectors
from labelscore.operators.components import connected_components, roots


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long").repartition(7)
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1400)}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    x = np.vstack([centres, np.repeat(centres[:5], 40, axis=0) + 0.05 * rng.normal(size=(200, 16)), centres[:9]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 2.0]]  # made-up broken vectors
    rows = list(enumerate(x + odd))
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = np.array(x, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    a, b = np.nonzero(linked)
    assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(x))] == roots(a, b, len(x)).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(x), len(rows)))
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_small_groups_count_in_the_audit():
    # a made-up group of 300 near copies beside ten pairs, which narrow searches miss
    x = np.eye(11)[np.append(np.zeros(300, int), np.repeat(np.arange(1, 11), 2))]
    x += 0.01 * np.random.default_rng(4).normal(size=x.shape)
    x /= np.linalg.norm(x, axis=1, keepdims=True)

    class Narrow:
        order = np.arange(len(x))

        def search(self, queries, beam):
            sims = queries @ x.T
            if beam < 128:
                sims[:, 300:] = -1
            ids = np.argsort(-sims, axis=1)[:, :beam]
            return np.take_along_axis(sims, ids, axis=1), ids

    ids = np.arange(len(x))
    shard = vectors.Shard(ids, np.ones(len(x), np.int64), x, 0.95, len(x), 0.99)
    shard.graph = Narrow()
    links, a, b = shard.near(x, ids)
    assert links.tolist() == [299] * 300 + [1] * 20
    assert roots(a, b, len(x)).tolist() == [0] * 300 + [i // 2 * 2 for i in range(300, 320)]


def test_crowds_of_near_copies(spark):
    # made-up: 6,000 vectors that drift apart step by step, so that only neighbours are linked, beside 3,000 near copies
    rng = np.random.default_rng(8)
    angle = np.arange(6000) * 0.01
    drift = np.stack([np.cos(angle) * (i % 2 == 0) + np.sin(angle) * (i % 2) for i in range(2)], axis=1)
    x = np.zeros((9000, 8))
    x[:6000, :2], x[:6000, 2] = drift, np.arange(6000) / 400
    x[6000:, 5] = 1
    x[6000:] += 0.01 * rng.normal(size=(3000, 8))
    x = x.astype(np.float32)
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    a, b = np.nonzero(np.triu(linked))
    assert [found[i].component_id for i in range(len(x))] == roots(a, b, len(x)).tolist()


def test_url_rules_and_aliases(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/"), ("block", "net", "/es/")]
    canonical = '<link rel="canonical" href="{}">'
    pages = [  # made-up pages
        (1, "http://Good.COM/a?q", ""), (2, "https://sub.bad.com/x/1#f", ""), (3, "http://www.bad.com/x/1", ""), (4, "notbad.com/x/", None), (5, None, None),
        (6, "http://a.org/1", canonical.format("http://s.net/es/1")), (7, "http://a.org/2", canonical.format("http://a.org/1")),
        (8, "http://a.org/3", canonical.format("http://a.org/1") + canonical), (9, "http://s.net/es/1", ""), (10, "http://b.org/", ""),
        (11, "http://c.org/1", canonical.format("http://s.net/es/2")), (12, "http://s.net/es/2", canonical.format("http://good.com/b")), (13, "http://good.com/b", ""),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found[1] == ("good.com", "/a", "com/", "allow")
    assert found[2][2:] == ("bad.com/x/", "block") and found[3][2:] == ("www.bad.com/x/", "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert [found[i][3] for i in (6, 7, 8, 10)] == ["block", "block", "block", "allow"]
    assert found[11][2:] == (None, "allow") and found[12][2:] == ("net/es/", "block")  # an allowed alias goes first


def test_relative_links_carry_decisions(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [  # made-up pages
        (1, "http://s.net/a/1", canonical.format("/es/x")), (2, "https://a.org/2", canonical.format("//s.net/es/x")),
        (3, "http://s.net/a/b/3", '<meta http-equiv="refresh" content="0; url=../../es/x">'), (4, "http://s.net/es/x", ""),
        (5, "http://a.org/5", '<base href="http://s.net/es/">' + canonical.format("x")), (6, "http://a.org/6", canonical.format("/es/x")),
        (7, "http://a.org/7", canonical.format("//[broken")), (8, "http://a.org/8", canonical.format("mailto:x")), (9, None, canonical.format("/es/x")),
    ]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "s.net", "/es/")]).collect()
    assert sorted(r.page_id for r in found if r.verdict == "block") == [1, 2, 3, 4, 5] and len(found) == len(pages)
