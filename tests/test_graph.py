"""Connected components and PageRank checked against plain Python versions
of the same definitions, on a small graph built here and on the referral
graph of the test tables."""

from __future__ import annotations

import numpy as np

from linestats.operators.graph import connected_components, pagerank
from linestats.plans import access_log


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    label = {n: find(n) for n in nodes}
    smallest = {}
    for n, r in label.items():
        smallest[r] = min(smallest.get(r, n), n, key=lambda s: s.encode())
    sizes = {}
    for r in label.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {n: (smallest[label[n]], sizes[label[n]]) for n in nodes}


def _pagerank(edges, d=0.85):
    links = sorted(set(edges))
    nodes = sorted({n for e in links for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in links:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for s, t in links:
            new[idx[t]] += d * r[idx[s]] / out[idx[s]]
        change = np.abs(new - r).sum()
        r = new
        if change < 1e-12:
            return {m: r[idx[m]] for m in nodes}


SMALL = [("b", "a"), ("c", "b"), ("a", "a"), ("x", "y"), ("z", "z"), ("é", "Z"), ("Z", "10"), ("q", "b"), ("b", "q")]


def test_components_small(spark):
    df = spark.createDataFrame(SMALL, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _components(SMALL)


def test_pagerank_small(spark):
    df = spark.createDataFrame(SMALL, "src string, dst string")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = _pagerank(SMALL)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_pagerank_of_a_star_settles_in_few_rounds(spark):
    star = [("hub", f"leaf{i}") for i in range(300)] + [(f"leaf{i}", "hub") for i in range(0, 300, 2)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(star, "src string, dst string"), max_rounds=12).collect()}
    want = _pagerank(star)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def test_referral_graph(spark, odd):
    edges = [(r.src, r.dst) for r in access_log.referral_edges(spark, odd).collect()]
    comps = {r.page: (r.component, r.size) for r in access_log.referral_components(spark, odd).collect()}
    assert comps == _components(edges)
    ranks = {r.page: (r.rank, r.in_links) for r in access_log.referral_pagerank(spark, odd).collect()}
    want = _pagerank(edges)
    assert ranks.keys() == want.keys()
    for k, v in want.items():
        assert abs(ranks[k][0] - v) < 1e-8
    in_links = {}
    for s, t in set(edges):
        in_links[t] = in_links.get(t, 0) + 1
    assert all(ranks[k][1] == in_links.get(k, 0) for k in ranks)
