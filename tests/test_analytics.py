"""Sketches, samples and models checked against exact answers and held-out quality."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tarmac.plans import flights, network

from conftest import data_dir


@pytest.fixture(scope="module")
def mid():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def corrected(spark, mid):
    return flights.time_correct_flights(spark, mid).cache()


def _auc(scores):
    pos = [s for s, y in scores if y]
    neg = [s for s, y in scores if not y]
    ranked = sorted(scores, key=lambda t: t[0])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def _routes(corrected):
    return [(r[0], r[1]) for r in corrected.select("ORIGIN", "DEST").collect()
            if r[0] is not None and r[1] is not None]


def test_components_match_union_find(spark, mid, corrected):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in _routes(corrected):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["airport"]: (r["component"], r["size"])
           for r in network.route_network_components(spark, mid).collect()}
    assert got == want


def test_hops_match_breadth_first_search(spark, mid, corrected):
    routes = _routes(corrected)
    out = defaultdict(set)
    for a, b in routes:
        out[a].add(b)
    origins = Counter(a for a, _ in routes)
    hub = min(origins, key=lambda a: (-origins[a], a))
    dist, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for a in frontier:
            for b in out[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        frontier = nxt
    got = {r["airport"]: r["hops"] for r in network.min_hops_from_hub(spark, mid).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, small):
    corrected = flights.time_correct_flights(spark, small)
    routes = Counter(_routes(corrected))
    nodes = sorted({a for a, _ in routes} | {b for _, b in routes})
    out = Counter()
    for (a, _), w in routes.items():
        out[a] += w
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), w in routes.items():
            new[b] += 0.85 * rank[a] * w / out[a]
        rank = new
    got = {r["airport"]: r["rank"] for r in network.airport_pagerank(spark, small).collect()}
    assert set(got) == set(rank)
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-6 * rank[v], v
