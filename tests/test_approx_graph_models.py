"""Approximate jobs against exact answers, PageRank against a brute-force solver, models."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from weblens.operators import graph
from weblens.operators import records as rec
from weblens.sources import tables


@pytest.fixture(scope="module")
def recs(spark, sf001):
    return rec.records(tables.read_access_log(spark, sf001)).persist()


@pytest.fixture(scope="module")
def tracked(spark, sf001):
    return tables.read_tracked_pages(spark, sf001)


def brute_force_rank(edges, damping=0.85, steps=500):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[u]
    dangling = np.array([out[p] == 0 for p in nodes], dtype=float)
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        r = (1 - damping) / n + damping * (m @ r + (dangling @ r) / n)
    return dict(zip(nodes, r))


def test_page_rank_small_graph(spark):
    # A made-up graph with a dangling node and a self-loop.
    edges = [("/a", "/b", 2), ("/b", "/c", 1), ("/c", "/a", 1), ("/a", "/d", 1), ("/c", "/c", 3)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r.path: (r.rank, r.in_referrals) for r in graph.page_rank(df).collect()}
    want = brute_force_rank(edges)
    assert set(got) == set(want)
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, abs_tol=1e-9)
    for p, v in want.items():
        assert abs(got[p][0] - v) < 1e-9
    assert got["/c"][1] == 4 and got["/a"][1] == 1


def test_page_rank_on_log_referrals(spark, recs):
    edges_df = graph.referral_edges(recs, "www.quillsite.example")
    edges = [(r.src, r.dst, r.weight) for r in edges_df.collect()]
    assert edges and all(e[0].startswith("/") for e in edges)
    got = {r.path: r.rank for r in graph.page_rank(edges_df).collect()}
    want = brute_force_rank(edges)
    for p, v in want.items():
        assert abs(got[p] - v) < 1e-8
