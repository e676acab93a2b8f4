"""Graph algorithms against plain-Python versions on the co-mention graph."""

from __future__ import annotations

import numpy as np
import pytest

from tickerlens.operators import graph
from tickerlens.plans import analytics as A
from tickerlens.plans import mention_jobs as J


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    return A.co_mentions(J.listed_tokens(J.MentionInputs.load(spark, sf001), keep=("post_id",)))


def test_components_match_union_find(spark, pairs):
    edges = [(r.symbol_a, r.symbol_b) for r in pairs.where("posts >= 1").collect()]
    got = {r.node: r.component for r in graph.connected_components(
        pairs.where("posts >= 1").selectExpr("symbol_a AS src", "symbol_b AS dst")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    exp = {n: min(members[find(n)]) for n in nodes}
    assert got == exp


def test_pagerank_matches_power_iteration(spark, pairs):
    rows = pairs.collect()
    nodes = sorted({r.symbol_a for r in rows} | {r.symbol_b for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in rows:
        w[idx[r.symbol_a], idx[r.symbol_b]] += r.posts
        w[idx[r.symbol_b], idx[r.symbol_a]] += r.posts
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * (p.T @ r)
    edges = pairs.selectExpr("symbol_a AS src", "symbol_b AS dst", "CAST(posts AS DOUBLE) AS weight")
    both = edges.unionByName(edges.selectExpr("dst AS src", "src AS dst", "weight"))
    got = {row.node: row.rank for row in graph.weighted_pagerank(both).collect()}
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], rel=1e-6)


def test_size_estimate_stays_small_over_many_rounds(spark):
    # Long paths take many rounds of joins; the estimate must not multiply with them.
    path = spark.range(64).selectExpr("id AS src", "id + 1 AS dst")
    found = graph.connected_components(path)
    assert {r.component for r in found.collect()} == {0}
    assert "E+" not in found._jdf.queryExecution().optimizedPlan().stats().simpleString()
