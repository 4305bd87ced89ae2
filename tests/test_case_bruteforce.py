"""Case-graph centrality rankings on real tables against direct Python computations."""

from __future__ import annotations

import os

from ledgerlens.plans import cases
from test_graph import brute_betweenness, brute_pagerank


def _projection(spark, folder):
    pv, pe = cases._projection(spark, folder)
    v = {r.id: r for r in pv.collect()}
    e = [(r.src, r.dst) for r in pe.collect()]
    return v, e


def test_case_rankings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    v, e = _projection(spark, folder)
    arcs = e + [(b, a) for a, b in e if a != b]
    pr = brute_pagerank(list(v), arcs)
    persons = sorted((k for k in v if v[k].label == "Person"), key=lambda k: (-pr[k], k))[:20]
    got = cases.case_centrality_ranking(spark, folder).orderBy("rank").collect()
    assert [r.id for r in got] == persons
    assert all(abs(r.pagerank - pr[r.id]) < 1e-9 for r in got)
    bc = brute_betweenness(list(v), e)
    top = sorted(v, key=lambda k: (-bc[k], k))[:20]
    got = cases.case_betweenness_ranking(spark, folder).orderBy("rank").collect()
    assert [r.id for r in got] == top
    assert all(abs(r.betweenness - bc[r.id]) < 1e-6 for r in got)
