"""Bank-graph reports on real tables against direct Python readings of their definitions."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.plans import bank
from test_graph import brute_pagerank, brute_risk, brute_walks


@pytest.fixture(scope="module")
def g(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    gr = bank.BankGraph(spark, folder)
    v = {r.id: r for r in gr.vertices.collect()}
    sent = [(r.src, r.dst, r.amount, r.edge_id) for r in gr.sent.collect()]
    alias = [(r.src, r.dst) for r in gr.aliases.collect()]
    return folder, gr, v, sent, alias


def test_risk(spark, g):
    folder, gr, v, sent, alias = g
    edges = [(a, b) for a, b, _, _ in sent] + alias
    want = brute_risk(list(v), {k: x.fatf_risk for k, x in v.items()}, edges)
    got = {r.id: r.score for r in gr.risk.collect()}
    assert got == want


def test_pagerank(spark, g):
    folder, gr, v, sent, alias = g
    arcs = [(a, b) for a, b, _, _ in sent] + alias + [(b, a) for a, b in alias]
    want = brute_pagerank(list(v), arcs)
    got = {r.id: r.pagerank for r in gr.pagerank.collect()}
    assert all(abs(got[k] - want[k]) < 1e-9 for k in v)


def test_components(spark, g):
    folder, gr, v, sent, alias = g
    parent = {k: k for k in v}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in [(a, b) for a, b, _, _ in sent] + alias:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for k in v:
        members[find(k)].append(k)
    want = {k: min(ms) for ms in members.values() for k in ms}
    assert {r.id: r.component for r in gr.components.collect()} == want


def test_seed_paths(spark, g):
    folder, gr, v, sent, alias = g
    deg = defaultdict(int)
    for _, b, _, _ in sent:
        deg[b] += 1
    target = sorted(v, key=lambda k: (-deg[k], k))[0]
    seeds = [k for k, x in v.items() if x.fatf_risk == 2]
    want = brute_walks([(a, b) for a, b, _, _ in sent] + alias, seeds, target)
    got = {(r.seed_id, r.hops): r.paths for r in bank.seed_paths(spark, folder).collect() if r.status == "CONNECTED"}
    assert got == want


def test_cycles_and_uturns(spark, g):
    folder, gr, v, sent, alias = g
    big = [(a, b, Decimal(str(x))) for a, b, x, _ in sent if x > 10000]  # exact, so that the starts of a loop tie
    out = defaultdict(list)
    for a, b, x in big:
        out[a].append((b, x))
    found = []

    def walk(start, node, path, used, total):
        for b, x in out[node]:
            if (node, b) in used:
                continue
            if b == start and len(path) >= 2:
                found.append((start, len(path), tuple(path), total + x))
            if len(path) < 4:
                walk(start, b, path + [b], used | {(node, b)}, total + x)
    for a in list(out):
        walk(a, a, [a], frozenset(), Decimal(0))
    found = [(s, h, p, t) for s, h, p, t in found if h <= 4]
    want = sorted(found, key=lambda c: (-c[3], c[0], c[1], c[2]))[:10]
    got = [(r.anchor_id, r.hops, tuple(r.path), r.total) for r in bank.cycles(spark, folder).orderBy("rank").collect()]
    assert [(a, h, p) for a, h, p, _ in got] == [(a, h, p) for a, h, p, _ in want]
    names = {k: x.name for k, x in v.items()}
    counts = defaultdict(int)
    ins = defaultdict(list)
    for a, b, _, e in sent:
        ins[a].append((b, e))
    for a, b, _, e1 in sent:
        for c, e2 in ins[b]:
            na, nc = names[a], names[c]
            if e1 != e2 and na is not None and nc is not None and na != nc and na.split(" ")[0] == nc.split(" ")[0]:
                counts[(na, names[b], nc)] += 1
    key = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], (kv[0][1] is None, kv[0][1] or ""), kv[0][2]))[:10]
    got = [((r.origin_name, r.via_name, r.return_name), r.walks) for r in
           bank.affiliate_uturns(spark, folder).orderBy("rank").collect()]
    assert got == key


def _strict(name):
    import re
    return re.sub(r"[^a-z0-9]", "", name.lower())


def _suffix(name):
    import re
    return _strict(re.sub(r"(?<![a-z0-9])(n\.?a\.?|ltd|llc|inc|corp|ag|plc|branch)(?![a-z0-9])", "", name.lower()))


def test_aliases_degrees_and_merges(spark, g):
    folder, gr, v, sent, alias = g
    want = {}
    ids = sorted(v)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            va, vb = v[a], v[b]
            if va.name is None or vb.name is None or va.country is None or va.country != vb.country:
                continue
            tier = None
            if _strict(va.name) and _strict(va.name) == _strict(vb.name):
                tier = "strict"
            if len(_suffix(va.name)) > 3 and _suffix(va.name) == _suffix(vb.name):
                tier = "smart"
            if tier:
                want[(a, b)] = tier
    assert {(r.src, r.dst): r.resolution_tier for r in gr.aliases.collect()} == want
    deg = {k: [0, 0, 0] for k in v}
    for a, b, _, _ in sent:
        deg[a][1] += 1
        deg[b][0] += 1
    for a, b in want:
        deg[a][2] += 1
        deg[b][2] += 1
    assert {r.id: [r.in_degree, r.out_degree, r.aliases] for r in gr.degrees.collect()} == deg
    by_name = defaultdict(list)
    for k, x in v.items():
        if x.name is not None:
            by_name[x.name].append(k)
    groups = {min(ks): sorted(ks) for ks in by_name.values() if len(ks) > 1}
    got = {r.id: list(r.merged_ids) for r in bank.merge_combine(spark, folder).collect()}
    assert got == groups
    by_nc = defaultdict(list)
    for k, x in v.items():
        if x.name is not None and x.country is not None:
            by_nc[(x.name, x.country)].append(k)
    surv = {k: min(ks) for ks in by_nc.values() for k in ks}
    best = {}
    for a, b, x, _ in sent:
        key = (surv.get(a, a), surv.get(b, b))
        rank = (not (key == (a, b)), a, b)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, x)
    got = {(r.src, r.dst): r.amount for r in bank.merge_redirect(spark, folder).collect()}
    assert got == {k: x for k, (_, x) in best.items()}
