"""Hand-worked and brute-force checks of the bank-graph and graph-algorithm operators."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from ledgerlens.operators import bank_graph as bg
from ledgerlens.operators import flow_patterns as fp
from ledgerlens.operators import graph_algorithms as ga
from ledgerlens.operators import network_risk as nr
from ledgerlens.operators import resolve


def verts(spark, rows):
    """Bank vertices (id, name, country, fatf_risk); made up for the tests."""
    return spark.createDataFrame(rows, "id string, name string, country string, fatf_risk int") \
        .withColumn("label", F.lit("Bank"))


def sent(spark, pairs, amount=1.0):
    rows = [(a, b, "SENT_TO", float(amount if not isinstance(amount, dict) else amount[(a, b)]), None, 1, 1,
             f"{a}>{b}") for a, b in pairs]
    return spark.createDataFrame(rows, "src string, dst string, rel string, amount double, date date, "
                                       "risk_weight int, line_count bigint, edge_id string")


def plain(spark, pairs):
    return spark.createDataFrame([(a, b, f"e{i}") for i, (a, b) in enumerate(pairs)], "src string, dst string, edge_id string")


def test_risk_example(spark):
    v = verts(spark, [(x, x, "AAA", 2 if x == "S" else 1) for x in "SABCDZ"])
    e = plain(spark, [("S", "A"), ("A", "S"), ("S", "B"), ("A", "C"), ("B", "D")])
    got = {r.id: r.score for r in nr.propagate_risk(v, e).collect()}
    assert got == {"S": 100, "A": 90, "B": 50, "C": 50, "D": 30, "Z": 10}


def brute_risk(ids, tier, edges, seed_tier=2):
    """Direct reading of the propagation rule: enumerate every two-edge path."""
    seeds = {v for v in ids if tier[v] == seed_tier}
    es = [(a, b) for a, b in edges if a != b]
    inc = defaultdict(list)
    for i, (a, b) in enumerate(es):
        inc[a].append((i, b))
        inc[b].append((i, a))
    score = {}
    for v in ids:
        if v in seeds:
            score[v] = 100
            continue
        k = sum(1 for _, o in inc[v] if o in seeds)
        s1 = min(100, 10 * tier[v] + 40 * k)
        if s1 < 60:
            adj_seeds = {o for _, o in inc[v] if o in seeds}
            paths = 0
            for s in seeds - adj_seeds:
                for i1, m in inc[s]:
                    for i2, w in inc[m]:
                        if w == v and i2 != i1:
                            paths += 1
            s1 = min(100, s1 + 20 * paths)
        score[v] = s1
    return score


def test_risk_matches_brute_force(spark):
    ids = [f"v{i}" for i in range(14)]
    tier = {v: (2 if i in (0, 5, 9) else 3 if i == 3 else 1) for i, v in enumerate(ids)}
    edges = [(ids[a], ids[b]) for a, b in [(0, 1), (1, 2), (2, 3), (3, 4), (5, 1), (5, 6), (6, 7), (7, 0), (0, 1),
                                           (9, 10), (10, 11), (11, 12), (2, 2), (8, 8), (12, 9), (4, 13), (6, 2)]]
    v = verts(spark, [(x, x, "AAA", tier[x]) for x in ids])
    got = {r.id: r.score for r in nr.propagate_risk(v, plain(spark, edges)).collect()}
    assert got == brute_risk(ids, tier, edges)


def test_pagerank_single_arc(spark):
    v = verts(spark, [("A", "a", None, 1), ("B", "b", None, 1), ("C", "c", None, 1)])
    arcs = spark.createDataFrame([("A", "B")], "src string, dst string")
    got = {r.id: r.pagerank for r in ga.pagerank(v, arcs).collect()}
    assert abs(got["A"] - 0.15) < 1e-12 and abs(got["B"] - 0.2775) < 1e-12 and abs(got["C"] - 0.15) < 1e-12


def brute_pagerank(ids, arcs, d=0.85, it=20):
    out = defaultdict(int)
    for a, _ in arcs:
        out[a] += 1
    r = {v: 1 - d for v in ids}
    for _ in range(it):
        s = defaultdict(float)
        for a, b in arcs:
            s[b] += r[a] / out[a]
        r = {v: (1 - d) + d * s[v] for v in ids}
    return r


def test_pagerank_matches_brute_force(spark):
    ids = [f"v{i}" for i in range(9)]
    arcs = [(ids[a], ids[b]) for a, b in [(0, 1), (1, 2), (2, 0), (2, 3), (3, 3), (4, 3), (0, 1), (5, 6), (6, 5),
                                          (7, 0)]]
    v = verts(spark, [(x, x, None, 1) for x in ids])
    got = {r.id: r.pagerank for r in ga.pagerank(v, spark.createDataFrame(arcs, "src string, dst string")).collect()}
    want = brute_pagerank(ids, arcs)
    assert all(abs(got[x] - want[x]) < 1e-9 for x in ids)


def test_betweenness_path_and_cycle(spark):
    path = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E")]
    v = verts(spark, [(x, x, None, 1) for x in "ABCDE"])
    got = {r.id: r.betweenness for r in ga.betweenness(v, plain(spark, path)).collect()}
    assert got == {"A": 0.0, "B": 3.0, "C": 4.0, "D": 3.0, "E": 0.0}
    ring = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "A")]
    v4 = verts(spark, [(x, x, None, 1) for x in "ABCD"])
    got = {r.id: r.betweenness for r in ga.betweenness(v4, plain(spark, ring)).collect()}
    assert all(abs(x - 0.5) < 1e-12 for x in got.values())


def brute_betweenness(ids, edges):
    adj = defaultdict(list)
    for a, b in edges:
        if a != b:
            adj[a].append(b)
            adj[b].append(a)
    bc = dict.fromkeys(ids, 0.0)
    for s in ids:
        dist, sigma, order, preds = {s: 0}, defaultdict(float), [], defaultdict(list)
        sigma[s] = 1.0
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    return {k: x / 2 for k, x in bc.items()}


def test_betweenness_matches_brute_force_with_parallel_edges(spark):
    ids = [f"v{i}" for i in range(10)]
    edges = [(ids[a], ids[b]) for a, b in [(0, 1), (1, 2), (2, 3), (3, 0), (0, 1), (3, 4), (4, 5), (5, 6), (6, 4),
                                           (2, 2), (7, 8), (1, 5)]]
    v = verts(spark, [(x, x, None, 1) for x in ids])
    got = {r.id: r.betweenness for r in ga.betweenness(v, plain(spark, edges)).collect()}
    want = brute_betweenness(ids, edges)
    assert all(abs(got[x] - want[x]) < 1e-9 for x in ids)


def test_betweenness_counts_what_hangs_on_single_neighbours(spark):
    draw = random.Random(5)
    ids = [f"v{i}" for i in range(60)]
    ring = [(ids[i], ids[(i + 1) % 7]) for i in range(7)] + [(ids[0], ids[3])]
    hanging = [(ids[i], ids[draw.randrange(i)]) for i in range(7, 40)] + [(ids[12], ids[11])] * 2
    trees = [(ids[i], ids[draw.randrange(41, i)]) for i in range(42, 55)] + [(ids[56], ids[57])] * 3 + [(ids[58], ids[58])]
    v, edges = verts(spark, [(x, x, None, 1) for x in ids]), ring + hanging + trees
    want = brute_betweenness(ids, edges)
    for batch_rows in (50_000_000, 60):
        found = ga.betweenness(v, plain(spark, edges), batch_rows=batch_rows).collect()
        assert len(found) == len(ids) and all(abs(r.betweenness - want[r.id]) < 1e-9 for r in found)


def test_components(spark):
    a = [f"a{i}" for i in range(5)]
    b = [f"b{i}" for i in range(5)]
    edges = list(itertools.combinations(a, 2)) + list(itertools.combinations(b, 2)) + [("a4", "b0"),
                                                                                        ("c1", "c0")]
    v = verts(spark, [(x, x, None, 1) for x in a + b + ["c0", "c1", "z"]])
    got = {r.id: r.component for r in ga.connected_components(v, plain(spark, edges)).collect()}
    assert {got[x] for x in a + b} == {"a0"} and got["c1"] == "c0" and got["z"] == "z"


def test_transfer_edges_overwrite(spark):
    w = spark.createDataFrame(
        [(1, "A", "a", "USA", 1, "B", "b", "USA", 1, 100.0, dt.date(2010, 1, 1), 1),
         (2, "A", "a", "USA", 1, "B", "b", "USA", 1, 5.0, None, 2),
         (3, "B", "b2", "GBR", 1, "A", "a", "USA", 1, 7.0, None, 1)],
        "row_id long, originator_bank_id string, originator_bank string, originator_iso string, "
        "originator_risk int, beneficiary_bank_id string, beneficiary_bank string, beneficiary_iso string, "
        "beneficiary_risk int, amount_transactions double, begin_date date, combined_risk int")
    e = {(r.src, r.dst): r for r in bg.build_edges(w).collect()}
    assert e[("A", "B")].amount == 5.0 and e[("A", "B")].date is None and e[("A", "B")].line_count == 2
    v = {r.id: r for r in bg.build_vertices(w).collect()}
    assert v["B"].name == "b2" and v["B"].country == "GBR"


def test_alias_example(spark):
    names = ["Acme Bank N.A.", "Acme Bank, Na", "Acme Bank Ltd", "Acme Bank Limited"]
    v = verts(spark, [(f"id{i}", n, "USA", 1) for i, n in enumerate(names)] + [("x", "Acme Bank Ltd", "GBR", 1),
                                                                              ("y", None, "USA", 1)])
    got = sorted((r.src, r.dst, r.resolution_tier) for r in resolve.alias_edges(v).collect())
    assert got == [("id0", "id1", "smart"), ("id0", "id2", "smart"), ("id1", "id2", "smart")]


def test_merge_redirect_prefers_survivor_edge(spark):
    v = verts(spark, [("a1", "A", "US", 1), ("a2", "A", "US", 1), ("b", "B", "US", 1)])
    e = sent(spark, [("a1", "b"), ("a2", "b"), ("b", "a2")], amount={("a1", "b"): 1, ("a2", "b"): 2, ("b", "a2"): 3})
    kept_v, redirected, _ = resolve.merge_redirect(v, e)
    got = {(r.src, r.dst): r.amount for r in redirected.collect()}
    assert got == {("a1", "b"): 1.0, ("b", "a1"): 3.0}
    assert sorted(r.id for r in kept_v.collect()) == ["a1", "b"]


def test_cycles_example(spark):
    v = verts(spark, [(x, x.lower(), None, 1) for x in "ABCD"])
    e = sent(spark, [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D")], amount=20000)
    got = fp.cycles(v, e).collect()
    assert len(got) == 3 and all(r.hops == 3 and r.total == 60000 and r.mean_hop == 20000 for r in got)
    assert [r.anchor_id for r in got] == ["A", "B", "C"]


def test_affiliate_uturn_example(spark):
    v = verts(spark, [("a", "Acme Ltd", None, 1), ("h", "Hub", None, 1), ("c", "Acme Limited", None, 1),
                      ("d", "Acme Ltd", None, 1)])
    e = sent(spark, [("a", "h"), ("h", "c"), ("h", "d")])
    got = [(r.origin_name, r.via_name, r.return_name, r.walks) for r in fp.affiliate_uturns(v, e).collect()]
    assert got == [("Acme Ltd", "Hub", "Acme Limited", 1)]


def test_sinks_example(spark):
    v = verts(spark, [(x, x, None, 1) for x in ["X", "Y", "s1", "s2", "s3"]])
    e = sent(spark, [("s1", "X"), ("s2", "X"), ("s3", "X"), ("s1", "Y"), ("s2", "Y")])
    d = bg.degrees(v, e)
    r = spark.createDataFrame([(x, 1.0) for x in ["X", "Y", "s1", "s2", "s3"]], "id string, pagerank double")
    assert [x.id for x in fp.sinks(v, d, r).collect()] == ["X"]


def brute_walks(edges, seeds, t, max_hops=3):
    inc = defaultdict(list)
    for i, (a, b) in enumerate(edges):
        inc[a].append((i, b))
        if a != b:
            inc[b].append((i, a))
    out = {}
    for s in seeds:
        stack = [(s, ())]
        while stack:
            v, used = stack.pop()
            for i, o in inc[v]:
                if i in used:
                    continue
                path = used + (i,)
                if o == t:
                    out[(s, len(path))] = out.get((s, len(path)), 0) + 1
                if len(path) < max_hops:
                    stack.append((o, path))
    return out


def test_seed_paths_match_brute_force(spark):
    ids = ["t", "s1", "s2", "s3", "m", "n"]
    edges = [("s1", "t"), ("s1", "m"), ("m", "t"), ("t", "m"), ("s2", "n"), ("n", "m"), ("n", "n"), ("t", "t"),
             ("s1", "s1")]
    v = verts(spark, [(x, x, None, 2 if x.startswith("s") else 1) for x in ids])
    got = {(r.seed_id, r.hops): (r.paths, r.status) for r in
           fp.seed_paths(v, plain(spark, edges), spark.createDataFrame([("t",)], "id string")).collect()}
    want = brute_walks(edges, ["s1", "s2", "s3"], "t")
    assert {k: p for k, (p, s) in got.items() if s == "CONNECTED"} == want
    assert got[("s3", None)] == (0, "NOT CONNECTED")


def test_label_communities_rules(spark):
    v = verts(spark, [("1", "Harbour One", None, 2), ("2", "Harbour Two", None, 1),
                      ("3", "Capital Trust A", None, 2), ("4", "Capital B", None, 1), ("5", "Misc C", None, 2),
                      ("6", None, None, 1)])
    c = nr.first_word_communities(v)
    got = {r.community: (r.label, r.members, r.seeds) for r in nr.label_communities(v, c).collect()}
    assert got["Harbour"] == ("harbour_cluster", 2, 1)
    assert got["Capital"] == ("capital_trust_cluster", 2, 1)
    assert got["Misc"] == ("other_risk_Misc", 1, 1)
    assert got["6"] == (None, 1, 0)


def test_louvain_recovers_planted_cliques(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "abc"]
    edges = [p for grp in groups for p in itertools.combinations(grp, 2)] + [("a5", "b0"), ("b5", "c0")]
    v = verts(spark, [(x, x, None, 1) for grp in groups for x in grp] + [("lone", "lone", None, 1)])
    got = {r.id: r.community for r in ga.louvain(v, plain(spark, edges)).collect()}
    assert [{got[x] for x in grp} for grp in groups] == [{"a0"}, {"b0"}, {"c0"}]
    assert got["lone"] == "lone"


def test_override_tier_is_last(spark):
    v = verts(spark, [("p", "Acme Bank", "US", 1), ("q", "Acme Bank", "US", 1), ("r", "Other", "GB", 1)])
    extra = spark.createDataFrame([("q", "p", "investigative"), ("p", "r", "investigative")],
                                  "src string, dst string, tier string")
    got = sorted((r.src, r.dst, r.resolution_tier) for r in resolve.alias_edges(v, extra=extra).collect())
    assert got == [("p", "q", "investigative"), ("p", "r", "investigative")]


def test_graph_project_orientations(spark):
    v = verts(spark, [("a", "a", None, 1), ("b", "b", None, 1), ("c", "c", None, 1)])
    e = spark.createDataFrame([("a", "b", "SENT_TO"), ("b", "c", "SAME_AS"), ("c", "c", "SAME_AS"), ("a", "z", "SENT_TO")],
                              "src string, dst string, rel string")
    _, arcs = bg.graph_project(v, e, orientations={"SENT_TO": "NATURAL", "SAME_AS": "UNDIRECTED"})
    assert sorted((r.src, r.dst) for r in arcs.collect()) == [("a", "b"), ("b", "c"), ("c", "b"), ("c", "c")]
    assert bg.drop_edges(e).count() == 2


def test_all_starts_of_a_loop_tie(spark):
    # Added as doubles in another order, these amounts differ in the last digit.
    v = verts(spark, [(x, x, None, 1) for x in "ABC"])
    e = sent(spark, [("A", "B"), ("B", "C"), ("C", "A")],
             amount={("A", "B"): 29783.48, ("B", "C"): 93120.22, ("C", "A"): 85412.09})
    got = fp.cycles(v, e).collect()
    assert [(r.anchor_id, r.total) for r in got] == [("A", 208315.79), ("B", 208315.79), ("C", 208315.79)]


def test_largest_loops_through_a_hub_need_few_walks(spark):
    amount = F.round(10001 + F.pmod(F.xxhash64("id"), F.lit(10 ** 8)) / 100, 2)
    spokes = spark.range(10_000).select(F.format_string("b%05d", "id").alias("bank"), amount.alias("x"),
                                        F.round(amount / 3 + 10001, 2).alias("y"))
    e = spokes.selectExpr("bank src", "'hub' dst", "x amount").unionByName(spokes.selectExpr("'hub' src", "bank dst", "y amount"))
    rows = sorted(((r.x, r.y, r.bank) for r in spokes.collect()), reverse=True)[:8]
    want = {}
    for x1, y1, a in rows:  # a → hub → b → hub → a
        for x2, y2, b in rows:
            if a != b:
                want[a, "hub", b, "hub"] = want["hub", b, "hub", a] = round(x1 + y1 + x2 + y2, 2)
    best = sorted(want.items(), key=lambda i: (-i[1], i[0][0], i[0]))[:10]
    got = fp.cycles(spokes.selectExpr("bank id", "bank name"), e).collect()
    assert [(tuple(r.path), r.total) for r in got] == best


def test_redirected_aliases_are_stored_once(spark):
    # Made-up banks: two groups of two, with an alias each way between the groups.
    v = verts(spark, [("1", "A", "US", 1), ("2", "A", "US", 1), ("3", "B", "US", 1), ("4", "B", "US", 1)])
    e = sent(spark, [("1", "3")])
    alias = spark.createDataFrame([("1", "2", "SAME_AS", "strict"), ("1", "4", "SAME_AS", "strict"), ("2", "3", "SAME_AS", "smart"),
                                   ("3", "4", "SAME_AS", "strict")], "src string, dst string, rel string, resolution_tier string")
    _, _, kept = resolve.merge_redirect(v, e, alias)
    assert [(r.src, r.dst) for r in kept.collect()] == [("1", "3")]


def test_outsiders_named_for_a_drawing_are_included(spark):
    v = verts(spark, [("a", "X a", None, 2), ("b", "X b", None, 1), ("o", "O", None, 1), ("p", "P", None, 1)])
    e = sent(spark, [("a", "b"), ("a", "o"), ("a", "p"), ("o", "a")])
    c = nr.first_word_communities(v)
    of = lambda **more: {(r.src, r.dst) for r in nr.community_subgraph(v, c, nr.label_communities(v, c), e, bg.degrees(v, e),
                                                                       **more).collect()}
    assert of() == {("a", "b")} and of(extra_targets=("o",)) == {("a", "b"), ("a", "o")}


def test_betweenness_search_moves_rows_by_source_only(spark, monkeypatch):
    """A small core is searched with one shuffle a round; a large one, joined by vertex, gets the same scores."""
    ring = [(f"v{i}", f"v{j % 12}") for i in range(12) for j in (i + 1, i * 5 + 2)]
    vertices = spark.createDataFrame([(f"v{i}",) for i in range(12)], "id string")
    edges = spark.createDataFrame(ring, "src string, dst string")
    scores = lambda: {r["id"]: round(r["betweenness"], 9) for r in ga.betweenness(vertices, edges).collect()}
    small = scores()
    monkeypatch.setattr(ga, "SMALL_CORE", 0)
    assert scores() == small and max(small.values()) > 0
    state = spark.createDataFrame([(1, 1, 1.0)], "s long, at long, sigma double")
    arcs = spark.createDataFrame([(1, 2, 1.0)], "at long, w long, m double")
    found = ga._follow(state, arcs, True).groupBy("s", "w").sum("sigma")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
