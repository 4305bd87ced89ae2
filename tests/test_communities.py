"""Communities end at a true optimum, and groupings are measured by the definition of modularity."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

from ledgerlens.operators import graph_algorithms as ga
from ledgerlens.plans import bank, cases
from ledgerlens.sources.tables import read_table


def modularity(edges, of) -> float:
    m, inside, degree = len(edges), Counter(), Counter()
    for a, b in edges:
        degree[of[a]] += 1
        degree[of[b]] += 1
        inside[of[a]] += of[a] == of[b]
    return sum(inside[c] / m - (d / 2 / m) ** 2 for c, d in degree.items())


def tables(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(edges, "src string, dst string")


def test_two_triangles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "f"), ("f", "d"), ("c", "d")]
    v, e = tables(spark, "abcdefg", edges)
    rows = ga.louvain(v, e).collect()
    assert {r["id"]: r["community"] for r in rows} == dict(zip("abcdefg", "aaadddg", strict=True))
    assert abs(rows[0]["modularity"] - 5 / 14) < 1e-12
    row = ga.grouping_quality(e, ga.louvain(v, e).select("id", "community")).first()
    assert abs(row["modularity"] - 5 / 14) < 1e-12
    assert (row["members"], row["communities"], row["singletons"], row["median_size"], row["largest"]) == (7, 3, 1, 3.0, 3)
    assert ga.grouping_quality(e.limit(0), v.selectExpr("id", "id community")).first()["modularity"] is None


def test_no_move_and_no_merge_raises_modularity(spark):
    draw = random.Random(6)
    ids = [f"n{i:03d}" for i in range(120)]
    edges = [(a, b) for a, b in itertools.product(ids, ids) if a <= b and draw.random() < (0.3 if a[:3] == b[:3] else 0.02)]
    edges += [("n000", x) for x in ids] + edges[:20]  # a hub, self-loops and parallel edges
    v, e = tables(spark, ids, edges)
    rows = ga.louvain(v, e).collect()
    of = {r["id"]: r["community"] for r in rows}
    best = modularity(edges, of)
    assert abs(best - rows[0]["modularity"]) < 1e-9 and all(c == min(i for i in ids if of[i] == c) for c in set(of.values()))
    groups = sorted(set(of.values()))
    for i in ids:
        assert all(modularity(edges, {**of, i: c}) <= best + 1e-12 for c in groups)
    for a, b in itertools.combinations(groups, 2):
        assert modularity(edges, {i: a if c == b else c for i, c in of.items()}) <= best + 1e-12


def test_groupings_of_the_bank_graph(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    g = bank.BankGraph(spark, folder)
    edges = [(r["src"], r["dst"]) for r in g.all_edges.collect()]
    rows = {r["method"]: r for r in bank.louvain_quality(spark, folder).collect()}
    for method, groups in (("component", g.components), ("first_word", g.communities)):
        of = {r[0]: r[1] for r in groups.collect()}
        sizes = Counter(of.values())
        assert abs(rows[method]["modularity"] - modularity(edges, of)) < 1e-9
        assert (rows[method]["communities"], rows[method]["largest"]) == (len(sizes), max(sizes.values()))
    assert rows["louvain"]["modularity"] >= rows["component"]["modularity"]


def test_planted_cells_and_their_crimes(spark, tmp_path):
    # Made-up case graph: two gangs that meet at their own crimes, joined by one acquaintance, and a loner.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = read_table(spark, folder, "case_vertices").schema
    gangs = {g: [f"{g}{i}" for i in range(6)] for g in "ab"}
    crimes = {("a", 0): "Theft", ("a", 1): " theft ", ("a", 2): "Fraud", ("b", 0): "Arson", ("b", 1): "Fraud"}
    rows = [{"id": p, "label": "Person"} for g in gangs.values() for p in g] + [{"id": "z", "label": "Person"}]
    rows += [{"id": f"x{g}{i}", "label": "Crime", "crime_type": t} for (g, i), t in crimes.items()]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{tmp_path}/case_vertices.parquet")
    links = [(p, f"x{g}{i}", "PARTY_TO") for g, i in crimes for p in gangs[g]] + [("a0", "b0", "KNOWS"), ("z", "nowhere", "KNOWS")]
    spark.createDataFrame([(str(i), *link, None) for i, link in enumerate(links)],
                          read_table(spark, folder, "case_edges").schema).write.parquet(f"{tmp_path}/case_edges.parquet")
    got = {r["id"]: tuple(r)[1:] for r in cases.case_communities(spark, str(tmp_path)).collect()}
    assert got == {**dict.fromkeys(gangs["a"], ("a0", 6, 3, "THEFT", 2)), **dict.fromkeys(gangs["b"], ("b0", 6, 2, "ARSON", 1)),
                   "z": ("z", 1, 0, None, None)}
