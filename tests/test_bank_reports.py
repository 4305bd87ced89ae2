"""Bank reports on one small made-up graph, worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.operators import bank_graph as bg
from ledgerlens.operators import flow_patterns as fp
from ledgerlens.operators import network_risk as nr
from ledgerlens.operators import profile, resolve, wire_rules

BANKS = [("h1", "Bank", "Harbour One", "AAA", 2), ("h2", "Bank", "Harbour Two", "BBB", 1),
         ("h3", "Bank", "Harbour One", "CCC", 2), ("c1", "Bank", "Capital Trust", "AAA", 2),
         ("m1", "Bank", "Merchant Bank", "BBB", 1), ("n", "Bank", None, None, 1), ("x", "Bank", "Lone", "AAA", 1)]
TRANSFERS = [("h1", "h2", 50.0), ("h1", "c1", 70.0), ("c1", "m1", 90.0), ("m1", "h1", 20.0), ("h2", "h1", 10.0),
             ("h1", "h1", 5.0)]


@pytest.fixture(scope="module")
def graph(spark):
    v = spark.createDataFrame(BANKS, "id string, label string, name string, country string, fatf_risk int")
    e = spark.createDataFrame([(a, b, "SENT_TO", x, None, f"{a}>{b}") for a, b, x in TRANSFERS],
                              "src string, dst string, rel string, amount double, date date, edge_id string")
    parts = spark.createDataFrame([(i, "c1" if i in ("h1", "h2", "c1", "m1") else i) for i, *_ in BANKS],
                                  "id string, component string")
    return v, e, parts, bg.degrees(v, e)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_names(graph):
    v, _, parts, degrees = graph
    assert sorted(rows(resolve.duplicate_vertices(v, degrees), "id", "group_size", "aliases")) == [("h1", 2, 0), ("h3", 2, 0)]
    assert rows(resolve.match_override(v, parts), "component", "src", "dst", "tier") == [("c1", "c1", "m1", "investigative")]
    assert rows(fp.component_summary(v, parts), "rank", "component", "size", "max_tier", "members") == [
        (1, "c1", 4, 2, ["Capital Trust", "Harbour One", "Harbour Two", "Merchant Bank"])]


def test_flows(graph):
    v, e, parts, degrees = graph
    assert sorted(rows(fp.outbound_flows(v, e, parts), "seed_id", "recipient_id", "component", "amount")) == [
        ("c1", "m1", "c1", 90.0), ("h1", "c1", "c1", 70.0), ("h1", "h1", "c1", 5.0), ("h1", "h2", "c1", 50.0)]
    traced = fp.forward_trace(v, e, degrees)
    paths = [("h1", "c1", "m1", 90.0, 1), ("h1", "h1", "c1", 70.0, 3), ("h1", "h1", "h2", 50.0, 3),
             ("c1", "m1", "h1", 20.0, 1), ("h1", "h2", "h1", 10.0, 1)]
    columns = ["seed_id", "via_id", "next_id", "amount", "via_in_degree"]
    assert rows(traced.orderBy("rank"), *columns) == paths
    assert rows(fp.forward_trace(v, e, degrees, k=2).orderBy("rank"), *columns) == paths[:2]
    pairs = rows(fp.counterparties(e, fp.most_paid(degrees), k=2), "target_id", "in_src", "out_dst")
    assert sorted(pairs) == [("h1", "h2", "c1"), ("h1", "h2", "h2"), ("h1", "m1", "c1"), ("h1", "m1", "h2")]


def test_risk_reports(graph):
    v, e, _, degrees = graph
    risk = nr.propagate_risk(v, e)
    assert sorted(rows(nr.risk_bands(risk), "band", "banks")) == [("HIGH", 5), ("LOW", 2)]
    assert rows(nr.elevated_entities(risk, v).orderBy("rank"), "id", "score", "status") == [
        ("c1", 100, "SEED"), ("h1", 100, "SEED"), ("h3", 100, "SEED"), ("h2", 90, "ELEVATED"), ("m1", 90, "ELEVATED")]
    assert sorted(rows(fp.vertex_search(v, degrees, risk), "id", "in_degree", "risk_score")) == [
        ("h1", 3, 100), ("h2", 1, 90), ("h3", 0, 100)]


def test_communities(spark, graph):
    v, e, _, degrees = graph
    groups = nr.first_word_communities(v)
    labels = nr.label_communities(v, groups)
    ranks = v.selectExpr("id", "1.23455D AS pagerank")
    got = rows(nr.community_profile(v, groups, labels, ranks, degrees), "id", "label", "pagerank", "role")
    assert sorted(got) == [("c1", "capital_trust_cluster", 1.2346, "HIGH-RISK SEED"),
                           ("h1", "harbour_cluster", 1.2346, "HIGH-RISK SEED"),
                           ("h2", "harbour_cluster", 1.2346, "INTERMEDIARY"),
                           ("h3", "harbour_cluster", 1.2346, "HIGH-RISK SEED")]
    inside = nr.community_subgraph(v, groups, labels, e, degrees).orderBy("rank")
    assert rows(inside, "src", "dst", "src_role", "dst_role", "dst_in") == [
        ("h1", "h2", "seed", "intermediary", 1), ("h2", "h1", "intermediary", "seed", 3), ("h1", "h1", "seed", "seed", 3)]


def test_counts(spark, graph):
    v, e, *_ = graph
    assert rows(bg.graph_stats({"bank": (v, e), "none": (v.limit(0), e.limit(0))}), "graph", "vertices", "edges",
                "avg_degree") == [("bank", 7, 6, 6 / 7), ("none", 0, 0, None)]
    assert rows(profile.column_profile({"t": v.select("name", "fatf_risk")}), "column_name", "data_type", "rows",
                "nulls") == [("name", "string", 7, 1), ("fatf_risk", "int", 7, 0)]


def test_structuring_total_of_exactly_the_limit_is_not_reported(spark):
    amounts = [("a", x) for x in (9972.19, 8880.43, 1147.38)] + [("b", x) for x in (9972.19, 8880.43, 1147.39)]
    lines = spark.createDataFrame(amounts, "originator_bank_id string, amount_transactions double").selectExpr(
        "*", "upper(originator_bank_id) AS originator_bank", "DATE'2015-01-05' AS begin_date")
    assert rows(wire_rules.structuring(lines), "originator_bank", "peak_30d", "lines") == [("B", 20000.01, 3)]


def test_recipient_estimates(spark):
    paid = spark.range(40_000).selectExpr("concat('C', id % 20) AS nameorig", "concat('M', id DIV 20) AS namedest")
    few = spark.createDataFrame([("D", "M1"), ("D", "M1"), ("D", "M2")], "nameorig string, namedest string")
    got = dict(rows(profile.approx_recipient_counts(paid.unionByName(few)), "nameorig", "recipients_est"))
    assert got.pop("D") == 2 and len(got) == 20 and all(abs(n - 2000) <= 200 for n in got.values())
