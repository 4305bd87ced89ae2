"""Joint analyses over groups and over time, against hand-worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import accounts, wire_rules
from ledgerlens.operators.graph_algorithms import connected_components
from ledgerlens.operators.resolve import star_links
from ledgerlens.plans import bank, cases, payments
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.wires import risk_at_date
from test_graph import brute_pagerank


def groups_of(ids, pairs) -> dict:
    """Each id's smallest reachable id."""
    of = {i: i for i in ids}

    def top(x):
        while of[x] != x:
            x = of[x]
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        of[b] = a
    return {i: top(i) for i in ids}


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


# --- a saved model over time ---------------------------------------------------------


# --- the watch list on a date ----------------------------------------------------------

def test_a_listing_counts_from_its_day_on(spark):
    day = dt.date(2014, 8, 13)
    wires = spark.createDataFrame(
        [(1, day - dt.timedelta(1), "AAA", "ZZZ", 2, 1, 2), (2, day, "AAA", "ZZZ", 2, 1, 2), (3, None, "AAA", None, 2, 1, 2),
         (4, day, "BBB", "AAA", 3, 2, 3), (5, day, None, None, 1, 1, 1)],
        "row_id long, begin_date date, originator_iso string, beneficiary_iso string, originator_risk int, "
        "beneficiary_risk int, combined_risk int")
    listed = spark.createDataFrame([(" aaa", 2, day), ("BBB", 3, day + dt.timedelta(1)), ("BBB", 2, day - dt.timedelta(9))],
                                   "code string, tier int, listed_on date")
    got = {r["row_id"]: (r["originator_risk"], r["beneficiary_risk"], r["combined_risk"], r["hindsight"])
           for r in risk_at_date(wires, listed).collect()}
    assert got == {1: (1, 1, 1, True), 2: (2, 1, 2, False), 3: (2, 1, 2, False), 4: (2, 2, 2, True), 5: (1, 1, 1, False)}


# --- influence by quarter --------------------------------------------------------------

def test_influence_equals_a_pagerank_of_each_quarter(spark, small):
    vertices = {r["id"]: r for r in read_table(spark, small, "case_vertices").collect()}
    edges = [(r["src"], r["dst"]) for r in read_table(spark, small, "case_edges").collect()
             if r["rel"] in ("KNOWS", "KNOWS_PHONE", "KNOWS_SN", "PARTY_TO", "OCCURRED_AT")]
    quarter = lambda t: dt.date(t.year, t.month - (t.month - 1) % 3, 1)
    quarters = sorted({quarter(v["crime_time"]) for v in vertices.values() if v["label"] == "Crime" and v["crime_time"]})
    got = defaultdict(dict)
    for r in cases.influence_trend(spark, small).collect():
        got[r["quarter"]][r["id"]] = (r["pagerank"], r["growth"])
    assert sorted(got) == quarters
    before = {}
    for q in quarters:
        inside = {i for i, v in vertices.items() if v["label"] in ("Person", "Location")
                  or v["label"] == "Crime" and v["crime_time"] and quarter(v["crime_time"]) == q}
        arcs = [a for s, d in edges if s in inside and d in inside for a in {(s, d), (d, s)}]
        want = brute_pagerank(list(inside), arcs)
        persons = {i for i in inside if vertices[i]["label"] == "Person"}
        assert set(got[q]) == persons
        linked = {a for arc in arcs for a in arc}
        for i in persons:
            rank, growth = got[q][i]
            assert abs(rank - want[i]) < 1e-9 and (i in linked or rank == 0.15)
            assert growth is None if not before else abs(growth - want[i] / before[i]) < 1e-9
        before = want


# --- records of one person -------------------------------------------------------------

def test_persons_with_a_name_and_a_contact_in_common_are_one(spark, tmp_path, small):
    # Made-up persons: the first two Anns share a phone, the second and third an address; the fourth shares neither.
    names = {"p1": "Ann", "p2": "Ann", "p3": "Ann", "p4": "Ann", "p5": "Bo", "p6": None, "p7": None}
    vertices = read_table(spark, small, "case_vertices").limit(0)
    rows = [(i, "Person", n, "Lee") + (None,) * 8 for i, n in names.items()]
    rows += [(i, label) + (None,) * 10 for i, label in (("t", "Phone"), ("a", "Location"))]
    spark.createDataFrame(rows, vertices.schema).write.parquet(f"{tmp_path}/case_vertices.parquet")
    links = [("p1", "t", "HAS_PHONE"), ("p2", "t", "HAS_PHONE"), ("p2", "t", "HAS_PHONE"), ("p5", "t", "HAS_PHONE"),
             ("p6", "t", "HAS_PHONE"), ("p7", "t", "HAS_PHONE"), ("p2", "a", "CURRENT_ADDRESS"), ("p3", "a", "CURRENT_ADDRESS"),
             ("p4", "a", "HAS_EMAIL")]
    spark.createDataFrame([(str(i), s, d, r, None) for i, (s, d, r) in enumerate(links)],
                          read_table(spark, small, "case_edges").schema).write.parquet(f"{tmp_path}/case_edges.parquet")
    got = {r["id"]: (r["identity"], r["records"]) for r in cases.person_resolution(spark, str(tmp_path)).collect()}
    assert got == {**{i: ("p1", 3) for i in ("p1", "p2", "p3")}, **{i: (i, 1) for i in ("p4", "p5", "p6", "p7")}}


def test_links_of_a_shared_contact_grow_with_its_persons(spark):
    rows = spark.range(10_000).select(F.format_string("p%05d", "id").alias("id"), F.lit("t").alias("phone"))
    links = star_links(rows.unionByName(rows), ["phone"])
    assert links.count() == 2 * 9_999 and links.select("src").distinct().count() == 1
    assert star_links(rows.withColumn("phone", F.lit(None).cast("string")), ["phone"]).count() == 0


# --- banks and their aliases -----------------------------------------------------------

def test_small_transfers_split_over_aliases_are_found(spark):
    # Made-up lines: two aliases send 9,000 each on two days; a third bank sends enough by itself.
    lines = [("a1", "x", 1, 9000.0), ("a1", "x", 9, 9000.0), ("a2", "x", 1, 9000.0), ("a2", "a1", 9, 9000.0),
             ("b", "a1", 1, 9999.99), ("b", "x", 2, 9999.99), ("b", "b", 3, 0.03), ("b", "x", 4, 50_000.5)]
    wires = spark.createDataFrame([(o, b, dt.date(2015, 5, d), a) for o, b, d, a in lines],
                                  "originator_bank_id string, beneficiary_bank_id string, begin_date date, amount_transactions double")
    entities = spark.createDataFrame([("a1", "a1"), ("a2", "a1"), ("b", "b"), ("x", "x")], "id string, entity string")
    got = {r["entity"]: tuple(r)[1:] for r in wire_rules.entity_flows(wires, entities).collect()}
    d = Decimal
    assert got == {"a1": (2, d("27000.00"), d("9999.99"), d("9000.00"), d("36000.00"), True),
                   "b": (1, d("70000.48"), d("0.00"), d("0.03"), d("20000.01"), False),
                   "x": (1, d("0.00"), d("87000.49"), d("0.00"), None, False)}


def test_entities_follow_alias_chains_and_sums_agree(spark, small):
    g = bank.BankGraph(spark, small)
    ids = [r["id"] for r in g.vertices.collect()]
    want = groups_of(ids, [(r["src"], r["dst"]) for r in g.aliases.collect()])
    rows = {r["entity"]: r for r in bank.resolved_entities(spark, small).collect()}
    assert {e: r["members"] for e, r in rows.items()} == {e: list(want.values()).count(e) for e in set(want.values())}
    total = g.wires.agg(F.sum(F.col("amount_transactions").cast("decimal(18,2)"))).first()[0]
    sent, received, internal = (sum(r[c] for r in rows.values()) for c in ("sent", "received", "internal"))
    assert sent == received and sent + internal == total
    own = {r["originator_bank_id"] for r in bank.structuring(spark, small).collect()}
    for e, r in rows.items():
        assert r["hidden"] == (r["peak_30d"] is not None and r["peak_30d"] > 20000 and not any(want[b] == e for b in own))


# --- rings of accounts -----------------------------------------------------------------

def test_alerts_join_accounts_into_rings(spark):
    # Made-up alerts: A and B pay R, R pays S; C and D stay a pair.
    rows = [(1, "A", "R", Decimal("1.50"), 1), (2, "B", "R", Decimal("2.00"), 0), (3, "R", "S", Decimal("3.00"), 1),
            (4, "C", "D", Decimal("9.00"), 0)]
    alerts = materialize(spark.createDataFrame(rows, "txn_id long, nameorig string, namedest string, amount decimal(18,2), isfraud int"))
    ids = spark.createDataFrame([(x,) for x in "ABCDRS"], "id string")
    members = materialize(connected_components(ids, alerts.selectExpr("nameorig src", "namedest dst"))
                          .withColumnRenamed("component", "ring"))
    assert [tuple(r) for r in accounts.payment_rings(alerts, members).collect()] == [("A", 4, 3, 2, 3, Decimal("6.50"), 2)]


def test_rings_of_the_ledger(spark, small):
    alerts = payments.mule_alerts(spark, small).collect()
    ring = groups_of({x for r in alerts for x in (r["nameorig"], r["namedest"])}, [(r["nameorig"], r["namedest"]) for r in alerts])
    want = {}
    for name in set(ring.values()):
        mine = [r for r in alerts if ring[r["nameorig"]] == name]
        senders, recipients = {r["nameorig"] for r in mine}, {r["namedest"] for r in mine}
        if len(senders | recipients) >= 3:
            want[name] = (len(senders | recipients), len(senders), len(recipients), len(mine),
                          sum(r["amount"] for r in mine), sum(r["isfraud"] for r in mine))
    assert {r["ring"]: tuple(r)[1:] for r in payments.mule_rings(spark, small).collect()} == want
