"""Wire-report preparation and rules, and case-graph loading and link queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import case_graph as cg
from ledgerlens.operators import wire_rules
from ledgerlens.sources.cases import case_graph_load
from ledgerlens.sources.tables import CASE_EDGE_SCHEMA, CASE_VERTEX_SCHEMA, COUNTRY_RISK_SCHEMA, WIRE_SCHEMA
from ledgerlens.sources.wires import parse_date, prepare_wires


def test_parse_date_layouts(spark):
    texts = ["Mar 05, 2014", " 2014-03-05 ", "03/05/2014", "", "N/A", "Feb 30, 2014", None, "unknown"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    d = dt.date(2014, 3, 5)
    assert got == [d, d, d, None, None, None, None, None]


def wire(i, orig, amount, begin, oiso="USA", biso="USA", ben="B", bcountry="United States", n=1):
    """One wire line; made up for the tests."""
    return (i, i, "f", "Filer", begin, begin, orig, orig.upper(), "x", oiso, ben, ben.upper(), bcountry, biso, n,
            float(amount))


def risk(spark):
    return spark.createDataFrame([("irn", 3, "l", dt.date(2011, 1, 1)), ("VEN ", 2, "l", dt.date(2011, 1, 1)),
                                  ("VEN", 3, "l", dt.date(2011, 1, 1))], COUNTRY_RISK_SCHEMA)


def test_structuring_example(spark):
    rows = [wire(1, "a", 9000, "Jan 01, 2014"), wire(2, "a", 9000, "Jan 15, 2014"), wire(3, "a", 9000, "Jan 31, 2014"),
            wire(4, "a", 10000, "Jan 20, 2014"), wire(5, "a", 9000, "Mar 15, 2014")]
    w = prepare_wires(spark.createDataFrame(rows, WIRE_SCHEMA), risk(spark))
    got = [(r.originator_bank_id, r.peak_30d, r.lines) for r in wire_rules.structuring(w).collect()]
    assert got == [("a", 27000.0, 1)]


def test_structuring_null_dates_are_peers(spark):
    rows = [wire(1, "a", 9000, None), wire(2, "a", 9000, "junk"), wire(3, "a", 9000, "2014-01-01")]
    w = prepare_wires(spark.createDataFrame(rows, WIRE_SCHEMA), risk(spark))
    got = [(r.peak_30d, r.lines) for r in wire_rules.structuring(w).collect()]
    assert got == []
    rows.append(wire(4, "a", 5000, ""))
    w = prepare_wires(spark.createDataFrame(rows, WIRE_SCHEMA), risk(spark))
    assert [(r.peak_30d, r.lines) for r in wire_rules.structuring(w).collect()] == [(23000.0, 3)]


def test_country_tiers_and_defaults(spark):
    rows = [wire(1, "a", 1, "2014-01-01", oiso=" irn", biso="ven", n=None), wire(2, "b", 1, "2014-01-01", oiso=None)]
    w = {r.row_id: r for r in prepare_wires(spark.createDataFrame(rows, WIRE_SCHEMA), risk(spark)).collect()}
    assert (w[1].originator_iso, w[1].originator_risk, w[1].beneficiary_risk, w[1].combined_risk) == ("IRN", 3, 3, 3)
    assert w[1].number_transactions == 1
    assert (w[2].originator_risk, w[2].combined_risk) == (1, 1)


def case_graph(spark):
    """A tiny case graph; made up for the tests."""
    v = [("P", "Person", "Pat", "Lee"), ("A", "Person", "Al", "Lee"), ("B", "Person", "Bo", "Lee"),
         ("X", "Crime", None, None), ("Y", None, None, None)]
    vrows = [(i, lab, n, s, None, None, None, None, None, None, None, None) for i, lab, n, s in v]
    e = [("e1", "P", "A", "KNOWS"), ("e2", "P", "B", "KNOWS"), ("e3", "A", "X", "PARTY_TO"),
         ("e4", "A", "Y", "CALLED"), ("e5", "B", "ZZ", "KNOWS"), ("e6", "P", "P", "KNOWS")]
    erows = [(i, s, d, r, None) for i, s, d, r in e]
    return spark.createDataFrame(vrows, CASE_VERTEX_SCHEMA), spark.createDataFrame(erows, CASE_EDGE_SCHEMA)


def test_case_graph_load_law(spark):
    v, e = case_graph(spark)
    vv, kept, rejected = case_graph_load(v, e)
    assert kept.count() + rejected.count() == e.count()
    assert [(r.edge_id, r.missing) for r in rejected.collect()] == [("e5", "dst")]
    assert vv.filter(F.col("label") == "Unlabeled").count() == 1


def test_neighborhood_density_example(spark):
    vrows = [(x, "Person", x, None, None, None, None, None, None, None, None, None) for x in "PABXY"]
    v = spark.createDataFrame(vrows, CASE_VERTEX_SCHEMA)
    e = spark.createDataFrame([(f"e{i}", s, d, "KNOWS", None) for i, (s, d) in
                               enumerate([("P", "A"), ("P", "B"), ("A", "X"), ("A", "Y")])], CASE_EDGE_SCHEMA)
    got = {r.id: (r.links, float(r.density), r.status) for r in cg.neighborhood_density(v, e).collect()}
    assert got["P"] == (2, 1.0, "High Density")


def test_label_counts_total(spark):
    v, _ = case_graph(spark)
    got = {r.label: r.vertices for r in cg.label_counts(v).collect()}
    assert got == {"Person": 3, "Crime": 1, "Unlabeled": 1, "Total": 5}


def test_connection_profile_self_loop_once(spark):
    v, e = case_graph(spark)
    vv, kept, _ = case_graph_load(v, e)
    got = {(r.neighbour_label, r.rel): r.edges for r in cg.connection_profile(vv, kept, ("P",)).collect()}
    assert got == {("Person", "KNOWS"): 3}


def test_csv_ingest_and_roundtrip(spark, scratch_dir):
    import os

    from ledgerlens.sources.files import csv_ingest, table_roundtrip
    path = os.path.join(scratch_dir, "wires.csv")
    with open(path, "w") as f:
        # Made-up report lines for the test; one name holds a comma and quotes.
        f.write('row_id,originator_bank,amount_transactions\n1,"Acme Bank, ""North"" Branch",10.5\n2,Plain,3\n')
    df = csv_ingest(spark, path)
    rows = df.orderBy("row_id").collect()
    assert rows[0].originator_bank == 'Acme Bank, "North" Branch' and rows[1].amount_transactions == 3.0
    back = table_roundtrip(df, os.path.join(scratch_dir, "t"), limit=1)
    assert back.count() == 1


def test_common_neighbors_pairs_and_names(spark):
    vrows = [(x, "Person", n, None, None, None, None, None, None, None, None, None)
             for x, n in [("a", "A"), ("b", "B"), ("m1", "Sam"), ("m2", "Sam"), ("m3", "Kim")]]
    v = spark.createDataFrame(vrows, CASE_VERTEX_SCHEMA)
    rows = [("e1", "a", "m1", "KNOWS"), ("e2", "m1", "b", "KNOWS_SN"), ("e3", "m2", "a", "FAMILY_REL"),
            ("e4", "b", "m2", "KNOWS"), ("e5", "b", "m2", "KNOWS"), ("e6", "a", "m3", "KNOWS"),
            ("e7", "m3", "b", "CALLED")]
    e = spark.createDataFrame([(i, s, d, r, None) for i, s, d, r in rows], CASE_EDGE_SCHEMA)
    assert [r.name for r in cg.common_neighbors(v, e, "a", "b").collect()] == ["Sam"]
    pairs = sorted((r.id, r.edge_to_a, r.edge_to_b) for r in cg.common_neighbors(v, e, "a", "b", distinct=False)
                   .collect())
    assert pairs == [("m1", "e1", "e2"), ("m2", "e3", "e4"), ("m2", "e3", "e5")]


def test_case_load_keeps_one_row_per_edge_when_a_vertex_id_repeats(spark):
    from ledgerlens.sources.cases import case_graph_load
    from ledgerlens.sources.tables import CASE_EDGE_SCHEMA, CASE_VERTEX_SCHEMA
    vnames = [f.name for f in CASE_VERTEX_SCHEMA.fields]
    vrows = [tuple({"id": i, "label": "Person"}.get(n) for n in vnames) for i in ("a", "a", "b")]
    v = spark.createDataFrame(vrows, CASE_VERTEX_SCHEMA)
    erows = [("e1", "a", "b", "KNOWS", None), ("e2", "a", "z", "KNOWS", None)]
    e = spark.createDataFrame(erows, CASE_EDGE_SCHEMA)
    _, kept, rejected = case_graph_load(v, e)
    assert [r.edge_id for r in kept.collect()] == ["e1"]
    assert [(r.edge_id, r.missing) for r in rejected.collect()] == [("e2", "dst")]
