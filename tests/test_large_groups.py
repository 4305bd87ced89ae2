"""Work is dealt to many tasks, and large tables never pass through the driver."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import bank_graph, case_graph, network_risk, resolve
from ledgerlens.operators import graph_algorithms as ga
from ledgerlens.plans import bank
from ledgerlens.session import materialize
from ledgerlens.sources.cases import case_graph_load
from ledgerlens.sources.tables import CASE_EDGE_SCHEMA, CASE_VERTEX_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_one_component_are_found_by_many_tasks(spark):
    banks = materialize(spark.range(300).select(F.format_string("b%04d", "id").alias("id"), F.lit("Capital Bank").alias("name"),
                                                F.lit("b0000").alias("component")))
    pairs = materialize(resolve.match_override(banks, banks).withColumn("task", F.spark_partition_id()))
    assert pairs.select("src", "dst").distinct().count() == pairs.count() == 300 * 299 // 2
    assert pairs.filter("src >= dst").isEmpty() and pairs.select("task").distinct().count() > 16


def test_case_graph_joins_do_not_broadcast(spark):
    vertices = materialize(spark.createDataFrame([(f"x{i}", "Person", *[None] * 10) for i in range(9)], CASE_VERTEX_SCHEMA))
    edges = materialize(spark.createDataFrame([(f"e{i}", f"x{i}", f"x{i + 1}", "KNOWS_PHONE", None) for i in range(9)],
                                              CASE_EDGE_SCHEMA))
    v, kept, rejected = case_graph_load(vertices, edges)
    assert kept.count() == 8 and [r["missing"] for r in rejected.collect()] == ["dst"]
    tables = [kept, rejected, case_graph.graph_schema(v, kept), case_graph.offender_associates(v, kept),
              case_graph.neighborhood_density(v, kept), case_graph.projection(v, kept)[1]]
    assert not [t for t in tables if "Broadcast" in plan(t)]


def test_graph_merges_do_not_broadcast(spark):
    vertices = materialize(spark.sql("SELECT string(id) AS id FROM range(5)"))
    edges = materialize(spark.sql("SELECT string(id) AS src, string(id + 1) AS dst FROM range(4)"))
    assert not [t for t in bank_graph.graph_upsert(vertices, edges, vertices, edges) if "Broadcast" in plan(t)]


def test_tables_of_graph_rounds_do_not_broadcast(spark):
    arcs = materialize(spark.sql("SELECT id AS src, (id + 1) % 9 AS dst FROM range(9)"))
    state = ga._cut(spark.range(9))
    assert "Broadcast" not in plan(arcs.join(state.select(F.col("id").alias("src")), "src"))


def test_joins_with_stored_bank_tables_do_not_broadcast(spark):
    banks = spark.sql("SELECT string(id) AS id, int(1 + id % 3) AS fatf_risk FROM range(9)")
    edges = materialize(spark.sql("SELECT string(id) AS src, string(id + 1) AS dst FROM range(8)"))
    kept = bank._keep(banks)
    assert "Broadcast" not in plan(edges.join(kept.select(F.col("id").alias("src")), "src"))
    risk = network_risk.propagate_risk(materialize(banks), edges)
    assert "Broadcast" not in plan(risk) and risk.count() == 9
