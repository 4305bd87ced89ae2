"""Case-graph jobs: load and validate the graph, profile it, find leads and rank persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import case_graph as cg
from ledgerlens.operators.bank_graph import graph_project, graph_stats as stats
from ledgerlens.operators import graph_algorithms as ga
from ledgerlens.operators.resolve import star_links
from ledgerlens.plans.bank import BankGraph
from ledgerlens.session import fresh_dir, materialize
from ledgerlens.sources.cases import case_graph_load as split_case_graph
from ledgerlens.sources.sinks import write_run_table
from ledgerlens.sources.tables import read_table

# The two well-connected hub persons the link queries look at.
HUB_PERSONS = ("x0000005", "x0000006")


def _graph(spark: SparkSession, folder: str):
    return split_case_graph(read_table(spark, folder, "case_vertices"), read_table(spark, folder, "case_edges"))


def case_graph_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean case graph (vertices, kept edges) and the rejected edges; returns kept edges."""
    v, kept, rejected = _graph(spark, folder)
    root = out_dir or fresh_dir(spark, "case-graph")
    write_run_table(spark, v, "vertices", root)
    write_run_table(spark, rejected, "rejected_edges", root)
    return write_run_table(spark, kept, "edges", root)


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per label with a grand total."""
    return cg.label_counts(read_table(spark, folder, "case_vertices"))


def relationship_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept edges per relationship type."""
    _, kept, _ = _graph(spark, folder)
    return cg.relationship_counts(kept)


def graph_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Which labels each edge type connects, and how often."""
    v, kept, _ = _graph(spark, folder)
    return cg.graph_schema(v, kept)


def case_property_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Populated properties per label."""
    return cg.property_coverage(read_table(spark, folder, "case_vertices"))


def offender_associates(spark: SparkSession, folder: str) -> DataFrame:
    """Crime parties and the associates they reach over phone or social links."""
    v, kept, _ = _graph(spark, folder)
    return cg.offender_associates(v, kept)


def hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The five addresses with the most crimes."""
    v, kept, _ = _graph(spark, folder)
    return cg.hotspots(v, kept)


def top_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten person names with the most crime involvements."""
    v, kept, _ = _graph(spark, folder)
    return cg.top_offenders(v, kept)


def social_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing person-to-person links by type for the top offender names."""
    v, kept, _ = _graph(spark, folder)
    return cg.social_profile(v, kept, cg.top_offenders(v, kept))


def common_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Names of persons socially linked to both hub persons."""
    v, kept, _ = _graph(spark, folder)
    return cg.common_neighbors(v, kept, *HUB_PERSONS)


def neighborhood_density(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: links, onward busyness and status."""
    v, kept, _ = _graph(spark, folder)
    return cg.neighborhood_density(v, kept)


def connection_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How the two hub persons are connected."""
    v, kept, _ = _graph(spark, folder)
    return cg.connection_profile(v, kept, HUB_PERSONS)


def _projection(spark: SparkSession, folder: str, orientation: str = "NATURAL"):
    v, kept, _ = _graph(spark, folder)
    pv, pe = cg.projection(v, kept, orientation)
    return materialize(pv.select("id", "label", "name", "surname"), "case-projection"), \
        materialize(pe.select("edge_id", "src", "dst", "rel"), "case-projection")


def case_centrality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 persons with the highest PageRank on the undirected projection."""
    pv, arcs = _projection(spark, folder, "UNDIRECTED")
    ranks = ga.pagerank(pv, arcs)
    top = cg.centrality_ranking(pv, ranks, "pagerank", k=20, label="Person", extra=("name", "surname"))
    return top.select("rank", "id", "name", "surname", "pagerank")


def case_betweenness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vertices with the highest exact betweenness on the undirected projection."""
    pv, pe = _projection(spark, folder)
    scores = ga.betweenness(pv, pe)
    top = cg.centrality_ranking(pv, scores, "betweenness", k=20)
    return top.select("rank", "id", "label", "name", "betweenness")


def case_communities(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every person's cell by social links and shared crimes, with the cell's main crime type; written as ``cells``.

    A crime is a vertex of its own that joins its parties, so parties are
    never paired with one another.
    """
    v, kept, _ = _graph(spark, folder)
    rels = dict.fromkeys((*cg.SOCIAL_RELS, "PARTY_TO"), "NATURAL")
    pv, pe = graph_project(v, kept, ("Person", "Crime"), rels)
    pv = materialize(pv.select("id", "label", "crime_type"), "case-projection")
    found = ga.louvain(pv, pe).select("id", F.col("community").alias("cell"))
    return write_run_table(spark, cg.cell_profile(pv, materialize(found, "cells")), "cells", out_dir)


def influence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's PageRank in each quarter's case graph, and its growth since the quarter before.

    One run ranks all quarters: a vertex is a (quarter, id) pair.
    """
    v, kept, _ = _graph(spark, folder)
    qv, qe = (materialize(t, "quarterly-graph") for t in cg.quarterly_projection(
        *cg.projection(v, kept, "UNDIRECTED")))
    at = lambda c: F.struct("quarter", F.col(c).alias("id"))
    ranks = ga.pagerank(qv.select(at("id").alias("id")), qe.select(at("src").alias("src"), at("dst").alias("dst")))
    persons = ranks.select("id.*", "pagerank").join(qv.filter("label = 'Person'").select("quarter", "id"), ["quarter", "id"])
    before = F.lag("pagerank").over(Window.partitionBy("id").orderBy("quarter"))
    return persons.select("quarter", "id", "pagerank", (F.col("pagerank") / before).alias("growth"))


def person_resolution(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Person records of one human: equal full names that share a phone or an address; written as ``identities``."""
    v, kept, _ = _graph(spark, folder)
    persons = v.filter("label = 'Person'").select("id", "name", "surname")
    contacts = kept.filter(F.col("rel").isin("HAS_PHONE", "CURRENT_ADDRESS")).select(F.col("src").alias("id"), "rel", "dst")
    links = star_links(persons.join(contacts, "id"), ["rel", "dst", "name", "surname"])
    found = materialize(ga.connected_components(persons, links).withColumnRenamed("component", "identity"), "identities")
    sizes = materialize(found.groupBy("identity").agg(F.count(F.lit(1)).alias("records")), "identity-sizes")
    return write_run_table(spark, found.join(sizes, "identity").select("id", "identity", "records"), "identities", out_dir)


def _case_graph_stats(spark: SparkSession, folder: str):
    """(vertices, kept edges) of the case graph."""
    v, kept, _ = _graph(spark, folder)
    return v, kept


def graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex and edge counts and edges per vertex for the bank graph and the case graph."""
    g = BankGraph(spark, folder)
    return stats({"bank": (g.vertices, g.all_edges), "case": _case_graph_stats(spark, folder)})


# --- the same results in SQL over the raw case tables ------------------------------

CASE_CTE = """WITH v AS (SELECT id, coalesce(label, 'Unlabeled') AS label, name, surname, address, crime_type
           FROM case_vertices),
e AS (SELECT e.* FROM case_edges e WHERE e.src IN (SELECT id FROM case_vertices)
                                     AND e.dst IN (SELECT id FROM case_vertices))
"""

LABEL_COUNTS_SQL = CASE_CTE + """
SELECT label, count(*) AS vertices FROM v GROUP BY label
UNION ALL SELECT 'Total', count(*) FROM v"""

RELATIONSHIP_COUNTS_SQL = CASE_CTE + "SELECT rel, count(*) AS edges FROM e GROUP BY rel"

GRAPH_SCHEMA_SQL = CASE_CTE + """
SELECT a.label AS src_label, e.rel, b.label AS dst_label, count(*) AS edges
FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst GROUP BY 1, 2, 3"""

HOTSPOTS_SQL = CASE_CTE + """,
g AS (SELECT b.address, count(*) AS crimes FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
      WHERE e.rel = 'OCCURRED_AT' AND a.label = 'Crime' AND b.label = 'Location' GROUP BY b.address)
SELECT (row_number() OVER (ORDER BY crimes DESC, address NULLS LAST))::INT AS rank, address, crimes
FROM g ORDER BY rank LIMIT 5"""

TOP_OFFENDERS_SQL = CASE_CTE + """,
g AS (SELECT a.name, a.surname, count(*) AS crimes FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
      WHERE e.rel = 'PARTY_TO' AND a.label = 'Person' AND b.label = 'Crime' GROUP BY a.name, a.surname)
SELECT (row_number() OVER (ORDER BY crimes DESC, name NULLS LAST, surname NULLS LAST))::INT AS rank, name, surname,
       crimes FROM g ORDER BY rank LIMIT 10"""

OFFENDER_ASSOCIATES_SQL = CASE_CTE + """
SELECT p.edge_id AS party_edge_id, l.edge_id AS link_edge_id, c.crime_type, o.id AS offender_id,
       o.name AS offender_name, l.rel, a.id AS associate_id, a.name AS associate_name
FROM e p JOIN v o ON o.id = p.src JOIN v c ON c.id = p.dst
JOIN e l ON l.src = p.src JOIN v a ON a.id = l.dst
WHERE p.rel = 'PARTY_TO' AND o.label = 'Person' AND c.label = 'Crime'
  AND l.rel IN ('KNOWS_PHONE', 'KNOWS_SN') AND a.label = 'Person'"""

CONNECTION_PROFILE_SQL = CASE_CTE + """,
i AS (SELECT edge_id, rel, dst AS n FROM e WHERE src IN ('x0000005', 'x0000006')
      UNION ALL
      SELECT edge_id, rel, src FROM e WHERE dst IN ('x0000005', 'x0000006')
        AND NOT (src IN ('x0000005', 'x0000006') AND src = dst))
SELECT v.label AS neighbour_label, i.rel, count(*) AS edges FROM i JOIN v ON v.id = i.n GROUP BY 1, 2"""

COMMON_NEIGHBORS_SQL = CASE_CTE + """,
s AS (SELECT edge_id, src AS hub, dst AS m FROM e WHERE rel IN ('KNOWS', 'KNOWS_PHONE', 'KNOWS_SN', 'FAMILY_REL')
      UNION ALL
      SELECT edge_id, dst, src FROM e WHERE rel IN ('KNOWS', 'KNOWS_PHONE', 'KNOWS_SN', 'FAMILY_REL'))
SELECT DISTINCT v.name FROM s a JOIN s b ON a.m = b.m AND a.edge_id <> b.edge_id
JOIN v ON v.id = a.m AND v.label = 'Person'
WHERE a.hub = 'x0000005' AND b.hub = 'x0000006'"""

NEIGHBORHOOD_DENSITY_SQL = CASE_CTE + """,
ends AS (SELECT edge_id, rel, src AS v, dst AS n FROM e
         UNION ALL SELECT edge_id, rel, dst, src FROM e WHERE src <> dst),
deg AS (SELECT v AS n, count(*) AS deg FROM ends GROUP BY v),
l AS (SELECT ends.v, count(*) AS links, sum(deg.deg - 1) AS onward FROM ends JOIN deg USING (n)
      JOIN v p ON p.id = ends.v AND p.label = 'Person'
      WHERE ends.rel IN ('KNOWS', 'KNOWS_PHONE', 'KNOWS_SN', 'PARTY_TO') GROUP BY ends.v)
SELECT l.v AS id, p.name, l.links, round(l.onward::DECIMAL(20,0) / l.links, 2)::DECIMAL(10,2) AS density,
       CASE WHEN round(l.onward::DECIMAL(20,0) / l.links, 2) > 15 THEN 'Strategic Hub'
            WHEN l.links > 5 THEN 'High Activity' ELSE 'High Density' END AS status
FROM l JOIN v p ON p.id = l.v WHERE l.onward > 0"""

CASE_GRAPH_LOAD_SQL = CASE_CTE + "SELECT edge_id, src, dst, rel, detail FROM e"

CASE_PROPERTY_COVERAGE_SQL = """
WITH v AS (SELECT coalesce(label, 'Unlabeled') AS label, * EXCLUDE (id, label) FROM case_vertices),
g AS (SELECT label, count(*) AS vertices, count(name) AS name, count(surname) AS surname, count(address) AS address,
             count(postcode) AS postcode, count(crime_type) AS crime_type, count(last_outcome) AS last_outcome,
             count(phone_no) AS phone_no, count(email) AS email, count(plate) AS plate, count(crime_time) AS crime_time
      FROM v GROUP BY label)
SELECT label, property, vertices, filled FROM (
  UNPIVOT g ON name, surname, address, postcode, crime_type, last_outcome, phone_no, email, plate, crime_time
  INTO NAME property VALUE filled) WHERE filled > 0"""

SOCIAL_PROFILE_SQL = CASE_CTE + """,
t AS (SELECT a.name, a.surname, count(*) AS crimes FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
      WHERE e.rel = 'PARTY_TO' AND a.label = 'Person' AND b.label = 'Crime' GROUP BY a.name, a.surname
      ORDER BY crimes DESC, name NULLS LAST, surname NULLS LAST LIMIT 10)
SELECT a.name, a.surname, e.rel, count(*) AS links
FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
JOIN t ON t.name IS NOT DISTINCT FROM a.name AND t.surname IS NOT DISTINCT FROM a.surname
WHERE a.label = 'Person' AND b.label = 'Person' GROUP BY a.name, a.surname, e.rel"""
