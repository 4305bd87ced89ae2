"""Wire-report and bank-graph jobs.

``BankGraph`` builds the graph once per job from the curated wire reports
(vertices, SENT_TO edges, SAME_AS alias edges) and derives degrees,
components, PageRank and network risk on demand, persisting each so a job
that needs several of them computes each once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import bank_graph as bg
from ledgerlens.operators import flow_patterns as fp
from ledgerlens.operators import graph_algorithms as ga
from ledgerlens.operators import network_risk as nr
from ledgerlens.operators import resolve, wire_rules
from ledgerlens.operators.accounts import top_k
from ledgerlens.session import fresh_dir, list_folder, materialize, shuffled
from ledgerlens.sources.connections import connections_load
from ledgerlens.sources.sinks import current_table, write_run_table
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.wires import CURATED_WIRE_COLUMNS, prepare_wires, risk_at_date as retier
from ledgerlens.sources.wires import wire_ingest as curate_wires


def _keep(df: DataFrame) -> DataFrame:
    """``df`` stored once for all that read it; joins with it shuffle, as a table of all banks is no small one."""
    return shuffled(materialize(df, "bank-graph"))


class BankGraph:
    """The bank graph of one folder of wire reports, with derived vertex tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def wires(self) -> DataFrame:
        """The prepared wire lines, not stored: each report scans only the columns that it needs."""
        raw = read_table(self.spark, self.folder, "wire_reports")
        return prepare_wires(raw, read_table(self.spark, self.folder, "country_risk"))

    @cached_property
    def vertices(self) -> DataFrame:
        return _keep(bg.build_vertices(self.wires))

    @cached_property
    def sent(self) -> DataFrame:
        return _keep(bg.build_edges(self.wires))

    @cached_property
    def aliases(self) -> DataFrame:
        return _keep(resolve.alias_edges(self.vertices))

    @cached_property
    def all_edges(self) -> DataFrame:
        """SENT_TO and SAME_AS edges together as (src, dst, rel, edge_id)."""
        cols = ["src", "dst", "rel", "edge_id"]
        return self.sent.select(*cols).unionByName(self.aliases.select(*cols))

    @cached_property
    def degrees(self) -> DataFrame:
        return _keep(bg.degrees(self.vertices, self.sent, self.aliases))

    @cached_property
    def components(self) -> DataFrame:
        return _keep(ga.connected_components(self.vertices, self.all_edges))

    @cached_property
    def pagerank(self) -> DataFrame:
        arcs = self.sent.select("src", "dst").unionByName(self.aliases.select("src", "dst")).unionByName(
            self.aliases.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        return _keep(ga.pagerank(self.vertices, arcs))

    @cached_property
    def risk(self) -> DataFrame:
        return _keep(nr.propagate_risk(self.vertices, self.all_edges))

    @cached_property
    def communities(self) -> DataFrame:
        return _keep(nr.first_word_communities(self.vertices))

    @cached_property
    def community_labels(self) -> DataFrame:
        return _keep(nr.label_communities(self.vertices, self.communities))


# --- wire reports ------------------------------------------------------------

def wire_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Curated wire table: parsed dates, risk tiers, filled counts; written to a new table folder."""
    raw = read_table(spark, folder, "wire_reports")
    curated = curate_wires(raw, read_table(spark, folder, "country_risk"))
    return write_run_table(spark, curated, "wires", out_dir)


def risk_at_date(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every wire line with the country tiers in force on its date; writes the whole lines as table ``wires_at_date``."""
    lines = retier(BankGraph(spark, folder).wires, read_table(spark, folder, "country_risk"))
    table = write_run_table(spark, lines.select(*CURATED_WIRE_COLUMNS, "hindsight"), "wires_at_date", out_dir)
    return table.select("row_id", "begin_date", "originator_risk", "beneficiary_risk", "combined_risk", "hindsight")


def wire_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Date range, distinct senders and receivers, value and risky lines."""
    return wire_rules.wire_summary(BankGraph(spark, folder).wires)


def risk_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Wire lines per originator country tier."""
    return wire_rules.risk_tier_counts(BankGraph(spark, folder).wires)


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Wire lines per calendar month of the begin date."""
    return wire_rules.monthly_counts(BankGraph(spark, folder).wires)


def top_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent country corridors."""
    return wire_rules.top_corridors(BankGraph(spark, folder).wires)


def structuring(spark: SparkSession, folder: str) -> DataFrame:
    """Banks whose sub-10,000 transfers exceed 20,000 within a trailing 30 days."""
    return wire_rules.structuring(BankGraph(spark, folder).wires)


def jurisdiction_hopping(spark: SparkSession, folder: str) -> DataFrame:
    """Banks paying into ≥ 3 countries with a risky recipient country."""
    return wire_rules.jurisdiction_hopping(BankGraph(spark, folder).wires)


# --- graph construction and profiles -------------------------------------------

def bank_graph_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the bank vertex and SENT_TO edge tables; returns the vertex table."""
    g = BankGraph(spark, folder)
    root = out_dir or fresh_dir(spark, "bank-graph")
    v = write_run_table(spark, g.vertices, "vertices", root)
    write_run_table(spark, g.sent, "sent_to", root)
    return v


def merge_wires(spark: SparkSession, wires: DataFrame, graph_dir: str) -> DataFrame:
    """Merge new prepared wire lines into the bank graph that ``bank_graph_build`` stored in ``graph_dir``.

    A bank or ordered pair in the new lines replaces the stored one; merging
    the same lines again changes nothing.  Returns the stored transfers.
    """
    stored = [current_table(spark, f"{graph_dir}/{t}") for t in ("vertices", "sent_to")]
    vertices, edges = bg.graph_upsert(*stored, _keep(bg.build_vertices(wires)), _keep(bg.build_edges(wires)))
    write_run_table(spark, vertices, "vertices", graph_dir)
    return write_run_table(spark, edges, "sent_to", graph_dir)


def bank_transfer_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One SENT_TO edge per ordered bank pair with the last line's values."""
    return BankGraph(spark, folder).sent


def alias_resolution(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """SAME_AS alias edges between same-country banks with matching names, written beside the transfer edges."""
    g = BankGraph(spark, folder)
    root = out_dir or fresh_dir(spark, "bank-graph")
    write_run_table(spark, g.sent, "sent_to", root)
    return write_run_table(spark, resolve.alias_edges(g.vertices), "same_as", root).select(
        "src", "dst", "rel", "resolution_tier")


def alias_rebuild(spark: SparkSession, folder: str, out_dir: str | None = None,
                  needles: tuple[str, ...] = ("Capital", "Merchant")) -> DataFrame:
    """Drop the stored graph's aliases and resolve them again, with an investigator's overrides across countries.

    The graph is table ``edges`` of ``out_dir``, all of whose columns and
    transfers stay; where there is none yet, one with the aliases of
    ``alias_resolution`` is stored first.  Overrides pair banks of one name
    family whose names hold a word of ``needles``.
    """
    g = BankGraph(spark, folder)
    root = out_dir or fresh_dir(spark, "bank-graph")
    if not list_folder(spark, f"{root}/edges"):
        write_run_table(spark, g.sent.unionByName(g.aliases, allowMissingColumns=True), "edges", root)
    kept = bg.drop_edges(current_table(spark, f"{root}/edges"), "SAME_AS")
    overrides = resolve.match_override(g.vertices, g.communities.withColumnRenamed("community", "component"), needles)
    edges = kept.unionByName(resolve.alias_edges(g.vertices, extra=overrides), allowMissingColumns=True)
    return write_run_table(spark, edges, "edges", root).filter(F.col("rel") == "SAME_AS").select(
        "src", "dst", "rel", "resolution_tier")


def resolved_entities(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Money flows and hidden structuring of banks taken together with their aliases; writes table ``bank_entities``."""
    g = BankGraph(spark, folder)
    groups = ga.connected_components(g.vertices, resolve.alias_links(g.vertices)).withColumnRenamed("component", "entity")
    return wire_rules.entity_flows(g.wires, write_run_table(spark, groups, "bank_entities", out_dir))


def community_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Where money leaves the labelled communities: each outside bank that their members pay."""
    g = BankGraph(spark, folder)
    return nr.community_exits(g.vertices, g.communities, g.community_labels, g.sent, g.degrees)


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer in- and out-degree and alias links per bank."""
    return BankGraph(spark, folder).degrees


def edge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean amount and top risk weight of the transfer edges."""
    return bg.edge_audit(BankGraph(spark, folder).sent)


def duplicate_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Bank vertices sharing exactly the same name."""
    g = BankGraph(spark, folder)
    return resolve.duplicate_vertices(g.vertices, g.degrees)


def merge_combine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fused groups of identically named banks; writes them beside all other banks, and the transfers between survivors."""
    g = BankGraph(spark, folder)
    banks, edges = resolve.merge_combine(g.vertices, g.sent)
    root = out_dir or fresh_dir(spark, "fused-banks")
    write_run_table(spark, edges, "sent_to", root)
    return write_run_table(spark, banks, "vertices", root).filter(F.size("merged_ids") > 1)


def merge_redirect(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """SENT_TO edges after collapsing same-name, same-country banks onto one survivor; writes the reduced graph."""
    g = BankGraph(spark, folder)
    vertices, edges, aliases = resolve.merge_redirect(g.vertices, g.sent, g.aliases)
    root = out_dir or fresh_dir(spark, "merged-banks")
    write_run_table(spark, vertices, "vertices", root)
    write_run_table(spark, aliases, "same_as", root)
    return write_run_table(spark, edges, "sent_to", root).select("src", "dst", "amount", "date", "risk_weight")


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weak components over transfers and aliases, named by their smallest id."""
    return BankGraph(spark, folder).components


def component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest components with size, top tier and member names."""
    g = BankGraph(spark, folder)
    return fp.component_summary(g.vertices, g.components)


def match_override(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs in one component whose names both contain a watched word."""
    g = BankGraph(spark, folder)
    return resolve.match_override(g.vertices, g.components)


def bank_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank over directed transfers and two-way alias links."""
    return BankGraph(spark, folder).pagerank


def bank_influence_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most influential banks by PageRank, with country, tier and component."""
    g = BankGraph(spark, folder)
    rounded = F.round(F.col("pagerank").cast("decimal(38,12)"), 4).cast("double")
    top = top_k(g.pagerank.select("id", rounded.alias("pagerank")), k, [F.desc("pagerank"), F.asc("id")])
    return (top.join(g.vertices, "id").join(g.components, "id")
            .select("rank", "id", "name", "country", "fatf_risk", "pagerank", "component"))


def sampled_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness estimated from 64 hash-chosen source banks, scaled to all banks."""
    g = BankGraph(spark, folder)
    return ga.sampled_betweenness(g.vertices, g.all_edges, samples=64)


def bank_network_risk(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Two-hop watch-list risk and band for every bank; written as table ``bank_risk``."""
    g = BankGraph(spark, folder)
    return write_run_table(spark, nr.propagate_risk(g.vertices, g.all_edges), "bank_risk", out_dir)


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Banks per network risk band."""
    return nr.risk_bands(BankGraph(spark, folder).risk)


def elevated_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-risk banks scoring ≥ 50."""
    g = BankGraph(spark, folder)
    return nr.elevated_entities(g.risk, g.vertices)


def vertex_search(spark: SparkSession, folder: str) -> DataFrame:
    """Banks named like 'Harbour' with degrees and network risk."""
    g = BankGraph(spark, folder)
    return fp.vertex_search(g.vertices, g.degrees, g.risk, needle="Harbour")


def louvain_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Modularity communities over transfers and aliases, named by their smallest bank id."""
    g = BankGraph(spark, folder)
    return ga.louvain(g.vertices, g.all_edges)


def louvain_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Louvain communities, connected components and name families compared as groupings of the same bank graph."""
    g = BankGraph(spark, folder)
    groupings = {"louvain": _keep(ga.louvain(g.vertices, g.all_edges)), "component": g.components.withColumnRenamed(
        "component", "community"), "first_word": g.communities}
    rows = [ga.grouping_quality(g.all_edges, of.select("id", "community")).select(F.lit(name).alias("method"), "*")
            for name, of in groupings.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).withColumnRenamed("members", "banks")


def label_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Rule labels of communities holding a risky-country seed."""
    return BankGraph(spark, folder).community_labels


def community_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Members of labelled communities with rank, degrees and role."""
    g = BankGraph(spark, folder)
    return nr.community_profile(g.vertices, g.communities, g.community_labels, g.pagerank, g.degrees)


def community_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Largest transfers inside the most-seeded community."""
    g = BankGraph(spark, folder)
    return nr.community_subgraph(g.vertices, g.communities, g.community_labels, g.sent, g.degrees)


def outbound_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer leaving a risky-country bank."""
    g = BankGraph(spark, folder)
    return fp.outbound_flows(g.vertices, g.sent, g.components)


def forward_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest onward transfers two hops from risky-country banks."""
    g = BankGraph(spark, folder)
    return fp.forward_trace(g.vertices, g.sent, g.degrees)


def counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound and outbound transfers of the most-paid bank, paired."""
    g = BankGraph(spark, folder)
    return fp.counterparties(g.sent, fp.most_paid(g.degrees))


def seed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Walks of one to three hops from each risky-country bank to the most-paid bank."""
    g = BankGraph(spark, folder)
    return fp.seed_paths(g.vertices, g.all_edges, fp.most_paid(g.degrees))


def cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest directed loops of two to four large transfers."""
    g = BankGraph(spark, folder)
    return fp.cycles(g.vertices, g.sent)


def affiliate_uturns(spark: SparkSession, folder: str) -> DataFrame:
    """Money leaving one branch of a banking family and returning to a sister branch."""
    g = BankGraph(spark, folder)
    return fp.affiliate_uturns(g.vertices, g.sent)


def sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Banks that receive from several banks and send nothing."""
    g = BankGraph(spark, folder)
    return fp.sinks(g.vertices, g.degrees, g.pagerank)


def investigation_case_file(spark: SparkSession, folder: str) -> DataFrame:
    """One row per HIGH-risk bank with rank, degrees, component and rule hits."""
    g = BankGraph(spark, folder)
    high = g.risk.filter(F.col("band") == "HIGH").select("id", "score")
    found = lambda lines, rule: shuffled(lines.select(F.col("originator_bank_id").alias("id")).distinct()
                                         .withColumn(rule, F.lit(True)))
    struct_ids = found(wire_rules.structuring(g.wires), "structuring")
    hop_ids = found(wire_rules.jurisdiction_hopping(g.wires), "hopping")
    out = (high.join(g.vertices.select("id", "name", "country", "fatf_risk"), "id")
           .join(g.pagerank, "id", "left").join(g.degrees, "id", "left").join(g.components, "id", "left")
           .join(struct_ids, "id", "left").join(hop_ids, "id", "left"))
    return out.select("id", "name", "country", "fatf_risk", "score", "pagerank", "in_degree", "out_degree",
                      "aliases", "component", F.coalesce("structuring", F.lit(False)).alias("structuring"),
                      F.coalesce("hopping", F.lit(False)).alias("hopping"),
                      ((F.col("in_degree") > 2) & (F.col("out_degree") == 0)).alias("sink"))


def bank_connections_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicated filer-to-bank connections tied to the bank graph; written to a new table folder."""
    g = BankGraph(spark, folder)
    out = connections_load(read_table(spark, folder, "bank_connections"), g.vertices.select("id"))
    return write_run_table(spark, out, "connections", out_dir)


# --- the same results in SQL over the raw wire tables -------------------------------

WIRES_CTE = """WITH r AS (SELECT upper(trim(code)) AS code, max(tier) AS tier FROM country_risk GROUP BY 1),
w0 AS (SELECT *, upper(trim(originator_iso)) AS o_iso, upper(trim(beneficiary_iso)) AS b_iso,
              coalesce(try_strptime(trim(begin_date), '%b %d, %Y'), try_strptime(trim(begin_date), '%Y-%m-%d'),
                       try_strptime(trim(begin_date), '%m/%d/%Y'))::DATE AS bdate
       FROM wire_reports),
w AS (SELECT w0.*, coalesce(ro.tier, 1) AS originator_risk, coalesce(rb.tier, 1) AS beneficiary_risk,
             greatest(coalesce(ro.tier, 1), coalesce(rb.tier, 1)) AS combined_risk
      FROM w0 LEFT JOIN r ro ON ro.code = w0.o_iso LEFT JOIN r rb ON rb.code = w0.b_iso)
"""

WIRE_SUMMARY_SQL = WIRES_CTE + """
SELECT min(bdate) AS earliest, max(bdate) AS latest, count(DISTINCT originator_bank_id) AS senders,
       count(DISTINCT beneficiary_bank_id) AS receivers, sum(amount_transactions) AS total_amount,
       avg(amount_transactions) AS mean_amount, count(*) AS lines,
       count(*) FILTER (WHERE combined_risk > 1) AS risky_lines FROM w"""

RISK_TIER_COUNTS_SQL = WIRES_CTE + "SELECT originator_risk::INT AS originator_risk, count(*) AS lines FROM w GROUP BY 1"

MONTHLY_COUNTS_SQL = WIRES_CTE + """
SELECT date_trunc('month', bdate)::DATE AS month, count(amount_transactions) AS lines,
       sum(amount_transactions) AS total_amount FROM w WHERE bdate IS NOT NULL GROUP BY 1"""

TOP_CORRIDORS_SQL = WIRES_CTE + """,
g AS (SELECT o_iso AS originator_iso, b_iso AS beneficiary_iso, count(*) AS lines FROM w
      WHERE o_iso IS NOT NULL AND b_iso IS NOT NULL GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY lines DESC, originator_iso, beneficiary_iso))::INT AS rank, originator_iso,
       beneficiary_iso, lines FROM g ORDER BY rank LIMIT 10"""

JURISDICTION_HOPPING_SQL = WIRES_CTE + """
SELECT originator_bank_id, originator_bank, count(DISTINCT beneficiary_bank_country) AS countries,
       max(beneficiary_risk)::INT AS max_risk, sum(amount_transactions) AS total_volume
FROM w GROUP BY originator_bank_id, originator_bank
HAVING count(DISTINCT beneficiary_bank_country) >= 3 AND max(beneficiary_risk) >= 2"""

STRUCTURING_SQL = WIRES_CTE + """,
k AS (SELECT *, sum(amount_transactions::DECIMAL(18, 2)) OVER (PARTITION BY originator_bank_id ORDER BY bdate
                RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS total_30d
      FROM w WHERE amount_transactions < 10000)
SELECT originator_bank_id, originator_bank, max(total_30d)::DOUBLE AS peak_30d, count(*) AS lines
FROM k WHERE total_30d > 20000 GROUP BY originator_bank_id, originator_bank"""

RISK_AT_DATE_SQL = WIRES_CTE + """,
dated AS (SELECT w.row_id, max(c.tier) FILTER (WHERE upper(trim(c.code)) = w.o_iso) AS o,
                max(c.tier) FILTER (WHERE upper(trim(c.code)) = w.b_iso) AS b
         FROM w JOIN country_risk c ON upper(trim(c.code)) IN (w.o_iso, w.b_iso) AND c.listed_on <= w.bdate GROUP BY 1),
t AS (SELECT w.row_id, w.bdate, w.combined_risk AS whole,
             CASE WHEN w.bdate IS NULL THEN w.originator_risk ELSE coalesce(dated.o, 1) END AS o,
             CASE WHEN w.bdate IS NULL THEN w.beneficiary_risk ELSE coalesce(dated.b, 1) END AS b
      FROM w LEFT JOIN dated USING (row_id))
SELECT row_id, bdate AS begin_date, o::INT AS originator_risk, b::INT AS beneficiary_risk,
       greatest(o, b)::INT AS combined_risk, greatest(o, b) < whole AS hindsight FROM t"""

BANK_TRANSFER_EDGES_SQL = WIRES_CTE + """
SELECT originator_bank_id AS src, beneficiary_bank_id AS dst, 'SENT_TO' AS rel,
       arg_max_null(amount_transactions, row_id) AS amount, arg_max_null(bdate, row_id) AS date,
       arg_max_null(combined_risk, row_id)::INT AS risk_weight, count(*) AS line_count,
       length(originator_bank_id) || ':' || originator_bank_id || '>' || beneficiary_bank_id AS edge_id
FROM w GROUP BY originator_bank_id, beneficiary_bank_id"""

_VERTICES_CTE = """,
occ AS (SELECT originator_bank_id AS id, originator_bank AS name, o_iso AS country, originator_risk AS tier,
               0 AS side, row_id FROM w
        UNION ALL
        SELECT beneficiary_bank_id, beneficiary_bank, b_iso, beneficiary_risk, 1, row_id FROM w),
bv AS (SELECT id, 'Bank' AS label, name, country, tier::INT AS fatf_risk FROM (
         SELECT *, row_number() OVER (PARTITION BY id ORDER BY side, row_id) AS rn FROM occ) WHERE rn = 1)"""

BANK_GRAPH_BUILD_SQL = WIRES_CTE + _VERTICES_CTE + "\nSELECT * FROM bv"

EDGE_AUDIT_SQL = WIRES_CTE + """,
e AS (SELECT originator_bank_id AS src, beneficiary_bank_id AS dst, arg_max_null(amount_transactions, row_id) AS amount,
             arg_max_null(combined_risk, row_id) AS risk_weight FROM w GROUP BY 1, 2)
SELECT count(*) AS edges, avg(amount) AS mean_amount, max(risk_weight)::INT AS max_risk_weight FROM e"""

WIRE_INGEST_SQL = WIRES_CTE + """
SELECT row_id, sar_id, bdate AS begin_date,
       coalesce(try_strptime(trim(end_date), '%b %d, %Y'), try_strptime(trim(end_date), '%Y-%m-%d'),
                try_strptime(trim(end_date), '%m/%d/%Y'))::DATE AS end_date,
       originator_bank_id, originator_bank, o_iso AS originator_iso, beneficiary_bank_id, beneficiary_bank,
       b_iso AS beneficiary_iso, beneficiary_bank_country, coalesce(number_transactions, 1)::INT AS number_transactions,
       amount_transactions, originator_risk::INT AS originator_risk, beneficiary_risk::INT AS beneficiary_risk,
       combined_risk::INT AS combined_risk
FROM w"""

BANK_CONNECTIONS_LOAD_SQL = WIRES_CTE + _VERTICES_CTE + """
SELECT filer_org_name_id, entity_b_id, min(connection_id) AS connection_id, count(*) AS lines,
       arg_min_null(filer_org_name, connection_id) AS filer_org_name, arg_min_null(entity_b, connection_id) AS entity_b,
       upper(trim(arg_min_null(entity_b_iso, connection_id))) AS entity_b_iso,
       entity_b_id IN (SELECT id FROM bv) AS in_graph
FROM bank_connections GROUP BY filer_org_name_id, entity_b_id"""

COMMUNITY_EXITS_SQL = WIRES_CTE + _VERTICES_CTE + """,
c AS (SELECT *, coalesce(split_part(name, ' ', 1), id) AS community FROM bv),
l AS (SELECT community, CASE WHEN bool_or(name LIKE '%Harbour%') THEN 'harbour_cluster'
                             WHEN bool_or(name LIKE '%Capital%') AND bool_or(name LIKE '%Trust%') THEN 'capital_trust_cluster'
                             ELSE 'other_risk_' || community END AS label
      FROM c WHERE fatf_risk = 2 GROUP BY community),
e AS (SELECT originator_bank_id AS src, beneficiary_bank_id AS dst, arg_max_null(amount_transactions, row_id) AS amount
      FROM w GROUP BY 1, 2),
x AS (SELECT a.community, b.id, count(*) AS payers, count(*) FILTER (WHERE a.fatf_risk = 2) AS seed_payers,
             sum(e.amount) AS amount
      FROM e JOIN c a ON a.id = e.src JOIN c b ON b.id = e.dst WHERE a.community <> b.community GROUP BY 1, 2),
d AS (SELECT c.id, (SELECT count(*) FROM e WHERE e.dst = c.id) AS in_degree,
             (SELECT count(*) FROM e WHERE e.src = c.id) AS out_degree FROM c)
SELECT x.community, l.label, x.id, c.name, c.country, payers, seed_payers, x.amount, in_degree, out_degree,
       CASE WHEN c.fatf_risk = 2 THEN 'seed' WHEN out_degree = 0 AND in_degree > 1 THEN 'sink' ELSE 'intermediary' END AS role
FROM x JOIN l USING (community) JOIN c ON c.id = x.id JOIN d ON d.id = x.id"""
