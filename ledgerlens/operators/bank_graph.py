"""The bank graph: vertices and SENT_TO edges built from wire reports, and its profiles.

A graph is a pair of DataFrames: vertices ``(id, label, name, country,
fatf_risk)`` and edges ``(src, dst, rel, ...)``.  Nothing is mutated; derived
vertex state (degrees, rank, component, risk) is a new ``(id, value)`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shuffled


def edge_key(src, dst):
    """A stable edge id, unique per ordered pair: '<len(src)>:<src>><dst>'."""
    return F.format_string("%d:%s>%s", F.length(src), src, dst)


def build_vertices(wires: DataFrame) -> DataFrame:
    """One bank per id; name, country and tier from its first occurrence.

    Originator appearances come before beneficiary ones, then the smallest
    row_id.  ``min_by`` over a (side, row_id) key keeps the whole chosen
    occurrence, nulls included, as a partial aggregate (no per-bank sort).
    """
    o = wires.select(F.col("originator_bank_id").alias("id"), F.col("originator_bank").alias("name"),
                     F.col("originator_iso").alias("country"), F.col("originator_risk").alias("tier"),
                     F.lit(0).alias("side"), "row_id")
    b = wires.select(F.col("beneficiary_bank_id").alias("id"), F.col("beneficiary_bank").alias("name"),
                     F.col("beneficiary_iso").alias("country"), F.col("beneficiary_risk").alias("tier"),
                     F.lit(1).alias("side"), "row_id")
    first = (o.unionByName(b).filter(F.col("id").isNotNull())
             .groupBy("id").agg(F.min_by(F.struct("name", "country", "tier"), F.struct("side", "row_id")).alias("v")))
    return first.select("id", F.lit("Bank").alias("label"), F.col("v.name").alias("name"),
                        F.col("v.country").alias("country"), F.col("v.tier").cast("int").alias("fatf_risk"))


def build_edges(wires: DataFrame) -> DataFrame:
    """One SENT_TO edge per ordered bank pair, holding the last line's values.

    Later lines overwrite earlier ones (they are never summed): the edge
    takes amount, date and risk of the pair's line with the largest row_id.
    """
    g = (wires.groupBy(F.col("originator_bank_id").alias("src"), F.col("beneficiary_bank_id").alias("dst"))
         .agg(F.max_by(F.struct(F.col("amount_transactions").alias("amount"), F.col("begin_date").alias("date"),
                                F.col("combined_risk").alias("risk_weight")), F.col("row_id")).alias("last"),
              F.count(F.lit(1)).cast("bigint").alias("line_count")))
    return g.select("src", "dst", F.lit("SENT_TO").alias("rel"), F.col("last.amount").alias("amount"),
                    F.col("last.date").alias("date"), F.col("last.risk_weight").cast("int").alias("risk_weight"),
                    "line_count", edge_key(F.col("src"), F.col("dst")).alias("edge_id"))


def graph_upsert(vertices: DataFrame, edges: DataFrame, new_vertices: DataFrame, new_edges: DataFrame,
                 edge_keys=("src", "dst")) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into stored graph tables; new values replace old ones.

    A batch vertex replaces the stored vertex with its id, a batch edge the
    stored edge with its key; edges whose ends are not vertices afterwards
    are dropped.  Applying the same batch twice gives the same tables.
    """
    keys = list(edge_keys)
    merged_v = vertices.join(shuffled(new_vertices.select("id")), "id", "left_anti").unionByName(new_vertices)
    merged_e = edges.join(shuffled(new_edges.select(*keys)), keys, "left_anti").unionByName(new_edges)
    ids = shuffled(merged_v.select("id"))
    merged_e = (merged_e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return merged_v, merged_e


def degrees(vertices: DataFrame, sent: DataFrame, same_as: DataFrame | None = None) -> DataFrame:
    """Per vertex: SENT_TO in- and out-degree and SAME_AS links at either end, zeros kept.

    Each edge contributes one (id, in, out, alias) row per end; one
    partial-aggregated shuffle sums them, and a left join keeps isolated
    vertices with zeros.
    """
    parts = [sent.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"), F.lit(0).alias("a")),
             sent.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"), F.lit(0).alias("a"))]
    if same_as is not None:
        parts += [same_as.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(0).alias("o"),
                                 F.lit(1).alias("a")),
                  same_as.select(F.col("dst").alias("id"), F.lit(0).alias("i"), F.lit(0).alias("o"),
                                 F.when(F.col("src") == F.col("dst"), 0).otherwise(1).alias("a"))]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"),
                            F.sum("a").alias("aliases"))
    out = vertices.select("id").join(g, "id", "left")
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("in_degree", "out_degree", "aliases")])


def edge_audit(sent: DataFrame) -> DataFrame:
    """Edge count, mean amount and highest risk weight of the transfer edges."""
    return sent.agg(F.count(F.lit(1)).cast("bigint").alias("edges"), F.avg("amount").alias("mean_amount"),
                    F.max("risk_weight").cast("int").alias("max_risk_weight"))


def graph_stats(graphs: dict) -> DataFrame:
    """Vertex and edge counts and edges per vertex (E / V) for each named (vertices, edges) pair."""
    out = None
    for name, (v, e) in graphs.items():
        row = v.agg(F.count(F.lit(1)).cast("bigint").alias("vertices")).withColumn(
            "edges", e.agg(F.count(F.lit(1)).cast("bigint")).scalar())
        row = row.select(F.lit(name).alias("graph"), "vertices", "edges",
                         F.try_divide(F.col("edges").cast("double"),
                                      F.when(F.col("vertices") > 0, F.col("vertices")).cast("double"))
                         .alias("avg_degree"))
        out = row if out is None else out.unionByName(row)
    return out


def undirected_incidence(edges: DataFrame, keep_loops: bool = True) -> DataFrame:
    """Each edge seen from both ends as (v, other, edge_id); a self-loop is seen once."""
    e = edges.select("src", "dst", "edge_id")
    if not keep_loops:
        e = e.filter(F.col("src") != F.col("dst"))
    fwd = e.select(F.col("src").alias("v"), F.col("dst").alias("other"), "edge_id")
    back = e.filter(F.col("src") != F.col("dst")).select(F.col("dst").alias("v"), F.col("src").alias("other"),
                                                         "edge_id")
    return fwd.unionByName(back)



def drop_edges(edges: DataFrame, rel: str = "SAME_AS") -> DataFrame:
    """All edges except those of type ``rel``."""
    return edges.filter(~F.col("rel").eqNullSafe(F.lit(rel)))


def graph_project(vertices: DataFrame, edges: DataFrame, labels=None, orientations: dict | None = None,
                  properties=()) -> tuple[DataFrame, DataFrame]:
    """A subgraph by vertex label and edge type, each type kept 'NATURAL' or made 'UNDIRECTED'.

    Edges must have both ends among the kept vertices.  An undirected type
    is stored as arcs in both directions (a self-loop once), carrying the
    chosen edge ``properties``.  Returns (vertices, arcs ``src, dst, rel, ...``).
    """
    v = vertices if labels is None else vertices.filter(F.col("label").isin(*labels))
    ids = shuffled(v.select("id"))
    e = edges
    if orientations is not None:
        e = e.filter(F.col("rel").isin(*orientations))
    e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
         .select("src", "dst", "rel", *properties))
    if orientations is None:
        return v, e
    undirected = [r for r, o in orientations.items() if o.upper() == "UNDIRECTED"]
    back = (e.filter(F.col("rel").isin(*undirected) & (F.col("src") != F.col("dst")))
            .select(F.col("dst").alias("src"), F.col("src").alias("dst"), "rel", *properties))
    return v, e.unionByName(back)
