"""Link analysis on the police case graph (persons, crimes, locations, phones, ...).

Vertices carry ``label`` (null already read as 'Unlabeled'); edges are the
kept edges of ``sources.cases.case_graph_load``.  Identity is always the
vertex id: person names are not unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.accounts import top_k
from ledgerlens.operators.bank_graph import graph_project
from ledgerlens.session import materialize, shuffled
from ledgerlens.sources.cases import UNLABELED

SOCIAL_RELS = ("KNOWS", "KNOWS_PHONE", "KNOWS_SN", "FAMILY_REL")
LINK_RELS = ("KNOWS", "KNOWS_PHONE", "KNOWS_SN", "PARTY_TO")
PROJECTION_LABELS = ("Person", "Crime", "Location")
PROJECTION_RELS = ("KNOWS", "KNOWS_PHONE", "KNOWS_SN", "PARTY_TO", "OCCURRED_AT")


def label_counts(raw_vertices: DataFrame) -> DataFrame:
    """Vertices per label (null reads 'Unlabeled') plus a 'Total' row, via one rollup.

    Labels are never null after the 'Unlabeled' default, so the rollup's
    grand-total row is the only one with a null label.
    """
    g = (raw_vertices.select(F.coalesce("label", F.lit(UNLABELED)).alias("label"))
         .rollup("label").agg(F.count(F.lit(1)).cast("bigint").alias("vertices")))
    return g.select(F.coalesce(F.col("label"), F.lit("Total")).alias("label"), "vertices")


def relationship_counts(edges: DataFrame) -> DataFrame:
    """Edges per relationship type."""
    return edges.groupBy("rel").agg(F.count(F.lit(1)).cast("bigint").alias("edges"))


def graph_schema(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(source label, rel, target label) triples and their edge counts."""
    lab = shuffled(vertices.select("id", "label"))
    e = (edges.join(lab.select(F.col("id").alias("src"), F.col("label").alias("src_label")), "src")
         .join(lab.select(F.col("id").alias("dst"), F.col("label").alias("dst_label")), "dst"))
    return e.groupBy("src_label", "rel", "dst_label").agg(F.count(F.lit(1)).cast("bigint").alias("edges"))


def property_coverage(raw_vertices: DataFrame) -> DataFrame:
    """Per (label, property): vertices of that label and non-null values, one scan for all properties."""
    props = [c for c in raw_vertices.columns if c not in ("id", "label")]
    g = raw_vertices.groupBy(F.coalesce("label", F.lit(UNLABELED)).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("vertices"),
        *[F.count(F.col(p)).cast("bigint").alias(f"f_{p}") for p in props])
    rows = F.array(*[F.struct(F.lit(p).alias("property"), F.col(f"f_{p}").alias("filled")) for p in props])
    return g.select("label", "vertices", F.inline(rows)).filter(F.col("filled") > 0) \
        .select("label", "property", "vertices", "filled")


def _with_labels(edges: DataFrame, vertices: DataFrame, cols_src=(), cols_dst=()) -> DataFrame:
    s = vertices.select(F.col("id").alias("src"), F.col("label").alias("src_label"),
                        *[F.col(c).alias(f"src_{c}") for c in cols_src])
    d = vertices.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"),
                        *[F.col(c).alias(f"dst_{c}") for c in cols_dst])
    return edges.join(shuffled(s), "src").join(shuffled(d), "dst")


def offender_associates(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every (PARTY_TO edge, phone or social link) pair leaving the same person.

    An equi-join of the two edge sets on the person: a bag, so parallel edges
    give more rows.
    """
    party = _with_labels(edges.filter(F.col("rel") == "PARTY_TO"), vertices, ("name",), ("crime_type",)) \
        .filter((F.col("src_label") == "Person") & (F.col("dst_label") == "Crime")) \
        .select(F.col("edge_id").alias("party_edge_id"), F.col("src").alias("offender_id"),
                F.col("src_name").alias("offender_name"), F.col("dst_crime_type").alias("crime_type"))
    link = _with_labels(edges.filter(F.col("rel").isin("KNOWS_PHONE", "KNOWS_SN")), vertices, (), ("name",)) \
        .filter((F.col("src_label") == "Person") & (F.col("dst_label") == "Person")) \
        .select(F.col("edge_id").alias("link_edge_id"), F.col("src").alias("offender_id"), "rel",
                F.col("dst").alias("associate_id"), F.col("dst_name").alias("associate_name"))
    return party.join(shuffled(link), "offender_id").select(
        "party_edge_id", "link_edge_id", "crime_type", "offender_id", "offender_name", "rel", "associate_id",
        "associate_name")


def hotspots(vertices: DataFrame, edges: DataFrame, k: int = 5) -> DataFrame:
    """Addresses with the most crimes (OCCURRED_AT from a Crime to a Location)."""
    e = _with_labels(edges.filter(F.col("rel") == "OCCURRED_AT"), vertices, (), ("address",)) \
        .filter((F.col("src_label") == "Crime") & (F.col("dst_label") == "Location"))
    g = e.groupBy(F.col("dst_address").alias("address")).agg(F.count(F.lit(1)).cast("bigint").alias("crimes"))
    return top_k(g, k, [F.desc("crimes"), F.asc_nulls_last("address")])


def top_offenders(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """Person (name, surname) with the most PARTY_TO edges to crimes, namesakes pooled."""
    e = _with_labels(edges.filter(F.col("rel") == "PARTY_TO"), vertices, ("name", "surname"), ()) \
        .filter((F.col("src_label") == "Person") & (F.col("dst_label") == "Crime"))
    g = e.groupBy(F.col("src_name").alias("name"), F.col("src_surname").alias("surname")).agg(
        F.count(F.lit(1)).cast("bigint").alias("crimes"))
    return top_k(g, k, [F.desc("crimes"), F.asc_nulls_last("name"), F.asc_nulls_last("surname")])


def social_profile(vertices: DataFrame, edges: DataFrame, suspects: DataFrame) -> DataFrame:
    """Outgoing person-to-person edges by type for each suspect (name, surname), namesakes pooled."""
    e = _with_labels(edges, vertices, ("name", "surname"), ()) \
        .filter((F.col("src_label") == "Person") & (F.col("dst_label") == "Person"))
    s = suspects.select(F.col("name").alias("src_name"), F.col("surname").alias("src_surname")).distinct()
    joined = e.join(s, e["src_name"].eqNullSafe(s["src_name"]) & e["src_surname"].eqNullSafe(s["src_surname"]),
                    "left_semi")
    return joined.groupBy(F.col("src_name").alias("name"), F.col("src_surname").alias("surname"), "rel").agg(
        F.count(F.lit(1)).cast("bigint").alias("links"))


def common_neighbors(vertices: DataFrame, edges: DataFrame, a: str, b: str, rels=SOCIAL_RELS,
                     distinct: bool = True, label: str | None = "Person") -> DataFrame:
    """Vertices joined to ``a`` by one edge of ``rels`` and to ``b`` by a different one, either direction.

    With ``distinct`` the result is the distinct names of such vertices;
    otherwise one row per (edge to a, edge to b) pair with the vertex id.
    ``label`` restricts the middle vertex (None for any label).
    """
    e = edges.filter(F.col("rel").isin(*rels)).select("edge_id", "src", "dst")
    ends = e.select("edge_id", F.col("src").alias("hub"), F.col("dst").alias("m")).unionByName(
        e.filter(F.col("src") != F.col("dst")).select("edge_id", F.col("dst").alias("hub"), F.col("src").alias("m")))
    to_a = ends.filter(F.col("hub") == a).select("m", F.col("edge_id").alias("ea"))
    to_b = ends.filter(F.col("hub") == b).select("m", F.col("edge_id").alias("eb"))
    pairs = to_a.join(to_b, "m").filter(F.col("ea") != F.col("eb"))
    mids = vertices if label is None else vertices.filter(F.col("label") == label)
    mids = mids.select(F.col("id").alias("m"), "name")
    if not distinct:
        return pairs.join(mids, "m").select(F.col("m").alias("id"), "name", F.col("ea").alias("edge_to_a"),
                                            F.col("eb").alias("edge_to_b"))
    return pairs.select("m").distinct().join(mids, "m").select("name").distinct()


def neighborhood_density(vertices: DataFrame, edges: DataFrame, rels=LINK_RELS) -> DataFrame:
    """Per person: links, mean onward degree of the linked vertices (2 dp) and a status.

    density = Σ over links of (neighbour's degree over all edges − 1) / links.
    Degrees are one aggregate over both edge ends, joined to the links.
    """
    ends = edges.select("edge_id", "rel", F.col("src").alias("v"), F.col("dst").alias("n")).unionByName(
        edges.filter(F.col("src") != F.col("dst"))
        .select("edge_id", "rel", F.col("dst").alias("v"), F.col("src").alias("n")))
    deg = ends.groupBy(F.col("v").alias("n")).agg(F.count(F.lit(1)).alias("deg"))
    persons = shuffled(vertices.filter(F.col("label") == "Person").select(F.col("id").alias("v"), "name"))
    links = ends.filter(F.col("rel").isin(*rels)).join(persons, "v", "left_semi").join(shuffled(deg), "n")
    g = links.groupBy("v").agg(F.count(F.lit(1)).cast("bigint").alias("links"),
                               F.sum(F.col("deg") - 1).alias("onward"))
    g = g.filter(F.col("onward") > 0)
    density = F.round(F.col("onward").cast("decimal(20,0)") / F.col("links"), 2).cast("decimal(10,2)")
    out = g.join(persons, "v").select(F.col("v").alias("id"), "name", "links", density.alias("density"))
    return out.withColumn("status", F.when(F.col("density") > 15, "Strategic Hub")
                          .when(F.col("links") > 5, "High Activity").otherwise("High Density"))


def connection_profile(vertices: DataFrame, edges: DataFrame, selection=("x0000005", "x0000006")) -> DataFrame:
    """Edges touching the selected vertices, by neighbour label and edge type (self-loops once)."""
    sel = list(selection)
    fwd = edges.filter(F.col("src").isin(*sel)).select("edge_id", "rel", F.col("dst").alias("n"))
    back = (edges.filter(F.col("dst").isin(*sel) & ~(F.col("src").isin(*sel) & (F.col("src") == F.col("dst"))))
            .select("edge_id", "rel", F.col("src").alias("n")))
    inc = fwd.unionByName(back)
    lab = vertices.select(F.col("id").alias("n"), F.col("label").alias("neighbour_label"))
    return inc.join(lab, "n").groupBy("neighbour_label", "rel").agg(F.count(F.lit(1)).cast("bigint").alias("edges"))


def projection(vertices: DataFrame, edges: DataFrame, orientation: str = "NATURAL") -> tuple[DataFrame, DataFrame]:
    """The crime, place and social subgraph; 'UNDIRECTED' gives each edge as arcs in both directions, a self-loop once."""
    return graph_project(vertices, edges, PROJECTION_LABELS, dict.fromkeys(PROJECTION_RELS, orientation), ("edge_id",))


def centrality_ranking(vertices: DataFrame, scores: DataFrame, score_col: str, k: int = 20,
                       label: str | None = None, extra=("name",)) -> DataFrame:
    """Numbered leaderboard of a score, label filter applied after scoring."""
    s = scores.join(vertices.select("id", "label", *extra), "id")
    if label is not None:
        s = s.filter(F.col("label") == label)
    return top_k(s.select("id", "label", *extra, score_col), k, [F.desc(score_col), F.asc("id")])


def quarterly_projection(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A projection per quarter: its own crimes, with all persons, places and social links.

    Takes a projection's tables; ``vertices`` also have ``crime_time``.
    Returns vertices (``quarter``, ``id``, ``label``) and edges (``quarter``,
    ``src``, ``dst``, one for each given arc).  A quarter counts if a crime has a time in it, taken
    without shifting time zones; crimes without a time are left out.
    """
    stored_time = F.to_utc_timestamp("crime_time", F.current_timezone())
    crime = F.col("label") == "Crime"
    dated = vertices.select("id", "label", F.when(crime, F.trunc(stored_time, "quarter")).alias("quarter")).filter(
        ~crime | F.col("quarter").isNotNull())
    quarters = [r["quarter"] for r in dated.select("quarter").dropna().distinct().collect()]
    every = F.array(*[F.lit(q) for q in quarters]).cast("array<date>")
    ends = [shuffled(dated.select(F.col("id").alias(c), F.col("quarter").alias(f"_{c}"))) for c in ("src", "dst")]
    placed = (edges.select("src", "dst").join(ends[0], "src").join(ends[1], "dst")
              .filter(F.coalesce(F.col("_src") == F.col("_dst"), F.lit(True))))
    spread = lambda *own: F.explode(F.when(F.coalesce(*own).isNull(), every).otherwise(F.array(F.coalesce(*own))))
    return (dated.select(spread("quarter").alias("quarter"), "id", "label"),
            placed.select(spread("_src", "_dst").alias("quarter"), "src", "dst"))


def cell_profile(vertices: DataFrame, cells: DataFrame) -> DataFrame:
    """Each person's cell with its size, its crimes and the type that most of them have.

    ``cells`` is a stored table that gives persons and crimes (``id``) their
    ``cell``.  Crime types are compared trimmed and in upper case; the first in
    the alphabet wins a tie, and a cell without typed crimes has none.
    """
    labelled = vertices.select("id", "label", F.upper(F.trim("crime_type")).alias("crime_type")).join(cells, "id")
    crime = F.col("label") == "Crime"
    counts = labelled.groupBy("cell", F.when(crime, F.col("crime_type")).alias("crime_type")).agg(
        F.count_if(crime).alias("crimes"), F.count_if(~crime).alias("persons"))
    typed = F.when(F.col("crime_type").isNotNull(), F.struct((-F.col("crimes")).alias("n"), "crime_type"))
    profile = counts.groupBy("cell").agg(F.sum("persons").alias("persons"), F.sum("crimes").alias("crimes"),
                                         F.min(typed).alias("main"))
    profile = materialize(profile.select("cell", "persons", "crimes", F.col("main.crime_type").alias("main_crime_type"),
                                         (-F.col("main.n")).alias("main_crimes")), "cell-profiles")
    return labelled.filter(~crime).select("id", "cell").join(profile, "cell").select(
        "id", "cell", "persons", "crimes", "main_crime_type", "main_crimes")
