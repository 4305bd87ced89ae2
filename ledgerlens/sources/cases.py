"""Case graph loading: validate vertices and edges, set aside edges with unknown ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shuffled
from ledgerlens.sources.tables import CASE_EDGE_SCHEMA, CASE_VERTEX_SCHEMA, require_columns

UNLABELED = "Unlabeled"


def case_graph_load(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the raw case graph into (vertices, kept edges, rejected edges).

    Vertices keep every column; a null label reads 'Unlabeled'.  An edge is
    kept when both ends name a vertex id exactly; self-loops and parallel
    edges stay.  Rejected edges carry ``missing``: src, dst or both.  The end
    checks are two left joins against the vertex ids, so no edge is compared
    with more than its own two ends.  Kept edges come from semi-joins with the plain
    vertex table, which can split a hub's edges over tasks.
    """
    require_columns(vertices, [f.name for f in CASE_VERTEX_SCHEMA.fields])
    require_columns(edges, [f.name for f in CASE_EDGE_SCHEMA.fields])
    v = vertices.withColumn("label", F.coalesce(F.col("label"), F.lit(UNLABELED)))
    # Distinct ids keep one row per input edge even if a vertex id is listed twice.
    ids = shuffled(vertices.select("id").distinct())
    checked = (edges.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok")), "src", "left")
               .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok")), "dst", "left"))
    src_ok = F.coalesce(F.col("_src_ok"), F.lit(False))
    dst_ok = F.coalesce(F.col("_dst_ok"), F.lit(False))
    cols = [f.name for f in CASE_EDGE_SCHEMA.fields]
    known = shuffled(vertices.select("id"))
    kept = (edges.join(known.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(known.withColumnRenamed("id", "dst"), "dst", "left_semi").select(*cols))
    rejected = checked.filter(~(src_ok & dst_ok)).select(
        *cols, F.when(~src_ok & ~dst_ok, "both").when(~src_ok, "src").otherwise("dst").alias("missing"))
    return v, kept, rejected
