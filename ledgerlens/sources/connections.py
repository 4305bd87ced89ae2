"""Filer-to-bank connection lines: de-duplication and ties to the bank graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.wires import norm_code


def connections_load(raw: DataFrame, bank_ids: DataFrame) -> DataFrame:
    """One row per distinct (filer, entity) pair with its line count and first line's values.

    The first line is the one with the smallest connection_id (``min_by``, a
    partial aggregate); ``in_graph`` marks entities that are bank vertices.
    """
    g = raw.groupBy("filer_org_name_id", "entity_b_id").agg(
        F.min("connection_id").alias("connection_id"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min_by(F.struct("filer_org_name", "entity_b", "entity_b_iso"), "connection_id").alias("first"))
    ids = bank_ids.select(F.col("id").alias("entity_b_id"), F.lit(True).alias("_in"))
    return (g.join(ids, "entity_b_id", "left")
            .select("filer_org_name_id", "entity_b_id", "connection_id", "lines",
                    F.col("first.filer_org_name").alias("filer_org_name"), F.col("first.entity_b").alias("entity_b"),
                    norm_code(F.col("first.entity_b_iso")).alias("entity_b_iso"),
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_graph")))
