"""Exact seeded ranks inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group's hash range is cut into 2 ** this many parts, each ranked by its own task.
SPLIT_BITS = 8


def rank_within(df: DataFrame, groups: list[str], keys: list[str], seed: int = 0) -> DataFrame:
    """Add ``rank``: 0, 1, 2 … within each group in the order of a seeded hash of ``keys``.

    A group is ranked in 256 ranges of the hash at once, so one that holds a
    third of all rows never meets in one task; the counts of the lower ranges
    are added.  Null group values form a group.  Rows with equal keys are
    ordered arbitrarily.  ``df`` must give the same rows each time it is read,
    e.g. a stored table.
    """
    keyed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *keys))
    # A struct is not null even if its fields are, so the join and the window share one shuffle on it.
    keyed = keyed.withColumn("_part", F.struct(*groups, F.shiftright("_hash", 64 - SPLIT_BITS).alias("_range")))
    counts = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    lower = (Window.partitionBy(*[F.col(f"_part.{g}") for g in groups]).orderBy("_part._range")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"))
    inside = Window.partitionBy("_part").orderBy("_hash")
    return (keyed.join(offsets, "_part").withColumn("rank", F.col("_lower") + F.row_number().over(inside) - 1)
            .drop("_hash", "_part", "_lower"))
