"""Result tables that a rerun replaces.

A table is a folder of versions.  Each write adds one, and readers take the
newest that Spark has marked complete, so a job stopped half-way leaves the
earlier version in use and nobody ever reads a partial table.  Old versions
stay until the owner of the folder removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import fresh_dir, list_folder, path_exists


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``path`` and return it read back."""
    version = f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that ``write_table`` wrote."""
    for version in sorted(list_folder(spark, path), reverse=True):
        if path_exists(spark, f"{version}/_SUCCESS"):
            return spark.read.parquet(version)
    raise FileNotFoundError(f"{path} holds no complete table")


def write_run_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` under ``out_dir`` (or a new folder under the checkpoint root)."""
    root = out_dir or fresh_dir(spark, "tables")
    return write_table(df, f"{root.rstrip('/')}/{name}")
