"""Reading headed CSV files and round-tripping tables through storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.sinks import write_table


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV (quoted fields may hold commas, line breaks and doubled quotes).

    With a declared ``schema`` the types are fixed and no inference pass runs;
    without one, Spark infers them from the data.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def table_roundtrip(df: DataFrame, path: str, limit: int | None = None) -> DataFrame:
    """Store ``df`` as the current table at ``path`` and scan it back, optionally only a preview of ``limit`` rows."""
    back = write_table(df, path)
    return back.limit(limit) if limit is not None else back
