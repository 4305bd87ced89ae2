"""Declared schemas of the input tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LEDGER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("nameorig", T.StringType()),
    T.StructField("oldbalanceorg", MONEY),
    T.StructField("newbalanceorig", MONEY),
    T.StructField("namedest", T.StringType()),
    T.StructField("oldbalancedest", MONEY),
    T.StructField("newbalancedest", MONEY),
    T.StructField("isfraud", T.IntegerType()),
    T.StructField("isflaggedfraud", T.IntegerType()),
])

WIRE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("sar_id", T.LongType()),
    T.StructField("filer_org_name_id", T.StringType()),
    T.StructField("filer_org_name", T.StringType()),
    T.StructField("begin_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("originator_bank_id", T.StringType()),
    T.StructField("originator_bank", T.StringType()),
    T.StructField("originator_bank_country", T.StringType()),
    T.StructField("originator_iso", T.StringType()),
    T.StructField("beneficiary_bank_id", T.StringType()),
    T.StructField("beneficiary_bank", T.StringType()),
    T.StructField("beneficiary_bank_country", T.StringType()),
    T.StructField("beneficiary_iso", T.StringType()),
    T.StructField("number_transactions", T.IntegerType()),
    T.StructField("amount_transactions", T.DoubleType()),
])

CONNECTION_SCHEMA = T.StructType([
    T.StructField("connection_id", T.LongType()),
    T.StructField("filer_org_name_id", T.StringType()),
    T.StructField("filer_org_name", T.StringType()),
    T.StructField("entity_b_id", T.StringType()),
    T.StructField("entity_b", T.StringType()),
    T.StructField("entity_b_iso", T.StringType()),
    T.StructField("entity_b_country", T.StringType()),
])

COUNTRY_RISK_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

CASE_VERTEX_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("last_outcome", T.StringType()),
    T.StructField("phone_no", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("plate", T.StringType()),
    T.StructField("crime_time", T.TimestampType()),
])

CASE_EDGE_SCHEMA = T.StructType([
    T.StructField("edge_id", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("rel", T.StringType()),
    T.StructField("detail", T.StringType()),
])

SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "wire_reports": WIRE_SCHEMA,
    "bank_connections": CONNECTION_SCHEMA,
    "country_risk": COUNTRY_RISK_SCHEMA,
    "case_vertices": CASE_VERTEX_SCHEMA,
    "case_edges": CASE_EDGE_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` under its declared schema.

    The declared schema fixes column types up front, so a file written with a
    wider or narrower type fails at read time instead of deep inside a job.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns) -> None:
    """Raise a clear error when an operator's input lacks a column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")
