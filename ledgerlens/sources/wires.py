"""Interbank wire reports: lenient date parsing, country risk tiers, curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import require_columns

# Text date layouts found in wire reports: 'Mar 05, 2014', '2014-03-05', '03/05/2014'.
DATE_FORMATS = ("MMM d, yyyy", "yyyy-MM-dd", "MM/dd/yyyy")

CURATED_WIRE_COLUMNS = [
    "row_id", "sar_id", "begin_date", "end_date", "originator_bank_id", "originator_bank", "originator_iso",
    "beneficiary_bank_id", "beneficiary_bank", "beneficiary_iso", "beneficiary_bank_country",
    "number_transactions", "amount_transactions", "originator_risk", "beneficiary_risk", "combined_risk",
]


def parse_date(col: str | Column, formats=DATE_FORMATS) -> Column:
    """Text to date, trying each layout in turn; unparseable or impossible dates become null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    c = F.when(c != "", c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]).cast("date")


def parse_dates(df: DataFrame, cols, formats=DATE_FORMATS) -> DataFrame:
    """Replace each text column of ``cols`` by its parsed date (null when no layout fits)."""
    for c in cols:
        df = df.withColumn(c, parse_date(c, formats))
    return df


def norm_code(col: str | Column) -> Column:
    """Country code trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def risk_tiers(country_risk: DataFrame) -> DataFrame:
    """The watch list as (code, tier): codes normalised, the highest tier kept per code.

    The list is a caller-supplied table of a few dozen countries at most, so
    it is broadcast to every join that uses it.
    """
    return F.broadcast(country_risk.groupBy(norm_code("code").alias("code")).agg(F.max("tier").alias("tier")))


def attach_country_risk(wires: DataFrame, country_risk: DataFrame) -> DataFrame:
    """Add originator_risk, beneficiary_risk (1 when unlisted or null) and combined_risk."""
    tiers = risk_tiers(country_risk)
    o = tiers.select(F.col("code").alias("_o_code"), F.col("tier").alias("originator_risk"))
    b = tiers.select(F.col("code").alias("_b_code"), F.col("tier").alias("beneficiary_risk"))
    out = (wires.join(o, wires["originator_iso"] == o["_o_code"], "left")
           .join(b, wires["beneficiary_iso"] == b["_b_code"], "left")
           .drop("_o_code", "_b_code"))
    return (out.withColumn("originator_risk", F.coalesce("originator_risk", F.lit(1)).cast("int"))
            .withColumn("beneficiary_risk", F.coalesce("beneficiary_risk", F.lit(1)).cast("int"))
            .withColumn("combined_risk", F.greatest("originator_risk", "beneficiary_risk").cast("int")))


def risk_at_date(wires: DataFrame, country_risk: DataFrame) -> DataFrame:
    """Prepared wire lines with the tiers that the watch list gave their countries on their own date.

    A listing counts from its ``listed_on`` date on; one without a date never
    does.  Lines without a date keep their tiers.  ``hindsight`` marks lines
    that were less risky on their date than by the whole list.
    """
    listed = F.broadcast(country_risk.groupBy(norm_code("code").alias("code")).agg(
        F.collect_set(F.struct("listed_on", "tier")).alias("listings")))
    out = wires.withColumnRenamed("combined_risk", "_whole")
    for side in ("originator", "beneficiary"):
        then = F.array_max(F.transform(F.filter("_listings", lambda l: l["listed_on"] <= F.col("begin_date")),
                                       lambda l: l["tier"]))
        codes = listed.select(F.col("code").alias("_code"), F.col("listings").alias("_listings"))
        out = out.join(codes, F.col(f"{side}_iso") == F.col("_code"), "left").withColumn(
            f"{side}_risk", F.when(F.col("begin_date").isNull(), F.col(f"{side}_risk"))
            .otherwise(F.coalesce(then, F.lit(1))).cast("int")).drop("_code", "_listings")
    out = out.withColumn("combined_risk", F.greatest("originator_risk", "beneficiary_risk"))
    return out.withColumn("hindsight", F.col("combined_risk") < F.col("_whole")).drop("_whole")


def prepare_wires(raw: DataFrame, country_risk: DataFrame) -> DataFrame:
    """Every report line with parsed dates, normalised codes, risk tiers and filled counts.

    Repeated lines under new row_ids stay: each is its own report line.
    """
    require_columns(raw, ["row_id", "begin_date", "end_date", "originator_iso", "beneficiary_iso",
                          "number_transactions", "amount_transactions"])
    w = (parse_dates(raw, ["begin_date", "end_date"])
         .withColumn("originator_iso", norm_code("originator_iso"))
         .withColumn("beneficiary_iso", norm_code("beneficiary_iso"))
         .withColumn("number_transactions", F.coalesce("number_transactions", F.lit(1)).cast("int")))
    return attach_country_risk(w, country_risk)


def wire_ingest(raw: DataFrame, country_risk: DataFrame) -> DataFrame:
    """The curated wire table: one row per report line, in the curated column order."""
    return prepare_wires(raw, country_risk).select(*CURATED_WIRE_COLUMNS)
