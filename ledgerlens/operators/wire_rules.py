"""Profiling and detection rules over the curated wire reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signals import count_if
from ledgerlens.operators.accounts import top_k


def wire_summary(wires: DataFrame) -> DataFrame:
    """Date range, distinct senders and receivers, value, lines and risky lines."""
    return wires.agg(
        F.min("begin_date").alias("earliest"), F.max("begin_date").alias("latest"),
        F.countDistinct("originator_bank_id").cast("bigint").alias("senders"),
        F.countDistinct("beneficiary_bank_id").cast("bigint").alias("receivers"),
        F.sum("amount_transactions").alias("total_amount"),
        F.avg("amount_transactions").alias("mean_amount"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_if(F.col("combined_risk") > 1).alias("risky_lines"))


def risk_tier_counts(wires: DataFrame) -> DataFrame:
    """Lines per originator country tier."""
    return wires.groupBy("originator_risk").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def monthly_counts(wires: DataFrame) -> DataFrame:
    """Lines (non-null amounts) and value per calendar month of the begin date."""
    return (wires.filter(F.col("begin_date").isNotNull())
            .groupBy(F.trunc("begin_date", "month").alias("month"))
            .agg(F.count("amount_transactions").cast("bigint").alias("lines"),
                 F.sum("amount_transactions").alias("total_amount")))


def top_corridors(wires: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ordered (originator_iso, beneficiary_iso) pairs."""
    g = (wires.filter(F.col("originator_iso").isNotNull() & F.col("beneficiary_iso").isNotNull())
         .groupBy("originator_iso", "beneficiary_iso").agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
    return top_k(g, k, [F.desc("lines"), F.asc("originator_iso"), F.asc("beneficiary_iso")])


def rolling_totals(lines: DataFrame, by: str, days: int = 30) -> DataFrame:
    """Per ``by`` and ``begin_date``: ``total_30d``, the sum of ``amount`` over the trailing ``days`` and that day.

    The window runs over daily totals, so it holds at most one row a day for
    each ``by``, however many lines a busy one files.  Lines without a date
    are peers of one another only.
    """
    daily = lines.groupBy(by, "begin_date").agg(F.sum("amount").alias("day_sum"))
    w = Window.partitionBy(by).orderBy(F.unix_date("begin_date")).rangeBetween(-days, Window.currentRow)
    return daily.select(by, "begin_date", F.sum("day_sum").over(w).alias("total_30d"))


def structuring(wires: DataFrame, below: float = 10000, days: int = 30, over: float = 20000) -> DataFrame:
    """Senders whose sub-``below`` lines sum past ``over`` within a trailing ``days`` window.

    A line's trailing total covers every kept line of the same sender dated
    from ``days`` days before to the same day, so all lines of one sender and
    day share one total.  Money is added as decimals: a total of exactly
    ``over`` is not reported.
    """
    kept = wires.filter(F.col("amount_transactions") < below) \
        .select("originator_bank_id", "originator_bank", "begin_date",
                F.col("amount_transactions").cast("decimal(18,2)").alias("amount"))
    rolled = rolling_totals(kept, "originator_bank_id", days)
    per_name = kept.groupBy("originator_bank_id", "originator_bank", "begin_date").agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_name.join(
        rolled, (per_name["originator_bank_id"] == rolled["originator_bank_id"])
        & per_name["begin_date"].eqNullSafe(rolled["begin_date"])).select(
        per_name["originator_bank_id"], "originator_bank", "n", "total_30d")
    return (joined.filter(F.col("total_30d") > over)
            .groupBy("originator_bank_id", "originator_bank")
            .agg(F.max("total_30d").cast("double").alias("peak_30d"), F.sum("n").cast("bigint").alias("lines")))


def jurisdiction_hopping(wires: DataFrame, countries: int = 3, tier: int = 2) -> DataFrame:
    """Senders paying into ≥ ``countries`` countries with a recipient tier ≥ ``tier``."""
    g = wires.groupBy("originator_bank_id", "originator_bank").agg(
        F.countDistinct("beneficiary_bank_country").cast("bigint").alias("countries"),
        F.max("beneficiary_risk").cast("int").alias("max_risk"),
        F.sum("amount_transactions").alias("total_volume"))
    return g.filter((F.col("countries") >= countries) & (F.col("max_risk") >= tier))


def entity_flows(wires: DataFrame, entities: DataFrame, below: float = 10000, days: int = 30,
                 over: float = 20000) -> DataFrame:
    """Money into, out of and inside groups of banks, and small transfers that only the group reveals.

    ``entities`` is a stored table that gives each bank ``id`` its ``entity``.
    ``peak_30d`` is the largest trailing total of lines under ``below`` with
    all members as one sender; ``hidden`` marks it when it exceeds ``over``
    although no member's own total does.
    """
    money = wires.select(F.col("originator_bank_id").alias("bank"), F.col("beneficiary_bank_id").alias("_to"), "begin_date",
                         (F.col("amount_transactions") < below).alias("_small"),
                         F.col("amount_transactions").cast("decimal(18,2)").alias("amount"))
    lines = money.join(entities.select(F.col("id").alias("bank"), "entity"), "bank").join(
        entities.select(F.col("id").alias("_to"), F.col("entity").alias("_other")), "_to")
    inside, none = F.col("entity") == F.col("_other"), F.lit(0).cast("decimal(18,2)")
    flows = lines.select(F.inline(F.array(
        F.struct("entity", F.when(inside, none).otherwise(F.col("amount")).alias("sent"), none.alias("received"),
                 F.when(inside, F.col("amount")).otherwise(none).alias("internal")),
        F.struct(F.col("_other").alias("entity"), none.alias("sent"),
                 F.when(inside, none).otherwise(F.col("amount")).alias("received"), none.alias("internal")))))
    totals = flows.groupBy("entity").agg(*[F.sum(c).alias(c) for c in ("sent", "received", "internal")])
    small = lines.filter("_small")
    joint = rolling_totals(small, "entity", days).groupBy("entity").agg(F.max("total_30d").alias("peak_30d"))
    own = (rolling_totals(small, "bank", days).groupBy(F.col("bank").alias("id")).agg(F.max("total_30d").alias("own"))
           .join(entities, "id").groupBy("entity").agg(F.max("own").alias("own")))
    members = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("members"))
    kept = lambda c: F.coalesce(F.col(c), none).cast("decimal(28,2)").alias(c)
    hidden = (F.col("peak_30d") > over) & (F.col("own") <= over)
    return members.join(totals, "entity", "left").join(joint, "entity", "left").join(own, "entity", "left").select(
        "entity", "members", kept("sent"), kept("received"), kept("internal"),
        F.col("peak_30d").cast("decimal(28,2)").alias("peak_30d"), F.coalesce(hidden, F.lit(False)).alias("hidden"))
