"""Account behaviour: per-sender aggregates, segments and scores.

Senders are skewed (one account may send a large share of all rows), so
every per-sender statistic is a partial (map-side combined) aggregate; no
operator gathers a sender's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signals import count_if, in_scope, pct
from ledgerlens.session import materialize


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column first.

    Spark plans the sort-and-limit as a per-partition top-k plus one merge of
    k rows per partition; the numbering then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def _sender_stats(pay: DataFrame) -> DataFrame:
    return pay.groupBy("nameorig").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"),
        F.max("amount").alias("largest"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.max("isfraud").alias("max_fraud"),
    )


def active_accounts(pay: DataFrame, min_txns: int = 3, k: int = 20) -> DataFrame:
    """Most active in-scope senders: count, total, mean and any-fraud flag."""
    s = _sender_stats(pay.filter(in_scope())).filter(F.col("txns") >= min_txns)
    s = s.select("nameorig", "txns", F.col("total").cast("decimal(28,2)").alias("total"),
                 F.col("mean").cast("double").alias("mean_amount"),
                 (F.col("max_fraud") == 1).alias("any_fraud"))
    return top_k(s, k, [F.desc("txns"), F.asc("total"), F.asc("nameorig")])


SEGMENT_ORDER = ("Distributed", "Concentrated", "Regular", "Mixed")


def sender_segment(count, ratio_, mean, largest, span):
    """The behaviour segment of a sender; the first matching rule wins."""
    return (F.when((count >= 3) & (ratio_ < 0.6) & (mean < 500000), "Distributed")
            .when((ratio_ > 0.8) & (largest > 500000), "Concentrated")
            .when((count >= 3) & (span > 10) & mean.between(100000, 500000), "Regular")
            .otherwise("Mixed"))


def behavior_segments(pay: DataFrame) -> DataFrame:
    """Repeat senders in four behaviour segments with each segment's fraud profile."""
    s = _sender_stats(pay.filter(in_scope())).filter(F.col("txns") >= 2)
    ratio_ = F.try_divide(F.col("largest"), F.col("total"))
    span = F.col("last_step") - F.col("first_step")
    s = s.withColumn("segment", sender_segment(F.col("txns"), ratio_, F.col("mean"), F.col("largest"), span))
    g = s.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.avg("txns").cast("double").alias("avg_count"),
        F.avg("total").cast("double").alias("avg_total"),
        F.avg("mean").cast("double").alias("avg_mean"),
        count_if(F.col("max_fraud") == 1).alias("fraud_accounts"))
    return g.select("segment", "accounts", "avg_count", "avg_total", "avg_mean", "fraud_accounts",
                    pct(F.col("fraud_accounts"), F.col("accounts")).alias("fraud_pct"))


def smurf_score(pay: DataFrame, min_txns: int = 3, min_total=100000) -> DataFrame:
    """0-100 score for senders of many evenly sized, evenly spaced payments."""
    s = pay.filter(in_scope()).groupBy("nameorig").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("sd"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step"))
    mean = F.col("mean").cast("double")
    s = s.withColumn("cv", F.try_divide(F.col("sd"), F.when(mean != 0, mean))) \
         .withColumn("gap_hours", F.try_divide((F.col("last_step") - F.col("first_step")).cast("double"),
                                               (F.col("txns") - 1).cast("double")))
    s = s.filter((F.col("txns") >= min_txns) & (F.col("total") >= min_total) & (F.col("cv") < 1))
    gap = F.col("gap_hours")
    score = (F.when(F.col("cv") < 0.5, 40).otherwise(20)
             + F.when(gap.between(5, 30), 30).when(gap < 5, 15).otherwise(0)
             + F.when(F.col("mean").between(50000, 300000), 30).otherwise(0))
    return s.select("nameorig", "txns", F.col("total").cast("decimal(28,2)").alias("total"),
                    mean.alias("mean_amount"), "cv", "gap_hours", score.cast("int").alias("score"))


def velocity_class(txns, total):
    """High Frequency (≥ 5 rows), else High Monetary (≥ 500K), else Moderate."""
    return (F.when(txns >= 5, "High Frequency").when(total >= 500000, "High Monetary").otherwise("Moderate"))


def account_velocity(pay: DataFrame, min_txns: int = 3, k: int = 20) -> DataFrame:
    """Top in-scope senders by total with recipients, active span and amount per hour."""
    s = pay.filter(in_scope()).groupBy("nameorig").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.sum("amount").alias("total"),
        F.countDistinct("namedest").cast("bigint").alias("recipients"),
        (F.max("step") - F.min("step")).cast("int").alias("span_hours"))
    s = s.filter(F.col("txns") >= min_txns).select(
        "nameorig", "txns", F.col("total").cast("decimal(28,2)").alias("total"), "recipients", "span_hours",
        F.try_divide(F.col("total").cast("double"), F.when(F.col("span_hours") != 0, F.col("span_hours"))
                     .cast("double")).alias("per_hour"),
        velocity_class(F.col("txns"), F.col("total")).alias("class"))
    return top_k(s, k, [F.desc("total"), F.asc("nameorig")])


def velocity_score_column(txns, total, recipients):
    """50 for ≥ 5 rows, + min(total / 50,000, 30) for ≥ 500K, + 20 for ≥ 3 recipients."""
    return (F.when(txns >= 5, 50.0).otherwise(0.0)
            + F.when(total >= 500000, F.least(total.cast("double") / 50000.0, F.lit(30.0))).otherwise(0.0)
            + F.when(recipients >= 3, 20.0).otherwise(0.0))


def latest_steps(pay: DataFrame) -> DataFrame:
    """Each sender's latest step."""
    return pay.groupBy("nameorig").agg(F.max("step").alias("latest_step"))


def latest_windows(pay: DataFrame, latest: DataFrame, lookback: int = 24) -> DataFrame:
    """The rows of each sender in ``latest`` with step ≥ latest − lookback.

    ``latest`` is a stored table: so the join has shuffles of its own, and
    adaptive execution splits a busy sender's rows.
    """
    return pay.join(latest, "nameorig").filter(F.col("step") >= F.col("latest_step") - lookback)


def window_velocity(win: DataFrame) -> DataFrame:
    """Velocity totals and score of each sender's window; a partial aggregate, as senders are skewed."""
    g = win.groupBy("nameorig", "latest_step").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.avg("amount").cast("double").alias("mean_amount"),
        F.max("amount").alias("largest"),
        F.countDistinct("namedest").cast("bigint").alias("recipients"))
    return g.select(
        "nameorig", F.col("latest_step").cast("int").alias("latest_step"), "txns", "total", "mean_amount",
        "largest", "recipients",
        (F.col("txns") >= 5).alias("high_velocity"), (F.col("total") >= 500000).alias("high_monetary"),
        velocity_score_column(F.col("txns"), F.col("total"), F.col("recipients")).alias("score"))


def velocity_score(pay: DataFrame, lookback: int = 24) -> DataFrame:
    """Every sender's latest-window velocity: rows with step ≥ latest − lookback."""
    return window_velocity(latest_windows(pay, materialize(latest_steps(pay), "latest-steps"), lookback))


def payment_rings(payments: DataFrame, members: DataFrame, least: int = 3) -> DataFrame:
    """Profile of the account groups that ``payments`` join, one row for each of ``least`` accounts or more.

    ``members`` is a stored table that gives each account ``id`` its ``ring``.
    Roles are first settled per account, so no group is gathered in one place.
    """
    role = lambda party, sends: payments.select(F.col(party).alias("id"), F.lit(sends).alias("_sends"))
    roles = role("nameorig", 1).unionByName(role("namedest", 0)).groupBy("id").agg(
        F.max("_sends").alias("_sends"), (1 - F.min("_sends")).alias("_receives"))
    sizes = members.join(roles, "id").groupBy("ring").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("_sends").cast("long").alias("senders"),
        F.sum("_receives").cast("long").alias("recipients")).filter(F.col("accounts") >= least)
    money = payments.join(members.withColumnRenamed("id", "nameorig"), "nameorig").groupBy("ring").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.count_if(F.col("isfraud") == 1).alias("frauds"))
    return sizes.join(money, "ring")
