"""Point scores, score calibration and the composite review queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signals import (amount_points, count_if, enhanced_score, in_scope, mismatch, mule_rule,
                                          pct, point_score, wipe)
from ledgerlens.operators.accounts import top_k


def point_scores(pay: DataFrame) -> DataFrame:
    """Rule points for every payment: wipe, mismatch and the 0-75 score."""
    return pay.select("txn_id", "type", wipe().alias("wipe"), mismatch().alias("mismatch"),
                      point_score().alias("score"))


def enhanced_top(pay: DataFrame, k: int = 50) -> DataFrame:
    """The k highest enhanced scores in scope, then larger amount, then smaller txn_id."""
    s = pay.filter(in_scope()).select("txn_id", "nameorig", "type", "amount", "isfraud",
                                      amount_points().alias("amount_points"), enhanced_score().alias("score"))
    return top_k(s, k, [F.desc("score"), F.desc("amount"), F.asc("txn_id")])


# Detectors compared by score_comparison: (name, score kind, cutoff).
SCORE_DETECTORS = (("point>=75", "point", 75), ("enhanced>=75", "enhanced", 75),
                   ("enhanced>=85", "enhanced", 85), ("enhanced>=90", "enhanced", 90))


def score_comparison(pay: DataFrame, detectors=SCORE_DETECTORS) -> DataFrame:
    """Flagged, caught, precision and recall per score cutoff, all in one scan."""
    scores = {"point": point_score(), "enhanced": enhanced_score()}
    fraud = F.col("isfraud") == 1
    aggs = [count_if(fraud).alias("_frauds")]
    for i, (_, kind, cutoff) in enumerate(detectors):
        flagged = scores[kind] >= cutoff
        aggs += [count_if(flagged).alias(f"f{i}"), count_if(flagged & fraud).alias(f"c{i}")]
    g = pay.filter(in_scope()).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("detector"), F.col(f"f{i}").alias("flagged"),
                              F.col(f"c{i}").alias("caught")) for i, (name, _, _) in enumerate(detectors)])
    long = g.select("_frauds", F.inline(rows))
    return long.select("detector", "flagged", "caught",
                       pct(F.col("caught"), F.col("flagged")).alias("precision_pct"),
                       pct(F.col("caught"), F.col("_frauds")).alias("recall_pct"))


def _score_counts(pay: DataFrame) -> DataFrame:
    """Rows and frauds per enhanced score value (at most 111 rows)."""
    return (pay.filter(in_scope()).select(enhanced_score().alias("score"), "isfraud")
            .groupBy("score").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                  count_if(F.col("isfraud") == 1).alias("frauds")))


def score_precision(pay: DataFrame, floor: int = 50) -> DataFrame:
    """Rows, frauds and precision for each enhanced score value ≥ ``floor``."""
    g = _score_counts(pay).filter(F.col("score") >= floor)
    return g.select("score", "rows", "frauds", pct(F.col("frauds"), F.col("rows")).alias("precision_pct"))


def score_cumulative(pay: DataFrame, floor: int = 50) -> DataFrame:
    """Running alerts, frauds, precision and recall from the top score down.

    The running sums run over the per-score counts (at most 111 rows), so the
    unpartitioned window is cheap at any ledger size.
    """
    g = _score_counts(pay)
    everything = Window.partitionBy()
    down = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_frauds = F.sum("frauds").over(everything)
    floor_frauds = F.sum(F.when(F.col("score") >= floor, F.col("frauds")).otherwise(0)).over(everything)
    c = g.select("score", F.sum("rows").over(down).alias("alerts"), F.sum("frauds").over(down).alias("cf"),
                 floor_frauds.alias("_ff"), all_frauds.alias("_af"))
    return c.filter(F.col("score") >= floor).select(
        "score", F.col("alerts").cast("bigint").alias("alerts"), F.col("cf").cast("bigint").alias("frauds"),
        pct(F.col("cf"), F.col("alerts")).alias("precision_pct"),
        pct(F.col("cf"), F.col("_ff")).alias("recall_pct"),
        pct(F.col("cf"), F.col("_af")).alias("recall_all_pct"))


def recommend_cutoff(cumulative: DataFrame, top: int = 15, min_precision: float = 2.0,
                     max_alerts: int = 200000, fallback: int = 75) -> DataFrame:
    """Highest of the top score values meeting both limits, else the fallback cutoff."""
    best = (cumulative.orderBy(F.desc("score")).limit(top)
            .filter((F.col("precision_pct") >= min_precision) & (F.col("alerts") <= max_alerts))
            .agg(F.max("score").alias("best")))
    pick = best.select(F.coalesce(F.col("best"), F.lit(fallback)).cast("int").alias("cutoff"),
                       F.col("best").isNull().alias("fallback"))
    return pick.join(cumulative, pick["cutoff"] == cumulative["score"], "left").select(
        "cutoff", "fallback", "alerts", "frauds", "precision_pct", "recall_pct")


def composite_score(rule: Column, p: Column, rule_weight: float = 0.3, model_weight: float = 0.7) -> Column:
    """0.3 × 50 × rule + 0.7 × 100 × p."""
    return F.lit(rule_weight * 50.0) * rule.cast("double") + F.lit(model_weight * 100.0) * p.cast("double")


def queue_tier(score: Column) -> Column:
    """Score-only tier: CRITICAL ≥ 75, MEDIUM ≥ 50, LOW ≥ 30, else NEGLIGIBLE."""
    return (F.when(score >= 75, "CRITICAL").when(score >= 50, "MEDIUM").when(score >= 30, "LOW")
            .otherwise("NEGLIGIBLE"))


def review_level(rule: Column, p: Column, score: Column) -> Column:
    """Review level: CRITICAL on rule and p ≥ 0.70, else by score (HIGH 75, MEDIUM 50, LOW 30)."""
    return (F.when((rule == 1) & (p >= 0.70), "CRITICAL").when(score >= 75, "HIGH")
            .when(score >= 50, "MEDIUM").when(score >= 30, "LOW").otherwise("NEGLIGIBLE"))


LEVEL_PRIORITY = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4, "NEGLIGIBLE": 5}


def level_priority(level: Column) -> Column:
    """Priority 1 (CRITICAL) to 5 (NEGLIGIBLE)."""
    expr = None
    for name, prio in LEVEL_PRIORITY.items():
        expr = F.when(level == name, prio) if expr is None else expr.when(level == name, prio)
    return expr.cast("int")


def composite_queue(pay: DataFrame, probability: Column | None = None, k: int = 100,
                    min_p: float = 0.7) -> DataFrame:
    """Highest composite scores among rows that fire the mule rule or have p > ``min_p``.

    Without a model, ``probability`` defaults to enhanced score / 110.
    """
    p = probability if probability is not None else enhanced_score().cast("double") / F.lit(110.0)
    s = pay.filter(in_scope()).select(
        "txn_id", "nameorig", "namedest", "amount", p.alias("p"),
        F.when(mule_rule(), 1).otherwise(0).alias("rule"))
    s = s.withColumn("score", composite_score(F.col("rule"), F.col("p"))) \
         .withColumn("tier", queue_tier(F.col("score"))) \
         .filter((F.col("rule") == 1) | (F.col("p") > min_p))
    return top_k(s, k, [F.desc("score"), F.asc("txn_id")])
