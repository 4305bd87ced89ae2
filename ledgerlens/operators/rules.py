"""Detection rules over the payment ledger and their evaluation.

Every measure is a conditional aggregate, so several rules, cutoffs or
detectors are answered by one scan of the payments instead of one query each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signals import (count_if, enhanced_score, in_scope, mule_rule, pct, point_score,
                                          ratio)

# Candidate amount cutoffs for calibrating the mule rule.
SWEEP_THRESHOLDS = (100000, 150000, 200000, 250000, 300000, 350000, 400000, 450000, 500000,
                    600000, 750000, 1000000)


def _dec(x) -> Column:
    return F.lit(x).cast("decimal(18,2)")


def threshold_rule(pay: DataFrame, over=10000) -> DataFrame:
    """Baseline rule: every in-scope payment above ``over``; how many alerts are false."""
    alert = F.col("amount") > _dec(over)
    g = pay.filter(in_scope()).agg(
        count_if(alert).alias("alerts"),
        count_if(alert & (F.col("isfraud") == 1)).alias("frauds"),
        count_if(alert & (F.col("isfraud") == 0)).alias("false_alerts"))
    return g.select("alerts", "frauds", "false_alerts",
                    pct(F.col("false_alerts"), F.col("alerts")).alias("false_share_pct"))


def mule_rule_summary(pay: DataFrame, over=400000) -> DataFrame:
    """Alerts, catches, false alerts, precision and recall of the mule rule."""
    alert = mule_rule(over)
    fraud = F.col("isfraud") == 1
    g = pay.filter(in_scope()).agg(
        count_if(alert).alias("alerts"),
        count_if(alert & fraud).alias("frauds_caught"),
        count_if(alert & (F.col("isfraud") == 0)).alias("false_alerts"),
        count_if(fraud).alias("_frauds"))
    return g.select("alerts", "frauds_caught", "false_alerts",
                    pct(F.col("false_alerts"), F.col("alerts")).alias("false_share_pct"),
                    pct(F.col("frauds_caught"), F.col("alerts")).alias("precision_pct"),
                    pct(F.col("frauds_caught"), F.col("_frauds")).alias("recall_pct"))


def threshold_sweep(pay: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Alerts, catches, precision and recall of the mule rule at each cutoff.

    All cutoffs are counted in one scan (two conditional sums per cutoff) and
    the wide row is unpivoted; cutoffs without alerts are left out.
    """
    fraud = F.col("isfraud") == 1
    aggs = [count_if(fraud).alias("_frauds")]
    for i, t in enumerate(thresholds):
        aggs.append(count_if(mule_rule(t)).alias(f"a{i}"))
        aggs.append(count_if(mule_rule(t) & fraud).alias(f"c{i}"))
    g = pay.filter(in_scope()).agg(*aggs)
    rows = F.array(*[F.struct(_dec(t).alias("threshold"), F.col(f"a{i}").alias("alerts"),
                              F.col(f"c{i}").alias("frauds_caught")) for i, t in enumerate(thresholds)])
    long = g.select("_frauds", F.inline(rows))
    return (long.filter(F.col("alerts") > 0)
            .select("threshold", "alerts", "frauds_caught",
                    pct(F.col("frauds_caught"), F.col("alerts")).alias("precision_pct"),
                    pct(F.col("frauds_caught"), F.col("_frauds")).alias("recall_pct")))


def _rule_rows(pay: DataFrame, rules: dict) -> DataFrame:
    """Per named rule: alerts and catches among in-scope rows, plus in-scope frauds."""
    fraud = F.col("isfraud") == 1
    aggs = [count_if(fraud).alias("_frauds")]
    for i, cond in enumerate(rules.values()):
        aggs += [count_if(cond).alias(f"a{i}"), count_if(cond & fraud).alias(f"c{i}")]
    g = pay.filter(in_scope()).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(i).alias("_order"),
                              F.col(f"a{i}").alias("alerts"), F.col(f"c{i}").alias("caught"))
                     for i, name in enumerate(rules)])
    return g.select("_frauds", F.inline(rows))


def default_rules(baseline_over=10000, mule_over=400000) -> dict:
    """The baseline amount rule and the mule rule, in that order."""
    return {"baseline": F.col("amount") > _dec(baseline_over), "mule": mule_rule(mule_over)}


def rule_comparison(pay: DataFrame, rules: dict | None = None, baseline: str = "baseline") -> DataFrame:
    """Rules side by side with the % reduction in alerts against the baseline."""
    rules = rules or default_rules()
    long = _rule_rows(pay, rules)
    # The long table has one row per rule, so a global window over it is tiny.
    base = F.max(F.when(F.col("rule") == baseline, F.col("alerts"))).over(Window.partitionBy())
    return long.select(
        "rule", "alerts", F.col("caught").alias("frauds_caught"),
        pct(F.col("caught"), F.col("alerts")).alias("precision_pct"),
        pct(base - F.col("alerts"), base).alias("reduction_pct"), "_order",
    ).orderBy("_order").drop("_order")


def rule_coverage(pay: DataFrame, rules: dict | None = None) -> DataFrame:
    """Of all in-scope frauds, how many each rule catches and misses."""
    rules = rules or default_rules()
    long = _rule_rows(pay, rules)
    caught_pct = pct(F.col("caught"), F.col("_frauds"))
    return long.select(
        F.col("rule"), F.col("_frauds").alias("frauds"), "caught",
        (F.col("_frauds") - F.col("caught")).alias("missed"),
        caught_pct.alias("caught_pct"), (F.lit(100.0) - caught_pct).alias("missed_pct"), "_order",
    ).orderBy("_order").drop("_order")


def confusion_metrics(pay: DataFrame, predicted: Column | None = None, label: str = "isfraud") -> DataFrame:
    """Confusion matrix and rates (fractions) of a rule against the label, in scope."""
    pred = predicted if predicted is not None else mule_rule()
    actual = F.col(label) == 1
    g = pay.filter(in_scope()).agg(
        count_if(pred & actual).alias("tp"), count_if(pred & ~actual).alias("fp"),
        count_if(~pred & actual).alias("fn"), count_if(~pred & ~actual).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return g.select(
        "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        ratio(fp, fp + tn).alias("false_positive_rate"), ratio(tn, fp + tn).alias("specificity"),
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"))


def default_detectors() -> dict:
    """The four production detectors: baseline, mule rule, point and enhanced score."""
    return {
        "baseline": F.col("amount") > _dec(10000),
        "mule": mule_rule(),
        "point_score": point_score() >= 75,
        "enhanced_score": enhanced_score() >= 75,
    }


def alert_volume(pay: DataFrame, detectors: dict | None = None, days: int = 365) -> DataFrame:
    """Total alerts per detector and daily alerts rounded half up (integer arithmetic)."""
    detectors = detectors or default_detectors()
    long = _rule_rows(pay, detectors)
    daily = F.floor((F.col("alerts") * 2 + F.lit(days)) / F.lit(2 * days)).cast("bigint")
    return long.select(F.col("rule").alias("detector"), "alerts", daily.alias("daily_alerts"), "_order") \
        .orderBy("_order").drop("_order")


def alert_workload(pay: DataFrame, detectors: dict | None = None, minutes: float = 5, hours: float = 8,
                   cost: float = 75000, days: int = 365, baseline: str = "baseline") -> DataFrame:
    """Review hours, staff and yearly cost per detector and the saving against the baseline."""
    detectors = detectors or default_detectors()
    long = _rule_rows(pay, detectors)
    a = F.col("alerts").cast("double")
    staff = a * minutes / 60.0 / (hours * days)
    out = long.select(F.col("rule").alias("detector"), "alerts", "_order",
                      (a / days).alias("daily_alerts"), (a / days * minutes / 60.0).alias("daily_hours"),
                      staff.alias("staff"), (staff * cost).alias("yearly_cost"))
    base = F.max(F.when(F.col("detector") == baseline, F.col("yearly_cost"))).over(Window.partitionBy())
    return out.select("detector", "alerts", "daily_alerts", "daily_hours", "staff", "yearly_cost",
                      (base - F.col("yearly_cost")).alias("saving"), "_order").orderBy("_order").drop("_order")
