"""Payment-ledger jobs: each reads the ledger from a folder of tables and runs one analysis.

Every job de-duplicates repeated deliveries and normalises the payment type
through ``sources.ledger.payments``, reading only the columns it needs.  The
``*_SQL`` constants state the same results in plain SQL over the raw
``ledger`` table; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.signals import fresh, mismatch, mule_rule, wipe
from ledgerlens.operators import accounts, profile, rules, scoring
from ledgerlens.operators.graph_algorithms import connected_components
from ledgerlens.session import fresh_dir, materialize
from ledgerlens.sources.ledger import ledger_ingest as split_ledger
from ledgerlens.sources.ledger import payments
from ledgerlens.sources.sinks import write_run_table, write_table
from ledgerlens.sources.tables import read_table

SIGNAL_COLS = ["type", "amount", "newbalanceorig", "oldbalancedest", "newbalancedest", "isfraud"]


def _pay(spark: SparkSession, folder: str, cols=None) -> DataFrame:
    return payments(read_table(spark, folder, "ledger"), cols)


# --- profiling -------------------------------------------------------------

def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, first and last hour, distinct payment types and fraud count."""
    return profile.payment_summary(_pay(spark, folder, ["step", "type", "isfraud"]))


def type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: rows, frauds, fraud %, mean amount and total in millions."""
    return profile.type_profile(_pay(spark, folder, ["type", "amount", "isfraud"]))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin equal-width amount histogram per type over the type's own range."""
    return profile.amount_histogram(_pay(spark, folder, ["type", "amount"]), bins=50)


def scope_totals(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope (cash-out and transfer) rows, frauds and legitimate rows."""
    return profile.scope_totals(_pay(spark, folder, ["type", "isfraud"]))


def fraud_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-scope type's share of in-scope fraud."""
    return profile.fraud_share_by_type(_pay(spark, folder, ["type", "isfraud"]))


def class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud against legitimate in-scope payments."""
    return profile.class_profile(_pay(spark, folder, SIGNAL_COLS + ["nameorig", "namedest"]))


def amount_bracket_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate of in-scope payments in ten amount brackets."""
    return profile.amount_bracket_rates(_pay(spark, folder, ["type", "amount", "isfraud"]))


def signal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per value of type, wipe, mismatch and fresh."""
    return profile.signal_rates(_pay(spark, folder, SIGNAL_COLS))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Declared type, rows and nulls per column of the raw ledger and wire tables."""
    return profile.column_profile({"ledger": read_table(spark, folder, "ledger"),
                                   "wire_reports": read_table(spark, folder, "wire_reports")})


def random_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable uniform sample of 20,000 in-scope payments under one million."""
    cols = ["step", "type", "amount", "nameorig", "namedest", "isfraud"]
    return profile.random_sample(_pay(spark, folder, cols), n=20000, seed=42)


def amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per type."""
    return profile.amount_quantiles(_pay(spark, folder, ["type", "amount"]))


def approx_recipient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct recipients per sender over the whole raw ledger."""
    return profile.approx_recipient_counts(read_table(spark, folder, "ledger"))


# --- rules -------------------------------------------------------------------

def threshold_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rule: in-scope payments above 10,000."""
    return rules.threshold_rule(_pay(spark, folder, ["type", "amount", "isfraud"]))


def mule_rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, catches, precision and recall of the mule rule."""
    return rules.mule_rule_summary(_pay(spark, folder, SIGNAL_COLS))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The mule rule at twelve amount cutoffs."""
    return rules.threshold_sweep(_pay(spark, folder, SIGNAL_COLS))


def rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and mule rule side by side with the alert reduction."""
    return rules.rule_comparison(_pay(spark, folder, SIGNAL_COLS))


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the mule rule against the fraud label."""
    return rules.confusion_metrics(_pay(spark, folder, SIGNAL_COLS))


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of in-scope fraud each rule catches and misses."""
    return rules.rule_coverage(_pay(spark, folder, SIGNAL_COLS))


def alert_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Total and daily alerts per detector."""
    return rules.alert_volume(_pay(spark, folder, SIGNAL_COLS))


def alert_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Review hours, staff, cost and saving per detector."""
    return rules.alert_workload(_pay(spark, folder, SIGNAL_COLS))


# --- accounts ----------------------------------------------------------------

def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most active in-scope senders."""
    return accounts.active_accounts(_pay(spark, folder, ["type", "nameorig", "amount", "step", "isfraud"]))


def behavior_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat senders by behaviour segment with each segment's fraud."""
    return accounts.behavior_segments(_pay(spark, folder, ["type", "nameorig", "amount", "step", "isfraud"]))


def smurf_score(spark: SparkSession, folder: str) -> DataFrame:
    """0-100 structuring score for senders of evenly sized, evenly spaced payments."""
    return accounts.smurf_score(_pay(spark, folder, ["type", "nameorig", "amount", "step"]))


def account_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 in-scope senders by total with velocity class."""
    return accounts.account_velocity(_pay(spark, folder, ["type", "nameorig", "namedest", "amount", "step"]))


def velocity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every sender's latest-24-hour velocity score."""
    return accounts.velocity_score(_pay(spark, folder, ["nameorig", "namedest", "amount", "step"]))


# --- scores ------------------------------------------------------------------

def point_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rule points for every payment."""
    return scoring.point_scores(_pay(spark, folder, ["type", "amount", "newbalanceorig", "oldbalancedest",
                                                      "newbalancedest"]))


def enhanced_score(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 highest enhanced scores among in-scope payments."""
    return scoring.enhanced_top(_pay(spark, folder, SIGNAL_COLS + ["nameorig"]))


def score_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Point score at 75 against enhanced score at 75, 85 and 90."""
    return scoring.score_comparison(_pay(spark, folder, SIGNAL_COLS))


def score_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, frauds and precision per enhanced score ≥ 50."""
    return scoring.score_precision(_pay(spark, folder, SIGNAL_COLS))


def score_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Running alerts, frauds, precision and recall from the top score down."""
    return scoring.score_cumulative(_pay(spark, folder, SIGNAL_COLS))


def recommend_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended enhanced-score cutoff under a precision floor and alert budget."""
    return scoring.recommend_cutoff(scoring.score_cumulative(_pay(spark, folder, SIGNAL_COLS)))


def composite_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 highest composite scores among rule hits and high-probability rows."""
    return scoring.composite_queue(_pay(spark, folder, SIGNAL_COLS + ["nameorig", "namedest"]))


# --- the same results in SQL over the raw ledger ----------------------------

PAYMENTS_CTE = """WITH p AS (
  SELECT DISTINCT txn_id, step, upper(trim(type)) AS type, amount, nameorig, oldbalanceorg, newbalanceorig,
         namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud
  FROM ledger),
s AS (SELECT *,
         coalesce(newbalanceorig = 0, false) AS wipe,
         coalesce(oldbalancedest = 0, false) AS fresh,
         coalesce(oldbalancedest + amount <> newbalancedest, false) AS mism
  FROM p WHERE type IN ('CASH_OUT', 'TRANSFER')),
sc AS (SELECT *,
         (CASE WHEN wipe THEN 30 ELSE 0 END + CASE WHEN type = 'TRANSFER' THEN 25 ELSE 10 END
          + CASE WHEN mism THEN 20 ELSE 0 END) AS pscore,
         (CASE WHEN wipe THEN 30 ELSE 0 END + CASE WHEN type = 'TRANSFER' THEN 25 ELSE 10 END
          + CASE WHEN mism THEN 20 ELSE 0 END
          + CASE WHEN amount < 5000 THEN 25 WHEN amount < 10000 THEN 5 WHEN amount < 250000 THEN 0
                 WHEN amount < 500000 THEN 10 WHEN amount < 1000000 THEN 30 ELSE 35 END) AS escore,
         (amount > 400000 AND wipe AND fresh AND mism) AS mule
  FROM s)
"""

PAYMENT_SUMMARY_SQL = PAYMENTS_CTE + """
SELECT count(*) AS rows, min(step)::INT AS first_step, max(step)::INT AS last_step,
       count(DISTINCT type) AS types, count(*) FILTER (WHERE isfraud = 1) AS frauds FROM p"""

TYPE_PROFILE_SQL = PAYMENTS_CTE + """
SELECT type, count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds,
       100.0 * (count(*) FILTER (WHERE isfraud = 1))::DOUBLE / count(*) AS fraud_pct,
       avg(amount)::DOUBLE AS mean_amount, (sum(amount) / 1000000)::DOUBLE AS total_millions
FROM p GROUP BY type"""

SCOPE_TOTALS_SQL = PAYMENTS_CTE + """
SELECT count(*) AS in_scope, count(*) FILTER (WHERE isfraud = 1) AS frauds,
       count(*) FILTER (WHERE isfraud = 0) AS legitimate FROM s"""

FRAUD_SHARE_BY_TYPE_SQL = PAYMENTS_CTE + """
SELECT type, count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds,
       100.0 * (count(*) FILTER (WHERE isfraud = 1))::DOUBLE
         / nullif(sum(count(*) FILTER (WHERE isfraud = 1)) OVER (), 0) AS share_pct
FROM s GROUP BY type"""

CLASS_PROFILE_SQL = PAYMENTS_CTE + """
SELECT isfraud, count(*) AS rows, avg(amount)::DOUBLE AS mean_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, avg(newbalanceorig)::DOUBLE AS mean_newbalanceorig,
       avg(oldbalancedest)::DOUBLE AS mean_oldbalancedest, count(DISTINCT nameorig) AS senders,
       count(DISTINCT namedest) AS recipients, avg(CASE WHEN wipe THEN 1.0 ELSE 0.0 END)::DOUBLE AS wipe_rate,
       avg(CASE WHEN fresh THEN 1.0 ELSE 0.0 END)::DOUBLE AS fresh_rate
FROM s GROUP BY isfraud"""

AMOUNT_BRACKET_RATES_SQL = PAYMENTS_CTE + """,
b AS (SELECT CASE WHEN amount < 5000 THEN 1 WHEN amount < 10000 THEN 2 WHEN amount < 25000 THEN 3
                  WHEN amount < 50000 THEN 4 WHEN amount < 75000 THEN 5 WHEN amount < 100000 THEN 6
                  WHEN amount < 250000 THEN 7 WHEN amount < 500000 THEN 8 WHEN amount < 1000000 THEN 9
                  ELSE 10 END AS bracket, isfraud FROM s),
e AS (SELECT * FROM (VALUES (1, NULL, 5000), (2, 5000, 10000), (3, 10000, 25000), (4, 25000, 50000),
                            (5, 50000, 75000), (6, 75000, 100000), (7, 100000, 250000), (8, 250000, 500000),
                            (9, 500000, 1000000), (10, 1000000, NULL)) t(bracket, lo, hi))
SELECT b.bracket::INT AS bracket, any_value(e.lo)::DECIMAL(18,2) AS lower, any_value(e.hi)::DECIMAL(18,2) AS upper,
       count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds,
       100.0 * (count(*) FILTER (WHERE isfraud = 1))::DOUBLE / count(*) AS fraud_pct
FROM b JOIN e USING (bracket) GROUP BY b.bracket ORDER BY b.bracket"""

SIGNAL_RATES_SQL = PAYMENTS_CTE + """,
u AS (SELECT 'type' AS dimension, type AS value, isfraud FROM s
      UNION ALL SELECT 'wipe', CASE WHEN wipe THEN '1' ELSE '0' END, isfraud FROM s
      UNION ALL SELECT 'mismatch', CASE WHEN mism THEN '1' ELSE '0' END, isfraud FROM s
      UNION ALL SELECT 'fresh', CASE WHEN fresh THEN '1' ELSE '0' END, isfraud FROM s)
SELECT dimension, value, count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds,
       100.0 * (count(*) FILTER (WHERE isfraud = 1))::DOUBLE / count(*) AS fraud_pct
FROM u GROUP BY dimension, value"""

THRESHOLD_RULE_SQL = PAYMENTS_CTE + """
SELECT count(*) FILTER (WHERE amount > 10000) AS alerts,
       count(*) FILTER (WHERE amount > 10000 AND isfraud = 1) AS frauds,
       count(*) FILTER (WHERE amount > 10000 AND isfraud = 0) AS false_alerts,
       100.0 * (count(*) FILTER (WHERE amount > 10000 AND isfraud = 0))::DOUBLE
         / nullif(count(*) FILTER (WHERE amount > 10000), 0) AS false_share_pct
FROM s"""

MULE_RULE_SUMMARY_SQL = PAYMENTS_CTE + """,
m AS (SELECT count(*) FILTER (WHERE mule) AS alerts, count(*) FILTER (WHERE mule AND isfraud = 1) AS caught,
             count(*) FILTER (WHERE mule AND isfraud = 0) AS fa, count(*) FILTER (WHERE isfraud = 1) AS frauds
      FROM sc)
SELECT alerts, caught AS frauds_caught, fa AS false_alerts,
       100.0 * fa::DOUBLE / nullif(alerts, 0) AS false_share_pct,
       100.0 * caught::DOUBLE / nullif(alerts, 0) AS precision_pct,
       100.0 * caught::DOUBLE / nullif(frauds, 0) AS recall_pct FROM m"""

THRESHOLD_SWEEP_SQL = PAYMENTS_CTE + """,
t AS (SELECT unnest([100000, 150000, 200000, 250000, 300000, 350000, 400000, 450000, 500000, 600000, 750000,
                     1000000]) AS threshold),
f AS (SELECT count(*) AS frauds FROM s WHERE isfraud = 1),
a AS (SELECT t.threshold, count(sc.txn_id) AS alerts, count(sc.txn_id) FILTER (WHERE sc.isfraud = 1) AS caught
      FROM t LEFT JOIN sc ON sc.amount > t.threshold AND sc.wipe AND sc.fresh AND sc.mism GROUP BY t.threshold)
SELECT threshold::DECIMAL(18,2) AS threshold, alerts, caught AS frauds_caught,
       100.0 * caught::DOUBLE / alerts AS precision_pct, 100.0 * caught::DOUBLE / nullif(f.frauds, 0) AS recall_pct
FROM a, f WHERE alerts > 0"""

RULE_COMPARISON_SQL = PAYMENTS_CTE + """,
r AS (SELECT count(*) FILTER (WHERE amount > 10000) AS ba, count(*) FILTER (WHERE amount > 10000 AND isfraud = 1) AS bc,
             count(*) FILTER (WHERE mule) AS ma, count(*) FILTER (WHERE mule AND isfraud = 1) AS mc FROM sc)
SELECT 'baseline' AS rule, ba AS alerts, bc AS frauds_caught, 100.0 * bc::DOUBLE / nullif(ba, 0) AS precision_pct,
       CASE WHEN ba > 0 THEN 0.0 END AS reduction_pct FROM r
UNION ALL
SELECT 'mule', ma, mc, 100.0 * mc::DOUBLE / nullif(ma, 0), 100.0 * (ba - ma)::DOUBLE / nullif(ba, 0) FROM r"""

CONFUSION_METRICS_SQL = PAYMENTS_CTE + """,
c AS (SELECT count(*) FILTER (WHERE mule AND isfraud = 1) AS tp, count(*) FILTER (WHERE mule AND isfraud <> 1) AS fp,
             count(*) FILTER (WHERE NOT mule AND isfraud = 1) AS fn,
             count(*) FILTER (WHERE NOT mule AND isfraud <> 1) AS tn FROM sc)
SELECT tp, fp, fn, tn, tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(tp + fn, 0) AS recall,
       fp::DOUBLE / nullif(fp + tn, 0) AS false_positive_rate, tn::DOUBLE / nullif(fp + tn, 0) AS specificity,
       (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS accuracy FROM c"""

RULE_COVERAGE_SQL = PAYMENTS_CTE + """,
c AS (SELECT count(*) AS frauds, count(*) FILTER (WHERE amount > 10000) AS bc, count(*) FILTER (WHERE mule) AS mc
      FROM sc WHERE isfraud = 1)
SELECT 'baseline' AS rule, frauds, bc AS caught, frauds - bc AS missed,
       100.0 * bc::DOUBLE / nullif(frauds, 0) AS caught_pct, 100.0 - 100.0 * bc::DOUBLE / nullif(frauds, 0) AS missed_pct
FROM c UNION ALL
SELECT 'mule', frauds, mc, frauds - mc, 100.0 * mc::DOUBLE / nullif(frauds, 0),
       100.0 - 100.0 * mc::DOUBLE / nullif(frauds, 0) FROM c"""

_DETECTOR_COUNTS = """,
d AS (SELECT count(*) FILTER (WHERE amount > 10000) AS b, count(*) FILTER (WHERE mule) AS m,
             count(*) FILTER (WHERE pscore >= 75) AS ps, count(*) FILTER (WHERE escore >= 75) AS es FROM sc),
v AS (SELECT 'baseline' AS detector, b AS alerts FROM d UNION ALL SELECT 'mule', m FROM d
      UNION ALL SELECT 'point_score', ps FROM d UNION ALL SELECT 'enhanced_score', es FROM d)"""

ALERT_VOLUME_SQL = PAYMENTS_CTE + _DETECTOR_COUNTS + """
SELECT detector, alerts, floor((2 * alerts + 365) / 730)::BIGINT AS daily_alerts FROM v"""

ALERT_WORKLOAD_SQL = PAYMENTS_CTE + _DETECTOR_COUNTS + """,
w AS (SELECT detector, alerts, alerts::DOUBLE / 365 AS daily_alerts, alerts::DOUBLE / 365 * 5 / 60.0 AS daily_hours,
             alerts::DOUBLE * 5 / 60.0 / (8 * 365) AS staff FROM v)
SELECT detector, alerts, daily_alerts, daily_hours, staff, staff * 75000 AS yearly_cost,
       max(CASE WHEN detector = 'baseline' THEN staff * 75000 END) OVER () - staff * 75000 AS saving FROM w"""

ACTIVE_ACCOUNTS_SQL = PAYMENTS_CTE + """,
a AS (SELECT nameorig, count(*) AS txns, sum(amount)::DECIMAL(28,2) AS total, avg(amount)::DOUBLE AS mean_amount,
             bool_or(isfraud = 1) AS any_fraud FROM s GROUP BY nameorig HAVING count(*) >= 3)
SELECT (row_number() OVER (ORDER BY txns DESC, total, nameorig))::INT AS rank, nameorig, txns, total, mean_amount,
       any_fraud FROM a ORDER BY rank LIMIT 20"""

BEHAVIOR_SEGMENTS_SQL = PAYMENTS_CTE + """,
a AS (SELECT nameorig, count(*) AS n, sum(amount) AS total, avg(amount) AS mean, max(amount) AS largest,
             max(amount) / nullif(sum(amount), 0) AS ratio, max(step) - min(step) AS span, max(isfraud) AS f
      FROM s GROUP BY nameorig HAVING count(*) >= 2),
g AS (SELECT *, CASE WHEN n >= 3 AND ratio < 0.6 AND mean < 500000 THEN 'Distributed'
                     WHEN ratio > 0.8 AND largest > 500000 THEN 'Concentrated'
                     WHEN n >= 3 AND span > 10 AND mean BETWEEN 100000 AND 500000 THEN 'Regular'
                     ELSE 'Mixed' END AS segment FROM a)
SELECT segment, count(*) AS accounts, avg(n)::DOUBLE AS avg_count, avg(total)::DOUBLE AS avg_total,
       avg(mean)::DOUBLE AS avg_mean, count(*) FILTER (WHERE f = 1) AS fraud_accounts,
       100.0 * (count(*) FILTER (WHERE f = 1))::DOUBLE / count(*) AS fraud_pct
FROM g GROUP BY segment"""

SMURF_SCORE_SQL = PAYMENTS_CTE + """,
a AS (SELECT nameorig, count(*) AS txns, sum(amount) AS total, avg(amount) AS mean,
             stddev_samp(amount::DOUBLE) / nullif(avg(amount), 0)::DOUBLE AS cv,
             (max(step) - min(step))::DOUBLE / nullif(count(*) - 1, 0) AS gap_hours
      FROM s GROUP BY nameorig)
SELECT nameorig, txns, total::DECIMAL(28,2) AS total, mean::DOUBLE AS mean_amount, cv, gap_hours,
       ((CASE WHEN cv < 0.5 THEN 40 ELSE 20 END)
        + (CASE WHEN gap_hours BETWEEN 5 AND 30 THEN 30 WHEN gap_hours < 5 THEN 15 ELSE 0 END)
        + (CASE WHEN mean BETWEEN 50000 AND 300000 THEN 30 ELSE 0 END))::INT AS score
FROM a WHERE txns >= 3 AND total >= 100000 AND cv < 1"""

ACCOUNT_VELOCITY_SQL = PAYMENTS_CTE + """,
a AS (SELECT nameorig, count(*) AS txns, sum(amount)::DECIMAL(28,2) AS total, count(DISTINCT namedest) AS recipients,
             (max(step) - min(step))::INT AS span_hours FROM s GROUP BY nameorig HAVING count(*) >= 3)
SELECT (row_number() OVER (ORDER BY total DESC, nameorig))::INT AS rank, nameorig, txns, total, recipients,
       span_hours, total::DOUBLE / nullif(span_hours, 0) AS per_hour,
       CASE WHEN txns >= 5 THEN 'High Frequency' WHEN total >= 500000 THEN 'High Monetary' ELSE 'Moderate' END
         AS class
FROM a ORDER BY rank LIMIT 20"""

VELOCITY_SCORE_SQL = PAYMENTS_CTE + """,
l AS (SELECT p.*, max(step) OVER (PARTITION BY nameorig) AS latest FROM p),
a AS (SELECT nameorig, any_value(latest)::INT AS latest_step, count(*) AS txns, sum(amount)::DECIMAL(28,2) AS total,
             avg(amount)::DOUBLE AS mean_amount, max(amount) AS largest, count(DISTINCT namedest) AS recipients
      FROM l WHERE step >= latest - 24 GROUP BY nameorig)
SELECT *, txns >= 5 AS high_velocity, total >= 500000 AS high_monetary,
       (CASE WHEN txns >= 5 THEN 50.0 ELSE 0.0 END
        + CASE WHEN total >= 500000 THEN least(total::DOUBLE / 50000.0, 30.0) ELSE 0.0 END
        + CASE WHEN recipients >= 3 THEN 20.0 ELSE 0.0 END)::DOUBLE AS score
FROM a"""

POINT_SCORE_SQL = PAYMENTS_CTE + """
SELECT txn_id, type, coalesce(newbalanceorig = 0, false) AS wipe,
       coalesce(oldbalancedest + amount <> newbalancedest, false) AS mismatch,
       (CASE WHEN newbalanceorig = 0 THEN 30 ELSE 0 END
        + CASE WHEN type = 'TRANSFER' THEN 25 WHEN type = 'CASH_OUT' THEN 10 ELSE 0 END
        + CASE WHEN oldbalancedest + amount <> newbalancedest THEN 20 ELSE 0 END)::INT AS score
FROM p"""

ENHANCED_SCORE_SQL = PAYMENTS_CTE + """
SELECT (row_number() OVER (ORDER BY escore DESC, amount DESC, txn_id))::INT AS rank, txn_id, nameorig, type, amount,
       isfraud, (escore - pscore)::INT AS amount_points, escore::INT AS score
FROM sc ORDER BY rank LIMIT 50"""

SCORE_COMPARISON_SQL = PAYMENTS_CTE + """,
c AS (SELECT count(*) FILTER (WHERE isfraud = 1) AS frauds,
             count(*) FILTER (WHERE pscore >= 75) AS f1, count(*) FILTER (WHERE pscore >= 75 AND isfraud = 1) AS c1,
             count(*) FILTER (WHERE escore >= 75) AS f2, count(*) FILTER (WHERE escore >= 75 AND isfraud = 1) AS c2,
             count(*) FILTER (WHERE escore >= 85) AS f3, count(*) FILTER (WHERE escore >= 85 AND isfraud = 1) AS c3,
             count(*) FILTER (WHERE escore >= 90) AS f4, count(*) FILTER (WHERE escore >= 90 AND isfraud = 1) AS c4
      FROM sc),
u AS (SELECT 'point>=75' AS detector, f1 AS flagged, c1 AS caught, frauds FROM c
      UNION ALL SELECT 'enhanced>=75', f2, c2, frauds FROM c UNION ALL SELECT 'enhanced>=85', f3, c3, frauds FROM c
      UNION ALL SELECT 'enhanced>=90', f4, c4, frauds FROM c)
SELECT detector, flagged, caught, 100.0 * caught::DOUBLE / nullif(flagged, 0) AS precision_pct,
       100.0 * caught::DOUBLE / nullif(frauds, 0) AS recall_pct FROM u"""

SCORE_PRECISION_SQL = PAYMENTS_CTE + """
SELECT escore::INT AS score, count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds,
       100.0 * (count(*) FILTER (WHERE isfraud = 1))::DOUBLE / count(*) AS precision_pct
FROM sc WHERE escore >= 50 GROUP BY escore"""

SCORE_CUMULATIVE_SQL = PAYMENTS_CTE + """,
g AS (SELECT escore AS score, count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds FROM sc GROUP BY escore),
c AS (SELECT score, sum(rows) OVER (ORDER BY score DESC) AS alerts, sum(frauds) OVER (ORDER BY score DESC) AS cf,
             sum(CASE WHEN score >= 50 THEN frauds ELSE 0 END) OVER () AS ff, sum(frauds) OVER () AS af FROM g)
SELECT score::INT AS score, alerts::BIGINT AS alerts, cf::BIGINT AS frauds,
       100.0 * cf::DOUBLE / nullif(alerts, 0) AS precision_pct, 100.0 * cf::DOUBLE / nullif(ff, 0) AS recall_pct,
       100.0 * cf::DOUBLE / nullif(af, 0) AS recall_all_pct
FROM c WHERE score >= 50"""

RECOMMEND_CUTOFF_SQL = PAYMENTS_CTE + """,
g AS (SELECT escore AS score, count(*) AS rows, count(*) FILTER (WHERE isfraud = 1) AS frauds FROM sc GROUP BY escore),
c AS (SELECT score, sum(rows) OVER (ORDER BY score DESC) AS alerts, sum(frauds) OVER (ORDER BY score DESC) AS cf,
             sum(CASE WHEN score >= 50 THEN frauds ELSE 0 END) OVER () AS ff FROM g),
cum AS (SELECT score, alerts::BIGINT AS alerts, cf::BIGINT AS frauds,
               100.0 * cf::DOUBLE / nullif(alerts, 0) AS precision_pct, 100.0 * cf::DOUBLE / nullif(ff, 0) AS recall_pct
        FROM c WHERE score >= 50),
t AS (SELECT * FROM cum ORDER BY score DESC LIMIT 15),
b AS (SELECT max(score) AS best FROM t WHERE precision_pct >= 2.0 AND alerts <= 200000)
SELECT coalesce(best, 75)::INT AS cutoff, best IS NULL AS fallback, cum.alerts, cum.frauds, cum.precision_pct,
       cum.recall_pct
FROM b LEFT JOIN cum ON cum.score = coalesce(best, 75)"""

COMPOSITE_QUEUE_SQL = PAYMENTS_CTE + """,
q AS (SELECT txn_id, nameorig, namedest, amount, escore / 110.0 AS p, CASE WHEN mule THEN 1 ELSE 0 END AS rule
      FROM sc),
r AS (SELECT *, 15.0 * rule + 70.0 * p AS score FROM q WHERE rule = 1 OR p > 0.7)
SELECT (row_number() OVER (ORDER BY score DESC, txn_id))::INT AS rank, txn_id, nameorig, namedest, amount,
       p::DOUBLE AS p, rule::INT AS rule, score::DOUBLE AS score,
       CASE WHEN score >= 75 THEN 'CRITICAL' WHEN score >= 50 THEN 'MEDIUM' WHEN score >= 30 THEN 'LOW'
            ELSE 'NEGLIGIBLE' END AS tier
FROM r ORDER BY rank LIMIT 100"""

AMOUNT_HISTOGRAM_SQL = PAYMENTS_CTE + """,
b AS (SELECT type, min(amount)::DOUBLE AS lo, max(amount)::DOUBLE AS hi, count(*) AS n,
             (max(amount)::DOUBLE - min(amount)::DOUBLE) / 50.0 AS w FROM p GROUP BY type),
x AS (SELECT p.type, CASE WHEN b.w > 0 THEN least(floor((p.amount::DOUBLE - b.lo) / b.w) + 1, 50) ELSE 1 END AS bin
      FROM p JOIN b USING (type)),
c AS (SELECT type, bin, count(*) AS cnt FROM x GROUP BY type, bin),
g AS (SELECT b.*, unnest(range(1, 51)) AS bin FROM b)
SELECT g.type, g.bin::INT AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.cnt, 0) AS count,
       CASE WHEN g.w > 0 THEN coalesce(c.cnt, 0)::DOUBLE / (g.n * g.w) END AS density
FROM g LEFT JOIN c ON c.type = g.type AND c.bin = g.bin"""


# --- curated tables --------------------------------------------------------------

def ledger_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw ledger, write quarantined rows and the curated payments table.

    Both tables go to a new folder of this run; returns the curated table.
    """
    curated, quarantine = split_ledger(read_table(spark, folder, "ledger"))
    root = out_dir or fresh_dir(spark, "ledger")
    write_table(quarantine, f"{root}/quarantine")
    return write_table(curated, f"{root}/payments")


def mule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment that fires the mule rule, with the parties and signals an investigator needs."""
    pay = _pay(spark, folder, SIGNAL_COLS + ["step", "nameorig", "namedest"])
    return pay.filter(mule_rule()).select("txn_id", "step", "type", "amount", "nameorig", "namedest",
                                          wipe().alias("wipe"), fresh().alias("fresh"),
                                          mismatch().alias("mismatch"), "isfraud")


def mule_rings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Groups of three or more accounts joined by mule alerts; writes each account's ring as table ``account_rings``."""
    alerts = materialize(mule_alerts(spark, folder).select("txn_id", "nameorig", "namedest", "amount", "isfraud"), "alerts")
    links = alerts.select(F.col("nameorig").alias("src"), F.col("namedest").alias("dst"))
    accounts_of = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    members = connected_components(accounts_of, links).withColumnRenamed("component", "ring")
    return accounts.payment_rings(alerts, write_run_table(spark, members, "account_rings", out_dir))


MULE_ALERTS_SQL = PAYMENTS_CTE + """
SELECT txn_id, step, type, amount, nameorig, namedest, wipe, fresh, mism AS mismatch, isfraud FROM sc WHERE mule"""

LEDGER_INGEST_SQL = """
SELECT DISTINCT txn_id, step, upper(trim(type)) AS type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest,
       oldbalancedest, newbalancedest, isfraud, isflaggedfraud
FROM ledger
WHERE upper(trim(type)) IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') AND amount IS NOT NULL
  AND amount >= 0 AND step BETWEEN 1 AND 744"""
