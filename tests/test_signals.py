"""Hand-worked cases for the payment signals, rules and account scores."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.functions.signals import mismatch, mule_rule
from ledgerlens.operators import accounts, profile, rules, scoring
from ledgerlens.sources.ledger import ledger_ingest, payments
from ledgerlens.sources.tables import LEDGER_SCHEMA


def ledger(spark, rows):
    """Rows of (txn_id, step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest,
    oldbalancedest, newbalancedest, isfraud, isflaggedfraud); made up for the tests."""
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def row(i, amount, type_="TRANSFER", step=1, orig="C1", dest="C9", newo=D(0), oldd=D(0), newd=D(0), fraud=0):
    return (i, step, type_, D(amount), orig, D(0), newo, dest, oldd, newd, fraud, 0)


def test_mismatch_is_exact_decimal(spark):
    df = ledger(spark, [row(1, "0.20", oldd=D("0.10"), newd=D("0.30")), row(2, "0.20", oldd=D("0.10"), newd=D("0.31")),
                        row(3, "0.20", oldd=None, newd=D("0.30"))])
    got = {r.txn_id: r.m for r in df.select("txn_id", mismatch().alias("m")).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_mule_rule_boundary_and_nulls(spark):
    df = ledger(spark, [row(1, "400000.00"), row(2, "400000.01"), row(3, "500000", newo=None),
                        row(4, "500000", type_=" transfer "), row(5, "500000", type_="PAYMENT")])
    p = payments(df)
    got = sorted(r.txn_id for r in p.filter(mule_rule()).collect())
    assert got == [2, 4]


def test_repeated_deliveries_count_once(spark):
    r = row(1, "500000", fraud=1)
    df = ledger(spark, [r, r, r, row(2, "20000")])
    s = rules.mule_rule_summary(payments(df)).first()
    assert (s.alerts, s.frauds_caught, s.false_alerts) == (1, 1, 0)
    assert s.recall_pct == 100.0


def test_zero_divisors_give_null(spark):
    df = ledger(spark, [row(1, "5", type_="PAYMENT")])
    s = rules.mule_rule_summary(payments(df)).first()
    assert s.alerts == 0 and s.precision_pct is None and s.recall_pct is None
    c = rules.confusion_metrics(payments(df)).first()
    assert c.tp + c.fp + c.fn + c.tn == 0 and c.accuracy is None


def test_velocity_example(spark):
    rows = [row(i + 1, a, type_="PAYMENT", step=100 + i, orig="S", dest=d)
            for i, (a, d) in enumerate([("10000", "D1"), ("15000", "D2"), ("8000", "D3"), ("12000", "D1"),
                                         ("250000", "D4")])]
    v = accounts.velocity_score(payments(ledger(spark, rows))).first()
    assert (v.txns, v.total, v.mean_amount, v.largest, v.recipients) == (5, D("295000.00"), 59000.0,
                                                                          D("250000.00"), 4)
    assert v.score == 70.0 and v.high_velocity and not v.high_monetary


def test_velocity_window_is_inclusive(spark):
    rows = [row(1, "1", step=76, orig="S"), row(2, "1", step=75, orig="S"), row(3, "1", step=100, orig="S")]
    v = accounts.velocity_score(payments(ledger(spark, rows))).first()
    assert v.latest_step == 100 and v.txns == 2


def test_amount_points_edges(spark):
    amounts = ["4999.99", "5000", "9999.99", "10000", "249999.99", "250000", "499999.99", "500000", "999999.99",
               "1000000"]
    df = ledger(spark, [row(i, a, type_="CASH_OUT", newo=D(1), oldd=D(1), newd=D(1) + D(a))
                        for i, a in enumerate(amounts)])
    got = [r.amount_points for r in scoring.enhanced_top(payments(df), k=20).orderBy("amount").collect()]
    assert got == [25, 5, 5, 0, 0, 10, 10, 30, 30, 35]


def test_histogram_single_value_type(spark):
    df = ledger(spark, [row(1, "7", type_="DEBIT"), row(2, "7", type_="DEBIT")])
    h = profile.amount_histogram(payments(df), bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 0, 0, 0, 0] and all(r.density is None for r in h)


def test_histogram_last_bin_holds_max(spark):
    df = ledger(spark, [row(i, str(a), type_="DEBIT") for i, a in enumerate([0, 1, 2, 3, 4, 10])])
    h = profile.amount_histogram(payments(df), bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 1, 0, 1]
    assert abs(sum(r.density * 2.0 for r in h) - 1.0) < 1e-9


def test_ledger_ingest_quarantines_and_dedupes(spark):
    good = row(1, "10", type_=" cash_in")
    df = ledger(spark, [good, good, row(2, "-1"), row(3, "5", type_="REFUND"), row(4, "5", step=745)])
    curated, quarantine = ledger_ingest(df)
    assert [(r.txn_id, r.type) for r in curated.collect()] == [(1, "CASH_IN")]
    assert sorted((r.txn_id, r.reason) for r in quarantine.collect()) == [
        (2, "negative amount"), (3, "bad type"), (4, "step out of range")]


def test_random_sample_is_repeatable_and_exact(spark):
    df = ledger(spark, [row(i, "100") for i in range(200)])
    p = payments(df)
    a = sorted(r.txn_id for r in profile.random_sample(p, n=37).collect())
    b = sorted(r.txn_id for r in profile.random_sample(p.repartition(7), n=37).collect())
    c = sorted(r.txn_id for r in profile.random_sample(p, n=37, seed=7).collect())
    assert a == b and len(a) == 37 and a != c
    assert profile.random_sample(p, n=500).count() == 200


def test_quantiles_are_ordered_values(spark):
    df = ledger(spark, [row(i, str(i % 97 + 1), type_="DEBIT") for i in range(1000)])
    q = profile.amount_quantiles(payments(df)).first()
    assert q.p50 <= q.p90 <= q.p99
    assert all(D(1) <= x <= D(97) and x == x.to_integral_value() for x in (q.p50, q.p90, q.p99))


def test_recipient_estimates_close(spark):
    rows = [row(i, "1", orig=f"S{i % 5}", dest=f"D{i % (40 + i % 5)}") for i in range(3000)]
    df = ledger(spark, rows)
    est = {r.nameorig: r.recipients_est for r in profile.approx_recipient_counts(df).collect()}
    exact = {r.nameorig: r.n for r in df.groupBy("nameorig").agg(F.countDistinct("namedest").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
