"""Streaming jobs: results equal the batch queries, and a restart changes nothing."""

from __future__ import annotations

import os
import tempfile

from ledgerlens.plans import payments as P
from ledgerlens.streaming import ledger_streams as S
from oracle import assert_same_rows, duck


def test_mule_alerts_restart_exactly_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    first = S.mule_alert_stream(spark, folder, out_dir=out)
    n = first.count()
    again = S.mule_alert_stream(spark, folder, out_dir=out)
    assert again.count() == n == again.select("txn_id").distinct().count()
    sql = P.PAYMENTS_CTE + (" SELECT txn_id, step, type, amount, nameorig, namedest, newbalanceorig, "
                            "oldbalancedest, newbalancedest, isfraud FROM sc WHERE mule")
    assert_same_rows(again, duck(folder), sql)


def test_hourly_and_velocity_equal_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(folder)
    out = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    hourly = S.hourly_payment_stream(spark, folder, out_dir=out)
    assert_same_rows(hourly, con, "SELECT step, type, count(*) AS payments, sum(amount)::DECIMAL(28,2) AS "
                                  "total_amount, count(*) FILTER (WHERE isfraud = 1) AS frauds FROM (SELECT DISTINCT "
                                  "txn_id, step, upper(trim(type)) AS type, amount, isfraud FROM ledger) GROUP BY 1, 2")
    again = S.hourly_payment_stream(spark, folder, out_dir=out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hourly.collect()))
    velocity = S.sender_velocity_stream(spark, folder, out_dir=tempfile.mkdtemp(prefix="ledgerlens-stream-"))
    assert_same_rows(velocity, con, P.VELOCITY_SCORE_SQL)


def test_restart_between_arrivals(spark):
    """Files arrive in two waves; the jobs stop after the first and resume on the same checkpoint."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "ledger.parquet")
    table = pq.read_table(src)
    n = table.num_rows
    inbox = tempfile.mkdtemp(prefix="ledgerlens-inbox-")
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    # Late copies: the first rows are delivered again in the last file.
    parts[2] = pa.concat_tables([parts[2], table.slice(0, 25)])
    out_m, out_h, out_v = (tempfile.mkdtemp(prefix="ledgerlens-stream-") for _ in range(3))

    def run_all():
        return (S.mule_alert_stream(spark, inbox, out_dir=out_m, pattern="ledger-*.parquet"),
                S.hourly_payment_stream(spark, inbox, out_dir=out_h, pattern="ledger-*.parquet"),
                S.sender_velocity_stream(spark, inbox, out_dir=out_v, pattern="ledger-*.parquet"))
    pq.write_table(parts[0], os.path.join(inbox, "ledger-0.parquet"))
    run_all()
    for i in (1, 2):
        pq.write_table(parts[i], os.path.join(inbox, f"ledger-{i}.parquet"))
    mule, hourly, velocity = run_all()
    con = duck(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert mule.count() == mule.select("txn_id").distinct().count()
    assert_same_rows(mule, con, P.PAYMENTS_CTE + (" SELECT txn_id, step, type, amount, nameorig, namedest, "
                                                 "newbalanceorig, oldbalancedest, newbalancedest, isfraud FROM sc "
                                                 "WHERE mule"))
    assert_same_rows(hourly, con, "SELECT step, type, count(*) AS payments, sum(amount)::DECIMAL(28,2) AS "
                                  "total_amount, count(*) FILTER (WHERE isfraud = 1) AS frauds FROM (SELECT DISTINCT "
                                  "txn_id, step, upper(trim(type)) AS type, amount, isfraud FROM ledger) GROUP BY 1, 2")
    assert_same_rows(velocity, con, P.VELOCITY_SCORE_SQL)


def test_folder_of_part_files_in_many_batches(spark):
    """A ledger stored as a folder of part files, two files to a batch, with a restart after the first parts."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    parts = spark.read.parquet(os.path.join(odd, "ledger.parquet")).repartition(5, "txn_id")
    inbox = tempfile.mkdtemp(prefix="ledgerlens-inbox-")
    outs = [tempfile.mkdtemp(prefix="ledgerlens-stream-") for _ in range(3)]

    def run_all():
        return [job(spark, inbox, out_dir=out, files_per_batch=2) for job, out in zip(
            (S.mule_alert_stream, S.hourly_payment_stream, S.sender_velocity_stream), outs)]
    parts.filter("txn_id % 2 = 0").write.parquet(f"{inbox}/ledger.parquet")
    run_all()
    parts.write.mode("append").parquet(f"{inbox}/ledger.parquet")  # the first half is delivered again
    mule, hourly, velocity = run_all()
    con = duck(odd)
    assert_same_rows(mule.select("txn_id"), con, P.PAYMENTS_CTE + " SELECT txn_id FROM sc WHERE mule")
    assert_same_rows(hourly.select("step", "type", "payments"), con,
                     "SELECT step, upper(trim(type)) AS type, count(DISTINCT txn_id) AS payments FROM ledger GROUP BY 1, 2")
    assert_same_rows(velocity, con, P.VELOCITY_SCORE_SQL)


def test_nothing_has_arrived(spark):
    inbox = tempfile.mkdtemp(prefix="ledgerlens-inbox-")
    for job in (S.mule_alert_stream, S.hourly_payment_stream, S.sender_velocity_stream):
        assert job(spark, inbox, out_dir=tempfile.mkdtemp(prefix="ledgerlens-stream-"), pattern="ledger-*.parquet").count() == 0


def test_velocity_scores_late_rows_without_state_in_memory(spark):
    """Payments made up for the test: late rows inside and outside a window, a repeat, and a window that moves on."""
    from ledgerlens.sources.tables import LEDGER_SCHEMA

    inbox, out = (tempfile.mkdtemp(prefix="ledgerlens-late-") for _ in range(2))

    def deliver(name, *rows):
        spark.createDataFrame(rows, "txn_id long, nameorig string, step int, namedest string, amount int").selectExpr(
            *[f"cast({f.name if f.name in ('txn_id', 'nameorig', 'step', 'namedest', 'amount') else 'null'} AS "
              f"{f.dataType.simpleString()}) AS {f.name}" for f in LEDGER_SCHEMA]).write.parquet(f"{inbox}/ledger-{name}.parquet")
        found = S.sender_velocity_stream(spark, inbox, out_dir=out, pattern="ledger-*.parquet")
        return {r["nameorig"]: (r["latest_step"], r["txns"], int(r["total"]), r["recipients"]) for r in found.collect()}

    first = deliver("0", (1, "a", 100, "x", 10), (2, "a", 80, "y", 20), (3, "b", 100, "x", 5), (4, "c", 30, "x", 7))
    assert first == {"a": (100, 2, 30, 2), "b": (100, 1, 5, 1), "c": (30, 1, 7, 1)}
    late = deliver("1", (5, "a", 76, "z", 40), (6, "a", 75, "z", 80), (1, "a", 100, "x", 10))
    assert late == first | {"a": (100, 3, 70, 3)}
    moved = deliver("2", (7, "a", 101, "x", 1), (8, "c", 54, "y", 1))
    assert moved == first | {"a": (101, 3, 31, 2), "c": (54, 2, 8, 2)}
    assert not os.path.exists(f"{out}/checkpoint/state")
