"""Structured Streaming jobs over the payment ledger.

Each job reads the ledger files of a folder as a stream, keeps its state in a
checkpoint folder and writes a result table.  Stopping a job and starting it
again on the same checkpoint resumes where it stopped: nothing is lost and
nothing is counted twice.

Tables written by ``foreachBatch`` carry the micro-batch id.  A batch that is
replayed after a failure writes its rows again, so readers take, per key, a
row of the latest batch (``latest_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.signals import count_if, mule_rule, norm_type
from ledgerlens.operators.accounts import latest_steps, latest_windows, window_velocity
from ledgerlens.session import fresh_dir, materialize, path_exists, release, shuffled
from ledgerlens.sources.tables import LEDGER_SCHEMA

#: Ledger files read into one micro-batch.
FILES_PER_BATCH = 1000

ALERT_COLUMNS = ["txn_id", "step", "type", "amount", "nameorig", "namedest", "newbalanceorig", "oldbalancedest",
                 "newbalancedest", "isfraud"]


def ledger_stream(spark: SparkSession, folder: str, pattern: str = "ledger.parquet",
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ledger of ``folder`` as a stream, type normalised.

    ``pattern`` matches ledger files, or folders of part files.
    """
    # In braces any name is a glob; as a plain path the source would take folders only.
    return (spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder.rstrip("/") + "/{" + pattern + "}").withColumn("type", norm_type("type")))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that a stream writes; empty as long as nothing has arrived."""
    reader = spark.read.schema(schema)
    return reader.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def latest_rows(log: DataFrame, keys, value_cols) -> DataFrame:
    """The current table behind a ``foreachBatch`` change log: per key, the latest batch's row."""
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return last.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def _append(changes: DataFrame, batch_id: int, path: str) -> None:
    changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


#: Files that the rows of one day and batch are spread over.
FILES_PER_DAY = 4


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.floor(F.coalesce("step", F.lit(-1)) / 24).cast("int"))


def _append_by_day(rows: DataFrame, path: str) -> None:
    """Add payments to a table stored by event day."""
    (_by_day(rows).repartition("day", F.pmod("txn_id", F.lit(FILES_PER_DAY)))
     .write.mode("append").partitionBy("day").parquet(path))


# --- mule alerts ---------------------------------------------------------------

def mule_alert_stream(spark: SparkSession, folder: str, out_dir: str | None = None, over=400000,
                      pattern: str = "ledger.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Emit every payment that fires the mule rule exactly once, however often it is delivered.

    The rule is a per-row filter, so only alerting rows reach the
    de-duplicating state (one key per alert, never per payment).  No
    watermark is used: a late payment is never dropped.  The file sink and
    its checkpoint give exactly-once output across restarts.
    """
    root = out_dir or fresh_dir(spark, "mule-alerts")
    alerts = (ledger_stream(spark, folder, pattern, files_per_batch).filter(mule_rule(over)).select(*ALERT_COLUMNS)
              .dropDuplicates(["txn_id"]))
    _run(alerts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/alerts"),
         f"{root}/checkpoint")
    return _stored(spark, f"{root}/alerts", alerts.schema)


# --- hourly totals ---------------------------------------------------------------

HOURLY_VALUES = ["payments", "total_amount", "frauds"]


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Per (event hour, type): payments, value and frauds, each distinct row counted once."""
    return rows.distinct().groupBy("step", "type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        count_if(F.col("isfraud") == 1).alias("frauds"))


def hourly_payment_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                          pattern: str = "ledger.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per (event hour, type): payments, value and frauds, kept current as rows stream in.

    Each micro-batch adds its rows to a table stored by event day and counts
    the days that it touched again, from their distinct rows.  So a late row
    corrects its own hour, a repeated delivery or a replayed batch changes
    nothing, no row is ever dropped, and the stream holds no state in memory.
    """
    root = out_dir or fresh_dir(spark, "hourly-payments")
    rows = ledger_stream(spark, folder, pattern, files_per_batch).select("txn_id", "step", "type", "amount", "isfraud")

    def update(batch: DataFrame, batch_id: int) -> None:
        _append_by_day(batch, f"{root}/rows")
        touched = [r["day"] for r in _by_day(batch).select("day").distinct().collect()]  # days of the calendar
        stored = batch.sparkSession.read.parquet(f"{root}/rows").filter(F.col("day").isin(touched))
        _append(hourly_totals(stored.drop("day")), batch_id, f"{root}/changes")

    _run(rows.writeStream.foreachBatch(update), f"{root}/checkpoint")
    log = _stored(spark, f"{root}/changes", hourly_totals(spark.createDataFrame([], rows.schema)).schema.add("batch_id", "long"))
    return latest_rows(log, ["step", "type"], HOURLY_VALUES)


# --- sender velocity ------------------------------------------------------------

VELOCITY_VALUES = ["latest_step", "txns", "total", "mean_amount", "largest", "recipients", "high_velocity",
                   "high_monetary", "score"]


def sender_velocity_stream(spark: SparkSession, folder: str, out_dir: str | None = None, lookback: int = 24,
                           pattern: str = "ledger.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each sender's latest-window velocity score, kept current while the ledger streams in.

    The state of the senders is a table of their payments by event day, beside
    the checkpoint.  Each micro-batch adds its rows and scores the senders
    that paid at or after its first step again.  Their windows start at most
    ``lookback`` steps before that, so older days are not read.  A repeated
    delivery changes nothing, and a late row older than the window is ignored.
    """
    root = out_dir or fresh_dir(spark, "sender-velocity")
    rows = ledger_stream(spark, folder, pattern, files_per_batch).select("txn_id", "nameorig", "step", "namedest", "amount")

    def update(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("step")).first()[0]
        if first is None:
            return
        _append_by_day(batch, f"{root}/rows")
        stored = batch.sparkSession.read.schema(_by_day(batch).schema).parquet(f"{root}/rows").filter(
            F.col("day") >= (first - lookback) // 24).drop("day")
        latest = materialize(latest_steps(stored).filter(F.col("latest_step") >= first), "latest-steps")
        _append(window_velocity(latest_windows(stored, shuffled(latest), lookback).distinct()), batch_id, f"{root}/changes")
        release(latest)

    _run(rows.writeStream.foreachBatch(update), f"{root}/checkpoint")
    empty = spark.createDataFrame([], rows.schema).withColumn("latest_step", F.col("step"))
    log = _stored(spark, f"{root}/changes", window_velocity(empty).schema.add("batch_id", "long"))
    return latest_rows(log, ["nameorig"], VELOCITY_VALUES)
