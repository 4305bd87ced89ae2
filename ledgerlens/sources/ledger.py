"""Payment ledger preparation: one row per payment, curated tables, quarantine.

The raw ledger is delivered with repeats (identical rows under one ``txn_id``)
and dirty ``type`` text.  ``payments`` is the view every analysis starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.signals import VALID_TYPES, in_scope, norm_type
from ledgerlens.sources.tables import LEDGER_SCHEMA, require_columns

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def payments(raw: DataFrame, columns=None, scoped: bool = False) -> DataFrame:
    """One row per ``txn_id`` with ``type`` trimmed and upper-cased.

    Repeated deliveries are identical rows, so de-duplication is a plain
    ``distinct``: a hash aggregate with map-side combining, whose grouping
    keys let Catalyst push later filters (such as the scope test) below the
    shuffle and prune unused columns down to the Parquet scan.  ``columns``
    narrows the rows explicitly; ``scoped`` keeps cash-out and transfer rows.
    """
    cols = list(dict.fromkeys(["txn_id"] + list(columns or LEDGER_COLUMNS)))
    if scoped and "type" not in cols:
        cols.append("type")
    require_columns(raw, cols)
    df = raw.select(*[norm_type("type").alias("type") if c == "type" else F.col(c) for c in cols])
    if scoped:
        df = df.filter(in_scope())
    return df.distinct()


def validate_reason(type_col: str = "type") -> F.Column:
    """Why a ledger row is rejected, or null when it is valid."""
    t = norm_type(type_col)
    return (F.when(F.col("type").isNull() | ~t.isin(*VALID_TYPES), F.lit("bad type"))
            .when(F.col("amount").isNull(), F.lit("null amount"))
            .when(F.col("amount") < 0, F.lit("negative amount"))
            .when(F.col("step").isNull() | ~F.col("step").between(1, 744), F.lit("step out of range")))


def ledger_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw ledger into a curated table and a quarantine table.

    Curated: valid rows, one per ``txn_id``, type normalised, all other
    columns unchanged.  Quarantine: invalid rows with the raw columns and a
    ``reason``, one per ``txn_id``.  Copies of a txn_id are identical, so a
    txn_id lands wholly on one side.
    """
    require_columns(raw, LEDGER_COLUMNS)
    checked = raw.select(*LEDGER_COLUMNS).withColumn("reason", validate_reason())
    curated = (checked.filter(F.col("reason").isNull())
               .withColumn("type", norm_type("type"))
               .select(*LEDGER_COLUMNS)
               .distinct())
    quarantine = (checked.filter(F.col("reason").isNotNull())
                  .distinct())
    return curated, quarantine
