"""Ledger and table profiling.

All operators take ``pay``: the payments view of ``sources.ledger.payments``
(one row per txn_id, type normalised).  Each is one scan with one small
aggregate; totals that need a second level are computed on the aggregate,
never with a second pass over the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signals import count_if, fresh, in_scope, mismatch, pct, wipe


def payment_summary(pay: DataFrame) -> DataFrame:
    """Rows, first and last hour, distinct types and fraud count over all rows."""
    return pay.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("step").cast("int").alias("first_step"),
        F.max("step").cast("int").alias("last_step"),
        F.countDistinct("type").cast("bigint").alias("types"),
        count_if(F.col("isfraud") == 1).alias("frauds"),
    )


def type_profile(pay: DataFrame) -> DataFrame:
    """Per type: rows, frauds, fraud %, mean amount and total in millions."""
    g = pay.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("isfraud") == 1).alias("frauds"),
        F.avg("amount").cast("double").alias("mean_amount"),
        F.sum("amount").alias("total"),
    )
    return g.select(
        "type", F.col("rows").cast("bigint").alias("rows"), "frauds",
        pct(F.col("frauds"), F.col("rows")).alias("fraud_pct"),
        "mean_amount",
        (F.col("total") / F.lit(1000000)).cast("double").alias("total_millions"),
    )


def amount_histogram(pay: DataFrame, bins: int = 50, value: str = "amount", by: str = "type") -> DataFrame:
    """Equal-width histogram of ``value`` over each group's own min-max range.

    Bin b covers [lo + (b-1)w, lo + bw), the last bin also holding hi.  Every
    bin of every group is listed, empty ones with count 0.  The per-group
    bounds, one row per type, are broadcast to the rows; the counting itself
    is one partial-aggregated shuffle.
    """
    v = F.col(value).cast("double")
    bounds = pay.groupBy(by).agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(F.lit(1)).alias("n"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = (pay.select(by, v.alias("v")).join(F.broadcast(bounds), by)
              .select(by, F.when(F.col("w") > 0,
                                 F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
                      .otherwise(1).cast("int").alias("bin")))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(by, "lo", "w", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left")
    return out.select(
        by, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.try_divide(F.coalesce(F.col("count"), F.lit(0)).cast("double"),
                     F.when(F.col("w") > 0, F.col("n") * F.col("w"))).alias("density"),
    )


def scope_totals(pay: DataFrame) -> DataFrame:
    """In-scope rows split into fraud and legitimate."""
    return pay.filter(in_scope()).agg(
        F.count(F.lit(1)).cast("bigint").alias("in_scope"),
        count_if(F.col("isfraud") == 1).alias("frauds"),
        count_if(F.col("isfraud") == 0).alias("legitimate"),
    )


def fraud_share_by_type(pay: DataFrame, scoped: bool = True) -> DataFrame:
    """Each type's share of all fraud (in-scope types only when ``scoped``)."""
    df = pay.filter(in_scope()) if scoped else pay
    g = df.groupBy("type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                               count_if(F.col("isfraud") == 1).alias("frauds"))
    # The grouped result has one row per type, so a global window over it is tiny.
    total = F.sum("frauds").over(Window.partitionBy())
    return g.select("type", "rows", "frauds", pct(F.col("frauds"), total).alias("share_pct"))


def class_profile(pay: DataFrame) -> DataFrame:
    """Fraud against legitimate in-scope payments: amounts, balances, parties, signals."""
    return pay.filter(in_scope()).groupBy("isfraud").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("amount").cast("double").alias("mean_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("newbalanceorig").cast("double").alias("mean_newbalanceorig"),
        F.avg("oldbalancedest").cast("double").alias("mean_oldbalancedest"),
        F.countDistinct("nameorig").cast("bigint").alias("senders"),
        F.countDistinct("namedest").cast("bigint").alias("recipients"),
        F.avg(F.when(wipe(), 1.0).otherwise(0.0)).alias("wipe_rate"),
        F.avg(F.when(fresh(), 1.0).otherwise(0.0)).alias("fresh_rate"),
    )


# Upper-exclusive bracket edges for amount_bracket_rates.
BRACKET_EDGES = (5000, 10000, 25000, 50000, 75000, 100000, 250000, 500000, 1000000)


def amount_bracket_rates(pay: DataFrame, edges=BRACKET_EDGES) -> DataFrame:
    """In-scope rows, frauds and fraud % per amount bracket (non-empty brackets)."""
    a = F.col("amount")
    bracket = None
    for i, edge in enumerate(edges):
        cond = a < F.lit(edge)
        bracket = F.when(cond, i + 1) if bracket is None else bracket.when(cond, i + 1)
    bracket = bracket.otherwise(len(edges) + 1)
    g = (pay.filter(in_scope()).select(bracket.alias("bracket"), "isfraud")
         .groupBy("bracket").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                 count_if(F.col("isfraud") == 1).alias("frauds")))
    lowers = F.array(*[F.lit(None).cast("decimal(18,2)")] + [F.lit(e).cast("decimal(18,2)") for e in edges])
    uppers = F.array(*[F.lit(e).cast("decimal(18,2)") for e in edges] + [F.lit(None).cast("decimal(18,2)")])
    return g.select(
        F.col("bracket").cast("int").alias("bracket"),
        F.get(lowers, F.col("bracket") - 1).alias("lower"),
        F.get(uppers, F.col("bracket") - 1).alias("upper"),
        "rows", "frauds", pct(F.col("frauds"), F.col("rows")).alias("fraud_pct"),
    ).orderBy("bracket")


def signal_rates(pay: DataFrame) -> DataFrame:
    """Fraud rate per value of type and of the wipe, mismatch and fresh signals.

    The four dimensions are unpivoted into (dimension, value) pairs so one
    aggregate (one shuffle, tiny output) answers all of them.
    """
    def flag(c):
        return F.when(c, "1").otherwise("0")

    wide = pay.filter(in_scope()).select(
        F.col("type").alias("d_type"), flag(wipe()).alias("d_wipe"),
        flag(mismatch()).alias("d_mismatch"), flag(fresh()).alias("d_fresh"), "isfraud")
    long = wide.unpivot("isfraud", ["d_type", "d_wipe", "d_mismatch", "d_fresh"], "dimension", "value")
    g = (long.withColumn("dimension", F.substring("dimension", 3, 20))
         .groupBy("dimension", "value")
         .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), count_if(F.col("isfraud") == 1).alias("frauds")))
    return g.select("dimension", "value", "rows", "frauds", pct(F.col("frauds"), F.col("rows")).alias("fraud_pct"))


def column_profile(tables: dict) -> DataFrame:
    """Declared type, rows and null count per column of each named raw table.

    One aggregate per table computes every column's null count in a single
    scan; the wide result row is unpivoted to one row per column.
    """
    out = None
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        rows = []
        for i, field in enumerate(df.schema.fields):
            rows.append(F.struct(F.lit(field.name).alias("column_name"),
                                 F.lit(field.dataType.simpleString()).alias("data_type"),
                                 F.col(f"n{i}").alias("nulls")))
        one = agg.select(F.col("__rows").cast("bigint").alias("rows"), F.inline(F.array(*rows)))
        one = one.select(F.lit(name).alias("table_name"), "column_name", "data_type", "rows", "nulls")
        out = one if out is None else out.unionByName(one)
    return out


def random_sample(pay: DataFrame, n: int = 20000, seed: int = 42, under=1000000) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, eligible) in-scope rows under ``under``.

    Each row gets a seeded hash of its txn_id as a random key; the n smallest
    keys win.  The key depends only on (txn_id, seed), so the sample is the
    same whatever the partitioning.  Counts of keys by their leading 16 bits
    first tell how far up the n-th key can lie, so little more than n rows
    are ever sorted.
    """
    eligible = pay.filter(in_scope() & (F.col("amount") < F.lit(under)))
    key = F.xxhash64(F.col("txn_id"), F.lit(seed))
    ranges = eligible.groupBy(F.shiftright(key, 48).alias("r")).agg(F.count(F.lit(1)).alias("c"))
    below = F.sum("c").over(Window.orderBy("r")) - F.col("c")  # at most 65,536 rows
    last = ranges.select("r", below.alias("below")).filter(F.col("below") < n).agg(F.max("r")).scalar()
    return (eligible.filter(F.shiftright(key, 48) <= last).withColumn("_k", key).orderBy("_k", "txn_id").limit(n)
            .select("txn_id", "step", "type", "amount", "nameorig", "namedest", "isfraud"))


def amount_quantiles(pay: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of amount per type (Greenwald-Khanna sketches).

    Each sketch has a rank error of at most n / ``accuracy`` and returns
    values that occur in the data.  Sketches merge map-side, so a hot type
    costs no more than any other.
    """
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    g = pay.groupBy("type").agg(q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return g.select("type", *[F.get(F.col("q"), i).cast("decimal(18,2)").alias(nm) for i, nm in enumerate(names)])


def approx_recipient_counts(raw: DataFrame, log_size: int = 11) -> DataFrame:
    """Estimated distinct recipients per sender (HyperLogLog), over raw rows.

    A sketch ignores repeated values, so repeated deliveries need no
    de-duplicating shuffle; the per-sender sketches merge map-side.  A sketch
    of few values stays small and one of many takes up to 2 ** ``log_size``
    bytes, for a standard error of about 2 %.
    """
    sketch = F.hll_sketch_agg("namedest", log_size)
    return raw.groupBy("nameorig").agg(
        F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint").alias("recipients_est"))
