"""Mixing sources to target weights: whole documents are repeated or chosen until each source meets its word budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import rank_within
from ledgerlens.session import materialize

#: What an exact subset sum spends at the end of a budget, in lengths of the longest document.
EXACT_LENGTHS = 16


def word_count(text: str = "text") -> F.Column:
    """Words between white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` of all words.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight until none is above.  The
    windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (totals.withColumn("_w", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("_cap", most * F.col("source_size")))
    # Sources reach their cap in the order of cap / weight; the first that does not reach it sets the common level.
    by_level = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everyone)
              - F.sum("_cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)).cast("double"))
             / F.sum("_w").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    first = share * F.sum("source_size").over(everyone) / F.sum("_w").over(everyone)
    leveled = weighed.withColumn("_level", F.coalesce(level, first))
    common = F.max(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))).over(everyone)
    return leveled.withColumn("_common", common).select(
        "source", "source_size", F.least("_cap", F.coalesce(F.col("_common") * F.col("_w"), "_cap")).alias("target"))


def choose_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near ``budget`` as can be from below.

    Every size first gives its share of the budget, rounded down.  Sizes then
    give one more document each, the longest first, while more than
    ``EXACT_LENGTHS`` of the longest are left.  A bounded-knapsack dynamic
    program spends the rest, in memory that grows with the longest document
    and not with the budget.
    """
    total = int(sizes @ counts)
    if total <= budget:
        return counts.copy()
    taken = np.array([int(n) * budget // total for n in counts], np.int64)
    left = budget - int(sizes @ taken)
    more = np.flatnonzero((sizes > 0) & (taken < counts))
    more = more[np.argsort(-sizes[more])]
    given = np.cumsum(sizes[more])
    n = int(np.searchsorted(given, left - EXACT_LENGTHS * int(sizes.max()), "right"))
    taken[more[:n]] += 1
    left -= int(given[n - 1]) if n else 0
    # Bit s of ``sums`` is set when some choice has s words; lots of 1, 2, 4 … documents stand for each count.
    # ``first`` tells which lot reached a sum first: the rest of that sum was reached by earlier lots.
    mask, sums, lots, first = (1 << (left + 1)) - 1, 1, [], np.zeros(left + 1, np.int32)
    open_sizes = np.flatnonzero((sizes > 0) & (sizes <= left) & (taken < counts))
    for i in open_sizes[np.argsort(-sizes[open_sizes])]:
        free, lot = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while free and not sums >> left:
            lot = min(lot, free)
            new = (sums << (lot * int(sizes[i]))) & mask & ~sums
            first[_set_bits(new)] = len(lots)
            lots.append((i, lot))
            sums |= new
            free, lot = free - lot, lot * 2
    at = sums.bit_length() - 1
    while at:
        i, lot = lots[first[at]]
        taken[i] += lot
        at -= lot * int(sizes[i])
    return taken


def _set_bits(number: int) -> np.ndarray:
    """The places of the bits that are set."""
    words = np.frombuffer(number.to_bytes(-(-number.bit_length() // 64) * 8, "little"), np.uint64)
    at = np.flatnonzero(words)
    word, bit = np.nonzero(np.unpackbits(words[at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return at[word] * 64 + bit


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix: adds ``source_size``, ``target`` and ``copies``.

    ``docs`` is a stored table with ``doc_id``, ``source`` and ``size`` (words).
    All of a source is taken as often as its target allows; the rest of the
    budget is a subset sum over its counts by exact size, and the documents of
    a size are chosen by a seeded hash, so reruns agree.  Empty documents get
    the whole copies only.  Repeated rows count as documents of their own.
    """
    targets = source_targets(docs, weights, share, most)
    histogram = docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    t = targets.select(F.col("source").alias("_s"), "source_size", "target")
    plan = histogram.join(t, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    def plan_source(rows: pd.DataFrame) -> pd.DataFrame:
        whole, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        times = int(target // whole) if whole else 0
        chosen = choose_counts(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64),
                               int(target - times * whole + 0.5)) if whole else 0
        if times >= most:
            chosen = 0
        return rows.assign(times=times, chosen=chosen)[
            ["source", "size", "source_size", "target", "times", "chosen"]]

    planned = materialize(plan.groupBy("source").applyInPandas(
        plan_source, "source string, size long, source_size long, target double, times long, chosen long"), "mixture")
    p = planned.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "source_size", "target",
                       F.col("times").alias("_times"), F.col("chosen").alias("_chosen"))
    joined = docs.join(p, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")))
    return (rank_within(joined, ["source", "size"], ["doc_id"], seed)
            .withColumn("copies", F.col("_times") + (F.col("rank") < F.col("_chosen")).cast("long"))
            .drop("_s", "_z", "_times", "_chosen", "rank"))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                     seed: int = 0) -> DataFrame:
    """The mix itself: each row of the stored table ``docs`` as often as ``mix_sources`` takes it.

    Rows with the same id, source and text are taken equally often.
    """
    boxed = docs.select(F.struct("*").alias("row"))
    key = F.xxhash64(F.col("row.text").cast("string"))
    sizes = materialize(boxed.select("row.doc_id", "row.source", word_count("row.text").alias("size"), key.alias("key")), "sizes")
    taken = (mix_sources(sizes, weights, share, most, seed).filter("copies > 0").groupBy("doc_id", "source", "key")
             .agg(F.max("copies").cast("int").alias("copies")))
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
            & (key == F.col("key")))
    return (boxed.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("row.*"))
