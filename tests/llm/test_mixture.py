from __future__ import annotations

import re
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import mixture
from ledgerlens.session import materialize


def _targets(sizes: dict, weights=(3, 1, 2), share=1.5) -> dict:
    """Reshare the excess step by step."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, free, out = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return out


def test_targets_follow_weights_and_stop_at_twice_the_source(spark):
    for case in ([("b", 10), ("a", 500), (None, 90), ("é", 400), ("c", 0)], [("a", 7)], [("a", 100), ("b", 100), ("c", 100)]):
        got = mixture.source_targets(spark.createDataFrame(case, "source string, size long")).collect()
        want = _targets(dict(case))
        assert {r["source"] for r in got} == set(want)
        assert all(abs(r["target"] - want[r["source"]]) < 1e-6 for r in got)


@settings(max_examples=80, deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=8), st.integers(0, 900))
def test_subset_sum_equals_brute_force(counts, budget):
    sizes, n = np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)
    taken = mixture.choose_counts(sizes, n, budget)
    assert (taken >= 0).all() and (taken <= n).all() and sizes @ taken <= max(budget, 0)
    # From the shares that every size gives first, the best sum within the budget is reached.
    base = n if sizes @ n <= budget else np.array([int(c) * budget // int(sizes @ n) for c in n])
    sums = {int(sizes @ base)}
    for s, free in zip(sizes.tolist(), (n - base).tolist(), strict=True):
        sums = {x + k * s for x in sums for k in range(free + 1) if x + k * s <= budget} or sums
    assert sizes @ taken == max(sums)


def test_long_documents_fill_a_budget_that_they_fit():
    for sizes, counts, budget in (([60_000, 50_000], [1, 2], 100_000), ([9_000, 8_500, 7_001], [1, 1, 1], 15_501),
                                  ([2_800_000, 2_500_000], [1, 2], 5_000_000),
                                  ([28_000_000, 25_000_000], [1, 2], 50_000_000)):
        sizes = np.array(sizes, np.int64)
        assert sizes @ mixture.choose_counts(sizes, np.array(counts, np.int64), budget) == budget


def test_many_documents_of_many_lengths_fill_a_budget():
    draw = np.random.default_rng(2)
    sizes, counts = np.arange(1000, 20_000, 3), draw.integers(1, 4, 6334)
    assert sizes @ mixture.choose_counts(sizes, counts, 50_000_001) == 50_000_001


def test_a_hundred_thousand_books_need_little_memory():
    draw = np.random.default_rng(3)
    sizes, counts = np.unique(draw.integers(131_073, 500_000, 100_000), return_counts=True)
    budget = int(sizes @ counts) // 3
    tracemalloc.start()
    taken = mixture.choose_counts(sizes, counts, budget)
    assert tracemalloc.get_traced_memory()[1] < 2 ** 30
    tracemalloc.stop()
    assert (taken <= counts).all() and sizes @ taken == budget


def test_mix_of_odd_texts(odd_texts):
    sizes = materialize(odd_texts.select("doc_id", "source", "text", mixture.word_count().alias("size")))
    rows = mixture.mix_sources(sizes).collect()
    assert len(rows) == odd_texts.count() and all(0 <= r["copies"] <= 2 for r in rows)
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows)
    again = mixture.mix_sources(materialize(sizes.repartition(5))).collect()
    assert sorted((str(r["doc_id"]), r["copies"]) for r in rows) == sorted((str(r["doc_id"]), r["copies"]) for r in again)
    assert mixture.mix_sources(sizes.filter(F.lit(False))).count() == 0


def test_each_source_meets_its_target(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = materialize(docs.select("doc_id", "source", mixture.word_count().alias("size")))
    mixed = mixture.mix_sources(sizes)
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("w"),
                                         F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least")).collect():
        assert abs(r["w"] - r["target"]) <= max(0.02 * r["target"], 40)
