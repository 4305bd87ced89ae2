from __future__ import annotations

import time

import numpy as np
import pytest

from ledgerlens.llm import jobs, metric_search, near_vectors
from ledgerlens.session import materialize


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up vectors in clusters, with copies, ties, zeros, nulls and non-finite components."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 24))
    rows = [(i, [float(x) for x in np.float32(centres[i % 30] + 0.4 * draw.normal(size=24))]) for i in range(3000)]
    rows += [(3000 + i, rows[50][1]) for i in range(200)]
    rows += [(3200, None), (3250, [None] * 24), (3251, [float("nan")] * 24), (3252, [float("inf")] * 24),
             (3300, [0.0] * 24), (3350, rows[7][1])]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).write.parquet(f"{path}/embeddings.parquet")
    return path, {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all()}


def best(scores: dict[int, float], k: int) -> list[tuple[int, float]]:
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_largest_products_equal_brute_force(spark, folder):
    path, vectors = folder
    found = {}
    for r in jobs.largest_products(spark, path).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    steps = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    assert set(found) == {i for i in steps if i % 50 == 0}
    for i, ranks in found.items():
        wanted = best({j: int(steps[i] @ s) for j, s in steps.items() if j != i}, 5)
        assert [ranks[k] for k in range(1, 6)] == wanted


def test_nearest_vectors_have_exact_scores_and_high_recall(spark, folder):
    path, vectors = folder
    unit = {i: v / np.sqrt(v @ v) for i, v in vectors.items() if v.any()}
    found = {}
    for r in jobs.nearest_vectors(spark, path).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in unit if i % 50 == 0}
    hits = 0
    for i, near in found.items():
        scores = {j: float(unit[i] @ u) for j, u in unit.items() if j != i}
        assert len(near) == 5 and all(abs(scores[j] - s) < 1e-12 for j, s in near)
        hits += sum(s >= best(scores, 5)[-1][1] - 1e-12 for _, s in near)
    assert hits >= 0.9 * 5 * len(found)


def test_unclustered_vectors_with_many_copies_get_five_near_ones_each(spark):
    # Made-up vectors without clusters; a third of all are copies of one.
    draw = np.random.default_rng(9)
    rows = [(i, [float(x) for x in draw.normal(size=24)]) for i in range(2000)]
    rows += [(2000 + i, rows[1][1]) for i in range(1000)]
    table = materialize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = np.array([v for _, v in rows])
    unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
    found = {}
    for r in near_vectors.nearest_neighbours(table, table.filter("vec_id < 2000 and vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append(r["score"])
    assert len(found) == 100 and all(len(scores) == 5 for scores in found.values())
    hits = 0
    for i, scores in found.items():
        fifth = np.sort(np.delete(unit @ unit[i], i))[-5]
        hits += sum(s >= fifth - 1e-12 for s in scores)
    assert hits >= 0.9 * 500


def test_many_queries_search_a_page_together():
    # Made-up vectors without clusters, so that most leaves are opened.  One query at a time takes about 20 s.
    rows = np.floor(np.random.default_rng(10).normal(size=(16_384, 64)) * 30)
    longest = float((rows * rows).sum(1).max())
    lifted = np.column_stack([rows, np.sqrt(longest - (rows * rows).sum(1))])
    ids, centre, began = np.arange(len(rows)), lifted.mean(0), time.process_time()
    tree = metric_search.build(lifted, ids, centre, np.sqrt(((lifted - centre) ** 2).sum(1)))
    asked = np.arange(0, len(rows), 8)
    run = metric_search.Search(lifted, ids, rows[asked], asked, np.full(len(asked), np.inf), longest, 1e-3, 5)
    run.visit(tree, np.arange(len(asked)), np.sqrt(((run.lifted - centre) ** 2).sum(1)))
    assert time.process_time() - began < 10
    for i in range(0, len(asked), 100):
        scores = {j: s for j, s in enumerate((rows @ rows[asked[i]]).tolist()) if j != asked[i]}
        assert list(zip(run.best_ids[i].tolist(), run.best[i].tolist(), strict=True)) == best(scores, 5)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = metric_search.largest_products(few, few.filter("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 2, 1.0), (2, 1, 0.0)]
    assert metric_search.largest_products(few.limit(0), few.limit(0)).count() == 0
