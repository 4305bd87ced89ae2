"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.hard_negatives import LEAF, Tree, _search, hard_negatives
from ledgerlens.session import materialize

SCHEMA = "vec_id long, label int, embedding array<double>, page int"


def brute(rows: list[tuple], anchors: set[int], least: int, most: int) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    points, out = np.array([r[2] for r in rows]), set()
    for i in np.flatnonzero(np.isin(ids, list(anchors))):
        scores = (points @ points[i]).astype(int)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fit = [j for j in order if labels[j] != labels[i]
                   and least * scores[p] <= 100 * scores[j] <= most * scores[p]][:3]
            out |= {(ids[i], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(fit)}
    return out


def test_equals_brute_force(spark):
    # Made-up vectors: clusters by label, a third of all equal, many ties, and rows that take no part.
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12)) * 8
    rows = [(i, i % 6, np.floor(centres[i % 6] + 6 * draw.normal(size=12)).tolist()) for i in range(5000)]
    rows += [(5000 + i, i % 6, rows[7][2]) for i in range(2500)]
    odd = [(9000, None, rows[0][2]), (9050, 1, None), (9100, 1, [1.0] * 11 + [float("nan")]), (9150, 1, [1.0] * 13),
           (9200, 1, []), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:50]], SCHEMA).repartition(4)
    got = [tuple(r) for r in hard_negatives(table, table.filter("vec_id % 50 = 0")).collect()]
    wanted = brute(rows, set(range(0, 7500, 50)), 50, 95)
    assert len(got) == len(set(got)) and set(got) == wanted and len(wanted) > 500


def test_empty_and_small_tables(spark):
    few = spark.createDataFrame([(0, 1, [4.0, 0.0], 1), (1, 1, [4.0, 1.0], 1), (2, 2, [3.0, 0.0], 1)], SCHEMA)
    assert [tuple(r) for r in hard_negatives(few, few.filter("vec_id = 0")).collect()] == [(0, 1, 1, 2, 16, 12)]
    assert hard_negatives(few.limit(0), few).count() == 0 and hard_negatives(few, few.limit(0)).count() == 0


def test_anchors_repeated_for_every_page_are_not_broadcast(spark):
    pages = materialize(spark.sql("SELECT id AS page, array(struct(id AS vec_id, 1L AS label, array(1D) AS embedding)) AS rows"
                                  " FROM range(3)"))
    asked = materialize(spark.sql("SELECT 7L AS vec_id, 1L AS label, array(1D) AS embedding,"
                                  " array(struct(-1L AS positive_id, 0D AS least, 9D AS most)) AS windows"))
    found = _search(pages, 3, asked, True, 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [0, 1]


def test_boxes_bound_all_scores_below():
    draw = np.random.default_rng(5)
    points = np.column_stack([draw.integers(0, 4, 900), np.floor(draw.normal(size=(900, 6)) * 50)])
    tree = Tree(np.arange(900), points)
    query = np.floor(draw.normal(size=6) * 50)
    least, most = (b[0] for b in tree.bounds(query[None]))
    scores = tree.vectors @ query
    for box in range(tree.leaves):
        inside = scores[box * LEAF:(box + 1) * LEAF]
        assert least[box] <= inside.min() and inside.max() <= most[box]
    assert least[-1] <= scores.min() and scores.max() <= most[-1]
