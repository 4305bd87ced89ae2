"""Exact search for the largest inner products with paged M-trees.

One more coordinate gives all vectors the same length, so the largest inner
product with a query is the smallest distance to it.  Nodes keep a covering
radius and their distance from the parent; both bound distances by the
triangle inequality.  Many queries go down a tree together, nearest nodes
first, and a leaf is compared with all that still ask for it in one product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import add_best, into_pages, leave_out_own, sample_rows, search_pages, squared_distances

#: Routing vectors of the whole index, sampled from the data; nodes below a node; and vectors in a leaf.
PIVOTS, FAN, LEAF = 64, 16, 512

#: Rounding allowed for in bounds, relative to the vectors' common length.
SLACK = 1e-6


@dataclass
class Node:
    """A ball around a routing vector; ``rows`` are the numbers of a leaf's vectors, ``away`` how far they lie from here."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    below: list[Node]
    away: np.ndarray | None


def build(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, away: np.ndarray) -> Node:
    """An M-tree over some of ``vectors``, which lie ``away`` from ``centre``."""
    radius = float(away.max(initial=0))
    if len(rows) > LEAF:
        routers = vectors[rows[np.linspace(0, len(rows) - 1, FAN).astype(int)]]
        apart = np.sqrt(squared_distances(vectors[rows], routers))
        own = apart.argmin(1)
        groups = [np.flatnonzero(own == i) for i in range(FAN)]
        if max(map(len, groups)) < len(rows):  # else all are alike
            below = [build(vectors, rows[g], routers[i], apart[g, i]) for i, g in enumerate(groups) if len(g)]
            return Node(centre, radius, None, below, None)
    return Node(centre, radius, rows, [], away)


class Search:
    """Queries that go down a tree together, each with its ``k`` largest inner products so far.

    ``longest`` is the squared length that one more coordinate gives all
    vectors, so that a product fixes a distance.  ``limits`` are distances
    within which each query's ``k`` nearest lie; rows must ascend by ``ids``.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, limits: np.ndarray,
                 longest: float, slack: float, k: int):
        self.vectors, self.ids, self.queries, self.own = vectors, ids, queries, own
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.lengths, self.limits, self.slack = (queries * queries).sum(1) + longest, limits + slack, slack
        self.best, self.best_ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)

    def visit(self, node: Node, asking: np.ndarray, at: np.ndarray) -> None:
        """Search ``node`` for the queries ``asking``, which lie ``at`` these distances from its centre."""
        near = at - node.radius <= self.limits[asking]
        asking = asking[near]
        if not len(asking):
            return
        if node.rows is None:
            apart = np.sqrt(squared_distances(self.lifted[asking], np.array([n.centre for n in node.below])))
            for i in apart.mean(0).argsort():  # those nearest to most queries first
                self.visit(node.below[i], asking, apart[:, i])
            return
        # The distance from the centre bounds that from the query: rows out of every query's reach are left out.
        reach = at[near] + self.limits[asking], at[near] - self.limits[asking]
        rows = node.rows[(node.away <= reach[0].max()) & (node.away >= reach[1].min())]
        if len(rows):
            scores = self.queries[asking] @ self.vectors[rows, :-1].T
            leave_out_own(scores, self.own[asking], self.ids[rows])
            add_best(self.best, self.best_ids, asking, scores, self.ids[rows])
            last = np.sqrt(np.maximum(self.lengths[asking] - 2 * self.best[asking, -1], 0)) + self.slack
            self.limits[asking] = np.minimum(self.limits[asking], last)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` largest inner products over all ``vectors`` but its own: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both stored tables have ``vec_id`` and ``embedding`` (finite doubles of one
    length, e.g. by ``vectors.usable``).  Ties go to the smaller ``vec_id``; a
    query gets all vectors if they are fewer.  Equal ids are the query's own.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(vectors.agg(F.max(norm)).first()[0] or 0)
    sample = sample_rows(vectors, PIVOTS)
    if not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                              F.lit(0.0).alias("score"))
    slack = SLACK * (longest ** 0.5 + 1)

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))])

    pages = into_pages(vectors, lifted, lifted(sample))
    reach = np.full(len(sample), -np.inf)
    for r in pages.groupBy("page").agg(F.max("reach").alias("reach")).collect():
        reach[r["page"]] = r["reach"]

    def choose(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The sample holds k vectors besides the query's own, so the k-th best is no farther than its (k + 1)-th.
        away = np.sqrt(squared_distances(np.column_stack([asked, np.zeros(len(asked))]), lifted(sample)))
        limit = np.sort(away, 1)[:, k] if len(sample) > k else np.full(len(asked), np.inf)
        return away - reach <= limit[:, None] + slack, limit

    def search(rows: np.ndarray, ids: np.ndarray) -> Callable:
        order = ids.argsort(kind="stable")
        rows, ids, centre = rows[order], ids[order], rows.mean(0)
        tree = build(rows, np.arange(len(rows)), centre, np.sqrt(squared_distances(rows, centre[None])[:, 0]))

        def ask(asked: np.ndarray, own: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
            run = Search(rows, ids, asked, own, limits, longest, slack, k)
            run.visit(tree, np.arange(len(asked)), np.sqrt(squared_distances(run.lifted, centre[None])[:, 0]))
            found = run.best > -np.inf
            return np.repeat(own, found.sum(1)), run.best_ids[found], run.best[found]

        return ask

    return search_pages(queries, pages, choose, search, k)
