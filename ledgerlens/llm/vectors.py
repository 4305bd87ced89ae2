"""What the vector searches share: valid vectors, pages of vectors around pivots, and each query's best over pages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Vectors of a page and queries of a batch, on average; a larger group is split by a hash of the ids.
PAGE_ROWS, QUERY_ROWS = 16_384, 2048


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without rows that lack an id, a vector or a finite component of it."""
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))  # NaN is above infinity
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .filter(F.col("vec_id").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False)) & finite))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def among_lowest(hashed: F.Column, n: int, total: int) -> F.Column:
    """Whether a 64-bit hash may be among the ``n`` lowest of ``total`` different ones; true for about twice as many.

    Each task sends its own ``n`` lowest rows to the driver; after this filter it has few of them.
    """
    share = min(1.0, (2 * n + 100) / max(total, 1))
    return hashed <= F.lit(min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))


def sample_rows(vectors: DataFrame, n: int, seed: int = 7) -> np.ndarray:
    """Up to ``n`` distinct vectors by smallest seeded hash, the same on every run."""
    hashed = F.xxhash64(F.lit(seed), "embedding")
    distinct = vectors.agg(F.approx_count_distinct(hashed)).first()[0]
    found = (vectors.filter(among_lowest(hashed, n, distinct)).select("embedding").distinct().orderBy(hashed).limit(n).collect())
    return np.array([r["embedding"] for r in found])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and all of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def add_best(best: np.ndarray, best_ids: np.ndarray, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Let the vectors ``ids`` (ascending) compete for the best places of the queries ``at``, by their ``scores``.

    ``best`` and ``best_ids`` hold each query's places, best first, and are
    changed.  Equal scores go to the smaller id; minus infinity never counts.
    """
    live = scores.max(1) >= best[at, -1]
    at, scores = at[live], scores[live]
    if not len(at):
        return
    each, new, new_ids = np.arange(len(at)), [best[at]], [best_ids[at]]
    for _ in range(min(best.shape[1], len(ids))):
        top = scores.argmax(1)  # the first, so the smallest id, of equal ones
        new.append(scores[each, top][:, None])
        new_ids.append(ids[top][:, None])
        scores[each, top] = -np.inf
    values, found = np.concatenate(new, 1), np.concatenate(new_ids, 1)
    order = np.lexsort((found, -values))[:, :best.shape[1]]
    best[at], best_ids[at] = np.take_along_axis(values, order, 1), np.take_along_axis(found, order, 1)


def leave_out_own(scores: np.ndarray, own: np.ndarray, ids: np.ndarray) -> None:
    """Set the ``scores`` of each query with the vectors of its ``own`` id to minus infinity; ``ids`` ascend."""
    first, last = ids.searchsorted(own), ids.searchsorted(own, "right")
    for i in np.flatnonzero(first < last):
        scores[i, first[i]:last[i]] = -np.inf


def into_pages(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], pivots: np.ndarray) -> DataFrame:
    """Store ``vectors``, as ``prepare`` changes a matrix of them, in pages around their nearest pivots.

    A row holds ``page`` (the pivot's number), ``reach`` (the largest distance
    from the pivot) and ``rows`` (``vec_id`` and ``embedding`` of about
    ``PAGE_ROWS`` vectors).  A pivot with more vectors has more rows.  Equal
    rows are kept once.
    """

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ready = prepare(matrix(batch["embedding"]))
                away = squared_distances(ready, pivots)
                page = away.argmin(1)
                lists = pa.ListArray.from_arrays(np.arange(0, ready.size + 1, ready.shape[1], dtype=np.int32), ready.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], lists, pa.array(page.astype(np.int32)),
                     pa.array(np.sqrt(away[np.arange(len(page)), page]))], ["vec_id", "embedding", "page", "away"])

    placed = materialize(vectors.select("vec_id", "embedding").mapInArrow(
        nearest, "vec_id long, embedding array<double>, page int, away double"), "placed-vectors")
    sizes = {r["page"]: r["n"] for r in placed.groupBy("page").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = F.array(*[F.lit(-(-sizes.get(i, 1) // PAGE_ROWS)) for i in range(max(1, len(pivots)))])
    part = F.pmod(F.xxhash64("vec_id"), F.get(parts, F.col("page")))
    return materialize(placed.groupBy("page", part.alias("part")).agg(
        F.max("away").alias("reach"), F.collect_set(F.struct("vec_id", "embedding")).alias("rows")), "vector-pages")


def search_pages(queries: DataFrame, pages: DataFrame, choose: Callable, search: Callable, k: int) -> DataFrame:
    """Each query's best ``k`` over the pages it must visit: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``choose(queries)`` returns for a matrix of queries which pages each
    visits (a true/false matrix) and a score that its ``k``-th best reaches at
    least.  ``search(rows, ids)`` prepares a page and returns a function of
    (queries, their ids, these scores) that gives the best of the page for
    all of them: (query ids, ``vec_id``s, scores).  Best is the largest
    score, then the smallest ``vec_id``.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                wanted, least = choose(matrix(batch["embedding"]))
                for page in np.flatnonzero(wanted.any(0)):
                    at = pa.array(np.flatnonzero(wanted[:, page]))
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(at), batch["embedding"].take(at), pa.array(least).take(at),
                         pa.array(np.full(len(at), page, np.int32))], ["query_id", "embedding", "least", "page"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                page, asked = batch["rows"][i].values, batch["queries"][i].values
                ask = search(matrix(page.field("embedding")), page.field("vec_id").to_numpy())
                found = ask(matrix(asked.field("embedding")), asked.field("query_id").to_numpy(), asked.field("least").to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    batches = max(1, -(-queries.count() // QUERY_ROWS))
    visits = (queries.select("vec_id", "embedding")
              .mapInArrow(visit, "query_id long, embedding array<double>, least double, page int")
              .groupBy("page", F.pmod(F.xxhash64("query_id"), F.lit(batches)).alias("batch"))
              .agg(F.collect_set(F.struct("query_id", "embedding", "least")).alias("queries")))
    hits = (pages.join(visits, "page").select("rows", "queries")
            .mapInArrow(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
