"""Approximate nearest neighbours by cosine: inverted lists scanned dimension by dimension.

Vectors are turned by one random rotation, so that any leading dimensions are
a fair sample of a distance.  Within each probed list, blocks of columns are
added up one after another, and a candidate is dropped as soon as a test on
its partial distance says that the whole distance exceeds the best so far.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import into_pages, sample_rows, search_pages, squared_distances

#: Rows that the lists' centres are fitted to, lists, and the share of all distinct vectors in the lists that a query probes.
SAMPLE, LISTS, PROBED = 4096, 64, 0.5

#: Columns per block, and the test's strictness: a candidate within reach is dropped with a chance of about exp(-c * this²).
BLOCK, STRICT = 16, 2.1


def centres_of(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centres of ``lists`` clusters of the sample by k-means."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        own = squared_distances(sample, centres).argmin(1)
        centres = np.array([sample[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def unit(x: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; the first step keeps extreme lengths in range."""
    x = x / np.abs(x).max(-1, keepdims=True)
    return x / np.sqrt((x * x).sum(-1, keepdims=True))


def rotation(n: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))
    return q * np.sign(np.diag(r))


def scan(blocks: list[np.ndarray], query: np.ndarray, k: int, limit: float) -> np.ndarray:
    """Rows whose squared distance to ``query`` may be among the ``k`` smallest below ``limit``.

    ``blocks`` are the rotated vectors' columns, block by block.  The ``k``
    rows that look nearest always stay, so a chance drop leaves no gap.
    """
    size = len(query)
    alive, partial, done = np.arange(len(blocks[0])), np.zeros(len(blocks[0])), 0
    for block in blocks:
        part = block[alive] - query[done:done + block.shape[1]]
        partial = partial + np.einsum("ij,ij->i", part, part)
        done += block.shape[1]
        bound = limit * (1 + STRICT / np.sqrt(done)) ** 2 * done / size if done < size else limit
        keep = partial <= bound + 1e-9
        if np.count_nonzero(keep) < k < len(keep):
            keep = np.argpartition(partial, k - 1)[:k]
        elif len(keep) <= k:
            break
        alive, partial = alive[keep], partial[keep]
    if len(alive) > k:
        near = partial <= np.partition(partial, k - 1)[k - 1] + 1e-9
        alive = alive[near]
    return alive


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, probed: float = PROBED) -> DataFrame:
    """Each query's ``k`` nearest found by cosine, its own row aside: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both stored tables have ``vec_id`` and ``embedding`` (finite doubles of one
    length); zero vectors take no part.  Scores are exact cosines.  Ties go to
    the smaller ``vec_id``; a query gets all vectors if these are fewer.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, queries = vectors.filter(nonzero), queries.filter(nonzero)
    sample = sample_rows(vectors, SAMPLE)
    if not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                              F.lit(0.0).alias("score"))
    sample = unit(sample)
    centres = centres_of(sample, LISTS)
    turn = rotation(sample.shape[1])
    pages = into_pages(vectors, unit, centres)
    sizes = np.zeros(len(centres), np.int64)  # distinct vectors: copies in one list leave the others no less to probe
    hashes = pages.select("page", F.explode(F.transform("rows", lambda v: F.xxhash64(v["embedding"]))).alias("vector"))
    for r in hashes.distinct().groupBy("page").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r["page"]] = r["n"]
    home = squared_distances(sample, centres).argmin(1)
    enough = max(k + 1, probed * sizes.sum())

    def choose(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        asked = unit(asked)
        order = squared_distances(asked, centres).argsort(1)
        before = np.cumsum(sizes[order], 1) - sizes[order]
        visit = np.zeros(order.shape, bool)
        np.put_along_axis(visit, order, (before < enough) & (sizes[order] > 0), 1)
        apart = np.where(visit[:, home], squared_distances(asked, sample), np.inf)  # only what the query can find
        limit = np.sort(apart, 1)[:, k] if len(sample) > k else np.full(len(asked), np.inf)
        return visit, limit

    def search(rows: np.ndarray, ids: np.ndarray) -> Callable:
        turned = rows @ turn
        blocks = [np.ascontiguousarray(turned[:, i:i + BLOCK]) for i in range(0, turned.shape[1], BLOCK)]

        def ask(queries: np.ndarray, own: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
            found = []
            for query, query_id, limit in zip(unit(queries), own, limits, strict=True):
                at = scan(blocks, query @ turn, k + 1, limit)
                at = at[ids[at] != query_id]
                scores = (rows[at] * query).sum(1)  # row by row, so equal vectors score alike
                order = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(order), query_id), ids[at[order]], scores[order]))
            return tuple(np.concatenate(c) for c in zip(*found, strict=True))

        return ask

    return search_pages(queries, pages, choose, search, k)
