"""Hard negatives for contrastive training: close to an anchor, but clearly farther than its positives.

Vectors lie in pages packed by sort-tile-recursive order, each with an R-tree
of bounding boxes.  A box bounds each coordinate of its vectors, so it bounds
their inner products with an anchor.  Many anchors go down a tree together;
boxes with the highest bounds come first, and those outside the wanted scores
or strictly below an anchor's last place are left out for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import add_best, among_lowest, leave_out_own, matrix
from ledgerlens.session import materialize

#: Vectors of a page and of a leaf, boxes below a box, and anchors that search a page together, on average.
PAGE_ROWS, LEAF, FAN, ASKED = 16_384, 256, 4, 2048

#: Rows by smallest hash from which the tiles are cut, and coordinates that cut them (the label first).
SAMPLE, CUTS = 16_384, 3

_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


@dataclass
class Tiles:
    """Recursive cuts: rows are split at ``edges`` of one coordinate, then each slab by its own ``inner`` tiles."""

    column: int
    edges: np.ndarray
    inner: list[Tiles]

    def number(self, points: np.ndarray) -> np.ndarray:
        """The tile of each row of ``points``."""
        slab = np.searchsorted(self.edges, points[:, self.column], "right")
        if not self.inner:
            return slab
        found = np.zeros(len(points), np.int64)
        for i in np.unique(slab):
            found[slab == i] = i * self.inner[i].size + self.inner[i].number(points[slab == i])
        return found

    @property
    def size(self) -> int:
        return (len(self.edges) + 1) * (self.inner[0].size if self.inner else 1)


def cut_tiles(points: np.ndarray, slabs: int, columns: list[int]) -> Tiles:
    """Sort-tile-recursive cuts of ``points`` into about equally full tiles, ``slabs`` for each of ``columns``."""
    values = np.sort(points[:, columns[0]])
    edges = values[np.arange(1, slabs) * len(values) // slabs] if len(values) else np.zeros(slabs - 1)
    slab = np.searchsorted(edges, points[:, columns[0]], "right")
    inner = [cut_tiles(points[slab == i], slabs, columns[1:]) for i in range(slabs)] if columns[1:] else []
    return Tiles(columns[0], edges, inner)


def widest(points: np.ndarray) -> np.ndarray:
    """Columns by falling variance, the first (the label) always first."""
    return np.append(0, 1 + np.argsort(-points[:, 1:].var(0), kind="stable")) if len(points) else np.arange(points.shape[1])


class Tree:
    """An R-tree over the rows of a page: (label, vector), packed sort-tile-recursively."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        slabs = max(1, round((len(ids) / LEAF) ** (1 / CUTS)))
        order = np.lexsort((ids, cut_tiles(points, slabs, widest(points)[:CUTS].tolist()).number(points)))
        order = order[np.lexsort((ids[order], np.arange(len(ids)) // LEAF))]
        self.ids, self.labels, self.vectors = ids[order], points[order, 0], np.ascontiguousarray(points[order, 1:])
        starts = np.arange(0, len(ids), LEAF)
        low, high = np.minimum.reduceat(points[order], starts), np.maximum.reduceat(points[order], starts)
        self.leaves, self.below = len(starts), [()] * len(starts)
        first = 0
        while len(low) - first > 1:  # a level of boxes around each FAN boxes of the level before
            last = len(low)
            starts = np.arange(first, last, FAN)
            self.below += [tuple(range(s, min(s + FAN, last))) for s in starts]
            low = np.concatenate([low, np.minimum.reduceat(low[first:], starts - first)])
            high = np.concatenate([high, np.maximum.reduceat(high[first:], starts - first)])
            first = last
        self.low, self.high = low, high

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product of each query with anything in each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        low, high = self.low[:, 1:].T, self.high[:, 1:].T
        return up @ low + down @ high, up @ high + down @ low

    def search(self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, same: bool, anchor: np.ndarray,
               windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best for each of ``windows`` (lowest and highest score), best first.

        Window i is one of the query ``anchor[i]``; windows ascend by query.
        Only rows with (or without) the query's label count, never the query
        itself.  Places that nothing fills have a score below the window.
        """
        least, most = self.bounds(queries)
        alike = (self.low[:, 0] <= labels[:, None]) & (labels[:, None] <= self.high[:, 0])
        fits = alike if same else ~(alike & (self.low[:, 0] == self.high[:, 0]))
        best = np.repeat(np.nextafter(windows[:, :1], -np.inf), k, 1)
        best_ids = np.zeros(best.shape, np.int64)

        def visit(box: int, asking: np.ndarray) -> None:
            """Open ``box`` for the windows ``asking``."""
            of = anchor[asking]
            asking = asking[fits[of, box] & (most[of, box] >= best[asking, -1]) & (least[of, box] <= windows[asking, 1])]
            if not len(asking):
                return
            if box >= self.leaves:
                for child in sorted(self.below[box], key=lambda b: -most[anchor[asking], b].sum()):
                    visit(child, asking)
                return
            rows = slice(box * LEAF, (box + 1) * LEAF)
            of, place = np.unique(anchor[asking], return_inverse=True)
            scores = queries[of] @ self.vectors[rows].T
            scores[(self.labels[rows] == labels[of, None]) != same] = -np.inf
            leave_out_own(scores, own[of], self.ids[rows])
            scores = scores[place]
            scores[scores > windows[asking, 1:]] = -np.inf
            add_best(best, best_ids, asking, scores, self.ids[rows])

        visit(len(self.below) - 1, np.arange(len(windows)))
        return best, best_ids


def into_pages(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Pages of about ``PAGE_ROWS`` vectors of one tile (``page`` from 0, ``rows``), and their number."""
    total = vectors.count()
    hashed = F.xxhash64("vec_id")
    sample = vectors.filter(among_lowest(hashed, SAMPLE, total)).orderBy(hashed, "vec_id").limit(SAMPLE).select("label", "embedding").collect()
    points = np.array([[r["label"], *r["embedding"]] for r in sample], float)
    slabs = max(1, min(12, round((total / PAGE_ROWS) ** (1 / CUTS))))
    tiles = cut_tiles(points, slabs, widest(points)[:CUTS].tolist())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tile = tiles.number(np.column_stack([batch["label"].to_numpy(), matrix(batch["embedding"])]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tile, pa.int64())], [*batch.schema.names, "tile"])

    placed = materialize(vectors.mapInArrow(place, "vec_id long, label long, embedding array<double>, tile long"), "tiles")
    sizes = np.zeros(tiles.size, np.int64)
    for r in placed.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).collect():  # at most 12 ** CUTS tiles
        sizes[r["tile"]] = r["n"]
    parts = -(-sizes // PAGE_ROWS)
    first = np.cumsum(parts) - parts
    number = lambda values: F.get(F.array(*[F.lit(int(v)) for v in values]), F.col("tile").cast("int"))
    page = number(first) + F.pmod(F.xxhash64("vec_id"), number(parts))
    return placed.groupBy(page.alias("page")).agg(
        F.collect_set(F.struct("vec_id", "label", "embedding")).alias("rows")), int(parts.sum())


def _search(pages: DataFrame, n_pages: int, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """The best ``k`` for each anchor and each of its ``windows`` (``positive_id``, ``least``, ``most``) over all pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, asked in zip(batch["rows"], batch["asked"], strict=True):
                page, queries = rows.values, asked.values
                tree = Tree(page.field("vec_id").to_numpy(),
                            np.column_stack([page.field("label").to_numpy(), matrix(page.field("embedding"))]))
                own, windows = queries.field("vec_id").to_numpy(), queries.field("windows")
                anchor = np.repeat(np.arange(len(own)), pc.list_value_length(windows))
                windows = windows.flatten()
                limits = np.column_stack([windows.field(c).to_numpy() for c in ("least", "most")])
                scores, ids = tree.search(matrix(queries.field("embedding")), own, queries.field("label").to_numpy(), same,
                                          anchor, limits, k)
                window, place = np.nonzero((scores >= limits[:, :1]) & (scores > -np.inf))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[anchor[window]]), windows.field("positive_id").take(pa.array(window)),
                     pa.array(ids[window, place]), pa.array(scores[window, place].astype(np.int64))], schema=_FOUND)

    batches = max(1, -(-asked.count() // ASKED))
    groups = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(batches)).alias("group")).agg(
        F.collect_set(F.struct("vec_id", "label", "embedding", "windows")).alias("asked"))
    meetings = groups.select("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_pages - 1).cast("long"))).alias("page"))
    # Each group of anchors is repeated for every page, which Spark's size estimate misses: never to be broadcast.
    hits = (pages.join(meetings.hint("merge"), "page").select("rows", "asked")
            .mapInArrow(run, "anchor_id long, positive_id long, vec_id long, score long"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives`` of one label, the best ``negatives`` of other labels.

    Scores are inner products; a negative's score must be ``least`` to
    ``most`` per cent of the positive's.  Higher scores come first, then
    smaller ids; fewer are returned where fewer fit.  Both tables have
    ``vec_id``, ``label`` and ``embedding``, whose components are whole
    numbers small enough for sums below 2 ** 53.  Rows with a null, a
    component that is not finite, or another length than most take no part;
    equal rows count once.  Every anchor meets every page, in blocks.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").filter(finite)

    stored = materialize(valid(vectors), "vectors")
    width = stored.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fits = F.size("embedding") == width["n"]
    pages, n_pages = into_pages(stored.filter(fits))
    pages = materialize(pages, "vector-pages")
    asked = materialize(valid(anchors).filter(fits), "anchors")
    window = lambda tag, low, high: F.struct(tag.cast("long").alias("positive_id"), low.cast("double").alias("least"),
                                             high.cast("double").alias("most"))
    anywhere = F.array(window(F.lit(-1), F.lit(float("-inf")), F.lit(float("inf"))))
    near = materialize(_search(pages, n_pages, asked.withColumn("windows", anywhere), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(
        F.col("positive_id"), F.ceil(score * least / 100), F.floor(score * most / 100))).alias("windows"))
    far = _search(pages, n_pages, asked.join(windows, "vec_id"), False, negatives)
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
