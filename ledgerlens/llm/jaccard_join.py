"""Set-similarity join of documents on word shingles with signature trees.

Documents with equal shingle sets are joined as one.  Min-hash bands bring
together the sets that can be similar; a signature tree over each such
cluster then finds the pairs whose Jaccard similarity reaches the threshold:
its nodes hold the OR of their sets' bitmaps and the range of their sizes, and
a walk over pairs of nodes drops those that cannot overlap enough.  Within a
cluster only links that connect are kept, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, shingle_sets
from ledgerlens.operators.graph_algorithms import connected_components
from ledgerlens.session import materialize

#: A pair at the threshold stays apart in all bands with at most this probability.
MISSED = 1e-9

#: Sets in a block; the blocks of a cluster are compared pair by pair in tasks of their own.
BLOCK = 128

#: Bits of a set's bitmap, and sets or nodes below a node.
_BITS, _FAN = 2048, 8


def bands_for(threshold: float, rows: int) -> int:
    """Bands of ``rows`` min-hashes that find a pair at the threshold but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** rows))


def _sketch(width: int, threshold: float, rows: int):
    """For ``mapInArrow``: each text's set size, a 128-bit name of its set, and its band keys."""
    bands = bands_for(threshold, rows)
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64) + np.uint64(1 << 40))
    powers = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def keys(shingles: np.ndarray) -> np.ndarray:
        low = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 1024):
            np.minimum(low, (factors[:, None] * values[at:at + 1024]).min(axis=1), out=low)
        return mix((low.reshape(bands, rows).astype(np.uint64) * powers).sum(axis=1) + salts).view(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, found = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                if len(shingles):
                    both = np.array([mix(shingles).sum(), mix(shingles ^ salts[0]).sum()], np.uint64)
                    names.append(both.tobytes())
                    found.append(keys(shingles))
                else:
                    names.append(None)
                    found.append(None)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in batch.schema.names if c != "text"], pa.array(sizes, pa.int64()),
                                              pa.array(names, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                                             [*[c for c in batch.schema.names if c != "text"], "n_shingles", "set_id", "bands"])

    return sketch


# --- signature trees ---------------------------------------------------------


@dataclass
class Node:
    """Sets ``below``, or one set's number: OR of the bitmaps, fewest bits in one, and range of set sizes."""

    bitmap: int
    fewest_bits: int
    smallest: int
    largest: int
    below: list[Node] | int


def build_tree(sets: list[np.ndarray], first: int = 0) -> Node:
    """A signature tree over ``sets``, numbered from ``first``; sets of similar size and content share nodes."""
    leaves = []
    for i, s in enumerate(sets, first):
        bits = np.zeros(_BITS, bool)
        bits[(s & np.uint64(_BITS - 1)).astype(np.int64)] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        leaves.append((len(s), int(s[0]), Node(bitmap, bitmap.bit_count(), len(s), len(s), i)))
    nodes = [n for *_, n in sorted(leaves, key=lambda x: x[:2])]
    while len(nodes) > 1:
        groups = [nodes[i:i + _FAN] for i in range(0, len(nodes), _FAN)]
        nodes = []
        for g in groups:
            bitmap = 0
            for n in g:
                bitmap |= n.bitmap
            nodes.append(Node(bitmap, min(n.fewest_bits for n in g), min(n.smallest for n in g), max(n.largest for n in g), g))
    return nodes[0]


def can_link(a: Node, b: Node, threshold: float) -> bool:
    """Whether any set below ``a`` can reach the threshold with any below ``b``.

    Each bit that a set has beyond the common ones stands for a shingle that
    the other side lacks, which bounds the overlap from above.
    """
    if a.largest < threshold * b.smallest - 1e-9 or b.largest < threshold * a.smallest - 1e-9:
        return False
    common = (a.bitmap & b.bitmap).bit_count()
    most = min(a.largest - max(0, a.fewest_bits - common), b.largest - max(0, b.fewest_bits - common))
    return most + 1e-9 >= threshold / (1 + threshold) * (a.smallest + b.smallest)


class Forest:
    """Which sets are connected so far."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``threshold``, given to a ten-thousandth."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 10_000 * both >= round(10_000 * threshold) * (len(a) + len(b) - both)


def tree_join(left: Node, right: Node, sets: list[np.ndarray], threshold: float, forest: Forest) -> Iterator[tuple[int, int]]:
    """Links between sets of two trees (or within one) that connect what was not connected."""
    waiting = [(left, right)]
    while waiting:
        a, b = waiting.pop()
        if isinstance(a.below, int) and isinstance(b.below, int):
            i, j = a.below, b.below
            x, y = forest.root(i), forest.root(j)
            if x != y and can_link(a, b, threshold) and linked(sets[i], sets[j], threshold):
                forest.parent[x] = y
                yield i, j
        elif a is b:
            waiting += [(x, y) for k, x in enumerate(a.below) for y in a.below[k:]]
        elif can_link(a, b, threshold):
            if isinstance(b.below, int) or not isinstance(a.below, int) and len(a.below) >= len(b.below):
                waiting += [(x, b) for x in a.below]
            else:
                waiting += [(a, y) for y in b.below]


def _join_blocks(width: int, threshold: float):
    """For ``mapInArrow`` over rows sorted by cluster and pair of blocks: the links found in each."""

    def links(rows: list[tuple[bytes, str, bool]]) -> pa.RecordBatch | None:
        once = list({name: (name, text, second) for name, text, second in rows}.values())
        once.sort(key=lambda r: r[2])
        sets = list(shingle_sets(pa.array([r[1] for r in once], pa.large_string()), width))
        cut = sum(not r[2] for r in once)
        forest = Forest(len(sets))
        if cut in (0, len(sets)):
            tree = build_tree(sets)
            found = list(tree_join(tree, tree, sets, threshold, forest))
        else:
            found = list(tree_join(build_tree(sets[:cut]), build_tree(sets[cut:], cut), sets, threshold, forest))
        return pa.RecordBatch.from_pydict({"src": pa.array([once[i][0] for i, _ in found], pa.binary()),
                                           "dst": pa.array([once[j][0] for _, j in found], pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for group, name, text, second in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if group != now:
                    if len(rows) > 1:
                        yield links(rows)
                    now, rows = group, []
                rows.append((name, text, second))
        if len(rows) > 1:
            yield links(rows)

    return join


def similar_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8, rows: int = 5) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles (lower-cased A-Z, words between white space) is at least
    ``threshold``; a component is named by its smallest ``doc_id``.  Shorter
    texts are one shingle; null, empty and blank texts link with nothing.
    ``rows`` min-hashes make a band; their number follows from ``MISSED``.
    ``text_key`` is the text's xxhash64; ``is_first`` marks the one document
    of each component, by smallest id and key, that a de-duplicated corpus
    keeps (and identical repeats of that row).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = materialize(texts.withColumn("text_key", F.xxhash64("text")).select("doc_id", "text_key", "text").mapInArrow(
        _sketch(width, threshold, rows),
        "doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    # One row stands for all documents with the same set.
    sets = materialize(sketched.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key", "bands")).alias("of")), "shingle-sets")
    keys = sets.select("set_id", F.explode("of.bands").alias("band"))
    shared = materialize(keys.groupBy("band").agg(F.min("set_id").alias("lead"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").select("band", "lead"), "shared-bands")
    meet = keys.join(shared, "band").select(F.col("set_id").alias("src"), F.col("lead").alias("dst"))
    names = sets.select(F.col("set_id").alias("id"))
    clusters = materialize(connected_components(names, meet), "clusters")
    links = materialize(_links_in_clusters(texts, sets, clusters, width, threshold), "links")
    joined = connected_components(names, links)
    first = joined.join(sets.select(F.col("set_id").alias("id"), "doc_id",
                                    F.struct("of.doc_id", "of.text_key").alias("row")), "id")
    least = materialize(first.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("row").alias("kept")),
                        "components")
    named = materialize(first.join(least, "component").select(F.col("id").alias("set_id"), "component_id", "kept"),
                        "set-components")
    is_first = F.col("kept").isNull() | (F.col("doc_id").eqNullSafe(F.col("kept.doc_id"))
                                         & (F.col("text_key") == F.col("kept.text_key")))
    return sketched.join(named, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        is_first.alias("is_first"))


def first_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8, rows: int = 5) -> DataFrame:
    """``docs`` with one document of each group of similar ones; of identical repeated rows one stays."""
    found = similar_documents(docs, width, threshold, rows)
    # Columns without nulls, so that the join's shuffle also serves the window.
    same = {"no_id": F.col("doc_id").isNull(), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0))}
    kept = materialize(found.filter("is_first").select(*[c.alias(n) for n, c in same.items()], "text_key").distinct(),
                       "first-documents")
    boxed = docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in same.items()],
                        F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    once = Window.partitionBy("no_id", "id", "text_key").orderBy("text_key")
    return (boxed.join(kept.hint("merge"), ["no_id", "id", "text_key"]).withColumn("n", F.row_number().over(once))
            .filter("n = 1").select("row.*"))


def _links_in_clusters(texts: DataFrame, sets: DataFrame, clusters: DataFrame, width: int, threshold: float) -> DataFrame:
    """Connecting links between the sets of each cluster of two or more."""
    sizes = materialize(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "cluster-sizes")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (clusters.join(sizes, "component").withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .select(F.col("id").alias("set_id"), "component", "block", "blocks"))
    wanted = materialize(members.join(sets, "set_id").select(
        "set_id", "component", "block", "blocks", F.col("of.doc_id").alias("_doc"), F.col("of.text_key").alias("_key")), "members")
    # Each block meets itself and every other block of its cluster once.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.concat_ws("-", F.hex("component"), F.least("block", other), F.greatest("block", other)).alias("meeting"),
        (F.col("block") > other).alias("second")))
    # Both sides are shuffled at any size: a list of members that is broadcast while small would not stay small.
    rows = (texts.join(wanted.hint("merge"), (F.xxhash64("text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
            .select("set_id", "text", F.explode(pairs).alias("p"))
            .select("p.meeting", "set_id", "text", "p.second"))
    return (rows.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(_join_blocks(width, threshold), "src binary, dst binary"))
