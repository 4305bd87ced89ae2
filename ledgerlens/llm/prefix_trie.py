"""The trie of shared conversation openings, with what storing each opening once would save.

A node is a distinct sequence of first turns; its members are the
conversations that start with it.  A count-min sketch of all openings proves
most of the long ones to be singletons: those nodes follow from their own
conversation.  Only openings that may be shared are shuffled and grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.mixture import word_count
from ledgerlens.session import materialize

#: The sketch has 4 rows of 2 ** 20 counters, whatever the input; more collisions only mean more openings to group.
ROWS, SLOT_BITS = 4, 20

#: Ids joined into one string before the strings of a node are hashed in order.
_IDS = 512

_ENDS = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per conversation and depth, from 0 (no turn) to all its turns.

    ``a`` and ``b`` are a digest of the first ``depth`` turns and ``up_a``,
    ``up_b`` that of one turn less; ``before`` and ``upto`` count the words
    before and including the last turn; ``turns`` is the conversation's length.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"),
        word_count(text).alias("words"))
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id"))
    roots = ids.filter("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit("").alias("said"), F.lit(0).cast("long").alias("words"))
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("kind", F.asc_nulls_first("turn"), "said")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.unionByName(roots).withColumn("depth", (F.row_number().over(ordered) - 1).cast("long"))
    # Each turn is hashed with its place, so the hashes of a sequence can be combined in any order.
    digests = {c: F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(F.lit(i), "depth", "said")).otherwise(0)).over(upto)
               for i, c in enumerate("ab")}
    found = placed.withColumns(digests | {"upto": F.sum("words").over(upto),
                                          "turns": F.count(F.lit(1)).over(conversation) - 1})
    return found.select("conv_id", "depth", "a", "b", F.lag("a", 1, 0).over(ordered).alias("up_a"),
                        F.lag("b", 1, 0).over(ordered).alias("up_b"), (F.col("upto") - F.col("words")).alias("before"), "upto",
                        "turns")


def _slots(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """A digest's counter in each row of the sketch."""
    mask = (1 << bits) - 1
    return np.stack([(x >> s & mask) + (i << bits) for i, (x, s) in enumerate(((a, 0), (a, 32), (b, 0), (b, 32)))])


def shared_slots(paths: DataFrame, bits: int) -> np.ndarray:
    """The count-min sketch of all openings, as far as it matters: True where a counter is above one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(ROWS << bits, np.int64)
        for batch in batches:
            np.add.at(seen, _slots(batch["a"].to_numpy(), batch["b"].to_numpy(), bits).ravel(), 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.minimum(seen[used], 2))], ["slot", "n"])

    counts = paths.filter("depth > 0").select("a", "b").mapInArrow(count, "slot long, n long")
    blocks = (counts.groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1")
              .groupBy(F.shiftright("slot", 12).alias("block")).agg(F.collect_list("slot").alias("slots")))
    shared = np.zeros(ROWS << bits, bool)
    for row in blocks.select("slots").collect():
        shared[row["slots"]] = True
    return shared


def _hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, joined by commas, however many there are."""
    node = ["depth", "a", "b"]
    parts = ends.groupBy(*node, F.floor(F.col("conv_id") / _IDS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(*(batch[c].to_pylist() for c in (*node, "ids")), strict=True):
                if (depth, a, b) != at:
                    done += [(*at, digest.hexdigest())] if at else []
                    at, digest = (depth, a, b), hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, d, strict=True)) for d in done], _ENDS)
        if at:
            yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, (*at, digest.hexdigest()), strict=True))], _ENDS)

    return (parts.repartition(*node).sortWithinPartitions(*node, "part").select(*node, "ids")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, bits: int = SLOT_BITS) -> DataFrame:
    """The trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): a row per distinct sequence of first turns.

    Turns are ordered by ``turn``, null first; turns with one number are
    ordered by a digest, and repeated rows are turns of their own.  A null
    role or text is empty; rows without ``conv_id`` are left out.
    ``conversations`` lists the ids to include if some have no turns; the
    sketch has 2 ** ``bits`` counters a row.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in the subtree, itself included),
    ``saved_tokens`` (over the subtree, the words of a node's last turn times
    its members but one) and ``ends_sha256`` (digest of the ids of members
    that end here).

    Every node belongs to its smallest member, and a conversation that owns a
    node owns all deeper ones on its path.  So leaves, children and savings of
    a subtree are sums over members, and no subtree is ever walked.
    """
    paths = materialize(openings(turns, conversations), "openings")
    shared = paths.sparkSession.sparkContext.broadcast(np.packbits(shared_slots(paths, bits)))

    @F.pandas_udf("boolean")
    def alone(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(~np.unpackbits(shared.value).astype(bool)[_slots(a.to_numpy(), b.to_numpy(), bits)].all(0))

    marked = materialize(paths.withColumns({"alone": (F.col("depth") > 0) & alone("a", "b"),
                                            "tail": (F.col("depth") > 1) & alone("up_a", "up_b")}), "openings")
    goes_on = (F.col("depth") < F.col("turns")).cast("long")
    own_end = F.sha2(F.when(F.col("depth") < F.col("turns"), "").otherwise(F.col("conv_id").cast("string")), 256)

    def single(parent: Column) -> list[Column]:
        one = F.lit(1).cast("long")
        return [F.col("conv_id"), F.col("depth"), parent.alias("parent_conv_id"), one.alias("n_convs"),
                goes_on.alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                own_end.alias("ends_sha256")]

    tails = marked.filter("tail").select(*single(F.col("conv_id")))
    upper = marked.filter("NOT tail")
    node = ["depth", "a", "b"]
    owners = materialize(upper.filter("NOT alone").groupBy(*node).agg(
        F.min("conv_id").alias("owner"), F.max("turns").alias("longest")), "opening-owners")
    conversation = Window.partitionBy("conv_id")
    mine = F.col("owner") == F.col("conv_id")
    owned = (upper.join(owners, node, "left")
             .withColumns({"owner": F.coalesce("owner", "conv_id"), "longest": F.coalesce("longest", "turns")})
             .withColumns({
                 "parent": F.lag("owner").over(conversation.orderBy("depth")),
                 "first_owned": F.coalesce(F.min(F.when(mine, F.col("depth"))).over(conversation), F.col("turns") + 1),
                 "shared_words": F.coalesce(F.min(F.when(mine, F.col("before"))).over(conversation),
                                            F.max("upto").over(conversation)),
                 # The last turn is missing here if it lies in the tail, where every end is a leaf.
                 "leaf": F.coalesce(F.max(F.when(F.col("depth") == F.col("turns"),
                                                 mine & (F.col("longest") == F.col("depth")))).over(conversation),
                                    F.lit(True))}))
    owned = materialize(owned, "owned-openings")
    grouped = owned.filter("NOT alone").groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.when(F.col("first_owned") <= F.col("depth") + 1, goes_on).otherwise(0)).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_words") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    ends = _hash_ends(owned.filter("NOT alone AND depth = turns"))
    nodes = grouped.join(ends, node, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return tails.unionByName(owned.filter("alone").select(*single(F.col("parent")))).unionByName(nodes.select(*columns))
