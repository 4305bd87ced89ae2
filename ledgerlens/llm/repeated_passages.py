"""Removing passages that occur more than once, found in the suffix order of many texts at once.

Equal passages choose the same anchor, a short string inside them.  Texts are
cut into fragments around their anchors, and fragments with one anchor are
laid under each other.  Column by column, from the last to the first, one
symbol of every fragment is put before its suffix: that updates the order of
the suffixes (the positional Burrows-Wheeler transform) and the length of the
prefix that each shares with the one before it.  A shared prefix as long as a
passage is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize, release

#: Bytes of an anchor, and window starts that a fragment around a frequent anchor has at most.
GRAM, CELL = 32, 32

#: Anchors are counted in 2 ** 20 slots; slots with more than this share of all text are avoided as anchors.
SLOT_BITS, CROWDED = 20, 2.0 ** -16

#: Fragments of different anchors that a task compares at once.
_ROWS = 8192

_SYMBOLS = np.random.default_rng(5).integers(0, 2 ** 64, 256, np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` bytes, from hashes of its halves."""
    hashes, size = _SYMBOLS[data], 1
    while size < GRAM:
        left = hashes[:-size] * _MIX
        hashes = (left ^ (left >> np.uint64(32))) + hashes[size:]
        size *= 2
    return hashes * _MIX


_RUN = pa.schema([("key", pa.int64()), ("body", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])
_PIECE = pa.schema([("key", pa.int64()), ("body", pa.int64()), ("copies", pa.int64()), ("bytes", pa.binary()),
                    ("before", pa.int32())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                   ("kept", pa.binary())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _texts(batches: Iterator[pa.RecordBatch], width: int,
           part: int) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Parts of texts end to end, about ``part`` bytes at a time: rows (``doc_id``, ``tag``, start), bytes, and their ends.

    The parts of a longer text overlap by one byte less than a window, so each window lies in one of them.
    """
    rows, parts, size = [], [], 0
    for batch in batches:
        for doc_id, tag, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "tag", "text")), strict=True):
            for start in range(0, max(1, len(text) - width + 1), part):
                rows.append((doc_id, tag, start))
                parts.append(text[start:start + part + width - 1])
                size += len(parts[-1])
                if size > part:
                    yield rows, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
                    rows, parts, size = [], [], 0
    if rows:
        yield rows, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def crowded_slots(docs: DataFrame, width: int, part: int, share: float) -> np.ndarray:
    """True for slots whose strings make up more than ``share`` of all text; at most 1 / ``share`` are.

    A task reports only slots above that share of its own text, so little is
    shuffled.  The slots balance the work; they have no influence on results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for _, data, _ in _texts(batches, width, part):
            if len(data) >= GRAM:
                seen += np.bincount(gram_hashes(data) >> np.uint64(64 - SLOT_BITS), minlength=len(seen))
        often = np.flatnonzero(seen >= max(4, seen.sum() * share))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(often, -1)), pa.array(np.append(seen[often], seen.sum()))],
                                         ["slot", "n"])

    counts = materialize(docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")),
                         "anchor-slots")
    total = counts.filter("slot = -1").agg(F.sum("n")).first()[0] or 0
    found = counts.filter((F.col("slot") >= 0) & (F.col("n") >= max(8.0, total * share))).select("slot").collect()
    release(counts)
    crowded = np.zeros(1 << SLOT_BITS, bool)
    crowded[[r["slot"] for r in found]] = True
    return crowded


def fragments(data: np.ndarray, ends: np.ndarray, crowded: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut texts into runs of windows of ``width`` bytes that have one anchor: (key, first window, windows, lead).

    ``lead`` is how far the anchor lies behind the first window's start.
    A window's anchor is its string with the smallest hash that is not
    crowded, if any.  Runs around a crowded anchor are cut at fixed distances
    from it, so that copies with changes elsewhere still have equal fragments.
    Windows do not cross the ``ends`` of texts.
    """
    if len(data) < width:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    grams = gram_hashes(data)
    place = np.arange(len(grams), dtype=np.uint64)
    best = (crowded[grams >> np.uint64(64 - SLOT_BITS)].astype(np.uint64) << np.uint64(63)
            | (grams << np.uint64(20)) >> np.uint64(33) << np.uint64(32) | place)
    size, span = 1, width - GRAM + 1
    while size * 2 <= span:
        best, size = np.minimum(best[:-size], best[size:]), size * 2
    if size < span:
        best = np.minimum(best[:size - span], best[span - size:])
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cell = np.where(best >> np.uint64(63), (anchor - np.arange(len(anchor))) // CELL + 1, 0)
    for end in ends:
        anchor[max(0, end - width + 1):end] = -1  # these windows would reach into the next text
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(cell) != 0)))
    count = np.diff(np.append(first, len(anchor)))
    inside = anchor[first] >= 0
    first, count = first[inside], count[inside]
    return grams[anchor[first]] + cell[first].astype(np.uint64) * _MIX, first, count, anchor[first] - first


def _occurrences(docs: DataFrame, crowded: np.ndarray, width: int, part: int) -> DataFrame:
    """Every fragment of every text: ``key`` of its anchor, ``body`` (a hash of its bytes), ``doc_id`` and ``place``.

    ``place`` holds the text's tag, the anchor's lead, the windows and the first window's start in 16, 8, 8 and 31 bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(crowded))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        avoided = np.unpackbits(shared.value).astype(bool)
        for rows, data, ends in _texts(batches, width, part):
            key, first, count, lead = fragments(data, ends, avoided, width)
            raw = data.tobytes()
            body = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(
                first.tolist(), (first + count + width - 1).tolist(), strict=True)), np.uint64, len(first))
            text = np.searchsorted(ends, first, "right")
            tag = np.array([r[1] for r in rows], np.int64)[text]
            start = first - np.append(0, ends)[text] + np.array([r[2] for r in rows], np.int64)[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(body.view(np.int64)),
                 pa.array([r[0] for r in rows], pa.int64()).take(pa.array(text)),
                 pa.array(tag << 47 | lead << 39 | count << 31 | start)], ["key", "body", "doc_id", "place"])

    return docs.mapInArrow(cut, "key long, body long, doc_id long, place long")


def repeated_windows(rows: list[bytes], before: np.ndarray, width: int) -> np.ndarray:
    """For aligned fragments, a true/false matrix (row, start): is the window there also in another row at this column?

    ``before`` is how many columns each row is shifted to the right.  Only the
    suffixes that start in one column are in order at a time, so a column
    costs a sort by one symbol and one minimum per row.
    """
    sizes = np.array([len(r) for r in rows])
    columns = int((before + sizes).max())
    # Symbols are bytes + 1; 0 fills columns outside a row and so never lies within a window of both rows.
    symbols = np.zeros((columns, len(rows)), np.uint16)
    symbols[np.concatenate([np.arange(b, b + n) for b, n in zip(before, sizes, strict=True)]),
            np.repeat(np.arange(len(rows)), sizes)] = np.frombuffer(b"".join(rows), np.uint8).astype(np.uint16) + 1
    order = np.arange(len(rows))
    common = np.zeros(len(rows), np.uint16)  # what each suffix shares with the one before it in order, up to ``width``
    found = np.zeros((columns, len(rows)), bool)
    for column in range(columns - 1, -1, -1):
        symbol = symbols[column][order]
        by = np.argsort(symbol, kind="stable")
        same = np.append(False, np.diff(symbol[by].astype(np.int32)) == 0)
        common = np.where(same, np.minimum(_least_between(common, by) + 1, width), 0).astype(np.uint16)
        order = order[by]
        whole = common >= width
        found[column][order] = whole | np.append(whole[1:], False)
    return found.T


def _least_between(common: np.ndarray, by: np.ndarray) -> np.ndarray:
    """For each row of the new order ``by``, the least of ``common`` after its predecessor's old place up to its own."""
    levels = [common]
    while 2 ** len(levels) <= len(common):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    low, high = np.minimum(np.append(0, by[:-1] + 1), by), by
    level = np.frexp((np.maximum(high - low, 0) + 1).astype(float))[1] - 1
    flat, starts = np.concatenate(levels), np.cumsum([0] + [len(x) for x in levels[:-1]])
    return np.minimum(flat[starts[level] + low], flat[starts[level] + np.maximum(high - 2 ** level + 1, 0)])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _match(pieces: DataFrame, width: int) -> DataFrame:
    """Runs of repeated windows in ``pieces`` (``key``, ``body``, ``copies``, ``bytes``): ``key``, ``body``, ``first``, ``windows``."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        # The anchor's place in a fragment follows from its bytes: it is the same in all windows.
        texts = [r[3] for r in rows]
        found = repeated_windows(texts, np.array([r[4] for r in rows]), width)
        out = []
        for (key, body, copies, text, before), flags in zip(rows, found, strict=True):
            windows = len(text) - width + 1
            first, end = _runs(np.ones(windows, bool) if copies > 1 else flags[before:before + windows].copy())
            out += [(key, body, a, b - a) for a, b in zip(first.tolist(), end.tolist(), strict=True)]
        return _table(out, _RUN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "body", "copies", "bytes", "before")), strict=True):
                if len(held) >= _ROWS and row[0] != held[-1][0]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)

    return (pieces.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, body long, first int, windows int"))


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tag`` and the text as one Zstandard frame, which takes half the space in a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["tag"], pa.array([packer.compress(t) for t in batch["text"].to_pylist()],
                                                         pa.binary())], ["doc_id", "tag", "packed"])

    return docs.mapInArrow(pack, "doc_id long, tag long, packed binary")


def _with_texts(places: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    """``places`` (a row per document, with an array ``at``) beside the packed texts."""
    there = places.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "at")
    return _packed(docs).join(there, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), how)


def _fetch(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The bytes of ``wanted`` fragments (``key``, ``body``, ``copies``, ``doc_id``, ``place``)."""
    at = wanted.groupBy("doc_id", F.shiftright("place", 47).alias("tag")).agg(
        F.collect_list(F.struct("key", "body", "copies", "place")).alias("at"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows: list[tuple] = []
            for packed, places in zip(batch["packed"], batch["at"], strict=True):
                text = unpacker.decompress(packed.as_py())
                for key, body, copies, place in zip(*(places.values.field(i).to_pylist() for i in range(4)), strict=True):
                    first = place & 0x7FFFFFFF
                    rows.append((key, body, copies, text[first:first + (place >> 31 & 0xFF) + width - 1],
                                 width - GRAM - (place >> 39 & 0xFF)))
                if len(rows) >= _ROWS:
                    yield _table(rows, _PIECE)
                    rows = []
            yield _table(rows, _PIECE)

    return _with_texts(at, docs, "inner").select("packed", "at").mapInArrow(
        read, "key long, body long, copies long, bytes binary, before int")


def repeated_parts(docs: DataFrame, width: int, part: int, crowded: float) -> DataFrame:
    """Where windows of ``width`` bytes start that also start elsewhere: ``doc_id``, ``tag``, ``at`` (``first``, ``windows``)."""
    stored = materialize(_occurrences(docs, crowded_slots(docs, width, part, crowded), width, part), "fragments")
    groups = materialize(stored.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("body") == F.max("body"))
                                                   .alias("alike")).filter("n > 1").select("key", "alike"), "anchors")
    shared = materialize(stored.join(groups, "key"), "shared-fragments")
    release(stored, groups)
    differ = shared.filter("NOT alike")
    wanted = differ.groupBy("key", "body").agg(F.count(F.lit(1)).alias("copies"),
                                               F.min(F.struct("doc_id", "place")).alias("at"))
    runs = materialize(_match(_fetch(wanted.select("key", "body", "copies", "at.*"), docs, width), width), "runs")
    start = F.col("place").bitwiseAND(0x7FFFFFFF)
    whole = shared.filter("alike").select(
        "doc_id", "place", F.struct(start.alias("first"), F.shiftright("place", 31).bitwiseAND(0xFF).alias("windows"))
        .alias("run"))
    part = differ.join(runs, ["key", "body"]).select(
        "doc_id", "place", F.struct((start + F.col("first")).alias("first"), F.col("windows").cast("long")
                                    .alias("windows")).alias("run"))
    return whole.unionByName(part).groupBy("doc_id", F.shiftright("place", 47).alias("tag")).agg(
        F.collect_list("run").alias("at"))


def remove_repeats(docs: DataFrame, width: int = 200, part: int = 2_000_000, crowded: float = CROWDED) -> DataFrame:
    """``docs`` without any byte that a string of ``width`` bytes covers which also starts anywhere else.

    Texts are UTF-8 bytes; a null text is empty.  All copies go, the first
    included, and strings are judged on the texts as given.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept`` (the remaining bytes), a row per row of ``docs``; a row given
    twice is a repeat of itself.  ``width`` is 64 to 255.  Tasks search texts in
    parts of ``part`` bytes; ``crowded`` only balances the work.
    """
    if not 2 * GRAM <= width <= 255:
        raise ValueError(f"width {width} is outside {2 * GRAM} to 255")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # The tag tells texts apart that share an id.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.shiftrightunsigned(F.xxhash64(text), 48).alias("tag"), text.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, packed, runs in zip(*(batch[c] for c in ("doc_id", "packed", "at")), strict=True):
                text = unpacker.decompress(packed.as_py())
                edge = np.zeros(len(text) + 1, np.int32)
                if runs.is_valid:
                    first = runs.values.field("first").to_numpy()
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + runs.values.field("windows").to_numpy() + width - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                rows.append((doc_id.as_py(), len(text), int(gone.sum()), len(_runs(gone)[0]),
                             np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield _table(rows, _KEPT)

    found = _with_texts(repeated_parts(texts, width, part, crowded), texts, "left")
    return found.select("doc_id", "packed", "at").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
