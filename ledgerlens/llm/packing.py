"""Packing token sequences: best fit over a histogram of lengths, then documents take the planned slots.

The plan depends only on how many pieces there are of each length, so it is
made from at most ``capacity`` counts, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerlens.llm.ranks import rank_within
from ledgerlens.llm.tokens import share_tokenizer, shared_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

#: Documents per Arrow batch handed back to Spark.
_BATCH = 500


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, narrow: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    Returns a row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit).  Each document ends with ``end_id``; a null or empty text
    is that id alone.  All pieces of a cut document but the first are full.
    ``narrow`` stores ids in 16 bits if the vocabulary allows; ``widen`` undoes it.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(name)
        small = narrow and max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        for batch in batches:
            for at in range(0, len(batch), _BATCH):
                part, rows = batch.slice(at, _BATCH), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u2" if small else "<u4")
                    first = len(ids) % capacity or capacity
                    starts = [0, *range(first, len(ids), capacity)]
                    rows += [(doc_id, i, s, e - s, ids[s:e].tobytes())
                             for i, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


@F.pandas_udf(BinaryType())
def widen(ids: pd.Series, length: pd.Series) -> pd.Series:
    """``length`` ids of 16 or 32 bits as little-endian unsigned 32-bit ones."""
    return pd.Series([np.frombuffer(i, f"<u{len(i) // n}").astype("<u4").tobytes() for i, n in zip(ids, length, strict=True)])


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing plan for ``counts`` pieces of each length.

    Returns rows (length, first rank, first sequence, offset), sorted: from
    its first rank on, the pieces of that length take one place each in
    consecutive sequences, at that offset.  Equally filled sequences are
    handled together, so the work depends on the lengths and not on the counts.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # space left: runs of (first sequence, how many)
    slots, sequences = [], 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} is outside 1 to {capacity}")
        left, rank, space = counts[length], 0, length
        while left:
            while space < capacity and not room.get(space):
                space += 1
            each = min(space // length, left)  # as many as fit go on top of each other: that is the tightest fit
            if room.get(space):
                first, n = room[space].pop()
                used = min(n, left // each)
                if used < n:
                    room[space].append((first + used, n - used))
            else:
                first, used = sequences, left // each
                sequences += used
            for i in range(each):
                slots.append((length, rank, first, capacity - space + i * length))
                rank += used
            left -= used * each
            if rest := space - each * length:
                room.setdefault(rest, []).append((first, used))
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "piece"),
         seed: int = 0) -> DataFrame:
    """Give every piece its place: adds ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table with a ``length`` column (1 to ``capacity``).
    The histogram has at most ``capacity`` rows and is all that the driver
    sees.  No piece is dropped; sequences have no gaps; repeated rows get
    places of their own.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = plan_slots(counts, capacity)
    first_rank = slots[:, 0] << 44 | slots[:, 1]  # up to 2 ** 44 pieces of a length

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first_rank, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + rank.to_numpy() - slots[at, 1], "offset": slots[at, 3]})

    ranked = rank_within(pieces, ["length"], list(keys), seed)
    return ranked.withColumn("_place", place("length", "rank")).select(*pieces.columns, "_place.*")
