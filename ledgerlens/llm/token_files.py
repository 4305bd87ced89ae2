"""Token ids as Arrow files of equal-length sequences, readable at any place without copying.

A file holds record batches with the columns

* ``ids`` – fixed-size lists of token ids (16 bits each where the vocabulary allows),
* ``mask`` – fixed-size lists, false where the last sequence is padded,
* ``doc_ids`` and ``doc_starts`` – the documents that begin in the sequence, and where in the file.

Files follow each other in document order, and so do the tokens in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared_files import new_file, open_file
from ledgerlens.llm.tokens import share_tokenizer, shared_encoder
from ledgerlens.session import fresh_dir, materialize

#: Sequences per record batch.
BATCH_SEQUENCES = 256


class _SequenceWriter:
    """Cuts a stream of documents' tokens into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, length: int, kind: type):
        self.length, self.kind = length, kind
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length),
                                 "doc_ids": pa.list_(pa.int64()), "doc_starts": pa.list_(pa.int64())})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.tokens, self.waiting, self.written, self.n = [], 0, 0, 0
        self.doc_ids, self.doc_starts = [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.doc_starts.append(self.n)
        self.tokens.append(ids.astype(self.kind))
        self.n += len(ids)
        self.waiting += len(ids)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._flush(self.waiting // self.length)

    def _flush(self, sequences: int) -> None:
        flat = np.concatenate([*self.tokens, np.empty(0, self.kind)])
        size = sequences * self.length
        full = np.zeros(size, self.kind)
        full[:len(flat[:size])] = flat[:size]
        end = self.written + size
        here = int(np.searchsorted(self.doc_starts, end))  # documents that begin in these sequences
        begins = np.searchsorted(self.doc_starts[:here], self.written + self.length * np.arange(sequences + 1))
        lists = [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(x[:here], pa.int64()))
                 for x in (self.doc_ids, self.doc_starts)]
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(flat)), self.length), *lists], self.schema))
        self.tokens, self.waiting, self.written = [flat[size:]], max(0, len(flat) - size), end
        self.doc_ids, self.doc_starts = self.doc_ids[here:], self.doc_starts[here:]

    def close(self) -> None:
        if self.waiting:
            self._flush(-(-self.waiting // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = 2048,
                      end_id: int = 0) -> DataFrame:
    """Write the ids of all whole texts, in ascending ``doc_id`` order, as Arrow files under ``folder``.

    Returns the manifest, one row per file: ``part`` (its place in the order),
    ``url``, ``start`` (tokens of all files before it) and ``n_tokens``.  A
    null or empty text is ``end_id`` alone; null ids come first; rows with
    equal ids keep the order in which they are read.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "token-files")
    name = share_tokenizer(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if writer is None:
                encoder = shared_encoder(name)
                sink, url = new_file(folder, "tokens.arrow")
                small = max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
                writer = _SequenceWriter(sink, length, np.uint16 if small else np.uint32)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer.add(doc_id.as_py(), np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "url": [url], "n_tokens": [writer.n]})

    in_order = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.monotonically_increasing_id().alias("_row"))
                .repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row"))
    files = materialize(in_order.mapInArrow(write, "part int, url string, n_tokens long"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("part", "url", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    The checksum is that of the document's ids as little-endian unsigned
    32-bit integers.  A task holds one record batch at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file in files.to_pylist():
                with open_file(file["url"]) as source:
                    yield from _documents(pa.ipc.open_file(source), file["start"])

    n = max(1, manifest.count())
    return manifest.repartition(n, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(file: pa.ipc.RecordBatchFileReader, before: int) -> Iterator[pa.RecordBatch]:
    at, open_doc = 0, None  # the document that goes on into the next batch: id, start, tokens, checksum
    for i in range(file.num_record_batches):
        batch, done = file.get_batch(i), []
        ids = batch["ids"].flatten().to_numpy()[:batch["mask"].flatten().true_count].astype("<u4")
        starts = batch["doc_starts"].flatten().to_numpy() - at
        cuts = [0, *starts.tolist(), len(ids)]
        names = [None, *batch["doc_ids"].flatten().to_pylist()]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if k:
                if open_doc:
                    done.append(open_doc)
                open_doc = (names[k], before + at + a, 0, 0)
            if b > a:
                doc_id, start, n, crc = open_doc
                open_doc = (doc_id, start, n + b - a, zlib.crc32(ids[a:b], crc))
        at += len(ids)
        if i == file.num_record_batches - 1 and open_doc:
            done.append(open_doc)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done, strict=True)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])
