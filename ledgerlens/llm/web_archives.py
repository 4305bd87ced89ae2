"""Web archives as seekable Zstandard bundles of WARC records.

Records are compressed in independent frames of about ``FRAME_BYTES``; a
footer in the seekable format's skippable frame lists the frames' sizes.  An
index maps each record to its file, frame and place in the frame, so one
record is read by inflating one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared_files import new_file, open_file
from ledgerlens.session import fresh_dir, materialize

FRAME_BYTES = 1 << 20

#: Records per Arrow batch handed back to Spark.
_BATCH = 256

#: Magic numbers of a skippable frame and of the seek table's end.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_INDEX = "page_id long, url string, frame int, frame_start long, frame_bytes long, start long, bytes long"


def _record(row: dict) -> bytes:
    """One WARC record; a revisit names the record it repeats and carries no payload."""
    payload = (row["html"] or "").encode() if row["record_type"] == "response" else b""
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
            f"WARC-Target-URI: {' '.join((row['url'] or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
            f"X-Payload-Length: {row['payload_bytes']}", "Content-Type: text/html; charset=utf-8"]
    if row["record_type"] == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


class _Bundle:
    """Writes records into frames and remembers where they are."""

    def __init__(self, folder: str):
        self.sink, self.url = new_file(folder, "pages.warc.zst")
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frame, self.frames, self.at, self.places = bytearray(), [], 0, []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.places.append((page_id, len(self.frame), len(record)))
        self.frame += record
        return self.flush() if len(self.frame) >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.places:
            return []
        packed = self.packer.compress(bytes(self.frame))
        self.sink.write(packed)
        rows = [(p, self.url, len(self.frames), self.at, len(packed), s, n) for p, s, n in self.places]
        self.frames.append((len(packed), len(self.frame)))
        self.at += len(packed)
        self.frame, self.places = bytearray(), []
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.sink.close()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes``, ``digest``, ``record_type`` and ``refers_to`` to pages.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is the response and the others are revisits of it;
    shorter payloads are all responses.  A null page is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha1(payload).alias("digest"))
    latest = materialize(sized.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest")
                         .agg(F.max("page_id").alias("_latest"), F.count(F.lit(1)).alias("_n"))
                         .filter("_n > 1").select("digest", "_latest"), "revisits")
    again = F.col("_latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_latest"))
    return sized.join(latest, "digest", "left").select(
        *sized.columns, F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("_latest")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record per row of ``mark_revisits``' result; returns the stored index of all records."""
    folder = folder or fresh_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            bundle = bundle or _Bundle(folder)
            found = []
            for at in range(0, len(batch), _BATCH):
                for row in batch.slice(at, _BATCH).to_pylist():
                    found += bundle.add(row["page_id"], _record(row))
            if found:
                yield _index_batch(found)
        if bundle:
            if rows := bundle.flush():
                yield _index_batch(rows)
            bundle.close()

    return materialize(pages.mapInArrow(write, _INDEX), "archive-index")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4)
    names = [c.split(" ")[0] for c in _INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """The (compressed, plain) sizes of a bundle's frames, from its footer."""
    source.seek(source.size() - 9)
    n, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(source.size() - 9 - 8 * n)
    return list(struct.iter_unpack("<II", source.read(8 * n)))


def read_record(source: pa.NativeFile, frame_start: int, frame_bytes: int, start: int, size: int) -> bytes:
    """One record by its place in the index."""
    source.seek(frame_start)
    return zstandard.ZstdDecompressor().decompress(source.read(frame_bytes))[start:start + size]


def _parse(record: memoryview) -> dict:
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][10:-1]) if name in fields and fields[name][10:-1] != "None" else None
    payload = rest[:int(fields["Content-Length"])]
    if fields["WARC-Type"] == "revisit":  # it has no payload of its own to measure
        size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload}


def read_archives(index: DataFrame) -> DataFrame:
    """Read all records back, frame by frame through the index.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to`` and ``payload`` (empty for revisits).  Size and
    digest of a response are those of the payload as read.
    """
    kinds = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                       "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["url"]) as source:
                    source.seek(row["frame_start"])
                    frame = memoryview(unpacker.decompress(source.read(row["frame_bytes"])))
                    yield pa.RecordBatch.from_pylist(
                        [_parse(frame[p["start"]:p["start"] + p["bytes"]]) for p in row["places"]], kinds)

    frames = index.groupBy("url", "frame", "frame_start", "frame_bytes").agg(
        F.collect_list(F.struct("start", "bytes")).alias("places"))  # a frame has a bounded size
    # The index is small beside what it points to, so its own size must not decide the number of tasks.
    session = index.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    frames = frames.repartition(tasks, "url", "frame")
    return frames.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
