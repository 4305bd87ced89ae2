from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from ledgerlens.llm import web_archives as wa
from ledgerlens.llm.shared_files import open_file

#: Made-up pages: shared, empty, null and large payloads, a null id and an address with a line break.
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (3, None, None), (4, "x", ""),
         (5, "http://c.example/\r\nX: y", "é" * 900_000), (6, "y", "<p>\r\n\r\nWARC/1.1</p>"), (None, "z", "<p>one</p>"),
         (7, "w", "<i>only</i>"), (7, "w", "<i>only</i>")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, digest int")
    index = wa.write_archives(wa.mark_revisits(pages))
    got = {(r["page_id"], r["payload_digest"]): r for r in wa.read_archives(index).collect()}
    assert index.count() == len(PAGES)
    latest = {"<p>one</p>": 2, "": 4}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        r = got[page_id, base64.b32encode(hashlib.sha1(payload).digest()).decode()]
        again = (html or "") in latest and latest[html or ""] != page_id
        assert r["payload_bytes"] == len(payload)
        assert r["record_type"] == ("revisit" if again else "response")
        assert r["refers_to"] == (latest[html or ""] if again else None)
        assert bytes(r["payload"]) == (b"" if again else payload)


def test_a_damaged_payload_is_measured_as_it_is():
    row = {"page_id": 1, "url": "u", "html": "<p>one</p>", "record_type": "response", "refers_to": None,
           "payload_bytes": 10, "digest": hashlib.sha1(b"<p>one</p>").hexdigest()}
    record = wa._record(row)
    damaged = record.replace(b"one", b"0ne")  # deliberately corrupted for the test
    for found, payload in ((record, b"<p>one</p>"), (damaged, b"<p>0ne</p>"), (record[:-8], b"<p>one")):
        r = wa._parse(memoryview(found))
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_one_record_by_its_place_and_the_footer(spark):
    pages = spark.createDataFrame([p for p in PAGES if p[0]], "page_id long, url string, html string")
    for r in wa.write_archives(wa.mark_revisits(pages)).collect():
        with open_file(r["url"]) as source:
            sizes = wa.seek_table(source)
            assert sizes[r["frame"]][0] == r["frame_bytes"] and sum(s for s, _ in sizes[:r["frame"]]) == r["frame_start"]
            record = wa.read_record(source, r["frame_start"], r["frame_bytes"], r["start"], r["bytes"])
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:page:{r['page_id']}>".encode() in record


def test_an_empty_table(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").filter(F.lit(False))
    assert wa.read_archives(wa.write_archives(wa.mark_revisits(pages))).count() == 0
