from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_matches(text: str | None) -> list[tuple[int, int, str, int]]:
    """Matches by a direct reading of the patterns: start, kind's place, kind, end."""
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), k, kind, m.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, random and by hand, that come close to personal data or hold it."""
    draw = random.Random(4)
    out = ["".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(700)
           for alphabet in ("0123456789 -+.()", "ab1.@-%+ ", "012.", "4 -")]
    for _ in range(60):
        digits = "".join(draw.choices("0123456789", k=draw.randint(11, 19)))
        out += [f"é🙂 {digits}{d} x" for d in range(10)]
    return [*out, None, "", "ann@example.org, 10.0.0.255 and +44 (20) 7946-0958", "a" * 50_000 + "@", "1 " * 30_000,
            "256.1.1.1 1.2.3.4.5.6.7.8 99999999999.1.1.1", "x@y.z@q.r.s", "\n+1 2\n3 4567 890"]


def test_pattern_matches_equal_a_direct_reading(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = plain_matches(text)
        said = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        assert rows[i]["base_sha256"] == hashlib.sha256(said.encode()).hexdigest(), text
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(f[2] == k for f in found) for k in PATTERNS]
        assert set(said.split(",")) <= set(rows[i]["spans"].split(","))


def test_words_that_give_an_entity_away_are_found_and_replaced(spark):
    # Made-up people: "Quillfeather" stands only near one address, "meeting" near many and elsewhere.
    rows = [(1, "The meeting with Quillfeather is set, write to q@example.org today.", "a"),
            (2, "Questions for Quillfeather go to q@example.org after the meeting.", "b"),
            (3, "A meeting for all: write to office@example.org please.", "c"),
            (4, "The meeting today has no address.", "d"), (6, "Another meeting, yet another meeting.", "e"), (5, None, None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs)
    clean = found.select("doc_id", personal_data.sanitised(found["text"], found["spans"], found["terms"]).alias("t"))
    texts = {r["doc_id"]: r["t"] for r in clean.collect()}
    assert clean.count() == 7 and texts[5] is None
    assert "Quillfeather" not in texts[1] + texts[2] and "example.org" not in texts[1] + texts[2] + texts[3]
    assert "[EMAIL]" in texts[1] and "meeting" in texts[1] and texts[4] == rows[3][1]


def test_revealing_words_are_replaced_in_the_whole_document(spark):
    # Made-up people and addresses; the name stands beside the address once and twice far from it.
    far = " and so the day went on as ever" * 12
    rows = [(i, f"{start} Quillfeather at q@example.org.{far} {end} Quillfeather left.{far} Then Quillfeather, {start}, slept.")
            for i, (start, end) in enumerate([("Monday: write to", "Later"), ("For questions ask", "At noon")])]
    rows += [(10 + i, f"Nobody is named here.{far} Monday: write to questions, later ask at noon.") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert "Quillfeather" not in texts[0] + texts[1] and far in texts[0] and far in texts[1]
    assert all(texts[i] == text for i, text in rows[2:])


def test_short_names_and_names_with_digits_are_replaced(spark):
    # Made-up names and addresses.
    names = ("Kim", "王伟", "zed42")
    rows = [(0, f"Monday: write to {' or '.join(names)} at k@example.org after lunch."),
            (1, f"For questions ask {' and '.join(names)}, that is k@example.org, at noon.")]
    rows += [(10 + i, "Monday: write to us at noon or after lunch, that is for questions and so on; ask.") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert not any(name in texts[i] for name in names for i in (0, 1))
    assert texts[0].startswith("Monday: write to ") and texts[1].endswith(", at noon.")


def test_surroundings_in_long_texts(spark):
    # Made-up addresses in a long text, one twice, and characters of one to four bytes around them.
    draw = random.Random(8)
    text = "".join(f"{''.join(draw.choices('ab é🙂\n', k=draw.randint(1, 90)))} u{i % 450}@example.org " for i in range(500))
    docs = spark.createDataFrame([(1, text)], "key long, text string").withColumn("n", F.lit(1))
    found = docs.withColumn("spans", personal_data.base_spans(F.col("text")))
    spans = found.select("spans").first()["spans"]
    assert [(s["start"], s["end"]) for s in spans] == [(m.start(), m.end()) for m in re.finditer(PATTERNS["email"], text)]
    first = {}
    for s in spans:
        first.setdefault(s["label"], (text[max(0, s["start"] - 80):s["start"]], text[s["end"]:s["end"] + 80]))
    want = spark.createDataFrame([(k, *v) for k, v in first.items()], "entity string, before string, after string").select(
        "entity", F.xxhash64("before", "after").alias("scene"))
    got = personal_data._entities(found, 80).select("entity", "scene")
    assert len(first) == 450 and sorted(got.collect()) == sorted(want.collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == 0
