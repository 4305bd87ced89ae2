"""Repeated passages against a brute-force search, on small and odd texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import repeated_passages as rp


def brute(texts: list[bytes], width: int) -> list[tuple[int, int, int, bytes]]:
    """Each text's bytes, removed bytes, removed runs and what stays."""
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    """Invented texts with shared passages, edited copies, periodic text and passages at the very limit of length."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij é", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, long_one = prose(90), prose(600)
    texts = [prose(rng.randint(1, 200)) for _ in range(30)]
    texts += [prose(20) + shared + prose(rng.randint(0, 40)) for _ in range(12)]
    for _ in range(25):  # copies with one changed word each
        copy = long_one.split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    exact = "".join(rng.choices("klmnopq", k=200))
    texts += ["x" + exact, exact + "y", exact[:199] + "z", "a" * 199, "b" * 200, "c" * 201, "ab" * 300, None, "", "\0" * 250]
    texts += [prose(15) + "one frequent line that many texts have in common, of about a hundred and sixty bytes, so that "
              "it fills most of a window without ever being one by itself" + prose(15) for _ in range(60)]
    return texts


@pytest.mark.parametrize("share", [rp.CROWDED, 0.0])
def test_equals_brute_force(spark, share):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: r for r in rp.remove_repeats(docs.repartition(5), crowded=share).collect()}
    assert len(got) == len(texts)
    for i, (n, removed, runs, kept) in enumerate(brute([(t or "").encode() for t in texts], 200)):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (n, removed, runs, kept), i


def test_long_texts_are_searched_in_parts(spark):
    texts = [t for t in made_up_texts() if t]
    joined = ["".join(texts[i::4]) for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in rp.remove_repeats(docs, part=1000).collect()}
    assert [got[i] for i in range(4)] == [b[3] for b in brute([t.encode() for t in joined], 200)]


def test_odd_rows(spark, odd_texts):
    got = rp.remove_repeats(odd_texts).collect()
    assert len(got) == odd_texts.count()
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[6]["n_removed"] == 9000 and by_id[9]["n_removed"] == 25000 and by_id[0]["n_bytes"] == 0
    assert by_id[None]["n_bytes"] == 5
    assert rp.remove_repeats(odd_texts.limit(0)).count() == 0


def test_repeated_windows_of_aligned_rows():
    rows = [b"abcdefgh", b"bcdefgh!", b"xbcdeyyy"]
    found = rp.repeated_windows(rows, np.array([0, 1, 0]), 4)
    assert [np.flatnonzero(f).tolist() for f in found] == [[1, 2, 3, 4], [1, 2, 3, 4], [1]]


def test_query_digests(spark, odd_texts, tmp_path):
    from ledgerlens.llm import jobs
    odd_texts.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.passages_removed(spark, str(tmp_path)).collect()
    assert {r["kept_sha256"] for r in rows if r["doc_id"] == 6} == {hashlib.sha256(b"").hexdigest()}
