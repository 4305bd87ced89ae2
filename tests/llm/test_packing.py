from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import packing
from ledgerlens.llm.jobs import pack_texts


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30), max_size=12))
def test_plan_places_each_piece_once_without_gaps(counts):
    slots = packing.plan_slots(counts, 40)
    used = defaultdict(list)
    for length, n in counts.items():
        mine = slots[slots[:, 0] == length]
        for rank in range(n):
            row = mine[np.searchsorted(mine[:, 1], rank, "right") - 1]
            used[row[2] + rank - row[1]].append((row[3], length))
    words = sum(k * n for k, n in counts.items())
    assert sum(len(v) for v in used.values()) == sum(counts.values())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 40
    assert len(used) <= 11 / 9 * -(-words // 40) + 40 and set(used) == set(range(len(used)))


def test_pieces_and_places_of_odd_texts(odd_texts, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    rows = pack_texts(odd_texts).collect()
    texts = defaultdict(list)
    for r in odd_texts.collect():
        texts[r["doc_id"]].append(r["text"])
    filled = defaultdict(int)
    for r in rows:
        filled[r["sequence_id"]] += r["length"]
        text = texts[r["doc_id"]][0] or ""
        ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        assert r["length"] == 2048 or r["piece"] == 0
    assert max(filled.values()) <= 2048
    assert sum(r["piece"] == 0 for r in rows) == odd_texts.count()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)


def test_an_empty_table_packs_to_nothing(odd_texts):
    assert pack_texts(odd_texts.filter(F.lit(False))).count() == 0
