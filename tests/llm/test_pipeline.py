"""The corpus pipeline over the small tables, whose documents hold copies, personal data and toxic texts."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.session import materialize


@pytest.fixture(scope="module")
def stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = [docs]
    for name, stage in corpus_pipeline.STAGES:
        out.append(materialize(stage(spark, out[-1], sf001), name))
    return out


def test_stages_keep_columns_and_take_effect(spark, sf001, stages):
    raw, clean, single, hidden, mixed, packed = stages
    assert all(s.dtypes == raw.dtypes for s in (clean, single, hidden, mixed))
    toxic = spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic = 1")
    assert clean.join(toxic, "doc_id").count() <= 0.05 * toxic.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic = 0")
    assert clean.join(labels, "doc_id").count() >= 0.99 * raw.join(labels, "doc_id").count()
    assert single.count() < clean.count() and single.exceptAll(clean).count() == 0
    assert hidden.count() == single.count()
    mail = re.compile(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[a-z]")
    assert any(mail.search(r["text"] or "") for r in single.collect())
    assert not any(mail.search(r["text"] or "") for r in hidden.collect())
    assert mixed.exceptAll(hidden).count() > 0 and mixed.join(hidden, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_packed_sequences_hold_the_tokens_of_every_document(stages, tokenizer):
    mixed, packed = stages[-2:]
    sequences, documents = defaultdict(dict), defaultdict(int)
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"]
        sequences[r["sequence_id"]][r["offset"]] = ids
        documents[r["doc_id"]] += len(ids)
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += len(pieces[offset])
    encode = Tokenizer.from_file(tokenizer).encode
    wanted = defaultdict(int)
    whole = {ids.tobytes() for pieces in sequences.values() for ids in pieces.values()}
    for r in mixed.collect():
        ids = np.array([*encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        wanted[r["doc_id"]] += len(ids)
        assert ids[:len(ids) % 2048 or 2048].tobytes() in whole
    assert documents == wanted


def test_odd_and_empty_documents(spark, sf001, odd_texts):
    rows = odd_texts.selectExpr("doc_id", "text", "'en' lang", "source", "cast(length(text) as long) n_chars", "rank rank",
                                "'x' spans", "1 size", "2 _id")
    for docs in (rows, rows.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, sf001), name)
        assert docs.columns[:2] == ["doc_id", "piece"]
