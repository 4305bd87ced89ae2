from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import token_files


def _expected(docs, tokenizer):
    encode, at, out = Tokenizer.from_file(tokenizer).encode, 0, []
    for r in docs:
        ids = np.array([*encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        out.append((r["doc_id"], at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    return out


def test_round_trip_of_odd_texts(odd_texts, tokenizer):
    for length in (8, 2048):
        files = token_files.write_token_files(odd_texts, tokenizer, length=length)
        got = [tuple(r) for r in token_files.read_documents(files).orderBy("start").collect()]
        rows = sorted(odd_texts.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
        assert got == _expected(rows, tokenizer)


def test_round_trip_of_a_table_in_many_files(spark, sf0001, tokenizer):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = token_files.write_token_files(docs.repartition(3), tokenizer)
        assert files.count() > 1
        got = [tuple(r) for r in token_files.read_documents(files).orderBy("start").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _expected(docs.orderBy("doc_id").collect(), tokenizer)


def test_an_empty_table(odd_texts, tokenizer):
    files = token_files.write_token_files(odd_texts.filter(F.lit(False)), tokenizer)
    assert token_files.read_documents(files).count() == 0
