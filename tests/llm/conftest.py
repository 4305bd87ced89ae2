"""Fixtures of the training-data tests."""

from __future__ import annotations

import os

import pytest

from ledgerlens.llm.jobs import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up documents: nulls, empty and long texts, repeated rows, odd characters, a clashing extra column."""
    texts = [None, "", " ", "one", "one two", "a  b\n\nc\t d", "x" * 9000, "the end <|endoftext|> is not",
             "²½Ⅳ 漢字かな 🙂🙂 naïve's", "word " * 5000, "same text here", "same text here", "tail "]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    rows += [(11, "same text here", "s2", 11), (None, "no id", "s1", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank int")
