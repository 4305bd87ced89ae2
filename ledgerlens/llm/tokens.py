"""Token ids of whole texts from a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text into pieces: contractions, words, numbers, signs and white space.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters beyond which the splitter's look-ahead is left to the slower library.
_LONG_TEXT = 500_000


def _letter_bytes() -> dict[str, int]:
    """The byte for each letter of byte-level vocabularies: itself if visible in Latin-1, else counted from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_ranks(path: str) -> dict[bytes, int] | None:
    """Token bytes to ids of a plain byte-level BPE file whose ids follow its merges; else None."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or spec.get("normalizer") or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)):
        return None
    vocab = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [vocab.get(a + b, -1) for a, b in pairs]
    if merged != sorted(merged) or merged[:1] == [-1]:
        return None
    of_letter = _letter_bytes()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(of_letter[c] for c in token): i for token, i in vocab.items() if token not in special}


class Encoder:
    """The ids that ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)`` gives.

    A byte-level BPE file is applied by tiktoken's faster merge loop over the
    file's own vocabulary; any other file, a text that holds a special token,
    and an extremely long text go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = _merge_ranks(path)
        self.fast = ranks and tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks,
                                                special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids as unsigned 32-bit integers; none for a null."""
        if not text:
            return np.empty(0, "<u4")
        if self.fast and len(text) <= _LONG_TEXT and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def shared_encoder(name: str) -> Encoder:
    """In a task: the worker's encoder for a file that ``share_tokenizer`` has sent out."""
    return _encoder(SparkFiles.get(name))


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name that tasks know it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
