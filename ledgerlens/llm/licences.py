"""Finding licences in texts with a positional index of rare words.

Each licence phrase or notice is a template with a mandatory key phrase.  An
index lists the key phrases' words that are rarest in the corpus, each with its
templates and its positions there.  A text's rare words are looked up in it; where
all listed words of a template stand at their relative positions, the whole key
phrase is verified, and the notice around it counts by the share of its words,
weighed by rarity, that are in place too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LETTERS_DIGITS, word_hashes

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices by which texts are put under a licence: label, mandatory key phrase, and the notice that holds it.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "except in compliance with the license",
     "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-2", "gnu general public license version 2",
     "this work is licensed under the gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3",
     "this work is licensed under the gnu general public license version 3"),
    ("gpl", "under the terms of the gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution",
     "this work is licensed under a creative commons attribution 4 0 international license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl-2.0", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Share of a notice's rarity that must stand in place for its label.
ENOUGH = 0.6

#: Words of each key phrase, the rarest first, that the index lists.
LISTED = 2


def _words(text: str) -> np.ndarray:
    return next(word_hashes(pa.array([text]), LETTERS_DIGITS))[1]


#: All words of phrases and notices, sorted by hash.
VOCABULARY = np.unique(np.concatenate([_words(t) for t in [*PHRASES, *[n[2] for n in NOTICES]]]))


def _numbers(hashes: np.ndarray) -> np.ndarray:
    """Each word's number in ``VOCABULARY``; others get one past the last."""
    at = np.minimum(np.searchsorted(VOCABULARY, hashes), len(VOCABULARY) - 1)
    return np.where(VOCABULARY[at] == hashes, at, len(VOCABULARY)).astype(np.int16)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every licence word over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(len(VOCABULARY) + 1, np.int64)
        for batch in batches:
            n += len(batch)
            for _, hashes, counts in word_hashes(batch["text"], LETTERS_DIGITS):
                text = np.repeat(np.arange(len(counts)), counts)
                number = _numbers(hashes)
                hit = number < len(VOCABULARY)
                pairs = np.unique(text[hit] * (len(VOCABULARY) + 1) + number[hit])
                seen += np.bincount(pairs % (len(VOCABULARY) + 1), minlength=len(seen))
        seen[-1] = n
        yield pa.RecordBatch.from_pydict({"word": pa.array(range(len(seen)), pa.int32()), "n": seen})

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word int, n long")
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    seen = np.array([counts.get(i, 0) for i in range(len(VOCABULARY) + 1)], float)
    return np.log((seen[-1] + 1) / (seen[:-1] + 0.5))


@dataclass
class Postings:
    """Where the listed words stand in key phrases: entries ``first[w]`` to ``first[w + 1]`` belong to word ``w``."""

    first: np.ndarray
    template: np.ndarray
    position: np.ndarray
    listed: np.ndarray  # how many words each template has in the index


def index_keys(keys: list[np.ndarray], rarity: np.ndarray) -> Postings:
    """The index of each key phrase's rarest words."""
    entries = np.array(sorted((key[i], t, i) for t, key in enumerate(keys)
                              for i in np.argsort(-rarity[key], kind="stable")[:LISTED]))
    return Postings(np.searchsorted(entries[:, 0], np.arange(len(VOCABULARY) + 2)), entries[:, 1], entries[:, 2],
                    np.array([min(LISTED, len(key)) for key in keys]))


def places(numbers: np.ndarray, keys: list[np.ndarray], index: Postings) -> Iterator[tuple[int, np.ndarray]]:
    """Each key phrase that stands in ``numbers``, by its place in ``keys``, and where it begins."""
    entries = np.diff(index.first)[numbers]
    hit = np.flatnonzero(entries)
    entries = entries[hit]
    entry = np.arange(entries.sum()) + np.repeat(index.first[numbers[hit]] - np.cumsum(entries) + entries, entries)
    begin, template = np.repeat(hit, entries) - index.position[entry], index.template[entry]
    inside = begin >= 0
    named, times = np.unique(template[inside] * (len(numbers) + 1) + begin[inside], return_counts=True)
    template, begin = np.divmod(named, len(numbers) + 1)
    agreed = times == index.listed[template]
    template, begin = template[agreed], begin[agreed]
    for t in np.unique(template):
        key, at = keys[t], begin[template == t]
        at = at[at + len(key) <= len(numbers)]
        for i, word in enumerate(key):
            at = at[numbers[at + i] == word]
        if len(at):
            yield int(t), at


def share_in_place(numbers: np.ndarray, at: np.ndarray, notice: np.ndarray, rarity: np.ndarray,
                   first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The share of a notice's rarity found when it begins at each of ``at``, within the words ``first`` to ``last``."""
    found = np.zeros(len(at))
    for i, word in enumerate(notice):
        inside = (at + i >= first) & (at + i < last)
        found += rarity[word] * (inside & (numbers[np.clip(at + i, 0, len(numbers) - 1)] == word))
    return found / rarity[notice].sum()


def find_licences(docs: DataFrame) -> DataFrame:
    """What licences each whole text names, one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (where the first and the last of them
    begin, in words; null without any), ``base_labels`` and ``labels`` (sorted,
    comma-joined; the second has those of notices as well), and ``score``, the
    largest share of a notice in place around its key phrase.  A null or
    empty text has no words and names none.
    """
    rarity = np.maximum(word_rarity(docs), 1e-3)  # a word of every text still has a place to check
    base = list(PHRASES.values())
    keys = [_numbers(_words(key)) for key in [*PHRASES, *[key for _, key, _ in NOTICES]]]
    index = index_keys(keys, rarity)
    notices = [_numbers(_words(notice)) for *_, notice in NOTICES]
    shifts = [next(i for i in range(len(notice)) if np.array_equal(notice[i:i + len(key)], key))
              for key, notice in zip(keys[len(base):], notices, strict=True)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, counts in word_hashes(batch["text"], LETTERS_DIGITS):
                ends = np.cumsum(counts)
                starts = ends - counts
                numbers, n = _numbers(hashes), len(counts)
                n_base, score = np.zeros(n, np.int64), np.zeros(n)
                first, last = np.full(n, len(numbers)), np.full(n, -1)
                base_labels, labels = [set() for _ in range(n)], [set() for _ in range(n)]
                for t, at in places(numbers, keys, index):
                    text = np.searchsorted(ends, at, "right")
                    whole = at + len(keys[t]) <= ends[text]  # not across two texts
                    at, text = at[whole], text[whole]
                    if t < len(base):
                        np.add.at(n_base, text, 1)
                        np.minimum.at(first, text, at - starts[text])
                        np.maximum.at(last, text, at - starts[text])
                        for i in np.unique(text):
                            base_labels[i].add(base[t])
                    else:
                        notice = t - len(base)
                        share = share_in_place(numbers, at - shifts[notice], notices[notice], rarity, starts[text], ends[text])
                        np.maximum.at(score, text, share)
                        for i in np.unique(text[share >= ENOUGH]):
                            labels[i].add(NOTICES[notice][0])
                none = n_base == 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, n), "n_words": counts, "n_base": n_base,
                    "first_word": pa.array(first, mask=none), "last_word": pa.array(last, mask=none),
                    "base_labels": [",".join(sorted(b)) for b in base_labels],
                    "labels": [",".join(sorted(b | x)) for b, x in zip(base_labels, labels, strict=True)],
                    "score": np.minimum(score, 1.0)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
