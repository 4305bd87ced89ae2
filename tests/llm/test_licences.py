from __future__ import annotations

import random
import re

from ledgerlens.llm import licences


def plain_places(text: str | None) -> tuple[list[str], list[tuple[int, str]]]:
    """Words of a text, and where each phrase stands in it, by a direct reading."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                   if words[i:i + len(phrase.split())] == phrase.split()]


def test_phrases_equal_a_direct_reading(spark, odd_texts):
    draw = random.Random(3)
    parts = ["GNU", "general", "public", "License", "apache", "cc", "BY", "mit", "MIT", "é", "x_y", "license,", "by-nc"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(600)] + [
        None, "", "MIT", "license", "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "mit " * 9000 + "license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licences.find_licences(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words, found = plain_places(text)
        row, starts = rows[i], [at for at, _ in found]
        assert (row["n_words"], row["n_base"]) == (len(words), len(found))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert licences.find_licences(odd_texts).count() == odd_texts.count()
    assert licences.find_licences(odd_texts.limit(0)).count() == 0


def test_notices_need_their_key_phrase_and_enough_words_in_place(spark):
    grant = dict((label, text) for label, _, text in licences.NOTICES)["bsd"]
    docs = spark.createDataFrame([(1, "Intro. " + grant + " End."), (2, grant.replace("source and binary", "any")),
                                  (3, "Licensed under CC BY-NC 4.0"), (4, grant.replace("conditions", "rules"))],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licences.find_licences(docs).collect()}
    assert rows[1]["labels"] == "bsd" and rows[1]["score"] > 0.999 and rows[2]["labels"] == ""
    assert rows[3]["labels"] == "cc-by,cc-by-nc" and rows[4]["labels"] == "bsd" and rows[4]["score"] < 1
