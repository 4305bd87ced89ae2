from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import jaccard_join
from ledgerlens.llm.words import shingle_sets


def plain_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """Components over all pairs, compared one by one."""
    sets = {i: plain_set(t, width) for i, t in texts.items()}
    name = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return name


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: chains of edits around the threshold, exact copies, short, blank and missing ones."""
    draw = random.Random(11)
    out = [None, "", " \n", "one", "One", "one two", "one  two", "two one", "a b c", "A B\tC", "x" * 5000]
    for _ in range(25):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([12, 40, 90, 300]))]
        for _ in range(6):
            out.append(" ".join(words))
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                words[draw.randrange(len(words))] = f"w{draw.randint(0, 400)}"
    return dict(enumerate(out + out[20:40]))


@pytest.mark.parametrize("width, percent, rows", [(3, 90, 6), (5, 80, 5)])
def test_components_equal_all_pairs(spark, texts, width, percent, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = jaccard_join.similar_documents(docs, width, percent / 100, rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_components(texts, width, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(plain_set(t, width)) for i, t in texts.items()}


def test_trees_lose_no_link():
    draw = np.random.default_rng(2)
    base = [draw.integers(0, 60, 30) for _ in range(6)]
    texts = [" ".join(f"v{x}" for x in np.where(draw.random(30) < 0.03, 99, b)) for b in base for _ in range(20)]
    sets = list(shingle_sets(pa.array(texts), 3))
    forest = jaccard_join.Forest(len(sets))
    tree = jaccard_join.build_tree(sets)
    list(jaccard_join.tree_join(tree, tree, sets, 0.8, forest))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if jaccard_join.linked(a, b, 0.8):
                assert forest.root(i) == forest.root(j)


def test_one_document_of_each_group_stays(spark, odd_texts):
    kept = jaccard_join.first_documents(odd_texts).collect()
    texts = [r["text"] for r in kept]
    assert texts.count("same text here") == 1 and None in texts and "" in texts and "no id" in texts
    assert jaccard_join.first_documents(odd_texts.limit(0)).count() == 0
