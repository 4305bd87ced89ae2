"""The trie of conversation openings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerlens.llm import prefix_trie as pt


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(path))
        out.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), len(children),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(n: int = 300) -> dict[int, list[tuple[str, str]]]:
    """Invented chats in which a third are equal, many share openings and some have no turn."""
    rng = random.Random(1)
    says = lambda: (rng.choice(["user", "bot"]), rng.choice(["hi", "how are you", "tell me more ", "", "a b  c\td"]))
    chats = {c: [says() for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in rng.sample(range(5000), n)}
    same = [("user", "the same start"), ("bot", "and the same end")]
    return {c: same if i % 3 == 0 else t + ([("user", f"only {c}")] if i % 2 else []) for i, (c, t) in
            enumerate(chats.items())}


@pytest.mark.parametrize("bits", [20, 3])
def test_equals_brute_force(spark, bits):  # with few counters, nearly every opening may be shared
    chats = made_up_conversations()
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = [tuple(r) for r in pt.prefix_trie(turns, ids, bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(chats)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    empty = spark.createDataFrame([], schema)
    assert pt.prefix_trie(empty).count() == 0
    # Made-up turns: a missing id, all missing, and a repeated row.
    rows = [(None, 1, "user", "lost"), (7, None, None, None), (7, 2, "user", "twice"), (7, 2, "user", "twice")]
    got = {r["depth"]: r for r in pt.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert got[3]["ends_sha256"] == hashlib.sha256(b"7").hexdigest() and got[0]["parent_conv_id"] is None
