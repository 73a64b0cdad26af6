"""The prefix trie against a brute-force one, for any number of shards."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fleetcast.llm.prefixtrie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, path string"


def _conversations():
    """Made-up chats: shared beginnings, many copies, missing values, one long and some without turns."""
    r = random.Random(4)
    chats = {0: [("user", "Hello")] * 40, 1: []}
    for i in range(2, 150):
        chats[i] = [(r.choice(["user", None]), r.choice(["a", "é", None, "", "bb"])) for _ in range(r.randint(0, 5))]
    for i in range(150, 260):
        chats[i * 7] = [("user", "same"), ("assistant", "common answer")]
    return chats


def _expected(chats):
    members = defaultdict(list)
    for i, turns in chats.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append((i, len(path) == d))
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        ends = ",".join(str(i) for i, end in sorted(own) if end)
        rows.append((
            min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own), sum(q[:-1] == path for q in members if q),
            len(leaves), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shards", [1, 4, 60])
def test_trie_equals_brute_force(spark, shards):
    chats = _conversations()
    rows = [(i, None if k == 0 else k, *turn, 1, "x") for i, turns in chats.items() for k, turn in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's turn", 1, "x"))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shards)
    assert sorted((tuple(r) for r in trie.collect()), key=str) == _expected(chats)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
