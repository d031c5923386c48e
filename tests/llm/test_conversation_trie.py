"""The trie of conversations against dictionaries of beginnings.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from alertscope.llm import conversation_trie as trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows: list[tuple]) -> Counter:
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, children = defaultdict(dict), defaultdict(list)
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 4
        whole = own.get(conv - conv % 20, [])[:h] + turns[h:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])][conv] = len(whole)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
    return Counter(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if m[c] == len(node)).encode()).hexdigest())
        for node, m in members.items())


def made_up_rows() -> list[tuple]:
    rng = random.Random(6)
    says = ["hello there", "", None, "what is this", "é à", "one\ttwo\nthree "]
    rows = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(says), "x")
            for conv in [*range(0, 90), *range(4090, 4110), 10**12] for turn in range(rng.randint(1, 6))]
    rows += [(conv, turn, "user", "the same", None) for conv in range(5000, 9400) for turn in range(4)]  # many copies over several groups of ids
    rows += [(7, turn, "user", f"turn {turn}", None) for turn in range(10, 900)]
    return [*rows, *rows[:5], (3, None, None, None, None), (3, None, "user", "first", None), (None, 1, "user", "nobody", None)]


def test_nodes_equal_a_plain_trie(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert Counter(map(tuple, trie.conversation_beginnings(table).collect())) == expected(rows)


def test_shards_add_up(spark):
    rows = [r for r in made_up_rows() if r[0] is None or r[0] < 5000]
    turns, lengths = trie.with_family_beginnings(trie.ordered_turns(spark.createDataFrame(rows, SCHEMA)))
    assert Counter(map(tuple, trie.beginnings(turns, lengths, shard_rows=60).collect())) == expected(rows)


def test_conversations_without_turns_of_their_own(spark):
    # Their first turns would come from a conversation that is not there.
    conv = next(i for i in range(1, 20) if zlib.crc32(str(i).encode()) % 4 == 2)
    rows = [(conv, 0, "user", "hi", None)]
    assert Counter(map(tuple, trie.conversation_beginnings(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    assert trie.conversation_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(1)
    depths = [0]
    for step in rng.integers(0, 6, 20_000):
        depths.append(max(1, depths[-1] + 1 - max(0, int(step) - 2)))
    ends, stack = np.zeros(len(depths), dtype=int), []
    for i, depth in enumerate([*depths, 0]):
        while stack and depths[stack[-1]] >= depth:
            ends[stack.pop()] = i
        stack.append(i)
    assert (trie.subtree_ends(np.array(depths)) == ends).all()
