"""The conversation trie against brute force; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from ballotscope.llm import conversation_trie as ct


def rebuilt(talks: dict[int, list]) -> dict[int, list]:
    """Conversations with the first turns of their family's first conversation."""
    out = {}
    for c, turns in talks.items():
        h = zlib.crc32(str(c).encode()) % 4
        out[c] = talks.get(c - c % 20, [])[:h] + turns[h:]
    return out


def trie_by_brute_force(talks: dict[int, list]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in members if len(talks[c]) == len(node))))
        rows.add((
            min(members),
            len(node),
            min(nodes[node[:-1]]) if node else None,
            len(members),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("bits", [ct.LIST_BITS, 2])
def test_trie_equals_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(ct, "LIST_BITS", bits)
    rng = random.Random(1)
    texts = ["hello there", "yes", "", None, "tell me more of it"]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for c in range(15, 140) if c % 7 for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "copy of this") for c in range(200, 330) for t in range(3)]
    rows += [(400, None, "user", "b"), (400, None, "user", "a"), (400, 2, "user", "a"), (400, 2, "user", "a")]
    talks: dict[int, list] = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = ct.trie(ct.with_shared_starts(ct.numbered_turns(table)))
    want = trie_by_brute_force(rebuilt(talks))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want)
    assert set(found) == want


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert ct.trie(ct.with_shared_starts(ct.numbered_turns(table))).count() == 0
