"""Spelling variants against brute force; all words are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotscope.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped_by_brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    out, forms = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= spelling.FORM_FACTOR * n else None
        out[word] = (forms[word], n, len(others), counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (out[word][0], root, *out[word][1:])
    return out


@pytest.mark.parametrize("part_words", [10_000, 100])
def test_groups_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(1)
    words = {"".join(rng.choices("abàÿz", k=rng.randint(6, 8))) for _ in range(500)} | {"a" * n for n in range(6, 12)} | {"b" * 3000, "b" * 2999}
    counts = {w: rng.choice([5, 6, 25, 25, 30, 150, 800, 4000]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(table).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == grouped_by_brute_force(counts)


def test_empty_vocabulary(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "words only once here")], "doc_id long, text string")
    assert spelling.group_spellings(spelling.vocabulary(docs)).count() == 0
    assert spelling.group_spellings(spelling.vocabulary(docs.limit(0))).count() == 0


def test_vocabulary_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 50)
    rng = random.Random(2)
    words = ["Straße", "ÀLAÇON", "almonds", "don't", "aaaaaa", "x1y", "Motte", "mottes"]
    docs = [(i, None if i % 50 == 0 else " ".join(rng.choices(words, k=20))) for i in range(900)]
    counts: Counter[str] = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    got = spelling.vocabulary(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert dict(map(tuple, got.collect())) == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


@settings(max_examples=300, deadline=None)
@given(word=st.text("abÿ", min_size=1, max_size=9))
def test_edits_are_all_smaller_neighbours(word):
    class Everything(dict):
        """Filters that let all edits through."""

        __contains__ = lambda self, _: True
        __missing__ = lambda self, _: spelling.np.full(1, -1, "i8").view("u8")

    found = ["".join(map(chr, e)) for _, some in spelling.edits(spelling.letters_of([word]), Everything(), 0, 1) for e in some.tolist()]
    shorter = {word[:i] + word[i + 1 :] for i in range(len(word))}
    replaced = {word[:i] + chr(c) + word[i + 1 :] for i in range(len(word)) for c in spelling.LETTERS.tolist() if c < ord(word[i])}
    assert sorted(found) == sorted(shorter | replaced)
