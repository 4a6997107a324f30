"""Near copies and repeated passages against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from ballotscope.llm import near_copies, repeated_text
from ballotscope.llm.components import connected_components
from ballotscope.llm.suffix_array import repeated_starts, suffix_order


@settings(max_examples=300, deadline=None)
@given(symbols=st.lists(st.integers(1, 3), max_size=40), length=st.integers(1, 5))
def test_suffix_order_and_repeats(symbols, length):
    text = np.array(symbols, "i8")
    assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: symbols[i:])
    starts = range(max(len(text) - length + 1, 0))
    pieces = [tuple(symbols[i : i + length]) for i in starts]
    assert repeated_starts(text, np.array(starts, "i8"), length).tolist() == [i for i in starts if pieces.count(pieces[i]) > 1]


def removed_by_brute_force(texts: list[str | None], length: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


def test_repeated_text_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(3)]
    texts = [prose(20) + rng.choice(shared)[rng.randint(0, 40) :] + prose(20) for _ in range(40)]
    texts += [None, "", "short", "z" * 300, texts[0], texts[0], prose(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string").repartition(4)
    want = removed_by_brute_force(texts, 60)
    for crowded in (1000, 3):  # with and without cores too common for one task
        monkeypatch.setattr(repeated_text, "CORE_CONTEXTS", crowded)
        got = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated_text(docs, 60, 20).select("row.doc_id", "left.kept").collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_passages_of_more_than_fifty_words_go(spark):
    rng = random.Random(6)
    prose = lambda n, letters="abcdefgh", size=5: " ".join("".join(rng.choices(letters, k=size)) for _ in range(n))
    gone = [prose(51), prose(51, size=2), prose(51, "äöüßéñ", 9), prose(700, "漢字仮名交文章中国語", 1).replace(" ", "")]
    stays = prose(50, size=12)
    texts = [f"{prose(9)} {p} {prose(30)}" for p in [*gone, stays] for _ in range(2)]
    texts[1] = texts[1].replace(" ", "\n ")
    want = [" ".join(t.split()).replace(p, "").split() for t, p in zip(texts, [p for p in [*gone, ""] for _ in range(2)], strict=True)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, lang string")
    left = corpus_pipeline.cut_repeated_passages(spark, docs.withColumn("n_chars", F.length("text")), "")
    got = {r.doc_id: r for r in left.collect()}
    assert [got[i].text.split() for i in range(len(texts))] == want
    assert (got[len(texts)].text, got[len(texts) + 1].text) == (None, "")
    assert all(r.n_chars == len(r.text) for r in got.values() if r.text)


def test_stages_send_texts_to_workers_in_small_batches(spark):
    session = spark.newSession()
    texts = session.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"), F.lit(1).alias("n_chars"))
    sizes = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
    assert dict(corpus_pipeline.STAGES)["near copies"](session, texts, "").count() == 1
    largest = texts.select(sizes("text").alias("size")).agg(F.max("size")).first()[0]
    assert 0 < largest <= 5 << 20


def test_repeated_links_stay(spark):
    link = "https://example.org/" + "a1b2c3d4e5" * 9
    rows = [(i, f"page {i} see {link} and {w}") for i, w in enumerate(("one", "two"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeated_text.documents_without_repeats(docs).collect())) == rows


def test_anchors_are_found_once(spark, monkeypatch):
    plans = []
    write = type(spark.range(1).write).parquet
    monkeypatch.setattr(type(spark.range(1).write), "parquet", lambda self, path: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, path))[1])
    repeated_text.documents_without_repeats(spark.createDataFrame([(1, "a text")], "doc_id long, text string")).collect()
    assert [p.count("ArrowEvalPython") for p in plans] == [1]


def test_passages_equal_brute_force(spark):
    rng = random.Random(7)
    shared = [rng.choices("abcdé", k=40) for _ in range(3)]
    texts = [[*rng.choices("abcdé", k=20), *rng.choice(shared)[rng.randint(0, 20) :], *rng.choices("abcdé", k=20)] for _ in range(40)]
    texts += [["z"] * 30, texts[0], []]
    places: dict[tuple[str, ...], int] = {}
    windows = [[tuple(t[i : i + 9]) for i in range(len(t) - 8)] for t in texts]
    for w in (w for own in windows for w in own):
        places[w] = places.get(w, 0) + 1
    gone = [{i + k for i, w in enumerate(own) if places[w] > 1 for k in range(9)} for own in windows]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text.split() for r in repeated_text.documents_without_repeats(docs, 9).collect()}
    assert got == {i: [w for k, w in enumerate(t) if k not in gone[i]] for i, t in enumerate(texts)}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, n) for n in range(101, 150)] + [(7, 7)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert roots == dict.fromkeys(range(11, 41), 10) | dict.fromkeys(range(101, 150), 100)


def test_linked_fingerprints_lose_no_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in list(prints)}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    got = {tuple(r) for r in near_copies.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "f long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_looked_up_keys_are_not_broadcast(spark):
    few = spark.range(2000).select((F.col("id") % 1000).alias("f")).distinct()
    pairs = near_copies.linked_fingerprints(few)
    assert pairs.count() > 0
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_one_bit_apart_are_linked(spark):
    prints = [5, *(5 ^ (1 << b) for b in range(63)), 5 - (1 << 63)]
    got = {tuple(r) for r in near_copies.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "f long"), 1).collect()}
    assert got == {(min(5, p), max(5, p)) for p in prints[1:]}
    assert near_copies.linked_fingerprints(spark.createDataFrame([(5,), (4,)], "f long"), 0).count() == 0


def test_near_copies_of_odd_rows(spark):
    rows = [(5, "One two three four"), (3, "one  two three\nfour"), (9, None), (8, " "), (1, "two words"), (1, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (1, 1)}
    assert sorted(r.doc_id for r in near_copies.without_near_copies(docs).collect()) == [1, 3, 8]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_fingerprint_equals_a_bit_by_bit_count():
    text = "The cat sat ON the mat the cat sat on É " * 3
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_copies.simhash(text) & (2**64 - 1) == want


def test_near_copies_keep_columns_of_any_name(spark):
    names = ["doc_id", "text", "_id", "_digest", "digest", "copy", "row", "f", "a.b"]
    docs = spark.createDataFrame([(i, "one two three four", *"abcdefg") for i in (2, 1)], names)
    left = near_copies.without_near_copies(docs)
    assert left.columns == names
    assert [tuple(r) for r in left.collect()] == [(1, "one two three four", *"abcdefg")]


def test_other_texts_under_a_copys_id_stay(spark):
    a, b, c, d = "one two three four", "red green blue white", "north south east west", "spring summer autumn winter"
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, d), (None, d), (7, c), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_copies.without_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (7, c), (None, d), (7, None)], key=str)
