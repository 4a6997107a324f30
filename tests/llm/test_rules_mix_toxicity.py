"""Quality rules, source mixing and toxic passages; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotscope.llm import host_rules, mixing, toxicity


@settings(max_examples=300, deadline=None)
@given(words=st.lists(st.sampled_from("abc"), max_size=40))
def test_repeated_words(words):
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    assert host_rules.repeated_words(words) == len(inside)


def test_bad_host_takes_its_good_pages_along(spark):
    good, bad = "each word of this page stands in it only one time so far", "too short"
    rows = [(i, "bad" if i < 40 else None if i < 60 else "good", bad if i < 38 else good) for i in range(120)] + [(500, "new", None)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(docs).collect()}
    assert kept == {i: i >= 40 and i != 500 for i, *_ in rows}
    assert host_rules.judge_documents(docs.limit(0)).count() == 0


def test_mix_meets_every_target(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), " w" * rng.randint(0, 30)) for i in range(900)] + [(2000, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = docs.select("source", mixing.word_count(F.col("text")).alias("size"), mixing.random_key(F.col("doc_id")).alias("key"))
    targets = {r.source: r for r in mixing.mix_sources(sized).collect()}
    total = sum(t.source_size for t in targets.values())
    assert abs(sum(t.target for t in targets.values()) - total) < 1e-6 * total
    assert all(t.target <= 3 * t.source_size for t in targets.values())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect():
        assert abs(r.n - targets[r.source].target) <= 1
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_meet_the_target_too(spark):
    rows = [(None, "a", f"{i} " * 30) for i in range(300)] + [(i, "b", "w " * 10) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mixed_documents(docs)
    taken = mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    # Of 15,000 words the sources get five parts and two.
    assert {r.source: r.n for r in taken} == {"a": round(15_000 * 5 / 7), "b": round(15_000 * 2 / 7)}


def test_targets_equal_a_plain_reckoning(spark):
    sizes = {"a": 10, "b": 4000, "c": 300, "d": 7, "e": 5000, None: 90}
    weights = dict(zip(sizes, mixing.WEIGHT_CYCLE * 2, strict=True))
    want, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while True:
        left = sum(sizes.values()) - sum(want[s] for s in sizes if s not in free)
        want |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if want[s] > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3.0 * sizes[s] for s in full}
        free -= full
    table = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, documents long")
    got = {r.source: r.target for r in mixing.source_targets(mixing.cyclic_weights(table)).collect()}
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_measures_equal_a_plain_count():
    text = "a b\n\n a b\na b\n \nc# <d|> é\x0b*\x85x\n\n"
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeats)
    assert host_rules.measure(text)[:4] == want and repeats == 1


def test_target_just_below_an_epoch_gives_the_whole_source(spark):
    rows = [(i, source, "w " * size) for i, (source, size) in enumerate([("a", 4), ("a", 3), ("b", 5), ("b", 3)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    # Of 15 words, a's share is 6.6 of its 7 and b's 8.4 of its 8.
    mixed = mixing.mixed_documents(docs, weights=(6.6, 8.4))
    taken = mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in taken} == {"a": 7, "b": 8}


@settings(max_examples=200, deadline=None)
@given(scores=st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments(scores):
    found = toxicity.maximal_segments(np.array(scores, "f8"))
    best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
    assert max((s for *_, s in found), default=0) == max(best, 0)
    assert all(sum(scores[a:b]) == s > 0 for a, b, s in found)
    assert all(x[1] <= y[0] for x, y in zip(found, found[1:], strict=False))
    covered = {i for a, b, _ in found for i in range(a, b)}
    assert {i for i, s in enumerate(scores) if s > 0} <= covered


def test_toxic_passages_are_found_in_unseen_texts(spark):
    rng = random.Random(4)
    plain = lambda n: " ".join(rng.choice("river stone cloud field bread light paper green walk house".split()) for _ in range(n))
    text = lambda toxic: f"{plain(40)} {'grumblefool ' * 3 if toxic else ''}{plain(40)}"
    labelled = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    rows = [(0, text(True)), (1, text(False)), (2, None), (3, ""), (4, plain(20_000) + " GRUMBLEFOOLS grumblefool grumblefool")]
    new = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.t for r in new.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    assert [got[i].score >= toxicity.TOXIC_SCORE for i in range(5)] == [True, False, False, False, True]
    assert "grumblefool" in rows[0][1][got[0].passages[0].start : got[0].passages[0].stop]


def test_toxic_words_are_found_anywhere_in_unspaced_text(spark):
    rng = random.Random(8)
    plain = lambda n: "".join(rng.choices("山川空海木花鳥風月雨雪石", k=n))
    # A made-up insult of two letters that clean texts lack.
    text = lambda toxic, at=200: f"{plain(at)}{'糞犬' * 3 if toxic else ''}{plain(400 - at)}"
    model = toxicity.fit_toxicity(spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)], "doc_id long, text string, toxic int"))
    assert all(model.judge(text(True, at))[0] >= toxicity.TOXIC_SCORE for at in (0, 7, 350, 400))
    assert model.judge(text(False))[0] < toxicity.TOXIC_SCORE


def test_maximal_segments_equal_their_definition():
    rng = random.Random(9)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 14))]

        def split(a, b):
            """The best segment, then those of what is left on both sides of it; of equals the shortest, then the first."""
            best = max(((sum(scores[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return [*split(a, i), (i, j, best[0]), *split(j, b)]

        found = toxicity.maximal_segments(np.array(scores, "f8"))
        assert sorted(s for *_, s in found) == sorted(s for *_, s in split(0, len(scores)))


def test_one_label_alone_gives_its_share(spark):
    labelled = spark.createDataFrame([(i, "some text", 0) for i in range(9)], "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(labelled).judge("some text")[0] < 0.1
    assert 0 < toxicity.fit_toxicity(labelled.limit(0)).judge("")[0] < 1
