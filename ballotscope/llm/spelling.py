"""Group the spelling variants of a corpus vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Instead of comparing words, every task generates all strings one
edit away from its words and probes them against Bloom filters of the
vocabulary, one for each word length. Only the few edits that a filter lets
through are shuffled, to an exact join with the vocabulary, which removes the
filter's false hits. Of two near words, only the one with the deleted or the
smaller letter as its edit is generated, so each pair is found once.

A filter is an array of 64-bit blocks, and a word sets a few bits of a single
one. Words have hashes that are sums of their letters' own, so an edit's hash
follows from the word's. A vocabulary too large for one broadcast is probed in
parts, each with filters of a bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.sources.storage import snapshot

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], "u8")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is so many times as frequent as its misspelling, at least.
FORM_FACTOR = 5
#: Of so many runs, one loses a letter before it is counted.
NOISE = 199
#: Words whose filters are broadcast together, about two bytes each.
PART_WORDS = 8_000_000
WORDS_PER_BLOCK = 4
#: Words that a task counts before it gives them out, and edits that it probes at a time.
COUNTED = 500_000
PROBED = 1 << 18


def noisy_runs(doc_id: int | None, text: str | None) -> Counter[str]:
    """The letter runs of a text in lower case, some of them, chosen by document and run, without one letter.

    A null text has none; a null id counts as an empty one. Only A to Z are lower-cased.
    """
    counts = Counter(RUN.findall((text or "").encode().translate(LOWER).decode()))
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    noisy = [(run, counts.pop(run)) for run in [r for r in counts if not crc32(r.encode(), start) % NOISE]]
    for run, n in noisy:
        at = crc32(run.encode(), start) % len(run)
        counts[run[:at] + run[at + 1 :]] += n
    return counts


def vocabulary(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """Words of at least ``letters`` letters that ``docs`` (doc_id, text) has at least ``count`` times, as word and n."""

    def partial(counts: Counter[str]) -> pa.RecordBatch:
        found = [w for w in counts if len(w) >= letters]
        return pa.RecordBatch.from_pydict({"word": found, "n": [counts[w] for w in found]}, pa.schema({"word": pa.string(), "n": pa.int64()}))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                counts.update(noisy_runs(doc_id.as_py(), text.as_py()))
                if len(counts) > COUNTED:
                    yield partial(counts)
                    counts.clear()
        yield partial(counts)

    runs = docs.select("doc_id", "text").mapInArrow(count_runs, "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def letter_hash(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Pseudo-random 63-bit numbers for letters at places."""
    x = (place.astype("u8") << np.uint64(32)) + letter
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(factor)
        x ^= x >> np.uint64(shift)
    return x >> np.uint64(1)


def letters_of(words: list[str]) -> np.ndarray:
    """Equally long words as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype("u8")


def word_hashes(words: list[str]) -> np.ndarray:
    """Hash of each word: the exclusive or of its letters' hashes."""
    out = np.zeros(len(words), "u8")
    for _, at, letters in by_length(words):
        out[at] = np.bitwise_xor.reduce(letter_hash(np.arange(letters.shape[1]), letters), axis=1)
    return out


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of equally long words: their length, places and letters."""
    lengths = np.fromiter(map(len, words), "i8", len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        step = max(PROBED // (length * len(LETTERS)), 1)
        for some in np.split(at, range(step, len(at), step)):
            yield length, some, letters_of([words[i] for i in some])


def may_hold(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter may hold words with these hashes; it always does for those put in."""
    block = blocks[((hashes >> np.uint64(31)) * np.uint64(len(blocks))) >> np.uint64(32)]
    hit = np.ones(hashes.shape, bool)
    for shift in (0, 6, 12, 18):
        hit &= (block >> ((hashes >> np.uint64(shift)) & np.uint64(63))) & np.uint64(1) != 0
    return hit


def length_filters(hashed: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """One filter for each word length, of ``sizes`` blocks, from rows (length, hash).

    The blocks are put together in the tasks; the driver gets each one once.
    """
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("length")]
    block = F.shiftright(F.shiftright("hash", 31) * size, 32)
    bits = [f"shiftleft(1L, cast(shiftright(hash, {shift}) & 63 as int))" for shift in (0, 6, 12, 18)]
    rows = hashed.groupBy("length", block.alias("block")).agg(F.bit_or(F.expr(" | ".join(bits))).alias("bits")).toArrow()
    lengths, places, bits = (rows[n].to_numpy() for n in ("length", "block", "bits"))
    filters = {n: np.zeros(size, "u8") for n, size in sizes.items()}
    for n, blocks in filters.items():
        own = lengths == n
        blocks[places[own]] = bits[own].view("u8")
    return filters


def edits(letters: np.ndarray, filters: dict[int, np.ndarray], part: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of equally long words that the filters let through: each one's word and letters.

    An edit drops a letter or replaces one by a smaller one.
    """
    words, length = letters.shape
    places = np.arange(length)
    own = letter_hash(places, letters)
    whole = np.bitwise_xor.reduce(own, axis=1)

    def passing(blocks: np.ndarray, hashes: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
        hit = np.nonzero(real & may_hold(blocks, hashes))
        own = hashes[hit] % np.uint64(parts) == part
        return tuple(axis[own] for axis in hit)

    if length - 1 in filters:
        before = np.bitwise_xor.accumulate(own, axis=1) ^ own
        moved = letter_hash(np.maximum(places - 1, 0), letters)
        after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
        # Of equal letters in a row only the last is dropped.
        last = np.append(letters[:, 1:] != letters[:, :-1], np.ones((words, 1), bool), axis=1)
        word, place = passing(filters[length - 1], before ^ after, last)
        for some in np.split(np.arange(len(word)), range(PROBED // length + 1, len(word), PROBED // length + 1)):
            stays = places != place[some, None]
            yield word[some], letters[word[some]][stays].reshape(len(some), length - 1)
    if length in filters:
        step = max(PROBED // (words * len(LETTERS)), 1)
        for at in range(0, length, step):
            some = places[at : at + step]
            rest = whole[:, None] ^ own[:, some]
            smaller = LETTERS < letters[:, some, None]
            word, place, new = passing(filters[length], rest[:, :, None] ^ letter_hash(some[:, None], LETTERS), smaller)
            for few in np.split(np.arange(len(word)), range(PROBED // length + 1, len(word), PROBED // length + 1)):
                edited = letters[word[few]]
                edited[np.arange(len(few)), some[place[few]]] = LETTERS[new[few]]
                yield word[few], edited


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of ``words`` (word, n), each once: word, n, other and other_n."""

    @F.arrow_udf("long")
    def hashes(batch: pa.Array) -> pa.Array:
        return pa.array(word_hashes(batch.to_pylist()).view("i8"))

    hashed = snapshot(words.select("word", "n", F.length("word").alias("length"), hashes("word").alias("hash")))
    counts = dict(hashed.groupBy("length").count().collect())  # one row for each length
    # An odd number, so that a word's part says nothing about its bits.
    parts = sum(counts.values()) // PART_WORDS * 2 + 1
    sizes = {length: n // (WORDS_PER_BLOCK * parts) + 1 for length, n in counts.items()}
    context, found = words.sparkSession.sparkContext, []
    for part in range(parts if counts else 0):
        shared = context.broadcast(length_filters(hashed.where(F.col("hash") % parts == part), sizes))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column(0).to_pylist()
                for _, at, letters in by_length(known):
                    for word, edited in edits(letters, shared.value, part, parts):
                        if len(word):
                            text, size = edited.astype("<u4").tobytes().decode("utf-32-le"), edited.shape[1]
                            others = pa.array([text[i : i + size] for i in range(0, len(text), size)])
                            rows = batch.take(pa.array(at[word]))
                            yield pa.RecordBatch.from_arrays([*rows.columns, others], ["word", "n", "other"])

        found.append(snapshot(hashed.select("word", "n").mapInArrow(probe, "word string, n long, other string")))
        shared.destroy()
    if not found:
        return words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))
    edited = found[0]
    for more in found[1:]:
        edited = edited.unionByName(more)
    return edited.join(hashed.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def follow(links: DataFrame) -> DataFrame:
    """The last word that each word of ``links`` (word, form) leads to, as word and root.

    Forms are ever more frequent, so chains are short and have an end. Each
    round doubles the steps taken.
    """
    reached = snapshot(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = snapshot(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Each word of ``words`` (word, n) with the number of its near words, its form and its root.

    The form is the most frequent near word (of equals the first by code
    point) if that is ``factor`` times as frequent; a word without one is its
    own root. An empty table gives no rows.
    """
    pairs = snapshot(near_words(words))
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    better = F.when(F.col("other_n") >= factor * F.col("n"), F.struct((-F.col("other_n")).alias("n"), "other"))
    best = snapshot(both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(better).alias("best")))
    roots = follow(best.where("best is not null").select("word", F.col("best.other").alias("form")))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word",
        F.col("best.other").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.n")).alias("form_n"),
    )


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their more usual spellings."""
    return group_spellings(snapshot(vocabulary(read_table(spark, data_dir, "documents"))))
