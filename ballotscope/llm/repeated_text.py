"""Remove long passages that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it also starts at another place of
any document; every byte it covers is removed. Sorting all suffixes of a
corpus would move each byte many times, so the corpus is first reduced without
losing a match:

1. Each start of a string belongs to an anchor, the place with the smallest
   hash among the next ``REACH`` ones. Equal strings have their anchors at the
   same distance, so they share the anchor's core, the bytes after it that all
   its strings cover.
2. Anchors whose core occurs once hold no repeated string. Where an anchor's
   whole context, from its first string's start to its last one's end, occurs
   again, all its strings are repeated.
3. What is left are the edges of repeated passages: contexts that share a core
   but differ beside it. Their bytes beside the core are suffix-sorted with
   the difference-cover algorithm, spread over tasks by core, and neighbours
   in that order are compared.

A core with very many different contexts, as at the edge of a boilerplate
passage, would not fit one task. Its contexts are cut into pieces of a few
strings, and steps 1 and 2 are repeated on the pieces: of each context only the
piece in which the passage ends is left, whose strings are compared by digest.

Passages measured in words are found in the same way: each word is replaced by
a code of fixed length, so that equally many words have equally many bytes.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import UNSPACED, read_table
from ballotscope.llm.suffix_array import repeated_starts
from ballotscope.sources.storage import checkpoint_dir, remove_own_folder, snapshot

LENGTH = 400
REACH = 128
GRAM = 8
#: Contexts sorted together in one group, and the most of one core among them.
GROUP_CONTEXTS = 4_000
CORE_CONTEXTS = 1_000
#: Bytes of a text searched for anchors at a time.
BLOCK = 1 << 20
#: Texts whose anchors are held in memory together.
TEXTS_AT_ONCE = 500
#: The fewest words of a passage that is removed for being repeated.
PASSAGE_WORDS = 51
#: Bytes that stand for a word.
CODE_BYTES = 5
#: A word, or a letter of an unspaced script; a link or a code is one word, however long.
PASSAGE_WORD = re.compile(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+")
ANCHOR = "array<struct<core:bigint,context:bigint,a:int,b:int,q:int>>"


def anchors(data: bytes, length: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts [a, b) of strings of ``length`` bytes that share the anchor q.

    Ties go to the earlier place. Blocks overlap, so a run may be cut in two
    at a block's end, but no start loses its anchor.
    """
    runs: list[np.ndarray] = []
    starts = len(data) - length + 1
    for at in range(0, max(starts, 0), BLOCK):
        count = min(BLOCK, starts - at)
        part = np.frombuffer(data, "u1", count + reach + GRAM - 2, at)
        grams = np.lib.stride_tricks.sliding_window_view(part, GRAM).copy().view("<u8").ravel()
        hashes = grams * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        lowest = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype="u8")
        span = 1
        while span < reach:
            step = min(span, reach - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        q = (lowest[:count] & np.uint64(0xFFFFFF)).astype("i8")
        first = np.flatnonzero(np.append(True, q[1:] != q[:-1]))
        runs.append(np.stack([first, np.append(first[1:], count), q[first]]) + at)
    a, b, q = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), "i8")
    return a, b, q


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def word_codes(text: str | None) -> bytes:
    """The words of a text as digests of ``CODE_BYTES`` bytes."""
    words = PASSAGE_WORD.findall(text or "")
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "<u8", len(words))
    return digests.view("u1").reshape(-1, 8)[:, :CODE_BYTES].tobytes()


def find_anchors(length: int, reach: int, encode: Callable[[str | None], bytes]):
    """Batch function: the anchors of each encoded text with digests of core and context."""
    kind = pa.struct({"core": pa.int64(), "context": pa.int64(), "a": pa.int32(), "b": pa.int32(), "q": pa.int32()})
    digest = xxhash.xxh3_64_intdigest

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            columns, sizes = [[], [], []], [0]
            cores, contexts = [], []
            for value in part:
                data = encode(value.as_py())
                a, b, q = anchors(data, length, reach)
                for column, values in zip(columns, (a, b, q), strict=True):
                    column.append(values)
                for x, y, z in zip(a.tolist(), b.tolist(), q.tolist(), strict=True):
                    cores.append(digest(data[z : z + length - reach + 1]))
                    contexts.append(digest(data[x : y + length - 1], z - x))
                sizes.append(sizes[-1] + len(a))
            names = [np.array(c, "u8").view("i8") for c in (cores, contexts)]
            places = [np.concatenate(c).astype("i4") for c in columns]
            rows = pa.StructArray.from_arrays([pa.array(c) for c in names + places], fields=list(kind))
            yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)

    return find


def _symbols(left: bytes, right: bytes, core: int) -> np.ndarray:
    """A context with its core as one symbol."""
    sides = [np.frombuffer(side, "u1").astype("i8") + 1 for side in (left, right)]
    return np.concatenate([sides[0], [core], sides[1]])


def sort_contexts(reach: int):
    """Group function: runs of repeated starts among the contexts of whole cores."""

    def judge(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        cores = {c: 257 + i for i, c in enumerate(dict.fromkeys(rows["core"]))}
        texts, starts, owners, at = [], [], [], 0
        for k, (left, right, core, a, b) in enumerate(zip(*(rows[n] for n in ("left", "right", "core", "a", "b")), strict=True)):
            # Each context ends with a symbol of its own, so no match runs on into the next.
            texts += [_symbols(left, right, cores[core]), [257 + len(cores) + k]]
            starts.append(np.arange(at, at + b - a))
            owners.append(np.full(b - a, k))
            at += len(left) + len(right) + 2
        starts, owners = np.concatenate(starts), np.concatenate(owners)
        hit = np.isin(starts, repeated_starts(np.concatenate(texts), starts, reach), assume_unique=True)
        begin = np.concatenate([[0], np.cumsum(np.array(rows["b"]) - np.array(rows["a"]))])[owners]
        offset = np.arange(len(starts)) - begin
        first = hit & ~np.append(False, hit[:-1] & (owners[1:] == owners[:-1]))
        last = hit & ~np.append(hit[1:] & (owners[1:] == owners[:-1]), False)
        k = owners[first]
        a = np.array(rows["a"])[k]
        ends = {"doc": pa.array(np.array(rows["doc"])[k]), "a": pa.array((a + offset[first]).astype("i4")), "b": pa.array((a + offset[last] + 1).astype("i4"))}
        return pa.table(ends)

    return judge


def context_pieces(left: Column, right: Column, core: Column, count: Column, reach: int) -> Column:
    """The strings of a context in pieces, by their distance to the anchor.

    Equal strings have the same distance, so they lie in pieces with the same
    ``shared``, the digest of the bytes that all strings of a piece cover.
    ``whole`` is the digest of all its bytes, ``strings`` those of each string.
    """
    size = math.isqrt(reach) + 1

    @F.arrow_udf("array<struct<k:int,shared:bigint,whole:bigint,strings:array<bigint>>>")
    def pieces(lefts: pa.Array, rights: pa.Array, cores: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for a, b, core, n in zip(lefts.to_pylist(), rights.to_pylist(), cores.to_pylist(), counts.to_pylist(), strict=True):

            def digest(far: int, near: int, before: int, after: int, core: int = core, a: bytes = a, b: bytes = b) -> int:
                data = b"%d|%d|%b%b" % (far, near, a[len(a) - before :], b[: max(after, 0)])
                value = xxhash.xxh3_64_intdigest(data, core & 0xFFFFFFFFFFFFFFFF)
                return value - (value >> 63 << 64)

            found, far, last = [], len(a), len(a) - n + 1
            while far >= last:
                low = far // size * size
                near = max(low, last)
                # A string has reach - 1 bytes beside the core, as many before it as its distance.
                strings = [digest(d, d, d, reach - 1 - d) for d in range(far, near - 1, -1)]
                shared = digest(low + size - 1, low, low, reach - low - size)
                found.append({"k": len(a) - far, "shared": shared, "whole": digest(far, near, far, reach - 1 - near), "strings": strings})
                far = near - 1
            out.append(found)
        return pa.array(out, pa.list_(pa.struct({"k": pa.int32(), "shared": pa.int64(), "whole": pa.int64(), "strings": pa.list_(pa.int64())})))

    # Otherwise the optimizer repeats the function in a filter on its result.
    return pieces.asNondeterministic()(left, right, core, count)


def crowded_runs(edges: DataFrame, reach: int) -> DataFrame:
    """Runs of repeated starts among the contexts of cores that are too common for one task."""
    found = context_pieces(F.col("left"), F.col("right"), F.col("core"), F.col("b") - F.col("a"), reach)
    pieces = edges.select("doc", "a", F.inline(found)).withColumn("a", F.col("a") + F.col("k"))
    pieces = snapshot(pieces.select("doc", "a", (F.col("a") + F.size("strings")).alias("b"), "shared", "whole", "strings"))
    kinds = snapshot(pieces.groupBy("shared", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "a", "strings")).alias("p")))
    again = pieces.join(kinds.where("n > 1").select("shared", "whole"), ["shared", "whole"]).select("doc", "a", "b")

    unlike = kinds.groupBy("shared").count().where("count > 1").select("shared")
    strings = kinds.join(unlike, "shared").select("p.doc", "p.a", F.posexplode("p.strings").alias("k", "digest"))
    twice = strings.groupBy("digest").count().where("count > 1").select("digest")
    start = F.col("a") + F.col("k")
    return again.unionByName(strings.join(twice, "digest").select("doc", start.alias("a"), (start + 1).alias("b")))


def encoded(encode: Callable[[str | None], bytes]) -> Column:
    """The column ``text`` as the bytes that are compared."""
    if encode is text_bytes:
        return F.col("text").cast("binary")

    @F.arrow_udf("binary")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            yield pa.array([encode(t.as_py()) for t in part], pa.binary())

    return codes("text")


def repeated_runs(docs: DataFrame, length: int, reach: int, encode: Callable[[str | None], bytes] = text_bytes) -> DataFrame:
    """Runs [a, b) of starts of repeated strings in the encoded texts of ``docs`` (doc, text)."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/anchors-{uuid.uuid4()}"
    # Otherwise the optimizer repeats the function in a filter on its result.
    found = F.arrow_udf(find_anchors(length, reach, encode), ANCHOR).asNondeterministic()("text")
    docs.select("doc", found.alias("found")).select("doc", F.inline("found")).write.parquet(folder)
    places = spark.read.parquet(folder)
    cores = places.groupBy("core").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
    # Stored first, so that the join can split a core with very many places.
    cores = snapshot(cores.where("n > 1").select("core", (F.col("low") == F.col("high")).alias("alike")))
    members = snapshot(places.join(cores, "core"))
    remove_own_folder(spark, folder)

    alike = members.where("alike").select("doc", "a", "b")
    mixed = members.where("not alike")
    contexts = snapshot(mixed.groupBy("core", "context").agg(F.count("*").alias("n"), F.min(F.struct("doc", "a", "b", "q")).alias("p")))
    again = mixed.join(contexts.where("n > 1").select("core", "context"), ["core", "context"]).select("doc", "a", "b")

    size = F.lit(length - reach + 1)
    edges = contexts.join(contexts.groupBy("core").agg(F.count("*").alias("contexts")), "core").select("core", "contexts", "p.*")
    edges = snapshot(
        edges.join(docs.select("doc", encoded(encode).alias("data")), "doc").select(
            "core",
            "contexts",
            "doc",
            "a",
            "b",
            F.substring("data", F.col("a") + 1, F.col("q") - F.col("a")).alias("left"),
            F.substring("data", F.col("q") + size + 1, F.col("b") - 1 + length - F.col("q") - size).alias("right"),
        )
    )
    groups = edges.where(F.col("contexts") <= CORE_CONTEXTS)
    buckets = groups.count() // GROUP_CONTEXTS + 1
    sorted_runs = groups.groupBy(F.pmod(F.xxhash64("core"), F.lit(buckets)).alias("g")).applyInArrow(sort_contexts(reach), "doc long, a int, b int")
    crowded = crowded_runs(edges.where(F.col("contexts") > CORE_CONTEXTS), reach)
    return alike.unionByName(again).unionByName(sorted_runs).unionByName(crowded)


def without_runs(length: int):
    """Batch function: what is left of each text without the strings that start in its runs."""
    kind = pa.struct({"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()})

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs, strict=True):
            data, kept, done, spans, removed = (text.as_py() or "").encode(), [], 0, 0, 0
            for a, b in sorted((r["a"], r["b"]) for r in found.as_py() or ()):
                stop = b + length - 1
                if a > done or spans == 0:
                    kept.append(data[done:a])
                    removed += stop - a
                    spans += 1
                elif stop > done:
                    removed += stop - done
                done = max(done, stop)
            kept.append(data[done:])
            out.append({"kept": b"".join(kept), "n_removed": removed, "n_spans": spans})
        return pa.array(out, kind)

    return cut


def with_runs(docs: DataFrame, length: int, reach: int, encode: Callable[[str | None], bytes] = text_bytes) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``row``, its text, and the runs of repeated starts in its encoded text."""
    name = F.xxhash64("doc_id", "text")
    runs = repeated_runs(docs.select(name.alias("doc"), "text"), length, reach, encode)
    found = snapshot(runs.distinct().groupBy("doc").agg(F.collect_list(F.struct("a", "b")).alias("runs")))
    return docs.select(F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("row"), "text", name.alias("doc")).join(found, "doc", "left")


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) with ``left``: kept bytes, n_removed and n_spans.

    Matches never cross documents; rows that repeat a document count as other
    places. Null and short texts keep all they have. An empty table gives no
    rows. All other columns stay as they are.
    """
    joined = with_runs(docs, length, reach)
    left = F.arrow_udf(without_runs(length), "struct<kept:binary,n_removed:bigint,n_spans:bigint>")("text", "runs")
    return joined.select("row", left.alias("left"))


def without_passages(words: int):
    """Batch function: each text without the passages of ``words`` words that start in the runs of its codes."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, runs, strict=True):
            text = value.as_py()
            if found.is_valid and text:
                places = [m.span() for m in PASSAGE_WORD.finditer(text)]
                kept, done = [], 0
                # Only strings that start with a word's first byte are passages.
                for a, b in sorted((-(-r["a"] // CODE_BYTES), -(-r["b"] // CODE_BYTES)) for r in found.as_py()):
                    if a < b:
                        kept.append(text[done : places[a][0]])
                        done = max(done, places[b + words - 2][1])
                text = "".join(kept) + text[done:]
            out.append(text)
        return pa.array(out, pa.string())

    return cut


def documents_without_repeats(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the passages of at least ``words`` words that also occur elsewhere; texts left empty stay.

    Passages are equal if their words are, whatever white space is between them.
    """
    length = words * CODE_BYTES
    found = with_runs(docs, length, length // 2, word_codes)
    text = F.arrow_udf(without_passages(words), "string")("text", "runs")
    return found.select(*[text.alias(n) if n == "text" else F.col(f"row.`{n}`") for n in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as parts of repeated strings, and a digest of the rest."""
    cut = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return cut.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "left.n_removed",
        "left.n_spans",
        F.sha2("left.kept", 256).alias("kept_sha256"),
    )
