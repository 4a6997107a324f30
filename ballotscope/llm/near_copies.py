"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums up the word shingles of a text in 64 bits. Two fingerprints
within d bits of each other agree up to one bit in at least one of d // 2 + 1
segments, of which there are two at least. Each distinct fingerprint therefore enters one table per segment
under that segment's bits, looks up all keys within one bit of its own, and
every match is verified over all 64 bits. Copies of one text share a
fingerprint and enter once, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import WORD, broadcast_if_small, read_table
from ballotscope.llm.components import connected_components
from ballotscope.sources.storage import snapshot

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Hashes unpacked to single bits at a time.
BLOCK = 1 << 16
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 for a text without words.

    A text shorter than a shingle is hashed as a whole.
    """
    found = WORD.findall((text or "").encode().translate(LOWER).decode())
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(s), HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a text column."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(t.as_py(), words) for t in batch], pa.int64())

    return hashed(text)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints at most ``max_bits`` apart; ``prints`` has one column f.

    Of two keys that differ in one bit, only the one lacking it looks the
    other up, which halves the balls without losing a pair.
    """
    segments = max(max_bits // 2 + 1, 2)
    width = -(-64 // segments)
    entries, probes = [], []
    for s in range(segments):
        bits = min(width, 64 - s * width)
        key = F.shiftrightunsigned("f", s * width).bitwiseAND(F.lit((1 << bits) - 1))
        near = [F.when(key.bitwiseAND(F.lit(1 << i)) == 0, key.bitwiseOR(F.lit(1 << i))) for i in range(bits)]
        entries.append(F.struct(F.lit(s).alias("s"), key.alias("k")))
        probes.append(F.struct(F.lit(s).alias("s"), F.array_compact(F.array(key, *near)).alias("ball")))
    table = prints.select("f", F.explode(F.array(*entries)).alias("t"))
    probes = prints.select("f", F.explode(F.array(*probes)).alias("p")).select("f", "p.s", F.explode("p.ball").alias("k"))
    # Spark sizes exploded rows by the few they come from, and would send tens of keys per fingerprint through the driver.
    table = table.select(F.col("f").alias("b"), "t.s", "t.k").hint("merge")
    pairs = probes.select(F.col("f").alias("a"), "s", "k").join(table, ["s", "k"])
    close = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return pairs.where(close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint f and component_id of each row of ``docs`` (doc_id, text).

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` of the next, joins them; the component is named by its
    smallest doc_id. Null, empty and blank texts have fingerprint 0 and are
    linked like others. An empty table gives no rows.
    """
    marked = snapshot(docs.select("doc_id", fingerprint(F.col("text"), words).alias("f")))
    firsts = marked.groupBy("f").agg(F.min("doc_id").alias("first"))
    roots = connected_components(linked_fingerprints(firsts.select("f"), max_bits))
    rooted = snapshot(firsts.join(roots, F.col("f") == F.col("node"), "left").select("f", "first", F.coalesce("root", "f").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = rooted.join(named, "root").select("f", "component_id")
    return marked.join(names, "f").select("doc_id", "f", "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, null last.

    Rows are told apart by id and text, so other texts under the same id, or
    without one, stay. Texts are matched against the rows to leave out, which
    are few, and so are not shuffled while these fit a broadcast.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("doc_id", "text").alias("digest"))
    groups = near_copy_groups(docs.select(row.alias("doc_id"), "text"), words, max_bits)
    copy = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    rows = groups.groupBy("doc_id", copy.alias("copy")).agg(F.count("*").alias("n")).where("copy or n > 1")
    special = broadcast_if_small(snapshot(rows.select("doc_id.doc_id", "doc_id.digest", "copy"))).alias("s")
    # The rows' own columns, whatever their names, stand apart from the key.
    whole = F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("row")
    keyed = docs.select(whole, "doc_id", F.xxhash64("doc_id", "text").alias("digest")).alias("d")
    same = (F.col("d.digest") == F.col("s.digest")) & F.col("d.doc_id").eqNullSafe(F.col("s.doc_id"))
    once = keyed.join(special, same, "left_anti")
    alike = keyed.join(special.where("not copy"), same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return once.unionByName(alike).select(*[F.col(f"row.`{n}`") for n in docs.columns])


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
