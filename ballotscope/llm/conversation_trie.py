"""The prefix trie of a set of conversations.

A node is a distinct sequence of first turns, and the conversations that start
with it are its members. Conversations often repeat as wholes, so identical
ones are collapsed first: each distinct sequence keeps its smallest
conversation and the number of its copies, and the ids of the copies go to a
list of their own. Sequences that are a proper prefix of another end inside
the trie; an anti-join leaves the others, its leaves. Only distinct sequences
are then unfolded into prefixes and summed up by node.

Prefixes are compared by two 64-bit digests that combine those of the turns,
each with its place. All sums over a node's subtree are sums over the
sequences that pass it, so no step runs level by level, and a node that most
conversations share is aggregated before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotscope.llm.common import WORD_PATTERN, read_table
from ballotscope.sources.storage import snapshot

#: Conversations whose ids differ only in so many low bits are listed together.
LIST_BITS = 12
#: A conversation shares its first turns with the one at the start of its family.
FAMILY = 20
MOST_SHARED = 4


def numbered_turns(talks: DataFrame) -> DataFrame:
    """Turns of ``talks`` (conv_id, turn, role, text) as conv_id, place from 1, two digests and words of the text.

    Turns go by ``turn``, null first, ties by role and text. A null role or text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = talks.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return turns.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64("text", "role", F.length("text")).alias("b"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )


def with_shared_starts(turns: DataFrame, family: int = FAMILY, most: int = MOST_SHARED) -> DataFrame:
    """Numbered turns of every conversation, some of its first ones taken from its family's first conversation.

    How many are taken, fewer than ``most``, follows from the id. If that
    conversation has fewer, all are; if it is absent, none. A conversation
    left without turns keeps its start, the row with place 0 that all have.
    """
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most))
    talks = turns.select("conv_id").distinct().withColumn("shared", shared)
    heads = turns.where(F.col("place") < most).withColumnRenamed("conv_id", "first")
    first = F.col("conv_id") - F.col("conv_id") % family == F.col("first")
    taken = talks.join(heads, first & (F.col("place") <= F.col("shared"))).select(*turns.columns)
    own = turns.where(F.col("place") > shared)
    start = talks.select("conv_id", *[F.lit(0).cast(turns.schema[n].dataType).alias(n) for n in turns.columns[1:]])
    # Turns taken from the start have the smaller places, so they stay in front.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("place")) - 1
    return start.unionByName(taken).unionByName(own).withColumn("place", place)


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the digests ``a`` and ``b`` of all turns up to it, and whether its conversation ends there."""
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.select(
        "conv_id",
        F.col("place").alias("depth"),
        F.bit_xor(F.xxhash64("place", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("b", "place")).over(so_far).alias("b"),
        "words",
        F.lead("place").over(order).isNull().alias("ends"),
    )


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per sequence (a, b) of ``ends`` (conv_id, a, b): its smallest ``first``, the copies ``n``, and a digest of all ids.

    The digest is that of the ids in ascending order with commas between them.
    Ids are joined to short lists by their leading bits, and one task only
    reads the lists of a sequence one after another.
    """
    group = F.shiftright("conv_id", LIST_BITS).alias("g")
    lists = ends.groupBy("a", "b", group).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    lists = lists.select("a", "b", "g", F.get("ids", F.lit(0)).alias("first"), F.size("ids").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("a", "b", "first", "n", "ends_sha256")
        key, first, n, state = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, low, size, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) != key:
                    if key:
                        done.append((*key, first, n, state.hexdigest()))
                    key, first, n, state = (a, b), low, 0, hashlib.sha256()
                state.update(f"{',' if n else ''}{ids}".encode())
                n += size
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, first, n, state.hexdigest())], names)

    ordered = lists.repartition("a", "b").sortWithinPartitions("a", "b", "g").select("a", "b", "first", "n", "ids")
    return ordered.mapInArrow(digest, "a long, b long, first long, n long, ends_sha256 string")


def trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, place, a, b, words), the start (place 0) its root.

    conv_id is a node's smallest member and tells it apart from the others of
    its depth. ``saved_tokens`` are the words that need not be read again if
    each node's last turn is read once for all its members, summed over the
    subtree. An empty table gives no rows.
    """
    rows = snapshot(prefixes(turns))
    sequences = snapshot(ends_digest(rows.where("ends").select("conv_id", "a", "b")))
    # One conversation stands for all its copies.
    paths = snapshot(rows.join(sequences.select(F.col("first").alias("conv_id"), "n", "ends_sha256"), "conv_id"))
    inner = paths.where("not ends").select("a", "b").distinct()
    leaves = sequences.join(inner, ["a", "b"], "left_anti").select(F.col("first").alias("conv_id"), F.lit(1).alias("leaf"))
    # Stored first, so that the join can split a node that very many sequences pass.
    nodes = snapshot(paths.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("low")))

    path = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A node is counted once, on the path of its smallest member.
    own = (F.col("conv_id") == F.col("low")).cast("int")
    located = paths.join(nodes, ["depth", "a", "b"]).join(leaves, "conv_id", "left")
    summed = located.select(
        F.col("low").alias("conv_id"),
        "depth",
        F.lead("low").over(path).alias("parent_conv_id"),
        "n",
        F.coalesce(F.lag(own).over(path), F.lit(0)).alias("child"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
        (F.col("n") * F.sum("words").over(below) - F.sum(F.col("words") * own).over(below)).alias("saved"),
        F.when(F.col("ends"), F.col("ends_sha256")).alias("ends_sha256"),
    )
    return summed.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.sum("n").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    ).withColumn("depth", F.col("depth").cast("long"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, after each has taken over some first turns of its family."""
    talks = read_table(spark, data_dir, "conversations")
    return trie(with_shared_starts(snapshot(numbered_turns(talks))))
