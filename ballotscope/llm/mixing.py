"""Mix sources to target weights.

Every document gets a hash-random key. Within its source it has a place in the
order of that key, and the mix takes documents in this order until the
source's token budget is spent: whole epochs first, then the head of one more
epoch, cut inside the document at which the budget ends.

The place of the cut is found with two-level prefix sums. A source of n
documents is range-partitioned by key into about sqrt(n) buckets, the bucket
totals are summed up, and only the bucket that holds the cut is sorted and
summed row by row. A source with a third of all rows is thus spread over as
many tasks as its size deserves, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotscope.llm.common import WORD_PATTERN, broadcast_if_small, read_table
from ballotscope.sources.storage import snapshot

MAX_EPOCHS = 3
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null or empty one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The head of a text up to the end of its ``n``-th word, white space kept."""
    starts = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(starts, F.lit(1), n.cast("int")), "")


def random_key(*columns: Column) -> Column:
    """A reproducible key, uniform over 0 <= key < 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn.

    The input has one row per source, so the single ordered window stays small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, F.pmod(place, F.lit(len(weights)))))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the size of all sources out by weight; no source exceeds ``max_epochs`` times its size.

    What a full source cannot take goes to the others by weight. That ends at
    one rate per unit of weight, found by repeated one-row aggregates.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    rate = (total or 0) / weight if weight else 0.0
    while True:
        wanted = F.col("weight") * F.lit(rate)
        full, left = sources.agg(F.sum(F.when(wanted >= cap, cap)), F.sum(F.when(wanted < cap, F.col("weight")))).first()
        new = ((total or 0) - (full or 0.0)) / left if left else rate
        if new <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(wanted, cap))
        rate = new


def mix_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the mix of each source ends: whole ``epochs``, then ``cut_key`` and ``cut_size``.

    ``sized`` has source, size and key; ``targets`` has source, documents,
    source_size and target. In the last, partial epoch documents below
    ``cut_key`` are taken whole and the one at it gives ``cut_size`` words.
    """
    # Rounded before it is split, so that a target just below whole epochs gives them all.
    words = F.round("target").cast("long")
    budgets = targets.withColumns(
        {
            "epochs": F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0)),
            "buckets": F.ceil(F.sqrt("documents")),
        }
    ).withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    budgets = broadcast_if_small(budgets).alias("b")
    rows = (
        sized.alias("s")
        .join(budgets, F.col("s.source").eqNullSafe(F.col("b.source")))
        .select("s.source", "s.size", "s.key", "b.rest", F.floor(F.col("s.key") * F.col("b.buckets")).alias("bucket"))
    )
    by_source = Window.partitionBy("source").orderBy("bucket")
    totals = rows.groupBy("source", "bucket", "rest").agg(F.sum("size").alias("total"))
    ends = totals.withColumn("end", F.sum("total").over(by_source))
    cut = broadcast_if_small(
        ends.where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("total") <= F.col("rest")))
        .select("source", "bucket", (F.col("end") - F.col("total")).alias("before"))
    ).alias("c")
    near = (
        rows.alias("r")
        .join(cut, F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.bucket") == F.col("c.bucket")))
        .groupBy("r.source", "r.key", "r.rest", "c.before")
        .agg(F.sum("r.size").alias("size"))
        .withColumn("end", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key")))
    )
    at = near.where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("size") <= F.col("rest"))).select(
        "source", F.col("key").alias("cut_key"), (F.col("rest") - F.col("end") + F.col("size")).alias("cut_size")
    ).alias("a")
    return budgets.join(at, F.col("b.source").eqNullSafe(F.col("a.source")), "left").select(
        "b.source", "b.source_size", "b.target", "b.epochs", "a.cut_key", F.coalesce("a.cut_size", F.lit(0)).alias("cut_size")
    )


def mix_sources(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """The cut of every source of ``sized`` (source, size, key), one row per source.

    A null source is a source of its own. Empty documents take no budget. An
    empty table gives no rows. Rows with equal keys (the same id and text) are
    taken or left together, so a source may miss its budget by these rows.
    """
    sources = snapshot(
        cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights)
    )
    return snapshot(mix_cuts(sized, source_targets(sources, max_epochs)))


def taken_size() -> Column:
    """Words the mix takes of a document joined to its source's cut, repeats counted."""
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.least("size", "cut_size")
    )
    return (F.col("epochs") * F.col("size") + F.coalesce(last, F.lit(0))).cast("long")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus itself: documents repeated once per epoch, the one at the cut shortened.

    Keeps the columns of ``docs``; it needs doc_id, source and text.
    """
    size, key = word_count(F.col("text")), random_key(F.col("doc_id"), F.col("text"))
    sized = snapshot(docs.select("source", size.alias("size"), key.alias("key")))
    cuts = broadcast_if_small(mix_sources(sized, weights, max_epochs)).alias("c")
    key = random_key(F.col("d.doc_id"), F.col("d.text"))
    whole = F.array_repeat(F.lit(True), F.col("c.epochs").cast("int") + F.when(key < F.col("c.cut_key"), 1).otherwise(0))
    at_cut = (key == F.col("c.cut_key")) & (F.col("c.cut_size") > 0)
    copies = F.when(at_cut, F.concat(whole, F.array(F.lit(False)))).otherwise(whole)
    joined = docs.alias("d").join(cuts, F.col("d.source").eqNullSafe(F.col("c.source")))
    names = [n for n in docs.columns if n != "text"]
    mixed = joined.select(
        F.struct(*[F.col(f"d.`{n}`") for n in names]).alias("kept"), "d.text", "c.cut_size", F.explode(copies).alias("whole")
    )
    text = F.when(F.col("whole"), F.col("text")).otherwise(first_words(F.col("text"), F.col("cut_size")))
    return mixed.select(*[text.alias(n) if n == "text" else F.col(f"kept.`{n}`") for n in docs.columns])


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = snapshot(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random_key(F.col("doc_id"), F.col("text")).alias("key"))
    )
    cuts = broadcast_if_small(mix_sources(sized)).alias("c")
    return (
        sized.alias("s")
        .join(cuts, F.col("s.source").eqNullSafe(F.col("c.source")))
        .select("doc_id", "size", "source_size", "target", taken_size().alias("taken"))
    )
