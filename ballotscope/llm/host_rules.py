"""Quality rules per document and per host.

Each text is measured and judged by simple rules. The failures are then
counted per host, and each host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to the hosts themselves, so that a host
with two bad pages of two is not yet condemned while one with two thousand is.
All documents of a host whose shrunk rate is too high are rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import WORD, broadcast_if_small, read_table
from ballotscope.sources.storage import snapshot

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.5
SYMBOLS = re.compile(r"[^#*$%&|<>]+")

MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"


def repeated_words(words: list[str], width: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``width`` words that occurs twice or more in the text."""
    if len(words) <= width:
        return 0
    names: dict[str, int] = {}
    base = np.array([names.setdefault(w, len(names)) for w in words], "i8")
    grams = base
    for step in range(1, width):
        # Name each window by the window one word shorter and the word it adds.
        pairs = grams[:-1] * len(names) + base[step:]
        _, grams, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() < 2:
            return 0
    starts = np.flatnonzero(counts[grams] > 1)
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Word count, word characters, symbols, repeated lines and repeated words of one text."""
    text = text or ""
    words = WORD.findall(text)
    return len(words), sum(map(len, words)), len(SYMBOLS.sub("", text)), repeated_lines(text), repeated_words(words)


def measure_batch(texts: pa.Array) -> pa.Array:
    """:func:`measure` of every text of a batch."""
    rows = np.array([measure(t.as_py()) for t in texts], "i8").reshape(-1, 5)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=names)


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Shrunk failure rate and verdict of each host of ``judged`` (host, failed), one row per host.

    The prior's mean and strength come from the hosts by the method of moments:
    the more the rates differ beyond chance, the weaker the prior. A null host
    is a host of its own; a single host keeps its own rate.
    """
    hosts = snapshot(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")))
    rate = F.col("bad") / F.col("n")
    m, k, total, squares = hosts.agg(F.sum("bad") / F.sum("n"), F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    spread = hosts.agg(F.sum(F.col("n") * (rate - F.lit(m)) ** 2)).first()[0] if k else None
    a = b = 0.0
    if k and k > 1 and 0 < m < 1:
        chance = m * (1 - m)
        between = (spread - (k - 1) * chance) / (total - squares / total)
        strength = min(max(chance / between - 1, 0.0), float(total)) if between > 0 else float(total)
        a, b = m * strength, (1 - m) * strength
    shrunk = (F.col("bad") + F.lit(a)) / (F.col("n") + F.lit(a + b))
    return hosts.select("host", "n", "bad", shrunk.alias("host_rate"), (shrunk > max_rate).alias("host_failed"))


def judge_documents(docs: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures, rule result and final verdict of each document of ``docs`` (doc_id, host, text).

    A null text has no words and fails. An empty table gives no rows; repeated
    rows are judged, and counted for their host, each on its own.
    """
    m = docs.select("doc_id", "host", F.arrow_udf(measure_batch, MEASURES)("text").alias("m")).select("doc_id", "host", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = snapshot(m.withColumn("failed", failed))
    hosts = broadcast_if_small(host_verdicts(judged, max_rate)).alias("h")
    return (
        judged.alias("d")
        .join(hosts, F.col("d.host").eqNullSafe(F.col("h.host")))
        .select("d.*", "h.host_rate", (~F.col("failed") & ~F.col("host_failed")).alias("kept"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, its source taken as its host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return judge_documents(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("failed").alias("base_failed"),
        "kept",
        "host_rate",
    )
