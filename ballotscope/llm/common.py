"""Helpers shared by the corpus operators: word rules, table reading and size-checked broadcasts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.sources.tables import table_path

#: A word is a run of anything but the space and the control characters tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

#: Letters of Thai to Lao, Burmese, Khmer, kana and Han, which are written without spaces.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"

#: Tables of at most this many rows may be broadcast; they stay within a few MB.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast after counting at most ``limit`` + 1 of its rows.

    A longer table keeps the plain join, which adaptive execution splits when
    one key is hot.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
