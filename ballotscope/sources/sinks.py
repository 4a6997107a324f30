"""Publishing reports as JSON records, and replacing stored folders whole.

A report is a folder of JSON-lines part files. Each write replaces the
previous run's folder whole (never appends), and only once all its records
are written beside it. NULL fields are kept as ``null``, so every record
carries every column.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotscope.sources.storage import swap_folders

PREVIOUS = ".previous"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to write the successor of ``path`` to, which takes its place when the block ends well.

    The successor is built at ``<path>.previous`` and then changes places with
    ``path``, so the version before stays there until the next run. If
    building or changing places fails, ``path`` keeps what it had.
    """
    path = path.rstrip("/")
    yield path + PREVIOUS
    swap_folders(spark, path + PREVIOUS, path)


def write_records(df: DataFrame, path: str, keep_nulls: bool = True) -> int:
    """Write ``df`` as JSON records to ``path``, replacing what was there, and return their number."""
    written = Observation()
    with replacing(df.sparkSession, path) as staged:
        (
            df.observe(written, F.count(F.lit(1)).alias("records"))
            .write.mode("overwrite")
            .option("ignoreNullFields", str(not keep_nulls).lower())
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
            .json(staged)
        )
    return written.get["records"]


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written report back with its schema."""
    return spark.read.schema(schema).json(path)
