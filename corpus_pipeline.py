"""Turn the documents of a data folder into packed training sequences.

Toxic documents go, of near copies one stays, passages that repeat across
documents are cut out, the sources are mixed to their weights, and the result
is packed. Every stage reads what the one before has written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.llm.common import read_table
from ballotscope.llm.mixing import mixed_documents
from ballotscope.llm.near_copies import without_near_copies
from ballotscope.llm.packing import pack_documents
from ballotscope.llm.repeated_text import documents_without_repeats
from ballotscope.llm.tokenizers_files import tokenizer_path
from ballotscope.llm.toxicity import TOXIC_SCORE, fit_on_folder, toxicity
from ballotscope.sources.storage import checkpoint_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Bytes of rows that a Python worker gets at a time. Executors hold several copies of them for each task.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with its texts sent to Python workers a few MB at a time, unless the session sets a size itself.

    The setting stays with the session, since the result is computed later.
    """

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_CONF, None) is None:
            spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return limited


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the stored length in line with a text that a stage has shortened."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    return docs.where(toxicity(F.col("text"), fit_on_folder(spark, sf_dir))["score"] < TOXIC_SCORE)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of more than 50 words that also occur elsewhere."""
    return with_length(documents_without_repeats(docs))


@in_small_batches
def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken from each source up to its budget, some of them several times."""
    return with_length(mixed_documents(docs))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of equal length, with their token ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the results lie in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
