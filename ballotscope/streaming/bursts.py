"""Bursts of returned ballots per locality, found while the ballot files arrive.

A burst is a run of receipts without a longer pause; it shows when an office is
busy. Bursts are sessions in event time: a ballot loaded late still joins
or extends the burst of the hour in which it was received. A burst is written
once, when no ballot that may still come could change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import ballots as B
from ballotscope.streaming.reports import ballot_stream

# A pause of this length ends a burst.
PAUSE = "30 minutes"
# A ballot counts if it is loaded within this time after its receipt.
LONGEST_DELAY = "21 days"

BURSTS = "Locality string, FirstReceipt timestamp, LastReceipt timestamp, Ballots bigint"


def return_bursts(live: DataFrame, pause: str = PAUSE, delay: str = LONGEST_DELAY) -> DataFrame:
    """Per locality, each burst of returned ballots with its first and last receipt; of a stream or a table.

    Receipts at midnight carry no time of day and are left out. So are receipts
    dated after their own load: a single mistyped year would close every
    burst to come. Repeated rows count once.
    """
    received = F.col("BALLOT_RECEIPT_DATE")
    timed = (received <= F.col("LOADED_AT")) & (received != F.date_trunc("day", received)) & F.col("LOCALITY_NAME").isNotNull()
    receipt = F.when(R.is_returned() & timed, received).cast("timestamp")
    rows = B.with_status_rank(live).select("IDENTIFICATION_NUMBER", R.fold("LOCALITY_NAME").alias("Locality"), receipt.alias("Receipt"), "LOADED_AT")
    # Other rows bring their load time, which moves the stream's clock on when few ballots come back. They
    # are dropped by a condition on the clock's own column, since any other would be applied before the clock.
    clocked = rows.withColumn("Received", F.coalesce("Receipt", F.col("LOADED_AT").cast("timestamp"))).withWatermark("Received", delay)
    returned = clocked.where(F.col("Received").eqNullSafe(F.col("Receipt")))
    once = returned.dropDuplicates(["IDENTIFICATION_NUMBER", "Locality", "Received"])
    found = once.groupBy("Locality", F.session_window("Received", pause)).agg(F.max("Received").alias("LastReceipt"), F.count("*").alias("Ballots"))
    return found.select("Locality", F.col("session_window.start").alias("FirstReceipt"), "LastReceipt", "Ballots")


def stream_return_bursts(
    spark: SparkSession,
    source: str,
    election: str,
    folder: str,
    files_per_batch: int = 8,
    pause: str = PAUSE,
    delay: str = LONGEST_DELAY,
) -> DataFrame:
    """Take in the ballot files that have arrived under ``source`` and return all bursts closed so far."""
    live = B.live_ballots(ballot_stream(spark, source, files_per_batch), election)
    query = (
        return_bursts(live, pause, delay)
        .writeStream.format("parquet")
        .option("path", f"{folder}/bursts")
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(BURSTS).parquet(f"{folder}/bursts")
