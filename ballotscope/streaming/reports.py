"""Streaming daily and precinct reports kept equal to the batch reports.

Ballot files are read as a stream in arrival order. Each micro-batch is merged
into a stored table of kept ballots (:mod:`ballotscope.plans.incremental`),
which tells by signed rows what the batch has changed: a better ballot counts
1 and the one it replaces -1. The changes are joined to the static voter file
(and crosswalk), aggregated to days or cells and folded into the report table,
so a report is corrected, not only appended to. Report tables are small (one
row per day or per cell), so each batch writes the whole table as a new
version named by the batch id. A restart repeats at most the last batch, and
what that batch had already committed is not applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import ballots as B
from ballotscope.operators import geography as G
from ballotscope.operators import trend as TR
from ballotscope.operators import voters as V
from ballotscope.plans.incremental import BestBallotTable
from ballotscope.sources import schemas
from ballotscope.sources.sinks import write_records
from ballotscope.sources.storage import committed_subfolders, remove_own_folder


class VersionedTable:
    """A report table stored as one committed version per stream batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._written: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def committed(self) -> list[int]:
        names = committed_subfolders(self.spark, self.folder)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))

    def latest(self) -> DataFrame | None:
        done = self.committed()
        return None if not done else self.spark.read.parquet(self.path(done[-1]))

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))
        if self._written:
            remove_own_folder(self.spark, self.path(self._written[-1]))
        self._written.append(batch_id)


def _joined(changes: DataFrame, voters: DataFrame) -> DataFrame:
    # Only the batch's own voters are joined, not the whole file.
    ids = changes.select(F.col("IDENTIFICATION_NUMBER").alias("StateFileID")).distinct()
    v = voters.select("StateFileID", *V.VOTER_COLUMNS).join(ids, "StateFileID", "left_semi")
    return V.classify(changes.join(v, changes["IDENTIFICATION_NUMBER"] == v["StateFileID"], "left"))


def _signed(cond: Column | None = None) -> Column:
    sign = F.col("Sign")
    return F.sum(sign if cond is None else F.when(cond, sign).otherwise(F.lit(0))).cast("long")


def daily_changes(changes: DataFrame, voters: DataFrame, cycle_start: dt.date, as_of: dt.date) -> DataFrame:
    """Signed daily counts of one batch of kept-ballot changes."""
    rows = TR.returned_before(_joined(changes, voters), cycle_start, as_of)
    method, lean = F.col("Method"), F.col("Lean")
    aggs = [_signed().alias("TotalReturned")]
    for m, prefix in ((R.METHOD_IN_PERSON, "InPerson"), (R.METHOD_MAIL, "Mail")):
        aggs.append(_signed(method == m).alias(f"{prefix}Total"))
        aggs += [_signed((method == m) & (lean == name)).alias(f"{prefix}{name}") for name in R.LEANS]
    return rows.groupBy("ReturnDate").agg(*aggs)


def merge_daily(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    both = delta if current is None else current.unionByName(delta)
    merged = both.groupBy("ReturnDate").agg(*[F.sum(c).cast("long").alias(c) for c in TR.DAILY_COUNTS])
    return merged.where(F.col("TotalReturned") != 0)


def cell_changes(changes: DataFrame, voters: DataFrame, localities: DataFrame) -> DataFrame:
    """Signed precinct-cell counts of one batch of kept-ballot changes; Rows counts the cell's rows."""
    cells = V.geography(_joined(changes, voters), localities)
    returned, out, lean, method = F.col("Returned"), F.col("Outstanding"), F.col("Lean"), F.col("Method")
    in_person, mail = method == R.METHOD_IN_PERSON, method == R.METHOD_MAIL
    conds = {
        "TotalMatchedVoters": F.col("VoterFileVANID").isNotNull(),
        "DemVotedCount": returned & (lean == "Dem"),
        "RepVotedCount": returned & (lean == "Rep"),
        "UnknownVotedCount": returned & (lean == "Unknown"),
        "InPersonCount": in_person,
        "MailCount": mail,
        "InPersonDem": in_person & (lean == "Dem"),
        "InPersonRep": in_person & (lean == "Rep"),
        "MailDem": mail & (lean == "Dem"),
        "MailRep": mail & (lean == "Rep"),
        "DemOutCount": out & (lean == "Dem"),
        "RepOutCount": out & (lean == "Rep"),
        "UnknownOutCount": out & (lean == "Unknown"),
    }
    return cells.groupBy(*G.CELL_KEYS).agg(
        _signed().alias("Rows"), *[_signed(conds[c]).alias(c) for c in G.COUNTED]
    )


def merge_cells(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    both = delta if current is None else current.unionByName(delta)
    merged = both.groupBy(*G.CELL_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in ("Rows", *G.COUNTED)])
    return merged.where(F.col("Rows") > 0)


def daily_result(table: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The cumulative daily report of a written daily table."""
    if table is None:
        schema = "ReturnDate date, " + ", ".join(f"{c} bigint" for c in TR.DAILY_COUNTS)
        table = spark.createDataFrame([], schema)
    daily = table.select("ReturnDate", R.weekday_name("ReturnDate").alias("DayOfWeek"), *TR.DAILY_COUNTS)
    return TR.cumulative_returns(daily)


def precinct_result(table: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The precinct report of a written cell table."""
    if table is None:
        schema = "CountyName string, PrecinctName string, CD string, " + ", ".join(f"{c} bigint" for c in G.COUNTED)
        table = spark.createDataFrame([], schema)
    return G.order_cells(G.with_totals(table).select(*G.CELL_KEYS, *G.M15))


def ballot_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    """Ballot files under ``source`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.BALLOTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source)
    )


def run_until_caught_up(ballots: DataFrame, folder: str, fold, report) -> DataFrame:
    """Apply every available batch of live ``ballots``, stop and return the report.

    After each batch the whole ``report`` of the ballots seen so far stands at
    ``<folder>/report``.
    """
    spark = ballots.sparkSession
    kept, table = BestBallotTable(spark, f"{folder}/kept"), VersionedTable(spark, f"{folder}/counts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = f"batch-{batch_id:012d}"
        if part not in kept.parts:
            kept.apply(part, batch)
        if batch_id not in table.committed():
            table.write(batch_id, fold(table.latest(), kept.changes(part)))
        write_records(report(table.latest(), spark), f"{folder}/report")

    query = (
        ballots.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return report(table.latest(), spark)


def stream_daily_returns(
    spark: SparkSession,
    source: str,
    voters: DataFrame,
    election: str,
    cycle_start: dt.date,
    as_of: dt.date,
    folder: str,
    files_per_batch: int = 8,
) -> DataFrame:
    """Keep ``<folder>/report`` equal to the daily report of the ballot files seen so far, and return it."""
    ballots = B.live_ballots(ballot_stream(spark, source, files_per_batch), election)

    def fold(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return merge_daily(current, daily_changes(batch, voters, cycle_start, as_of))

    return run_until_caught_up(ballots, folder, fold, daily_result)


def stream_precinct_summary(
    spark: SparkSession,
    source: str,
    voters: DataFrame,
    localities: DataFrame,
    election: str,
    folder: str,
    files_per_batch: int = 8,
) -> DataFrame:
    """Keep ``<folder>/report`` equal to the precinct report of the ballot files seen so far, and return it."""
    ballots = B.live_ballots(ballot_stream(spark, source, files_per_batch), election)

    def fold(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return merge_cells(current, cell_changes(batch, voters, localities))

    return run_until_caught_up(ballots, folder, fold, precinct_result)
