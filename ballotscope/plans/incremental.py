"""The one-ballot-per-voter table, kept current by merging new ballot rows part by part.

A part is a morning's load or a batch of a stream. It is compared with the
stored ballots of its own voters only, and what it changes is written as a
folder of its own:

    <folder>/<part>/          Sign 1: a ballot now kept, Sign -1: the one it replaces
    <folder>/merged/<part>/   the kept ballots of the parts up to this one, from the last merge on

A ballot enters only if it beats all that its voter had before its load date, so
the table is the best row per voter over all parts, and the ballots that were
kept at some time are its history. A backlog of loads is taken in together; the
ballots that counted in between are kept as if the loads had come one by one.
Small parts are merged now and then, each row once, so that few folders have to
be read however many loads have come.

A part gets its name once it is written whole, and is never written again. A
restart goes on after the last part, so none is skipped or applied twice. Of
several runs that take in the same loads at once, the first one counts and the
others go on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotscope.operators import ballots as B
from ballotscope.sources import schemas
from ballotscope.sources.storage import add_subfolder, committed_subfolders

VOTER_ID = "IDENTIFICATION_NUMBER"
CHANGES = T.StructType(
    [*schemas.BALLOTS.fields, T.StructField("StatusRank", T.IntegerType()), T.StructField("Sign", T.IntegerType())]
)


#: So many parts are merged into one folder.
MERGED_PARTS = 16
#: The voters of so many new rows are looked up in every task; they take a few MB.
FEW_ROWS = 100_000
#: Loads of a backlog taken in together.
LOADS_AT_ONCE = 32


class BestBallotTable:
    """A stored best-ballot table under ``folder``; ``parts`` names what it has taken in, in order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.parts = committed_subfolders(spark, self.folder)
        self.merged = committed_subfolders(spark, f"{self.folder}/merged")

    def changes(self, *parts: str) -> DataFrame:
        """The signed changes that ``parts`` made."""
        if not parts:
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(*[f"{self.folder}/{p}" for p in parts])

    def _unmerged(self) -> list[str]:
        """The parts behind the last merge."""
        return [p for p in self.parts if not self.merged or p > self.merged[-1]]

    def kept_rows(self) -> DataFrame:
        """Ballots that were kept at some time; a voter's best one is the current one."""
        kept = self.changes(*[f"merged/{m}" for m in self.merged], *self._unmerged()).where("Sign = 1")
        return kept.select(*schemas.BALLOTS.names)

    def current(self) -> DataFrame:
        """One row per voter over all parts."""
        return B.best_ballot(self.kept_rows())

    def _kept_of(self, rows: DataFrame) -> DataFrame:
        """The ballots kept so far of at least the voters in ``rows``.

        Those of other voters are left out while ``rows`` are few. Finding them
        for many would move every stored ballot once more.
        """
        kept = self.kept_rows()
        if not self.parts or rows.limit(FEW_ROWS + 1).count() > FEW_ROWS:
            return kept
        voters = F.broadcast(rows.select(F.col(VOTER_ID).alias("_id")).distinct())
        return kept.join(voters, F.col(VOTER_ID).eqNullSafe(F.col("_id")), "left_semi")

    def _merge(self) -> None:
        small = self._unmerged()
        if len(small) >= MERGED_PARTS:
            rows = self.changes(*small).where("Sign = 1").repartition(VOTER_ID)
            self.merged = add_subfolder(rows, f"{self.folder}/merged", small[-1], self.merged)

    def apply(self, part: str, rows: DataFrame) -> None:
        """Merge live ballot rows into the table as ``part``, whose name sorts after the earlier ones.

        A part that does not has been taken in before, and changes nothing. Neither
        does one that another run has overtaken; ``parts`` tells what is there then.
        """
        if self.parts and part <= self.parts[-1]:
            return
        ranked = B.with_status_rank(rows.select(*schemas.BALLOTS.names)).withColumn("_day", F.to_date("LOADED_AT"))
        order = B.best_order(ranked.columns)
        # All ballots without an id count as one voter's; only each load's best goes on, so that no task gets them all.
        of_day = Window.partitionBy("_day").orderBy(*order)
        unknown = ranked.where(F.col(VOTER_ID).isNull()).withColumn("_place", F.row_number().over(of_day)).where("_place = 1")
        new = ranked.where(F.col(VOTER_ID).isNotNull()).unionByName(unknown.drop("_place")).withColumn("Sign", F.lit(1))
        old = B.with_status_rank(self._kept_of(rows)).withColumns({"_day": F.lit(None).cast("date"), "Sign": F.lit(-1)})

        # All windows lie within a voter, so that each ballot is moved once. Of equal rows the stored one comes first and stays.
        voter = Window.partitionBy(VOTER_ID)
        placed = new.unionByName(old).withColumn("_place", F.row_number().over(voter.orderBy(*order, "Sign")))
        arrival = voter.orderBy("Sign", "_day")
        # Of each load, and of the stored ballots, only a voter's best can ever count.
        of_load = F.min("_place").over(Window.partitionBy(VOTER_ID, "Sign", "_day"))
        best = placed.withColumn("_best", of_load).where("_place = _best")
        before = F.min("_place").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
        kept = best.withColumn("_before", before).where("_before IS NULL OR _place < _before")
        # A new ballot enters, and each one that a later ballot replaced leaves.
        replaced = F.lead("Sign").over(arrival).isNotNull()
        signs = F.array_compact(F.array(F.when(F.col("Sign") == 1, 1), F.when(replaced, -1)))
        changed = kept.withColumn("_signs", signs).select(*schemas.BALLOTS.names, "StatusRank", F.explode("_signs").alias("Sign"))
        self.parts = add_subfolder(changed, self.folder, part, self.parts)
        self._merge()


def load_name(load_date: dt.date) -> str:
    """The part that ends with one morning's load."""
    return f"load-{load_date.isoformat()}"


def load_dates(live: DataFrame) -> list[dt.date]:
    """Calendar dates of the loads that carry live rows, in arrival order (bounded by the calendar)."""
    rows = live.select(F.to_date("LOADED_AT").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def _midnight(day: dt.date):
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def rows_of_loads(live: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """The rows loaded from ``first`` to ``last``, or on ``first`` alone."""
    loaded = F.col("LOADED_AT")
    return live.where((loaded >= _midnight(first)) & (loaded < _midnight((last or first) + dt.timedelta(days=1))))


def catch_up(table: BestBallotTable, live: DataFrame) -> BestBallotTable:
    """Apply every load after the last applied one, in date order, and return the table."""
    if table.parts:
        last = dt.date.fromisoformat(table.parts[-1].removeprefix("load-"))
        live = live.where(F.col("LOADED_AT") >= _midnight(last + dt.timedelta(days=1)))
    days = load_dates(live)
    while days:
        some = days[:LOADS_AT_ONCE]
        table.apply(load_name(some[-1]), rows_of_loads(live, some[0], some[-1]))
        days = [day for day in days if load_name(day) > table.parts[-1]]
    return table
