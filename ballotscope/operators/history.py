"""Voters' counting ballots over time, and how voters took part in several cycles.

A ballot enters the stored best-ballot table on the day it is loaded or never,
since the stored one only gets better. The ballots that were ever kept, each
with its load date, are therefore the complete history of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import ballots as B

VERSION_COLUMNS = ("BALLOT_STATUS", "BALLOT_RECEIPT_DATE", "ONGOING", "LOCALITY_NAME", "PRECINCT_NAME", "CONG_CODE_VALUE")
NO_STATE = "None"


def _by_voter(kept: DataFrame) -> tuple[DataFrame, Window]:
    """Kept ballots of known voters with their load date, and each voter's order of them."""
    dated = kept.where(F.col("IDENTIFICATION_NUMBER").isNotNull()).withColumn("ValidFrom", F.to_date("LOADED_AT"))
    return dated, Window.partitionBy("IDENTIFICATION_NUMBER").orderBy("ValidFrom")


def ballot_versions(kept: DataFrame) -> DataFrame:
    """Each version of each voter's counting ballot, valid from its load until the load that replaced it.

    ``kept`` holds every ballot that was some load's best of its voter. ValidTo
    is NULL for the current version. Ballots without a voter id have no history.
    """
    dated, order = _by_voter(kept)
    return dated.select("IDENTIFICATION_NUMBER", *VERSION_COLUMNS, "ValidFrom", F.lead("ValidFrom").over(order).alias("ValidTo"))


def ballots_as_of(versions: DataFrame, day) -> DataFrame:
    """The versions that counted after the load of ``day``."""
    return versions.where((F.col("ValidFrom") <= F.lit(day)) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > F.lit(day))))


def ballot_state() -> Column:
    """State of a kept ballot: returned in person or by mail, outstanding, or other."""
    return F.when(R.is_returned(), R.vote_method()).when(R.is_outstanding(), F.lit("Outstanding")).otherwise(F.lit("Other"))


def morning_changes(kept: DataFrame) -> DataFrame:
    """Voters per load and change of state; a voter not seen before comes from 'None'."""
    dated, order = _by_voter(B.with_status_rank(kept))
    states = dated.withColumn("ToState", ballot_state())
    moves = states.withColumn("FromState", F.lag("ToState", 1, NO_STATE).over(order)).where("FromState != ToState")
    return moves.groupBy(F.col("ValidFrom").alias("LoadDate"), "FromState", "ToState").agg(F.count("*").alias("Voters"))


# How a voter took part in each cycle, from the weakest sign to the strongest.
PARTICIPATION = {
    "Now": ("None", "Outstanding", "Returned"),
    "Base": ("None", "Other", "Early"),
    "Extra": ("None", "Other", "Early"),
    "Same": ("None", "Early"),
}


def _signs(rows: DataFrame, cycle: str, level: Column) -> DataFrame:
    """Rows of one source as the voter id and the level of each cycle, 0 for the other ones."""
    return rows.select("IDENTIFICATION_NUMBER", *[(level if c == cycle else F.lit(0)).cast("int").alias(c) for c in PARTICIPATION])


def participation_history(best: DataFrame, base: DataFrame, extra: DataFrame, prior: DataFrame, voters: DataFrame) -> DataFrame:
    """Voter-file rows by district and by how the voter took part in this and three past cycles.

    The signs of all sources are stacked and reduced to the strongest one per
    voter and cycle, so the voter file is joined once and repeats change
    nothing. Voter rows are counted per id and district first, which leaves a
    repeated id no heavier than others.
    """
    early = F.when(R.is_early_vote(), 2).otherwise(1)
    sources = [
        _signs(best, "Now", F.when(R.is_returned(), 2).when(R.is_outstanding(), 1).otherwise(0)),
        _signs(base, "Base", early),
        _signs(extra, "Extra", early),
        _signs(prior, "Same", F.lit(1)),
    ]
    stacked = reduce(DataFrame.unionByName, sources).where(F.col("IDENTIFICATION_NUMBER").isNotNull())
    signs = stacked.groupBy("IDENTIFICATION_NUMBER").agg(*[F.max(c).alias(c) for c in PARTICIPATION])
    registered = voters.groupBy("StateFileID", R.normalize_district("CD").alias("CD")).agg(F.count("*").alias("n"))
    placed = registered.join(signs, F.col("StateFileID") == F.col("IDENTIFICATION_NUMBER"), "left")
    counts = placed.groupBy("CD", *[F.coalesce(c, F.lit(0)).alias(c) for c in PARTICIPATION]).agg(F.sum("n").alias("Voters"))
    named = [F.get(F.array(*map(F.lit, names)), F.col(c)).alias(c) for c, names in PARTICIPATION.items()]
    return counts.select("CD", *named, "Voters")
