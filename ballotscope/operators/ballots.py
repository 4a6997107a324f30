"""Operators on the ballot list: the election filter, one ballot per voter,
and profiles of the raw list.

The one-ballot-per-voter step is a ``row_number() == 1`` window. Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle on the voter
id, so a voter (or the NULL-id group) with many rows is cut to one row per
map task before anything moves, and the later join to the voter file reuses
the same hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R

BALLOT_COLUMNS = (
    "IDENTIFICATION_NUMBER",
    "ELECTION_NAME",
    "BALLOT_STATUS",
    "BALLOT_RECEIPT_DATE",
    "ONGOING",
    "LOCALITY_NAME",
    "PRECINCT_NAME",
    "CONG_CODE_VALUE",
)

# A kept ballot's own columns, without its election and load time.
KEPT_COLUMNS = (
    "IDENTIFICATION_NUMBER",
    "BALLOT_STATUS",
    "BALLOT_RECEIPT_DATE",
    "ONGOING",
    "LOCALITY_NAME",
    "PRECINCT_NAME",
    "CONG_CODE_VALUE",
    "StatusRank",
)
_EPOCH = dt.datetime(1970, 1, 1)
_TIE_COLUMNS = ("CONG_CODE_VALUE", "LOCALITY_NAME", "PRECINCT_NAME", "ONGOING", "BALLOT_STATUS")


class NoElectionError(ValueError):
    """The ballot list names no election."""


def active_election(ballots: DataFrame) -> DataFrame:
    """The named election whose rows carry the latest receipt time.

    One row (ElectionName, LatestReceipt); an election with no dated row ranks
    below every dated one, and ties go to the smallest name. Statuses are not
    looked at, so run-day and mistyped future dates count.
    """
    per_election = (
        ballots.where(F.col("ELECTION_NAME").isNotNull())
        .groupBy("ELECTION_NAME")
        .agg(F.max("BALLOT_RECEIPT_DATE").alias("LatestReceipt"))
    )
    return (
        per_election.orderBy(F.col("LatestReceipt").desc_nulls_last(), F.col("ELECTION_NAME").asc())
        .limit(1)
        .select(F.col("ELECTION_NAME").alias("ElectionName"), "LatestReceipt")
    )


def detect_election(ballots: DataFrame) -> str:
    """Name of the active election; raises :class:`NoElectionError` when there is none."""
    rows = active_election(ballots).collect()
    if not rows:
        raise NoElectionError("the ballot list names no election")
    return rows[0]["ElectionName"]


def live_ballots(ballots: DataFrame, election: str | None) -> DataFrame:
    """Ballot records of one election that were neither deleted nor never issued.

    ``election`` is compared exactly; ``None`` keeps every election (the prior
    cycle's final list is a single election). Exact repeats are kept.
    """
    keep = R.is_live("BALLOT_STATUS")
    if election is not None:
        keep = (F.col("ELECTION_NAME") == F.lit(election)) & keep
    return ballots.where(keep)


def best_order(columns: list[str] | tuple[str, ...]) -> list[Column]:
    """Order that puts a voter's best ballot first.

    Most resolved status, then the latest receipt (undated last), then the
    district, locality, precinct, open flag and status text ascending with
    NULLs last, then the earliest load. Rows still tied are identical.
    """
    order = [F.col("StatusRank").asc(), F.col("BALLOT_RECEIPT_DATE").desc_nulls_last()]
    for c in ("CONG_CODE_VALUE", "LOCALITY_NAME", "PRECINCT_NAME", "ONGOING", "BALLOT_STATUS"):
        if c in columns:
            order.append(F.col(c).asc_nulls_last())
    if "LOADED_AT" in columns:
        order.append(F.col("LOADED_AT").asc_nulls_last())
    return order


def with_status_rank(df: DataFrame) -> DataFrame:
    return df.withColumn("StatusRank", R.status_rank("BALLOT_STATUS"))


def best_key(columns) -> Column:
    """A struct whose ascending order is the kept-ballot order, with the row's columns after the key.

    ``min`` of it picks a voter's best ballot: most resolved status, latest
    receipt (undated last), then the tie-breakers ascending with NULLs last,
    then the earliest load.
    """
    received = F.col("BALLOT_RECEIPT_DATE")
    fields = [
        F.col("StatusRank").alias("k_rank"),
        received.isNull().alias("k_undated"),
        (-F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), received)).alias("k_received"),
    ]
    for c in _TIE_COLUMNS:
        fields += [F.col(c).isNull().alias(f"k_{c}_missing"), F.col(c).alias(f"k_{c}")]
    if "LOADED_AT" in columns:
        fields += [F.col("LOADED_AT").isNull().alias("k_loaded_missing"), F.col("LOADED_AT").alias("k_loaded")]
    fields += [F.col(c).alias(c) for c in KEPT_COLUMNS]
    return F.struct(*fields)


def best_ballot(live: DataFrame) -> DataFrame:
    """One row per voter id (all NULL ids together count as one voter), plus StatusRank.

    Whether the ballot is returned plays no part: an undated marked ballot
    beats a dated on-machine one.
    """
    ranked = with_status_rank(live)
    w = Window.partitionBy("IDENTIFICATION_NUMBER").orderBy(*best_order(ranked.columns))
    return ranked.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def returned_ballots(best: DataFrame) -> DataFrame:
    """Kept ballots that count as returned, with the receipt's calendar date. No date cut."""
    return best.where(R.is_returned()).select(
        "IDENTIFICATION_NUMBER",
        "BALLOT_STATUS",
        "BALLOT_RECEIPT_DATE",
        "CONG_CODE_VALUE",
        F.to_date("BALLOT_RECEIPT_DATE").alias("ReceiptDate"),
    )


def outstanding_ballots(best: DataFrame) -> DataFrame:
    """Kept ballots not yet received and still open."""
    return best.where(R.is_outstanding()).select(
        "IDENTIFICATION_NUMBER", "BALLOT_STATUS", "ONGOING", "LOCALITY_NAME", "PRECINCT_NAME", "CONG_CODE_VALUE"
    )


def reissued_ballots(live: DataFrame) -> DataFrame:
    """Voters with two or more live records, with the status of the record that counts.

    One aggregate per voter gives the counts and the best record, so the list
    is read and shuffled once.
    """
    per_voter = (
        with_status_rank(live.where(F.col("IDENTIFICATION_NUMBER").isNotNull()))
        .groupBy("IDENTIFICATION_NUMBER")
        .agg(
            F.count(F.lit(1)).alias("LiveRows"),
            F.size(F.collect_set(R.fold("BALLOT_STATUS"))).cast("long").alias("DistinctStatuses"),
            F.min(best_key(live.columns))["BALLOT_STATUS"].alias("BestStatus"),
        )
    )
    return per_voter.where(F.col("LiveRows") >= 2)


def stray_district_codes(best: DataFrame) -> DataFrame:
    """Kept ballots per raw district code, with the clean district and a stray flag."""
    per_code = best.groupBy("CONG_CODE_VALUE").agg(F.count(F.lit(1)).alias("Ballots"))
    district = R.normalize_district("CONG_CODE_VALUE")
    return per_code.select(
        "CONG_CODE_VALUE",
        "Ballots",
        district.alias("District"),
        F.coalesce(district != F.col("CONG_CODE_VALUE"), F.lit(True)).alias("Stray"),
    )


def ballots_loaded(ballots: DataFrame) -> DataFrame:
    """The morning load per election: rows, distinct voters, live rows and last load time."""
    return ballots.groupBy("ELECTION_NAME").agg(
        F.count(F.lit(1)).alias("RowsLoaded"),
        F.count_distinct("IDENTIFICATION_NUMBER").alias("DistinctVoters"),
        F.count(F.when(R.is_live("BALLOT_STATUS"), 1)).alias("LiveRows"),
        F.max("LOADED_AT").alias("LastLoadedAt"),
    )


# A row is late when it loads more than this many days after its receipt date.
LATE_AFTER_DAYS = 3


def late_arrivals(ballots: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per load date: rows loaded, dated rows, late rows and the longest load lag in days."""
    load_date = F.to_date("LOADED_AT")
    lag = F.datediff(load_date, F.to_date("BALLOT_RECEIPT_DATE"))
    return (
        ballots.withColumn("LoadDate", load_date)
        .withColumn("_lag", lag)
        .groupBy("LoadDate")
        .agg(
            F.count(F.lit(1)).alias("RowsLoaded"),
            F.count("BALLOT_RECEIPT_DATE").alias("DatedRows"),
            F.count(F.when(F.col("_lag") > late_after_days, 1)).alias("LateRows"),
            F.max("_lag").cast("int").alias("MaxLagDays"),
        )
    )


def quarantine_reasons() -> Column:
    """Why a ballot row must not reach the reports, in alphabetical order; empty for an accepted row.

    Such a row would be lost without notice (no election, status or voter id)
    or could switch the detected election (received after it was loaded).
    """
    reasons = {
        "future_receipt": F.to_date("BALLOT_RECEIPT_DATE") > F.to_date("LOADED_AT"),
        "no_election": F.col("ELECTION_NAME").isNull(),
        "no_status": F.col("BALLOT_STATUS").isNull(),
        "no_voter_id": F.col("IDENTIFICATION_NUMBER").isNull(),
    }
    return F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in reasons.items()]))
