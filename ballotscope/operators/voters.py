"""Operators that bring in the voter file and the locality crosswalk.

Both joins keep plain join semantics: a voter id listed twice in the voter
file, or a locality listed twice in the crosswalk, yields two rows (and so
counts twice). :func:`check_input_keys` reports such repeats.

The voter join is an equi-join on the voter id, planned by Spark (a
sort-merge join on large inputs reuses the id partitioning of the
one-ballot-per-voter window); a voter id with very many voter-file rows is
spread over several tasks (:mod:`ballotscope.operators.joins`). The crosswalk is a fixed dimension of about
150 rows; Spark broadcasts it through its size-checked automatic broadcast
(``spark.sql.autoBroadcastJoinThreshold``) and falls back to a shuffle join
if it ever grows past the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import joins as J

VOTER_COLUMNS = (
    "VoterFileVANID",
    "CountyName",
    "PrecinctName",
    "CD",
    "likelyparty",
    "SupportScore",
    "CodedRaceName",
)

MATCH_COLUMNS = (
    "IDENTIFICATION_NUMBER",
    "BALLOT_STATUS",
    "BALLOT_RECEIPT_DATE",
    "ONGOING",
    "LOCALITY_NAME",
    "PRECINCT_NAME",
    "CONG_CODE_VALUE",
    "StatusRank",
    *VOTER_COLUMNS,
)


def matched_rows(best: DataFrame, voters: DataFrame) -> DataFrame:
    """Kept ballots joined to every voter-file row of the same id, unmatched ballots once.

    Keeps ``StateFileID`` so callers can tell a match from a voter row with
    NULL attributes.
    """
    v = voters.select("StateFileID", *VOTER_COLUMNS)
    joined = J.left_join_spread_hot_keys(best, "IDENTIFICATION_NUMBER", v, "StateFileID")
    return joined.select(*[c for c in MATCH_COLUMNS], "StateFileID")


def match_voters(best: DataFrame, voters: DataFrame) -> DataFrame:
    """Voter-file attributes attached to each kept ballot, keeping unmatched ballots."""
    return matched_rows(best, voters).select(*MATCH_COLUMNS)


def classify(matched: DataFrame) -> DataFrame:
    """Add Returned, Outstanding, Method and Lean to ballot rows. No date cut applies."""
    return matched.withColumns(
        {
            "Returned": R.is_returned("StatusRank", "BALLOT_RECEIPT_DATE"),
            "Outstanding": R.is_outstanding("BALLOT_RECEIPT_DATE", "ONGOING"),
            "Method": R.vote_method("StatusRank"),
            "Lean": R.party_lean("likelyparty", "SupportScore"),
        }
    )


def classify_ballots(matched: DataFrame) -> DataFrame:
    """The classification of each matched ballot row."""
    return classify(matched).select(
        "IDENTIFICATION_NUMBER", "VoterFileVANID", "StatusRank", "Returned", "Outstanding", "Method", "Lean"
    )


def _crosswalk(localities: DataFrame) -> DataFrame:
    return localities.select(
        R.fold("LOCALITYNAME").alias("_locality_key"), F.col("CountyName").alias("_crosswalk_county")
    )


def with_crosswalk(rows: DataFrame, localities: DataFrame) -> DataFrame:
    """Pair each row with every crosswalk row of its folded locality name (once if none)."""
    keyed = rows.withColumn("_locality_key", R.fold("LOCALITY_NAME"))
    return keyed.join(_crosswalk(localities), "_locality_key", "left").drop("_locality_key")


def geography(rows: DataFrame, localities: DataFrame) -> DataFrame:
    """Replace the voter's geography with the reported one.

    County: the voter's, else the crosswalk's. Precinct: the voter's, else the
    ballot's. District: the ballot's raw code, never normalised.
    """
    paired = with_crosswalk(rows, localities)
    return paired.withColumns(
        {
            "CountyName": F.coalesce(F.col("CountyName"), F.col("_crosswalk_county")),
            "PrecinctName": F.coalesce(F.col("PrecinctName"), F.col("PRECINCT_NAME")),
            "CD": F.col("CONG_CODE_VALUE"),
        }
    ).drop("_crosswalk_county")


def resolve_geography(matched: DataFrame, localities: DataFrame) -> DataFrame:
    """The county, precinct and district cell of each matched ballot row."""
    return geography(matched, localities).select(
        "IDENTIFICATION_NUMBER",
        "VoterFileVANID",
        "StatusRank",
        "BALLOT_RECEIPT_DATE",
        "ONGOING",
        "likelyparty",
        "SupportScore",
        "CountyName",
        "PrecinctName",
        "CD",
    )


def party_lean_rows(voters: DataFrame) -> DataFrame:
    """Each voter-file row with its party lean."""
    return voters.select("StateFileID", "likelyparty", "SupportScore", R.party_lean().alias("Lean"))


def race_bucket_rows(voters: DataFrame) -> DataFrame:
    """Each voter-file row with its race group."""
    return voters.select("StateFileID", "CodedRaceName", R.race_bucket().alias("Race"))


def registered_by_county_lean(voters: DataFrame) -> DataFrame:
    """Registered voters per county (NULL its own group) by party lean, and matched rows."""
    lean = R.party_lean()
    return voters.groupBy("CountyName").agg(
        F.count(F.lit(1)).alias("Registered"),
        *[F.count(F.when(lean == name, 1)).alias(name) for name in R.LEANS],
        F.count("VoterFileVANID").alias("Matched"),
    )


def unmatched_ballots(best: DataFrame, voters: DataFrame, localities: DataFrame) -> DataFrame:
    """Kept ballots with no voter-file row, per crosswalk county of the ballot's locality."""
    ids = voters.select("StateFileID").distinct()
    unmatched = best.join(ids, best["IDENTIFICATION_NUMBER"] == ids["StateFileID"], "left_anti")
    return (
        with_crosswalk(unmatched, localities)
        .groupBy(F.col("_crosswalk_county").alias("CountyName"))
        .agg(
            F.count(F.lit(1)).alias("Ballots"),
            F.count(F.when(R.is_returned(), 1)).alias("Returned"),
            F.count(F.when(R.is_outstanding(), 1)).alias("Outstanding"),
        )
    )


def _key_check(df: DataFrame, table: str, key_name: str, key) -> DataFrame:
    per_key = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.col("_key").isNotNull() & (F.col("_n") > 1)
    return per_key.agg(
        F.count(F.when(dup, 1)).alias("DuplicateKeys"),
        F.coalesce(F.sum(F.when(dup, F.col("_n") - 1)), F.lit(0)).cast("long").alias("ExtraRows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("NullKeys"),
    ).select(F.lit(table).alias("TableName"), F.lit(key_name).alias("KeyColumn"), "DuplicateKeys", "ExtraRows", "NullKeys")


def check_input_keys(voters: DataFrame, localities: DataFrame, cycles: DataFrame) -> DataFrame:
    """Breaches of the key uniqueness that the voter, crosswalk and settings joins assume."""
    return (
        _key_check(voters, "voters", "StateFileID", F.col("StateFileID"))
        .unionByName(_key_check(localities, "localities", "LOCALITYNAME", R.fold("LOCALITYNAME")))
        .unionByName(_key_check(cycles, "cycles", "election_name", F.col("election_name")))
    )
