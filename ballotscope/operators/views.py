"""Dashboard views and turnout measures over the published reports.

Each view reads a report table (precinct cells, county rollup) or the voter
file, so its work is a scan and a small aggregate or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators.geography import M15


def county_drilldown(precincts: DataFrame, county: str) -> DataFrame:
    """The precinct rows of one county (exact name), by precinct then district, NULLs first."""
    return precincts.where(F.col("CountyName") == F.lit(county)).orderBy(
        F.col("PrecinctName").asc_nulls_first(), F.col("CD").asc_nulls_first()
    )


def search_names(df: DataFrame, text: str, column: str = "CountyName") -> DataFrame:
    """Rows whose name contains ``text``, ignoring case (Unicode lower-casing on both sides)."""
    return df.where(F.lower(F.col(column)).contains(F.lower(F.lit(text))))


def with_total_row(counties: DataFrame) -> DataFrame:
    """County rows under one total row (CountyName NULL, IsTotal true), the total first."""
    total = counties.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in M15]).select(
        F.lit(None).cast("string").alias("CountyName"), F.lit(True).alias("IsTotal"), *M15
    )
    rows = counties.select("CountyName", F.lit(False).alias("IsTotal"), *M15)
    return total.unionByName(rows).orderBy(F.col("IsTotal").desc(), F.col("CountyName").asc())


def method_mix_by_county(counties: DataFrame) -> DataFrame:
    """Each county's split between in-person and mail ballots, overall and by lean."""
    c = F.col
    return counties.select(
        "CountyName",
        "InPersonCount",
        "MailCount",
        R.share(c("MailCount"), c("InPersonCount") + c("MailCount")).alias("MailShare"),
        R.share(c("MailDem"), c("MailDem") + c("InPersonDem")).alias("DemMailShare"),
        R.share(c("MailRep"), c("MailRep") + c("InPersonRep")).alias("RepMailShare"),
    )


def turnout_by_county(registered: DataFrame, counties: DataFrame) -> DataFrame:
    """Returned and outstanding ballots as shares of each voter-file county's registered voters."""
    reg = registered.where(F.col("CountyName").isNotNull()).select("CountyName", "Registered")
    counts = counties.select("CountyName", "VotedCount", "OutCount")
    j = reg.join(counts, "CountyName", "left").select(
        "CountyName",
        "Registered",
        F.coalesce("VotedCount", F.lit(0)).cast("long").alias("VotedCount"),
        F.coalesce("OutCount", F.lit(0)).cast("long").alias("OutCount"),
    )
    return j.withColumns(
        {"Turnout": R.share("VotedCount", "Registered"), "OutShare": R.share("OutCount", "Registered")}
    )


def turnout_by_precinct(voters: DataFrame, precincts: DataFrame) -> DataFrame:
    """Returned and outstanding ballots against registered voters per (county, precinct)."""
    keys = ("CountyName", "PrecinctName")
    present = F.col("CountyName").isNotNull() & F.col("PrecinctName").isNotNull()
    reg = voters.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("Registered"))
    done = (
        precincts.where(present)
        .groupBy(*keys)
        .agg(F.sum("VotedCount").cast("long").alias("Voted"), F.sum("OutCount").cast("long").alias("Out"))
    )
    return reg.join(done, list(keys), "left").select(
        *keys,
        "Registered",
        F.coalesce("Voted", F.lit(0)).cast("long").alias("Voted"),
        F.coalesce("Out", F.lit(0)).cast("long").alias("Out"),
        R.share(F.coalesce("Voted", F.lit(0)), F.col("Registered")).alias("Turnout"),
    )


# Relative standard deviation of the distinct-count sketch. At 0.005 the
# sketch has 2^16 registers per county, so a 2% error is about five
# standard deviations away.
APPROX_RSD = 0.005


def approx_returned_voters_by_county(geo_classified: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct returned voters per county, from a HyperLogLog++ sketch per county."""
    rows = geo_classified.where(
        F.col("Returned") & F.col("CountyName").isNotNull() & F.col("IDENTIFICATION_NUMBER").isNotNull()
    )
    return rows.groupBy("CountyName").agg(
        F.approx_count_distinct("IDENTIFICATION_NUMBER", rsd).cast("double").alias("ReturnedVoters")
    )


def turnout_by_district_lean(voters: DataFrame, classified: DataFrame) -> DataFrame:
    """Returned and outstanding ballots per district and party lean against registered voters.

    Registered voters are placed by the voter file's district, ballots by the
    ballot's district, both normalised to two digits; only (district, lean)
    pairs with registered voters appear.
    """
    district = R.normalize_district
    registered = (
        voters.select(district("CD").alias("CD"), R.party_lean().alias("Lean"))
        .where(F.col("CD").isNotNull())
        .groupBy("CD", "Lean")
        .agg(F.count(F.lit(1)).alias("Registered"))
    )
    ballots = (
        classified.select(district("CONG_CODE_VALUE").alias("CD"), "Lean", "Returned", "Outstanding")
        .where(F.col("CD").isNotNull())
        .groupBy("CD", "Lean")
        .agg(
            F.count(F.when(F.col("Returned"), 1)).alias("Voted"),
            F.count(F.when(F.col("Outstanding"), 1)).alias("Out"),
        )
    )
    return registered.join(ballots, ["CD", "Lean"], "left").select(
        "CD",
        "Lean",
        "Registered",
        F.coalesce("Voted", F.lit(0)).cast("long").alias("Voted"),
        F.coalesce("Out", F.lit(0)).cast("long").alias("Out"),
        R.share(F.coalesce("Voted", F.lit(0)), F.col("Registered")).alias("Turnout"),
        R.share(F.coalesce("Out", F.lit(0)), F.col("Registered")).alias("OutShare"),
    )


# Precincts listed per district in the chase list.
CHASE_LIST_SIZE = 10


def outstanding_chase_precincts(precincts: DataFrame, size: int = CHASE_LIST_SIZE) -> DataFrame:
    """Per district, the precinct cells with the most outstanding ballots, to direct ballot chasing.

    Cells are ranked within their normalised district by OutCount, then
    DemOutCount, both descending, then county and precinct name; only cells
    with outstanding ballots are listed. The ranking runs over the precinct
    table, which is bounded by the geography.
    """
    cells = precincts.withColumn("District", R.normalize_district("CD")).where(
        F.col("District").isNotNull() & (F.col("OutCount") > 0)
    )
    w = Window.partitionBy("District").orderBy(
        F.col("OutCount").desc(),
        F.col("DemOutCount").desc(),
        F.col("CountyName").asc_nulls_last(),
        F.col("PrecinctName").asc_nulls_last(),
        F.col("CD").asc_nulls_last(),
    )
    return (
        cells.withColumn("Rank", F.row_number().over(w))
        .where(F.col("Rank") <= size)
        .select(
            "District", "Rank", "CountyName", "PrecinctName", "CD", "OutCount", "DemOutCount", "RepOutCount",
            "UnknownOutCount",
        )
    )
