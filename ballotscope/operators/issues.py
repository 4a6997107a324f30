"""Reports on when ballots were issued, and on places that the source systems record unreliably.

Every report is counted down to its groups before anything else happens, so
what follows the count is bounded by the calendar and the geography.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R


def with_issue_date(rows: DataFrame, issues: DataFrame, election: str, latest: Column) -> DataFrame:
    """Add IssueDate: the last day up to ``latest`` on which the voter was issued a ballot in ``election``.

    Issues are first reduced to each voter's distinct days, so repeats change
    nothing and no voter brings more rows than one.
    """
    own = issues.where(F.col("ELECTION_NAME") == F.lit(election))
    days = own.groupBy(F.col("IDENTIFICATION_NUMBER").alias("_id")).agg(F.collect_set("ISSUE_DATE").alias("_days"))
    paired = rows.withColumn("_latest", latest).join(days, F.col("IDENTIFICATION_NUMBER") == F.col("_id"), "left")
    return paired.withColumn("IssueDate", F.expr("array_max(filter(_days, d -> d <= _latest))")).drop("_id", "_days", "_latest")


def outstanding_by_days_issued(cells: DataFrame, issues: DataFrame, election: str, as_of: dt.date) -> DataFrame:
    """Outstanding ballots per county by days since they were issued, NULL when that is not known."""
    out = with_issue_date(cells.where("Outstanding"), issues, election, F.lit(as_of))
    leans = [F.count_if(F.col("Lean") == lean).alias(f"{lean}OutCount") for lean in R.LEANS]
    return out.groupBy("CountyName", F.datediff(F.lit(as_of), "IssueDate").alias("DaysIssued")).agg(F.count("*").alias("OutCount"), *leans)


def mail_return_times(cells: DataFrame, issues: DataFrame, election: str) -> DataFrame:
    """Received mail ballots per county, with the median and 90th percentile of the days from issue to receipt."""
    received = F.to_date("BALLOT_RECEIPT_DATE")
    mail = cells.where(received.isNotNull() & F.col("StatusRank").isin(*R.MAIL_RANKS))
    timed = with_issue_date(mail, issues, election, received)
    counts = timed.groupBy("CountyName", F.datediff(received, "IssueDate").alias("Days")).agg(F.count("*").alias("n"))
    known = F.when(F.col("Days").isNotNull(), F.col("n"))
    county = Window.partitionBy("CountyName")
    ranked = counts.withColumns(
        {"total": F.sum(known).over(county), "up_to": F.sum(known).over(county.orderBy(F.col("Days").asc_nulls_first()))}
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("Days")))

    return ranked.groupBy("CountyName").agg(
        F.sum("n").alias("MailReturned"),
        F.coalesce(F.sum(known), F.lit(0)).alias("TimedBallots"),
        percentile(50).alias("MedianDays"),
        percentile(90).alias("P90Days"),
    )


def mail_return_curve(best: DataFrame, issues: DataFrame, election: str, last_day: dt.date) -> DataFrame:
    """Share of mail ballots back within each number of days since issue, up to ``last_day``.

    Ballots still out count for as long as they have been watched and no
    longer, so recent issues don't make returns look slow. Each day's chance
    to come back is multiplied up over the days, of which the calendar allows few.
    """
    received, mail = F.to_date("BALLOT_RECEIPT_DATE"), F.col("StatusRank").isin(*R.MAIL_RANKS)
    back = F.coalesce(mail & (received <= F.lit(last_day)), F.lit(False))
    out = (mail & (received > F.lit(last_day))) | ((F.col("StatusRank") != R.IN_PERSON_RANK) & R.is_outstanding())
    watched = best.withColumns({"Back": back, "End": F.when(back, received).otherwise(F.lit(last_day))}).where(back | out)
    timed = with_issue_date(watched, issues, election, F.col("End")).where("IssueDate IS NOT NULL")
    counts = timed.groupBy(F.datediff("End", "IssueDate").alias("Days")).agg(F.count("*").alias("n"), F.count_if("Back").alias("Returned"))
    at_risk = counts.withColumn("AtRisk", F.sum("n").over(Window.orderBy(F.desc("Days"))))
    stays = F.product(1 - F.col("Returned") / F.col("AtRisk")).over(Window.orderBy("Days"))
    return at_risk.select("Days", "AtRisk", "Returned", (1 - stays).alias("ReturnedShare"))


def _most_common(value: str) -> Column:
    """The non-NULL ``value`` with the largest count n and that count; ties go to the smallest."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("n")).alias("less"), F.col(value).alias("value"))))


def precinct_districts(cells: DataFrame) -> DataFrame:
    """The district that most ballots of each precinct name, and how many ballots stray from it."""
    placed = cells.where(F.col("CountyName").isNotNull() & F.col("PrecinctName").isNotNull())
    counts = placed.groupBy("CountyName", "PrecinctName", R.normalize_district("CD").alias("District")).agg(F.count("*").alias("n"))
    best = counts.groupBy("CountyName", "PrecinctName").agg(_most_common("District").alias("best"), F.sum("n").alias("Ballots"))
    stray = F.col("Ballots") + F.coalesce("best.less", F.lit(0))
    return best.select("CountyName", "PrecinctName", F.col("best.value").alias("District"), "Ballots", stray.alias("StrayBallots"))


def suggest_localities(matched: DataFrame, localities: DataFrame) -> DataFrame:
    """For each ballot locality without a county in the crosswalk, the county most of its voters live in."""
    named = matched.where(F.col("LOCALITY_NAME").isNotNull())
    counts = named.groupBy(R.fold("LOCALITY_NAME").alias("Locality"), "CountyName").agg(F.count("*").alias("n"))
    mapped = localities.where(F.col("CountyName").isNotNull()).select(R.fold("LOCALITYNAME").alias("Locality"))
    best = counts.join(mapped, "Locality", "left_anti").groupBy("Locality").agg(
        F.sum("n").alias("Ballots"),
        F.coalesce(F.sum(F.when(F.col("CountyName").isNotNull(), F.col("n"))), F.lit(0)).alias("MatchedBallots"),
        _most_common("CountyName").alias("best"),
    )
    share = R.share(-F.col("best.less"), "MatchedBallots")
    return best.select("Locality", "Ballots", "MatchedBallots", F.col("best.value").alias("SuggestedCounty"), share.alias("Share"))
