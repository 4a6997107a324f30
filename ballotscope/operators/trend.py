"""The daily return series and its running totals.

Returned ballots are binned per calendar day (early receipts moved up to the
cycle start); only days before the run day count, since the run day is not
over. The day series has one row per calendar day, so the running totals
are a window over a table bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R

DAILY_COUNTS = (
    "TotalReturned",
    "InPersonTotal",
    "InPersonDem",
    "InPersonRep",
    "InPersonUnknown",
    "MailTotal",
    "MailDem",
    "MailRep",
    "MailUnknown",
)


def returned_before(rows: DataFrame, cycle_start: dt.date, as_of: dt.date) -> DataFrame:
    """Returned rows received before ``as_of``, with their ReturnDate bin."""
    received = F.to_date("BALLOT_RECEIPT_DATE")
    return rows.where(F.col("Returned") & (received < F.lit(as_of))).withColumn(
        "ReturnDate", R.return_date("BALLOT_RECEIPT_DATE", cycle_start)
    )


def _day_counts() -> list[Column]:
    method, lean = F.col("Method"), F.col("Lean")
    exprs = [F.count(F.lit(1)).alias("TotalReturned")]
    for m, prefix in ((R.METHOD_IN_PERSON, "InPerson"), (R.METHOD_MAIL, "Mail")):
        exprs.append(F.count(F.when(method == m, 1)).alias(f"{prefix}Total"))
        for name in R.LEANS:
            exprs.append(F.count(F.when((method == m) & (lean == name), 1)).alias(f"{prefix}{name}"))
    return exprs


def daily_returns(classified: DataFrame, cycle_start: dt.date, as_of: dt.date) -> DataFrame:
    """Returned ballots per return day, by voting method and party lean. Empty days have no row."""
    per_day = returned_before(classified, cycle_start, as_of).groupBy("ReturnDate").agg(*_day_counts())
    return per_day.select("ReturnDate", R.weekday_name("ReturnDate").alias("DayOfWeek"), *DAILY_COUNTS)


def _running(partition: tuple[str, ...], order: str) -> Window:
    w = Window.partitionBy(*partition) if partition else Window
    return w.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_returns(daily: DataFrame) -> DataFrame:
    """The daily series with a running total of each count, in date order."""
    w = _running((), "ReturnDate")
    return daily.withColumns({f"Cum{c}": F.sum(c).over(w).cast("long") for c in DAILY_COUNTS}).orderBy("ReturnDate")


def _short_counts() -> list[Column]:
    method = F.col("Method")
    return [
        F.count(F.lit(1)).alias("TotalReturned"),
        F.count(F.when(method == R.METHOD_IN_PERSON, 1)).alias("InPersonTotal"),
        F.count(F.when(method == R.METHOD_MAIL, 1)).alias("MailTotal"),
    ]


def _per_area_daily(rows: DataFrame, area: str, cycle_start: dt.date, as_of: dt.date) -> DataFrame:
    per_day = returned_before(rows, cycle_start, as_of).groupBy(area, "ReturnDate").agg(*_short_counts())
    return per_day.withColumn("CumTotalReturned", F.sum("TotalReturned").over(_running((area,), "ReturnDate")))


def daily_returns_by_county(geo_classified: DataFrame, cycle_start: dt.date, as_of: dt.date) -> DataFrame:
    """Returned ballots per (county, return day) with a running total per county.

    The counts are aggregated before the window, so each county's window
    holds at most one row per day.
    """
    return _per_area_daily(geo_classified, "CountyName", cycle_start, as_of).select(
        "CountyName", "ReturnDate", "TotalReturned", "InPersonTotal", "MailTotal", "CumTotalReturned"
    )


def daily_returns_by_district(classified: DataFrame, cycle_start: dt.date, as_of: dt.date) -> DataFrame:
    """Returned ballots per (raw district code, return day) with a running total per district."""
    rows = classified.withColumn("CD", F.col("CONG_CODE_VALUE"))
    return _per_area_daily(rows, "CD", cycle_start, as_of).select(
        "CD", "ReturnDate", "TotalReturned", "InPersonTotal", "MailTotal", "CumTotalReturned"
    )


def _returns_by_days_out(receipts: DataFrame, election_day: dt.date, horizon: int, name: str) -> DataFrame:
    """Receipts counted by days before election day, receipts earlier than the horizon at the horizon."""
    days_out = F.datediff(F.lit(election_day), F.to_date("BALLOT_RECEIPT_DATE"))
    return (
        receipts.select(days_out.alias("_k"))
        .where(F.col("_k") >= 0)
        .groupBy(F.least(F.col("_k"), F.lit(horizon)).alias("DaysOut"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def pace_curve(
    now_returned: DataFrame,
    prior_returned: DataFrame,
    election_day: dt.date,
    prior_election_day: dt.date,
    horizon: int,
) -> DataFrame:
    """Cumulative returns of both cycles at 0..``horizon`` days before their election days.

    A receipt ``k`` days out is counted at every distance ``d <= k``, so each
    curve is a suffix sum over a table of at most ``horizon + 1`` rows.
    """
    spark = now_returned.sparkSession
    frame = spark.range(0, horizon + 1).select(F.col("id").cast("int").alias("DaysOut"))
    now = _returns_by_days_out(now_returned, election_day, horizon, "_now")
    prior = _returns_by_days_out(prior_returned, prior_election_day, horizon, "_prior")
    w = Window.orderBy(F.col("DaysOut").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        frame.join(now, "DaysOut", "left")
        .join(prior, "DaysOut", "left")
        .select(
            "DaysOut",
            F.sum(F.coalesce("_now", F.lit(0))).over(w).cast("long").alias("NowReturned"),
            F.sum(F.coalesce("_prior", F.lit(0))).over(w).cast("long").alias("SameReturned"),
        )
        .orderBy("DaysOut")
    )
