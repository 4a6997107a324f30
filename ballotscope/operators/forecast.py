"""Forecasts of returned ballots, final and of the latest days, and days on which a county's returns look wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import cohorts as C
from ballotscope.operators import joins as J
from ballotscope.operators import snapshots as SN
from ballotscope.operators import voters as V

# A day's share of the state is compared with those of so many days before it.
WINDOW_DAYS = 14
FEWEST_DAYS = 7
# A county's day is unusual beyond so many usual deviations and so many ballots.
DEVIATIONS = 5
FEWEST_BALLOTS = 10

# Ballots are taken to be loaded within so many days of their receipt; what comes later is not estimated.
LONGEST_DELAY = 21


def returns_by_morning(live_ranked: DataFrame, voters: DataFrame, localities: DataFrame, mornings: list[dt.date]) -> DataFrame:
    """Returned ballots per county as each of ``mornings`` saw them (AsOf), and in the end (AsOf NULL)."""
    versions = SN.kept_versions(live_ranked, min(mornings), dt.date.max)
    seen = F.filter(F.array(*map(F.lit, mornings)), lambda day: (day >= F.col("FromDay")) & F.coalesce(day < F.col("ToDay"), F.lit(True)))
    last = F.when(F.col("ToDay").isNull(), F.array(F.lit(None).cast("date"))).otherwise(F.array().cast("array<date>"))
    returned = versions.where(R.is_returned()).withColumn("AsOf", F.explode(F.concat(seen, last)))
    v = voters.select("StateFileID", *V.VOTER_COLUMNS)
    cells = V.geography(J.left_join_spread_hot_keys(returned, "IDENTIFICATION_NUMBER", v, "StateFileID"), localities)
    return cells.groupBy("AsOf", "CountyName").agg(F.count("*").alias("n"))


def shares_by_same_point(prior_returned: DataFrame, election_day: dt.date, prior_election_day: dt.date, mornings: list[dt.date]) -> dict[dt.date, float]:
    """Share of last cycle's returns that had come in at the same distance from its election day as each morning."""
    received = F.to_date("BALLOT_RECEIPT_DATE")
    cutoffs = [C.same_point(election_day, prior_election_day, day)[1] for day in mornings]
    counts = prior_returned.agg(F.count("*"), *[F.count_if(received <= F.lit(cutoff)) for cutoff in cutoffs]).first()
    return {day: n / counts[0] if counts[0] else 0.0 for day, n in zip(mornings, counts[1:], strict=True)}


def forecast_final_returns(returns: DataFrame, shares: dict[dt.date, float], voters: DataFrame, localities: DataFrame) -> DataFrame:
    """Per morning and county: ballots returned so far, the forecast of the final number, and that number.

    The returns so far are scaled up by the share that last cycle had at the
    same point; where it had none, they are the forecast. ``returns`` comes
    from :func:`returns_by_morning`; only its NULL morning enters Final alone.
    """
    named = voters.select("CountyName").unionByName(localities.select("CountyName")).where("CountyName is not null").distinct()
    counties = named.withColumn("AsOf", F.explode(F.array(*map(F.lit, shares))))
    so_far = returns.where("AsOf is not null").withColumnRenamed("n", "SoFar")
    final = returns.where("AsOf is null").select("CountyName", F.col("n").alias("Final"))
    factor = F.create_map(*[F.lit(x) for day, share in shares.items() for x in (day, 1 / share if share else 1.0)])
    joined = counties.join(so_far, ["AsOf", "CountyName"], "left").join(final, "CountyName", "left").fillna(0, ["SoFar", "Final"])
    return joined.select("AsOf", "CountyName", "SoFar", (F.col("SoFar") * factor[F.col("AsOf")]).alias("Forecast"), "Final")


def returns_by_load(live_ranked: DataFrame, first_day: dt.date) -> DataFrame:
    """By how much each morning's load (AsOf) changed the returned ballots of each ReceiptDate.

    A voter's ballot counts from the morning it is loaded until a better one
    replaces it. ``first_day`` takes in everything loaded before. A receipt
    dated after its own load counts from the morning after the receipt.
    """
    received = F.to_date("BALLOT_RECEIPT_DATE")
    versions = SN.kept_versions(live_ranked, first_day, dt.date.max).where(R.is_returned())
    moves = F.array(
        F.struct(F.col("FromDay").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("ToDay").alias("day"), F.lit(-1).alias("sign")),
    )
    moved = versions.select(received.alias("ReceiptDate"), F.inline(moves)).where("day is not null")
    morning = F.greatest("day", F.date_add("ReceiptDate", 1)).alias("AsOf")
    return moved.groupBy("ReceiptDate", morning).agg(F.sum("sign").alias("n"))


def nowcast_daily_returns(loads: DataFrame, first_day: dt.date, mornings: list[dt.date], days: int) -> DataFrame:
    """Per morning, the returns of each of the last ``days`` days so far, as estimated in full, and in the end.

    How much the returns of a day grow from one morning to the next, by the
    days since receipt, is taken from all receipt dates since ``first_day``
    as known on that morning; the growth still to come multiplies the returns
    so far. No later load enters an estimate. ``loads`` comes from
    :func:`returns_by_load`; everything after it is bounded by the calendar.
    """
    start = min(first_day, min(mornings) - dt.timedelta(days=days))
    dates = loads.sparkSession.range((max(mornings) - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("ReceiptDate"))
    grid = dates.select("ReceiptDate", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_DELAY))).alias("Age"))
    grid = grid.withColumn("AsOf", F.date_add("ReceiptDate", F.col("Age"))).where(F.col("AsOf") <= F.lit(max(mornings)))
    final = loads.groupBy("ReceiptDate").agg(F.sum("n").alias("Final"))
    counts = grid.join(loads, ["ReceiptDate", "AsOf"], "left").join(final, "ReceiptDate", "left").fillna(0, ["n", "Final"])

    by_date = Window.partitionBy("ReceiptDate").orderBy("AsOf")
    so_far = counts.withColumn("SoFar", F.sum("n").over(by_date)).withColumn("Before", F.col("SoFar") - F.col("n"))
    known = Window.partitionBy("Age").orderBy("AsOf")
    growth = F.try_divide(F.sum("SoFar").over(known), F.sum("Before").over(known))
    grown = so_far.withColumn("Growth", F.when(F.col("Age") > 1, growth))
    older = Window.partitionBy("AsOf").orderBy(F.desc("Age")).rowsBetween(Window.unboundedPreceding, -1)
    to_come = F.coalesce(F.product("Growth").over(older), F.lit(1.0))
    estimated = grown.withColumn("Estimate", F.col("SoFar") * to_come)
    asked = F.col("AsOf").between(min(mornings), max(mornings)) & (F.col("Age") <= days)
    return estimated.where(asked).select("AsOf", "ReceiptDate", "SoFar", "Estimate", "Final")


def _median(values: Column) -> Column:
    """Median of an array of doubles, the mean of the middle two if their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_return_days(by_county: DataFrame) -> DataFrame:
    """Days on which a county's share of the state's returns strays from its share of the two weeks before.

    ``by_county`` holds TotalReturned per CountyName and ReturnDate. Usual and
    deviation are medians, so a single wrong day does not hide the next. The
    state's days are bounded by the calendar; they are collected once, which
    gives each county a row for every day without joining all with all.
    """
    totals = by_county.groupBy("ReturnDate").agg(F.sum("TotalReturned").alias("n")).orderBy("ReturnDate").collect()
    kind = "array<struct<ReturnDate:date,StateReturned:bigint>>"
    days = F.array(*[F.struct(F.lit(r["ReturnDate"]), F.lit(r["n"])) for r in totals]).cast(kind)
    own = F.map_from_entries(F.collect_list(F.struct("ReturnDate", "TotalReturned")))
    counties = by_county.where("CountyName is not null").groupBy("CountyName").agg(own.alias("own"))
    rows = counties.select("CountyName", "own", F.inline(days)).select(
        "CountyName", "ReturnDate", "StateReturned", F.coalesce(F.col("own")[F.col("ReturnDate")], F.lit(0)).cast("long").alias("Returned")
    )
    rows = rows.withColumn("Share", R.share("Returned", "StateReturned"))
    before = Window.partitionBy("CountyName").orderBy(F.unix_date("ReturnDate")).rangeBetween(-WINDOW_DAYS, -1)
    seen = rows.withColumn("_shares", F.collect_list("Share").over(before))
    usual = seen.withColumn("UsualShare", F.when(F.size("_shares") >= FEWEST_DAYS, _median(F.col("_shares"))))
    strays = F.abs(F.col("Share") - F.col("UsualShare"))
    spread = _median(F.transform("_shares", lambda share: F.abs(share - F.col("UsualShare"))))
    many = F.abs(F.col("Returned") - F.col("UsualShare") * F.col("StateReturned")) >= FEWEST_BALLOTS
    unusual = F.coalesce((strays > DEVIATIONS * spread) & many, F.lit(False))
    return usual.select("CountyName", "ReturnDate", "Returned", "Share", "UsualShare", unusual.alias("Unusual"))
