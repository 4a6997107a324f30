"""Distinct voters of any span of days, from sketches kept per county and day.

A voter can return ballots in several elections, and more than one in each, so
daily counts don't add up to the voters of a month. Sketches do: they are sets
that can be united, whatever the span, without reading a ballot again. There
are as many as counties and days, however many ballots come in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import ballots as B
from ballotscope.operators import voters as V

# A sketch of 2^16 registers is off by 0.4% as a rule; small sets are counted almost exactly.
REGISTERS_LOG2 = 16
STATEWIDE = "Statewide"


def daily_voter_sketches(ballots: DataFrame, localities: DataFrame) -> DataFrame:
    """A sketch of the voters with a returned ballot, per crosswalk county and ReceiptDate, over all elections.

    Receipts dated after their own load are mistyped and left out, as are rows without a voter id.
    """
    day = F.to_date("BALLOT_RECEIPT_DATE")
    returned = B.with_status_rank(B.live_ballots(ballots, None)).where(R.is_returned() & (day <= F.to_date("LOADED_AT")))
    placed = V.with_crosswalk(returned.where("IDENTIFICATION_NUMBER is not null"), localities)
    sketch = F.hll_sketch_agg("IDENTIFICATION_NUMBER", F.lit(REGISTERS_LOG2)).alias("Voters")
    return placed.groupBy(F.col("_crosswalk_county").alias("CountyName"), day.alias("ReceiptDate")).agg(sketch)


def calendar_periods(day: Column) -> Column:
    """The month and the year of ``day``."""
    year = F.trunc(day, "year")
    month = F.struct(F.trunc(day, "month").alias("FirstDay"), F.last_day(day).alias("LastDay"))
    return F.array(month, F.struct(year.alias("FirstDay"), F.date_sub(F.add_months(year, 12), 1).alias("LastDay")))


def given_periods(day: Column, periods: list[tuple[dt.date, dt.date]]) -> Column:
    """Those of ``periods``, each a first and a last day, that hold ``day``."""
    spans = F.array(*[F.struct(F.lit(first).alias("FirstDay"), F.lit(last).alias("LastDay")) for first, last in periods])
    return F.filter(spans, lambda span: day.between(span["FirstDay"], span["LastDay"]))


def voters_by_period(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated distinct voters per period in each county and statewide; by default per month and year.

    Ballots whose locality has no county count statewide only.
    """
    day = F.col("ReceiptDate")
    spans = calendar_periods(day) if periods is None else given_periods(day, periods)
    areas = F.array_compact(F.array("CountyName", F.lit(STATEWIDE)))
    rows = sketches.select("Voters", F.explode(areas).alias("Area"), F.col("ReceiptDate")).select("Voters", "Area", F.inline(spans))
    united = F.hll_sketch_estimate(F.hll_union_agg("Voters"))
    return rows.groupBy("FirstDay", "LastDay", "Area").agg(united.alias("Voters"))
