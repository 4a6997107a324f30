"""Geographic reports: the precinct cells and their county, district and
statewide rollups.

The precinct cell (county x precinct x raw district) is aggregated once from
the ballot rows in one pass of conditional counts (partial aggregation
before the shuffle, so the hot county costs one row per cell per map task).
Everything else rolls up that small table. Rollups follow two rules for
NULL keys on purpose: county and district reports leave NULL keys out, the
statewide summary sums every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R

CELL_KEYS = ("CountyName", "PrecinctName", "CD")

# The fifteen published counts, in report order. The first thirteen are
# counted from ballot rows; the last two are totals of the leans.
COUNTED = (
    "TotalMatchedVoters",
    "DemVotedCount",
    "RepVotedCount",
    "UnknownVotedCount",
    "InPersonCount",
    "MailCount",
    "InPersonDem",
    "InPersonRep",
    "MailDem",
    "MailRep",
    "DemOutCount",
    "RepOutCount",
    "UnknownOutCount",
)
M15 = (*COUNTED, "VotedCount", "OutCount")


def cell_measures() -> list[Column]:
    """The thirteen counted measures as aggregate expressions over classified rows."""
    returned, out = F.col("Returned"), F.col("Outstanding")
    lean, method = F.col("Lean"), F.col("Method")
    in_person = method == R.METHOD_IN_PERSON
    mail = method == R.METHOD_MAIL

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    exprs = {
        "TotalMatchedVoters": F.count("VoterFileVANID"),
        "DemVotedCount": n(returned & (lean == "Dem")),
        "RepVotedCount": n(returned & (lean == "Rep")),
        "UnknownVotedCount": n(returned & (lean == "Unknown")),
        "InPersonCount": n(in_person),
        "MailCount": n(mail),
        "InPersonDem": n(in_person & (lean == "Dem")),
        "InPersonRep": n(in_person & (lean == "Rep")),
        "MailDem": n(mail & (lean == "Dem")),
        "MailRep": n(mail & (lean == "Rep")),
        "DemOutCount": n(out & (lean == "Dem")),
        "RepOutCount": n(out & (lean == "Rep")),
        "UnknownOutCount": n(out & (lean == "Unknown")),
    }
    return [exprs[name].alias(name) for name in COUNTED]


def with_totals(df: DataFrame) -> DataFrame:
    """Add VotedCount and OutCount, the sums of the three leans."""
    return df.withColumns(
        {
            "VotedCount": F.col("DemVotedCount") + F.col("RepVotedCount") + F.col("UnknownVotedCount"),
            "OutCount": F.col("DemOutCount") + F.col("RepOutCount") + F.col("UnknownOutCount"),
        }
    )


def precinct_summary(cells: DataFrame) -> DataFrame:
    """M15 per (CountyName, PrecinctName, CD) from classified, geography-resolved rows.

    NULL keys form their own cells; every cell with a row appears.
    """
    counted = cells.groupBy(*CELL_KEYS).agg(*cell_measures())
    return with_totals(counted).select(*CELL_KEYS, *M15)


def order_cells(precincts: DataFrame) -> DataFrame:
    """Precinct report order: county, precinct, district ascending, NULLs first."""
    return precincts.orderBy(*[F.col(k).asc_nulls_first() for k in CELL_KEYS])


def _sums(columns=M15) -> list[Column]:
    return [F.sum(c).cast("long").alias(c) for c in columns]


def _active(df: DataFrame) -> Column:
    return (F.col("VotedCount") + F.col("OutCount")) > 0


def county_rollup(precincts: DataFrame) -> DataFrame:
    """M15 per non-NULL county, in name order."""
    return (
        precincts.where(F.col("CountyName").isNotNull())
        .groupBy("CountyName")
        .agg(*_sums())
        .orderBy("CountyName")
    )


def _county_count() -> Column:
    active = (F.col("VotedCount") + F.col("OutCount")) > 0
    return F.count_distinct(F.when(active, F.col("CountyName"))).alias("CountyCount")


def active_county_count(precincts: DataFrame) -> DataFrame:
    """Per non-NULL district, the counties with any returned or outstanding ballot there."""
    return precincts.where(F.col("CD").isNotNull()).groupBy("CD").agg(_county_count())


def flag_targets(df: DataFrame, targets) -> DataFrame:
    """Mark the targeted districts (exact codes)."""
    targets = list(targets or [])
    flag = F.col("CD").isin(*targets) if targets else F.lit(False)
    return df.withColumn("Target", F.coalesce(flag, F.lit(False)))


def district_rollup(precincts: DataFrame, targets) -> DataFrame:
    """M15 per non-NULL raw district code, with its active county count and target flag.

    Nothing is suppressed, so district totals include cells the drill-down
    withholds. The county count is folded into the same aggregate.
    """
    rolled = precincts.where(F.col("CD").isNotNull()).groupBy("CD").agg(*_sums(), _county_count())
    return flag_targets(rolled, targets).orderBy("CD")


def _district_county(precincts: DataFrame) -> DataFrame:
    return (
        precincts.where(F.col("CD").isNotNull() & F.col("CountyName").isNotNull())
        .groupBy("CD", "CountyName")
        .agg(*_sums())
    )


def county_by_district(precincts: DataFrame, min_ballots: int) -> DataFrame:
    """M15 per (district, county), publishing only pairs with at least ``min_ballots`` ballots.

    No pair is exempt, targets and a county's largest cell included.
    """
    pairs = _district_county(precincts)
    return pairs.where((F.col("VotedCount") + F.col("OutCount")) >= F.lit(min_ballots)).orderBy("CD", "CountyName")


def suppressed_cells(precincts: DataFrame, min_ballots: int) -> DataFrame:
    """The (district, county) pairs that :func:`county_by_district` withholds."""
    pairs = _district_county(precincts)
    return pairs.where((F.col("VotedCount") + F.col("OutCount")) < F.lit(min_ballots)).select(
        "CD", "CountyName", "VotedCount", "OutCount", "TotalMatchedVoters"
    )


# No published precinct row has fewer ballots, unless its whole county has.
PROTECTED_BALLOTS = 10


def protected_precincts(precincts: DataFrame, least: int = PROTECTED_BALLOTS) -> DataFrame:
    """M15 per precinct, with those of too few ballots merged into one row per county.

    A merged row that still has fewer than ``least`` ballots takes in the next
    smallest precincts until it has enough, so no single voter can be worked
    out from the county's total. Windows run over one county's precincts.
    """
    whole = precincts.where(F.col("CountyName").isNotNull()).groupBy("CountyName", "PrecinctName").agg(*_sums())
    ballots = F.col("VotedCount") + F.col("OutCount")
    smallest_first = Window.partitionBy("CountyName").orderBy(ballots, F.col("PrecinctName").asc_nulls_first())
    before = F.coalesce(F.sum(ballots).over(smallest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    any_small = F.min(ballots).over(Window.partitionBy("CountyName")) < least
    marked = whole.withColumn("Merged", any_small & ((ballots < least) | (before < least)))
    name = F.when(~F.col("Merged"), F.col("PrecinctName"))
    return marked.groupBy("CountyName", name.alias("PrecinctName"), "Merged").agg(F.count("*").alias("Precincts"), *_sums())


def statewide_summary(precincts: DataFrame) -> DataFrame:
    """M15 over every cell (NULL keys included, 0 when empty), distinct counties and cell count."""
    return precincts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in M15],
        F.count_distinct("CountyName").alias("CountyCount"),
        F.count(F.lit(1)).alias("PrecinctCount"),
    )


def county_district_spans(precincts: DataFrame) -> DataFrame:
    """Counties whose active cells fall in more than one raw district code, and which ones.

    Every county with an active, districted cell appears; DistrictCount says
    how many districts it spans.
    """
    active = F.col("CountyName").isNotNull() & F.col("CD").isNotNull() & _active(precincts)
    return (
        precincts.where(active)
        .groupBy("CountyName")
        .agg(F.sort_array(F.collect_set("CD")).alias("Districts"))
        .select("CountyName", F.size("Districts").cast("long").alias("DistrictCount"), "Districts")
    )


def district_document(districts: DataFrame, by_county: DataFrame, targets, min_ballots: int) -> DataFrame:
    """The district report as one document: settings, the district list and the drill-down.

    Both lists are bounded by the geography (districts x counties), so each
    is gathered with one ordered ``collect_list``.
    """
    d_item = F.struct(*["CD", *M15, "CountyCount", "Target"])
    b_item = F.struct(*["CD", "CountyName", *M15])
    d_rows = districts.select(d_item.alias("d"), F.lit(None).cast(by_county.select(b_item).schema[0].dataType).alias("b"))
    b_rows = by_county.select(F.lit(None).cast(districts.select(d_item).schema[0].dataType).alias("d"), b_item.alias("b"))
    settings = F.array(*[F.lit(t) for t in (targets or [])]).cast("array<string>")
    return (
        d_rows.unionByName(b_rows)
        .agg(
            F.sort_array(F.collect_list("d")).alias("districts"),
            F.sort_array(F.collect_list("b")).alias("by_county"),
        )
        .select(settings.alias("targets"), F.lit(min_ballots).cast("int").alias("min_ballots"), "districts", "by_county")
    )
