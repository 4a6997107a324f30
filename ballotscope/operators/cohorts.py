"""The race comparison: this cycle's returned electorate against past cycles
and the registered voters.

Five cohorts are stacked: NOW (this cycle's returned ballots), BASE (the
baseline cycle's early voters), EXTRA (a statewide-only comparison), SAME
(last cycle cut at the same distance from its election day) and REG (every
registered voter). The four member lists are unioned first and joined to
the voter file once, instead of one join per cohort. Districts are
normalised only here. All results after :func:`cohort_counts` are bounded
by cohorts x districts x races.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import ballots as B
from ballotscope.operators import joins as J
from ballotscope.operators.cycles import REGISTERED_KEY, REGISTERED_LABEL, Cycle

COHORTS = ("NOW", "BASE", "EXTRA", "SAME", "REG")
RACE_CODES = tuple(code for code, _ in R.RACE_NAMES)
RACE_COLUMNS = tuple(name for _, name in R.RACE_NAMES)
STATEWIDE = "statewide"


def same_point(election_day: dt.date, prior_election_day: dt.date, as_of: dt.date) -> tuple[int, dt.date]:
    """Days to the election counted from the run day (the file runs through
    yesterday, hence the +1; negative after the election) and the matching
    cutoff date in the prior cycle."""
    days_out = (election_day - as_of).days + 1
    return days_out, prior_election_day - dt.timedelta(days=days_out)


def prior_returned(prior: DataFrame) -> DataFrame:
    """The prior cycle's kept returned ballots: live rows, one per voter, returned."""
    best = B.best_ballot(B.live_ballots(prior, None))
    return best.where(R.is_returned())


def same_point_cut(
    prior: DataFrame, election_day: dt.date, prior_election_day: dt.date, as_of: dt.date
) -> DataFrame:
    """Last cycle's kept returned ballots received on or before the same-point cutoff.

    The cut follows the choice of the kept ballot: a voter whose kept ballot is
    late is dropped even if another of their rows was early enough.
    """
    days_out, cutoff = same_point(election_day, prior_election_day, as_of)
    return (
        prior_returned(prior)
        .where(F.to_date("BALLOT_RECEIPT_DATE") <= F.lit(cutoff))
        .select(
            "IDENTIFICATION_NUMBER",
            "CONG_CODE_VALUE",
            "BALLOT_STATUS",
            "BALLOT_RECEIPT_DATE",
            F.lit(days_out).cast("int").alias("DaysOut"),
            F.lit(cutoff).cast("date").alias("Cutoff"),
        )
    )


def early_voters(history: DataFrame) -> DataFrame:
    """History rows that record an early vote. Repeats are kept."""
    return history.where(R.is_early_vote("ABSENTEE"))


def voter_races(voters: DataFrame) -> DataFrame:
    """Voter id and race group of every voter-file row."""
    return voters.select("StateFileID", R.race_bucket("CodedRaceName").alias("Race"))


def attach_race(members: DataFrame, voters: DataFrame) -> DataFrame:
    """Each cohort member with the race group of every matching voter row, 'X' when none."""
    races = voter_races(voters)
    joined = J.left_join_spread_hot_keys(members, "IDENTIFICATION_NUMBER", races, "StateFileID")
    return joined.drop("StateFileID").withColumn("Race", F.coalesce(F.col("Race"), F.lit(R.UNMATCHED_RACE)))


def _members(df: DataFrame, tag: str, cd: Column) -> DataFrame:
    return df.select(F.lit(tag).alias("Cycle"), cd.cast("string").alias("CD"), "IDENTIFICATION_NUMBER")


def now_members_from_matched(matched: DataFrame) -> DataFrame:
    """NOW members as (Cycle, CD, Race) from kept ballots already joined to the voter file.

    Each returned row of the join is one member with its voter's race, and an
    unmatched ballot is one member with race 'X', exactly as a fresh join of
    the returned ballots would give.
    """
    race = F.when(F.col("StateFileID").isNull(), F.lit(R.UNMATCHED_RACE)).otherwise(R.race_bucket("CodedRaceName"))
    return matched.where(F.col("Returned")).select(
        F.lit("NOW").alias("Cycle"), F.col("CONG_CODE_VALUE").alias("CD"), race.alias("Race")
    )


def early_members(
    now_returned: DataFrame | None,
    base_history: DataFrame | None,
    extra_history: DataFrame | None,
    same_cut: DataFrame | None,
) -> list[DataFrame]:
    """Members (Cycle, CD, IDENTIFICATION_NUMBER) of each early-voting cohort that has a source; EXTRA has no districts."""
    parts = []
    if now_returned is not None:
        parts.append(_members(now_returned, "NOW", F.col("CONG_CODE_VALUE")))
    if base_history is not None:
        parts.append(_members(early_voters(base_history), "BASE", F.col("CONG_CODE_VALUE")))
    if extra_history is not None:
        parts.append(_members(early_voters(extra_history), "EXTRA", F.lit(None)))
    if same_cut is not None:
        parts.append(_members(same_cut, "SAME", F.col("CONG_CODE_VALUE")))
    return parts


def stack_cohorts(
    now_returned: DataFrame | None,
    base_history: DataFrame | None,
    extra_history: DataFrame | None,
    same_cut: DataFrame | None,
    voters: DataFrame,
    now_raced: DataFrame | None = None,
) -> DataFrame:
    """Every cohort member as (Cycle, CD, Race), districts normalised, nothing deduplicated.

    Cohorts without a configured source contribute no members. ``now_raced``
    gives NOW members already matched to the voter file (see
    :func:`now_members_from_matched`), in place of ``now_returned``.
    """
    parts = early_members(now_returned if now_raced is None else None, base_history, extra_history, same_cut)
    raced = now_raced
    if parts:
        members = reduce(DataFrame.unionByName, parts)
        joined = attach_race(members, voters).select("Cycle", "CD", "Race")
        raced = joined if raced is None else raced.unionByName(joined)
    registered = voters.select(F.lit("REG").alias("Cycle"), F.col("CD"), R.race_bucket("CodedRaceName").alias("Race"))
    return raced.unionByName(registered).select("Cycle", R.normalize_district("CD").alias("CD"), "Race")


def cohort_counts(stacked: DataFrame) -> DataFrame:
    """Members per (Cycle, CD, Race); a NULL district is its own group."""
    return stacked.groupBy("Cycle", "CD", "Race").agg(F.count(F.lit(1)).alias("Voters"))


def _race_sums() -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(F.col("Race") == code, F.col("Voters"))), F.lit(0)).cast("long").alias(name)
        for code, name in R.RACE_NAMES
    ]


def cohort_statewide(counts: DataFrame) -> DataFrame:
    """Race counts of each cohort over every district, NULL included: five rows, zero-filled."""
    spark = counts.sparkSession
    tags = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in COHORTS])).alias("Cycle"))
    per_cohort = counts.groupBy("Cycle").agg(*_race_sums())
    return tags.join(per_cohort, "Cycle", "left").select(
        "Cycle", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in RACE_COLUMNS]
    )


def cohort_district_pivot(counts: DataFrame) -> DataFrame:
    """Race counts per (cohort, district) for districted cohorts, zero-filled; EXTRA has none."""
    return (
        counts.where(F.col("CD").isNotNull() & (F.col("Cycle") != "EXTRA"))
        .groupBy("Cycle", "CD")
        .agg(*_race_sums())
    )


def cycle_keys(cycle: Cycle) -> dict[str, tuple[str | None, str | None]]:
    """Published key and label of each cohort tag."""
    return {
        "NOW": (cycle.current_key, cycle.page_label),
        "BASE": (cycle.base_key, cycle.base_label),
        "EXTRA": (cycle.extra_key, cycle.extra_label),
        "SAME": (cycle.same_key, cycle.same_label),
        "REG": (REGISTERED_KEY, REGISTERED_LABEL),
    }


def _lookup(pairs: dict[str, str | None], key: Column) -> Column:
    flat = [F.lit(x).cast("string") for kv in pairs.items() for x in kv]
    return F.create_map(*flat)[key]


def cycle_key(cycle: Cycle, tag: Column) -> Column:
    return _lookup({t: k for t, (k, _) in cycle_keys(cycle).items()}, tag)


def cycle_label(cycle: Cycle, tag: Column) -> Column:
    return _lookup({t: lab for t, (_, lab) in cycle_keys(cycle).items()}, tag)


def decode_labels(counts: DataFrame, cycle: Cycle) -> DataFrame:
    """Cohort tags and race codes replaced by published cycle keys, labels and race names."""
    return counts.select(
        cycle_key(cycle, F.col("Cycle")).alias("CycleKey"),
        cycle_label(cycle, F.col("Cycle")).alias("Label"),
        "CD",
        R.race_name("Race").alias("RaceName"),
        "Voters",
    )


def _race_map(prefix: str = "") -> Column:
    return F.create_map(*[x for name in RACE_COLUMNS for x in (F.lit(name), F.col(prefix + name))])


def cohort_document(
    statewide: DataFrame, districts: DataFrame, cycle: Cycle, as_of: dt.date
) -> DataFrame:
    """The race report as one document row.

    ``cycles`` maps each published cycle key to its label, statewide race
    counts and per-district race counts; the same-point cycle also carries
    its cutoff date (``through``) and ``days_out``.
    """
    days_out, cutoff = (None, None)
    if cycle.same_election_day is not None:
        days_out, cutoff = same_point(cycle.election_day, cycle.same_election_day, as_of)
    per_district = districts.groupBy("Cycle").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("CD"), _race_map()))).alias("districts")
    )
    empty = F.create_map().cast("map<string,map<string,bigint>>")
    is_same = F.col("Cycle") == "SAME"
    entries = statewide.join(per_district, "Cycle", "left").select(
        F.struct(
            cycle_key(cycle, F.col("Cycle")).alias("key"),
            F.struct(
                cycle_label(cycle, F.col("Cycle")).alias("label"),
                _race_map().alias("statewide"),
                F.coalesce(F.col("districts"), empty).alias("districts"),
                F.when(is_same, F.lit(cutoff.isoformat() if cutoff else None)).cast("string").alias("through"),
                F.when(is_same, F.lit(days_out)).cast("int").alias("days_out"),
            ).alias("value"),
        ).alias("entry")
    ).where(F.col("entry.key").isNotNull())
    targets = F.array(*[F.lit(t) for t in cycle.targets]).cast("array<string>")
    return entries.agg(F.map_from_entries(F.collect_list("entry")).alias("cycles")).select(
        F.lit(cycle.current_key).alias("current"),
        F.lit(cycle.base_key).cast("string").alias("baseline"),
        F.lit(cycle.extra_key).cast("string").alias("statewide_extra"),
        F.lit(cycle.same_key).cast("string").alias("sameday"),
        targets.alias("targets"),
        "cycles",
    )


def race_report_rows(statewide: DataFrame, districts: DataFrame, cycle: Cycle) -> DataFrame:
    """The race document flattened: one row per (CycleKey, Area, RaceName), zero-filled."""
    stack = [(F.lit(name), F.col(name)) for name in RACE_COLUMNS]

    def flat(df: DataFrame, area: Column) -> DataFrame:
        return df.select(
            cycle_key(cycle, F.col("Cycle")).alias("CycleKey"),
            area.alias("Area"),
            F.explode(F.array(*[F.struct(n.alias("RaceName"), v.alias("Voters")) for n, v in stack])).alias("_r"),
        ).select("CycleKey", "Area", "_r.RaceName", "_r.Voters")

    return flat(statewide, F.lit(STATEWIDE)).unionByName(flat(districts, F.col("CD"))).where(
        F.col("CycleKey").isNotNull()
    )


def _with_areas(counts: DataFrame, by: tuple[str, ...], aggs: list[Column]) -> DataFrame:
    """Aggregates statewide (every district) and per non-NULL district, as one Area column."""
    areas = F.array_compact(F.array(F.lit(STATEWIDE), F.col("CD")))
    return counts.withColumn("Area", F.explode(areas)).groupBy("Area", *by).agg(*aggs)


def race_shares(counts: DataFrame) -> DataFrame:
    """Share of each race group in a cohort's matched members, statewide and per district."""
    matched = counts.where(F.col("Race") != R.UNMATCHED_RACE)
    rows = _with_areas(matched, ("Cycle", "Race"), [F.sum("Voters").cast("long").alias("Voters")])
    w = Window.partitionBy("Cycle", "Area")
    return rows.select("Cycle", "Area", "Race", "Voters", R.share(F.col("Voters"), F.sum("Voters").over(w)).alias("Share"))


def _cohort_sum(tag: str, name: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("Cycle") == tag, F.col("Voters"))), F.lit(0)).cast("long").alias(name)


def sameday_pace(counts: DataFrame) -> DataFrame:
    """This cycle's returned members against last cycle's at the same point, by area."""
    sub = counts.where(F.col("Cycle").isin("NOW", "SAME"))
    rows = _with_areas(sub, (), [_cohort_sum("NOW", "NowVoters"), _cohort_sum("SAME", "SameVoters")])
    return rows.select(
        "Area",
        "NowVoters",
        "SameVoters",
        (F.col("NowVoters") - F.col("SameVoters")).alias("Difference"),
        R.share("NowVoters", "SameVoters").alias("Ratio"),
    )


def baseline_comparison(counts: DataFrame) -> DataFrame:
    """This cycle's returned electorate against the baseline's early vote, by area and race.

    Shares are of the cohort's matched members in the area; unmatched rows
    are listed with no share.
    """
    sub = counts.where(F.col("Cycle").isin("NOW", "BASE"))
    rows = _with_areas(sub, ("Race",), [_cohort_sum("NOW", "NowVoters"), _cohort_sum("BASE", "BaseVoters")])
    w = Window.partitionBy("Area")
    matched = F.col("Race") != R.UNMATCHED_RACE

    def share_of(c: str) -> Column:
        denom = F.sum(F.when(matched, F.col(c))).over(w)
        return F.when(matched, R.share(F.col(c), denom))

    return rows.select(
        "Area", "Race", "NowVoters", "BaseVoters", share_of("NowVoters").alias("NowShare"), share_of("BaseVoters").alias("BaseShare")
    )


def turnout_by_district_race(counts: DataFrame) -> DataFrame:
    """Returned members as a share of registered voters per district and race group."""
    sub = counts.where(F.col("CD").isNotNull() & F.col("Race").isin(*RACE_CODES[:5]) & F.col("Cycle").isin("NOW", "REG"))
    per = sub.groupBy("CD", "Race").agg(_cohort_sum("REG", "Registered"), _cohort_sum("NOW", "Voted"))
    return per.where(F.col("Registered") > 0).select(
        "CD", "Race", "Registered", "Voted", R.share("Voted", "Registered").alias("Turnout")
    )


# Lowest age of each band; younger and implausibly old voters are of unknown age.
AGE_BANDS = ((65, "65+"), (45, "45-64"), (30, "30-44"), (18, "18-29"))
OLDEST_AGE = 110
UNKNOWN_AGE = "Unknown"


def birth_years(births: DataFrame) -> DataFrame:
    """The birth year of each voter id, left out where the extract gives none or several."""
    years = births.groupBy("StateFileID").agg(F.min("BirthYear").alias("BirthYear"), F.max("BirthYear").alias("_last"))
    return years.where(F.col("BirthYear") == F.col("_last")).drop("_last")


def age_band(age: Column) -> Column:
    """Age band of an age in years."""
    band = F.when(age > OLDEST_AGE, UNKNOWN_AGE)
    for lowest, name in AGE_BANDS:
        band = band.when(age >= lowest, name)
    return band.otherwise(UNKNOWN_AGE)


def returns_by_age_band(members: DataFrame, births: DataFrame, years: dict[str, int]) -> DataFrame:
    """Early voters per cohort, area and age band, with each known band's share of all known ages.

    ``members`` come from :func:`early_members`; ``years`` gives the election
    year of each cohort. Repeated members count each time.
    """
    age = _lookup(years, F.col("Cycle")).cast("int") - F.col("BirthYear")
    aged = members.join(birth_years(births), F.col("IDENTIFICATION_NUMBER") == F.col("StateFileID"), "left")
    counts = aged.groupBy("Cycle", R.normalize_district("CD").alias("CD"), age_band(age).alias("AgeBand")).agg(F.count("*").alias("Voters"))
    rows = _with_areas(counts, ("Cycle", "AgeBand"), [F.sum("Voters").alias("Voters")])
    known = F.when(F.col("AgeBand") != UNKNOWN_AGE, F.col("Voters"))
    total = F.sum(known).over(Window.partitionBy("Cycle", "Area"))
    return rows.select("Cycle", "Area", "AgeBand", "Voters", R.share(known, total).alias("Share"))
