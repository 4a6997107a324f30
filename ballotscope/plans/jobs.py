"""Runnable jobs: each takes a session and the folder of input tables.

Every function here reads the inputs from ``data_dir`` (``<name>.parquet``
per table), resolves the active election and its settings, and returns the
job's result as a DataFrame. Optional keyword arguments override the run
day, the election and report parameters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.functions import rules as R
from ballotscope.operators import ballots as B
from ballotscope.operators import cohorts as C
from ballotscope.operators import forecast as FC
from ballotscope.operators import geography as G
from ballotscope.operators import history as H
from ballotscope.operators import issues as I
from ballotscope.operators import periods as PD
from ballotscope.operators import snapshots as SN
from ballotscope.operators import trend as T
from ballotscope.operators import views as VW
from ballotscope.operators import voters as V
from ballotscope.plans import incremental as INC
from ballotscope.plans import publish as P
from ballotscope.plans.run import SOURCE, ReportRun, most_common_county
from ballotscope.sources.schemas import BALLOTS
from ballotscope.sources.sinks import read_records, replacing, write_records
from ballotscope.sources.storage import add_subfolder, committed_subfolders, dataset_folder, folder_name, snapshot
from ballotscope.sources.tables import Inputs, input_row_counts


def _run(
    spark: SparkSession,
    data_dir: str,
    election: str | None = None,
    as_of: dt.date | None = None,
    run_time: dt.datetime | None = None,
) -> ReportRun:
    return ReportRun(spark, data_dir, election=election, as_of=as_of, run_time=run_time)


# -- inputs -------------------------------------------------------------------


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from each input table with its declared schema."""
    return input_row_counts(Inputs(spark, data_dir))


def check_input_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key repeats in the voter file, the crosswalk and the cycle settings."""
    i = Inputs(spark, data_dir)
    return V.check_input_keys(i.voters, i.localities, i.cycles)


def ballots_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ballot list's load per election."""
    return B.ballots_loaded(Inputs(spark, data_dir).ballots)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and lateness per morning load."""
    return B.late_arrivals(Inputs(spark, data_dir).ballots)


# -- the election and its ballots ----------------------------------------------


def active_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active election; fails when the ballot list names none."""
    ballots = Inputs(spark, data_dir).ballots
    B.detect_election(ballots)
    return B.active_election(ballots)


def resolve_cycle(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_time: dt.datetime | None = None,
    source: str = SOURCE,
) -> DataFrame:
    """Publish the metadata row of the active election's cycle and return it; fails when it is not configured."""
    run = ReportRun(spark, data_dir, run_time=run_time, source=source)
    return P.publish_metadata(run, P.Published(_folder(spark, data_dir, folder)))


def live_ballots(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return _run(spark, data_dir, election).live


def best_ballot(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return _run(spark, data_dir, election).best


def returned_ballots(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return _run(spark, data_dir, election).now_returned


def outstanding_ballots(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return B.outstanding_ballots(_run(spark, data_dir, election).best)


def reissued_ballots(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return B.reissued_ballots(_run(spark, data_dir, election).live)


def stray_district_codes(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return B.stray_district_codes(_run(spark, data_dir, election).best)


# -- the voter file --------------------------------------------------------------


def party_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.party_lean_rows(Inputs(spark, data_dir).voters)


def race_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.race_bucket_rows(Inputs(spark, data_dir).voters)


def registered_by_county_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.registered_by_county_lean(Inputs(spark, data_dir).voters)


def match_voters(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    run = _run(spark, data_dir, election)
    return V.match_voters(run.best, run.inputs.voters)


def classify_ballots(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return V.classify_ballots(_run(spark, data_dir, election).matched)


def resolve_geography(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    run = _run(spark, data_dir, election)
    return V.resolve_geography(run.matched, run.inputs.localities)


def unmatched_ballots(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    run = _run(spark, data_dir, election)
    return V.unmatched_ballots(run.best, run.inputs.voters, run.inputs.localities)


# -- geographic reports -----------------------------------------------------------


def _precincts(run: ReportRun) -> DataFrame:
    return G.precinct_summary(run.cells)


def precinct_summary(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return G.order_cells(_precincts(_run(spark, data_dir, election)))


def county_rollup(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return G.county_rollup(_precincts(_run(spark, data_dir, election)))


def district_rollup(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    run = _run(spark, data_dir, election)
    return G.district_rollup(_precincts(run), run.cycle.targets)


def active_county_count(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return G.active_county_count(_precincts(_run(spark, data_dir, election)))


def county_by_district(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    run = _run(spark, data_dir, election)
    return G.county_by_district(_precincts(run), run.cycle.min_ballots)


def suppressed_cells(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    run = _run(spark, data_dir, election)
    return G.suppressed_cells(_precincts(run), run.cycle.min_ballots)


def statewide_summary(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return G.statewide_summary(_precincts(_run(spark, data_dir, election)))


def county_district_spans(spark: SparkSession, data_dir: str, election: str | None = None) -> DataFrame:
    return G.county_district_spans(_precincts(_run(spark, data_dir, election)))


# -- dashboard views and turnout ----------------------------------------------------


def county_drilldown(spark: SparkSession, data_dir: str, county: str | None = None) -> DataFrame:
    """Precinct rows of ``county``; by default the voter file's most common county."""
    run = _run(spark, data_dir)
    if county is None:
        county = most_common_county(run.inputs.voters)
    return VW.county_drilldown(_precincts(run), county)


def search_names(spark: SparkSession, data_dir: str, text: str = "wood") -> DataFrame:
    return VW.search_names(G.county_rollup(_precincts(_run(spark, data_dir))), text)


def with_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.with_total_row(G.county_rollup(_precincts(_run(spark, data_dir))))


def method_mix_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.method_mix_by_county(G.county_rollup(_precincts(_run(spark, data_dir))))


def turnout_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    registered = V.registered_by_county_lean(run.inputs.voters)
    return VW.turnout_by_county(registered, G.county_rollup(_precincts(run)))


def turnout_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return VW.turnout_by_precinct(run.inputs.voters, _precincts(run))


def approx_returned_voters_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.approx_returned_voters_by_county(_run(spark, data_dir).cells)


def turnout_by_district_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned and outstanding ballots per district and lean as shares of registered voters."""
    run = _run(spark, data_dir)
    return VW.turnout_by_district_lean(run.inputs.voters, run.matched)


def outstanding_chase_precincts(spark: SparkSession, data_dir: str, size: int = VW.CHASE_LIST_SIZE) -> DataFrame:
    """Per district, the precincts with the most ballots still out."""
    return VW.outstanding_chase_precincts(_precincts(_run(spark, data_dir)), size)


def outstanding_by_days_issued(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Outstanding ballots per county by days since issue, to follow up on old ones."""
    run = _run(spark, data_dir, as_of=as_of)
    return I.outstanding_by_days_issued(run.cells, run.inputs.table("ballot_issues"), run.election, run.as_of)


def mail_return_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that mail ballots take from issue to receipt, per county."""
    run = _run(spark, data_dir)
    return I.mail_return_times(run.cells, run.inputs.table("ballot_issues"), run.election)


def mail_return_curve(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of mail ballots back within each number of days since issue, to time reminders."""
    run = _run(spark, data_dir, as_of=as_of)
    return I.mail_return_curve(run.best, run.inputs.table("ballot_issues"), run.election, run.as_of - dt.timedelta(days=1))


def precinct_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each precinct's district by most of its ballots, and the ballots that stray from it."""
    return I.precinct_districts(_run(spark, data_dir).cells)


def suggest_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties suggested for the ballot localities that the crosswalk does not map."""
    run = _run(spark, data_dir)
    return I.suggest_localities(run.matched, run.inputs.localities)


# -- daily series -------------------------------------------------------------------


def daily_returns(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    run = _run(spark, data_dir, as_of=as_of)
    return T.daily_returns(run.matched, run.cycle.cycle_start, run.as_of).orderBy("ReturnDate")


def cumulative_returns(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    run = _run(spark, data_dir, as_of=as_of)
    return T.cumulative_returns(T.daily_returns(run.matched, run.cycle.cycle_start, run.as_of))


def daily_returns_by_county(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    run = _run(spark, data_dir, as_of=as_of)
    return T.daily_returns_by_county(run.cells, run.cycle.cycle_start, run.as_of)


def daily_returns_by_district(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    run = _run(spark, data_dir, as_of=as_of)
    return T.daily_returns_by_district(run.matched, run.cycle.cycle_start, run.as_of)


def unusual_return_days(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days on which a county's returns stray from its usual share of the state's."""
    run = _run(spark, data_dir, as_of=as_of)
    return FC.unusual_return_days(snapshot(T.daily_returns_by_county(run.cells, run.cycle.cycle_start, run.as_of)))


# Forecasts are made so many days before election day.
FORECAST_DAYS = (28, 21, 14, 7)


def forecast_final_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final returns per county, forecast in the four weeks before election day, beside what came in."""
    run = _run(spark, data_dir)
    c = run.cycle
    mornings = [c.election_day - dt.timedelta(days=n) for n in FORECAST_DAYS]
    prior = C.prior_returned(run.comparison_or_empty(c.same_source, "ballots_prior"))
    shares = FC.shares_by_same_point(prior, c.election_day, c.same_election_day or c.election_day, mornings)
    voters, localities = run.inputs.voters, run.inputs.localities
    returns = snapshot(FC.returns_by_morning(B.with_status_rank(run.live), voters, localities, mornings))
    return FC.forecast_final_returns(returns, shares, voters, localities)


# The latest days of the series are estimated on each of so many mornings up to election day.
NOWCAST_MORNINGS = 30
NOWCAST_DAYS = 7


def nowcast_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of the latest days, corrected on each morning for ballots received but not yet loaded."""
    run = _run(spark, data_dir)
    c = run.cycle
    mornings = [c.election_day - dt.timedelta(days=n) for n in range(NOWCAST_MORNINGS)]
    loads = snapshot(FC.returns_by_load(B.with_status_rank(run.live), c.cycle_start))
    return FC.nowcast_daily_returns(loads, c.cycle_start, mornings, NOWCAST_DAYS)


def pace_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative returns of this cycle and the last at equal days before election day."""
    run = _run(spark, data_dir)
    c = run.cycle
    prior = run.comparison_or_empty(c.same_source, "ballots_prior")
    horizon = (c.election_day - c.cycle_start).days
    prior_day = c.same_election_day or c.election_day
    return T.pace_curve(run.now_returned, C.prior_returned(prior), c.election_day, prior_day, horizon)


def backfill_daily_summaries(
    spark: SparkSession, data_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """The statewide summary as each morning's run from the cycle start to ``last_day`` (today) saw it."""
    run = _run(spark, data_dir, as_of=last_day)
    first = first_day or run.cycle.cycle_start
    live = B.with_status_rank(run.live)
    return SN.backfill_daily_summaries(live, run.inputs.voters, run.inputs.localities, first, run.as_of)


# -- cohorts --------------------------------------------------------------------------


def same_point_cut(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    run = _run(spark, data_dir, as_of=as_of)
    if run.same_cut is not None:
        return run.same_cut
    nothing = run.comparison_or_empty(None, "ballots_prior")
    return C.same_point_cut(nothing, run.cycle.election_day, run.cycle.election_day, run.as_of)


def early_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early votes of the baseline cycle named by the settings."""
    run = _run(spark, data_dir)
    return C.early_voters(run.comparison_or_empty(run.cycle.base_source, "history_base"))


def attach_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline cycle's early voters with their race group."""
    run = _run(spark, data_dir)
    members = C.early_voters(run.comparison_or_empty(run.cycle.base_source, "history_base"))
    return C.attach_race(members, run.inputs.voters).select("IDENTIFICATION_NUMBER", "CONG_CODE_VALUE", "Race")


def normalize_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw district code seen in the inputs with its two-digit district."""
    i = Inputs(spark, data_dir)
    codes = (
        i.ballots.select(F.col("CONG_CODE_VALUE").alias("RawCode"))
        .unionByName(i.ballots_prior.select(F.col("CONG_CODE_VALUE").alias("RawCode")))
        .unionByName(i.history_base.select(F.col("CONG_CODE_VALUE").alias("RawCode")))
        .unionByName(i.voters.select(F.col("CD").alias("RawCode")))
        .distinct()
    )
    return codes.select("RawCode", R.normalize_district("RawCode").alias("District"))


def stack_cohorts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return _run(spark, data_dir, as_of=as_of).stacked


def cohort_counts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return _run(spark, data_dir, as_of=as_of).cohort_counts


def cohort_statewide(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return C.cohort_statewide(_run(spark, data_dir, as_of=as_of).cohort_counts)


def cohort_district_pivot(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return C.cohort_district_pivot(_run(spark, data_dir, as_of=as_of).cohort_counts)


def decode_labels(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    run = _run(spark, data_dir, as_of=as_of)
    return C.decode_labels(run.cohort_counts, run.cycle)


def race_shares(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return C.race_shares(_run(spark, data_dir, as_of=as_of).cohort_counts)


def sameday_pace(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return C.sameday_pace(_run(spark, data_dir, as_of=as_of).cohort_counts)


def baseline_comparison(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return C.baseline_comparison(_run(spark, data_dir, as_of=as_of).cohort_counts)


def turnout_by_district_race(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return C.turnout_by_district_race(_run(spark, data_dir, as_of=as_of).cohort_counts)


def returns_by_age_band(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Early voters of this and past cycles by age band, statewide and per district."""
    run = _run(spark, data_dir, as_of=as_of)
    c = run.cycle
    base, extra = run.comparison(c.base_source, "history_base"), run.comparison(c.extra_source, "history_extra")
    members = reduce(DataFrame.unionByName, C.early_members(run.now_returned, base, extra, run.same_cut))
    return C.returns_by_age_band(members, run.inputs.table("voter_births"), c.election_years)


def participation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered voters per district by how they took part in this and three past cycles."""
    run = _run(spark, data_dir)
    c = run.cycle
    return H.participation_history(
        run.best,
        run.comparison_or_empty(c.base_source, "history_base"),
        run.comparison_or_empty(c.extra_source, "history_extra"),
        C.prior_returned(run.comparison_or_empty(c.same_source, "ballots_prior")),
        run.inputs.voters,
    )


# -- publishing -------------------------------------------------------------------------


def _folder(spark: SparkSession, data_dir: str, folder: str | None) -> str:
    return folder or dataset_folder(spark, data_dir, "reports")


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: dt.date | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Run the morning batch and list each written report with its number of records."""
    published = P.refresh(_run(spark, data_dir, as_of=as_of, run_time=run_time), _folder(spark, data_dir, folder))
    return published.record_counts(spark)


def geographic_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Publish precincts, counties, cds and summary; return the precinct report."""
    run = _run(spark, data_dir, as_of=as_of)
    precincts = P.publish_geographic(run, P.Published(_folder(spark, data_dir, folder)))
    return G.order_cells(precincts)


def daily_trend_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: dt.date | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Publish the daily series and then the metadata; return the daily series."""
    run = _run(spark, data_dir, as_of=as_of, run_time=run_time)
    return P.publish_trend(run, P.Published(_folder(spark, data_dir, folder))).orderBy("ReturnDate")


def race_report(
    spark: SparkSession, data_dir: str, folder: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Publish the race document (when a baseline is configured); return it flattened."""
    run = _run(spark, data_dir, as_of=as_of)
    published = P.Published(_folder(spark, data_dir, folder))
    if not run.cycle.has_baseline:
        return spark.createDataFrame([], "CycleKey string, Area string, RaceName string, Voters bigint")
    frames = P.race_frames(run)
    P.publish_race(run, published, frames=frames)
    if published.race_error:
        raise RuntimeError(published.race_error)
    return C.race_report_rows(*frames, run.cycle)


def cohort_document(
    spark: SparkSession, data_dir: str, folder: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Publish the race document and return it as one row."""
    run = _run(spark, data_dir, as_of=as_of)
    published = P.Published(_folder(spark, data_dir, folder))
    doc = P.publish_race(run, published)
    if published.race_error:
        raise RuntimeError(published.race_error)
    return doc if doc is not None else P.race_document(run)


def protected_precincts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the precinct report without cells that expose single voters, and return it."""
    report = snapshot(G.protected_precincts(_precincts(_run(spark, data_dir))))
    write_records(report, f"{_folder(spark, data_dir, folder)}/protected_precincts")
    return report


def write_report_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the precinct report as JSON records and return the folder read back."""
    run = _run(spark, data_dir)
    precincts = G.order_cells(_precincts(run))
    path = f"{_folder(spark, data_dir, folder)}/precinct_records"
    write_records(precincts, path)
    # Stored apart, so that the result outlives the next report in this folder.
    return snapshot(read_records(spark, path, precincts.schema))


# -- the stored ballot table ---------------------------------------------------------------


def _ballot_table(spark: SparkSession, data_dir: str, folder: str | None) -> INC.BestBallotTable:
    """The stored best-ballot table, brought up to date one morning load at a time."""
    run = _run(spark, data_dir)
    # Each election has a table of its own, so a change of the active one starts afresh.
    root = folder or dataset_folder(spark, data_dir, "best_ballot_table")
    return INC.catch_up(INC.BestBallotTable(spark, f"{root}/{folder_name(run.election)}"), run.live)


def incremental_best_ballot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the stored best-ballot table up to date and return it."""
    return _ballot_table(spark, data_dir, folder).current()


def ballot_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of each voter's counting ballot with its dates, from the stored table brought up to date."""
    return H.ballot_versions(_ballot_table(spark, data_dir, folder).kept_rows())


def morning_changes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Voters whose ballot changed state with each morning's load, from the stored table brought up to date."""
    return H.morning_changes(_ballot_table(spark, data_dir, folder).kept_rows())


def voters_by_period(
    spark: SparkSession, data_dir: str, folder: str | None = None, periods: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Distinct voters who returned ballots in each month and year, or in ``periods``, per county and statewide.

    Only ballots loaded after the last stored day are read; the rest comes
    from the stored sketches. A day's load must be complete when it is taken in.
    """
    i = Inputs(spark, data_dir)
    root = folder or dataset_folder(spark, data_dir, "voter_sketches")
    stored = committed_subfolders(spark, root)
    new = i.ballots
    if stored:
        new = INC.rows_of_loads(new, dt.date.fromisoformat(stored[-1]) + dt.timedelta(days=1), dt.date(9999, 12, 30))
    newest = new.agg(F.to_date(F.max("LOADED_AT"))).first()[0]
    if newest is not None:
        stored = add_subfolder(PD.daily_voter_sketches(new, i.localities), root, str(newest), stored)
    schema = "CountyName string, ReceiptDate date, Voters binary"
    sketches = spark.read.schema(schema).parquet(*[f"{root}/{day}" for day in stored]) if stored else spark.createDataFrame([], schema)
    return PD.voters_by_period(sketches, periods)


def quarantine_ballots(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Split the ballot list into an accepted and a quarantined table, and return the latter with its reasons.

    One reading writes both tables, and they are replaced together. The
    accepted one can take the ballot list's place in later jobs.
    """
    path = f"{folder or dataset_folder(spark, data_dir, 'screened_ballots')}/ballots"
    reasons = B.quarantine_reasons()
    screened = Inputs(spark, data_dir).ballots.withColumn("Reasons", reasons)
    with replacing(spark, path) as staged:
        kind = F.when(F.size("Reasons") > 0, F.lit("quarantined")).otherwise(F.lit("accepted"))
        screened.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(staged)
    return snapshot(_screened(spark, path).where("kind = 'quarantined'").select(*BALLOTS.names, "Reasons"))


def _screened(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BALLOTS)
    return spark.read.schema(f"{schema}, Reasons array<string>, kind string").parquet(path)


def accepted_ballots(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The accepted ballot rows of the last screening."""
    path = f"{folder or dataset_folder(spark, data_dir, 'screened_ballots')}/ballots"
    return _screened(spark, path).where("kind = 'accepted'").select(*BALLOTS.names)
