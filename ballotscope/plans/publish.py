"""The morning batch: build every report from one reading of the inputs and publish it.

Order of work:

1. Resolve the election and its settings; fail before writing anything
   when there is no election or it is not configured.
2. Store the kept ballots joined to the voter file for the length of the run
   (one reading of the ballot list and the voter file for every report),
   then checkpoint the precinct cells computed from them (once for all four
   geographic reports).
3. Write precincts, counties, cds and summary, then daily and metadata,
   each replacing the previous run's folder whole, NULL fields kept.
4. Last, and only when the cycle has a baseline: build the race document
   completely, then replace the previous one. A failure while building or
   writing it leaves the previous race report and every other report in place, and is
   returned to the caller.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ballotscope.operators import cohorts as C
from ballotscope.operators import geography as G
from ballotscope.operators import trend as T
from ballotscope.operators import voters as V
from ballotscope.operators.cycles import resolve_cycle
from ballotscope.plans.run import ReportRun
from ballotscope.sources.sinks import write_records
from ballotscope.sources.storage import snapshot, stored_for_run

log = logging.getLogger(__name__)

GEOGRAPHIC_REPORTS = ("precincts", "counties", "cds", "summary")
TREND_REPORTS = ("daily", "metadata")
RACE_REPORT = "race"


@dataclass
class Published:
    """What one run wrote: each report's folder and number of records, and the race step's error if it failed."""

    folder: str
    paths: dict[str, str] = field(default_factory=dict)
    records: dict[str, int] = field(default_factory=dict)
    race_error: str | None = None

    def path(self, report: str) -> str:
        return f"{self.folder.rstrip('/')}/{report}"

    def record_counts(self, spark) -> DataFrame:
        """One row per written report: Report and its number of records, as counted while writing."""
        return spark.createDataFrame(list(self.records.items()), "Report string, Records long")


def _write(published: Published, report: str, df: DataFrame, keep_nulls: bool = True) -> None:
    path = published.path(report)
    published.records[report] = write_records(df, path, keep_nulls)
    published.paths[report] = path


def geographic_frames(precincts: DataFrame, run: ReportRun) -> dict[str, DataFrame]:
    """The four geographic reports derived from one precinct table."""
    cycle = run.cycle
    districts = G.district_rollup(precincts, cycle.targets)
    by_county = G.county_by_district(precincts, cycle.min_ballots)
    return {
        "precincts": G.order_cells(precincts),
        "counties": G.county_rollup(precincts),
        "cds": G.district_document(districts, by_county, cycle.targets, cycle.min_ballots),
        "summary": G.statewide_summary(precincts),
    }


def precinct_snapshot(run: ReportRun, matched: DataFrame) -> DataFrame:
    """The precinct cells, checkpointed so the four geographic reports share them."""
    return snapshot(G.precinct_summary(V.geography(matched, run.inputs.localities)))


def publish_geographic(run: ReportRun, published: Published, matched: DataFrame | None = None) -> DataFrame:
    run.require_cycle()
    matched = matched if matched is not None else run.matched
    precincts = precinct_snapshot(run, matched)
    for name, df in geographic_frames(precincts, run).items():
        _write(published, name, df)
    return precincts


def daily_frame(run: ReportRun, matched: DataFrame) -> DataFrame:
    return T.cumulative_returns(T.daily_returns(matched, run.cycle.cycle_start, run.as_of))


def publish_metadata(run: ReportRun, published: Published) -> DataFrame:
    """Write the metadata row and return it."""
    run.require_cycle()
    metadata = resolve_cycle(run.inputs.cycles, run.election, run.run_time, run.source)
    _write(published, "metadata", metadata)
    return metadata


def publish_trend(run: ReportRun, published: Published, matched: DataFrame | None = None) -> DataFrame:
    """Write the daily series, then the metadata row."""
    run.require_cycle()
    matched = matched if matched is not None else run.matched
    daily = snapshot(daily_frame(run, matched))
    _write(published, "daily", daily)
    publish_metadata(run, published)
    return daily


def race_frames(run: ReportRun, matched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The cohort statewide and district tables of the run."""
    c = run.cycle
    if matched is not None:
        stacked = C.stack_cohorts(
            None,
            run.comparison(c.base_source, "history_base"),
            run.comparison(c.extra_source, "history_extra"),
            run.same_cut,
            run.inputs.voters,
            now_raced=C.now_members_from_matched(matched),
        )
        counts = C.cohort_counts(stacked)
    else:
        counts = run.cohort_counts
    counts = snapshot(counts)
    return C.cohort_statewide(counts), C.cohort_district_pivot(counts)


def race_document(run: ReportRun, matched: DataFrame | None = None, frames: tuple | None = None) -> DataFrame:
    """The race document, fully computed (checkpointed) before anything is replaced."""
    statewide, districts = frames or race_frames(run, matched)
    return snapshot(C.cohort_document(statewide, districts, run.cycle, run.as_of))


def publish_race(
    run: ReportRun, published: Published, matched: DataFrame | None = None, frames: tuple | None = None
) -> DataFrame | None:
    """Write the race document when the cycle has a baseline; a failure keeps the previous one."""
    if not run.cycle.has_baseline:
        return None
    try:
        doc = race_document(run, matched, frames)
        _write(published, RACE_REPORT, doc, keep_nulls=False)
    except Exception as exc:
        published.race_error = f"{type(exc).__name__}: {exc}"
        log.warning("race report not rebuilt, previous one kept: %s", published.race_error)
        return None
    return doc


def refresh(run: ReportRun, folder: str) -> Published:
    """Detect, build and publish every report of the run into ``folder``."""
    run.require_cycle()
    published = Published(folder)
    with stored_for_run(run.matched) as matched:
        publish_geographic(run, published, matched)
        publish_trend(run, published, matched)
        publish_race(run, published, matched)
    return published
