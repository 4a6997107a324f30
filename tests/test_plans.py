"""Physical plans: native expressions only, filters at the scan, one voter-file join per cohort stack."""

from __future__ import annotations

import os

import pytest

from ballotscope.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["precinct_summary", "cumulative_returns", "cohort_counts", "backfill_daily_summaries", "reissued_ballots"]
)
def test_no_python_in_batch_plans(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_election_filter_reaches_the_scan(spark, folder):
    plan = _plan(jobs.precinct_summary(spark, folder))
    assert "PushedFilters: [IsNotNull(ELECTION_NAME), EqualTo(ELECTION_NAME," in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.statewide_summary(spark, folder))
    voters_scan = [line for line in plan.splitlines() if "voters.parquet" in line]
    assert voters_scan and all("CodedRaceName" not in line for line in voters_scan)


def test_kept_ballot_window_limits_before_the_shuffle(spark, folder):
    df = jobs.best_ballot(spark, folder)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cohort_stack_joins_the_voter_file_once(spark, folder):
    plan = jobs.cohort_counts(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1
