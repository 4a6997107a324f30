"""Every job against its SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest

from ballotscope.plans import jobs
from ballotscope.plans.equivalent_sql import STATEMENTS
from compare import assert_same_rows, duck, spark_rows, sql_rows

FOLDERS = ("sf0.001", "odd")
# The run that the statements are written for.
RUN_TIME = dt.datetime(2026, 11, 24, 7, 1)
APPROXIMATE = {"approx_returned_voters_by_county"}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - APPROXIMATE))
def test_job_matches_sql(spark, folder, con, name, tmp_path):
    job = getattr(jobs, name)
    known = {"folder": str(tmp_path), "run_time": RUN_TIME, "as_of": RUN_TIME.date(), "last_day": RUN_TIME.date()}
    given = {k: v for k, v in known.items() if k in inspect.signature(job).parameters}
    assert_same_rows(spark_rows(job(spark, folder, **given)), sql_rows(con, STATEMENTS[name]))


def test_distinct_estimate_within_two_percent(spark, folder, con):
    got = dict(spark_rows(jobs.approx_returned_voters_by_county(spark, folder)))
    want = dict(sql_rows(con, STATEMENTS["approx_returned_voters_by_county"]))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.02 * want[k] for k in want)
