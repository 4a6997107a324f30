"""Streaming reports: corrected as better ballots arrive, resumable, equal to the batch reports."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from ballotscope.plans import jobs
from ballotscope.sources import schemas
from ballotscope.streaming import reports as SR
from compare import assert_same_rows, spark_rows
from fixture_tables import AS_OF, BALLOTS, write_tables

# Three made-up mornings; the later ones bring rows that replace kept ballots.
MORNINGS = [dt.datetime(2026, 9, 20, 5), dt.datetime(2026, 9, 22, 5, 30), dt.datetime(2026, 10, 1, 5)]


def _land(spark, folder, rows, upto):
    """Write rows as one file per morning, oldest first by modification time."""
    for i, when in enumerate(MORNINGS[:upto]):
        part = [(*r[:8], when) for j, r in enumerate(rows) if j % 3 == i]
        path = f"{folder}/morning={i}"
        if os.path.exists(path):
            continue
        spark.createDataFrame(part, schemas.BALLOTS).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() + i, time.time() + i))


@pytest.fixture()
def setup(spark, tmp_path):
    tables_dir = write_tables(spark, str(tmp_path / "in"))
    reordered = list(reversed(BALLOTS))
    batch_dir = write_tables(
        spark, str(tmp_path / "batch"), {"ballots": [(*r[:8], MORNINGS[j % 3]) for j, r in enumerate(reordered)]}
    )
    for name in ("voters", "localities", "cycles", "history_base", "history_extra", "ballots_prior"):
        os.symlink(f"{tables_dir}/{name}.parquet", f"{batch_dir}/{name}.parquet")
    return tables_dir, batch_dir, reordered


def test_stream_equals_batch_and_resumes(spark, tmp_path, setup):
    tables_dir, batch_dir, rows = setup
    voters = spark.read.parquet(f"{tables_dir}/voters.parquet")
    localities = spark.read.parquet(f"{tables_dir}/localities.parquet")
    source = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    _land(spark, source, rows, 2)
    SR.stream_precinct_summary(spark, source, voters, localities, "General", state, files_per_batch=1)
    _land(spark, source, rows, 3)
    got = SR.stream_precinct_summary(spark, source, voters, localities, "General", state, files_per_batch=1)
    assert_same_rows(spark_rows(got), spark_rows(jobs.precinct_summary(spark, batch_dir)))


def test_daily_stream_equals_batch(spark, tmp_path, setup):
    tables_dir, batch_dir, rows = setup
    voters = spark.read.parquet(f"{tables_dir}/voters.parquet")
    source = str(tmp_path / "landing")
    _land(spark, source, rows, 3)
    got = SR.stream_daily_returns(
        spark, source, voters, "General", dt.date(2026, 9, 18), AS_OF, str(tmp_path / "state"), files_per_batch=1
    )
    assert_same_rows(spark_rows(got), spark_rows(jobs.cumulative_returns(spark, batch_dir, as_of=AS_OF)))


def test_large_ids_stay_apart_beside_a_null_id(spark, tmp_path, setup):
    tables_dir, _, _ = setup
    ids = [2**53, 2**53 + 1, None]
    returned = next(r for r in BALLOTS if r[1] == "General" and r[2] == "Marked" and r[3] is not None)
    rows = [(i, *returned[1:8], MORNINGS[0]) for i in ids]
    spark.createDataFrame(rows, schemas.BALLOTS).coalesce(1).write.parquet(f"{tmp_path}/landing/morning=0")
    voters = spark.read.parquet(f"{tables_dir}/voters.parquet")
    state = str(tmp_path / "state")
    got = SR.stream_daily_returns(spark, f"{tmp_path}/landing", voters, "General", dt.date(2026, 9, 18), AS_OF, state)
    assert sum(r["TotalReturned"] for r in got.collect()) == 3
    stored = spark.read.json(f"{state}/report")
    assert set(got.columns) <= set(stored.columns) and stored.count() == 1
