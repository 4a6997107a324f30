"""Publishing: JSON records, whole replacement, run order and the race report's isolation."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from ballotscope.operators.ballots import NoElectionError
from ballotscope.operators.cycles import UnconfiguredElectionError
from ballotscope.plans import jobs
from ballotscope.plans import publish as P
from ballotscope.plans.run import ReportRun
from ballotscope.sources import schemas, storage
from ballotscope.sources.sinks import PREVIOUS, write_records
from ballotscope.sources.storage import checkpoint_dir
from ballotscope.sources.tables import MissingInputError
from fixture_tables import AS_OF, TABLES, write_tables


RUN_TIME = dt.datetime(2026, 10, 1, 6, 30)


def _records(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f) as fh:
            out.extend(json.loads(line) for line in fh if line.strip())
    return out


@pytest.fixture()
def edge_dir(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "in"))


def test_refresh_writes_every_report(spark, edge_dir, tmp_path):
    out = str(tmp_path / "out")
    got = dict(tuple(r) for r in jobs.refresh_reports(spark, edge_dir, folder=out, as_of=AS_OF, run_time=RUN_TIME).collect())
    assert got == {"precincts": 5, "counties": 2, "cds": 1, "summary": 1, "daily": 2, "metadata": 1, "race": 1}
    precincts = _records(f"{out}/precincts")
    assert all(len(r) == 18 for r in precincts)
    assert precincts[0]["CountyName"] is None and "CD" in precincts[0]
    cds = _records(f"{out}/cds")[0]
    assert cds["targets"] == ["01", "02", "05"] and cds["min_ballots"] == 2
    assert [d["CD"] for d in cds["districts"]] == ["01", "02", "2"]
    assert [(b["CD"], b["CountyName"]) for b in cds["by_county"]] == [("01", "Ash"), ("02", "Birch")]
    race = _records(f"{out}/race")[0]
    assert race["current"] == "G26" and set(race["cycles"]) == {"G26", "G22", "G24", "G25", "REG"}
    assert race["cycles"]["G24"]["districts"] == {}
    assert "through" not in race["cycles"]["G26"] and race["cycles"]["G25"]["through"] == "2025-10-01" and race["cycles"]["G25"]["days_out"] == 34
    meta = _records(f"{out}/metadata")[0]
    assert meta["last_updated"] == "2026-10-01 06:30" and meta["election_day"] == "2026-11-03"


def test_rerun_replaces_reports_whole(spark, edge_dir, tmp_path):
    out = str(tmp_path / "out")
    jobs.refresh_reports(spark, edge_dir, folder=out, as_of=AS_OF).collect()
    first = sorted(os.listdir(f"{out}/precincts"))
    jobs.refresh_reports(spark, edge_dir, folder=out, as_of=AS_OF).collect()
    assert len(_records(f"{out}/precincts")) == 5
    assert not set(os.listdir(f"{out}/precincts")) & {f for f in first if f.startswith("part-")}


def test_run_day_and_time_are_the_callers(spark, edge_dir, tmp_path):
    day = dt.date(2026, 9, 22)
    series = [r["ReturnDate"] for r in jobs.cumulative_returns(spark, edge_dir, as_of=AS_OF).collect()]
    assert [r["ReturnDate"] for r in jobs.cumulative_returns(spark, edge_dir, as_of=day).collect()] == [d for d in series if d < day]
    row = jobs.resolve_cycle(spark, edge_dir, folder=str(tmp_path), run_time=RUN_TIME).first()
    assert row["last_updated"] == "2026-10-01 06:30"
    assert _records(f"{tmp_path}/metadata") == [row.asDict()]
    jobs.resolve_cycle(spark, edge_dir, folder=str(tmp_path))
    assert _records(f"{tmp_path}/metadata")[0]["last_updated"] >= f"{dt.date.today()}"


def test_failed_race_write_keeps_previous_report(spark, edge_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    P.refresh(ReportRun(spark, edge_dir, as_of=AS_OF), out)
    before = _records(f"{out}/race")

    def unwritable(run, matched=None, frames=None):
        return spark.range(1).selectExpr("raise_error('storage is full') as current")

    monkeypatch.setattr(P, "race_document", unwritable)
    published = P.refresh(ReportRun(spark, edge_dir, as_of=AS_OF), out)
    assert "storage is full" in published.race_error and _records(f"{out}/race") == before


def test_results_outlive_the_next_report(spark, edge_dir, tmp_path):
    out = str(tmp_path / "out")
    listed = jobs.refresh_reports(spark, edge_dir, folder=out, as_of=AS_OF)
    written = jobs.write_report_records(spark, edge_dir, folder=out)
    for _ in range(2):
        jobs.daily_trend_report(spark, edge_dir, folder=out, as_of=AS_OF)
        jobs.write_report_records(spark, edge_dir, folder=out)
    assert dict(map(tuple, listed.collect()))["daily"] == 2
    assert written.count() == 5


def test_failure_of_the_last_step_keeps_the_report(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "report")
    assert write_records(spark.range(3), path) == 3
    really = storage._fs

    def failing(spark, folder):
        found, fs = really(spark, folder)

        class Storage:
            """A store that cannot move the finished report into its place."""

            exists = fs.exists

            def rename(self, source, target):
                return not str(source).endswith(PREVIOUS) and fs.rename(source, target)

        return found, Storage()

    monkeypatch.setattr(storage, "_fs", failing)
    with pytest.raises(OSError, match="cannot move"):
        write_records(spark.range(7), path)
    assert len(_records(path)) == 3
    monkeypatch.undo()
    assert write_records(spark.range(9), path) == 9
    assert len(_records(path)) == 9


def test_both_ballot_tables_are_replaced_together(spark, edge_dir, tmp_path):
    ballots = [*TABLES["ballots"], *[(None, *TABLES["ballots"][0][1:])] * 2]
    out = str(tmp_path / "out")
    for rows, quarantined in ((ballots, 3), (TABLES["ballots"], 1), (TABLES["ballots"][:1], 0)):
        folder = write_tables(spark, str(tmp_path / f"in{len(rows)}"), dict(TABLES) | {"ballots": rows})
        aside = jobs.quarantine_ballots(spark, folder, folder=out)
        assert aside.count() == quarantined
        both = jobs.accepted_ballots(spark, folder, folder=out).unionByName(aside.drop("Reasons"))
        assert sorted(map(str, both.collect())) == sorted(map(str, spark.createDataFrame(rows, schemas.BALLOTS).collect()))


def test_refresh_leaves_no_voter_rows(spark, edge_dir, tmp_path):
    P.refresh(ReportRun(spark, edge_dir, as_of=AS_OF), str(tmp_path / "out"))
    root = checkpoint_dir(spark).removeprefix("file:")
    assert not glob.glob(f"{root}/run-*")


def test_cycle_without_comparisons_gives_empty_results(spark, tmp_path):
    c = dict(zip(schemas.CYCLES.names, TABLES["cycles"][0], strict=True))
    c |= {k: None for k in c if k.startswith(("base_", "extra_", "same_"))}
    folder = write_tables(spark, str(tmp_path / "in"), dict(TABLES) | {"cycles": [tuple(c.values())]})
    for job in (jobs.same_point_cut, jobs.early_voters, jobs.attach_race):
        assert job(spark, folder).count() == 0
    assert jobs.race_report(spark, folder, folder=str(tmp_path / "out")).count() == 0
    assert jobs.pace_curve(spark, folder).count() > 0


def test_race_failure_keeps_previous_race_report(spark, edge_dir, tmp_path):
    out = str(tmp_path / "out")
    jobs.refresh_reports(spark, edge_dir, folder=out, as_of=AS_OF).collect()
    before = _records(f"{out}/race")
    broken = dict(TABLES)
    broken.pop("history_extra")
    bad_dir = write_tables(spark, str(tmp_path / "bad"), broken)
    published = P.refresh(ReportRun(spark, bad_dir, as_of=AS_OF), out)
    assert published.race_error and "history_extra" in published.race_error
    assert "race" not in published.paths and "precincts" in published.paths
    assert _records(f"{out}/race") == before


def test_no_election_fails_before_writing(spark, tmp_path):
    tables = dict(TABLES)
    tables["ballots"] = [(r[0], None, *r[2:]) for r in TABLES["ballots"]]
    folder = write_tables(spark, str(tmp_path / "in"), tables)
    out = tmp_path / "out"
    with pytest.raises(NoElectionError):
        jobs.refresh_reports(spark, folder, folder=str(out))
    assert not out.exists()


def test_unconfigured_election_fails_before_writing(spark, tmp_path):
    tables = dict(TABLES)
    tables["cycles"] = [("Other", *TABLES["cycles"][0][1:])]
    folder = write_tables(spark, str(tmp_path / "in"), tables)
    out = tmp_path / "out"
    with pytest.raises(UnconfiguredElectionError):
        jobs.refresh_reports(spark, folder, folder=str(out))
    with pytest.raises(UnconfiguredElectionError):
        jobs.resolve_cycle(spark, folder).collect()
    assert not out.exists()


def test_missing_column_is_an_error(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"))
    spark.read.parquet(f"{folder}/voters.parquet").drop("CodedRaceName").write.parquet(f"{tmp_path}/v2")
    os.rename(f"{folder}/voters.parquet", f"{tmp_path}/old_voters")
    os.rename(f"{tmp_path}/v2", f"{folder}/voters.parquet")
    with pytest.raises(MissingInputError):
        jobs.load_inputs(spark, folder)


def test_written_records_keep_nulls(spark, edge_dir, tmp_path):
    rows = jobs.write_report_records(spark, edge_dir, folder=str(tmp_path)).collect()
    assert len(rows) == 5
    recs = _records(f"{tmp_path}/precinct_records")
    assert all(len(r) == 18 for r in recs)
