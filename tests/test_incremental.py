"""The stored best-ballot table: load by load, resumable and idempotent."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from ballotscope.operators import ballots as B
from ballotscope.operators import history as H
from ballotscope.plans import incremental as INC
from compare import assert_same_rows, spark_rows
from fixture_tables import BALLOTS, TABLES, write_tables


def _live(spark, rows):
    from ballotscope.sources import schemas

    return B.live_ballots(spark.createDataFrame(rows, schemas.BALLOTS), "General")


def _spread(rows):
    """The fixture's ballot rows loaded over three mornings (made up for the test)."""
    days = [dt.datetime(2026, 9, 20, 5), dt.datetime(2026, 9, 22, 5, 30), dt.datetime(2026, 10, 1, 5)]
    return [(*r[:8], days[i % 3]) for i, r in enumerate(rows)]


def test_each_load_leaves_the_best_of_rows_so_far(spark, tmp_path):
    rows = _spread(BALLOTS)
    live = _live(spark, rows)
    table = INC.BestBallotTable(spark, str(tmp_path / "t"))
    for d in INC.load_dates(live):
        table.apply(INC.load_name(d), INC.rows_of_loads(live, d))
        so_far = live.where(live["LOADED_AT"] < dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
        assert_same_rows(spark_rows(table.current()), spark_rows(B.best_ballot(so_far)))


def test_restart_resumes_after_last_applied_load(spark, tmp_path):
    rows = _spread(BALLOTS)
    live = _live(spark, rows)
    folder = str(tmp_path / "t")
    first = INC.BestBallotTable(spark, folder)
    d0 = INC.load_dates(live)[0]
    first.apply(INC.load_name(d0), INC.rows_of_loads(live, d0))
    resumed = INC.BestBallotTable(spark, folder)
    assert resumed.parts == [INC.load_name(d0)]
    out = INC.catch_up(resumed, live).current()
    assert_same_rows(spark_rows(out), spark_rows(B.best_ballot(live)))


def test_reapplying_a_load_changes_nothing(spark, tmp_path):
    live = _live(spark, _spread(BALLOTS))
    table = INC.BestBallotTable(spark, str(tmp_path / "t"))
    INC.catch_up(table, live)
    before = spark_rows(table.current())
    last = INC.load_dates(live)[-1]
    table.apply(INC.load_name(last), INC.rows_of_loads(live, last))
    assert_same_rows(spark_rows(table.current()), before)


def test_a_load_writes_only_what_it_changes(spark, tmp_path):
    live = _live(spark, _spread(BALLOTS))
    table = INC.BestBallotTable(spark, str(tmp_path / "t"))
    INC.catch_up(table, live)
    again = live.withColumn("LOADED_AT", live["LOADED_AT"] + F.expr("interval 30 days"))
    table.apply("load-2026-12-01", again)
    assert table.changes("load-2026-12-01").count() == 0
    # A made-up marked ballot beats the voter's issued one.
    better = [(5, "General", "Marked", dt.datetime(2026, 10, 2), *BALLOTS[0][4:])]
    table.apply("load-2026-12-02", _live(spark, better))
    got = {r["Sign"]: r["BALLOT_STATUS"] for r in table.changes("load-2026-12-02").collect()}
    assert got == {1: "Marked", -1: "Issued"}


def test_a_backlog_leaves_the_history_of_single_loads(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    # Made-up ballots of a few voters over a dozen mornings, repeats included.
    rows = [
        (rng.choice([None, 1, 2, 3, 4]), "General", rng.choice(["Issued", "Unmarked", "Marked", "On Machine"]), *BALLOTS[0][3:4],
         rng.choice(["True", "False"]), *BALLOTS[0][5:8], dt.datetime(2026, 9, 1, 5) + dt.timedelta(days=rng.randint(0, 11)))
        for _ in range(120)
    ]
    live = _live(spark, rows)
    found = []
    for at_once, merged in ((1, 3), (32, 16)):
        monkeypatch.setattr(INC, "LOADS_AT_ONCE", at_once)
        monkeypatch.setattr(INC, "MERGED_PARTS", merged)
        table = INC.catch_up(INC.BestBallotTable(spark, str(tmp_path / f"t{at_once}")), live)
        assert bool(table.merged) == (at_once == 1)
        assert INC.BestBallotTable(spark, table.folder).merged == table.merged
        assert_same_rows(spark_rows(table.current()), spark_rows(B.best_ballot(live)))
        found.append(spark_rows(H.ballot_versions(table.kept_rows())))
        signs = table.changes(*table.parts).groupBy("IDENTIFICATION_NUMBER").agg(F.sum("Sign")).collect()
        assert {r[1] for r in signs} == {1}
    assert_same_rows(*found)
    day = dt.date(2026, 9, 7)
    so_far = B.best_ballot(live.where((live["LOADED_AT"] < dt.datetime(2026, 9, 8)) & live["IDENTIFICATION_NUMBER"].isNotNull()))
    columns = ["IDENTIFICATION_NUMBER", *H.VERSION_COLUMNS]
    as_of = H.ballots_as_of(H.ballot_versions(table.kept_rows()), day)
    assert_same_rows(spark_rows(as_of.select(*columns)), spark_rows(so_far.select(*columns)))


def test_job_on_fixture_tables(spark, tmp_path):
    from ballotscope.plans import jobs

    folder = write_tables(spark, str(tmp_path / "in"))
    out = jobs.incremental_best_ballot(spark, folder, folder=str(tmp_path / "table"))
    assert_same_rows(spark_rows(out), spark_rows(jobs.best_ballot(spark, folder)))


def test_another_active_election_gets_its_own_table(spark, tmp_path):
    from ballotscope.plans import jobs

    folder = write_tables(spark, str(tmp_path / "in"))
    table = str(tmp_path / "table")
    jobs.incremental_best_ballot(spark, folder, folder=table).collect()
    # Made up for the test: one later receipt in another configured election.
    later = (BALLOTS[0][0], "Primary", *BALLOTS[0][2:3], dt.datetime(2027, 3, 1, 9), *BALLOTS[0][4:])
    other = write_tables(spark, str(tmp_path / "other"), dict(TABLES) | {"ballots": [*BALLOTS, later]})
    got = jobs.incremental_best_ballot(spark, other, folder=table)
    assert_same_rows(spark_rows(got), spark_rows(jobs.best_ballot(spark, other)))
    assert {r["ELECTION_NAME"] for r in got.collect()} == {"Primary"}


def test_runs_side_by_side_share_one_table(spark, tmp_path, monkeypatch):
    live = _live(spark, _spread(BALLOTS))
    monkeypatch.setattr(INC, "LOADS_AT_ONCE", 1)
    folder = str(tmp_path / "t")
    first, second = INC.BestBallotTable(spark, folder), INC.BestBallotTable(spark, folder)
    days = INC.load_dates(live)
    first.apply(INC.load_name(days[0]), INC.rows_of_loads(live, days[0]))
    reading = first.current()
    # The second run started from the same empty table, and would have taken in two loads at once.
    second.apply(INC.load_name(days[1]), INC.rows_of_loads(live, days[0], days[1]))
    assert second.parts == first.parts
    assert reading.count() == second.current().count() > 0
    assert INC.catch_up(second, live).parts == [INC.load_name(d) for d in days]
    assert_same_rows(spark_rows(INC.catch_up(first, live).current()), spark_rows(B.best_ballot(live)))
    alone = INC.catch_up(INC.BestBallotTable(spark, str(tmp_path / "alone")), live)
    assert_same_rows(spark_rows(second.kept_rows()), spark_rows(alone.kept_rows()))


def test_queries_start_side_by_side(spark, tmp_path):
    from ballotscope.plans import jobs

    folder, table = write_tables(spark, str(tmp_path / "in")), str(tmp_path / "table")
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(lambda: spark_rows(jobs.morning_changes(spark, folder, folder=table))) for _ in range(4)]
        found = [r.result() for r in runs]
    for rows in found:
        assert_same_rows(rows, spark_rows(jobs.morning_changes(spark, folder, folder=str(tmp_path / "alone"))))


def test_merging_loads_moves_each_ballot_once(spark, tmp_path, monkeypatch):
    live = _live(spark, _spread(BALLOTS))
    table = INC.BestBallotTable(spark, str(tmp_path / "t"))
    first, second, _ = INC.load_dates(live)
    table.apply(INC.load_name(first), INC.rows_of_loads(live, first))
    monkeypatch.setattr(INC, "FEW_ROWS", 0, raising=False)  # as if the load were large
    plans = []
    write = type(live.write).parquet
    plan = lambda writer: writer._df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(type(live.write), "parquet", lambda self, path, **kw: (plans.append(plan(self)), write(self, path, **kw))[1])
    table.apply(INC.load_name(second), INC.rows_of_loads(live, second))
    assert [p.count("hashpartitioning(IDENTIFICATION_NUMBER") for p in plans] == [1]
