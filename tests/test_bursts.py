"""Bursts of returned ballots: the stream gives what the whole table gives, as far as it can be sure."""

from __future__ import annotations

import datetime as dt
import os
import time

from ballotscope.operators import ballots as B
from ballotscope.sources import schemas
from ballotscope.streaming import bursts


def ballot(voter, received, loaded, locality="ASH CO", status="Marked"):
    return (voter, "General", status, dt.datetime.fromisoformat(received), "False", locality, "A1", "01", dt.datetime.fromisoformat(loaded))


# Made-up loads, one per list.
LOADS = [
    [
        ballot(1, "2026-09-20 09:00", "2026-09-21 05:00"),
        ballot(1, "2026-09-20 09:00", "2026-09-21 05:00", "Ash Co "),  # a repeated row
        ballot(2, "2026-09-20 09:50", "2026-09-21 05:00"),
        ballot(3, "2026-09-20 00:00", "2026-09-21 05:00"),  # no time of day
        ballot(4, "2062-09-20 09:10", "2026-09-21 05:00"),  # a mistyped year
        ballot(5, "2026-09-20 09:10", "2026-09-21 05:00", status="Unmarked"),
    ],
    # Loaded late, it joins the two bursts of its day.
    [ballot(6, "2026-09-20 09:25", "2026-09-24 05:00"), ballot(7, "2026-09-23 10:00", "2026-09-24 05:00", "BIRCH CITY")],
    # No ballot comes back, but time goes on.
    [ballot(8, "2026-10-02 00:00", "2026-10-03 05:00")],
    # Too late for its burst; the last one is not closed yet.
    [ballot(9, "2026-09-20 09:30", "2026-10-04 05:00"), ballot(10, "2026-10-03 12:00", "2026-10-04 05:00")],
]


def land(spark, folder, load):
    path = f"{folder}/load={load}"
    spark.createDataFrame(LOADS[load], schemas.BALLOTS).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (time.time() + load, time.time() + load))


def found(df):
    return sorted((r.Locality, f"{r.FirstReceipt:%m-%d %H:%M}", f"{r.LastReceipt:%H:%M}", r.Ballots) for r in df.collect())


def test_bursts_close_once_and_late_ballots_join_them(spark, tmp_path):
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")
    run = lambda: found(bursts.stream_return_bursts(spark, source, "General", state, files_per_batch=1, delay="7 days"))
    closed = [("ash co", "09-20 09:00", "09:50", 3), ("birch city", "09-23 10:00", "10:00", 1)]
    land(spark, source, 0)
    land(spark, source, 1)
    assert run() == []
    land(spark, source, 2)
    assert run() == closed
    land(spark, source, 3)
    assert run() == closed

    table = spark.createDataFrame([r for load in LOADS[:3] for r in load], schemas.BALLOTS)
    assert found(bursts.return_bursts(B.live_ballots(table, "General"))) == closed
