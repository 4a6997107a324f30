"""A hand-worked edge-case election, written as input tables for the jobs.

All rows are made up for the tests. The election 'General' runs from
2026-09-18 to 2026-11-03; the run day is 2026-10-01, so the same-point
cutoff in the prior cycle (election day 2025-11-04) is 2025-10-01.
"""

from __future__ import annotations

import datetime as dt

from ballotscope.sources import schemas

AS_OF = dt.date(2026, 10, 1)
LOADED = dt.datetime(2026, 10, 1, 5, 0)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


VOTERS = [
    (1, 101, "Ash", "A1", "1", "sd", None, "White (high)"),
    (2, 102, "Ash", "A1", "1", "lr", 90.0, "Black (low)"),
    (3, 103, "Ash", "A1", "1", "nd", 50.0, "Hispanic"),
    (4, 104, "Ash", "A2", "2", "U", 49.9, "Asian"),
    (5, 105, "Birch", "B1", "2", "I", None, None),
    (6, 106, "Birch", "B1", "2", None, 80.0, "Multiple"),
    (7, 107, "Birch", "B1", "0", "ld", 10.0, "White"),
    (8, 108, "Birch", "B1", "2", "sr", 5.0, "White"),
]

_B = [
    (1, "General", "Unmarked", None, "True", "ASH CO", "A1", "01"),
    (1, "General", "Marked", "2026-09-10 00:00:00", "True", "ASH CO", "A1", "01"),
    (1, "Special", "Marked", "2026-04-01 00:00:00", "False", "ASH CO", "A1", "01"),
    (2, "General", "On Machine", "2026-09-19 00:00:00", "False", "ASH CO", "A1", "01"),
    (2, "General", "On Machine", "2026-09-21 00:00:00", "False", "ASH CO", "A1", "01"),
    (3, "General", "Pre-Processed", "2026-09-21 00:00:00", "False", "ASH CO", "A1", "01"),
    (4, "General", "Marked", None, "True", "ASH CO", "A2", "02"),
    (4, "General", "On Machine", "2026-09-20 00:00:00", "False", "ASH CO", "A2", "02"),
    (5, "General", "Issued", None, "True", "BIRCH CITY", "B1", "02"),
    (6, "General", "On Machine", "2026-10-01 00:00:00", "False", "BIRCH CITY", "B1", "02"),
    (7, "General", "Deleted", "2026-09-22 00:00:00", "False", "BIRCH CITY", "B1", "02"),
    (7, "General", None, "2026-09-22 00:00:00", "False", "BIRCH CITY", "B1", "02"),
    (8, "General", "Unmarked", None, "False", "BIRCH CITY", "B1", "02"),
    (90, "General", "Marked", "2026-09-21 00:00:00", "False", "BIRCH CITY", "B9", "2"),
    (91, "General", "On Machine", "2026-09-21 00:00:00", "False", "NOWHERE", "Z1", None),
]
BALLOTS = [(*r[:3], _ts(r[3]), *r[4:], LOADED) for r in _B]

LOCALITIES = [("ASH CO", "Ash"), ("BIRCH CITY", "Birch")]

BALLOTS_PRIOR = [
    (1, "2025 General", "Marked", _ts("2025-10-01 00:00:00"), "False", "ASH CO", "A1", "01"),
    (2, "2025 General", "On Machine", _ts("2025-09-25 00:00:00"), "False", "ASH CO", "A1", "01"),
    (2, "2025 General", "Marked", _ts("2025-10-15 00:00:00"), "False", "ASH CO", "A1", "01"),
]

HISTORY_BASE = [(1, "1", "True"), (1, "1", "True"), (2, "1", "False"), (4, "XX", "True (mail)"), (99, "2", "True")]
HISTORY_EXTRA = [(5, "True")]

CYCLES = [
    (
        "General", dt.date(2026, 11, 3), "General", dt.date(2026, 9, 18), "G26",
        "G22", "2022 General", "history_base", "G24", "2024 General", "history_extra",
        "G25", "2025 General", "ballots_prior", dt.date(2025, 11, 4), ["01", "02", "05"], 2,
    )
]

TABLES = {
    "ballots": BALLOTS,
    "voters": VOTERS,
    "localities": LOCALITIES,
    "history_base": HISTORY_BASE,
    "history_extra": HISTORY_EXTRA,
    "ballots_prior": BALLOTS_PRIOR,
    "cycles": CYCLES,
}


def write_tables(spark, folder: str, tables: dict | None = None) -> str:
    """Write the fixture (or ``tables``) as ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in (tables or TABLES).items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
