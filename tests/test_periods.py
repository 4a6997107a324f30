"""Distinct voters per period against exact counts, with the ballots taken in at once and in two goes."""

from __future__ import annotations

import datetime as dt
import os

from ballotscope.plans import jobs
from compare import duck, sql_rows
from fixture_tables import BALLOTS, write_tables

EXACT = """
SELECT coalesce(CountyName, 'Statewide'), count(DISTINCT IDENTIFICATION_NUMBER)
FROM ballots LEFT JOIN localities ON lower(rtrim(LOCALITYNAME)) = lower(rtrim(LOCALITY_NAME))
WHERE lower(rtrim(BALLOT_STATUS)) IN ('marked', 'pre-processed', 'on machine')
  AND BALLOT_RECEIPT_DATE::date BETWEEN '{}' AND '{}' AND BALLOT_RECEIPT_DATE::date <= LOADED_AT::date
GROUP BY GROUPING SETS ((CountyName), ())
HAVING grouping(CountyName) = 1 OR CountyName IS NOT NULL
"""


def test_any_period_comes_near_the_exact_count(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.1")
    periods = [(dt.date(2026, 9, 25), dt.date(2026, 11, 3)), (dt.date(2026, 3, 1), dt.date(2026, 12, 31))]
    got = jobs.voters_by_period(spark, source, str(tmp_path / "sketches"), periods).collect()
    for first, last in periods:
        want = dict(sql_rows(duck(source), EXACT.format(first, last)))
        own = {r.Area: r.Voters for r in got if (r.FirstDay, r.LastDay) == (first, last)}
        assert own.keys() == want.keys()
        assert all(abs(own[area] - n) <= 0.02 * n for area, n in want.items())


def test_later_loads_are_added_to_the_stored_sketches(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "sketches")
    # Made up for the test: half of the ballots are loaded a day later.
    later = [(*r[:8], r[8] + dt.timedelta(days=1)) for r in BALLOTS[::2]]
    write_tables(spark, folder)
    write_tables(spark, folder, {"ballots": BALLOTS[1::2]})
    jobs.voters_by_period(spark, folder, store).collect()
    write_tables(spark, folder, {"ballots": [*BALLOTS[1::2], *later]})
    twice = [jobs.voters_by_period(spark, folder, store).collect() for _ in range(2)]
    afresh = jobs.voters_by_period(spark, folder, str(tmp_path / "afresh")).collect()
    assert sorted(twice[0]) == sorted(twice[1]) == sorted(afresh)
    year = {r.Area: r.Voters for r in afresh if r.LastDay == dt.date(2026, 12, 31)}
    # Voters 1 to 4 in Ash, 6 and 90 in Birch, and 91, whose locality has no county.
    assert year == {"Ash": 4, "Birch": 2, "Statewide": 7}
    assert len(os.listdir(store)) == 2
