"""Issue dates, precinct districts, locality suggestions and age bands against hand-worked values."""

from __future__ import annotations

import datetime as dt

from ballotscope.operators import cohorts, cycles, issues

# All rows are made up for the tests.
CELLS = """IDENTIFICATION_NUMBER long, CountyName string, PrecinctName string, CD string, StatusRank int,
BALLOT_RECEIPT_DATE timestamp_ntz, Outstanding boolean, Lean string"""
DAY = dt.date(2026, 10, 20)


def rows(df):
    return {tuple(r) for r in df.collect()}


def issued(spark, *found):
    return spark.createDataFrame(found, "IDENTIFICATION_NUMBER long, ELECTION_NAME string, ISSUE_DATE date")


def test_outstanding_by_days_issued(spark):
    out = [(1, "A", None, None, 4, None, True, "Dem"), (2, "A", None, None, 4, None, True, "Rep"), (None, None, None, None, 4, None, True, "Unknown")]
    cells = spark.createDataFrame([*out, (3, "A", None, None, 1, None, False, "Dem")], CELLS)
    day = lambda n: DAY - dt.timedelta(days=n)
    table = issued(spark, (1, "G", day(9)), (1, "G", day(4)), (1, "G", day(4)), (1, "G", day(-3)), (1, "P", day(1)), (2, None, day(2)), (2, "G", None))
    got = rows(issues.outstanding_by_days_issued(cells, table, "G", DAY))
    assert got == {("A", 4, 1, 1, 0, 0), ("A", None, 1, 0, 1, 0), (None, None, 1, 0, 0, 1)}


def test_mail_return_times(spark):
    received = dt.datetime(2026, 10, 20, 23, 59)
    mail = [(i, "A", None, None, 1 + i % 2, received, False, "Dem") for i in range(1, 12)]
    others = [(1, "A", None, None, 3, received, False, "Dem"), (99, "B", None, None, 1, received, False, "Dem")]
    table = issued(spark, *[(i, "G", DAY - dt.timedelta(days=i)) for i in range(1, 11)], (1, "G", DAY + dt.timedelta(days=1)))
    got = rows(issues.mail_return_times(spark.createDataFrame(mail + others, CELLS), table, "G"))
    assert got == {("A", 11, 10, 5, 9), ("B", 1, 0, None, None)}


def test_precinct_districts(spark):
    codes = [("P", c) for c in ("7", "07", " 07", "2", "XX", None)] + [("Q", "3"), ("Q", "1"), ("R", "99x"), (None, "1")]
    cells = spark.createDataFrame([(1, "A", p, c, 1, None, False, "Dem") for p, c in codes], CELLS)
    assert rows(issues.precinct_districts(cells)) == {("A", "P", "07", 6, 3), ("A", "Q", "01", 2, 1), ("A", "R", None, 1, 1)}


def test_suggest_localities(spark):
    places = [("York  ", "B"), ("YORK", "A"), ("york", None), (" York", None), ("Bath", "A"), (None, "A"), ("Ely", "C"), ("Ely", "C"), ("Ely", "D")]
    matched = spark.createDataFrame(places, "LOCALITY_NAME string, CountyName string")
    crosswalk = spark.createDataFrame([("BATH ", "A"), ("ELY", None)], "LOCALITYNAME string, CountyName string")
    got = rows(issues.suggest_localities(matched, crosswalk))
    assert got == {("york", 3, 2, "A", 0.5), (" york", 1, 0, None, None), ("ely", 3, 3, "C", 2 / 3)}


def test_election_years_without_a_year_in_the_key():
    unset = dict.fromkeys(cycles.Cycle.__dataclass_fields__)
    settings = {"election_day": dt.date(2026, 11, 3), "current_key": "NOW", "base_key": "G22", "extra_key": "LAST", "same_key": "PRIOR"}
    cycle = cycles.Cycle(**{**unset, **settings, "same_election_day": dt.date(2025, 11, 4)})
    assert cycle.election_years == {"NOW": 2026, "BASE": 2022, "SAME": 2025}


def test_returns_by_age_band(spark):
    births = [(1, 2008), (1, 2008), (1, None), (2, 1981), (3, 1961), (4, 1990), (4, 1991), (5, 1900), (6, 2026)]
    members = [("NOW", "7", i) for i in (1, 2, 2, 3, 4, 5, 6, None)] + [("EXTRA", None, 1), ("EXTRA", None, 2)]
    got = rows(
        cohorts.returns_by_age_band(
            spark.createDataFrame(members, "Cycle string, CD string, IDENTIFICATION_NUMBER long"),
            spark.createDataFrame(births, "StateFileID long, BirthYear int"),
            {"NOW": 2026, "EXTRA": 2024},
        )
    )
    now = {("18-29", 1, 0.25), ("45-64", 2, 0.5), ("65+", 1, 0.25), ("Unknown", 4, None)}
    assert got == {("NOW", area, *r) for area in ("statewide", "07") for r in now} | {
        ("EXTRA", "statewide", "Unknown", 1, None),
        ("EXTRA", "statewide", "30-44", 1, 1.0),
    }


def test_mail_return_curve(spark):
    at = lambda n: dt.datetime.combine(DAY + dt.timedelta(days=n), dt.time(9))
    kept = [
        (1, 1, at(-3), "False"),  # back after 2 days
        (2, 2, at(0), "False"),  # back after 5 days
        (3, 1, at(2), "False"),  # back after the last day, so still out for 5
        (4, 4, None, "TRUE "),  # still out for 2 days
        (5, 3, at(-1), "False"),  # in person
        (6, 5, None, "False"),  # closed
        (7, 1, at(-9), "False"),  # issued after its receipt
        (None, 1, at(-3), "False"),
    ]
    best = spark.createDataFrame(kept, "IDENTIFICATION_NUMBER long, StatusRank int, BALLOT_RECEIPT_DATE timestamp_ntz, ONGOING string")
    day = lambda n: DAY - dt.timedelta(days=n)
    table = issued(spark, (1, "G", day(5)), (1, "G", day(5)), (2, "G", day(5)), (3, "G", day(5)), (4, "G", day(2)), (5, "G", day(1)), (6, "G", day(5)), (7, "G", day(5)), (None, "G", day(5)))
    got = rows(issues.mail_return_curve(best, table, "G", DAY))
    assert got == {(2, 4, 1, 0.25), (5, 2, 1, 1 - 0.75 * 0.5)}
