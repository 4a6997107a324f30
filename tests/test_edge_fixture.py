"""The hand-worked edge-case election: every expected value was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ballotscope.plans import jobs
from fixture_tables import AS_OF, write_tables

N = None
PRECINCTS = [
    (N, "Z1", N, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    ("Ash", "A1", "01", 3, 2, 1, 0, 1, 2, 0, 1, 2, 0, 0, 0, 0, 3, 0),
    ("Ash", "A2", "02", 1, 0, 0, 0, 0, 1, 0, 0, 0, 1, 0, 1, 0, 0, 1),
    ("Birch", "B1", "02", 3, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 1, 1),
    ("Birch", "B9", "2", 0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0),
]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_detects_the_general_election(spark, edge_dir):
    assert jobs.active_election(spark, edge_dir).first()["ElectionName"] == "General"


def test_precinct_summary_in_report_order(spark, edge_dir):
    assert [tuple(r) for r in jobs.precinct_summary(spark, edge_dir).collect()] == PRECINCTS


def test_county_rollup(spark, edge_dir):
    got = {r["CountyName"]: (r["VotedCount"], r["OutCount"]) for r in jobs.county_rollup(spark, edge_dir).collect()}
    assert got == {"Ash": (3, 1), "Birch": (2, 1)}


def test_statewide_summary(spark, edge_dir):
    r = jobs.statewide_summary(spark, edge_dir).first()
    assert (r["VotedCount"], r["OutCount"], r["TotalMatchedVoters"], r["CountyCount"], r["PrecinctCount"]) == (6, 2, 7, 2, 5)


def test_district_rollup_keeps_raw_codes(spark, edge_dir):
    got = {
        r["CD"]: (r["VotedCount"], r["OutCount"], r["CountyCount"], r["Target"])
        for r in jobs.district_rollup(spark, edge_dir).collect()
    }
    assert got == {"01": (3, 0, 1, True), "02": (1, 2, 2, True), "2": (1, 0, 1, False)}


def test_county_by_district_suppresses_small_pairs(spark, edge_dir):
    kept = [(r["CD"], r["CountyName"]) for r in jobs.county_by_district(spark, edge_dir).collect()]
    assert kept == [("01", "Ash"), ("02", "Birch")]
    dropped = {(r["CD"], r["CountyName"]) for r in jobs.suppressed_cells(spark, edge_dir).collect()}
    assert dropped == {("02", "Ash"), ("2", "Birch")}


def test_daily_returns_and_running_total(spark, edge_dir):
    rows = jobs.cumulative_returns(spark, edge_dir, as_of=AS_OF).collect()
    got = [
        (r["ReturnDate"], r["DayOfWeek"], r["TotalReturned"], r["InPersonTotal"], r["InPersonDem"], r["InPersonRep"],
         r["InPersonUnknown"], r["MailTotal"], r["MailDem"], r["MailRep"], r["MailUnknown"], r["CumTotalReturned"])
        for r in rows
    ]
    assert got == [
        (dt.date(2026, 9, 18), "Friday", 1, 0, 0, 0, 0, 1, 1, 0, 0, 1),
        (dt.date(2026, 9, 21), "Monday", 4, 2, 0, 1, 1, 2, 1, 0, 1, 5),
    ]


def test_cohort_statewide(spark, edge_dir):
    got = {r["Cycle"]: tuple(r)[1:] for r in jobs.cohort_statewide(spark, edge_dir, as_of=AS_OF).collect()}
    assert got == {
        "NOW": (1, 1, 1, 0, 1, 2),
        "BASE": (2, 0, 0, 1, 0, 1),
        "EXTRA": (0, 0, 0, 0, 1, 0),
        "SAME": (1, 0, 0, 0, 0, 0),
        "REG": (3, 1, 1, 1, 2, 0),
    }


def test_same_point_cut_follows_the_kept_ballot(spark, edge_dir):
    rows = jobs.same_point_cut(spark, edge_dir, as_of=AS_OF).collect()
    assert [(r["IDENTIFICATION_NUMBER"], r["DaysOut"], r["Cutoff"]) for r in rows] == [(1, 34, dt.date(2025, 10, 1))]


def test_best_ballot_prefers_resolution_over_receipt(spark, edge_dir):
    best = {r["IDENTIFICATION_NUMBER"]: r["BALLOT_STATUS"] for r in jobs.best_ballot(spark, edge_dir).collect()}
    assert best[4] == "Marked" and best[1] == "Marked" and 7 not in best


def test_total_row_comes_first_and_adds_up(spark, edge_dir):
    rows = jobs.with_total_row(spark, edge_dir).collect()
    got = [(r["CountyName"], r["IsTotal"], r["VotedCount"], r["OutCount"]) for r in rows]
    assert got == [(N, True, 5, 2), ("Ash", False, 3, 1), ("Birch", False, 2, 1)]


def test_race_shares_leave_unmatched_voters_out(spark, edge_dir):
    rows = jobs.race_shares(spark, edge_dir, as_of=AS_OF).where("Area = 'statewide' AND Cycle IN ('NOW', 'BASE')").collect()
    assert {(r["Cycle"], r["Race"]): round(r["Share"], 4) for r in rows} == {
        ("NOW", "W"): 0.25,
        ("NOW", "B"): 0.25,
        ("NOW", "H"): 0.25,
        ("NOW", "O"): 0.25,
        ("BASE", "W"): 0.6667,
        ("BASE", "A"): 0.3333,
    }


def test_pace_curve_counts_early_receipts_at_the_horizon(spark, edge_dir):
    rows = {r["DaysOut"]: (r["NowReturned"], r["SameReturned"]) for r in jobs.pace_curve(spark, edge_dir).collect()}
    assert sorted(rows) == list(range(47))
    expected = {0: (6, 2), 20: (6, 2), 21: (6, 1), 33: (6, 1), 34: (5, 1), 35: (5, 0), 43: (5, 0), 44: (1, 0), 46: (1, 0)}
    assert {d: rows[d] for d in expected} == expected


def test_chase_list_ranks_ties_by_county(spark, edge_dir):
    rows = jobs.outstanding_chase_precincts(spark, edge_dir, size=1).collect()
    assert [(r["District"], r["CountyName"], r["PrecinctName"]) for r in rows] == [("02", "Ash", "A2")]
