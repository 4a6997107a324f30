"""Exact ties, NULL ids, election ties, empty input and input order."""

from __future__ import annotations

import datetime as dt
import random

from ballotscope.operators import ballots as B
from ballotscope.operators import geography as G
from ballotscope.sources import schemas
from compare import normalise, spark_rows

T0 = dt.datetime(2026, 10, 1, 5)
R = dt.datetime(2026, 9, 25, 10, 30)


def _ballots(spark, rows):
    return spark.createDataFrame(rows, schemas.BALLOTS)


def test_tie_breakers_decide_between_equal_status_and_receipt(spark):
    rows = [
        (1, "E", "Marked", R, "True", "B CITY", "P2", None, T0),
        (1, "E", "Marked", R, "True", "B CITY", "P2", "02", T0),
        (1, "E", "Marked", R, "True", "A CITY", "P9", "02", T0),
        (2, "E", "On Machine", R, "False", "X", "P1", "05", T0 + dt.timedelta(days=1)),
        (2, "E", "On Machine", R, "False", "X", "P1", "05", T0),
        (None, "E", "Unmarked", None, "True", "X", "P1", "05", T0),
        (None, "E", "Marked", None, "True", "X", "P1", "05", T0),
        (None, "E", "Deleted", R, "True", "X", "P1", "05", T0),
    ]
    best = {r["IDENTIFICATION_NUMBER"]: r for r in B.best_ballot(B.live_ballots(_ballots(spark, rows), "E")).collect()}
    assert best[1]["CONG_CODE_VALUE"] == "02" and best[1]["LOCALITY_NAME"] == "A CITY"
    assert best[2]["LOADED_AT"] == T0
    assert best[None]["BALLOT_STATUS"] == "Marked"
    assert len(best) == 3


def test_input_order_and_partitioning_change_nothing(spark):
    rng = random.Random(7)
    statuses = ["Marked", "MARKED ", "Pre-Processed", "On Machine", "on machine", "Unmarked", "Issued", None]
    rows = []
    for i in range(400):
        voter = rng.choice([None, *range(60)])
        received = None if rng.random() < 0.3 else R + dt.timedelta(hours=rng.randint(0, 6))
        rows.append((voter, "E", rng.choice(statuses), received, rng.choice(["True", "False", None]),
                     rng.choice(["A", "B", None]), rng.choice(["P1", "P2"]), rng.choice(["01", "1", None]), T0))
    want = normalise(spark_rows(B.best_ballot(B.live_ballots(_ballots(spark, rows), "E"))))
    for seed in (1, 2):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = _ballots(spark, shuffled).repartition(5)
        assert normalise(spark_rows(B.best_ballot(B.live_ballots(df, "E")))) == want


def test_election_ties_go_to_the_smallest_name_and_undated_ranks_last(spark):
    rows = [
        (1, "b election", "Marked", R, "True", "X", "P", "01", T0),
        (2, "a election", "Marked", R, "True", "X", "P", "01", T0),
        (3, "z election", "Marked", None, "True", "X", "P", "01", T0),
        (4, None, "Marked", R + dt.timedelta(days=9), "True", "X", "P", "01", T0),
    ]
    assert B.detect_election(_ballots(spark, rows)) == "a election"
    only_undated = [(3, "z election", "Marked", None, "True", "X", "P", "01", T0)]
    assert B.detect_election(_ballots(spark, only_undated)) == "z election"


def test_no_named_election_is_an_error(spark):
    import pytest

    rows = [(1, None, "Marked", R, "True", "X", "P", "01", T0)]
    with pytest.raises(B.NoElectionError):
        B.detect_election(_ballots(spark, rows))


def test_statewide_summary_of_nothing_is_zero(spark):
    empty = spark.createDataFrame(
        [], "CountyName string, PrecinctName string, CD string, " + ", ".join(f"{c} bigint" for c in G.M15)
    )
    row = G.statewide_summary(empty).first()
    assert all(row[c] == 0 for c in G.M15) and row["CountyCount"] == 0 and row["PrecinctCount"] == 0
