"""The column rules on small hand-made rows, odd spellings included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotscope.functions import rules as R


def _eval(spark, column, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(column(F.col("x"))).collect()]


def test_status_rank_folds_case_and_trailing_blanks(spark):
    values = ["Marked", "MARKED", "Marked ", " Marked", "Pre-Processed", "on machine", "On Machine  ", "Unmarked",
              "Issued", "FWAB - Marked", None]
    assert _eval(spark, R.status_rank, values) == [1, 1, 1, 5, 2, 3, 3, 4, 5, 5, 5]


def test_live_status_drops_deleted_not_issued_and_null(spark):
    values = ["Deleted", "NOT ISSUED", "not issued ", " Deleted", "Marked", None]
    assert _eval(spark, R.is_live, values) == [False, False, False, True, True, False]


@pytest.mark.parametrize(
    "party,score,lean",
    [
        ("sd", None, "Dem"), ("LD", 10.0, "Dem"), ("lr", 90.0, "Rep"), ("sr", None, "Rep"),
        ("nd", 50.0, "Dem"), ("nd ", 49.9, "Rep"), ("U", None, "Unknown"), ("i", 80.0, "Dem"),
        ("zz", 80.0, "Unknown"), (None, 80.0, "Unknown"), (" sd", 90.0, "Unknown"),
    ],
)
def test_party_lean(spark, party, score, lean):
    df = spark.createDataFrame([(party, score)], "likelyparty string, SupportScore double")
    assert df.select(R.party_lean()).first()[0] == lean


def test_race_bucket_prefixes(spark):
    values = ["White (high)", "WHITE", "black ", "Hispanic or Latino", "Asian American/Pacific Islander",
              "Multiple", "Uncoded", "Native American", None, " White"]
    assert _eval(spark, R.race_bucket, values) == ["W", "W", "B", "H", "A", "O", "O", "O", "O", "O"]


def test_normalize_district(spark):
    values = ["07", "7", " 03", "11", "+5", "007", "0", "00", "123", "7.0", "XX", "", None, "-3", "99", "100"]
    want = ["07", "07", "03", "11", "05", "07", None, None, None, None, None, None, None, None, "99", None]
    assert _eval(spark, R.normalize_district, values) == want


def test_early_vote_flag(spark):
    values = ["True", "True (mail)", "TRUE", "True - FWAB", "False", None, " True", "true"]
    assert _eval(spark, R.is_early_vote, values) == [True, True, True, True, False, False, False, True]


def test_outstanding_needs_open_flag_and_no_receipt(spark):
    df = spark.createDataFrame(
        [(None, "True"), (None, "true "), (None, "TRUE"), (None, None), (None, "False"), ("2026-10-01 00:00:00", "True")],
        "r string, o string",
    ).select(F.to_timestamp_ntz("r").alias("BALLOT_RECEIPT_DATE"), F.col("o").alias("ONGOING"))
    assert [r[0] for r in df.select(R.is_outstanding()).collect()] == [True, True, True, False, False, False]


def test_return_date_bins_early_receipts_and_keeps_null(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("2026-09-10 08:00:00",), ("2026-09-21 23:59:00",), (None,), ("2062-10-30 10:00:00",)], "r string"
    ).select(F.to_timestamp_ntz("r").alias("r"))
    got = [x[0] for x in df.select(R.return_date("r", dt.date(2026, 9, 18))).collect()]
    assert got == [dt.date(2026, 9, 18), dt.date(2026, 9, 21), None, dt.date(2062, 10, 30)]


def test_weekday_name_is_full_english(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2026, 9, 18),)], "d date")
    assert df.select(R.weekday_name("d")).first()[0] == "Friday"
