"""Voter ids with very many voter-file rows: the split join gives the plain join's rows."""

from __future__ import annotations

import pytest

from ballotscope.operators import joins
from ballotscope.plans import jobs
from compare import normalise


def _plain(left, left_key, right, right_key):
    return left.join(right, left[left_key] == right[right_key], "left").select(*left.columns, *right.columns)


def test_split_join_equals_left_join(spark):
    # Made-up rows: key 1 is very hot (with exact repeats), key 3 is hot but unused on the left.
    right = spark.createDataFrame(
        [(1, "a")] * 20 + [(1, f"b{i}") for i in range(17)] + [(2, "c"), (2, "d"), (2, None)] + [(3, "e")] * 12,
        "StateFileID long, Attr string",
    )
    left = spark.createDataFrame(
        [(1, "x"), (1, "y"), (2, "z"), (4, "w"), (None, "n"), (None, "m")],
        "IDENTIFICATION_NUMBER long, Tag string",
    )
    assert sorted(k for k, _ in joins.hot_keys(right, "StateFileID", 5)) == [1, 3]
    got = joins.left_join_spread_hot_keys(left, "IDENTIFICATION_NUMBER", right, "StateFileID", hot_rows=5)
    want = _plain(left, "IDENTIFICATION_NUMBER", right, "StateFileID")
    assert got.columns == want.columns
    assert normalise(got.collect()) == normalise(want.collect())
    assert got.count() == 2 * 37 + 3 + 1 + 2


def test_no_hot_key_keeps_the_plain_join(spark):
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "StateFileID long, Attr string")
    left = spark.createDataFrame([(1, "x"), (3, "y")], "IDENTIFICATION_NUMBER long, Tag string")
    got = joins.left_join_spread_hot_keys(left, "IDENTIFICATION_NUMBER", right, "StateFileID", hot_rows=2)
    assert "Union" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert normalise(got.collect()) == normalise(_plain(left, "IDENTIFICATION_NUMBER", right, "StateFileID").collect())


def test_rejects_a_bound_below_one(spark):
    df = spark.createDataFrame([(1,)], "StateFileID long")
    with pytest.raises(ValueError):
        joins.left_join_spread_hot_keys(df.withColumnRenamed("StateFileID", "k"), "k", df, "StateFileID", hot_rows=0)


@pytest.mark.parametrize("job", ["precinct_summary", "statewide_summary", "cohort_counts", "match_voters"])
def test_jobs_agree_when_every_repeated_voter_id_is_hot(spark, data_root, monkeypatch, job):
    folder = f"{data_root}/odd"
    want = normalise(getattr(jobs, job)(spark, folder).collect())
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    assert normalise(getattr(jobs, job)(spark, folder).collect()) == want


def test_backfill_agrees_when_every_repeated_voter_id_is_hot(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    want = normalise(jobs.backfill_daily_summaries(spark, folder).collect())
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    assert normalise(jobs.backfill_daily_summaries(spark, folder).collect()) == want


def test_sampled_detection_finds_a_key_at_a_third_of_the_rows(spark):
    # Made-up voter ids: one id holds a third of 60,000 rows, the rest are unique.
    right = spark.range(60_000).selectExpr("IF(id % 3 = 0, -1, id) AS StateFileID")
    found = joins.hot_keys(right, "StateFileID", hot_rows=4_000)
    assert [k for k, _ in found] == [-1]
    assert abs(found[0][1] - 20_000) < 6_000
    left = spark.createDataFrame([(-1,), (5,), (6,)], "IDENTIFICATION_NUMBER long")
    got = joins.left_join_spread_hot_keys(left, "IDENTIFICATION_NUMBER", right, "StateFileID", hot_rows=4_000)
    assert got.count() == 20_000 + 1 + 1
    assert got.where("IDENTIFICATION_NUMBER = 6 AND StateFileID IS NULL").count() == 1
