"""Forecasts of returns: nothing loaded later enters them, and they beat carrying the returns so far forward."""

from __future__ import annotations

import datetime as dt
import os

from ballotscope.plans import jobs
from ballotscope.plans.equivalent_sql import KEPT_CTE
from compare import duck, sql_rows

RETURNED = f"WITH {KEPT_CTE} SELECT CountyName, count(*) FILTER (Returned) FROM cells GROUP BY CountyName"

BY_DATE = f"WITH {KEPT_CTE} SELECT BALLOT_RECEIPT_DATE::date, count(*) FROM cells WHERE Returned GROUP BY 1"


def as_loaded_before(spark, source: str, target, morning: dt.date) -> str:
    """The tables of ``source`` as they stood on ``morning``."""
    for name in os.listdir(source):
        if name != "ballots.parquet":
            os.symlink(os.path.join(source, name), target / name)
    loaded = spark.read.parquet(f"{source}/ballots.parquet").where(f"LOADED_AT < timestamp_ntz '{morning} 06:00:00'")
    loaded.write.parquet(str(target / "ballots.parquet"))
    return str(target)


def test_forecasts_use_earlier_rows_alone_and_come_near(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    rows = jobs.forecast_final_returns(spark, source).collect()
    final = dict(sql_rows(duck(source), RETURNED))
    assert {r.CountyName: r.Final for r in rows} == {r.CountyName: final.get(r.CountyName, 0) for r in rows}
    mornings = sorted({r.AsOf for r in rows})
    assert mornings == [dt.date(2026, 10, day) for day in (6, 13, 20, 27)]
    for day in mornings:
        own = [r for r in rows if r.AsOf == day]
        error, carried = (sum(abs(guess(r) - r.Final) for r in own) for guess in (lambda r: r.Forecast, lambda r: r.SoFar))
        assert error <= 0.5 * carried

    # The same tables as they stood on the second morning.
    earlier = as_loaded_before(spark, source, tmp_path, mornings[1])
    then = {r.CountyName: r for r in jobs.forecast_final_returns(spark, earlier).collect() if r.AsOf == mornings[1]}
    for r in rows:
        if r.AsOf == mornings[1]:
            assert (r.SoFar, r.Forecast) == (then[r.CountyName].SoFar, then[r.CountyName].Forecast)
            assert r.SoFar == then[r.CountyName].Final


def test_latest_days_are_corrected_from_earlier_loads_alone(spark, data_root, tmp_path):
    source, morning = os.path.join(data_root, "sf0.01"), dt.date(2026, 10, 20)
    rows = jobs.nowcast_daily_returns(spark, source).collect()
    assert len(rows) == 30 * 7 == len({(r.AsOf, r.ReceiptDate) for r in rows})
    # Each ballot is in `cells` once per crosswalk and voter row, so the voter file and the crosswalk are left out.
    counted = BY_DATE.replace("FROM cells", "FROM (SELECT DISTINCT ON (IDENTIFICATION_NUMBER) * FROM cells)")
    final = dict(sql_rows(duck(source), counted))
    assert all(r.Final == final.get(r.ReceiptDate, 0) for r in rows)
    off = sum(abs(r.Estimate - r.Final) for r in rows)
    assert off <= 0.5 * sum(abs(r.SoFar - r.Final) for r in rows)

    earlier = as_loaded_before(spark, source, tmp_path, morning)
    so_far = dict(sql_rows(duck(earlier), counted))
    then = {(r.AsOf, r.ReceiptDate): r for r in jobs.nowcast_daily_returns(spark, earlier).collect()}
    for r in rows:
        if r.AsOf == morning:
            assert r.SoFar == so_far.get(r.ReceiptDate, 0)
        if r.AsOf <= morning:
            old = then[r.AsOf, r.ReceiptDate]
            assert (r.SoFar, r.Estimate) == (old.SoFar, old.Estimate)
