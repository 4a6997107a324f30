"""One reporting run: its inputs, election, settings and shared intermediate plans.

A :class:`ReportRun` resolves the active election and its settings with one
small collected query, then exposes the lazily built DataFrames every
report starts from. Each property is built once, so reports of one run
share one plan for the kept ballots.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotscope.operators import ballots as B
from ballotscope.operators import cohorts as C
from ballotscope.operators import voters as V
from ballotscope.operators.cycles import Cycle, cycle_from_row
from ballotscope.sources import schemas
from ballotscope.sources.tables import Inputs

SOURCE = "state absentee ballot list"


class ReportRun:
    """Inputs and shared plans of one run of the reports.

    The run day (``as_of``) and run time come from the clock unless given.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        election: str | None = None,
        as_of: dt.date | None = None,
        run_time: dt.datetime | None = None,
        source: str = SOURCE,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = Inputs(spark, data_dir)
        self._election = election
        now = dt.datetime.now()
        self.run_time = run_time or (dt.datetime.combine(as_of, now.time()) if as_of else now)
        self.as_of = as_of or self.run_time.date()
        self.source = source

    @cached_property
    def _resolved(self):
        """The election and its settings row, found with one small collected query."""
        cycles = self.inputs.cycles
        if self._election is not None:
            rows = cycles.where(F.col("election_name") == F.lit(self._election)).limit(1).collect()
            return self._election, (rows[0] if rows else None)
        active = B.active_election(self.inputs.ballots)
        rows = active.join(cycles, active["ElectionName"] == cycles["election_name"], "left").collect()
        if not rows:
            raise B.NoElectionError("the ballot list names no election")
        return rows[0]["ElectionName"], rows[0]

    @property
    def election(self) -> str:
        """The given election, else the active one in the ballot list."""
        return self._resolved[0]

    @cached_property
    def cycle(self) -> Cycle:
        """Settings of the election; raises when it is not configured."""
        return cycle_from_row(self._resolved[1], self.election)

    def require_cycle(self) -> Cycle:
        """The settings, resolved now so that a missing configuration fails before any write."""
        return self.cycle

    @cached_property
    def live(self) -> DataFrame:
        return B.live_ballots(self.inputs.ballots, self.election)

    @cached_property
    def best(self) -> DataFrame:
        return B.best_ballot(self.live)

    @cached_property
    def matched(self) -> DataFrame:
        """Kept ballots joined to the voter file and classified; StateFileID marks a match."""
        return V.classify(V.matched_rows(self.best, self.inputs.voters))

    @cached_property
    def cells(self) -> DataFrame:
        """Classified rows with the reported county, precinct and district."""
        return V.geography(self.matched, self.inputs.localities)

    @cached_property
    def now_returned(self) -> DataFrame:
        return B.returned_ballots(self.best)

    def comparison_or_empty(self, source: str | None, shape: str) -> DataFrame:
        """The comparison table, or an empty one of its shape when the cycle has no such comparison."""
        found = self.comparison(source, shape)
        return self.spark.createDataFrame([], schemas.COMPARISON_SCHEMAS[shape]) if found is None else found

    def comparison(self, source: str | None, shape: str) -> DataFrame | None:
        return None if source is None else self.inputs.comparison(source, shape)

    @cached_property
    def same_cut(self) -> DataFrame | None:
        c = self.cycle
        prior = self.comparison(c.same_source, "ballots_prior")
        if prior is None or c.same_election_day is None:
            return None
        return C.same_point_cut(prior, c.election_day, c.same_election_day, self.as_of)

    @cached_property
    def stacked(self) -> DataFrame:
        c = self.cycle
        return C.stack_cohorts(
            self.now_returned,
            self.comparison(c.base_source, "history_base"),
            self.comparison(c.extra_source, "history_extra"),
            self.same_cut,
            self.inputs.voters,
        )

    @cached_property
    def cohort_counts(self) -> DataFrame:
        return C.cohort_counts(self.stacked)


def most_common_county(voters: DataFrame) -> str | None:
    """The non-NULL voter-file county with the most rows (ties to the smallest name)."""
    rows = (
        voters.where(F.col("CountyName").isNotNull())
        .groupBy("CountyName")
        .count()
        .orderBy(F.col("count").desc(), F.col("CountyName"))
        .limit(1)
        .collect()
    )
    return rows[0]["CountyName"] if rows else None
