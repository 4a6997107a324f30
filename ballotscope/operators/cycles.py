"""Cycle settings: one row per configured election.

The settings table is tiny and fixed, so the one row of the active election
is collected to the driver and its values (dates, targets, thresholds,
comparison sources) become literals in every plan, which lets Catalyst fold
them and push the filters into the scans.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotscope.functions import rules as R

DEFAULT_LABEL = "Absentee Tracker"
REGISTERED_KEY = "REG"
REGISTERED_LABEL = "Registered"


class UnconfiguredElectionError(ValueError):
    """The detected election has no row in the cycle settings."""


@dataclass(frozen=True)
class Cycle:
    """Settings of one election cycle."""

    election_name: str
    election_day: dt.date
    cycle_start: dt.date
    label: str | None
    current_key: str
    base_key: str | None
    base_label: str | None
    base_source: str | None
    extra_key: str | None
    extra_label: str | None
    extra_source: str | None
    same_key: str | None
    same_label: str | None
    same_source: str | None
    same_election_day: dt.date | None
    targets: tuple[str, ...]
    min_ballots: int

    @property
    def page_label(self) -> str:
        return self.label if self.label is not None else DEFAULT_LABEL

    @property
    def has_baseline(self) -> bool:
        return self.base_key is not None and self.base_source is not None

    @property
    def election_years(self) -> dict[str, int]:
        """Election year per cohort: of its election day, else as its published key ends (G22); without either, none."""
        years = {"NOW": self.election_day.year}
        for tag, key in (("BASE", self.base_key), ("EXTRA", self.extra_key), ("SAME", self.same_key)):
            ending = re.search("[0-9]{2}$", key or "")
            if ending:
                years[tag] = 2000 + int(ending[0])
        if self.same_election_day is not None:
            years["SAME"] = self.same_election_day.year
        return years


def cycle_from_row(row, election: str) -> Cycle:
    """Settings from a collected settings row; raises when the row is absent."""
    if row is None or row["election_name"] is None:
        raise UnconfiguredElectionError(f"election {election!r} has no cycle settings")
    r = row.asDict()
    r["targets"] = tuple(r["targets"] or ())
    return Cycle(**{k: r[k] for k in Cycle.__dataclass_fields__})


def cycle_settings(cycles: DataFrame, election: str) -> Cycle:
    """The settings row of ``election`` (exact name); raises when it is not configured."""
    rows = cycles.where(F.col("election_name") == F.lit(election)).limit(1).collect()
    return cycle_from_row(rows[0] if rows else None, election)


def resolve_cycle(cycles: DataFrame, election: str, run_time: dt.datetime, source: str) -> DataFrame:
    """The published metadata row of the election's cycle.

    A lazy one-row plan over the settings table: ``raise_error`` fails the job
    when the election is not configured, so nothing downstream is written.
    """
    matched = cycles.where(F.col("election_name") == F.lit(election))
    found = matched.agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct("election_name", "label", "election_day", "cycle_start"), ignorenulls=True).alias("_c"),
    )
    missing = F.raise_error(F.lit(f"election {election!r} has no cycle settings"))
    c = F.col("_c")
    return found.select(
        F.when(F.col("_n") == 0, missing.cast("string"))
        .otherwise(F.lit(run_time.strftime("%Y-%m-%d %H:%M")))
        .alias("last_updated"),
        F.lit(source).alias("source"),
        c["election_name"].alias("election_name"),
        F.coalesce(c["label"], F.lit(DEFAULT_LABEL)).alias("election_label"),
        R.iso_date(c["election_day"]).alias("election_day"),
        R.iso_date(c["cycle_start"]).alias("cycle_start"),
    )
