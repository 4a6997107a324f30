"""The statewide summary as each morning's run would have seen it.

Recomputing the whole pipeline once per morning would read the ballot list
once per day of the cycle. Instead each ballot row gets the first morning
whose load includes it, and each voter's kept ballot is tracked as a short
list of versions: the best row among the rows loaded so far, valid from the
morning it took over until the morning a better row replaced it. Each
version adds its counts on its first morning and takes them back on the
morning it is replaced, so every daily figure is a running sum of these
changes over the calendar.

The per-voter work is a window over at most one row per voter and morning
(rows of one voter that load on the same morning are first reduced to their
best with a partial aggregate, so even the NULL-id voter stays small), and
everything after the voter-file join is aggregated to the calendar, or to
cells by morning, before any window runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotscope.operators import joins as J
from ballotscope.operators import voters as V
from ballotscope.operators.ballots import KEPT_COLUMNS, best_key

# The morning load is complete at this hour; a run on day D sees the rows
# loaded before D at this hour.
LOAD_CUTOFF_HOUR = 6


def first_morning(first_day: dt.date, cutoff_hour: int = LOAD_CUTOFF_HOUR) -> Column:
    """The first morning whose run includes the row, never before ``first_day``."""
    day = F.date_add(F.to_date(F.col("LOADED_AT") - F.expr(f"INTERVAL {cutoff_hour} HOURS")), 1)
    return F.greatest(day, F.lit(first_day))


def kept_versions(live_ranked: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each voter's kept ballot over time: (ballot columns, FromDay, ToDay), ToDay NULL while current."""
    arrivals = live_ranked.withColumn("FromDay", first_morning(first_day)).where(F.col("FromDay") <= F.lit(last_day))
    per_morning = arrivals.groupBy("IDENTIFICATION_NUMBER", "FromDay").agg(
        F.min(best_key(live_ranked.columns)).alias("_k")
    )
    so_far = Window.partitionBy("IDENTIFICATION_NUMBER").orderBy("FromDay")
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_morning.select(
        F.col("FromDay"),
        F.lead("FromDay").over(so_far).alias("ToDay"),
        F.min("_k").over(running).alias("_k"),
    ).select("FromDay", "ToDay", *[F.col(f"_k.{c}").alias(c) for c in KEPT_COLUMNS])


SNAPSHOT_MEASURES = ("TotalMatchedVoters", "VotedCount", "OutCount", "DemVotedCount", "RepVotedCount")


def backfill_daily_summaries(
    live_ranked: DataFrame,
    voters: DataFrame,
    localities: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """One statewide summary row per morning from ``first_day`` to ``last_day``.

    ``live_ranked`` holds the election's live ballot rows with StatusRank.
    The last morning equals the statewide summary over every row loaded by then.
    """
    versions = kept_versions(live_ranked, first_day, last_day)
    v = voters.select("StateFileID", *V.VOTER_COLUMNS)
    joined = J.left_join_spread_hot_keys(versions, "IDENTIFICATION_NUMBER", v, "StateFileID")
    cells = V.geography(V.classify(joined), localities)

    returned, lean = F.col("Returned"), F.col("Lean")
    measures = {
        "TotalMatchedVoters": F.col("VoterFileVANID").isNotNull(),
        "VotedCount": returned,
        "OutCount": F.col("Outstanding"),
        "DemVotedCount": returned & (lean == "Dem"),
        "RepVotedCount": returned & (lean == "Rep"),
    }
    changes = F.array(
        F.struct(F.col("FromDay").alias("Day"), F.lit(1).alias("Sign")),
        F.struct(F.col("ToDay").alias("Day"), F.lit(-1).alias("Sign")),
    )
    events = (
        cells.select(
            "CountyName",
            "PrecinctName",
            "CD",
            *[F.coalesce(cond, F.lit(False)).cast("int").alias(name) for name, cond in measures.items()],
            F.explode(changes).alias("_e"),
        )
        .where(F.col("_e.Day").isNotNull())
        .select("*", F.col("_e.Day").alias("Day"), F.col("_e.Sign").alias("Sign"))
        .drop("_e")
    )

    state_changes = events.groupBy("Day").agg(
        *[F.sum(F.col(name) * F.col("Sign")).alias(f"d{name}") for name in SNAPSHOT_MEASURES]
    )
    cell_keys = ("CountyName", "PrecinctName", "CD")
    per_cell = events.groupBy(*cell_keys, "Day").agg(F.sum("Sign").alias("_dRows"))
    by_cell = Window.partitionBy(*cell_keys).orderBy("Day")
    cell_rows = per_cell.withColumn(
        "_rows", F.sum("_dRows").over(by_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_before", F.lag("_rows", 1, 0).over(by_cell))
    cell_changes = cell_rows.groupBy("Day").agg(
        F.sum((F.col("_rows") > 0).cast("int") - (F.col("_before") > 0).cast("int")).alias("dPrecinctCount")
    )

    days = (last_day - first_day).days + 1
    spark = live_ranked.sparkSession
    calendar = spark.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("Day"))
    daily = calendar.join(state_changes, "Day", "left").join(cell_changes, "Day", "left")
    to_date = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        F.col("Day").alias("SnapshotDate"),
        *[
            F.sum(F.coalesce(F.col(f"d{name}"), F.lit(0))).over(to_date).cast("long").alias(name)
            for name in (*SNAPSHOT_MEASURES, "PrecinctCount")
        ],
    ).orderBy("SnapshotDate")
