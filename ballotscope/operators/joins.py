"""A left equi-join that spreads right-side keys with very many rows over tasks.

Ballots, cohort members and kept-ballot versions are joined to the voter
file with a left join on the voter id. Spark's adaptive skew handling splits
only the preserved (left) side of a left outer join, and not at all when the
join reuses the left side's existing partitioning, as it does after the
one-ballot-per-voter window. A voter id listed very many times in the voter
file would then bring all of its rows, and all of its output, to one task.

:func:`left_join_spread_hot_keys` first finds the keys holding more than
``hot_rows`` right rows. It counts keys in a seeded Bernoulli sample of the
key column, sized so that a key at the bound is expected about
:data:`SAMPLED_ROWS_AT_BOUND` times, so only the sample moves through the
shuffle, not every right key; keys seen at least half that often count as
hot, and a key at the bound is missed with probability below one in
100,000. There are at most ``2 * right rows / hot_rows`` such keys, so the
collected list and its broadcast are bounded. When the bound is small
enough for the sample to be the whole table, the counts are exact. With no
hot key the result is the plain left join and its plan. Otherwise the hot
keys are joined apart: each of their right rows gets a salt in
``[0, ceil(n / hot_rows))`` (``n`` estimated from the sample), each matching
left row is repeated once per salt, and the pair joins on key and salt, so
every (left, right) pair is produced exactly once and no task gets much
more than ``hot_rows`` right rows of one key. A key found in the sample
always has right rows, so an inner join is exact for it whatever the
estimate; the other keys keep the left join, NULL left keys included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Right-side rows of one key above which the key is split over several tasks.
HOT_KEY_ROWS = 500_000
# Expected sampled rows of a key at that bound when hot keys are found by sampling.
SAMPLED_ROWS_AT_BOUND = 100


def hot_keys(right: DataFrame, right_key: str, hot_rows: int, seed: int = 17) -> list[tuple[object, int]]:
    """Keys of ``right`` with more than ``hot_rows`` rows, with their (estimated) row counts."""
    fraction = min(1.0, SAMPLED_ROWS_AT_BOUND / hot_rows)
    keys = right.select(F.col(right_key).alias("_hot_key")).where(F.col("_hot_key").isNotNull())
    if fraction < 1.0:
        keys = keys.sample(fraction=fraction, seed=seed)
        floor = SAMPLED_ROWS_AT_BOUND // 2
    else:
        floor = hot_rows + 1
    rows = keys.groupBy("_hot_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= F.lit(floor)).collect()
    return [(r["_hot_key"], max(1, round(r["_n"] / fraction))) for r in rows]


def left_join_spread_hot_keys(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, hot_rows: int | None = None
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``, with hot right keys split.

    The key columns must have different names; the result has the columns of
    ``left`` followed by those of ``right``. ``hot_rows`` defaults to
    :data:`HOT_KEY_ROWS`.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    if hot_rows < 1:
        raise ValueError("hot_rows must be at least 1")
    columns = [*left.columns, *right.columns]
    hot = hot_keys(right, right_key, hot_rows)
    if not hot:
        return left.join(right, left[left_key] == right[right_key], "left").select(*columns)

    schema = T.StructType(
        [
            T.StructField("_hot_key", right.schema[right_key].dataType, False),
            T.StructField("_salts", T.IntegerType(), False),
        ]
    )
    # One row per hot key; bounded by right rows / hot_rows, so safe to broadcast.
    salts = F.broadcast(left.sparkSession.createDataFrame([(k, -(-n // hot_rows)) for k, n in hot], schema))

    cold_left = left.join(salts, left[left_key] == salts["_hot_key"], "left_anti")
    cold_right = right.join(salts, right[right_key] == salts["_hot_key"], "left_anti")
    cold = cold_left.join(cold_right, cold_left[left_key] == cold_right[right_key], "left").select(*columns)

    hot_left = (
        left.join(salts, left[left_key] == salts["_hot_key"], "inner")
        .withColumn("_left_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        .drop("_hot_key", "_salts")
    )
    hot_right = (
        right.join(salts, right[right_key] == salts["_hot_key"], "inner")
        .withColumn("_right_salt", F.pmod(F.monotonically_increasing_id(), F.col("_salts").cast("long")).cast("int"))
        .drop("_hot_key", "_salts")
    )
    spread = hot_left.join(
        hot_right,
        (hot_left[left_key] == hot_right[right_key]) & (hot_left["_left_salt"] == hot_right["_right_salt"]),
        "inner",
    ).select(*columns)
    return cold.unionByName(spread)
