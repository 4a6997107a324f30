"""Declared schemas of the input tables.

Types are declared rather than inferred so that every job sees the same
columns whatever the file format or writer. Column names are the source
systems' own, and the published reports keep them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BALLOT_FIELDS = (
    ("IDENTIFICATION_NUMBER", _L),
    ("ELECTION_NAME", _S),
    ("BALLOT_STATUS", _S),
    ("BALLOT_RECEIPT_DATE", _TS),
    ("ONGOING", _S),
    ("LOCALITY_NAME", _S),
    ("PRECINCT_NAME", _S),
    ("CONG_CODE_VALUE", _S),
)

BALLOTS = _schema(*BALLOT_FIELDS, ("LOADED_AT", _TS))
BALLOTS_PRIOR = _schema(*BALLOT_FIELDS)

VOTERS = _schema(
    ("StateFileID", _L),
    ("VoterFileVANID", _L),
    ("CountyName", _S),
    ("PrecinctName", _S),
    ("CD", _S),
    ("likelyparty", _S),
    ("SupportScore", T.DoubleType()),
    ("CodedRaceName", _S),
)

LOCALITIES = _schema(("LOCALITYNAME", _S), ("CountyName", _S))

HISTORY_BASE = _schema(("IDENTIFICATION_NUMBER", _L), ("CONG_CODE_VALUE", _S), ("ABSENTEE", _S))
HISTORY_EXTRA = _schema(("IDENTIFICATION_NUMBER", _L), ("ABSENTEE", _S))

BALLOT_ISSUES = _schema(("IDENTIFICATION_NUMBER", _L), ("ELECTION_NAME", _S), ("ISSUE_DATE", _D))
VOTER_BIRTHS = _schema(("StateFileID", _L), ("BirthYear", T.IntegerType()))

CYCLES = _schema(
    ("election_name", _S),
    ("election_day", _D),
    ("label", _S),
    ("cycle_start", _D),
    ("current_key", _S),
    ("base_key", _S),
    ("base_label", _S),
    ("base_source", _S),
    ("extra_key", _S),
    ("extra_label", _S),
    ("extra_source", _S),
    ("same_key", _S),
    ("same_label", _S),
    ("same_source", _S),
    ("same_election_day", _D),
    ("targets", T.ArrayType(_S)),
    ("min_ballots", T.IntegerType()),
)

# Every input of the morning batch by table name, in load order.
INPUTS: dict[str, T.StructType] = {
    "ballots": BALLOTS,
    "voters": VOTERS,
    "localities": LOCALITIES,
    "history_base": HISTORY_BASE,
    "history_extra": HISTORY_EXTRA,
    "ballots_prior": BALLOTS_PRIOR,
    "cycles": CYCLES,
}

# Inputs that only single reports need.
EXTRA_INPUTS: dict[str, T.StructType] = {"ballot_issues": BALLOT_ISSUES, "voter_births": VOTER_BIRTHS}

# Comparison tables are named by the cycle settings; each must carry one of
# these shapes.
COMPARISON_SCHEMAS = {
    "history_base": HISTORY_BASE,
    "history_extra": HISTORY_EXTRA,
    "ballots_prior": BALLOTS_PRIOR,
}
