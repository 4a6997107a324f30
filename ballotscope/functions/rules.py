"""Column rules shared by every report.

Each function builds a native Spark Column expression, so the rules stay
inside whole-stage codegen and are pushed as close to the scan as Catalyst
allows. Source systems type names, codes and flags by hand, so every text
comparison goes through :func:`fold` (lower case, trailing blanks removed);
leading blanks and other spellings are kept as distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folded ballot statuses in resolution order: rank 1 is the most resolved.
STATUS_RANKS = ("marked", "pre-processed", "on machine", "unmarked")
# Rank given to every other status.
OTHER_STATUS_RANK = 5
# Ranks that count as a returned ballot, and the voting method each implies.
RETURNED_RANKS = (1, 2, 3)
MAIL_RANKS = (1, 2)
IN_PERSON_RANK = 3
# Folded statuses that take a ballot record out of the live list.
DEAD_STATUSES = ("deleted", "not issued")

# Party codes: firm and lean Democratic, firm and lean Republican, and the
# unaffiliated codes that fall back on the support score.
DEM_CODES = ("sd", "ld")
REP_CODES = ("sr", "lr")
SCORED_CODES = ("nd", "u", "i")
SUPPORT_THRESHOLD = 50.0
LEANS = ("Dem", "Rep", "Unknown")

# Race buckets by folded name prefix; anything else is "O", and a cohort
# member with no voter-file match is "X".
RACE_PREFIXES = (("white", "W"), ("black", "B"), ("hispanic", "H"), ("asian", "A"))
OTHER_RACE = "O"
UNMATCHED_RACE = "X"
# Published race names, in report order.
RACE_NAMES = (
    ("W", "White"),
    ("B", "Black"),
    ("H", "Hispanic"),
    ("A", "API"),
    ("O", "Other"),
    ("X", "Unmatched"),
)

METHOD_IN_PERSON = "InPerson"
METHOD_MAIL = "Mail"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Lower-case a code and drop its trailing blanks."""
    return F.lower(F.rtrim(_col(c)))


def status_rank(status: str | Column = "BALLOT_STATUS") -> Column:
    """Resolution rank of a ballot status: 1 (marked) to 5 (anything else)."""
    s = fold(status)
    expr = F.when(s == STATUS_RANKS[0], F.lit(1))
    for rank, name in enumerate(STATUS_RANKS[1:], start=2):
        expr = expr.when(s == name, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_STATUS_RANK)).cast("int")


def is_live(status: str | Column = "BALLOT_STATUS") -> Column:
    """A ballot record that was not deleted or never issued; NULL status is not live."""
    s = _col(status)
    return s.isNotNull() & ~fold(s).isin(*DEAD_STATUSES)


def is_returned(rank: str | Column = "StatusRank", received: str | Column = "BALLOT_RECEIPT_DATE") -> Column:
    """Returned: the ballot has a receipt date and a marked, pre-processed or on-machine status."""
    return _col(received).isNotNull() & _col(rank).isin(*RETURNED_RANKS)


def is_outstanding(received: str | Column = "BALLOT_RECEIPT_DATE", ongoing: str | Column = "ONGOING") -> Column:
    """Outstanding: not received and still open. The status is not tested."""
    return _col(received).isNull() & (F.coalesce(fold(ongoing), F.lit("")) == "true")


def vote_method(rank: str | Column = "StatusRank") -> Column:
    """Voting method implied by the status rank, whatever the receipt date."""
    r = _col(rank)
    return (
        F.when(r == IN_PERSON_RANK, F.lit(METHOD_IN_PERSON))
        .when(r.isin(*MAIL_RANKS), F.lit(METHOD_MAIL))
        .otherwise(F.lit(None).cast("string"))
    )


def party_lean(
    party: str | Column = "likelyparty",
    score: str | Column = "SupportScore",
    threshold: float = SUPPORT_THRESHOLD,
) -> Column:
    """Dem, Rep or Unknown from the party code, with the support score for unaffiliated codes."""
    p = fold(party)
    s = _col(score)
    return (
        F.when(p.isin(*DEM_CODES), F.lit("Dem"))
        .when(p.isin(*REP_CODES), F.lit("Rep"))
        .when(p.isin(*SCORED_CODES) & (s >= F.lit(threshold)), F.lit("Dem"))
        .when(p.isin(*SCORED_CODES) & (s < F.lit(threshold)), F.lit("Rep"))
        .otherwise(F.lit("Unknown"))
    )


def race_bucket(coded_name: str | Column = "CodedRaceName") -> Column:
    """One-letter race group from the modelled race name, by folded prefix."""
    r = fold(coded_name)
    prefix, code = RACE_PREFIXES[0]
    expr = F.when(r.startswith(prefix), F.lit(code))
    for prefix, code in RACE_PREFIXES[1:]:
        expr = expr.when(r.startswith(prefix), F.lit(code))
    return expr.otherwise(F.lit(OTHER_RACE))


def race_name(code: str | Column = "Race") -> Column:
    """Published race name of a one-letter race group."""
    pairs = [F.lit(x) for kv in RACE_NAMES for x in kv]
    return F.create_map(*pairs)[_col(code)]


# A district code is valid when, with surrounding blanks removed, it is an
# optional plus sign and digits whose value lies in 1..99.
_VALID_DISTRICT = r"^\+?0*[1-9][0-9]?$"


def normalize_district(code: str | Column) -> Column:
    """Two-digit district ('7' and ' 03' give '07' and '03'), or NULL when not 1..99."""
    t = F.trim(_col(code))
    digits = F.regexp_extract(t, r"([1-9][0-9]?)$", 1)
    return F.when(t.rlike(_VALID_DISTRICT), F.lpad(digits, 2, "0")).otherwise(F.lit(None).cast("string"))


def is_early_vote(flag: str | Column = "ABSENTEE") -> Column:
    """History flag that records an early vote: lower-cased, it starts with 'true'."""
    return F.coalesce(F.lower(_col(flag)).startswith("true"), F.lit(False))


def return_date(received: str | Column, cycle_start) -> Column:
    """Calendar date of a receipt, moved up to the cycle start when earlier; NULL stays NULL."""
    d = F.to_date(_col(received))
    start = F.lit(cycle_start).cast("date") if not isinstance(cycle_start, Column) else cycle_start
    return F.when(d < start, start).otherwise(d)


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name of a date ('Friday')."""
    return F.date_format(_col(d), "EEEE")


def iso_date(d: str | Column) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def share(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
