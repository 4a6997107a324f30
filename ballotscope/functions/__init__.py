"""Column builders: the classification rules every report shares."""

from ballotscope.functions.rules import (
    LEANS,
    RACE_NAMES,
    fold,
    is_early_vote,
    is_live,
    is_outstanding,
    is_returned,
    iso_date,
    normalize_district,
    party_lean,
    race_bucket,
    race_name,
    return_date,
    share,
    status_rank,
    vote_method,
    weekday_name,
)

__all__ = [
    "LEANS",
    "RACE_NAMES",
    "fold",
    "is_early_vote",
    "is_live",
    "is_outstanding",
    "is_returned",
    "iso_date",
    "normalize_district",
    "party_lean",
    "race_bucket",
    "race_name",
    "return_date",
    "share",
    "status_rank",
    "vote_method",
    "weekday_name",
]
