"""Each job restated as one SQL query over the input tables.

The statements are plain SQL (written for DuckDB, with the input tables
registered as views under their own names) and serve as independent
statements of what the jobs compute: the tests run both and compare. They
restate the defaults of the jobs: the active election, the run day
2026-11-24, the run time 2026-11-24 07:01 and the settings row of the
active election.
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2026-11-24'"

_FOLD = "lower(rtrim({}))"


def _fold(c: str) -> str:
    return _FOLD.format(c)


_RANK = (
    "CASE {f} WHEN 'marked' THEN 1 WHEN 'pre-processed' THEN 2 WHEN 'on machine' THEN 3 "
    "WHEN 'unmarked' THEN 4 ELSE 5 END"
).format(f=_fold("BALLOT_STATUS"))

_LIVE = f"BALLOT_STATUS IS NOT NULL AND {_fold('BALLOT_STATUS')} NOT IN ('deleted', 'not issued')"

_LEAN = f"""CASE WHEN {_fold('likelyparty')} IN ('sd', 'ld') THEN 'Dem'
             WHEN {_fold('likelyparty')} IN ('sr', 'lr') THEN 'Rep'
             WHEN {_fold('likelyparty')} IN ('nd', 'u', 'i') AND SupportScore >= 50 THEN 'Dem'
             WHEN {_fold('likelyparty')} IN ('nd', 'u', 'i') AND SupportScore < 50 THEN 'Rep'
             ELSE 'Unknown' END"""

_RACE = f"""CASE WHEN starts_with({_fold('CodedRaceName')}, 'white') THEN 'W'
             WHEN starts_with({_fold('CodedRaceName')}, 'black') THEN 'B'
             WHEN starts_with({_fold('CodedRaceName')}, 'hispanic') THEN 'H'
             WHEN starts_with({_fold('CodedRaceName')}, 'asian') THEN 'A'
             ELSE 'O' END"""


def _district(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '\\+?0*[1-9][0-9]?') "
        f"THEN lpad(regexp_extract(trim({c}), '([1-9][0-9]?)$', 1), 2, '0') END"
    )


_BEST_ORDER = (
    "StatusRank, BALLOT_RECEIPT_DATE DESC NULLS LAST, CONG_CODE_VALUE ASC NULLS LAST, "
    "LOCALITY_NAME ASC NULLS LAST, PRECINCT_NAME ASC NULLS LAST, ONGOING ASC NULLS LAST, "
    "BALLOT_STATUS ASC NULLS LAST"
)

ACTIVE_CTE = """active AS (
    SELECT ELECTION_NAME AS ElectionName, max(BALLOT_RECEIPT_DATE) AS LatestReceipt
    FROM ballots
    WHERE ELECTION_NAME IS NOT NULL
    GROUP BY ELECTION_NAME
    ORDER BY LatestReceipt DESC NULLS LAST, ElectionName ASC
    LIMIT 1
),
cyc AS (SELECT c.* FROM cycles c JOIN active a ON c.election_name = a.ElectionName)"""

KEPT_CTE = f"""{ACTIVE_CTE},
live AS (
    SELECT b.* FROM ballots b JOIN active a ON b.ELECTION_NAME = a.ElectionName
    WHERE {_LIVE}
),
best AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY IDENTIFICATION_NUMBER ORDER BY {_BEST_ORDER}, LOADED_AT ASC NULLS LAST) AS pick
        FROM (SELECT *, {_RANK} AS StatusRank FROM live) ranked
    ) picked
    WHERE pick = 1
),
matched AS (
    SELECT b.IDENTIFICATION_NUMBER, b.BALLOT_STATUS, b.BALLOT_RECEIPT_DATE, b.ONGOING, b.LOCALITY_NAME,
           b.PRECINCT_NAME, b.CONG_CODE_VALUE, b.StatusRank, v.VoterFileVANID, v.CountyName, v.PrecinctName,
           v.CD, v.likelyparty, v.SupportScore, v.CodedRaceName, v.StateFileID
    FROM best b LEFT JOIN voters v ON v.StateFileID = b.IDENTIFICATION_NUMBER
),
classified AS (
    SELECT *,
        (BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank IN (1, 2, 3)) AS Returned,
        (BALLOT_RECEIPT_DATE IS NULL AND coalesce({_fold('ONGOING')}, '') = 'true') AS Outstanding,
        CASE WHEN StatusRank = 3 THEN 'InPerson' WHEN StatusRank IN (1, 2) THEN 'Mail' END AS Method,
        {_LEAN} AS Lean
    FROM matched
),
cells AS (
    SELECT c.* EXCLUDE (CountyName, PrecinctName, CD),
           coalesce(c.CountyName, l.CountyName) AS CountyName,
           coalesce(c.PrecinctName, c.PRECINCT_NAME) AS PrecinctName,
           c.CONG_CODE_VALUE AS CD
    FROM classified c
    LEFT JOIN localities l ON {_fold('l.LOCALITYNAME')} = {_fold('c.LOCALITY_NAME')}
)"""

_COUNTED = {
    "TotalMatchedVoters": "count(VoterFileVANID)",
    "DemVotedCount": "count(CASE WHEN Returned AND Lean = 'Dem' THEN 1 END)",
    "RepVotedCount": "count(CASE WHEN Returned AND Lean = 'Rep' THEN 1 END)",
    "UnknownVotedCount": "count(CASE WHEN Returned AND Lean = 'Unknown' THEN 1 END)",
    "InPersonCount": "count(CASE WHEN Method = 'InPerson' THEN 1 END)",
    "MailCount": "count(CASE WHEN Method = 'Mail' THEN 1 END)",
    "InPersonDem": "count(CASE WHEN Method = 'InPerson' AND Lean = 'Dem' THEN 1 END)",
    "InPersonRep": "count(CASE WHEN Method = 'InPerson' AND Lean = 'Rep' THEN 1 END)",
    "MailDem": "count(CASE WHEN Method = 'Mail' AND Lean = 'Dem' THEN 1 END)",
    "MailRep": "count(CASE WHEN Method = 'Mail' AND Lean = 'Rep' THEN 1 END)",
    "DemOutCount": "count(CASE WHEN Outstanding AND Lean = 'Dem' THEN 1 END)",
    "RepOutCount": "count(CASE WHEN Outstanding AND Lean = 'Rep' THEN 1 END)",
    "UnknownOutCount": "count(CASE WHEN Outstanding AND Lean = 'Unknown' THEN 1 END)",
}
M15 = (*_COUNTED, "VotedCount", "OutCount")
_M15_LIST = ", ".join(M15)


def _sums(prefix: str = "") -> str:
    return ", ".join(f"CAST(sum({prefix}{c}) AS BIGINT) AS {c}" for c in M15)


PRECINCTS_CTE = f"""{KEPT_CTE},
counted AS (
    SELECT CountyName, PrecinctName, CD,
        {(", " + chr(10) + "        ").join(f"{e} AS {n}" for n, e in _COUNTED.items())}
    FROM cells
    GROUP BY CountyName, PrecinctName, CD
),
precincts AS (
    SELECT *, DemVotedCount + RepVotedCount + UnknownVotedCount AS VotedCount,
              DemOutCount + RepOutCount + UnknownOutCount AS OutCount
    FROM counted
),
counties AS (
    SELECT CountyName, {_sums()} FROM precincts WHERE CountyName IS NOT NULL GROUP BY CountyName
),
pairs AS (
    SELECT CD, CountyName, {_sums()}
    FROM precincts WHERE CD IS NOT NULL AND CountyName IS NOT NULL GROUP BY CD, CountyName
)"""

# -- inputs ---------------------------------------------------------------------

LOAD_INPUTS_SQL = """
SELECT 'ballots' AS TableName, count(*) AS Rows FROM ballots
UNION ALL SELECT 'voters', count(*) FROM voters
UNION ALL SELECT 'localities', count(*) FROM localities
UNION ALL SELECT 'history_base', count(*) FROM history_base
UNION ALL SELECT 'history_extra', count(*) FROM history_extra
UNION ALL SELECT 'ballots_prior', count(*) FROM ballots_prior
UNION ALL SELECT 'cycles', count(*) FROM cycles
"""


def _key_check(table: str, column: str, key: str) -> str:
    return f"""SELECT '{table}' AS TableName, '{column}' AS KeyColumn,
       count(CASE WHEN k IS NOT NULL AND n > 1 THEN 1 END) AS DuplicateKeys,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS ExtraRows,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS NullKeys
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key}) g"""


CHECK_INPUT_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _key_check("voters", "StateFileID", "StateFileID"),
        _key_check("localities", "LOCALITYNAME", _fold("LOCALITYNAME")),
        _key_check("cycles", "election_name", "election_name"),
    ]
)

BALLOTS_LOADED_SQL = f"""
SELECT ELECTION_NAME, count(*) AS RowsLoaded, count(DISTINCT IDENTIFICATION_NUMBER) AS DistinctVoters,
       count(CASE WHEN {_LIVE} THEN 1 END) AS LiveRows, max(LOADED_AT) AS LastLoadedAt
FROM ballots GROUP BY ELECTION_NAME
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(LOADED_AT AS DATE) AS LoadDate, count(*) AS RowsLoaded, count(BALLOT_RECEIPT_DATE) AS DatedRows,
       count(CASE WHEN CAST(LOADED_AT AS DATE) - CAST(BALLOT_RECEIPT_DATE AS DATE) > 3 THEN 1 END) AS LateRows,
       CAST(max(CAST(LOADED_AT AS DATE) - CAST(BALLOT_RECEIPT_DATE AS DATE)) AS INTEGER) AS MaxLagDays
FROM ballots GROUP BY CAST(LOADED_AT AS DATE)
"""

# -- the election and its ballots -------------------------------------------------

ACTIVE_ELECTION_SQL = f"WITH {ACTIVE_CTE} SELECT ElectionName, LatestReceipt FROM active"

RESOLVE_CYCLE_SQL = f"""WITH {ACTIVE_CTE}
SELECT '2026-11-24 07:01' AS last_updated, 'state absentee ballot list' AS source, election_name,
       coalesce(label, 'Absentee Tracker') AS election_label,
       strftime(election_day, '%Y-%m-%d') AS election_day, strftime(cycle_start, '%Y-%m-%d') AS cycle_start
FROM cyc"""

LIVE_BALLOTS_SQL = f"WITH {KEPT_CTE} SELECT * FROM live"
BEST_BALLOT_SQL = f"WITH {KEPT_CTE} SELECT * FROM best"

RETURNED_BALLOTS_SQL = f"""WITH {KEPT_CTE}
SELECT IDENTIFICATION_NUMBER, BALLOT_STATUS, BALLOT_RECEIPT_DATE, CONG_CODE_VALUE,
       CAST(BALLOT_RECEIPT_DATE AS DATE) AS ReceiptDate
FROM best WHERE BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank IN (1, 2, 3)"""

OUTSTANDING_BALLOTS_SQL = f"""WITH {KEPT_CTE}
SELECT IDENTIFICATION_NUMBER, BALLOT_STATUS, ONGOING, LOCALITY_NAME, PRECINCT_NAME, CONG_CODE_VALUE
FROM best WHERE BALLOT_RECEIPT_DATE IS NULL AND coalesce({_fold('ONGOING')}, '') = 'true'"""

REISSUED_BALLOTS_SQL = f"""WITH {KEPT_CTE}
SELECT l.IDENTIFICATION_NUMBER, count(*) AS LiveRows,
       count(DISTINCT {_fold('l.BALLOT_STATUS')}) AS DistinctStatuses, any_value(b.BALLOT_STATUS) AS BestStatus
FROM live l JOIN best b ON b.IDENTIFICATION_NUMBER = l.IDENTIFICATION_NUMBER
GROUP BY l.IDENTIFICATION_NUMBER HAVING count(*) >= 2"""

STRAY_DISTRICT_CODES_SQL = f"""WITH {KEPT_CTE}
SELECT CONG_CODE_VALUE, count(*) AS Ballots, {_district('CONG_CODE_VALUE')} AS District,
       coalesce({_district('CONG_CODE_VALUE')} <> CONG_CODE_VALUE, TRUE) AS Stray
FROM best GROUP BY CONG_CODE_VALUE"""

# -- the voter file ------------------------------------------------------------------

PARTY_LEAN_SQL = f"SELECT StateFileID, likelyparty, SupportScore, {_LEAN} AS Lean FROM voters"
RACE_BUCKET_SQL = f"SELECT StateFileID, CodedRaceName, {_RACE} AS Race FROM voters"

REGISTERED_BY_COUNTY_LEAN_SQL = f"""
SELECT CountyName, count(*) AS Registered,
       count(CASE WHEN ({_LEAN}) = 'Dem' THEN 1 END) AS Dem,
       count(CASE WHEN ({_LEAN}) = 'Rep' THEN 1 END) AS Rep,
       count(CASE WHEN ({_LEAN}) = 'Unknown' THEN 1 END) AS Unknown,
       count(VoterFileVANID) AS Matched
FROM voters GROUP BY CountyName"""

MATCH_VOTERS_SQL = f"WITH {KEPT_CTE} SELECT * EXCLUDE (StateFileID) FROM matched"

CLASSIFY_BALLOTS_SQL = f"""WITH {KEPT_CTE}
SELECT IDENTIFICATION_NUMBER, VoterFileVANID, StatusRank, Returned, Outstanding, Method, Lean FROM classified"""

RESOLVE_GEOGRAPHY_SQL = f"""WITH {KEPT_CTE}
SELECT IDENTIFICATION_NUMBER, VoterFileVANID, StatusRank, BALLOT_RECEIPT_DATE, ONGOING, likelyparty,
       SupportScore, CountyName, PrecinctName, CD
FROM cells"""

UNMATCHED_BALLOTS_SQL = f"""WITH {KEPT_CTE}
SELECT l.CountyName, count(*) AS Ballots,
       count(CASE WHEN b.BALLOT_RECEIPT_DATE IS NOT NULL AND b.StatusRank IN (1, 2, 3) THEN 1 END) AS Returned,
       count(CASE WHEN b.BALLOT_RECEIPT_DATE IS NULL AND coalesce({_fold('b.ONGOING')}, '') = 'true' THEN 1 END)
           AS Outstanding
FROM best b
LEFT JOIN localities l ON {_fold('l.LOCALITYNAME')} = {_fold('b.LOCALITY_NAME')}
WHERE NOT EXISTS (SELECT 1 FROM voters v WHERE v.StateFileID = b.IDENTIFICATION_NUMBER)
GROUP BY l.CountyName"""

# -- geographic reports ----------------------------------------------------------------

PRECINCT_SUMMARY_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CountyName, PrecinctName, CD, {_M15_LIST} FROM precincts
ORDER BY CountyName NULLS FIRST, PrecinctName NULLS FIRST, CD NULLS FIRST"""

COUNTY_ROLLUP_SQL = f"WITH {PRECINCTS_CTE} SELECT * FROM counties ORDER BY CountyName"

_COUNTY_COUNT = "count(DISTINCT CASE WHEN VotedCount + OutCount > 0 THEN CountyName END) AS CountyCount"

DISTRICT_ROLLUP_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CD, {_sums()}, {_COUNTY_COUNT},
       coalesce(list_contains((SELECT targets FROM cyc), CD), FALSE) AS Target
FROM precincts WHERE CD IS NOT NULL GROUP BY CD ORDER BY CD"""

ACTIVE_COUNTY_COUNT_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CD, {_COUNTY_COUNT} FROM precincts WHERE CD IS NOT NULL GROUP BY CD"""

COUNTY_BY_DISTRICT_SQL = f"""WITH {PRECINCTS_CTE}
SELECT * FROM pairs WHERE VotedCount + OutCount >= (SELECT min_ballots FROM cyc) ORDER BY CD, CountyName"""

SUPPRESSED_CELLS_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CD, CountyName, VotedCount, OutCount, TotalMatchedVoters
FROM pairs WHERE VotedCount + OutCount < (SELECT min_ballots FROM cyc)"""

STATEWIDE_SUMMARY_SQL = f"""WITH {PRECINCTS_CTE}
SELECT {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in M15)},
       count(DISTINCT CountyName) AS CountyCount, count(*) AS PrecinctCount
FROM precincts"""

COUNTY_DISTRICT_SPANS_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CountyName, CAST(count(DISTINCT CD) AS BIGINT) AS DistrictCount, list_sort(list(DISTINCT CD)) AS Districts
FROM precincts
WHERE CountyName IS NOT NULL AND CD IS NOT NULL AND VotedCount + OutCount > 0
GROUP BY CountyName"""

# -- dashboard views and turnout -------------------------------------------------------------

COUNTY_DRILLDOWN_SQL = f"""WITH {PRECINCTS_CTE},
top_county AS (
    SELECT CountyName FROM voters WHERE CountyName IS NOT NULL
    GROUP BY CountyName ORDER BY count(*) DESC, CountyName LIMIT 1
)
SELECT CountyName, PrecinctName, CD, {_M15_LIST} FROM precincts
WHERE CountyName = (SELECT CountyName FROM top_county)
ORDER BY PrecinctName NULLS FIRST, CD NULLS FIRST"""

SEARCH_NAMES_SQL = f"""WITH {PRECINCTS_CTE}
SELECT * FROM counties WHERE contains(lower(CountyName), lower('wood'))"""

WITH_TOTAL_ROW_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CAST(NULL AS VARCHAR) AS CountyName, TRUE AS IsTotal,
       {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in M15)}
FROM counties
UNION ALL
SELECT CountyName, FALSE AS IsTotal, {_M15_LIST} FROM counties"""

METHOD_MIX_BY_COUNTY_SQL = f"""WITH {PRECINCTS_CTE}
SELECT CountyName, InPersonCount, MailCount,
       CAST(MailCount AS DOUBLE) / nullif(InPersonCount + MailCount, 0) AS MailShare,
       CAST(MailDem AS DOUBLE) / nullif(MailDem + InPersonDem, 0) AS DemMailShare,
       CAST(MailRep AS DOUBLE) / nullif(MailRep + InPersonRep, 0) AS RepMailShare
FROM counties"""

TURNOUT_BY_COUNTY_SQL = f"""WITH {PRECINCTS_CTE},
reg AS (SELECT CountyName, count(*) AS Registered FROM voters WHERE CountyName IS NOT NULL GROUP BY CountyName)
SELECT r.CountyName, r.Registered, coalesce(c.VotedCount, 0) AS VotedCount, coalesce(c.OutCount, 0) AS OutCount,
       CAST(coalesce(c.VotedCount, 0) AS DOUBLE) / r.Registered AS Turnout,
       CAST(coalesce(c.OutCount, 0) AS DOUBLE) / r.Registered AS OutShare
FROM reg r LEFT JOIN counties c ON c.CountyName = r.CountyName"""

TURNOUT_BY_PRECINCT_SQL = f"""WITH {PRECINCTS_CTE},
reg AS (
    SELECT CountyName, PrecinctName, count(*) AS Registered FROM voters
    WHERE CountyName IS NOT NULL AND PrecinctName IS NOT NULL GROUP BY CountyName, PrecinctName
),
done AS (
    SELECT CountyName, PrecinctName, CAST(sum(VotedCount) AS BIGINT) AS Voted, CAST(sum(OutCount) AS BIGINT) AS Out
    FROM precincts WHERE CountyName IS NOT NULL AND PrecinctName IS NOT NULL GROUP BY CountyName, PrecinctName
)
SELECT r.CountyName, r.PrecinctName, r.Registered, coalesce(d.Voted, 0) AS Voted, coalesce(d.Out, 0) AS Out,
       CAST(coalesce(d.Voted, 0) AS DOUBLE) / r.Registered AS Turnout
FROM reg r LEFT JOIN done d ON d.CountyName = r.CountyName AND d.PrecinctName = r.PrecinctName"""

APPROX_RETURNED_VOTERS_BY_COUNTY_SQL = f"""WITH {KEPT_CTE}
SELECT CountyName, CAST(count(DISTINCT IDENTIFICATION_NUMBER) AS DOUBLE) AS ReturnedVoters
FROM cells WHERE Returned AND CountyName IS NOT NULL AND IDENTIFICATION_NUMBER IS NOT NULL
GROUP BY CountyName"""

TURNOUT_BY_DISTRICT_LEAN_SQL = f"""WITH {KEPT_CTE},
reg AS (
    SELECT {_district('CD')} AS CD, {_LEAN} AS Lean, count(*) AS Registered
    FROM voters WHERE {_district('CD')} IS NOT NULL GROUP BY ALL
),
done AS (
    SELECT {_district('CONG_CODE_VALUE')} AS CD, Lean, count(CASE WHEN Returned THEN 1 END) AS Voted,
           count(CASE WHEN Outstanding THEN 1 END) AS Out
    FROM classified WHERE {_district('CONG_CODE_VALUE')} IS NOT NULL GROUP BY ALL
)
SELECT r.CD, r.Lean, r.Registered, coalesce(d.Voted, 0) AS Voted, coalesce(d.Out, 0) AS Out,
       CAST(coalesce(d.Voted, 0) AS DOUBLE) / r.Registered AS Turnout,
       CAST(coalesce(d.Out, 0) AS DOUBLE) / r.Registered AS OutShare
FROM reg r LEFT JOIN done d ON d.CD = r.CD AND d.Lean = r.Lean"""

OUTSTANDING_CHASE_PRECINCTS_SQL = f"""WITH {PRECINCTS_CTE},
ranked AS (
    SELECT {_district('CD')} AS District, *,
           row_number() OVER (PARTITION BY {_district('CD')}
                              ORDER BY OutCount DESC, DemOutCount DESC, CountyName ASC NULLS LAST,
                                       PrecinctName ASC NULLS LAST, CD ASC NULLS LAST) AS Rank
    FROM precincts WHERE {_district('CD')} IS NOT NULL AND OutCount > 0
)
SELECT District, CAST(Rank AS INTEGER) AS Rank, CountyName, PrecinctName, CD, OutCount, DemOutCount, RepOutCount,
       UnknownOutCount
FROM ranked WHERE Rank <= 10"""

# -- daily series ---------------------------------------------------------------------------

_DAY_COUNTS = """count(*) AS TotalReturned,
       count(CASE WHEN Method = 'InPerson' THEN 1 END) AS InPersonTotal,
       count(CASE WHEN Method = 'InPerson' AND Lean = 'Dem' THEN 1 END) AS InPersonDem,
       count(CASE WHEN Method = 'InPerson' AND Lean = 'Rep' THEN 1 END) AS InPersonRep,
       count(CASE WHEN Method = 'InPerson' AND Lean = 'Unknown' THEN 1 END) AS InPersonUnknown,
       count(CASE WHEN Method = 'Mail' THEN 1 END) AS MailTotal,
       count(CASE WHEN Method = 'Mail' AND Lean = 'Dem' THEN 1 END) AS MailDem,
       count(CASE WHEN Method = 'Mail' AND Lean = 'Rep' THEN 1 END) AS MailRep,
       count(CASE WHEN Method = 'Mail' AND Lean = 'Unknown' THEN 1 END) AS MailUnknown"""

DAILY_COUNTS = (
    "TotalReturned",
    "InPersonTotal",
    "InPersonDem",
    "InPersonRep",
    "InPersonUnknown",
    "MailTotal",
    "MailDem",
    "MailRep",
    "MailUnknown",
)


def _binned(source: str) -> str:
    return f"""SELECT s.*, CASE WHEN CAST(s.BALLOT_RECEIPT_DATE AS DATE) < (SELECT cycle_start FROM cyc)
                   THEN (SELECT cycle_start FROM cyc) ELSE CAST(s.BALLOT_RECEIPT_DATE AS DATE) END AS ReturnDate
    FROM {source} s
    WHERE s.Returned AND CAST(s.BALLOT_RECEIPT_DATE AS DATE) < {AS_OF_SQL}"""


_DAILY_PARTS = f"""returned_days AS ({_binned('classified')}),
daily AS (
    SELECT ReturnDate, strftime(ReturnDate, '%A') AS DayOfWeek, {_DAY_COUNTS}
    FROM returned_days GROUP BY ReturnDate
)"""

DAILY_CTE = f"""{KEPT_CTE},
{_DAILY_PARTS}"""

DAILY_RETURNS_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily ORDER BY ReturnDate"

CUMULATIVE_RETURNS_SQL = f"""WITH {DAILY_CTE}
SELECT *, {", ".join(f"CAST(sum({c}) OVER (ORDER BY ReturnDate) AS BIGINT) AS Cum{c}" for c in DAILY_COUNTS)}
FROM daily ORDER BY ReturnDate"""

_SHORT_COUNTS = """count(*) AS TotalReturned,
       count(CASE WHEN Method = 'InPerson' THEN 1 END) AS InPersonTotal,
       count(CASE WHEN Method = 'Mail' THEN 1 END) AS MailTotal"""

DAILY_RETURNS_BY_COUNTY_SQL = f"""WITH {KEPT_CTE},
returned_days AS ({_binned('cells')}),
per_day AS (SELECT CountyName, ReturnDate, {_SHORT_COUNTS} FROM returned_days GROUP BY CountyName, ReturnDate)
SELECT *, CAST(sum(TotalReturned) OVER (PARTITION BY CountyName ORDER BY ReturnDate) AS BIGINT) AS CumTotalReturned
FROM per_day"""

DAILY_RETURNS_BY_DISTRICT_SQL = f"""WITH {KEPT_CTE},
returned_days AS ({_binned('classified')}),
per_day AS (
    SELECT CONG_CODE_VALUE AS CD, ReturnDate, {_SHORT_COUNTS} FROM returned_days GROUP BY CONG_CODE_VALUE, ReturnDate
)
SELECT *, CAST(sum(TotalReturned) OVER (PARTITION BY CD ORDER BY ReturnDate) AS BIGINT) AS CumTotalReturned
FROM per_day"""

# -- cohorts -----------------------------------------------------------------------------------

PRIOR_CTE = f"""prior_best AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY IDENTIFICATION_NUMBER ORDER BY {_BEST_ORDER}) AS pick
        FROM (SELECT *, {_RANK} AS StatusRank FROM ballots_prior WHERE {_LIVE}) ranked
    ) picked
    WHERE pick = 1 AND BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank IN (1, 2, 3)
),
point AS (
    SELECT CAST((election_day - {AS_OF_SQL}) + 1 AS INTEGER) AS DaysOut,
           CAST(same_election_day - CAST((election_day - {AS_OF_SQL}) + 1 AS INTEGER) AS DATE) AS Cutoff
    FROM cyc
),
same_cut AS (
    SELECT p.IDENTIFICATION_NUMBER, p.CONG_CODE_VALUE, p.BALLOT_STATUS, p.BALLOT_RECEIPT_DATE, t.DaysOut, t.Cutoff
    FROM prior_best p, point t WHERE CAST(p.BALLOT_RECEIPT_DATE AS DATE) <= t.Cutoff
)"""

COHORT_CTE = f"""{KEPT_CTE},
{PRIOR_CTE},
races AS (SELECT StateFileID, {_RACE} AS Race FROM voters),
members AS (
    SELECT 'NOW' AS Cycle, CONG_CODE_VALUE AS CD, IDENTIFICATION_NUMBER FROM best
    WHERE BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank IN (1, 2, 3)
    UNION ALL
    SELECT 'BASE', CONG_CODE_VALUE, IDENTIFICATION_NUMBER FROM history_base WHERE starts_with(lower(ABSENTEE), 'true')
    UNION ALL
    SELECT 'EXTRA', NULL, IDENTIFICATION_NUMBER FROM history_extra WHERE starts_with(lower(ABSENTEE), 'true')
    UNION ALL
    SELECT 'SAME', CONG_CODE_VALUE, IDENTIFICATION_NUMBER FROM same_cut
),
stacked_raw AS (
    SELECT m.Cycle, m.CD, coalesce(r.Race, 'X') AS Race
    FROM members m LEFT JOIN races r ON r.StateFileID = m.IDENTIFICATION_NUMBER
    UNION ALL
    SELECT 'REG', CD, {_RACE} FROM voters
),
stacked AS (SELECT Cycle, {_district('CD')} AS CD, Race FROM stacked_raw),
counts AS (SELECT Cycle, CD, Race, count(*) AS Voters FROM stacked GROUP BY Cycle, CD, Race)"""

SAME_POINT_CUT_SQL = f"WITH {ACTIVE_CTE}, {PRIOR_CTE} SELECT * FROM same_cut"

EARLY_VOTERS_SQL = "SELECT * FROM history_base WHERE starts_with(lower(ABSENTEE), 'true')"

ATTACH_RACE_SQL = f"""
SELECT h.IDENTIFICATION_NUMBER, h.CONG_CODE_VALUE, coalesce(r.Race, 'X') AS Race
FROM (SELECT * FROM history_base WHERE starts_with(lower(ABSENTEE), 'true')) h
LEFT JOIN (SELECT StateFileID, {_RACE} AS Race FROM voters) r ON r.StateFileID = h.IDENTIFICATION_NUMBER"""

NORMALIZE_DISTRICT_SQL = f"""
SELECT RawCode, {_district('RawCode')} AS District FROM (
    SELECT CONG_CODE_VALUE AS RawCode FROM ballots
    UNION SELECT CONG_CODE_VALUE FROM ballots_prior
    UNION SELECT CONG_CODE_VALUE FROM history_base
    UNION SELECT CD FROM voters
) codes"""

STACK_COHORTS_SQL = f"WITH {COHORT_CTE} SELECT * FROM stacked"
COHORT_COUNTS_SQL = f"WITH {COHORT_CTE} SELECT * FROM counts"

_RACES = (("W", "White"), ("B", "Black"), ("H", "Hispanic"), ("A", "API"), ("O", "Other"), ("X", "Unmatched"))
_RACE_SUMS = ", ".join(
    f"CAST(coalesce(sum(CASE WHEN Race = '{code}' THEN Voters END), 0) AS BIGINT) AS {name}" for code, name in _RACES
)
_RACE_NAMES = ", ".join(name for _, name in _RACES)

COHORT_STATEWIDE_SQL = f"""WITH {COHORT_CTE},
tags AS (SELECT unnest(['NOW', 'BASE', 'EXTRA', 'SAME', 'REG']) AS Cycle),
per AS (SELECT Cycle, {_RACE_SUMS} FROM counts GROUP BY Cycle)
SELECT t.Cycle, {", ".join(f"coalesce(p.{n}, 0) AS {n}" for _, n in _RACES)}
FROM tags t LEFT JOIN per p ON p.Cycle = t.Cycle"""

COHORT_DISTRICT_PIVOT_SQL = f"""WITH {COHORT_CTE}
SELECT Cycle, CD, {_RACE_SUMS} FROM counts WHERE CD IS NOT NULL AND Cycle <> 'EXTRA' GROUP BY Cycle, CD"""

_CYCLE_KEY = """CASE c.Cycle WHEN 'NOW' THEN y.current_key WHEN 'BASE' THEN y.base_key WHEN 'EXTRA' THEN y.extra_key
                     WHEN 'SAME' THEN y.same_key ELSE 'REG' END"""
_CYCLE_LABEL = """CASE c.Cycle WHEN 'NOW' THEN coalesce(y.label, 'Absentee Tracker') WHEN 'BASE' THEN y.base_label
                     WHEN 'EXTRA' THEN y.extra_label WHEN 'SAME' THEN y.same_label ELSE 'Registered' END"""
_RACE_NAME = "CASE c.Race " + " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in _RACES) + " END"

DECODE_LABELS_SQL = f"""WITH {COHORT_CTE}
SELECT {_CYCLE_KEY} AS CycleKey, {_CYCLE_LABEL} AS Label, c.CD, {_RACE_NAME} AS RaceName, c.Voters
FROM counts c, cyc y"""

RACE_REPORT_SQL = f"""WITH {COHORT_CTE},
tags AS (SELECT unnest(['NOW', 'BASE', 'EXTRA', 'SAME', 'REG']) AS Cycle),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{n}')" for c, n in _RACES)}) v(Race, RaceName)),
state_rows AS (
    SELECT t.Cycle, 'statewide' AS Area, n.Race, n.RaceName,
           CAST(coalesce((SELECT sum(Voters) FROM counts k WHERE k.Cycle = t.Cycle AND k.Race = n.Race), 0) AS BIGINT)
               AS Voters
    FROM tags t, names n
),
district_rows AS (
    SELECT a.Cycle, a.CD AS Area, n.Race, n.RaceName,
           CAST(coalesce((SELECT sum(Voters) FROM counts k
                          WHERE k.Cycle = a.Cycle AND k.CD = a.CD AND k.Race = n.Race), 0) AS BIGINT) AS Voters
    FROM (SELECT DISTINCT Cycle, CD FROM counts WHERE CD IS NOT NULL AND Cycle <> 'EXTRA') a, names n
),
flat AS (SELECT * FROM state_rows UNION ALL SELECT * FROM district_rows)
SELECT {_CYCLE_KEY} AS CycleKey, c.Area, c.RaceName, c.Voters FROM flat c, cyc y"""

_AREAS = """SELECT Cycle, 'statewide' AS Area, Race, CAST(sum(Voters) AS BIGINT) AS Voters FROM counts GROUP BY Cycle, Race
    UNION ALL
    SELECT Cycle, CD, Race, CAST(sum(Voters) AS BIGINT) FROM counts WHERE CD IS NOT NULL GROUP BY Cycle, CD, Race"""

RACE_SHARES_SQL = f"""WITH {COHORT_CTE},
areas AS ({_AREAS})
SELECT Cycle, Area, Race, Voters, CAST(Voters AS DOUBLE) / sum(Voters) OVER (PARTITION BY Cycle, Area) AS Share
FROM areas WHERE Race <> 'X'"""

SAMEDAY_PACE_SQL = f"""WITH {COHORT_CTE},
areas AS ({_AREAS}),
per AS (
    SELECT Area, CAST(coalesce(sum(CASE WHEN Cycle = 'NOW' THEN Voters END), 0) AS BIGINT) AS NowVoters,
           CAST(coalesce(sum(CASE WHEN Cycle = 'SAME' THEN Voters END), 0) AS BIGINT) AS SameVoters
    FROM areas WHERE Cycle IN ('NOW', 'SAME') GROUP BY Area
)
SELECT Area, NowVoters, SameVoters, NowVoters - SameVoters AS Difference,
       CAST(NowVoters AS DOUBLE) / nullif(SameVoters, 0) AS Ratio
FROM per"""

BASELINE_COMPARISON_SQL = f"""WITH {COHORT_CTE},
areas AS ({_AREAS}),
per AS (
    SELECT Area, Race, CAST(coalesce(sum(CASE WHEN Cycle = 'NOW' THEN Voters END), 0) AS BIGINT) AS NowVoters,
           CAST(coalesce(sum(CASE WHEN Cycle = 'BASE' THEN Voters END), 0) AS BIGINT) AS BaseVoters
    FROM areas WHERE Cycle IN ('NOW', 'BASE') GROUP BY Area, Race
)
SELECT Area, Race, NowVoters, BaseVoters,
       CASE WHEN Race <> 'X' THEN CAST(NowVoters AS DOUBLE)
            / nullif(sum(CASE WHEN Race <> 'X' THEN NowVoters END) OVER (PARTITION BY Area), 0) END AS NowShare,
       CASE WHEN Race <> 'X' THEN CAST(BaseVoters AS DOUBLE)
            / nullif(sum(CASE WHEN Race <> 'X' THEN BaseVoters END) OVER (PARTITION BY Area), 0) END AS BaseShare
FROM per"""

TURNOUT_BY_DISTRICT_RACE_SQL = f"""WITH {COHORT_CTE},
per AS (
    SELECT CD, Race, CAST(coalesce(sum(CASE WHEN Cycle = 'REG' THEN Voters END), 0) AS BIGINT) AS Registered,
           CAST(coalesce(sum(CASE WHEN Cycle = 'NOW' THEN Voters END), 0) AS BIGINT) AS Voted
    FROM counts WHERE CD IS NOT NULL AND Race IN ('W', 'B', 'H', 'A', 'O') GROUP BY CD, Race
)
SELECT CD, Race, Registered, Voted, CAST(Voted AS DOUBLE) / Registered AS Turnout FROM per WHERE Registered > 0"""

PACE_CURVE_SQL = f"""WITH {KEPT_CTE},
{PRIOR_CTE},
frame AS (SELECT CAST(d AS INTEGER) AS DaysOut FROM range(0, (SELECT election_day - cycle_start FROM cyc) + 1) t(d)),
now_dates AS (
    SELECT CAST(BALLOT_RECEIPT_DATE AS DATE) AS d FROM best
    WHERE BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank IN (1, 2, 3)
),
prior_dates AS (SELECT CAST(BALLOT_RECEIPT_DATE AS DATE) AS d FROM prior_best)
SELECT f.DaysOut,
       (SELECT count(*) FROM now_dates n, cyc y WHERE n.d <= y.election_day - f.DaysOut) AS NowReturned,
       (SELECT count(*) FROM prior_dates p, cyc y WHERE p.d <= y.same_election_day - f.DaysOut) AS SameReturned
FROM frame f ORDER BY f.DaysOut"""

REFRESH_REPORTS_SQL = f"""WITH {PRECINCTS_CTE},
{_DAILY_PARTS}
SELECT 'precincts' AS Report, count(*) AS Records FROM precincts
UNION ALL SELECT 'counties', count(*) FROM counties
UNION ALL SELECT 'cds', 1
UNION ALL SELECT 'summary', 1
UNION ALL SELECT 'daily', count(*) FROM daily
UNION ALL SELECT 'metadata', count(*) FROM cyc
UNION ALL SELECT 'race', count(*) FROM cyc WHERE base_key IS NOT NULL AND base_source IS NOT NULL"""

# Brute force: every morning's run recomputed from the rows loaded by then.
BACKFILL_DAILY_SUMMARIES_SQL = f"""WITH {ACTIVE_CTE},
days AS (
    SELECT CAST(unnest(generate_series(cycle_start, {AS_OF_SQL}, INTERVAL 1 DAY)) AS DATE) AS D FROM cyc
),
live AS (
    SELECT b.* FROM ballots b JOIN active a ON b.ELECTION_NAME = a.ElectionName
    WHERE {_LIVE}
),
snap AS (
    SELECT d.D, l.*, {_RANK} AS StatusRank
    FROM days d JOIN live l ON l.LOADED_AT < CAST(d.D AS TIMESTAMP) + INTERVAL 6 HOUR
),
best AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY D, IDENTIFICATION_NUMBER ORDER BY {_BEST_ORDER}, LOADED_AT ASC NULLS LAST) AS pick
        FROM snap
    ) p
    WHERE pick = 1
),
classified AS (
    SELECT b.D, b.LOCALITY_NAME, b.PRECINCT_NAME, b.CONG_CODE_VALUE, v.VoterFileVANID,
           v.CountyName AS VoterCounty, v.PrecinctName AS VoterPrecinct,
           (b.BALLOT_RECEIPT_DATE IS NOT NULL AND b.StatusRank IN (1, 2, 3)) AS Returned,
           (b.BALLOT_RECEIPT_DATE IS NULL AND coalesce({_fold('b.ONGOING')}, '') = 'true') AS Outstanding,
           {_LEAN.replace('likelyparty', 'v.likelyparty').replace('SupportScore', 'v.SupportScore')} AS Lean
    FROM best b LEFT JOIN voters v ON v.StateFileID = b.IDENTIFICATION_NUMBER
),
cells AS (
    SELECT c.*, coalesce(c.VoterCounty, l.CountyName) AS CountyName,
           coalesce(c.VoterPrecinct, c.PRECINCT_NAME) AS PrecinctName, c.CONG_CODE_VALUE AS CD
    FROM classified c
    LEFT JOIN localities l ON {_fold('l.LOCALITYNAME')} = {_fold('c.LOCALITY_NAME')}
),
per_day AS (
    SELECT D, count(VoterFileVANID) AS TotalMatchedVoters,
           count(CASE WHEN Returned THEN 1 END) AS VotedCount,
           count(CASE WHEN Outstanding THEN 1 END) AS OutCount,
           count(CASE WHEN Returned AND Lean = 'Dem' THEN 1 END) AS DemVotedCount,
           count(CASE WHEN Returned AND Lean = 'Rep' THEN 1 END) AS RepVotedCount,
           count(DISTINCT (CountyName, PrecinctName, CD)) AS PrecinctCount
    FROM cells GROUP BY D
)
SELECT d.D AS SnapshotDate, coalesce(p.TotalMatchedVoters, 0) AS TotalMatchedVoters,
       coalesce(p.VotedCount, 0) AS VotedCount, coalesce(p.OutCount, 0) AS OutCount,
       coalesce(p.DemVotedCount, 0) AS DemVotedCount, coalesce(p.RepVotedCount, 0) AS RepVotedCount,
       coalesce(p.PrecinctCount, 0) AS PrecinctCount
FROM days d LEFT JOIN per_day p ON p.D = d.D
ORDER BY SnapshotDate"""

UNUSUAL_RETURN_DAYS_SQL = f"""WITH by_county AS ({DAILY_RETURNS_BY_COUNTY_SQL}),
state AS (SELECT ReturnDate, sum(TotalReturned) AS StateReturned FROM by_county GROUP BY ReturnDate),
days AS (
    SELECT c.CountyName, s.ReturnDate, s.StateReturned, CAST(coalesce(b.TotalReturned, 0) AS BIGINT) AS Returned,
           coalesce(b.TotalReturned, 0) / s.StateReturned AS Share
    FROM (SELECT DISTINCT CountyName FROM by_county WHERE CountyName IS NOT NULL) c CROSS JOIN state s
    LEFT JOIN by_county b ON b.CountyName = c.CountyName AND b.ReturnDate = s.ReturnDate
),
usual AS (
    SELECT d.CountyName, d.ReturnDate, median(w.Share) AS UsualShare
    FROM days d JOIN days w ON w.CountyName = d.CountyName AND d.ReturnDate - w.ReturnDate BETWEEN 1 AND 14
    GROUP BY ALL HAVING count(*) >= 7
),
spread AS (
    SELECT u.CountyName, u.ReturnDate, u.UsualShare, median(abs(w.Share - u.UsualShare)) AS Spread
    FROM usual u JOIN days w ON w.CountyName = u.CountyName AND u.ReturnDate - w.ReturnDate BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT d.CountyName, d.ReturnDate, d.Returned, d.Share, s.UsualShare,
       coalesce(abs(d.Share - s.UsualShare) > 5 * s.Spread
                AND abs(d.Returned - s.UsualShare * d.StateReturned) >= 10, false) AS Unusual
FROM days d LEFT JOIN spread s USING (CountyName, ReturnDate)"""

MAIL_RETURN_CURVE_SQL = f"""WITH {KEPT_CTE},
watched AS (
    SELECT *, StatusRank <= 2 AND CAST(BALLOT_RECEIPT_DATE AS DATE) < {AS_OF_SQL} AS Back,
           CASE WHEN Back THEN CAST(BALLOT_RECEIPT_DATE AS DATE) ELSE {AS_OF_SQL} - 1 END AS EndDay
    FROM best
    WHERE (StatusRank <= 2 AND BALLOT_RECEIPT_DATE IS NOT NULL)
       OR (StatusRank <> 3 AND BALLOT_RECEIPT_DATE IS NULL AND {_fold('ONGOING')} = 'true')
),
timed AS (
    SELECT coalesce(w.Back, false) AS Back, CAST(w.EndDay - (
        SELECT max(i.ISSUE_DATE) FROM ballot_issues i JOIN active a ON i.ELECTION_NAME = a.ElectionName
        WHERE i.IDENTIFICATION_NUMBER = w.IDENTIFICATION_NUMBER AND i.ISSUE_DATE <= w.EndDay) AS INTEGER) AS Days
    FROM watched w
),
counts AS (SELECT Days, count(*) AS n, count(*) FILTER (Back) AS Returned FROM timed WHERE Days IS NOT NULL GROUP BY Days),
at_risk AS (SELECT Days, CAST(sum(n) OVER (ORDER BY Days DESC) AS BIGINT) AS AtRisk, Returned FROM counts)
SELECT *, 1 - product(1 - Returned / AtRisk) OVER (ORDER BY Days) AS ReturnedShare FROM at_risk"""

# The merged precincts are the shortest run of the smallest ones that holds all small ones and ten ballots.
PROTECTED_PRECINCTS_SQL = f"""WITH {PRECINCTS_CTE},
whole AS (
    SELECT CountyName, PrecinctName, {_sums()} FROM precincts WHERE CountyName IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, VotedCount + OutCount AS Ballots,
           row_number() OVER (PARTITION BY CountyName ORDER BY VotedCount + OutCount, PrecinctName NULLS FIRST) AS place
    FROM whole
),
runs AS (
    SELECT p.CountyName, p.place, sum(q.Ballots) AS held
    FROM placed p JOIN placed q ON q.CountyName = p.CountyName AND q.place <= p.place GROUP BY ALL
),
cuts AS (
    SELECT s.CountyName, coalesce(min(r.place) FILTER (r.held >= 10 AND r.place >= s.small), max(r.place)) AS cut
    FROM (SELECT CountyName, max(place) AS small FROM placed WHERE Ballots < 10 GROUP BY CountyName) s
    JOIN runs r ON r.CountyName = s.CountyName GROUP BY s.CountyName
)
SELECT p.CountyName, CASE WHEN coalesce(place <= cut, false) THEN NULL ELSE PrecinctName END AS PrecinctName,
       coalesce(place <= cut, false) AS Merged, count(*) AS Precincts, {_sums()}
FROM placed p LEFT JOIN cuts c ON c.CountyName = p.CountyName
GROUP BY 1, 2, 3"""

# Brute force: every voter's best ballot after every load, then the runs over which it stays the same.
_VERSION = "BALLOT_STATUS, BALLOT_RECEIPT_DATE, ONGOING, LOCALITY_NAME, PRECINCT_NAME, CONG_CODE_VALUE"
MORNINGS_CTE = f"""{KEPT_CTE},
loads AS (SELECT DISTINCT CAST(LOADED_AT AS DATE) AS D FROM live),
mornings AS (
    SELECT *, ({_VERSION}) AS version FROM (
        SELECT d.D, l.*, {_RANK} AS StatusRank FROM loads d JOIN live l ON CAST(l.LOADED_AT AS DATE) <= d.D
        WHERE l.IDENTIFICATION_NUMBER IS NOT NULL
    ) so_far
    QUALIFY row_number() OVER (PARTITION BY D, IDENTIFICATION_NUMBER ORDER BY {_BEST_ORDER}, LOADED_AT) = 1
)"""

BALLOT_HISTORY_SQL = f"""WITH {MORNINGS_CTE},
begun AS (
    SELECT * FROM mornings
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY IDENTIFICATION_NUMBER ORDER BY D)
)
SELECT IDENTIFICATION_NUMBER, {_VERSION}, D AS ValidFrom,
       lead(D) OVER (PARTITION BY IDENTIFICATION_NUMBER ORDER BY D) AS ValidTo
FROM begun"""

MORNING_CHANGES_SQL = f"""WITH {MORNINGS_CTE},
states AS (
    SELECT D, IDENTIFICATION_NUMBER,
        CASE WHEN BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank = 3 THEN 'InPerson'
             WHEN BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank IN (1, 2) THEN 'Mail'
             WHEN BALLOT_RECEIPT_DATE IS NULL AND {_fold('ONGOING')} = 'true' THEN 'Outstanding'
             ELSE 'Other' END AS ToState
    FROM mornings
),
moves AS (
    SELECT *, coalesce(lag(ToState) OVER (PARTITION BY IDENTIFICATION_NUMBER ORDER BY D), 'None') AS FromState FROM states
)
SELECT D AS LoadDate, FromState, ToState, count(*) AS Voters
FROM moves WHERE FromState <> ToState GROUP BY ALL"""

QUARANTINE_BALLOTS_SQL = """SELECT *, list_filter([
    CASE WHEN CAST(BALLOT_RECEIPT_DATE AS DATE) > CAST(LOADED_AT AS DATE) THEN 'future_receipt' END,
    CASE WHEN ELECTION_NAME IS NULL THEN 'no_election' END,
    CASE WHEN BALLOT_STATUS IS NULL THEN 'no_status' END,
    CASE WHEN IDENTIFICATION_NUMBER IS NULL THEN 'no_voter_id' END], lambda r: r IS NOT NULL) AS Reasons
FROM ballots WHERE len(Reasons) > 0"""

PARTICIPATION_HISTORY_SQL = f"""WITH {KEPT_CTE},
{PRIOR_CTE}
SELECT {_district('CD')} AS CD,
    CASE WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM best WHERE IDENTIFICATION_NUMBER IS NOT NULL
                              AND BALLOT_RECEIPT_DATE IS NOT NULL AND StatusRank <= 3) THEN 'Returned'
         WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM best WHERE IDENTIFICATION_NUMBER IS NOT NULL
                              AND BALLOT_RECEIPT_DATE IS NULL AND {_fold('ONGOING')} = 'true') THEN 'Outstanding'
         ELSE 'None' END AS Now,
    CASE WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM history_base WHERE starts_with(lower(ABSENTEE), 'true'))
         THEN 'Early'
         WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM history_base) THEN 'Other' ELSE 'None' END AS Base,
    CASE WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM history_extra WHERE starts_with(lower(ABSENTEE), 'true'))
         THEN 'Early'
         WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM history_extra) THEN 'Other' ELSE 'None' END AS Extra,
    CASE WHEN StateFileID IN (SELECT IDENTIFICATION_NUMBER FROM prior_best WHERE IDENTIFICATION_NUMBER IS NOT NULL)
         THEN 'Early' ELSE 'None' END AS Same,
    count(*) AS Voters
FROM voters GROUP BY ALL"""

# Jobs whose SQL statement is stated here, by job name.
STATEMENTS = {
    "load_inputs": LOAD_INPUTS_SQL,
    "check_input_keys": CHECK_INPUT_KEYS_SQL,
    "ballots_loaded": BALLOTS_LOADED_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "active_election": ACTIVE_ELECTION_SQL,
    "resolve_cycle": RESOLVE_CYCLE_SQL,
    "live_ballots": LIVE_BALLOTS_SQL,
    "best_ballot": BEST_BALLOT_SQL,
    "returned_ballots": RETURNED_BALLOTS_SQL,
    "outstanding_ballots": OUTSTANDING_BALLOTS_SQL,
    "reissued_ballots": REISSUED_BALLOTS_SQL,
    "stray_district_codes": STRAY_DISTRICT_CODES_SQL,
    "party_lean": PARTY_LEAN_SQL,
    "race_bucket": RACE_BUCKET_SQL,
    "registered_by_county_lean": REGISTERED_BY_COUNTY_LEAN_SQL,
    "match_voters": MATCH_VOTERS_SQL,
    "classify_ballots": CLASSIFY_BALLOTS_SQL,
    "resolve_geography": RESOLVE_GEOGRAPHY_SQL,
    "unmatched_ballots": UNMATCHED_BALLOTS_SQL,
    "precinct_summary": PRECINCT_SUMMARY_SQL,
    "county_rollup": COUNTY_ROLLUP_SQL,
    "district_rollup": DISTRICT_ROLLUP_SQL,
    "active_county_count": ACTIVE_COUNTY_COUNT_SQL,
    "county_by_district": COUNTY_BY_DISTRICT_SQL,
    "suppressed_cells": SUPPRESSED_CELLS_SQL,
    "statewide_summary": STATEWIDE_SUMMARY_SQL,
    "county_district_spans": COUNTY_DISTRICT_SPANS_SQL,
    "county_drilldown": COUNTY_DRILLDOWN_SQL,
    "search_names": SEARCH_NAMES_SQL,
    "with_total_row": WITH_TOTAL_ROW_SQL,
    "method_mix_by_county": METHOD_MIX_BY_COUNTY_SQL,
    "turnout_by_county": TURNOUT_BY_COUNTY_SQL,
    "turnout_by_precinct": TURNOUT_BY_PRECINCT_SQL,
    "approx_returned_voters_by_county": APPROX_RETURNED_VOTERS_BY_COUNTY_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "cumulative_returns": CUMULATIVE_RETURNS_SQL,
    "daily_returns_by_county": DAILY_RETURNS_BY_COUNTY_SQL,
    "daily_returns_by_district": DAILY_RETURNS_BY_DISTRICT_SQL,
    "same_point_cut": SAME_POINT_CUT_SQL,
    "early_voters": EARLY_VOTERS_SQL,
    "attach_race": ATTACH_RACE_SQL,
    "normalize_district": NORMALIZE_DISTRICT_SQL,
    "stack_cohorts": STACK_COHORTS_SQL,
    "cohort_counts": COHORT_COUNTS_SQL,
    "cohort_statewide": COHORT_STATEWIDE_SQL,
    "cohort_district_pivot": COHORT_DISTRICT_PIVOT_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "race_report": RACE_REPORT_SQL,
    "race_shares": RACE_SHARES_SQL,
    "sameday_pace": SAMEDAY_PACE_SQL,
    "baseline_comparison": BASELINE_COMPARISON_SQL,
    "turnout_by_district_race": TURNOUT_BY_DISTRICT_RACE_SQL,
    "pace_curve": PACE_CURVE_SQL,
    "geographic_reports": PRECINCT_SUMMARY_SQL,
    "write_report_records": PRECINCT_SUMMARY_SQL,
    "daily_trend_report": CUMULATIVE_RETURNS_SQL,
    "refresh_reports": REFRESH_REPORTS_SQL,
    "backfill_daily_summaries": BACKFILL_DAILY_SUMMARIES_SQL,
    "incremental_best_ballot": BEST_BALLOT_SQL,
    "unusual_return_days": UNUSUAL_RETURN_DAYS_SQL,
    "mail_return_curve": MAIL_RETURN_CURVE_SQL,
    "protected_precincts": PROTECTED_PRECINCTS_SQL,
    "ballot_history": BALLOT_HISTORY_SQL,
    "morning_changes": MORNING_CHANGES_SQL,
    "quarantine_ballots": QUARANTINE_BALLOTS_SQL,
    "participation_history": PARTICIPATION_HISTORY_SQL,
    "turnout_by_district_lean": TURNOUT_BY_DISTRICT_LEAN_SQL,
    "outstanding_chase_precincts": OUTSTANDING_CHASE_PRECINCTS_SQL,
}
