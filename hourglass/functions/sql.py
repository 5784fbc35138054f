"""DuckDB SQL fragments for the reference statements that test the Spark jobs.

Each job with one exact answer carries a SQL statement (a module constant
next to the job) that computes the same result independently, over views
named after the input tables.  These helpers spell the shared cleaning
rules -- Unicode trimming, month and number parsing -- in DuckDB's dialect,
straight from their definitions (regular expressions), not from the Spark
expressions.
"""

from __future__ import annotations

from hourglass.functions.text import UNICODE_WHITESPACE
from hourglass.schema import IDENTITY, LOG_COLUMNS, METRIC_COLUMNS

WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITESPACE) + "]"


def utrim(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{WS}+|{WS}+$', '', 'g')"


def month_of(t: str) -> str:
    """First day of the month of trimmed text ``t`` ('YYYY-M' / 'YYYY-MM'), else NULL."""
    y = f"TRY_CAST(split_part({t}, '-', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({t}, '-', 2) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') AND {m} BETWEEN 1 AND 12 AND {y} >= 1 "
        f"THEN make_date({y}, {m}, 1) END"
    )


def metric_of(t: str) -> str:
    """Number of trimmed text ``t`` under the metric rule, else 0."""
    return (
        f"CASE WHEN regexp_full_match({t}, '(?i)[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)') "
        f"THEN TRY_CAST({t} AS DOUBLE) ELSE 0.0 END"
    )


def is_number(t: str) -> str:
    return f"regexp_full_match({t}, '(?i)[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')"


def work_day_of(t: str) -> str:
    """Date of trimmed text ``t`` written YYYY-MM-DD or M/D/YYYY, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
    )


def nz(x: str) -> str:
    """NaN as 0."""
    return f"(CASE WHEN isnan({x}) THEN 0.0 ELSE {x} END)"


def run_time_of(month: str) -> str:
    """00:00 UTC on the 15th of the month after ``month``."""
    return f"CAST(({month} + INTERVAL 1 MONTH + INTERVAL 14 DAY) AS TIMESTAMP)"


def kept_cte(year: int | None) -> str:
    """CTE ``kept``: the rows the monthly run keeps, cleaned and typed."""
    year_cond = f" AND year(month) = {year}" if year is not None else ""
    trims = ", ".join(f"{utrim(c)} AS {c}" for c in [*IDENTITY, "report_month", "project", "work_date", *METRIC_COLUMNS])
    metrics = ", ".join(f"{metric_of(c)} AS {c}" for c in METRIC_COLUMNS)
    return f"""
_t AS (SELECT submitted_at, remarks, {trims} FROM time_log),
_m AS (SELECT *, {month_of('report_month')} AS month FROM _t),
kept AS (
  SELECT submitted_at, month, {', '.join(IDENTITY)}, project, {work_day_of('work_date')} AS work_day,
         {metrics}, remarks
  FROM _m
  WHERE qai_id <> '' AND report_month <> '' AND month IS NOT NULL{year_cond}
)"""


def reason_cte(year: int | None) -> str:
    """CTE ``reasoned``: every raw log column plus the drop reason (NULL when kept)."""
    other = f" WHEN year(_month) <> {year} THEN 'other_year'" if year is not None else ""
    cols = ", ".join(LOG_COLUMNS)
    return f"""
_r AS (SELECT {cols}, {utrim('qai_id')} AS _key, {utrim('report_month')} AS _rm FROM time_log),
_r2 AS (SELECT *, {month_of('_rm')} AS _month FROM _r),
reasoned AS (
  SELECT {cols},
    CASE WHEN _key = '' OR _rm = '' THEN 'blank_key' WHEN _month IS NULL THEN 'bad_month'{other} END AS reason
  FROM _r2
)"""


def sheet_cells_cte() -> str:
    """CTEs ``sheet_rows`` (counted rows with a row number) and ``cells`` (one row per row and day column)."""
    return f"""
sheet_rows AS (
  SELECT row_number() OVER () AS _row, * FROM attendance_sheet
),
_counted AS (SELECT * FROM sheet_rows WHERE {utrim('qai_id')} <> ''),
_cells AS (
  SELECT * FROM _counted
  UNPIVOT INCLUDE NULLS (status FOR header IN (COLUMNS('^d_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}(_.*)?$')))
),
_cells2 AS (
  SELECT _row, {utrim('qai_id')} AS qai_id, joining_date, team, header,
         CAST(try_strptime(substr(header, 3, 10), '%Y_%m_%d') AS DATE) AS day,
         coalesce(status, '') AS status,
         lower({utrim('status')}) NOT IN ('', 'unavailable') AS active
  FROM _cells
),
cells AS (SELECT * FROM _cells2 WHERE day IS NOT NULL)"""


# Joining-date formats in the order they are tried: (shape, DuckDB format).
JOINING_DATE_FORMATS = [
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
    ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    ("[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
    ("[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
    ("[0-9]{1,2} [A-Za-z]+ [0-9]{4}", "%d %B %Y"),
    ("[0-9]{8}", "%Y%m%d"),
]


def joining_date_of(x: str) -> str:
    """Date read from joining-date text ``x`` (trimmed here), else NULL."""
    t = utrim(x)
    tries = ", ".join(
        f"CASE WHEN regexp_full_match({t}, '{shape}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"
        for shape, fmt in JOINING_DATE_FORMATS
    )
    return f"coalesce({tries})"


def joining_text_of(x: str) -> str:
    """ISO text of a readable joining date, else the trimmed text."""
    return f"coalesce(strftime({joining_date_of(x)}, '%Y-%m-%d'), {utrim(x)})"
