"""Date parsing for report months, work days, joining dates and sheet headers.

All parsing is explicit: a regular expression picks the text or its fields, and
a cast or a guarded ``make_date`` builds the date, so impossible dates (Feb 30,
month 13, year 0) give null instead of rolling over or raising under ANSI mode.

Months and work days are parsed on every log row.  Filters on them are moved
down to the scan with the whole expression in place of the column's name, so
these expressions name their cell once or twice only.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.functions.text import clean_text, col_of, whole_cell

# Report month: four digits, '-', and a one- or two-digit month.
REPORT_MONTH_PATTERN = whole_cell("(?!0000)[0-9]{4}-[0-9]{1,2}")
# Work day: YYYY-MM-DD, or month/day/four-digit year.
ISO_DAY_PATTERN = whole_cell("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
SLASH_DAY_PATTERN = whole_cell("[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}")

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

# Attendance day headers look like d_2026_01_05, optionally with a '_' suffix
# for a day entered twice (d_2026_01_05_b).
DAY_HEADER_PATTERN = re.compile(r"^d_([0-9]{4})_([0-9]{2})_([0-9]{2})(_.*)?$")
# The sheet export's own header style, month/day/four-digit year.
SLASH_HEADER_PATTERN = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def _int(c: Column) -> Column:
    return c.try_cast("int")


def days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def real_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d when it exists in the proleptic Gregorian calendar, else null."""
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.when(d <= days_in_month(y, m), F.make_date(y, m, d)))


def parse_report_month(c: Column | str) -> Column:
    """First day of the month named by 'YYYY-M' or 'YYYY-MM' (after trimming), else null."""
    return F.regexp_extract(col_of(c), REPORT_MONTH_PATTERN, 1).try_cast("date")


def month_label(month: Column | str) -> Column:
    """'March - 2026' for a first-of-month date."""
    return F.date_format(col_of(month), "MMMM - yyyy")


def label_to_month(label: Column | str) -> Column:
    """Inverse of ``month_label``; also accepts a wide column name ('March - 2026_...')."""
    text = F.substring_index(F.substring_index(col_of(label), "_", 1), " Active Days", 1)
    pattern = r"^([A-Za-z]+) - ([0-9]{4})$"
    name = F.lower(F.regexp_extract(F.btrim(text), pattern, 1))
    y = _int(F.regexp_extract(F.btrim(text), pattern, 2))
    m = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), name).cast("int")
    return F.when(m > 0, real_date(y, m, F.lit(1)))


def parse_work_day(c: Column | str) -> Column:
    """Work day from 'YYYY-MM-DD' or 'M/D/YYYY' (one- or two-digit month and day), else null."""
    iso = F.regexp_extract(col_of(c), ISO_DAY_PATTERN, 1)
    slash = F.regexp_replace(F.regexp_extract(col_of(c), SLASH_DAY_PATTERN, 1), "(.+)/(.+)/(.+)", "$3-$1-$2")
    return F.coalesce(iso.try_cast("date"), slash.try_cast("date"))


def _month_number(name: Column, names: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(name)).cast("int")


def _valid_time(h: Column, mi: Column, s: Column) -> Column:
    return h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)


def parse_joining_date(c: Column | str) -> Column:
    """Date read from free-form joining-date text, or null.

    Formats are tried in order and the first that reads the whole trimmed
    text as a real date wins: yyyy-M-d, yyyy-M-d H:m:s, yyyy/M/d, M/d/yyyy,
    d/M/yyyy, d-MMM-yyyy, MMM d, yyyy, MMMM d, yyyy, d MMMM yyyy, yyyyMMdd.
    """
    t = clean_text(c)

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    p_iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    p_iso_time = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
    p_ymd_slash = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    p_slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    p_d_mon_y = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
    p_mon_d_y = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
    p_month_d_y = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
    p_d_month_y = r"^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})$"
    p_compact = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"

    candidates = [
        (p_iso, real_date(_int(g(p_iso, 1)), _int(g(p_iso, 2)), _int(g(p_iso, 3)))),
        (
            p_iso_time,
            F.when(
                _valid_time(_int(g(p_iso_time, 4)), _int(g(p_iso_time, 5)), _int(g(p_iso_time, 6))),
                real_date(_int(g(p_iso_time, 1)), _int(g(p_iso_time, 2)), _int(g(p_iso_time, 3))),
            ),
        ),
        (p_ymd_slash, real_date(_int(g(p_ymd_slash, 1)), _int(g(p_ymd_slash, 2)), _int(g(p_ymd_slash, 3)))),
        (p_slash, real_date(_int(g(p_slash, 3)), _int(g(p_slash, 1)), _int(g(p_slash, 2)))),
        (p_slash, real_date(_int(g(p_slash, 3)), _int(g(p_slash, 2)), _int(g(p_slash, 1)))),
        (
            p_d_mon_y,
            real_date(_int(g(p_d_mon_y, 3)), _month_number(g(p_d_mon_y, 2), MONTH_ABBREVIATIONS), _int(g(p_d_mon_y, 1))),
        ),
        (
            p_mon_d_y,
            real_date(_int(g(p_mon_d_y, 3)), _month_number(g(p_mon_d_y, 1), MONTH_ABBREVIATIONS), _int(g(p_mon_d_y, 2))),
        ),
        (
            p_month_d_y,
            real_date(_int(g(p_month_d_y, 3)), _month_number(g(p_month_d_y, 1), MONTH_NAMES), _int(g(p_month_d_y, 2))),
        ),
        (
            p_d_month_y,
            real_date(_int(g(p_d_month_y, 3)), _month_number(g(p_d_month_y, 2), MONTH_NAMES), _int(g(p_d_month_y, 1))),
        ),
        (p_compact, real_date(_int(g(p_compact, 1)), _int(g(p_compact, 2)), _int(g(p_compact, 3)))),
    ]
    return F.coalesce(*[F.when(t.rlike(p), d) for p, d in candidates])


def normalize_joining_date(c: Column | str) -> Column:
    """ISO text of a readable joining date; otherwise the trimmed text itself ('' stays '')."""
    parsed = parse_joining_date(c)
    return F.when(parsed.isNotNull(), F.date_format(parsed, "yyyy-MM-dd")).otherwise(clean_text(c))


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def run_time(month: Column | str) -> Column:
    """When a month's report runs: 00:00 UTC on the 15th of the following month."""
    nxt = F.add_months(col_of(month), 1)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(15), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def whole_days_between(start_ts: Column, end_ts: Column) -> Column:
    """Whole days from start to end, rounded down (negative when end comes first)."""
    seconds = F.unix_micros(end_ts) - F.unix_micros(start_ts)
    return F.floor(seconds / F.lit(86_400_000_000)).cast("long")


def midnight_utc(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(col_of(day)).cast("long") * 86_400)


def parse_day_header(name: str, styles=("d_ymd",)) -> dt.date | None:
    """Date named by an attendance-sheet header, or None when it names no real date.

    Styles: 'd_ymd' reads d_YYYY_MM_DD with an optional '_' suffix; 'slash'
    reads the sheet export's M/D/YYYY (surrounding spaces ignored).
    """
    for style in styles:
        if style == "d_ymd":
            m = DAY_HEADER_PATTERN.match(name)
            if m:
                y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
            else:
                continue
        elif style == "slash":
            m = SLASH_HEADER_PATTERN.match(name.strip())
            if m:
                mo, d, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
            else:
                continue
        else:
            raise ValueError(f"unknown header style {style!r}")
        try:
            return dt.date(y, mo, d)
        except ValueError:
            continue
    return None


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    stamp = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(stamp) / F.lit(86_400_000_000)).cast("int"))
