"""The attendance grid: one row per roster line, one text column per day.

Header parsing happens once on the driver while the plan is built (the
header is metadata, a few hundred names).  Everything per cell is a column
expression, so monthly counts are a single projection with no shuffle, and
the long form is an ``inline`` of per-column structs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.errors import DataValidationError
from hourglass.functions.dates import normalize_joining_date, parse_day_header
from hourglass.functions.text import clean_text, is_active_status
from hourglass.schema import DEFAULT_INACTIVE_STATUSES, HOURS_PER_DAY


@dataclass(frozen=True)
class DayColumn:
    header: str
    position: int
    day: dt.date | None


@dataclass(frozen=True)
class SheetLayout:
    """Which columns of a sheet are day columns, and for which dates."""

    columns: tuple[DayColumn, ...]

    @classmethod
    def of(cls, sheet: DataFrame, styles=("d_ymd",)) -> SheetLayout:
        return cls(tuple(DayColumn(h, i + 1, parse_day_header(h, styles)) for i, h in enumerate(sheet.columns)))

    @property
    def day_columns(self) -> list[DayColumn]:
        return [c for c in self.columns if c.day is not None]

    def by_month(self) -> dict[dt.date, list[DayColumn]]:
        groups: dict[dt.date, list[DayColumn]] = defaultdict(list)
        for c in self.day_columns:
            groups[c.day.replace(day=1)].append(c)
        return dict(sorted(groups.items()))

    @property
    def months(self) -> list[dt.date]:
        return list(self.by_month())

    def require_days(self) -> None:
        if not self.day_columns:
            raise DataValidationError("the sheet has no column that reads as a day")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def count_active(cols: list[DayColumn], inactive=DEFAULT_INACTIVE_STATUSES) -> Column:
    """How many of the given day cells of a row are active (a day with two columns counts twice).

    One lambda over an array of the month's cells keeps the generated code
    small however many day columns a sheet has.
    """
    cells = F.array(*[_q(c.header) for c in cols])
    return F.size(F.filter(cells, lambda s: is_active_status(s, inactive))).cast("long")


def counted_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows with a non-blank trimmed id (repeated ids stay separate rows)."""
    return sheet.filter(clean_text("qai_id") != "")


def attendance_long(
    sheet: DataFrame, layout: SheetLayout | None = None, inactive=DEFAULT_INACTIVE_STATUSES, also: tuple[str, ...] = ()
) -> DataFrame:
    """One row per counted sheet row and day column: qai_id, header, day, status, active, and the columns in ``also``."""
    layout = layout or SheetLayout.of(sheet)
    # Cells are unpivoted by position; their headers and days are two constant arrays.
    cells = F.array(*[_q(c.header) for c in layout.day_columns])
    constant = lambda values: F.split(F.lit("\x1f".join(values)), "\x1f")
    headers, days = constant([c.header for c in layout.day_columns]), constant([str(c.day) for c in layout.day_columns])
    return (
        counted_rows(sheet)
        .select(clean_text("qai_id").alias("qai_id"), *also, F.posexplode(cells).alias("_at", "status"))
        .select(
            "qai_id",
            *also,
            F.get(headers, "_at").alias("header"),
            F.get(days.cast("array<date>"), "_at").alias("day"),
            F.coalesce("status", F.lit("")).alias("status"),
        )
        .withColumn("active", is_active_status("status", inactive))
    )


def monthly_active_days(
    sheet: DataFrame,
    layout: SheetLayout | None = None,
    inactive=DEFAULT_INACTIVE_STATUSES,
    hours_per_day: int = HOURS_PER_DAY,
) -> DataFrame:
    """Per counted sheet row and month with day columns: active_days and office_hours.

    Map-only: each month's count is a sum of 0/1 flags across its columns,
    evaluated row by row, then the months are spread into rows.
    """
    layout = layout or SheetLayout.of(sheet)
    per_month = [
        F.struct(F.lit(month).alias("month"), count_active(cols, inactive).alias("active_days"))
        for month, cols in layout.by_month().items()
    ]
    return (
        counted_rows(sheet)
        .select(
            clean_text("qai_id").alias("qai_id"),
            normalize_joining_date("joining_date").alias("joining_date"),
            F.inline(F.array(*per_month)),
        )
        .withColumn("office_hours", F.col("active_days") * F.lit(hours_per_day))
    )


def activity_rows(
    sheet: DataFrame,
    layout: SheetLayout | None = None,
    inactive=DEFAULT_INACTIVE_STATUSES,
) -> DataFrame:
    """One row per counted sheet row: qai_id, joining_date and ``days``, a map month -> active days.

    The map holds one entry per month with day columns (about a dozen), so
    a row stays small however long the sheet runs.
    """
    layout = layout or SheetLayout.of(sheet)
    keys, values = [], []
    for month, cols in layout.by_month().items():
        keys.append(F.lit(month))
        values.append(count_active(cols, inactive))
    return counted_rows(sheet).select(
        clean_text("qai_id").alias("qai_id"),
        normalize_joining_date("joining_date").alias("joining_date"),
        F.map_from_arrays(F.array(*keys), F.array(*values)).alias("days"),
    )


def member_active_days(sheet: DataFrame, layout: SheetLayout | None = None, inactive=DEFAULT_INACTIVE_STATUSES) -> DataFrame:
    """Distinct (qai_id, day) pairs where any of the id's rows marks the day active."""
    return attendance_long(sheet, layout, inactive).filter("active").select("qai_id", "day").distinct()
