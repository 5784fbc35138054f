"""Wide/long reshaping for the published monthly outputs.

Data stays long (one row per identity and month) through every shuffle;
month-by-metric columns are produced only for the wide breakdown.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.dates import MONTH_NAMES
from hourglass.schema import (
    ACTIVE_DAYS_SUFFIX,
    BREAKDOWN_ID_COLUMNS,
    BREAKDOWN_METRIC_ORDER,
    D_IDENTITY,
    IDENTITY,
    METRIC_COLUMNS,
    METRIC_DISPLAY,
    OFFICE_HOURS_SUFFIX,
    OTHER_TIME_METRICS,
    PRODUCTION_METRICS,
    SUMMARY_COLUMNS,
    SUMMARY_MEASURES,
)


def label(month: dt.date) -> str:
    """Python twin of ``month_label``: 'March - 2026'."""
    return f"{MONTH_NAMES[month.month - 1].capitalize()} - {month.year:04d}"


def metric_column(month: dt.date, metric: str) -> str:
    return f"{label(month)}_{METRIC_DISPLAY[metric]}"


def active_days_column(month: dt.date) -> str:
    return f"{label(month)}{ACTIVE_DAYS_SUFFIX}"


def office_hours_column(month: dt.date) -> str:
    return f"{label(month)}{OFFICE_HOURS_SUFFIX}"


def month_of_column(name: str) -> dt.date | None:
    """Month named by a wide column ('March - 2026_QA Time (Minutes)', 'March - 2026 Active Days')."""
    found = re.match(r"([A-Za-z]+) - ([1-9]\d{3}|0\d{2}[1-9])(?:_| |$)", name)
    if not found or found[1].lower() not in MONTH_NAMES:
        return None
    return dt.date(int(found[2]), MONTH_NAMES.index(found[1].lower()) + 1, 1)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def pivot_metrics(monthly: DataFrame, months: list[dt.date]) -> DataFrame:
    """Spread each metric over the given months as '<Month>_<metric>'; absent cells are 0.

    One pivot over an explicit month list computes all 16 metrics together,
    so there is a single shuffle on the identity.
    """
    labels = [label(m) for m in months]
    wide = (
        monthly.withColumn("_label", F.date_format("month", "MMMM - yyyy"))
        .groupBy(*IDENTITY)
        .pivot("_label", labels)
        .agg(*[F.sum(m).alias(METRIC_DISPLAY[m]) for m in METRIC_COLUMNS])
    )
    cols = [metric_column(mo, m) for mo in months for m in METRIC_COLUMNS]
    if len(METRIC_COLUMNS) == 1:
        wide = wide.toDF(*IDENTITY, *cols)
    renamed = [F.col(i).alias(d) for i, d in zip(IDENTITY, D_IDENTITY)]
    return wide.select(*renamed, *[F.coalesce(_q(c), F.lit(0.0)).alias(c) for c in cols])


def wide_activity(activity: DataFrame, months: list[dt.date]) -> DataFrame:
    """Activity rows (map month -> days) as '<Month> Active Days' and '... Office Hours' columns."""
    cols = []
    for m in months:
        days = F.col("days")[F.lit(m)]
        cols.append(days.alias(active_days_column(m)))
        cols.append((days * F.lit(8)).alias(office_hours_column(m)))
    return activity.select(F.col("qai_id").alias("QAI ID"), F.col("joining_date").alias("Joining Date"), *cols)


def order_breakdown_columns(columns: list[str]) -> list[str]:
    """Five id columns, then months in calendar order; within a month the
    metrics in display priority, then active days, then office hours."""
    priority = {METRIC_DISPLAY[m]: i for i, m in enumerate(BREAKDOWN_METRIC_ORDER)}
    by_month: dict[dt.date, list[tuple[int, str]]] = {}
    for c in columns:
        if c in BREAKDOWN_ID_COLUMNS:
            continue
        month = month_of_column(c)
        if month is None:
            continue
        if c.endswith(OFFICE_HOURS_SUFFIX):
            rank = len(priority) + 1
        elif c.endswith(ACTIVE_DAYS_SUFFIX):
            rank = len(priority)
        else:
            rank = priority[c.split("_", 1)[1]]
        by_month.setdefault(month, []).append((rank, c))
    ordered = list(BREAKDOWN_ID_COLUMNS)
    for month in sorted(by_month):
        ordered.extend(c for _, c in sorted(by_month[month]))
    return ordered


def measures(prefix_lookup) -> list[Column]:
    """The five summary measures from a metric lookup ``name -> Column``."""
    eff = prefix_lookup("effective_work_hour")
    prod = _sum([prefix_lookup(m) for m in PRODUCTION_METRICS])
    other = _sum([prefix_lookup(m) for m in OTHER_TIME_METRICS])
    return [eff, prod, other]


def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def keep_nonzero(summary: DataFrame) -> DataFrame:
    """Keep a summary row when any of its five measures is non-zero."""
    cond = None
    for m in SUMMARY_MEASURES:
        c = _q(m) != F.lit(0.0)
        cond = c if cond is None else (cond | c)
    return summary.filter(cond)


def summary_order() -> list[Column]:
    """Id as text, calendar month, name; then type, allocation, joining date and
    the measures so that rows of repeated sheet ids come out deterministically."""
    from hourglass.functions.dates import label_to_month

    return [
        _q("QAI ID"),
        label_to_month("Month"),
        _q("Full Name"),
        _q("Resource Type"),
        _q("Resource Allocation"),
        _q("Joining Date").asc_nulls_first(),
        *[_q(m) for m in SUMMARY_MEASURES],
    ]


def summary_schema(df: DataFrame) -> DataFrame:
    """The 11 summary columns in order, measures as doubles."""
    return df.select(
        *[_q(c).cast("string").alias(c) for c in SUMMARY_COLUMNS[:6]],
        *[_q(c).cast("double").alias(c) for c in SUMMARY_COLUMNS[6:]],
    )


def unpivot_summary(breakdown: DataFrame) -> DataFrame:
    """Summary rows from a wide breakdown: one row per breakdown row and month.

    Months are read off the column names; a missing or null cell reads as 0.
    """
    cols = set(breakdown.columns)
    months = sorted({m for c in breakdown.columns if c not in BREAKDOWN_ID_COLUMNS for m in [month_of_column(c)] if m})

    def cell(name: str) -> Column:
        # Cells of a breakdown read back from a sheet export are text; blank reads as 0.
        return F.coalesce(_q(name).try_cast("double"), F.lit(0.0)) if name in cols else F.lit(0.0)

    structs = []
    for m in months:
        eff, prod, other = measures(lambda metric, m=m: cell(metric_column(m, metric)))
        structs.append(
            F.struct(
                F.lit(label(m)).alias("Month"),
                eff.alias("Effective Hours"),
                prod.alias("Production Hours"),
                other.alias("Other Time Tracking Hours"),
                cell(active_days_column(m)).alias("Active Days"),
                cell(office_hours_column(m)).alias("Active Hour"),
            )
        )
    long = breakdown.select(*[_q(c) for c in BREAKDOWN_ID_COLUMNS], F.inline(F.array(*structs)))
    return summary_schema(keep_nonzero(long)).orderBy(*summary_order())
