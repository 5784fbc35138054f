"""Cleaning and monthly roll-up of the submitted time log.

A log row is *kept* by the monthly run when its trimmed ``qai_id`` and
``report_month`` are non-empty, the month reads as 'YYYY-M', and the month
falls in the report year.  Every other row is quarantined with a reason.
Kept rows are summed per identity (id, name, type, allocation -- trimmed,
case kept) and month; repeated rows add up, as they do on the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.dates import parse_report_month, parse_work_day
from hourglass.functions.text import clean_text, is_blank, nan_to_zero, to_metric
from hourglass.schema import IDENTITY, LOG_COLUMNS, METRIC_COLUMNS, time_log_schema
from hourglass.session import compile_in_parts

BLANK_KEY = "blank_key"
BAD_MONTH = "bad_month"
OTHER_YEAR = "other_year"


def drop_reason(year: int | None = None) -> Column:
    """Why the monthly run discards a raw log row, or null when it keeps it.

    With ``year=None`` rows of every year are kept (no 'other_year').
    """
    month = parse_report_month("report_month")
    reason = F.when(is_blank("qai_id") | is_blank("report_month"), F.lit(BLANK_KEY)).when(month.isNull(), F.lit(BAD_MONTH))
    if year is not None:
        reason = reason.when(F.year(month) != F.lit(year), F.lit(OTHER_YEAR))
    return reason


def all_columns(log: DataFrame) -> DataFrame:
    """The log with every known column; those that a sheet may lack are null."""
    types = {f.name: f.dataType for f in time_log_schema()}
    return log.select(*[F.col(c) if c in log.columns else F.lit(None).cast(types[c]).alias(c) for c in LOG_COLUMNS])


def with_drop_reason(log: DataFrame, year: int | None = None) -> DataFrame:
    """All log columns plus ``reason`` (null for kept rows)."""
    return all_columns(log).select(*LOG_COLUMNS, drop_reason(year).alias("reason"))


def quarantine(log: DataFrame, year: int | None = None) -> DataFrame:
    """Raw rows the run drops, all original columns unchanged plus ``reason``."""
    return with_drop_reason(log, year).filter(F.col("reason").isNotNull())


def kept_rows(log: DataFrame, year: int | None = None) -> DataFrame:
    """Cleaned, typed rows the run keeps (repeats kept).

    Columns: submitted_at, month, trimmed identity, project, work_day, the 16
    metrics as doubles, remarks.  Catalyst drops whatever a job does not use.
    Rows are picked by their raw key and month, before any other cell is parsed.
    """
    compile_in_parts(log.sparkSession)
    month = parse_report_month("report_month")
    picked = month.isNotNull() if year is None else F.year(month) == F.lit(year)
    return all_columns(log).filter(~is_blank("qai_id") & picked).select(
        "submitted_at",
        month.alias("month"),
        *[clean_text(c).alias(c) for c in [*IDENTITY, "project"]],
        parse_work_day("work_date").alias("work_day"),
        *[to_metric(c).alias(c) for c in METRIC_COLUMNS],
        "remarks",
    )


def sum_metrics(metrics: list[str] = METRIC_COLUMNS) -> list[Column]:
    """Aggregate expressions: the sum of each metric, NaN sums shown as 0."""
    return [nan_to_zero(F.sum(m)).alias(m) for m in metrics]


def fingerprint(columns: list[str] = LOG_COLUMNS) -> Column:
    """128 bits that equal rows share and different rows do not, but for a chance of about one in 10^14 among 10^12 rows."""
    absent = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    return F.struct(F.xxhash64(absent, *columns).alias("a"), F.xxhash64(F.lit(1), *columns[::-1], absent).alias("b"))


def monthly_metric_sums(kept: DataFrame) -> DataFrame:
    """One row per identity and month with the 16 metric sums.

    Partial aggregation runs before the shuffle, so a member that holds a
    large share of the log contributes one row per map task, not its rows.
    """
    return kept.groupBy(*IDENTITY, "month").agg(*sum_metrics())


def audited_sums(log: DataFrame, year: int | None) -> DataFrame:
    """The monthly metric sums and, from the same pass over the log, what became of every row.

    One row per identity and month with ``entries`` (its log rows), the 16 sums
    and a null ``reason``; and one row per drop reason with its ``entries`` and
    nothing else.  As counts are part of the result, a task that runs twice does
    not count its rows twice.
    """
    compile_in_parts(log.sparkSession)
    trimmed = all_columns(log).select(
        *[clean_text(c).alias(c) for c in IDENTITY],
        parse_report_month("report_month").alias("month"),
        drop_reason(year).alias("reason"),
        *METRIC_COLUMNS,
    )
    kept = lambda value: F.when(F.col("reason").isNull(), value)
    return (
        trimmed.select(
            "reason",
            *[kept(F.col(c)).alias(c) for c in [*IDENTITY, "month"]],
            *[kept(to_metric(c)).alias(c) for c in METRIC_COLUMNS],
        )
        .groupBy(*IDENTITY, "month", "reason")
        .agg(F.count("*").alias("entries"), *sum_metrics())
    )


def member_month_hours(kept: DataFrame, metric: str = "effective_work_hour") -> DataFrame:
    """Per trimmed id and month over all its identities: a metric's sum (NaN as 0)."""
    return kept.groupBy("qai_id", "month").agg(nan_to_zero(F.sum(metric)).alias("effective_hours"))
