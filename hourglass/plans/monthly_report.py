"""The monthly member report: activity, report metrics, breakdown and summary.

Inputs are the attendance grid and the time log.  The run

1. counts active days per sheet row and month (map-only),
2. cleans the log, keeps one year and sums the 16 metrics per identity and month,
3. joins the two on the member id -- report side on the left, so members
   with attendance but no log row in the year are absent, and members with
   no sheet row keep null attendance,
4. publishes a wide month-by-metric *breakdown* and a long *summary* of
   five measures per member and month, dropping all-zero months.

The summary is computed from the long aggregate, never through the wide
table: each identity's months (at most twelve in a year) become a small map,
each sheet row's months another, and one join pairs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.errors import DataValidationError
from hourglass.functions.dates import month_label
from hourglass.operators.attendance import SheetLayout, activity_rows, monthly_active_days
from hourglass.operators.reshape import (
    active_days_column,
    keep_nonzero,
    office_hours_column,
    order_breakdown_columns,
    pivot_metrics,
    summary_order,
    summary_schema,
    unpivot_summary,
    wide_activity,
)
from hourglass.operators.timelog import kept_rows
from hourglass.operators.timelog import monthly_metric_sums as identity_month_sums
from hourglass.schema import (
    DEFAULT_INACTIVE_STATUSES,
    DEFAULT_YEAR,
    HOURS_PER_DAY,
    IDENTITY,
    OTHER_TIME_METRICS,
    PRODUCTION_METRICS,
)
from hourglass.session import work_root
from hourglass.sources import tables


# ---------------------------------------------------------------- builders


def report_months(monthly: DataFrame) -> list[dt.date]:
    """Distinct months of the yearly aggregate, in calendar order.

    The only value collected to the driver: at most one per month of the
    report year, used as the explicit pivot list.
    """
    return sorted(r[0] for r in monthly.select("month").distinct().collect())


def build_report_metrics(monthly: DataFrame, months: list[dt.date] | None = None) -> DataFrame:
    """Wide report metrics: one row per identity, 16 zero-filled columns per report month.

    Without an explicit month list the aggregate is checkpointed to the
    shared work folder first, so finding the months and pivoting both read
    the small aggregate instead of cleaning the log twice.
    """
    if months is None:
        work_root(monthly.sparkSession)
        monthly = monthly.checkpoint()
        months = report_months(monthly)
    if not months:
        raise DataValidationError("No valid log rows found for the report year.")
    return pivot_metrics(monthly, months)


def build_activity_table(sheet: DataFrame, layout: SheetLayout | None = None, inactive=DEFAULT_INACTIVE_STATUSES) -> DataFrame:
    """Wide activity: QAI ID, Joining Date and two columns per attendance month."""
    layout = layout or SheetLayout.of(sheet)
    layout.require_days()
    return wide_activity(activity_rows(sheet, layout, inactive), layout.months)


def build_breakdown(report_metrics: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join of report metrics to wide activity on QAI ID, columns ordered by month.

    The join may be many-to-many: every sheet row of an id repeats the id's
    report rows, and every identity of an id carries the full attendance.
    """
    joined = report_metrics.join(activity, on="QAI ID", how="left")
    ordered = order_breakdown_columns(joined.columns)
    return joined.select(*[F.col(f"`{c}`") for c in ordered]).orderBy(
        "QAI ID", "Full Name", "Resource Type", "Resource Allocation", F.col("`Joining Date`").asc_nulls_first()
    )


def build_summary(
    monthly: DataFrame, activity: DataFrame, hours_per_day: int = HOURS_PER_DAY, minutes_divisor: float = 1.0
) -> DataFrame:
    """Five measures per identity, matching sheet row and month; all-zero months dropped.

    ``monthly`` is the identity-month aggregate; ``activity`` has one row per
    sheet row with ``days``, a map month -> active days.  Production and other
    hours are sums of minutes over ``minutes_divisor``.
    """

    def add(cols):
        total = F.col(cols[0])
        for c in cols[1:]:
            total = total + F.col(c)
        return total / F.lit(float(minutes_divisor))

    per_identity = monthly.groupBy(*IDENTITY).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "month",
                    F.struct(
                        F.col("effective_work_hour").alias("eff"),
                        add(PRODUCTION_METRICS).alias("prod"),
                        add(OTHER_TIME_METRICS).alias("other"),
                    ),
                )
            )
        ).alias("metrics")
    )
    paired = per_identity.join(activity, on="qai_id", how="left")
    months = F.array_distinct(
        F.concat(F.map_keys("metrics"), F.coalesce(F.map_keys("days"), F.array().cast("array<date>")))
    )
    long = paired.select(*IDENTITY, "joining_date", "metrics", "days", F.explode(months).alias("month"))
    m = F.col("metrics")[F.col("month")]
    days = F.coalesce(F.col("days")[F.col("month")], F.lit(0)).cast("double")
    summary = long.select(
        F.col("qai_id").alias("QAI ID"),
        F.col("full_name").alias("Full Name"),
        F.col("joining_date").alias("Joining Date"),
        F.col("resource_type").alias("Resource Type"),
        F.col("resource_allocation").alias("Resource Allocation"),
        month_label("month").alias("Month"),
        F.coalesce(m["eff"], F.lit(0.0)).alias("Effective Hours"),
        F.coalesce(m["prod"], F.lit(0.0)).alias("Production Hours"),
        F.coalesce(m["other"], F.lit(0.0)).alias("Other Time Tracking Hours"),
        days.alias("Active Days"),
        (days * F.lit(float(hours_per_day))).alias("Active Hour"),
    )
    return summary_schema(keep_nonzero(summary)).orderBy(*summary_order())


def summary_from_breakdown(breakdown: DataFrame) -> DataFrame:
    """The same summary read back from a published wide breakdown."""
    return unpivot_summary(breakdown)


# ---------------------------------------------------------------- jobs


def _kept(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    return kept_rows(tables.time_log(spark, tables_dir), year)


def monthly_metric_sums(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per identity and month of the year, the sums of the 16 cleaned metrics."""
    return monthly_metric_sums_of(_kept(spark, tables_dir, year))


def monthly_metric_sums_of(kept: DataFrame) -> DataFrame:
    return identity_month_sums(kept)


def monthly_active_days_report(
    spark: SparkSession, tables_dir: str, inactive=DEFAULT_INACTIVE_STATUSES
) -> DataFrame:
    """Per counted sheet row and month: active days and office hours (zero months kept)."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    layout = SheetLayout.of(sheet)
    layout.require_days()
    return monthly_active_days(sheet, layout, inactive)


def active_days_custom_statuses(spark: SparkSession, tables_dir: str, inactive=DEFAULT_INACTIVE_STATUSES) -> DataFrame:
    """Monthly active days with a caller-chosen set of statuses that do not count as present."""
    return monthly_active_days_report(spark, tables_dir, inactive)


def activity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide activity table of the attendance sheet."""
    return build_activity_table(tables.attendance_sheet(spark, tables_dir))


def report_metrics(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Wide report metrics for one year."""
    return build_report_metrics(monthly_metric_sums(spark, tables_dir, year))


def breakdown(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The wide month-by-metric breakdown (first published output)."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    return build_breakdown(report_metrics(spark, tables_dir, year), build_activity_table(sheet))


def monthly_summary(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The long member summary (second published output)."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    layout = SheetLayout.of(sheet)
    layout.require_days()
    monthly = monthly_metric_sums(spark, tables_dir, year)
    return build_summary(monthly, activity_rows(sheet, layout))


def summary_via_breakdown(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The summary computed the published way, by unpivoting the breakdown."""
    return summary_from_breakdown(breakdown(spark, tables_dir, year))


def summary_control_totals(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per summary Month: row count and the five measure totals, for sign-off."""
    s = monthly_summary(spark, tables_dir, year)
    return s.groupBy("Month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Effective Hours").alias("total_effective_hours"),
        F.sum("Production Hours").alias("total_production_hours"),
        F.sum("Other Time Tracking Hours").alias("total_other_hours"),
        F.sum("Active Days").alias("total_active_days"),
        F.sum("Active Hour").alias("total_active_hour"),
    )


__all__ = [
    "active_days_column",
    "office_hours_column",
    "build_activity_table",
    "build_breakdown",
    "build_report_metrics",
    "build_summary",
    "summary_from_breakdown",
]


def kept_log_rows(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The log rows the run keeps for the year: projected, trimmed, typed (repeats kept)."""
    return _kept(spark, tables_dir, year)


def month_axis(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The months of the published outputs in calendar order, with where each comes from.

    Report months are those with kept log rows in the year; attendance
    months are those with sheet day columns, of any year.
    """
    sheet = tables.attendance_sheet(spark, tables_dir)
    layout = SheetLayout.of(sheet)
    logged = _kept(spark, tables_dir, year).select("month").distinct().withColumn("_r", F.lit(True))
    on_sheet = sheet.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.array(*[F.lit(m) for m in layout.months]).cast("array<date>")).alias("month")
    ).withColumn("_a", F.lit(True))
    return (
        logged.join(on_sheet, "month", "full")
        .select(
            "month",
            month_label("month").alias("label"),
            F.coalesce("_r", F.lit(False)).alias("report_month"),
            F.coalesce("_a", F.lit(False)).alias("attendance_month"),
        )
        .orderBy("month")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

from hourglass.functions import sql as _sql
from hourglass.schema import METRIC_COLUMNS as _METRICS

MONTHLY_METRIC_SUMS_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)}
SELECT {', '.join(IDENTITY)}, month,
       {', '.join(f"{_sql.nz(f'sum({m})')} AS {m}" for m in _METRICS)}
FROM kept GROUP BY ALL
"""

MONTHLY_ACTIVE_DAYS_COUNTS_SQL = f"""
WITH {_sql.sheet_cells_cte()}
SELECT _row, qai_id, date_trunc('month', day)::DATE AS month, count(*) FILTER (WHERE active) AS active_days
FROM cells GROUP BY ALL
"""

MONTHLY_ACTIVE_DAYS_SQL = f"""
WITH {_sql.sheet_cells_cte()}
SELECT qai_id, {_sql.joining_text_of('joining_date')} AS joining_date, date_trunc('month', day)::DATE AS month,
       count(*) FILTER (WHERE active) AS active_days, 8 * count(*) FILTER (WHERE active) AS office_hours
FROM cells GROUP BY _row, qai_id, joining_date, month
"""

MONTHLY_SUMMARY_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)},
{_sql.sheet_cells_cte()},
rep AS (
  SELECT {', '.join(IDENTITY)}, month, {_sql.nz('sum(effective_work_hour)')} AS eff,
         {_sql.nz('sum(annotation_minutes)')} + {_sql.nz('sum(qa_minutes)')} AS prod,
         {' + '.join(_sql.nz(f'sum({m})') for m in OTHER_TIME_METRICS)} AS other
  FROM kept GROUP BY ALL
),
act AS (
  SELECT _row, qai_id, {_sql.joining_text_of('joining_date')} AS jd, date_trunc('month', day)::DATE AS month,
         count(*) FILTER (WHERE active) AS days
  FROM cells GROUP BY _row, qai_id, joining_date, month
),
rows_ AS (SELECT DISTINCT _row, qai_id, jd FROM act),
idents AS (SELECT DISTINCT {', '.join(IDENTITY)} FROM rep),
pairs AS (SELECT i.*, r._row, r.jd FROM idents i LEFT JOIN rows_ r USING (qai_id)),
pair_months AS (
  SELECT p.*, rep.month FROM pairs p JOIN rep USING ({', '.join(IDENTITY)})
  UNION
  SELECT p.*, a.month FROM pairs p JOIN act a ON a._row = p._row
),
filled AS (
  SELECT pm.qai_id, pm.full_name, pm.jd, pm.resource_type, pm.resource_allocation, pm.month,
         coalesce(rep.eff, 0.0) AS eff, coalesce(rep.prod, 0.0) AS prod, coalesce(rep.other, 0.0) AS other,
         CAST(coalesce(a.days, 0) AS DOUBLE) AS days
  FROM pair_months pm
  LEFT JOIN rep USING ({', '.join(IDENTITY)}, month)
  LEFT JOIN act a ON a._row = pm._row AND a.month = pm.month
)
SELECT qai_id AS "QAI ID", full_name AS "Full Name", jd AS "Joining Date", resource_type AS "Resource Type",
       resource_allocation AS "Resource Allocation", strftime(month, '%B - %Y') AS "Month",
       eff AS "Effective Hours", prod AS "Production Hours", other AS "Other Time Tracking Hours",
       days AS "Active Days", days * 8 AS "Active Hour"
FROM filled
WHERE eff <> 0 OR prod <> 0 OR other <> 0 OR days <> 0
"""

SUMMARY_CONTROL_TOTALS_SQL = f"""
WITH s AS ({MONTHLY_SUMMARY_SQL})
SELECT "Month", count(*) AS rows, sum("Effective Hours") AS total_effective_hours,
       sum("Production Hours") AS total_production_hours, sum("Other Time Tracking Hours") AS total_other_hours,
       sum("Active Days") AS total_active_days, sum("Active Hour") AS total_active_hour
FROM s GROUP BY 1
"""

KEPT_LOG_ROWS_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)}
SELECT * FROM kept
"""

CLEAN_LOG_TABLE_SQL = f"""
WITH {_sql.kept_cte(None)}
SELECT * FROM kept
"""

REPORT_ROW_AUDIT_SQL = f"""
WITH {_sql.reason_cte(DEFAULT_YEAR)},
monthly AS ({MONTHLY_METRIC_SUMS_SQL}),
summary AS ({MONTHLY_SUMMARY_SQL}),
idents AS (SELECT DISTINCT {', '.join(IDENTITY)} FROM monthly),
sheet_ids AS (SELECT {_sql.utrim('qai_id')} AS qai_id FROM attendance_sheet WHERE {_sql.utrim('qai_id')} <> ''),
per_id AS (SELECT qai_id, count(*) AS n FROM sheet_ids GROUP BY qai_id)
SELECT 'log_read' AS stage, count(*) AS rows FROM reasoned
UNION ALL SELECT 'log_blank_key', count(*) FILTER (WHERE reason = 'blank_key') FROM reasoned
UNION ALL SELECT 'log_bad_month', count(*) FILTER (WHERE reason = 'bad_month') FROM reasoned
UNION ALL SELECT 'log_other_year', count(*) FILTER (WHERE reason = 'other_year') FROM reasoned
UNION ALL SELECT 'log_kept', count(*) FILTER (WHERE reason IS NULL) FROM reasoned
UNION ALL SELECT 'identity_months', count(*) FROM monthly
UNION ALL SELECT 'report_metric_rows', count(*) FROM idents
UNION ALL SELECT 'sheet_read', count(*) FROM attendance_sheet
UNION ALL SELECT 'sheet_blank_id', count(*) FILTER (WHERE {_sql.utrim('qai_id')} = '') FROM attendance_sheet
UNION ALL SELECT 'activity_rows', count(*) FROM sheet_ids
UNION ALL SELECT 'breakdown_rows', sum(coalesce(p.n, 1)) FROM idents i LEFT JOIN per_id p USING (qai_id)
UNION ALL SELECT 'summary_rows', count(*) FROM summary
"""
