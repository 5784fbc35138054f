"""Jobs that write tables: the cleaned log and the monthly run's two outputs.

Both check their inputs before the first write, so a failed check leaves
earlier outputs untouched, and never overwrite a path that is also an input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourglass.errors import DataValidationError
from hourglass.functions.dates import utc_date
from hourglass.functions.text import clean_text
from hourglass.operators.attendance import SheetLayout, activity_rows, counted_rows
from hourglass.operators.timelog import BAD_MONTH, BLANK_KEY, OTHER_YEAR, audited_sums, kept_rows, quarantine
from hourglass.plans.monthly_report import (
    build_activity_table,
    build_breakdown,
    build_report_metrics,
    build_summary,
    report_months,
)
from hourglass.schema import DEFAULT_YEAR, IDENTITY, LOG_COLUMNS, LOG_REQUIRED, METRIC_COLUMNS, SHEET_REQUIRED
from hourglass.session import fresh_path, materialize
from hourglass.sources import tables
from hourglass.sources.sheets import missing_columns, overwrite_table, read_grid, read_output, same_location, with_column_names
from hourglass.sources.versions import current_version, replace_version

CLEAN_COLUMNS = ["submitted_at", "month", *IDENTITY, "project", "work_day", *METRIC_COLUMNS, "remarks"]


def write_clean_log(log: DataFrame, target: str, quarantine_target: str) -> DataFrame:
    """Write kept rows (all years) partitioned by month, and rejected rows with a reason.

    Dynamic partition overwrite replaces only the months present in this
    run's data; other months already in the table stay as they are.  Rejected
    rows have no month to go by, so they are kept and replaced by the month in
    which they were submitted.  Returns the table of kept rows.
    """
    kept = kept_rows(log, None).select(*CLEAN_COLUMNS)
    # Rows are gathered by month for few files, and months too large for a task are split.
    kept.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)
    rejected = quarantine(log, None).withColumn("submitted_month", F.trunc(utc_date("submitted_at"), "month"))
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("submitted_month").parquet(quarantine_target)
    return log.sparkSession.read.schema(kept.schema).parquet(target).select(*CLEAN_COLUMNS)


def clean_log_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed, cleaned log partitioned by month (rejects quarantined); return the table."""
    target = target or fresh_path(spark, "clean_log")
    return write_clean_log(tables.time_log(spark, tables_dir), target, target + "_quarantine")


def _write_report(
    spark: SparkSession, sheet: DataFrame, totals: DataFrame, target: str, fmt: str = "parquet", minutes_divisor: float = 1.0
) -> None:
    """Write the breakdown, the summary and their row audit from the log's ``audited_sums``, and switch to them."""
    monthly = totals.filter("reason IS NULL").drop("reason", "entries")
    layout = SheetLayout.of(sheet, styles=("d_ymd", "slash"))
    months = report_months(monthly)
    breakdown = build_breakdown(build_report_metrics(monthly, months), build_activity_table(sheet, layout))
    summary = build_summary(monthly, activity_rows(sheet, layout), minutes_divisor=minutes_divisor)

    def write(folder: str) -> None:
        # Counted on their way into the files, after the last shuffle, where every row passes once.
        written = {}
        for name, output in (("breakdown", breakdown), ("summary", summary)):
            seen = Observation()
            overwrite_table(output.observe(seen, F.count(F.lit(1)).alias("rows")), os.path.join(folder, name), fmt)
            written[f"{name}_rows"] = seen.get["rows"]
        overwrite_table(row_audit(sheet, totals, written), os.path.join(folder, "row_audit"))

    replace_version(spark, target, write)


def row_audit(sheet: DataFrame, totals: DataFrame, written: dict[str, int]) -> DataFrame:
    """One row per stage of the run with its row count; ``written`` has those of the outputs."""
    entries = lambda reason: F.coalesce(F.sum(F.when(reason, F.col("entries"))), F.lit(0))
    kept = F.col("reason").isNull()
    stages = {
        "log_read": F.coalesce(F.sum("entries"), F.lit(0)),
        **{f"log_{r}": entries(F.col("reason") == r) for r in (BLANK_KEY, BAD_MONTH, OTHER_YEAR)},
        "log_kept": entries(kept),
        "identity_months": F.count_if(kept),
        "report_metric_rows": F.count_distinct(F.when(kept, F.struct(*IDENTITY))),
    }
    blank = clean_text("qai_id") == ""
    sheet_stages = {"sheet_read": F.count(F.lit(1)), "sheet_blank_id": F.count_if(blank), "activity_rows": F.count_if(~blank)}

    def rows(table: DataFrame, counts: dict) -> DataFrame:
        counted = table.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
        return counted.select(F.inline(F.array(*[F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in counts])))

    outputs = {name: F.lit(n) for name, n in written.items()}
    return rows(totals, stages).union(rows(sheet, sheet_stages | outputs)).coalesce(1)


def run_monthly_report(
    spark: SparkSession,
    sheet: DataFrame,
    log: DataFrame,
    target: str,
    year: int = DEFAULT_YEAR,
    fmt: str = "parquet",
    input_paths: tuple[str, ...] = (),
    minutes_divisor: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """The monthly run: validate, build the breakdown and the summary, then replace both in ``target`` at once.

    A run that fails or stops at any point leaves the last published pair in
    place; read it with ``read_report``.  The log is read once: its
    identity-month aggregate, written to the work folder, feeds both outputs and
    the audit of row counts that is published with them.

    Both inputs may come straight from ``read_grid``, with the sheets' own
    headers and days such as ``1/5/2026``.  The summary's production and other
    hours are sums of minutes over ``minutes_divisor``; 60 makes them hours.
    """
    sheet, log = with_column_names(sheet), with_column_names(log)
    if any(same_location(target, p) for p in input_paths):
        raise DataValidationError(f"refusing to overwrite input {target!r}")
    # The same checks as the input_checks table, decided as cheaply as
    # possible: schema checks need no data, emptiness needs one row.
    failed = []
    if missing_columns(sheet, SHEET_REQUIRED):
        failed.append("sheet_missing_columns")
    if missing_columns(log, LOG_REQUIRED):
        failed.append("log_missing_columns")
    if not SheetLayout.of(sheet, styles=("d_ymd", "slash")).day_columns:
        failed.append("sheet_date_columns")
    if not failed and counted_rows(sheet).isEmpty():
        failed.append("sheet_counted_rows")
    if failed:
        raise DataValidationError("input checks failed: " + ", ".join(failed))
    totals = materialize(audited_sums(log, year), "monthly-sums")
    if totals.filter("reason IS NULL").isEmpty():
        raise DataValidationError("input checks failed: log_rows_in_year")
    _write_report(spark, sheet, totals, target, fmt, minutes_divisor)
    return read_report(spark, target, "breakdown", fmt), read_report(spark, target, "summary", fmt)


def read_report(spark: SparkSession, target: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table of the last complete run: ``breakdown``, ``summary`` or ``row_audit`` (always Parquet)."""
    folder = current_version(spark, target)
    if folder is None:
        raise DataValidationError(f"nothing was published to {target!r} yet")
    return read_output(spark, os.path.join(folder, name), "parquet" if name == "row_audit" else fmt)


def monthly_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, target: str | None = None) -> DataFrame:
    """Run the monthly report over the tables and return the summary as written."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    log = tables.time_log(spark, tables_dir)
    inputs = (tables.table_path(tables_dir, "attendance_sheet"), tables.table_path(tables_dir, "time_log"))
    return run_monthly_report(spark, sheet, log, target or fresh_path(spark, "monthly_report"), year, input_paths=inputs)[1]


def report_row_audit(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Row counts at each stage of a monthly run, taken while it runs; a year without rows gives zeros."""
    target = fresh_path(spark, "audited_report")
    totals = materialize(audited_sums(tables.time_log(spark, tables_dir), year), "monthly-sums")
    _write_report(spark, tables.attendance_sheet(spark, tables_dir), totals, target)
    return read_report(spark, target, "row_audit")


def attendance_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attendance table scanned as a sheet grid: every cell text, blanks as ''."""
    return read_grid(spark, tables.table_path(tables_dir, "attendance_sheet"), fmt="parquet")


def log_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time log scanned as a sheet grid."""
    return read_grid(spark, tables.table_path(tables_dir, "time_log"), fmt="parquet").select(
        *[F.col(c) for c in LOG_COLUMNS]
    )
