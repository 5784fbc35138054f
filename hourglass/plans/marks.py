"""Jobs over the check-in feed, alone and against the attendance sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.dates import run_time, whole_days_between
from hourglass.operators.attendance import SheetLayout, attendance_long
from hourglass.operators.marks import MARK_COLUMNS, latest_marks
from hourglass.sources import tables


def marks_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current status of every member and day after redeliveries and corrections."""
    return latest_marks(tables.attendance_marks(spark, tables_dir))


def marks_after_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct marks recorded at or after the run of their month (the 15th of the next month)."""
    marks = tables.attendance_marks(spark, tables_dir).select(*MARK_COLUMNS)
    due = run_time(F.trunc("mark_date", "month"))
    return marks.filter(F.col("recorded_at") >= due).dropDuplicates(["mark_id"]).select(
        "mark_id", "qai_id", "mark_date", "status", "recorded_at", whole_days_between(due, F.col("recorded_at")).alias("days_late")
    )


def sheet_vs_marks_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member days where the sheet and the latest check-in mark disagree on presence."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    on_sheet = (
        attendance_long(sheet, SheetLayout.of(sheet))
        .groupBy("qai_id", "day")
        .agg(F.max(F.col("active").cast("int")).alias("_sheet"))
    )
    latest = latest_marks(tables.attendance_marks(spark, tables_dir)).select(
        "qai_id", F.col("mark_date").alias("day"), F.col("active").cast("int").alias("_mark")
    )
    both = on_sheet.join(latest, ["qai_id", "day"], "inner")
    kind = F.when((F.col("_sheet") == 1) & (F.col("_mark") == 0), "sheet_only").when(
        (F.col("_sheet") == 0) & (F.col("_mark") == 1), "marks_only"
    )
    return both.select("qai_id", "day", kind.alias("kind")).filter(F.col("kind").isNotNull())


# ---------------------------------------------------------------- reference SQL (DuckDB)

from hourglass.functions import sql as _sql

_ACTIVE = f"(status IS NOT NULL AND lower({_sql.utrim('status')}) NOT IN ('', 'unavailable'))"

MARKS_LATEST_STATUS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM attendance_marks),
r AS (SELECT *, row_number() OVER (PARTITION BY qai_id, mark_date ORDER BY recorded_at DESC, mark_id DESC) AS rn,
             count(*) OVER (PARTITION BY qai_id, mark_date) AS marks
      FROM d)
SELECT qai_id, mark_date, mark_id, status, source, recorded_at, {_ACTIVE} AS active, marks FROM r WHERE rn = 1
"""

MARKS_AFTER_CLOSE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM attendance_marks),
r AS (SELECT *, {_sql.run_time_of("date_trunc('month', mark_date)::DATE")} AS due FROM d)
SELECT mark_id, qai_id, mark_date, status, recorded_at,
       CAST(floor(epoch_us(recorded_at - due) / 86400000000.0) AS BIGINT) AS days_late
FROM r WHERE recorded_at >= due
"""

SHEET_VS_MARKS_AGREEMENT_SQL = f"""
WITH {_sql.sheet_cells_cte()},
sheet AS (SELECT qai_id, day, max(CAST(active AS INTEGER)) AS s FROM cells GROUP BY ALL),
latest AS (SELECT qai_id, mark_date AS day, CAST(active AS INTEGER) AS m FROM ({MARKS_LATEST_STATUS_SQL})),
j AS (SELECT qai_id, day,
        CASE WHEN s = 1 AND m = 0 THEN 'sheet_only' WHEN s = 0 AND m = 1 THEN 'marks_only' END AS kind
      FROM sheet JOIN latest USING (qai_id, day))
SELECT * FROM j WHERE kind IS NOT NULL
"""
