"""The streaming jobs: monthly metric sums, member-month active days, and mark ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourglass.functions.dates import midnight_utc, parse_work_day
from hourglass.functions.text import clean_text
from hourglass.operators.marks import MARK_COLUMNS, is_active_mark
from hourglass.operators.timelog import kept_rows, sum_metrics
from hourglass.schema import DEFAULT_YEAR, HOURS_PER_DAY, IDENTITY, METRIC_COLUMNS, attendance_marks_schema, time_log_schema
from hourglass.sources.tables import read_existing
from hourglass.streaming.sinks import append_new, fold_batches, progress_folder, read_newest, write_changes


# Landed files taken per micro-batch at most.
FILES_PER_BATCH = 1000
# Days that members have for logging a day's time before they are reminded.
WAIT_DAYS = 3

MONTHLY_METRICS = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in IDENTITY],
        T.StructField("month", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS],
    ]
)
REMINDERS = T.StructType(
    [
        T.StructField("qai_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("due_at", T.TimestampType()),
        T.StructField("due", T.BooleanType()),
    ]
)
LATEST_MARKS = T.StructType(
    [
        T.StructField("qai_id", T.StringType()),
        T.StructField("mark_date", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    # Files are taken oldest first, so arrival order is the order files land.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _keep_current(totals: DataFrame, target: str, wait: bool) -> StreamingQuery:
    """Write what each micro-batch changes in a running aggregate to ``target``."""
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", progress_folder(target))
        .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, target))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def stream_monthly_metrics(
    spark: SparkSession,
    landing: str,
    target: str,
    year: int = DEFAULT_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
    wait: bool = True,
) -> StreamingQuery:
    """Keep per-identity monthly metric sums current in ``target``; read them with ``read_monthly_metrics``.

    The aggregation keeps one state row per identity and month; no watermark
    is set because a late entry must still count.  Each micro-batch writes
    the identity-months it changed with their new totals.
    """
    rows = kept_rows(_source(spark, landing, time_log_schema(), files_per_batch), year)
    return _keep_current(rows.groupBy(*IDENTITY, "month").agg(*sum_metrics()), target, wait)


def stream_active_days(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the latest mark of every member and day current in ``target``; ``read_active_days`` counts them by month.

    Marks combine before they are shuffled, so redelivered copies and
    corrections of a busy member cost one row per task and day.
    """
    marks = _source(spark, landing, attendance_marks_schema(), files_per_batch)
    latest = F.max(F.struct("recorded_at", "mark_id", is_active_mark("status").alias("active")))
    days = marks.groupBy("qai_id", "mark_date").agg(latest.alias("latest")).select("qai_id", "mark_date", "latest.active")
    return _keep_current(days, target, wait)


def stream_reminders(
    spark: SparkSession,
    marks_landing: str,
    log_landing: str,
    target: str,
    wait_days: int = WAIT_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    wait: bool = True,
) -> StreamingQuery:
    """Keep reminders current for members who were present on a day but logged no time for it by the deadline.

    A day's deadline is 00:00 UTC ``wait_days`` days later; marks and entries made
    from then on change nothing.  Both feeds meet in one running aggregate per
    member and day: the latest mark, and whether an entry was in time.  It comes
    out the same whatever arrives first, so a late file can still withdraw a
    reminder.  For that reason state is kept for good, one small row per member
    and day.  Read the reminders with ``read_reminders``.
    """
    deadline = lambda day: midnight_utc(F.date_add(day, wait_days))
    marks = _source(spark, marks_landing, attendance_marks_schema(), files_per_batch).select(
        clean_text("qai_id").alias("qai_id"), F.col("mark_date").alias("day"),
        F.struct("recorded_at", "mark_id", is_active_mark("status").alias("active")).alias("mark"), F.lit(False).alias("logged"),
    ).filter(F.col("mark.recorded_at") < deadline("day"))
    log = _source(spark, log_landing, time_log_schema(), files_per_batch)
    entries = log.select(
        clean_text("qai_id").alias("qai_id"), parse_work_day("work_date").alias("day"),
        F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"), F.lit(True).alias("logged"), "submitted_at",
    ).filter(F.col("day").isNotNull() & (F.col("submitted_at").isNull() | (F.col("submitted_at") < deadline("day")))).drop("submitted_at")
    days = marks.union(entries).filter("qai_id != ''").groupBy("qai_id", "day").agg(F.max("mark").alias("mark"), F.max("logged").alias("logged"))
    due = F.coalesce(F.col("mark.active"), F.lit(False)) & ~F.col("logged")
    return _keep_current(days.select("qai_id", "day", deadline("day").alias("due_at"), due.alias("due")), target, wait)


def stream_marks_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    wait: bool = True,
) -> StreamingQuery:
    """Ingest the check-in feed into ``target`` once per mark_id (partitioned by mark month)."""
    marks = _source(spark, landing, attendance_marks_schema(), files_per_batch).withColumn(
        "mark_month", F.trunc("mark_date", "month")
    )
    query = (
        marks.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: append_new(batch, target, "mark_id", "mark_month"))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def fold_monthly_metrics(spark: SparkSession, target: str) -> bool:
    """Fold the finished batches of the monthly metric sums, so that reading them does not slow down with time."""
    return fold_batches(spark, target, MONTHLY_METRICS, [*IDENTITY, "month"])


def fold_active_days(spark: SparkSession, target: str) -> bool:
    """Fold the finished batches of the latest marks behind the active days."""
    return fold_batches(spark, target, LATEST_MARKS, ["qai_id", "mark_date"])


def streamed_totals(metrics: DataFrame, days: DataFrame) -> DataFrame:
    """Control totals of both running results: rows, members and hours per table and month; infinite hours count as 0."""
    hours = F.col("effective_work_hour")
    both = metrics.select(F.lit("monthly_metrics").alias("table_name"), "month", "qai_id", F.when(F.abs(hours) == float("inf"), 0.0).otherwise(hours).alias("hours"))
    both = both.union(days.select(F.lit("active_days"), "month", "qai_id", F.col("office_hours").cast("double")))
    return both.groupBy("table_name", "month").agg(F.count("*").alias("rows"), F.count_distinct("qai_id").alias("members"), F.sum("hours").alias("hours"))


def read_monthly_metrics(spark: SparkSession, target: str) -> DataFrame:
    """One row per identity and month with its current metric sums."""
    return read_newest(spark, target, MONTHLY_METRICS, [*IDENTITY, "month"])


def read_active_days(spark: SparkSession, target: str, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """One row per member and month with a mark: days whose latest mark is active, and their office hours."""
    days = read_newest(spark, target, LATEST_MARKS, ["qai_id", "mark_date"])
    counts = days.groupBy("qai_id", F.trunc("mark_date", "month").alias("month")).agg(F.count_if("active").alias("active_days"))
    return counts.withColumn("office_hours", F.col("active_days") * F.lit(hours_per_day).cast("long"))


def read_reminders(spark: SparkSession, target: str) -> DataFrame:
    """The reminders that stand: one row per member and day, with the deadline that passed."""
    return read_newest(spark, target, REMINDERS, ["qai_id", "day"]).filter("due").drop("due")


def read_marks(spark: SparkSession, target: str) -> DataFrame:
    """The ingested feed; no rows if nothing was written yet."""
    marks = read_existing(spark, target, attendance_marks_schema())
    return (spark.createDataFrame([], attendance_marks_schema()) if marks is None else marks).select(*MARK_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Once every file has landed, each maintained table equals a batch answer.

from hourglass.functions import sql as _sql
from hourglass.plans.monthly_report import MONTHLY_METRIC_SUMS_SQL

STREAMING_ACTIVE_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM attendance_marks),
r AS (SELECT *, row_number() OVER (PARTITION BY qai_id, mark_date ORDER BY recorded_at DESC, mark_id DESC) AS rn FROM d)
SELECT qai_id, date_trunc('month', mark_date)::DATE AS month,
       count(*) FILTER (WHERE status IS NOT NULL AND lower({_sql.utrim('status')}) NOT IN ('', 'unavailable')) AS active_days,
       8 * count(*) FILTER (WHERE status IS NOT NULL AND lower({_sql.utrim('status')}) NOT IN ('', 'unavailable')) AS office_hours
FROM r WHERE rn = 1 GROUP BY 1, 2
"""

STREAMED_TOTALS_SQL = f"""
WITH metrics AS ({MONTHLY_METRIC_SUMS_SQL}), days AS ({STREAMING_ACTIVE_DAYS_SQL}),
both_tables AS (
    SELECT 'monthly_metrics' AS table_name, month, qai_id, CASE WHEN isinf(effective_work_hour) THEN 0 ELSE effective_work_hour END AS hours FROM metrics
    UNION ALL SELECT 'active_days', month, qai_id, office_hours FROM days)
SELECT table_name, month, count(*) AS rows, count(DISTINCT qai_id) AS members, sum(hours)::DOUBLE AS hours FROM both_tables GROUP BY ALL
"""

MARKS_INGEST_DEDUP_SQL = """
SELECT DISTINCT mark_id, qai_id, mark_date, status, source, recorded_at FROM attendance_marks
"""

TIMESHEET_REMINDERS_SQL = f"""
WITH due AS (SELECT DISTINCT {_sql.utrim('qai_id')} AS qai_id, mark_date AS day, status, recorded_at, mark_id,
                    CAST(mark_date + INTERVAL {WAIT_DAYS} DAY AS TIMESTAMP) AS due_at FROM attendance_marks),
latest AS (SELECT *, row_number() OVER (PARTITION BY qai_id, day ORDER BY recorded_at DESC, mark_id DESC) AS n
           FROM due WHERE recorded_at < due_at AND qai_id <> ''),
logged AS (SELECT {_sql.utrim('qai_id')} AS qai_id, {_sql.work_day_of(_sql.utrim('work_date'))} AS day, submitted_at FROM time_log)
SELECT qai_id, day, due_at FROM latest
WHERE n = 1 AND status IS NOT NULL AND lower({_sql.utrim('status')}) NOT IN ('', 'unavailable')
  AND NOT EXISTS (SELECT 1 FROM logged l WHERE l.qai_id = latest.qai_id AND l.day = latest.day
                  AND (l.submitted_at IS NULL OR l.submitted_at < latest.due_at))
"""
