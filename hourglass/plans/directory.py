"""Jobs over the member directory's change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.dates import midnight_utc, utc_date
from hourglass.functions.text import clean_text
from hourglass.operators import directory as d
from hourglass.operators.timelog import kept_rows, monthly_metric_sums
from hourglass.schema import DEFAULT_YEAR, IDENTITY
from hourglass.sources import tables


def member_directory_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current member directory after applying every change record."""
    return d.current(tables.member_changes(spark, tables_dir))


def member_directory_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change records into a directory table keyed by qai_id and return the table."""
    from hourglass.session import fresh_path

    target = target or fresh_path(spark, "member_directory")
    return d.merge_changes(spark, tables.member_changes(spark, tables_dir), target + "_changes", target).select(
        "qai_id", *d.ATTRIBUTES, "updated_at"
    )


def member_directory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory with validity intervals, one row per state a member was in."""
    return d.history(tables.member_changes(spark, tables_dir))


def summary_with_directory_asof(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each identity-month with the directory record in force at the month's end.

    The interval join is an equi-join on the member id followed by a range
    filter; one member has only a handful of intervals.
    """
    monthly = monthly_metric_sums(kept_rows(tables.time_log(spark, tables_dir), year)).select(
        *IDENTITY, "month", F.col("effective_work_hour").alias("effective_hours")
    )
    hist = d.history(tables.member_changes(spark, tables_dir)).select(
        F.col("qai_id").alias("_id"),
        F.col("full_name").alias("dir_name"),
        F.col("resource_type").alias("dir_type"),
        F.col("resource_allocation").alias("dir_allocation"),
        "valid_from",
        "valid_to",
    )
    month_end = midnight_utc(F.add_months("month", 1))
    cond = (
        (F.col("qai_id") == F.col("_id"))
        & (F.col("valid_from") < month_end)
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= month_end))
    )
    joined = monthly.join(hist, cond, "left")
    matches = F.coalesce(clean_text(F.col("dir_type")) == F.col("resource_type"), F.lit(False))
    matches = F.when(F.col("dir_type").isNull(), F.lit(False)).otherwise(matches)
    return joined.select(*IDENTITY, "month", "effective_hours", "dir_name", "dir_type", "dir_allocation", matches.alias("type_matches"))


def directory_headcount_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: members joining, leaving, and on the books at the month's end.

    Each validity interval is spread over the month-ends it covers, so the
    headcount is an equi-aggregation rather than a range join.
    """
    changes = tables.member_changes(spark, tables_dir)
    s = d.steps(changes)
    span = changes.agg(
        F.trunc(F.min(utc_date("changed_at")), "month").alias("lo"),
        F.trunc(F.max(utc_date("changed_at")), "month").alias("hi"),
    )
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    moves = (
        s.select(
            F.trunc(utc_date("changed_at"), "month").alias("month"),
            (~F.col("existed_before") & F.col("exists")).alias("_join"),
            (F.col("existed_before") & ~F.col("exists")).alias("_leave"),
        )
        .groupBy("month")
        .agg(F.count_if("_join").alias("joiners"), F.count_if("_leave").alias("leavers"))
    )
    # A month's end is 00:00 UTC on the first of the next month; an interval
    # [valid_from, valid_to) counts at that instant when valid_from < end <= valid_to.
    hist = d.history(changes)
    first_end = F.add_months(F.trunc(utc_date("valid_from"), "month"), 1)
    last_end = F.coalesce(F.trunc(utc_date("valid_to"), "month"), F.lit("9999-12-01").cast("date"))
    hi = span.select(F.add_months("hi", 1).alias("_hi_end"))
    # The span is a single row, joined on a constant key (safe to broadcast).
    ends = hist.withColumn("_k", F.lit(1)).join(F.broadcast(hi.withColumn("_k", F.lit(1))), "_k")
    last_end = F.least(last_end, F.col("_hi_end"))
    covered = (
        ends.select(
            "qai_id",
            "valid_from",
            "valid_to",
            F.explode(F.sequence(first_end, F.greatest(first_end, last_end), F.expr("interval 1 month"))).alias("_end"),
        )
        .filter(
            (F.col("valid_from") < midnight_utc("_end"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight_utc("_end")))
        )
        .groupBy(F.add_months("_end", -1).alias("month"))
        .agg(F.count_distinct("qai_id").alias("headcount"))
    )
    return (
        months.join(moves, "month", "left")
        .join(covered, "month", "left")
        .select(
            "month",
            F.coalesce("joiners", F.lit(0)).cast("long").alias("joiners"),
            F.coalesce("leavers", F.lit(0)).cast("long").alias("leavers"),
            F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
        )
    )


def logs_after_offboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept log entries (any year) whose work day falls while the member was deleted.

    The off-periods side has one row per delete; adaptive execution copies it
    if it is small and otherwise splits a member that holds much of the log.
    """
    kept = kept_rows(tables.time_log(spark, tables_dir), None).filter(F.col("work_day").isNotNull())
    off = d.off_periods(tables.member_changes(spark, tables_dir)).withColumnRenamed("qai_id", "_id")
    at = midnight_utc("work_day")
    cond = (
        (F.col("qai_id") == F.col("_id"))
        & (at >= F.col("deleted_at"))
        & (F.col("recreated_at").isNull() | (at < F.col("recreated_at")))
    )
    return kept.join(off, cond, "inner").select(
        "qai_id", "work_day", "deleted_at", F.col("effective_work_hour").alias("effective_hours")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

from hourglass.functions import sql as _sql

_STEPS = f"""
c AS (SELECT {_sql.utrim('qai_id')} AS qai_id, change_id, changed_at, op,
             full_name, resource_type, resource_allocation, joining_date FROM member_changes),
e AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY qai_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS epoch
      FROM c),
s AS (SELECT qai_id, change_id, changed_at, op <> 'delete' AS exists_,
        CASE WHEN op <> 'delete' THEN last(full_name IGNORE NULLS) OVER w END AS full_name,
        CASE WHEN op <> 'delete' THEN last(resource_type IGNORE NULLS) OVER w END AS resource_type,
        CASE WHEN op <> 'delete' THEN last(resource_allocation IGNORE NULLS) OVER w END AS resource_allocation,
        CASE WHEN op <> 'delete' THEN last(joining_date IGNORE NULLS) OVER w END AS joining_date
      FROM e
      WINDOW w AS (PARTITION BY qai_id, epoch ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING)),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qai_id, changed_at ORDER BY change_id DESC) AS rn FROM s)
       WHERE rn = 1),
steps AS (SELECT *, lead(changed_at) OVER (PARTITION BY qai_id ORDER BY changed_at) AS next_at FROM st)"""

MEMBER_DIRECTORY_CURRENT_SQL = f"""
WITH {_STEPS}
SELECT qai_id, full_name, resource_type, resource_allocation, joining_date, changed_at AS updated_at
FROM steps WHERE next_at IS NULL AND exists_
"""

MEMBER_DIRECTORY_HISTORY_SQL = f"""
WITH {_STEPS}
SELECT qai_id, full_name, resource_type, resource_allocation, joining_date,
       changed_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM steps WHERE exists_
"""

_BEFORE = """
st2 AS (SELECT *, coalesce(lag(exists_) OVER (PARTITION BY qai_id ORDER BY changed_at), false) AS before_ FROM steps)"""

SUMMARY_WITH_DIRECTORY_ASOF_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)}, {_STEPS},
hist AS (SELECT qai_id AS hid, full_name AS dir_name, resource_type AS dir_type, resource_allocation AS dir_allocation,
                changed_at AS valid_from, next_at AS valid_to FROM steps WHERE exists_),
monthly AS (SELECT {', '.join(IDENTITY)}, month, {_sql.nz('sum(effective_work_hour)')} AS effective_hours
            FROM kept GROUP BY ALL)
SELECT m.qai_id, m.full_name, m.resource_type, m.resource_allocation, m.month, m.effective_hours,
       h.dir_name, h.dir_type, h.dir_allocation,
       coalesce({_sql.utrim('h.dir_type')} = m.resource_type AND h.dir_type IS NOT NULL, false) AS type_matches
FROM monthly m LEFT JOIN hist h
  ON h.hid = m.qai_id AND h.valid_from < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)
 AND (h.valid_to IS NULL OR h.valid_to >= CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP))
"""

DIRECTORY_HEADCOUNT_MOVEMENT_SQL = f"""
WITH {_STEPS}, {_BEFORE},
span AS (SELECT date_trunc('month', min(changed_at))::DATE AS lo, date_trunc('month', max(changed_at))::DATE AS hi
         FROM member_changes),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
moves AS (SELECT date_trunc('month', changed_at)::DATE AS month,
                 count(*) FILTER (WHERE NOT before_ AND exists_) AS j, count(*) FILTER (WHERE before_ AND NOT exists_) AS l
          FROM st2 GROUP BY 1),
hc AS (SELECT m.month, count(DISTINCT s.qai_id) AS n FROM months m JOIN steps s
         ON s.exists_ AND s.changed_at < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)
        AND (s.next_at IS NULL OR s.next_at >= CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP))
       GROUP BY 1)
SELECT month, coalesce(j, 0) AS joiners, coalesce(l, 0) AS leavers, coalesce(n, 0) AS headcount
FROM months LEFT JOIN moves USING (month) LEFT JOIN hc USING (month)
"""

LOGS_AFTER_OFFBOARDING_SQL = f"""
WITH {_sql.kept_cte(None)}, {_STEPS}, {_BEFORE},
dels AS (SELECT qai_id, changed_at AS deleted_at FROM st2 WHERE before_ AND NOT exists_),
recs AS (SELECT qai_id, changed_at AS rec FROM st2 WHERE NOT before_ AND exists_),
off AS (SELECT d.qai_id, d.deleted_at, min(r.rec) AS rec FROM dels d
        LEFT JOIN recs r ON r.qai_id = d.qai_id AND r.rec > d.deleted_at GROUP BY 1, 2)
SELECT k.qai_id, k.work_day, o.deleted_at, k.effective_work_hour AS effective_hours
FROM kept k JOIN off o ON o.qai_id = k.qai_id AND CAST(k.work_day AS TIMESTAMP) >= o.deleted_at
 AND (o.rec IS NULL OR CAST(k.work_day AS TIMESTAMP) < o.rec)
WHERE k.work_day IS NOT NULL
"""
