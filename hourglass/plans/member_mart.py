"""One fact table per person and month from all four sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import sql as _sql
from hourglass.functions.dates import midnight_utc
from hourglass.functions.text import clean_text, nan_to_zero
from hourglass.operators import directory
from hourglass.operators.attendance import attendance_long
from hourglass.operators.marks import is_active_mark
from hourglass.operators.timelog import fingerprint, kept_rows
from hourglass.schema import LOG_COLUMNS
from hourglass.session import fresh_path
from hourglass.sources import tables
from hourglass.sources.versions import current_version, replace_version

FACTS = {"entries": "long", "effective_hours": "double", "sheet_days": "long", "checkin_days": "long"}


def person_key(qai_id: Column | str = "qai_id") -> Column:
    """One spelling per person: ids are typed with padding and in either case."""
    return F.upper(clean_text(qai_id))


def _log_facts(log: DataFrame) -> DataFrame:
    """Entries and hours per person and month; exact copies of a row count once."""
    marked = log.select(*LOG_COLUMNS, fingerprint().alias("copy"))
    # The cleaning keeps one free-text column as it is; the fingerprint travels in its place.
    kept = kept_rows(marked.withColumn("remarks", F.col("copy")), None)
    once = kept.groupBy(person_key().alias("qai_id"), "month", F.col("remarks").alias("copy")).agg(F.any_value("effective_work_hour").alias("hours"))
    return once.groupBy("qai_id", "month").agg(F.count("*").alias("entries"), nan_to_zero(F.sum("hours")).alias("effective_hours"))


def _active_days(days: DataFrame, name: str) -> DataFrame:
    """Distinct active days (``qai_id``, ``day``) per person and month."""
    return days.distinct().groupBy("qai_id", F.trunc("day", "month").alias("month")).agg(F.count("*").alias(name))


def member_months(log: DataFrame, sheet: DataFrame, marks: DataFrame, changes: DataFrame) -> DataFrame:
    """The facts of every person and month with a log entry or an active day on the sheet or in the check-in feed.

    Each source is brought to one row per person and month first.  They are then
    stacked and summed, so no source can multiply another's rows.  The directory
    adds the type and allocation in force at the month's end.
    """
    sheet_days = attendance_long(sheet).filter("active").select(person_key().alias("qai_id"), "day")
    latest = F.max(F.struct("recorded_at", "mark_id", is_active_mark("status").alias("active")))
    day_marks = marks.groupBy(person_key().alias("qai_id"), F.col("mark_date").alias("day")).agg(latest.alias("mark"))
    sources = [_log_facts(log), _active_days(sheet_days, "sheet_days"), _active_days(day_marks.filter("mark.active").select("qai_id", "day"), "checkin_days")]
    wide = lambda s: s.select("qai_id", "month", *[(F.col(f) if f in s.columns else F.lit(0)).cast(t).alias(f) for f, t in FACTS.items()])
    stacked = wide(sources[0]).union(wide(sources[1])).union(wide(sources[2])).filter("qai_id != ''")
    facts = stacked.groupBy("qai_id", "month").agg(*[F.sum(f).alias(f) for f in FACTS])

    trimmed = lambda c: F.when(F.col(c).isNotNull(), clean_text(c))
    states = directory.history(changes.withColumn("qai_id", person_key())).select(
        F.col("qai_id").alias("_id"), "valid_from", "valid_to",
        trimmed("resource_type").alias("dir_type"), trimmed("resource_allocation").alias("dir_allocation"))
    month_end = midnight_utc(F.add_months("month", 1))
    in_force = (F.col("valid_from") < month_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= month_end))
    return facts.join(states, (F.col("qai_id") == F.col("_id")) & in_force, "left").select("qai_id", "month", *FACTS, "dir_type", "dir_allocation")


def member_month_mart(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the fact table, replace the one in ``target`` and return it as written."""
    target = target or fresh_path(spark, "member_months")
    facts = member_months(
        tables.time_log(spark, tables_dir), tables.attendance_sheet(spark, tables_dir),
        tables.attendance_marks(spark, tables_dir), tables.member_changes(spark, tables_dir))
    replace_version(spark, target, lambda folder: facts.write.mode("overwrite").parquet(folder))
    return spark.read.schema(facts.schema).parquet(current_version(spark, target))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY = f"upper({_sql.utrim('qai_id')})"
_STATE = "PARTITION BY qai_id, epoch ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING"

MEMBER_MONTH_MART_SQL = f"""
WITH entries AS (
  SELECT {_KEY} AS qai_id, {_sql.month_of(_sql.utrim('report_month'))} AS month, {_sql.metric_of(_sql.utrim('effective_work_hour'))} AS hours
  FROM (SELECT DISTINCT {', '.join(LOG_COLUMNS)} FROM time_log)),
{_sql.sheet_cells_cte()},
marks AS (SELECT {_KEY} AS qai_id, mark_date AS day, status,
                 row_number() OVER (PARTITION BY {_KEY}, mark_date ORDER BY recorded_at DESC, mark_id DESC) AS n FROM attendance_marks),
facts AS (
  SELECT qai_id, month, count(*) AS entries, {_sql.nz('sum(hours)')} AS effective_hours, 0 AS sheet_days, 0 AS checkin_days
  FROM entries WHERE month IS NOT NULL GROUP BY ALL
  UNION ALL SELECT upper(qai_id), date_trunc('month', day)::DATE, 0, 0, count(DISTINCT day), 0 FROM cells WHERE active GROUP BY ALL
  UNION ALL SELECT qai_id, date_trunc('month', day)::DATE, 0, 0, 0, count(*) FROM marks
  WHERE n = 1 AND status IS NOT NULL AND lower({_sql.utrim('status')}) NOT IN ('', 'unavailable') GROUP BY ALL),
per_month AS (SELECT qai_id, month, sum(entries)::BIGINT AS entries, sum(effective_hours) AS effective_hours,
                     sum(sheet_days)::BIGINT AS sheet_days, sum(checkin_days)::BIGINT AS checkin_days
              FROM facts WHERE qai_id <> '' GROUP BY ALL),
c AS (SELECT * REPLACE ({_KEY} AS qai_id) FROM member_changes),
e AS (SELECT *, count(*) FILTER (WHERE op = 'delete') OVER (PARTITION BY qai_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS epoch FROM c),
states AS (SELECT qai_id, changed_at, change_id, op, last(resource_type IGNORE NULLS) OVER ({_STATE}) AS t,
                  last(resource_allocation IGNORE NULLS) OVER ({_STATE}) AS a FROM e),
at_end AS (SELECT p.qai_id, p.month, arg_max(s, (s.changed_at, s.change_id)) AS s
           FROM per_month p JOIN states s ON s.qai_id = p.qai_id AND s.changed_at < CAST(p.month + INTERVAL 1 MONTH AS TIMESTAMP) GROUP BY ALL)
SELECT p.*, CASE WHEN s.op <> 'delete' AND s.t IS NOT NULL THEN {_sql.utrim('s.t')} END AS dir_type,
       CASE WHEN s.op <> 'delete' AND s.a IS NOT NULL THEN {_sql.utrim('s.a')} END AS dir_allocation
FROM per_month p LEFT JOIN at_end USING (qai_id, month)
"""
