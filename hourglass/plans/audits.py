"""Audits of the two inputs: what the monthly run keeps, drops, parses and repeats.

These jobs exist so data owners can fix the sheets before the run:
quarantined rows with reasons, stage row counts, how month and metric
text parses, which headers count as days, duplicate rows and keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.dates import month_label, normalize_joining_date, parse_joining_date, parse_report_month
from hourglass.functions.text import clean_text, is_active_status, is_numeric_text, status_key, to_metric
from hourglass.operators.attendance import SheetLayout, attendance_long, counted_rows
from hourglass.operators.timelog import fingerprint, kept_rows, quarantine, with_drop_reason
from hourglass.schema import DEFAULT_YEAR, IDENTITY, LOG_COLUMNS, LOG_REQUIRED, METRIC_COLUMNS, SHEET_REQUIRED
from hourglass.session import materialize
from hourglass.sources import tables
from hourglass.sources.sheets import missing_columns


# ---------------------------------------------------------------- time log


def report_quarantine(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every log row the monthly run discards, unchanged, with the reason."""
    return quarantine(tables.time_log(spark, tables_dir), year)


def write_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the quarantined rows to their own table (partitioned by reason) and return it."""
    from hourglass.session import fresh_path

    target = target or fresh_path(spark, "report_quarantine")
    rejected = report_quarantine(spark, tables_dir, year)
    rejected.write.mode("overwrite").partitionBy("reason").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target).select(*LOG_COLUMNS, "reason")


def report_month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw report_month spelling, its row count, and the month it parses to."""
    log = tables.time_log(spark, tables_dir)
    counts = log.groupBy(F.col("report_month").alias("raw_month")).agg(F.count(F.lit(1)).alias("rows"))
    month = parse_report_month("raw_month")
    return counts.select("raw_month", "rows", month.alias("month")).withColumn(
        "month_label", month_label("month")
    )


def metric_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric column: blank, numeric and silently-zeroed cell counts, and the numeric total."""
    log = tables.time_log(spark, tables_dir)
    trimmed = log.select(*[clean_text(c).alias(c) for c in METRIC_COLUMNS])
    aggs = []
    for c in METRIC_COLUMNS:
        t = F.col(c)
        numeric = is_numeric_text(t)
        aggs += [
            F.count_if(t == "").alias(f"{c}__blank"),
            F.count_if(numeric).alias(f"{c}__numeric"),
            F.count_if((t != "") & ~numeric).alias(f"{c}__zeroed"),
            F.sum(F.when(numeric, to_metric(t))).alias(f"{c}__total"),
        ]
    wide = trimmed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.col(f"{c}__blank").alias("blank_cells"),
                F.col(f"{c}__numeric").alias("numeric_cells"),
                F.col(f"{c}__zeroed").alias("zeroed_cells"),
                F.coalesce(F.col(f"{c}__total"), F.lit(0.0)).alias("numeric_total"),
            )
            for c in METRIC_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct log rows that occur two or more times exactly, with their number of copies.

    Short fingerprints are counted first, so that only rows whose fingerprint
    repeats are grouped by all their columns.
    """
    log = tables.time_log(spark, tables_dir).select(*LOG_COLUMNS, fingerprint().alias("_mark"))
    repeated = log.groupBy("_mark").agg(F.count("*").alias("_n")).filter("_n >= 2").select("_mark")
    log = log.join(materialize(repeated, "repeated-rows"), "_mark", "left_semi")
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def identity_variants(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Identities of ids that appear under two or more identities in the year, with span and rows."""
    kept = kept_rows(tables.time_log(spark, tables_dir), year)
    per_identity = kept.groupBy(*IDENTITY).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("rows")
    )
    multi = per_identity.groupBy("qai_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("qai_id")
    return per_identity.join(multi, "qai_id", "left_semi")


def key_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw id spellings that are padded, or whose trimmed form has a case-only twin, in both inputs."""
    log_ids = tables.time_log(spark, tables_dir).groupBy(F.col("qai_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source", F.lit("time_log"))
    sheet_ids = tables.attendance_sheet(spark, tables_dir).groupBy(F.col("qai_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source", F.lit("attendance_sheet"))
    ids = log_ids.unionByName(sheet_ids).withColumn("trimmed_id", clean_text("raw_id")).filter("trimmed_id != ''")
    spellings = ids.groupBy(F.lower("trimmed_id").alias("_folded")).agg(
        F.count_distinct("trimmed_id").alias("_spellings")
    )
    return (
        ids.join(spellings, F.lower(ids["trimmed_id"]) == spellings["_folded"], "left")
        .select(
            "source",
            "raw_id",
            "trimmed_id",
            (F.col("raw_id") != F.col("trimmed_id")).alias("padded"),
            (F.col("_spellings") > 1).alias("case_twin"),
            "rows",
        )
        .filter("padded OR case_twin")
    )


# ---------------------------------------------------------------- attendance sheet


def attendance_long_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per counted sheet row and day column with its presence flag."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    return attendance_long(sheet, SheetLayout.of(sheet))


def date_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet header: its position, the day it names (if any), month, and whether the day repeats.

    Built from the sheet's own schema: the header is metadata of the table
    being audited, read once when the plan is built.
    """
    sheet = tables.attendance_sheet(spark, tables_dir)
    layout = SheetLayout.of(sheet)
    counts: dict = {}
    for c in layout.day_columns:
        counts[c.day] = counts.get(c.day, 0) + 1
    rows = F.array(
        *[
            F.struct(
                F.lit(c.header).alias("header"),
                F.lit(c.position).cast("long").alias("position"),
                F.lit(c.day).cast("date").alias("day"),
                F.lit(c.day.replace(day=1) if c.day else None).cast("date").alias("month"),
                F.lit(bool(c.day and counts[c.day] > 1)).alias("repeated"),
            )
            for c in layout.columns
        ]
    )
    # One aggregate row of the sheet carries the header rows, so the job
    # reads the table it describes and yields them even for an empty sheet.
    return sheet.agg(F.count(F.lit(1)).alias("_rows")).select(F.inline(rows))


def joining_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted sheet row: raw joining date, its ISO form (or the trimmed text), and whether it parsed."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    return counted_rows(sheet).select(
        clean_text("qai_id").alias("qai_id"),
        F.col("joining_date").alias("raw"),
        normalize_joining_date("joining_date").alias("joining_date"),
        parse_joining_date("joining_date").isNotNull().alias("is_date"),
    )


def duplicate_roster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more sheet rows, with their row count and distinct normalised joining dates."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    rows = counted_rows(sheet).select(
        clean_text("qai_id").alias("qai_id"), normalize_joining_date("joining_date").alias("jd")
    )
    return (
        rows.groupBy("qai_id")
        .agg(F.count(F.lit(1)).alias("sheet_rows"), F.count_distinct("jd").alias("joining_dates"))
        .filter("sheet_rows >= 2")
    )


def status_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised status in use on day columns of counted rows, its count and verdict."""
    long = attendance_long_report(spark, tables_dir)
    return (
        long.groupBy(status_key("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("cells"))
        .withColumn("active", is_active_status("status"))
    )


def monthly_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed id, month and normalised status: how many day cells carry it."""
    long = attendance_long_report(spark, tables_dir)
    return (
        long.groupBy("qai_id", F.trunc("day", "month").alias("month"), status_key("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("cells"))
        .withColumn("active", is_active_status("status"))
    )


# ---------------------------------------------------------------- checks and counts


def input_checks(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The run's input validations as rows of (check, value, passed)."""
    sheet = tables.attendance_sheet(spark, tables_dir)
    log = tables.time_log(spark, tables_dir)
    return input_checks_of(sheet, log, year)


def input_checks_of(sheet: DataFrame, log: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    sheet_missing = len(missing_columns(sheet, SHEET_REQUIRED))
    log_missing = len(missing_columns(log, LOG_REQUIRED))
    date_columns = len(SheetLayout.of(sheet).day_columns)
    if "qai_id" in sheet.columns:
        sheet_rows = sheet.agg(F.count_if(clean_text("qai_id") != "").cast("long").alias("value"))
    else:
        sheet_rows = sheet.agg(F.lit(0).cast("long").alias("value"))
    if log_missing == 0:
        kept = with_drop_reason(log, year).agg(F.count_if(F.col("reason").isNull()).cast("long").alias("value"))
    else:
        kept = log.agg(F.lit(0).cast("long").alias("value"))

    def check(df: DataFrame, name: str, passed: Column) -> DataFrame:
        return df.select(F.lit(name).alias("check"), "value", passed.alias("passed"))

    def const(df: DataFrame, name: str, value: int, passed: bool) -> DataFrame:
        return df.agg(F.lit(value).cast("long").alias("value")).select(
            F.lit(name).alias("check"), "value", F.lit(passed).alias("passed")
        )

    return (
        const(sheet, "sheet_missing_columns", sheet_missing, sheet_missing == 0)
        .unionByName(const(log, "log_missing_columns", log_missing, log_missing == 0))
        .unionByName(const(sheet, "sheet_date_columns", date_columns, date_columns >= 1))
        .unionByName(check(sheet_rows, "sheet_counted_rows", F.col("value") >= 1))
        .unionByName(check(kept, "log_rows_in_year", F.col("value") >= 1))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

from hourglass.functions import sql as _sql

REPORT_QUARANTINE_SQL = f"""
WITH {_sql.reason_cte(DEFAULT_YEAR)}
SELECT * FROM reasoned WHERE reason IS NOT NULL
"""

REPORT_MONTH_LABELS_SQL = f"""
WITH c AS (SELECT report_month AS raw_month, count(*) AS rows FROM time_log GROUP BY report_month),
p AS (SELECT raw_month, rows, {_sql.month_of(_sql.utrim('raw_month'))} AS month FROM c)
SELECT raw_month, rows, month, CASE WHEN month IS NOT NULL THEN strftime(month, '%B - %Y') END AS month_label FROM p
"""

METRIC_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS metric,
  count(*) FILTER (WHERE {_sql.utrim(c)} = '') AS blank_cells,
  count(*) FILTER (WHERE {_sql.is_number(_sql.utrim(c))}) AS numeric_cells,
  count(*) FILTER (WHERE {_sql.utrim(c)} <> '' AND NOT {_sql.is_number(_sql.utrim(c))}) AS zeroed_cells,
  coalesce(sum(CASE WHEN {_sql.is_number(_sql.utrim(c))} THEN TRY_CAST({_sql.utrim(c)} AS DOUBLE) END), 0.0) AS numeric_total
FROM time_log"""
    for c in METRIC_COLUMNS
)

DUPLICATE_LOG_ROWS_SQL = f"""
SELECT {', '.join(LOG_COLUMNS)}, count(*) AS copies
FROM time_log GROUP BY ALL HAVING count(*) >= 2
"""

IDENTITY_VARIANTS_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)},
per AS (SELECT {', '.join(IDENTITY)}, min(month) AS first_month, max(month) AS last_month, count(*) AS rows
        FROM kept GROUP BY ALL)
SELECT * FROM per WHERE qai_id IN (SELECT qai_id FROM per GROUP BY qai_id HAVING count(*) >= 2)
"""

ATTENDANCE_LONG_SQL = f"""
WITH {_sql.sheet_cells_cte()}
SELECT qai_id, header, day, status, active FROM cells
"""

STATUS_VOCABULARY_SQL = f"""
WITH {_sql.sheet_cells_cte()}
SELECT lower({_sql.utrim('status')}) AS status, count(*) AS cells,
       lower({_sql.utrim('status')}) NOT IN ('', 'unavailable') AS active
FROM cells GROUP BY 1
"""

MONTHLY_STATUS_COUNTS_SQL = f"""
WITH {_sql.sheet_cells_cte()}
SELECT qai_id, date_trunc('month', day)::DATE AS month, lower({_sql.utrim('status')}) AS status, count(*) AS cells,
       lower({_sql.utrim('status')}) NOT IN ('', 'unavailable') AS active
FROM cells GROUP BY 1, 2, 3
"""

JOINING_DATES_SQL = f"""
SELECT {_sql.utrim('qai_id')} AS qai_id, joining_date AS raw,
       {_sql.joining_text_of('joining_date')} AS joining_date,
       {_sql.joining_date_of('joining_date')} IS NOT NULL AS is_date
FROM attendance_sheet WHERE {_sql.utrim('qai_id')} <> ''
"""

DUPLICATE_ROSTER_IDS_SQL = f"""
SELECT {_sql.utrim('qai_id')} AS qai_id, count(*) AS sheet_rows,
       count(DISTINCT {_sql.joining_text_of('joining_date')}) AS joining_dates
FROM attendance_sheet WHERE {_sql.utrim('qai_id')} <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

KEY_SPELLING_VARIANTS_SQL = f"""
WITH ids AS (
  SELECT 'time_log' AS source, qai_id AS raw_id, count(*) AS rows FROM time_log GROUP BY qai_id
  UNION ALL
  SELECT 'attendance_sheet', qai_id, count(*) FROM attendance_sheet GROUP BY qai_id
),
t AS (SELECT *, {_sql.utrim('raw_id')} AS trimmed_id FROM ids WHERE {_sql.utrim('raw_id')} <> ''),
sp AS (SELECT lower(trimmed_id) AS f, count(DISTINCT trimmed_id) AS n FROM t GROUP BY 1)
SELECT source, raw_id, trimmed_id, raw_id <> trimmed_id AS padded, sp.n > 1 AS case_twin, rows
FROM t JOIN sp ON lower(t.trimmed_id) = sp.f
WHERE raw_id <> trimmed_id OR sp.n > 1
"""

_DAY_HEADER = "'^d_[0-9]{4}_[0-9]{2}_[0-9]{2}(_.*)?$'"

DATE_HEADER_AUDIT_SQL = f"""
WITH c AS (
  SELECT column_name AS header, CAST(ordinal_position AS BIGINT) AS position,
         CASE WHEN regexp_full_match(column_name, {_DAY_HEADER})
              THEN CAST(try_strptime(substr(column_name, 3, 10), '%Y_%m_%d') AS DATE) END AS day
  FROM information_schema.columns WHERE table_name = 'attendance_sheet'
)
SELECT header, position, day, date_trunc('month', day)::DATE AS month,
       coalesce(day IS NOT NULL AND count(*) OVER (PARTITION BY day) > 1, false) AS repeated
FROM c
"""

INPUT_CHECKS_SQL = f"""
WITH {_sql.reason_cte(DEFAULT_YEAR)},
cols AS (SELECT table_name, column_name FROM information_schema.columns),
sheet_missing AS (
  SELECT count(*) AS v FROM (VALUES ('qai_id'), ('joining_date')) AS r(c)
  WHERE c NOT IN (SELECT column_name FROM cols WHERE table_name = 'attendance_sheet')),
log_missing AS (
  SELECT count(*) AS v FROM (VALUES {', '.join(f"('{c}')" for c in LOG_REQUIRED)}) AS r(c)
  WHERE c NOT IN (SELECT column_name FROM cols WHERE table_name = 'time_log')),
day_cols AS (
  SELECT count(*) AS v FROM cols WHERE table_name = 'attendance_sheet'
    AND regexp_full_match(column_name, {_DAY_HEADER})
    AND try_strptime(substr(column_name, 3, 10), '%Y_%m_%d') IS NOT NULL),
counted AS (SELECT count(*) AS v FROM attendance_sheet WHERE {_sql.utrim('qai_id')} <> ''),
kept_n AS (SELECT count(*) AS v FROM reasoned WHERE reason IS NULL)
SELECT 'sheet_missing_columns' AS "check", v AS value, v = 0 AS passed FROM sheet_missing
UNION ALL SELECT 'log_missing_columns', v, v = 0 FROM log_missing
UNION ALL SELECT 'sheet_date_columns', v, v >= 1 FROM day_cols
UNION ALL SELECT 'sheet_counted_rows', v, v >= 1 FROM counted
UNION ALL SELECT 'log_rows_in_year', v, v >= 1 FROM kept_n
"""
