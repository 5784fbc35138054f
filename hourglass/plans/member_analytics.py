"""Member analytics over the cleaned time log and the attendance sheet.

Every job starts from the rows the monthly run keeps (see
``operators.timelog.kept_rows``) and, where attendance matters, from the
sheet's active member-days.  Aggregations run before joins, so the big log
is shuffled once, already partially combined per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.dates import midnight_utc, parse_joining_date, run_time, whole_days_between
from hourglass.functions.text import clean_text, nan_to_zero
from hourglass.operators.attendance import SheetLayout, counted_rows, member_active_days
from hourglass.operators.ranking import top_k
from hourglass.operators.timelog import kept_rows, member_month_hours, monthly_metric_sums
from hourglass.schema import DEFAULT_YEAR, HOURS_PER_DAY, IDENTITY, MINUTE_METRICS, PRODUCTION_METRICS
from hourglass.session import materialize
from hourglass.sources import tables


def _kept(spark: SparkSession, tables_dir: str, year: int | None = DEFAULT_YEAR) -> DataFrame:
    return kept_rows(tables.time_log(spark, tables_dir), year)


def _monthly(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    return monthly_metric_sums(_kept(spark, tables_dir, year))


def _sheet(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, SheetLayout]:
    sheet = tables.attendance_sheet(spark, tables_dir)
    return sheet, SheetLayout.of(sheet)


def _eff_sum() -> Column:
    return nan_to_zero(F.sum("effective_work_hour")).alias("effective_hours")


# ---------------------------------------------------------------- approximate


def approx_distinct_members_per_month(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, rsd: float = 0.01
) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct members, and the exact row count."""
    kept = _kept(spark, tables_dir, year)
    return kept.groupBy("month").agg(
        F.approx_count_distinct("qai_id", rsd).cast("double").alias("members"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_effective_hours_quantiles(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, accuracy: int = 100_000
) -> DataFrame:
    """Per resource type and month: entries and approximate p50 / p90 of effective hours per entry."""
    kept = _kept(spark, tables_dir, year)
    q = F.percentile_approx("effective_work_hour", [0.5, 0.9], accuracy)
    return (
        kept.groupBy("resource_type", "month")
        .agg(F.count(F.lit(1)).alias("entries"), q.alias("_q"))
        .select("resource_type", "month", "entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_members(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Member keys holding at least ``min_share`` of the non-blank-key log rows.

    A frequent-items sketch (bounded to 1/support counters) nominates
    candidates in one pass; their exact shares are then counted.  The
    candidate list has at most 1/support entries, so it is safe to broadcast.
    """
    log = tables.time_log(spark, tables_dir)
    ids = log.select(clean_text("qai_id").alias("qai_id")).filter("qai_id != ''")
    support = min_share / 2
    candidates = ids.stat.freqItems(["qai_id"], support).select(F.explode("qai_id_freqItems").alias("qai_id"))
    # One-row total, joined on a constant key (a single row, so safe to broadcast).
    total = ids.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    counts = (
        ids.join(F.broadcast(candidates), "qai_id", "left_semi")
        .groupBy("qai_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_k", F.lit(1))
    )
    return (
        counts.join(F.broadcast(total), "_k")
        .select("qai_id", (F.col("_n") / F.col("_total")).alias("share"))
        .filter(F.col("share") >= F.lit(min_share))
    )


# ---------------------------------------------------------------- per identity and month


def month_over_month_hours(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Effective hours per identity and month next to the previous calendar month's."""
    monthly = _monthly(spark, tables_dir, year).select(*IDENTITY, "month", F.col("effective_work_hour").alias("effective_hours"))
    w = Window.partitionBy(*IDENTITY).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag("effective_hours").over(w)
    prev = F.when(prev_month == F.add_months("month", -1), prev_value)
    return monthly.withColumn("prev_effective_hours", prev).withColumn(
        "change_hours", F.col("effective_hours") - F.col("prev_effective_hours")
    )


def ytd_running_totals(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per identity and month: the month's effective hours and production minutes, and year-to-date totals."""
    monthly = _monthly(spark, tables_dir, year).select(
        *IDENTITY,
        "month",
        F.col("effective_work_hour").alias("effective_hours"),
        (F.col(PRODUCTION_METRICS[0]) + F.col(PRODUCTION_METRICS[1])).alias("production_minutes"),
    )
    w = Window.partitionBy(*IDENTITY).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_effective_hours", F.sum("effective_hours").over(w)).withColumn(
        "ytd_production_minutes", F.sum("production_minutes").over(w)
    )


def billing_exceeds_effective(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Identity-months that billed more client hours than effective hours worked."""
    m = _monthly(spark, tables_dir, year)
    return m.filter(F.col("client_billing_hours") > F.col("effective_work_hour")).select(
        *IDENTITY,
        "month",
        F.col("client_billing_hours").alias("billing_hours"),
        F.col("effective_work_hour").alias("effective_hours"),
        (F.col("client_billing_hours") - F.col("effective_work_hour")).alias("excess"),
    )


def hours_reconciliation(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Logged hours against the hours implied by the 12 minute columns, per identity and month."""
    m = _monthly(spark, tables_dir, year)
    minutes = F.col(MINUTE_METRICS[0])
    for c in MINUTE_METRICS[1:]:
        minutes = minutes + F.col(c)
    minute_hours = nan_to_zero(minutes / F.lit(60.0))
    return m.select(
        *IDENTITY,
        "month",
        F.col("total_logged_hours").alias("logged_hours"),
        F.col("effective_work_hour").alias("effective_hours"),
        minute_hours.alias("minute_hours"),
    ).withColumn("gap_hours", nan_to_zero(F.col("logged_hours") - F.col("minute_hours")))


def summary_restatements(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Identity-months whose effective hours at the monthly run differ from the final figure."""
    kept = _kept(spark, tables_dir, year)
    on_time = F.col("submitted_at").isNull() | (F.col("submitted_at") < run_time("month"))
    return (
        kept.groupBy(*IDENTITY, "month")
        .agg(
            nan_to_zero(F.sum(F.when(on_time, F.col("effective_work_hour")).otherwise(F.lit(0.0)))).alias("at_run"),
            nan_to_zero(F.sum("effective_work_hour")).alias("final"),
        )
        .filter(F.col("at_run") != F.col("final"))
        .withColumn("delta", F.col("final") - F.col("at_run"))
    )


def top_members_by_effective_hours(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """Per month, the k members with the most effective hours; tied members share a rank."""
    hours = member_month_hours(_kept(spark, tables_dir, year))
    return top_k(hours, ["month"], ["qai_id"], "effective_hours", k).select("month", "qai_id", "effective_hours", "rank")


def resource_type_rollup(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows, members and effective hours by type, allocation and month, with subtotals."""
    # The subtotals copy every row once per level, so they start from one row per member and month.
    monthly = _kept(spark, tables_dir, year).groupBy("resource_type", "resource_allocation", "month", "qai_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("effective_work_hour").alias("effective_work_hour")
    )
    g = monthly.groupingSets(
        [["resource_type", "resource_allocation", "month"], ["resource_type", "month"], ["month"], []],
        "resource_type",
        "resource_allocation",
        "month",
    ).agg(
        F.grouping_id("resource_type", "resource_allocation", "month").alias("_gid"),
        F.sum("rows").alias("rows"),
        F.count_distinct("qai_id").alias("members"),
        _eff_sum(),
    )
    level = (
        F.when(F.col("_gid") == 0, "type_alloc_month")
        .when(F.col("_gid") == 2, "type_month")
        .when(F.col("_gid") == 6, "month")
        .otherwise("all")
    )
    return g.select(level.alias("level"), "resource_type", "resource_allocation", "month", "rows", "members", "effective_hours")


def project_monthly_hours(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per project and month: entries, members, effective and billed hours, and the billed share."""
    kept = _kept(spark, tables_dir, year)
    agg = kept.groupBy("project", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("qai_id").alias("members"),
        _eff_sum(),
        nan_to_zero(F.sum("client_billing_hours")).alias("billing_hours"),
    )
    return agg.withColumn(
        "billing_ratio",
        F.when(F.col("effective_hours") != 0, F.col("billing_hours") / F.col("effective_hours")),
    )


# ---------------------------------------------------------------- work days and submission times


def _with_work_day(spark: SparkSession, tables_dir: str, year: int | None = DEFAULT_YEAR) -> DataFrame:
    return _kept(spark, tables_dir, year).filter(F.col("work_day").isNotNull())


def weekly_effective_hours(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per member and Monday-based week of the work day: effective hours and entries."""
    rows = _with_work_day(spark, tables_dir, year)
    return rows.groupBy("qai_id", F.date_trunc("week", "work_day").cast("date").alias("week_start")).agg(
        _eff_sum(), F.count(F.lit(1)).alias("entries")
    )


def over_eight_hour_days(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Member work days with more than eight effective hours logged."""
    rows = _with_work_day(spark, tables_dir, year)
    return (
        rows.groupBy("qai_id", F.col("work_day").alias("day"))
        .agg(_eff_sum(), F.count(F.lit(1)).alias("entries"))
        .filter(F.col("effective_hours") > F.lit(float(HOURS_PER_DAY)))
    )


def work_month_mismatch(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Kept entries whose work day falls in another month than the one they are credited to."""
    rows = _with_work_day(spark, tables_dir, year)
    apart = (F.year("work_day") - F.year("month")) * 12 + (F.month("work_day") - F.month("month"))
    return rows.filter(F.trunc("work_day", "month") != F.col("month")).select(
        "qai_id",
        "month",
        "work_day",
        F.col("effective_work_hour").alias("effective_hours"),
        apart.cast("long").alias("months_apart"),
    )


def submission_lag_by_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month: entries, mean and max days from work day to submission, and the share after the run."""
    rows = _with_work_day(spark, tables_dir, year).filter(F.col("submitted_at").isNotNull())
    lag = whole_days_between(midnight_utc("work_day"), F.col("submitted_at"))
    late = F.col("submitted_at") >= run_time("month")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(lag.cast("double")).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.avg(F.when(late, F.lit(1.0)).otherwise(F.lit(0.0))).alias("late_share"),
    )


def late_log_entries(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Kept entries submitted at or after their month's run, which that run missed."""
    kept = _kept(spark, tables_dir, year).filter(F.col("submitted_at").isNotNull())
    due = run_time("month")
    return kept.filter(F.col("submitted_at") >= due).select(
        "qai_id",
        "month",
        "submitted_at",
        whole_days_between(due, F.col("submitted_at")).alias("days_late"),
        F.col("effective_work_hour").alias("effective_hours"),
    )


# ---------------------------------------------------------------- log against sheet


def _sheet_ids(sheet: DataFrame) -> DataFrame:
    return counted_rows(sheet).select(clean_text("qai_id").alias("qai_id")).distinct()


def report_only_members(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Identities with logged time in the year whose id has no sheet row (exact match)."""
    kept = _kept(spark, tables_dir, year)
    sheet, _ = _sheet(spark, tables_dir)
    per_identity = kept.groupBy(*IDENTITY).agg(F.count_distinct("month").alias("months"), _eff_sum())
    return per_identity.join(_sheet_ids(sheet), "qai_id", "left_anti")


def attendance_only_members(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sheet ids with no kept log row in the year: their sheet rows and active days (all months)."""
    from hourglass.operators.attendance import count_active

    sheet, layout = _sheet(spark, tables_dir)
    rows = counted_rows(sheet).select(
        clean_text("qai_id").alias("qai_id"), count_active(layout.day_columns).alias("_days")
    )
    per_id = rows.groupBy("qai_id").agg(F.count(F.lit(1)).alias("sheet_rows"), F.sum("_days").cast("long").alias("active_days"))
    log_ids = _kept(spark, tables_dir, year).select("qai_id").distinct()
    return per_id.join(log_ids, "qai_id", "left_anti")


def attendance_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: distinct active days and the longest run of consecutive active calendar days.

    Gaps and islands: within a member, ``day - row_number`` is constant along
    a run of consecutive days.  A window partition holds one member's active
    days, at most one per calendar day.
    """
    sheet, layout = _sheet(spark, tables_dir)
    days = member_active_days(sheet, layout)
    w = Window.partitionBy("qai_id").orderBy("day")
    runs = (
        days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
        .groupBy("qai_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    )
    best = runs.groupBy("qai_id").agg(
        F.sum("_len").alias("active_days"),
        F.max(F.struct("_len", F.negative(F.datediff("_start", F.lit("1970-01-01"))).alias("_neg_start"))).alias("_best"),
    )
    longest = best.select(
        "qai_id",
        F.col("active_days").cast("long"),
        F.col("_best._len").cast("long").alias("longest_streak"),
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("_best._neg_start")).alias("streak_start"),
    )
    everyone = _sheet_ids(sheet)
    return everyone.join(longest, "qai_id", "left").select(
        "qai_id",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
        "streak_start",
    )


def _sheet_months(layout: SheetLayout, year: int | None = None) -> list:
    return [m for m in layout.months if year is None or m.year == year]


def monthly_headcount(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month: members present on the sheet, members who logged time, and members who did both."""
    sheet, layout = _sheet(spark, tables_dir)
    on_sheet = member_active_days(sheet, layout).select("qai_id", F.trunc("day", "month").alias("month")).distinct()
    logged = _kept(spark, tables_dir, year).select("qai_id", "month").distinct()
    both = (
        on_sheet.withColumn("_s", F.lit(1))
        .join(logged.withColumn("_l", F.lit(1)), ["qai_id", "month"], "full")
        .groupBy("month")
        .agg(
            F.count("_s").alias("sheet_members"),
            F.count("_l").alias("log_members"),
            F.count_if(F.col("_s").isNotNull() & F.col("_l").isNotNull()).alias("both_members"),
        )
    )
    # Months with day columns but nobody present still get a row.
    sheet_months = sheet.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.array(*[F.lit(m) for m in layout.months])).alias("month")
    ) if layout.months else None
    if sheet_months is None:
        return both
    return (
        sheet_months.join(both, "month", "full")
        .select(
            "month",
            F.coalesce("sheet_members", F.lit(0)).cast("long").alias("sheet_members"),
            F.coalesce("log_members", F.lit(0)).cast("long").alias("log_members"),
            F.coalesce("both_members", F.lit(0)).cast("long").alias("both_members"),
        )
    )


def utilization_ratio(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per member and month of the year: effective hours as a share of office hours on the sheet."""
    sheet, layout = _sheet(spark, tables_dir)
    days = (
        member_active_days(sheet, layout)
        .filter(F.year("day") == year)
        .groupBy("qai_id", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("active_days"))
    )
    hours = member_month_hours(_kept(spark, tables_dir, year))
    return (
        hours.join(days, ["qai_id", "month"], "full")
        .select(
            "qai_id",
            "month",
            F.coalesce("effective_hours", F.lit(0.0)).alias("effective_hours"),
            F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        )
        .withColumn("office_hours", F.col("active_days") * F.lit(HOURS_PER_DAY))
        .withColumn(
            "utilization",
            F.when(F.col("office_hours") != 0, F.col("effective_hours") / F.col("office_hours")),
        )
    )


def team_monthly_hours(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per sheet team and month: members with kept rows and their effective hours."""
    sheet, _ = _sheet(spark, tables_dir)
    teams = counted_rows(sheet).select(clean_text("qai_id").alias("qai_id"), clean_text("team").alias("team")).distinct()
    hours = member_month_hours(_kept(spark, tables_dir, year))
    return (
        hours.join(teams, "qai_id", "left")
        .groupBy("team", "month")
        .agg(F.count_distinct("qai_id").alias("members"), nan_to_zero(F.sum("effective_hours")).alias("effective_hours"))
    )


def missing_timesheets(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Members present on the sheet in a month of the year who logged nothing for that month."""
    sheet, layout = _sheet(spark, tables_dir)
    days = (
        member_active_days(sheet, layout)
        .filter(F.year("day") == year)
        .groupBy("qai_id", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("active_days"))
    )
    logged = _kept(spark, tables_dir, year).select("qai_id", "month").distinct()
    return days.join(logged, ["qai_id", "month"], "left_anti")


def member_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: first and last present sheet day, first and last logged month, and joining date."""
    sheet, layout = _sheet(spark, tables_dir)
    active = member_active_days(sheet, layout).groupBy("qai_id").agg(
        F.min("day").alias("first_active_day"), F.max("day").alias("last_active_day")
    )
    joined = (
        counted_rows(sheet)
        .select(clean_text("qai_id").alias("qai_id"), parse_joining_date("joining_date").alias("jd"))
        .groupBy("qai_id")
        .agg(F.min("jd").alias("joining_date"))
    )
    logged = _kept(spark, tables_dir, None).groupBy("qai_id").agg(
        F.min("month").alias("first_log_month"), F.max("month").alias("last_log_month")
    )
    out = joined.join(active, "qai_id", "full").join(logged, "qai_id", "full")
    before = F.coalesce(F.col("first_active_day") < F.col("joining_date"), F.lit(False))
    return out.select(
        "qai_id",
        "first_active_day",
        "last_active_day",
        "first_log_month",
        "last_log_month",
        "joining_date",
        before.alias("active_before_joining"),
    )


def attendance_log_mismatch_days(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Member days where time was logged while not present, or presence had nothing logged."""
    sheet, layout = _sheet(spark, tables_dir)
    days_of_year = sorted({c.day for c in layout.day_columns if c.day.year == year})
    # One row per member and work day (null for entries without a readable one) serves all that follows.
    per_day = materialize(
        _kept(spark, tables_dir, year)
        .groupBy("qai_id", F.col("work_day").alias("day"))
        .agg(nan_to_zero(F.sum("effective_work_hour")).alias("logged_hours")),
        "member-days",
    )
    ids = _sheet_ids(sheet).join(per_day.select("qai_id").distinct(), "qai_id", "inner")
    logged = per_day.filter(F.col("day").isin(days_of_year)).join(ids, "qai_id", "left_semi")
    active = member_active_days(sheet, layout).filter(F.year("day") == year).join(ids, "qai_id", "left_semi")
    logged_not_present = (
        logged.filter(F.col("logged_hours") > 0)
        .join(active, ["qai_id", "day"], "left_anti")
        .select("qai_id", "day", F.lit("logged_not_present").alias("kind"), "logged_hours")
    )
    present_not_logged = active.join(logged, ["qai_id", "day"], "left_anti").select(
        "qai_id", "day", F.lit("present_not_logged").alias("kind"), F.lit(0.0).alias("logged_hours")
    )
    return logged_not_present.unionByName(present_not_logged)


# ---------------------------------------------------------------- reference SQL (DuckDB)

from hourglass.functions import sql as _sql

_KEPT = _sql.kept_cte(DEFAULT_YEAR)
_IDS = ", ".join(IDENTITY)
_MONTHLY = f"""{_KEPT},
monthly AS (
  SELECT {_IDS}, month,
         {_sql.nz('sum(effective_work_hour)')} AS eff, {_sql.nz('sum(client_billing_hours)')} AS bill,
         {_sql.nz('sum(annotation_minutes)')} AS ann, {_sql.nz('sum(qa_minutes)')} AS qa,
         {_sql.nz('sum(total_logged_hours)')} AS logged,
         {' + '.join(_sql.nz(f'sum({m})') for m in MINUTE_METRICS)} AS minutes
  FROM kept GROUP BY ALL
)"""

MONTH_OVER_MONTH_HOURS_SQL = f"""
WITH {_MONTHLY}
SELECT a.{IDENTITY[0]}, a.full_name, a.resource_type, a.resource_allocation, a.month, a.eff AS effective_hours,
       b.eff AS prev_effective_hours, a.eff - b.eff AS change_hours
FROM monthly a LEFT JOIN monthly b
  ON a.qai_id = b.qai_id AND a.full_name = b.full_name AND a.resource_type = b.resource_type
 AND a.resource_allocation = b.resource_allocation AND b.month = a.month - INTERVAL 1 MONTH
"""

YTD_RUNNING_TOTALS_SQL = f"""
WITH {_MONTHLY}
SELECT {_IDS}, month, eff AS effective_hours, ann + qa AS production_minutes,
       sum(eff) OVER w AS ytd_effective_hours, sum(ann + qa) OVER w AS ytd_production_minutes
FROM monthly
WINDOW w AS (PARTITION BY {_IDS} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BILLING_EXCEEDS_EFFECTIVE_SQL = f"""
WITH {_MONTHLY}
SELECT {_IDS}, month, bill AS billing_hours, eff AS effective_hours, bill - eff AS excess
FROM monthly WHERE bill > eff
"""

HOURS_RECONCILIATION_SQL = f"""
WITH {_MONTHLY}
SELECT {_IDS}, month, logged AS logged_hours, eff AS effective_hours,
       {_sql.nz('minutes / 60.0')} AS minute_hours, {_sql.nz(f"logged - {_sql.nz('minutes / 60.0')}")} AS gap_hours
FROM monthly
"""

SUMMARY_RESTATEMENTS_SQL = f"""
WITH {_KEPT},
s AS (
  SELECT {_IDS}, month,
    {_sql.nz(f"sum(CASE WHEN submitted_at IS NULL OR submitted_at < {_sql.run_time_of('month')} THEN effective_work_hour ELSE 0.0 END)")} AS at_run,
    {_sql.nz('sum(effective_work_hour)')} AS final
  FROM kept GROUP BY ALL
)
SELECT *, final - at_run AS delta FROM s WHERE at_run <> final
"""

TOP_MEMBERS_BY_EFFECTIVE_HOURS_SQL = f"""
WITH {_KEPT},
h AS (SELECT qai_id, month, {_sql.nz('sum(effective_work_hour)')} AS effective_hours FROM kept GROUP BY ALL),
r AS (SELECT month, qai_id, effective_hours, rank() OVER (PARTITION BY month ORDER BY effective_hours DESC) AS rank FROM h)
SELECT * FROM r WHERE rank <= 10
"""

RESOURCE_TYPE_ROLLUP_SQL = f"""
WITH {_KEPT}
SELECT CASE grouping(resource_type, resource_allocation, month)
         WHEN 0 THEN 'type_alloc_month' WHEN 2 THEN 'type_month' WHEN 6 THEN 'month' ELSE 'all' END AS level,
       resource_type, resource_allocation, month, count(*) AS rows, count(DISTINCT qai_id) AS members,
       {_sql.nz('sum(effective_work_hour)')} AS effective_hours
FROM kept
GROUP BY GROUPING SETS ((resource_type, resource_allocation, month), (resource_type, month), (month), ())
"""

PROJECT_MONTHLY_HOURS_SQL = f"""
WITH {_KEPT},
p AS (SELECT project, month, count(*) AS rows, count(DISTINCT qai_id) AS members,
             {_sql.nz('sum(effective_work_hour)')} AS effective_hours,
             {_sql.nz('sum(client_billing_hours)')} AS billing_hours
      FROM kept GROUP BY ALL)
SELECT *, CASE WHEN effective_hours <> 0 THEN billing_hours / effective_hours END AS billing_ratio FROM p
"""

WEEKLY_EFFECTIVE_HOURS_SQL = f"""
WITH {_KEPT}
SELECT qai_id, date_trunc('week', work_day)::DATE AS week_start,
       {_sql.nz('sum(effective_work_hour)')} AS effective_hours, count(*) AS entries
FROM kept WHERE work_day IS NOT NULL GROUP BY ALL
"""

OVER_EIGHT_HOUR_DAYS_SQL = f"""
WITH {_KEPT},
d AS (SELECT qai_id, work_day AS day, {_sql.nz('sum(effective_work_hour)')} AS effective_hours, count(*) AS entries
      FROM kept WHERE work_day IS NOT NULL GROUP BY ALL)
SELECT * FROM d WHERE effective_hours > 8
"""

WORK_MONTH_MISMATCH_SQL = f"""
WITH {_KEPT}
SELECT qai_id, month, work_day, effective_work_hour AS effective_hours,
       (year(work_day) - year(month)) * 12 + (month(work_day) - month(month)) AS months_apart
FROM kept WHERE work_day IS NOT NULL AND date_trunc('month', work_day)::DATE <> month
"""

SUBMISSION_LAG_BY_MONTH_SQL = f"""
WITH {_KEPT},
l AS (SELECT month, submitted_at,
             CAST(floor(epoch_us(submitted_at - CAST(work_day AS TIMESTAMP)) / 86400000000.0) AS BIGINT) AS lag
      FROM kept WHERE work_day IS NOT NULL AND submitted_at IS NOT NULL)
SELECT month, count(*) AS entries, avg(lag) AS mean_lag_days, max(lag) AS max_lag_days,
       avg(CASE WHEN submitted_at >= {_sql.run_time_of('month')} THEN 1.0 ELSE 0.0 END) AS late_share
FROM l GROUP BY month
"""

LATE_LOG_ENTRIES_SQL = f"""
WITH {_KEPT}
SELECT qai_id, month, submitted_at,
       CAST(floor(epoch_us(submitted_at - {_sql.run_time_of('month')}) / 86400000000.0) AS BIGINT) AS days_late,
       effective_work_hour AS effective_hours
FROM kept WHERE submitted_at IS NOT NULL AND submitted_at >= {_sql.run_time_of('month')}
"""

REPORT_ONLY_MEMBERS_SQL = f"""
WITH {_KEPT}
SELECT {_IDS}, count(DISTINCT month) AS months, {_sql.nz('sum(effective_work_hour)')} AS effective_hours
FROM kept
WHERE qai_id NOT IN (SELECT {_sql.utrim('qai_id')} FROM attendance_sheet)
GROUP BY ALL
"""

_CELLS = _sql.sheet_cells_cte()

ATTENDANCE_ONLY_MEMBERS_SQL = f"""
WITH {_KEPT}, {_CELLS}
SELECT qai_id, count(DISTINCT _row) AS sheet_rows, count(*) FILTER (WHERE active) AS active_days
FROM cells WHERE qai_id NOT IN (SELECT qai_id FROM kept) GROUP BY qai_id
"""

MONTHLY_HEADCOUNT_SQL = f"""
WITH {_KEPT}, {_CELLS},
sheet_m AS (SELECT DISTINCT qai_id, date_trunc('month', day)::DATE AS month FROM cells WHERE active),
log_m AS (SELECT DISTINCT qai_id, month FROM kept),
months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM cells UNION SELECT month FROM log_m),
sc AS (SELECT month, count(*) AS n FROM sheet_m GROUP BY month),
lc AS (SELECT month, count(*) AS n FROM log_m GROUP BY month),
bc AS (SELECT month, count(*) AS n FROM sheet_m JOIN log_m USING (qai_id, month) GROUP BY month)
SELECT month, coalesce(sc.n, 0) AS sheet_members, coalesce(lc.n, 0) AS log_members, coalesce(bc.n, 0) AS both_members
FROM months LEFT JOIN sc USING (month) LEFT JOIN lc USING (month) LEFT JOIN bc USING (month)
"""

_ACTIVE_DAYS_OF_YEAR = f"""
days AS (SELECT qai_id, date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS active_days
         FROM cells WHERE active AND year(day) = {DEFAULT_YEAR} GROUP BY ALL)"""

UTILIZATION_RATIO_SQL = f"""
WITH {_KEPT}, {_CELLS}, {_ACTIVE_DAYS_OF_YEAR},
hours AS (SELECT qai_id, month, {_sql.nz('sum(effective_work_hour)')} AS effective_hours FROM kept GROUP BY ALL),
j AS (SELECT qai_id, month, coalesce(h.effective_hours, 0.0) AS effective_hours, coalesce(d.active_days, 0) AS active_days
      FROM hours h FULL JOIN days d USING (qai_id, month))
SELECT qai_id, month, effective_hours, active_days, 8 * active_days AS office_hours,
       CASE WHEN active_days <> 0 THEN effective_hours / (8 * active_days) END AS utilization
FROM j
"""

TEAM_MONTHLY_HOURS_SQL = f"""
WITH {_KEPT},
teams AS (SELECT DISTINCT {_sql.utrim('qai_id')} AS qai_id, {_sql.utrim('team')} AS team
          FROM attendance_sheet WHERE {_sql.utrim('qai_id')} <> ''),
hours AS (SELECT qai_id, month, {_sql.nz('sum(effective_work_hour)')} AS h FROM kept GROUP BY ALL)
SELECT t.team, h.month, count(DISTINCT h.qai_id) AS members, {_sql.nz('sum(h.h)')} AS effective_hours
FROM hours h LEFT JOIN teams t USING (qai_id) GROUP BY ALL
"""

MISSING_TIMESHEETS_SQL = f"""
WITH {_KEPT}, {_CELLS}, {_ACTIVE_DAYS_OF_YEAR}
SELECT d.qai_id, d.month, d.active_days FROM days d
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.qai_id = d.qai_id AND k.month = d.month)
"""

MEMBER_ACTIVITY_SPAN_SQL = f"""
WITH {_sql.kept_cte(None)}, {_CELLS},
act AS (SELECT qai_id, min(day) AS f, max(day) AS l FROM cells WHERE active GROUP BY qai_id),
jd AS (SELECT {_sql.utrim('qai_id')} AS qai_id, min({_sql.joining_date_of('joining_date')}) AS j
       FROM attendance_sheet WHERE {_sql.utrim('qai_id')} <> '' GROUP BY 1),
lg AS (SELECT qai_id, min(month) AS fm, max(month) AS lm FROM kept GROUP BY qai_id),
ids AS (SELECT qai_id FROM jd UNION SELECT qai_id FROM lg)
SELECT ids.qai_id, act.f AS first_active_day, act.l AS last_active_day, lg.fm AS first_log_month,
       lg.lm AS last_log_month, jd.j AS joining_date, coalesce(act.f < jd.j, false) AS active_before_joining
FROM ids LEFT JOIN act USING (qai_id) LEFT JOIN lg USING (qai_id) LEFT JOIN jd USING (qai_id)
"""

ATTENDANCE_LOG_MISMATCH_DAYS_SQL = f"""
WITH {_KEPT}, {_CELLS},
ids AS (SELECT DISTINCT qai_id FROM cells INTERSECT SELECT DISTINCT qai_id FROM kept),
sheet_days AS (SELECT DISTINCT day FROM cells WHERE year(day) = {DEFAULT_YEAR}),
active AS (SELECT DISTINCT qai_id, day FROM cells
           WHERE active AND year(day) = {DEFAULT_YEAR} AND qai_id IN (SELECT qai_id FROM ids)),
logged AS (SELECT qai_id, work_day AS day, {_sql.nz('sum(effective_work_hour)')} AS logged_hours FROM kept
           WHERE work_day IN (SELECT day FROM sheet_days) AND qai_id IN (SELECT qai_id FROM ids) GROUP BY ALL)
SELECT qai_id, day, 'logged_not_present' AS kind, logged_hours FROM logged l
WHERE logged_hours > 0 AND NOT EXISTS (SELECT 1 FROM active a WHERE a.qai_id = l.qai_id AND a.day = l.day)
UNION ALL
SELECT qai_id, day, 'present_not_logged' AS kind, 0.0 AS logged_hours FROM active a
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.qai_id = a.qai_id AND l.day = a.day)
"""

ATTENDANCE_STREAKS_SQL = f"""
WITH {_CELLS},
d AS (SELECT DISTINCT qai_id, day FROM cells WHERE active),
g AS (SELECT qai_id, day, day - CAST(row_number() OVER (PARTITION BY qai_id ORDER BY day) AS INTEGER) AS isl FROM d),
r AS (SELECT qai_id, isl, count(*) AS len, min(day) AS st FROM g GROUP BY qai_id, isl),
b AS (SELECT qai_id, len, st, sum(len) OVER (PARTITION BY qai_id) AS ad,
             row_number() OVER (PARTITION BY qai_id ORDER BY len DESC, st) AS rn FROM r),
ids AS (SELECT DISTINCT qai_id FROM cells)
SELECT ids.qai_id, coalesce(b.ad, 0) AS active_days, coalesce(b.len, 0) AS longest_streak, b.st AS streak_start
FROM ids LEFT JOIN (SELECT * FROM b WHERE rn = 1) b USING (qai_id)
"""
