"""Past and coming monthly runs: what each published, and running on new entries only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import sql as _sql
from hourglass.functions.text import nan_to_zero
from hourglass.operators.increments import first_run, read_months, take_in
from hourglass.operators.timelog import kept_rows
from hourglass.schema import DEFAULT_YEAR, IDENTITY, METRIC_COLUMNS, OTHER_TIME_METRICS, PRODUCTION_METRICS
from hourglass.session import fresh_path, materialize
from hourglass.sources import tables

_FIGURES = ["effective_hours", "production_minutes", "other_minutes"]
_PARTS = ["effective_work_hour", *PRODUCTION_METRICS, *OTHER_TIME_METRICS]


def published_figures_history(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Which hours were published for each identity and month, and from which run until which.

    Entries are summed up by the run that first took them in; running sums over
    an identity-month's few runs give what each run published.  Runs that
    published what the one before did are left out.
    """
    kept = kept_rows(tables.time_log(spark, tables_dir), year).withColumn("published_on", first_run("submitted_at", "month"))
    arrived = kept.groupBy(*IDENTITY, "month", "published_on").agg(*[F.sum(m).alias(m) for m in _PARTS])
    runs = Window.partitionBy(*IDENTITY, "month").orderBy("published_on")
    so_far = arrived.select(*IDENTITY, "month", "published_on", *[nan_to_zero(F.sum(m).over(runs)).alias(m) for m in _PARTS])
    total = lambda columns: nan_to_zero(sum((F.col(c) for c in columns[1:]), F.col(columns[0])))
    figures = so_far.select(
        *IDENTITY, "month", "published_on", F.col("effective_work_hour").alias("effective_hours"),
        total(PRODUCTION_METRICS).alias("production_minutes"), total(OTHER_TIME_METRICS).alias("other_minutes"),
    )
    before = F.lag(F.struct(*_FIGURES)).over(runs)
    changed = figures.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before") != F.struct(*_FIGURES)))
    return changed.select(*IDENTITY, "month", "published_on", F.lead("published_on").over(runs).alias("replaced_on"), *_FIGURES)


def _summed(rows: DataFrame) -> DataFrame:
    # Sums stay as they are, NaN included, so that more can be added to them.
    return rows.groupBy(*IDENTITY, "month").agg(*[F.sum(m).alias(m) for m in METRIC_COLUMNS])


def incremental_monthly_run(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, target: str | None = None) -> DataFrame:
    """Do every monthly run that is due, each on the entries that arrived since the one before.

    Entries are landed by the run that takes them in, so that no run reads the
    log again.  Returns the monthly metric sums and when each month was last redone.
    """
    target = target or fresh_path(spark, "monthly_sums")
    kept = kept_rows(tables.time_log(spark, tables_dir), year).withColumn("run", first_run("submitted_at", "month"))
    landed = fresh_path(spark, "arrived_entries")
    kept.select(*IDENTITY, "month", *METRIC_COLUMNS, "run").hint("rebalance", "run").write.partitionBy("run").parquet(landed)
    arrivals = spark.read.schema(kept.select(*IDENTITY, "month", *METRIC_COLUMNS, "run").schema).parquet(landed)
    for (run,) in arrivals.select("run").distinct().orderBy("run").collect():  # one a month
        take_in(arrivals, target, run, _summed)
    sums = read_months(spark, target)
    if sums is None:
        sums = _summed(kept).withColumn("refreshed_on", F.lit(None).cast("date"))
    return sums.select(*IDENTITY, "month", *[nan_to_zero(F.col(m)).alias(m) for m in METRIC_COLUMNS], "refreshed_on")


# Registers of the sketches: 2^14 keep their error under 1% in two of three cases and far under 5% always.
SKETCH_SIZE = 14


def store_member_sketches(log: DataFrame, target: str, run, year: int = DEFAULT_YEAR) -> None:
    """Renew the members' sketches of all months for which ``log`` has entries up to ``run`` that were not taken in yet."""
    kept = kept_rows(log, year).select("month", "qai_id", first_run("submitted_at", "month").alias("run"))
    arrived = kept.groupBy("month", "run").agg(F.hll_sketch_agg("qai_id", SKETCH_SIZE).alias("members"), F.count("*").alias("entries"))
    merge = lambda rows: rows.groupBy("month").agg(F.hll_union_agg("members").alias("members"), F.sum("entries").alias("entries"))
    take_in(materialize(arrived, "member-sketches"), target, run, merge)


def members_of_all_periods(spark: SparkSession, target: str) -> DataFrame:
    """Per pair of months: members (estimated) and entries (exact) from the first to the second, from the stored sketches."""
    stored = read_months(spark, target)
    if stored is None:
        return spark.createDataFrame([], "from_month date, to_month date, members double, entries long")
    months = F.array(*[F.lit(row[0]) for row in stored.select("month").distinct().collect()])  # at most 12 a year
    # Every month counts for all periods that hold it.
    begins = stored.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    periods = begins.withColumn("to_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    return periods.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).cast("double").alias("members"), F.sum("entries").alias("entries"))


def distinct_members_any_period(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How many different members logged time in any span of months, from one small sketch per month."""
    target, log = fresh_path(spark, "monthly_members"), tables.time_log(spark, tables_dir)
    last = kept_rows(log, year).agg(F.max(first_run("submitted_at", "month"))).first()[0]
    if last is not None:
        store_member_sketches(log, target, last, year)
    return members_of_all_periods(spark, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_IDS = ", ".join(IDENTITY)
_FIRST_RUN = """CAST(CASE WHEN submitted_at IS NULL THEN month + INTERVAL 1 MONTH + INTERVAL 14 DAY
     WHEN day(submitted_at) < 15 THEN date_trunc('month', submitted_at) + INTERVAL 14 DAY
     ELSE date_trunc('month', submitted_at) + INTERVAL 1 MONTH + INTERVAL 14 DAY END AS DATE)"""

# What a run published is summed up anew from all entries that it had.
PUBLISHED_FIGURES_HISTORY_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)},
timed AS (SELECT *, {_FIRST_RUN} AS run FROM kept),
runs AS (SELECT DISTINCT {_IDS}, month, run FROM timed),
sums AS (
  SELECT {', '.join(f'r.{c}' for c in IDENTITY)}, r.month, r.run, {_sql.nz('sum(t.effective_work_hour)')} AS effective_hours,
         {' + '.join(_sql.nz(f'sum(t.{m})') for m in PRODUCTION_METRICS)} AS production_minutes,
         {' + '.join(_sql.nz(f'sum(t.{m})') for m in OTHER_TIME_METRICS)} AS other_minutes
  FROM runs r JOIN timed t ON {' AND '.join(f't.{c} = r.{c}' for c in IDENTITY)} AND t.month = r.month AND t.run <= r.run
  GROUP BY ALL),
compared AS (
  SELECT *, lag(run) OVER w AS earlier, round(lag(effective_hours) OVER w, 6) IS DISTINCT FROM round(effective_hours, 6)
      OR round(lag(production_minutes) OVER w, 6) IS DISTINCT FROM round(production_minutes, 6)
      OR round(lag(other_minutes) OVER w, 6) IS DISTINCT FROM round(other_minutes, 6) AS differs
  FROM sums WINDOW w AS (PARTITION BY {_IDS}, month ORDER BY run))
SELECT {_IDS}, month, run AS published_on, lead(run) OVER (PARTITION BY {_IDS}, month ORDER BY run) AS replaced_on,
       effective_hours, production_minutes, other_minutes
FROM compared WHERE earlier IS NULL OR differs
"""

INCREMENTAL_MONTHLY_RUN_SQL = f"""
WITH {_sql.kept_cte(DEFAULT_YEAR)},
refreshed AS (SELECT month, max({_FIRST_RUN}) AS refreshed_on FROM kept GROUP BY month)
SELECT {_IDS}, month, {', '.join(f"{_sql.nz(f'sum({m})')} AS {m}" for m in METRIC_COLUMNS)}, refreshed_on
FROM kept JOIN refreshed USING (month) GROUP BY {_IDS}, month, refreshed_on
"""
