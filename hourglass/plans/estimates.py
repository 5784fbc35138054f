"""Hours that the monthly run cannot know yet or reads wrongly, estimated from the log itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.dates import parse_report_month
from hourglass.functions.text import clean_text, is_numeric_text, to_metric
from hourglass.operators.increments import first_run
from hourglass.operators.timelog import kept_rows, with_drop_reason
from hourglass.schema import DEFAULT_YEAR, MINUTE_METRICS
from hourglass.session import materialize
from hourglass.sources import tables

HOURS_A_DAY = 24
# Earlier years whose months show how much usually comes in late.
YEARS_BACK = 3
# How many entries the first guess weighs (an entry's effective hours are its final hours).
PRIOR_ENTRIES = 1.0


def _possible(hours: Column) -> Column:
    return hours.between(0, HOURS_A_DAY)


# ---------------------------------------------------------------- missing hours


def _clues(entries: DataFrame) -> DataFrame:
    """Add ``x``: 1, then for each other way to tell an entry's hours its value (0 if unusable) and whether it is usable."""
    minutes = sum((to_metric(m) for m in MINUTE_METRICS[1:]), to_metric(MINUTE_METRICS[0]))
    told = {"final": to_metric("final_working_hour"), "billed": to_metric("client_billing_hours"),
            "total": to_metric("total_logged_hours"), "minutes": minutes / 60}
    entries = entries.select("qai_id", "month", "hours", *[c.alias(name) for name, c in told.items()])
    usable = lambda name: _possible(F.col(name)) & (F.col(name) > 0)
    pairs = [F.when(usable(name), value).otherwise(0.0) for name in told for value in (F.col(name), F.lit(1.0))]
    return entries.select("qai_id", "month", "hours", F.array(F.lit(1.0), *pairs).alias("x"))


def estimate_missing_hours(log: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per member and month: known hours, estimated hours of entries whose hours cell is unusable, and a check.

    An entry's hours are known if its cell is a number from 0 to 24.  They are
    estimated by least squares from its other hour and minute cells, for every
    month by a model of the other months, so ``check_hours`` (the estimates of the
    known entries) shows how good the estimates are.  The sums that the models
    need are made across the cluster; the driver solves one small system a month.
    """
    kept = with_drop_reason(log, year).filter("reason is null")
    cell = to_metric("effective_work_hour")
    entries = kept.withColumns({
        "qai_id": clean_text("qai_id"), "month": parse_report_month("report_month"),
        "hours": F.when(is_numeric_text("effective_work_hour") & _possible(cell), cell),
    })
    clues = materialize(_clues(entries), "hour-clues")
    n = 1 + 2 * 4
    cells = [(i, j) for i in range(n) for j in range(i, n)]
    x = lambda i: F.col("x")[i]
    sums = clues.groupBy("month").agg(
        *[F.sum(F.when(F.col("hours").isNotNull(), x(i) * x(j))) for i, j in cells], *[F.sum(x(i) * F.col("hours")) for i in range(n)]
    ).collect()  # at most twelve months
    if not sums:
        weights = F.array(*[F.lit(0.0)] * n)
    else:
        figures = np.array([[v or 0.0 for v in row[1:]] for row in sums])
        of_month = []
        for row, others in zip(sums, figures.sum(axis=0) - figures):
            a, guess = np.zeros((n, n)), np.zeros(n)
            for (i, j), value in zip(cells, others):
                a[i, j] = a[j, i] = value
            guess[1] = 1.0
            w = np.linalg.solve(a + PRIOR_ENTRIES * np.eye(n), others[len(cells):] + PRIOR_ENTRIES * guess)
            of_month += [F.lit(row["month"]), F.array(*[F.lit(float(v)) for v in w])]
        weights = F.create_map(*of_month)[F.col("month")]
    estimate = F.aggregate(F.zip_with("x", weights, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    estimate = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(float(HOURS_A_DAY)))
    known = F.col("hours").isNotNull()
    total = lambda which, value: F.coalesce(F.sum(F.when(which, value)), F.lit(0.0))
    return clues.withColumn("estimate", estimate).groupBy("qai_id", "month").agg(
        F.count_if(known).alias("known_entries"), F.count_if(~known).alias("missing_entries"),
        total(known, F.col("hours")).alias("known_hours"), total(~known, F.col("estimate")).alias("missing_hours"),
        total(known, F.col("estimate")).alias("check_hours"),
    )


def missing_hours_estimate(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Working hours that the monthly run gets wrong, as their cell is blank, unreadable or impossible."""
    return estimate_missing_hours(tables.time_log(spark, tables_dir), year)


# ---------------------------------------------------------------- final hours


def _growth(totals: DataFrame) -> DataFrame:
    """Per month: by what factor its hours will still grow after its run, judged from what that run sees.

    ``totals`` has the hours of each month by ``lag``, the number of runs after the
    month's own that took them in.  From one run to the next, a month is expected
    to grow as the earlier ones did at the same lag; the factors multiply.
    """
    span = totals.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.filter("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), "last")
    lags = F.sequence(F.lit(0), F.months_between("last", "month").cast("int"))
    cells = months.select("month", F.explode(lags).alias("lag")).join(totals, ["month", "lag"], "left")
    # These windows hold months, not log rows.
    so_far = F.sum(F.coalesce("hours", F.lit(0.0))).over(Window.partitionBy("month").orderBy("lag"))
    steps = cells.select("month", "lag", so_far.alias("after")).withColumn("before", F.lag("after").over(Window.partitionBy("month").orderBy("lag")))
    earlier = Window.partitionBy("lag").orderBy("month")
    factor = F.sum("after").over(earlier) / F.nullif(F.sum("before").over(earlier), F.lit(0.0))
    seen_by = F.add_months("month", F.col("lag"))
    return steps.filter("lag > 0").select(seen_by.alias("month"), factor.alias("factor")).groupBy("month").agg(F.product("factor").alias("growth"))


def forecast_final_hours(log: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per project and month: hours at the month's run, and the expected hours once late entries are in.

    Impossible hours (not from 0 to 24) count as 0.  Without earlier months to
    learn from, no growth is expected.
    """
    recent = kept_rows(log).filter(F.year("month").between(year - YEARS_BACK, year))
    own_run = F.date_add("month", 14)
    runs_later = F.months_between(first_run("submitted_at", "month"), F.add_months(own_run, 1)).cast("int")
    lag = F.when(F.col("submitted_at").isNull(), 0).otherwise(F.greatest(runs_later, F.lit(0)))
    hours = F.when(_possible(F.col("effective_work_hour")), F.col("effective_work_hour")).otherwise(0.0)
    sums = materialize(recent.groupBy("project", "month", lag.alias("lag")).agg(F.sum(hours).alias("hours")), "hours-by-run")
    growth = _growth(sums.groupBy("month", "lag").agg(F.sum("hours").alias("hours")))
    at_run = sums.filter((F.col("lag") == 0) & (F.year("month") == year)).select("project", "month", F.col("hours").alias("hours_at_run"))
    expected = F.col("hours_at_run") * F.coalesce("growth", F.lit(1.0))
    return at_run.join(growth, "month", "left").select("project", "month", "hours_at_run", expected.alias("expected_hours"))


def final_hours_forecast(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every project's final hours of each month, forecast at the month's run."""
    return forecast_final_hours(tables.time_log(spark, tables_dir), year)
