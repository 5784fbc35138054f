"""Physical plans: no Python in the hot path, no shuffle where none is needed, pruned scans."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.functions.dates import midnight_utc
from hourglass.operators.timelog import kept_rows
from hourglass.plans import monthly_report as mr
from tests import fixtures as fx
from tests.support import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_jobs_run_without_python(spark):
    path = data_dir("sf0.001")
    for df in [mr.monthly_summary(spark, path), mr.monthly_metric_sums(spark, path), mr.monthly_active_days_report(spark, path)]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_active_days_need_no_shuffle(spark):
    plan = _plan(mr.monthly_active_days_report(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan


def test_metric_sums_scan_only_needed_columns(spark):
    plan = _plan(mr.monthly_metric_sums(spark, data_dir("sf0.001")))
    assert "remarks" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_on_parsed_days_stay_short(spark):
    # A filter is moved to the scan with the parsing in place of the column; it must not repeat that many times over.
    kept = kept_rows(fx.log(spark), 2026)
    plan = _plan(kept.filter(F.trunc("work_day", "month") != F.col("month")).select("qai_id"))
    assert 0 < plan.count("work_date") < 20 and plan.count("report_month") < 20


def test_deadlines_name_their_day_once(spark):
    plan = _plan(spark.createDataFrame([(dt.date(2026, 1, 5),)], "day date").select(midnight_utc("day").alias("due")))
    assert plan.count("day#") <= 2


def test_log_cleaning_avoids_methods_too_large_to_compile(spark):
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    try:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
        kept_rows(fx.log(spark), None)
        assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
    finally:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", before)
