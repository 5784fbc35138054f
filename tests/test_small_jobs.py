"""The month axis, active days with chosen statuses and the sheet grid, against plain recomputation in Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourglass.operators.attendance import SheetLayout, attendance_long
from hourglass.operators.timelog import kept_rows
from hourglass.plans import monthly_report, publish
from hourglass.sources import tables
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_month_axis(spark, folder):
    found = monthly_report.month_axis(spark, folder).collect()
    logged = {r.month for r in kept_rows(tables.time_log(spark, folder), 2026).select("month").distinct().collect()}
    on_sheet = set(SheetLayout.of(tables.attendance_sheet(spark, folder)).months)
    assert [r.month for r in found] == sorted(logged | on_sheet)
    assert {r.month for r in found if r.report_month} == logged
    assert {r.month for r in found if r.attendance_month} == on_sheet


def test_chosen_statuses_do_not_count_as_present(spark, folder):
    days = lambda *inactive: monthly_report.active_days_custom_statuses(spark, folder, inactive).agg(F.sum("active_days")).first()[0]
    sheet = tables.attendance_sheet(spark, folder)
    statuses = Counter()
    for r in attendance_long(sheet, SheetLayout.of(sheet)).groupBy(F.lower(F.trim("status")).alias("s")).count().collect():
        statuses[r.s or ""] += r["count"]
    often = next(s for s, _ in statuses.most_common() if s not in ("", "unavailable"))
    assert days("", "unavailable") - days("", "unavailable", often) == statuses[often] > 0


def test_grid_holds_every_cell_as_text(spark, folder):
    sheet, grid = tables.attendance_sheet(spark, folder), publish.attendance_grid(spark, folder)
    assert grid.columns == sheet.columns and {t for _, t in grid.dtypes} == {"string"}
    text = lambda rows: Counter(tuple("" if v is None else str(v) for v in r) for r in rows)
    assert text(grid.collect()) == text(sheet.collect())
