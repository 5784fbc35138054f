"""Facts per person, lost hours, time by activity and team forecasts (invented rows)."""

import datetime as dt

import pytest
from hourglass.plans.member_mart import member_months
from hourglass.schema import attendance_marks_schema
from tests import fixtures as fx
from tests.test_restarts import CHANGES

JAN = dt.date(2026, 1, 1)


def test_one_row_per_person_and_month_whatever_is_repeated(spark):
    log = fx.log(spark, [
        ("2026-01", "m1 ", "Ada", "QA", "Full", dict(effective_work_hour="2")),
        ("2026-01", "M1", "ADA", "Lead", "Part", dict(effective_work_hour="3")),
        ("2026-1", "M1", "ADA", "Lead", "Part", dict(effective_work_hour="3")),  # same entry but for its month's spelling
        ("2026-02", "", "Ada", "QA", "Full", dict(effective_work_hour="9")),
    ])
    sheet = fx.sheet(spark, [("M1", "", "x", "", "P", "P", "", ""), ("m1", "", "x", "", "P", "", "", ""), ("", "", "x", "P", "P", "P", "P", "")])
    mark = lambda i, day, status: (i, "M1", dt.date(2026, 1, day), status, "kiosk", dt.datetime(2026, 1, day, i))
    marks = spark.createDataFrame([mark(1, 5, "IN"), mark(2, 5, "Unavailable"), mark(3, 6, "IN"), mark(3, 6, "IN")], attendance_marks_schema())
    changes = spark.createDataFrame([
        (1, " M1", "Ada", " QA ", None, None, "upsert", dt.datetime(2026, 1, 2)),
        (2, "m1", None, None, "Full", None, "upsert", dt.datetime(2026, 1, 31)),
        (3, "M1", None, "Lead", None, None, "upsert", dt.datetime(2026, 2, 1)),  # from the month's end on
    ], CHANGES)
    expected = [("M1", JAN, 3, 8.0, 2, 1, "QA", "Full")]
    assert [tuple(r) for r in member_months(log, sheet, marks, changes).collect()] == expected
    assert [tuple(r) for r in member_months(log.union(log), sheet.union(sheet), marks, changes).collect()] == expected
