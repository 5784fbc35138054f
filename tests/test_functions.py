"""Cleaning rules of single cells: trimming, numbers, months, work days, joining dates, statuses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.functions.dates import (
    label_to_month,
    month_label,
    normalize_joining_date,
    parse_day_header,
    parse_report_month,
    parse_work_day,
)
from hourglass.functions.text import UNICODE_WHITESPACE, clean_text, fold_name, is_active_status, to_metric


def _eval(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_unicode_whitespace_is_the_python_set():
    assert len(UNICODE_WHITESPACE) == 29
    assert " " in UNICODE_WHITESPACE and "　" in UNICODE_WHITESPACE and "\t" in UNICODE_WHITESPACE


def test_clean_text_strips_unicode_space_and_keeps_case(spark):
    got = _eval(spark, ["  M1\t", "　q1 ", None, "a b"], clean_text)
    assert got == ["M1", "q1", "", "a b"]


@pytest.mark.parametrize(
    "text,value",
    [
        ("", 0.0), ("abc", 0.0), ("1,200", 0.0), ("50%", 0.0), ("1:30", 0.0), ("NaN", 0.0), ("1d", 0.0),
        ("2f", 0.0), ("0x1p3", 0.0), ("１０", 0.0), (".", 0.0), ("e5", 0.0), ("+", 0.0), (None, 0.0),
        (" 2.5 ", 2.5), ("1e3", 1000.0), (".5", 0.5), ("-4", -4.0), ("1.", 1.0), ("+.5e1", 5.0), ("-15", -15.0),
        ("inf", float("inf")), ("-Infinity", float("-inf")), (" 7　", 7.0),
    ],
)
def test_metric_rule(spark, text, value):
    assert _eval(spark, [text], to_metric) == [value]


@pytest.mark.parametrize(
    "text,month",
    [
        ("2026-01", dt.date(2026, 1, 1)), ("2026-1", dt.date(2026, 1, 1)), (" 2026-03 ", dt.date(2026, 3, 1)),
        ("2026-13", None), ("2026/01", None), ("26-01", None), ("2026-001", None), ("2026-01-15", None),
        ("Mar-2026", None), ("#N/A", None), ("", None), ("0000-01", None), ("2026-0", None),
    ],
)
def test_report_month(spark, text, month):
    assert _eval(spark, [text], parse_report_month) == [month]


def test_month_label_round_trip(spark):
    labels = _eval(spark, [dt.date(2026, 3, 1), dt.date(2025, 12, 1)], month_label, "date")
    assert labels == ["March - 2026", "December - 2025"]
    assert _eval(spark, labels + ["March - 2026_QA Time (Minutes)", "May - 2026 Active Days", "bad"], label_to_month) == [
        dt.date(2026, 3, 1), dt.date(2025, 12, 1), dt.date(2026, 3, 1), dt.date(2026, 5, 1), None,
    ]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2026-03-04", dt.date(2026, 3, 4)), ("3/4/2026", dt.date(2026, 3, 4)), ("12/31/2025", dt.date(2025, 12, 31)),
        (" 2026-02-28 ", dt.date(2026, 2, 28)), ("2026-02-30", None), ("13/01/2026", None), ("2026-3-4", None),
        ("", None), ("03/04/26", None),
    ],
)
def test_work_day(spark, text, day):
    assert _eval(spark, [text], parse_work_day) == [day]


@pytest.mark.parametrize(
    "text,iso",
    [
        ("3/4/2024", "2024-03-04"), ("13/01/2024", "2024-01-13"), ("Jan 5, 2024", "2024-01-05"), (" TBD ", "TBD"),
        ("", ""), ("2024-03-04", "2024-03-04"), ("4-Mar-2024", "2024-03-04"), ("4-mar-2024", "2024-03-04"),
        ("March 4, 2024", "2024-03-04"), ("4 March 2024", "2024-03-04"), ("20240304", "2024-03-04"),
        ("2024/3/4", "2024-03-04"), ("2024-03-04 10:30:00", "2024-03-04"), ("04.03.2024", "04.03.2024"),
        ("2024-02-30", "2024-02-30"), ("joined after probation", "joined after probation"),
    ],
)
def test_joining_date(spark, text, iso):
    assert _eval(spark, [text], normalize_joining_date) == [iso]


@pytest.mark.parametrize(
    "status,active",
    [
        ("P", True), ("Absent", True), ("0", True), ("unavailable today", True), ("Leave", True),
        ("", False), ("\t", False), (" ", False), ("Unavailable", False), (" UNAVAILABLE ", False), (None, False),
    ],
)
def test_presence(spark, status, active):
    assert _eval(spark, [status], is_active_status) == [active]


def test_custom_inactive_statuses(spark):
    rule = lambda c: is_active_status(c, {"", "unavailable", "Leave ", "absent"})
    assert _eval(spark, ["leave", "ABSENT", "P", "Unavailable"], rule) == [False, False, True, False]


def test_fold_name(spark):
    assert _eval(spark, ["  Ada  LOVELACE ", "ada lovelace"], fold_name) == ["ada lovelace", "ada lovelace"]


@pytest.mark.parametrize(
    "header,day",
    [
        ("d_2026_01_05", dt.date(2026, 1, 5)), ("d_2026_01_05_b", dt.date(2026, 1, 5)), ("d_2026_02_30", None),
        ("notes", None), ("qai_id", None), ("d_2026_1_05", None),
    ],
)
def test_day_headers(header, day):
    assert parse_day_header(header) == day


def test_sheet_export_headers():
    styles = ("slash",)
    assert parse_day_header("1/5/2026", styles) == dt.date(2026, 1, 5)
    assert parse_day_header(" 01/05/2026 ", styles) == dt.date(2026, 1, 5)
    for bad in ["1/5/26", "2026-01-05", "13/01/2026", "001/05/2026", "02/30/2026"]:
        assert parse_day_header(bad, styles) is None
