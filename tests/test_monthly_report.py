"""The monthly run on a hand-built sheet and log whose results are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from hourglass.errors import DataValidationError
from hourglass.operators.attendance import SheetLayout, activity_rows, monthly_active_days
from hourglass.operators.timelog import kept_rows, monthly_metric_sums, quarantine
from hourglass.plans import monthly_report as mr
from hourglass.plans.publish import run_monthly_report
from hourglass.schema import SUMMARY_COLUMNS
from hourglass.schema import LOG_COLUMNS
from tests import fixtures as fx


def _summary(spark, year=2026):
    sheet = fx.sheet(spark)
    monthly = monthly_metric_sums(kept_rows(fx.log(spark), year))
    return mr.build_summary(monthly, activity_rows(sheet, SheetLayout.of(sheet)))


def test_summary_rows_and_order(spark):
    got = [tuple(r) for r in _summary(spark).collect()]
    assert got == fx.EXPECTED_SUMMARY


def test_summary_schema(spark):
    s = _summary(spark)
    assert s.columns == SUMMARY_COLUMNS
    assert [f.dataType.simpleString() for f in s.schema.fields[6:]] == ["double"] * 5


def test_summary_from_breakdown_matches_direct(spark):
    sheet = fx.sheet(spark)
    monthly = monthly_metric_sums(kept_rows(fx.log(spark), 2026))
    breakdown = mr.build_breakdown(mr.build_report_metrics(monthly), mr.build_activity_table(sheet))
    got = [tuple(r) for r in mr.summary_from_breakdown(breakdown).collect()]
    assert got == fx.EXPECTED_SUMMARY


def test_breakdown_shape_and_order(spark):
    sheet = fx.sheet(spark)
    monthly = monthly_metric_sums(kept_rows(fx.log(spark), 2026))
    report = mr.build_report_metrics(monthly)
    assert (report.count(), len(report.columns)) == (5, 36)
    b = mr.build_breakdown(report, mr.build_activity_table(sheet))
    assert len(b.columns) == 43
    rows = b.collect()
    assert [(r["QAI ID"], r["Resource Type"]) for r in rows] == [
        ("M1", "Annotator"),
        ("M10", "QA"),
        ("M10", "QA"),
        ("M2", "Annotator"),
        ("M2", "Lead"),
        ("M3", "QA"),
    ]
    m3 = rows[-1].asDict()
    assert m3["Joining Date"] is None and m3["January - 2026 Active Days"] is None
    assert b.columns[:5] == ["QAI ID", "Full Name", "Joining Date", "Resource Type", "Resource Allocation"]
    january = [c for c in b.columns if c.startswith("January - 2026")]
    assert january[:4] == [
        "January - 2026_Effective Work Hour",
        "January - 2026_Final Working Hour",
        "January - 2026_Client Billing Hours",
        "January - 2026_Total Logged Hours",
    ]
    assert january[-2:] == ["January - 2026 Active Days", "January - 2026 Active Days Office Hours"]
    months = []
    for c in b.columns[5:]:
        m = " ".join(c.replace("_", " ").split(" ")[:3])
        if m not in months:
            months.append(m)
    assert months == ["December - 2025", "January - 2026", "February - 2026", "March - 2026"]


def test_activity_counts(spark):
    sheet = fx.sheet(spark)
    got = {
        (r.qai_id, r.joining_date, str(r.month)): (r.active_days, r.office_hours)
        for r in monthly_active_days(sheet).collect()
    }
    assert got[("M1", "2024-03-04", "2025-12-01")] == (1, 8)
    assert got[("M1", "2024-03-04", "2026-01-01")] == (2, 16)
    assert got[("M1", "2024-03-04", "2026-02-01")] == (0, 0)
    assert got[("M10", "", "2026-01-01")] == (0, 0)
    assert got[("M10", "2025-01-15", "2026-01-01")] == (1, 8)
    assert len(got) == 15


def test_row_counts_of_cleaning(spark):
    log = fx.log(spark)
    reasons = {r.reason: r["count"] for r in quarantine(log, 2026).groupBy("reason").count().collect()}
    assert reasons == {"blank_key": 2, "bad_month": 1, "other_year": 1}
    assert kept_rows(log, 2026).count() == 7
    assert monthly_metric_sums(kept_rows(log, 2026)).count() == 6


def test_all_zero_summary_is_empty_with_columns(spark):
    rows = [("2026-01", "M9", "Zed", "QA", "Full", {})]
    sheet = fx.sheet(spark, [("M9", "", "x", "", "", "", "", "")])
    monthly = monthly_metric_sums(kept_rows(fx.log(spark, rows), 2026))
    s = mr.build_summary(monthly, activity_rows(sheet, SheetLayout.of(sheet)))
    assert s.count() == 0 and s.columns == SUMMARY_COLUMNS


def test_run_writes_both_outputs(spark, tmp_path):
    b, s = run_monthly_report(spark, fx.sheet(spark), fx.log(spark), str(tmp_path / "out"))
    assert b.count() == 6 and len(b.columns) == 43
    assert sorted((tuple(r) for r in s.collect()), key=repr) == sorted(fx.EXPECTED_SUMMARY, key=repr)


def test_run_stops_before_writing_when_no_rows_in_year(spark, tmp_path):
    with pytest.raises(DataValidationError):
        run_monthly_report(spark, fx.sheet(spark), fx.log(spark), str(tmp_path / "out"), year=2030)
    assert not (tmp_path / "out").exists()


def test_run_refuses_to_overwrite_an_input(spark, tmp_path):
    with pytest.raises(DataValidationError):
        run_monthly_report(
            spark, fx.sheet(spark), fx.log(spark), str(tmp_path / "in"), input_paths=(str(tmp_path / "in"),)
        )


def test_run_fails_without_counted_sheet_rows(spark, tmp_path):
    sheet = fx.sheet(spark, [(" ", "", "x", "P", "P", "P", "P", "")])
    with pytest.raises(DataValidationError, match="sheet_counted_rows"):
        run_monthly_report(spark, sheet, fx.log(spark), str(tmp_path / "out"))


def test_no_date_header_is_an_error(spark):
    sheet = fx.sheet(spark, [("M1", "", "x")], ["qai_id", "joining_date", "team"])
    with pytest.raises(DataValidationError):
        mr.build_activity_table(sheet)


def test_repartitioned_input_gives_same_summary(spark):
    sheet = fx.sheet(spark)
    log = fx.log(spark).repartition(5)
    monthly = monthly_metric_sums(kept_rows(log, 2026))
    got = [tuple(r) for r in mr.build_summary(monthly, activity_rows(sheet, SheetLayout.of(sheet))).collect()]
    assert got == fx.EXPECTED_SUMMARY


def test_office_hours_are_eight_times_days(spark):
    s = _summary(spark)
    assert s.filter(F.col("Active Hour") != F.col("Active Days") * 8).count() == 0


def test_breakdown_round_trips_through_a_csv_export(spark, tmp_path):
    from hourglass.sources.sheets import overwrite_table, read_grid

    sheet = fx.sheet(spark)
    monthly = monthly_metric_sums(kept_rows(fx.log(spark), 2026))
    breakdown = mr.build_breakdown(mr.build_report_metrics(monthly), mr.build_activity_table(sheet))
    path = str(tmp_path / "breakdown_csv")
    overwrite_table(breakdown.coalesce(1), path, fmt="csv")
    exported = read_grid(spark, path)
    assert exported.columns == breakdown.columns
    got = [tuple(r) for r in mr.summary_from_breakdown(exported).collect()]
    # A text export cannot tell a missing joining date from a blank one.
    expected = [r[:2] + ("" if r[2] is None else r[2],) + r[3:] for r in fx.EXPECTED_SUMMARY]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("divisor", [1, 60])
def test_run_on_exported_sheets(spark, tmp_path, divisor):
    import csv

    from hourglass.schema import LOG_REQUIRED, SHEET_HEADERS
    from hourglass.sources.sheets import read_grid

    def export(name, header, rows):
        with open(tmp_path / name, "w", newline="") as out:
            csv.writer(out).writerows([header, *rows])
        return read_grid(spark, str(tmp_path / name))

    shown = {column: header for header, column in SHEET_HEADERS.items()}
    # Free text as people type it: quotes, commas and line breaks (made up for the test).
    note = 'said "hi", left\nearly'
    days = ["12/31/2025", "1/5/2026", "01/06/2026", "2/2/2026", "2/30/2026"]
    sheet = export(
        "sheet.csv", ["QAI ID", "Joining Date", "Team,\nshift", *days], [(r[0], r[1], note, *r[3:]) for r in fx.SHEET_ROWS]
    )
    entries = [dict(zip(LOG_COLUMNS, fx.log_row(*r))) for r in fx.REPORT_ROWS]
    log = export("log.csv", ["Notes", *[shown[c] for c in LOG_REQUIRED]], [(note, *[e[c] for c in LOG_REQUIRED]) for e in entries])
    _, summary = run_monthly_report(spark, sheet, log, str(tmp_path / "out"), minutes_divisor=divisor)
    expected = [(*r[:7], r[7] / divisor, r[8] / divisor, *r[9:]) for r in fx.EXPECTED_SUMMARY]
    assert sorted(map(tuple, summary.collect()), key=repr) == sorted(expected, key=repr)
