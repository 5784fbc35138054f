"""Small hand-built inputs with known results (invented rows, not real people)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.schema import LOG_COLUMNS, METRIC_COLUMNS, time_log_schema

SHEET_COLUMNS = [
    "qai_id",
    "joining_date",
    "team",
    "d_2025_12_31",
    "d_2026_01_05",
    "d_2026_01_06",
    "d_2026_02_02",
    "d_2026_02_30",
]

SHEET_ROWS = [
    (" M1 ", "3/4/2024", "x", "P", "P", "Leave", " UNAVAILABLE ", "P"),
    ("M2", "TBD", "x", "", "P", "", "P", ""),
    ("M10", "", "x", "", "", "unavailable", "", ""),
    ("M10", "15-Jan-2025", "x", "", "P", "", "", ""),
    ("M4", "2024-06-01", "x", "P", "P", "P", "P", ""),
    ("", "1/1/2024", "x", "P", "P", "P", "P", ""),
]

# (report_month, qai_id, full_name, type, allocation, {metric: text})
REPORT_ROWS = [
    ("2026-01", "M1", "Ada", "Annotator", "Full",
     dict(effective_work_hour="7.5", client_billing_hours="8", annotation_minutes="300", qa_minutes="60",
          meeting_minutes="30", break_minutes="15")),
    ("2026-1", " M1 ", "Ada", "Annotator", "Full",
     dict(effective_work_hour="2.5", client_billing_hours="", annotation_minutes="1,200", qa_minutes="40",
          meeting_minutes="n/a", break_minutes="5")),
    ("2026-03", "M1", "Ada", "Annotator", "Full",
     dict(effective_work_hour="0", client_billing_hours="9", annotation_minutes="0", qa_minutes="0",
          meeting_minutes="0", break_minutes="0")),
    ("2026-01", "M2", "Bo", "Annotator", "Full", dict(effective_work_hour="4", annotation_minutes="120")),
    ("2026-03", "M2", "Bo", "Lead", "Full", dict(effective_work_hour="6", qa_minutes="90", meeting_minutes="45")),
    ("2026-01", "M3", "Cy", "QA", "", dict(effective_work_hour="-1")),
    ("2026-01", "M10", "Di", "QA", "Part", dict(effective_work_hour="3", qa_minutes="10")),
    ("2025-12", "M1", "Ada", "Annotator", "Full", dict(effective_work_hour="99")),
    ("2026-01-15", "M1", "Ada", "Annotator", "Full", dict(effective_work_hour="99")),
    ("2026-01", "", "Nobody", "QA", "Full", dict(effective_work_hour="99")),
    ("", "M2", "Bo", "Annotator", "Full", dict(effective_work_hour="99")),
]

EXPECTED_SUMMARY = [
    ("M1", "Ada", "2024-03-04", "Annotator", "Full", "December - 2025", 0.0, 0.0, 0.0, 1.0, 8.0),
    ("M1", "Ada", "2024-03-04", "Annotator", "Full", "January - 2026", 10.0, 400.0, 50.0, 2.0, 16.0),
    ("M10", "Di", "", "QA", "Part", "January - 2026", 3.0, 10.0, 0.0, 0.0, 0.0),
    ("M10", "Di", "2025-01-15", "QA", "Part", "January - 2026", 3.0, 10.0, 0.0, 1.0, 8.0),
    ("M2", "Bo", "TBD", "Annotator", "Full", "January - 2026", 4.0, 120.0, 0.0, 1.0, 8.0),
    ("M2", "Bo", "TBD", "Lead", "Full", "January - 2026", 0.0, 0.0, 0.0, 1.0, 8.0),
    ("M2", "Bo", "TBD", "Annotator", "Full", "February - 2026", 0.0, 0.0, 0.0, 1.0, 8.0),
    ("M2", "Bo", "TBD", "Lead", "Full", "February - 2026", 0.0, 0.0, 0.0, 1.0, 8.0),
    ("M2", "Bo", "TBD", "Lead", "Full", "March - 2026", 6.0, 90.0, 45.0, 0.0, 0.0),
    ("M3", "Cy", None, "QA", "", "January - 2026", -1.0, 0.0, 0.0, 0.0, 0.0),
]


def sheet(spark: SparkSession, rows=SHEET_ROWS, columns=SHEET_COLUMNS) -> DataFrame:
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


def log_row(month, qai, name, rtype, alloc, metrics, submitted_at=None, project="p", work_date="", remarks=""):
    values = dict(
        submitted_at=submitted_at,
        report_month=month,
        qai_id=qai,
        full_name=name,
        resource_type=rtype,
        resource_allocation=alloc,
        project=project,
        work_date=work_date,
        remarks=remarks,
    )
    for m in METRIC_COLUMNS:
        values[m] = metrics.get(m, "")
    return tuple(values[c] for c in LOG_COLUMNS)


def log(spark: SparkSession, rows=None) -> DataFrame:
    rows = REPORT_ROWS if rows is None else rows
    return spark.createDataFrame([log_row(*r) for r in rows], time_log_schema())
