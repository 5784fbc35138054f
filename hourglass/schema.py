"""Column names and fixed vocabularies shared by every job.

The raw tables use snake_case headers; the two published monthly outputs
(the wide breakdown and the long summary) use the display headers that the
people reading the sheets know.  Both spellings live here, side by side.
"""

from __future__ import annotations

DEFAULT_YEAR = 2026
HOURS_PER_DAY = 8

# Identity of a log row: one member may appear under several identities.
IDENTITY = ["qai_id", "full_name", "resource_type", "resource_allocation"]

# The 16 logged metrics, in input order: (table column, display header).
METRICS = [
    ("effective_work_hour", "Effective Work Hour"),
    ("final_working_hour", "Final Working Hour"),
    ("client_billing_hours", "Client Billing Hours"),
    ("annotation_minutes", "Annotation Time (Minutes)"),
    ("qa_minutes", "QA Time (Minutes)"),
    ("crosscheck_minutes", "Crosscheck Time (Minutes)"),
    ("meeting_minutes", "Meeting Time (Minutes)"),
    ("project_study_minutes", "Project Study (Minutes)"),
    ("lead_training_minutes", "Resource Training (Minutes) - This section is for lead"),
    ("group_support_minutes", "Q&A Group support (Minutes)"),
    ("documentation_minutes", "Documentation (Minutes)"),
    ("demo_minutes", "Demo (Minutes)"),
    ("break_minutes", "Break Time (Minutes)"),
    ("server_downtime_minutes", "Server Downtime (Minutes)"),
    ("free_minutes", "Free time (Minutes)"),
    ("total_logged_hours", "Total Logged Hours"),
]
METRIC_COLUMNS = [name for name, _ in METRICS]
METRIC_DISPLAY = dict(METRICS)

# Summary measures built from the metrics (all left in their own units).
PRODUCTION_METRICS = ["annotation_minutes", "qa_minutes"]
OTHER_TIME_METRICS = [
    "crosscheck_minutes",
    "meeting_minutes",
    "project_study_minutes",
    "lead_training_minutes",
    "group_support_minutes",
    "documentation_minutes",
    "demo_minutes",
    "break_minutes",
    "server_downtime_minutes",
    "free_minutes",
]
MINUTE_METRICS = [m for m in METRIC_COLUMNS if m.endswith("_minutes")]

# Every column of the raw time log, in table order.
LOG_COLUMNS = [
    "submitted_at",
    "report_month",
    "qai_id",
    "full_name",
    "resource_type",
    "resource_allocation",
    "project",
    "work_date",
    *METRIC_COLUMNS,
    "remarks",
]
LOG_REQUIRED = ["report_month", *IDENTITY, *METRIC_COLUMNS]

SHEET_REQUIRED = ["qai_id", "joining_date"]

# Display headers of the published outputs.
D_QAI_ID = "QAI ID"
D_FULL_NAME = "Full Name"
D_JOINING_DATE = "Joining Date"
D_RESOURCE_TYPE = "Resource Type"
D_RESOURCE_ALLOCATION = "Resource Allocation"
D_IDENTITY = [D_QAI_ID, D_FULL_NAME, D_RESOURCE_TYPE, D_RESOURCE_ALLOCATION]
BREAKDOWN_ID_COLUMNS = [D_QAI_ID, D_FULL_NAME, D_JOINING_DATE, D_RESOURCE_TYPE, D_RESOURCE_ALLOCATION]
# How the two input sheets head the columns that the monthly run reads.
SHEET_HEADERS = {
    "REPORT_MONTH": "report_month",
    D_JOINING_DATE: "joining_date",
    **dict(zip(D_IDENTITY, IDENTITY)),
    **{display: name for name, display in METRICS},
}
ACTIVE_DAYS_SUFFIX = " Active Days"
OFFICE_HOURS_SUFFIX = " Active Days Office Hours"

SUMMARY_MEASURES = [
    "Effective Hours",
    "Production Hours",
    "Other Time Tracking Hours",
    "Active Days",
    "Active Hour",
]
SUMMARY_COLUMNS = [*BREAKDOWN_ID_COLUMNS, "Month", *SUMMARY_MEASURES]

# Order of the metric columns inside one month of the breakdown, followed
# by the two attendance columns (display names).
BREAKDOWN_METRIC_ORDER = [
    "effective_work_hour",
    "final_working_hour",
    "client_billing_hours",
    "total_logged_hours",
    "annotation_minutes",
    "qa_minutes",
    "crosscheck_minutes",
    "meeting_minutes",
    "project_study_minutes",
    "lead_training_minutes",
    "group_support_minutes",
    "documentation_minutes",
    "demo_minutes",
    "break_minutes",
    "server_downtime_minutes",
    "free_minutes",
]

# Attendance statuses that do not count as a present day (compared trimmed
# and lower-cased).
DEFAULT_INACTIVE_STATUSES = ("", "unavailable")


def _struct(fields):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def time_log_schema():
    """Schema of the raw time log (every cell text except the submission time)."""
    from pyspark.sql import types as T

    return _struct([(c, T.TimestampType() if c == "submitted_at" else T.StringType()) for c in LOG_COLUMNS])


def attendance_marks_schema():
    """Schema of the check-in feed."""
    from pyspark.sql import types as T

    return _struct(
        [
            ("mark_id", T.LongType()),
            ("qai_id", T.StringType()),
            ("mark_date", T.DateType()),
            ("status", T.StringType()),
            ("source", T.StringType()),
            ("recorded_at", T.TimestampType()),
        ]
    )
