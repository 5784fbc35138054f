"""Reference SQL statements by job name, gathered from the job modules."""

from hourglass.plans import audits, directory, marks, member_analytics, member_mart, monthly_report, runs, scoring
from hourglass.streaming import jobs as streaming_jobs

ORACLE_SQL = {
    "monthly_metric_sums": monthly_report.MONTHLY_METRIC_SUMS_SQL,
    "monthly_active_days": monthly_report.MONTHLY_ACTIVE_DAYS_SQL,
    "active_days_custom_statuses": monthly_report.MONTHLY_ACTIVE_DAYS_SQL,
    "monthly_summary": monthly_report.MONTHLY_SUMMARY_SQL,
    "unpivot_summary": monthly_report.MONTHLY_SUMMARY_SQL,
    "monthly_job": monthly_report.MONTHLY_SUMMARY_SQL,
    "summary_control_totals": monthly_report.SUMMARY_CONTROL_TOTALS_SQL,
    "report_quarantine": audits.REPORT_QUARANTINE_SQL,
    "report_month_labels": audits.REPORT_MONTH_LABELS_SQL,
    "metric_parse_audit": audits.METRIC_PARSE_AUDIT_SQL,
    "duplicate_log_rows": audits.DUPLICATE_LOG_ROWS_SQL,
    "identity_variants": audits.IDENTITY_VARIANTS_SQL,
    "attendance_long": audits.ATTENDANCE_LONG_SQL,
    "status_vocabulary": audits.STATUS_VOCABULARY_SQL,
    "monthly_status_counts": audits.MONTHLY_STATUS_COUNTS_SQL,
    "joining_dates": audits.JOINING_DATES_SQL,
    "duplicate_roster_ids": audits.DUPLICATE_ROSTER_IDS_SQL,
    "month_over_month_hours": member_analytics.MONTH_OVER_MONTH_HOURS_SQL,
    "ytd_running_totals": member_analytics.YTD_RUNNING_TOTALS_SQL,
    "billing_exceeds_effective": member_analytics.BILLING_EXCEEDS_EFFECTIVE_SQL,
    "hours_reconciliation": member_analytics.HOURS_RECONCILIATION_SQL,
    "summary_restatements": member_analytics.SUMMARY_RESTATEMENTS_SQL,
    "top_members_by_effective_hours": member_analytics.TOP_MEMBERS_BY_EFFECTIVE_HOURS_SQL,
    "resource_type_rollup": member_analytics.RESOURCE_TYPE_ROLLUP_SQL,
    "project_monthly_hours": member_analytics.PROJECT_MONTHLY_HOURS_SQL,
    "weekly_effective_hours": member_analytics.WEEKLY_EFFECTIVE_HOURS_SQL,
    "over_eight_hour_days": member_analytics.OVER_EIGHT_HOUR_DAYS_SQL,
    "work_month_mismatch": member_analytics.WORK_MONTH_MISMATCH_SQL,
    "submission_lag_by_month": member_analytics.SUBMISSION_LAG_BY_MONTH_SQL,
    "late_log_entries": member_analytics.LATE_LOG_ENTRIES_SQL,
    "report_only_members": member_analytics.REPORT_ONLY_MEMBERS_SQL,
    "marks_latest_status": marks.MARKS_LATEST_STATUS_SQL,
    "marks_after_close": marks.MARKS_AFTER_CLOSE_SQL,
    "member_directory_current": directory.MEMBER_DIRECTORY_CURRENT_SQL,
    "member_directory_history": directory.MEMBER_DIRECTORY_HISTORY_SQL,
    "summary_with_directory_asof": directory.SUMMARY_WITH_DIRECTORY_ASOF_SQL,
    "directory_headcount_movement": directory.DIRECTORY_HEADCOUNT_MOVEMENT_SQL,
    "logs_after_offboarding": directory.LOGS_AFTER_OFFBOARDING_SQL,
    "sheet_vs_marks_agreement": marks.SHEET_VS_MARKS_AGREEMENT_SQL,
    "key_spelling_variants": audits.KEY_SPELLING_VARIANTS_SQL,
    "attendance_only_members": member_analytics.ATTENDANCE_ONLY_MEMBERS_SQL,
    "monthly_headcount": member_analytics.MONTHLY_HEADCOUNT_SQL,
    "utilization_ratio": member_analytics.UTILIZATION_RATIO_SQL,
    "team_monthly_hours": member_analytics.TEAM_MONTHLY_HOURS_SQL,
    "missing_timesheets": member_analytics.MISSING_TIMESHEETS_SQL,
    "member_activity_span": member_analytics.MEMBER_ACTIVITY_SPAN_SQL,
    "attendance_log_mismatch_days": member_analytics.ATTENDANCE_LOG_MISMATCH_DAYS_SQL,
    "attendance_streaks": member_analytics.ATTENDANCE_STREAKS_SQL,
    "date_header_audit": audits.DATE_HEADER_AUDIT_SQL,
    "input_checks": audits.INPUT_CHECKS_SQL,
    "report_row_audit": monthly_report.REPORT_ROW_AUDIT_SQL,
    "kept_log_rows": monthly_report.KEPT_LOG_ROWS_SQL,
    "clean_log_table": monthly_report.CLEAN_LOG_TABLE_SQL,
    "identity_clusters": scoring.IDENTITY_CLUSTERS_SQL,
    "published_figures_history": runs.PUBLISHED_FIGURES_HISTORY_SQL,
    "incremental_monthly_run": runs.INCREMENTAL_MONTHLY_RUN_SQL,
    "member_month_mart": member_mart.MEMBER_MONTH_MART_SQL,
    "timesheet_reminders": streaming_jobs.TIMESHEET_REMINDERS_SQL,
    "streaming_monthly_metrics": monthly_report.MONTHLY_METRIC_SUMS_SQL,
    "streaming_active_days": streaming_jobs.STREAMING_ACTIVE_DAYS_SQL,
    "compact_stream_results": streaming_jobs.STREAMED_TOTALS_SQL,
    "marks_ingest_dedup": streaming_jobs.MARKS_INGEST_DEDUP_SQL,
}
