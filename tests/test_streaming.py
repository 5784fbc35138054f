"""Streaming jobs: after every file has landed -- across a stop and a restart -- the
maintained tables equal the batch answers, and replays add nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.operators.marks import latest_marks
from hourglass.operators.timelog import kept_rows, monthly_metric_sums
from hourglass.schema import attendance_marks_schema
from hourglass.streaming import jobs, sinks
from tests import fixtures as fx
from tests.support import spark_rows


def _land(df, landing):
    df.write.mode("append").parquet(landing)


def test_monthly_metrics_stream_survives_restart(spark, tmp_path):
    first = [
        ("2026-01", "M1", "Ada", "Annotator", "Full", dict(effective_work_hour="7.5", qa_minutes="60"),
         dt.datetime(2026, 1, 20)),
        ("2026-01", "M1", "Ada", "Annotator", "Full", dict(effective_work_hour="7.5", qa_minutes="60"),
         dt.datetime(2026, 1, 20)),
        ("2026-02", "M2", "Bo", "QA", "Part", dict(effective_work_hour="inf"), None),
    ]
    late = [
        ("2026-1", " M1 ", "Ada", "Annotator", "Full", dict(effective_work_hour="2.5"), dt.datetime(2026, 3, 30)),
        ("2026-02", "M2", "Bo", "QA", "Part", dict(effective_work_hour="-inf"), dt.datetime(2026, 4, 2)),
        ("2025-12", "M2", "Bo", "QA", "Part", dict(effective_work_hour="5"), dt.datetime(2026, 4, 3)),
        ("bad", "M3", "Cy", "QA", "Full", dict(effective_work_hour="5"), dt.datetime(2026, 4, 3)),
    ]
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    _land(fx.log(spark, first), landing)
    jobs.stream_monthly_metrics(spark, landing, target)
    _land(fx.log(spark, late), landing)
    jobs.stream_monthly_metrics(spark, landing, target)
    jobs.stream_monthly_metrics(spark, landing, target)
    expected = monthly_metric_sums(kept_rows(fx.log(spark, first + late), 2026))
    got = jobs.read_monthly_metrics(spark, target)
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))
    m1 = got.filter("qai_id = 'M1'").first()
    assert m1.effective_work_hour == 17.5 and m1.qa_minutes == 120.0
    assert got.filter("qai_id = 'M2'").first().effective_work_hour == 0.0


def _marks(spark, rows):
    return spark.createDataFrame(rows, attendance_marks_schema())


MARKS_EARLY = [
    (1, "M1", dt.date(2026, 1, 5), "IN", "kiosk", dt.datetime(2026, 1, 5, 9)),
    (1, "M1", dt.date(2026, 1, 5), "IN", "kiosk", dt.datetime(2026, 1, 5, 9)),
    (2, "M1", dt.date(2026, 1, 6), "WFH", "sheet", dt.datetime(2026, 1, 6, 9)),
    (3, "M2", dt.date(2026, 2, 2), "Leave", "manual", dt.datetime(2026, 2, 2, 9)),
]
MARKS_LATE = [
    (4, "M1", dt.date(2026, 1, 5), " unavailable ", "manual", dt.datetime(2026, 1, 25, 9)),
    (1, "M1", dt.date(2026, 1, 5), "IN", "kiosk", dt.datetime(2026, 1, 5, 9)),
    (5, "M2", dt.date(2026, 2, 2), None, "sheet", dt.datetime(2026, 3, 20)),
    (6, "M2", dt.date(2026, 2, 3), "IN", "kiosk", dt.datetime(2026, 2, 3, 9)),
    (7, "M3", dt.date(2026, 3, 3), "Unavailable", "kiosk", dt.datetime(2026, 3, 3, 9)),
]


def test_active_days_stream_applies_late_corrections(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    _land(_marks(spark, MARKS_EARLY), landing)
    jobs.stream_active_days(spark, landing, target)
    _land(_marks(spark, MARKS_LATE), landing)
    jobs.stream_active_days(spark, landing, target)
    jobs.stream_active_days(spark, landing, target)
    got = {(r.qai_id, r.month.month): (r.active_days, r.office_hours) for r in jobs.read_active_days(spark, target).collect()}
    latest = latest_marks(_marks(spark, MARKS_EARLY + MARKS_LATE))
    expected = {
        (r.qai_id, r.month.month): (r.n, 8 * r.n)
        for r in latest.groupBy("qai_id", F.trunc("mark_date", "month").alias("month"))
        .agg(F.count_if("active").alias("n"))
        .collect()
    }
    assert got == expected
    assert got[("M1", 1)] == (1, 8) and got[("M3", 3)] == (0, 0)


def test_marks_ingest_keeps_each_mark_once(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "ckpt")
    _land(_marks(spark, MARKS_EARLY), landing)
    jobs.stream_marks_ingest(spark, landing, target, ckpt)
    _land(_marks(spark, MARKS_LATE), landing)
    jobs.stream_marks_ingest(spark, landing, target, ckpt)
    # A second query over the same files with a fresh checkpoint replays every batch.
    jobs.stream_marks_ingest(spark, landing, target, str(tmp_path / "ckpt2"))
    got = jobs.read_marks(spark, target)
    assert got.count() == 7
    expected = _marks(spark, MARKS_EARLY + MARKS_LATE).dropDuplicates(["mark_id"])
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_a_batch_stopped_while_writing_is_written_again(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), tmp_path / "target"
    for rows in (MARKS_EARLY, MARKS_LATE):
        _land(_marks(spark, rows), landing)
        jobs.stream_active_days(spark, landing, str(target))
    expected = spark_rows(jobs.read_active_days(spark, str(target)))
    # As after a stop in the second batch: its files are not all there and it was not committed.
    for part in [*(target / "batch=1").glob("*part-*"), *(target / "_progress/commits").glob("*1*")]:
        part.unlink()
    assert spark_rows(jobs.read_active_days(spark, str(target))) != expected
    jobs.stream_active_days(spark, landing, str(target))
    assert spark_rows(jobs.read_active_days(spark, str(target))) == expected


def test_tables_that_no_batch_reached_are_empty(spark, tmp_path):
    target = str(tmp_path / "none")
    assert jobs.read_monthly_metrics(spark, target).isEmpty()
    assert jobs.read_active_days(spark, target).isEmpty()
    assert jobs.read_marks(spark, target).isEmpty()


REMINDER_MARKS = [
    (1, "M1", dt.date(2026, 1, 5), "IN", "kiosk", dt.datetime(2026, 1, 5, 9)),  # logged in time
    (2, " M1", dt.date(2026, 1, 6), "IN", "kiosk", dt.datetime(2026, 1, 6, 9)),  # logged at the deadline: too late
    (3, "M1", dt.date(2026, 1, 7), "IN", "kiosk", dt.datetime(2026, 1, 7, 9)),
    (4, "M1", dt.date(2026, 1, 7), "unavailable", "manual", dt.datetime(2026, 1, 8)),  # corrected in time
    (5, "M1", dt.date(2026, 1, 8), "IN", "kiosk", dt.datetime(2026, 1, 8, 9)),
    (6, "M1", dt.date(2026, 1, 8), "unavailable", "manual", dt.datetime(2026, 1, 11)),  # corrected too late
    (7, "M2", dt.date(2026, 1, 5), "IN", "kiosk", dt.datetime(2026, 1, 5, 9)),  # logged without a time
    (8, " ", dt.date(2026, 1, 5), "IN", "kiosk", dt.datetime(2026, 1, 5, 9)),
]
REMINDER_ENTRIES = [
    ("junk", " M1 ", "Ada", "QA", "Full", {}, dt.datetime(2026, 1, 7, 23, 59), "p", "1/5/2026"),
    ("2026-01", "M1", "Ada", "QA", "Full", {}, dt.datetime(2026, 1, 9), "p", "2026-01-06"),
    ("2026-01", "M2", "Bo", "QA", "Full", {}, None, "p", "2026-01-05"),
]


def test_reminders_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    marks, log = _marks(spark, REMINDER_MARKS), fx.log(spark, REMINDER_ENTRIES)
    expected = [("M1", dt.date(2026, 1, 6)), ("M1", dt.date(2026, 1, 8))]
    for name, steps in {"marks first": [(marks, None), (None, log)], "log first": [(None, log), (marks, None), (marks, log)]}.items():
        folders = [str(tmp_path / name / part) for part in ("marks", "log", "target")]
        for frame, folder in ((marks, folders[0]), (log, folders[1])):
            _land(frame.limit(0), folder)
        seen = []
        for new_marks, new_log in steps:
            if new_marks is not None:
                _land(new_marks, folders[0])
            if new_log is not None:
                _land(new_log, folders[1])
            jobs.stream_reminders(spark, *folders)
            seen.append(sorted((r.qai_id, r.day) for r in jobs.read_reminders(spark, folders[2]).collect()))
        assert seen[-1] == expected
        if name == "marks first":  # in-time entries that arrive later withdraw what stood before
            assert set(expected) < set(seen[0]) and ("M2", dt.date(2026, 1, 5)) in seen[0]


def test_folded_batches_read_the_same(spark, tmp_path, monkeypatch):
    landing, target = str(tmp_path / "landing"), tmp_path / "target"
    read = lambda: spark_rows(jobs.read_active_days(spark, str(target)))
    assert not jobs.fold_active_days(spark, str(target))
    for mark in MARKS_EARLY + MARKS_LATE:
        _land(_marks(spark, [mark]).coalesce(1), landing)
    jobs.stream_active_days(spark, landing, str(target), files_per_batch=3)
    expected = read()

    def stop_before_the_switch(spark, root, write):
        write(f"{root}/version-1")
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "replace_version", stop_before_the_switch)
        with pytest.raises(InterruptedError):
            jobs.fold_active_days(spark, str(target))
    assert read() == expected
    assert jobs.fold_active_days(spark, str(target)) and read() == expected
    assert not jobs.fold_active_days(spark, str(target)) and read() == expected
    # Batches that were folded are not opened any more.
    for part in (target / "batch=0").glob("*part-*"):
        part.unlink()
    assert read() == expected
    # The stream goes on, and what it changes counts.
    _land(_marks(spark, [(8, "M1", dt.date(2026, 1, 5), "IN", "manual", dt.datetime(2026, 2, 1))]), landing)
    jobs.stream_active_days(spark, landing, str(target))
    assert read() != expected
    expected = read()
    assert jobs.fold_active_days(spark, str(target)) and read() == expected
