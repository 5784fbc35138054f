"""Past runs, runs on new entries only, and stored member counts (invented rows)."""

import datetime as dt

import pytest

from hourglass.operators import increments
from hourglass.operators.increments import first_run, read_months, take_in
from hourglass.operators.timelog import kept_rows
from hourglass.plans import runs
from hourglass.sources import tables
from tests import fixtures as fx
from tests.support import data_dir

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def entry(month, hours, submitted_at, qai_id="M1", **metrics):
    return (month, qai_id, "Ada", "QA", "Full", dict(effective_work_hour=hours, **metrics), submitted_at)


ENTRIES = [
    entry("2026-01", "2", dt.datetime(2026, 1, 14, 23, 59), qa_minutes="30"),  # run of January
    entry("2026-01", "3", dt.datetime(2026, 1, 15)),  # from midnight on, that of February
    entry("2026-01", "0", dt.datetime(2026, 2, 20)),  # changes nothing
    entry("2026-01", "1", None),  # no time: the run after its month, February
    entry("2026-01", "", dt.datetime(2026, 4, 1), break_minutes="5"),
    entry("2026-02", "8", dt.datetime(2026, 3, 1)),
    entry("2025-12", "8", dt.datetime(2026, 1, 1)),
]


def write_log(spark, folder, entries):
    fx.log(spark, entries).write.parquet(f"{folder}/time_log.parquet")
    return str(folder)


def test_published_figures(spark, tmp_path):
    found = runs.published_figures_history(spark, write_log(spark, tmp_path, ENTRIES)).orderBy("month", "published_on").collect()
    day = lambda month: dt.date(2026, month, 15)
    assert [tuple(r)[4:] for r in found] == [
        (JAN, day(1), day(2), 2.0, 30.0, 0.0),
        (JAN, day(2), day(4), 6.0, 30.0, 0.0),
        (JAN, day(4), None, 6.0, 30.0, 5.0),
        (FEB, day(3), None, 8.0, 0.0, 0.0),
    ]


def arrivals(spark, entries):
    return kept_rows(fx.log(spark, entries), 2026).withColumn("run", first_run("submitted_at", "month")).drop("submitted_at", "project", "work_day", "remarks")


def hours(spark, target):
    return {(r.month, r.qai_id): (r.effective_work_hour, r.refreshed_on) for r in read_months(spark, target).collect()}


def test_runs_take_in_new_entries_once_and_touch_their_months_only(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "sums")
    entries = [*ENTRIES, entry("2026-02", "4", dt.datetime(2026, 3, 20), "M2")]
    run = lambda month: take_in(arrivals(spark, entries), target, dt.date(2026, month, 15), runs._summed)
    run(2)
    assert hours(spark, target) == {(JAN, "M1"): (6.0, dt.date(2026, 2, 15))}
    run(3)
    third = {(JAN, "M1"): (6.0, dt.date(2026, 3, 15)), (FEB, "M1"): (8.0, dt.date(2026, 3, 15))}
    assert hours(spark, target) == third
    run(3)  # done already
    assert hours(spark, target) == third

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:  # the run stops after its months were written
        patch.setattr(increments, "replace_version", stop)
        with pytest.raises(Stopped):
            run(4)
    assert hours(spark, target) == third
    entries = [e for e in entries if e[0] != "2026-01"]  # January receives nothing now
    run(4)
    fourth = dt.date(2026, 4, 15)
    assert hours(spark, target) == {(JAN, "M1"): third[JAN, "M1"], (FEB, "M1"): (8.0, fourth), (FEB, "M2"): (4.0, fourth)}


def test_incremental_runs_without_any_entry(spark, tmp_path):
    folder = write_log(spark, tmp_path, [])
    assert runs.incremental_monthly_run(spark, folder).collect() == []
    assert runs.distinct_members_any_period(spark, folder).collect() == []


def test_members_of_any_period(spark, tmp_path):
    kept = [(r.month, r.qai_id) for r in kept_rows(tables.time_log(spark, data_dir("sf0.01")), 2026).select("month", "qai_id").collect()]
    found = {(r.from_month, r.to_month): (r.members, r.entries) for r in runs.distinct_members_any_period(spark, data_dir("sf0.01")).collect()}
    months = sorted({m for m, _ in kept})
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), (members, entries) in found.items():
        inside = [member for month, member in kept if first <= month <= last]
        assert entries == len(inside)
        assert members == pytest.approx(len(set(inside)), rel=0.05)


def test_member_sketches_of_new_entries(spark, tmp_path):
    target = str(tmp_path / "members")
    log = fx.log(spark, [*ENTRIES, ENTRIES[0], entry("2026-01", "1", dt.datetime(2026, 3, 1), "M2")])
    found = lambda: {(r.from_month.month, r.to_month.month): (round(r.members), r.entries) for r in runs.members_of_all_periods(spark, target).collect()}
    runs.store_member_sketches(log, target, dt.date(2026, 2, 15))
    assert found() == {(1, 1): (1, 4)}
    for _ in range(2):
        runs.store_member_sketches(log, target, dt.date(2026, 4, 15))
        assert found() == {(1, 1): (2, 7), (1, 2): (2, 8), (2, 2): (1, 1)}
