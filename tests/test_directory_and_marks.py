"""Directory change folding and check-in mark resolution on invented records."""

import datetime as dt

from hourglass.operators import directory as d
from hourglass.operators.marks import latest_marks



def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def _changes(spark, rows):
    return spark.createDataFrame(
        rows,
        "change_id long, qai_id string, full_name string, resource_type string, resource_allocation string, "
        "joining_date string, op string, changed_at timestamp",
    )


CHANGES = [
    (5, "M1", "Ada", "QA", "Full", "2024-01-01", "upsert", ts(1)),
    (2, " M1", None, "Lead", None, None, "upsert", ts(3)),
    (9, "M1", None, None, None, None, "delete", ts(5)),
    (1, "M1", "Ada L", None, "Part", None, "upsert", ts(7)),
    (3, "M2", "Bo", "QA", "Full", None, "upsert", ts(2)),
    (4, "M2", None, "Annotator", None, None, "upsert", ts(2)),
    (6, "M3", "Cy", "QA", "Full", None, "upsert", ts(1)),
    (7, "M3", None, None, None, None, "delete", ts(4)),
]


def test_current_directory(spark):
    cur = {r.qai_id: r for r in d.current(_changes(spark, CHANGES)).collect()}
    assert set(cur) == {"M1", "M2"}
    m1 = cur["M1"]
    assert (m1.full_name, m1.resource_type, m1.resource_allocation, m1.joining_date) == ("Ada L", None, "Part", None)
    assert m1.updated_at == ts(7)
    assert cur["M2"].resource_type == "Annotator"


def test_current_is_idempotent_under_repeated_changes(spark):
    once = sorted(map(tuple, d.current(_changes(spark, CHANGES)).collect()), key=repr)
    twice = sorted(map(tuple, d.current(_changes(spark, CHANGES).union(_changes(spark, CHANGES)).distinct()).collect()), key=repr)
    assert once == twice


def test_history_intervals(spark):
    h = sorted((r.qai_id, r.valid_from, r.valid_to, r.resource_type, r.is_current) for r in d.history(_changes(spark, CHANGES)).collect())
    assert h == [
        ("M1", ts(1), ts(3), "QA", False),
        ("M1", ts(3), ts(5), "Lead", False),
        ("M1", ts(7), None, None, True),
        ("M2", ts(2), None, "Annotator", True),
        ("M3", ts(1), ts(4), "QA", False),
    ]


def test_off_periods(spark):
    off = sorted(tuple(r) for r in d.off_periods(_changes(spark, CHANGES)).collect())
    assert off == [("M1", ts(5), ts(7)), ("M3", ts(4), None)]


def test_latest_mark_wins_and_copies_count_once(spark):
    rows = [
        (1, "M1", dt.date(2026, 1, 5), "IN", "kiosk", ts(5, 9)),
        (1, "M1", dt.date(2026, 1, 5), "IN", "kiosk", ts(5, 9)),
        (2, "M1", dt.date(2026, 1, 5), " unavailable ", "manual", ts(9)),
        (3, "M1", dt.date(2026, 1, 6), "Leave", "sheet", ts(6)),
        (4, "M1", dt.date(2026, 1, 6), None, "sheet", ts(6)),
    ]
    marks = spark.createDataFrame(
        rows, "mark_id long, qai_id string, mark_date date, status string, source string, recorded_at timestamp"
    )
    got = {r.mark_date.day: (r.mark_id, r.active, r.marks) for r in latest_marks(marks).collect()}
    assert got == {5: (2, False, 2), 6: (4, False, 2)}


def test_merge_changes_in_batches_equals_full_fold(spark, tmp_path):
    log_path, table = str(tmp_path / "changes"), str(tmp_path / "directory")
    first, second = CHANGES[:4], CHANGES[4:]
    d.merge_changes(spark, _changes(spark, first), log_path, table)
    d.merge_changes(spark, _changes(spark, second), log_path, table)
    again = d.merge_changes(spark, _changes(spark, CHANGES), log_path, table)
    expected = d.current(_changes(spark, CHANGES))
    assert sorted(map(tuple, again.select(*expected.columns).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )
    assert spark.read.parquet(log_path).count() == len(CHANGES)
