"""Runs that stop half way, empty outputs, long chains and other session time zones (invented rows)."""

import datetime as dt

from hourglass.operators import directory
from hourglass.operators.graph import components
from hourglass.operators.timelog import kept_rows, quarantine
from hourglass.plans.directory import directory_headcount_movement
from hourglass.plans.publish import CLEAN_COLUMNS, write_clean_log
from tests import fixtures
from tests.support import data_dir

CHANGES = "change_id long, qai_id string, full_name string, resource_type string, resource_allocation string, joining_date string, op string, changed_at timestamp"


def test_long_chain_is_one_component(spark):
    edges = [(i, f"{k:04d}") for i in range(150) for k in (i, i + 1)]
    found = components(spark.createDataFrame(edges, "node int, key string")).collect()
    assert len(found) == 150 and {r["component"] for r in found} == {0}


def test_directory_merge_completes_after_a_stop(spark, tmp_path):
    rows = [(i, f"Q{i}", "n", "QA", "Full", None, "upsert", dt.datetime(2026, 1, i)) for i in (1, 2)]
    batch, log, table = spark.createDataFrame(rows, CHANGES), str(tmp_path / "log"), str(tmp_path / "table")
    batch.write.parquet(log)  # the run stopped after this step
    assert {r["qai_id"] for r in directory.merge_changes(spark, batch, log, table).collect()} == {"Q1", "Q2"}
    assert spark.read.parquet(log).count() == 2


def test_clean_log_without_kept_rows_and_over_other_months(spark, tmp_path):
    target, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    junk = fixtures.log(spark, [("junk", "M1", "Ada", "QA", "Full", {})])
    empty = write_clean_log(junk, target, rejects)
    assert empty.columns == CLEAN_COLUMNS and empty.count() == 0
    one = lambda month: fixtures.log(spark, [(month, "M1", "Ada", "QA", "Full", {})])
    write_clean_log(one("2026-01"), target, rejects)
    assert {str(r["month"]) for r in write_clean_log(one("2026-02"), target, rejects).collect()} == {"2026-01-01", "2026-02-01"}


def test_rejected_rows_of_other_months_stay(spark, tmp_path):
    target, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    junk = lambda month, name: fixtures.log(spark, [("junk", "M1", name, "QA", "Full", {}, dt.datetime(2026, month, 9))])
    for month, name in ((1, "a"), (2, "b"), (2, "c")):
        write_clean_log(junk(month, name), target, rejects)
    assert {r["full_name"] for r in spark.read.parquet(rejects).collect()} == {"a", "c"}


def test_log_without_its_optional_columns(spark):
    log = fixtures.log(spark).drop("remarks", "project", "work_date", "submitted_at")
    full = fixtures.log(spark)
    assert kept_rows(log, 2026).count() == kept_rows(full, 2026).count()
    assert quarantine(log, 2026).count() == quarantine(full, 2026).count()


def test_headcount_is_the_same_in_every_time_zone(spark):
    rows = lambda: sorted(map(tuple, directory_headcount_movement(spark, data_dir("sf0.001")).collect()))
    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dhaka")
    try:
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
