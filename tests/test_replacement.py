"""Tables replaced by runs that stop half way: the old contents stay until the new ones are complete."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from hourglass.operators import directory
from hourglass.plans.publish import read_report, run_monthly_report
from hourglass.sources.versions import current_version, replace_version
from tests import fixtures as fx

CHANGES = "change_id long, qai_id string, full_name string, resource_type string, resource_allocation string, joining_date string, op string, changed_at timestamp"


class Stopped(Exception):
    pass


def stop_at_write(monkeypatch, spark, number):
    """Let the write with this number stop half way, when an overwritten table is gone and the new one not there yet."""
    done, plain = [0], DataFrameWriter.parquet
    for name in ("parquet", "save"):

        def write(self, path, *args, _original=getattr(DataFrameWriter, name), **kwargs):
            done[0] += 1
            if done[0] == number:
                if "version-" in path or "marker-" in path:
                    plain(spark.createDataFrame([], "nothing int").write.mode("overwrite"), path)
                raise Stopped
            return _original(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, name, write)


def test_replacements(spark, tmp_path):
    root = str(tmp_path / "table")
    assert current_version(spark, root) is None
    for n in range(1, 5):
        replace_version(spark, root, lambda folder: spark.range(n).write.mode("overwrite").parquet(folder))
        assert spark.read.parquet(current_version(spark, root)).count() == n


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_directory_keeps_its_members_whenever_a_merge_stops(spark, tmp_path, monkeypatch, stop):
    change = lambda i, name: (i, f"Q{i % 10}", name, "QA", "Full", None, "upsert", dt.datetime(2026, 1, i))
    frame = lambda *rows: spark.createDataFrame(rows, CHANGES)
    log, table = str(tmp_path / "log"), str(tmp_path / "table")
    directory.merge_changes(spark, frame(change(1, "a"), change(2, "b")), log, table)
    batch = frame(change(3, "c"), change(11, "d"))
    with monkeypatch.context() as patch:
        stop_at_write(patch, spark, stop)
        with pytest.raises(Stopped):
            directory.merge_changes(spark, batch, log, table)
    names = lambda: {r.qai_id: r.full_name for r in directory.read_directory(spark, table).collect()}
    assert names() == {"Q1": "a", "Q2": "b"}
    directory.merge_changes(spark, batch, log, table)
    assert names() == {"Q1": "d", "Q2": "b", "Q3": "c"}


@pytest.mark.parametrize("stop", [1, 2, 3, 4, 5])
def test_report_stays_published_whenever_a_run_stops(spark, tmp_path, monkeypatch, stop):
    target = str(tmp_path / "out")
    run_monthly_report(spark, fx.sheet(spark), fx.log(spark), target)
    before = {name: sorted(map(repr, read_report(spark, target, name).collect())) for name in ("breakdown", "summary", "row_audit")}
    longer = fx.log(spark).union(fx.log(spark, [("2026-01", "M7", "Eve", "QA", "Full", dict(effective_work_hour="1"))]))
    with monkeypatch.context() as patch:
        stop_at_write(patch, spark, stop)
        with pytest.raises(Stopped):
            run_monthly_report(spark, fx.sheet(spark), longer, target)
    assert before == {name: sorted(map(repr, read_report(spark, target, name).collect())) for name in before}
    _, summary = run_monthly_report(spark, fx.sheet(spark), longer, target)
    assert summary.count() == len(before["summary"]) + 1
    audit = dict(map(tuple, read_report(spark, target, "row_audit").collect()))
    assert audit["log_read"] == longer.count() and audit["summary_rows"] == summary.count()
