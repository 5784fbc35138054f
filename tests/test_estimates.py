"""Estimated and forecast hours (invented rows) and their quality on the sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.operators.timelog import kept_rows
from hourglass.plans import estimates
from hourglass.sources import tables
from tests import fixtures as fx
from tests.support import data_dir


def entry(month, hours, final="", submitted_at=None, project="p"):
    return (month, " M1", "Ada", "QA", "Full", dict(effective_work_hour=hours, final_working_hour=final), submitted_at, project)


def test_unusable_hours_are_estimated_from_the_other_cells(spark):
    rows = [entry("2026-01", str(h), str(h)) for h in (2, 4, 6, 8)] + [entry("2026-02", str(h), str(h)) for h in (3, 5, 7)]
    rows += [entry("2026-02", bad, "5") for bad in ("", "n/a", "25", "-1", "inf")]
    found = {r.month.month: r for r in estimates.estimate_missing_hours(fx.log(spark, rows)).collect()}
    assert (found[1].qai_id, found[1].known_entries, found[1].missing_entries, found[1].missing_hours) == ("M1", 4, 0, 0)
    assert (found[2].known_entries, found[2].missing_entries, found[2].known_hours) == (3, 5, 15)
    assert found[2].missing_hours == pytest.approx(25, abs=1) and found[2].check_hours == pytest.approx(15, abs=1)


def test_late_hours_are_expected_as_in_earlier_months(spark):
    on_time = lambda month: dt.datetime(2026, month, 20)
    late = lambda month: dt.datetime(2026, month + 1, 20)  # after the run on the 15th
    rows = [entry(f"2026-0{m}", "10", submitted_at=on_time(m)) for m in (1, 2, 3)]
    rows += [entry(f"2026-0{m}", "5", submitted_at=late(m)) for m in (1, 2, 3)]
    rows += [entry("2026-03", "99", submitted_at=on_time(3)), entry("2026-03", "2", submitted_at=late(3), project="only late")]
    found = sorted(map(tuple, estimates.forecast_final_hours(fx.log(spark, rows)).collect()))
    # January has nothing to learn from; by the run of February, January had grown by half.
    assert found == [("p", dt.date(2026, 1, 1), 10, 10), ("p", dt.date(2026, 2, 1), 10, 15), ("p", dt.date(2026, 3, 1), 10, 15)]


def test_empty_log(spark):
    assert estimates.estimate_missing_hours(fx.log(spark, [])).collect() == []
    assert estimates.forecast_final_hours(fx.log(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_estimates_beat_plain_guesses(spark, name):
    folder = data_dir(name)
    checked = estimates.missing_hours_estimate(spark, folder).toPandas()
    mean = checked.known_hours.sum() / checked.known_entries.sum()
    error = lambda guess: (guess - checked.known_hours).abs().mean()
    assert error(checked.check_hours) < error(checked.known_entries * mean)

    hours = F.when(F.col("effective_work_hour").between(0, 24), F.col("effective_work_hour")).otherwise(0.0)
    final = kept_rows(tables.time_log(spark, folder), 2026).groupBy("project", "month").agg(F.sum(hours).alias("final"))
    forecast = estimates.final_hours_forecast(spark, folder).join(final, ["project", "month"]).toPandas()
    error = lambda guess: ((guess - forecast.final) ** 2).mean()
    assert error(forecast.expected_hours) < error(forecast.hours_at_run)
