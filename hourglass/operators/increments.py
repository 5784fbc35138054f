"""Monthly aggregates kept up to date from newly arrived log entries alone.

Every run stores, for the months it touches, what was known merged with what
arrived, in a folder of its own.  A small table, replaced as a whole, says which
run holds each month and how far entries were taken in.  So months without new
entries are neither read nor written, a run that stops leaves the last published
state, and doing it again completes it without counting anything twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from hourglass.functions.dates import utc_date
from hourglass.sources.versions import current_version, replace_version

_PUBLISHED = StructType().add("month", DateType()).add("run", DateType())


def first_run(submitted_at: str, month: str) -> Column:
    """The first monthly run (00:00 UTC on a 15th) that takes an entry in.

    It is the first after the entry was submitted; one without a time comes in
    with the run after its month.
    """
    day = utc_date(submitted_at)
    fifteenth = lambda months: F.date_add(F.add_months(F.trunc(F.coalesce(day, F.col(month)), "month"), months), 14)
    return F.when(F.dayofmonth(day) < 15, fifteenth(0)).otherwise(fifteenth(1))


def _published(spark: SparkSession, target: str) -> dict[dt.date | None, dt.date]:
    """Per month the run that holds it; under None the last run.  One entry per month."""
    folder = current_version(spark, f"{target}/published")
    return dict(map(tuple, spark.read.schema(_PUBLISHED).parquet(folder).collect())) if folder else {}


def _stored(spark: SparkSession, target: str, held: dict[dt.date, dt.date]) -> DataFrame | None:
    folders = [f"{target}/run={run}/part={month:%Y-%m}" for month, run in held.items()]
    return spark.read.parquet(*folders) if folders else None


def take_in(arrivals: DataFrame, target: str, run: dt.date, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Do one run: merge the entries that arrived since the last one into their months' aggregates.

    ``arrivals`` holds partial aggregates (or single entries in their form) with
    ``month`` and ``run``, the first run that takes them in; ``merge`` combines
    rows of that form, whether new or stored.  A run that was done is not repeated.
    """
    spark = arrivals.sparkSession
    held = _published(spark, target)
    last = held.pop(None, None)
    if last is not None and last >= run:
        return
    due = arrivals.filter((F.col("run") <= F.lit(run)) & (F.lit(True) if last is None else F.col("run") > F.lit(last))).drop("run")
    months = [row[0] for row in due.select("month").distinct().collect()]
    if months:
        known = _stored(spark, target, {m: held[m] for m in months if m in held})
        merged = merge(due if known is None else due.unionByName(known))
        parted = merged.withColumn("part", F.date_format("month", "yyyy-MM"))
        parted.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{target}/run={run}")
    rows = [*(held | dict.fromkeys(months, run)).items(), (None, run)]
    state = spark.createDataFrame(rows, _PUBLISHED).coalesce(1)
    replace_version(spark, f"{target}/published", lambda folder: state.write.mode("overwrite").parquet(folder))


def read_months(spark: SparkSession, target: str) -> DataFrame | None:
    """The aggregates of all months with ``refreshed_on``, the run that last changed the month; None before there are any."""
    held = _published(spark, target)
    held.pop(None, None)
    stored = _stored(spark, target, held)
    if stored is None:
        return None
    runs = F.create_map(*[F.lit(x) for pair in held.items() for x in pair])
    return stored.withColumn("refreshed_on", runs[F.col("month")])
