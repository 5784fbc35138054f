"""Places in a sorted order, without bringing a group or the whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.session import materialize


def with_places(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Add ``place``: how many rows of the same ``group`` (never null) come before a row in ``order``.

    Spark deals ranges of the order to tasks, which sort and number their rows;
    what is summed up afterwards is one row per group and task.  Rows that tie in
    ``order`` get consecutive places in any order.
    """
    rows = materialize(rows, "unordered-rows")  # they are read twice, to find the ranges and to deal the rows
    dealt = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    numbered = materialize(dealt.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("_at", 33)
    parts = numbered.groupBy(group, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    # Written, so that its size is known when the join is planned.
    parts = materialize(parts.select(group, "_task", (before - F.col("_first")).alias("_shift")), "ordered-parts")
    placed = numbered.withColumn("_task", task).join(parts, [group, "_task"])
    return placed.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"))
