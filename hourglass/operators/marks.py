"""The daily check-in feed: redelivered copies and later corrections.

Copies share a ``mark_id`` and are identical, so they count once.  The
*latest* mark of a member and day has the greatest ``recorded_at``, ties
going to the greater ``mark_id``; it is found with a ``max`` over a struct
ordered that way, a plain aggregation that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.text import clean_text

MARK_COLUMNS = ["mark_id", "qai_id", "mark_date", "status", "source", "recorded_at"]


def is_active_mark(status: Column | str) -> Column:
    """Active when the trimmed status is non-empty and not 'unavailable' in any case; null is inactive."""
    s = F.col(status) if isinstance(status, str) else status
    key = F.lower(clean_text(s))
    return s.isNotNull() & ~key.isin("", "unavailable")


def latest_marks(marks: DataFrame) -> DataFrame:
    """One row per qai_id and mark_date: the latest mark, its verdict, and the distinct mark count."""
    latest = F.max(F.struct("recorded_at", "mark_id", "status", "source"))
    return (
        marks.groupBy("qai_id", "mark_date")
        .agg(latest.alias("_m"), F.count_distinct("mark_id").alias("marks"))
        .select(
            "qai_id",
            "mark_date",
            F.col("_m.mark_id").alias("mark_id"),
            F.col("_m.status").alias("status"),
            F.col("_m.source").alias("source"),
            F.col("_m.recorded_at").alias("recorded_at"),
            is_active_mark(F.col("_m.status")).alias("active"),
            "marks",
        )
    )
