"""Replace tables so that a stop at any point leaves either the old or the new contents readable.

A folder keeps two versions of its contents, ``version-0`` and ``version-1``, and
for each a marker with a running number.  A replacement writes the version that is
not in use, then its marker; readers take the version with the highest number.
Until the marker is complete, they see the old contents; a marker is one small
file, which appears as a whole or not at all.  Several tables written together
are replaced together.

A reader that started before a replacement can finish, as long as the folder is
not replaced a second time meanwhile.  Only one writer may replace a folder at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StructType

from hourglass.sources.tables import read_existing

_MARKER = StructType().add("number", LongType())


def _number(spark: SparkSession, root: str) -> int:
    """How often the folder was replaced; 0 if never."""
    numbers = [0]
    for version in (0, 1):
        marker = read_existing(spark, f"{root}/marker-{version}", _MARKER)
        numbers += [row[0] for row in marker.collect()] if marker is not None else []  # one row
    return max(numbers)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder that holds the current contents of ``root``, or None before the first replacement."""
    root = root.rstrip("/")
    number = _number(spark, root)
    return f"{root}/version-{number % 2}" if number else None


def replace_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill the folder of a new version, then make that the current one; returns its folder.

    ``write`` must overwrite what it finds there.  It may read the current version.
    """
    root = root.rstrip("/")
    number = _number(spark, root) + 1
    folder = f"{root}/version-{number % 2}"
    write(folder)
    # The first replacement writes both markers, so that later reads find them.
    for n in (number,) if number > 1 else (0, 1):
        spark.createDataFrame([(n,)], _MARKER).coalesce(1).write.mode("overwrite").parquet(f"{root}/marker-{n % 2}")
    return folder
