"""Sheet-shaped sources and sinks: the grid scan, the column contract, and overwrite writes.

A sheet export is a header row and cells of text.  ``read_grid`` reads such
an export (CSV or Parquet) with every column as a string and blank cells as
''.  ``missing_columns`` tells what an input lacks before a run writes anything, and ``overwrite_table`` replaces an output's contents.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.errors import DataValidationError
from hourglass.schema import SHEET_HEADERS

LOG = logging.getLogger(__name__)


# Quotes inside a quoted cell are doubled, as spreadsheets export them.
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def _csv_header(spark: SparkSession, path: str, multi_line: bool) -> list[str]:
    """The header row of a CSV export, read like any other row."""
    first = spark.read.csv(path, header=False, multiLine=multi_line, **CSV_OPTIONS).head(1)
    return ["" if cell is None else cell for cell in first[0]] if first else []


def read_grid(spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = True) -> DataFrame:
    """Scan a sheet export as all-string cells, blank as ''.

    Raises DataValidationError for a source with no header at all, and for
    repeated headers (Spark would silently rename them).  A header-only
    source is logged and returns an empty table with its columns.

    ``multi_line`` keeps quoted line breaks inside cells (free-text remarks)
    intact, at the price of reading each CSV file in one task; pass False
    for large exports known to have none, so files are split across tasks.
    """
    if fmt == "csv":
        header = _csv_header(spark, path, multi_line)
        if not header:
            raise DataValidationError(f"source {path!r} is empty")
        repeated = sorted({h for h in header if header.count(h) > 1})
        if repeated:
            raise DataValidationError(f"source {path!r} repeats headers: {', '.join(repeated)}")
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        raw = spark.read.csv(path, header=True, schema=schema, enforceSchema=True, multiLine=multi_line, **CSV_OPTIONS)
        df = raw.toDF(*header)
    else:
        df = spark.read.format(fmt).load(path)
        if not df.columns:
            raise DataValidationError(f"source {path!r} is empty")
        df = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    df = df.na.fill("")
    if df.isEmpty():
        LOG.warning("source %s has headers only and no data rows", path)
    return df


def with_column_names(df: DataFrame) -> DataFrame:
    """A sheet's table under this library's column names; a table that has a name already keeps its columns."""
    names = {shown: name for shown, name in SHEET_HEADERS.items() if name not in df.columns}
    return df.toDF(*[names.get(c, c) for c in df.columns])


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required names absent from the table, compared exactly (case and padding count)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the contents at ``path`` with ``df`` (a header row for CSV)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, **CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table that ``overwrite_table`` wrote (CSV cells as text, line breaks in cells kept)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, **CSV_OPTIONS)
    return reader.load(path)


def same_location(a: str, b: str) -> bool:
    return os.path.normpath(a) == os.path.normpath(b)
