"""Read the input tables from a folder of Parquet files.

Readers return the raw table; jobs select the columns they need so that
Catalyst prunes the scan (``ReadSchema`` lists only those columns).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIME_LOG = "time_log"
ATTENDANCE_SHEET = "attendance_sheet"
ATTENDANCE_MARKS = "attendance_marks"
MEMBER_CHANGES = "member_changes"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def time_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TIME_LOG)


def attendance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ATTENDANCE_SHEET)


def attendance_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ATTENDANCE_MARKS)


def member_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MEMBER_CHANGES)


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
