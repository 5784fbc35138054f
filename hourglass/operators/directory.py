"""The member directory from its change records (upserts and deletes).

Changes apply per trimmed id in order of ``changed_at`` then ``change_id``.
An upsert sets the attributes it gives and keeps the rest; a delete removes
the member, and an upsert after a delete starts a fresh member.  That fold
is expressed with windows: an *epoch* counts the deletes seen so far, and
within an epoch each attribute is the last non-null value given.  Changes
sharing a ``changed_at`` form one *step*, whose state is the state after
its last change.  Window partitions hold one member's changes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.text import clean_text
from hourglass.session import work_root
from hourglass.sources.tables import read_existing
from hourglass.sources.versions import current_version, replace_version

ATTRIBUTES = ["full_name", "resource_type", "resource_allocation", "joining_date"]


def states(changes: DataFrame) -> DataFrame:
    """Every change with the member state right after it: attributes and ``exists``."""
    c = changes.select(
        clean_text("qai_id").alias("qai_id"), "change_id", "changed_at", "op", *ATTRIBUTES
    )
    order = Window.partitionBy("qai_id").orderBy("changed_at", "change_id")
    is_delete = (F.col("op") == "delete").cast("int")
    with_epoch = c.withColumn(
        "epoch", F.sum(is_delete).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    in_epoch = (
        Window.partitionBy("qai_id", "epoch")
        .orderBy("changed_at", "change_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    exists = F.col("op") != "delete"
    return with_epoch.select(
        "qai_id",
        "change_id",
        "changed_at",
        "op",
        exists.alias("exists"),
        *[F.when(exists, F.last(a, ignorenulls=True).over(in_epoch)).alias(a) for a in ATTRIBUTES],
    )


def steps(changes: DataFrame) -> DataFrame:
    """One row per id and distinct changed_at: the state after the step's last change,
    whether the member existed before the step, and when the next step happens."""
    s = states(changes)
    last_in_step = Window.partitionBy("qai_id", "changed_at").orderBy(F.col("change_id").desc())
    per_step = s.withColumn("_r", F.row_number().over(last_in_step)).filter("_r = 1").drop("_r", "op")
    order = Window.partitionBy("qai_id").orderBy("changed_at")
    return per_step.withColumn("existed_before", F.coalesce(F.lag("exists").over(order), F.lit(False))).withColumn(
        "next_changed_at", F.lead("changed_at").over(order)
    )


def history(changes: DataFrame) -> DataFrame:
    """Validity intervals: one row per step that leaves the member existing."""
    return (
        steps(changes)
        .filter("exists")
        .select(
            "qai_id",
            *ATTRIBUTES,
            F.col("changed_at").alias("valid_from"),
            F.col("next_changed_at").alias("valid_to"),
            F.col("next_changed_at").isNull().alias("is_current"),
        )
    )


def current(changes: DataFrame) -> DataFrame:
    """The directory after all changes: existing members with their attributes and updated_at."""
    return (
        steps(changes)
        .filter(F.col("next_changed_at").isNull() & F.col("exists"))
        .select("qai_id", *ATTRIBUTES, F.col("changed_at").alias("updated_at"))
    )


def off_periods(changes: DataFrame) -> DataFrame:
    """Periods a member is off the books: from a deleting step to the next step that recreates it."""
    later = Window.partitionBy("qai_id").orderBy("changed_at").rowsBetween(1, Window.unboundedFollowing)
    created = F.when(~F.col("existed_before") & F.col("exists"), F.col("changed_at"))
    return (
        steps(changes)
        .withColumn("recreated_at", F.min(created).over(later))
        .filter(F.col("existed_before") & ~F.col("exists"))
        .select("qai_id", F.col("changed_at").alias("deleted_at"), "recreated_at")
    )


def merge_changes(spark: SparkSession, new_changes: DataFrame, change_log: str, directory_table: str) -> DataFrame:
    """Merge a batch of change records into the directory table keyed by qai_id.

    New records are appended to the change log unless their change_id is
    already there, so applying a batch again has no effect.  Only members
    touched by the batch are refolded from their full change history (late,
    out-of-order records included); deleted members drop out of the table,
    other members' rows are kept as they are.

    The directory is replaced as a whole, so a batch whose run stopped at any
    point leaves the table as it was, and applying it again completes it.
    Read the table with ``read_directory``.
    """
    work_root(spark)
    columns = ["change_id", "qai_id", *ATTRIBUTES, "op", "changed_at"]
    batch = new_changes.select(*columns).dropDuplicates(["change_id"])
    logged = read_existing(spark, change_log, batch.schema)
    fresh = batch if logged is None else batch.join(logged.select("change_id"), "change_id", "left_anti")
    fresh.checkpoint().write.mode("append").parquet(change_log)
    touched = batch.select(clean_text("qai_id").alias("_tid")).distinct()
    history_of_touched = spark.read.schema(batch.schema).parquet(change_log).join(
        touched, clean_text(F.col("qai_id")) == F.col("_tid"), "left_semi"
    )
    refolded = current(history_of_touched)
    old = read_directory(spark, directory_table)
    if old is not None:
        refolded = old.join(touched, old["qai_id"] == F.col("_tid"), "left_anti").unionByName(refolded)
    replace_version(spark, directory_table, lambda folder: refolded.write.mode("overwrite").parquet(folder))
    return read_directory(spark, directory_table)


def read_directory(spark: SparkSession, directory_table: str) -> DataFrame | None:
    """The directory as last merged, or None if nothing was merged yet."""
    folder = current_version(spark, directory_table)
    return None if folder is None else spark.read.parquet(folder)
