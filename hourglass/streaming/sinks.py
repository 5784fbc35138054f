"""Table writes for micro-batches that may be stopped and written again.

Plain Parquet tables have no MERGE.  A keyed table is therefore kept as the
rows that each micro-batch changed, in a folder of the batch's own, and
reading it takes the newest row of every key.  No batch touches what another
wrote, and a replayed batch replaces only itself.

``fold_batches`` merges the finished batches into one table beside them, which
readers then open instead.  It removes nothing: batches that it took in are not
opened any more, and whoever looks after the storage may delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hourglass.sources.tables import read_existing
from hourglass.sources.versions import current_version, replace_version


def progress_folder(target: str) -> str:
    """Where a keyed table's stream keeps its progress: inside the table, since its batch numbers name the table's folders."""
    return f"{target.rstrip('/')}/_progress"


def write_changes(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store the rows that a micro-batch changed, each with its new absolute values."""
    batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")


def _changes(spark: SparkSession, target: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """What was folded, and the changes of later batches; both with their ``batch``."""
    stored = StructType([*schema.fields]).add("batch", LongType())
    none = spark.createDataFrame([], stored)
    # Batches are listed first: one that is folded meanwhile is then read twice, not missed.
    batches = read_existing(spark, target, stored)
    folder = current_version(spark, _folded(target))
    if batches is None or folder is None:
        return none, none if batches is None else batches
    folded = spark.read.schema(stored).parquet(folder)
    last = folded.agg(F.max("batch")).first()[0]
    return folded, batches.filter(F.col("batch") > last)


def _folded(target: str) -> str:
    return f"{target.rstrip('/')}/_folded"


def _newest(changes: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    values = F.struct(*[c for c in schema.names if c not in keys], "batch")
    return changes.groupBy(*keys).agg(F.max_by(values, "batch").alias("_newest")).select(*keys, "_newest.*")


def read_newest(spark: SparkSession, target: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest row of every key; no rows if nothing was written yet."""
    folded, later = _changes(spark, target, schema)
    return _newest(folded.union(later), schema, keys).select(*schema.names)


def fold_batches(spark: SparkSession, target: str, schema: StructType, keys: list[str]) -> bool:
    """Merge finished batches into the folded table; returns whether there were any.

    May run beside the table's stream: the last batch, which may still be in the
    making or be replayed, is left for the next time.  A stop at any point
    leaves the table as complete as before.
    """
    folded, later = _changes(spark, target, schema)
    last = later.agg(F.max("batch")).first()[0]
    finished = later.filter(F.col("batch") < last)
    if last is None or finished.isEmpty():
        return False
    rows = _newest(folded.union(finished), schema, keys).select(*schema.names, "batch")
    replace_version(spark, _folded(target), lambda folder: rows.write.mode("overwrite").parquet(folder))
    return True


def append_new(batch: DataFrame, target: str, key: str, partition: str) -> None:
    """Append rows whose ``key`` is not yet in ``target`` (copies of a key are identical).

    Only the partitions the batch touches are read to find existing keys,
    which works because copies of a key share their partition value.  After a
    stop in the middle of an append, the next run adds what is missing.
    """
    batch = batch.dropDuplicates([key])
    existing = read_existing(batch.sparkSession, target, batch.schema)
    if existing is not None:
        # Distinct partition values of one micro-batch: a handful of months.
        touched = [row[0] for row in batch.select(partition).distinct().collect()]
        seen = existing.filter(F.col(partition).isin(touched) | F.col(partition).isNull()).select(key)
        batch = batch.join(seen, key, "left_anti")
    batch.write.mode("append").partitionBy(partition).parquet(target)
