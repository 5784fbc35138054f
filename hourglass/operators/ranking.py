"""Exact top-k per group without sending a whole group to one task.

``rank`` is 1 plus the number of rows in the group with a strictly greater
value, so ties share a rank.  Rows are first ranked inside (group, bucket)
sub-groups, where the bucket is a hash of the row key; a row whose global
rank is <= k also has a bucket rank <= k, so keeping bucket ranks <= k loses
nothing.  The survivors -- at most buckets x k per group, plus ties -- are
ranked again per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], key: list[str], value: str, k: int, buckets: int = 64) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group, "_bucket").orderBy(F.col(value).desc())
    candidates = staged.withColumn("_r", F.rank().over(local)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    overall = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return candidates.withColumn("rank", F.rank().over(overall).cast("long")).filter(F.col("rank") <= k)
