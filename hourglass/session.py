"""Session settings and the shared work folder.

Jobs that write intermediate or result tables of their own put them under
the folder named by ``spark.checkpoint.dir``, a file system every executor
can reach.  Where that setting is absent, a folder under the session's
warehouse is used, which Spark itself requires to be shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Cleaning all 16 metrics in one stage generates large methods; the JIT
    # does not compile methods over 8000 bytes of bytecode, so such stages
    # run faster as expression-level code than as one whole-stage method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL settings to a session (all are runtime settings)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def compile_in_parts(spark: SparkSession) -> None:
    """Have stages with large methods compiled expression by expression; results are the same, and cleaning all metrics is much faster."""
    key = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(key, RECOMMENDED_CONF[key])


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes; also set as the checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        current = sc.getCheckpointDir()
    return current


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the work folder and read it back: computed once, lineage cut, columns prunable."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
