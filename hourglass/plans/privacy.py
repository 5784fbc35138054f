"""Take the personal data of members who left out of the time log, and keep the log's hours."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.text import clean_text, fold_name
from hourglass.operators import directory
from hourglass.schema import LOG_COLUMNS
from hourglass.session import materialize
from hourglass.sources import tables

_LETTER_OR_DIGIT = r"\p{L}\p{N}"
# Words, and every other visible character by itself.
_TOKEN = rf"([{_LETTER_OR_DIGIT}]+|[^{_LETTER_OR_DIGIT}\s])"


def _key(column: str) -> Column:
    return F.upper(clean_text(column))


def _tokens(folded: str) -> Column:
    return F.regexp_extract_all(folded, F.lit(_TOKEN), 1)


def remarks_with_names(remarks: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct ``remarks`` that hold one of the ``names`` (folded), with no letter or digit right beside it.

    Runs of a remark's words that are as long as some name are looked up among
    the names, so no remark is compared with every name.
    """
    names = names.select("name", _tokens("name").alias("words"))
    lengths = [row[0] for row in names.select(F.size("words")).distinct().collect()]  # a few small numbers
    texts = remarks.select("remarks").filter("remarks != ''").distinct().withColumn("folded", fold_name("remarks"))
    texts = texts.withColumn("words", _tokens("folded"))
    run = lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.array_join(F.slice("words", at, n), " "))
    runs = [F.when(F.size("words") >= n, run(n)).otherwise(F.array().cast("array<string>")) for n in lengths]
    if not runs:
        return texts.select("remarks").limit(0)
    looked_up = texts.select("remarks", "folded", F.explode(F.array_distinct(F.concat(*runs))).alias("run"))
    found = looked_up.join(names.select("name", F.array_join("words", " ").alias("run")), "run")
    alone = F.concat(F.lit(rf"(?<![{_LETTER_OR_DIGIT}])\Q"), "name", F.lit(rf"\E(?![{_LETTER_OR_DIGIT}])"))
    return found.filter(F.rlike("folded", alone)).select("remarks").distinct()


def anonymise_departed(log: DataFrame, changes: DataFrame, secret: str | None = None) -> DataFrame:
    """The log with the ids, names and remarks of departed members replaced; all else, repeats included, as it was.

    Departed are the ids of the directory changes that the current directory no
    longer holds.  Their entries get a pseudonym as id and neither name nor
    remarks; so do, but for the blank id, entries without an id under one of
    their names.  Remarks of others that mention such a name are emptied.
    Pseudonyms depend on ``secret``: the same one gives the same pseudonyms,
    and without it they cannot be computed from the ids.  By default each call
    draws a new one and forgets it.
    """
    secret = secret or secrets.token_hex(32)
    staying = directory.current(changes).select(_key("qai_id").alias("key")).distinct()
    leavers = changes.select(_key("qai_id").alias("key")).filter("key != ''").distinct().join(staying, "key", "left_anti")
    leavers = materialize(leavers, "leavers")  # without pseudonyms, which no stored table may link to ids
    given = log.select(_key("qai_id").alias("key"), fold_name("full_name").alias("name")).distinct().union(
        changes.select(_key("qai_id").alias("key"), fold_name("full_name").alias("name")))
    names = materialize(given.filter("name != ''").join(leavers, "key", "left_semi").select("name").distinct(), "leaver-names")
    telling = materialize(remarks_with_names(log, names), "telling-remarks")

    keyed = log.select(*LOG_COLUMNS, _key("qai_id").alias("key"))
    keyed = keyed.withColumn("name", F.when(F.col("key") == "", fold_name("full_name")))
    marked = (
        keyed.join(leavers.withColumn("gone", F.lit(True)), "key", "left")
        .join(names.withColumn("named", F.lit(True)), "name", "left")
        .join(telling.withColumn("telling", F.lit(True)), "remarks", "left")
    )
    left = F.col("gone").isNotNull() | F.col("named").isNotNull()
    pseudonym = F.concat(F.lit("former-"), F.sha2(F.concat(F.lit(secret), "key"), 256))
    changed = {
        "qai_id": F.when(F.col("gone"), pseudonym).otherwise(F.col("qai_id")),
        "full_name": F.when(left, "").otherwise(F.col("full_name")),
        "remarks": F.when(left | F.col("telling").isNotNull(), "").otherwise(F.col("remarks")),
    }
    return marked.select(*[changed.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS])


def departed_members_anonymised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time log without personal data of members who left."""
    return anonymise_departed(tables.time_log(spark, tables_dir), tables.member_changes(spark, tables_dir))
