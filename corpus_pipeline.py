"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of the documents table; the last returns packed sequences.

Null and empty texts are judged like a text without words, which the quality
classifier may reject; the other stages keep them.  Rows without an id pass the
filters, as no decision can name them, and are packed.  Different rows with the
same id go together when one of them is to go; of rows repeated whole, one is left
after the near duplicates.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.decontaminate import find_benchmark_text
from hourglass.llm.line_dedup import remove_repeated_passages
from hourglass.llm.ngram_join import ngram_join
from hourglass.llm.packing import pack
from hourglass.llm.quality import score_quality
from hourglass.llm.queries import vocabulary
from hourglass.session import materialize
from hourglass.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rejected = score_quality(docs, read_table(spark, tables_dir, "labels")).filter("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages but for their first occurrence; documents that held nothing else go."""
    cut = remove_repeated_passages(docs)
    kept = cut.filter((F.col("removed_words") == 0) | (F.trim(F.replace("text", F.lit("\n"))) != ""))
    length = F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by near-duplicate texts keep the one with the smallest id, and of repeated rows one."""
    surplus = ngram_join(docs).filter("doc_id != component_id").select("doc_id")
    kept = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    # Only rows whose id occurs again are compared as a whole.
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.filter(F.size("hits") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack what is left into training sequences."""
    return pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
