"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import manifest, warc
from hourglass.llm.decontaminate import find_benchmark_text
from hourglass.llm.language import identify_languages
from hourglass.llm.licenses import find_licenses
from hourglass.llm.line_dedup import remove_repeated_passages
from hourglass.llm.mixing import mix_sources
from hourglass.llm.ngram_join import ngram_join
from hourglass.llm.packing import pack
from hourglass.llm.quality import score_quality
from hourglass.llm.resampling import resample
from hourglass.llm.vector_search import integer_vectors, search_top_k
from hourglass.llm.wavelet import archive_tokens
from hourglass.session import fresh_path
from hourglass.sources.tables import read_table


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: shingle set size, links to near duplicates and the smallest document reachable by links."""
    return ngram_join(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, and a digest of the benchmark items found."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    sequences = pack(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    piece = sequences.select("sequence_id", "tokens", F.explode("pieces").alias("p"))
    ids = F.substring("tokens", F.col("p.offset").cast("int") * 4 + 1, F.col("p.length").cast("int") * 4)
    return piece.select(
        "p.doc_id", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset"
    )


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its place and a checksum of its ids, as read back from the token archive."""
    return archive_tokens(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: payload size, digest and record type, as read back from WARC files."""
    path = fresh_path(spark, "captures")
    warc.write_captures(read_table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, payloads=False))
    page = lambda c: F.regexp_extract(c, r"^<urn:capture:(-?\d+):", 1).cast("long")
    return captures.select(
        page("capture").alias("page_id"),
        F.col("metadata.fields")["payloadBytes"].cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.refers_to").isNotNull(), page("response.refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a quality score from 0 to 1 and whether it passes."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and licence notice found: the share of the notice that the document holds."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with passages that other documents held before cut out."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its language and how sure that is."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector: the five others with the highest inner product, by exact search."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return search_top_k(vectors, vectors.filter("id % 50 = 0"), 5)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the training mix takes; good documents are likelier to be drawn."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, read_table(spark, tables_dir, "labels"))
    mix = mix_sources(docs, scores.select("doc_id", F.round("score", 3).alias("quality")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its leaf in the dataset's manifest, a digest of its proof, and whether its text still verifies.

    To show that changes are noticed, a fifth of the documents are verified with
    their capital letters lowered.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    to_change = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = lambda text: manifest.record_digest("doc_id", "source", "lang", "n_chars", text)
    leaves = docs.select("doc_id", "source", leaf("text").alias("digest"), F.when(to_change, leaf(changed)).alias("changed"))
    proofs = manifest.with_proofs(leaves, "source", "doc_id")
    folded = manifest.folded(F.coalesce("changed", "digest"), F.col("steps"))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(manifest.proof(F.col("steps")).cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much it resembles the benchmark texts, and its rank if it is drawn."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
