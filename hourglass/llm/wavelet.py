"""Token archives: one wavelet matrix per shard, written as plain files and read back.

A wavelet matrix stores a sequence of integers as one bit-plane per binary
digit, each reordered by the digits above it.  With counts of set bits per block
it answers, without unpacking the sequence, which token stands at a place, how
often a token occurs before a place, and where its k-th occurrence is.

A shard file holds, little-endian: the magic ``WVM1``; three 64-bit counts
(documents, tokens, bit-planes); then zstd blocks, each preceded by its packed
and unpacked length: document ids (int64), token counts (int64), and every
bit-plane from the highest digit down (bits packed from the lowest).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from hourglass.llm.token_ids import encoder
from hourglass.session import fresh_path, materialize

SHARD_TOKENS = 4_000_000

_MAGIC = b"WVM1"
_BLOCK = 64  # bytes between stored counts of set bits


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        self.ones = [np.append(0, np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), _BLOCK), dtype=np.int64))) if size else np.zeros(1, np.int64) for p in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes, rest = [], ids.astype(np.uint16) if bits <= 16 else ids
        for digit in range(bits - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            rest = np.concatenate([rest.compress(~ones), rest.compress(ones)])
        return cls(planes, len(ids))

    def _rank(self, plane: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        data, whole = self.planes[plane], end >> 3
        start = whole - whole % _BLOCK
        count = int(self.ones[plane][start // _BLOCK]) + int(np.bitwise_count(data[start:whole]).sum())
        return count + (int(data[whole]) & (1 << (end & 7)) - 1).bit_count() if end & 7 else count

    def _step(self, plane: int, digit: int, end: int) -> int:
        """Where the items before ``end`` with this digit end in the next plane."""
        ones = self._rank(plane, end)
        return self.size - int(self.ones[plane][-1]) + ones if digit else end - ones

    def __getitem__(self, at: int) -> int:
        value = 0
        for plane, data in enumerate(self.planes):
            digit = int(data[at >> 3]) >> (at & 7) & 1
            value, at = value << 1 | digit, self._step(plane, digit, at)
        return value

    def _digits(self, value: int) -> list[int]:
        return [value >> k & 1 for k in range(len(self.planes) - 1, -1, -1)]

    def rank(self, value: int, end: int) -> int:
        """Occurrences of ``value`` before ``end``."""
        if value >> len(self.planes):
            return 0
        start = 0
        for plane, digit in enumerate(self._digits(value)):
            start, end = self._step(plane, digit, start), self._step(plane, digit, end)
        return end - start

    def count(self, value: int) -> int:
        return self.rank(value, self.size)

    def select(self, value: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``value``; -1 if there are fewer."""
        if not 0 <= k < self.count(value):
            return -1
        at, digits = 0, self._digits(value)
        for plane, digit in enumerate(digits):
            at = self._step(plane, digit, at)
        at += k
        for plane in range(len(digits) - 1, -1, -1):
            wanted = at - (self.size - int(self.ones[plane][-1])) if digits[plane] else at
            low, high = 0, self.size
            while low < high:  # the first end before which enough items have the digit
                middle = (low + high) // 2
                ones = self._rank(plane, middle + 1)
                if (ones if digits[plane] else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def unpack(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            ones, zeros, before = np.flatnonzero(bits), np.flatnonzero(~bits), np.empty_like(values)
            before[zeros] = values[: len(zeros)]
            before[ones] = values[len(zeros) :] | values.dtype.type(1 << digit)
            values = before
        return values.astype("<u4")


def to_shard(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """The bytes of a shard file."""
    matrix = WaveletMatrix.of(ids)
    parts = [_MAGIC, struct.pack("<3q", len(doc_ids), len(ids), len(matrix.planes))]
    for block in (np.array(doc_ids, "<i8"), np.array(lengths, "<i8"), *matrix.planes):
        raw = block.tobytes()
        packed = pa.compress(raw, codec="zstd", asbytes=True)
        parts += [struct.pack("<2q", len(packed), len(raw)), packed]
    return b"".join(parts)


def from_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their token counts and the tokens of a shard file."""
    if data[:4] != _MAGIC:
        raise ValueError("not a token shard")
    _, size, planes = struct.unpack_from("<3q", data, 4)
    at, blocks = 28, []
    for _ in range(2 + planes):
        packed, raw = struct.unpack_from("<2q", data, at)
        at += 16 + packed
        blocks.append(pa.decompress(data[at - packed : at], decompressed_size=raw, codec="zstd", asbytes=True))
    return np.frombuffer(blocks[0], "<i8"), np.frombuffer(blocks[1], "<i8"), WaveletMatrix([np.frombuffer(b, np.uint8) for b in blocks[2:]], size)


def write_shards(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, followed by ``end_id``, and write shard files in ascending document order.

    A null or empty text has the end id alone.  A shard ends after the document
    that brings it to ``shard_tokens``.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids, lengths, parts, size = encoder(vocabulary), [], [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([to_shard(ids, lengths, np.frombuffer(b"".join(parts), "<u4"))], pa.binary())], names=["shard"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(own.encode(text.as_py()) + end)
                ids.append(doc)
                lengths.append(len(parts[-1]) // 4)
                size += lengths[-1]
                if size >= shard_tokens:
                    yield row()
                    ids, lengths, parts, size = [], [], [], 0
        if ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna(subset=["doc_id"])
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    # The text writer stores a value's bytes as they are, followed by a line end that readers of the format ignore.
    ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of shard files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                ids, lengths, matrix = from_shard(data.as_buffer().to_pybytes())
                tokens, ends = matrix.unpack().tobytes(), np.cumsum(lengths)
                for a in range(0, len(ids), 2000):
                    b = slice(a, a + 2000)
                    own = [tokens[4 * (e - n) : 4 * e] for e, n in zip(ends[b].tolist(), lengths[b].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), ids[0])), pa.array(ids[b]), pa.array((ends - lengths)[b]), pa.array(lengths[b]), pa.array(own, pa.binary())],
                        names=["shard", "doc_id", "start", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(documents, "shard long, doc_id long, start long, n_tokens long, ids binary")


def with_global_start(rows: DataFrame) -> DataFrame:
    """Turn starts within a shard into starts within the whole archive."""
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per shard file
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return rows.join(before, "shard").withColumn("start", F.col("start") + F.col("before")).drop("shard", "before")


def archive_tokens(docs: DataFrame, vocabulary: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the token archive of ``docs`` to the work folder and list its documents as read back.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the
    document's ids).  Rows without an id are left out.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "token-archive")
    write_shards(docs, vocabulary, path, end_id, shard_tokens)
    rows = read_shards(spark, path).select("shard", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_global_start(materialize(rows, "token-archive-index"))
