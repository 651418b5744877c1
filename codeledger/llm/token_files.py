"""Binary token files: one id array for many documents, with Elias-Fano document ends.

A file holds consecutive documents in ascending id order::

    header   magic, file's place in the order, documents, tokens, bytes of an id
    doc ids  8 bytes each
    ids      2 or 4 bytes each, of all documents without gaps
    ends     Elias-Fano list of the places where documents end
    newline  the writer's end of record

Spark's text writer writes the bytes, so files go through its commit protocol to
any store that Spark can reach: a task that is lost or run twice leaves no file
behind, and readers see all files or none.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from codeledger.llm.elias_fano import EliasFano
from codeledger.llm.texts import slices, text_rows
from codeledger.llm.vocabulary import Vocabulary

HEADER = "<8sqqqqq"
MAGIC = b"TOKENS01"
#: Tokens after which a file is closed, so that a file always fits in a task's memory.
FILE_TOKENS = 1 << 22


@dataclass(frozen=True)
class TokenFile:
    """A token file's content; ``ids(i)`` reads document i by two lookups in the list of ends."""

    part: int
    seq: int
    doc_ids: np.ndarray
    tokens: np.ndarray
    ends: EliasFano

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        magic, part, seq, docs, tokens, width = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(HEADER)
        doc_ids = np.frombuffer(data, "<i8", docs, at)
        ids = np.frombuffer(data, f"<u{width}", tokens, at + 8 * docs)
        return cls(part, seq, doc_ids, ids, EliasFano.from_bytes(docs, tokens, memoryview(data)[at + 8 * docs + width * tokens :]))

    def ids(self, i: int) -> np.ndarray:
        return self.tokens[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def file_bytes(part: int, seq: int, doc_ids: list[int], ids: list[bytes], width: int) -> bytes:
    """A file's bytes without the last newline; ``ids`` has each document's ids as bytes."""
    ends = np.cumsum([len(x) // width for x in ids], dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    head = struct.pack(HEADER, MAGIC, part, seq, len(doc_ids), total, width)
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), *ids, EliasFano.encode(ends, total).to_bytes()])


@lru_cache(maxsize=2)
def _vocabulary(tokenizer_json: str) -> Vocabulary:
    return Vocabulary(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", file_tokens: int = FILE_TOKENS) -> str:
    """Encode every text, append ``end_id``, and write token files in ascending id order to the new folder ``path``.

    Null and empty texts have the end id alone. Rows with equal ids stay side by
    side, in the order of their texts. Rows without an id can't be found again in
    the files and come first, under the smallest 64-bit number.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, part, seq, size = _vocabulary(shared.value), TaskContext.get().partitionId(), 0, 0
        doc_ids, ids = [], []

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_bytes(part, seq, doc_ids, ids, width)], pa.binary())], ["file"])

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.array([*vocabulary.encode(text), end_id], f"<u{width}").tobytes())
                size += len(ids[-1]) // width
                if size >= file_tokens:
                    yield full()
                    doc_ids, ids, size, seq = [], [], 0, seq + 1
        if doc_ids:
            yield full()

    rows = text_rows(docs, id_col, text_col)
    rows = rows.withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(-(2**63))))
    files = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document in the files: its file's place, its place in the file, and its ids' length and crc32.

    ``part, seq, place, doc_id, first`` (tokens before it in its file), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if len(content.as_buffer()) < struct.calcsize(HEADER):
                    continue  # the empty file of a task without rows
                file = TokenFile.from_bytes(content.as_buffer())
                ends = file.ends.all()
                first = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                crc = [zlib.crc32(file.tokens[a:b].astype("<u4").tobytes()) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, x)) for x in (file.part, file.seq)] + [pa.array(np.arange(n)), pa.array(file.doc_ids), pa.array(first), pa.array(ends - first), pa.array(crc, pa.int64())],
                    ["part", "seq", "place", "doc_id", "first", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "part long, seq long, place long, doc_id long, first long, n_tokens long, ids_crc32 long")


def document_offsets(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: offsets over all files, from rows of :func:`read_token_files`.

    Only file sizes are summed up in order, a row for each file of millions of tokens.
    """
    files = documents.groupBy("part", "seq").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "seq", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return documents.join(files, ["part", "seq"]).select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
