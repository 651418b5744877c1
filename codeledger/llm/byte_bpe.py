"""Byte-level BPE encoding and decoding with the ranks of a local vocabulary file."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from codeledger.llm.pretokens import SPLIT_PATTERN, long_pieces
from codeledger.llm.texts import slices, text_rows


@lru_cache(maxsize=2)
def encoding(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once in each Python worker."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(enc: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a whole text. Long texts go in pieces that end at safe boundaries, with equal ids."""
    ids: list[int] = []
    for piece in long_pieces(text):
        ids += enc.encode_ordinary(piece)
    return ids


def _ranks(docs: DataFrame, rank_file: str):
    """The rank file for the executors: a vocabulary of fixed size, about a megabyte."""
    with open(rank_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids``: the ids of every whole text, special strings as ordinary text.

    Null and empty texts have no ids. Repeated rows and null ids give a row each;
    other columns are left out.
    """
    ranks = _ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        for part in slices(batches):
            ids = pa.array([encode_text(enc, text) for text in part.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["id", "token_ids"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``doc_id, bytes``: the raw bytes that the ids stand for, also where they are no valid text."""
    ranks = _ranks(tokens, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        for part in slices(batches):
            found = pa.array([enc.decode_bytes(ids or []) for ids in part.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["id", "bytes"])

    rows = tokens.selectExpr(f"`{id_col}` AS id", f"`{ids_col}` AS token_ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bytes binary").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass, and return digests of both.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes); hex, lower case. The ids themselves
    never leave the worker, so nothing larger than a digest is moved.
    """
    ranks = _ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        decimal = [str(i) for i in range(enc.n_vocab)]
        for part in slices(batches):
            counts, sums, decoded = [], [], []
            for text in part.column(1).to_pylist():
                ids = encode_text(enc, text)
                counts.append(len(ids))
                sums.append(hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
                decoded.append(hashlib.sha256(enc.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(decoded, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = text_rows(docs, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
