"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.session import run_dir

#: Rows of a record batch that are turned into Python objects at a time.
SLICE = 256


def slices(batches: Iterable[pa.RecordBatch | pa.Array], rows: int = SLICE) -> Iterator[pa.RecordBatch | pa.Array]:
    """Cut record batches or arrays into short ones, so that few texts are Python objects at any time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text alone, a null text as the empty one; no other column takes part."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def runs(texts: list[str], rows: int, chars: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of at most ``rows``, which end early once they have ``chars`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if len(run) == rows or size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str | Column) -> Column:
    """Whether a row is kept from training: the crc32 of its id as text, mod 5, is 0."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


#: With this, Spark removes the shuffle files of a query when it ends, not at some later time.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of a batch of rows that goes to a Python worker. Spark's own limit is a number of rows, which can be long texts; executor and worker both hold a batch.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHILE_STORING = {_CLEAN_UP: "true", _BATCH_BYTES: str(4 << 20)}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read again, so that later steps don't repeat its work.

    Its shuffle files are gone afterwards, so those of a long job's steps never lie on the disks together.
    """
    path, conf = run_dir(df.sparkSession, job), df.sparkSession.conf
    before = {key: conf.get(key, None) for key in _WHILE_STORING}
    try:
        for key, value in _WHILE_STORING.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of ids and short lists up to which a side of a join is broadcast, some 50 MB at most.
SMALL_SIDE = 500_000


def small_side(df: DataFrame, lists: str | None = None) -> DataFrame:
    """``df``, to be broadcast if it has few rows; else Spark joins it as any other. It is counted, so it should be cheap to read.

    Where a row's list can be long, ``lists`` names its column, and every entry counts as a row.
    """
    rows = df.agg(F.sum(F.size(lists) + 1)).first()[0] or 0 if lists else df.count()
    return F.broadcast(df) if rows <= SMALL_SIDE else df


def numbered(df: DataFrame, order: list[Column], job: str) -> DataFrame:
    """``df`` in the given order, written once, with ``at``: numbers that ascend in that order, without gaps inside a written partition.

    No task has to hold all rows with equal first keys: the order is dealt by ranges, and rows equal in all keys by chance.
    """
    placed = df.orderBy(*order, F.rand(7)).withColumn("at", F.monotonically_increasing_id())
    return stored(placed, job)
