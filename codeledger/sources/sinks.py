"""Writing tables as Parquet and CSV, and publishing complete versions.

Outputs are never overwritten in place. Overwriting a path that the same plan
reads deletes its files before they are read, and a failed overwrite leaves
nothing behind. Instead every write goes to a new version folder below the
table's base path; Spark marks a folder complete with ``_SUCCESS`` at job
commit, and readers take the newest complete version. A reader that already
holds a version keeps reading it, because nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options that keep text exactly: quotes are doubled rather than
# backslash-escaped, surrounding spaces are kept, and values may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}
_SUCCESS = "_SUCCESS"


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row and no index column to a new path."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_path(base: str) -> str:
    """A fresh version folder name; names sort by creation time."""
    return f"{base.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new complete version of the table at ``base``.

    The version becomes visible to :func:`read_published` only once Spark has
    committed every task and written ``_SUCCESS``; a failed write leaves the
    previous version as the newest complete one.
    """
    path = new_version_path(base)
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)
    return path


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Complete version folders of ``base``, oldest first."""
    root, fs = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        p = status.getPath()
        name = p.getName()
        if name.startswith("v") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, _SUCCESS)):
            out.append(p.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = complete_versions(spark, base)
    return versions[-1] if versions else None


def read_published(spark: SparkSession, base: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read the newest complete version of the table at ``base``."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version below {base}")
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)
