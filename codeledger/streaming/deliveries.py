"""Structured Streaming jobs over the delivery log.

Deliveries (rows of ``list_releases``) arrive as Parquet files in an inbox
folder, in ``received_at`` order. Each job reads the inbox as a stream, keeps
its progress in a checkpoint folder, and writes every micro-batch into a
folder named by the batch id, inside a fresh attempt folder that is complete
once ``_SUCCESS`` exists. A batch replayed after a stop finds its complete
attempt and writes nothing again; a half-written attempt is ignored by
readers. So a restart from the same checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from codeledger.functions import month_start
from codeledger.plans import lists
from codeledger.schemas import ASC_LIST_SCHEMA, INPUT_SCHEMAS, QUARTERLY_LIST_SCHEMA
from codeledger.sources.sheets import ASC, QUARTERLY
from codeledger.sources.tables import CodeListTables

DELIVERY_SCHEMA = INPUT_SCHEMAS["list_releases"]
TAKEN_SCHEMA = StructType([DELIVERY_SCHEMA["file_path"], DELIVERY_SCHEMA["release_id"], StructField("batch", LongType())])


def delivery_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """The inbox of delivery files as a stream, one or more files per micro-batch."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt below a batch folder, if any."""
    jvm, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(st.getPath().toString())
    return sorted(done)[0] if done else None


def write_batch(spark: SparkSession, df: DataFrame, base: str, batch_id: int) -> str:
    """Write one micro-batch's rows once: a replayed batch with a complete attempt is skipped."""
    folder = batch_folder(base, batch_id)
    existing = complete_attempt(spark, folder)
    if existing is not None:
        return existing
    path = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, base: str) -> list[str]:
    """The complete attempt of every written batch, in batch order."""
    jvm, p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        if st.isDirectory() and st.getPath().getName().startswith("batch="):
            attempt = complete_attempt(spark, st.getPath().toString())
            if attempt is not None:
                out.append(attempt)
    return out


def read_batches(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All rows appended so far: the union of every batch's complete attempt."""
    paths = committed_batches(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_delivery_counts(spark: SparkSession, inbox: str, out: str, checkpoint: str) -> None:
    """Keep running counts of deliveries per publisher, list kind and publication month.

    A streaming aggregation in complete mode: its state lives in the checkpoint,
    nothing is dropped for lateness (there is no watermark; the state holds one
    row per publisher, kind and month), and each batch's full table is written
    as that batch's version.
    """
    counts = (
        delivery_stream(spark, inbox)
        .groupBy("publisher_id", "list_kind", month_start(F.col("published_on")).alias("pub_month"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )

    def publish_counts(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch, out, batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_counts)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


COUNTS_SCHEMA = StructType(
    [
        StructField("publisher_id", LongType()),
        StructField("list_kind", StringType()),
        StructField("pub_month", DateType()),
        StructField("deliveries", LongType()),
    ]
)


def delivery_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest running counts written by :func:`run_delivery_counts`."""
    paths = committed_batches(spark, out)
    if not paths:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(paths[-1])


def first_deliveries(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Deliveries of a batch whose file was not delivered before, one per file.

    Within the batch the first by ``received_at``, then lowest ``release_id``,
    wins; files already loaded by an earlier batch are skipped.
    """
    order = Window.partitionBy("file_path").orderBy("received_at", "release_id")
    firsts = batch.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")
    return firsts.join(seen.select("file_path"), "file_path", "left_anti")


def taken_files(spark: SparkSession, out: str) -> DataFrame:
    """Every file that a loader writing below ``out`` has taken, with the batch that took it."""
    _, p, fs = _fs(spark, f"{out}/taken")
    fs.mkdirs(p)
    return spark.read.schema(TAKEN_SCHEMA).parquet(f"{out}/taken")


def _run_list_loader(
    spark: SparkSession,
    root: str,
    inbox: str,
    out: str,
    checkpoint: str,
    kind: str,
) -> None:
    """Load every delivered file of ``kind`` once, whatever stops and restarts happen.

    What a batch takes depends on its own deliveries and on what earlier batches
    took, never on what a stopped run of the same batch left behind. A replay
    therefore comes to the same choice, notes it again (a repeated note changes
    nothing), and writes the rows unless they are complete.
    """
    builder = lists.build_asc_list if kind == ASC else lists.build_quarterly_list

    def load(batch: DataFrame, batch_id: int) -> None:
        earlier = taken_files(spark, out).where(F.col("batch") < batch_id)
        new = first_deliveries(batch.where(F.col("list_kind") == kind), earlier)
        new.select("file_path", "release_id", F.lit(batch_id).cast("long").alias("batch")).write.mode("append").parquet(f"{out}/taken")
        taken = taken_files(spark, out).where(F.col("batch") == batch_id)
        write_batch(spark, builder(CodeListTables(spark, root, releases=taken)), f"{out}/rows", batch_id)

    query = (
        delivery_stream(spark, inbox)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_asc_list_stream(spark: SparkSession, root: str, inbox: str, out: str, checkpoint: str) -> None:
    """Build the ASC list incrementally, once per delivered file, from the delivery stream."""
    _run_list_loader(spark, root, inbox, out, checkpoint, ASC)


def run_quarterly_loader(spark: SparkSession, root: str, inbox: str, out: str, checkpoint: str) -> None:
    """Append each first quarterly delivery's cleaned list rows as it arrives."""
    _run_list_loader(spark, root, inbox, out, checkpoint, QUARTERLY)


def loaded_rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Every list row appended so far by a loader writing below ``out``."""
    schema = ASC_LIST_SCHEMA if kind == ASC else QUARTERLY_LIST_SCHEMA
    return read_batches(spark, f"{out}/rows", schema)
