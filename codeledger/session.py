"""Spark session settings and the shared folder that jobs write into.

Jobs that must survive lost executors write their intermediate and final
tables below the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime partition coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and UTC dates.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Wide list rows (49 columns) make constraint inference explode during
    # planning; the jobs state their filters explicitly instead.
    "spark.sql.constraintPropagation.enabled": "false",
}


# Runtime settings applied to any session the jobs run in, including one made
# elsewhere: without them planning the wide list plans can exhaust the heap.
RUNTIME_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "codeledger") -> SparkSession:
    """A local session with the job settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. A local session without it gets a new folder
    under the system temporary directory; a cluster session without it is an error,
    because a machine-local folder is not visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="codeledger-"))
        path = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/codeledger/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting output folder of ``job`` on the tables below ``source``: each run publishes a new version there."""
    return f"{shared_dir(spark)}/codeledger/{job}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
