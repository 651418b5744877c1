"""Jobs over the ASC list of approved and excluded codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.plans import lists
from codeledger.schemas import ASC_LIST_COLUMNS, ASC_LIST_SCHEMA
from codeledger.session import job_dir, run_dir
from codeledger.sources import sinks
from codeledger.sources.sheets import ASC, ASC_ROLES, accepted_releases, rejected_releases
from codeledger.sources.tables import CodeListTables


def asc_list(spark: SparkSession, root: str) -> DataFrame:
    """The stamped ASC list of every accepted release (not written)."""
    return lists.build_asc_list(CodeListTables(spark, root))


def write_asc_list(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Build the ASC list and write it as Parquet and CSV, with the rejected releases."""
    tables = CodeListTables(spark, root)
    parquet = sinks.publish(lists.build_asc_list(tables), f"{out}/parquet")
    written = spark.read.schema(ASC_LIST_SCHEMA).parquet(parquet)
    csv = sinks.publish(written, f"{out}/csv", fmt="csv")
    rejected = sinks.publish(rejected_releases(tables, ASC), f"{out}/rejected")
    return {"parquet": parquet, "csv": csv, "rejected": rejected}


def build_asc_list(spark: SparkSession, root: str) -> DataFrame:
    """Run the ASC list job into a new output folder and return the written list."""
    paths = write_asc_list(spark, root, run_dir(spark, "asc_list"))
    return spark.read.schema(ASC_LIST_SCHEMA).parquet(paths["parquet"])


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the ASC list as a new CSV version with a header and read the newest version back."""
    base = job_dir(spark, "asc_list_csv", root)
    sinks.publish(asc_list(spark, root), base, fmt="csv")
    return sinks.read_published(spark, base, ASC_LIST_SCHEMA, fmt="csv")


def stamp_columns(spark: SparkSession, root: str) -> DataFrame:
    """The constant flag, validity and audit stamps of each accepted ASC release and sheet role."""
    rel = accepted_releases(CodeListTables(spark, root), ASC).select("release_id", "published_on")
    roles = F.array(*[F.lit(r) for r in ASC_ROLES])
    stamps = lists.asc_stamps(F.col("sheet_role"), F.col("published_on"))
    return rel.select("release_id", "published_on", F.explode(roles).alias("sheet_role")).select(
        "release_id", "sheet_role", *[stamps[c].alias(c) for c in ASC_LIST_COLUMNS[2:]]
    )
