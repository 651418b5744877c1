"""Reading the stored input tables with their declared schemas.

Every table is a Parquet dataset ``<root>/<name>.parquet``. Declaring the schema
skips inference, and column pruning and filter pushdown reach the scan because
the jobs only ever select and filter these frames declaratively.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.schemas import INPUT_SCHEMAS
from codeledger.session import prepare_session


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str, alias: str | None = None) -> DataFrame:
    """Read a stored table unchanged, repeated rows included, optionally under an alias."""
    df = read_table(spark, root, name)
    return df.alias(alias) if alias else df


RELEASE_KEYED = {"list_releases", "sheet_layouts", "asc_sheet_rows", "anweb_sheet_rows", "load_runs"}


class CodeListTables:
    """The input tables of one data folder, read lazily with declared schemas.

    With ``releases``, a DataFrame that is cheap to read again, every
    release-keyed table is limited to its ``release_id``s. Their smallest and
    largest reach the Parquet scan as a literal range, so an incremental load of
    new releases skips the row groups of older ones; a semi-join does the rest.
    """

    def __init__(self, spark: SparkSession, root: str, releases: DataFrame | None = None):
        self.spark = prepare_session(spark)
        self.root = root.rstrip("/")
        self.releases = None if releases is None else releases.select("release_id").distinct()
        if releases is not None:
            self.first, self.last = releases.agg(F.min("release_id"), F.max("release_id")).first()

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if self.releases is None or name not in RELEASE_KEYED:
            return df
        in_range = F.col("release_id").between(F.lit(self.first).cast("long"), F.lit(self.last).cast("long"))
        return df.where(in_range).join(self.releases, "release_id", "left_semi")

    @property
    def list_releases(self) -> DataFrame:
        return self.table("list_releases")

    @property
    def sheet_layouts(self) -> DataFrame:
        return self.table("sheet_layouts")

    @property
    def asc_sheet_rows(self) -> DataFrame:
        return self.table("asc_sheet_rows")

    @property
    def anweb_sheet_rows(self) -> DataFrame:
        return self.table("anweb_sheet_rows")

    @property
    def hcpcs_codes(self) -> DataFrame:
        return self.table("hcpcs_codes")

    @property
    def asc_hcpcs_target(self) -> DataFrame:
        return self.table("asc_hcpcs_target")

    @property
    def code_dim_main(self) -> DataFrame:
        return self.table("code_dim_main")

    @property
    def code_dim_mirror(self) -> DataFrame:
        return self.table("code_dim_mirror")

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @cached_property
    def paths(self) -> dict[str, str]:
        return {name: f"{self.root}/{name}.parquet" for name in INPUT_SCHEMAS}
