"""Jobs over the quarterly code list.

``build_quarterly_list`` is the list builder itself (clean every accepted
release, write Parquet and CSV, list the rejected releases); the other jobs
profile, filter or project the list, or check its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.functions import (
    concat_text,
    effective_year,
    is_blank,
    packed_date,
    packed_date_text,
    recode_flag,
    run_date,
    strip_whitespace,
    text_length,
)
from codeledger.plans import lists
from codeledger.schemas import QUARTERLY_DATE_COLUMNS, QUARTERLY_DATE_LETTERS, QUARTERLY_LIST_SCHEMA
from codeledger.session import job_dir, run_dir
from codeledger.sources import sinks
from codeledger.sources.sheets import QUARTERLY, accepted_releases, rejected_releases
from codeledger.sources.tables import CodeListTables

LIST_COLUMNS = QUARTERLY_LIST_SCHEMA.fieldNames()


def quarterly_list(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned 47-column quarterly list of every accepted release (not written)."""
    return lists.build_quarterly_list(CodeListTables(spark, root))


def write_quarterly_list(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Build the quarterly list and write it as Parquet and CSV, with the rejected releases.

    The list is written once as Parquet; the CSV and the returned frame are
    derived from that written copy, so the cleaning runs a single time.
    """
    tables = CodeListTables(spark, root)
    parquet = sinks.publish(lists.build_quarterly_list(tables), f"{out}/parquet")
    written = spark.read.schema(QUARTERLY_LIST_SCHEMA).parquet(parquet)
    csv = sinks.publish(written, f"{out}/csv", fmt="csv")
    rejected = sinks.publish(rejected_releases(tables, QUARTERLY), f"{out}/rejected")
    return {"parquet": parquet, "csv": csv, "rejected": rejected}


def build_quarterly_list(spark: SparkSession, root: str) -> DataFrame:
    """Run the quarterly list job into a new output folder and return the written list."""
    paths = write_quarterly_list(spark, root, run_dir(spark, "quarterly_list"))
    return spark.read.schema(QUARTERLY_LIST_SCHEMA).parquet(paths["parquet"])


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarterly list as a new Parquet version of one table and read the newest back.

    Earlier versions are replaced for readers but never deleted, so a reader of
    an older version is never cut off.
    """
    base = job_dir(spark, "quarterly_list_parquet", root)
    sinks.publish(quarterly_list(spark, root), base)
    return sinks.read_published(spark, base, QUARTERLY_LIST_SCHEMA)


def profile_term_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rows per release and text form of the termination date, missing counted as ``nan--``."""
    rows = lists.quarterly_rows(CodeListTables(spark, root))
    return (
        rows.groupBy("release_id", packed_date_text(F.col("term_dt"), missing="nan--").alias("term_dt_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("release_id", F.col("row_count").desc(), "term_dt_text")
    )


def transform_columns(spark: SparkSession, root: str) -> DataFrame:
    """The added, action and termination date cells of every data row as dashed text."""
    rows = lists.quarterly_rows(CodeListTables(spark, root))
    return rows.select(
        "release_id",
        "sheet_row",
        *[packed_date_text(F.col(c), missing="nan--").alias(f"{c}_text") for c in ("add_dt", "act_eff_dt", "term_dt")],
    )


def typed_columns(spark: SparkSession, root: str) -> DataFrame:
    """The five packed date columns of every data row read as dates."""
    rows = lists.quarterly_rows(CodeListTables(spark, root))
    return rows.select("release_id", "sheet_row", *[packed_date(F.col(c)).alias(c) for c in QUARTERLY_DATE_COLUMNS])


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted release, its data rows before and after removing rows equal in all columns."""
    tables = CodeListTables(spark, root)
    rows_in = lists.quarterly_rows(tables).groupBy("release_id").agg(F.count(F.lit(1)).alias("rows_in"))
    distinct = (
        lists.list_columns(tables, ["release_id"]).groupBy("release_id").agg(F.count(F.lit(1)).alias("rows_distinct"))
    )
    accepted = accepted_releases(tables, QUARTERLY).select("release_id")  # some have no data rows at all
    counts = accepted.join(rows_in, "release_id", "left").join(distinct, "release_id", "left")
    return counts.na.fill(0, ["rows_in", "rows_distinct"])


def filter_code_length(spark: SparkSession, root: str) -> DataFrame:
    """List rows whose stripped code has exactly five characters."""
    return quarterly_list(spark, root).where(F.char_length("hcpcs_code") == 5)


def filter_group_flag(spark: SparkSession, root: str) -> DataFrame:
    """List rows flagged ASC-approved (``YY`` exactly)."""
    return quarterly_list(spark, root).where(F.col("asc_grp") == "YY")


def year_lookback(df: DataFrame, as_of: dt.date, lookback: int = 6) -> DataFrame:
    """Rows whose stamped year is at least the run year minus ``lookback``; later years stay."""
    return df.where(F.col("clndr_hcpcs_yr_num").cast("int") >= F.year(run_date(as_of)) - lookback)


def effective_year_rows(df: DataFrame, as_of: dt.date, rollover_month: int = 8) -> DataFrame:
    """Rows whose stamped year is the effective year of the run date."""
    return df.where(F.col("clndr_hcpcs_yr_num").cast("int") == effective_year(run_date(as_of), rollover_month))


def filter_year_lookback(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 7, 15)) -> DataFrame:
    """List rows of the last seven calendar years before the run date, and any later year."""
    return year_lookback(quarterly_list(spark, root), as_of)


def filter_effective_year(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 8, 1)) -> DataFrame:
    """List rows of the effective year, which rolls to next year from August."""
    return effective_year_rows(quarterly_list(spark, root), as_of)


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """The list projected to the code dimension's columns under their new names."""
    columns = ["publisher_id", "hcpcs_code", "clndr_hcpcs_yr_num", "short_description", "asc_dt", "term_dt", "add_dt", "act_eff_dt"]
    return lists.list_columns(CodeListTables(spark, root), columns).select(
        "publisher_id",
        "hcpcs_code",
        "clndr_hcpcs_yr_num",
        F.col("short_description").alias("hcpcs_description"),
        F.col("asc_dt").alias("hcpcs_group_begin_dt"),
        F.col("term_dt").alias("hcpcs_group_end_dt"),
        F.col("add_dt").alias("added_to_file_date"),
        "act_eff_dt",
    )


def select_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct code, year, description and flag combinations per publisher."""
    return (
        lists.listed_rows(CodeListTables(spark, root))
        .select("publisher_id", "hcpcs_code", "clndr_hcpcs_yr_num", "short_description", "asc_grp")
        .distinct()
    )


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """List rows per publisher and action code, most frequent first; null codes are not counted."""
    return (
        lists.list_columns(CodeListTables(spark, root), ["publisher_id", "action_cd"])
        .where(F.col("action_cd").isNotNull())
        .groupBy("publisher_id", "action_cd")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("publisher_id", F.col("row_count").desc(), "action_cd")
    )


def text_length_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct long description with its length in code points."""
    d = lists.listed_rows(CodeListTables(spark, root)).select("long_description").where(F.col("long_description").isNotNull()).distinct()
    return d.select("long_description", text_length(F.col("long_description")).cast("int").alias("n_chars"))


def concat_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct code and short description joined into one label; a missing part gives none."""
    d = lists.listed_rows(CodeListTables(spark, root)).select("hcpcs_code", "short_description").distinct()
    return d.select(
        "hcpcs_code", "short_description", concat_text(F.col("hcpcs_code"), F.lit(" "), F.col("short_description")).alias("label")
    )


def to_integer(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stamped year text read as an integer; bad text is an error."""
    d = lists.listed_rows(CodeListTables(spark, root)).select("clndr_hcpcs_yr_num").distinct()
    return d.select("clndr_hcpcs_yr_num", F.col("clndr_hcpcs_yr_num").cast("int").alias("year_int"))


def bad_row_rules(rows: DataFrame) -> DataFrame:
    """One row per data row and failed rule: missing or malformed code, bad date, bad flag."""
    code = F.col("hcpcs_code")
    stripped = strip_whitespace(code)
    checks = [
        F.struct(
            F.lit("code_missing").alias("rule_name"),
            F.lit("A").alias("rule_column"),
            code.alias("cell_value"),
            is_blank(code).alias("failed"),
        ),
        F.struct(
            F.lit("code_length").alias("rule_name"),
            F.lit("A").alias("rule_column"),
            code.alias("cell_value"),
            (~is_blank(code) & (F.char_length(stripped) != 5)).alias("failed"),
        ),
    ]
    for name, letter in QUARTERLY_DATE_LETTERS.items():
        c = F.col(name)
        checks.append(
            F.struct(
                F.lit("bad_date").alias("rule_name"),
                F.lit(letter).alias("rule_column"),
                c.alias("cell_value"),
                (c.isNotNull() & packed_date(c).isNull()).alias("failed"),
            )
        )
    flag = F.col("asc_grp")
    checks.append(
        F.struct(
            F.lit("bad_flag").alias("rule_name"),
            F.lit("AF").alias("rule_column"),
            flag.alias("cell_value"),
            (flag.isNotNull() & ~flag.isin("YY", "NN")).alias("failed"),
        )
    )
    return (
        rows.select("release_id", "sheet_row", F.inline(F.array(*checks)))
        .where("failed")
        .drop("failed")
    )


def quarantine_bad_quarterly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flag data rows with missing or malformed codes, dates or flags, and write them to their own table."""
    bad = bad_row_rules(lists.quarterly_rows(CodeListTables(spark, root)))
    base = run_dir(spark, "quarantine")
    path = sinks.publish(bad, base)
    return spark.read.parquet(path)
