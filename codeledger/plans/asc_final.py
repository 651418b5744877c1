"""The ASC final table: which recent codes are ASC-approved, and when they were excluded.

The feed joins the ASC-approved rows of the recent quarterly lists to each
publisher's current ASC list; the merge upserts it into the stored final table
and publishes the result as a new complete version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.functions import recode_flag, run_date
from codeledger.operators.upsert import key_present, repeated_keys, upsert
from codeledger.plans import lists
from codeledger.plans.quarterly import year_lookback
from codeledger.schemas import ASC_FINAL_COLUMNS, ASC_FINAL_KEY, ASC_FINAL_UPDATE, INPUT_SCHEMAS
from codeledger.session import job_dir, run_dir
from codeledger.sources import sinks
from codeledger.sources.tables import CodeListTables, scan_table

FEED_AS_OF = dt.date(2025, 7, 15)
TARGET_SCHEMA = INPUT_SCHEMAS["asc_hcpcs_target"]


def current_asc_rows(asc_list: DataFrame, releases: DataFrame, as_of: dt.date) -> DataFrame:
    """ASC list rows of each publisher's releases with the latest publication date up to ``as_of``.

    Several deliveries published on that same latest date all count.
    """
    listed = asc_list.select("release_id").distinct().join(
        releases.select("release_id", "publisher_id", "published_on"), "release_id"
    )
    listed = listed.where(F.col("published_on") <= run_date(as_of))
    latest = listed.groupBy("publisher_id").agg(F.max("published_on").alias("published_on"))
    current = listed.join(latest, ["publisher_id", "published_on"]).select("release_id")
    return asc_list.join(current, "release_id", "left_semi")


def left_join_codes(spark: SparkSession, root: str, as_of: dt.date = FEED_AS_OF) -> DataFrame:
    """Every quarterly list row with the matching rows of its publisher's current ASC list."""
    tables = CodeListTables(spark, root)
    q = lists.list_columns(tables, ["release_id", "publisher_id", "hcpcs_code", "clndr_hcpcs_yr_num", "asc_grp", "asc_dt", "term_dt"])
    a = current_asc_rows(lists.build_asc_list(tables), tables.list_releases, as_of).select(
        "publisher_id",
        "hcpcs_code",
        F.col("release_id").alias("asc_release_id"),
        "hcpcs_asc_excluded",
        "hcpcs_asc_excluded_dt",
        "last_edit_date",
    )
    return q.join(a, ["publisher_id", "hcpcs_code"], "left").select(
        "release_id",
        "publisher_id",
        "hcpcs_code",
        "clndr_hcpcs_yr_num",
        "asc_grp",
        "asc_dt",
        "term_dt",
        "asc_release_id",
        "hcpcs_asc_excluded",
        "hcpcs_asc_excluded_dt",
        "last_edit_date",
    )


def asc_final_feed_of(tables: CodeListTables, as_of: dt.date = FEED_AS_OF, lookback: int = 6) -> DataFrame:
    """Distinct feed rows of the ASC final table, before any merge or repeated-key handling.

    Both join sides are reduced to distinct rows first: the approved quarterly
    rows to (publisher, code, start, end), the current ASC list to (publisher,
    code, exclusion date, last edit). That pre-aggregation collapses the many
    rows of a hot code before the join, and the joined pairs are then already
    distinct. A code both approved and excluded matches twice.
    """
    q = year_lookback(lists.listed_rows(tables).where(F.col("asc_grp") == "YY"), as_of, lookback)
    left = q.select(
        "publisher_id",
        "hcpcs_code",
        recode_flag(F.col("asc_grp")).alias("hcpc_grp1_ind"),
        F.col("asc_dt").alias("hcpc_grp1_eff_dt"),
        F.col("term_dt").alias("hcpc_grp1_end_dt"),
    ).distinct()
    right = (
        current_asc_rows(lists.build_asc_list(tables), tables.list_releases, as_of)
        .select(
            "publisher_id",
            "hcpcs_code",
            F.col("hcpcs_asc_excluded_dt").alias("hcpc_grp2_eff_dt"),
            F.col("last_edit_date").alias("hcpc_grp2_end_dt"),
        )
        .distinct()
    )
    return left.join(right, ["publisher_id", "hcpcs_code"], "left").select(
        "publisher_id",
        F.col("hcpcs_code").alias("hcpc_cd"),
        "hcpc_grp1_ind",
        "hcpc_grp1_eff_dt",
        "hcpc_grp1_end_dt",
        F.lit(None).cast("string").alias("hcpc_grp2_ind"),
        "hcpc_grp2_eff_dt",
        "hcpc_grp2_end_dt",
        F.lit(None).cast("string").alias("hcpc_grp3_ind"),
        F.lit(None).cast("date").alias("hcpc_grp3_eff_dt"),
        F.lit(None).cast("date").alias("hcpc_grp3_end_dt"),
    )


def asc_final_feed(spark: SparkSession, root: str) -> DataFrame:
    """The ASC final feed for the default run date and look-back."""
    return asc_final_feed_of(CodeListTables(spark, root))


def upsert_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Non-null keys that the ASC final feed holds more than once, with their number of rows."""
    return repeated_keys(asc_final_feed(spark, root), ASC_FINAL_KEY)


def sort_by_code(spark: SparkSession, root: str) -> DataFrame:
    """The ASC final feed ordered by code, nulls last."""
    return asc_final_feed(spark, root).orderBy(F.col("hcpc_cd").asc_nulls_last())


def merge_feed(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the ASC final table; repeated feed keys keep the latest group-2 dates."""
    return upsert(
        target,
        feed,
        ASC_FINAL_KEY,
        ASC_FINAL_UPDATE,
        order=[F.col("hcpc_grp2_eff_dt"), F.col("hcpc_grp2_end_dt")],
    ).select(*ASC_FINAL_COLUMNS)


def run_merge_asc_final(
    spark: SparkSession, root: str, base: str, as_of: dt.date = FEED_AS_OF, lookback: int = 6
) -> dict[str, str]:
    """Merge the feed into the newest published ASC final table at ``base`` and publish the result.

    The feed is checkpointed to the shared folder, so the report and the merge
    read the same rows and a lost executor does not rebuild the lists. Without
    a published version yet, the stored ``asc_hcpcs_target`` table is the
    starting target. Repeated non-null feed keys are written to their own
    table. The new target becomes visible at once when its write commits; a
    failed run leaves the previous version as the newest.
    """
    tables = CodeListTables(spark, root)
    # The feed feeds both the repeated-key report and the merge: compute it once.
    feed = asc_final_feed_of(tables, as_of, lookback).checkpoint()
    if sinks.latest_version(spark, f"{base}/table") is not None:
        target = sinks.read_published(spark, f"{base}/table", TARGET_SCHEMA)
    else:
        target = scan_table(spark, root, "asc_hcpcs_target", alias="t")
    repeats = sinks.publish(repeated_keys(feed, ASC_FINAL_KEY), f"{base}/repeated_keys")
    table = sinks.publish(merge_feed(target, feed), f"{base}/table")
    return {"table": table, "repeated_keys": repeats}


def merge_asc_final(spark: SparkSession, root: str) -> DataFrame:
    """Run the ASC final merge into a new table folder and return the published target."""
    base = run_dir(spark, "asc_final")
    run_merge_asc_final(spark, root, base)
    return sinks.read_published(spark, f"{base}/table", TARGET_SCHEMA)


def asc_final_rerun(spark: SparkSession, root: str) -> DataFrame:
    """What a second run of the merge adds again: feed rows with a null key part, which never match a stored row.

    ``copies`` counts the equal rows that the table then holds.
    """
    base = run_dir(spark, "asc_final_rerun")
    run_merge_asc_final(spark, root, base)
    once = sinks.read_published(spark, f"{base}/table", TARGET_SCHEMA)
    run_merge_asc_final(spark, root, base)
    twice = sinks.read_published(spark, f"{base}/table", TARGET_SCHEMA)
    # Rows with a full key may change their values but not their number, and null keys are only ever added.
    open_key = ~key_present(ASC_FINAL_KEY)
    both = once.where(open_key).withColumn("run", F.lit(1)).unionByName(twice.where(open_key).withColumn("run", F.lit(2)))
    copies = both.groupBy(*ASC_FINAL_COLUMNS).agg(F.count_if(F.col("run") == 1).alias("before"), F.count_if(F.col("run") == 2).alias("copies"))
    return copies.where(F.col("copies") > F.col("before")).select(*ASC_FINAL_COLUMNS, "copies")


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge into the stored ASC final table, publish the result at its lasting place, and read the newest complete version."""
    base = job_dir(spark, "asc_final_published", root)
    sinks.publish(merge_asc_final(spark, root), base)
    return sinks.read_published(spark, base, TARGET_SCHEMA)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored ASC final table unchanged, under an alias, with its declared types."""
    return scan_table(spark, root, "asc_hcpcs_target", alias="t").select("t.*")
