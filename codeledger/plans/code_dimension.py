"""The code dimension: the effective year's codes merged into both stored copies.

Also holds the version ranking of published codes and the jobs that compare
or combine the two copies of the dimension.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.functions import audit_user, effective_year, recode_flag, run_date
from codeledger.operators.changes import check_changes, version_changes
from codeledger.operators.upsert import insert_select, keep_one_per_key, key_present, repeated_keys, upsert
from codeledger.operators.versions import latest_versions, rank_versions, rerank
from codeledger.plans import lists
from codeledger.plans.quarterly import effective_year_rows
from codeledger.plans.releases import content_fingerprint
from codeledger.schemas import CODE_DIM_COLUMNS, CODE_DIM_KEY, CODE_DIM_UPDATE, CODE_DIM_USER_PREFIX, INPUT_SCHEMAS
from codeledger.session import job_dir, run_dir
from codeledger.sources import sinks
from codeledger.sources.sheets import QUARTERLY, accepted_releases
from codeledger.sources.tables import CodeListTables

FEED_AS_OF = dt.date(2025, 7, 31)
FEED_USER = "etl"
DIM_SCHEMA = INPUT_SCHEMAS["code_dim_main"]
TARGETS = ("main", "mirror")

VERSION_COLUMNS = [
    "publisher_id",
    "hcpcs_code",
    "clndr_hcpcs_yr_num",
    "short_description",
    "hcpcs_group",
    "asc_dt",
    "term_dt",
    "add_dt",
    "act_eff_dt",
]


def code_versions(quarterly: DataFrame) -> DataFrame:
    """Distinct published versions of each code, with the ASC flag recoded."""
    return quarterly.select(
        "publisher_id",
        "hcpcs_code",
        "clndr_hcpcs_yr_num",
        "short_description",
        recode_flag(F.col("asc_grp")).alias("hcpcs_group"),
        "asc_dt",
        "term_dt",
        "add_dt",
        "act_eff_dt",
    ).distinct()


def ranked_versions(tables: CodeListTables) -> DataFrame:
    """Every code version ranked within its publisher and code, newest year and action date first."""
    return rank_versions(
        code_versions(lists.listed_rows(tables)),
        ["publisher_id", "hcpcs_code"],
        ["clndr_hcpcs_yr_num", "act_eff_dt"],
    )


def rank_code_versions(spark: SparkSession, root: str) -> DataFrame:
    """All code versions with their rank, newest first, ties sharing a rank."""
    return ranked_versions(CodeListTables(spark, root))


def rerank_versions(spark: SparkSession, root: str) -> DataFrame:
    """The ranked versions ranked again by their first rank."""
    return rerank(ranked_versions(CodeListTables(spark, root)), ["publisher_id", "hcpcs_code"], "version_rank")


def latest_code_versions(spark: SparkSession, root: str) -> DataFrame:
    """Only each code's newest version or tied versions."""
    return latest_versions(ranked_versions(CodeListTables(spark, root)))


def code_dimension_feed_of(
    tables: CodeListTables,
    as_of: dt.date = FEED_AS_OF,
    user: str | None = FEED_USER,
    rollover_month: int = 8,
) -> DataFrame:
    """Feed rows of the code dimension for the effective year, repeats kept.

    Versions are distinct while they still carry the year and action date;
    dropping those afterwards keeps the repeats, one per version.
    """
    q = effective_year_rows(lists.listed_rows(tables), as_of, rollover_month)
    return feed_columns(code_versions(q), as_of, user)


def feed_columns(versions: DataFrame, as_of: dt.date | Column = FEED_AS_OF, user: str | None = FEED_USER, *more: str) -> DataFrame:
    """Code versions under the feed's column names, with its audit stamps and ``more`` columns as they are."""
    return versions.select(
        "publisher_id",
        "hcpcs_code",
        F.col("short_description").alias("hcpcs_description"),
        "hcpcs_group",
        F.col("asc_dt").alias("hcpcs_group_begin_dt"),
        F.col("term_dt").alias("hcpcs_group_end_dt"),
        F.col("add_dt").alias("added_to_file_date"),
        run_date(as_of).alias("last_edit_date"),
        audit_user(CODE_DIM_USER_PREFIX, user).alias("user_id"),
        *more,
    )


def code_dimension_feed(spark: SparkSession, root: str) -> DataFrame:
    """The code dimension feed for the default run date and user."""
    return code_dimension_feed_of(CodeListTables(spark, root))


def code_dimension_latest_only(spark: SparkSession, root: str) -> DataFrame:
    """The feed with only each code's newest version, so that a code isn't merged twice under one key.

    A version without an action date counts as the newest; tied versions all
    stay. Keys that these still share are published beside the result.
    """
    tables = CodeListTables(spark, root)
    versions = code_versions(effective_year_rows(lists.listed_rows(tables), FEED_AS_OF, 8))
    age = F.struct(F.col("act_eff_dt").isNull().alias("open"), F.col("act_eff_dt").alias("date"))
    newest = versions.groupBy(F.col("publisher_id").alias("_publisher"), F.col("hcpcs_code").alias("_code")).agg(F.max(age).alias("_newest"))
    same_code = (F.col("publisher_id") == F.col("_publisher")) & F.col("hcpcs_code").eqNullSafe(F.col("_code"))
    kept = feed_columns(versions.join(newest, same_code & age.eqNullSafe(F.col("_newest")), "left_semi")).distinct()
    sinks.publish(repeated_keys(kept, CODE_DIM_KEY), job_dir(spark, "latest_only_repeated_keys", root))
    return kept


def stale_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys in each copy of the dimension that the current feed lacks: replaced under another key, or the code is gone."""
    tables = CodeListTables(spark, root)
    key = ["publisher_id", "hcpcs_code", "hcpcs_description", "hcpcs_group_begin_dt", "added_to_file_date"]
    copies = tables.code_dim_main.select(F.lit("main").alias("target"), *key).unionByName(tables.code_dim_mirror.select(F.lit("mirror").alias("target"), *key))
    held = copies.groupBy("target", *key).agg(F.count(F.lit(1)).alias("n_rows"))
    feed = code_dimension_feed(spark, root).select(*[F.col(c).alias(f"feed_{c}") for c in key]).distinct()

    def same(columns: list[str]) -> Column:
        return reduce(and_, [F.col(c).eqNullSafe(F.col(f"feed_{c}")) for c in columns])

    codes = feed.select("feed_publisher_id", "feed_hcpcs_code", F.lit("replaced").alias("found")).distinct()
    stale = held.join(feed, same(key), "left_anti").join(codes, same(key[:2]), "left")
    return stale.select("target", *key, "n_rows", F.coalesce("found", F.lit("code_gone")).alias("reason"))


def sort_by_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """The code dimension feed ordered by its second, then its first output column."""
    feed = code_dimension_feed(spark, root)
    return feed.orderBy(*[F.col(feed.columns[i - 1]).asc_nulls_last() for i in (3, 2)])


def merge_into_dimension(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert feed rows into one copy; repeated feed keys keep group ``Y``, then the latest end."""
    return upsert(
        target,
        feed,
        CODE_DIM_KEY,
        CODE_DIM_UPDATE,
        order=[F.col("hcpcs_group"), F.col("hcpcs_group_end_dt")],
    ).select(*CODE_DIM_COLUMNS)


def run_merge_code_dimension(
    spark: SparkSession,
    root: str,
    base: str,
    as_of: dt.date = FEED_AS_OF,
    user: str | None = FEED_USER,
) -> dict[str, str]:
    """Merge the feed into both copies, each published on its own below ``base``.

    The feed is computed once and checkpointed to the shared folder, so both
    merges read the same rows and a lost executor does not recompute the lists.
    """
    tables = CodeListTables(spark, root)
    feed = code_dimension_feed_of(tables, as_of, user).checkpoint()
    out = {"repeated_keys": sinks.publish(repeated_keys(feed, CODE_DIM_KEY), f"{base}/repeated_keys")}
    for name in TARGETS:
        table_base = f"{base}/{name}"
        if sinks.latest_version(spark, table_base) is not None:
            target = sinks.read_published(spark, table_base, DIM_SCHEMA)
        else:
            target = tables.table(f"code_dim_{name}")
        out[name] = sinks.publish(merge_into_dimension(target, feed), table_base)
    return out


def merge_code_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Run the code dimension merge and return both new copies, marked by target."""
    base = run_dir(spark, "code_dimension")
    run_merge_code_dimension(spark, root, base)
    parts = [
        sinks.read_published(spark, f"{base}/{name}", DIM_SCHEMA).select(F.lit(name).alias("target"), "*")
        for name in TARGETS
    ]
    return parts[0].unionByName(parts[1])


def published_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the code dimension merge changes in each copy, for followers that don't want to load it all again.

    The changes are published as a table of their own once they are known to lead from the old to the new version.
    """
    tables, base = CodeListTables(spark, root), run_dir(spark, "code_dimension")
    run_merge_code_dimension(spark, root, base)
    found = []
    for name in TARGETS:
        old, new = tables.table(f"code_dim_{name}"), sinks.read_published(spark, f"{base}/{name}", DIM_SCHEMA)
        changes = version_changes(old, new).checkpoint()
        check_changes(old, new, changes)
        found.append(changes.select(F.lit(name).alias("target"), *CODE_DIM_COLUMNS, "copies_change"))
    changes = found[0].unionByName(found[1])
    return spark.read.schema(changes.schema).parquet(sinks.publish(changes, job_dir(spark, "code_dimension_changes", root)))


def backfilled_dimension(tables: CodeListTables, user: str | None = FEED_USER, rollover_month: int = 8) -> DataFrame:
    """The code dimension as it is after a merge on every past publication date of each publisher, from an empty table on.

    The merges aren't run one by one. A run's feed has the versions of its effective year
    that were published up to its date, so it holds all that the year's earlier runs held.
    A key without nulls ends up as the last run that held it left it, which one
    aggregation finds. Rows with a null in the key never match, so each stays once
    for every run that held it.
    """
    releases = accepted_releases(tables, QUARTERLY).select("release_id", "publisher_id", "published_on")
    year = effective_year(F.col("published_on"), rollover_month).cast("int").alias("run_year")
    runs = releases.groupBy("publisher_id", year).agg(F.collect_set("published_on").alias("runs"))  # a year's days at most
    published = lists.listed_rows(tables).join(releases.select("release_id", "published_on"), "release_id")
    version = ["publisher_id", "hcpcs_code", "clndr_hcpcs_yr_num", "short_description", recode_flag(F.col("asc_grp")).alias("hcpcs_group"), "asc_dt", "term_dt", "add_dt", "act_eff_dt"]
    versions = published.groupBy(*version).agg(F.min("published_on").alias("first")).withColumn("run_year", F.col("clndr_hcpcs_yr_num").cast("int"))
    held = versions.join(runs, ["publisher_id", "run_year"]).withColumn("runs", F.filter("runs", lambda run: run >= F.col("first"))).where(F.size("runs") > 0)
    held = feed_columns(held, run_date(F.array_max("runs")), user, "runs").checkpoint()
    keyed = keep_one_per_key(held.where(key_present(CODE_DIM_KEY)).drop("runs"), CODE_DIM_KEY, [F.col(c) for c in ("last_edit_date", "hcpcs_group", "hcpcs_group_end_dt")])
    repeated = held.where(~key_present(CODE_DIM_KEY)).withColumn("last_edit_date", F.explode("runs")).drop("runs")
    return keyed.unionByName(repeated).select(*CODE_DIM_COLUMNS)


def backfill_code_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the code dimension from all past publication dates and publish it as a complete version.

    A stopped backfill leaves the version before it in place, and running it again gives the same table.
    """
    base = job_dir(spark, "code_dimension_backfill", root)
    sinks.publish(backfilled_dimension(CodeListTables(spark, root)), base)
    return sinks.read_published(spark, base, DIM_SCHEMA)


def upsert_many_targets(spark: SparkSession, root: str) -> DataFrame:
    """One feed merged into several targets, each on its own and published on its own."""
    return merge_code_dimension(spark, root)


def insert_select_query(spark: SparkSession, root: str) -> DataFrame:
    """The main copy with the feed appended by column position, without any key check."""
    tables = CodeListTables(spark, root)
    return insert_select(tables.code_dim_main, code_dimension_feed_of(tables))


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Bring the mirror copy up to date from the main copy by key, and publish the new mirror."""
    tables = CodeListTables(spark, root)
    merged = upsert(
        tables.code_dim_mirror,
        tables.code_dim_main,
        CODE_DIM_KEY,
        CODE_DIM_UPDATE,
        order=[F.col("last_edit_date"), F.col("user_id")],
    ).select(*CODE_DIM_COLUMNS)
    base = run_dir(spark, "code_dim_mirror")
    sinks.publish(merged, base)
    return sinks.read_published(spark, base, DIM_SCHEMA)


def union_dimension_copies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of both copies, with whether each row exists in each copy."""
    tables = CodeListTables(spark, root)
    stacked = tables.code_dim_main.withColumns({"_main": F.lit(True), "_mirror": F.lit(False)}).unionByName(
        tables.code_dim_mirror.withColumns({"_main": F.lit(False), "_mirror": F.lit(True)})
    )
    return stacked.groupBy(*CODE_DIM_COLUMNS).agg(
        F.bool_or("_main").alias("in_main"), F.bool_or("_mirror").alias("in_mirror")
    )


def dimension_copy_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys, null equal to null, on which the two copies hold different counts or values.

    Each copy's set of distinct update values per key is compared through an
    order-independent fingerprint, so no key's rows are gathered in one place.
    """
    tables = CodeListTables(spark, root)
    key = CODE_DIM_KEY
    values = CODE_DIM_UPDATE
    sides = []
    for name in TARGETS:
        t = tables.code_dim_main if name == "main" else tables.code_dim_mirror
        counts = t.groupBy(*key).agg(F.count(F.lit(1)).alias(f"n_{name}"))
        keyed = t.withColumn("_key", F.struct(*key))
        prints = content_fingerprint(keyed, "_key", values).select(
            F.col("_key"), F.struct("_n", "_h1", "_h2").alias(f"print_{name}")
        )
        sides.append(counts.withColumn("_key", F.struct(*key)).join(prints, "_key").drop("_key"))
    main, mirror = sides
    joined = main.join(mirror, [main[k].eqNullSafe(mirror[k]) for k in key], "full_outer").select(
        *[F.coalesce(main[k], mirror[k]).alias(k) for k in key],
        F.coalesce(main["n_main"], F.lit(0)).cast("int").alias("n_main"),
        F.coalesce(mirror["n_mirror"], F.lit(0)).cast("int").alias("n_mirror"),
        F.coalesce(main["print_main"] == mirror["print_mirror"], F.lit(False)).alias("same_values"),
    )
    return joined.where((F.col("n_main") != F.col("n_mirror")) | ~F.col("same_values"))
