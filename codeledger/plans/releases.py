"""Jobs over the delivery log: run dates, lateness, gaps, re-deliveries and pending loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.functions import effective_year, run_date, run_month, run_year, year_begin, year_end, year_text
from codeledger.plans import lists
from codeledger.schemas import INPUT_SCHEMAS
from codeledger.session import job_dir
from codeledger.sources import sinks
from codeledger.sources.jdbc import LOOKUP_COLUMNS
from codeledger.sources.sheets import ASC, QUARTERLY, accepted_releases
from codeledger.sources.tables import CodeListTables

BUILDERS = {QUARTERLY: lists.build_quarterly_list, ASC: lists.build_asc_list}


def run_date_query(spark: SparkSession, root: str) -> DataFrame:
    """The one run date of each release: its publication date; the clock is never read."""
    rel = CodeListTables(spark, root).list_releases
    return rel.select("release_id", run_date(F.col("published_on")).alias("as_of"))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and year text of each release's run date."""
    d = F.col("published_on")
    return CodeListTables(spark, root).list_releases.select(
        "release_id",
        run_year(d).alias("run_year"),
        run_month(d).alias("run_month"),
        year_text(d).alias("run_year_text"),
    )


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of each release's run year."""
    d = F.col("published_on")
    return CodeListTables(spark, root).list_releases.select(
        "release_id", year_begin(d).alias("year_begin"), year_end(d).alias("year_end")
    )


def effective_year_query(spark: SparkSession, root: str, rollover_month: int = 8) -> DataFrame:
    """The code year each release's run selects: next year from the rollover month on."""
    return CodeListTables(spark, root).list_releases.select(
        "release_id", effective_year(F.col("published_on"), rollover_month).cast("int").alias("effective_year")
    )


def late_deliveries(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    """Deliveries received more than ``max_days`` days after publication; re-deliveries count alone."""
    rel = CodeListTables(spark, root).list_releases
    days = F.datediff(F.to_date("received_at"), F.col("published_on"))
    return rel.select("release_id", "publisher_id", "file_path", days.cast("int").alias("days_late")).where(
        F.col("days_late") > max_days
    )


def expected_quarter_months(first_year: int, last_year: int) -> Column:
    """January, April, July and October of every year in the range, as one array of dates."""
    return F.array(
        *[F.lit(dt.date(y, m, 1)) for y in range(first_year, last_year + 1) for m in (1, 4, 7, 10)]
    )


def missing_quarterly_releases(
    spark: SparkSession, root: str, first_year: int = 2014, last_year: int = 2026
) -> DataFrame:
    """Publisher and quarter month pairs with no quarterly delivery, accepted or not."""
    rel = CodeListTables(spark, root).list_releases
    expected = (
        rel.select("publisher_id")
        .distinct()
        .select("publisher_id", F.explode(expected_quarter_months(first_year, last_year)).alias("missing_month"))
    )
    delivered = rel.where(F.col("list_kind") == "quarterly").select(
        "publisher_id", F.col("release_month").alias("missing_month")
    )
    return expected.join(delivered, ["publisher_id", "missing_month"], "left_anti")


def pending_loads(load_runs: DataFrame, releases: DataFrame) -> DataFrame:
    """Releases that still need loading, with why, how many runs tried and the last start.

    A log line repeated exactly counts once. A release with a committed run is
    done. Otherwise the run started last (ties: highest run id) decides between
    ``failed`` and ``interrupted``; a release with no run is ``never_run``.
    """
    events = load_runs.distinct()
    runs = events.groupBy("run_id", "release_id").agg(
        F.max(F.when(F.col("event") == "started", F.col("event_at"))).alias("started_at"),
        F.bool_or(F.col("event") == "committed").alias("committed"),
        F.bool_or(F.col("event") == "failed").alias("failed"),
    )
    per_release = runs.groupBy("release_id").agg(
        F.bool_or("committed").alias("done"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("started_at").alias("last_started"),
        F.max(F.struct(F.col("started_at"), F.col("run_id"), F.col("failed"))).alias("_last"),
    )
    reason = F.when(F.col("_last").isNull(), F.lit("never_run")).when(
        F.col("_last.failed"), F.lit("failed")
    ).otherwise(F.lit("interrupted"))
    return (
        releases.select("release_id", "list_kind")
        .join(per_release, "release_id", "left")
        .where(~F.coalesce(F.col("done"), F.lit(False)))
        .select(
            "release_id",
            "list_kind",
            reason.alias("reason"),
            F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
            # The log holds UTC times; naming the zone keeps them whatever the session's is.
            F.concat(F.col("last_started").cast("string"), F.lit("Z")).cast("timestamp").alias("last_started"),
        )
    )


def logged_runs(spark: SparkSession, log: str) -> DataFrame:
    """The load runs logged so far in the folder ``log``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.read.schema(INPUT_SCHEMAS["load_runs"]).parquet(log)


def log_event(runs: DataFrame, event: str, log: str) -> None:
    """Append one event of every run, at the present UTC time."""
    now = F.lit(dt.datetime.now(dt.UTC).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    job = F.concat("list_kind", F.lit("_load"))
    events = runs.select("run_id", "release_id", job.alias("job_name"), F.lit(event).alias("event"), now.alias("event_at"))
    events.write.mode("append").parquet(log)


def rerun_pending(spark: SparkSession, root: str, pending: DataFrame, place: str) -> None:
    """Load the pending releases again: their rows join the lists below ``place``, and their runs the log there.

    Every run is logged as ``started`` before anything is loaded, so a stop
    leaves it interrupted. Once a list's rows are written, the runs of accepted
    releases are ``committed`` and those of rejected ones ``failed``. Rows carry
    their run's id, and :func:`resumed_rows` reads those of committed runs alone.
    """
    # Ids are drawn by chance, so that two resumes at the same time don't share one.
    run_id = F.xxhash64(F.lit(uuid.uuid4().hex), "release_id").bitwiseAND(F.lit(2**63 - 1))
    numbered = pending.select(run_id.alias("run_id"), "release_id", "list_kind")
    runs = spark.read.schema(numbered.schema).parquet(sinks.publish(numbered, f"{place}/runs"))
    log_event(runs, "started", f"{place}/log")
    for kind, builder in BUILDERS.items():
        chosen = runs.where(F.col("list_kind") == kind)
        tables = CodeListTables(spark, root, releases=chosen)
        sinks.publish(builder(tables).join(chosen.select("release_id", "run_id"), "release_id"), f"{place}/{kind}")
        accepted = accepted_releases(tables, kind).select("release_id")
        log_event(chosen.join(accepted, "release_id", "left_semi"), "committed", f"{place}/log")
        log_event(chosen.join(accepted, "release_id", "left_anti"), "failed", f"{place}/log")


def resumed_place(spark: SparkSession, root: str) -> str:
    """The lasting folder of the loads that resumes have made up for on the tables below ``root``."""
    return job_dir(spark, "resumed_loads", root)


def resumed_rows(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The list rows of every release of ``kind`` that a resume has loaded, each release once.

    Rows of runs that were stopped before their commit are left out, and of a
    release that two resumes committed at the same time, one run counts.
    """
    place = resumed_place(spark, root)
    committed = logged_runs(spark, f"{place}/log").where("event = 'committed'").groupBy("release_id").agg(F.min("run_id").alias("run_id"))
    versions = sinks.complete_versions(spark, f"{place}/{kind}")
    if not versions:
        raise FileNotFoundError(f"no {kind} release has been resumed yet")
    return spark.read.parquet(*versions).join(committed, ["release_id", "run_id"], "left_semi").drop("run_id")


def resume_interrupted_loads(spark: SparkSession, root: str) -> DataFrame:
    """Releases that still need loading after failures, stops or no attempt at all, by the stored ``load_runs``.

    Those that no earlier resume has loaded either are then loaded into the
    lasting lists that :func:`resumed_rows` reads, and their runs join the log
    that the next resume reads.
    """
    tables, place = CodeListTables(spark, root), resumed_place(spark, root)
    listed = pending_loads(tables.load_runs, tables.list_releases)
    left = pending_loads(tables.load_runs.unionByName(logged_runs(spark, f"{place}/log")), tables.list_releases)
    rerun_pending(spark, root, left, place)
    return listed


def content_fingerprint(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """An order-independent fingerprint of each key's set of distinct rows.

    Two independent 64-bit hashes of every row are summed exactly (as decimals)
    together with the row count, so two sets get equal fingerprints only when
    they are equal, except with vanishing probability. The sums aggregate
    partially, so no set is ever gathered in one place.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in columns]))
    h1 = F.xxhash64(text).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), text).cast("decimal(38,0)")
    return (
        rows.select(key, *columns)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    )


def redelivery_consistency(spark: SparkSession, root: str) -> DataFrame:
    """For each file delivered more than once, whether every delivery carried the same rows."""
    tables = CodeListTables(spark, root)
    q = lists.listed_rows(tables)
    a = lists.build_asc_list(tables)
    q_cols = [c for c in q.columns if c != "release_id"]
    a_cols = [c for c in a.columns if c != "release_id"]
    prints = content_fingerprint(q, "release_id", q_cols).unionByName(content_fingerprint(a, "release_id", a_cols))
    rel = tables.list_releases.select("release_id", "file_path")
    repeated = rel.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    per_delivery = rel.join(repeated.select("file_path"), "file_path").join(prints, "release_id", "left").select(
        "file_path",
        "release_id",
        F.coalesce("_n", F.lit(0)).alias("_n"),
        F.coalesce("_h1", F.lit(0).cast("decimal(38,0)")).alias("_h1"),
        F.coalesce("_h2", F.lit(0).cast("decimal(38,0)")).alias("_h2"),
    )
    return per_delivery.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("int").alias("n_deliveries"),
        (F.count_distinct("_n", "_h1", "_h2") == 1).alias("same_content"),
    )


def read_descriptor_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The descriptor lookup's stored export, every row exactly as it is.

    :func:`codeledger.sources.jdbc.read_lookup_jdbc` reads the same rows from a database.
    """
    return CodeListTables(spark, root).hcpcs_codes.select(*LOOKUP_COLUMNS)
