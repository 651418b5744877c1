"""Code history across releases: changes, lifecycles, periods, ASC status and lookups.

A publisher's list for a month is the quarterly list rows of its accepted
releases with that ``release_month``; re-deliveries of a file add nothing new.
Windows here are partitioned by publisher and code but ordered over months,
so a window never holds more rows than there are months, however many rows a
code has: rows are first reduced to one per code and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeledger.functions import run_date
from codeledger.plans import lists
from codeledger.schemas import QUARTERLY_SHEET_NAMES
from codeledger.sources.sheets import QUARTERLY, accepted_releases
from codeledger.sources.tables import CodeListTables


def with_month(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """List rows with their release's ``release_month``."""
    return rows.join(releases.select("release_id", "release_month"), "release_id")


def monthly_list(tables: CodeListTables) -> DataFrame:
    """Quarterly list rows with the month of their release, some of them several times."""
    return with_month(lists.listed_rows(tables), tables.list_releases)


def release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Codes each month adds, drops or rewords against the publisher's previous month with rows.

    The list is reduced once to a row for each code and month, with a fingerprint
    of the code's short descriptions. A code is added where its own month before isn't
    the publisher's, and removed where its own next month isn't.
    """
    tables = CodeListTables(spark, root)
    code, text = ["publisher_id", "hcpcs_code"], F.col("short_description")
    rows = monthly_list(tables).where(F.col("hcpcs_code").isNotNull()).select(*code, "release_month", text).distinct()
    hashes = [F.when(text.isNotNull(), F.xxhash64(F.lit(salt), text)).cast("decimal(38,0)") for salt in ("first", "second")]
    prints = F.struct(F.count(text).alias("n"), *[F.coalesce(F.sum(h), F.lit(0)).alias(f"h{i}") for i, h in enumerate(hashes)])
    listed = rows.groupBy(*code, "release_month").agg(prints.alias("texts")).checkpoint()
    order = Window.partitionBy("publisher_id").orderBy("release_month")
    months = listed.select("publisher_id", "release_month").distinct()
    months = months.withColumns({"before": F.lag("release_month").over(order), "after": F.lead("release_month").over(order)})
    own = Window.partitionBy(*code).orderBy("release_month")
    listed = listed.withColumns({"own_before": F.lag("release_month").over(own), "own_after": F.lead("release_month").over(own), "old_texts": F.lag("texts").over(own)})
    listed = listed.join(months, ["publisher_id", "release_month"])
    stayed = F.col("own_before").eqNullSafe(F.col("before"))
    here = F.when(~stayed, "added").when(F.col("texts") != F.col("old_texts"), "changed")
    gone = F.when(F.col("after").isNotNull() & ~F.col("own_after").eqNullSafe(F.col("after")), "removed")
    changes = F.array(
        F.struct(F.col("release_month").alias("release_month"), F.col("before").alias("prev_month"), F.when(F.col("before").isNotNull(), here).alias("change_kind")),
        F.struct(F.col("after").alias("release_month"), F.col("release_month").alias("prev_month"), gone.alias("change_kind")),
    )
    found = listed.select(*code, F.inline(changes)).where("change_kind IS NOT NULL")
    return found.select("publisher_id", "release_month", "prev_month", "hcpcs_code", "change_kind")


def code_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and code: first and last month, number of months and latest termination."""
    rows = monthly_list(CodeListTables(spark, root)).where(F.col("hcpcs_code").isNotNull())
    per_month = rows.groupBy("publisher_id", "hcpcs_code", "release_month").agg(F.max("term_dt").alias("term_dt"))
    return per_month.groupBy("publisher_id", "hcpcs_code").agg(
        F.min("release_month").alias("first_month"),
        F.max("release_month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.max("term_dt").alias("last_term_dt"),
    )


def code_description_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each code's short descriptions as periods of consecutive months with rows."""
    rows = monthly_list(CodeListTables(spark, root))
    months = rows.select("publisher_id", "release_month").distinct()
    numbered = months.select(
        "publisher_id",
        "release_month",
        F.row_number().over(Window.partitionBy("publisher_id").orderBy("release_month")).alias("month_no"),
    )
    seen = (
        rows.where(F.col("hcpcs_code").isNotNull() & F.col("short_description").isNotNull())
        .select("publisher_id", "hcpcs_code", "short_description", "release_month")
        .distinct()
        .join(numbered, ["publisher_id", "release_month"])
    )
    run = Window.partitionBy("publisher_id", "hcpcs_code", "short_description").orderBy("month_no")
    islands = seen.withColumn("_island", F.col("month_no") - F.row_number().over(run))
    return islands.groupBy("publisher_id", "hcpcs_code", "short_description", "_island").agg(
        F.min("release_month").alias("valid_from"),
        F.max("release_month").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
    ).drop("_island")


def asc_status_history(spark: SparkSession, root: str) -> DataFrame:
    """When each code enters, leaves or switches between the approved and excluded ASC lists."""
    tables = CodeListTables(spark, root)
    rows = with_month(lists.build_asc_list(tables), tables.list_releases)
    months = rows.select("publisher_id", "release_month").distinct()
    next_month = months.select(
        "publisher_id",
        "release_month",
        F.lead("release_month").over(Window.partitionBy("publisher_id").orderBy("release_month")).alias("pub_next"),
    )
    present = (
        rows.where(F.col("hcpcs_code").isNotNull())
        .groupBy("publisher_id", "hcpcs_code", "release_month")
        .agg(
            F.bool_or(F.col("hcpcs_asc_excluded") == "N").alias("has_n"),
            F.bool_or(F.col("hcpcs_asc_excluded") == "Y").alias("has_y"),
        )
        .select(
            "publisher_id",
            "hcpcs_code",
            "release_month",
            F.when(F.col("has_n") & F.col("has_y"), F.lit("both"))
            .when(F.col("has_y"), F.lit("excluded"))
            .otherwise(F.lit("approved"))
            .alias("status"),
        )
    )
    code_next = F.lead("release_month").over(
        Window.partitionBy("publisher_id", "hcpcs_code").orderBy("release_month")
    )
    gaps = (
        present.withColumn("code_next", code_next)
        .join(next_month, ["publisher_id", "release_month"])
        .where(F.col("pub_next").isNotNull() & ~F.col("pub_next").eqNullSafe(F.col("code_next")))
        .select("publisher_id", "hcpcs_code", F.col("pub_next").alias("release_month"), F.lit("absent").alias("status"))
    )
    timeline = present.unionByName(gaps)
    prev = F.lag("status").over(Window.partitionBy("publisher_id", "hcpcs_code").orderBy("release_month"))
    return (
        timeline.withColumn("prev_status", prev)
        .where(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status")))
        .select("publisher_id", "hcpcs_code", "release_month", "status", "prev_status")
    )


def codes_as_of(spark: SparkSession, root: str, as_of: dt.date = dt.date(2022, 3, 15)) -> DataFrame:
    """Each publisher's code list as it stood on ``as_of``: its latest published release by then."""
    tables = CodeListTables(spark, root)
    q = lists.listed_rows(tables)
    rel = accepted_releases(tables, QUARTERLY).where(F.col("published_on") <= run_date(as_of))
    latest = rel.groupBy("publisher_id").agg(F.max("published_on").alias("published_on"))
    chosen = rel.join(latest, ["publisher_id", "published_on"]).select("release_id", "release_month")
    return (
        q.join(chosen, "release_id")
        .select(
            "publisher_id", "release_month", "hcpcs_code", "short_description", "asc_grp", "asc_dt", "term_dt", "action_cd"
        )
        .distinct()
    )


def asc_codes_missing_from_list(spark: SparkSession, root: str) -> DataFrame:
    """ASC-listed codes starting with a letter that the publisher's current quarterly list lacks.

    The current quarterly month of an ASC release is the latest quarterly month
    not after the ASC release's month, found with one window over the
    publisher's release months instead of a range join.
    """
    tables = CodeListTables(spark, root)
    releases = tables.list_releases.select("release_id", "publisher_id", "release_month")
    q = lists.listed_rows(tables)
    a = lists.build_asc_list(tables)
    q_months = q.select("release_id").distinct().join(releases, "release_id").select(
        "publisher_id", "release_month"
    ).distinct()
    a_rel = a.select("release_id").distinct().join(releases, "release_id")
    marks = q_months.select(
        "publisher_id", "release_month", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("release_id")
    ).unionByName(a_rel.select("publisher_id", "release_month", F.lit(1).alias("_kind"), "release_id"))
    w = Window.partitionBy("publisher_id").orderBy("release_month", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    current = (
        marks.withColumn("list_month", F.last(F.when(F.col("_kind") == 0, F.col("release_month")), True).over(w))
        .where((F.col("_kind") == 1) & F.col("list_month").isNotNull())
        .select("release_id", "publisher_id", "list_month")
    )
    asc_codes = (
        a.where(F.col("hcpcs_code").isNotNull() & F.col("hcpcs_code").rlike("^\\p{L}"))
        .select("release_id", "hcpcs_code")
        .distinct()
        .join(current, "release_id")
    )
    listed = (
        q.where(F.col("hcpcs_code").isNotNull())
        .join(releases.select("release_id", F.col("release_month").alias("list_month")), "release_id")
        .select("publisher_id", "list_month", "hcpcs_code")
        .distinct()
    )
    return asc_codes.join(listed, ["publisher_id", "list_month", "hcpcs_code"], "left_anti").select(
        "release_id", "publisher_id", "hcpcs_code", "list_month"
    )


def told_apart(c: Column) -> Column:
    """A text of less than 32 characters as it is, a longer one as its MD5 digest, which has 32; null for a null."""
    return F.when(F.char_length(c) < 32, c).otherwise(F.md5(c))


def release_column_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each list column's values moved from a publisher's month to its next one: 0 for equal shares, 1 for no value in common.

    Columns are named by position, so one that suddenly holds other values has
    probably been shifted. Each month's value counts are made once and then counted
    for the month itself and, with a minus, for the next one. Only whether values are
    equal matters, so long ones are shuffled as digests.
    """
    key = ["publisher_id", "release_month"]
    rows = monthly_list(CodeListTables(spark, root)).select(*key, *[told_apart(F.col(name).cast("string")).alias(name) for name in QUARTERLY_SHEET_NAMES]).distinct()
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias("value")) for name in QUARTERLY_SHEET_NAMES])
    counts = rows.select(*key, F.inline(pairs)).groupBy(*key, "column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    months = counts.where(F.col("column_name") == QUARTERLY_SHEET_NAMES[0]).groupBy(*key).agg(F.sum("n").alias("rows"))
    order = Window.partitionBy("publisher_id").orderBy("release_month")
    around = {f"{side}_{name}": step(column).over(order) for side, step in (("prev", F.lag), ("next", F.lead)) for name, column in (("month", "release_month"), ("rows", "rows"))}
    months = months.withColumns(around)
    # Counts are multiplied by the other month's rows, which makes shares of them that whole numbers can hold.
    zero, n = F.lit(0).cast("long"), F.col("n")
    later = F.struct(F.when(F.col("prev_month").isNotNull(), F.col("release_month")).alias("month"), (n * F.col("prev_rows")).alias("later"), zero.alias("earlier"))
    earlier = F.struct(F.col("next_month").alias("month"), zero.alias("later"), (n * F.col("next_rows")).alias("earlier"))
    held = counts.join(months, key).repartition("publisher_id", "column_name", "value")  # so that a value's months meet without a shuffle of both sides
    sides = held.select("publisher_id", "column_name", "value", F.inline(F.array(later, earlier))).where("month IS NOT NULL")
    by_value = sides.groupBy("publisher_id", "month", "column_name", "value").agg(F.sum("later").alias("later"), F.sum("earlier").alias("earlier"))

    def nulls(side: str) -> Column:
        return F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)).alias(f"{side}_nulls")

    found = by_value.groupBy("publisher_id", F.col("month").alias("release_month"), "column_name").agg(F.sum(F.abs(F.col("later") - F.col("earlier"))).alias("moved"), nulls("later"), nulls("earlier"))
    whole = F.col("rows") * F.col("prev_rows")
    shares = {"distance": F.col("moved") / (2 * whole), "null_share": F.col("later_nulls") / whole, "prev_null_share": F.col("earlier_nulls") / whole}
    return found.join(months, key).select(*key, "column_name", "prev_month", *[F.round(share, 6).alias(name) for name, share in shares.items()])


def orphan_codes(spark: SparkSession, root: str) -> DataFrame:
    """Published codes, per publisher and source list, that the descriptor lookup does not know."""
    tables = CodeListTables(spark, root)
    q = lists.listed_rows(tables).select("publisher_id", "hcpcs_code", F.lit("quarterly").alias("source"))
    a = lists.build_asc_list(tables).select("publisher_id", "hcpcs_code", F.lit("asc").alias("source"))
    codes = q.unionByName(a).where(F.col("hcpcs_code").isNotNull()).distinct()
    known = tables.hcpcs_codes.select(F.col("hcpc").alias("hcpcs_code"))
    return codes.join(known, "hcpcs_code", "left_anti").select("publisher_id", "hcpcs_code", "source")


def latest_month_rows(rows: DataFrame) -> DataFrame:
    """Rows of each publisher's code in the latest month that contains the code."""
    latest = rows.groupBy("publisher_id", "hcpcs_code").agg(F.max("release_month").alias("release_month"))
    return rows.join(latest, ["publisher_id", "hcpcs_code", "release_month"], "left_semi")


def joined_distinct(c: Column, sep: str) -> Column:
    """Distinct non-null values in ascending order joined with ``sep``; null for none."""
    joined = F.array_join(F.sort_array(F.collect_set(c)), sep)
    return F.when(F.count(c) > 0, joined)


def descriptor_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose latest long descriptions differ from the lookup's descriptors."""
    tables = CodeListTables(spark, root)
    rows = monthly_list(tables).where(F.col("hcpcs_code").isNotNull())
    published = (
        latest_month_rows(rows)
        .groupBy("publisher_id", "hcpcs_code")
        .agg(joined_distinct(F.col("long_description"), " | ").alias("published"))
    )
    lookup = tables.hcpcs_codes.groupBy(F.col("hcpc").alias("hcpcs_code")).agg(
        joined_distinct(F.col("descriptor"), " | ").alias("lookup")
    )
    return (
        published.join(lookup, "hcpcs_code")
        .where(~F.col("published").eqNullSafe(F.col("lookup")))
        .select("publisher_id", "hcpcs_code", "published", "lookup")
    )
