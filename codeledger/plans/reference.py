"""References put together from the lists: codes with their present state, whole long descriptions, archived lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeledger.functions import recode_flag, run_date, strip_whitespace
from codeledger.operators.changes import word_changes
from codeledger.plans import lists
from codeledger.schemas import QUARTERLY_LIST_COLUMNS, QUARTERLY_SHEET_NAMES
from codeledger.session import job_dir
from codeledger.sources import sinks
from codeledger.sources.sheets import ASC, QUARTERLY, accepted_releases, cell, column_numbers, data_rows, null_tokens_of
from codeledger.sources.tables import CodeListTables, read_table

AS_OF = dt.date(2025, 7, 15)
FIRST_LINE, CONTINUATION = "3", "4"
ARCHIVE_HEADERS = {"hcpcs_code": "HCPC", "asc_dt": "ASC_DT", "opps_dt": "OPPS_DT", "add_dt": "ADD DT", "act_eff_dt": "ACT EFF DT", "term_dt": "TERM DT"}


def _published(df: DataFrame, job: str, root: str) -> DataFrame:
    """``df`` as the newest version at the job's lasting place, read back."""
    base = job_dir(df.sparkSession, job, root)
    return df.sparkSession.read.schema(df.schema).parquet(sinks.publish(df, base))


def current_releases(tables: CodeListTables, kind: str, as_of: dt.date) -> DataFrame:
    """Ids of each publisher's accepted releases with the latest publication date up to ``as_of``."""
    known = accepted_releases(tables, kind).where(F.col("published_on") <= run_date(as_of))
    latest = known.groupBy("publisher_id").agg(F.max("published_on").alias("published_on"))
    return known.join(latest, ["publisher_id", "published_on"], "left_semi").select("release_id")


def current_quarterly_list(tables: CodeListTables, as_of: dt.date = AS_OF) -> DataFrame:
    """The rows of each publisher's current quarterly list, some of them several times."""
    return lists.listed_rows(tables).join(current_releases(tables, QUARTERLY, as_of), "release_id", "left_semi")


def _texts(column: str) -> Column:
    return F.sort_array(F.collect_set(column))


def combined_code_reference(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every code of a publisher's current quarterly or ASC list: its flags, status, descriptions and end date."""
    tables, key = CodeListTables(spark, root), ["publisher_id", "hcpcs_code"]
    quarterly = current_quarterly_list(tables, as_of).where("hcpcs_code IS NOT NULL").groupBy(*key).agg(
        F.lit(True).alias("listed"),
        F.coalesce(F.bool_or(F.col("asc_grp") == "YY"), F.lit(False)).alias("flagged"),
        _texts("short_description").alias("quarterly_texts"),
        F.max("term_dt").alias("term_dt"),
    )
    asc = lists.build_asc_list(tables).join(current_releases(tables, ASC, as_of), "release_id", "left_semi")
    marks = F.collect_set("hcpcs_asc_excluded")
    asc = asc.where("hcpcs_code IS NOT NULL").groupBy(*key).agg(
        F.when(F.size(marks) > 1, "both").when(F.array_contains(marks, "Y"), "excluded").otherwise("approved").alias("asc_status"),
        _texts("hcpcs_description").alias("asc_texts"),
    )
    none = F.array().cast("array<string>")
    combined = quarterly.join(asc, key, "full_outer").select(
        *key,
        F.coalesce("listed", F.lit(False)).alias("in_quarterly"),
        F.coalesce("flagged", F.lit(False)).alias("asc_flagged"),
        "asc_status",
        F.coalesce("quarterly_texts", none).alias("quarterly_descriptions"),
        F.coalesce("asc_texts", none).alias("asc_descriptions"),
        "term_dt",
    )
    return _published(combined, "combined_code_reference", root)


def master_code_list(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One record for each code in any publisher's current quarterly list, where most publishers decide each attribute.

    A publisher backs every value that its rows for the code hold. On a tie a value
    beats a null, then the smaller one wins. ``contested`` names the attributes whose
    value some publisher of the code doesn't back.
    """
    listed = current_quarterly_list(CodeListTables(spark, root), as_of).where("hcpcs_code IS NOT NULL")
    values = {
        "hcpcs_description": F.col("short_description"),
        "hcpcs_group": recode_flag(F.col("asc_grp")),
        "hcpcs_group_begin_dt": F.col("asc_dt"),
        "hcpcs_group_end_dt": F.col("term_dt"),
        "added_to_file_date": F.col("add_dt"),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("string").alias("value")) for name, value in values.items()])
    backed = listed.select("publisher_id", "hcpcs_code", F.inline(pairs)).distinct()
    votes = backed.groupBy("hcpcs_code", "name", "value").agg(F.count(F.lit(1)).alias("backers"))
    best = votes.groupBy("hcpcs_code", "name").agg(F.min(F.struct((-F.col("backers")).alias("backers"), F.col("value").isNull().alias("missing"), "value")).alias("best"))
    publishers = backed.select("publisher_id", "hcpcs_code").distinct().groupBy("hcpcs_code").agg(F.count(F.lit(1)).cast("int").alias("n_publishers"))
    best = best.join(publishers, "hcpcs_code")
    won = [F.max(F.when(F.col("name") == name, F.col("best.value"))).cast("date" if name.endswith(("_dt", "_date")) else "string").alias(name) for name in values]
    contested = F.sort_array(F.collect_set(F.when(-F.col("best.backers") < F.col("n_publishers"), F.col("name"))))
    return _published(best.groupBy("hcpcs_code", "n_publishers").agg(*won, contested.alias("contested")), "master_code_list", root)


def full_long_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Each item's long description from its first line and the lines that continue it.

    A line continues the nearest first line above it if both have the same code.
    Others are strays, which are published beside the result. A window holds one
    release's sheet, whose rows a spreadsheet limits.
    """
    tables = CodeListTables(spark, root)
    rows = data_rows(tables, QUARTERLY, ["A", "C", "D"]).join(accepted_releases(tables, QUARTERLY).select("release_id"), "release_id", "left_semi")
    rows = rows.select(
        "release_id",
        "sheet_row",
        strip_whitespace(null_tokens_of(cell("A"), QUARTERLY)).alias("hcpcs_code"),
        null_tokens_of(cell("C"), QUARTERLY).alias("kind"),
        null_tokens_of(cell("D"), QUARTERLY).alias("text"),
    )
    # Dealt by release once, for the distinct rows, the window and the grouping alike.
    rows = rows.where(F.col("kind").isin(FIRST_LINE, CONTINUATION)).repartition("release_id").distinct()
    above = Window.partitionBy("release_id").orderBy("sheet_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.last(F.when(F.col("kind") == FIRST_LINE, F.struct("sheet_row", "hcpcs_code")), ignorenulls=True).over(above)
    rows = rows.withColumn("first", first).withColumn("joined", F.col("first").isNotNull() & F.col("first.hcpcs_code").eqNullSafe(F.col("hcpcs_code")))
    _published(rows.where(~F.col("joined")).select("release_id", "sheet_row", "hcpcs_code", "text"), "stray_continuation_lines", root)
    lines = F.sort_array(F.collect_list(F.struct("sheet_row", "text")))
    return (
        rows.where("joined")
        .groupBy("release_id", F.col("first.sheet_row").alias("sheet_row"), "hcpcs_code")
        .agg(F.count(F.lit(1)).cast("int").alias("n_lines"), F.when(F.count("text") > 0, F.array_join(lines["text"], " ")).alias("full_description"))
    )


def description_word_changes(spark: SparkSession, root: str) -> DataFrame:
    """The words that each month's list removed from and added to a code's long description since the publisher's month before.

    A code whose items have several descriptions in a month has none there, as nothing tells which belong together.
    """
    releases = CodeListTables(spark, root).list_releases.select("release_id", "publisher_id", "release_month")
    items = full_long_descriptions(spark, root).join(releases, "release_id").select("publisher_id", "release_month", "hcpcs_code", "full_description").distinct().checkpoint()
    months = items.select("publisher_id", "release_month").distinct()
    months = months.withColumn("next_month", F.lead("release_month").over(Window.partitionBy("publisher_id").orderBy("release_month")))
    texts = items.where("hcpcs_code IS NOT NULL AND full_description IS NOT NULL").groupBy("publisher_id", "release_month", "hcpcs_code")
    texts = texts.agg(F.count(F.lit(1)).alias("texts"), F.min("full_description").alias("text")).where("texts = 1").drop("texts")
    before = texts.join(months.where("next_month IS NOT NULL"), ["publisher_id", "release_month"])
    before = before.select("publisher_id", F.col("next_month").alias("release_month"), "hcpcs_code", F.col("text").alias("old_text"))
    pairs = texts.join(before, ["publisher_id", "release_month", "hcpcs_code"]).where("text != old_text")
    found = pairs.select("publisher_id", "release_month", "hcpcs_code", word_changes(F.col("old_text"), F.col("text")).alias("changes"))
    found = found.select("publisher_id", "release_month", "hcpcs_code", "changes.*").checkpoint()
    return found.where("removed_words + added_words > 0")


def quarterly_list_by_letter_layout(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly list from archived workbooks: the i-th selected column of a sheet supplies the i-th list column.

    Workbooks that don't select exactly one column for each, or whose headers at the
    code and date columns differ from the expected ones, are published beside the result.
    """
    CodeListTables(spark, root)
    names = QUARTERLY_SHEET_NAMES
    layouts = read_table(spark, root, "archive_layouts").withColumn("col_numbers", column_numbers(F.col("use_columns")))
    stored = read_table(spark, root, "archive_sheet_rows")
    cells = F.array(*[F.col(c) for c in stored.columns if c.startswith("cell_")])
    rows = stored.select("archive_id", "sheet_row", cells.alias("cells")).join(layouts, "archive_id")
    rows = rows.where((F.size("col_numbers") == len(names)) & (F.col("sheet_row") > F.col("header_row")))
    rows = rows.withColumn("picked", F.transform("col_numbers", lambda i: F.try_element_at("cells", i)))
    expected = [F.col("picked")[names.index(name)].eqNullSafe(F.lit(text)) for name, text in ARCHIVE_HEADERS.items()]
    is_header = F.col("sheet_row") == F.col("header_row") + 1
    good = rows.where(is_header).where(F.forall(F.array(*expected), lambda ok: ok)).select("archive_id").distinct()
    _published(layouts.join(good, "archive_id", "left_anti").drop("col_numbers"), "archives_left_out", root)
    named = rows.where(~is_header).join(good, "archive_id", "left_semi")
    named = named.select("archive_id", "publisher_id", "published_on", *[F.col("picked")[i].alias(name) for i, name in enumerate(names)])
    named = named.withColumns({name: null_tokens_of(name, QUARTERLY) for name in names}).dropna(how="all", subset=names)
    return lists.clean_quarterly(named).select("archive_id", "publisher_id", *QUARTERLY_LIST_COLUMNS).distinct()
