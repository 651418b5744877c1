"""Jobs over the raw sheet cells: layouts, header checks, tokens and cell repairs.

Each function takes the Spark session and the folder holding the input tables
and returns a DataFrame; none of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeledger.functions import (
    packed_date,
    packed_date_text,
    recode_flag,
    replace_literal,
    restore_leading_zeros,
    slice_text,
    strip_whitespace,
    to_text,
)
from codeledger.schemas import QUARTERLY_DATE_LETTERS, QUARTERLY_SHEET_NAMES
from codeledger.session import job_dir
from codeledger.sources import sheets, sinks
from codeledger.sources.sheets import ASC, QUARTERLY, cell, null_tokens_of
from codeledger.sources.tables import CodeListTables


def workbook_column_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each layout's column selection expanded into its ordered list of letters."""
    return sheets.layout_letters(CodeListTables(spark, root))


def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null cell of the data region of every release sheet, as stored."""
    return sheets.workbook_scan(CodeListTables(spark, root))


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The scanned cells with missing-value tokens turned into nulls, by sheet kind."""
    return sheets.null_token_cells(CodeListTables(spark, root))


def _header_offset(tables: CodeListTables, kind: str) -> DataFrame:
    lay = sheets.layout_letters(tables)
    layouts = tables.sheet_layouts
    if kind == QUARTERLY:
        layouts = layouts.where(F.col("sheet_role") == QUARTERLY)
        rows = tables.anweb_sheet_rows
        on = ["release_id"]
        letters = sheets.STORED_LETTERS[QUARTERLY]
    else:
        layouts = layouts.where(F.col("sheet_role").isin(*sheets.ASC_ROLES))
        rows = tables.asc_sheet_rows
        on = ["release_id", "sheet_name"]
        letters = sheets.STORED_LETTERS[ASC]
    header = (
        rows.join(layouts.select(*on, "header_row"), on)
        .where(sheets.header_region())
        .select(*on, *[cell(x) for x in letters])
    )
    by_letter = F.create_map(*[item for x in letters for item in (F.lit(x), F.col(cell(x)))])
    return (
        layouts.select("layout_id", "release_id", "sheet_name")
        .join(lay, "layout_id")
        .join(header, on, "left")
        .select(
            "release_id",
            "sheet_name",
            "col_position",
            "column_letter",
            F.try_element_at(by_letter, F.col("column_letter")).alias("header_text"),
        )
    )


def workbook_header_offset(spark: SparkSession, root: str) -> DataFrame:
    """For every sheet and selected letter, the header cell on the layout's header row."""
    tables = CodeListTables(spark, root)
    return _header_offset(tables, ASC).unionByName(_header_offset(tables, QUARTERLY))


def rename_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The list column name given to each selected letter of each quarterly sheet, by position."""
    tables = CodeListTables(spark, root)
    hdr = _header_offset(tables, QUARTERLY)
    n_letters = F.max("col_position").over(Window.partitionBy("release_id"))
    names = F.array(*[F.lit(n) for n in QUARTERLY_SHEET_NAMES])
    return hdr.select(
        "release_id",
        "col_position",
        "column_letter",
        "header_text",
        F.when(n_letters == len(QUARTERLY_SHEET_NAMES), F.try_element_at(names, F.col("col_position"))).alias(
            "list_name"
        ),
    )


def workbook_row_cap(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: stored rows kept by the layout's row cap and stored rows beyond it."""
    tables = CodeListTables(spark, root)
    parts = []
    for kind in (ASC, QUARTERLY):
        rows = sheets.sheet_rows(tables, kind, letters=[])
        below_header = F.col("sheet_row") > F.col("header_row") + 1
        in_cap = sheets.data_region()
        counts = rows.groupBy("release_id", "sheet_name").agg(
            F.count(F.when(in_cap, 1)).alias("rows_in_cap"),
            F.count(F.when(below_header & ~in_cap, 1)).alias("rows_below_cap"),
        )
        lay = tables.sheet_layouts.where(
            F.col("sheet_role") == QUARTERLY if kind == QUARTERLY else F.col("sheet_role").isin(*sheets.ASC_ROLES)
        )
        parts.append(
            lay.select("release_id", "sheet_name", "row_cap")
            .join(counts, ["release_id", "sheet_name"], "left")
            .select(
                "release_id",
                "sheet_name",
                "row_cap",
                F.coalesce("rows_in_cap", F.lit(0)).cast("bigint").alias("rows_in_cap"),
                F.coalesce("rows_below_cap", F.lit(0)).cast("bigint").alias("rows_below_cap"),
            )
        )
    return parts[0].unionByName(parts[1])


def release_rejections(spark: SparkSession, root: str) -> DataFrame:
    """The header checks that failed, for each release that they leave out of the lists."""
    tables = CodeListTables(spark, root)
    releases = tables.list_releases.select("release_id", "publisher_id", "list_kind", "file_path")
    failed = sheets.header_checks_of(tables, ASC).unionByName(sheets.header_checks_of(tables, QUARTERLY)).where(~F.col("ok"))
    return releases.join(failed, "release_id").select(*releases.columns, "sheet_name", "column_letter", "expected", "found")


def validate_sheet_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every checked header cell of every sheet, whether it is as expected, and the release verdict.

    The rejected releases of both kinds, with the checks they failed, are published beside it.
    """
    tables = CodeListTables(spark, root)
    rejected = sheets.rejected_releases(tables, ASC).unionByName(sheets.rejected_releases(tables, QUARTERLY))
    sinks.publish(rejected, job_dir(spark, "rejected_releases", root))
    return sheets.header_checks(tables).select(
        "release_id", "sheet_name", "column_letter", "expected", "found", "ok", "release_ok"
    )


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows that keep at least one non-null selected cell after tokens, with that count.

    Counted per stored row across its selected cells, so no shuffle is needed.
    """
    tables = CodeListTables(spark, root)
    parts = [sheets.nonnull_selected_cells(tables, kind) for kind in (ASC, QUARTERLY)]
    return parts[0].unionByName(parts[1]).where(F.col("nonnull_cells") > 0)


def _quarterly_letter_cells(tables: CodeListTables, letters: list[str]) -> DataFrame:
    """Quarterly data rows with the given letters' cells, tokens applied."""
    rows = sheets.letter_cells(tables, QUARTERLY, letters)
    return rows.select(
        "release_id", "sheet_row", *[null_tokens_of(cell(x), QUARTERLY).alias(cell(x)) for x in letters]
    )


def _asc_code_cells(tables: CodeListTables) -> DataFrame:
    """ASC data rows with their code cell (letter A), tokens applied."""
    rows = sheets.letter_cells(tables, ASC, ["A"])
    return rows.select(null_tokens_of("cell_a", ASC).alias("raw"))


def restore_leading_zeros_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ASC code cell with the code padded back to five characters."""
    raw = _asc_code_cells(CodeListTables(spark, root)).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", restore_leading_zeros(F.col("raw")).alias("repaired"))


def to_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ASC code cell written as text, whole numbers without a decimal part."""
    raw = _asc_code_cells(CodeListTables(spark, root)).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", to_text(F.col("raw")).alias("text_value"))


def strip_whitespace_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct quarterly code cell with white space stripped from both ends."""
    raw = (
        _quarterly_letter_cells(CodeListTables(spark, root), ["A"])
        .select(F.col("cell_a").alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select("raw", strip_whitespace(F.col("raw")).alias("stripped"))


def _distinct_quarterly_cells(spark: SparkSession, root: str, letter: str) -> DataFrame:
    return (
        _quarterly_letter_cells(CodeListTables(spark, root), [letter])
        .select(F.col(cell(letter)).alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
    )


def replace_literal_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct action date cell with every literal ``.0`` removed."""
    raw = _distinct_quarterly_cells(spark, root, "AT")
    return raw.select("raw", replace_literal(F.col("raw"), ".0").alias("replaced"))


def slice_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct action date cell, freed of every ``.0``, cut by position into year, month and day text."""
    raw = _distinct_quarterly_cells(spark, root, "AT").select(replace_literal(F.col("raw"), ".0").alias("raw")).distinct()
    t = F.col("raw")
    return raw.select(
        "raw",
        slice_text(t, 1, 4).alias("year_part"),
        slice_text(t, 5, 2).alias("month_part"),
        slice_text(t, 7, 2).alias("day_part"),
    )


def packed_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct packed date cell read as a date and as dashed text."""
    tables = CodeListTables(spark, root)
    letters = list(QUARTERLY_DATE_LETTERS.values())
    rows = _quarterly_letter_cells(tables, letters)
    raw = (
        rows.select(F.explode(F.array(*[F.col(cell(x)) for x in letters])).alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select("raw", packed_date(F.col("raw")).alias("as_date"), packed_date_text(F.col("raw")).alias("as_text"))


def recode_flag_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ASC approval flag cell, null included, with its recoded value."""
    raw = (
        _quarterly_letter_cells(CodeListTables(spark, root), ["AF"])
        .select(F.col("cell_af").alias("raw"))
        .distinct()
    )
    return raw.select("raw", recode_flag(F.col("raw")).alias("recoded"))
