"""The two list builders: the quarterly code list and the ASC list.

Both run over every delivered release at once. Each release's run date is its
``published_on``, so a rerun stamps the same values. Rows are de-duplicated
within a release; that distinct is the only shuffle. Jobs that need few columns
or no distinct rows have functions of their own, which shuffle less or nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.functions import (
    packed_date,
    restore_leading_zeros,
    strip_whitespace,
    to_text,
    year_begin,
    year_end,
    year_text,
)
from codeledger.schemas import (
    ASC_APPROVED_USER,
    ASC_EXCLUDED_USER,
    ASC_LIST_COLUMNS,
    ASC_LIST_SCHEMA,
    QUARTERLY_DATE_COLUMNS,
    QUARTERLY_LIST_SCHEMA,
    QUARTERLY_SHEET_NAMES,
)
from codeledger.sources.sheets import (
    ASC,
    QUARTERLY,
    STORED_LETTERS,
    accepted_releases,
    cell,
    null_tokens_of,
    data_rows,
    positional_select,
)
from codeledger.sources.tables import CodeListTables

#: Whole list rows that a task holds at most, about, while repeats are removed.
TASK_ROWS = 250_000
RELEASE_COLUMNS = ["release_id", "publisher_id", "published_on", "release_month"]


def quarterly_rows(tables: CodeListTables) -> DataFrame:
    """Named data rows of accepted quarterly releases, null tokens applied, blank rows dropped.

    This is the list before any cleaning or de-duplication: one row per stored
    data row with ``sheet_row`` and the release columns. The list stands in the
    sheet columns A and D to AV, whatever else a layout selects.
    """
    acc = accepted_releases(tables, QUARTERLY).select(*RELEASE_COLUMNS)
    rows = data_rows(tables, QUARTERLY).join(acc, "release_id")
    letters = [x for x in STORED_LETTERS[QUARTERLY] if x not in ("B", "C")]
    named = rows.withColumns({name: F.col(cell(x)) for name, x in zip(QUARTERLY_SHEET_NAMES, letters, strict=True)})
    return (
        named.select(
            *RELEASE_COLUMNS,
            "sheet_row",
            *[null_tokens_of(n, QUARTERLY).alias(n) for n in QUARTERLY_SHEET_NAMES],
        )
        .dropna(how="all", subset=QUARTERLY_SHEET_NAMES)
    )


def clean_quarterly(rows: DataFrame) -> DataFrame:
    """Strip the code, read the packed dates and stamp the release year; nothing else changes."""
    changes: dict[str, Column] = {"hcpcs_code": strip_whitespace(F.col("hcpcs_code"))}
    changes.update({c: packed_date(F.col(c)) for c in QUARTERLY_DATE_COLUMNS})
    changes["clndr_hcpcs_yr_num"] = year_text(F.col("published_on"))
    return rows.withColumns(changes)


def listed_rows(tables: CodeListTables) -> DataFrame:
    """The rows of :func:`build_quarterly_list`, some of them several times.

    For jobs to which repeats make no difference: they read the columns they need, and no whole rows are shuffled.
    """
    return clean_quarterly(quarterly_rows(tables)).select(*QUARTERLY_LIST_SCHEMA.fieldNames())


def row_digest(columns: list[str]) -> Column:
    """A 128-bit digest that tells whole rows apart, nulls included."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})))


def list_columns(tables: CodeListTables, columns: list[str]) -> DataFrame:
    """``columns`` of every row of :func:`build_quarterly_list`; rows that differ elsewhere are told apart by a digest."""
    rows = listed_rows(tables)
    return rows.select(*columns, row_digest(rows.columns).alias("_row")).distinct().select(*columns)


def build_quarterly_list(tables: CodeListTables, check_length: bool = False) -> DataFrame:
    """Every accepted quarterly release cleaned into the 47-column list stamped with its year.

    ``check_length`` additionally keeps only five-character codes. Rows are dealt out
    before repeats are removed, so that a task holds its share of them and not all rows of a file's part.
    """
    rows = listed_rows(tables)
    tasks = tables.anweb_sheet_rows.count() // TASK_ROWS + 1
    many = [tasks] if tasks > int(tables.spark.conf.get("spark.sql.shuffle.partitions")) else []
    out = rows.repartition(*many, *rows.columns).distinct()
    if check_length:
        out = out.where(F.char_length("hcpcs_code") == 5)
    return out


def asc_rows(tables: CodeListTables) -> DataFrame:
    """Code and description rows of accepted ASC releases, tokens applied, blank rows dropped."""
    acc = accepted_releases(tables, ASC).select(*RELEASE_COLUMNS)
    rows = positional_select(data_rows(tables, ASC).join(acc, "release_id"), ASC, ["code", "description"])
    return (
        rows.select(
            *RELEASE_COLUMNS,
            "sheet_name",
            "sheet_role",
            "sheet_row",
            null_tokens_of("code", ASC).alias("code"),
            null_tokens_of("description", ASC).alias("description"),
        )
        .dropna(how="all", subset=["code", "description"])
    )


def asc_stamps(role: Column, as_of: Column) -> dict[str, Column]:
    """The constant flag, validity and audit columns of a sheet role on a run date."""
    excluded = role == "excluded"
    return {
        "hcpcs_asc_excluded": F.when(excluded, F.lit("Y")).otherwise(F.lit("N")),
        "hcpcs_asc_excluded_dt": F.when(excluded, as_of),
        "hcpcs_group": F.lit("Y"),
        "hcpcs_group_begin_dt": year_begin(as_of),
        "hcpcs_group_end_dt": year_end(as_of),
        "added_to_file_date": as_of,
        "last_edit_date": as_of,
        "user_id": F.when(excluded, F.lit(ASC_EXCLUDED_USER)).otherwise(F.lit(ASC_APPROVED_USER)),
    }


def build_asc_list(tables: CodeListTables) -> DataFrame:
    """Every accepted ASC release turned into the stamped ten-column list.

    Approved and excluded sheets are combined; a code both approved and excluded
    keeps one row of each, because their stamps differ.
    """
    rows = asc_rows(tables)
    stamps = asc_stamps(F.col("sheet_role"), F.col("published_on"))
    return (
        rows.select(
            "release_id",
            "publisher_id",
            restore_leading_zeros(to_text(F.col("code"))).alias("hcpcs_code"),
            F.col("description").alias("hcpcs_description"),
            *[stamps[c].alias(c) for c in ASC_LIST_COLUMNS[2:]],
        )
        .select(*ASC_LIST_SCHEMA.fieldNames())
        .distinct()
    )
