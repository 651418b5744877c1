"""Reading release sheets by their layouts.

A release delivers one or more spreadsheet sheets. Their rows are stored as
decoded text cells, one column per sheet letter, and each sheet has a layout:
the 0-based row holding the column names, the selected column letters
(``'A, C'``, ``'A,D:AV'``) and an optional cap on the rows read below the header.

The layout tables are small (one row per sheet) and are joined to the stored
rows, which Spark broadcasts when the measured size allows. Every selection is
a Spark expression, so nothing is decoded on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.schemas import (
    ASC_HEADER_CHECKS,
    ASC_SHEET_LETTERS,
    DEFAULT_NULL_TOKENS,
    QUARTERLY_HEADER_CHECKS,
    QUARTERLY_NULL_TOKENS,
    QUARTERLY_SHEET_LETTERS,
)
from codeledger.sources.tables import CodeListTables

ASC = "asc"
QUARTERLY = "quarterly"
ASC_ROLES = ("approved", "excluded")

STORED_LETTERS = {ASC: ASC_SHEET_LETTERS, QUARTERLY: QUARTERLY_SHEET_LETTERS}
NULL_TOKENS = {ASC: DEFAULT_NULL_TOKENS, QUARTERLY: QUARTERLY_NULL_TOKENS}
HEADER_CHECKS = {ASC: ASC_HEADER_CHECKS, QUARTERLY: QUARTERLY_HEADER_CHECKS}


def cell(letter: str) -> str:
    """Stored column name of a sheet letter."""
    return f"cell_{letter.lower()}"


def letter_number(letters: Column) -> Column:
    """Spreadsheet column number of a letter name: A is 1, Z 26, AA 27."""
    return F.aggregate(
        F.split(F.upper(letters), ""),
        F.lit(0),
        lambda acc, ch: acc * 26 + (F.ascii(ch) - 64),
    )


def number_letter(n: Column) -> Column:
    """Letter name of a spreadsheet column number, up to three letters (XFD)."""

    def ch(k: Column) -> Column:
        return F.call_function("chr", k + 65)

    m = n - 1
    three = n - 703
    return (
        F.when(n <= 26, ch(m))
        .when(n <= 702, F.concat(ch(F.floor(m / 26) - 1), ch(m % 26)))
        .otherwise(F.concat(ch(F.floor(three / 676)), ch(F.floor((three % 676) / 26)), ch(three % 26)))
    )


def column_numbers(use_columns: Column) -> Column:
    """Ordered, de-duplicated column numbers of a ``use_columns`` selection.

    Items are separated by commas, with spaces around them ignored; an item is a
    letter name or an inclusive range ``X:Y``. A letter named twice keeps its
    first place.
    """
    items = F.filter(F.transform(F.split(use_columns, ","), lambda s: F.upper(F.trim(s))), lambda s: s != "")

    def expand(item: Column) -> Column:
        lo = letter_number(F.trim(F.split_part(item, F.lit(":"), F.lit(1))))
        hi = letter_number(F.trim(F.split_part(item, F.lit(":"), F.lit(2))))
        return F.when(F.instr(item, ":") > 0, F.sequence(lo, hi)).otherwise(F.array(letter_number(item)))

    return F.array_distinct(F.flatten(F.transform(items, expand)))


def column_mask(numbers: Column) -> Column:
    """A bit for each column number from 1 to 62, which covers all stored columns."""
    low = F.filter(numbers, lambda n: n.between(1, 62))
    return F.aggregate(low, F.lit(0).cast("long"), lambda mask, n: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), n)))


def column_letters(use_columns: Column) -> Column:
    """Ordered, de-duplicated upper-case letters of a ``use_columns`` selection."""
    return F.transform(column_numbers(use_columns), number_letter)


def letter_index(name: str) -> int:
    """Spreadsheet column number of a letter name, in Python."""
    n = 0
    for ch in name.strip().upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def layouts(tables: CodeListTables) -> DataFrame:
    """Sheet layouts with their selected letters and column numbers."""
    return tables.sheet_layouts.withColumns(
        {
            "col_numbers": column_numbers(F.col("use_columns")),
            "letters": column_letters(F.col("use_columns")),
        }
    )


def layout_letters(tables: CodeListTables) -> DataFrame:
    """One row per layout and selected letter, with its 1-based place in the selection."""
    return layouts(tables).select(
        "layout_id",
        F.posexplode("letters").alias("pos", "column_letter"),
    ).select("layout_id", (F.col("pos") + 1).alias("col_position"), "column_letter")


def sheet_rows(tables: CodeListTables, kind: str, letters: list[str] | None = None, as_array: bool = False) -> DataFrame:
    """Stored rows of every sheet of ``kind`` joined to their layout.

    Quarterly sheets are matched on the release alone (a quarterly release has
    one sheet); ASC sheets on release and sheet name. ``letters`` limits the
    stored cell columns read; by default all are kept. ``as_array`` gives them as
    one column ``cells``: dozens of columns carried through a join make the
    generated code too long for the JVM to compile.
    """
    keep = [cell(x) for x in (STORED_LETTERS[kind] if letters is None else letters)]
    keep = [F.array(*keep).alias("cells")] if as_array else keep
    numbers = column_numbers(F.col("use_columns"))
    lay = tables.sheet_layouts.select(
        "release_id", "sheet_name", "sheet_role", "header_row", "row_cap", numbers.alias("col_numbers"), column_mask(numbers).alias("col_mask")
    )
    if kind == QUARTERLY:
        rows = tables.anweb_sheet_rows.select("release_id", "sheet_row", *keep)
        lay = lay.where(F.col("sheet_role") == QUARTERLY)
        joined = rows.join(lay, "release_id")
    else:
        rows = tables.asc_sheet_rows.select("release_id", "sheet_name", "sheet_row", *keep)
        lay = lay.where(F.col("sheet_role").isin(*ASC_ROLES))
        joined = rows.join(lay, ["release_id", "sheet_name"])
    return joined


def data_region(sheet_row: Column | None = None) -> Column:
    """Rows below the header and, with a cap, at most ``row_cap`` sheet rows below it."""
    sheet_row = F.col("sheet_row") if sheet_row is None else sheet_row
    header = F.col("header_row") + 1
    return (sheet_row > header) & (F.col("row_cap").isNull() | (sheet_row <= header + F.col("row_cap")))


def header_region(sheet_row: Column | None = None) -> Column:
    sheet_row = F.col("sheet_row") if sheet_row is None else sheet_row
    return sheet_row == F.col("header_row") + 1


def data_rows(tables: CodeListTables, kind: str, letters: list[str] | None = None) -> DataFrame:
    """The data rows of every sheet of ``kind``; banner, header and note rows never appear."""
    return sheet_rows(tables, kind, letters).where(data_region())


def selects(letter: str) -> Column:
    """Whether the row's own layout selects the column ``letter``: one bit of its mask."""
    return F.col("col_mask").bitwiseAND(F.lit(1 << letter_index(letter)).cast("long")) != 0


def selected(letter: str) -> Column:
    """The row's cell at ``letter``, null where its own layout does not select that column."""
    return F.when(selects(letter), F.col(cell(letter)))


def positional_select(rows: DataFrame, kind: str, names: list[str]) -> DataFrame:
    """Add ``names`` to ``rows`` by position: the i-th column that the row's own layout selects gets ``names[i]``.

    A selection shorter than ``names``, or a column that is not stored, gives null cells.
    """
    cells = F.array(*[F.col(cell(x)) for x in STORED_LETTERS[kind]])
    return rows.withColumns({name: F.try_element_at(cells, F.try_element_at("col_numbers", F.lit(i + 1))) for i, name in enumerate(names)})


def null_tokens_of(name: str, kind: str) -> Column:
    """Column ``name`` with the missing-value tokens of the sheet kind turned into nulls.

    Written as one SQL ``IN`` list, which the optimizer turns into a hash-set
    lookup; this keeps the generated code small across dozens of columns.
    """
    tokens = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in NULL_TOKENS[kind])
    return F.expr(f"CASE WHEN `{name}` IN ({tokens}) THEN NULL ELSE `{name}` END")


def apply_null_tokens(c: Column, kind: str) -> Column:
    """Null when the whole cell text is a missing-value token of the sheet kind."""
    return F.when(~c.isin(*NULL_TOKENS[kind]), c)


def _bits(kind: str) -> Column:
    """For each stored column of ``kind`` in order, its bit in a layout's mask."""
    return F.lit([letter_index(x) for x in STORED_LETTERS[kind]])


def scan_cells(tables: CodeListTables, kind: str) -> DataFrame:
    """Long form of the data region: one row per data row and selected, non-null cell."""
    rows = sheet_rows(tables, kind, as_array=True).where(data_region())
    rows = rows.select("release_id", "sheet_name", "sheet_row", "col_mask", F.posexplode("cells").alias("place", "cell_value"))
    bit = F.call_function("shiftright", "col_mask", F.element_at(_bits(kind), F.col("place") + 1))
    rows = rows.where(F.col("cell_value").isNotNull() & (bit.bitwiseAND(F.lit(1).cast("long")) != 0))
    letter = F.element_at(F.lit(STORED_LETTERS[kind]), F.col("place") + 1)
    return rows.select("release_id", "sheet_name", "sheet_row", letter.alias("column_letter"), "cell_value")


def letter_cells(tables: CodeListTables, kind: str, letters: list[str]) -> DataFrame:
    """Data rows with the cells of ``letters``, each null where the layout does not select it.

    Only the stored columns of ``letters`` are read.
    """
    return data_rows(tables, kind, letters).withColumns({cell(x): selected(x) for x in letters})


def nonnull_selected_cells(tables: CodeListTables, kind: str) -> DataFrame:
    """Per data row, the number of selected cells that are non-null after null tokens."""

    def present(value: Column, place: Column) -> Column:
        bit = F.call_function("shiftright", "col_mask", F.element_at(_bits(kind), place + 1))
        return value.isNotNull() & (bit.bitwiseAND(F.lit(1).cast("long")) != 0) & ~value.isin(*NULL_TOKENS[kind])

    rows = sheet_rows(tables, kind, as_array=True).where(data_region())
    return rows.select("release_id", "sheet_name", "sheet_row", F.size(F.filter("cells", present)).alias("nonnull_cells"))


def workbook_scan(tables: CodeListTables) -> DataFrame:
    """Cells of the data region of every release sheet, by its layout, tokens not applied."""
    return scan_cells(tables, ASC).unionByName(scan_cells(tables, QUARTERLY))


def null_token_cells(tables: CodeListTables) -> DataFrame:
    """The scanned cells with the missing-value tokens of their sheet kind turned into nulls."""
    parts = [
        scan_cells(tables, kind).withColumn("cell_value", apply_null_tokens(F.col("cell_value"), kind))
        for kind in (ASC, QUARTERLY)
    ]
    return parts[0].unionByName(parts[1])


def _header_cells(tables: CodeListTables, kind: str, letters: list[str]) -> DataFrame:
    """The header row cells of every sheet of ``kind`` for ``letters``; absent rows give nulls."""
    lay = tables.sheet_layouts
    if kind == QUARTERLY:
        lay = lay.where(F.col("sheet_role") == QUARTERLY)
        rows = tables.anweb_sheet_rows.select("release_id", "sheet_row", *[cell(x) for x in letters])
        on = ["release_id"]
    else:
        lay = lay.where(F.col("sheet_role").isin(*ASC_ROLES))
        rows = tables.asc_sheet_rows.select("release_id", "sheet_name", "sheet_row", *[cell(x) for x in letters])
        on = ["release_id", "sheet_name"]
    header = (
        rows.join(lay.select(*on, "header_row"), on)
        .where(header_region())
        .drop("header_row", "sheet_row")
    )
    return lay.select("layout_id", "release_id", "sheet_name", "header_row", "use_columns").join(
        header, on, "left"
    )


def header_checks_of(tables: CodeListTables, kind: str) -> DataFrame:
    """One row per sheet of ``kind`` and checked column: expected text, found text and ok."""
    checks = HEADER_CHECKS[kind]
    letters = sorted({x for x, _ in checks})
    hdr = _header_cells(tables, kind, letters)
    pairs = F.array(
        *[
            F.struct(F.lit(x).alias("column_letter"), F.lit(text).alias("expected"), F.col(cell(x)).alias("found"))
            for x, text in checks
        ]
    )
    return hdr.select("release_id", "sheet_name", F.inline(pairs)).withColumn(
        "ok", F.coalesce(F.col("found") == F.col("expected"), F.lit(False))
    )


def header_checks(tables: CodeListTables) -> DataFrame:
    """One row per sheet and checked column: the expected header text, what was found, and ok.

    ``release_ok`` is true when every check of every sheet of the release passes.
    """
    checked = header_checks_of(tables, ASC).unionByName(header_checks_of(tables, QUARTERLY))
    per_release = checked.groupBy("release_id").agg(F.bool_and("ok").alias("release_ok"))
    return checked.join(per_release, "release_id")


def accepted_releases(tables: CodeListTables, kind: str) -> DataFrame:
    """Releases of ``kind`` whose every sheet carries the expected header texts.

    Returns one row per accepted release with its publisher, dates and path. A
    release's sheets all share its kind, so only that kind's checks are read.
    """
    ok = (
        header_checks_of(tables, kind)
        .groupBy("release_id")
        .agg(F.bool_and("ok").alias("release_ok"))
        .where("release_ok")
        .select("release_id")
    )
    return tables.list_releases.where(F.col("list_kind") == kind).join(ok, "release_id", "left_semi")


def rejected_releases(tables: CodeListTables, kind: str) -> DataFrame:
    """Releases of ``kind`` left out by the header check, with the failed checks."""
    failed = (
        header_checks_of(tables, kind)
        .where(~F.col("ok"))
        .groupBy("release_id")
        .agg(
            F.sort_array(
                F.collect_set(F.concat_ws(":", "sheet_name", "column_letter", F.coalesce("found", F.lit("<absent>"))))
            ).alias("failed_checks")
        )
    )
    rel = tables.list_releases.where(F.col("list_kind") == kind)
    no_sheet = rel.join(tables.sheet_layouts.select("release_id"), "release_id", "left_anti").withColumn(
        "failed_checks", F.array(F.lit("<no sheet>"))
    )
    return rel.join(failed, "release_id").unionByName(no_sheet)
