"""Column selections, and lists read while layouts change."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from codeledger.plans import lists
from codeledger.sources.sheets import QUARTERLY, column_letters, scan_cells
from codeledger.sources.tables import CodeListTables

SELECTIONS = {
    "A,D:AV": ["A"] + [chr(c) for c in range(ord("D"), ord("Z") + 1)] + ["A" + chr(c) for c in range(ord("A"), ord("V") + 1)],
    "A, C": ["A", "C"],
    " a , b ": ["A", "B"],
    "A,A:C": ["A", "B", "C"],
    "Z:AB": ["Z", "AA", "AB"],
    "XFD": ["XFD"],
    "AZ,BA": ["AZ", "BA"],
}


def test_selected_letters(spark):
    df = spark.createDataFrame([(t,) for t in SELECTIONS], "use_columns string")
    got = {r[0]: list(r[1]) for r in df.select("use_columns", column_letters(F.col("use_columns"))).collect()}
    assert got == SELECTIONS


def test_no_row_is_lost_when_layouts_change_in_a_session(spark, tiny, tmp_path):
    """The same folder is read with its given layouts, then with rewritten ones."""
    for name in os.listdir(tiny):
        if name != "sheet_layouts.parquet":
            os.symlink(os.path.join(tiny, name), tmp_path / name)
    given = spark.read.parquet(f"{tiny}/sheet_layouts.parquet")
    counts = []
    for use_columns in (F.col("use_columns"), F.when(F.col("sheet_role") == "quarterly", "A,D:AU").otherwise(F.concat(F.lit(" "), "use_columns"))):
        given.withColumn("use_columns", use_columns).write.mode("overwrite").parquet(str(tmp_path / "sheet_layouts.parquet"))
        tables = CodeListTables(spark, str(tmp_path))
        counts.append((lists.quarterly_rows(tables).count(), lists.build_asc_list(tables).count()))
    assert counts[0] == counts[1] and min(counts[0]) > 0
    letters = {r[0] for r in scan_cells(tables, QUARTERLY).select("column_letter").distinct().collect()}
    assert "AV" not in letters and "AU" in letters
