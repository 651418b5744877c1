"""Long descriptions, the combined reference, archived lists and the repeated merge, on rows written by hand."""

from __future__ import annotations

import datetime as dt

from made_tables import ASC, QUARTERLY, delivery, folder, layout, sheet

from codeledger.plans import asc_final, history, reference
from codeledger.schemas import QUARTERLY_SHEET_LETTERS, QUARTERLY_SHEET_NAMES
from codeledger.session import job_dir
from codeledger.sources.sinks import latest_version


def test_long_descriptions_join_continuations_and_publish_strays(spark):
    rows = [
        {"A": "A1000", "C": "4", "D": "no line above"},
        {"A": "A1000 ", "C": "3", "D": "first"},
        {"A": "A1000", "C": "4", "D": "second "},
        {"A": "A1000", "C": "7", "D": "another kind"},
        {"A": "A1000", "C": "4", "D": None},
        {"A": "B2000", "C": "4", "D": "other code"},
        {"A": "A1000", "C": "4", "D": "third"},
        {"A": None, "C": "3", "D": None},
        {"A": None, "C": "4", "D": None},
        {"A": "A1000", "C": "3", "D": "again"},
    ]
    stored = sheet(QUARTERLY, 1, rows)
    root = folder(spark, list_releases=[delivery(1)], sheet_layouts=[layout(1)], anweb_sheet_rows=stored + stored[-1:])
    found = {r["sheet_row"]: (r["hcpcs_code"], r["n_lines"], r["full_description"]) for r in reference.full_long_descriptions(spark, root).collect()}
    assert found == {3: ("A1000", 4, "first second  third"), 9: (None, 2, None), 11: ("A1000", 1, "again")}
    strays = spark.read.parquet(latest_version(spark, job_dir(spark, "stray_continuation_lines", root)))
    assert {r["sheet_row"] for r in strays.collect()} == {2, 7}


def two_lists(spark):
    """A quarterly list and an ASC list, each with an older and a later release that don't count."""
    day = {1: dt.date(2024, 1, 5), 2: dt.date(2025, 7, 1), 3: dt.date(2025, 8, 1)}
    quarterly = sheet(QUARTERLY, 1, [{"A": "OLD01"}]) + sheet(QUARTERLY, 3, [{"A": "NEW01"}])
    quarterly += sheet(QUARTERLY, 2, [{"A": "A1000", "E": "walker"}, {"A": "A1000", "E": "frame"}, {"A": "B2000"}])
    asc = sheet(ASC, 4, [{"A": "A1000", "B": "Walker"}, {"A": "C3000", "B": "Lens"}])
    releases = [delivery(i, published=d) for i, d in day.items()] + [delivery(4, ASC, published=day[2])]
    return folder(
        spark,
        list_releases=releases,
        sheet_layouts=[layout(1), layout(2), layout(3), layout(4, ASC)],
        anweb_sheet_rows=quarterly,
        asc_sheet_rows=asc,
    )


def test_combined_reference_has_codes_of_either_current_list(spark):
    found = {r["hcpcs_code"]: tuple(r)[2:] for r in reference.combined_code_reference(spark, two_lists(spark)).collect()}
    assert found == {
        "A1000": (True, False, "approved", ["frame", "walker"], ["Walker"], None),
        "B2000": (True, False, None, [], [], None),
        "C3000": (False, False, "approved", [], ["Lens"], None),
    }


def test_codes_as_of_takes_the_latest_release_by_then(spark):
    root = two_lists(spark)
    assert {r["hcpcs_code"] for r in history.codes_as_of(spark, root, dt.date(2025, 6, 30)).collect()} == {"OLD01"}
    assert {r["hcpcs_code"] for r in history.codes_as_of(spark, root, dt.date(2025, 7, 31)).collect()} == {"A1000", "B2000"}


def archive(archive_id, shift, columns, header_row=2):
    """An archived sheet with one code, whose list columns start ``shift`` columns to the right."""
    cells = {"hcpcs_code": " A1000", "long_description": "A walker", "term_dt": "20240131", "price1": "NaN"}
    rows = [[*[None] * shift, *[source.get(n) for n in QUARTERLY_SHEET_NAMES]] for source in (reference.ARCHIVE_HEADERS, cells)]
    stored = [(archive_id, header_row + 1 + i, *(row + [None] * 49)[:49]) for i, row in enumerate(rows)]
    return (archive_id, 1, dt.date(2009, 1, 2), header_row, columns), stored


def test_archived_lists_are_named_by_position(spark):
    made = [archive(1, 0, "A:AT"), archive(2, 3, "d : aw"), archive(3, 1, "A:AT"), archive(4, 0, "A:AS")]
    root = folder(spark, archive_layouts=[a for a, _ in made], archive_sheet_rows=[r for _, rows in made for r in rows])
    found = {r["archive_id"]: r for r in reference.quarterly_list_by_letter_layout(spark, root).collect()}
    assert set(found) == {1, 2}  # the third has its headers elsewhere, the fourth selects too few columns
    for row in found.values():
        assert (row["hcpcs_code"], row["long_description"], row["term_dt"]) == ("A1000", "A walker", dt.date(2024, 1, 31))
        assert row["clndr_hcpcs_yr_num"] == "2009"
    left_out = spark.read.parquet(latest_version(spark, job_dir(spark, "archives_left_out", root)))
    assert {r["archive_id"] for r in left_out.collect()} == {3, 4}


def test_a_repeated_merge_adds_rows_without_a_full_key_again(spark):
    letter = dict(zip(QUARTERLY_SHEET_NAMES, ["A", *QUARTERLY_SHEET_LETTERS[3:]], strict=True))
    approved = {letter["asc_grp"]: "YY", letter["asc_dt"]: "20240101"}
    rows = [{"A": "A1000", **approved, letter["term_dt"]: "20261231"}, {"A": "B2000", **approved}]
    root = folder(spark, list_releases=[delivery(1)], sheet_layouts=[layout(1)], anweb_sheet_rows=sheet(QUARTERLY, 1, rows))
    assert [(r["hcpc_cd"], r["copies"]) for r in asc_final.asc_final_rerun(spark, root).collect()] == [("B2000", 2)]
