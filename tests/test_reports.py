"""Rejected releases, newest versions and stale keys on rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from made_tables import QUARTERLY, delivery, folder, layout, sheet

from codeledger.operators.upsert import repeated_keys
from codeledger.plans import cells, code_dimension
from codeledger.schemas import CODE_DIM_KEY, INPUT_SCHEMAS
from codeledger.session import job_dir
from codeledger.sources import sinks


def item(code, text, edited, added="20240101", group="YY", ended=None):
    """A quarterly sheet row: code, short description, ASC flag, and the dates added, of the last action and of the end."""
    return {"A": code, "E": text, "AF": group, "AG": "20250101", "AS": added, "AT": edited, "AU": ended}


def held(code, text, group_begin=dt.date(2025, 1, 1), added=dt.date(2024, 1, 1)):
    return (1, code, text, "Y", group_begin, None, added, dt.date(2024, 2, 2), "made up")


@pytest.fixture(scope="module")
def root(spark):
    rows = [
        item("A1001", "old", "20250101"), item("A1001", "new", "20250301"), item("A1001", "new", "20250301", ended="20251231"),
        item("A1002", "open", None), item("A1002", "dated", "20250401"), item(None, "no code", "20250101"), item("A1003", None, "20250101"),
    ]
    bad = [(2, 1, *[None if i == 45 else "HCPC" if i == 0 else "other" for i in range(48)])]
    return folder(
        spark,
        list_releases=[delivery(1, published=dt.date(2025, 1, 5)), delivery(2, published=dt.date(2025, 4, 5)), delivery(3)],
        sheet_layouts=[layout(1), layout(2)],
        anweb_sheet_rows=sheet(QUARTERLY, 1, rows) + bad,
        code_dim_main=[held("A1001", "new"), held("A1001", "older"), held("A1001", "older"), held("A1003", None), held("A9999", "gone")],
        code_dim_mirror=[held("A1002", "open", group_begin=None)],
    )


def test_each_failed_check_of_a_rejected_release_is_listed(spark, root):
    found = cells.release_rejections(spark, root).collect()
    assert {(r.release_id, r.file_path, r.column_letter, r.expected, r.found) for r in found} == {
        (2, "file-2", letter, text, None if letter == "AT" else "other")
        for letter, text in {"AG": "ASC_DT", "AJ": "OPPS_DT", "AS": "ADD DT", "AT": "ACT EFF DT", "AU": "TERM DT"}.items()
    }


def test_only_newest_versions_stay_and_shared_keys_are_reported(spark, root):
    found = [(r.hcpcs_code, r.hcpcs_description, r.hcpcs_group_end_dt) for r in code_dimension.code_dimension_latest_only(spark, root).collect()]
    ended = dt.date(2025, 12, 31)
    assert sorted(found, key=str) == sorted([("A1001", "new", None), ("A1001", "new", ended), ("A1002", "open", None), (None, "no code", None), ("A1003", None, None)], key=str)
    schema = repeated_keys(spark.createDataFrame([], INPUT_SCHEMAS["code_dim_main"]), CODE_DIM_KEY).schema
    shared = sinks.read_published(spark, job_dir(spark, "latest_only_repeated_keys", root), schema).collect()
    assert [(r.hcpcs_code, r.row_count) for r in shared] == [("A1001", 2)]


def test_keys_that_the_feed_lacks_are_stale_in_their_own_copy(spark, root):
    found = {(r.target, r.hcpcs_code, r.hcpcs_description, r.n_rows, r.reason) for r in code_dimension.stale_dimension_rows(spark, root).collect()}
    assert found == {("main", "A1001", "older", 2, "replaced"), ("main", "A9999", "gone", 1, "code_gone"), ("mirror", "A1002", "open", 1, "replaced")}
