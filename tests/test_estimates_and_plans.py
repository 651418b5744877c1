"""Estimates against exact answers, and the shape of the physical plans."""

from __future__ import annotations

from codeledger.plans import asc_final, code_dimension, history, lists, quarterly, reference
from codeledger.sources.tables import CodeListTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_evaluation(spark, sf001):
    for job in (
        quarterly.quarterly_list,
        asc_final.asc_final_feed,
        code_dimension.code_dimension_feed,
        code_dimension.rank_code_versions,
    ):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sheet_scan_reads_only_needed_columns(spark, sf001):
    from codeledger.plans import cells

    text = cells.strip_whitespace_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "cell_" in line]
    assert scans and all("cell_b" not in s and "cell_av" not in s for s in scans)


def shuffles(df) -> list[str]:
    """What each shuffle of a plan deals its rows by."""
    return [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]


def test_jobs_that_need_few_columns_shuffle_no_whole_rows(spark, tiny):
    jobs = (quarterly.select_columns, history.asc_codes_missing_from_list, history.code_description_periods)
    current = reference.current_quarterly_list(CodeListTables(spark, tiny)).select("hcpcs_code").distinct()
    for df in (*(job(spark, tiny) for job in jobs), current):
        assert shuffles(df) and not [line for line in shuffles(df) if "price1" in line]


def test_no_rows_are_gathered_before_the_whole_list_is_dealt_out(spark, tiny):
    lines = plan_text(lists.build_quarterly_list(CodeListTables(spark, tiny))).splitlines()
    dealt = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "price1" in line)
    assert not [line for line in lines[dealt:] if "HashAggregate" in line and "price1" in line]
