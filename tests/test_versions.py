"""Version ranks: gaps after ties, nulls first when descending, and reranking."""

from __future__ import annotations

import datetime as dt

from codeledger.operators.versions import latest_versions, rank_versions, rerank


def test_rank_with_nulls_first_and_gaps(spark):
    rows = [
        ("A", "2020", None),
        ("A", "2020", dt.date(2020, 3, 1)),
        ("A", "2020", dt.date(2020, 3, 1)),
        ("A", "2020", dt.date(2020, 1, 1)),
        ("A", "2019", None),
        (None, "2020", dt.date(2020, 1, 1)),
        (None, "2021", dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "code string, yr string, act date")
    got = sorted(
        (r["code"] or "", r["yr"], str(r["act"]), r["version_rank"])
        for r in rank_versions(df, ["code"], ["yr", "act"]).collect()
    )
    assert got == sorted(
        [
            ("A", "2020", "None", 1),
            ("A", "2020", "2020-03-01", 2),
            ("A", "2020", "2020-03-01", 2),
            ("A", "2020", "2020-01-01", 4),
            ("A", "2019", "None", 5),
            ("", "2021", "2020-01-01", 1),
            ("", "2020", "2020-01-01", 2),
        ]
    )
    ranked = rank_versions(df, ["code"], ["yr", "act"])
    again = rerank(ranked, ["code"], "version_rank")
    assert all(r["rerank"] == r["version_rank"] for r in again.collect())
    assert latest_versions(ranked).count() == 2
