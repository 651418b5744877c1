"""CSV and Parquet round trips and publishing complete versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from codeledger.plans import asc
from codeledger.session import job_dir
from codeledger.schemas import ASC_LIST_SCHEMA
from codeledger.sources import sinks


def rows():
    # Made-up list rows with text that trips naive CSV handling.
    return [
        (1, 7, "00100", 'Say "hi", then\nleave', "N", None, "Y", dt.date(2020, 1, 1), dt.date(2020, 12, 31),
         dt.date(2020, 3, 1), dt.date(2020, 3, 1), "Raw asc data from CMS"),
        (1, 7, " 0535T ", "  padded  ", "Y", dt.date(2020, 3, 1), "Y", dt.date(2020, 1, 1), dt.date(2020, 12, 31),
         dt.date(2020, 3, 1), dt.date(2020, 3, 1), "a,b"),
        (2, 8, None, None, "N", None, None, None, None, None, None, None),
    ]


def test_csv_round_trip_keeps_values(spark):
    base = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame(rows(), ASC_LIST_SCHEMA)
    path = sinks.publish(df, f"{base}/asc", fmt="csv")
    back = sinks.read_published(spark, f"{base}/asc", ASC_LIST_SCHEMA, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows(), key=str)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.strip().split(",")[0] == "release_id"


def test_newest_complete_version_wins_and_old_ones_stay(spark):
    base = tempfile.mkdtemp(prefix="run-")
    first = sinks.publish(spark.createDataFrame([(1,)], "x int"), f"{base}/t")
    second = sinks.publish(spark.createDataFrame([(2,)], "x int"), f"{base}/t")
    assert sinks.read_published(spark, f"{base}/t", spark.createDataFrame([], "x int").schema).collect()[0][0] == 2
    assert os.path.exists(first.replace("file:", "")) and os.path.exists(second.replace("file:", ""))


def test_failed_write_leaves_previous_version(spark):
    base = tempfile.mkdtemp(prefix="run-")
    sinks.publish(spark.createDataFrame([(1,)], "x int"), f"{base}/t")
    bad = spark.createDataFrame([("a",)], "s string").selectExpr("CAST(assert_true(s = 'b') AS INT) AS x")
    with pytest.raises(Exception):
        sinks.publish(bad, f"{base}/t")
    schema = spark.createDataFrame([], "x int").schema
    assert [r[0] for r in sinks.read_published(spark, f"{base}/t", schema).collect()] == [1]


def test_second_run_replaces_the_list_and_keeps_the_first_readable(spark, tiny):
    """Each run of a sink publishes a new version at the same place; a failed one changes nothing."""
    base = job_dir(spark, "asc_list_csv", tiny)
    first = asc.csv_sink(spark, tiny)
    rows, before = first.count(), sinks.complete_versions(spark, base)
    asc.csv_sink(spark, tiny)
    after = sinks.complete_versions(spark, base)
    assert len(after) == len(before) + 1 and after[:-1] == before and first.count() == rows
    with pytest.raises(Exception, match="raise_error|USER_RAISED|stop"):
        sinks.publish(spark.range(3).selectExpr("raise_error('stop') AS x"), base)
    assert sinks.latest_version(spark, base) == after[-1]
