"""Key-based merges: every case of inserting, updating and keeping rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from codeledger.operators.upsert import RepeatedKeyError, insert_select, repeated_keys, upsert

SCHEMA = "k1 string, k2 int, upd string, keep string"


def merge(spark, target, source, **kw):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    out = upsert(t, s, ["k1", "k2"], ["upd"], **kw)
    return sorted(tuple(r) for r in out.collect())


def key(r):
    return tuple("" if v is None else str(v) for v in r)


@pytest.mark.parametrize(
    "target, source, expected",
    [
        ([("A", 1, "x", "p")], [("B", 1, "y", "q")], [("A", 1, "x", "p"), ("B", 1, "y", "q")]),
        ([("A", 1, "x", "p")], [("A", 1, "y", "q")], [("A", 1, "y", "p")]),
        ([("A", 1, "x", "p")], [("A", 1, None, "q")], [("A", 1, None, "p")]),
        ([("A", 1, "x", None)], [("A", 1, "y", "q")], [("A", 1, "y", None)]),
        ([("A", 1, "x", "p")], [], [("A", 1, "x", "p")]),
        ([("A", None, "x", "p")], [("A", None, "y", "q")], [("A", None, "x", "p"), ("A", None, "y", "q")]),
        ([], [("A", 1, "y", "q"), ("A", 1, "z", "q"), ("A", 1, None, "q")], [("A", 1, "z", "q")]),
        ([], [("A", None, "y", "q"), ("A", None, "y", "q")], [("A", None, "y", "q"), ("A", None, "y", "q")]),
        ([("A", 1, "x", "p"), ("A", 1, "w", "p")], [("A", 1, "y", "q")], [("A", 1, "y", "p"), ("A", 1, "y", "p")]),
    ],
)
def test_upsert_cases(spark, target, source, expected):
    assert sorted(merge(spark, target, source), key=key) == sorted(expected, key=key)


def test_repeated_key_is_an_error_when_asked(spark):
    with pytest.raises(RepeatedKeyError):
        merge(spark, [("A", 1, "x", "p")], [("A", 1, "y", "q"), ("A", 1, "z", "q")], on_duplicate="error")


def test_repeated_null_key_is_never_an_error(spark):
    got = merge(spark, [], [("A", None, "y", "q"), ("A", None, "y", "q")], on_duplicate="error")
    assert len(got) == 2


def test_repeated_keys_report(spark):
    s = spark.createDataFrame([("A", 1, "y", "q"), ("A", 1, "z", "q"), ("A", None, "y", "q"), ("A", None, "y", "q")], SCHEMA)
    assert [tuple(r) for r in repeated_keys(s, ["k1", "k2"]).collect()] == [("A", 1, 2)]


def test_order_decides_which_repeat_wins(spark):
    got = merge(spark, [], [("A", 1, "y", "q"), ("A", 1, "z", "r")], order=[F.col("keep")])
    assert got == [("A", 1, "z", "r")]


def test_merge_never_loses_target_rows_and_is_idempotent(spark):
    target = [("A", 1, "x", "p"), ("B", None, "x", "p"), ("C", 3, None, None)]
    source = [("A", 1, "y", "q"), ("D", 4, "z", "s")]
    once = merge(spark, target, source)
    t2 = spark.createDataFrame(once, SCHEMA)
    twice = sorted(tuple(r) for r in upsert(t2, spark.createDataFrame(source, SCHEMA), ["k1", "k2"], ["upd"]).collect())
    assert len(once) == 4 and once == twice


def test_insert_select_matches_by_position(spark):
    t = spark.createDataFrame([("A", 1, "x", "p")], SCHEMA)
    s = spark.createDataFrame([("B", "2", "y", "q")], "a string, b string, c string, d string")
    got = sorted(tuple(r) for r in insert_select(t, s).collect())
    assert got == [("A", 1, "x", "p"), ("B", 2, "y", "q")]
