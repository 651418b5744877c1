"""Scalar column functions on hand-built rows, including odd and missing values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from codeledger.functions import (
    effective_year,
    packed_date,
    packed_date_text,
    recode_flag,
    restore_leading_zeros,
    strip_whitespace,
    to_text,
    year_begin,
    year_end,
)
from codeledger.sources.sheets import QUARTERLY, ASC, apply_null_tokens


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, fn, values, kind="string"):
    df = one_column(spark, values, kind)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_restore_leading_zeros_pads_three_and_four(spark):
    got = apply(spark, restore_leading_zeros, ["100", "1234", "12A", "7", "12", "A0021", "1234567", None, "100 "])
    assert got == ["00100", "01234", "0012A", "7", "12", "A0021", "1234567", None, "0100 "]


def test_restore_leading_zeros_is_idempotent(spark):
    values = ["100", "1234", "12A", "7", "A0021", "1234.0", " 12"]
    once = apply(spark, restore_leading_zeros, values)
    twice = apply(spark, restore_leading_zeros, once)
    assert once == twice


def test_to_text_drops_point_zero_of_whole_numbers_only(spark):
    got = apply(spark, to_text, ["1234.0", "100.0", "0535T", "12.05", "1.0.0", " 10.0", "10"])
    assert got == ["1234", "100", "0535T", "12.05", "1.0.0", " 10.0", "10"]


def test_strip_whitespace_removes_unicode_space_from_both_ends(spark):
    raw = ["\tA0021 ", "　B1 2\n", "\x1cC3\x1f", "   ", "D4", None, " E5 "]
    got = apply(spark, strip_whitespace, raw)
    assert got == ["A0021", "B1 2", "C3", "", "D4", None, "E5"]
    assert apply(spark, strip_whitespace, got) == got
    assert got == [v.strip() if v is not None else None for v in raw]


def test_packed_date_reads_real_dates_only(spark):
    got = apply(spark, packed_date, ["20200101", "20200101.0", "20200230", "2020011", "abcdefgh", None, "202001010"])
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 1, 1), None, None, None, None, None]


def test_packed_date_text_slices_without_validation(spark):
    got = apply(spark, lambda c: packed_date_text(c, missing="nan--"), ["20200230", "2020011", "20200101.0", None, ""])
    assert got == ["2020-02-30", "2020-01-1", "2020-01-01", "nan--", "--"]


def test_recode_flag(spark):
    assert apply(spark, recode_flag, ["YY", "Y", "yy", None, "NN"]) == ["Y", None, None, None, None]


def test_effective_year_rolls_over_in_august(spark):
    got = apply(spark, effective_year, [dt.date(2020, 7, 31), dt.date(2020, 8, 1), dt.date(2020, 12, 31)], "date")
    assert got == [2020, 2021, 2021]


def test_year_bounds(spark):
    d = [dt.date(2021, 6, 15)]
    assert apply(spark, year_begin, d, "date") == [dt.date(2021, 1, 1)]
    assert apply(spark, year_end, d, "date") == [dt.date(2021, 12, 31)]


@pytest.mark.parametrize(
    "kind, values, expected",
    [
        (QUARTERLY, ["0", "0.0", "NA", "00", "10", "A0", " NA", "nan", "", "#N/A"], [None, None, None, "00", "10", "A0", " NA", None, None, None]),
        (ASC, ["0", "NA", "N/A", "null", "NULL", "x"], ["0", None, None, None, None, "x"]),
    ],
)
def test_null_tokens_match_whole_untrimmed_text(spark, kind, values, expected):
    assert apply(spark, lambda c: apply_null_tokens(c, kind), values) == expected
