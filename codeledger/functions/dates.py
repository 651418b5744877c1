"""Column functions for run dates and the calendar rules of the jobs.

The clock is never read: every job takes its run date (``as_of``) as a column
or a literal, so a rerun of a release stamps the same values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_date(as_of: dt.date | str | Column) -> Column:
    """The run date as a ``DATE`` column."""
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def run_year(d: Column) -> Column:
    return F.year(d)


def run_month(d: Column) -> Column:
    return F.month(d)


def year_text(d: Column) -> Column:
    """The year as four-digit text."""
    return F.lpad(F.year(d).cast("string"), 4, "0")


def year_begin(d: Column) -> Column:
    """1 January of the date's year."""
    return F.make_date(F.year(d), F.lit(1), F.lit(1))


def year_end(d: Column) -> Column:
    """31 December of the date's year."""
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def effective_year(d: Column, rollover_month: int = 8) -> Column:
    """Next year from ``rollover_month`` on, else the date's own year."""
    return F.when(F.month(d) >= rollover_month, F.year(d) + 1).otherwise(F.year(d))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
