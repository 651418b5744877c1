"""Column functions for flags and audit labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode_flag(c: Column, approved: str = "YY", recoded: str = "Y") -> Column:
    """``recoded`` when the cell is exactly ``approved``; everything else is null."""
    return F.when(c == approved, F.lit(recoded))


def audit_user(label: str, user: str | None = None) -> Column:
    """A provenance label followed by the user; the session user when none is given."""
    who = F.lit(user) if user is not None else F.current_user()
    return F.concat(F.lit(label), who)
