"""Ranking the published versions of each code.

A version is a distinct combination of a code's published attributes. Versions
rank within their code, newest first, with ties sharing a rank and the next rank
skipping (1, 2, 2, 4); nulls sort first, as in descending database order.

A window over the code would send every version of a hot code (a catch-all
code can hold a large share of all rows) to one task. Instead the rank is
computed from counts: versions are counted per distinct sort value, which is a
partial aggregation, and only those distinct values are ranked in a window.
Their number per code is bounded by the calendar (years times dates), not by
the number of rows. The ranks are then joined back on code and sort value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc_nulls_first(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def rank_versions(
    versions: DataFrame,
    partition: list[str],
    order: list[str],
    rank_name: str = "version_rank",
) -> DataFrame:
    """Add a gapped rank of each row within ``partition`` by ``order`` descending, nulls first.

    Rows equal in ``order`` share a rank; the rank is one more than the number of
    rows in the partition with a strictly greater sort value.
    """
    keys = partition + order
    counts = versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(*[_desc_nulls_first(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *keys, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_name)
    )
    v, r = versions.alias("v"), ranks.alias("r")
    return v.join(r, [F.col(f"v.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]).select(
        *[F.col(f"v.{c}") for c in versions.columns], F.col(f"r.{rank_name}")
    )


def rerank(ranked: DataFrame, partition: list[str], rank_col: str, name: str = "rerank") -> DataFrame:
    """Rank rows again by an existing rank, ascending; ties share and the next skips."""
    keys = partition + [rank_col]
    counts = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.col(rank_col).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(*keys, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    v, r = ranked.alias("v"), ranks.alias("r")
    return v.join(r, [F.col(f"v.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]).select(
        *[F.col(f"v.{c}") for c in ranked.columns], F.col(f"r.{name}")
    )


def latest_versions(ranked: DataFrame, rank_col: str = "version_rank") -> DataFrame:
    """Only the rows ranked first; a tie keeps every tied row."""
    return ranked.where(F.col(rank_col) == 1)
