"""Reading a lookup table from a relational database in parallel slices.

The descriptor lookup lives in a database. ``read_lookup_jdbc`` reads the
two-column query with one connection per slice: by numeric bounds when the
table has a numeric column to split on, or by a list of ``WHERE`` predicates
that together cover every row exactly once (the default slices rows by a hash
of the code, so repeated codes and odd texts all land in exactly one slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ["hcpc", "descriptor"]


#: Weights of a code's characters; primes, so that any number of slices gets its share.
WEIGHTS = (1, 7, 11, 13, 17)


def hash_slices(column: str, slices: int) -> list[str]:
    """``WHERE`` predicates that split rows into ``slices`` disjoint groups of similar size.

    A row's slice is the remainder of its first characters' weighted sum, so codes
    that differ in one place only spread evenly. A missing character counts as 0,
    and rows whose column is null form one more slice.
    """
    total = " + ".join(f"COALESCE(ASCII(SUBSTR({column}, {i}, 1)), 0) * {w}" for i, w in enumerate(WEIGHTS, 1))
    return [f"{column} IS NOT NULL AND MOD({total}, {slices}) = {i}" for i in range(slices)] + [f"{column} IS NULL"]


def read_lookup_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    slices: int = 8,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read ``hcpc, descriptor`` from ``table`` over JDBC in ``slices`` parallel reads."""
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=slices,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, predicates=hash_slices("hcpc", slices), properties=props)
    return df.select(*[F.col(c).cast("string").alias(c) for c in LOOKUP_COLUMNS])
