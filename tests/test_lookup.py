"""The slices of a database read."""

from __future__ import annotations

from pyspark.sql import functions as F

from codeledger.sources.jdbc import hash_slices


def test_slices_hold_every_row_once_and_are_of_similar_size(spark):
    codes = spark.range(8000).select(F.format_string("%s%04d", F.element_at(F.array(*map(F.lit, "AGJQ")), (F.col("id") % 4 + 1).cast("int")), F.col("id")).alias("hcpc"))
    odd = spark.createDataFrame([(None,), ("",), ("é",), ("😀😀😀😀😀😀",), ("A",)], "hcpc string")
    rows = codes.unionByName(odd)
    hits = [F.when(F.expr(p), 1).otherwise(0) for p in hash_slices("hcpc", 8)]
    assert rows.where(sum(hits[1:], hits[0]) != 1).count() == 0
    sizes = rows.agg(*[F.sum(h) for h in hits]).first()
    assert sizes[-1] == 1 and min(sizes[:-1]) > 500 and max(sizes[:-1]) < 2000
