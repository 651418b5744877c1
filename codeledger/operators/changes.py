"""What changed between two versions of a table, and between two versions of a text."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that both versions' rows are dealt into by their hashes.
PARTS = 65_536


class ChangesDontFitError(RuntimeError):
    """The changes found don't turn the old version into the new one."""


def _hashes(columns: list[str]) -> list[Column]:
    """Two hashes of a whole row, nulls included, as exact numbers that can be summed up."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return [F.xxhash64(text).cast("decimal(38,0)"), F.xxhash64(F.lit("second"), text).cast("decimal(38,0)")]


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row that the versions hold a different number of times, with ``copies_change``: copies in ``new`` less those in ``old``.

    Rows are dealt into parts by their hashes, and each part's rows are summed up to one
    number in both versions. Only rows of parts whose sums differ are compared, so after
    a small merge hardly any row is shuffled. Nulls are equal to nulls.
    """
    columns = old.columns
    sides = old.withColumn("copies_change", F.lit(-1)).unionByName(new.withColumn("copies_change", F.lit(1)))
    first, second = _hashes(columns)
    part = F.pmod(F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})), F.lit(PARTS)).alias("changed_part")
    sums = sides.groupBy(part).agg(F.sum(first * F.col("copies_change")).alias("a"), F.sum(second * F.col("copies_change")).alias("b"), F.sum("copies_change").alias("n"))
    differing = F.broadcast(sums.where("a != 0 OR b != 0 OR n != 0").select("changed_part"))  # PARTS rows at most
    rows = sides.withColumn("changed_part", part).join(differing, "changed_part", "left_semi")
    return rows.groupBy(*columns).agg(F.sum("copies_change").alias("copies_change")).where("copies_change != 0")


def check_changes(old: DataFrame, new: DataFrame, changes: DataFrame) -> None:
    """Raise :class:`ChangesDontFitError` unless adding and removing the copies of ``changes`` turns ``old`` into ``new``."""
    first, second = _hashes(old.columns)
    sides = [old.select("*", F.lit(1).alias("copies")), changes.withColumnRenamed("copies_change", "copies"), new.select("*", F.lit(-1).alias("copies"))]
    sums = [s.agg(*[F.coalesce(F.sum(h * F.col("copies")), F.lit(0)).alias(n) for n, h in (("a", first), ("b", second))], F.coalesce(F.sum("copies"), F.lit(0)).alias("n")).first() for s in sides]
    if any(sum(column) for column in zip(*sums, strict=True)):
        raise ChangesDontFitError("the changes do not lead from the old to the new version")


def aligned(old: list[str], new: list[str]) -> list[tuple[str, str]]:
    """A longest common subsequence of two word lists, with the other words: a blank, ``-`` or ``+`` and each word in order."""
    start = next((i for i, (a, b) in enumerate(zip(old, new, strict=False)) if a != b), min(len(old), len(new)))
    rest = min(len(old), len(new)) - start
    end = next((i for i in range(rest) if old[-1 - i] != new[-1 - i]), rest)
    a, b = old[start : len(old) - end], new[start : len(new) - end]
    # common[i][j]: length of the longest common subsequence of what is left of both from i and j on.
    common = [[0] * (len(b) + 1)]
    for word in reversed(a):
        below, row = common[-1], [0]
        for j in range(len(b) - 1, -1, -1):
            row.append(below[j + 1] + 1 if word == b[j] else max(below[j], row[-1]))
        common.append(row[::-1])
    common.reverse()
    found, i, j = [(" ", word) for word in old[:start]], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            found.append((" ", a[i]))
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and common[i + 1][j] >= common[i][j + 1]):
            found.append(("-", a[i]))
            i += 1
        else:
            found.append(("+", b[j]))
            j += 1
    return found + [(" ", word) for word in old[len(old) - end :]]


def word_changes(old: Column, new: Column) -> Column:
    """A struct: how many words two texts share in order, how many others each has, and all of them with marks around the latter."""
    marks = {" ": "{}", "-": "[-{}-]", "+": "{{+{}+}}"}

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b in zip(*batch, strict=True):
                found = aligned(a.split(), b.split())
                kinds = [kind for kind, _ in found]
                rows.append((*map(kinds.count, marks), " ".join(marks[kind].format(word) for kind, word in found)))
            yield pd.DataFrame(rows, columns=["kept_words", "removed_words", "added_words", "marked_text"])

    return F.pandas_udf(run, "kept_words int, removed_words int, added_words int, marked_text string")(old, new)
