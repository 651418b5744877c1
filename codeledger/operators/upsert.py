"""Key-based merges of a feed into a stored table, expressed as joins.

Plain Parquet tables have no ``MERGE``, so an upsert is two joins on the key:

* the target left-joined to the resolved feed: matched rows take the feed's
  update columns, even nulls; every other column and every unmatched row stay;
* the feed anti-joined to those of its keys that the target holds: the rest is inserted.

Equality on the key never matches a null, so a feed row with a null key part
is always inserted and a target row with one is always kept, as a unique index
on nullable columns behaves. Both joins are left-sided, so adaptive execution
may split a skewed key on the large side, and it broadcasts the feed when its
measured size is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RepeatedKeyError(ValueError):
    """The feed holds the same non-null key more than once."""


def key_present(keys: list[str]) -> Column:
    """True when every key part is non-null."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def repeated_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Non-null keys held by two or more feed rows, with their number of rows."""
    return (
        source.where(key_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def keep_one_per_key(source: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per non-null key: the greatest by ``order``, then by the remaining columns.

    Each ``order`` item sorts ascending with nulls lowest, so taking the maximum
    keeps the latest value and puts nulls last. The choice is a plain
    aggregation, so it combines partially before the shuffle and a key held by
    many rows never lands whole in one task. Rows with a null key part pass
    through untouched.
    """
    others = [c for c in source.columns if c not in keys]
    ranked = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in others],
    )
    best = (
        source.where(key_present(keys))
        .groupBy(*keys)
        .agg(F.max(ranked).alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
        .select(*source.columns)
    )
    return best.unionByName(source.where(~key_present(keys)))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update: list[str],
    order: list[Column] | None = None,
    on_duplicate: str = "first",
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; returns the whole new target.

    Matched target rows take the source's ``update`` columns, nulls included, and
    keep their other columns; target rows duplicated on a key are all updated.
    Unmatched target rows stay and unmatched source rows are added; nothing is
    deleted. Repeated non-null source keys raise :class:`RepeatedKeyError` with
    ``on_duplicate='error'``; with ``'first'`` the row greatest by ``order``
    (default: the update columns, latest first, nulls last) is kept.
    """
    columns = target.columns
    src = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in columns])
    if on_duplicate == "error":
        if repeated_keys(src, keys).limit(1).count() > 0:
            raise RepeatedKeyError(f"feed repeats a key of {keys}")
    else:
        src = keep_one_per_key(src, keys, order if order is not None else [F.col(u) for u in update])
    present = key_present(keys)
    feed = src.where(present)
    matched = feed.select(
        *keys, *[F.col(u).alias(f"_new_{u}") for u in update], F.lit(True).alias("_matched")
    )
    updated = target.join(matched, keys, "left").select(
        *[
            (F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in update else F.col(c)).alias(c)
            for c in columns
        ]
    )
    # The feed's keys that the target holds are found with the feed as the small side, so a small feed shuffles no target row.
    held = target.select(*keys).where(present).join(feed.select(*keys), keys, "left_semi").distinct()
    inserted = feed.join(held, keys, "left_anti").select(*columns)
    return updated.unionByName(inserted).unionByName(src.where(~present).select(*columns))


def insert_select(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append ``source`` to ``target`` by column position, cast to the target's types.

    Nothing is matched or updated, and repeats on either side are kept.
    """
    if len(source.columns) != len(target.columns):
        raise ValueError(f"insert needs {len(target.columns)} columns, got {len(source.columns)}")
    renamed = source.select(
        *[F.col(s).cast(f.dataType).alias(f.name) for s, f in zip(source.columns, target.schema.fields, strict=True)]
    )
    return target.unionByName(renamed)
