"""Nearest vectors by counting collisions on many single projections.

Every vector is projected on random lines, and each line keeps its vectors in the order
of their projections. A query opens a window around its own projection on every line.
Windows widen in rounds, as if vectors were hashed anew into wider buckets, and each
vector that comes into a window counts as a collision. One that has collided on enough
lines is verified by its exact distance.

Projections of two vectors at distance d differ by a normally distributed number with
deviation d. The last windows reach 1.4 times as far as the k-th best distance found, so
a vector at that distance collides on 84 of 100 lines on the average, and nearer ones on
more. It is verified from ``COLLISIONS`` of 64 lines on. That misses some 3 of 100
neighbours, whatever the number of vectors; a lower threshold finds more and verifies more.

Vectors and queries are dealt into blocks, and each block of queries searches each
block of vectors; a task holds one of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Random lines, and on how many of them a vector has to collide with a query.
LINES = 64
COLLISIONS = 51
#: How far the last windows reach, in k-th best distances.
REACH = 1.4
#: By how much windows widen in each round, and how many times narrower than all projections they are at first.
WIDER, NARROWEST = 1.5, 100
#: Vectors and queries of a block.
VECTORS, QUERIES = 20_000, 5_000


class CollisionIndex:
    """The lines of a block of vectors (rows of ``vectors``)."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        projected = (vectors @ self.lines).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, 1)

    def search(self, query: np.ndarray, k: int, leave_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of verified vectors, the ``k`` nearest among them; ``leave_out`` marks those that don't take part."""
        at = query @ self.lines
        far = max(float(np.max(np.abs(self.sorted[:, [0, -1]] - at[:, None]))), 1e-300) * (1 + 1e-9)
        counts, done = np.zeros(len(self.vectors), np.int64), leave_out.copy()
        places, distances, needed = np.zeros(0, np.int64), np.zeros(0), far
        start = end = np.array([line.searchsorted(x) for line, x in zip(self.sorted, at, strict=True)])
        width = far / NARROWEST
        while True:
            width = min(width, needed)
            reach = np.array([line.searchsorted((x - width, x + width)) for line, x in zip(self.sorted, at, strict=True)])
            low, high = np.minimum(reach[:, 0], start), np.maximum(reach[:, 1], end)
            new = [part for line, w, x, y, z in zip(self.order, low, start, end, high, strict=True) for part in (line[w:x], line[y:z])]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            start, end = low, high
            found = np.flatnonzero((counts >= COLLISIONS) & ~done)
            done[found] = True
            places = np.concatenate([places, found])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[found] - query) ** 2).sum(1))])
            if len(distances) >= k:
                needed = min(far, REACH * float(np.partition(distances, k - 1)[k - 1]))
            if width >= needed:
                break
            width *= WIDER
        return places, distances


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is neither null nor zero, and all of its numbers are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` found for each of ``queries``, by their Euclidean distance.

    Ties go to the smaller id. A query's own id is no neighbour of it; with fewer other
    vectors, all are returned. Vectors without an id or a direction take no part, and
    vectors of different lengths aren't compared. An id counts once: as a query with
    its least vector, as a neighbour with its nearest one.
    """

    def rows(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))

    data, asked = rows(vectors), rows(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks, groups = (-(-df.count() // size) or 1 for df, size in ((data, VECTORS), (asked, QUERIES)))

    def dealt(df: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        """Rows in a block of their own kind, once for each block of the other kind."""
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(number)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).withColumn("length", F.size("vector"))

    key = ["length", "block", "group"]
    data, asked = dealt(data, "block", blocks, "group", groups), dealt(asked, "group", groups, "block", blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            ids, names = left.column("id").to_numpy(), right.column("id").to_numpy()
            own, wanted = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (left, right))
            index = CollisionIndex(own)
            repeated = len(np.unique(ids)) < len(ids)
            for name, query in zip(names, wanted, strict=True):
                places, distances = index.search(query, len(ids) if repeated else k, ids == name)
                best = np.lexsort((ids[places], distances))
                if repeated:
                    best = best[np.sort(np.unique(ids[places][best], return_index=True)[1])]
                best = best[:k]
                found.append((np.full(len(best), name), ids[places][best], distances[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = data.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
