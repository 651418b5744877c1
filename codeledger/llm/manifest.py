"""Merkle manifests of datasets: one hash for all rows, and short proofs that a row belongs to it.

Rows of a tree are hashed in their order, then every 16 hashes in a row together, level
by level, until one is left. Only every second level is stored. A proof needs the
levels between as well: they are computed again from the stored hashes below them, 256
at a time, and dropped once the proof has the hashes beside its path.

Trees, such as one for each source of a corpus, are built side by side whatever their
sizes; their top hashes are the leaves of one more tree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.llm.texts import numbered, stored

#: Hashes that are hashed together.
WIDTH = 16
#: Leaves of a subtree between two stored levels.
SPAN = WIDTH**2
_STEPS = "array<struct<before:string,after:string>>"


def hashed(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(*fields: Column) -> Column:
    """The hash of a row: each field as a dash if it is null, else as its length in bytes, a colon and its text."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return hashed(F.concat(*map(framed, fields)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _text(hashes: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(hashes, start, length), "")


def _above(hashes: Column) -> Column:
    """The hashes one level up: of every 16 in a row, or of those that are left."""
    runs = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / WIDTH).cast("int"))
    return F.transform(runs, lambda r: hashed(_text(hashes, r * WIDTH + 1, WIDTH)))


def _beside(hashes: Column, i: Column) -> Column:
    """What stands before and after hash ``i`` (from 0) in its run of 16."""
    inside = i % WIDTH
    return F.struct(_text(hashes, i - inside + 1, inside).alias("before"), _text(hashes, i + 2, WIDTH - 1 - inside).alias("after"))


@dataclass
class Trees:
    """``levels`` from the leaves up: ``tree, pos, n, digest`` of each node, where ``n`` nodes are on its tree's level, and ``row`` of each leaf."""

    levels: list[DataFrame]

    def tops(self) -> DataFrame:
        """``tree, digest`` of each tree's one top hash."""
        return self.levels[-1].select("tree", "digest")


def _subtrees(level: DataFrame) -> DataFrame:
    """``tree, pos, n, nodes``: stored nodes by subtree, which holds 256 at most, in their order."""
    nodes = [c for c in ("pos", "digest", "row") if c in level.columns]
    found = level.groupBy("tree", F.floor(F.col("pos") / SPAN).alias("pos")).agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct(*nodes))).alias("nodes"))
    return found.withColumn("hashes", F.col("nodes.digest"))


def grow(rows: DataFrame, order: list[str]) -> Trees:
    """Trees over ``rows``, which have ``tree``, ``digest`` and ``row``, a struct that goes with each leaf.

    Leaves ascend by ``order``, nulls first, and by their hashes where that is equal,
    so ties and repeated rows always give the same trees. Without rows there are no trees.
    """
    rows = stored(rows, "manifest_rows")  # so that each row is hashed once, though its order is sampled first
    placed = numbered(rows, [F.col("tree"), *map(F.col, order), F.col("digest")], "manifest_order").withColumn("part", F.shiftright("at", 33))
    # A tree's rows are in one written partition or in several in a row; each starts after those before it.
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("rows"))
    parts = parts.selectExpr("tree", "part", "sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows - start AS shift", "sum(rows) OVER (PARTITION BY tree) AS n")
    level = placed.join(parts, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("pos"), "n", "digest", "row")
    levels = [stored(level, "manifest_leaves")]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        n, hashes = F.col("n"), F.col("hashes")
        top = F.when(n == 1, hashes[0]).otherwise(_with(_above(hashes), lambda up: F.when(n <= WIDTH, up[0]).otherwise(hashed(F.array_join(up, "")))))
        found = _subtrees(levels[-1]).select("tree", "pos", "n", top.alias("digest"))
        levels.append(stored(found.withColumn("n", F.ceil(n / SPAN)), "manifest_level"))
    return Trees(levels)


def prove(trees: Trees, above: DataFrame) -> DataFrame:
    """``row, digest`` of every leaf with its proof ``steps`` and the columns of ``above``.

    ``above`` has a row for each ``tree``, with the ``steps`` from its top on. A step
    holds the hashes before and after the path in a run; steps go from the leaf up.
    """
    beyond = [c for c in above.columns if c not in ("tree", "steps")]
    paths = above.withColumn("pos", F.lit(0).cast("long"))
    for k in range(len(trees.levels) - 1, -1, -1):
        level = trees.levels[k]
        if k == len(trees.levels) - 1:  # one node for each tree
            paths = level.drop("n").join(paths.drop("pos"), "tree")
            continue

        def node(x: Column, i: Column) -> Column:
            n, hashes, up = F.col("n"), F.col("hashes"), F.col("up")
            own = F.when(n == 1, F.array().cast(_STEPS)).when(n <= WIDTH, F.array(_beside(hashes, i))).otherwise(F.array(_beside(hashes, i), _beside(up, F.floor(i / WIDTH).cast("int"))))
            return F.struct(x.alias("node"), own.alias("own"))

        subtrees = _subtrees(level).withColumn("up", _above(F.col("hashes")))
        found = subtrees.join(paths.drop("digest"), ["tree", "pos"]).select("tree", "steps", *beyond, F.inline(F.transform("nodes", node)))
        paths = found.select("tree", "node.*", F.concat("own", "steps").alias("steps"), *beyond)
    return paths.select("row", "digest", "steps", *beyond)


def manifest(rows: DataFrame, order: list[str]) -> tuple[Trees, Trees]:
    """The trees of ``rows`` and the one tree over their top hashes, by ``tree`` in the order of its bytes."""
    trees = grow(rows, order)
    return trees, grow(trees.tops().select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row")), ["row.name"])


def proofs(trees: Trees, top: Trees) -> DataFrame:
    """``row, digest, steps, subroot, root`` of every leaf of a manifest."""
    root = top.tops().select("tree", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    above = prove(top, root).select(F.col("row.name").alias("tree"), "steps", F.col("digest").alias("subroot"), "root")
    return prove(trees, above)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(steps, digest, lambda h, s: hashed(F.concat(s["before"], h, s["after"])))


def proof_digest(steps: Column) -> Column:
    """One hash for all hashes of a proof, from the leaf up and from left to right."""
    return hashed(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def document_rows(docs: DataFrame, columns: list[str], tree: str, row: list[Column]) -> DataFrame:
    """Rows of ``docs`` for :func:`manifest`: a leaf of ``columns`` each, in one tree for each value of ``tree``, null's first."""
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    return docs.select(name.alias("tree"), leaf(*map(F.col, columns)).alias("digest"), F.struct(*row).alias("row"))
