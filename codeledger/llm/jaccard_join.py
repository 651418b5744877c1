"""Exact n-gram Jaccard links between documents, through equal parts of their sets.

Documents with equal word n-gram sets are one from the start. Every set is dealt into
more parts than a similar set can differ in, so two similar sets have a part in
common, always. Sets with a part in common whose sketches don't rule out that they are
similar form families, whose members are compared exactly. A large family is first compared in blocks, each with the same few members of
the family beside it; what that joins needs no more comparing. Of the rest, a set goes
only to blocks where a set that isn't joined to it has one of its rarest n-grams too.

Within a task, sets are dealt into small groups and each group's union of n-grams is
kept: a group is only opened for a set if it holds enough of the set's n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.llm.pretokens import Memo
from codeledger.llm.texts import free_name, runs, slices, small_side, stored, text_rows
from codeledger.operators.graphs import connected_components

#: Classes of set sizes, by the similarity in percent: each is so many times as wide as the one before.
GROWTH = {90: 1.06, 80: 1.13}
#: N-grams of a block of documents; a task compares two blocks at most.
BLOCK = 250_000
#: One in so many of a block's n-grams' worth of sets is compared with all blocks of its family.
SHARED = 4
#: Documents of a group that shares a union of n-grams.
GROUP = 16
#: Sets with a part in common whose sketches are compared with those of the others; the rest is taken as similar.
TURNS = 1000

_ODD = np.random.default_rng(7).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray, turn: int) -> np.ndarray:
    x = x * _ODD[turn]
    x ^= x >> np.uint64(29)
    x *= _ODD[turn + 1]
    return x ^ (x >> np.uint64(32))


def _distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values of a new array in ascending order; a plain sort is faster here than ``np.unique``."""
    x.sort()
    return x[np.concatenate([[True], x[1:] != x[:-1]])]


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest, limit=100_000)


def shingles(text: str, n: int, hashes: Memo) -> np.ndarray:
    """64-bit hashes of the distinct runs of ``n`` words, A-Z in lower case, in ascending order.

    A text of fewer words has its whole sequence as one run; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space alone
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(h))
    if not n:
        return h
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total += h[i : len(h) - n + 1 + i] * _ODD[i + 8]
    return _distinct(_mixed(total, 0))


def set_key(tokens: np.ndarray, turn: int = 20) -> int:
    """A hash of a whole set of n-grams; another ``turn`` gives another one."""
    return int(_mixed(tokens, turn).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0


def _class(size: int, growth: float) -> int:
    return int(np.searchsorted(_classes(growth), size, "right")) - 1


@lru_cache(maxsize=4)
def _classes(growth: float) -> np.ndarray:
    """The least size of each class of sizes."""
    least = [1]
    while least[-1] < 2**40:
        least.append(max(least[-1] + 1, int(least[-1] * growth)))
    return np.array(least)


@lru_cache(maxsize=4096)
def _dealing(size_class: int, percent: int) -> tuple[int, int, np.ndarray]:
    """For pairs whose smaller set is of a class: in how many parts they can differ, the tokens a part needs to count, and where parts begin.

    Parts should need many tokens, as few sets have those in common by chance, but
    most sets must have more parts that count than parts that can differ.
    """
    low, end = (int(n) for n in _classes(GROWTH[percent])[size_class : size_class + 2])
    differ = (end - 1) * (100 - percent) // percent
    least, parts = 1, differ + 1
    for tokens in range(1, 12):
        for count in range(differ + 1, 3 * differ + 4):
            mean = low / count
            thin = sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(tokens))
            if count * thin + math.sqrt(count * thin * (1 - thin)) <= count - differ - 1 + 0.3 * (tokens == 1):
                least, parts = tokens, count
                break
        else:
            break
    return differ, least, np.array([-(-(i << 64) // parts) for i in range(1, parts)], np.uint64)


def marks(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, of which any two different sets of at least ``percent`` similarity share one.

    A similar set that is no larger has at least ``percent`` of this one's size, so
    parts are dealt for each class of such sizes. A set of which too few parts count is
    dealt anew as well, until enough do: of two sets, the one that stops first has more
    parts that count than can differ, and the other has been dealt in that way too.
    """
    found, size, growth = [np.zeros(0, np.uint64)], len(tokens), GROWTH[percent]
    if not size:
        return np.zeros(0, np.int64)
    for c in range(_class(-(-size * percent // 100), growth), _class(size, growth) + 1):
        differ, least, starts = _dealing(c, percent)
        dealt, counted = tokens, 0
        while differ and counted <= differ:
            at = np.concatenate([[0], np.searchsorted(dealt, starts), [size]])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(dealt, 3), dtype=np.uint64)])[at]
            counts = np.diff(at) >= least
            found.append(_mixed(np.diff(sums)[counts] + np.uint64(c), 4))
            counted = int(counts.sum())
            if counted <= differ:
                dealt = np.sort(_mixed(dealt, 40))
    found = np.concatenate(found)
    return (_distinct(found) if len(found) else found).view(np.int64)


def marked_sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``mark, id`` for the marks of every text's set, where ``id`` is the set's key. A set that a task meets again is left out there.

    Marks are many times as long as all else that is known of a text, so they are made anew here and never stored.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = word_hashes(), set()
        for part in slices(batches):
            for some in runs(part.column(0).to_pylist(), part.num_rows):
                found, keys = [np.zeros(0, np.int64)], [0]
                for text in some:
                    tokens = shingles(text, n, hashes)
                    key = set_key(tokens)
                    if len(tokens) and key not in seen:
                        seen.add(key)
                        found.append(marks(tokens, percent))
                        keys.append(key)
                ids = np.repeat(np.array(keys, np.int64), [len(m) for m in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["mark", "id"])

    return texts.select("text").mapInArrow(mark, "mark long, id long")


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``mark, id`` in that order, each one once whose mark another id has too."""
    mark, ids, before = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        if not batch.num_rows:
            continue
        mark, ids = (np.concatenate([last, column.to_numpy()]) for last, column in zip((mark, ids), batch.columns, strict=True))
        new = np.concatenate([[True], (mark[1:] != mark[:-1]) | (ids[1:] != ids[:-1])])
        mark, ids = mark[new], ids[new]
        same = mark[1:] == mark[:-1]
        keep = np.concatenate([[before], same])
        before = bool(keep[-1])
        keep[:-1] |= same
        yield pa.RecordBatch.from_arrays([pa.array(mark[:-1][keep[:-1]]), pa.array(ids[:-1][keep[:-1]])], ["mark", "id"])
        mark, ids = mark[-1:], ids[-1:]
    if before:
        yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(ids)], ["mark", "id"])


def sketch(tokens: np.ndarray) -> bytes:
    """Whether an odd number of tokens falls on each of 256 to 4096 places, more for larger sets, as bits.

    Two sets differ in as many tokens as these bits at least, and a sketch whose halves are combined by XOR is one of half as many places.
    """
    places = min(max(256, 1 << (2 * len(tokens)).bit_length()), 4096)
    odd = np.bincount((tokens & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def perhaps_linked(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set, one that links lead to which the sketches don't rule out. No link of at least ``percent`` similarity is lost."""
    width = min(map(len, sketches))
    bits = np.empty((len(sketches), width // 8), np.uint64)
    for i, s in enumerate(sketches):
        while len(s) > width:
            half = len(s) // 2
            s = (np.frombuffer(s[:half], np.uint64) ^ np.frombuffer(s[half:], np.uint64)).tobytes()
        bits[i] = np.frombuffer(s, np.uint64)
    root, rest, reached, turns = np.arange(len(sizes)), np.arange(len(sizes)), [], 0
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        i, turns = reached.pop(), turns + 1
        differ = np.maximum(np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64), np.abs(sizes[rest] - sizes[i]))
        near = ((100 + percent) * differ <= (100 - percent) * (sizes[rest] + sizes[i])) | (turns > TURNS)
        root[rest[near]] = root[i]
        reached += rest[near].tolist()
        rest = rest[~near]
    return root


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in the order of their first column, cut so that equal values of it stay together, and where each value begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        if held and key[0] != held[-1].column(0)[0].as_py():
            yield _with_starts(held)
            held = []
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield _with_starts([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _with_starts(held)


def _with_starts(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    key = table.column(0).to_numpy()
    return table, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))


def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bundle, id`` from rows ``mark, id`` in that order: the sets of each mark, named by a hash of them all.

    Similar sets have many marks in common, which make one bundle if no other set has only some of them.
    """
    seen: set[int] = set()
    for table, starts in whole_groups(batches):
        ids = table.column(1).to_numpy()
        names = np.add.reduceat(_mixed(ids.view(np.uint64), 50), starts).view(np.int64)
        new = np.zeros(len(names), bool)
        for i, name in enumerate(names.tolist()):
            if name not in seen:
                seen.add(name)
                new[i] = True
        sizes = np.diff(np.append(starts, len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names[new], sizes[new])), pa.array(ids[np.repeat(new, sizes)])], ["bundle", "id"])


def possible_links(marked: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: sets with a mark in common that can be similar, each with one that such links lead to.

    ``marked`` has ``mark, id``, and ``sketches`` has ``id, n, sketch``.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            ids, sizes, bits = table.column("id").to_numpy(), table.column("n").to_numpy(), table.column("sketch").to_pylist()
            ends = [*starts[1:].tolist(), len(ids)]
            root = np.concatenate([a + perhaps_linked(sizes[a:b], bits[a:b], percent) for a, b in zip(starts.tolist(), ends, strict=True)])
            linked_ones = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked_ones]), pa.array(ids[root[linked_ones]])], ["src", "dst"])

    marked = marked.repartition("mark").sortWithinPartitions("mark", "id")
    shared = stored(marked.mapInArrow(lambda rows: bundles(repeated(rows)), "bundle long, id long"), "shared_marks").distinct()
    known = shared.join(sketches, "id").select("bundle", "id", "n", "sketch")
    return known.repartition("bundle").sortWithinPartitions("bundle").mapInArrow(link, "src long, dst long").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that links of at least ``percent`` similarity lead to.

    Groups hold sets that are alike by their smallest hashes. ``held`` has each
    group's union of tokens; a group is opened for a set only if it holds enough of
    the set's tokens and has members that aren't connected with it yet.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[-1]) for s in sets], [int(s[0]) for s in sets]))
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes[order])])
    groups = np.arange(0, n, GROUP)
    held = [np.unique(codes[starts[g] : starts[min(g + GROUP, n)]]) for g in groups]
    unions = np.concatenate(held)
    union_starts = np.concatenate([[0], np.cumsum([len(h) for h in held])])
    root, mask = np.arange(n), np.zeros(codes.max() + 1, np.int32)
    for q in range(n):
        own, size, first = codes[starts[q] : starts[q + 1]], starts[q + 1] - starts[q], q // GROUP
        mask[own] = 1
        bound = np.add.reduceat(mask[unions[union_starts[first] :]], union_starts[first:-1] - union_starts[first])
        for g in first + np.flatnonzero(100 * bound >= percent * size):
            a, b = groups[g], min(groups[g] + GROUP, n)
            if (root[a:b] == root[q]).all():
                continue
            common = np.add.reduceat(mask[codes[starts[a] : starts[b]]], starts[a:b] - starts[a])
            for r in set(root[a:b][100 * common >= percent * (size + np.diff(starts[a : b + 1]) - common)].tolist()) - {root[q]}:
                root[root == max(r, root[q])] = min(r, root[q])
        mask[own] = 0
    result = np.empty(n, np.int64)
    result[order] = order[root]
    return result


def block_tasks(families: DataFrame) -> DataFrame:
    """``rep, family, split, task``: the tasks that sets (``rep, n, family``) are first compared in.

    Small families share tasks. Sets of a large one, which is split, go to one block
    each, but for a few that go to all of them; those are a block's share of sets
    whatever the family's size, so rows grow with the sets alone.
    """
    packs = int(families.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // BLOCK) + 1
    weight = families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = F.array(F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    everywhere = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("blocks") * SHARED) == 0
    block = F.explode(F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own))
    placed = families.join(weight, "family").select("rep", "family", (F.col("blocks") > 1).alias("split"), block.alias("block"))
    task = F.when(F.col("split"), F.xxhash64("family", "block")).otherwise(F.pmod(F.xxhash64("family"), F.lit(packs)))
    return placed.select("rep", "family", "split", task.alias("task"))


def unsettled(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """``mark, rep, n, family, label`` of the marks that sets of different labels have in common.

    ``sets`` has ``rep, n, family, label``, where joined sets have equal labels, and ``shared`` has ``mark, id``.
    """
    known = shared.join(sets, F.col("id") == F.col("rep")).select("mark", "rep", "n", "family", "label")
    differ = known.groupBy("mark").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("mark")
    return stored(known.join(differ, "mark"), "open_marks")


def rarest(texts: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """``mark, id``: the rarest n-grams of each set, so many that a similar set has one of them among its own rarest.

    Passages that very many unlike sets have in common come last in that order, so they lead to no comparison.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for part in slices(batches):
            found = pa.array([shingles(text, n, hashes).view(np.int64) for text in part.column(1).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["id", "tokens"])

    own = texts.join(small_side(sets.select("rep")), F.col("node") == F.col("rep"), "left_semi").select(F.col("node").alias("id"), "text")
    held = stored(own.mapInArrow(tokens, "id long, tokens array<long>"), "open_tokens").select("id", F.explode("tokens").alias("mark"))
    # N-grams of few sets count as equally rare: any order will do that is the same for all sets.
    common = small_side(stored(held.groupBy("mark").agg(F.count(F.lit(1)).alias("sets")).where("sets > 8"), "common_ngrams"))
    ranked = held.join(common, "mark", "left").groupBy("id").agg(F.sort_array(F.collect_set(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "mark"))).alias("ranked"))
    size = F.size("ranked")
    return ranked.select("id", F.explode(F.slice("ranked", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)).alias("r")).select("r.mark", "id")


def open_tasks(known: DataFrame) -> DataFrame:
    """``rep, family, split, task``: the tasks that compare sets with an unsettled mark in common.

    Sets of a label are kept together, in blocks if they are many.
    """
    members = known.select("rep", "n", "label").distinct()
    packs = int(members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // BLOCK) + 1
    # Only labels of more than one block are joined: they are few, and no task gets all marks of a label.
    weight = small_side(stored(members.groupBy("label").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "large_labels"))
    home = F.when(F.col("blocks") > 1, F.xxhash64("label", F.pmod(F.xxhash64("rep"), F.col("blocks")))).otherwise(F.pmod(F.xxhash64("label"), F.lit(packs)))
    known = stored(known.join(weight, "label", "left").select("mark", "rep", "family", "label", home.alias("home")), "open_homes")
    homes = known.groupBy("mark", F.col("home").alias("other")).agg(F.min("label").alias("low"), F.max("label").alias("high"))
    sent = known.join(homes, "mark").where("low != label OR high != label")
    return sent.select("rep", "family", F.lit(True).alias("split"), F.xxhash64(F.least("home", "other"), F.greatest("home", "other")).alias("task")).distinct()


def compared(texts: DataFrame, tasks: DataFrame, n: int, percent: int) -> DataFrame:
    """``src, dst, split``: each set of ``tasks`` with the smallest one that links within a task and family lead to."""
    tasks = stored(tasks.groupBy("rep").agg(F.collect_list(F.struct("family", "split", "task")).alias("tasks")), "comparisons")
    texts = texts.join(small_side(tasks, "tasks"), F.col("node") == F.col("rep")).select(F.col("node").alias("id"), "text", "tasks")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for part in slices(batches):
            found = [shingles(text, n, hashes).tobytes() for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary()), part.column(2)], ["id", "tokens", "tasks"])

    kind = texts.schema["tasks"].dataType.simpleString()
    rows = texts.mapInArrow(tokens, f"id long, tokens binary, tasks {kind}")
    rows = rows.select("id", "tokens", F.explode("tasks").alias("t")).select("id", "tokens", "t.family", "t.split", "t.task")

    def compare(table: pa.Table) -> pa.Table:
        ids, family = table.column("id").to_numpy(), table.column("family").to_numpy()
        order = np.lexsort((ids, family))
        stored_tokens, split = table.column("tokens"), table.column("split").to_numpy()
        src, dst = [], []
        for part in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            found = linked([np.frombuffer(stored_tokens[int(i)].as_py(), np.uint64) for i in part], percent)
            low: dict[int, int] = {}
            for i, r in zip(part, found.tolist(), strict=True):
                low[r] = min(low.get(r, ids[i]), ids[i])
            src += ids[part].tolist()
            dst += [int(low[r]) for r in found.tolist()]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64()), "split": pa.array(split[order])})

    return stored(rows.groupBy("task").applyInArrow(compare, "src long, dst long, split boolean"), "links")


def row_key(id_col: str, text_col: str) -> Column:
    """What tells rows apart: a hash of id and text, as rows of different texts can have one id."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))


def components(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``id, node, n, label, component`` for every row: its key, the size of its set, and its component's smallest key and id."""
    texts = text_rows(docs, id_col, text_col).withColumn("node", row_key("id", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for part in slices(batches):
            found = [shingles(text, n, hashes) for text in part.column(1).to_pylist()]
            columns = [[len(s) for s in found], *([set_key(s, turn) for s in found] for turn in (20, 30))]
            sketches = pa.array([sketch(s) for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *(pa.array(c, pa.int64()) for c in columns), sketches], ["id", "node", "n", "key1", "key2", "sketch"])

    sets = stored(texts.mapInArrow(describe, "id long, node long, n long, key1 long, key2 long, sketch binary"), "shingle_sets")
    distinct = stored(sets.where("n > 0").groupBy("key1", "key2", "n", "sketch").agg(F.min("node").alias("rep"), F.min("id").alias("name")), "distinct_sets")

    near = possible_links(marked_sets(texts, n, percent), distinct.select(F.col("key1").alias("id"), "n", "sketch"), percent)
    families = connected_components(near, []).withColumnsRenamed({"node": "key1", "label": "family"})
    families = stored(families.join(distinct.select("key1", "rep", "n"), "key1"), "families")

    links = compared(texts, block_tasks(families), n, percent)
    labels = links.where("NOT split").select(F.col("src").alias("rep"), F.col("dst").alias("label"))
    split = links.where("split").drop("split")
    if split.limit(1).count():
        joined = connected_components(split, []).withColumnRenamed("node", "rep")
        known = families.join(joined, "rep").select("rep", "n", "family", "label")
        differ = known.groupBy("family").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("family")
        open_sets = stored(known.join(small_side(differ), "family").select(known.columns), "open_sets")
        rest = compared(texts, open_tasks(unsettled(open_sets, rarest(texts, open_sets, n, percent))), n, percent)
        labels = labels.unionByName(connected_components(split.unionByName(rest.drop("split")), []).withColumnRenamed("node", "rep"))
    labels = stored(distinct.join(labels.groupBy("rep").agg(F.min("label").alias("label")), "rep"), "labels")
    names = labels.groupBy("label").agg(F.min("name").alias("component"))
    named = distinct.join(labels.select("rep", "label").join(names, "label"), "rep", "left")
    named = named.select("key1", "key2", "n", F.when(F.col("label").isNull(), F.col("name")).otherwise(F.col("component")).alias("component"), F.coalesce("label", "rep").alias("label"))
    found = sets.join(named, ["key1", "key2", "n"], "left")
    own = F.col("n") == 0
    return found.select("id", "node", "n", F.when(own, F.col("node")).otherwise(F.col("label")).alias("label"), F.when(own, F.col("id")).otherwise(F.col("component")).alias("component"))


def similar_documents(docs: DataFrame, n: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the size of its set, and the smallest id that links reach.

    Two documents link when their sets' intersection is at least ``percent`` (80 or
    90) of their union. Null and empty texts have no set and link with nothing.
    Repeated rows link like any equal texts. Rows without an id join a component,
    but don't name one: where no linked row has an id, it is null.
    """
    found = components(docs, n, percent, id_col, text_col)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of linked documents, that with the smallest id stays.

    Of rows repeated with id and text one stays; different texts under an id are
    documents of their own. Rows without an id all stay.
    """
    found = stored(components(docs, n, percent, id_col, text_col), "components").where("id IS NOT NULL")
    first = found.groupBy("label").agg(F.min(F.struct("id", "node")).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    key, own = free_name(docs, "node"), free_name(docs, "own_id")
    row = [F.col("node").alias(key), F.col("id").alias(own)]  # the id too, as two of very many hashes can be equal
    copies = found.join(first, "label").where("node != first.node OR id != first.id").select(row).distinct()
    repeated_rows = found.groupBy(row).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    same = (row_key(id_col, text_col) == F.col(key)) & (F.col(f"`{id_col}`") == F.col(own))
    rest = docs.join(small_side(copies), same, "left_anti")
    twice = small_side(repeated_rows)
    return rest.join(twice, same, "left_anti").unionByName(rest.join(twice, same, "left_semi").dropDuplicates([id_col, text_col]))
