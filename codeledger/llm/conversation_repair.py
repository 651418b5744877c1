"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system message, then user and assistant in turns.
Each message is kept, given another role, or deleted; empty ones can be inserted. A
Viterbi search over four states finds the cheapest edits: from the end back it computes
what the rest of a conversation costs from each state, and from the start it traces
the first edits, by their letters, that stay as cheap as that.

Long conversations are cut into chunks that are searched at the same time. A chunk
doesn't know the costs behind it, so it starts from every cost vector that can occur;
vectors that differ by a constant lead to the same edits and count as one, and after a
few messages hardly more than one is left. Fix-up passes put neighbouring chunks'
results together, twice as many in each pass, until no chunk depends on its start.
Traces are stitched in the same way, from the first chunk on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeledger.llm.texts import numbered, stored

WHITE_SPACE = "\t\n\v\f\r "
#: Messages of a chunk.
CHUNK = 256
#: Costs of edits; a truncated message that stays costs one more.
RETITLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FAULTS = ("blank", "duplicate", "truncated")

# States: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a message leads that is kept; messages of other roles, or in other states, can't be.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Where the one message leads that may follow when it is free to choose: its role is then that of the new state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "u", ASSISTANT: "a"}
#: Costs behind a conversation's last message, from each state.
END = (0, 2 * INSERT, INSERT, 0)


def edits(role: str, fault: str, behind: tuple[int, ...], state: int) -> list[tuple[str, int, int]]:
    """What can be done with a message in a state: letter, new state, and cost with all that follows it."""
    found = [("D", state, DELETE + behind[state])]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if (role, state) in KEPT:
            found.append(("K", KEPT[role, state], extra + behind[KEPT[role, state]]))
        found.append(("R", NEXT[state], RETITLE + extra + behind[NEXT[state]]))
    return found


@cache
def before(symbol: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from each state ahead of a message, less the smallest; ``symbol`` is its role's initial and its fault's."""
    costs = [min(cost for *_, cost in edits(*symbol, behind, state)) for state in range(4)]
    for _ in range(2):  # a message can be inserted first, or two
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs)


SYMBOLS = [role + fault for role in "sua-" for fault in "bdt-"]


def _all_vectors() -> list[tuple[int, ...]]:
    """Every cost vector that can occur, less its smallest cost, the last one's first."""
    found = [END]
    for vector in found:
        found += [v for v in dict.fromkeys(before(s, vector) for s in SYMBOLS) if v not in found]
    return found


VECTORS = _all_vectors()
_PLACE = {vector: i for i, vector in enumerate(VECTORS)}


@cache
def _led(symbol: str, run: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(_PLACE[before(symbol, VECTORS[v])] for v in run)


def search(symbols: str) -> tuple[int, ...]:
    """For each cost vector behind a chunk, the one ahead of it, both by their places in ``VECTORS``."""
    run = tuple(range(len(VECTORS)))
    for i in range(len(symbols) - 2, -1, -2):
        run = _led(symbols[i : i + 2], run)
    return run


@cache
def choice(symbol: str, behind: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The first cheapest edits, by their letters, up to a message's own: what they are, the new state, and their own cost.

    They are written as initials of inserted roles, then D, K, or U or A for a new role.
    """
    costs = [min(cost for *_, cost in edits(*symbol, behind, s)) for s in range(4)]
    best = min(costs[state], INSERT + costs[NEXT[state]], 2 * INSERT + costs[NEXT[NEXT[state]]])
    options = [e for e in edits(*symbol, behind, state) if e[2] == best]
    after = min(costs[NEXT[state]], INSERT + costs[NEXT[NEXT[state]]])
    if INSERT + after == best and not (options and options[0][0] == "D"):
        rest, end, cost = choice(symbol, behind, NEXT[state])
        return ROLES[NEXT[state]] + rest, end, INSERT + cost
    letter, end, cost = options[0]
    return ROLES[end].upper() if letter == "R" else letter, end, cost - behind[end]


def trace(symbols: str, behind: int, state: int, last: bool) -> tuple[int, int, list[str]]:
    """The state after a chunk, the cost of its edits, and the edits at each message, as in :func:`choice`.

    Messages missing at the end of a conversation are inserted after its last one.
    """
    vector, vectors = VECTORS[behind], []
    for i in range(len(symbols) - 2, -1, -2):
        vectors.append(vector)
        vector = before(symbols[i : i + 2], vector)
    total, done = 0, []
    for i in range(0, len(symbols), 2):
        made, state, cost = choice(symbols[i : i + 2], vectors.pop(), state)
        total += cost
        done.append(made)
    while last and END[state]:
        state = NEXT[state]
        total += INSERT
        done[-1] += ROLES[state]
    return state, total, done


def _searched(symbols: Column) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([list(search(s)) for s in batch], dtype=object)

    return F.pandas_udf(run, "array<int>")(symbols)


def _traced(symbols: Column, behind: Column, first: Column, last: Column) -> Column:
    """Traces from each state that a chunk can begin in; the first one of a conversation begins in one only."""

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = zip(*batch, strict=True)
            yield pd.Series([[dict(zip(("end", "cost", "edits"), trace(s, b, state, z), strict=True)) for state in range(1 if a else 4)] for s, b, a, z in rows], dtype=object)

    return F.pandas_udf(run, "array<struct<end:int,cost:long,edits:array<string>>>")(symbols, behind, first, last)


def stitched(chunks: DataFrame, way: str, back: bool) -> DataFrame:
    """``chunks`` with the array column ``way`` led on through all chunks behind each, or through those before it.

    ``way`` says where a chunk leads from each start. Each pass joins twice as many
    chunks, until all end in one place whatever their start, or at their conversation's end.
    """
    order = Window.partitionBy("conv_id").orderBy(F.desc("chunk") if back else F.asc("chunk"))
    chunks, step = chunks.withColumn("left", F.row_number().over(order) - 1), 1
    while not chunks.where((F.col("left") >= step) & (F.array_size(F.array_distinct(way)) > 1)).isEmpty():
        before_it = F.lag(way, step).over(order)
        chunks = stored(chunks.withColumn(way, F.coalesce(F.transform(before_it, lambda i: F.element_at(way, i + 1)), way)), "stitched_chunks")
        step *= 2
    return chunks.drop("left")


def messages_of(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at``: messages in the order of their turns, a null role or text as one space.

    Turns without a number come first. Messages of one turn are ordered by role and
    the beginning of their text. Messages of no conversation are left out.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *filled)
    return numbered(rows, [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 32), F.xxhash64("text")], "messages")


def faults(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, at, role, fault`` by initials: b (blank), d (seen earlier in the conversation), t (truncated), or a dash."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    role = F.left("role", F.lit(1))
    first = messages.groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    found = messages.select("conv_id", "turn", "at", F.when(role.isin("s", "u", "a"), role).otherwise("-").alias("role"), end.alias("end")).join(first, "at", "left")
    fault = F.when(F.col("end") == "", "b").when(F.col("new").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    return found.select("conv_id", "turn", "at", "role", fault.alias("fault"))


def planned(found: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``conv_id, chunk, cost, edits, illegal, only`` for each chunk of conversations with the given faults.

    ``illegal`` counts neighbours whose roles can't follow each other, the first of the
    next chunk included; ``only`` tells a conversation's only chunk.
    """
    parts = found.groupBy("conv_id", F.floor(F.col("at") / chunk).alias("chunk"))
    parts = parts.agg(F.sort_array(F.collect_list(F.struct("at", F.concat("role", "fault").alias("symbol")))).alias("rows"))
    roles = F.transform(F.col("rows.symbol"), lambda s: F.left(s, F.lit(1)))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    parts = stored(parts.select("conv_id", "chunk", F.array_join("rows.symbol", "").alias("symbols"), F.array_join(roles, "").alias("roles")), "message_chunks")
    parts = stitched(parts.withColumn("way", _searched(F.col("symbols"))), "way", back=True)
    following = F.lead("way").over(order)
    parts = parts.withColumns({"behind": F.coalesce(following[0], F.lit(0)), "last": following.isNull(), "first": F.lag("way").over(order).isNull(), "next": F.lead(F.left("roles", F.lit(1))).over(order)})
    parts = parts.withColumn("traces", _traced(F.col("symbols"), F.col("behind"), F.col("first"), F.col("last")))
    # A first chunk leads to its one end from every state.
    ends = F.when(F.col("first"), F.array_repeat(F.col("traces")[0]["end"], 4)).otherwise(F.col("traces.end"))
    parts = stitched(stored(parts.withColumn("way", ends), "traced_chunks"), "way", back=False)
    taken = F.element_at("traces", F.coalesce(F.lag("way").over(order)[0], F.lit(START)) + 1)
    line = F.concat("roles", F.coalesce("next", F.lit("")))
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring(line, i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    return parts.select("conv_id", "chunk", taken.alias("taken"), illegal.alias("illegal"), (F.col("first") & F.col("last")).alias("only")).select("conv_id", "chunk", "taken.cost", "taken.edits", "illegal", "only")


def repaired(messages: DataFrame, plan: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``conv_id, chunk, only, messages``: each chunk's messages (``role, text``) after its edits, in order."""
    rows = messages.groupBy("conv_id", F.floor(F.col("at") / chunk).alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("rows"))

    def made(row: Column, edit: Column) -> Column:
        def message(letter: Column) -> Column:
            role = F.when(letter == "K", row["role"]).when(F.lower(letter) == "u", "user").otherwise("assistant")
            return F.struct(role.alias("role"), F.when(letter.isin("K", "U", "A"), row["text"]).otherwise("").alias("text"))

        return F.transform(F.filter(F.split(edit, ""), lambda letter: ~letter.isin("D", "")), message)

    found = rows.join(plan.select("conv_id", "chunk", "edits", "only"), ["conv_id", "chunk"])
    return found.select("conv_id", "chunk", "only", F.flatten(F.zip_with("rows", "edits", made)).alias("messages"))


def digests(chunks: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the hash of each repaired conversation's lines ``role:text``.

    A hash has to read its conversation from the first to the last byte, so the chunks of a long
    one pass through one task, one after the other; the others are hashed where they are.
    """
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    texts = chunks.select("conv_id", "chunk", "only", F.when(F.size("messages") > 0, lines).alias("text"))
    texts = stored(texts.withColumn("sha", F.when(F.col("only"), F.sha2(F.coalesce("text", F.lit("")), 256))).withColumn("text", F.when(~F.col("only"), F.col("text"))), "repaired_texts")
    long = texts.where("NOT only").select("conv_id", "chunk", "text").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    kind = chunks.select("conv_id").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha, begun = None, hashlib.sha256(), False
        for batch in batches:
            done = []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                if own != conv:
                    if conv is not None:
                        done.append((conv, sha.hexdigest()))
                    conv, sha, begun = own, hashlib.sha256(), False
                if text.is_valid:
                    sha.update((b"\n" if begun else b"") + text.as_py().encode())
                    begun = True
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.types[0]), pa.array([h for _, h in done], pa.string())], ["conv_id", "repaired_sha256"])
        if conv is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch.schema.types[0]), pa.array([sha.hexdigest()])], ["conv_id", "repaired_sha256"])

    hashed = long.mapInArrow(run, f"conv_id {kind['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    return texts.where("only").select("conv_id", F.col("sha").alias("repaired_sha256")).unionByName(hashed)


def repair_report(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``): its faults, the cheapest edits, and the result's hash.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours of roles that can't
    follow each other. ``audit`` has the edits' initials (Keep, Rerole, Delete, Insert)
    in order; of equally cheap ones, the first by their letters. Empty tables give no rows.
    """
    messages = messages_of(turns)
    found = stored(faults(messages), "message_faults")
    by_turn = found.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == name[0]).alias(name) for name in FAULTS])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    counted = by_turn.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *[F.sum(name).alias(name) for name in FAULTS])
    plan = stored(planned(found, chunk), "repair_plan")
    letters = F.translate(F.array_join("edits", ""), "uaUA", "IIRR")
    edited = plan.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("chunk", letters.alias("audit")))).alias("audits"))
    edited = edited.withColumn("audit", F.array_join("audits.audit", "")).drop("audits")
    return counted.join(edited, "conv_id").join(digests(repaired(messages, plan, chunk)), "conv_id")
