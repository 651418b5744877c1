"""Manifests, repaired conversations and nearest vectors on small rows, against plain versions of the same."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from codeledger.llm import conversation_repair as repair
from codeledger.llm import manifest, nearest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(hashes: list[str]) -> list[list[str]]:
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def test_proofs_lead_to_the_root_of_plain_trees(spark):
    """Trees of one leaf, of a run of 16, of a full and of a started subtree; one has no name, and one repeated rows."""
    sizes = {None: 1, "": 16, "a": 17, "b": 256, "ä": 300}
    rows = [(s, i - i % 2 if s == "a" else i, f"{s} {i - i % 2 if s == 'a' else i}", None) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string, digest string").repartition(5)
    leaves = manifest.document_rows(docs, ["doc_id", "source", "text"], "source", [F.col("doc_id"), F.col("source")])
    found = manifest.proofs(*manifest.manifest(leaves, ["row.doc_id"]))
    found = found.select("row.*", "digest", "subroot", "root", manifest.folded(F.col("digest"), F.col("steps")).alias("folded"), manifest.proof_digest(F.col("steps")).alias("proof")).collect()

    def framed(*fields):
        return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])

    plain = {s: levels([framed(i, t, x) for t, i, x, _ in rows if t == s]) for s in sizes}
    top = levels([plain[s][-1][0] for s in sizes])
    assert len(found) == len(rows)
    assert {(r.source, r.subroot) for r in found} == {(s, t[-1][0]) for s, t in plain.items()}
    assert {r.root for r in found} == {r.folded for r in found} == {top[-1][0]}
    run = plain["b"][0][16:32]
    beside = [*run[:3], *run[4:], plain["b"][1][0], *plain["b"][1][2:], *top[0][:3], top[0][4]]
    assert {r.proof for r in found if (r.source, r.doc_id) == ("b", 19)} == {sha(*beside)}


def test_a_manifest_of_nothing_has_no_proofs(spark, no_docs):
    leaves = manifest.document_rows(no_docs, ["doc_id", "text"], "label", [F.col("doc_id")])
    assert manifest.proofs(*manifest.manifest(leaves, ["row.doc_id"])).count() == 0


def cheapest(symbols: list[str]) -> tuple[int, str]:
    """The cheapest edits of a conversation, by trying all in the order of their costs and letters."""
    kept = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(symbols) and state in (0, 3):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        free = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 2, audit + "I", i, free))
        if i < len(symbols):
            role, fault = symbols[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            if fault in "t-":
                more = cost + (fault == "t")
                heapq.heappush(heap, (more + 2, audit + "R", i + 1, free))
                if (role, state) in kept:
                    heapq.heappush(heap, (more, audit + "K", i + 1, kept[role, state]))


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple[int | None, str | None, str | None]]]:
    """Conversations made up for this test: some in order, some damaged at random."""
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "And then", " \t", None, "Good?\n", "word. "]
    found = {i: [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {t}.") for t in range(rng.randrange(1, 14))] for i in range(60)}
    return found | {100: [(None, "user", "Hi."), (3, "assistant", "Oh."), (3, "assistant", "Oh.")], 101: [(1, "user", "same.")] * 40, 102: [(t, "user", f"{t}.") for t in range(50)]}


@pytest.mark.parametrize("chunk", [256, 3])
def test_repairs_are_the_cheapest_whatever_the_chunks(spark, talks, chunk):
    rows = [(i, *row, "clash") for i, talk in talks.items() for row in talk]
    found = repair.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string").repartition(4), chunk).collect()
    assert len(found) == len(talks)
    for r in found:
        talk, seen, symbols = [(t, a or " ", b or " ") for t, a, b in talks[r.conv_id]], set(), []
        for _, role, text in talk:
            fault = "b" if not text.strip() else "d" if (role, text) in seen else "-" if text.strip()[-1] in ".!?" else "t"
            symbols.append((role[0] if role[0] in "sua" else "-") + fault)
            seen.add((role, text))
        cost, audit = cheapest(symbols)
        assert (r.cost, r.audit) == (cost, audit)
        assert [r.blank, r.duplicate, r.truncated] == [sum(s[1] == f for s in symbols) for f in "bdt"]
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:], strict=False))
        lines, i, last = [], 0, ""
        for edit in audit:
            free = "assistant" if last == "user" else "user"
            last = talk[i][1] if edit == "K" else last if edit == "D" else free
            lines += [] if edit == "D" else [f"{last}:{'' if edit == 'I' else talk[i][2]}"]
            i += edit != "I"
        assert r.repaired_sha256 == sha("\n".join(lines))


def test_no_conversations_give_no_reports(spark):
    assert repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_nearest_vectors_against_all_distances(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((40, 16))[rng.integers(0, 40, 3000)] + 0.5 * rng.standard_normal((3000, 16))).round(3)
    vectors[7] = vectors[3]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0, 2.0]), (None, [1.0] * 16), (3, vectors[3].tolist())]
    rows = [*enumerate(vectors.tolist()), *odd]
    data = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, rank int, block int")
    monkeypatch.setattr(nearest, "VECTORS", 1000)
    monkeypatch.setattr(nearest, "QUERIES", 20)
    found: dict[int, list] = {}
    for r in nearest.nearest(data, data.where("vec_id % 50 IN (0, 3)")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i in range(3000) if i % 50 in (0, 3)]
    assert sorted(found) == queries
    hits = 0
    for q in queries:
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), distances)) if i != q][:10]
        hits += len({i for i, _ in found[q]} & set(best))
        assert found[q] == sorted(found[q], key=lambda x: (x[1], x[0])) and len({i for i, _ in found[q]}) == 10
        assert all(abs(score - distances[i]) < 1e-12 for i, score in found[q])
    assert hits >= 0.95 * 10 * len(queries)
    assert found[3][0] == (7, 0.0)


def test_few_vectors_are_all_returned(spark):
    data = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<float>")
    assert [(r.rank, r.vec_id) for r in nearest.nearest(data, data.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]
    assert nearest.nearest(data.limit(0), data.limit(0)).count() == 0
