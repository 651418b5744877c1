"""Near copies, decontamination, shards, archives, rules and classifiers on small rows, against brute force."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from codeledger.llm import decontamination, jaccard_join, line_quality, quality_rules, queries, sharding, toxic_spans, warc
from codeledger.llm.chain import Chain
from codeledger.llm.texts import small_side, stored
from codeledger.session import run_dir
from tests.llm.conftest import prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_near_copies_equal_brute_force(docs, texts, no_docs):
    def grams(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = {i: grams(t) for i, t in texts.items() if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    rows = jaccard_join.similar_documents(docs, 3, 90).collect()
    assert len(rows) == len(texts) + 2
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]) for r in rows if r.doc_id is not None)
    assert root[3] == root[2] == 1 and root[8] == 7
    kept = sorted(r.doc_id or 0 for r in jaccard_join.one_of_each(docs).collect())
    assert kept == sorted((i or 0) for i in texts if i not in (2, 3, 8))
    assert jaccard_join.similar_documents(no_docs, 3, 90).count() == 0


def test_blocks_of_a_large_family_give_the_same_links(spark, monkeypatch):
    """A family cut into blocks must come out as it does in one task."""
    base = prose(5, 300).split()
    rows = [(i, " ".join(base[:k] + [f"new{i}"] * (i % 5) + base[k:])) for i, k in enumerate(range(0, 290, 5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, 3, 90).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK", 3000)
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, 3, 90).collect()} == whole
    assert len(set(whole.values())) < len(whole)


def test_a_common_passage_leads_to_no_comparison(spark):
    """Unlike texts around one long passage share none of their rarest n-grams; a near copy among them does."""
    passage = prose(8, 80)
    rows = [(i, f"{prose(100 + i, 50)} own{i} {passage}") for i in range(30)]
    rows.append((30, rows[7][1] + " end"))
    texts = spark.createDataFrame(rows, "node long, text string")
    sets = texts.select(F.col("node").alias("rep"), F.lit(130).alias("n"), F.lit(0).alias("family"), F.col("node").alias("label"))
    known = jaccard_join.unsettled(sets, jaccard_join.rarest(texts.unionByName(texts.limit(5)), sets, 5, 80))
    assert {r.rep for r in known.collect()} == {7, 30}


def test_sets_just_at_the_threshold_share_a_mark():
    """Two sets of 9 and 10 runs, for many words, and longer ones that lose as much as they may."""
    hashes, rng = jaccard_join.word_hashes(), np.random.default_rng(1)
    for i in [2176, 33238, 41351, *range(3000)]:
        words = [f"w{i}x{j}" for j in range(12)]
        whole, part = (jaccard_join.marks(jaccard_join.shingles(" ".join(w), 3, hashes), 90) for w in (words, words[:11]))
        assert np.intersect1d(whole, part).size
    for size in range(2, 1500, 7):
        for percent in (80, 90):
            tokens = np.unique(rng.integers(0, 2**64, size, np.uint64))
            fewer = np.sort(rng.permutation(tokens)[: -(-size * percent // 100)])
            assert len(fewer) == size or np.intersect1d(jaccard_join.marks(tokens, percent), jaccard_join.marks(fewer, percent)).size


def test_marks_of_one_set_alone_are_not_repeated():
    """A set that several tasks met has its marks several times; only another set's equal mark counts, across batches too."""
    rows = [(1, 5), (1, 5), (2, 5), (2, 5), (2, 6), (2, 6), (3, 7), (4, 5), (4, 8), (5, 8)]
    for size in (1, 2, 3, 10):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], ["mark", "id"]) for part in parts]
        found = [tuple(r.values()) for b in jaccard_join.repeated(iter(batches)) for r in b.to_pylist()]
        assert found == [(2, 5), (2, 6), (4, 5), (4, 8)]


def test_a_common_passage_makes_no_family(spark, monkeypatch):
    """Unlike texts around one long passage have equal parts, but only the near copy among them is compared with another text."""
    passage, found, block_tasks = prose(8, 80), [], jaccard_join.block_tasks
    rows = [(i, f"{prose(100 + i, 50)} own{i} {passage}") for i in range(30)]
    rows.append((30, rows[7][1] + " end"))
    monkeypatch.setattr(jaccard_join, "block_tasks", lambda families: found.append(families.count()) or block_tasks(families))
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert found == [2] and {r.doc_id for r in kept} == set(range(30))


def test_sketches_rule_out_no_link(monkeypatch):
    """Sets just at the threshold stay together, with sketches of different widths and when only a few are compared; unlike ones don't."""
    rng = np.random.default_rng(3)
    for size in (1, 5, 10, 120, 130, 150, 600, 5000):
        for percent in (80, 90):
            whole, other = (np.unique(rng.integers(0, 2**64, size, np.uint64)) for _ in range(2))
            sets = [whole, other, whole[: -(-size * percent // 100)]]
            sizes, sketches = np.array([len(s) for s in sets]), [jaccard_join.sketch(s) for s in sets]
            root = jaccard_join.perhaps_linked(sizes, sketches, percent)
            assert root[0] == root[2] and (root[1] != root[0] or size == 5000)
            monkeypatch.setattr(jaccard_join, "TURNS", 0)
            assert len(set(jaccard_join.perhaps_linked(sizes, sketches, percent).tolist())) == 1
            monkeypatch.undo()


def test_marks_of_the_same_sets_make_one_bundle():
    rows = [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (3, 5), (3, 6), (4, 6), (4, 7)]
    for size in (1, 2, 3, 4, 10):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], ["mark", "id"]) for part in parts]
        found = {}
        for r in (r for b in jaccard_join.bundles(iter(batches)) for r in b.to_pylist()):
            found.setdefault(r["bundle"], []).append(r["id"])
        assert list(found.values()) == [[5, 6], [5, 6, 7], [6, 7]]


def test_batches_for_python_end_by_their_bytes(spark):
    """Long texts reach a Python worker in more than one batch while rows are stored, and the caller's settings stay."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    docs = spark.range(0, 120, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long")
    found = [r.bytes for r in stored(sizes, "batch_sizes").collect()]
    assert sum(found) >= 12_000_000 and max(found) < 5_000_000
    assert spark.conf.get(key, None) == before


def test_a_pair_at_the_threshold_is_linked(spark):
    words = [f"w2176x{j}" for j in range(12)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:11]))], "doc_id long, text string")
    assert [r.component_id for r in jaccard_join.similar_documents(docs, 3, 90).collect()] == [1, 1]


def test_comparisons_grow_with_the_sets_of_a_family(spark, monkeypatch):
    """A family of many blocks isn't sent to each of them as a whole, and long lists count when a side is broadcast."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 1000)
    family = spark.range(4000).select(F.col("id").alias("rep"), F.lit(20).alias("n"), F.lit(0).alias("family"))
    tasks = jaccard_join.block_tasks(family)
    assert tasks.select("task").distinct().count() > 70 and 4000 <= tasks.count() < 8000
    lists = spark.range(3).select("id", F.sequence(F.lit(1), F.lit(200_000)).alias("tasks"))
    assert small_side(lists, "tasks") is lists and small_side(lists.limit(1), "tasks") is not lists


def test_a_unique_text_stays_when_its_id_has_a_copy_too(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60) + " end"), (2, prose(2, 60)), (2, prose(3, 60)), (3, prose(3, 60))]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([rows[0], rows[2], rows[3]])


def test_contamination_equals_brute_force(spark, docs, texts, no_docs):
    passage = texts[12].split()
    items = spark.createDataFrame([("10", " ".join(passage[50:80])), ("9", " ".join(passage[70:90]).upper()), ("short", "Two words"), ("none", "?!"), ("null", None), ("far", prose(99, 40))], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (got[12].n_words, got[12].n_hit, got[12].item_ids) == (4000, 40, ["10", "9"])
    assert (got[7].n_words, got[7].n_hit, got[7].item_ids) == (2, 2, ["short"]) and got[8].n_hit == 2
    assert all(got[i].n_hit == 0 for i in (1, 3, 4, 5, 6, 11)) and got[4].n_words == 0
    left = decontamination.clean_documents(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(texts) - {7, 8, 12}
    assert decontamination.contamination(no_docs, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_hit_words_equal_a_search_for_every_window(spark):
    """Few different words, so that windows overlap, repeat and end at the edges of texts."""
    rng = random.Random(11)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    def some(least, most):
        return "".join(rng.choice(["Ab", "ab", "é", "7"]) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(least, most)))

    items = {f"i{k}": some(0, 14) for k in range(25)} | {"none": None}
    texts = {k: some(0, 90) for k in range(120)} | {120: None, 121: items["i3"]}
    want = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for item, passage in items.items():
            p = words(passage)
            size = min(10, len(p))
            windows = [p[i : i + size] for i in range(len(p) - size + 1)] if p else []
            at = [i for i in range(len(w) - size + 1) if w[i : i + size] in windows]
            hit |= {i + j for i in at for j in range(size)}
            found |= {item} if at else set()
        want[doc] = (len(w), len(hit), sorted(found))
    got = decontamination.contamination(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in got.collect()} == want
    assert 10 < sum(n > 0 for _, n, _ in want.values())


def test_shards_are_even_and_stay_put(spark, docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 4099), sharding.fill_table(names[:-1], 4099)
    assert max(np.bincount(before)) - min(np.bincount(before)) <= 1
    stayed = sum(a == b for a, b in zip(before, after, strict=True) if a != 9) / sum(a != 9 for a in before)
    assert stayed > 0.85
    rows = sharding.assign_shards(docs, "doc_id", names).collect()
    assert len(rows) == docs.count() and len({r.shard for r in rows if r.doc_id == 7}) == 1
    path = sharding.write_shards(docs, "doc_id", names, run_dir(spark, "test_shards"))
    assert spark.read.parquet(path).count() == docs.count()


def test_documents_are_written_to_their_shards(spark, docs):
    folder = run_dir(spark, "test_shard_tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = queries.document_shards(spark, folder)
    files = found.inputFiles()
    assert found.count() == docs.count() and all("/shard=shard-" in f for f in files)
    written = spark.read.parquet(files[0].split("/shard=")[0])
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {(r.doc_id, r.shard) for r in written.collect()} == {(r.doc_id, r.shard) for r in found.collect()}


def test_rows_of_one_key_are_spread_over_files(spark):
    rows, small = spark.range(1000).withColumn("source", F.lit("web")), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small, "false")
    try:
        path = sharding.write_shards(rows, "source", ["a", "b"], run_dir(spark, "test_hot_shard"))
    finally:
        spark.conf.set(small, "true")
    assert len(spark.read.parquet(path).inputFiles()) > 1


def test_archives_hold_every_page(spark):
    pages = [(1, "http://a.example/1 2", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.example/3", None), (4, "u", ""), (5, "u\r\nx: y", "a\r\n\r\nWARC/1.1\r\n\r\nb" * 3000), (None, "u", "<p>é</p>"), (5, "u\r\nx: y", "a\r\n\r\nWARC/1.1\r\n\r\nb" * 3000)]
    path = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_dir(spark, "test_warc"))
    rows = warc.captures(warc.read_records(spark, path)).select("response.*", F.col("metadata.page_id").alias("page")).collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert len(rows) == len(pages)
    for r in rows:
        own = html[int(r.page) if r.page else None]
        assert (r.payload_bytes, r.payload_digest) == (len(own), base64.b32encode(hashlib.sha1(own).digest()).decode())
        assert r.record_type == ("response" if r.page in ("2", "4", "5") else "revisit") and (r.record_type == "revisit" or (r.payload_intact and bytes(r.payload) == own))


def test_revisits_refer_to_the_largest_page_with_their_payload(spark):
    rng = random.Random(4)
    pages = [(i, f"u{i}", rng.choice([None, "", "<p>a</p>", "<p>b</p>", f"<p>{i}</p>"])) for i in rng.sample(range(1000), 120)]
    folder = run_dir(spark, "test_pages")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    holder = {h or "": max(i for i, _, other in pages if (other or "") == (h or "")) for _, _, h in pages}
    want = {i: None if holder[h or ""] == i else holder[h or ""] for i, _, h in pages}
    rows = queries.archived_pages(spark, folder).collect()
    assert {r.page_id: r.refers_to for r in rows} == want and len(rows) == len(pages)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) and r.payload_intact for r in rows)


def test_archives_end_by_their_bytes(spark):
    """Large pages fill several files, none of which is cut inside a capture or much over its size."""
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat("id", F.repeat(F.lit("<br>"), 25_000)).alias("html"))
    path = warc.write_archives(pages.coalesce(1), run_dir(spark, "test_large_pages"), file_bytes=1_000_000)
    files = [b"".join(warc.unzipped(bytes(r.content))) for r in spark.read.format("binaryFile").load(path).select("content").collect()]
    assert len(files) > 4 and max(map(len, files)) < 1_200_000
    assert all(sum(1 for _ in warc.parse_records(iter([f]))) % 3 == 0 for f in files)
    assert warc.captures(warc.read_records(spark, path, with_payload=False)).where("response.payload_intact AND metadata IS NOT NULL").count() == 60


def test_no_pages_make_no_captures(spark):
    path = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), run_dir(spark, "test_no_pages"))
    assert queries.recorded_pages(spark, path).count() == 0


def test_a_damaged_payload_is_reported(spark, tmp_path):
    """The damage is made up here: a word of one stored page is changed, which another page revisits."""
    pages = spark.createDataFrame([(1, "u", "good words"), (2, "v", "good words"), (3, "w", "other")], "page_id long, url string, html string")
    path = warc.write_archives(pages, run_dir(spark, "test_damage"))
    for i, row in enumerate(spark.read.format("binaryFile").load(path).collect()):
        (tmp_path / f"{i}.warc").write_bytes(b"".join(warc.unzipped(bytes(row.content))).replace(b"good words", b"evil words"))
    assert {r.page_id: r.payload_intact for r in queries.recorded_pages(spark, str(tmp_path)).collect()} == {1: False, 2: False, 3: True}


def test_rules_measure_and_keep(docs, no_docs):
    assert quality_rules.measure("a b c d e f g h x a b c d e f g h\n\nq\nq\n #")[:5] == (20, 20, 1, 1, 16)
    assert quality_rules.measure(None) == (0,) * 8
    assert {r.doc_id for r in quality_rules.good_documents(docs).collect()} >= {1, 3, 12}
    assert quality_rules.good_documents(no_docs).count() == 0


def test_measures_equal_plain_counting():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "É", "#", "|"]) + rng.choice([" ", "", "\n", "\t ", "\n\n", "\x1c"]) for _ in range(rng.randint(0, 80)))
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        twice = {i + j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(twice))
        assert quality_rules.measure(text)[:5] == want


def test_votes_reject_shouting_that_no_single_rule_rejects(spark):
    """Shouted lines are made up here; none of them fails the base rules."""
    good = [(i, "\n".join(prose(1000 * i + j, 12) + "." for j in range(12))) for i in range(160)]
    bad = [(1000 + i, "\n".join("BUY # NOW " + prose(7000 + 50 * i + j, 5).upper() + " $ $ !!!" for j in range(9))) for i in range(40)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    measured = docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    verdicts = {r.doc_id: r for r in quality_rules.judge(measured, quality_rules.posteriors(measured)).collect()}
    assert all(verdicts[i].kept for i, _ in good)
    assert not any(r.kept or r.base_failed for i, r in verdicts.items() if i >= 1000)


def test_posteriors_are_rows_of_the_plan(spark):
    """Joining the few posteriors starts no Python worker on the executors."""
    measured = spark.createDataFrame([(i, *[30 + i] * 2, *[0] * 6) for i in range(3)], "doc_id long, " + quality_rules.MEASURES)
    table = quality_rules.posteriors(measured)
    assert table.count() == 1 and "LocalTableScan" in table._jdf.queryExecution().executedPlan().toString()


def test_marginals_equal_enumeration():
    x, first = np.random.default_rng(3).normal(size=(7, 2)), np.array([1, 0, 0, 0, 1, 0, 0], bool)
    chain = Chain(np.array([1.0, -2.0]), np.array([[0.5, -1.0], [-0.3, 0.8]]))
    total, ones = 0.0, np.zeros(7)
    for k in range(2**7):
        y = np.array([k >> i & 1 for i in range(7)])
        weight = np.exp((x @ chain.weights) @ y + sum(chain.moves[y[i - 1], y[i]] for i in range(1, 7) if not first[i]))
        total, ones = total + weight, ones + weight * y
    assert np.allclose(chain.marginals(x, first), ones / total)


def test_toxic_spans_are_a_column(spark):
    """Toxic words are made up here."""
    civil, rude = [prose(i, 80) for i in range(90)], [prose(i, 80).replace("river", "numbskull", 3) for i in range(100, 190)]
    model = toxic_spans.fit([(t, 0) for t in civil] + [(t, 1) for t in rude], 0.5)
    texts = ["a numbskull3 b", None, "", prose(500, 90), rude[0]]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxic_spans.judged(F.col("text"), model).alias("j")).collect()
    assert rows[0].j.spans == [[2, 12]]
    for r in rows:
        assert [tuple(s) for s in r.j.spans] == model.spans(r.text or "") and abs(r.j.score - model.score([r.text or ""])[0]) < 1e-9


def test_training_words_come_from_all_texts(monkeypatch):
    """Toxic words are made up here; all toxic texts sort behind the others."""
    monkeypatch.setattr(toxic_spans, "TRAINING_WORDS", 3000)
    sample = [("a " + prose(i, 80), 0) for i in range(90)] + [("z " + prose(i, 80).replace("river", "numbskull", 3), 1) for i in range(100, 190)]
    assert toxic_spans.fit(sample, 0.5).spans("a numbskull3 b") == [(2, 12)]


def test_classifiers_learn_from_labels():
    """Toxic words and shouted lines are made up here."""
    civil = [prose(i, 80) for i in range(90)]
    rude = [t.replace("river", "numbskull", 3) for t in (prose(i, 80) for i in range(100, 190))]
    model = toxic_spans.fit([(t, 0) for t in civil] + [(t, 1) for t in rude], 0.5)
    assert model.score([prose(500, 90), "", "you numbskull1 numbskull2"]).round().tolist() == [0, 0, 1]
    assert model.spans("a numbskull3 b") == [(2, 12)]
    loud = ["\n".join([t.upper().replace(" ", "!! ")] * 2) for t in civil]
    lines = line_quality.fit([(t, 1) for t in civil] + [(t, 0) for t in loud], 0.5)
    assert lines.score([prose(700, 90), loud[3]]).round().tolist() == [1, 0]
    assert toxic_spans.fit([], 0).score(["a"]) < 0.01 and line_quality.fit([], 0).score([""]) == 0.5
