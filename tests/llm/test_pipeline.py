"""The corpus pipeline as a whole, and filters on rows whose columns have the names that they use themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from codeledger.llm import decontamination, jaccard_join, quality_rules, sharding, toxic_spans
from codeledger.llm.texts import runs
from codeledger.session import run_dir
from tests.llm.conftest import prose

#: Made up for this test: stands for words that only toxic documents have.
INSULT = "grubbix"


def tables(spark) -> str:
    """Good prose, a near copy, a benchmark passage, toxic texts, shouted junk and empty texts."""
    folder = run_dir(spark, "pipeline_tables")
    texts = {i: prose(i, 80) + "." for i in range(150)}
    texts |= {i: prose(i, 60) + f" {INSULT} " + prose(i + 1000, 20) for i in range(150, 300)}
    texts |= {400: prose(3, 80) + ". once more", 401: prose(401, 60) + " " + prose(999, 12) + " " + prose(402, 60), 402: "#### BUY NOW !!! $$$ " * 30, 403: None, 404: ""}
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 150)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", prose(999, 12))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_is_for(spark):
    folder = tables(spark)
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == set(range(150))


def test_an_empty_table_passes_all_stages(spark):
    folder, full = run_dir(spark, "empty_tables"), tables(spark)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{full}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_texts_are_measured_once(spark, monkeypatch):
    """The measures are computed before rows are written, and no plan after that computes them again."""
    docs = spark.createDataFrame([(1, prose(1, 50))], "doc_id long, text string")
    plan = quality_rules.good_documents(docs)._jdf.queryExecution().toString()
    assert "ArrowEvalPython" not in plan


def test_filters_keep_columns_that_have_their_names(spark):
    names = ["slot", "file", "hit_id", "hit_text", "node", "rows", "label", "_slot", "_file", "_id", "_key", "_node"]
    docs = spark.createDataFrame([(i, prose(i, 50)) for i in (1, 2)], "doc_id long, text string").withColumns({n: F.lit(n) for n in names})
    items = spark.createDataFrame([("q", prose(2, 50))], "item_id string, text string")
    want = {(i, *names) for i in (1, 2)}

    def rows(df):
        return {tuple(r) for r in df.select("doc_id", *names).collect()}

    assert rows(decontamination.clean_documents(docs, items)) == {(1, *names)}
    assert rows(jaccard_join.one_of_each(docs)) == want
    assert rows(spark.read.parquet(sharding.write_shards(docs, "doc_id", ["a", "b"], run_dir(spark, "shards")))) == want


def test_long_texts_are_scored_by_themselves():
    texts = ["a" * 600_000, "b" * 600_000, "c", "d", "e" * 2_000_000, "f"]
    assert [len(run) for run in runs(texts, 3)] == [2, 3, 1]
    assert sum(runs(texts, 2), []) == texts and list(runs([], 5)) == []
    model = toxic_spans.fit([], 0.0)
    assert len(model.score([])) == 0
