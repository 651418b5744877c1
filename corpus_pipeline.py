"""From raw documents to token ids: five stages, each written before the next one reads it.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` below
``folder`` and returns the ids of every document that all filters keep. Stages
write to the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeledger.llm import byte_bpe, decontamination, jaccard_join, quality_rules, toxic_spans
from codeledger.llm.texts import stored, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules' posterior keeps."""
    return quality_rules.good_documents(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are rather not toxic, by a model of the labelled ones among them."""
    return toxic_spans.civil_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its five-word runs."""
    return jaccard_join.one_of_each(docs, n=5, percent=80)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, token_ids`` of every document left."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_one_copy),
    ("decontamination", keep_unseen),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return docs
