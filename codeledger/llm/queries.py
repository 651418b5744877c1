"""The corpus jobs on stored tables: each reads ``<folder>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from codeledger.llm import byte_bpe, decontamination, jaccard_join, line_quality, nearest, quality_rules, sharding, token_counts, token_files, toxic_spans, warc
from codeledger.llm.texts import held_out, stored, tokenizer_file
from codeledger.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the multilingual ranks and decoded again: counts and digests of both."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in binary token files: where its ids start, how many there are, and their checksum."""
    path = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), run_dir(spark, "token_files"), end_id=2)
    found = stored(token_files.read_token_files(spark, path), "token_index")
    return token_files.document_offsets(found).withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", quality_rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    measured = stored(docs, "quality_measures")
    judged = quality_rules.judge(measured, quality_rules.posteriors(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to its training shard, of 64, and read back from there: its slot and shard."""
    docs = _table(spark, folder, "documents")
    path = sharding.write_shards(docs, "doc_id", [f"shard-{i:03d}" for i in range(64)], run_dir(spark, "shards"))
    found = spark.read.schema(StructType([*docs.schema.fields, StructField("shard", StringType())])).parquet(path)
    return found.select("doc_id", sharding.slot_of("doc_id").alias("slot"), "shard")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, as ``recorded_pages`` has them."""
    return recorded_pages(spark, warc.write_archives(_table(spark, folder, "pages"), run_dir(spark, "archives")))


def recorded_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every page in the archives below ``path``: its payload's size and digest, how it is recorded, and whether the stored payload agrees."""
    found = warc.captures(stored(warc.read_records(spark, path, with_payload=False), "archive_records"))
    found = found.select(F.col("record_id"), F.col("metadata.page_id").cast("long").alias("page_id"), "response.*")
    held = found.where("record_type = 'response'").groupBy(F.col("record_id").alias("held_by")).agg(F.max("page_id").alias("holder"), F.min("payload_intact").alias("intact"))
    found = found.withColumn("held_by", F.coalesce("refers_to", "record_id")).join(held, "held_by", "left")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"), F.coalesce("intact", F.lit(False)).alias("payload_intact"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and in which items'."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by 3-word shingle sets of at least 90 percent similarity, each with its component."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), n=3, percent=90)


def _classified(spark: SparkSession, folder: str, classifier, threshold: float) -> DataFrame:
    docs = _table(spark, folder, "documents")
    model = classifier.train_on(docs, _table(spark, folder, "labels"))
    scores = docs.select("doc_id", held_out("doc_id").alias("held_out"), classifier.scored(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, from its lines."""
    return _classified(spark, folder, line_quality, 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, from its words, and the offsets of toxic ones."""
    docs = _table(spark, folder, "documents")
    model = toxic_spans.train_on(docs, _table(spark, folder, "labels"))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxic_spans.judged(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by its id."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"))
