"""Near-duplicate texts by word-shingle Jaccard similarity, with MinHash banding.

Texts are cut into sets of three consecutive words. Each set gets a MinHash
signature (the minimum of several seeded hashes over its shingles), the signature is cut into bands, and texts sharing any
band become candidate pairs. With ``rows_per_band`` rows and ``bands`` bands a
pair of similarity ``s`` is found with probability ``1 - (1 - s**r)**b``;
the defaults (5 rows, 20 bands) find pairs at 0.8 with probability above
0.999. Every candidate's similarity is then computed exactly from the shingle
sets, and only pairs at or above ``threshold`` are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_shingles(text: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words; words are split on non-letters."""
    words = F.filter(F.split(text, "[^\\p{L}]+"), lambda w: w != "")
    n = F.size(words)
    starts = F.sequence(F.lit(0), n - size)
    shingles = F.transform(
        starts,
        lambda i: F.array_join(F.slice(words, i + 1, size), " "),
    )
    return F.when(n >= size, F.array_distinct(shingles)).otherwise(F.array().cast("array<string>"))


#: Words of a shingle.
SHINGLE = 3


def shingle_rows(docs: DataFrame, text: str, size: int = SHINGLE) -> DataFrame:
    """Add ``_shingles``: the distinct word runs of ``text``, built by Spark ML's JVM tokenizer and n-grams.

    Same result as :func:`word_shingles`, without per-row lambda evaluation.
    """
    from pyspark.ml.feature import NGram, RegexTokenizer

    words = RegexTokenizer(inputCol=text, outputCol="_words", pattern="[^\\p{L}]+", gaps=True, toLowercase=False)
    grams = NGram(n=size, inputCol="_words", outputCol="_grams")
    return grams.transform(words.transform(docs)).withColumn("_shingles", F.array_distinct("_grams")).drop(
        "_words", "_grams"
    )


def similar_pairs(
    docs: DataFrame,
    group: list[str],
    key: str,
    text: str,
    threshold: float = 0.8,
    bands: int = 20,
    rows_per_band: int = 5,
) -> DataFrame:
    """Pairs of ``key`` values (a < b) within ``group`` whose texts have Jaccard >= ``threshold``.

    Returns ``group``, ``key_a``, ``key_b`` and the exact ``similarity``. Each distinct
    text is compared once, under its smallest key, however many keys have it; keys
    take their texts' places in the pairs at the end.
    """
    words = F.array_remove(F.split(text, r"[^\p{L}]+"), "")
    members = docs.where(F.size(words) >= SHINGLE).select(*group, key, text).distinct().withColumn("_text", F.md5(text))
    texts = members.groupBy(*group, "_text").agg(F.min(key).alias("_first"), F.first(text).alias(text)).checkpoint()
    found = distinct_pairs(texts.select(*group, F.col("_first").alias(key), text), group, key, text, threshold, bands, rows_per_band)
    owners = members.join(texts.select(*group, "_text", "_first"), [*group, "_text"]).select(*group, key, "_first").checkpoint()
    a, b = (owners.select(*group, F.col(key).alias(f"_{side}"), F.col("_first").alias(f"key_{side}")) for side in "ab")
    across = found.join(a, [*group, "key_a"]).join(b, [*group, "key_b"]).select(*group, "_a", "_b", "similarity")
    within = a.join(b.withColumnRenamed("key_b", "key_a"), [*group, "key_a"]).where("_a < _b").select(*group, "_a", "_b", F.lit(1.0).alias("similarity"))
    return across.unionByName(within).select(*group, F.least("_a", "_b").alias("key_a"), F.greatest("_a", "_b").alias("key_b"), "similarity")


def distinct_pairs(docs: DataFrame, group: list[str], key: str, text: str, threshold: float, bands: int, rows_per_band: int) -> DataFrame:
    """:func:`similar_pairs` for keys with different texts.

    A key's shingles stay together in one row, as 64-bit hashes, and only rows that a band pairs are shuffled with them.
    """
    hashed = shingle_rows(docs.where(F.col(text).isNotNull()), text).select(*group, key, F.transform("_shingles", lambda s: F.xxhash64(s)).alias("_set"))
    sets = hashed.groupBy(*group, key).agg(F.array_distinct(F.flatten(F.collect_list("_set"))).alias("_set")).where(F.size("_set") > 0).checkpoint()
    seeds = F.sequence(F.lit(0), F.lit(bands * rows_per_band - 1))
    signature = F.transform(seeds, lambda seed: F.array_min(F.transform("_set", lambda h: F.xxhash64(seed, h))))
    buckets = sets.select(*group, key, signature.alias("_m")).select(
        *group, key, F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("_m", b * rows_per_band + 1, rows_per_band)))).alias("band", "bucket")
    )
    left, right = (buckets.withColumnRenamed(key, f"key_{side}") for side in "ab")
    candidates = left.join(right, [*group, "band", "bucket"]).where("key_a < key_b").select(*group, "key_a", "key_b").distinct()
    a, b = (sets.select(*group, F.col(key).alias(f"key_{side}"), F.col("_set").alias(f"_set_{side}")) for side in "ab")
    common = F.size(F.array_intersect("_set_a", "_set_b"))
    sizes = candidates.join(a, [*group, "key_a"]).join(b, [*group, "key_b"]).select(*group, "key_a", "key_b", common.alias("inter"), (F.size("_set_a") + F.size("_set_b")).alias("both"))
    return sizes.select(*group, "key_a", "key_b", (F.col("inter") / (F.col("both") - F.col("inter"))).alias("similarity")).where(F.col("similarity") >= threshold)
