"""Finding the code that was meant: known codes for damaged ones, and specific codes for items of a catch-all code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeledger.functions import run_date
from codeledger.functions.text import words
from codeledger.plans import lists
from codeledger.plans.reference import AS_OF, current_quarterly_list
from codeledger.sources.tables import CodeListTables

CATCH_ALL = "K9999"
#: How soon repeats of a word stop to count, and how far a long text lowers its words' weights.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def deletions(code: Column, most: int = 2) -> Column:
    """The text itself and all texts that up to ``most`` deleted characters make of it.

    Two texts at an edit distance of up to ``most`` have one of these in common.
    """

    def shorter(texts: Column) -> Column:
        def each(text: Column) -> Column:
            places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i < F.length(text))
            return F.transform(places, lambda i: F.concat(F.left(text, i), F.substring(text, i + 2, F.length(text))))

        return F.array_distinct(F.flatten(F.transform(texts, each)))

    levels = [F.array(code)]
    for _ in range(most):
        levels.append(shorter(levels[-1]))
    return F.array_distinct(F.concat(*levels))


def _code_words(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, words``: the distinct words of all texts of a code."""
    found = rows.select(*keys, F.explode_outer(words(F.col(text))).alias("word"))
    return found.groupBy(*keys).agg(F.collect_set("word").alias("words"))


def nearest_codes(unknown: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``hcpcs_code, suggested_code, distance``: for each unknown code, all known ones at the smallest edit distance up to ``most``."""
    sides = (unknown.select("hcpcs_code").distinct(), known.select(F.col("hcpc").alias("suggested_code")).distinct())
    left, right = (side.select("*", F.explode(deletions(F.col(side.columns[0]), most)).alias("part")) for side in sides)
    pairs = left.join(right, "part").select("hcpcs_code", "suggested_code").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("hcpcs_code", "suggested_code")).where(F.col("distance").between(1, most))
    best = pairs.groupBy("hcpcs_code").agg(F.min("distance").alias("distance"))
    return pairs.join(best, ["hcpcs_code", "distance"]).select("hcpcs_code", "suggested_code", "distance")


def code_repair_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every published code that the descriptor lookup doesn't know, the likeliest one that it knows.

    The fewest changed characters decide, then how many words both codes'
    descriptions share, then the smaller code. Codes with nothing near have nulls.
    """
    tables, key = CodeListTables(spark, root), ["publisher_id", "hcpcs_code"]
    quarterly = lists.listed_rows(tables).select(*key, F.col("long_description").alias("text"))
    published = quarterly.unionByName(lists.build_asc_list(tables).select(*key, F.col("hcpcs_description").alias("text"))).where("hcpcs_code IS NOT NULL")
    lookup = tables.hcpcs_codes
    orphans = _code_words(published.join(lookup.select(F.col("hcpc").alias("hcpcs_code")), "hcpcs_code", "left_anti").distinct(), key, "text").checkpoint()
    known = _code_words(lookup, ["hcpc"], "descriptor").select(F.col("hcpc").alias("suggested_code"), F.col("words").alias("known_words"))
    found = orphans.join(nearest_codes(orphans, lookup).join(known, "suggested_code"), "hcpcs_code")
    either = F.size(F.array_union("words", "known_words"))
    similarity = F.when(either > 0, F.size(F.array_intersect("words", "known_words")) / either).otherwise(0.0)
    ranked = found.select(*key, F.struct("distance", (-similarity).alias("unlike"), "suggested_code").alias("match"))
    best = ranked.groupBy(*key).agg(F.min("match").alias("match"))
    return orphans.select(*key).join(best, key, "left").select(*key, "match.suggested_code", "match.distance", F.abs("match.unlike").alias("similarity"))


def postings(texts: DataFrame) -> DataFrame:
    """``publisher_id, word, hcpcs_code, weight``: an index of code texts (``publisher_id, hcpcs_code, text``), each publisher's its own.

    A word weighs more the fewer codes have it, the more often this code has it, and the shorter the code's texts are.
    """
    counts = texts.select("publisher_id", "hcpcs_code", F.explode(words(F.col("text"))).alias("word")).groupBy("publisher_id", "hcpcs_code", "word").agg(F.count(F.lit(1)).alias("f"))
    sizes = counts.groupBy("publisher_id", "hcpcs_code").agg(F.sum("f").alias("len"))
    means = sizes.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("codes"), F.avg("len").alias("mean"))
    held = counts.groupBy("publisher_id", "word").agg(F.count(F.lit(1)).alias("d"))
    joined = counts.join(sizes, ["publisher_id", "hcpcs_code"]).join(held, ["publisher_id", "word"]).join(means, "publisher_id")
    rare = F.log(1 + (F.col("codes") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    often = F.col("f") * (SATURATION + 1) / (F.col("f") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("len") / F.col("mean")))
    return joined.select("publisher_id", "word", "hcpcs_code", (rare * often).alias("weight"))


def specific_codes_for_catch_all(spark: SparkSession, root: str, as_of: dt.date = AS_OF, most: int = 3) -> DataFrame:
    """For every item listed under the catch-all code, the ``most`` codes in force whose descriptions fit it best."""
    rows = current_quarterly_list(CodeListTables(spark, root), as_of).where("hcpcs_code IS NOT NULL")
    rows = rows.select("publisher_id", "hcpcs_code", F.col("long_description").alias("text"), "term_dt").distinct().checkpoint()
    items = rows.where((F.col("hcpcs_code") == CATCH_ALL) & F.col("text").isNotNull()).select("publisher_id", F.col("text").alias("item")).distinct()
    ended = rows.where(F.col("term_dt") < run_date(as_of)).select("publisher_id", "hcpcs_code").distinct()
    texts = rows.where(F.col("hcpcs_code") != CATCH_ALL).join(ended, ["publisher_id", "hcpcs_code"], "left_anti").select("publisher_id", "hcpcs_code", "text").distinct()
    # Items are told by a digest while words are matched, so that their texts aren't copied for each match.
    asked = items.select("publisher_id", F.md5("item").alias("key"), F.explode(F.array_distinct(words(F.col("item")))).alias("word"))
    scores = asked.join(postings(texts), ["publisher_id", "word"]).groupBy("publisher_id", "key", "hcpcs_code").agg(F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy("publisher_id", "key").orderBy(F.desc("score"), "hcpcs_code")
    best = scores.where("score > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return items.withColumn("key", F.md5("item")).join(best, ["publisher_id", "key"]).select("publisher_id", "item", "place", "hcpcs_code", "score")
