"""Benchmark passages inside training documents, found by winnowed fingerprints and then word by word.

A window is ten words in a row of a benchmark item, or a whole shorter item. Of
every six five-word hashes in a row, the smallest is kept as a fingerprint: ten
equal words always leave an equal fingerprint, and only about two of seven hashes
are compared. Documents and items that share one are then matched exactly.
Everything is a built-in DataFrame function.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.llm.texts import free_name, small_side, stored

WINDOW = 10
GRAM = 5

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of digits, letters and all characters beyond ASCII."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, _NO_WORD), "")


def grams(words: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words in an array column, in order."""
    n = F.size(words)
    starts = F.when(n >= length, F.sequence(F.lit(1), n - (length - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def winnowed(hashes: str, window: int = WINDOW, gram: int = GRAM) -> Column:
    """The smallest of every ``window - gram + 1`` hashes in a row, each value once."""
    size = window - gram + 1
    n = F.size(hashes)
    starts = F.when(n >= size, F.sequence(F.lit(1), n - (size - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, size))))


def _fingerprints(rows: DataFrame, short: list[int]) -> DataFrame:
    """``marks``: the winnowed hashes, and all runs as long as one of the short items."""
    rows = rows.withColumn("hashes", grams("words", GRAM)).withColumn("marks", winnowed("hashes")).drop("hashes")
    return rows.withColumn("marks", F.array_distinct(F.concat("marks", *[grams("words", n) for n in short]))) if short else rows


def _covered(places: Column) -> Column:
    """How many words are in the windows given as structs of start and length."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(state: Column, w: Column) -> Column:
        end = w["at"] + w["len"]
        new = F.greatest(F.lit(0), end - F.greatest(w["at"], state["end"]))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["end"], end).alias("end"))

    return F.aggregate(F.array_sort(places), start, add)["n"]


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item's window and
    ``item_ids`` has the items that occur, sorted as strings. Null and empty texts
    have no words, on either side; repeated rows have equal results each; rows
    without an id are matched by their text like others.
    """
    found = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    found = stored(found.withColumn("len", F.least(F.size("words"), F.lit(WINDOW))), "benchmark_items")
    short = sorted(r["len"] for r in found.where(F.col("len") < WINDOW).select("len").distinct().collect())  # at most nine lengths
    lengths = [*short, WINDOW]

    item_marks = _fingerprints(found.where(F.col("len") == WINDOW), []).select("item", F.explode("marks").alias("mark"))
    for n in short:
        item_marks = item_marks.unionByName(found.where(F.col("len") == n).select("item", F.explode(grams("words", n)).alias("mark")))
    item_marks = stored(item_marks.distinct(), "benchmark_fingerprints")

    key = [F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text_key")]
    marked = docs.select(*key, words(F.col(text_col)).alias("words"))
    marked = stored(_fingerprints(marked, short).select("id", "text_key", F.size("words").cast("long").alias("n_words"), "marks"), "document_fingerprints")
    pairs = marked.select("id", "text_key", F.explode("marks").alias("mark")).join(small_side(item_marks), "mark")
    pairs = pairs.select("id", "text_key", "item").distinct()

    # Exact matching of the documents and items that share a fingerprint.
    windows = found.select("item", "len", F.coalesce(*[F.when(F.col("len") == n, grams("words", n)) for n in lengths]).alias("windows"))
    wanted = stored(pairs.groupBy("id", "text_key").agg(F.collect_set("item").alias("wanted")), "suspect_documents")
    texts = docs.select(key[0].alias("_id"), key[1].alias("_key"), F.col(text_col).alias("text"))
    both = texts.join(small_side(wanted, "wanted"), F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("text_key"))).dropDuplicates(["id", "text_key"])
    both = both.select("id", "text_key", words(F.col("text")).alias("words"), F.explode("wanted").alias("item")).join(windows, "item")
    for n in lengths:
        both = both.withColumn(f"runs_{n}", grams("words", n))

    def places(n: int) -> Column:
        runs = F.col(f"runs_{n}")

        def found_at(common: Column) -> Column:
            at = F.transform(runs, lambda h, i: F.when(F.array_contains(common, h), F.struct(i.alias("at"), F.lit(n).alias("len"))))
            return F.filter(at, lambda x: x.isNotNull())

        # The array around it makes the intersection a variable, which is computed once and not for every run.
        return F.transform(F.array(F.array_intersect("windows", runs)), found_at)[0]

    hits = both.select("id", "text_key", "item", F.coalesce(*[F.when(F.col("len") == n, places(n)) for n in lengths]).alias("places"))
    hits = hits.where(F.size("places") > 0).groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        _covered(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("item_ids")
    )
    result = marked.join(hits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return result.select(F.col("id").alias(id_col), "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with their columns as they are.

    Null and empty texts have no words, so they stay; repeated rows go or stay together.
    """
    own_id, key = free_name(docs, "hit_id"), free_name(docs, "hit_text")
    found = contamination(docs, items, id_col, text_col).where("n_hit > 0").select(F.col(id_col).alias(own_id), F.col("text_key").alias(key)).distinct()
    found = small_side(stored(found, "contaminated_documents"))
    return docs.join(found, F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(F.col(text_col).cast("string")) == F.col(key)), "left_anti")
