"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeledger.llm.texts import held_out

#: Characters beyond which a document isn't taken for training (it is scored like any other).
LONGEST = 20_000


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[tuple[str, int]], float]:
    """At most ``rows`` texts of each class with their label, and class 1's share of all rows that might be taken.

    None of them is held out.

    Rows are taken in the order of a hash of their id. Labels other than 0 and 1,
    and ids or labels that are null, are left out.
    """
    known = labels.where(~held_out(id_col) & F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).alias("label")).distinct()
    taken = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where(F.length("text") <= LONGEST)
    found = texts.join(F.broadcast(taken[0].unionByName(taken[1])), "id").select("text", "label").collect()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    return sorted((r["text"], int(r["label"])) for r in found), sizes.get(1, 0) / max(1, sum(sizes.values()))
