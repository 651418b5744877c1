"""Quality rules that vote or abstain, weighed by how far they agree over the whole corpus.

No rule rejects a document alone. Each votes "bad" on a clear fault, "good" on a
clear absence of it, and abstains between. Expectation-maximisation estimates
from all documents' votes how often each rule votes each way on good and on bad
documents; a document is kept by its posterior probability of being good. Only
counts of vote patterns leave the executors, at most 3 to the power of the rules.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.llm.texts import slices, stored

WHITE_SPACE = "\t\n\v\f\r "
SYMBOLS = "#*$%&|<>"
#: Words of the windows that count as repeated when a text has them twice.
WINDOW = 8

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_stutters long, n_exclaims long"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice, all occurrences counted."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    size = 1
    while size < window:  # number the windows of twice the length, or of what is left to the full one
        step = min(size, window - size)
        ids = np.unique(ids[:-step] * (len(words) + 1) + ids[step:], return_inverse=True)[1]
        size += step
    twice = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[twice] += 1
    edges[twice + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; a null text is an empty one."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes are split at ASCII white space alone
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    capitals = sum(w.isupper() for w in text.split())
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        capitals,
        sum(map(operator.eq, words, words[1:])),
        text.count("!"),
    )


def measures(text: Column) -> Column:
    """The measures of a text column, as a struct column."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.array([measure(text) for text in part.to_pylist()], np.int64) for part in slices([batch])]
            columns = np.concatenate([np.zeros((0, len(names)), np.int64), *found]).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return F.arrow_udf(run, MEASURES)(text)


def base_failed(m: str = "") -> Column:
    """Too short, or made up of repeated passages: no vote is taken on these."""
    n = F.col(f"{m}n_words")
    return (n < 20) | (100 * F.col(f"{m}n_repeat_words") > 30 * n)


@dataclass(frozen=True)
class Rule:
    """A share of two measures, with the share up to which it is good and that from which it is bad."""

    name: str
    part: str
    whole: str
    good: float
    bad: float
    #: What is believed of the rule before any vote is seen: how often it votes bad on bad and on good documents.
    hits: float = 0.4
    alarms: float = 0.01


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.01, 0.05),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.05, 0.3),
    Rule("capitals", "n_capitals", "n_words", 0.1, 0.3),
    Rule("exclaims", "n_exclaims", "n_words", 0.05, 0.25),
    Rule("stutters", "n_stutters", "n_words", 0.05, 0.3),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0.05, 0.2),
    Rule("repeated_lines", "n_dup_lines", "n_words", 0.005, 0.03),
)


def votes(m: str = "") -> Column:
    """One letter for each rule: b (bad), g (good) or a dash."""
    n = F.greatest(F.col(f"{m}n_words"), F.lit(1))

    def value(name: str) -> Column:
        return n if name == "n_words" else F.col(f"{m}{name}")

    shares = [value(r.part) / F.greatest(value(r.whole), F.lit(1)) for r in RULES]
    return F.concat(*[F.when(s >= r.bad, "b").when(s <= r.good, "g").otherwise("-") for s, r in zip(shares, RULES, strict=True)])


def fit(patterns: dict[str, int], rounds: int = 50, belief: float = 0.05, prior_good: float = 0.85) -> dict[str, float]:
    """Posterior probability of a good document for each vote pattern.

    ``patterns`` counts the documents of each pattern. The first beliefs in the
    rules stay in as ``belief`` times the number of documents, which fixes which
    of the two classes is the good one. No documents give no posteriors.
    """
    if not patterns:
        return {}
    weight = np.array(list(patterns.values()), float)
    bad, good = ((np.array([[c == v for c in p] for p in patterns])).astype(float) for v in "bg")
    extra, total = belief * weight.sum(), weight.sum()
    start = np.array([[r.hits for r in RULES], [r.alarms for r in RULES]])  # of bad, then of good documents
    rate, p_good = start, prior_good
    for _ in range(rounds):
        log = [bad @ np.log(rate[k]) + good @ np.log(1 - rate[k]) for k in (0, 1)]
        odds = np.clip(np.log(p_good / (1 - p_good)) + log[1] - log[0], -500, 500)
        posterior = 1 / (1 + np.exp(-odds))
        p_good = (posterior @ weight + extra * prior_good) / (total + extra)
        rate = np.array([((share * weight) @ bad + extra * start[k]) / ((share * weight) @ (bad + good) + extra) for k, share in enumerate((1 - posterior, posterior))])
    return dict(zip(patterns, posterior.tolist(), strict=True))


def posteriors(measured: DataFrame, m: str = "") -> DataFrame:
    """``votes, p_good`` for every vote pattern that documents without a base failure have."""
    counted = measured.where(~base_failed(m)).groupBy(votes(m).alias("votes")).count().collect()
    found = fit({r["votes"]: r["count"] for r in sorted(counted)})
    # An Arrow table becomes rows of the plan; a list would start Python workers of their own on the executors.
    table = pa.table({"votes": pa.array(found.keys(), pa.string()), "p_good": pa.array(found.values(), pa.float64())})
    return measured.sparkSession.createDataFrame(table)


def judge(measured: DataFrame, table: DataFrame, m: str = "", threshold: float = 0.5) -> DataFrame:
    """``measured`` with ``base_failed``, ``p_good`` (null where that is true) and ``kept``."""
    judged = measured.withColumn("votes", F.when(~base_failed(m), votes(m))).join(F.broadcast(table), "votes", "left")
    return judged.withColumns({"base_failed": base_failed(m), "kept": F.coalesce(F.col("p_good") >= threshold, F.lit(False))})


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    Null and empty texts have no words, so they go; repeated rows share one verdict.
    Rows are written with their measures once, so that each text is measured once
    although votes are counted before any document is judged.
    """
    boxed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measures(F.col(f"`{text_col}`")).alias("m"))
    boxed = stored(boxed, "measured_documents")
    return judge(boxed, posteriors(boxed, "m."), "m.").where("kept").select("row.*")
