"""Toxic spans: a chain tags each word, from words and word beginnings that toxic documents have in common.

Labels are known for documents only. Words of toxic training documents whose
whole form or beginning hardly occurs in others are taken as toxic; the chain
learns from these tags and their neighbours. Marginals give the spans, and
summed up they give the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain as joined_lists

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.llm.chain import Chain, logistic, share_shift, train
from codeledger.llm.labelled import training_texts
from codeledger.llm.pretokens import Memo
from codeledger.llm.texts import runs, slices

TRAINING_ROWS = 2500
#: Words that the chain learns from, of whole texts in the order of a hash.
TRAINING_WORDS = 300_000
#: Lengths of word beginnings that are looked at, besides whole words.
BEGINNINGS = (3, 4, 5, 6)
#: Log odds from which a word or beginning counts. One that no other document has must be in about one toxic
#: document of fifty; copies of a few texts don't bring their ordinary words there.
LEAST_ODDS = 3.0
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Texts that are scored at a time, fewer if they are long.
_BATCH = 200


def units(word: str) -> list[str]:
    """The forms that a word is looked up by: itself, and its beginnings with a mark behind."""
    word = _EDGES.sub("", word.lower())
    return [word, *[word[:n] + "~" for n in BEGINNINGS if len(word) > n]] if word else []


@dataclass
class ToxicSpans:
    """``odds`` by form, the chain over words, and how its marginals become a document's score."""

    odds: dict[str, float]
    chain: Chain
    scale: np.ndarray

    def __post_init__(self) -> None:
        self.places: dict[tuple[float, float], int] = {(0.0, 0.0): 0}
        self.words = Memo(self._word, limit=100_000)

    def __reduce__(self):
        return ToxicSpans, (self.odds, self.chain, self.scale)

    def _word(self, word: str) -> int:
        """The place of a word's odds, by itself and by its beginning, in the list of all that occur."""
        found = [self.odds.get(u, 0.0) for u in units(word)]
        return self.places.setdefault((found[0], max(found[1:], default=0.0)) if found else (0.0, 0.0), len(self.places))

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all words with their neighbours', where texts begin, and the texts' word counts. An empty text has one empty word."""
        split = [text.split() or [""] for text in texts]
        at = np.fromiter(map(self.words.__getitem__, joined_lists.from_iterable(split)), np.int64)
        own = np.array(list(self.places))[at]
        sizes = np.array([len(words) for words in split])
        first = np.zeros(len(own), bool)
        first[np.cumsum(sizes) - sizes] = True
        top = own.max(1)
        before, after = np.zeros(len(own)), np.zeros(len(own))
        before[1:], after[:-1] = top[:-1], top[1:]
        before[first], after[:-1][first[1:]] = 0, 0
        return np.column_stack([own, top > 0, before, after, np.ones(len(own))]), first, sizes

    def marginals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        x, first, sizes = self.features(texts)
        return self.chain.marginals(x, first), np.cumsum(sizes) - sizes

    @staticmethod
    def evidence(toxic: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(toxic, starts)
        return np.column_stack([np.ones(len(starts)), np.log(total + 0.05), np.maximum.reduceat(toxic, starts)])

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(*self.marginals(texts)) @ self.scale)) if texts else np.zeros(0)

    def spans(self, text: str, least: float = 0.5) -> list[tuple[int, int]]:
        """Character offsets of the runs of words that are more likely toxic than ``least``."""
        return self.runs(text, self.marginals([text])[0] >= least)

    def judge(self, texts: list[str], least: float = 0.5) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Scores and spans of texts, from the same marginals."""
        if not texts:
            return np.zeros(0), []
        toxic, starts = self.marginals(texts)
        spans = [self.runs(text, hits) for text, hits in zip(texts, np.split(toxic >= least, starts[1:]), strict=True)]
        return 1 / (1 + np.exp(-self.evidence(toxic, starts) @ self.scale)), spans

    @staticmethod
    def runs(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
        found: list[tuple[int, int]] = []
        if not toxic.any():
            return found
        for word, hit, joined in zip(re.finditer(r"\S+", text), toxic, [False, *toxic], strict=False):
            if hit:
                found = [*found[:-1], (found[-1][0], word.end())] if joined and found else [*found, word.span()]
        return found


def form_odds(texts: list[str], y: np.ndarray) -> dict[str, float]:
    """Log odds, lowered by their standard error, of forms that toxic documents have more often than others."""
    counts = [Counter(), Counter()]
    for text, k in zip(texts, y, strict=True):
        counts[k].update({u for word in set(text.split()) for u in units(word)})
    clean, toxic = max(1, int((y == 0).sum())), max(1, int(y.sum()))
    odds = {}
    for u, n in counts[1].items():
        other = counts[0][u]
        value = np.log((n + 0.5) / (toxic + 1)) - np.log((other + 0.5) / (clean + 1)) - (1 / (n + 0.5) + 1 / (other + 0.5)) ** 0.5
        if n > 2 and value > LEAST_ODDS:
            odds[u] = float(value)
    return odds


def fit(sample: list[tuple[str, int]], share: float) -> ToxicSpans:
    """Train on texts with labels, of which ``share`` are 1 in general: forms on two thirds of them, the score on the rest. Without any toxic one, all score 0."""
    texts, y = [t for t, _ in sample], np.array([k for _, k in sample], int)
    part = np.arange(len(texts)) % 3 < 2
    if y[part].sum() == 0 or y[~part].sum() == 0:
        return ToxicSpans({}, Chain(np.zeros(6), np.zeros((2, 2))), np.array([-30.0, 0, 0]))
    known, rest = ([t for t, k in zip(texts, part, strict=True) if k == side] for side in (True, False))
    model = ToxicSpans(form_odds(known, y[part]), Chain(np.zeros(6), np.zeros((2, 2))), np.zeros(3))
    x, first, sizes = model.features(known)
    tags = (x[:, 2] > 0) & (np.repeat(y[part], sizes) == 1)
    order = np.argsort(np.array([xxhash.xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) for t in known], np.uint64), kind="stable")
    taken = np.zeros(len(known), bool)
    taken[order[np.cumsum(sizes[order]) - sizes[order] < TRAINING_WORDS]] = True
    some = np.repeat(taken, sizes)
    model.chain = train(x[some], first[some], tags[some].astype(int), rounds=40)
    model.scale = logistic(model.evidence(*model.marginals(rest)), y[~part], ridge=0.1)
    model.scale[0] += share_shift(y[~part], share)
    return model


def _some_texts(batch: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array, few at a time, a null one as the empty one."""
    for part in slices([batch], _BATCH):
        yield from runs([t or "" for t in part.to_pylist()], _BATCH)


def scored(text: Column, model: ToxicSpans) -> Column:
    """The probability that a text is toxic, for a text column; a null text is an empty one."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[model.score(run) for run in _some_texts(batch)]]))

    return F.arrow_udf(apply, "double")(text)


def judged(text: Column, model: ToxicSpans) -> Column:
    """A struct for a text column: ``score`` as by ``scored``, and ``spans``, each the offsets where toxic words start and end."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.judge(run) for run in _some_texts(batch)]
            spans = [[list(span) for span in found] for part in parts for found in part[1]]
            scores = np.concatenate([np.zeros(0), *[part[0] for part in parts]])
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, pa.list_(pa.list_(pa.int32())))], ["score", "spans"])

    return F.arrow_udf(apply, "score double, spans array<array<int>>")(text)


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicSpans:
    """A model from at most ``rows`` labelled documents of each class."""
    return fit(*training_texts(docs, labels, "toxic", rows))


def civil_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns as they are.

    Null and empty texts have no toxic word, so they stay; repeated rows share one score.
    """
    return docs.where(scored(F.col(f"`{text_col}`"), train_on(docs, labels)) < threshold)
