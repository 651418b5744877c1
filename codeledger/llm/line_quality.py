"""Document quality from the lines: a chain labels each line good or bad with a look at its neighbours.

Lines take their document's label for training. A document's score comes from its
lines' marginal probabilities, weighed by their lengths.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.llm.chain import Chain, logistic, share_shift, train
from codeledger.llm.labelled import training_texts
from codeledger.llm.texts import runs

TRAINING_ROWS = 2500
#: Texts that are scored at a time, fewer if they are long.
_BATCH = 500


def line_features(line: str, seen: bool) -> tuple[float, ...]:
    """What one line looks like; every share is cut at 1."""
    words = line.split()
    n, chars = max(len(words), 1), max(len(line), 1)
    return (
        min(1.0, 20 * sum(map(line.count, "#*$%&<>")) / chars),
        min(1.0, 3 * sum(map(str.isupper, words)) / n),
        min(1.0, 3 * line.count("!") / n),
        min(1.0, 3 * line.count("|") / n),
        min(1.0, 3 * sum(map(operator.eq, words, words[1:])) / n),
        1 - len(set(words)) / n,
        float(seen),
        min(1.0, len(words) / 50),
        float(not words),
    )


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of the lines before and after, where texts begin, and line lengths."""
    rows, first, sizes = [], [], []
    for text in texts:
        lines, seen = text.split("\n"), set()
        for i, line in enumerate(lines):
            rows.append(line_features(line, bool(line) and line in seen))
            first.append(i == 0)
            sizes.append(len(line) + 1)
            seen.add(line)
    own, first = np.array(rows, float), np.array(first)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[:-1][first[1:]] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), first, np.array(sizes, float)


@dataclass
class LineQuality:
    """A trained chain, and how its documents' mean marginals become scores."""

    chain: Chain
    scale: np.ndarray

    def evidence(self, texts: list[str]) -> np.ndarray:
        x, first, sizes = features(texts)
        good, starts = self.chain.marginals(x, first), np.flatnonzero(first)
        share = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
        return np.stack([np.ones(len(texts)), np.log((share + 1e-3) / (1 - share + 1e-3))], 1)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(texts) @ self.scale)) if texts else np.zeros(0)


def fit(sample: list[tuple[str, int]], share: float) -> LineQuality:
    """Train on texts with labels, of which ``share`` are 1 in general; without any, every text scores one half."""
    if not sample:
        return LineQuality(Chain(np.zeros(28), np.zeros((2, 2))), np.zeros(2))
    texts, y = [t for t, _ in sample], np.array([k for _, k in sample])
    x, first, _ = features(texts)
    model = LineQuality(train(x, first, y[np.cumsum(first) - 1]), np.zeros(2))
    model.scale = logistic(model.evidence(texts), y)
    model.scale[0] += share_shift(y, share)
    return model


def scored(text: Column, model: LineQuality) -> Column:
    """The probability of good quality for a text column; null and empty texts are one empty line."""

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.Series(np.concatenate([np.zeros(0), *[model.score(run) for run in runs(texts, _BATCH)]]))

    return F.pandas_udf(apply, "double")(text)


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineQuality:
    """A model from at most ``rows`` labelled documents of each class."""
    return fit(*training_texts(docs, labels, "quality", rows))
