"""Text quality from random-indexing word vectors and a two-layer network.

Every token gets a fixed sparse random index vector. A token's word vector is the sum of
the index vectors of its neighbours in a bounded labelled sample, so no matrix is
factorised. A document is the mean of its tokens' vectors; a network with one hidden layer
turns it into a probability, calibrated by a temperature fitted on rows that the network
was not trained on.

Tokens are the frequent words, and marks that any text has whatever its language: ASCII
signs, digits, capitals, immediately repeated words and repeated lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import labelled_sample

DIMENSIONS = 96
NONZEROS = 6
MIN_COUNT = 12
HIDDEN = 24
# Printable ASCII characters that are not small letters; capitals and digits count together.
SIGNS = [c for c in map(chr, range(33, 127)) if not c.isalnum()]
MARKS = [*SIGNS, "<capital>", "<digit>", "<word again>", "<line again>"]


def index_entries(token: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of a token's index vector; they depend on the token alone."""
    rng = np.random.default_rng(xxhash.xxh64_intdigest(token))
    return rng.choice(DIMENSIONS, NONZEROS, replace=False), rng.choice((-1.0, 1.0), NONZEROS)


def mark_shares(text: str, words: list[str]) -> np.ndarray:
    """How often each of MARKS occurs in a text: for each word, at most 4 times, or as a share of its lines."""
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    lines = text.split("\n")
    per_word = [*bytes_[list(map(ord, SIGNS))], bytes_[65:91].sum(), bytes_[48:58].sum(), sum(map(eq, words, words[1:]))]
    return np.append(np.minimum(np.array(per_word) / len(words), 4), 1 - len(set(lines)) / len(lines))


@dataclass(frozen=True)
class QualityNetwork:
    """Fitted word vectors and network weights."""

    rows: dict[str, int]
    vectors: np.ndarray
    marks: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def pooled(self, text: str) -> np.ndarray:
        """Mean vector of the tokens of a text; zeros for a text without words."""
        words = text.split()
        if not words:
            return np.zeros(DIMENSIONS)
        rows = np.fromiter(map(self.rows.get, map(str.lower, words), repeat(0)), np.int64, len(words))
        total = sum(self.vectors[rows[i : i + 4096]].sum(axis=0) for i in range(0, len(rows), 4096))
        return total / len(words) + mark_shares(text, words) @ self.marks

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1 for each row of pooled vectors."""
        return 1 / (1 + np.exp(-np.clip(forward(pooled, self.layers)[1] / self.temperature, -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is of good quality; 0 for null and for texts without words, in which nothing is."""
        network = self

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                pooled = np.array([network.pooled(t or "") for t in texts]).reshape(-1, DIMENSIONS)
                yield pd.Series(np.where([bool(t and t.strip()) for t in texts], network.probabilities(pooled), 0.0))

        return quality(text)


def forward(x: np.ndarray, layers) -> tuple[np.ndarray, np.ndarray]:
    """Hidden activations and the logit of each row."""
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def word_vectors(texts: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers and random-indexing vectors of the words frequent in ``texts``; row 0 is all zeros.

    A vector is the sum of the index vectors of the word's left and right neighbours and its
    own, scaled to length 1.
    """
    split = [text.lower().split() for text in texts]
    counts = Counter(w for words in split for w in set(words))
    names = sorted(w for w, n in counts.items() if n >= MIN_COUNT)
    rows = {name: i + 1 for i, name in enumerate(names)}
    entries = [index_entries(n) for n in names]
    positions = np.array([np.zeros(NONZEROS, int), *(p for p, _ in entries)])
    signs = np.array([np.zeros(NONZEROS), *(s for _, s in entries)])
    vectors = np.zeros((len(names) + 1) * DIMENSIONS)
    for words in split:
        ids = np.array([0, *(rows.get(w, 0) for w in words), 0])
        for other in (ids[:-2], ids[1:-1], ids[2:]):
            np.add.at(vectors, ids[1:-1, None] * DIMENSIONS + positions[other], signs[other])
    vectors = vectors.reshape(-1, DIMENSIONS)
    vectors[0] = 0
    return rows, vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def train(x: np.ndarray, y: np.ndarray, epochs: int = 400, rate: float = 0.01):
    """Two-layer network by full-batch Adam on balanced log loss."""
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(())]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, epochs + 1):
        hidden, logit = forward(x, layers)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * weight
        back = error[:, None] * layers[2] * (1 - hidden**2)
        gradients = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def best_temperature(logit: np.ndarray, y: np.ndarray) -> float:
    """The divisor of ``logit`` with the least log loss on labels ``y``.

    One made-up text of each label with a logit of 0.5 against it keeps the loss from falling for ever where all
    labels are told apart. Without labels the logits stay as they are.
    """
    if not len(y):
        return 1.0
    wrong = np.append(np.where(y == 1, -logit, logit), [0.5, 0.5])
    loss = {t: np.logaddexp(0, wrong / t).sum() for t in np.geomspace(0.05, 20, 61)}
    return float(min(loss, key=loss.get))


def fit_network(sample: list[tuple[str, int]]) -> QualityNetwork:
    """Fit vectors, network and temperature on (text, label) pairs.

    Every fifth pair only calibrates the temperature. With fewer than two labels in the
    sample the network answers the labels' smoothed share for every text with words.
    """
    y = np.array([label for _, label in sample], dtype=float)
    marks = np.zeros((len(MARKS), DIMENSIONS))
    for row, mark in zip(marks, MARKS):
        positions, signs = index_entries(mark)
        row[positions] = signs
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        layers = (np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), float(np.log(share / (1 - share))))
        return QualityNetwork({}, np.zeros((1, DIMENSIONS)), marks, layers, 1.0)
    rows, vectors = word_vectors([t for t, _ in sample])
    vectors = vectors.astype(np.float32)
    blank = QualityNetwork(rows, vectors, marks, (), 1.0)
    x = np.array([blank.pooled(t) for t, _ in sample])
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[~held])) < 2:
        held[:] = False
    layers = train(x[~held], y[~held])
    return QualityNetwork(rows, vectors, marks, layers, best_temperature(forward(x[held], layers)[1], y[held]))


def quality_network(
    docs: DataFrame, labels: DataFrame, held_out: Column, per_class: int = 2000, max_chars: int = 4000
) -> QualityNetwork:
    """Fit a network on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    See :func:`fleetlens.llm.text.labelled_sample` for the bound and for how nulls,
    repeated ids and empty tables are treated.
    """
    return fit_network(labelled_sample(docs, labels, "quality", per_class, max_chars, held_out))
