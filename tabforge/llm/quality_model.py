"""A text quality classifier on learned subword embeddings.

Every word and every run of three and five characters is hashed to one of a fixed
number of vectors.  A document is the average of its vectors, a softmax layer
turns it into class odds, and both are trained by stochastic gradient descent.
Once trained, each vector contributes one number, so scoring a text is an
average over its features, whatever its length.

Null and empty texts have no features and score the share of good documents
among the labels.  Only the key and text columns are read; labels are read for
fitting only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.labelled import labelled_sample
from tabforge.llm.rolling_hash import BYTE_VALUES, prefix_hashes, range_hashes
from tabforge.llm.text_chunks import Chunk
from tabforge.llm.window_dedup import word_ranges

GRAMS = (3, 5)
VECTOR_BITS = 16
VECTOR_SIZE = 12
BLOCK_BYTES = 1_000_000


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of all words and character runs of the texts, and the text of each."""
    chunk = Chunk(0, np.zeros(len(texts), np.int64), np.cumsum([len(t) for t in texts], dtype=np.int64),
                  b"".join(texts))
    data = np.frombuffer(chunk.data, np.uint8)
    sums = prefix_hashes(BYTE_VALUES[data])
    starts, ends, docs = word_ranges(chunk)
    words = range_hashes(sums, starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (docs[1:] == docs[:-1])) + 1
    words[again] = 0  # a word that only repeats the one before has a vector of its own
    hashes, owners = [words], [docs]
    letters = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of every character
    place = np.searchsorted(chunk.ends, letters, side="right")
    letters = np.append(letters, len(data))
    for width in GRAMS:
        inside = np.flatnonzero(place[:max(0, len(place) - width + 1)] == place[width - 1:])
        hashes.append(range_hashes(sums, letters[inside], letters[inside + width]))
        owners.append(place[inside])
    return (np.concatenate(hashes) >> np.uint64(64 - VECTOR_BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """``parts`` holds each vector's contribution to the log-odds of a good document."""

    parts: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        scores, block, size = [], [], 0
        for text in [*texts, None]:
            if text is not None:
                block.append(text.encode("utf-8", "surrogatepass"))
                size += len(block[-1])
            if block and (text is None or size > BLOCK_BYTES):
                numbers, owners = features(block)
                total = np.bincount(owners, self.parts[numbers], len(block))
                mean = total / np.maximum(1, np.bincount(owners, minlength=len(block)))
                scores.append(1 / (1 + np.exp(-np.clip(mean + self.bias, -500, 500))))
                block, size = [], 0
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    def column(self, text: str) -> Column:
        """The probability that a text is good."""
        def scored(texts: pd.Series) -> pd.Series:
            return self.score(texts)
        return F.pandas_udf(scored, "double")(F.coalesce(text, F.lit("")))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                      text: str = "text", per_class: int = 2000, max_chars: int = 50_000,
                      epochs: int = 5, rate: float = 0.5, seed: int = 3) -> QualityModel:
    """Train on up to ``per_class`` labelled documents of each class.

    The classes weigh the same in training; their true shares among all labels return as a
    constant in the log-odds.  Without both classes, every text scores the labels' share.
    """
    sample = labelled_sample(docs, labels, label, key, text, per_class, max_chars)
    counts = {r[0]: r[1] for r in labels.groupBy(F.col(label).cast("int")).count().collect()}
    prior = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    if len({y for _, y in sample}) < 2:
        return QualityModel(np.zeros(1 << VECTOR_BITS), prior)

    bags = []
    for body, y in sample:
        numbers, count = np.unique(features([body.encode("utf-8", "surrogatepass")])[0], return_counts=True)
        if len(numbers):
            bags.append((numbers, (count / count.sum()).astype(np.float32), y))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << VECTOR_BITS, VECTOR_SIZE)).astype(np.float32) / VECTOR_SIZE
    output = np.zeros((VECTOR_SIZE, 2), np.float32)
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            numbers, share, y = bags[i]
            hidden = share @ vectors[numbers]
            odds = np.exp(hidden @ output - (hidden @ output).max())
            error = odds / odds.sum()
            error[y] -= 1
            step = rate * (1 - steps / total)
            back = output @ error
            output -= step * np.outer(hidden, error)
            # Averages shrink each vector's share of the gradient; rare features still have to learn.
            vectors[numbers] -= step * np.outer(np.minimum(1, share * len(numbers)), back)
            steps += 1
    return QualityModel(vectors.astype(float) @ (output[:, 1] - output[:, 0]).astype(float), prior)
