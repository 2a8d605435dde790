"""Toxicity by weak supervision.

Many voters look at a text: each lexicon voter fires on words with one stem,
each pattern voter on a feature of the writing.  A generative model of the
votes estimates how often each voter fires on toxic and on clean texts, and how
far voters repeat each other, without looking at labels.  Its posterior labels
train a linear classifier on word stems, which scores every text.

The stems of the lexicon are taken from a bounded sample of labelled documents:
those far more frequent in toxic ones.  Null and empty texts have no stems and
score the classifier's constant.  Only the key and text columns are read.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.labelled import labelled_sample

STEM_LENGTHS = (4, 5, 6)
PATTERNS = {
    "exclaims": lambda text, words: text.count("!") > 0.05 * len(words) + 1,
    "shouts": lambda text, words: sum(w.isupper() and len(w) > 2 for w in words) > 0.2 * len(words),
    "addresses": lambda text, words: " you are " in text or " you're " in text,
}


def stems(text: str) -> set[str]:
    """Beginnings of all words with at least the shortest stem length, in lower case."""
    words = {w for w in text.lower().split() if len(w) >= STEM_LENGTHS[0]}
    return {w[:n] for w in words for n in STEM_LENGTHS}


def mine_lexicon(texts: list[str], bags: list[set[str]], toxic: np.ndarray, size: int, least: int,
                 ratio: float) -> list[str]:
    """The most frequent stems that are at least ``ratio`` times as frequent in toxic texts.

    A stem must follow ``least`` different words, so that copies of one text don't make its
    words toxic.  Stems that continue a chosen one are left out.
    """
    hits, clean = Counter(), Counter()
    for bag, y in zip(bags, toxic):
        (hits if y else clean).update(bag)
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    strong = {s: set() for s, n in hits.items()
              if n >= least and n / n_toxic >= ratio * (clean[s] + 0.5) / n_clean}
    for text in (t for t, y in zip(texts, toxic) if y):
        words = text.lower().split()
        for before, word in zip(["", *words], words):
            for stem in {word[:n] for n in STEM_LENGTHS} & strong.keys():
                strong[stem].add(before)
    chosen: list[str] = []
    for stem in sorted((s for s, seen in strong.items() if len(seen) >= least), key=lambda s: (-hits[s], len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen[:size]


@dataclass
class LabelModel:
    """Firing rates of voters on clean and toxic texts, and weights for what they repeat."""

    rates: np.ndarray
    weights: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of votes belongs to a toxic text."""
        clean, toxic = self.rates
        fired, silent = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        odds = np.log(self.prior / (1 - self.prior)) + (votes * fired + (1 - votes) * silent) @ self.weights
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_label_model(votes: np.ndarray, seeds: int, ratio: float, rounds: int = 10) -> LabelModel:
    """Expectation-maximisation from "one of the first ``seeds`` voters fired".

    Those voters were chosen to fire at least ``ratio`` times as often on toxic texts, and
    nearly every toxic text to have one.  So that ratio holds, and the share of toxic texts is
    that of texts with one: else the voters of one language could pass for all of toxicity.

    Voters whose votes still correlate once the label is known count the same evidence; each
    one's weight is the inverse of the correlation it shares, itself included.
    """
    chance = np.where(votes[:, :seeds].any(axis=1), 0.9, 0.05)
    prior = float(np.clip(votes[:, :seeds].any(axis=1).mean(), 0.01, 0.99))
    model = None
    weights = np.ones(votes.shape[1])
    for _ in range(rounds):
        mass = np.stack([1 - chance, chance])
        rates = (mass @ votes + 0.1) / (mass.sum(axis=1, keepdims=True) + 0.2)
        rates[0, :seeds] = np.minimum(rates[0, :seeds], rates[1, :seeds] / ratio)
        left = votes - mass.T @ rates
        spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-9
        shared = (left.T @ left) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(shared, 1)
        weights = 1 / np.where(shared > 0.2, shared, 0).sum(axis=1)
        model = LabelModel(rates, weights, prior)
        chance = model.posterior(votes)
    return model


@dataclass
class ToxicityModel:
    """A linear classifier on word stems."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        odds = self.bias + math.fsum(self.weights[s] for s in self.weights.keys() & stems(text))
        return float(1 / (1 + np.exp(-max(-500.0, min(500.0, odds)))))

    def column(self, text: str) -> Column:
        """The probability that a text is toxic."""
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype=float)
        return F.pandas_udf(scored, "double")(F.coalesce(text, F.lit("")))


def fit_linear(bags: list[set[str]], target: np.ndarray, least: int = 3, most_share: float = 0.4,
               rounds: int = 500, sparsity: float = 0.003) -> ToxicityModel:
    """Sparse logistic regression on stems that at least ``least`` texts and at most
    ``most_share`` of them have, by accelerated proximal gradient steps.

    The stems that the sparse fit keeps are then fitted again with hardly any shrinking.
    """
    counts = Counter(s for bag in bags for s in bag)
    names = {s: i for i, s in enumerate(sorted(
        s for s, n in counts.items() if least <= n <= most_share * len(bags)))}
    cols = [np.array([names[s] for s in bag if s in names], np.int64) for bag in bags]
    rows = np.repeat(np.arange(len(bags)), [len(c) for c in cols])
    cols = np.concatenate([*cols, np.zeros(0, np.int64)])
    direction = np.ones(len(names))
    for _ in range(20):  # the largest curvature bounds the step
        image = np.bincount(cols, np.bincount(rows, direction[cols], len(bags))[rows], len(names))
        curvature = np.linalg.norm(image) / len(bags)
        direction = image / max(1e-12, np.linalg.norm(image))
    step = 4 / max(1.0, curvature + 1)
    weights = ahead = np.zeros(len(names))
    bias = ahead_bias = 0.0
    for turn in range(rounds):
        odds = np.bincount(rows, ahead[cols], len(bags)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - target) / len(bags)
        moved = ahead - step * np.bincount(cols, error[rows], len(names))
        new = np.sign(moved) * np.maximum(0, np.abs(moved) - step * sparsity)
        new_bias = ahead_bias - step * error.sum()
        pace = turn / (turn + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    kept = {s: float(weights[i]) for s, i in names.items() if weights[i]}
    if sparsity > 1e-4 and kept:
        return fit_linear([bag & kept.keys() for bag in bags], target, least, most_share, rounds, 1e-4)
    return ToxicityModel(kept, bias)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                       text: str = "text", per_class: int = 2000, max_chars: int = 50_000,
                       lexicon_size: int = 100, least: int = 10, ratio: float = 20.0) -> ToxicityModel:
    """Mine the lexicon in up to ``per_class`` labelled documents of each class, let the voters
    label them again, and train the classifier on those labels."""
    sample = labelled_sample(docs, labels, label, key, text, per_class, max_chars)
    texts, toxic = [t for t, _ in sample], np.array([y == 1 for _, y in sample], bool)
    bags = [stems(t) for t in texts]
    lexicon = mine_lexicon(texts, bags, toxic, lexicon_size, least, ratio)
    if not lexicon:
        return ToxicityModel({}, float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 99))))
    votes = cast_votes(texts, bags, lexicon)
    return fit_linear(bags, fit_label_model(votes, len(lexicon), ratio).posterior(votes))


def cast_votes(texts: list[str], bags: list[set[str]], lexicon: list[str]) -> np.ndarray:
    """One row per text, one column per voter: first the lexicon's, then the patterns'."""
    return np.array([[s in bag for s in lexicon] + [bool(p(t, t.split())) for p in PATTERNS.values()]
                     for t, bag in zip(texts, bags)], float)
