"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabforge.llm import spelling_variants as variants


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> dict[str, int]:
    """Random words of few letters, each with neighbours, and many with the same letters."""
    rng, counts = random.Random(8), {}
    for _ in range(120):
        word = "".join(rng.choices("abcdéz", k=rng.randint(7, 10)))
        counts[word] = rng.choice([2, 30, 5000])
        for _ in range(4):
            i = rng.randrange(len(word))
            other = rng.choice([word[:i] + word[i + 1:], word[:i] + "e" + word[i:], word[:i] + "q" + word[i + 1:],
                                "".join(rng.sample(word, len(word)))])
            if len(other) >= 7:
                counts.setdefault(other, rng.choice([2, 2, 3, 30, 300]))
    return counts


def test_cell_search_with_tiny_boxes_finds_all_near_words(monkeypatch):
    monkeypatch.setattr(variants, "LEAF_WORDS", 2)
    monkeypatch.setattr(variants, "PAIRS_AT_ONCE", 50)
    counts = made_up_words()
    for length in (8, 9):
        rows = [(lives, w, n) for w, n in counts.items() for lives in (True, False)
                if len(w) == length or (len(w) == length - 1 and not lives)]
        cell = pd.DataFrame(rows, columns=["lives", "word", "n"])
        cell["letters"] = variants.letter_vectors(cell["word"].tolist()).view(np.int64)
        got = variants.search_cell(cell).groupby("word")["n_near"].sum().to_dict()
        own = [w for w in counts if len(w) == length]
        near = {w: sum(is_near(w, o) for o in (own if len(w) < length else [o for o in counts if len(o) in (
            length - 1, length)])) for w in counts if len(w) in (length - 1, length)}
        assert got == {w: n for w, n in near.items() if n}


@pytest.mark.parametrize("cell_words", [20_000, 10])
def test_forms_and_roots_match_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(variants, "CELL_WORDS", cell_words)
    counts = made_up_words()
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if is_near(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in variants.spelling_variants(words).collect()}
    assert got == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert any(form[w] and form[form[w]] for w in counts)  # a chain of two


def test_words_are_counted_over_odd_texts(spark):
    texts = [None, "", "Wörtlich wörtlich", "WÖRTLICH short", "abcdefgh1abcdefgh abcdefg_", "once-upon", "ABCDEFGH"]
    docs = spark.createDataFrame([(t, "clash", 5) for t in texts], "text string, word string, n int")
    got = dict(variants.count_words(docs).collect())
    assert got == {"wörtlich": 2, "abcdefgh": 3}
    assert variants.spelling_variants(variants.count_words(docs.limit(0))).collect() == []
