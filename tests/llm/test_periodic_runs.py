"""Periodic runs against a scan of every period, on word sequences made up for the test."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tabforge.llm import periodic_runs
from tabforge.llm.periodic_runs import CommonPrefixes, run_digest


def scanned_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, found by comparing all words a period apart."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    rng, texts = random.Random(11), [None, "", " \n", "one", "so " * 23, "so " * 24, "a b " * 12 + "a"]
    for _ in range(150):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(rng.choice([5, 30, 90, 400]))]
        begin = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - begin) // 3))
        words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "other"
        texts.append(rng.choice([" ", "\t", "\n "]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("block", [50, 200_000])
def test_runs_and_collapsed_texts_match_the_scan(spark, block):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, n_words int").coalesce(1)
    found = periodic_runs.periodic_runs(docs, block_words=block)
    top = {r.doc_id: r for r in run_digest(found).collect()}
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = scanned_runs(words)
        assert [(r.start, r.length, r.period) for r in rows[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (rows[i].n_words, rows[i].kept_text) == (len(words), kept)
        assert rows[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (top[i].n_runs, top[i].start, top[i].length, top[i].period) == (len(runs), *best)


def test_common_prefixes_match_word_by_word_comparison():
    rng = np.random.default_rng(4)
    words = np.concatenate([np.append(rng.integers(1, 3, n), 0) for n in (0, 1, 40, 200)])
    docs = np.repeat(np.arange(4), [1, 2, 41, 201])
    a, b = np.triu_indices(len(words), 1)
    a, b = a[docs[a] == docs[b]], b[docs[a] == docs[b]]

    def common(i: int, j: int) -> int:
        n = 0
        while words[i + n] == words[j + n]:
            n += 1
        return n

    assert CommonPrefixes(words, docs).of(a, b).tolist() == [common(*p) for p in zip(a.tolist(), b.tolist())]


def test_keys_may_be_null_or_text_and_tables_empty(spark):
    docs = spark.createDataFrame([(None, "a " * 30), ("k", "b"), ("k", "b")], "doc_id string, text string")
    got = sorted((r.doc_id or "", r.kept_text) for r in periodic_runs.periodic_runs(docs).collect())
    assert got == [("", "a"), ("k", "b"), ("k", "b")]
    assert run_digest(periodic_runs.periodic_runs(docs.limit(0))).collect() == []
