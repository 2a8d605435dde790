"""Benchmark decontamination with an FM-index per shard of training text.

A phrase is a run of ten words of a benchmark item, or the whole item if it is
shorter.  Each batch of documents that a task reads is one shard: its words
become an FM-index, all phrases are searched backwards in it, their occurrences
are located, and overlapping ones merge into removal spans.

Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.
Words that no phrase uses are no part of any match: they end a stretch of the
index, and stretches shorter than the shortest phrase are left out.  Null and
empty texts have no words; benchmark items without words match nothing.  Only
the named columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.fm_index import FmIndex

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TABLE = bytes(ord(" ") if b in SEPARATORS and not 65 <= b <= 90 else b + 32 * (65 <= b <= 90)
               for b in range(256))
_WORD = re.compile(rb"[^ ]+")
PHRASE_WORDS = 10
#: Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 32_000_000
HITS_TYPE = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def plain_words(text: str | None) -> bytes:
    """The text in lower case with a space for every separator byte; its length in bytes stays."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE)


class Phrases:
    """All phrases of a block of benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], width: int = PHRASE_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2)
                     for w in plain_words(text).split()]
            for start in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[start:start + width]), set()).add(item)
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), width), np.int64)
        for row, phrase in zip(self.rows, owners):
            row[:len(phrase)] = phrase
        self.shortest = int(self.lengths.min()) if len(owners) else 0


def known_stretches(words: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of words in stretches of at least ``shortest`` known words, each stretch
    followed by the position of the unknown word that ends it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words > 1, [False]])))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= shortest
    marks = np.zeros(len(words) + 1, np.int64)
    marks[starts[long_enough]] += 1
    marks[np.minimum(ends[long_enough] + 1, len(words))] -= 1
    return np.flatnonzero(np.cumsum(marks[:-1]))


def search_shard(texts: list[str | None], phrases: Phrases) -> tuple[np.ndarray, list, list]:
    """Word count, merged word spans and matched items of every document of a shard."""
    get = phrases.vocabulary.get
    numbers, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = plain_words(text).split()
        sizes[i] = len(words)
        numbers.append(np.fromiter((get(w, 1) for w in words), np.int64, len(words)))
        numbers.append(np.ones(1, np.int64))  # no phrase runs across documents
    spans, items = [[] for _ in texts], [set() for _ in texts]
    if not texts or not len(phrases.rows):
        return sizes, spans, items
    every = np.concatenate(numbers)
    places = known_stretches(every, phrases.shortest)
    if not len(places):
        return sizes, spans, items
    index = FmIndex(every[places])
    low, high = index.ranges(phrases.rows, phrases.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    offset = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    at = places[index.locate(low[found] + offset)]
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    doc = np.searchsorted(begins, at, side="right") - 1
    order = np.lexsort((at, doc))
    for d, start, phrase in zip(doc[order].tolist(), (at - begins[doc])[order].tolist(),
                                found[order].tolist()):
        end = start + int(phrases.lengths[phrase])
        items[d] |= phrases.owners[phrase]
        if spans[d] and start <= spans[d][-1][1]:
            spans[d][-1][1] = max(end, spans[d][-1][1])
        else:
            spans[d].append([start, end])
    return sizes, spans, items


def cut_words(text: str, spans: list[list[int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    data, plain = text.encode("utf-8", "surrogatepass"), plain_words(text)
    places = [m.span() for m in _WORD.finditer(plain)]
    parts, end = [], 0
    for first, last in spans:
        parts.append(data[end:places[first][0]])
        end = places[last - 1][1]
    return b"".join([*parts, data[end:]]).decode("utf-8", "surrogatepass")


def search_column(text: str, items: list[tuple[str, str | None]]) -> Column:
    """Hits of one block of benchmark items in a text column, as one struct column."""

    @F.pandas_udf(HITS_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = Phrases(items)
        for texts in batches:
            sizes, spans, matched = search_shard(list(texts), phrases)
            yield pd.DataFrame({
                "n_words": sizes,
                "spans": [[{"start": a, "end": b} for a, b in s] for s in spans],
                "items": [sorted(m) for m in matched]})

    return search(F.col(text))


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items in blocks of bounded size, each searched in its own pass."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0] if row[0] is not None else "", row[1]))
        size += len(row[1] or "") + 50
    yield block


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([cut_words(t, [(s["start"], s["end"]) for s in found]) if len(found) else t
                      for t, found in zip(texts, spans)], dtype=object)


def without_spans(text: str, spans: str) -> Column:
    """The text with the words of its spans cut out."""
    return F.pandas_udf(_cut, "string")(text, spans)


def merged_spans(spans: Column) -> Column:
    """Overlapping or touching spans of an array joined, in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= F.try_element_at(done, F.lit(-1))["end"],
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:long,end:long>>"), add)


def benchmark_hits(benchmark: DataFrame, text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> Column:
    """Struct column over a text column: its number of words, the merged word spans that occur in the
    benchmark (end exclusive), and the items (as strings, sorted) they come from."""
    blocks = [search_column(text, b) for b in benchmark_blocks(benchmark, item, item_text)]
    if len(blocks) == 1:
        return blocks[0]
    return F.struct(
        blocks[0]["n_words"].alias("n_words"),
        merged_spans(F.flatten(F.array(*[b["spans"] for b in blocks]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[b["items"] for b in blocks])))).alias("items"))
