"""Passages that repeat with a period: the same words over and over.

A run is a longest stretch of words with smallest period ``q`` (words ``q``
apart are equal) that holds at least three periods and ``MIN_WORDS`` words.
Removing all but the first period of each run leaves a collapsed text.

How runs are found, in blocks of documents laid end to end:

1. ``CommonPrefixes`` answers how far the texts from two places on agree.  It
   sorts only the suffixes at places of a difference cover (three of every
   seven): from any two places, both reach the cover after the same few words.
   From there on, the smallest common prefix between the two suffixes in sorted
   order answers, looked up in a sparse table of range minima.
2. For each period ``q``, places ``i`` on a grid are compared with ``i + q``.  A run
   matches itself over ``length - q`` places, so a grid as wide as the shortest
   such stretch meets every run.  The grids of all periods together have about
   ``n log n`` places.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``.  Null and empty
texts have no words and no runs; the key may be null or repeat.  A text is
always judged whole: a task needs about 200 bytes for each word of its longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
BLOCK_WORDS = 200_000

#: Every difference of two places, modulo 7, is a difference of two of these.
COVER_SIZE = 7
COVER = (0, 1, 3)

RESULT_TYPE = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
               "kept_text string, runs_sha256 string, collapsed_sha256 string")


def _steps_to_cover() -> np.ndarray:
    """For two places modulo the cover's size, how many words on both are in the cover."""
    size = COVER_SIZE
    return np.array([[next(d for d in range(size) if (a + d) % size in COVER and (b + d) % size in COVER)
                      for b in range(size)] for a in range(size)])


STEPS = _steps_to_cover()


class CommonPrefixes:
    """How many words two suffixes of the same document have in common.

    ``words`` are positive numbers, with a 0 after each document; ``docs`` names each place's document."""

    def __init__(self, words: np.ndarray, docs: np.ndarray):
        self.words = np.concatenate([words, np.zeros(2 * COVER_SIZE, np.int64)])
        places = np.flatnonzero(np.isin(np.arange(len(words)) % COVER_SIZE, COVER))
        order, ranks = self._sorted(places, docs)
        self.rank = np.zeros(len(words) + COVER_SIZE, np.int64)
        self.rank[places[order]] = np.arange(len(places))
        self.minima = self._range_minima(self._neighbours(places[order], docs, ranks))

    def _sorted(self, places: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of the sampled suffixes, by document and then by words, and for each prefix
        length (7, 14, 28, ... words) a number per place that equal prefixes share."""
        w = self.words
        pairs = [w[places + i] << 31 | w[places + i + 1] for i in (1, 3, 5)]
        first = docs[places] << 31 | w[places]
        order = np.lexsort((*reversed(pairs), first))
        new = np.ones(len(places), bool)
        new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in (first, *pairs)], axis=0)
        ranks, width = [], COVER_SIZE
        while True:
            rank = np.zeros(len(w), np.int64)
            slots = np.arange(len(places))
            rank[places[order]] = np.maximum.accumulate(np.where(new, slots, 0))
            ranks.append(rank)
            tied = np.flatnonzero(~new | ~np.append(new[1:], True))
            if not len(tied):
                return order, ranks
            # Equal so far, so both go on for ``width`` words: their next part is sampled, too.
            at = places[order[tied]]
            group, following = rank[at], rank[at + width]
            again = np.lexsort((following, group))
            order[tied] = order[tied][again]
            group, following = group[again], following[again]
            new[tied[1:]] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
            width *= 2

    def _neighbours(self, at: np.ndarray, docs: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix with the one before it; 0 between documents."""
        a, b = at[:-1].copy(), at[1:].copy()
        common = np.zeros(len(b), np.int64)
        live = np.flatnonzero(docs[a] == docs[b])
        for level in range(len(ranks) - 1, -1, -1):
            same = live[ranks[level][a[live]] == ranks[level][b[live]]]
            for part in (a, b, common):
                part[same] += COVER_SIZE << level
        self._extend(a, b, common, live, COVER_SIZE)
        return np.concatenate([[0], common])

    def _extend(self, a: np.ndarray, b: np.ndarray, common: np.ndarray, live: np.ndarray,
                steps: int | np.ndarray) -> np.ndarray:
        """Add equal words one by one, at most ``steps``; returns which pairs are equal throughout."""
        limits = np.broadcast_to(steps, len(a))
        done = [live[:0]]
        for step in range(COVER_SIZE):
            at_end = limits[live] == step
            done.append(live[at_end])
            live = live[~at_end]
            live = live[self.words[a[live] + step] == self.words[b[live] + step]]
            common[live] += 1
        return np.concatenate([*done, live])

    @staticmethod
    def _range_minima(values: np.ndarray) -> list[np.ndarray]:
        """Minima of all ranges of 1, 2, 4, ... values."""
        table = [values]
        while 2 << (len(table) - 1) <= len(values):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at ``a`` and at the later places ``b``."""
        common = np.zeros(len(a), np.int64)
        steps = STEPS[a % COVER_SIZE, b % COVER_SIZE]
        met = self._extend(a, b, common, np.arange(len(a)), steps)
        ranks = np.sort([self.rank[a[met] + steps[met]], self.rank[b[met] + steps[met]]], axis=0)
        low, high = ranks[0] + 1, ranks[1] + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here, table = level == k, self.minima[k]
            common[met[here]] += np.minimum(table[low[here]], table[high[here] - (1 << k)])
        return common


def _grid_matches(words: np.ndarray, docs: np.ndarray, longest: int, at_once: int
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid places that equal the place a period later, and the periods, for one period after the
    other; some ``at_once`` at a time, never dividing a period."""
    places, periods, size = [], [], 0
    for period in range(1, longest // MIN_PERIODS + 1):
        grid = _grid(period)
        a = np.flatnonzero(words[:-period:grid] == words[period::grid]) * grid
        places.append(a)
        periods.append(period)
        size += len(a)
        if size >= at_once or period == longest // MIN_PERIODS:
            a, q = np.concatenate(places), np.repeat(periods, [len(p) for p in places])
            same = docs[a] == docs[a + q]
            yield a[same], q[same]
            places, periods, size = [], [], 0


def _grid(period):
    """The fewest places over which a run of this period matches itself."""
    return np.maximum(MIN_WORDS - period, (MIN_PERIODS - 1) * period)


def find_runs(words: np.ndarray, docs: np.ndarray, longest: int, at_once: int = BLOCK_WORDS) -> pd.DataFrame:
    """All runs in documents of at most ``longest`` words, as places in ``words``."""
    prefixes = CommonPrefixes(words, docs)
    found = [pd.DataFrame({"start": [], "end": [], "period": []}, dtype="int64")]
    for a, period in _grid_matches(words, docs, longest, at_once):
        ends = a + period + prefixes.of(a, a + period)
        # Of a run's grid places the first is enough: the run begins less than a grid step before.
        seen = pd.DataFrame({"period": period, "end": ends, "a": a}).drop_duplicates(["period", "end"])
        period, ends, a = (seen[c].to_numpy() for c in ("period", "end", "a"))
        grid = _grid(period)
        # How many places before ``a`` still match: the farthest from which the match reaches it.
        reach = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(grid.max(initial=0)).bit_length())):
            back = a - reach - (1 << bit)
            ok = np.flatnonzero((back >= 0) & (a - back < grid))
            ok = ok[docs[back[ok]] == docs[a[ok]]]
            ok = ok[prefixes.of(back[ok], back[ok] + period[ok]) >= a[ok] - back[ok]]
            reach[ok] += 1 << bit
        keep = ends - a + reach >= grid + period
        found.append(pd.DataFrame({"start": a - reach, "end": ends, "period": period})[keep])
    # A stretch with period q also has the periods 2q, 3q, ...; the smallest comes first.
    return pd.concat(found).drop_duplicates(["start", "end"]).sort_values(["start", "period"])


def _report(words: list[bytes], runs: np.ndarray, with_text: bool) -> tuple:
    """A row of ``RESULT_TYPE``."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period:start + length] = False
    kept = b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs.tolist())
    return (len(words), [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
            kept.decode() if with_text else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def _judge(texts: list[list[bytes]], with_text: bool, at_once: int) -> Iterator[tuple]:
    """Reports of the documents of one block."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    numbers, _ = pd.factorize(np.array([w for t in texts for w in t] + [b""], object)[:-1])
    docs = np.repeat(np.arange(len(texts)), sizes + 1)
    words = np.zeros(len(docs), np.int64)
    inside = np.ones(len(docs), bool)
    inside[starts + sizes] = False
    words[inside] = numbers + 1
    runs = find_runs(words, docs, int(sizes.max()), at_once)
    owner = docs[runs["start"].to_numpy()]
    rows = np.column_stack([runs["start"] - starts[owner], runs["end"] - runs["start"], runs["period"]])
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        yield _report(text, rows[cuts[i]:cuts[i + 1]], with_text)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  with_text: bool = True, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: ``n_words``, its ``runs`` by start and period, ``kept_text`` (the words
    left, joined by a space; null unless ``with_text``), and SHA-256 digests of the list of runs
    and of the kept text.  Other columns are not read."""
    names = [part.split()[0] for part in RESULT_TYPE.replace("array<struct<", "").split(", ")
             if not part.startswith(("length:", "period:"))]

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode().split() for t in batch["text"]]
            blocks = np.cumsum([len(t) + 1 for t in texts]) // block_words
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    result = pd.DataFrame(list(_judge(texts[begin:end], with_text, block_words)), columns=names)
                    result.insert(0, "id", batch["id"].to_numpy()[begin:end])
                    yield result

    source = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    key_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(judged, f"id {key_type}, {RESULT_TYPE}").withColumnRenamed("id", key)


def run_digest(found: DataFrame) -> DataFrame:
    """The number of runs, the run with most periods (ties: the first, then the shortest period; null
    without runs) and the digests of each document.

    Two exponents are equal if their products across are, which stays exact for any length."""
    def better(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    run_type = found.schema["runs"].dataType.elementType
    most = F.aggregate("runs", F.lit(None).cast(run_type), better)
    return found.withColumn("_top", most).select(
        *[c for c in found.columns if c not in ("runs", "kept_text", "runs_sha256", "collapsed_sha256")],
        F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.floor(1000 * F.col("_top.length") / F.col("_top.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
