"""Groups spelling variants: rare words one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter makes them
equal.  Such words differ little in how often they use each letter: the sum of
the differences is 1 for an insertion and 2 for a replacement.  So near words
are neighbours among letter-count vectors, whatever the order of the letters:

1. Words are counted in Spark.
2. For each word length, a k-d tree fitted on a sample of words cuts the space of
   vectors into cells.  Each word lives in one cell and visits every cell within
   reach: of its own length within 2, of the next length within 1.
3. A task searches one cell: a finer k-d tree prunes by boxes, and letter
   order decides about the words that remain.
4. A word's form is its most frequent near word, if that is ``ratio`` times as
   frequent as the word itself; its root is the end of the chain of forms.

A vector is a 64-bit number: for each of 32 classes of letters, whether the word
holds one, and whether it holds two or more.  Distances between such vectors are
numbers of differing bits, and never exceed the true difference, so none is lost.

Words that use the same letters share a cell, however many there are; all
permutations of one set of letters are few in practice.  Null texts have no
words.  Any other columns of the texts are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import work_path
from tabforge.sources.sinks import write_table

LETTERS = r"([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SAMPLE_WORDS = 200_000  # at most about so many words fit the trees
CELL_WORDS = 20_000
LEAF_WORDS = 64
PAIRS_AT_ONCE = 1 << 21
EVERY_BIT = np.uint64(0xFFFFFFFFFFFFFFFF)

PLACED_TYPE = "cell string, lives boolean, word string, n long, letters long"
NEAR_TYPE = "word string, n_near long, best_n long, best string"


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The words of all texts, with A-Z in lower case, and how often each occurs (``n``)."""
    words = F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(1))
    return (docs.select(F.explode(F.filter(words, lambda w: F.length(w) >= min_length)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def letter_vectors(words: list[str]) -> np.ndarray:
    """For each word, the bits of the letter classes it holds once and twice."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % 32
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * 32 + letters,
                         minlength=32 * len(words)).reshape(-1, 32)
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1).view(np.uint64).ravel()


@dataclass
class Node:
    """A box of vectors: the bits that all have and those that any has, and its halves."""

    every: np.uint64 = EVERY_BIT
    some: np.uint64 = np.uint64(0)
    bit: np.uint64 = np.uint64(0)
    halves: tuple[Node, Node] | None = None
    name: str = ""
    members: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def near(self, vectors: np.ndarray, reach: int) -> np.ndarray:
        """Which vectors are within reach of the box."""
        return np.bitwise_count((self.every & ~vectors) | (vectors & ~self.some)) <= reach


def build_tree(vectors: np.ndarray, members: np.ndarray, leaf_size: int, node: Node) -> Node:
    """Halve the members at the letter count that splits them most evenly, down to small leaves."""
    node.members = members
    if len(members) > leaf_size:
        own = vectors[members]
        bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        shares = np.abs(bits.mean(axis=0) - 0.5)
        bit = int(shares.argmin())
        if shares[bit] < 0.5:
            node.bit = np.uint64(1 << bit)
            has = own & node.bit != 0
            node.halves = (build_tree(vectors, members[~has], leaf_size,
                                      Node(node.every & ~node.bit, node.some & ~node.bit, name=node.name + "0")),
                           build_tree(vectors, members[has], leaf_size,
                                      Node(node.every | node.bit, node.some | node.bit, name=node.name + "1")))
            node.members = members[:0]
    return node


def shrink(node: Node, vectors: np.ndarray) -> Node:
    """Make every box as small as its members allow."""
    if node.halves:
        low, high = (shrink(half, vectors) for half in node.halves)
        node.every, node.some = low.every & high.every, low.some | high.some
    elif len(node.members):
        own = vectors[node.members]
        node.every, node.some = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
    return node


def leaves_within(node: Node, vectors: np.ndarray, queries: np.ndarray, reach: int
                  ) -> Iterator[tuple[Node, np.ndarray]]:
    """Every leaf and the queries that have it within reach."""
    queries = queries[node.near(vectors[queries], reach)]
    if not len(queries):
        return
    if node.halves:
        for half in node.halves:
            yield from leaves_within(half, vectors, queries, reach)
    else:
        yield node, queries


def homes(node: Node, vectors: np.ndarray, members: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
    """Every leaf and the vectors that live in it."""
    if node.halves:
        has = vectors[members] & node.bit != 0
        yield from homes(node.halves[0], vectors, members[~has])
        yield from homes(node.halves[1], vectors, members[has])
    elif len(members):
        yield node, members


def fit_cells(words: DataFrame) -> dict[int, Node]:
    """A tree for each word length, with leaves of some ``CELL_WORDS`` words."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = [r.word for r in words.where(chosen).select("word").collect()]
    vectors, lengths = letter_vectors(sample), np.array([len(w) for w in sample])
    # Open boxes: the sample doesn't show every bit that a cell's words may have.
    return {int(n): build_tree(vectors, np.flatnonzero(lengths == n), max(1, int(CELL_WORDS * share)),
                               Node(np.uint64(0), EVERY_BIT)) for n in np.unique(lengths)}


def place_words(words: DataFrame, cells: dict[int, Node]) -> DataFrame:
    """A row for the cell where a word lives and for each cell it visits."""
    whole = Node(np.uint64(0), EVERY_BIT)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            vectors = letter_vectors(batch["word"].tolist())
            lengths = batch["word"].str.len().to_numpy()
            rows, names, lives = [], [], []
            for n in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == n)
                tree, longer = cells.get(n, whole), cells.get(n + 1, whole)
                for length, home, found in ((n, True, homes(tree, vectors, own)),
                                            (n, False, leaves_within(tree, vectors, own, 2)),
                                            (n + 1, False, leaves_within(longer, vectors, own, 1))):
                    for cell, members in found:
                        rows.append(members)
                        names.append(f"{length}:{cell.name}")
                        lives.append(home)
            sizes, at = [len(r) for r in rows], np.concatenate(rows)
            yield pd.DataFrame({"cell": np.repeat(np.array(names, object), sizes), "lives": np.repeat(lives, sizes),
                                "word": batch["word"].to_numpy()[at], "n": batch["n"].to_numpy()[at],
                                "letters": vectors.view(np.int64)[at]})

    return words.mapInPandas(placed, PLACED_TYPE)


def _letters(words: pd.Series) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ in one replaced letter, or in one inserted into the first."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def _best(words: pd.DataFrame, of: np.ndarray, near: np.ndarray, others: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words, how many there are and the first in order of preference."""
    order = np.lexsort((near, of))
    of, near = of[order], near[order]
    has, first, count = np.unique(of, return_index=True, return_counts=True)
    best = others.iloc[near[first]]
    return pd.DataFrame({"word": words["word"].to_numpy()[has], "n_near": count,
                         "best_n": best["n"].to_numpy(), "best": best["word"].to_numpy()})


def search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words between a cell's own words and its visitors of the same or the shorter length."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    stored = rows[rows["lives"]]
    results = [pd.DataFrame({"word": [], "n_near": [], "best_n": [], "best": []})]
    if len(stored):
        points = stored["letters"].to_numpy().view(np.uint64)
        tree = shrink(build_tree(points, np.arange(len(points)), LEAF_WORDS, Node()), points)
        spelled = _letters(stored["word"])
        length, visitors = spelled.shape[1], rows[~rows["lives"]]
        lengths = visitors["word"].str.len()
        for reach, guests in ((2, visitors[lengths == length]), (1, visitors[lengths < length])):
            if not len(guests):
                continue
            vectors, letters = guests["letters"].to_numpy().view(np.uint64), _letters(guests["word"])
            pairs = [(np.zeros(0, np.int64),) * 2]
            for leaf, queries in leaves_within(tree, vectors, np.arange(len(guests)), reach):
                for part in np.array_split(queries, len(queries) * len(leaf.members) // PAIRS_AT_ONCE + 1):
                    a, b = np.nonzero(np.bitwise_count(vectors[part, None] ^ points[leaf.members]) <= reach)
                    a, b = part[a], leaf.members[b]
                    near = one_edit(letters[a], spelled[b])
                    pairs.append((a[near], b[near]))
            a, b = map(np.concatenate, zip(*pairs))
            results.append(_best(guests, a, b, stored))
            if reach == 1:  # words of the same length visit each other; these don't
                results.append(_best(stored, b, a, guests))
    return pd.concat(results).astype({"word": object, "best": object})


def follow_forms(words: DataFrame, ratio: int) -> DataFrame:
    """Add each word's ``root``.  A form is ``ratio`` times as frequent, which bounds the chain;
    each join doubles how far the roots have been followed."""
    most = words.agg(F.max("n")).first()[0] or 1
    steps, links = 1, 0
    while ratio ** (links + 1) <= most:
        links += 1
    rooted = words.withColumn("root", F.coalesce("form", "word"))
    while steps < links:
        further = rooted.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("_next"))
        rooted = rooted.join(further, "root", "left").withColumn("root", F.coalesce("_next", "root")).drop("_next")
        steps *= 2
    return rooted


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word of a table of distinct words and their counts (``word``, ``n``): ``form``,
    ``root``, ``n``, ``n_near`` (its near words) and ``form_n`` (the form's count).

    ``ratio`` is at least 2.  Ties between forms go to the first in code-point order."""
    spark = words.sparkSession
    words = write_table(words.select("word", "n"), work_path(spark, "spelling_words"))
    near = (place_words(words, fit_cells(words)).groupBy("cell").applyInPandas(search_cell, NEAR_TYPE)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("top")))
    is_form = -F.col("top.n") >= ratio * F.col("n")
    formed = write_table(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("top.n")).alias("form_n")), work_path(spark, "spelling_forms"))
    return follow_forms(formed, ratio).select("word", "form", "root", "n", "n_near", "form_n")
