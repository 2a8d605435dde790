"""Token counts of a byte-pair vocabulary, without producing any tokens.

A text starts as a linked list of characters.  The adjacent pair whose joined
piece ranks best in the vocabulary merges first (ties: the leftmost), until no
pair is left.  The count is the number of initial symbols minus the merges; a
character outside the vocabulary is as many symbols as it has UTF-8 bytes.

No piece holds a space after another character, so a text falls into runs that
begin with spaces and never merge with each other.  Most runs are frequent
words, whose counts a task remembers.

Null and empty texts have no tokens.  Strings that look like control tokens are
ordinary text.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct runs whose counts a task remembers; others are merged again when they return.
REMEMBERED_RUNS = 500_000
SPACE = "▁"  # how the vocabulary writes a space


def load_ranks(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece byte-pair model and their ranks; the smallest merges first.

    Raises an error for models this counter would not count exactly: those with pieces that
    hold a space after another character, or without bytes for unknown characters."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in ids
             if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))}
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        raise ValueError("a piece of the vocabulary spans two words")
    if sum(map(model.is_byte, ids)) != 256:
        raise ValueError("the vocabulary has no bytes for unknown characters")
    return ranks


def count_run(run: str, ranks: dict[str, float]) -> int:
    """Tokens of one run of text, by merging its best-ranked adjacent pair until none is left."""
    pieces: list[str | None] = list(run)
    count = sum(1 if c in ranks else len(c.encode()) for c in pieces)
    before = list(range(-1, len(pieces) - 1))
    after = list(range(1, len(pieces) + 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(map("".join, zip(run, run[1:])))
            if pair in ranks]
    heapq.heapify(heap)

    def offer(left: int, right: int) -> None:
        joined = pieces[left] + pieces[right]
        if joined in ranks:
            heapq.heappush(heap, (ranks[joined], left, joined))

    while heap:
        _, left, joined = heapq.heappop(heap)
        right = after[left]
        if pieces[left] is None or right == len(pieces) or pieces[left] + pieces[right] != joined:
            continue  # one of the two has merged with another neighbour since
        pieces[left], pieces[right] = joined, None
        count -= 1
        after[left] = after[right]
        if after[left] < len(pieces):
            before[after[left]] = left
            offer(left, after[left])
        if before[left] >= 0:
            offer(before[left], left)
    return count


def text_counter(ranks: dict[str, float]) -> Callable[[str | None], int]:
    """A function that counts the tokens of whole texts."""
    runs = re.compile(f"{SPACE}+[^{SPACE}]*").findall
    count = functools.lru_cache(REMEMBERED_RUNS)(lambda run: count_run(run, ranks))

    def tokens(text: str | None) -> int:
        return sum(map(count, runs(SPACE + text.replace(" ", SPACE)))) if text else 0

    return tokens


def token_count(text: Column | str, model_file: str) -> Column:
    """The number of tokens of a text column (long, never null).

    The vocabulary is read where the query is built and sent along with the tasks."""
    ranks = load_ranks(model_file)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = text_counter(ranks)
        for texts in batches:
            yield pd.Series([tokens(t) for t in texts], dtype="int64")

    return counted(text)
