"""Exact removal of repeated passages of words.

Every window of 13 words is hashed (Rabin-Karp), the hashes are counted across
the corpus, and a document loses the words of every window that a smaller
document also holds.  Overlapping windows merge into maximal removal
intervals.  Windows are judged on the input, not on what is left.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``.  Null and
empty texts have no words.  Rows with the same key and text don't remove each
other; rows without a key lose what others hold, never the reverse.  Only the
key (an integer) and text columns are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabforge.llm.rolling_hash import BYTE_VALUES, prefix_hashes, range_hashes, window_hashes
from tabforge.llm.text_chunks import (CHUNK_BYTES, KEYS_TYPE, Chunk, ChunkTable, covered, held_before,
                                      key_rows, read_flags, repeats_earlier, smallest_holder)
from tabforge.session import work_path
from tabforge.sources.sinks import write_table

WINDOW_WORDS = 13
RESULT_TYPE = ("id long, n_words long, n_removed long, spans array<array<long>>, "
               "kept_text string, kept_sha256 string")
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_ranges(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word of a chunk."""
    inside = ~_IS_SPACE[np.frombuffer(chunk.data, np.uint8)]
    edge = np.zeros(len(inside) + 1, bool)
    edge[0] = edge[-1] = edge[chunk.ends] = True  # a word ends with its text
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(chunk.ends, starts, side="right")


def passages(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and document number of every window inside a document."""
    starts, ends, docs = word_ranges(chunk)
    if len(starts) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), docs
    sums = prefix_hashes(BYTE_VALUES[np.frombuffer(chunk.data, np.uint8)])
    words = range_hashes(sums, starts, ends) + (ends - starts).astype(np.uint64)
    first = np.flatnonzero(docs[:len(docs) - width + 1] == docs[width - 1:])
    return window_hashes(words, width)[first], first, docs


def runs(mask: np.ndarray) -> list[list[int]]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2).tolist()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   width: int = WINDOW_WORDS, with_text: bool = True,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, ``spans`` (removed word intervals, end
    exclusive), ``kept_text`` (kept words joined by a space; null unless ``with_text``) and its
    SHA-256."""
    chunks = ChunkTable(docs, key, text, chunk_bytes)
    bits = chunks.bucket_bits(bytes_per_key=6)

    def keys(chunk: Chunk) -> pd.DataFrame:
        hashes, first, owner = passages(chunk, width)
        return key_rows(chunk.number, *smallest_holder(hashes, chunk.ids[owner[first]]), bits)

    def cleaned(chunk: Chunk, found: pd.DataFrame) -> pd.DataFrame:
        hashes, first, owner = passages(chunk, width)
        repeated = repeats_earlier(hashes, chunk.ids[owner[first]], read_flags(found))
        removed = covered(first[repeated], width, len(owner))
        cuts = np.searchsorted(owner, np.arange(len(chunk.ids) + 1))
        rows = []
        for i, name in enumerate(chunk.keys):
            gone = removed[cuts[i]:cuts[i + 1]]
            words = chunk.text(i).split()
            if gone.any():
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            kept = b" ".join(words)
            rows.append((name, len(gone), int(gone.sum()), runs(gone),
                         kept.decode("utf-8", "surrogatepass") if with_text else None,
                         hashlib.sha256(kept).hexdigest()))
        names = [part.split()[0] for part in RESULT_TYPE.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"id": "Int64"})

    found = held_before(chunks.each(keys, KEYS_TYPE))
    result = write_table(chunks.with_results(found, cleaned, RESULT_TYPE),
                         work_path(chunks.spark, "window_dedup"))
    chunks.drop()
    return result.withColumnRenamed("id", key)
