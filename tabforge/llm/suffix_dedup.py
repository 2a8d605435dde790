"""Removal of long repeated byte strings with a logarithmic family of suffix arrays.

A suffix array here holds chosen suffixes only: every string of 50 bytes
contains a start point that its own content picks (the smallest hashed 24-gram
inside it), so equal strings pick equal points.  An array lists the 24-grams at
those points in sorted order with the chunk that holds them.

New batches of text get their arrays, which are merge-scanned against those of
the existing levels: equal entries may belong to a long match.  Two levels of
equal size merge into one of twice the size, so a corpus of n batches has about
log2(n) levels.  Only the suffixes at matched points are then compared to their
full 50 bytes, which decides each removal exactly.

A document loses every byte covered by a 50-byte string that also starts in a
document with a smaller key; strings are judged on the input.  Texts are UTF-8;
null counts as empty.  Rows with the same key don't remove each other's text;
rows without a key lose what others hold, never the reverse.  Only the key (an
integer) and text columns are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.rolling_hash import BYTE_VALUES, prefix_hashes, range_hashes, window_hashes
from tabforge.llm.text_chunks import (CHUNK_BYTES, FLAGS_TYPE, KEYS_TYPE, Chunk, ChunkTable, covered, held_before,
                                      key_frame, key_rows, pack_keys, pack_sorted, read_flags, read_keys, read_sorted,
                                      repeats_earlier, smallest_holder)
from tabforge.llm.window_dedup import runs
from tabforge.session import work_path
from tabforge.sources.sinks import write_table

MATCH_BYTES = 50
POINT_BYTES = 24
#: Low bits that array entries leave out; a chance match only costs a comparison.
SHORT = np.uint64(0xFFFF)
RESULT_TYPE = ("id long, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, "
               "kept_text binary, kept_sha256 string")


def chosen_points(chunk: Chunk, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all ``match``-byte strings inside a document; of each point that they pick, the
    number of its first string, and its entry."""
    grams = window_hashes(BYTE_VALUES[np.frombuffer(chunk.data, np.uint8)], POINT_BYTES)
    width = match - POINT_BYTES + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # of equal grams, the leftmost
    span = 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    sizes = np.diff(chunk.ends, prepend=0)
    inside = np.arange(len(best)) + match <= np.repeat(chunk.ends, sizes)[:len(best)]
    starts = np.flatnonzero(inside)
    points = (best[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(points, prepend=-1))
    return starts, first, grams[points[first]] & ~SHORT


class SuffixArrayFamily:
    """Levels of merged suffix arrays in the shared checkpoint folder, the largest first."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, arrays: DataFrame) -> DataFrame:
        """Scan a batch's arrays against the levels, then keep them as a new level.

        Returns, per chunk, the sorted entries that also occur in another chunk.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, new), (_, old) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._kept(
                old.unionByName(new).groupBy("bucket").applyInPandas(_merged, KEYS_TYPE))))
        arrays = self._kept(arrays)
        rows = arrays
        for _, level in self.levels:
            rows = rows.unionByName(level)
        self.levels.append((1, arrays))
        return write_table(rows.groupBy("bucket").applyInPandas(_matches, FLAGS_TYPE),
                           work_path(self.spark, "suffix_matches"))

    def _kept(self, arrays: DataFrame) -> DataFrame:
        return write_table(arrays, work_path(self.spark, "suffix_arrays"))


def _sorted_entries(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, chunks = (np.concatenate(p) for p in zip(*(read_keys(r) for r in rows.itertuples())))
    order = np.argsort(keys, kind="stable")
    return keys[order], chunks[order]


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """One array of the distinct entries, each with one chunk that holds it: the others were
    reported when they were scanned."""
    keys, chunks = _sorted_entries(rows)
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    return key_frame([pack_keys(int(rows["bucket"].iloc[0]), -1, keys[first], chunks[first])])


def _matches(rows: pd.DataFrame) -> pd.DataFrame:
    keys, chunks = _sorted_entries(rows)
    same = keys[1:] == keys[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    keys, chunks = keys[shared], chunks[shared]
    order = np.argsort(chunks, kind="stable")  # keeps the entries of a chunk sorted
    cuts = np.flatnonzero(np.diff(chunks[order])) + 1
    bucket = int(rows["bucket"].iloc[0])
    return pd.DataFrame(
        [(int(c[0]), bucket, len(k), pack_sorted(k)) for k, c in
         zip(np.split(keys[order], cuts), np.split(chunks[order], cuts)) if len(k)],
        columns=["chunk", "bucket", "n_keys", "flags"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", match: int = MATCH_BYTES,
                   batches: int = 4, with_text: bool = True,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` (removed byte
    intervals, end exclusive), ``kept_text`` (remaining bytes; null unless ``with_text``) and
    its SHA-256.

    The documents enter the family in ``batches`` parts.
    """
    chunks = ChunkTable(docs, key, text, chunk_bytes)
    spark = chunks.spark
    copy_bits = chunks.bucket_bits(bytes_per_key=1000)
    point_bits = chunks.bucket_bits(bytes_per_key=14)
    string_bits = chunks.bucket_bits(bytes_per_key=4)

    def whole_texts(chunk: Chunk) -> np.ndarray:
        sums = prefix_hashes(BYTE_VALUES[np.frombuffer(chunk.data, np.uint8)])
        sizes = (chunk.ends - chunk.starts).astype(np.uint64)
        return range_hashes(sums, chunk.starts, chunk.ends) + sizes

    def copies(chunk: Chunk, found: pd.DataFrame) -> np.ndarray:
        """Documents whose whole text a smaller document has: nothing else is asked of them."""
        return repeats_earlier(whole_texts(chunk), chunk.ids, read_flags(found[found["kind"] == "copy"]))

    def text_keys(chunk: Chunk) -> pd.DataFrame:
        return key_rows(chunk.number, *smallest_holder(whole_texts(chunk), chunk.ids), copy_bits)

    def array_of(chunk: Chunk, found: pd.DataFrame) -> pd.DataFrame:
        starts, first, entries = chosen_points(chunk, match)
        entries = np.unique(entries[~copies(chunk, found)[chunk.owners(starts[first])]])
        return key_rows(chunk.number, entries, np.full(len(entries), chunk.number), point_bits)

    def candidates(chunk: Chunk, found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the strings whose point occurs in more than one document."""
        starts, first, entries = chosen_points(chunk, match)
        owners = chunk.owners(starts[first])
        distinct, place = np.unique(entries, return_inverse=True)
        low = np.full(len(distinct), len(chunk.ids))
        high = np.zeros(len(distinct), np.int64)
        np.minimum.at(low, place, owners)
        np.maximum.at(high, place, owners)
        shared = low < high
        for row in found[found["kind"] == "point"].itertuples():
            shared[np.searchsorted(distinct, read_sorted(row.flags))] = True
        used = shared[place] & ~copies(chunk, found)[owners]
        starts = starts[np.repeat(used, np.diff(first, append=len(starts)))]
        sums = prefix_hashes(BYTE_VALUES[np.frombuffer(chunk.data, np.uint8)])
        return starts, range_hashes(sums, starts, starts + match)

    def string_keys(chunk: Chunk, found: pd.DataFrame) -> pd.DataFrame:
        starts, hashes = candidates(chunk, found)
        return key_rows(chunk.number, *smallest_holder(hashes, chunk.ids[chunk.owners(starts)]), string_bits)

    def cleaned(chunk: Chunk, found: pd.DataFrame) -> pd.DataFrame:
        starts, hashes = candidates(chunk, found)
        repeated = repeats_earlier(hashes, chunk.ids[chunk.owners(starts)],
                                   read_flags(found[found["kind"] == "string"]))
        gone = covered(starts[repeated], match, len(chunk.data))
        whole = copies(chunk, found)
        rows = []
        for i, (name, begin, end) in enumerate(zip(chunk.keys, chunk.starts, chunk.ends)):
            spans = [[0, int(end - begin)]] if whole[i] and end - begin >= match else runs(gone[begin:end])
            body, at, kept = chunk.text(i), 0, []
            for first, last in spans:
                kept.append(body[at:first])
                at = last
            rest = b"".join([*kept, body[at:]])
            rows.append((name, len(body), len(body) - len(rest), len(spans), spans,
                         rest if with_text else None, hashlib.sha256(rest).hexdigest()))
        names = [part.split()[0] for part in RESULT_TYPE.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"id": "Int64"})

    def kept(found: DataFrame, kind: str) -> DataFrame:
        return write_table(found, work_path(spark, "repeat_flags")).withColumn("kind", F.lit(kind))

    found = kept(held_before(chunks.each(text_keys, KEYS_TYPE)), "copy")
    family, copied = SuffixArrayFamily(spark), found
    for batch in range(batches):
        part = F.pmod(F.xxhash64("chunk"), F.lit(batches)) == batch
        arrays = chunks.with_results(copied.where(part), array_of, KEYS_TYPE, part)
        found = found.unionByName(family.add(arrays).withColumn("kind", F.lit("point")))
    strings = kept(held_before(chunks.with_results(found, string_keys, KEYS_TYPE)), "string")
    result = write_table(chunks.with_results(found.unionByName(strings), cleaned, RESULT_TYPE),
                         work_path(spark, "suffix_dedup"))
    chunks.drop()
    return result.withColumnRenamed("id", key)
