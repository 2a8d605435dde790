"""Documents packed into compressed chunks, and repeated keys resolved across chunks.

Finding long repeats needs every text several times.  Texts are therefore
packed once into chunks of about two megabytes, in a table bucketed by chunk, so
that later passes join small results to the texts without moving the texts
again.  Keys of a chunk (hashes of passages) travel as sorted, compressed
arrays in which each key appears once; however often a passage repeats, a
chunk contributes one entry.

Keys are signed integers; null keys sort last and count as no smaller document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import work_path
from tabforge.sources.sinks import write_table

#: A task's arrays take some 60 bytes for each byte of a chunk.
CHUNK_BYTES = 2_000_000
BUCKET_KEYS = 1_500_000
BATCH_BYTES = 4_000_000
CHUNK_TYPE = "chunk long, n_bytes long, ids array<long>, sizes binary, data binary"
KEYS_TYPE = "bucket long, chunk long, n_keys int, keys binary, ids binary"
FLAGS_TYPE = "chunk long, bucket long, n_keys int, flags binary"
NO_ID = np.iinfo(np.int64).max


def bound_text_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python in batches of a few megabytes.

    Spark's own limit counts rows, so that a batch of long texts can take hundreds of megabytes.
    The setting stays, as Spark reads it when a result is computed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


@dataclass
class Chunk:
    """Texts of one chunk: ``data`` holds their bytes end to end, ``ends`` where each one ends."""

    number: int
    ids: np.ndarray
    ends: np.ndarray
    data: bytes

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]])

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Number of the document that holds each byte position."""
        return np.searchsorted(self.ends, places, side="right")

    @property
    def keys(self) -> list[int | None]:
        return [None if i == NO_ID else i for i in self.ids.tolist()]

    def text(self, i: int) -> bytes:
        return self.data[self.ends[i - 1] if i else 0:self.ends[i]]


def _pack(batches: Iterator[pd.DataFrame], chunk_bytes: int) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0

    def packed() -> pd.DataFrame:
        sizes = np.array([len(t) for t in texts], np.int64)
        return pd.DataFrame({"chunk": [number], "n_bytes": [size], "ids": [ids],
                             "sizes": [sizes.tobytes()],
                             "data": [zstandard.compress(b"".join(texts), 3)]})

    for batch in batches:
        for key, text in zip(batch["id"], batch["text"]):
            ids.append(None if pd.isna(key) else int(key))
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= chunk_bytes:
                yield packed()
                ids, texts, size, number = [], [], 0, number + 1
    if ids:
        yield packed()


def unpack(row: pd.Series) -> Chunk:
    ids = np.array([NO_ID if i is None or i != i else i for i in row["ids"]], np.int64)
    ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
    return Chunk(int(row["chunk"]), ids, ends, zstandard.decompress(row["data"]))


class WorkTables:
    """Tables that a computation writes for its own use, each in a new folder.

    ``drop`` removes these folders; results that still read them must be written before.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        folder = work_path(self.spark, name)
        table = write_table(rows, folder, mode="error")  # fails if the folder is not new
        self.folders.append(folder)
        return table

    def drop(self) -> None:
        while self.folders:
            remove_folder(self.spark, self.folders.pop())


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class ChunkTable:
    """The packed documents, as a table in a new folder of the shared checkpoint folder.

    ``drop`` removes the table and its folder; results that still read it must be written before.
    """

    def __init__(self, docs: DataFrame, key: str, text: str, chunk_bytes: int = CHUNK_BYTES):
        self.spark = docs.sparkSession
        self.name = f"text_chunks_{uuid.uuid4().hex}"
        buckets = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 200)
        self.folder = work_path(self.spark, "text_chunks")
        (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
         .mapInPandas(lambda batches: _pack(batches, chunk_bytes), CHUNK_TYPE)
         .write.bucketBy(buckets, "chunk").sortBy("chunk")
         .option("path", self.folder).saveAsTable(self.name))
        self.frame = self.spark.table(self.name)
        self.n_bytes = self.frame.agg(F.sum("n_bytes")).first()[0] or 0

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")
        remove_folder(self.spark, self.folder)

    def bucket_bits(self, bytes_per_key: float) -> int:
        """Bits of a key that name its bucket, for buckets of bounded size."""
        keys = self.n_bytes / bytes_per_key
        return max(3, int(np.ceil(np.log2(max(1.0, keys / BUCKET_KEYS)))))

    def with_results(self, results: DataFrame, work: Callable[[Chunk, pd.DataFrame], pd.DataFrame],
                     schema: str, part: Column | None = None) -> DataFrame:
        """Apply ``work`` to every chunk (of a part) and the rows of ``results`` that name it."""
        names = [part.split()[0] for part in schema.split(", ")]

        def one(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            return work(unpack(texts.iloc[0]), found)[names]

        frame = self.frame if part is None else self.frame.where(part)
        return (frame.groupBy("chunk").cogroup(results.groupBy("chunk"))
                .applyInPandas(one, schema))

    def each(self, work: Callable[[Chunk], pd.DataFrame], schema: str) -> DataFrame:
        """Apply ``work`` to every chunk."""
        names = [part.split()[0] for part in schema.split(", ")]

        def all_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, row in batch.iterrows():
                    yield work(unpack(row))[names]

        return self.frame.mapInPandas(all_of, schema)


def _planes(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes: the high bytes of small values cost nothing."""
    return zstandard.compress(
        np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _values(planes: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(data.T).view("<u8").ravel()


def smallest_holder(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the smallest id that holds each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], (np.minimum.reduceat(ids, first) if len(first) else ids)


def pack_sorted(keys: np.ndarray) -> bytes:
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def read_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_values(packed), dtype=np.uint64)


def pack_keys(bucket: int, chunk: int, keys: np.ndarray, ids: np.ndarray) -> tuple:
    """A row of ``KEYS_TYPE``: ids are kept as distances from the smallest."""
    base = int(ids.min())
    return (bucket, chunk, len(keys), pack_sorted(keys),
            base.to_bytes(8, "little", signed=True) + _planes(ids - base))


def key_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["bucket", "chunk", "n_keys", "keys", "ids"])


def key_rows(chunk: int, keys: np.ndarray, ids: np.ndarray, bits: int) -> pd.DataFrame:
    """Sorted distinct keys of a chunk and their holders, one row per bucket."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    return key_frame([pack_keys(bucket, chunk, k, i) for bucket, (k, i) in
                      enumerate(zip(np.split(keys, cuts), np.split(ids, cuts))) if len(k)])


def read_keys(row) -> tuple[np.ndarray, np.ndarray]:
    base = int.from_bytes(row.ids[:8], "little", signed=True)
    return read_sorted(row.keys), _values(row.ids[8:]).astype(np.int64) + base


def _held_before(rows: pd.DataFrame) -> pd.DataFrame:
    parts = [read_keys(r) for r in rows.itertuples()]
    keys, ids = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys, kind="stable")
    first = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    smallest = np.minimum.reduceat(ids[order], np.flatnonzero(first))
    flags = np.empty(len(keys), bool)
    flags[order] = smallest[np.cumsum(first) - 1] < ids[order]
    cuts = np.cumsum(rows["n_keys"].to_numpy())[:-1]
    return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "n_keys": rows["n_keys"],
                         "flags": [np.packbits(f).tobytes() for f in np.split(flags, cuts)]})


def held_before(keys: DataFrame) -> DataFrame:
    """For each array of keys, a bit per key: does a smaller document of another chunk hold it?"""
    return keys.groupBy("bucket").applyInPandas(_held_before, FLAGS_TYPE)


def read_flags(found: pd.DataFrame) -> np.ndarray:
    """The bits of all buckets of a chunk, in the order of its sorted keys."""
    parts = [np.unpackbits(np.frombuffer(r.flags, np.uint8), count=r.n_keys)
             for r in found.sort_values("bucket").itertuples()]
    return np.concatenate([*parts, np.zeros(0, np.uint8)]).astype(bool)


def repeats_earlier(keys: np.ndarray, ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Which of a chunk's keys (in text order, with their documents) a smaller document holds."""
    distinct, smallest = smallest_holder(keys, ids)
    at = np.searchsorted(distinct, keys)
    return flags[at] | (smallest[at] < ids) if len(distinct) else np.zeros(0, bool)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Positions below ``size`` inside a window of ``width`` that begins at one of ``starts``."""
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, np.minimum(starts + width, size), -1)
    return np.cumsum(marks[:-1]) > 0
