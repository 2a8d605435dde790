"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct two-word shingles.  Independent trees
branch the documents by selected minwise tokens: each tree starts with one node
per token value, and a node that is still large branches again by further
tokens, one or two of them so that a similar pair is expected to stay together
in at least one branch.  Small nodes are compared exhaustively by their
sketches, and each node proposes a spanning forest of its likely links.  Links
are confirmed on the full sets.  In a node that proposed a link which failed,
documents with a likely partner in another component meet once more, with their
full sets, so no link is lost to a failed one.

Words are lower-cased (A-Z) runs of characters other than space and
``\\t\\n\\v\\f\\r``.  A text with one word is one shingle; null and empty texts are
linked with nothing.  Rows with equal sets form one class whatever their
number.  Rows without a key join a class but never name one.  Only the key
(an integer) and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.rolling_hash import BYTE_VALUES, mixed, prefix_hashes, range_hashes, window_hashes
from tabforge.llm.text_chunks import CHUNK_BYTES, Chunk, ChunkTable, WorkTables, pack_sorted, read_sorted
from tabforge.llm.window_dedup import word_ranges
from tabforge.session import ensure_checkpoint_dir, work_path
from tabforge.sources.sinks import write_table

SHINGLE_WORDS = 2
MIN_PERCENT = 80
TREES = 8
TOKENS = 128
#: A node of up to this many documents is compared exhaustively.
LEAF_DOCS = 4096
#: A node of up to this many documents branches inside one task, a larger one over many.
NODE_DOCS = 250_000
#: A node branches by the best of so many tokens drawn by chance.
PLACES_TRIED = 8
#: Likely links held in memory before they are reduced to a forest.
MAX_HELD_LINKS = 500_000
MEMBER_TYPE = "node long, rep long, label long, sketch binary"
#: Sketches agree in fewer tokens than this with odds below 1 in a million for sets at the limit.
LIKELY_TOKENS = 79
#: Full sets travel with 48 bits of each hash: two shingles of a pair of documents of 20,000 words
#: coincide by chance about once in a million pairs.
SPARE_BITS = np.uint64(16)
SKETCH_TYPE = "id long, chunk long, n_shingles long, set_hash long, roots array<long>, sketch binary"
_LOWER = bytes(b + 32 * (65 <= b <= 90) for b in range(256))
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents of a chunk, and where each document's end."""
    lower = Chunk(chunk.number, chunk.ids, chunk.ends, chunk.data.translate(_LOWER))
    starts, ends, docs = word_ranges(lower)
    sums = prefix_hashes(BYTE_VALUES[np.frombuffer(lower.data, np.uint8)])
    words = range_hashes(sums, starts, ends) + (ends - starts).astype(np.uint64)
    inside = np.flatnonzero(docs[:max(0, len(docs) - width + 1)] == docs[width - 1:])
    owners, hashes = [docs[inside]], [window_hashes(words, width)[inside]]
    counts = np.bincount(docs, minlength=len(chunk.ids))
    for d in np.flatnonzero((counts > 0) & (counts < width)):  # the whole sequence is one shingle
        own = words[docs == d]
        owners.append(np.array([d]))
        hashes.append(window_hashes(own, len(own)))
    owner, hashed = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((hashed, owner))
    owner, hashed = owner[order], hashed[order]
    new = np.concatenate([[True], (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])])[:len(owner)]
    return hashed[new], np.cumsum(np.bincount(owner[new], minlength=len(chunk.ids)))


def sketches(chunk: Chunk, width: int) -> pd.DataFrame:
    """Minwise tokens of every document: full ones for the roots, one byte each for the sketch."""
    hashes, ends = shingle_sets(chunk, width)
    sizes = np.diff(ends, prepend=0)
    some = np.flatnonzero(sizes)
    begins = (ends - sizes)[some]
    tokens = np.zeros((len(chunk.ids), TOKENS), np.uint64)
    whole = np.zeros(len(chunk.ids), np.uint64)
    if len(some):
        for t, factor in enumerate(_FACTORS):
            tokens[some, t] = np.minimum.reduceat(hashes * factor, begins)
        whole[some] = range_hashes(prefix_hashes(hashes), begins, ends[some])
    tokens = mixed(tokens)
    return pd.DataFrame({
        "id": pd.array(chunk.keys, "Int64"), "chunk": chunk.number, "n_shingles": sizes,
        "set_hash": whole.view(np.int64), "roots": list(tokens[:, :TREES].view(np.int64)),
        "sketch": [row.tobytes() for row in (tokens >> np.uint64(56)).astype(np.uint8)]})


def likely_pairs(nodes: np.ndarray, sketch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one node (rows are sorted by node) whose sketches agree, and how far.

    They come in parts of bounded size, as a node of near copies has a pair for any two of them.
    """
    at, step = np.arange(len(nodes)), 1
    while True:
        at = at[at + step < len(nodes)]
        at = at[nodes[at] == nodes[at + step]]
        if not len(at):
            return
        for part in np.array_split(at, len(at) // 100_000 + 1):
            same = np.count_nonzero(sketch[part] == sketch[part + step], axis=1)
            good = same >= LIKELY_TOKENS
            if good.any():
                yield part[good], part[good] + step, same[good]
        step += 1


def spanning_forest(n: int, left: np.ndarray, right: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Numbers of edges that connect what all edges connect, the heaviest first."""
    label, chosen, edges = np.arange(n), [np.zeros(0, np.int64)], np.arange(len(left))
    while True:
        edges = edges[label[left[edges]] != label[right[edges]]]
        if not len(edges):
            return np.unique(np.concatenate(chosen))
        ends = np.concatenate([label[left[edges]], label[right[edges]]])
        both = np.concatenate([edges, edges])
        order = np.lexsort((both, -weight[both], ends))
        first = np.concatenate([[True], np.diff(ends[order]) != 0])
        best = np.unique(both[order][first])
        chosen.append(best)
        a, b = label[left[best]], label[right[best]]
        target = np.arange(n)
        while True:
            low = np.minimum(target[a], target[b])
            before = target.copy()
            np.minimum.at(target, a, low)
            np.minimum.at(target, b, low)
            target = target[target]
            if (before == target).all():
                break
        label = target[label]


def forest_of_parts(n: int, parts: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The ends of a spanning forest over the edges of all parts, holding few edges at a time."""
    held, fresh = [(np.zeros(0, np.int64),) * 3], 0

    def reduced() -> list[tuple]:
        left, right, weight = (np.concatenate(x) for x in zip(*held))
        keep = spanning_forest(n, left, right, weight)
        return [(left[keep], right[keep], weight[keep])]

    for part in parts:
        held.append(part)
        fresh += len(part[0])
        if fresh > MAX_HELD_LINKS:
            held, fresh = reduced(), 0
    return reduced()[0][:2]


def likely_in_large(rows: np.ndarray, sketch: np.ndarray, rng: np.random.Generator
                    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Likely pairs of a node too large to compare: it branches until its parts are small.

    Near copies differ in few tokens, so that branching parts them slowly, and some for good.  Rows
    with equal sketches are therefore paired with the first of them, and all likely partners of
    one row, drawn anew for each part, with that row."""
    _, first, which = np.unique(sketch[rows], axis=0, return_index=True, return_inverse=True)
    heads = first[which.ravel()]
    copies = np.flatnonzero(heads != np.arange(len(rows)))
    yield rows[copies], rows[heads[copies]], np.full(len(copies), TOKENS)
    waiting = [rows[np.sort(first)]]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_DOCS:
            for left, right, agree in likely_pairs(np.zeros(len(rows), np.int64), sketch[rows]):
                yield rows[left], rows[right], agree
            continue
        centre = rows[rng.integers(len(rows))]
        equal = sketch[rows] == sketch[centre]
        agree = np.count_nonzero(equal, axis=1)
        near = (agree >= LIKELY_TOKENS) & (rows != centre)
        yield rows[near], np.full(near.sum(), centre), agree[near]
        varied = np.flatnonzero(~equal.all(axis=0))
        places = rng.choice(varied, min(len(varied), PLACES_TRIED), replace=False)
        most = np.array([np.bincount(sketch[rows, p]).max() for p in places])
        # A second branch makes up for pairs that the first parts, but must not undo the progress.
        twice = 2 * most.min() <= len(rows) and rng.random() < 0.25
        for place in places[np.argsort(most, kind="stable")[:1 + twice]]:
            order = rows[np.argsort(sketch[rows, place], kind="stable")]
            cuts = np.flatnonzero(np.diff(sketch[order, place])) + 1
            waiting += [np.sort(part) for part in np.split(order, cuts) if len(part) > 1]


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition sorted by node, in tables that don't divide a node."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        nodes = table["node"].to_numpy()
        cut = int(np.searchsorted(nodes, nodes[-1])) if len(nodes) else 0
        if cut or (waiting and len(nodes) and waiting[-1]["node"][-1].as_py() != nodes[0]):
            yield pa.concat_tables([*waiting, table.slice(0, cut)])
            waiting = []
        waiting.append(table.slice(cut))
    if sum(map(len, waiting)):
        yield pa.concat_tables(waiting)


def _likely_in(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    nodes = table["node"].to_numpy()
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, TOKENS)
    cuts = np.flatnonzero(np.diff(nodes, prepend=nodes[0] - 1, append=nodes[-1] - 1))
    sizes = np.diff(cuts)
    small = np.flatnonzero(np.repeat(sizes <= LEAF_DOCS, sizes))
    for left, right, agree in likely_pairs(nodes[small], sketch[small]):
        yield small[left], small[right], agree
    for begin, size in zip(cuts[:-1][sizes > LEAF_DOCS].tolist(), sizes[sizes > LEAF_DOCS].tolist()):
        rng = np.random.default_rng(int(nodes[begin]) & 0xFFFFFFFF)
        yield from likely_in_large(np.arange(begin, begin + size), sketch, rng)


def _pair_batch(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    ids = table["rep"].to_numpy()
    return pa.RecordBatch.from_arrays(
        [pa.array(table["node"].to_numpy()[left]), pa.array(np.minimum(ids[left], ids[right])),
         pa.array(np.maximum(ids[left], ids[right]))], names=["node", "a", "b"])


def propose_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node, likely links that connect all documents its likely links connect."""
    for table in whole_nodes(batches):
        yield _pair_batch(table, *forest_of_parts(len(table), _likely_in(table)))


def undecided_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each node that have a likely partner in another component."""
    for table in whole_nodes(batches):
        labels, chosen = table["label"].to_numpy(), np.zeros(len(table), bool)
        for left, right, _ in _likely_in(table):
            apart = labels[left] != labels[right]
            chosen[left[apart]] = chosen[right[apart]] = True
        yield from table.filter(pa.array(chosen)).to_batches()


def similar(x: np.ndarray, y: np.ndarray, min_percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= min_percent * (len(x) + len(y) - both)


def settle_members(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components, confirmed on the full sets that the rows carry."""
    for table in whole_nodes(batches):
        labels, packed = table["label"].to_numpy().copy(), table["hashes"]
        full_set = lru_cache(LEAF_DOCS)(lambda i: read_sorted(packed[i].as_py()))
        links = [np.zeros((0, 2), np.int64)]
        for left, right, _ in _likely_in(table):
            apart = labels[left] != labels[right]
            for i, j in zip(left[apart].tolist(), right[apart].tolist()):
                if labels[i] != labels[j] and similar(full_set(i), full_set(j), min_percent):
                    labels[labels == labels[j]] = labels[i]
                    links.append(np.array([[i, j]]))
        yield _pair_batch(table, *np.concatenate(links).T)


def _agreeing(a: Column, b: Column) -> Column:
    """In how many tokens two sketches agree."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(TOKENS)), F.lit(0), lambda n, i: n + (
        a.substr(i, F.lit(1)) == b.substr(i, F.lit(1))).cast("int"))


def branch_large_nodes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of nodes of bounded size, and likely links (``node, a, b``) found on the way.

    This is ``likely_in_large`` for nodes that no task could hold.  Rows of a node with equal
    sketches leave it but for one, so that some token always parts the rest."""
    done, found = [], [rows.select("node", F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)]
    while True:
        large = (rows.groupBy("node").agg(F.count("*").alias("_size"))
                 .where(F.col("_size") > NODE_DOCS).select("node").checkpoint())
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*done, rows]), reduce(DataFrame.unionByName, found)
        done.append(rows.join(large, "node", "left_anti"))
        rows = rows.join(large, "node", "left_semi")
        heads = rows.groupBy("node", "sketch").agg(F.min("rep").alias("rep")).checkpoint()
        centres = heads.groupBy("node").agg(F.min_by(F.struct("rep", "sketch"), F.xxhash64("node", "rep")).alias("c"))
        copies = rows.join(heads.withColumnRenamed("rep", "a"), ["node", "sketch"]).select(
            "node", "a", F.col("rep").alias("b"))
        near = heads.join(centres, "node").where(_agreeing(F.col("sketch"), F.col("c.sketch")) >= LIKELY_TOKENS)
        found.append(copies.unionByName(near.select("node", F.least("c.rep", "rep").alias("a"),
                                                    F.greatest("c.rep", "rep").alias("b")))
                     .where("a <> b").checkpoint())

        def token(place: Column) -> Column:
            return F.col("sketch").substr(place, F.lit(1))

        values = heads.select("node", F.explode(F.sequence(F.lit(1), F.lit(TOKENS))).alias("place"), "sketch")
        split = (values.groupBy("node", "place", token(F.col("place")).alias("token")).agg(F.count("*").alias("n"))
                 .groupBy("node", "place").agg((F.max("n") / F.sum("n")).alias("most")).where("most < 1"))
        # Among places that part the node about equally well, chance decides.
        best = split.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(F.struct(
            F.ceil(F.col("most") * 20).alias("twentieths"), F.xxhash64("node", "place").alias("draw"), "place"))),
            1, 2).alias("best"))
        twice = (F.pmod(F.xxhash64("node", F.lit(1)), F.lit(4)) == 0) & (F.col("best")[0]["twentieths"] <= 10)
        branches = F.transform(F.slice("best", F.lit(1), F.when(twice, 2).otherwise(1)), lambda b: F.xxhash64(
            "node", b["place"], token(b["place"])))
        rows = (heads.join(best, "node").select(F.explode(branches).alias("node"), "rep", "sketch").checkpoint())


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id, by alternating large-star and small-star steps."""
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = (small.unionByName(lowest.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now


def _confirmed(min_percent: int):
    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(read_sorted(x), read_sorted(y), min_percent) for x, y in zip(a, b)],
                         dtype=bool)
    return F.pandas_udf(confirm, "boolean")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the smallest key reachable over
    links, its own included) and ``kept`` (whether that is its own key)."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    chunks = ChunkTable(docs, key, text, chunk_bytes)
    work_tables = WorkTables(spark)
    kept = work_tables.keep

    sketched = kept(chunks.each(lambda c: sketches(c, width), SKETCH_TYPE), "sketches")
    classes = (sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy("n_shingles", "set_hash")
               .agg(F.min("id").alias("rep")))
    reps = (sketched.join(classes.select("rep"), F.col("id") == F.col("rep"), "left_semi")
            .dropDuplicates(["id"]).withColumnRenamed("id", "rep"))
    roots = reps.select("rep", "sketch", F.posexplode("roots").alias("tree", "token"))
    nodes, found = branch_large_nodes(roots.select(
        F.xxhash64("tree", "token").alias("node"), "rep", "sketch"))

    def by_node(rows: DataFrame, work, schema: str, name: str) -> DataFrame:
        return kept(rows.repartition("node").sortWithinPartitions("node").mapInArrow(work, schema), name)

    def full_sets(ids: DataFrame) -> DataFrame:
        """The shingle sets of some documents, read from the packed texts."""
        wanted = reps.select("chunk", F.col("rep").alias("id")).join(ids, "id")

        def picked_sets(chunk: Chunk, found: pd.DataFrame) -> pd.DataFrame:
            picked = np.flatnonzero(np.isin(chunk.ids, found["id"].to_numpy(np.int64)))
            if not len(picked):
                return pd.DataFrame({"id": [], "hashes": []})
            hashes, stops = shingle_sets(chunk, width)
            begins = np.concatenate([[0], stops])
            return pd.DataFrame({"id": chunk.ids[picked],
                                 "hashes": [pack_sorted(hashes[begins[d]:stops[d]] >> SPARE_BITS)
                                            for d in picked]})

        return kept(chunks.with_results(wanted, picked_sets, "id long, hashes binary"),
                    "shingle_sets").dropDuplicates(["id"])

    proposed = by_node(nodes.withColumn("label", F.lit(0).cast("long")), propose_links,
                       "node long, a long, b long", "likely_links").unionByName(found)
    pairs = proposed.select("a", "b").distinct()
    sets = full_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    tried = kept(pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("_a")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("_b")), "b")
                 .select("a", "b", _confirmed(min_percent)("_a", "_b").alias("similar")), "tried_links")
    links = tried.where("similar").select("a", "b")
    labels = components(links)

    doubtful = proposed.join(tried.where("NOT similar"), ["a", "b"]).select("node").distinct()
    # A forest touches every document that has a likely partner in the node; others stay out.
    touched = proposed.join(doubtful, "node", "left_semi")
    touched = touched.select("node", F.col("a").alias("rep")).union(touched.select("node", "b")).distinct()
    labelled = (touched.join(reps.select("rep", "sketch"), "rep")
                .join(labels.select(F.col("id").alias("rep"), F.col("component").alias("label")), "rep", "left")
                .select("node", "rep", F.coalesce("label", "rep").alias("label"), "sketch"))
    members = by_node(labelled, undecided_members, MEMBER_TYPE, "undecided")
    sets = full_sets(members.select(F.col("rep").alias("id")).distinct()).withColumnRenamed("id", "rep")
    late = by_node(members.join(sets, "rep"), lambda batches: settle_members(batches, min_percent),
                   "node long, a long, b long", "late_links")
    if not late.isEmpty():
        labels = components(links.unionByName(late.select("a", "b")))

    named = classes.join(labels.withColumnRenamed("id", "rep"), "rep", "left").select(
        F.col("n_shingles").alias("_n"), F.col("set_hash").alias("_hash"),
        F.coalesce("component", "rep").alias("_component"))
    component = F.coalesce("_component", "id")
    result = write_table(
        sketched.join(named, (F.col("n_shingles") == F.col("_n")) & (F.col("set_hash") == F.col("_hash")), "left")
        .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept")), work_path(spark, "near_duplicates"))
    chunks.drop()
    work_tables.drop()
    return result
