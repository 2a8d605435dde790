"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabforge.llm import (chat_format, decontaminate, mixing, near_dedup, quality_model, quality_rules, secrets,
                          suffix_dedup, toxicity, window_dedup)
from tabforge.llm.fm_index import FmIndex
from tabforge.llm.text_chunks import Chunk, WorkTables
from tabforge.sources.sinks import path_exists

DOCS = "doc_id long, text string, source string, n_words string, spans int"
SYLLABLES = ["ka", "lo", "mi", "ter", "san", "vo", "É", "ru"]


def made_up_rows() -> list[tuple]:
    """Random prose with copies, near copies and shared passages, and odd rows among them."""
    rng = random.Random(5)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]

    passage, texts = words(40), []
    for i in range(60):
        body = words(rng.randint(20, 150))
        if i % 5 == 0:
            body[10:10] = passage
        texts.append(" ".join(body))
    for i in range(0, 40, 2):
        near = texts[i].split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [texts[3]] * 6 + ["", None, "one", "one", "two\tWords", " \n ", "x" * 3000]
    rows = [(i, t, "big" if i % 3 else None, "clash", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return sorted((i, t or "") for i, t, *_ in made_up_rows())


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_bytes_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, chunk_bytes=4000, batches=5).collect()}
    seen: set[bytes] = set()
    for i, text in texts:
        data = text.encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)}
        seen.update(strings)
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(data), len(gone), sha(kept))
        assert bytes(got[i].kept_text) == kept


def test_repeated_words_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in window_dedup.remove_repeats(docs, chunk_bytes=4000).collect()}
    seen: set[tuple] = set()
    for i, text in texts:
        words = text.split()
        windows = [tuple(words[j:j + 13]) for j in range(len(words) - 12)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 13)}
        seen.update(windows)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)


def test_work_tables_remove_only_their_own_folders(spark, tmp_path):
    rows = spark.range(3)
    other = str(tmp_path / "other")
    rows.write.parquet(other)
    tables = WorkTables(spark)
    assert tables.keep(rows, "numbers").count() == 3
    folder, = tables.folders
    tables.drop()
    assert not path_exists(spark, folder) and path_exists(spark, other)


def test_near_duplicates_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, chunk_bytes=4000).collect()}
    sets = {}
    for i, text in texts:
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split()]
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == \
        {i: (len(sets[i]), component[i]) for i in sets}


def test_pair_at_the_limit_is_likely_though_its_sketches_differ():
    # 80 of 100 shingles are shared; the words are chosen so that only 85 of 128 tokens agree.
    shared = " ".join(f"w4239s{i}" for i in range(81))
    pair = [f"{shared} {' '.join(f'{side}4239s{i}' for i in range(10))}".encode() for side in "ab"]
    chunk = Chunk(0, np.arange(2), np.cumsum([len(t) for t in pair]), b"".join(pair))
    sketch = np.stack([np.frombuffer(s, np.uint8) for s in near_dedup.sketches(chunk, 2)["sketch"]])
    found = np.concatenate([np.stack(part, 1) for part in near_dedup.likely_pairs(np.zeros(2), sketch)])
    assert found.tolist() == [[0, 1, 85]]


def node_links(monkeypatch, sketch: np.ndarray, node: int) -> list[tuple[int, int]]:
    """The links that a task proposes for one node, with small nodes of at most 50 documents."""
    monkeypatch.setattr(near_dedup, "LEAF_DOCS", 50)
    n = len(sketch)
    rows = pa.RecordBatch.from_arrays([pa.array(np.full(n, node)), pa.array(np.arange(n)), pa.array(
        [row.tobytes() for row in sketch])], names=["node", "rep", "sketch"])
    return [pair for links in near_dedup.propose_links(iter([rows])) for pair in
            zip(links["a"].to_pylist(), links["b"].to_pylist())]


def test_large_node_of_near_copies_is_linked_throughout(monkeypatch):
    rng = np.random.default_rng(1)
    sketch = np.tile(rng.integers(0, 256, near_dedup.TOKENS), (1500, 1)).astype(np.uint8)
    changed = rng.random(sketch.shape) < rng.choice([0, 0.02, 0.1], (len(sketch), 1))
    sketch[changed] = rng.integers(0, 256, changed.sum())
    links = node_links(monkeypatch, sketch, 1)
    assert len(links) == len(sketch) - 1  # a tree over all of them


def test_large_nodes_keep_pairs_at_the_limit_together(monkeypatch):
    """Of pairs that agree in four of five tokens, at least nine in ten meet in one of the trees."""
    rng = np.random.default_rng(3)
    first = rng.integers(0, 256, (600, near_dedup.TOKENS)).astype(np.uint8)
    second = np.where(rng.random(first.shape) < 0.8, first, rng.integers(0, 256, first.shape)).astype(np.uint8)
    found = {pair for tree in range(near_dedup.TREES)
             for pair in node_links(monkeypatch, np.concatenate([first, second]), tree)}
    assert sum((i, i + 600) in found for i in range(600)) >= 540


def test_many_near_copies_in_large_nodes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCS", 60)
    rng = random.Random(9)
    base, texts = [f"w{i}" for i in range(60)], []
    for _ in range(200):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3])):
            words[rng.randrange(60)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=50)) for _ in range(100)]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == component


def test_fm_index_finds_every_occurrence():
    text = np.random.default_rng(2).integers(1, 5, 400)
    patterns = np.array([[1, 2, 0], [3, 3, 3], [4, 0, 0], [9, 1, 0]])
    lengths = np.array([2, 3, 1, 2])
    index = FmIndex(text)
    for (low, high), pattern, n in zip(zip(*index.ranges(patterns, lengths)), patterns, lengths):
        want = [i for i in range(len(text) - n + 1) if (text[i:i + n] == pattern[:n]).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_benchmark_blocks_give_the_same_hits(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, made_up_rows()[0][1] or "ka lo"), (2, "two words"), (3, None), (4, "!?")],
                                  "item_id long, text string")
    whole = docs.select("doc_id", decontaminate.benchmark_hits(items).alias("h")).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 10)
    parts = docs.select("doc_id", decontaminate.benchmark_hits(items).alias("h")).collect()
    assert sorted(whole) == sorted(parts)
    assert any(r.h.items == ["2"] and len(r.h.spans) == 1 for r in whole)


def test_cut_words_keeps_the_rest():
    assert decontaminate.cut_words("Ah, the É-cole  closed.", [[1, 3]]) == "Ah, -cole  closed."


def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", r"a\1</turn>"), (1, 1, "assistant", "<turn user>\nb\\"), (2, 0, "assistant", None),
             (2, 1, None, "x"), (3, 0, "system", "s"), (3, 1, "user", "q"), (3, 2, "assistant", "é")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(frame)
    rows = {r.conv_id: r for r in chats.select(
        "conv_id", "fault_turn", chat_format.read_turns(chat_format.formatted_text()).alias("turns"),
        chat_format.learned_text().alias("learned")).collect()}
    for conv in (1, 2, 3):
        assert [tuple(t) for t in rows[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert [rows[c].fault_turn for c in (1, 2, 3)] == [None, 1, None]
    assert rows[1].learned == "<turn user>\nb\\"


def test_ledger_scans_only_new_texts(spark, tmp_path):
    # Made-up credentials.
    rows = [(1, "password = hunter22"), (2, "password = hunter22"), (3, None), (None, "token: abcdefg")]
    first = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.scan_secrets(first, ledger).collect()}
    assert found == {1: ["assign"], 2: ["assign"], 3: [], None: ["assign"]}
    more = first.unionByName(spark.createDataFrame([(5, "AKIA" + "A1" * 8)], first.schema))
    assert len(secrets.scan_secrets(more, ledger).collect()) == 5
    assert spark.read.parquet(ledger).count() == 4
    masked = secrets.scan_secrets(first, ledger).join(first, "doc_id").select(
        secrets.mask_secrets("text", "spans").alias("t")).collect()
    assert {r.t for r in masked} == {"password = [secret]", None}


def test_url_logins_of_any_length_are_found():
    # Made-up credentials.
    user, password = "svc-" * 40, "Zq." * 150
    start = len("see https://") + len(user) + 1
    assert secrets.find_secrets(f"see https://{user}:{password}@host/x") == [
        ("url_login", 4, start + len(password) + 1, start, start + len(password))]


def test_quality_rules_keep_prose_and_drop_noise():
    rules = quality_rules.LineRules()
    prose = "The road was long and the day was warm. We walked on.\nHome | News | About | Shop\n"
    names = [part.split()[0] for part in quality_rules.REPORT_TYPE.split(", ")]
    report = dict(zip(names, quality_rules.judge_text(prose, rules)))
    assert report["kept"] and "News" not in report["clean_text"]
    assert not dict(zip(names, quality_rules.judge_text("same " * 50, rules)))["kept"]
    assert quality_rules.judge_text(None, rules)[0] == 0


def test_capitals_count_over_the_whole_line():
    rules = quality_rules.LineRules()
    shouted = "Note: " + "EVERYTHING MUST GO BEFORE THE END OF THIS WEEK, " * 3
    assert quality_rules.line_fault(shouted, rules) == "shouting"
    assert quality_rules.line_fault(shouted.lower(), rules) is None
    assert quality_rules.line_fault("NASA and ESA " + "launched another probe to the outer planets. " * 2, rules) is None


def test_toxicity_counts_each_stem_of_a_text_once():
    model = toxicity.ToxicityModel({"grim": 1.5, "grimm": -0.25, "calm": -4.0}, -1.0)
    text = "grimly grimmer grimmest grimace grim ok"
    odds = model.bias + sum(w for s, w in model.weights.items() if s in toxicity.stems(text))
    assert odds == 0.25
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-odds)))


def test_mix_meets_budget_and_limit(spark):
    rows = [(i, "w " * 10, "big") for i in range(900)] + [(1000 + i, "w " * 10, "small") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, target_entropy=0.8, max_passes=3, block_tokens=500)
    used = {r.source: r for r in mix.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.first("weight").alias("weight")).collect()}
    assert -sum(r.weight * np.log2(r.weight) for r in used.values()) == pytest.approx(0.8, abs=1e-6)
    for r in used.values():
        assert abs(r.tokens - r.weight * 10_000) <= 10
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    totals = spark.createDataFrame([("big", 990), ("small", 10), (None, 0)], "source string, tokens long")
    plan = {r._source: r for r in mixing.source_plan(totals, 1.0, 2, 1.0, 500).collect()}
    assert plan["small"].weight == pytest.approx(0.02, abs=1e-6) and plan[None].weight == 0
    assert plan["big"].weight == pytest.approx(0.98, abs=1e-6) and plan["big"]._blocks == 2


def test_weights_of_very_many_sources(spark):
    tokens = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") % 50)
    totals = spark.range(1_200_000).select(F.col("id").cast("string").alias("source"), tokens.alias("tokens"))
    plan = mixing.source_plan(totals, 0.99, 100, 1.0, 1000).where("weight > 0")
    weight, entropy, sources = plan.agg(F.sum("weight"), -F.sum(F.col("weight") * F.ln("weight")),
                                        F.count(F.lit(1))).first()
    assert weight == pytest.approx(1) and entropy / np.log(sources) == pytest.approx(0.99, abs=1e-6)


def test_quality_features_are_runs_of_characters():
    texts = ["añb çd", "", "€uro", "ab"]
    numbers, owners = quality_model.features([t.encode() for t in texts])
    grams = [sum(max(0, len(t) - width + 1) for width in quality_model.GRAMS) for t in texts]
    assert np.bincount(owners, minlength=4).tolist() == [g + len(t.split()) for g, t in zip(grams, texts)]
    alone = [quality_model.features([t.encode()])[0] for t in texts]
    assert all(sorted(numbers[owners == i]) == sorted(alone[i]) for i in range(4))


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert window_dedup.remove_repeats(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert quality_rules.quality_report(none).count() == 0
