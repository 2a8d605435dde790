"""Token counts against the tokenizer library itself, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from tabforge.llm.token_count import load_ranks, text_counter, token_count

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "   ", "a", " a  b ", "a\n\n\tb\r\n", "</s><s><unk> <0x0A>", "▁a▁▁b", "日本語 ȸ ﬁ",
             "\x00", "😀😀", "é́", "x" * 5000, "the " * 3000, " " * 100, "1234567890", "  "]


@pytest.fixture(scope="module")
def library():
    sentencepiece = pytest.importorskip("sentencepiece")
    if not os.path.exists(MODEL):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_count_as_in_the_library(library):
    count, rng = text_counter(load_ranks(MODEL)), random.Random(3)
    letters = "etaoinshr" * 3 + " .,\n\t'\"()_▁é日<s>/ﬁ12\x00\U0001F600"
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
        assert count(text) == len(library.encode(text)), text


def test_column_counts_whole_texts_and_odd_rows(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").repartition(3)
    got = dict(docs.select("doc_id", token_count("text", MODEL)).collect())
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    assert docs.limit(0).select(token_count("text", MODEL)).collect() == []
