"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobtide.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def merges():
    return token_counts.load_merges(FILE)


def made_up_texts() -> list[str]:
    draw = random.Random(2)
    return ["".join(draw.choice("aeinrstthd ,.'é1\n!") for _ in range(draw.randint(0, 90))) for _ in range(2000)]


ODD = ["", " \n\t ", "it's they're we'll I'D ''s '' 's 'sam 'll're !'s a's's", "don't'", "'", "'r", "'re",
       "<|endoftext|>a<|startoftext|><|endoftext|", "<|ENDOFTEXT|>", "İstanbul ΟΔΟΣ STRASSE ß é é",
       "漢字かな 🙂🙂 ½ ² 12345 a1b2", "a\u0085b c d\x1ce​g　", "\x00", "the" * 400, "x" * 30_000,
       "né" * 3000 + " a"]


def test_counts_equal_the_library(merges, expected):
    counter = token_counts.TokenCounter(merges)
    for texts in (ODD, made_up_texts(), ODD[:1]):
        assert counter.count(texts).tolist() == expected(texts)


def test_forgetting_states_changes_nothing(merges, expected, monkeypatch):
    monkeypatch.setattr(token_counts, "SLOT_BITS", 12)
    monkeypatch.setattr(token_counts, "STRETCH", 64)
    draw = random.Random(6)
    long = "".join(draw.choice("abcdefgh") for _ in range(20_000))
    texts = [long, long[::-1] + " " + long[:9000], *ODD]
    assert token_counts.TokenCounter(merges).count(texts).tolist() == expected(texts)


def test_word_starts_do_not_depend_on_chunks():
    classes = np.random.default_rng(1).integers(0, 7, 5000).astype(np.uint8)
    state, starts = token_counts.FRESH, []
    for c in classes:
        starts.append(token_counts.BEGINS_WORD[c, state])
        state = token_counts.NEXT_STATE[c, state]
    assert token_counts.word_starts(classes).tolist() == starts


def test_counts_of_documents(spark, merges, expected):
    rows = [(i, t, "own") for i, t in enumerate([*ODD, None, ODD[2], ODD[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.with_token_counts(docs, merges).collect()}
    texts = [t or "" for _, t, _ in rows]
    assert found == {i: (len(t.encode()), n) for i, (t, n) in enumerate(zip(texts, expected(texts)))}
    assert token_counts.with_token_counts(docs.limit(0), merges).collect() == []
