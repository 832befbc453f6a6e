"""The automaton's scores against the model's definition, token by token, and on held-out texts."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barsmith.llm import jobs
from barsmith.llm import language_model as lm


def brute_force(rows, order: int, prior: float) -> list[tuple]:
    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]

    counts = Counter()
    for _, text, trained in rows:
        if trained:
            own = tokens(text)
            counts.update((w,) for w in own)
            own = ["<start>", *own]
            counts["<start>",] += 1
            counts.update(tuple(own[i:i + n]) for n in range(2, order + 1) for i in range(len(own) - n + 1))
    words = {g: c for g, c in counts.items() if len(g) == 1 and g != ("<start>",)}
    n, v = sum(words.values()), len(words)

    def chance(before, word):
        if not before:
            return (words.get((word,), 0) + 0.5) / (n + 0.5 * (v + 1))
        return (counts[(*before, word)] + prior * chance(before[1:], word)) / (counts[before] + prior)

    out = []
    for doc_id, text, trained in rows:
        own = ["<start>", *tokens(text)]
        score = sum(math.log10(chance(tuple(own[max(i - order + 1, 0):i]), own[i])) for i in range(1, len(own)))
        base = sum(math.log10(chance((), w)) for w in own[1:])
        out.append((doc_id, bool(trained), len(own) - 1, sum((w,) in words for w in own[1:]), n, base, score))
    return sorted(out, key=str)


def assert_scores(df, rows, order, prior=lm.PRIOR):
    got, expected = sorted((tuple(r) for r in df.collect()), key=str), brute_force(rows, order, prior)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [x for r in got for x in r[5:]] == pytest.approx([x for r in expected for x in r[5:]], rel=1e-9)


ROWS = [(1, "The cat sat on the mat", True), (2, "the cat sat on the dog", False), (3, None, True), (4, "", False),
        (5, "the the the the\tthe\nthe cat", True), (6, "never seen words", False), (6, "never seen words", False),
        (None, "The cat", None), (7, "a b " * 40, True), (8, "cat a b a", False), (9, "Éa éa", True)]


@pytest.mark.parametrize("order", [2, 3, 4])
@pytest.mark.parametrize("size", [50, 1 << 20])
def test_small_rows(spark, monkeypatch, order, size):
    """Nulls, empty and repeated texts, unknown words, and texts read in several stretches and chunks."""
    for name in ("CHUNK_BYTES", "PART_BYTES"):
        monkeypatch.setattr(lm, name, size)
    df = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, trained boolean, chunk int")
    assert_scores(lm.language_model_scores(df, order, 3.0), ROWS, order, 3.0)


def test_stretches_join_without_a_seam():
    text, ones = "a b a c a b " * 900, 0.1
    chunk = lm.read_chunk([text, "a b"], 3)
    import numpy as np
    counts = np.arange(1, len(chunk.longer) + 1)
    words = np.full(len(chunk.words), 50)
    model = lm.Automaton(chunk, words, counts, np.full(len(words), ones), 5, 2.0)
    whole, state, total = chunk.tokens[:chunk.sizes[0] + 1], np.zeros(1, dtype=int), 0.0
    for i, t in enumerate(whole):
        state, weight = model.step(state, np.array([t]))
        total += weight[0] if i else 0.0
    assert len(whole) > 5 * lm.STRETCH and model.read(chunk)[0] == pytest.approx(total)


def test_no_rows_and_no_training(spark):
    schema = "doc_id long, text string, trained boolean"
    assert lm.language_model_scores(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b", False), (2, None, False)]
    assert_scores(lm.language_model_scores(spark.createDataFrame(rows, schema)), rows, lm.ORDER)


@pytest.fixture(scope="module")
def root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, root, scale):
    rows = [(r.doc_id, r.text, r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 != 1)
            for r in spark.read.parquet(f"{root}/{scale}/documents.parquet").collect()]
    got = jobs.likelihoods(spark, f"{root}/{scale}")
    assert_scores(got.withColumn("held_out", ~F.col("held_out")), rows, lm.ORDER)


def test_held_out_texts_are_likelier_than_by_single_words(spark, root):
    held = jobs.likelihoods(spark, f"{root}/sf0.01").filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
