"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from barsmith.llm import spelling as sp


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(texts, least_chars: int, least_count: int) -> list[tuple]:
    runs = Counter(w for t in texts for w in
                   re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in runs.items() if len(w) >= least_chars and n >= least_count}
    holders = {}
    for w in words:                       # near words share a text with one letter left out, or are one
        for short in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
            holders.setdefault(short, set()).add(w)
    close = {w: {v for short in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))} for v in holders[short] if near(w, v)}
             for w in words}
    form = {}
    for w, own in close.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(close[w]), words[form[w]] if form[w] else None) for w, n in words.items())


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


TEXTS = ["Colour colour colour COLOUR color color.", None, "", "aaaaa aaaaaa aaaaaaa aaaaaa aaaaaa " * 3,
         "straße strasse Straße strase ÉTUDE Étude étude etude", "x" * 3000 + " " + "x" * 2999 + "y", "中文 中文", "colours coloured"] * 2


@pytest.mark.parametrize("least_chars,block,shard", [(5, sp.BLOCK, sp.SHARD), (2, 2, 10), (5, 1, 5)])
def test_small_rows(spark, monkeypatch, least_chars, block, shard):
    """Nulls, empty and repeated texts, letters in a row, very long words, ties, and halves that many words share."""
    monkeypatch.setattr(sp, "BLOCK", block)
    monkeypatch.setattr(sp, "SHARD", shard)
    df = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, n long")
    assert found(sp.spelling_variants(df, least_chars, 2)) == brute_force(TEXTS, least_chars, 2)


def test_random_words_over_few_letters(spark):
    """Of all words over three letters many are near, so every kind of error occurs at every place."""
    chosen = random.Random(3)
    texts = [" ".join("".join(chosen.choice("abß") for _ in range(chosen.randint(4, 9))) for _ in range(200)) for _ in range(30)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found(sp.spelling_variants(df, 5, 1)) == brute_force(texts, 5, 1)


def test_no_rows(spark):
    assert found(sp.spelling_variants(spark.createDataFrame([], "text string"))) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    df = spark.read.parquet(f"{root}/{scale}/documents.parquet")
    assert found(sp.spelling_variants(df)) == brute_force([r.text for r in df.collect()], sp.LEAST_CHARS, sp.LEAST_COUNT)
