"""Phrases against a plain count of every word sequence."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from barsmith.llm import collocations as co

SCHEMA = "lang string, text string"


def brute_force(rows, least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    explained = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    out = {}
    for p, a in found.items():
        if p in explained:
            continue
        lang, n = p[0], totals[p[0]]
        cuts = [(1000 * a * n // (counts[p[:k + 1]] * counts[(lang, *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[(lang, *p[k + 1:])], n))
    return [(lang, i + 1, phrase.decode(), -a, l, r, n, -score) for lang, own in out.items()
            for i, (score, a, phrase, l, r, n) in enumerate(sorted(own)[:top])]


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("summary_words,held", [(co.SUMMARY_WORDS, co.HELD_PHRASES), (50, 20)])
def test_small_rows(spark, monkeypatch, summary_words, held):
    """Nulls, empty texts, repeats, ties, overlapping occurrences, odd blanks and a text much longer than the others."""
    monkeypatch.setattr(co, "SUMMARY_WORDS", summary_words)
    monkeypatch.setattr(co, "HELD_PHRASES", held)
    monkeypatch.setattr(co, "PART_BYTES", 500)
    rows = [("en", "New York is big. NEW york, new\tYork; the end"), ("en", None), ("en", ""), (None, "ha ha ha ha ha ha"),
            ("de", "zu Hause\nzu Hause zu Hause"), ("en", "the new york times the new york times"), (None, None),
            ("en", " a b  a b  a b"), ("de", "Über Über über"), ("x", "one")] * 2
    rows.append(("en", "of the people by the people for the people " * 300))
    df = spark.createDataFrame(rows, SCHEMA)
    for least in (2, 3, 6):
        assert found(co.collocations(df, least, 5, 50)) == sorted(brute_force(rows, least, 5, 50))


def test_extra_columns_and_no_rows(spark):
    df = spark.createDataFrame([("en", "a b a b", 1, "x")], SCHEMA + ", f long, phrase string")
    assert found(co.collocations(df, 2)) == [("en", 1, "a b", 2, 2, 2, 4, 2000)]
    assert found(co.collocations(df.limit(0), 2)) == []


@pytest.mark.parametrize("scale,least", [("sf0.001", 5), ("odd", 12), ("sf0.01", co.LEAST)])
def test_whole_tables(spark, scale, least):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    df = spark.read.parquet(f"{root}/{scale}/documents.parquet").select("lang", "text")
    assert found(co.collocations(df, least)) == sorted(brute_force([tuple(r) for r in df.collect()], least, 5, co.TOP))


def test_merged_summaries_keep_every_frequent_number():
    random = np.random.default_rng(5)
    batches = [random.zipf(1.3, 3000).astype(np.uint64) % np.uint64(5000) for _ in range(20)]
    least, merged = 60, (np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), 0)
    capacity = sum(map(len, batches)) // least + 1
    for b in batches:
        merged = co.merge_summaries(merged, (*np.unique(b, return_counts=True), 0), capacity)
        assert len(merged[0]) <= capacity
    ids, counts = np.unique(np.concatenate(batches), return_counts=True)
    kept = dict(zip(merged[0].tolist(), merged[1].tolist()))
    assert 0 < merged[2] < least
    for i, n in zip(ids.tolist(), counts.tolist()):
        assert kept.get(i, 0) <= n <= kept.get(i, 0) + merged[2]
