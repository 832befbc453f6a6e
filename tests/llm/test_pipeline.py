"""The corpus pipeline on small made-up documents: what each stage drops, cuts and keeps."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as cp
from barsmith.llm.tables import stored
from barsmith.sources.storage import new_run_dir

# Names that the operators use themselves.
SCHEMA = "doc_id long, text string, n_chars long, tie long, found string, node long, n_lines int, component string"


def prose(seed: int, lines: int = 14) -> str:
    chosen = random.Random(seed)
    word = lambda: "".join(chosen.choice(["ba", "lo", "rin", "te", "mus", "ka", "vel", "or", "ish"]) for _ in range(chosen.randint(1, 4)))
    return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(lines))


@pytest.fixture(scope="module")
def tables(spark) -> str:
    root = new_run_dir(spark, "pipeline_test")
    item = " ".join(prose(99).split()[:20])
    texts = {1: prose(1), 2: prose(2), 3: prose(1), 4: None, 5: "", 6: "word " * 400, 7: prose(7) + "\n" + "\n".join(prose(2).split("\n")[:4]),
             8: prose(8).replace("\n", f"\n{item}\n", 1), 9: prose(9)}
    rows = [(d, t, len(t or ""), d, "x", None, 3, "y") for d, t in texts.items()]
    rows.append(rows[-1])                   # one row twice
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, kept = docs.columns, {}
    for name, stage in cp.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == before
        kept[name] = sorted((r.doc_id, r.text) for r in docs.collect())
        assert all(r.n_chars == len(r.text) and r.tie == r.doc_id and r.found == "x" for r in docs.collect())
    assert {d for d, _ in kept["quality rules"]} == {1, 2, 3, 7, 8, 9}
    after = dict(kept["line dedup"])
    assert 3 not in after and after[7] == prose(7)            # a copy loses all its lines, document 7 those of document 2
    final = kept["benchmark decontamination"]
    assert [d for d, _ in final] == [1, 2, 7, 8, 9]           # of the repeated row one is left
    assert [t for d, t in final if d in (1, 2, 9)] == [prose(1), prose(2), prose(9)]
    assert " ".join(prose(99).split()[:20]) not in dict(final)[8]
    packed = cp.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.collect()} == {1, 2, 7, 8, 9}


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in cp.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.count() == 0
