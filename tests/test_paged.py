"""Landed pages: where a fetch ends, repeated rows, lost pages, and the directory built from them."""

from __future__ import annotations

import random

import pytest

from barsmith import schemas
from barsmith.operators.feeds import company_directory
from barsmith.sources.paged import collect_pages


def item(**values):
    return tuple(values.get(f.name) for f in schemas.PAGED_ITEM.fields)


def pages(spark, feed: str, batches: dict[str, list[list[dict]]], limit: int = 2, skip: tuple = (), shift: int = 0):
    rows = [(f"{feed}_{b}_{i}", feed, b, limit, i * limit + shift, [item(**x) for x in page])
            for b, own in batches.items() for i, page in enumerate(own) if (b, i) not in skip]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, schemas.FEED_PAGES).repartition(3)


def codes(df):
    return [(r.batch, r.position, r.ts_code) for r in df.orderBy("batch", "position").collect()]


A, B, C, D = ({"ts_code": f"60000{i}.SH"} for i in range(4))


def test_a_fetch_ends_at_its_empty_page(spark):
    df = pages(spark, "company", {"b1": [[A, B], [C], [], [D]], "b0": [[D], []]})
    assert codes(collect_pages(df)) == [("b0", 0, D["ts_code"]), ("b1", 0, A["ts_code"]), ("b1", 1, B["ts_code"]), ("b1", 2, C["ts_code"])]


def test_only_the_row_repeated_from_the_page_before_is_dropped(spark):
    changed = {**B, "city": "Wuhan"}
    df = pages(spark, "company", {"b1": [[A, B], [B, C], [changed, C], [C, C], []]})
    assert [p for _, p, _ in codes(collect_pages(df))] == [0, 1, 3, 4, 5, 7]


def test_nulls_tell_rows_apart(spark):
    df = pages(spark, "company", {"b1": [[{**A, "city": "x"}], [{**A, "manager": "x"}], []]})
    assert collect_pages(df).count() == 2


@pytest.mark.parametrize("skip,shift,message", [((("b1", 1),), 0, "page 2 is missing"), ((("b1", 2),), 0, "no empty page"),
                                                ((), 2, "page 0 is missing"), ((("b1", 0),), 0, "page 0 is missing")])
def test_a_lost_page_fails_the_job(spark, skip, shift, message):
    df = pages(spark, "company", {"b1": [[A, B], [C], []]}, skip=skip, shift=shift)
    with pytest.raises(Exception, match=message):
        collect_pages(df).count()


def test_directory_takes_whole_last_rows(spark):
    company = pages(spark, "company", {"b1": [[{**A, "city": "old", "manager": "m"}], [{**A, "city": None, "chairman": "c"}], []],
                                       "b0": [[{**A, "city": "older"}, {"ts_code": "830001.BJ"}], []]})
    names = pages(spark, "name_changes", {"b1": [[{**A, "name": "late", "ann_date": "20200101"}, {**A, "name": "undated"}], []],
                                          "b0": [[{**A, "name": "tie", "ann_date": "20200101"}, {**B, "name": "b"}], []]})
    got = {r.ts_code: r for r in company_directory(collect_pages(company.union(names))).collect()}
    assert set(got) == {A["ts_code"], B["ts_code"]}
    a = got[A["ts_code"]]
    assert (a.name, a.city, a.chairman, a.manager, a.ipo_date) == ("late", None, "c", None, None)
