"""How bars lie in files: buckets that spare the merge a shuffle, curves that spare filters most files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.sources import storage
from barsmith.sources.layout import write_clustered
from barsmith.sources.tables import greatest_value, read_feed
from landed import scale_dir


@pytest.fixture
def stored(spark):
    return read_feed(spark, scale_dir("sf0.001"), "stored_bars")


def updates_of(stored):
    """Some stored keys with new values, NULLs among them, and some new keys."""
    some = stored.filter("pmod(xxhash64(ts_code, trade_date, cycle), 3) = 0")
    changed = some.withColumns({"close": F.lit(1.5), "vol": F.lit(None).cast("double")})
    return changed.union(changed.withColumn("trade_date", F.col("trade_date") + F.expr("interval 100 years").cast("interval year")))


def test_a_filter_on_either_column_opens_few_files(spark):
    """A made-up market of 64 symbols on 512 days in 64 files; one file holds an eighth of both."""
    days = spark.range(64 * 512).select(
        F.format_string("6%05d.SH", (F.col("id") % 64) * 7).alias("ts_code"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), F.floor(F.col("id") / 64).cast("int")).alias("trade_date"))
    path = storage.new_run_dir(spark, "curve")
    write_clustered(days, path, ["ts_code", "trade_date"], 64)
    spans, n = [], 0
    for file in Path(path).glob("*.parquet"):
        rows = pq.read_table(file).to_pylist()
        keys = [(r["ts_code"], r["trade_date"]) for r in rows]
        assert keys == sorted(keys)
        n += len(keys)
        spans.append([(min(x), max(x)) for x in zip(*keys)])
    assert n == 64 * 512 and len(spans) > 50
    for column, value in ((0, "600210.SH"), (1, dt.date(2020, 9, 1))):
        assert sum(s[column][0] <= value <= s[column][1] for s in spans) <= len(spans) / 4


def test_snapshots_with_added_columns_are_read_together(spark):
    root = storage.new_run_dir(spark, "drift")
    storage.write_snapshot(spark.createDataFrame([("a", 1)], "ts_code string, n int"), root, "20200101")
    storage.write_snapshot(spark.createDataFrame([("b", 2, "x")], "ts_code string, n int, area string"), root, "20210101")
    spark.createDataFrame([("c", 3)], "ts_code string, n int").write.parquet(f"{root}/snapshot_date=20220101")
    Path(f"{root}/snapshot_date=20220101/_SUCCESS").unlink()          # as after a job that was stopped
    read = lambda **limits: {(r.ts_code, r.area, str(r.snapshot_date)) for r in storage.scan_snapshots(spark, root, **limits).collect()}
    assert read() == {("a", None, "2020-01-01"), ("b", "x", "2021-01-01")}
    assert read(since="20200601") == {("b", "x", "2021-01-01")}
    assert all("snapshot_date=20200101" in f for f in storage.scan_snapshots(spark, root, until="20201231").inputFiles())
    with pytest.raises(FileNotFoundError):
        read(since="20220101")
    declared = storage.scan_snapshots(spark, root, schemas._fields("ts_code STRING, area STRING"))
    assert declared.count() == 2 and declared.columns[:2] == ["ts_code", "area"]


def test_the_greatest_date_comes_from_the_footers(spark, stored):
    path = f"{scale_dir('sf0.001')}/stored_bars.parquet"
    assert greatest_value(spark, path, "trade_date") == stored.agg(F.max("trade_date")).first()[0]
    empty = storage.new_run_dir(spark, "empty")
    stored.limit(0).write.parquet(empty)
    assert greatest_value(spark, empty, "trade_date") is None
    with pytest.raises(ValueError, match="footers"):
        greatest_value(spark, path, "ts_code")
