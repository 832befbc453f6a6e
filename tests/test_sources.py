"""Sources and sinks: CSV round trips, snapshots, versioned bar tables, merge statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.sources import storage
from barsmith.sources.bar_table import BarTable
from barsmith.sources.csv import scan_csv, write_csv
from barsmith.sources.jdbc import merge_statement


def test_csv_round_trip_keeps_text_zeros_and_nulls(spark):
    # Made-up company rows with commas, quotes, CR/LF, blanks and a leading zero code.
    rows = [("000001.SZ", ' lead, "quoted"\r\nnext line ', 5, dt.date(2024, 1, 2)),
            ("600002.SH", None, None, None),
            ("300003.SZ", "plain", 7, dt.date(2020, 2, 29))]
    df = spark.createDataFrame(rows, "ts_code string, text string, n bigint, d date")
    path = storage.new_run_dir(spark, "csv_test")
    write_csv(df, path)
    back = scan_csv(spark, path, df.schema, multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_is_written_once(spark):
    root = storage.new_run_dir(spark, "snap_test")
    first = spark.range(3).toDF("x")
    path, wrote = storage.write_snapshot(first, root, "20261231")
    assert wrote
    path2, wrote2 = storage.write_snapshot(spark.range(5).toDF("x"), root, "20261231")
    assert (path2, wrote2) == (path, False)
    assert spark.read.parquet(path).count() == 3
    storage.write_snapshot(spark.range(1).toDF("x"), root, "20261230")
    assert storage.snapshot_dates(spark, root) == ["20261230", "20261231"]
    assert storage.latest_snapshot_path(spark, root) == path


def test_bar_table_versions_and_merge(spark):
    table = BarTable(spark, storage.new_run_dir(spark, "table_test"), name="bars_test")
    table.ensure()
    assert table.read().count() == 0
    bars = spark.createDataFrame(
        [("600001.SH", dt.date(2024, 1, 5), "weekly", 1.0, 2.0, 0.5, 1.5, 0.0, 1.5, 0.0, 10.0, 100.0)],
        schemas.BARS)
    table.merge(bars)
    table.merge(bars.withColumn("close", F.lit(1.6)))
    assert storage.table_versions(spark, table.root) == [0, 1, 2]
    assert [r["close"] for r in table.read().collect()] == [1.6]
    stats = spark.sql("DESCRIBE EXTENDED bars_test ts_code").collect()
    assert any(r[0] == "distinct_count" for r in stats)


def test_merge_statements():
    pg = merge_statement("bars", "bars_staging")
    assert pg.startswith("INSERT INTO bars (ts_code, trade_date, cycle, open")
    assert "ON CONFLICT (ts_code, trade_date, cycle) DO UPDATE SET open = EXCLUDED.open" in pg
    std = merge_statement("bars", "bars_staging", dialect="merge")
    assert "WHEN MATCHED THEN UPDATE SET open = s.open" in std
    assert "WHEN NOT MATCHED THEN INSERT" in std


def test_snapshot_scans(spark):
    from pyspark.sql import types as T
    root = storage.new_run_dir(spark, "scan_test")
    for day, n in (("20261229", 2), ("20261230", 3)):
        storage.write_snapshot(spark.range(n).toDF("x"), root, day)
    schema = T.StructType([T.StructField("x", T.LongType())])
    assert storage.scan_latest_snapshot(spark, root, schema).count() == 3
    both = storage.scan_snapshots(spark, root, schema)
    counts = {r["snapshot_date"]: r["count"] for r in both.groupBy("snapshot_date").count().collect()}
    assert counts == {dt.date(2026, 12, 29): 2, dt.date(2026, 12, 30): 3}
    assert both.filter(F.col("source_file").endswith(".parquet")).count() == 5


def test_small_operators(spark):
    from barsmith.operators import screens
    df = spark.createDataFrame([("600001.SH", "A", None), ("688001.SH", "B", "x"), ("000001.SZ", "*ST", "y"),
                                ("830001.BJ", "C", "z")], "ts_code string, name string, area string")
    assert [r[0] for r in screens.board_filter(df).collect()] == ["600001.SH", "000001.SZ"]
    assert screens.require_columns(df, ["area"]).count() == 3
    assert screens.exclude_flagged_names(df).count() == 3
    tagged = screens.tag_rows(df, cycle="weekly")
    assert {r["cycle"] for r in tagged.collect()} == {"weekly"}
    u = screens.union_batches([df, df.select("ts_code")])
    assert u.count() == 8 and u.filter(F.col("name").isNull()).count() == 4
    assert screens.restrict_to_universe(df, df.filter(F.col("area") == "x")).count() == 1


def test_recommended_settings_scale_with_input():
    from barsmith.plans.tuning import recommended_settings
    small = recommended_settings(10 * 1024 * 1024, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = recommended_settings(100 * 1024 ** 4, total_cores=8000)
    parts = int(big["spark.sql.shuffle.partitions"])
    assert parts % 8000 == 0 and parts * 256 * 1024 * 1024 >= 100 * 1024 ** 4
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_catalog_row_count_after_analyze(spark):
    from barsmith.sources.bar_table import analyze_table, catalog_row_count
    path = storage.new_run_dir(spark, "count_test")
    spark.range(17).toDF("x").write.parquet(path)
    analyze_table(spark, "barsmith_count_test", path, ["x"])
    assert catalog_row_count(spark, "barsmith_count_test") == 17
