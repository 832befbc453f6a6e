"""Command line: run the daily job or any named job on a folder of landed tables.

    spark-submit -m barsmith daily-run --tables /landing/2026-12-31 --work /shared/runs --as-of 2026-12-31
    python -m barsmith job build_bars --tables /landing/2026-12-31 --out /shared/out/bars

``daily-run`` writes its stage snapshots under ``--work`` and skips stages
already done for that date. ``job`` runs one job of ``barsmith.plans.jobs`` and
writes its result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _job_names() -> list[str]:
    from barsmith.plans import jobs
    return sorted(n for n in dir(jobs) if not n.startswith("_") and n != "raw_feeds" and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="master, universe history, bars and the merge for one date")
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per feed")
    run.add_argument("--work", required=True, help="shared folder for the stage snapshots")
    run.add_argument("--as-of", required=True, help="run date, yyyy-MM-dd")
    run.add_argument("--start", default="2010-01-01", help="first day of history, yyyy-MM-dd")
    one = sub.add_parser("job", help="run one named job and write its result as Parquet")
    one.add_argument("name", choices=_job_names())
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--work", help="shared folder where a job that keeps snapshots finds and leaves them")
    for p in (run, one):
        p.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = (SparkSession.builder.appName(f"barsmith {args.command}")
             .config("spark.ui.enabled", str(bool(args.ui)).lower())
             .getOrCreate())
    if args.command == "daily-run":
        from barsmith.plans import jobs, pipelines
        from barsmith.sources.tables import read_feed
        result = pipelines.daily_market_run(spark, jobs.raw_feeds(spark, args.tables),
                                            read_feed(spark, args.tables, "stored_bars"), args.work, args.as_of,
                                            args.start)
        print(f"bar table: {result.bar_table}; stages written: {result.written}")
    else:
        from barsmith.plans import jobs
        kept = {"work": args.work} if args.work else {}
        getattr(jobs, args.name)(spark, args.tables, **kept).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
