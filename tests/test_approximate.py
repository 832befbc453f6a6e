"""Approximate jobs stay within their stated error against brute-force answers."""

from __future__ import annotations

import math

from barsmith.plans import jobs, jobs_sql
from landed import duck_views, scale_dir


def test_distinct_symbol_estimates(spark):
    sf_dir = scale_dir("sf0.1")
    got = {r["extract_date"]: (r["rows"], r["symbols_estimate"]) for r in
           jobs.approx_distinct_symbols(spark, sf_dir).collect()}
    exact = duck_views(sf_dir).sql(f"""
        SELECT {jobs_sql.qt.EXTRACT_DATE_SQL} AS d, count(*) AS n, count(DISTINCT ts_code) AS s
        FROM quote_history GROUP BY d""").fetchall()
    assert len(got) == len(exact)
    for d, n, s in exact:
        rows, est = got[d]
        assert rows == n
        assert abs(est - s) <= (2 if s < 40 else 0.05 * s)


def test_return_quantiles_fall_in_the_rank_window(spark):
    sf_dir = scale_dir("sf0.01")
    got = {(r["cycle"], r["trade_date"]): r for r in jobs.approx_return_quantiles(spark, sf_dir).collect()}
    groups = duck_views(sf_dir).sql(f"""
        WITH {jobs_sql.pl.UNIVERSE_CTES}
        SELECT cycle, trade_date, list_sort(list(pct_chg)) AS v FROM ubars
        WHERE pct_chg IS NOT NULL AND pre_close <> 0 GROUP BY cycle, trade_date""").fetchall()
    assert len(groups) == len(got)
    for cycle, day, values in groups:
        row = got[(cycle, day)]
        n = len(values)
        assert row["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = max(1, math.ceil(q * n))
            window = values[max(0, target - 1 - slack): min(n, target + slack)]
            assert row[col] in window, (cycle, day, col, row[col], window)


def test_top_volume_symbols_hold_the_threshold(spark):
    sf_dir = scale_dir("sf0.1")
    got = {r["ts_code"]: r["share_estimate"] for r in jobs.approx_top_volume_symbols(spark, sf_dir).collect()}
    exact = duck_views(sf_dir).sql(f"""
        WITH {jobs_sql.qt.RESOLVED_QUOTES_CTE}, v AS (SELECT ts_code, sum(vol) AS s FROM resolved GROUP BY ts_code)
        SELECT ts_code, s / (SELECT sum(s) FROM v) FROM v""").fetchall()
    for code, share in exact:
        if share is None:
            continue
        if share >= 0.01:
            assert abs(got[code] - share) <= 0.001
        elif code in got:
            assert share >= 0.009
