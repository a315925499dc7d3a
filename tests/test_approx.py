"""Approximate reports stay within their stated error on the real tables."""

from __future__ import annotations

import os

import duckdb

from txlens.operators.duckdb_sql import TX
from txlens.plans import reports


def test_approx_quantiles_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.hora: r for r in reports.approx_hourly_latency_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW transacciones AS SELECT * FROM read_parquet('{folder}/transacciones.parquet')")
    vals = con.execute(f"""SELECT hour(timestamp_inicio) h, list(tiempo_procesamiento ORDER BY tiempo_procesamiento)
        FROM {TX} WHERE estado IN ('exitosa', 'fallida') AND tiempo_procesamiento IS NOT NULL GROUP BY 1""").fetchall()
    assert len(vals) == len(got)
    for h, xs in vals:
        r = got[h]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (h, q, v)


def test_approx_distinct_users_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = {r.fecha: r for r in reports.approx_daily_active_users(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW transacciones AS SELECT * FROM read_parquet('{folder}/transacciones.parquet')")
    exact = con.execute(f"SELECT CAST(timestamp_inicio AS DATE), count(*), count(DISTINCT user_id) FROM {TX} GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for d, n, u in exact:
        assert got[d].n == n
        assert abs(got[d].usuarios_aprox - u) <= 0.05 * u
