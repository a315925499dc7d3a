"""Every report agrees with its independent DuckDB statement on the same
tables (sf0.01 and the small table with nulls, repeats and dirty values)."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import diff, rows_of
from txlens.operators.duckdb_sql import BY_QUERY
from txlens.plans import analyses, exports, maintenance, nightly, outcomes, outlook, reports, streams, upkeep

JOB_MODULES = (analyses, reports, maintenance, streams, exports, nightly, outcomes, outlook, upkeep)
TABLES = ("usuarios", "transacciones", "transacciones_lote", "cambios_transaccion", "validaciones",
          "logs_sistema", "configuracion_sistema")


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param) if request.param != "odd" else os.path.join(
        os.path.dirname(data_dir.rstrip("/")) if not os.path.isdir(os.path.join(data_dir, "odd")) else data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_agrees_with_sql(spark, folder, name):
    got = job(name)(spark, folder)
    con = duck(folder)
    want = con.execute(BY_QUERY[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols, f"columns {got.columns} != {cols}"
    problems = diff(rows_of(got.collect()), rows_of(want))
    assert not problems, "\n".join(problems)
