"""Streams equal their batch twins, with late files and a restart from the
checkpoint, and never count a row twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import diff, rows_of
from txlens.operators.changes import update_user_stats
from txlens.operators.duckdb_sql import BY_QUERY
from txlens.operators.rollups import hourly_metrics
from txlens.plans import streams
from txlens.schemas import CHANGES, TRANSACTIONS
from txlens.sources.tables import read_table
from txlens.streaming import metrics as M
from txlens.streaming.user_stats import run_user_stats


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _files(table):
    return {d: set(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("fecha=")}


def test_hourly_stream_matches_batch_with_late_files_and_restart(spark, data_dir, scratch):
    tx = read_table(spark, os.path.join(data_dir, "sf0.01"), "transacciones")
    src, out = f"{scratch}/transacciones.parquet", f"{scratch}/out"

    def run():
        stream = spark.readStream.schema(TRANSACTIONS).parquet(f"{src}/*")
        M.keep_current(stream, M.hourly_window_metrics, f"{scratch}/pieces", out, f"{scratch}/ck").awaitTermination()

    # Late file first: rows from the last month arrive before the earlier ones.
    tx.where(F.col("timestamp_inicio") >= "2024-12-01").write.parquet(f"{src}/part=1")
    run()
    first = _files(out)
    tx.where(F.col("timestamp_inicio") < "2024-12-01").write.parquet(f"{src}/part=2")
    run()
    # Only the dates that the new rows belong to are written.
    assert {d: f for d, f in _files(out).items() if d >= "fecha=2024-12-01"} == first
    # Re-delivered copies arrive again in a third file.
    tx.limit(50).write.parquet(f"{src}/part=3")
    run()
    got = spark.read.parquet(out)
    hour = F.timestamp_add("HOUR", F.col("hora"), F.col("fecha").cast("timestamp_ntz")).alias("ventana_inicio")
    columns = [c for c in got.columns if c not in ("fecha", "ventana_inicio")]
    want = hourly_metrics(tx).select(hour, *columns)
    assert not diff(rows_of(got.select("ventana_inicio", *columns).collect()), rows_of(want.collect()))


@pytest.mark.parametrize("lost", ["before", "after"])
def test_a_batch_that_fails_counts_once(spark, data_dir, scratch, monkeypatch, lost):
    folder, real = os.path.join(data_dir, "sf0.001"), M.replace_dates
    args = (M.sliding_hour_metrics, f"{scratch}/pieces", f"{scratch}/out", f"{scratch}/ck", 1)

    def failing(df, path):
        if lost == "after":
            real(df, path)
        raise OSError("executor lost")

    monkeypatch.setattr(M, "replace_dates", failing)
    with pytest.raises(StreamingQueryException):
        M.keep_current(M.stream_table(spark, folder, "transacciones"), *args).awaitTermination()
    monkeypatch.undo()
    M.keep_current(M.stream_table(spark, folder, "transacciones"), *args).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    want = M.sliding_hour_metrics(M.pieces(read_table(spark, folder, "transacciones").dropDuplicates(["transaction_id"])))
    assert not diff(rows_of(got.select(want.columns).collect()), rows_of(want.collect()))


def test_stream_jobs_match_sql(spark, data_dir):
    import duckdb
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("transacciones", "usuarios", "cambios_transaccion"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name in ("stream_hourly_metrics", "stream_last_hour", "stream_user_stats"):
        got = getattr(streams, name)(spark, folder)
        want = con.execute(BY_QUERY[name]).fetchall()
        assert not diff(rows_of(got.collect()), rows_of(want)), name


def test_user_stats_stream_counts_changes_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    users = read_table(spark, folder, "usuarios")
    tx = read_table(spark, folder, "transacciones")
    ch = read_table(spark, folder, "cambios_transaccion")
    src = f"{scratch}/cambios"
    # Out of order: higher change ids first, then the rest, then repeats.
    ch.where("cambio_id % 2 = 1").write.parquet(f"{src}/a")
    args = dict(store_path=f"{scratch}/store", table_path=f"{scratch}/stats", checkpoint=f"{scratch}/ck")
    run_user_stats(spark.readStream.schema(CHANGES).parquet(f"{src}/*"), users, tx, **args).awaitTermination()
    ch.where("cambio_id % 2 = 0").write.parquet(f"{src}/b")
    ch.limit(40).write.parquet(f"{src}/c")
    run_user_stats(spark.readStream.schema(CHANGES).parquet(f"{src}/*"), users, tx, **args).awaitTermination()
    got = spark.read.parquet(f"{scratch}/stats")
    want = update_user_stats(users, tx, ch).drop("updated_at")
    assert not diff(rows_of(got.collect()), rows_of(want.select(*got.columns).collect()))
