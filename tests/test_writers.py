"""Writers: quarantine, idempotent re-runs, merged batches, retention,
snapshots and the blocked delete."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from txlens.operators import changes as CH
from txlens.plans import maintenance
from txlens.sources import loaders as L
from txlens.sources.copies import read_copy
from txlens.sources.tables import conform, read_table


def test_ingest_quarantines_and_reruns_idempotently(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = B.tx(spark, [{"transaction_id": 1}, {"transaction_id": 1}, {"transaction_id": 2, "estado": "EXITOSA"},
                     {"transaction_id": 3, "monto_usd": "-1"}, {"transaction_id": 4, "score_fraude": "100.5"},
                     {"transaction_id": 5, "user_id": 42}, {"transaction_id": 6, "score_fraude": None}])
    u = B.users(spark, [{"user_id": 1}])
    for _ in range(2):
        acc = L.ingest_transactions(t, u, f"{out}/t", f"{out}/q")
        assert sorted(r.transaction_id for r in acc.collect()) == [1, 6]
    q = {r.transaction_id: r.regla for r in spark.read.parquet(f"{out}/q").collect()}
    assert q == {2: "estado_invalido", 3: "monto_negativo", 4: "score_fuera_de_rango", 5: "usuario_inexistente"}
    assert "fecha=2024-07-01" in os.listdir(f"{out}/t")


def test_load_users_rejects_and_reports_duplicates(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    u = B.users(spark, [{"user_id": 1, "email": "a@example.com"}, {"user_id": 2, "email": "a@example.com"},
                        {"user_id": 3, "email": "A@example.com"}, {"user_id": 4, "nivel_verificacion": "oro"},
                        {"user_id": 5, "username": "x" * 51}])
    acc = L.load_users(u, f"{out}/u", f"{out}/q", f"{out}/d")
    assert sorted(r.user_id for r in acc.collect()) == [1, 2, 3]
    d = spark.read.parquet(f"{out}/d").collect()
    assert [(r.columna, r.valor, r.filas) for r in d] == [("email", "a@example.com", 2)]


def test_batch_merge_keeps_existing_rows_and_is_idempotent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tx = read_table(spark, folder, "transacciones")
    batch = read_table(spark, folder, "transacciones_lote")
    merged = CH.ingest_transaction_batch(tx, batch).cache()
    ids = tx.select("transaction_id").distinct()
    new_ids = batch.select("transaction_id").distinct().join(ids, "transaction_id", "left_anti")
    assert merged.count() == ids.count() + new_ids.count()
    assert merged.select("transaction_id").distinct().count() == merged.count()
    existing = merged.where(F.col("origen") == "existente").drop("origen")
    assert existing.exceptAll(tx.distinct()).count() == 0
    again = CH.ingest_transaction_batch(merged.drop("origen"), batch)
    assert again.where(F.col("origen") == "lote").count() == 0


def test_retention_keeps_the_boundary_row(spark):
    t = B.tx(spark, [{"timestamp_inicio": dt.datetime(2024, 8, 1)},
                     {"timestamp_inicio": dt.datetime(2024, 7, 31, 23, 59, 59)},
                     {"timestamp_inicio": dt.datetime(2024, 8, 1)}])
    assert CH.apply_retention(t).count() == 2


def test_blocked_delete_reports_all_tables(spark):
    u = B.users(spark, [{"user_id": 1, "estado_cuenta": "cerrada"}, {"user_id": 2}])
    t = B.tx(spark, [{"transaction_id": 10, "user_id": 1}, {"transaction_id": 10, "user_id": 1},
                     {"transaction_id": 11, "user_id": 2}])
    val = spark.createDataFrame([(1, 10), (2, 11)], "validacion_id long, transaction_id long")
    logs = spark.createDataFrame([(1, 10, None), (2, None, 2)], "log_id long, transaction_id long, user_id long")
    rep = {r.tabla: (r.filas, r.bloqueado) for r in CH.cascade_delete_users(u, t, val, logs).collect()}
    assert rep == {"usuarios": (1, True), "transacciones": (2, True), "validaciones": (1, True),
                   "logs_sistema": (1, True)}


def test_analysis_exports_round_trip(spark, data_dir):
    """Every manifest entry marked written exists, and each CSV read back
    holds the same rows as the analysis it names."""
    from tests.compare import rows_of, same
    from txlens.plans import exports
    from txlens.plans.common import transactions
    src = os.path.join(data_dir, "sf0.001")
    manifest = exports.analysis_exports(spark, src).collect()
    assert [r.nombre for r in manifest] == list(exports.STANDARD_ANALYSES)
    tx = transactions(spark, src)
    for r in manifest:
        expected = exports.STANDARD_ANALYSES[r.nombre](tx)
        if not r.exportado:
            assert expected.isEmpty()
            continue
        back = (spark.read.option("header", True).schema(expected.schema)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(r.archivo))
        assert same(rows_of(back.collect()), rows_of(expected.collect())), r.nombre


def test_dashboard_files_hold_their_reports(spark, data_dir):
    from tests.compare import rows_of, same
    from txlens.operators import bottlenecks
    from txlens.plans import exports
    from txlens.plans.common import transactions
    src = os.path.join(data_dir, "sf0.001")
    files = {r.nombre: r.archivo for r in exports.executive_dashboard(spark, src).collect() if r.exportado}
    expected = bottlenecks.bottleneck_report(transactions(spark, src))
    back = spark.read.option("header", True).schema(expected.schema).csv(files["reporte cuellos botella"])
    assert same(rows_of(back.collect()), rows_of(expected.collect()))


def test_a_snapshot_that_fails_leaves_the_former_one(spark, data_dir, tmp_path, monkeypatch):
    small, root, real = os.path.join(data_dir, "sf0.001"), str(tmp_path / "root"), maintenance.write_parquet
    rows = {r.tabla: r.filas for r in maintenance.snapshot_tables(spark, small, root).collect()}

    def failing(df, path, *args, **kwargs):
        if "metricas" in path:
            raise OSError("executor lost")
        real(df, path, *args, **kwargs)

    other = tmp_path / "other"
    for name in ("usuarios", "transacciones"):
        read_table(spark, small, name).limit(5).write.parquet(f"{other}/{name}.parquet")
    for fails in (True, True, False):
        with monkeypatch.context() as m:
            if fails:
                m.setattr(maintenance, "write_parquet", failing)
                with pytest.raises(OSError):
                    maintenance.snapshot_tables(spark, str(other), root)
            else:
                rows = {r.tabla: r.filas for r in maintenance.snapshot_tables(spark, str(other), root).collect()}
                assert rows["usuarios"] == 5
        assert {name: read_copy(spark, root, name).count() for name in rows} == rows


def test_a_delete_that_nothing_blocks_writes_what_is_left(spark, tmp_path):
    source, run = tmp_path / "source", str(tmp_path / "run")
    B.users(spark, [{"user_id": 1, "estado_cuenta": "cerrada"}, {"user_id": 2}]).write.parquet(f"{source}/usuarios.parquet")
    facts = B.tx(spark, [{"transaction_id": i, "user_id": u} for i, u in ((1, 1), (1, 1), (2, 2), (3, 1), (4, 9))])
    facts.write.parquet(f"{source}/transacciones.parquet")
    checks = spark.createDataFrame([(i, t) for i, t in ((1, 1), (2, 2), (3, 3), (4, None))], "validacion_id long, transaction_id long")
    conform(checks, "validaciones", "2025-01-01").write.parquet(f"{source}/validaciones.parquet")
    log = conform(spark.createDataFrame([(1, 2, 2), (2, None, None)], "log_id long, transaction_id long, user_id long"), "logs_sistema", "2025-01-01")
    log.write.parquet(f"{source}/logs_sistema.parquet")
    report = {r.tabla: (r.filas, r.bloqueado) for r in maintenance.cascade_delete_users(spark, str(source), run).collect()}
    assert report == {"usuarios": (1, False), "transacciones": (3, False), "validaciones": (2, False), "logs_sistema": (0, False)}
    left = {name: sorted(r[0] for r in spark.read.parquet(f"{run}/{name}").select(key).collect())
            for name, key in (("usuarios", "user_id"), ("transacciones", "transaction_id"), ("validaciones", "validacion_id"))}
    assert left == {"usuarios": [2], "transacciones": [2, 4], "validaciones": [2, 4]}
