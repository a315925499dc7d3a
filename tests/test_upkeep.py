"""The hourly table ends the same however captured changes come in."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of
from txlens.operators.changes import apply_transaction_updates
from txlens.operators.rollups import hourly_metrics
from txlens.plans import upkeep
from txlens.plans.common import table
from txlens.sources.tables import one_per_transaction


def source(spark, folder: str, path, changes: str) -> str:
    """The tables of ``folder`` with only those changes."""
    table(spark, folder, "transacciones").write.parquet(f"{path}/transacciones.parquet")
    table(spark, folder, "cambios_transaccion").where(changes).write.parquet(f"{path}/cambios_transaccion.parquet")
    return str(path)


def hours(spark, store) -> list[tuple]:
    df = spark.read.parquet(f"{store}/horas")
    return rows_of(df.select(sorted(df.columns)).collect())


def files(store) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{store}/horas/{d}")) for d in os.listdir(f"{store}/horas") if d.startswith("fecha=")}


def test_two_runs_out_of_order_equal_one(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    later = source(spark, folder, tmp_path / "later", "cambio_id % 3 = 1")
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    whole = upkeep.restate_hourly_metrics(spark, folder, once)
    upkeep.restate_hourly_metrics(spark, later, twice)
    upkeep.restate_hourly_metrics(spark, folder, twice)
    assert hours(spark, once) == hours(spark, twice)

    # The same as counting all hours anew.
    tx = table(spark, folder, "transacciones")
    new = apply_transaction_updates(tx, table(spark, folder, "cambios_transaccion")).select("transaction_id", "estado", "tiempo_procesamiento")
    rest = one_per_transaction(tx, *[c for c in tx.columns if c not in new.columns])
    want = hourly_metrics(rest.join(new, "transaction_id"))
    assert not diff(hours(spark, once), rows_of(want.select(sorted(want.columns)).collect()))

    # Nothing new: the same report and the same files.
    before = files(once)
    assert rows_of(upkeep.restate_hourly_metrics(spark, folder, once).collect()) == rows_of(whole.collect())
    assert files(once) == before


def test_only_touched_dates_are_written(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    tx = table(spark, folder, "transacciones").join(table(spark, folder, "cambios_transaccion").select("transaction_id"), "transaction_id").select(
        "transaction_id", F.to_date("timestamp_inicio").cast("string").alias("fecha")).first()
    store = str(tmp_path / "store")
    upkeep.restate_hourly_metrics(spark, source(spark, folder, tmp_path / "none", "false"), store)
    before = files(store)
    report = upkeep.restate_hourly_metrics(spark, source(spark, folder, tmp_path / "one", f"transaction_id = {tx.transaction_id}"), store)
    after = files(store)
    assert {d for d in after if after[d] != before[d]} == {f"fecha={tx.fecha}"}
    assert {str(r.fecha) for r in report.collect()} <= {tx.fecha}


@pytest.mark.parametrize("lost", ["before", "after"])
def test_a_run_that_fails_is_finished_by_the_next(spark, data_dir, tmp_path, monkeypatch, lost):
    folder, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    real = upkeep.replace_dates

    def failing(df, path):
        # Stopped before any date is replaced, or once all are but nothing says so.
        if lost == "after":
            real(df, path)
        raise OSError("executor lost")

    monkeypatch.setattr(upkeep, "replace_dates", failing)
    with pytest.raises(OSError):
        upkeep.restate_hourly_metrics(spark, folder, store)
    monkeypatch.undo()
    report = upkeep.restate_hourly_metrics(spark, folder, store)
    assert rows_of(report.collect()) == rows_of(upkeep.restate_hourly_metrics(spark, folder).collect())
    assert report.count() > 0
