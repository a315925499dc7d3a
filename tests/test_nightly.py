"""The nightly refresh, its tables, and what is left when a run fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import at, changes, tx, users
from tests.compare import rows_of
from txlens.operators import analyses
from txlens.operators.rollups import hourly_metrics
from txlens.plans import nightly
from txlens.plans.common import table
from txlens.sources.copies import read_copy


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Transactions, a batch and changes made up for the test."""
    path = str(tmp_path_factory.mktemp("source"))
    stored = [{"transaction_id": 1, "estado": "procesando", "tiempo_procesamiento": None, "timestamp_inicio": at(10)}, {"transaction_id": 2, "estado": "EXITOSA"}]
    batch = [{"transaction_id": 1, "monto_usd": 7}, {"transaction_id": 2}, {"transaction_id": 3}, {"transaction_id": 3}, {"transaction_id": 4, "monto_usd": 1},
             {"transaction_id": 4, "monto_usd": 2}, {"transaction_id": 5, "monto_usd": -1}, {"transaction_id": 5, "timestamp_inicio": at(1, day=2)}]
    for name, df in (("transacciones", tx(spark, stored + stored[:1])), ("transacciones_lote", tx(spark, batch)), ("usuarios", users(spark, [{"user_id": 1}])),
                     ("cambios_transaccion", changes(spark, [{"cambio_id": 1, "transaction_id": 1, "estado": "exitosa", "timestamp_completado": at(10, 0, 30)}]))):
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_table_of_a_run(spark, source, tmp_path):
    root = str(tmp_path / "root")

    def read(name):
        return read_copy(spark, root, name)

    totals = nightly.nightly_refresh(spark, source, root).collect()
    assert [(str(r.fecha), r.num_transacciones, r.nuevas, r.exitosas, r.tiempo_promedio_seg) for r in sorted(totals)] == [("2024-07-01", 3, 2, 3, 50.0), ("2024-07-02", 1, 1, 1, 60.0)]
    assert {r.transaction_id: r.regla for r in read("cuarentena").where("regla is not null").collect()} == {2: "estado_invalido", 4: "filas_distintas", 5: "monto_negativo"}
    resent = {r.transaction_id: r.columnas for r in read("reenvios").collect()}
    assert set(resent) == {1} and {"monto_usd", "estado", "tiempo_procesamiento"} <= set(resent[1])
    assert read("usuarios").first().total_transacciones == 1

    # A run that fails leaves the tables of the one before, and the next one is whole.
    with pytest.MonkeyPatch.context() as m:
        m.setattr(nightly, "hourly_metrics", lambda df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_refresh(spark, source, root)
    assert rows_of(read("informe").drop("copia").collect()) == rows_of(totals)
    assert rows_of(nightly.nightly_refresh(spark, source, root).collect()) == rows_of(totals)
    assert read("informe").first().copia == 2


def test_reports_on_hours_are_the_same_from_the_stored_table(spark, data_dir):
    facts = table(spark, f"{data_dir}/sf0.001", "transacciones")
    hours = hourly_metrics(facts).persist()
    for report in (*nightly.HOURLY_REPORTS, analyses.hourly_cells):
        assert rows_of(report(hours).collect()) == rows_of(report(facts).collect())
    assert hours.agg(F.sum("num_transacciones")).first()[0] == facts.select("transaction_id").distinct().count()
    hours.unpersist()
