"""Change jobs that go on from an earlier run, and instants without a zone."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of
from txlens.operators import analyses
from txlens.operators.quality import _is_json
from txlens.plans import maintenance
from txlens.plans.common import table


@pytest.fixture(scope="module")
def halves(spark, data_dir, tmp_path_factory):
    """A source whose changes are only the first half, and the whole one."""
    whole, half = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("half"))
    for name in ("usuarios", "transacciones", "cambios_transaccion"):
        df = table(spark, whole, name)
        if name == "cambios_transaccion":
            df = df.where(F.col("cambio_id") <= df.approxQuantile("cambio_id", [0.5], 0)[0])
        df.write.parquet(f"{half}/{name}.parquet")
    return half, whole


def test_two_runs_equal_one(spark, halves, tmp_path):
    half, whole = halves
    tx, users = str(tmp_path / "tx"), str(tmp_path / "users")
    maintenance.apply_transaction_updates(spark, half, run=tx)
    maintenance.update_user_stats(spark, half, run=users)
    for again, once in (
        (maintenance.apply_transaction_updates(spark, whole, previous=tx), maintenance.apply_transaction_updates(spark, whole)),
        (maintenance.update_user_stats(spark, whole, previous=users, previous_transactions=tx), maintenance.update_user_stats(spark, whole)),
    ):
        assert not diff(rows_of(again.collect()), rows_of(once.collect()))


@pytest.mark.parametrize("zone", ["UTC", "America/Argentina/Buenos_Aires"])
def test_bounds_do_not_follow_the_planning_machine(spark, data_dir, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        tx = table(spark, f"{data_dir}/sf0.001", "transacciones")
        month = tx.where("timestamp_inicio >= '2024-12-01 00:00:00'").select("transaction_id").distinct().count()
        assert analyses.month_over_month(tx).first()["transacciones"] == month
        as_text, as_time = (analyses.last_hour_metrics(tx, x).collect() for x in ("2024-12-20 10:00:00", dt.datetime(2024, 12, 20, 10)))
        assert as_text == as_time
    finally:
        monkeypatch.undo()
        time.tzset()


def test_json_is_one_whole_value(spark):
    # Texts made up for the test, some deliberately broken.
    texts = {'{"a":1}': True, '{"a":1,"a":2}': True, "[1, 2]": True, "3": True, '{"a":1} x': False, '{"a":1}}': False, '{"a":': False, "": False,
             "1] x": False, '{"a":1}] oops': False, "{'a':1}": False, "1} x": False, '1, "b": 2': False, "1, 2": False, "null": True, '"a\\"]"': True, ' {"a": [1, {"b": null}]} ': True}
    df = spark.createDataFrame([(x,) for x in texts], "t string").select("t", _is_json(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == texts
