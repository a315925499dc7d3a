"""Recovered failures against a plain search.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.builders import at, tx
from txlens.operators.outcomes import failure_recovery, latency_attribution, measure_change_effect, state_flow


@pytest.mark.parametrize("hours", [1, 24])
def test_first_success_within_the_hours(spark, hours):
    draw = random.Random(hours)
    steps = [dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(hours=hours), dt.timedelta(hours=hours, microseconds=1), dt.timedelta(minutes=7)]
    rows, now = [], at(0)
    for _ in range(300):
        now += draw.choice(steps)
        rows.append({"timestamp_inicio": now, "user_id": draw.choice((7, 8)), "cripto": draw.choice(("BTC", "btc")), "monto_usd": draw.randrange(9),
                     "estado": draw.choice(("fallida", "fallida", "exitosa", "EXITOSA")), "motivo_fallo": draw.choice(("a", None))})
    want = defaultdict(list)
    for f in rows:
        if f["estado"] == "fallida":
            waits = [s["timestamp_inicio"] - f["timestamp_inicio"] for s in rows
                     if s["estado"] == "exitosa" and s["user_id"] == f["user_id"] and s["cripto"] == f["cripto"] and s["timestamp_inicio"] > f["timestamp_inicio"]]
            wait = min(waits, default=None)
            want[f["motivo_fallo"]].append((f["monto_usd"], wait.total_seconds() if wait is not None and wait <= dt.timedelta(hours=hours) else None))
    facts = tx(spark, rows)
    got = {r.motivo_fallo: r for r in failure_recovery(facts.union(facts), hours).collect()}
    assert set(got) == set(want)
    for reason, found in want.items():
        waits = [w for _, w in found if w is not None]
        r = got[reason]
        assert (r.num_fallidas, r.num_recuperadas, r.monto_perdido_usd) == (len(found), len(waits), sum(a for a, w in found if w is None))
        assert r.espera_promedio_seg == pytest.approx(sum(waits) / len(waits))


def test_time_is_split_net_of_the_other_factors(spark):
    draw, rows = random.Random(6), []
    for _ in range(400):
        peak, method = draw.random() < .6, draw.choice(("a", "b", "c"))
        manual = draw.random() < (.8 if peak else .2)
        # Whole effects without noise are found exactly, though the factors go together.
        rows.append({"timestamp_inicio": at(20 if peak else 3), "metodo_pago": method, "requiere_validacion_manual": manual,
                     "tiempo_procesamiento": 10 + 30 * peak - 4 * manual + {"a": 7, "b": 0, "c": 21}[method]})
    facts = tx(spark, [*rows, {"tiempo_procesamiento": None}, {"requiere_validacion_manual": None}, {"estado": "pendiente"}])
    got = {r.factor: r for r in latency_attribution(facts.union(facts)).collect()}
    want = {"base": 10, "hora_pico": 30, "validacion_manual": -4, "metodo_pago: a": 7, "metodo_pago: b": 0, "metodo_pago: c": 21}
    assert {k: r.efecto_seg for k, r in got.items()} == pytest.approx(want, abs=1e-9)
    assert got["base"].num_transacciones == 400 and sum(r.horas for r in got.values()) == pytest.approx(sum(r["tiempo_procesamiento"] for r in rows) / 3600)
    # Without peak hours their effect is unknown, and so is the rest.
    assert {(r.efecto_seg, r.horas) for r in latency_attribution(tx(spark, [{"timestamp_inicio": at(3)}] * 3)).collect()} == {(None, None)}
    assert [(r.factor, r.num_transacciones) for r in latency_attribution(tx(spark, [])).collect()] == [("base", 0), ("hora_pico", 0), ("validacion_manual", 0)]


def test_a_change_without_transactions_around_it(spark):
    got = measure_change_effect(tx(spark, [{"timestamp_inicio": at(3)}]), "2025-06-01").collect()
    assert [tuple(r) for r in got] == [("tiempo_promedio_seg", *[None] * 5), ("tasa_error_pct", *[None] * 5)]


def test_changes_that_keep_a_state_are_no_steps(spark):
    transactions = tx(spark, [{"transaction_id": 1, "estado": "pendiente", "timestamp_inicio": at(0), "timestamp_completado": None, "monto_usd": 10}] * 2)
    changes = spark.createDataFrame(
        [(i, t, state, at(0) + dt.timedelta(seconds=s)) for i, t, state, s in (
            (1, 1, "pendiente", 5), (2, 1, "exitosa", 60), (2, 1, "exitosa", 60), (3, 1, "exitosa", 70), (4, 1, "pendiente", 100), (5, 1, "exitosa", 90), (6, 2, "exitosa", 9))],
        "cambio_id long, transaction_id long, estado string, registrado_en timestamp_ntz")
    found = {tuple(x)[:2]: (x.num_pasos, x.num_transacciones, int(x.monto_usd), x.mediana_seg) for x in state_flow(transactions, changes).collect()}
    assert found == {("pendiente", "exitosa"): (2, 1, 10, 25.0), ("exitosa", "pendiente"): (1, 1, 10, 40.0)}
