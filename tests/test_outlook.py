"""Load, limits, forecasts and failure probabilities on rows made up for the tests, and their quality on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import at, tx, users
from tests.compare import rows_of
from txlens.operators.failures import fit_failures, score_failures
from txlens.operators.limits import daily_limit_breaches
from txlens.operators.load import concurrent_load, forecast_hourly_load
from txlens.plans import outlook
from txlens.plans.common import table
from txlens.schemas import SETTINGS

HOUR = dt.timedelta(hours=1)


def test_load_of_transactions_that_span_hours(spark):
    draw, spans = random.Random(2), []
    for _ in range(150):
        start = at(0) + dt.timedelta(seconds=draw.randrange(5 * 86_400), microseconds=draw.choice((0, 1)))
        spans.append((start.replace(minute=0, second=0, microsecond=0) if draw.random() < .3 else start, draw.choice((1e-6, 60, 600, 3600, 7200, 90_000))))
    spans = [(a, a + dt.timedelta(seconds=s)) for a, s in spans] + [(at(5, day=20), at(5, day=22)), (at(1), at(1)), (at(2), None), (at(3), at(2))]
    done = [(a, b) for a, b in spans if b and b > a]
    want, hour = {}, at(0)
    while hour < max(b for _, b in done):
        held = [(a, b) for a, b in done if a < hour + HOUR and b > hour]
        moments = sorted({max(a, hour) for a, _ in held} | {hour})
        if held:
            peak = max(sum(a <= m < b for a, b in held) for m in moments)
            first = next(m for m in moments if sum(a <= m < b for a, b in held) == peak)
            want[hour] = (peak, first, sum((min(b, hour + HOUR) - max(a, hour)).total_seconds() for a, b in held) / 3600)
        hour += HOUR
    rows = [{"timestamp_inicio": a, "timestamp_completado": b} for a, b in spans]
    got = {r.hora_inicio: r for r in concurrent_load(tx(spark, rows).union(tx(spark, rows))).collect()}
    assert set(got) == set(want)
    for hour, (peak, first, mean) in want.items():
        assert (got[hour].pico, got[hour].instante_pico) == (peak, first) and math.isclose(got[hour].promedio, mean, abs_tol=1e-9)


def test_the_transaction_that_crosses_the_limit(spark):
    draw = random.Random(4)
    rows = [{"user_id": draw.choice((7, 7, 7, 8)), "monto_usd": draw.choice((40, 90, -60)), "estado": draw.choice(("exitosa", "exitosa", "fallida")),
             "timestamp_inicio": at(draw.randrange(24), draw.randrange(3), draw.randrange(2), day=draw.choice((1, 2, 3)))} for _ in range(400)]
    rows += [{"user_id": u, "monto_usd": 5000, "timestamp_inicio": at(1)} for u in (9, 10, 11)]
    people = users(spark, [{"user_id": u, "nivel_verificacion": tier} for u, tier in ((7, "completo"), (8, "basico"), (9, "otro"), (10, "intermedio"))])
    settings = spark.createDataFrame([(k, v, None, None) for k, v in (("limite_diario_completo_usd", " 900.50 "), ("limite_diario_basico_usd", "100"), ("limite_diario_intermedio_usd", "n/a"), ("otra", "1"))], SETTINGS)
    limit, days = {7: 900.5, 8: 100}, defaultdict(list)
    for i, r in enumerate(rows):
        if r["user_id"] in limit and r.get("estado", "exitosa") == "exitosa":
            days[r["user_id"], r["timestamp_inicio"].date()].append((r["timestamp_inicio"], i + 1, r["monto_usd"]))
    want = {}
    for (user, day), done in days.items():
        total, crossing = 0, None
        for _, i, amount in sorted(done):
            total += amount
            crossing = crossing or (i if total > limit[user] else None)
        if total > limit[user]:
            want[user, day] = (total, len(done), crossing)
    facts = tx(spark, rows)
    got = {(r.user_id, r.fecha): (r.total_usd, r.num_transacciones, r.transaccion_cruce) for r in daily_limit_breaches(facts.union(facts), people, settings).collect()}
    assert got == want and len(want) > 3
    second = daily_limit_breaches(facts, people, settings, "2024-07-02", dt.date(2024, 7, 2)).collect()
    assert {(r.user_id, r.fecha) for r in second} == {k for k in want if k[1].day == 2}


def test_forecast_quality_and_independence_of_later_rows(spark, data_dir):
    facts = table(spark, f"{data_dir}/sf0.01", "transacciones")
    got = forecast_hourly_load(facts).collect()
    assert len(got) == 720 and got[0].hora_inicio == dt.datetime(2024, 12, 1)
    past = facts.where("timestamp_inicio < '2024-12-01'").select("transaction_id", "timestamp_inicio").distinct()
    first = past.agg(F.to_date(F.min("timestamp_inicio"))).first()[0]
    mean = {r[0]: r[1] / (dt.date(2024, 12, 1) - first).days for r in past.groupBy(F.hour("timestamp_inicio")).count().collect()}
    seen = [r for r in got if r.real is not None]
    error, plain = (math.sqrt(sum((f(r) - r.real) ** 2 for r in seen) / len(seen)) for f in (lambda r: r.pronostico, lambda r: mean.get(r.hora_inicio.hour, 0)))
    assert error <= 1.05 * plain
    alone = forecast_hourly_load(facts.where("timestamp_inicio < '2024-12-01'")).collect()
    assert [r.pronostico for r in alone] == [r.pronostico for r in got] and all(r.real is None for r in alone)


def test_forecast_follows_weekdays_and_short_tables(spark):
    start = dt.datetime(2024, 7, 1)  # a Monday
    rows = [{"timestamp_inicio": start + dt.timedelta(days=d, hours=9, seconds=i)} for d in range(70) for i in range(20 if d % 7 < 5 else 2)]
    got = {r.hora_inicio: r.pronostico for r in forecast_hourly_load(tx(spark, rows), start + dt.timedelta(days=70), 7).collect()}
    assert got[dt.datetime(2024, 9, 9, 9)] > 15 and got[dt.datetime(2024, 9, 14, 9)] < 5 and got[dt.datetime(2024, 9, 9, 8)] == 0
    part = forecast_hourly_load(tx(spark, rows[:3]), "2024-07-01 09:30:00", 1).collect()
    assert len(part) == 24 and part[0].hora_inicio == at(10) and {r.pronostico for r in part} == {0.0}
    assert len(forecast_hourly_load(tx(spark, []), "2024-07-01", 1).collect()) == 24


@pytest.fixture(scope="module")
def scored(spark, data_dir, tmp_path_factory):
    """Probabilities of the model as stored, and the facts they are for."""
    folder, path = f"{data_dir}/sf0.01", str(tmp_path_factory.mktemp("model") / "model")
    facts, people = table(spark, folder, "transacciones"), table(spark, folder, "usuarios")
    fit_failures(facts, people, "2024-12-01").save(path)
    return folder, path, facts, people, rows_of(outlook.predict_failures(spark, folder, model=path).collect())


def test_failures_are_predicted_as_well_as_by_segment(scored):
    _, _, facts, _, got = scored
    segment = (F.hour("timestamp_inicio") >= 18).cast("int") * 2 + (F.col("monto_usd") > 5000).cast("int")
    rows = facts.select("transaction_id", "timestamp_inicio", "estado", segment.alias("s")).distinct().collect()
    past = [r for r in rows if r.timestamp_inicio < dt.datetime(2024, 12, 1) and r.estado in ("exitosa", "fallida")]
    rate = {s: sum(r.estado == "fallida" for r in past if r.s == s) / sum(r.s == s for r in past) for s in range(4)}
    later = {r.transaction_id: r for r in rows if r.timestamp_inicio >= dt.datetime(2024, 12, 1)}
    assert {r[0] for r in got} == set(later) and all(0 < r[1] < 1 for r in got)
    known = [r for r in got if r[2] is not None]

    def loss(p):
        return -sum(math.log(p(r) if r[2] else 1 - p(r)) for r in known) / len(known)

    assert len(known) > 1000 and loss(lambda r: r[1]) <= 1.02 * loss(lambda r: rate[later[r[0]].s])


def test_what_happens_after_the_start_has_no_influence(spark, scored):
    from pyspark.ml import PipelineModel
    _, path, facts, people, got = scored
    after = ("estado", "timestamp_completado", "tiempo_procesamiento", "motivo_fallo", "fecha_validacion_manual", "hash_blockchain", "confirmaciones_blockchain", "updated_at")
    blank = facts.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in after else f.name for f in facts.schema.fields])
    again = score_failures(PipelineModel.load(path), blank, people, "2024-12-01").collect()
    assert {r[0]: r[1] for r in again} == {r[0]: r[1] for r in got}
    with pytest.raises(ValueError):
        fit_failures(facts, people, "2020-01-01")
