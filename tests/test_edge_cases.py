"""Hand-written edge cases: thresholds, ties, NULLs, empty groups and
rule order, on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

from tests import builders as B
from txlens.operators import analyses as A
from txlens.operators import bottlenecks as BN
from txlens.operators import changes as CH
from txlens.operators import distributions as D
from txlens.operators import enrich as EN
from txlens.operators import projections as P
from txlens.operators import quality as Q
from txlens.operators import rollups as R
from txlens.operators import rules as RL


def test_peak_period_edges(spark):
    t = B.tx(spark, [{"timestamp_inicio": B.at(17, 59, 59)}, {"timestamp_inicio": B.at(18)},
                     {"timestamp_inicio": B.at(23, 59, 59)}, {"timestamp_inicio": B.at(0)}])
    got = [r.periodo for r in EN.with_time_features(t).orderBy("transaction_id").collect()]
    assert got == ["Hora Normal", "Hora Pico", "Hora Pico", "Hora Normal"]


def test_weekday_numbering_and_week_start(spark):
    sunday = dt.datetime(2024, 7, 7, 12, 0)
    t = B.tx(spark, [{"timestamp_inicio": sunday}])
    assert EN.with_time_features(t).first().dia_semana == 6
    row = A.errors_by_weekday(t).first()
    assert (row.dia_numero, row.dia_semana) == (0, "Sunday   ")
    assert A.weekly_trend(t).first().semana == dt.date(2024, 7, 1)


def test_amount_band_edges(spark):
    amounts = ["0", "100", "1000", "5000", "50000.01"]
    t = B.tx(spark, [{"monto_usd": a} for a in amounts])
    rows = EN.with_amount_band(t).orderBy("transaction_id").collect()
    assert [r.banda_izq for r in rows] == ["Bajo (<$100)", "Medio ($100-$1000)", "Alto ($1000-$5000)",
                                          "Muy Alto (>$5000)", "Muy Alto (>$5000)"]
    assert [r.banda_der for r in rows] == [None, "Bajo (<$100)", "Medio ($100-$1K)", "Alto ($1K-$5K)", None]


def test_strict_thresholds(spark):
    t = B.tx(spark, [{"tiempo_procesamiento": 300}, {"tiempo_procesamiento": 301}])
    assert [r.transaction_id for r in A.slow_transactions(t).collect()] == [2]
    f = B.tx(spark, [{"monto_usd": "5000", "score_fraude": "75"},
                     {"monto_usd": "5000.01", "score_fraude": "75.01"},
                     {"score_fraude": None}])
    rows = EN.with_risk_flags(f).orderBy("transaction_id").collect()
    assert [(r.manual, r.flagged) for r in rows] == [(False, False), (True, True), (False, None)]


def test_percentiles_interpolate_and_skip_nulls(spark):
    t = B.tx(spark, [{"tiempo_procesamiento": v} for v in (10, 20, 30, 40, None)])
    row = A.latency_by_hour(t).first()
    assert (row.num_transacciones, row.tiempo_mediano, row.tiempo_p95) == (5, 25.0, 38.5)


def test_error_rate_denominators(spark):
    t = B.tx(spark, [{"estado": s} for s in ("pendiente", "procesando", "exitosa", "fallida", "cancelada")])
    assert A.latency_by_hour(t).first().tasa_error_pct == 50.0
    assert D.hourly_dashboard(t).first().tasa_error_pct == 20.0


def test_mean_of_hourly_means(spark):
    t = B.tx(spark, [{"timestamp_inicio": B.at(9), "tiempo_procesamiento": 100}]
             + [{"timestamp_inicio": B.at(10), "tiempo_procesamiento": 20}] * 3)
    assert R.daily_from_hourly(t).first().tiempo_promedio == 60.0
    assert R.daily_trend(t).first().tiempo_promedio == 40.0


def test_copies_count_once(spark):
    t = B.tx(spark, [{"transaction_id": 7}, {"transaction_id": 7}, {"transaction_id": 8}])
    assert A.overview(t).first().total_transacciones == 2
    assert D.activity_heatmap(t).groupBy().sum("num_transacciones").first()[0] == 2


def _manual(spark, tier, amount, score, method):
    t = B.tx(spark, [{"requiere_validacion_manual": True, "monto_usd": amount, "score_fraude": score,
                      "metodo_pago": method}])
    u = B.users(spark, [{"user_id": 1, "nivel_verificacion": tier}])
    return RL.auto_validate(t, u).first()


def test_rule_edges_approve(spark):
    for score in ("30", None):
        r = _manual(spark, "intermedio", "10000", score, "transferencia")
        assert (r.resultado, r.regla, r.tiempo) == ("aprobada", None, 5)


def test_rule_order_first_failure_wins(spark):
    r = _manual(spark, "basico", "20000", "90", "tarjeta")
    assert (r.resultado, r.regla, r.tiempo) == ("revision_manual", 0, 300)
    assert "basico" in r.motivo
    r = _manual(spark, None, "10", "1", "transferencia")
    assert r.regla == 0


def test_priorities(spark):
    cases = [("50", "completo", "alta_prioridad"), ("99.99", "basico", "baja_prioridad"),
             ("100", "basico", "normal"), ("5000", "intermedio", "normal")]
    t = B.tx(spark, [{"user_id": i + 1, "monto_usd": a} for i, (a, _, _) in enumerate(cases)])
    u = B.users(spark, [{"user_id": i + 1, "nivel_verificacion": tier} for i, (_, tier, _) in enumerate(cases)])
    got = {r.transaction_id: r.prioridad for r in RL.assign_priority(t, u).collect()}
    assert got == {i + 1: want for i, (_, _, want) in enumerate(cases)}


def test_priority_workload_always_three_rows(spark):
    t = B.tx(spark, [{"timestamp_inicio": B.at(19), "monto_usd": "6000"}])
    u = B.users(spark, [{"user_id": 1}])
    rows = {r.prioridad: r for r in RL.priority_workload(t, u).collect()}
    assert set(rows) == {"alta_prioridad", "normal", "baja_prioridad"}
    assert rows["alta_prioridad"].segundos == 30 and rows["normal"].num_transacciones == 0
    assert rows["normal"].total_segundos == 30


def test_nothing_to_validate_uses_fallback_reduction(spark):
    t = B.tx(spark, [{"requiere_validacion_manual": False}])
    u = B.users(spark, [{"user_id": 1}])
    rows = {r.metrica: r for r in P.automation_impact(t, u).collect()}
    assert abs(rows["reduccion_tiempo_pct"].despues - 22.0) < 1e-9


def test_empty_groups_give_null_ratios(spark):
    u = B.users(spark, [{"user_id": 1, "pais": "Chile"}, {"user_id": 2, "pais": "Argentina"}])
    t = B.tx(spark, [{"user_id": 2, "timestamp_inicio": dt.datetime(2024, 12, 3, 10)}])
    chile = [r for r in A.by_country(u, t).collect() if r.pais == "Chile"][0]
    assert (chile.num_usuarios, chile.num_transacciones, chile.tasa_error_pct) == (1, 0, None)
    mom = A.month_over_month(t, "2024-12-15 00:00:00").first()
    assert mom.transacciones == 1 and mom.cambio_transacciones_pct is None
    peak = BN.peak_hour_cost(t).first()
    assert peak.horas_perdidas is None and peak.transacciones_pico == 0


def test_completion_sets_latency_once(spark):
    start = dt.datetime(2024, 7, 1, 10, 0, 0)
    t = B.tx(spark, [{"timestamp_inicio": start, "estado": "pendiente", "tiempo_procesamiento": None}])
    c = B.changes(spark, [
        {"cambio_id": 1, "transaction_id": 1, "estado": "exitosa",
         "timestamp_completado": start + dt.timedelta(seconds=1.6)},
        {"cambio_id": 2, "transaction_id": 1, "estado": "exitosa",
         "timestamp_completado": start + dt.timedelta(seconds=9)},
    ])
    first = CH.apply_transaction_updates(t, c.where("cambio_id = 1")).first()
    assert first.tiempo_procesamiento == 2
    both = CH.apply_transaction_updates(t, c).first()
    assert both.tiempo_procesamiento == 2
    assert both.timestamp_completado == start + dt.timedelta(seconds=9)


def test_reentry_into_success_counts_each_time(spark):
    t = B.tx(spark, [{"estado": "pendiente", "monto_usd": "10"}])
    u = B.users(spark, [{"user_id": 1, "total_transacciones": None, "volumen_total_usd": None}])
    states = ["exitosa", "exitosa", "fallida", "exitosa"]
    c = B.changes(spark, [{"cambio_id": i + 1, "transaction_id": 1, "estado": s,
                           "timestamp_completado": dt.datetime(2024, 7, 2, i)} for i, s in enumerate(states)]
                  + [{"cambio_id": 2, "transaction_id": 1, "estado": "exitosa",
                      "timestamp_completado": dt.datetime(2024, 7, 2, 1)}])
    row = CH.update_user_stats(u, t, c).first()
    assert row.total_transacciones == 2
    assert float(row.volumen_total_usd) == 20.0
    assert row.fecha_ultima_transaccion == dt.datetime(2024, 7, 2, 3)


def test_dirty_rows_each_break_one_rule(spark):
    t = B.tx(spark, [{"transaction_id": 1}, {"transaction_id": 1}, {"transaction_id": 2, "user_id": 99},
                     {"transaction_id": 3, "estado": "desconocido"},
                     {"transaction_id": 4, "monto_usd": "-5"}])
    u = B.users(spark, [{"user_id": 1}])
    logs = spark.createDataFrame(
        [(1, None, "INFO", "api", "ok", None, None, '{"a": 1', None, None)],  # truncated JSON, made up
        "log_id long, timestamp timestamp_ntz, nivel string, componente string, mensaje string, "
        "transaction_id long, user_id long, detalles_json string, stack_trace string, created_at timestamp_ntz")
    cons = {(r.tabla, r.regla): r.violaciones for r in
            Q.check_constraints({"transacciones": t, "logs_sistema": logs}).collect()}
    assert cons[("transacciones", "enum:estado")] == 1
    assert cons[("logs_sistema", "json:detalles_json")] == 1
    uniq = Q.check_unique({"transacciones": t}).collect()
    assert [(r.valor, r.filas) for r in uniq] == [("1", 2)]
    fk = {r.regla: r.filas_huerfanas for r in Q.check_foreign_keys(
        {"transacciones": t, "usuarios": u, "validaciones": t.limit(0).selectExpr("transaction_id"),
         "logs_sistema": logs}).collect()}
    assert fk["transacciones.user_id"] == 1
    assert Q.check_invariants(t).first().monto_negativo == 1


def test_conform_fills_omitted_columns_and_keeps_explicit_nulls(spark):
    from decimal import Decimal
    from txlens.sources.tables import conform
    # Made-up insert rows: one omits the fee, one states it as NULL; the
    # amount arrives as text and the id as a 32-bit int.
    rows = spark.createDataFrame(
        [(1, 5, "100.50", None), (2, 5, "7", None)],
        "transaction_id int, user_id int, monto_usd string, estado string")
    omitted = conform(rows.drop("estado"), "transacciones", "2024-08-01 12:00:00").orderBy("transaction_id")
    r = omitted.first()
    assert omitted.columns[:3] == ["transaction_id", "user_id", "tipo_operacion"]
    assert dict(omitted.dtypes)["transaction_id"] == "bigint"
    assert r.monto_usd == Decimal("100.50") and r.comision_usd == Decimal("0.00")
    assert r.estado == "pendiente" and r.flagged_fraude is False and r.confirmaciones_blockchain == 0
    assert r.created_at == dt.datetime(2024, 8, 1, 12) and r.timestamp_inicio == dt.datetime(2024, 8, 1, 12)
    assert r.cripto is None and r.timestamp_completado is None
    explicit = conform(rows, "transacciones", "2024-08-01 12:00:00")
    assert explicit.where("estado IS NULL").count() == 2


def test_clean_table_reader_leaves_declared_schema_alone(spark, tmp_path):
    from txlens.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
    from txlens.sources.tables import read_clean_transactions
    before = list(TRANSACTIONS.fieldNames())
    spark.createDataFrame([], TRANSACTIONS).write.parquet(str(tmp_path / "t"))
    read_clean_transactions(spark, str(tmp_path / "t"))
    read_clean_transactions(spark, str(tmp_path / "t"))
    assert TRANSACTIONS.fieldNames() == before == TRANSACTION_COLUMNS


def test_retention_cohorts_count_each_user_once_per_month(spark):
    u = B.users(spark, [
        {"user_id": 1, "fecha_registro": dt.datetime(2024, 6, 30, 23, 59)},
        {"user_id": 1, "fecha_registro": dt.datetime(2024, 7, 2)},  # repeated key: earliest stamp wins
        {"user_id": 2, "fecha_registro": dt.datetime(2024, 6, 1)},
        {"user_id": 3, "fecha_registro": dt.datetime(2024, 8, 15)},
    ])
    t = B.tx(spark, [
        {"transaction_id": 10, "user_id": 1, "timestamp_inicio": dt.datetime(2024, 7, 1)},
        {"transaction_id": 10, "user_id": 1, "timestamp_inicio": dt.datetime(2024, 7, 1)},  # copy
        {"transaction_id": 11, "user_id": 1, "timestamp_inicio": dt.datetime(2024, 7, 31, 23, 59)},
        {"transaction_id": 12, "user_id": 2, "timestamp_inicio": dt.datetime(2024, 8, 1)},
        {"transaction_id": 13, "user_id": 3, "timestamp_inicio": dt.datetime(2024, 7, 20)},
        {"transaction_id": 14, "user_id": 99, "timestamp_inicio": dt.datetime(2024, 7, 5)},  # unknown user
    ])
    got = [tuple(r) for r in A.user_retention_cohorts(t, u).collect()]
    june, july, aug = dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(2024, 8, 1)
    assert got == [
        (june, 2, july, 1, 1, 50.0),
        (june, 2, aug, 2, 1, 50.0),
        (aug, 1, july, -1, 1, 100.0),
    ]


def test_settlement_lag_means_and_maxima(spark):
    start = dt.datetime(2024, 7, 1, 10)
    t = B.tx(spark, [
        {"transaction_id": 1, "network": "Bitcoin", "requiere_validacion_manual": True,
         "fecha_validacion_manual": start + dt.timedelta(seconds=10),
         "timestamp_completado": start + dt.timedelta(seconds=20)},
        {"transaction_id": 1, "network": "Bitcoin", "requiere_validacion_manual": True,
         "fecha_validacion_manual": start + dt.timedelta(seconds=10),
         "timestamp_completado": start + dt.timedelta(seconds=20)},  # copy
        {"transaction_id": 2, "network": "Bitcoin", "requiere_validacion_manual": False,
         "fecha_validacion_manual": None,
         "timestamp_completado": start + dt.timedelta(seconds=5, microseconds=5000)},
        {"transaction_id": 3, "network": None, "timestamp_completado": None},
    ])
    got = {r.network: r for r in A.settlement_lag(t).collect()}
    btc = got["Bitcoin"]
    assert (btc.num_transacciones, btc.con_validacion_manual, btc.validadas, btc.completadas) == (2, 1, 1, 2)
    assert btc.espera_validacion_promedio_seg == 10.0 and btc.espera_validacion_max_seg == 10.0
    assert btc.tiempo_completado_promedio_seg == 12.5 and btc.tiempo_completado_max_seg == 20.0
    none = got[None]
    assert none.completadas == 0 and none.tiempo_completado_promedio_seg is None
