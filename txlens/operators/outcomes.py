"""What became of transactions: after reviews, logged errors, failures and changes."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import FAIL, PEAK, count_where, err_pct, hour_of, instant, is_done, is_fail, is_ok, money, pct, period_of, safe_div
from txlens.operators.load import micros
from txlens.operators.rules import decided
from txlens.sources.tables import one_per_transaction

TS = "timestamp_inicio"
AMT = "monto_usd"
ERROR_LEVELS = ("ERROR", "CRITICAL")


def backtest_auto_validation(tx: DataFrame, users: DataFrame, validations: DataFrame) -> DataFrame:
    """How the automatic rules decide about transactions beside what reviewers
    decided: per decision ('aprobada', or the first broken rule) and recorded
    result of the last manual review, the transactions, their share of the
    decision, their amount and the seconds that reviews took."""
    last = (validations.where("tipo_validacion = 'manual'").groupBy("transaction_id")
            .agg(F.max_by(F.struct("resultado", "tiempo_validacion"), "validacion_id").alias("v")))
    rows = decided(tx, users).join(last, "transaction_id", "left").select(
        F.when(F.col("d.regla").isNull(), F.lit("aprobada")).otherwise(F.concat(F.lit("regla_"), F.col("d.regla"))).alias("decision"),
        F.when(F.col("v").isNull(), F.lit("sin_validacion")).otherwise(F.col("v.resultado")).alias("resultado_registrado"),
        AMT, F.coalesce("v.tiempo_validacion", F.lit(0)).alias("segundos"))
    groups = rows.groupBy("decision", "resultado_registrado").agg(
        F.count(F.lit(1)).alias("num_transacciones"), money(F.sum(AMT)).alias(AMT), F.sum("segundos").cast("long").alias("segundos_revision"))
    share = pct(F.col("num_transacciones"), F.sum("num_transacciones").over(Window.partitionBy("decision")))
    return groups.select("decision", "resultado_registrado", "num_transacciones", share.alias("pct_decision"), AMT, "segundos_revision")


def component_impact(logs: DataFrame, tx: DataFrame) -> DataFrame:
    """Per system component, error rate and latency of the transactions for which
    it logged errors, and of its others.

    Log rows are first reduced to one per component and transaction, so neither
    a chatty component nor an often logged transaction is heavy in the join."""
    failed = F.max(F.upper("nivel").isin(*ERROR_LEVELS))
    seen = logs.where("transaction_id is not null").groupBy("componente", "transaction_id").agg(failed.alias("con_error"))
    rows = seen.join(one_per_transaction(tx, "estado", "tiempo_procesamiento"), "transaction_id")
    return rows.groupBy("componente", "con_error").agg(
        F.count(F.lit(1)).alias("num_transacciones"), count_where(is_fail()).alias("fallidas"), err_pct().alias("tasa_error_pct"),
        F.avg("tiempo_procesamiento").alias("tiempo_promedio_seg"))


def failure_recovery(tx: DataFrame, hours: int = 24) -> DataFrame:
    """Per failure reason, how many failures the user made good within ``hours`` by
    a success with the same operation and asset, the amount lost, and the mean wait.

    Time is cut into blocks of ``hours``.  The next success of a failure lies in
    its own block or is the first of the next one, so even a very active user's
    transactions are compared block by block."""
    block, same = hours * 3_600_000_000, ["user_id", "tipo_operacion", "cripto"]
    rows = one_per_transaction(tx, "estado", *same, TS, AMT, "motivo_fallo", where=is_done()).withColumn("at", micros(TS)).withColumn("bloque", F.floor(F.col("at") / block))
    success = F.when(is_ok(), F.col("at"))
    later = Window.partitionBy(*same, "bloque").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    failures = rows.withColumn("next", F.min(success).over(later)).where(F.col("estado") == FAIL)
    first = rows.where(is_ok()).groupBy(*same, (F.col("bloque") - 1).alias("bloque")).agg(F.min("at").alias("first"))
    wait = F.coalesce("next", "first") - F.col("at")
    done = failures.join(first, [*same, "bloque"], "left").select("motivo_fallo", AMT, F.when(wait <= block, wait).alias("wait"))
    n, made_good = F.count(F.lit(1)), F.count("wait")
    return done.groupBy("motivo_fallo").agg(
        n.alias("num_fallidas"), made_good.alias("num_recuperadas"), pct(made_good, n).alias("tasa_recuperacion_pct"), money(F.sum(AMT)).alias("monto_fallido_usd"),
        money(F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col(AMT))), F.lit(0))).alias("monto_perdido_usd"), (F.avg("wait") / 1e6).alias("espera_promedio_seg"))


def measure_change_effect(tx: DataFrame, change_at: str | dt.datetime = "2024-10-01 00:00:00", days: int = 30) -> DataFrame:
    """What a change at ``change_at`` did to latency and error rate: means of the
    ``days`` before and after, and the difference with the mix of transactions held
    equal, its standard error and the share of transactions it rests on.

    Transactions are compared within segments of start hour, payment method and
    manual review, which are weighted by their transactions after the change.  The
    segments are a small table, so the transactions are read once."""
    at, manual = instant(change_at), "requiere_validacion_manual"
    start, end = (F.timestamp_add("DAY", F.lit(n), at) for n in (-days, days))
    rows = one_per_transaction(tx, "estado", "tiempo_procesamiento", TS, "metodo_pago", manual, where=is_done() & (F.col(TS) >= start) & (F.col(TS) < end))
    figures = {"tiempo_promedio_seg": F.col("tiempo_procesamiento").cast("double"), "tasa_error_pct": F.when(is_fail(), 100.0).otherwise(0.0)}
    measures = [f(F.when(when, x)).alias(f"{name}_{period}_{i}") for i, x in enumerate(figures.values()) for period, when in (("b", F.col(TS) < at), ("a", F.col(TS) >= at))
                for name, f in (("n", F.count), ("sum", F.sum), ("var", F.var_samp))]
    segments = rows.groupBy(hour_of(TS), "metodo_pago", manual).agg(*measures)

    results = []
    for i, name in enumerate(figures):
        n_b, sum_b, var_b, n_a, sum_a, var_a = (F.col(f"{x}_{period}_{i}") for period in "ba" for x in ("n", "sum", "var"))
        compared = (n_b >= 2) & (n_a >= 2)
        weight = F.sum(F.when(compared, n_a))
        effect = F.sum(F.when(compared, n_a * (sum_a / n_a - sum_b / n_b)))
        variance = F.sum(F.when(compared, n_a * n_a * (var_b / n_b + var_a / n_a)))
        results.append(F.struct(
            F.lit(name).alias("metrica"), safe_div(F.sum(sum_b), F.sum(n_b)).alias("antes"), safe_div(F.sum(sum_a), F.sum(n_a)).alias("despues"),
            safe_div(effect, weight).alias("efecto"), safe_div(F.sqrt(variance), weight).alias("error_estandar"),
            F.when(F.sum(n_a) > 0, pct(F.coalesce(weight, F.lit(0)), F.sum(n_a))).alias("cobertura_pct")))
    return segments.agg(F.array(*results).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def latency_attribution(tx: DataFrame) -> DataFrame:
    """Total processing time split over peak hours, manual review and payment
    methods, each net of the others, by least squares; the rest is the base.

    The transactions are reduced to counts and sums per combination of the three,
    a table of a few rows per payment method, which determines the solution."""
    manual, lat = "requiere_validacion_manual", "tiempo_procesamiento"
    rows = one_per_transaction(tx, TS, lat, manual, "metodo_pago", where=is_done() & F.col(lat).isNotNull() & F.col(manual).isNotNull())
    cells = rows.groupBy((period_of(hour_of(TS)) == PEAK).alias("pico"), manual, "metodo_pago").agg(F.count(F.lit(1)).alias("n"), F.sum(lat).alias("suma")).collect()
    methods = sorted({c.metodo_pago for c in cells})
    n = np.array([c.n for c in cells], float)
    applies = np.array([[c.pico, c[manual], *(c.metodo_pago == m for m in methods)] for c in cells], float).reshape(len(cells), 2 + len(methods))
    effects: list[float | None] = [None] * (3 + len(methods))
    # Each transaction has one method, so the methods' effects hold the constant.
    if cells and np.linalg.matrix_rank(applies) == applies.shape[1]:
        root = np.sqrt(n)
        solved = np.linalg.lstsq(applies * root[:, None], np.array([c.suma for c in cells], float) / root, rcond=None)[0]
        base = solved[2:].min()
        effects = [float(x) for x in (base, *solved[:2], *(solved[2:] - base))]
    names = ["base", "hora_pico", "validacion_manual", *(f"metodo_pago: {m}" for m in methods)]
    counts = [int(x) for x in (n.sum(), *(n @ applies))]
    out = [(name, k, e, None if e is None else e * k / 3600) for name, k, e in zip(names, counts, effects)]
    return tx.sparkSession.createDataFrame(out, "factor string, num_transacciones long, efecto_seg double, horas double")


def state_flow(tx: DataFrame, changes: DataFrame) -> DataFrame:
    """How transactions move between states: per pair of states the steps, the
    transactions that took them, their amount (each once), and the median and
    95th percentile of the seconds that the earlier state had lasted.

    The stored state holds from completion or, without one, from the start.
    Changes follow in order of ``cambio_id``; one that keeps the state is no
    step.  Times that are unknown are left out.
    """
    stored = one_per_transaction(tx, "estado", TS, "timestamp_completado", AMT).select(
        "transaction_id", AMT, F.col("estado").alias("_estado"), F.coalesce("timestamp_completado", TS).alias("_desde"))
    changed = changes.select("cambio_id", "transaction_id", "estado", "registrado_en").distinct()
    in_order = Window.partitionBy("transaction_id").orderBy("cambio_id")
    first = F.row_number().over(in_order) == 1
    rows = changed.join(stored, "transaction_id").withColumn("estado_anterior", F.when(first, F.col("_estado")).otherwise(F.lag("estado").over(in_order)))
    steps = rows.where(~F.col("estado_anterior").eqNullSafe(F.col("estado"))).select(
        "estado_anterior", F.col("estado").alias("estado_nuevo"), AMT,
        F.timestamp_diff("MICROSECOND", F.when(first, F.col("_desde")).otherwise(F.lag("registrado_en").over(in_order)), F.col("registrado_en")).alias("micros"),
        (F.row_number().over(Window.partitionBy("transaction_id", "estado_anterior", "estado").orderBy("cambio_id")) == 1).alias("once"))
    seconds = F.col("micros") / 1e6
    return steps.groupBy("estado_anterior", "estado_nuevo").agg(
        F.count(F.lit(1)).alias("num_pasos"),
        F.count_if("once").alias("num_transacciones"),
        F.sum(F.when(F.col("once"), F.col(AMT))).cast("decimal(25,2)").alias(AMT),
        F.percentile(seconds, F.lit(0.5)).alias("mediana_seg"),
        F.percentile(seconds, F.lit(0.95)).alias("p95_seg"))
