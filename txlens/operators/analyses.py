"""The standard analyses of the transactions table.

Each function takes the raw tables as DataFrames and returns one small result
DataFrame.  Rows equal in ``transaction_id`` are copies, so every analysis
first keeps each transaction once (:func:`one_per_transaction`), after its
own filter and projection, and then runs a single grouped aggregate.  Shares
of a total use a window over the already aggregated rows, never over fact
rows.

Measures marked "2dp" are rounded to two decimals half away from zero.  Mean
latencies and amounts are rounded exactly from their sums and counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import (
    count_where, err_pct, exact_mean_rounded, exact_round_ratio, hour_of, instant,
    is_done, is_fail, is_ok, money, ok_volume, period_of, round_half_away,
    safe_div,
)
from txlens.sources.tables import one_per_transaction

LAT = "tiempo_procesamiento"
AMT = "monto_usd"
TS = "timestamp_inicio"


def _mean2(c: str | Column, scale: int = 0) -> Column:
    return exact_mean_rounded(c, 2, scale)


def _ok_lat() -> Column:
    return F.when(is_ok(), F.col(LAT))


def _ok_amt() -> Column:
    return F.when(is_ok(), F.col(AMT))


def _p(c: str | Column, q: float) -> Column:
    """Exact percentile with linear interpolation, rounded 2dp."""
    return round_half_away(F.percentile(c, q), 2)


def _share_of_total(n: str = "n") -> Column:
    return F.col(n) * 100.0 / F.sum(n).over(Window.partitionBy())


# --------------------------------------------------------------- overview

def overview(tx: DataFrame, since: str | dt.datetime = "2024-07-01 00:00:00") -> DataFrame:
    """One row over transactions since ``since``: counts, users, error rate,
    successful volume, ticket and successful latency."""
    rows = one_per_transaction(tx, "user_id", "estado", AMT, LAT,
                               where=F.col(TS) >= instant(since))
    n = F.count(F.lit(1))
    return rows.agg(
        n.alias("total_transacciones"),
        F.countDistinct("user_id").alias("usuarios_unicos"),
        count_where(is_ok()).alias("exitosas"),
        count_where(is_fail()).alias("fallidas"),
        exact_round_ratio(count_where(is_fail()) * 100, n).alias("tasa_error_pct"),
        ok_volume().alias("volumen_exitoso_usd"),
        _mean2(_ok_amt(), 2).alias("ticket_promedio_usd"),
        _mean2(_ok_lat()).alias("tiempo_promedio_seg"),
    )


# ------------------------------------------------------------------ users

def users_by_tier(users: DataFrame) -> DataFrame:
    """Users per verification tier: share, active accounts and the mean of
    the stored activity counters (read as stored)."""
    g = users.groupBy("nivel_verificacion").agg(
        F.count(F.lit(1)).alias("num_usuarios"),
        count_where(F.col("estado_cuenta") == "activa").alias("activos"),
        _mean2("total_transacciones").alias("transacciones_promedio"),
        _mean2("volumen_total_usd", 2).alias("volumen_promedio_usd"),
    )
    return g.select(
        "nivel_verificacion", "num_usuarios",
        round_half_away(_share_of_total("num_usuarios"), 2).alias("porcentaje"),
        "activos", "transacciones_promedio", "volumen_promedio_usd",
    ).orderBy(F.desc("num_usuarios"), "nivel_verificacion")


def top_active_users(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active users with the highest stored transaction counts."""
    return (users
            .where((F.col("estado_cuenta") == "activa") & F.col("total_transacciones").isNotNull())
            .select("user_id", "username", "pais", "nivel_verificacion",
                    "total_transacciones",
                    F.round("volumen_total_usd", 2).cast("decimal(15,2)").alias("volumen_total_usd"),
                    "fecha_ultima_transaccion")
            .orderBy(F.desc("total_transacciones"), "user_id")
            .limit(k))


# ---------------------------------------------------------------- latency

def latency_by_hour(tx: DataFrame) -> DataFrame:
    """Finished transactions per hour of day: mean, median, p95 and max
    latency and the error rate."""
    rows = one_per_transaction(tx, TS, "estado", LAT, where=is_done())
    return (rows.groupBy(hour_of(TS).alias("hora")).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        _mean2(LAT).alias("tiempo_promedio"),
        _p(LAT, 0.5).alias("tiempo_mediano"),
        _p(LAT, 0.95).alias("tiempo_p95"),
        F.max(LAT).alias("tiempo_maximo"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy("hora"))


def slow_transactions(tx: DataFrame, over: int = 300, k: int = 100) -> DataFrame:
    """The ``k`` slowest transactions with latency above ``over`` seconds."""
    cols = ["user_id", "tipo_operacion", "cripto", AMT, LAT, TS, "estado",
            "motivo_fallo", "requiere_validacion_manual"]
    rows = one_per_transaction(tx, *cols, where=F.col(LAT) > over)
    return rows.orderBy(F.desc(LAT), "transaction_id").limit(k)


def peak_vs_normal(tx: DataFrame) -> DataFrame:
    """Finished transactions in peak (18-23h) against normal hours."""
    rows = one_per_transaction(tx, TS, "estado", LAT, where=is_done())
    return (rows.groupBy(period_of(hour_of(TS)).alias("periodo")).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        _mean2(LAT).alias("tiempo_promedio"),
        _p(LAT, 0.95).alias("tiempo_p95"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy("periodo"))


# ------------------------------------------------------- operations, assets

def by_operation(tx: DataFrame) -> DataFrame:
    """Volume, ticket, latency and errors per operation type."""
    rows = one_per_transaction(tx, "tipo_operacion", "estado", AMT, LAT)
    g = rows.groupBy("tipo_operacion").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        ok_volume().alias("volumen_usd"),
        _mean2(_ok_amt(), 2).alias("ticket_promedio"),
        _mean2(_ok_lat()).alias("tiempo_promedio"),
        err_pct().alias("tasa_error_pct"),
    )
    return g.select(
        "tipo_operacion", "num_transacciones",
        round_half_away(_share_of_total("num_transacciones"), 2).alias("porcentaje"),
        "volumen_usd", "ticket_promedio", "tiempo_promedio", "tasa_error_pct",
    ).orderBy(F.desc("num_transacciones"), "tipo_operacion")


def swap_pairs(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent swap pairs (asset, target asset)."""
    rows = one_per_transaction(tx, "cripto", "cripto_destino", "estado", AMT, LAT,
                               where=F.col("tipo_operacion") == "swap")
    return (rows.groupBy("cripto", "cripto_destino").agg(
        F.count(F.lit(1)).alias("num_swaps"),
        _mean2(AMT, 2).alias("monto_promedio"),
        _mean2(LAT).alias("tiempo_promedio"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy(F.desc("num_swaps"), F.asc_nulls_last("cripto"),
              F.asc_nulls_last("cripto_destino"))
        .limit(k))


def by_asset(tx: DataFrame) -> DataFrame:
    """Per asset: volume, ticket, latency and p95 of successful rows, and
    the error rate of all rows."""
    rows = one_per_transaction(tx, "cripto", "estado", AMT, LAT)
    return (rows.groupBy("cripto").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        ok_volume().alias("volumen_usd"),
        _mean2(_ok_amt(), 2).alias("ticket_promedio"),
        _mean2(_ok_lat()).alias("tiempo_promedio"),
        _p(_ok_lat(), 0.95).alias("tiempo_p95"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy(F.desc("volumen_usd"), "cripto"))


def compare_assets(tx: DataFrame, assets: tuple[str, ...] = ("BTC", "ETH"),
                   slow: int = 120) -> DataFrame:
    """Finished transactions of the chosen assets: latency, slow count, errors."""
    rows = one_per_transaction(tx, "cripto", "estado", LAT,
                               where=F.col("cripto").isin(*assets) & is_done())
    return (rows.groupBy("cripto").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        _mean2(LAT).alias("tiempo_promedio"),
        count_where(F.col(LAT) > slow).alias("lentas"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy("cripto"))


# --------------------------------------------------------- payment methods

def by_payment_method(tx: DataFrame) -> DataFrame:
    """Latency (all states), p95, errors and successful volume per method."""
    rows = one_per_transaction(tx, "metodo_pago", "estado", AMT, LAT)
    return (rows.groupBy("metodo_pago").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        _mean2(LAT).alias("tiempo_promedio"),
        _p(LAT, 0.95).alias("tiempo_p95"),
        err_pct().alias("tasa_error_pct"),
        ok_volume().alias("volumen_usd"),
    ).orderBy(F.desc("num_transacciones"), "metodo_pago"))


def payment_failures(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (method, failure reason) pairs of failed rows."""
    rows = one_per_transaction(tx, "metodo_pago", "motivo_fallo", where=is_fail())
    return (rows.groupBy("metodo_pago", "motivo_fallo")
            .agg(F.count(F.lit(1)).alias("num_fallos"))
            .orderBy(F.desc("num_fallos"), F.asc_nulls_last("metodo_pago"),
                     F.asc_nulls_last("motivo_fallo"))
            .limit(k))


# ---------------------------------------------------------------- failures

def failure_reasons(tx: DataFrame) -> DataFrame:
    """Failed rows per reason (NULL is its own reason): count, share, mean amount."""
    rows = one_per_transaction(tx, "motivo_fallo", AMT, where=is_fail())
    g = rows.groupBy("motivo_fallo").agg(
        F.count(F.lit(1)).alias("num_fallos"),
        _mean2(AMT, 2).alias("monto_promedio_usd"),
    )
    return g.select(
        "motivo_fallo", "num_fallos",
        round_half_away(_share_of_total("num_fallos"), 2).alias("porcentaje"),
        "monto_promedio_usd",
    ).orderBy(F.desc("num_fallos"), F.asc_nulls_last("motivo_fallo"))


def errors_by_weekday(tx: DataFrame) -> DataFrame:
    """Transactions, failures and error rate per weekday (Sunday = 0), with
    the English day name padded to nine characters."""
    rows = one_per_transaction(tx, TS, "estado")
    g = rows.groupBy((F.dayofweek(TS) - 1).alias("dia_numero")).agg(
        F.min(F.rpad(F.date_format(TS, "EEEE"), 9, " ")).alias("dia_semana"),
        F.count(F.lit(1)).alias("total_transacciones"),
        count_where(is_fail()).alias("transacciones_fallidas"),
    )
    return g.select(
        "dia_semana", F.col("dia_numero").cast("int").alias("dia_numero"),
        "total_transacciones", "transacciones_fallidas",
        exact_round_ratio(F.col("transacciones_fallidas") * 100,
                          F.col("total_transacciones")).alias("tasa_error_pct"),
    ).orderBy("dia_numero")


def riskiest_segments(tx: DataFrame, min_n: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` (operation, asset, method, period) segments with at least
    ``min_n`` rows and the highest rounded error rate."""
    rows = one_per_transaction(tx, "tipo_operacion", "cripto", "metodo_pago", TS, "estado")
    keys = ["tipo_operacion", "cripto", "metodo_pago", "periodo"]
    g = (rows.withColumn("periodo", period_of(hour_of(TS)))
         .groupBy(*keys).agg(
             F.count(F.lit(1)).alias("total"),
             count_where(is_fail()).alias("fallos"))
         .where(F.col("total") >= min_n))
    return (g.withColumn("tasa_error_pct",
                         exact_round_ratio(F.col("fallos") * 100, F.col("total")))
            .orderBy(F.desc("tasa_error_pct"), *[F.asc_nulls_last(c) for c in keys])
            .limit(k))


# ------------------------------------------------------ manual review, fraud

def manual_review_share(tx: DataFrame) -> DataFrame:
    """Size, share, mean amount and latency of rows needing manual review."""
    rows = one_per_transaction(tx, "requiere_validacion_manual", AMT, LAT)
    manual = F.col("requiere_validacion_manual")
    n_manual = count_where(manual)
    return rows.agg(
        n_manual.alias("num_validacion_manual"),
        exact_round_ratio(n_manual * 100, F.count(F.lit(1))).alias("porcentaje_del_total"),
        _mean2(F.when(manual, F.col(AMT)), 2).alias("monto_promedio"),
        _mean2(F.when(manual, F.col(LAT))).alias("tiempo_promedio"),
    )


def fraud_summary(tx: DataFrame) -> DataFrame:
    """One row over fraud-flagged rows: states, mean score and amount, users."""
    rows = one_per_transaction(tx, "user_id", "estado", AMT, "score_fraude",
                               where=F.col("flagged_fraude"))
    return rows.agg(
        F.count(F.lit(1)).alias("num_flagged"),
        count_where(is_fail()).alias("fallidas"),
        count_where(is_ok()).alias("exitosas"),
        _mean2("score_fraude", 2).alias("score_promedio"),
        _mean2(AMT, 2).alias("monto_promedio"),
        F.countDistinct("user_id").alias("usuarios_unicos"),
    )


def repeat_fraud_users(tx: DataFrame, users: DataFrame, min_n: int = 3) -> DataFrame:
    """Known users with at least ``min_n`` fraud-flagged transactions.

    Flagged rows are aggregated per user before the join, so the join sees
    one row per user whatever a single account's share of the traffic is.
    """
    rows = one_per_transaction(tx, "user_id", AMT, "score_fraude",
                               where=F.col("flagged_fraude"))
    per_user = (rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_flagged"),
        _mean2("score_fraude", 2).alias("score_promedio"),
        money(F.sum(AMT)).alias("monto_total_usd"))
        .where(F.col("num_flagged") >= min_n))
    prof = users.select("user_id", "username", "pais", "nivel_verificacion")
    return (per_user.join(prof, "user_id", "inner")
            .select("user_id", "username", "pais", "nivel_verificacion",
                    "num_flagged", "score_promedio", "monto_total_usd")
            .orderBy(F.desc("num_flagged"), "user_id"))


# ---------------------------------------------------------------- countries

def _per_user_activity(tx: DataFrame) -> DataFrame:
    """Per user: transactions, successes, failures, successful volume, the
    sum and count of successful latencies, and the latest start."""
    rows = one_per_transaction(tx, "user_id", "estado", AMT, LAT, TS)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(is_ok()).alias("n_ok"),
        count_where(is_fail()).alias("n_fail"),
        F.sum(_ok_amt()).alias("ok_amt"),
        F.sum(_ok_lat()).alias("ok_lat_sum"),
        F.count(_ok_lat()).alias("ok_lat_n"),
        F.max(TS).alias("last_ts"),
    )


def by_country(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Active users per country (as stored), idle users included, with their
    transactions, successful volume, latency and error rate.

    Transactions are reduced to one row per user before the outer join, so
    the join is user-to-user and a dominant account cannot skew it.
    """
    active = users.where(F.col("estado_cuenta") == "activa").select("user_id", "pais")
    act = _per_user_activity(tx)
    j = active.join(act, "user_id", "left")
    g = j.groupBy("pais").agg(
        F.countDistinct("user_id").alias("num_usuarios"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("num_transacciones"),
        money(F.coalesce(F.sum("ok_amt"), F.lit(0))).alias("volumen_total_usd"),
        exact_round_ratio(F.sum("ok_lat_sum"), F.sum("ok_lat_n")).alias("tiempo_promedio_seg"),
        F.sum("n_fail").alias("_fail"),
    )
    return g.select(
        "pais", "num_usuarios", "num_transacciones", "volumen_total_usd",
        "tiempo_promedio_seg",
        safe_div(F.col("_fail") * 100.0, F.col("num_transacciones")).alias("tasa_error_pct"),
    ).orderBy(F.desc("volumen_total_usd"), F.asc_nulls_last("pais"))


# ------------------------------------------------------------------- trends

def weekly_trend(tx: DataFrame) -> DataFrame:
    """Per week starting Monday: transactions, users, volume, latency, errors."""
    rows = one_per_transaction(tx, "user_id", TS, "estado", AMT, LAT)
    week = F.date_sub(F.to_date(TS), F.weekday(TS))
    return (rows.groupBy(week.alias("semana")).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        F.countDistinct("user_id").alias("usuarios_activos"),
        ok_volume().alias("volumen_usd"),
        _mean2(_ok_lat()).alias("tiempo_promedio_seg"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy("semana"))


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Per calendar month ('yyyy-MM'): transactions, users, volume, latency."""
    rows = one_per_transaction(tx, "user_id", TS, "estado", AMT, LAT)
    return (rows.groupBy(F.date_format(TS, "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        F.countDistinct("user_id").alias("usuarios_activos"),
        ok_volume().alias("volumen_usd"),
        _mean2(_ok_lat()).alias("tiempo_promedio_seg"),
    ).orderBy("mes"))


# ------------------------------------------------------------ hourly cells

def hourly_cells(tx: DataFrame) -> DataFrame:
    """Per calendar hour (fecha, hora) with rows, all states: n, mean and p95
    latency and error rate, each 2dp, plus the amount sum.

    The rounded values are what the hour-level reports average, as the
    stored hourly rollup does.  ``tx`` may also be that stored table
    (``hourly_metrics``), so every report on hours can be made from either.
    """
    if "tiempo_p95_procesamiento" in tx.columns:
        return tx.select("fecha", "hora", "num_transacciones", F.col("tiempo_promedio_procesamiento").alias("tiempo_promedio"),
                         F.col("tiempo_p95_procesamiento").alias("tiempo_p95"), "tasa_error", F.col("volumen_total_usd").alias("volumen_usd"))
    rows = one_per_transaction(tx, TS, "estado", LAT, AMT)
    n = F.count(F.lit(1))
    return rows.groupBy(F.to_date(TS).alias("fecha"), hour_of(TS).alias("hora")).agg(
        n.alias("num_transacciones"),
        _mean2(LAT).alias("tiempo_promedio"),
        _p(LAT, 0.95).alias("tiempo_p95"),
        exact_round_ratio(count_where(is_fail()) * 100, n).alias("tasa_error"),
        money(F.sum(AMT)).alias("volumen_usd"),
    )


def worst_hours(tx: DataFrame, factor: float = 1.5, k: int = 50) -> DataFrame:
    """The ``k`` calendar hours whose mean latency exceeds ``factor`` times the
    unweighted mean of all hours' means.

    The threshold is a window over the hourly cells, whose number grows with
    the calendar span (24 a day), not with the number of transactions.
    """
    cells = hourly_cells(tx)
    thr = F.avg("tiempo_promedio").over(Window.partitionBy()) * factor
    return (cells.withColumn("_thr", thr)
            .where(F.col("tiempo_promedio") > F.col("_thr"))
            .select("fecha", "hora", "num_transacciones",
                    F.col("tiempo_promedio").alias("tiempo_promedio_seg"),
                    F.col("tiempo_p95").alias("tiempo_p95_seg"),
                    F.col("tasa_error").alias("tasa_error_pct"))
            .orderBy(F.desc("tiempo_promedio_seg"), "fecha", "hora")
            .limit(k))


def high_error_days(tx: DataFrame, over: float = 10.0) -> DataFrame:
    """Days whose unweighted mean hourly error rate exceeds ``over``."""
    cells = hourly_cells(tx)
    g = cells.groupBy("fecha").agg(
        F.sum("num_transacciones").alias("transacciones_totales"),
        F.avg("tiempo_promedio").alias("_lat"),
        F.avg("tasa_error").alias("_rate"),
        F.max("tasa_error").alias("tasa_error_maxima_pct"),
    )
    return (g.where(F.col("_rate") > over)
            .select("fecha", "transacciones_totales",
                    round_half_away("_lat", 2).alias("tiempo_promedio_seg"),
                    round_half_away("_rate", 2).alias("tasa_error_promedio_pct"),
                    "tasa_error_maxima_pct")
            .orderBy(F.desc("tasa_error_promedio_pct"), "fecha"))


def capacity_by_hour(tx: DataFrame) -> DataFrame:
    """Capacity status per hour of day from its hourly cells' load, latency
    and errors; the first matching rule wins on unrounded values."""
    cells = hourly_cells(tx)
    g = cells.groupBy("hora").agg(
        F.avg("num_transacciones").alias("_n"),
        F.max("num_transacciones").alias("txn_pico"),
        F.avg("tiempo_promedio").alias("_lat"),
        F.avg("tasa_error").alias("_rate"),
    )
    status = (F.when(F.col("txn_pico") > 2 * F.col("_n"), "Cuello de Botella")
              .when(F.col("_lat") > 90, "Lento")
              .when(F.col("_rate") > 10, "Alta Tasa Error")
              .otherwise("Normal"))
    return g.select(
        "hora",
        round_half_away("_n", 0).alias("txn_promedio"),
        "txn_pico",
        round_half_away("_lat", 2).alias("tiempo_promedio_seg"),
        round_half_away("_rate", 2).alias("tasa_error_pct"),
        status.alias("estado_operativo"),
    ).orderBy("hora")


# ---------------------------------------------------------------- automation

def amount_band_left(amount: str | Column = AMT) -> Column:
    """Left-closed amount bands: under 100, under 1000, under 5000, the rest."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(a < 100, "Bajo (<$100)")
            .when(a < 1000, "Medio ($100-$1000)")
            .when(a < 5000, "Alto ($1000-$5000)")
            .when(a.isNotNull(), "Muy Alto (>$5000)"))


def amount_band_right(amount: str | Column = AMT) -> Column:
    """Right-closed amount bands over (0, 50000]; NULL outside."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when((a > 0) & (a <= 100), "Bajo (<$100)")
            .when((a > 100) & (a <= 1000), "Medio ($100-$1K)")
            .when((a > 1000) & (a <= 5000), "Alto ($1K-$5K)")
            .when((a > 5000) & (a <= 50000), "Muy Alto (>$5K)"))


def automation_candidates(tx: DataFrame, min_n: int = 100) -> DataFrame:
    """Frequent successful (operation, asset, amount band) patterns."""
    rows = one_per_transaction(tx, "tipo_operacion", "cripto", AMT, LAT,
                               "requiere_validacion_manual", where=is_ok())
    g = (rows.groupBy("tipo_operacion", "cripto", amount_band_left().alias("rango_monto"))
         .agg(F.count(F.lit(1)).alias("num_transacciones"),
              _mean2(LAT).alias("tiempo_actual_promedio_seg"),
              _p(LAT, 0.5).alias("tiempo_mediano_seg"),
              count_where(F.col("requiere_validacion_manual")).alias("requieren_validacion"))
         .where(F.col("num_transacciones") >= min_n))
    return g.orderBy(F.desc("num_transacciones"), "tipo_operacion", "cripto", "rango_monto")


def low_risk_savings(tx: DataFrame, under: float = 1000, remaining: float = 0.4) -> DataFrame:
    """Time saved by automating small successful rows not flagged as fraud."""
    rows = one_per_transaction(
        tx, LAT, where=is_ok() & (F.col(AMT) < under) & (F.col("flagged_fraude") == F.lit(False)))
    g = rows.agg(F.count(F.lit(1)).alias("num_transacciones"),
                 _mean2(LAT).alias("tiempo_actual_seg"),
                 F.avg(LAT).alias("_m"))
    m = F.col("_m")
    return g.select(
        F.lit("Transacciones < $1000 sin fraude").alias("categoria"),
        "num_transacciones", "tiempo_actual_seg",
        round_half_away(m * remaining, 2).alias("tiempo_estimado_automatizado_seg"),
        round_half_away(m - m * remaining, 2).alias("ahorro_tiempo_seg"),
    )


# ---------------------------------------------------------- trailing windows

def trailing_kpis(tx: DataFrame, as_of: str | dt.datetime = "2025-01-01 00:00:00",
                  days: int = 30) -> DataFrame:
    """Headline KPIs over rows starting at or after ``as_of - days`` (no
    upper bound)."""
    since = instant(as_of) - F.make_dt_interval(F.lit(days))
    rows = one_per_transaction(tx, "user_id", "estado", AMT, LAT, "comision_usd",
                               where=F.col(TS) >= since)
    return rows.agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.countDistinct("user_id").alias("usuarios_activos"),
        ok_volume().alias("volumen_total_usd"),
        _mean2(_ok_amt(), 2).alias("ticket_promedio_usd"),
        _mean2(_ok_lat()).alias("tiempo_promedio_seg"),
        _p(_ok_lat(), 0.95).alias("tiempo_p95_seg"),
        err_pct().alias("tasa_error_pct"),
        F.coalesce(F.sum(F.when(is_ok(), F.col("comision_usd"))), F.lit(0))
        .cast("decimal(20,2)").alias("comisiones_totales_usd"),
    )


def _month_start(as_of: str | dt.datetime) -> dt.datetime:
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return dt.datetime(t.year, t.month, 1)


def month_over_month(tx: DataFrame, as_of: str | dt.datetime = "2024-12-15 00:00:00") -> DataFrame:
    """This month's transactions and successful latency (from the first
    instant of ``as_of``'s month, no upper bound) against the whole previous
    month.  One conditional aggregate replaces two scans and a join."""
    cur = _month_start(as_of)
    prev = (cur - dt.timedelta(days=1)).replace(day=1)
    rows = one_per_transaction(tx, TS, "estado", LAT, where=F.col(TS) >= instant(prev))
    is_cur = F.col(TS) >= instant(cur)
    is_prev = ~is_cur
    g = rows.agg(
        count_where(is_cur).alias("transacciones"),
        count_where(is_prev).alias("_prev_n"),
        _mean2(F.when(is_cur & is_ok(), F.col(LAT))).alias("tiempo_promedio"),
        _mean2(F.when(is_prev & is_ok(), F.col(LAT))).alias("_prev_lat"),
    )
    def change(c: Column, p: Column) -> Column:
        return round_half_away(F.when(p != 0, (c - p) * 100.0 / p), 2)
    return g.select(
        F.lit("Mes Actual").alias("periodo"),
        "transacciones", "tiempo_promedio",
        change(F.col("transacciones"), F.col("_prev_n")).alias("cambio_transacciones_pct"),
        change(F.col("tiempo_promedio"), F.col("_prev_lat")).alias("cambio_tiempo_pct"),
    )


# --------------------------------------------------------------------- views

def user_summary(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Every user's profile with transaction counts, successful volume and
    latency and last activity; idle users get zeros and NULLs.

    Transactions are aggregated per user before the outer join.
    """
    act = _per_user_activity(tx)
    prof = users.select("user_id", "username", "email", "pais", "nivel_verificacion",
                        "estado_cuenta", "fecha_registro")
    j = prof.join(act, "user_id", "left")
    return j.select(
        "user_id", "username", "email", "pais", "nivel_verificacion", "estado_cuenta",
        "fecha_registro",
        F.coalesce("n", F.lit(0)).alias("total_transacciones"),
        F.coalesce("n_ok", F.lit(0)).alias("transacciones_exitosas"),
        F.coalesce("n_fail", F.lit(0)).alias("transacciones_fallidas"),
        money(F.coalesce("ok_amt", F.lit(0))).alias("volumen_total_usd"),
        safe_div(F.col("ok_lat_sum"), F.col("ok_lat_n")).alias("tiempo_promedio_procesamiento"),
        F.col("last_ts").alias("ultima_transaccion"),
    )


def last_hour_metrics(tx: DataFrame, as_of: str | dt.datetime = "2024-12-31 22:00:00") -> DataFrame:
    """Activity metrics for rows starting at or after ``as_of - 1 hour``."""
    since = instant(as_of) - F.expr("INTERVAL 1 HOUR")
    rows = one_per_transaction(tx, "user_id", "estado", AMT, LAT, where=F.col(TS) >= since)
    return rows.agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        count_where(is_ok()).alias("exitosas"),
        count_where(is_fail()).alias("fallidas"),
        F.avg(_ok_lat()).alias("tiempo_promedio"),
        ok_volume().alias("volumen_usd"),
        F.countDistinct("user_id").alias("usuarios_activos"),
    )


def top_assets(tx: DataFrame, as_of: str | dt.datetime = "2025-01-01 00:00:00",
               days: int = 30) -> DataFrame:
    """Per-asset activity over rows starting at or after ``as_of - days``."""
    since = instant(as_of) - F.make_dt_interval(F.lit(days))
    rows = one_per_transaction(tx, "cripto", "estado", AMT, LAT, where=F.col(TS) >= since)
    return (rows.groupBy("cripto").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        ok_volume().alias("volumen_total_usd"),
        F.avg(_ok_lat()).alias("tiempo_promedio_seg"),
        err_pct().alias("tasa_error_pct"),
    ).orderBy(F.desc("volumen_total_usd"), "cripto"))


def _month_index(c: str | Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def user_retention_cohorts(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly retention by registration cohort.

    A user's cohort is the month of their earliest registration stamp; a
    user is active in a month when any of their transactions started in it.
    One row per cohort and activity month: cohort size, months since the
    cohort month (negative when activity precedes registration), active
    users and their share of the cohort (2dp).

    Activity is reduced to distinct (user, month) pairs map-side before
    the join to the users, so a very active account contributes one row
    per month to the join, not one per transaction.
    """
    cohort = (users.where(F.col("fecha_registro").isNotNull())
              .groupBy("user_id").agg(F.trunc(F.min("fecha_registro"), "month").alias("cohorte")))
    size = cohort.groupBy("cohorte").agg(F.count(F.lit(1)).alias("usuarios_cohorte"))
    active = (tx.where(F.col(TS).isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", F.trunc(TS, "month").alias("mes_actividad"))
              .distinct())
    cells = (active.join(cohort, "user_id", "inner")
             .groupBy("cohorte", "mes_actividad")
             .agg(F.count(F.lit(1)).alias("usuarios_activos")))
    return (cells.join(size, "cohorte", "inner")
            .select("cohorte", "usuarios_cohorte", "mes_actividad",
                    (_month_index("mes_actividad") - _month_index("cohorte"))
                    .cast("int").alias("meses_desde_registro"),
                    "usuarios_activos",
                    exact_round_ratio(F.col("usuarios_activos") * 100, "usuarios_cohorte", 2)
                    .alias("retencion_pct"))
            .orderBy("cohorte", "mes_actividad"))


def _micros_between(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def settlement_lag(tx: DataFrame) -> DataFrame:
    """Where settlement waits, per payment method and network: how many
    transactions needed manual review and were validated, the mean and
    longest wait from start to manual validation, and the mean and longest
    time from start to completion (seconds, means 2dp exact).

    Means come from summed microseconds and counts, maxima from one max per
    group, so the partial aggregates stay a few numbers per group whatever
    the group's size.
    """
    rows = one_per_transaction(tx, "metodo_pago", "network", TS, "fecha_validacion_manual",
                               "timestamp_completado", "requiere_validacion_manual")
    wait = F.when(F.col("fecha_validacion_manual").isNotNull() & F.col(TS).isNotNull(),
                  _micros_between(TS, "fecha_validacion_manual"))
    done = F.when(F.col("timestamp_completado").isNotNull() & F.col(TS).isNotNull(),
                  _micros_between(TS, "timestamp_completado"))
    g = rows.groupBy("metodo_pago", "network").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        count_where(F.col("requiere_validacion_manual")).alias("con_validacion_manual"),
        F.count(wait).alias("validadas"),
        F.sum(wait).alias("_wait_sum"), F.max(wait).alias("_wait_max"),
        F.count(done).alias("completadas"),
        F.sum(done).alias("_done_sum"), F.max(done).alias("_done_max"),
    )
    return g.select(
        "metodo_pago", "network", "num_transacciones", "con_validacion_manual", "validadas",
        exact_round_ratio("_wait_sum", F.col("validadas") * 1_000_000, 2).alias("espera_validacion_promedio_seg"),
        (F.col("_wait_max") / 1e6).alias("espera_validacion_max_seg"),
        "completadas",
        exact_round_ratio("_done_sum", F.col("completadas") * 1_000_000, 2).alias("tiempo_completado_promedio_seg"),
        (F.col("_done_max") / 1e6).alias("tiempo_completado_max_seg"),
    ).orderBy("metodo_pago", "network")
