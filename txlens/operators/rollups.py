"""Hourly and daily rollups and the executive KPIs.

``hourly_metrics`` is the operations metrics table that later reports read.
It is one grouped aggregate with conditional counts (``count_if`` style)
instead of one aggregate per measure merged afterwards.  Exact percentiles
hold a value-to-count map per group; latencies are whole seconds, so the map
stays small however many rows an hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import (
    count_where, err_pct, exact_mean_rounded, exact_round_ratio, hour_of, is_done,
    is_fail, is_ok, money, ok_volume, round_half_away, safe_div,
)
from txlens.operators.analyses import hourly_cells
from txlens.operators.joins import skew_safe_join
from txlens.sources.tables import one_per_transaction

LAT = "tiempo_procesamiento"
AMT = "monto_usd"
TS = "timestamp_inicio"

# Operation types counted per hour, with their output column names.
OPERATION_COUNTS = (
    ("compra", "num_compras"),
    ("venta", "num_ventas"),
    ("swap", "num_swaps"),
    ("retiro", "num_retiros"),
    ("transferencia", "num_transferencias"),
)


def hourly_metrics(tx: DataFrame) -> DataFrame:
    """Hourly operations rollup over all states, one row per (fecha, hora)
    with rows; empty hours are absent.

    Users are counted apart from the other figures, from the same rows without
    copies: a distinct count beside percentiles would keep a set of latencies
    for every user of an hour."""
    rows = one_per_transaction(tx, "user_id", TS, "estado", LAT, AMT, "comision_usd",
                               "requiere_validacion_manual", "flagged_fraude",
                               "tipo_operacion")
    n = F.count(F.lit(1))
    manual = count_where(F.col("requiere_validacion_manual"))
    flagged = count_where(F.col("flagged_fraude"))
    aggs = [
        n.alias("num_transacciones"),
        exact_mean_rounded(LAT).alias("tiempo_promedio_procesamiento"),
        round_half_away(F.percentile(LAT, 0.5), 2).alias("tiempo_mediano_procesamiento"),
        round_half_away(F.percentile(LAT, 0.95), 2).alias("tiempo_p95_procesamiento"),
        F.max(LAT).alias("tiempo_max_procesamiento"),
        money(F.sum(AMT)).alias("volumen_total_usd"),
        exact_mean_rounded(AMT, 2, 2).alias("volumen_promedio_usd"),
        F.sum("comision_usd").cast("decimal(20,2)").alias("comisiones_totales_usd"),
        count_where(is_ok()).alias("num_transacciones_exitosas"),
        count_where(is_fail()).alias("num_transacciones_fallidas"),
        manual.alias("num_validacion_manual"),
        flagged.alias("num_flagged_fraude"),
        exact_round_ratio(count_where(is_fail()) * 100, n).alias("tasa_error"),
        exact_round_ratio(manual * 100, n).alias("tasa_validacion_manual"),
        exact_round_ratio(flagged * 100, n).alias("tasa_fraude"),
    ]
    aggs += [count_where(F.col("tipo_operacion") == op).alias(name)
             for op, name in OPERATION_COUNTS]
    hours = rows.groupBy(F.to_date(TS).alias("fecha"), hour_of(TS).alias("hora"))
    users = hours.agg(F.countDistinct("user_id").alias("num_usuarios_activos")).withColumnsRenamed({"fecha": "_fecha", "hora": "_hora"})
    both = hours.agg(*aggs).join(users, F.col("fecha").eqNullSafe(F.col("_fecha")) & F.col("hora").eqNullSafe(F.col("_hora")))
    first = ["fecha", "hora", "num_transacciones", "num_usuarios_activos"]
    return both.select(*first, *[c for c in both.columns if c not in (*first, "_fecha", "_hora")])


def daily_trend(tx: DataFrame, critical: float = 10.0) -> DataFrame:
    """Per date: transactions, users, successful volume, mean latency of all
    states, error rate and whether it exceeds ``critical``."""
    rows = one_per_transaction(tx, "user_id", TS, "estado", AMT, LAT)
    g = rows.groupBy(F.to_date(TS).alias("fecha")).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        F.countDistinct("user_id").alias("usuarios_activos"),
        ok_volume().alias("volumen_usd"),
        F.avg(LAT).alias("tiempo_promedio"),
        err_pct().alias("tasa_error_pct"),
    )
    return g.withColumn("critico", F.col("tasa_error_pct") > critical).orderBy("fecha")


def daily_latency_band(tx: DataFrame) -> DataFrame:
    """Daily mean latency beside the mean of the daily means plus and minus
    one sample standard deviation.  The window runs over daily rows only."""
    rows = one_per_transaction(tx, TS, LAT)
    daily = (rows.groupBy(F.to_date(TS).alias("fecha"))
             .agg(F.avg(LAT).alias("tiempo_promedio"))
             .where(F.col("tiempo_promedio").isNotNull()))
    w = Window.partitionBy()
    m = F.avg("tiempo_promedio").over(w)
    s = F.stddev_samp("tiempo_promedio").over(w)
    return daily.select("fecha", "tiempo_promedio", m.alias("media"),
                        (m - s).alias("banda_inferior"),
                        (m + s).alias("banda_superior")).orderBy("fecha")


def daily_from_hourly(tx: DataFrame, target: float = 0.773) -> DataFrame:
    """Daily series from the hourly cells (unweighted means of the rounded
    cell values) with an improvement target line."""
    cells = hourly_cells(tx)
    daily = cells.groupBy("fecha").agg(
        F.sum("num_transacciones").alias("num_transacciones"),
        F.avg("tiempo_promedio").alias("tiempo_promedio"),
        F.avg("tasa_error").alias("tasa_error"),
        money(F.sum("volumen_usd")).alias("volumen_usd"),
    )
    goal = F.avg("tiempo_promedio").over(Window.partitionBy()) * target
    return daily.withColumn("objetivo", goal).orderBy("fecha")


def executive_kpis(tx: DataFrame, users: DataFrame) -> DataFrame:
    """One row of KPIs over transactions of known users, all unrounded.

    Transactions are first reduced to one partial row per user, the known
    users are kept with a join of per-user rows (no hot key can skew it), and
    the partials are then summed.
    """
    rows = one_per_transaction(tx, "user_id", "estado", AMT, LAT, "comision_usd")
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(is_fail()).alias("n_fail"),
        F.sum(F.when(is_ok(), F.col(AMT))).alias("ok_amt"),
        F.count(F.when(is_ok(), F.col(AMT))).alias("ok_n"),
        F.sum(F.when(is_done(), F.col(LAT))).alias("done_lat"),
        F.count(F.when(is_done(), F.col(LAT))).alias("done_lat_n"),
        F.sum(F.when(is_ok(), F.col("comision_usd"))).alias("ok_fee"),
    )
    known = per_user.join(users.select("user_id"), "user_id", "left_semi")
    g = known.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_transacciones"),
        F.count(F.lit(1)).alias("usuarios_activos"),
        F.sum("ok_amt").alias("_ok_amt"),
        F.sum("ok_n").alias("_ok_n"),
        F.sum("done_lat").alias("_lat"),
        F.sum("done_lat_n").alias("_lat_n"),
        F.sum("n_fail").alias("_fail"),
        F.sum("ok_fee").alias("_fee"),
    )
    return g.select(
        "total_transacciones", "usuarios_activos",
        money(F.when(F.col("total_transacciones") > 0,
                     F.coalesce("_ok_amt", F.lit(0)))).alias("volumen_usd"),
        safe_div(F.col("_ok_amt"), F.col("_ok_n")).alias("ticket_promedio"),
        safe_div(F.col("_lat"), F.col("_lat_n")).alias("tiempo_promedio"),
        safe_div(F.col("_fail") * 100, F.col("total_transacciones")).alias("tasa_error_pct"),
        F.when(F.col("total_transacciones") > 0, F.coalesce("_fee", F.lit(0)))
        .cast("decimal(20,2)").alias("comisiones_usd"),
    )


def transactions_of_known_users(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows whose user exists, joined skew-safely (row level)."""
    return skew_safe_join(tx, users.select("user_id"), "user_id", "left_semi")
