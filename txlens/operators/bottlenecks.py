"""Bottleneck analysis: where processing time is lost.

The estimates (peak hours, manual review, the slowest payment method and the
over-300-second tail) all derive from one small table of partial sums,
:func:`bottleneck_partials`: the fact rows are de-duplicated and reduced once
to one row per (payment method, period, manual flag, finished) holding counts
and latency sums.  That table has a few dozen rows whatever the data size, so
the four-row report costs a single pass over the transactions instead of
four.

Means are rounded to 2 decimals before they enter further arithmetic, and
hours lost are not clamped: they may be negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import (
    NORMAL, PEAK, count_where, exact_mean_rounded, exact_round_ratio, hour_of,
    is_done, is_fail, money, period_of, round_half_away, safe_div,
)
from txlens.operators.analyses import hourly_cells
from txlens.sources.tables import mark_unique, one_per_transaction

LAT = "tiempo_procesamiento"
AMT = "monto_usd"
TS = "timestamp_inicio"
MANUAL = "requiere_validacion_manual"


def _sum_where(cond: Column, c: str) -> Column:
    return F.sum(F.when(cond, F.col(c)))


def bottleneck_partials(tx: DataFrame, slow_over: int = 300) -> DataFrame:
    """Counts and latency sums per (method, period, manual flag, finished)."""
    rows = one_per_transaction(tx, TS, "estado", LAT, MANUAL, "metodo_pago")
    slow = F.col(LAT) > slow_over
    return (rows
            .withColumn("periodo", period_of(hour_of(TS)))
            .withColumn("finalizada", F.coalesce(is_done(), F.lit(False)))
            .groupBy("metodo_pago", "periodo", MANUAL, "finalizada")
            .agg(F.count(F.lit(1)).alias("n"),
                 count_where(is_fail()).alias("n_fail"),
                 F.sum(LAT).alias("lat_sum"),
                 F.count(LAT).alias("lat_n"),
                 count_where(slow).alias("slow_n"),
                 F.sum(F.when(slow, F.col(LAT))).alias("slow_sum")))


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def bottleneck_facts(parts: DataFrame) -> DataFrame:
    """One row with every sum the four estimates need, from the partials.

    The partials are first summed per payment method (a few rows) so that
    the slowest and fastest method come out of the same aggregate as the
    other sums; every estimate then reads this single row, and the whole
    report is one plan branch over one scan.
    """
    done = F.col("finalizada")
    pk = F.col("periodo") == PEAK
    nm = F.col("periodo") == NORMAL
    mt = F.col(MANUAL) == F.lit(True)
    mf = F.col(MANUAL) == F.lit(False)
    sums = {
        "peak_n": (done & pk, "n"), "normal_n": (done & nm, "n"),
        "pl": (done & pk, "lat_sum"), "pc": (done & pk, "lat_n"),
        "nl": (done & nm, "lat_sum"), "nc": (done & nm, "lat_n"),
        "pf": (done & pk, "n_fail"), "nf": (done & nm, "n_fail"),
        "manual_n": (mt, "n"), "tl": (mt, "lat_sum"), "tc": (mt, "lat_n"),
        "fl": (mf, "lat_sum"), "fc": (mf, "lat_n"),
        "slow_n": (F.lit(True), "slow_n"), "total": (F.lit(True), "n"),
        "slow_sum": (F.lit(True), "slow_sum"), "lat_sum": (F.lit(True), "lat_sum"),
        "lat_n": (F.lit(True), "lat_n"), "slow_peak": (pk, "slow_n"), "slow_normal": (nm, "slow_n"),
        "m_n": (done, "n"), "m_s": (done, "lat_sum"), "m_c": (done, "lat_n"),
    }
    per_method = parts.groupBy("metodo_pago").agg(
        *[_sum_where(cond, c).alias(name) for name, (cond, c) in sums.items()])
    media = exact_round_ratio(F.col("m_s"), F.col("m_c"))
    per_method = per_method.withColumn("media", media)
    has = F.col("media").isNotNull() & (F.col("m_n") > 0)
    slow_key = F.when(has, F.struct(-F.col("media"), F.col("metodo_pago")))
    fast_key = F.when(has, F.struct(F.col("media"), F.col("metodo_pago")))
    counts = {"peak_n", "normal_n", "manual_n", "slow_n", "total", "slow_peak", "slow_normal"}
    return per_method.agg(
        *[(_z(F.sum(name)) if name in counts else F.sum(name)).alias(name)
          for name in sums if not name.startswith("m_")],
        F.min_by("metodo_pago", slow_key).alias("metodo_lento"),
        F.min_by("metodo_pago", fast_key).alias("metodo_rapido"),
        F.min_by("media", slow_key).alias("slow_mean"),
        F.min_by("media", fast_key).alias("fast_mean"),
        F.min_by("m_n", slow_key).alias("slow_method_n"))


# ------------------------------------------------------------- peak hours

def period_profile(tx: DataFrame) -> DataFrame:
    """Finished rows per period: mean, p50 and p95 latency, n and error rate,
    every measure rounded to 2 decimals."""
    rows = one_per_transaction(tx, TS, "estado", LAT, where=is_done())
    n = F.count(F.lit(1))
    return (rows.groupBy(period_of(hour_of(TS)).alias("periodo")).agg(
        exact_mean_rounded(LAT).alias("tiempo_promedio"),
        round_half_away(F.percentile(LAT, 0.5), 2).alias("tiempo_mediano"),
        round_half_away(F.percentile(LAT, 0.95), 2).alias("tiempo_p95"),
        n.alias("num_transacciones"),
        exact_round_ratio(count_where(is_fail()) * 100, n).alias("tasa_error"),
    ).orderBy("periodo"))


def _peak_hours() -> tuple[Column, Column, Column]:
    pm = exact_round_ratio(F.col("pl"), F.col("pc"))
    nmean = exact_round_ratio(F.col("nl"), F.col("nc"))
    return pm, nmean, ((pm - nmean) * F.col("peak_n") / 3600.0)


def _peak_cost_from(facts: DataFrame) -> DataFrame:
    pm, nmean, hours = _peak_hours()
    return facts.select(
        ((safe_div(pm, nmean) - 1) * 100).alias("incremento_tiempo_pct"),
        exact_round_ratio(F.col("nf") * 100, F.col("normal_n")).alias("tasa_error_normal"),
        exact_round_ratio(F.col("pf") * 100, F.col("peak_n")).alias("tasa_error_pico"),
        F.col("peak_n").alias("transacciones_pico"),
        safe_div(F.col("peak_n") * 100, F.col("peak_n") + F.col("normal_n")).alias("porcentaje_pico"),
        hours.alias("horas_perdidas"))


def peak_hour_cost(tx: DataFrame) -> DataFrame:
    """Slowdown and hours lost at peak relative to normal hours."""
    return _peak_cost_from(bottleneck_facts(bottleneck_partials(tx)))


# ----------------------------------------------------------- manual review

def manual_review_profile(tx: DataFrame) -> DataFrame:
    """Rows with and without manual review: n, mean latency and amount,
    share of the rows with a known flag."""
    rows = one_per_transaction(tx, MANUAL, LAT, AMT, where=F.col(MANUAL).isNotNull())
    g = rows.groupBy(MANUAL).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        exact_mean_rounded(LAT).alias("tiempo_promedio"),
        exact_mean_rounded(AMT, 2, 2).alias("monto_promedio"),
    )
    total = F.sum("num_transacciones").over(Window.partitionBy())
    return g.select(
        MANUAL, "num_transacciones", "tiempo_promedio", "monto_promedio",
        round_half_away(F.col("num_transacciones") * 100.0 / total, 2).alias("pct_total"),
        F.when(F.col(MANUAL), "Con Validación").otherwise("Sin Validación").alias("etiqueta"),
    ).orderBy(MANUAL)


def _manual_extra() -> Column:
    return exact_round_ratio(F.col("tl"), F.col("tc")) - exact_round_ratio(F.col("fl"), F.col("fc"))


def _manual_cost_from(facts: DataFrame) -> DataFrame:
    extra = _manual_extra()
    return facts.select(
        F.col("manual_n").alias("transacciones_manuales"),
        extra.alias("segundos_extra"),
        (extra * F.col("manual_n") / 3600.0).alias("horas_perdidas"))


def manual_review_cost(tx: DataFrame) -> DataFrame:
    """Extra seconds per manual review and the hours they cost."""
    return _manual_cost_from(bottleneck_facts(bottleneck_partials(tx)))


# --------------------------------------------------------- payment methods

def payment_method_profile(tx: DataFrame) -> DataFrame:
    """Finished rows per method: n, mean latency, error rate and amount
    (failures included), slowest first."""
    rows = one_per_transaction(tx, "metodo_pago", "estado", LAT, AMT, where=is_done())
    n = F.count(F.lit(1))
    return (rows.groupBy("metodo_pago").agg(
        n.alias("num_transacciones"),
        exact_mean_rounded(LAT).alias("tiempo_promedio"),
        exact_round_ratio(count_where(is_fail()) * 100, n).alias("tasa_error"),
        money(F.sum(AMT)).alias("volumen_usd"),
    ).orderBy(F.desc_nulls_last("tiempo_promedio"), "metodo_pago"))


def _method_cost_from(facts: DataFrame) -> DataFrame:
    gap = F.col("slow_mean") - F.col("fast_mean")
    return facts.select("metodo_lento", "metodo_rapido", gap.alias("diferencia_seg"),
                        F.col("slow_method_n").alias("transacciones_afectadas"),
                        (gap * F.col("slow_method_n") / 3600.0).alias("horas_perdidas"))


def payment_method_cost(tx: DataFrame) -> DataFrame:
    """Gap between the slowest and fastest method and the hours it costs."""
    return _method_cost_from(bottleneck_facts(bottleneck_partials(tx)))


# ------------------------------------------------------------- slow tail

def slow_profile(tx: DataFrame, over: int = 300) -> DataFrame:
    """Rows slower than ``over`` seconds per (period, manual flag)."""
    rows = one_per_transaction(tx, TS, MANUAL, LAT, AMT,
                               where=(F.col(LAT) > over) & F.col(MANUAL).isNotNull())
    return (rows.groupBy(period_of(hour_of(TS)).alias("periodo"), MANUAL).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        exact_mean_rounded(LAT).alias("tiempo_promedio"),
        exact_mean_rounded(AMT, 2, 2).alias("monto_promedio"),
    ).orderBy("periodo", MANUAL))


def slow_breakdown(tx: DataFrame, over: int = 300, top_assets: int = 5) -> DataFrame:
    """Slow-row counts per operation type, and for the ``top_assets`` assets
    with the most slow rows."""
    rows = one_per_transaction(tx, "tipo_operacion", "cripto", where=F.col(LAT) > over)
    ops = (rows.where(F.col("tipo_operacion").isNotNull())
           .groupBy(F.col("tipo_operacion").alias("valor")).count()
           .select(F.lit("tipo_operacion").alias("dimension"), "valor",
                   F.col("count").alias("num_lentas")))
    assets = (rows.where(F.col("cripto").isNotNull())
              .groupBy(F.col("cripto").alias("valor")).count()
              .orderBy(F.desc("count"), "valor").limit(top_assets)
              .select(F.lit("cripto").alias("dimension"), "valor",
                      F.col("count").alias("num_lentas")))
    return ops.unionByName(assets)


def _tail_hours() -> Column:
    m = safe_div(F.col("lat_sum"), F.col("lat_n"))
    return F.when(F.col("slow_n") > 0, (F.col("slow_sum") - m * F.col("slow_n")) / 3600.0)


def _slow_tail_from(facts: DataFrame) -> DataFrame:
    has = F.col("slow_n") > 0
    return facts.select(
        F.col("slow_n").alias("transacciones_lentas"),
        F.when(has, safe_div(F.col("slow_n") * 100, F.col("total"))).alias("porcentaje"),
        F.when(has, safe_div(F.col("slow_sum"), F.col("slow_n"))).alias("tiempo_promedio_lentas"),
        F.when(has, F.when(F.col("slow_peak") > F.col("slow_normal"), PEAK).otherwise(NORMAL))
        .alias("periodo_frecuente"),
        _tail_hours().alias("horas_perdidas"))


def slow_tail_cost(tx: DataFrame, over: int = 300) -> DataFrame:
    """Size of the slow tail and the hours it costs against the overall mean."""
    return _slow_tail_from(bottleneck_facts(bottleneck_partials(tx, over)))


# ------------------------------------------------------------- saturation

def _saturation(tx: DataFrame) -> DataFrame:
    """:func:`saturation_score` with each hour's number of transactions."""
    cells = hourly_cells(tx)
    per = cells.groupBy("hora").agg(
        F.sum("num_transacciones").alias("num_transacciones"),
        round_half_away(F.avg("num_transacciones"), 2).alias("txn_promedio"),
        F.max("num_transacciones").alias("txn_maximo"),
        round_half_away(F.stddev_samp("num_transacciones"), 2).alias("txn_desviacion"),
        round_half_away(F.avg("tiempo_promedio"), 2).alias("tiempo_promedio"),
        round_half_away(F.avg("tasa_error"), 2).alias("tasa_error"),
    )
    w = Window.partitionBy()
    score = (safe_div(F.col("txn_desviacion"), F.col("txn_promedio"))
             * safe_div(F.col("tiempo_promedio"), F.avg("tiempo_promedio").over(w))
             * safe_div(F.col("tasa_error"), F.avg("tasa_error").over(w)))
    return per.withColumn("score_saturacion", score)


def saturation_score(tx: DataFrame) -> DataFrame:
    """Hours of the day ranked by load variability x relative latency x
    relative error rate, from the (rounded) hourly cells.  The means over
    hours are windows over the 24 hour rows."""
    return _saturation(tx).drop("num_transacciones").orderBy(F.desc_nulls_last("score_saturacion"), "hora")


def critical_hours(tx: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most saturated hours and the transactions starting in them."""
    return (_saturation(tx).where(F.col("score_saturacion").isNotNull())
            .select("hora", "score_saturacion", "num_transacciones")
            .orderBy(F.desc("score_saturacion"), "hora").limit(k))


# ----------------------------------------------------------------- reports

def _report_rows(facts: DataFrame, method_name: Column,
                 hours=lambda c: c) -> DataFrame:
    """The four estimates as rows of one plan branch (explode of structs)."""
    _, _, peak_hours = _peak_hours()
    manual_hours = _manual_extra() * F.col("manual_n") / 3600.0
    method_hours = (F.col("slow_mean") - F.col("fast_mean")) * F.col("slow_method_n") / 3600.0
    rows = [
        (F.lit("Validaciones Manuales"), F.col("manual_n"), manual_hours, 30),
        (F.lit("Hora Pico (18-23h)"), F.col("peak_n"), peak_hours, 25),
        (F.lit("Transacciones >5min"), F.col("slow_n"), _tail_hours(), 20),
        (method_name, F.col("slow_method_n"), method_hours, 15),
    ]
    arr = F.array(*[F.struct(name.alias("nombre"),
                             n.cast("bigint").alias("transacciones_afectadas"),
                             hours(h.cast("double")).alias("tiempo_desperdiciado_horas"),
                             F.lit(impact).alias("impacto_estimado"))
                    for name, n, h, impact in rows])
    return facts.select(F.explode(arr).alias("r")).select("r.*")


def bottleneck_report(tx: DataFrame) -> DataFrame:
    """Four rows: hours lost to peak load, manual review, the slowest payment
    method and the over-300-second tail, by fixed impact descending."""
    facts = bottleneck_facts(bottleneck_partials(tx))
    name = F.concat(F.lit("Método de Pago: "), F.col("metodo_lento"))
    return _report_rows(facts, name).orderBy(F.desc("impacto_estimado"))


def bottleneck_report_extended(tx: DataFrame) -> DataFrame:
    """The bottleneck report plus an hourly-saturation row; hours rounded to
    one decimal.  Both parts start from the same rows without copies, which are
    read and shuffled once."""
    tx = mark_unique(one_per_transaction(tx, TS, "estado", LAT, AMT, MANUAL, "metodo_pago"))
    facts = bottleneck_facts(bottleneck_partials(tx))
    base = _report_rows(facts, F.lit("Método de Pago Lento"), lambda h: round_half_away(h, 1))
    sat = critical_hours(tx).agg(
        F.coalesce(F.sum("num_transacciones"), F.lit(0)).cast("bigint").alias("transacciones_afectadas"))
    sat = sat.select(F.lit("Saturación Horaria").alias("nombre"), "transacciones_afectadas",
                     F.lit(0.0).alias("tiempo_desperdiciado_horas"),
                     F.lit(10).alias("impacto_estimado"))
    return base.unionByName(sat)
