"""Distributions and profiles: the tables behind the dashboard charts.

Histograms are computed in two passes over the data: a global min/max
aggregate (one row), then a grouped count per bin index.  Each bin index is a
plain arithmetic expression, so binning stays inside whole-stage codegen and
the count aggregates map-side before the shuffle.  Empty bins come from a
generated sequence of bin numbers, which has ``bins`` rows per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import (
    count_where, err_pct, hour_of, is_done, is_ok, money, period_of,
)
from txlens.sources.tables import one_per_transaction

LAT = "tiempo_procesamiento"
AMT = "monto_usd"
TS = "timestamp_inicio"


def activity_heatmap(tx: DataFrame) -> DataFrame:
    """Counts by weekday (Monday = 0) x hour; all 168 cells, empty ones 0."""
    rows = one_per_transaction(tx, TS)
    counts = rows.groupBy(F.weekday(TS).alias("dia_semana"),
                          hour_of(TS).alias("hora")).agg(
        F.count(F.lit(1)).alias("num_transacciones"))
    grid = tx.sparkSession.range(7).select(
        F.col("id").cast("int").alias("dia_semana"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hora"))
    return (grid.join(counts, ["dia_semana", "hora"], "left")
            .select("dia_semana", "hora",
                    F.coalesce("num_transacciones", F.lit(0)).cast("bigint").alias("num_transacciones"))
            .orderBy("dia_semana", "hora"))


def _bins(freq: DataFrame, value: str, weight: str, bins: int, series: list[str],
          extra: dict | None = None) -> DataFrame:
    """Equal-width histogram from a frequency table (``series..., value,
    weight``), each series on its own min..max range.  Bin i covers
    [lo + i*w, lo + (i+1)*w); the last bin also holds the maximum; a zero
    range widens to min-0.5 .. max+0.5.  ``extra`` adds per-series columns
    (name -> function of the per-series window giving a column) to every
    bin row.

    The frequency table has one row per distinct value, so the binning and
    the per-series windows run over aggregated rows, never over fact rows.
    Rows: series..., bin, desde, hasta, frecuencia (empty bins 0), extra...
    """
    w = Window.partitionBy(*series)
    extra = extra or {}
    f = freq.select(*series, value, weight,
                    F.min(value).over(w).alias("_mn"), F.max(value).over(w).alias("_mx"),
                    *[make(w).alias(name) for name, make in extra.items()])
    same = F.col("_mn") == F.col("_mx")
    f = (f.withColumn("_lo", F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).cast("double"))
         .withColumn("_hi", F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).cast("double")))
    x = F.col(value).cast("double")
    idx = F.floor((x - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))).cast("int")
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))
    counts = f.groupBy(*series, idx.alias("bin")).agg(F.sum(weight).alias("frecuencia"))
    keys = f.select(*series, "_lo", "_hi", *extra).distinct()
    grid = keys.select(*series, "_lo", "_hi", *extra,
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (grid.join(counts, series + ["bin"], "left")
            .select(*series, "bin",
                    (F.col("_lo") + F.col("bin") * width).alias("desde"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("hasta"),
                    F.coalesce("frecuencia", F.lit(0)).cast("bigint").alias("frecuencia"),
                    *extra))


def _latency_freq(tx: DataFrame, where, *series: str) -> DataFrame:
    """(series..., latency, count) over each transaction once."""
    vals = one_per_transaction(tx, *series, LAT, where=where & F.col(LAT).isNotNull())
    return vals.groupBy(*series, LAT).agg(F.count(F.lit(1)).alias("_w"))


def latency_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of successful latencies with the overall mean and median."""
    freq = _latency_freq(tx, is_ok())
    extra = {"media": lambda w: F.sum(F.col(LAT) * F.col("_w")).over(w) / F.sum("_w").over(w),
             "mediana": lambda w: F.percentile(LAT, 0.5, F.col("_w")).over(w)}
    return _bins(freq, LAT, "_w", bins, [], extra).orderBy("bin")


def latency_histogram_by_asset(tx: DataFrame, assets: tuple[str, ...] = ("BTC", "ETH"),
                               bins: int = 30) -> DataFrame:
    """Per chosen asset, a histogram of its successful latencies on its own range."""
    freq = _latency_freq(tx, is_ok() & F.col("cripto").isin(*assets), "cripto")
    return _bins(freq, LAT, "_w", bins, ["cripto"]).orderBy("cripto", "bin")


def latency_shift_histogram(tx: DataFrame, time_cut: float = 0.227, bins: int = 40) -> DataFrame:
    """Histograms of finished latencies now ('antes') and scaled by
    ``1 - time_cut`` ('despues'), each on its own range; all rows used."""
    freq = _latency_freq(tx, is_done())
    both = (freq.select(F.explode(F.array(F.lit("antes"), F.lit("despues"))).alias("serie"),
                        F.col(LAT).cast("double").alias("v"), "_w")
            .withColumn("v", F.when(F.col("serie") == "despues", F.col("v") * (1 - time_cut))
                        .otherwise(F.col("v"))))
    return _bins(both, "v", "_w", bins, ["serie"]).orderBy("serie", "bin")


def latency_box_stats(tx: DataFrame) -> DataFrame:
    """Box-plot statistics of successful latencies per period: quartiles,
    whiskers at the furthest values within 1.5 IQR, outlier count."""
    vals = one_per_transaction(tx, TS, LAT, where=is_ok() & F.col(LAT).isNotNull())
    vals = vals.select(period_of(hour_of(TS)).alias("periodo"), LAT)
    q = vals.groupBy("periodo").agg(
        F.percentile(LAT, 0.25).alias("q1"), F.percentile(LAT, 0.5).alias("mediana"),
        F.percentile(LAT, 0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # One row per period (two rows): safe to broadcast.
    j = vals.join(F.broadcast(q), "periodo")
    inside = (F.col(LAT) >= lo_f) & (F.col(LAT) <= hi_f)
    return (j.groupBy("periodo", "q1", "mediana", "q3").agg(
        F.min(F.when(inside, F.col(LAT))).alias("bigote_inferior"),
        F.max(F.when(inside, F.col(LAT))).alias("bigote_superior"),
        count_where(~inside).alias("valores_atipicos"))
        .orderBy("periodo"))


def latency_ecdf(tx: DataFrame) -> DataFrame:
    """Cumulative share of successful rows by latency value (the top of each
    step), with the p95 on every row.  The running sum and the p95 (from
    the value counts) run over one row per distinct latency value, not over
    fact rows."""
    freq = _latency_freq(tx, is_ok()).withColumnRenamed("_w", "frecuencia")
    run = Window.orderBy(LAT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    return (freq.select(LAT, "frecuencia",
                        (F.sum("frecuencia").over(run) * 100.0 / F.sum("frecuencia").over(every))
                        .alias("pct_acumulado"),
                        F.percentile(LAT, 0.95, F.col("frecuencia")).over(every).alias("p95"))
            .orderBy(LAT))


def asset_health(tx: DataFrame) -> DataFrame:
    """Per asset with successes: OK count, volume and mean latency, error
    rate of all rows and a severity label."""
    rows = one_per_transaction(tx, "cripto", "estado", AMT, LAT)
    g = rows.groupBy("cripto").agg(
        count_where(is_ok()).alias("exitosas"),
        money(F.sum(F.when(is_ok(), F.col(AMT)))).alias("volumen_usd"),
        F.avg(F.when(is_ok(), F.col(LAT))).alias("tiempo_promedio"),
        err_pct().alias("tasa_error_pct"),
    ).where(F.col("exitosas") > 0)
    sev = (F.when(F.col("tasa_error_pct") < 5, "baja")
           .when(F.col("tasa_error_pct") < 10, "media").otherwise("alta"))
    return g.withColumn("severidad", sev).orderBy(F.desc("volumen_usd"), "cripto")


def top_failure_reasons(tx: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most frequent failure reasons with their share among those k."""
    rows = one_per_transaction(tx, "motivo_fallo",
                               where=(F.col("estado") == "fallida") & F.col("motivo_fallo").isNotNull())
    top = (rows.groupBy("motivo_fallo").agg(F.count(F.lit(1)).alias("num_fallos"))
           .orderBy(F.desc("num_fallos"), "motivo_fallo").limit(k))
    return (top.withColumn("porcentaje", F.col("num_fallos") * 100.0
                           / F.sum("num_fallos").over(Window.partitionBy()))
            .orderBy(F.desc("num_fallos"), "motivo_fallo"))


def hourly_dashboard(tx: DataFrame) -> DataFrame:
    """Per hour of day with finished rows: their mean latency and count, and
    the error rate of all rows of the hour."""
    rows = one_per_transaction(tx, TS, "estado", LAT)
    return (rows.groupBy(hour_of(TS).alias("hora")).agg(
        F.avg(F.when(is_done(), F.col(LAT))).alias("tiempo_promedio"),
        count_where(is_done()).alias("num_transacciones"),
        err_pct().alias("tasa_error_pct"))
        .where(F.col("num_transacciones") > 0).orderBy("hora"))


def category_counts(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Frequency of each non-NULL value of the main categorical columns."""
    def melt(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor"))
                                    for c in cols]))
        return (df.select(pairs.alias("p")).select(F.lit(table).alias("tabla"), "p.columna", "p.valor")
                .where(F.col("valor").isNotNull())
                .groupBy("tabla", "columna", "valor").agg(F.count(F.lit(1)).alias("frecuencia")))
    u = melt(users, "usuarios", ["pais", "nivel_verificacion", "estado_cuenta"])
    t = melt(one_per_transaction(tx, "tipo_operacion", "estado", "cripto"), "transacciones",
             ["tipo_operacion", "estado", "cripto"])
    return u.unionByName(t).orderBy("tabla", "columna", F.desc("frecuencia"), "valor")


def describe_latency(tx: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, p99 and max of the
    non-NULL latencies (exact percentiles)."""
    vals = one_per_transaction(tx, LAT, where=F.col(LAT).isNotNull())
    return vals.agg(
        F.count(F.lit(1)).alias("n"), F.avg(LAT).alias("media"),
        F.stddev_samp(LAT).alias("desviacion"), F.min(LAT).alias("minimo"),
        F.percentile(LAT, 0.25).alias("p25"), F.percentile(LAT, 0.5).alias("p50"),
        F.percentile(LAT, 0.75).alias("p75"), F.percentile(LAT, 0.99).alias("p99"),
        F.max(LAT).alias("maximo"))


def approx_hourly_latency_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, p95 and p99 of finished latencies per hour of
    day, from a fixed-size mergeable sketch per group (rank error about
    1/accuracy of n), for dashboards over very large tables."""
    rows = one_per_transaction(tx, TS, LAT, where=is_done() & F.col(LAT).isNotNull())
    qs = F.percentile_approx(LAT, [0.25, 0.5, 0.75, 0.95, 0.99], accuracy)
    g = rows.groupBy(hour_of(TS).alias("hora")).agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return g.select("hora", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in
                                   enumerate(["p25", "p50", "p75", "p95", "p99"])]).orderBy("hora")


def approx_daily_active_users(tx: DataFrame, bits: int = 14) -> DataFrame:
    """Exact transactions and approximate distinct users per date, from
    HyperLogLog sketches of 2**``bits`` registers."""
    rows = one_per_transaction(tx, TS, "user_id")
    return (rows.groupBy(F.to_date(TS).alias("fecha")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("usuarios_aprox"))
        .orderBy("fecha"))

