"""Before/after projections.

Each projection is a full-table aggregate (one row) scaled by caller-given
factors.  The default factors are planning assumptions, not measurements.
One-row frames are combined by equi-joins on a constant key and turned into
labelled rows with ``explode`` over an array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.measures import count_where, is_done, is_fail, safe_div
from txlens.operators.rollups import executive_kpis
from txlens.operators.rules import auto_validate, validation_stats
from txlens.operators.joins import skew_safe_join
from txlens.sources.tables import mark_unique, one_per_transaction

LAT = "tiempo_procesamiento"

# Assumed improvement factor per executive KPI; latency and error rate fall.
KPI_FACTORS = (
    ("total_transacciones", 1.12),
    ("usuarios_activos", 1.0),
    ("volumen_usd", 1.10),
    ("ticket_promedio", 1.0),
    ("tiempo_promedio", 0.773),
    ("tasa_error_pct", 0.533),
    ("comisiones_usd", 1.10),
)
LOWER_IS_BETTER = ("tiempo_promedio", "tasa_error_pct")


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(0))


def _rows(df: DataFrame, items: list[tuple[str, Column, Column, Column]],
          names: tuple[str, str, str, str]) -> DataFrame:
    """Turn one row into labelled rows: one (label, a, b, c) struct each."""
    arr = F.array(*[F.struct(F.lit(lbl).alias("l"), a.cast("double").alias("a"),
                             b.cast("double").alias("b"), c.cast("double").alias("c"))
                    for lbl, a, b, c in items])
    return df.select(F.explode(arr).alias("r")).select(
        F.col("r.l").alias(names[0]), F.col("r.a").alias(names[1]),
        F.col("r.b").alias(names[2]), F.col("r.c").alias(names[3]))


def automation_impact(tx: DataFrame, users: DataFrame, base: float = 0.15,
                      per_approval: float = 0.20, fallback: float = 0.22) -> DataFrame:
    """Latency, total hours and automation before and after adopting the
    automatic validation rules.  The reduction is ``base + per_approval x
    approved share``, or ``fallback`` when nothing was validated.  Finished
    transactions are read once for both."""
    done = mark_unique(one_per_transaction(tx, "user_id", LAT, "estado", "monto_usd", "score_fraude", "metodo_pago",
                                           "requiere_validacion_manual", where=is_done()))
    known = skew_safe_join(done.select("transaction_id", "user_id", LAT), users.select("user_id"), "user_id", "left_semi")
    pop = _one(known.agg(F.avg(LAT).alias("lat"), F.sum(LAT).alias("lat_sum")))
    stats = _one(validation_stats(auto_validate(done, users)))
    # Both sides have exactly one row.
    j = pop.join(F.broadcast(stats), "_k")
    a = F.col("tasa_automatizacion")
    r = F.when(F.col("procesadas") > 0, base + per_approval * a).otherwise(fallback)
    j = j.select("lat", "lat_sum", a.alias("a"), r.alias("r"))
    lat_b = F.col("lat")
    hrs_b = F.col("lat_sum") / 3600.0
    lat_a = lat_b * (1 - F.col("r"))
    hrs_a = hrs_b * (1 - F.col("r"))
    items = [
        ("tiempo_promedio_seg", lat_b, lat_a, lat_a - lat_b),
        ("tiempo_total_horas", hrs_b, hrs_a, hrs_a - hrs_b),
        ("tasa_automatizacion_pct", F.lit(0.0), F.col("a") * 100, F.col("a") * 100),
        ("reduccion_tiempo_pct", F.lit(None), F.col("r") * 100, F.col("r") * 100),
    ]
    return _rows(j, items, ("metrica", "antes", "despues", "mejora"))


def latency_error_projection(tx: DataFrame, time_cut: float = 0.227,
                             error_cut: float = 0.467) -> DataFrame:
    """Finished-row latency and all-row error rate before and after assumed
    cuts, the hours saved over all rows and the capacity gain."""
    rows = one_per_transaction(tx, "estado", LAT)
    g = rows.agg(F.avg(F.when(is_done(), F.col(LAT))).alias("lat"),
                 count_where(is_fail()).alias("fails"),
                 F.count(F.lit(1)).alias("n"))
    before = F.col("lat")
    after = before * (1 - time_cut)
    err = safe_div(F.col("fails") * 100, F.col("n"))
    return g.select(
        before.alias("tiempo_antes"), after.alias("tiempo_despues"),
        err.alias("error_antes"), (err * (1 - error_cut)).alias("error_despues"),
        ((before - after) * F.col("n") / 3600.0).alias("horas_ahorradas"),
        F.lit(1.0 / (1.0 - time_cut) - 1.0).alias("ganancia_capacidad"))


def kpi_projection(tx: DataFrame, users: DataFrame,
                   factors: tuple[tuple[str, float], ...] = KPI_FACTORS) -> DataFrame:
    """The executive KPIs before and after the assumed factors, with the
    improvement in % (sign flipped where lower is better)."""
    k = executive_kpis(tx, users)
    items = []
    for name, f in factors:
        before = F.col(name).cast("double")
        after = before * f
        sign = -1.0 if name in LOWER_IS_BETTER else 1.0
        gain = F.when(before != 0, (after - before) / before * 100.0 * sign)
        items.append((name, before, after, gain))
    return _rows(k, items, ("kpi", "antes", "despues", "mejora_pct"))
